"""Small synthetic input tables, paired with hand-computed expected query results.

Each example covers the nulls, ties and duplicates that its query explicitly handles.
"""

import math
from datetime import date, timedelta
from typing import NamedTuple

from markloom.course import STANDARD_COURSE
from tests.made_up import (
    TERM_START,
    correction_row,
    quiz_row,
    roster_row,
    sheet_row,
    upload_row,
)

HOUR = timedelta(hours=1)
FIRST_DUE = STANDARD_COURSE.sheet_assessments[0].due_at


class Example(NamedTuple):
    """A query test case. ``where`` and ``columns`` filter and project the result before comparison with ``rows``."""

    tables: dict[str, list[dict]]
    rows: list[tuple]
    where: str = "true"
    columns: tuple[str, ...] = ("*",)


def _catalogue_rows(*rows: tuple) -> list[dict]:
    return [dict(zip(("assessment", "category", "max_points"), row)) for row in rows]


def _policy_row(name: str, *values: int) -> dict:
    weight_columns = [
        "exam_1_pct",
        "exam_2_pct",
        "exam_3_pct",
        "quiz_pct",
        "homework_pct",
    ]
    return {
        "policy_name": name,
        **dict(zip([*weight_columns, "a_min", "b_min", "c_min", "d_min"], values)),
    }


def _students(
    *students: tuple[str, int | None, float, int, dict]
) -> dict[str, list[dict]]:
    """Build tables from (sid, section, sheet score ratio, quiz score ratio, overrides), duplicating every row."""
    tables = {"roster": [], "hw_exam_grades": [], "quiz_grades": []}
    for sid, section, sheet_ratio, quiz_ratio, overrides in students * 2:
        tables["roster"].append(roster_row(sid, f"{sid}@x", section))
        tables["hw_exam_grades"].append(sheet_row(sid, share=sheet_ratio, **overrides))
        for quiz in STANDARD_COURSE.quizzes:
            tables["quiz_grades"].append(
                quiz_row(f"{sid}@x", quiz.number, quiz.max_points * quiz_ratio)
            )
    return tables


def _course(folder: str, roster_csv: str, sheet_csv: str) -> list[dict]:
    quiz_csv = "Email,First Name,Last Name,Grade\n" + "".join(
        f"{sid}@x,Ann,Doe,0\n" for sid in "abcd"
    )
    files = {f"quiz_{number}_grades.csv": quiz_csv for number in range(1, 6)}
    files |= {
        "roster.csv": f"NetID,Email Address,Section\n{roster_csv}",
        "hw_exam_grades.csv": sheet_csv,
    }
    return [upload_row(folder, name, text) for name, text in files.items()]


# The sheet is weighted 0.7 and quizzes 0.3, so the final scores are a = 1, b = c = d = 0.65, e = 0.35 and u = null.
SAMPLE_COHORT = _students(
    ("a", 1, 1, 1, {}),
    *((sid, 1, 0.5, 1, {}) for sid in "dcb"),
    ("e", None, 0.5, 0, {}),
    ("u", 2, 1, 1, {"exam_2_max_points": None}),
)
CORRECTIONS = [
    correction_row(1, "A", "exam_3", 10, hour=5),
    *[correction_row(2, "a", "exam_3", 50, hour=5)] * 2,
    correction_row(3, "a", "exam_3", 90, hour=1, logged_at=TERM_START + 26 * HOUR),
    correction_row(4, "a", "exam_1", None, hour=24, logged_at=TERM_START + 48 * HOUR),
    correction_row(5, "a", "homework_1", 80, hour=30),
    correction_row(6, None, "exam_1", 1),
]
MALFORMED_HEADER = 'sid,"Exam 1",EXAM_1,Homework 2 - Max Points,Exam 01,,Submission'
EXAM_HEADER_COLUMNS = ",".join(
    f"Exam {number},Exam {number} - Max Points" for number in (1, 2, 3)
)

EXAMPLES = {
    "duplicate_key_report": Example(
        {
            "roster": [
                roster_row("a", None),
                roster_row(" A", "ß@x"),
                roster_row("b", "SS@x"),
            ],
            "hw_exam_grades": [
                *[sheet_row("a", last=None)] * 2,
                sheet_row(" a"),
                sheet_row(""),
                sheet_row(None),
            ],
            "quiz_grades": [
                quiz_row("a@x", 1, 1),
                quiz_row("A@x", 1, 1),
                quiz_row("a@x", 2, 1),
                quiz_row("", 6, 1),
            ],
        },
        [
            ("roster_netid", "a", 2, 2),
            ("roster_email", "", 1, 1),
            ("roster_email", "ss@x", 2, 2),
            ("sheet_sid", "a", 2, 1),
            ("sheet_sid", "", 2, 2),
            ("quiz_1_email", "a@x", 2, 2),
        ],
    ),
    "ungraded_students": Example(
        {
            "roster": [
                *(roster_row(sid, f"{sid}@x") for sid in "aabcdef"),
                roster_row("d", "d@x", 2),
                roster_row(None, "a@x"),
            ],
            "hw_exam_grades": [
                *map(sheet_row, "bdff"),
                sheet_row("c", "Bo"),
                sheet_row("e", exam_1_max_points=0),
            ],
            "quiz_grades": [
                *(quiz_row(f"{sid}@x", 1, None) for sid in "acdef"),
                quiz_row("b@x", 6, 1),
            ],
        },
        [
            ("a", "no_sheet_row", 2),
            ("b", "no_quiz_email", 1),
            ("c", "name_mismatch", 1),
            ("d", "ambiguous", 2),
            ("e", "no_exam_maximum", 1),
        ],
    ),
    "orphan_score_keys": Example(
        {
            "roster": [*[roster_row(" A", "A@X")] * 2, roster_row(None, "")],
            "hw_exam_grades": list(
                map(sheet_row, ["a", "a ", "B", "b", " ", "", None])
            ),
            "quiz_grades": [
                quiz_row("a@x", 1, 1),
                quiz_row("a @x", 9, 1),
                quiz_row(None, 1, 1),
            ],
        },
        [
            ("sheet", "a ", 1, True),
            ("sheet", "b", 2, False),
            ("sheet", " ", 1, False),
            ("quiz", "a @x", 1, True),
        ],
    ),
    "name_mismatches": Example(
        {
            "roster": [roster_row("a", "a@x")] * 2,
            "hw_exam_grades": [sheet_row("a"), sheet_row("A"), sheet_row("a", None)],
            "quiz_grades": [
                *(
                    quiz_row("a@x", 1, 1, first_name)
                    for first_name in ("Ann", " ann", "", None, "Bo", "Bo")
                ),
                quiz_row("A@x", 2, 1, "Bo"),
                *(
                    quiz_row("a@x", 1, 1, first_name, last_name="Roe")
                    for first_name in ("ANN", "Cy")
                ),
            ],
        },
        [
            ("a", "a@x", "Ann", "Doe", " ann", "Doe", 1, "case_or_blanks"),
            ("a", "a@x", "Ann", "Doe", "Bo", "Doe", 2, "first_name"),
            ("a", "a@x", "Ann", "Doe", "ANN", "Roe", 1, "last_name"),
            ("a", "a@x", "Ann", "Doe", "Cy", "Roe", 1, "both_names"),
        ],
    ),
    "score_range_violations": Example(
        {
            "hw_exam_grades": [
                sheet_row(
                    "A",
                    homework_1=None,
                    homework_2=-1,
                    exam_1=None,
                    exam_1_max_points=None,
                ),
                sheet_row(None, exam_2=-1, exam_2_max_points=0),
            ],
            "quiz_grades": [
                quiz_row("A@x", 1, 11),
                *[quiz_row("A@x", 1, 12)] * 2,
                quiz_row("a@x", 6, -1),
            ],
        },
        [
            ("A", "homework_2", -1, 80, "negative"),
            ("A", "exam_1", None, None, "bad_maximum"),
            (None, "exam_2", -1, 0, "bad_maximum"),
            *[("A@x", "quiz_1", 12, 11, "above_maximum")] * 2,
        ],
    ),
    "max_points_drift": Example(
        {
            "hw_exam_grades": [
                sheet_row("a", exam_1_max_points=max_points, exam_2_max_points=None)
                for max_points in (100, 100, 90, 90, 50, None)
            ],
            "assessments": _catalogue_rows(
                ("exam_1", "exam", 100), ("exam_2", "exam", 100)
            ),
        },
        [
            ("exam_1", 100, 1, 3, 3, 90, 50, 100),
            ("exam_2", 100, 6, 0, 0, None, None, None),
            ("exam_3", None, 0, 6, 1, 100, 100, 100),
        ],
        "assessment LIKE 'exam%'",
    ),
    "roster_format_check": Example(
        {
            "roster": [
                roster_row("aBc 12345", "a @x"),
                *[roster_row("abc1234", "a@@x", student_number=999_999)] * 2,
                roster_row(None, None, None, student_number=None, full_name=None),
                roster_row("abc123456", "@x", full_name="Doe,Ann"),
            ]
        },
        [
            *[("abc1234", ["student_number", "netid", "email_address"])] * 2,
            (
                None,
                ["student_number", "full_name", "netid", "email_address", "section_id"],
            ),
            ("abc123456", ["full_name", "email_address"]),
        ],
        columns=("netid", "broken_rules"),
    ),
    "source_column_profile": Example(
        {"roster": [roster_row(netid, None) for netid in ("a", "a", "A", "", None)]},
        [
            ("roster", "netid", 5, 1, 3),
            ("roster", "email_address", 5, 5, 0),
            ("quiz_grades", "grade", 0, 0, 0),
        ],
        "source_column IN ('netid', 'email_address', 'grade')",
    ),
    "ignored_quiz_files": Example(
        {
            "quiz_grades": [
                quiz_row("a@x", 5, 1),
                *[quiz_row(None, 6, None)] * 2,
                *(
                    quiz_row("a@x", 1, 1, file_name=name)
                    for name in ("quiz_01_grades.csv", "QUIZ 3.csv", "notes.csv")
                ),
            ],
            "course_files": [
                upload_row("latin", "quiz__grades.csv", 'Email\na@x\n\n"broken\n'),
                upload_row("latin", "quiz_7_grades.csv", ""),
                upload_row("latin", "quiz_1_grades.csv.bak", "Email\na@x"),
            ],
        },
        [
            ("quiz_grades", "", "quiz_6_grades.csv", "extra_quiz", 2),
            ("quiz_grades", "", "quiz_01_grades.csv", "loose_name", 1),
            ("quiz_grades", "", "QUIZ 3.csv", "other_name", 1),
            ("course_files", "latin", "quiz__grades.csv", "loose_name", 2),
            ("course_files", "latin", "quiz_7_grades.csv", "extra_quiz", 0),
            ("course_files", "latin", "quiz_1_grades.csv.bak", "other_name", 0),
        ],
    ),
    "policy_grade_transitions": Example(
        {
            **SAMPLE_COHORT,
            "grading_policies": [
                _policy_row("half", 0, 0, 0, 50, 50, 90, 75, 75, 25),
                _policy_row("short", 0, 0, 0, 50, 49, 90, 80, 70, 60),
                _policy_row("negative", -1, 1, 0, 50, 50, 90, 80, 70, 60),
            ],
        },
        [
            ("half", "A", "A", 1, 1.0),
            ("half", "D", "B", 3, 0.75),
            ("half", "F", "D", 1, 0.25),
        ],
    ),
    "catalogue_category_scores": Example(
        {
            **_students(("a", 1, 0.5, 1, {"exam_1": None})),
            "assessments": _catalogue_rows(
                ("homework_1", "work", 160),
                ("quiz_1", "work", 10),
                ("essay", "work", 30),
                ("exam_2", "work", 0),
                ("exam_1", "Work", 100),
            ),
        },
        [
            ("a", "work", 3, (40 + 11) / 200, (0.25 + 1.1) / 3, 0.45),
            ("a", "Work", 1, 0.0, 0.0, 0.0),
        ],
    ),
    "max_points_totals": Example(
        {
            "assessments": _catalogue_rows(
                ("x", "exam", 10), ("y", "exam", 10), ("z", "Exam", -1)
            )
        },
        [("exam", 2, 20, 10, 10, 19), ("Exam", 1, -1, None, None, 19)],
        columns=(
            "category",
            "n_assessments",
            "total_max_points",
            "max_by_assessment.x",
            "max_by_assessment.y",
            "course_max_points",
        ),
    ),
    "quiz_attempt_history": Example(
        {
            "quiz_grades": [
                *(quiz_row("A@x", 1, grade) for grade in (9, None, 9)),
                quiz_row("a@x", 1, 4, delivered_at=TERM_START + HOUR),
                quiz_row("a@x", 2, None),
                quiz_row("a@x", 1, 11, ""),
            ]
        },
        [
            (1, 1, None, None, False),
            (1, 2, 9, 9, True),
            (1, 3, 9, 9, False),
            (1, 4, 4, 9, False),
            (2, 1, None, None, False),
        ],
        columns=("quiz_no", "attempt_no", "grade", "best_so_far", "counted"),
    ),
    "scores_long": Example(
        {
            "hw_exam_grades": [sheet_row(None, homework_1=None)] * 2,
            "assessments": _catalogue_rows(
                ("homework_1", "homework", 80),
                ("exam_1", "exam", 80),
                ("exam_2", "exam", 0),
            ),
        },
        [
            (None, "homework_1", "homework", None, 80, 80, None),
            (None, "exam_1", "exam", 100, 100, 80, 1.25),
            (None, "exam_2", "exam", 100, 100, 0, None),
            (None, "exam_3", None, 100, 100, None, None),
        ]
        * 2,
        "assessment RLIKE '_1$|exam'",
        ("* EXCEPT (submitted_at)",),
    ),
    "corrected_score_sheet": Example(
        {
            "hw_exam_grades": list(map(sheet_row, ["A", "A", " a", None])),
            "sheet_corrections": [
                *CORRECTIONS,
                correction_row(7, "a", "first_name", None, new_text="Bo"),
                correction_row(8, "a", "Exam_2", 0),
            ],
        },
        [
            *[("A", "Bo", None, 100, 50, 4)] * 2,
            (" a", "Ann", 100, 100, 100, 0),
            (None, "Ann", 100, 100, 100, 0),
        ],
        columns=(
            "sid",
            "first_name",
            "exam_1",
            "exam_2",
            "exam_3",
            "n_corrected_cells",
        ),
    ),
    "roster_with_registrations": Example(
        {
            "roster": [*[roster_row("ss 1", "a@x")] * 2, roster_row(" ", None, None)],
            "registrations": [
                {"registration_id": 1, "netid": "ß1", "email": ""},
                {"registration_id": 2},
            ],
        },
        [
            *[("roster", 1234567, "SS1", "A@X", 1, False)] * 2,
            ("roster", 1234567, None, None, None, False),
            ("registration", None, "SS1", None, None, True),
            ("registration", None, None, None, None, False),
        ],
    ),
    # Halving exam 3 lowers the final score by 0.075, and clearing exam 1 lowers it by another 0.05.
    "regrade_upsert_job": Example(
        {**SAMPLE_COHORT, "sheet_corrections": CORRECTIONS},
        [("a", 1, 0.875, 88, "B", "A", 3), ("u", 2, None, None, None, None, 0)],
        "sid IN ('a', 'u')",
    ),
    "grade_history_job": Example(
        {
            **SAMPLE_COHORT,
            "sheet_corrections": [
                *CORRECTIONS,
                correction_row(7, "a", "exam_2", 0, hour=24),
            ],
        },
        [
            ("a", 0, None, TERM_START + HOUR, [], 1.0, "A"),
            ("a", 1, TERM_START + HOUR, TERM_START + 5 * HOUR, ["exam_3"], 0.985, "A"),
            (
                "a",
                2,
                TERM_START + 5 * HOUR,
                TERM_START + 24 * HOUR,
                ["exam_3"],
                0.925,
                "A",
            ),
            ("a", 3, TERM_START + 24 * HOUR, None, ["exam_1", "exam_2"], 0.775, "C"),
            ("u", 0, None, None, [], None, None),
        ],
        "sid IN ('a', 'u')",
    ),
    "rejected_corrections": Example(
        {
            **SAMPLE_COHORT,
            "hw_exam_grades": [
                *SAMPLE_COHORT["hw_exam_grades"],
                sheet_row("Unmatched"),
                sheet_row(None),
                sheet_row(""),
            ],
            "sheet_corrections": [
                *CORRECTIONS,
                *[correction_row(7, "nobody", "exam_1", 1)] * 2,
                correction_row(8, "", "exam_1", 1),
                correction_row(9, "UNMATCHED", "exam_1", 1),
                correction_row(10, "unmatched", "last_name", None),
                correction_row(11, "a", "first_name", None),
                correction_row(12, "a", "exam_4", 1),
            ],
        },
        [
            *((correction_id, "unknown_student") for correction_id in (6, 7, 8)),
            (9, "ungraded_student"),
            (10, "name_change"),
            (11, "name_change"),
            (12, "unknown_target"),
        ],
        columns=("correction_id", "problem"),
    ),
    "report_cards_job": Example(
        SAMPLE_COHORT,
        [
            ("a", "final_score", 1, 1.0, 0.7375, 1, 1, 5),
            *((sid, "final_score", 1, 0.65, 0.7375, 2, 2, 5) for sid in "bcd"),
            ("e", "final_score", 0, 0.35, 0.35, 1, 5, 5),
            ("u", "final_score", 2, None, None, None, None, 5),
            ("e", "quiz_2", 0, 0.0, 0.0, 1, 6, 6),
            ("e", "exam_1", 0, 50.0, 50.0, 1, 3, 6),
        ],
        "item_name = 'final_score' OR sid = 'e' AND item_name IN ('quiz_2', 'exam_1')",
    ),
    "scoring_step_trace": Example(
        _students(
            ("a", 1, 0.5, 1, {"exam_1": None}), ("u", 1, 1, 0, {"exam_2_max_points": 0})
        ),
        [
            *(
                (sid, step_no, value if value is None else float(value), None)
                for sid, values in {
                    "a": [
                        0,
                        0.5,
                        0.5,
                        370,
                        740,
                        0.5,
                        0.05,
                        0.5,
                        69,
                        1,
                        1,
                        1,
                        0.625,
                        63,
                    ],
                    "u": [
                        1,
                        None,
                        1,
                        740,
                        740,
                        1,
                        0.1,
                        1,
                        0,
                        0,
                        0,
                        0,
                        None,
                        None,
                        None,
                    ],
                }.items()
                for step_no, value in enumerate(values, 1)
            ),
            ("a", 15, None, "D"),
        ],
        columns=("sid", "step_no", "step_value", "step_text"),
    ),
    "sheet_header_audit": Example(
        {
            "course_files": [
                upload_row("latin", "hw_exam_grades.csv", MALFORMED_HEADER),
                upload_row("empty", "hw_exam_grades.csv", ""),
            ]
        },
        [
            ("latin", 1, "SID", "identity", None, None, False, False),
            *(
                ("latin", position, "EXAM_1", "points", "exam", 1, True, True)
                for position in (2, 3)
            ),
            (
                "latin",
                4,
                "HOMEWORK_2_-_MAX_POINTS",
                "max_points",
                "homework",
                2,
                False,
                True,
            ),
            ("latin", 5, "EXAM_01", "other", None, None, False, False),
            ("latin", 6, "", "other", None, None, False, False),
            ("latin", 7, "SUBMISSION", "dropped", None, None, False, False),
        ],
    ),
    "course_folder_inventory": Example(
        {
            "course_files": [
                *(
                    upload_row("latin", f"quiz_{number}_grades.csv", "")
                    for number in (10, 2, "03")
                ),
                upload_row("latin", "Roster.csv", "é"),
                upload_row("latin", "hw_exam_grades.csv", "x"),
            ]
        },
        [
            (
                "latin",
                5,
                3,
                False,
                True,
                [2, 10],
                [1, 3, 4, 5],
                ["Roster.csv", "quiz_03_grades.csv"],
                False,
            )
        ],
    ),
    "course_row_alignment": Example(
        {
            "course_files": [
                upload_row(
                    "latin", "roster.csv", 'NetID,netid\nA 1,x\n"broken\n ,x\nb,x\nb,x'
                ),
                upload_row("latin", "hw_exam_grades.csv", "Name,SID\nx,a1\nx,\nx, B"),
            ]
        },
        [
            ("latin", 1, "a1", "a1", True),
            ("latin", 2, None, None, False),
            ("latin", 3, "b", " b", False),
            ("latin", 4, "b", None, False),
        ],
    ),
    # With only exam scores, the maximum final score is 0.3. Student d is ambiguous; the second course has no scores.
    "course_grade_summary": Example(
        {
            "course_files": [
                *_course(
                    "latin",
                    "a,a@x,1\na,a@x,1\nb,b@x,\nc,c@x,1\nd,d@x,2\nd,d@x,3",
                    f"SID,First Name,Last Name,{EXAM_HEADER_COLUMNS}\n"
                    "a,Ann,Doe,2,2,2,2,2,2\nb,Ann,Doe,1,2,1,2,1,2\nc,Ann,Doe\nd,Ann,Doe",
                ),
                *_course("unmarked", "a,a@x,1", "SID,First Name,Last Name\na,Ann,Doe"),
            ]
        },
        [("latin", 3, 2, 0, 0, 0, 0, 2, 1, 0.225, 0.225)],
    ),
    "cohort_summary": Example(
        SAMPLE_COHORT,
        [
            (
                6,
                5,
                2,
                0.66,
                math.sqrt((0.34**2 + 3 * 0.01**2 + 0.31**2) / 4),
                0.35,
                1.0,
                0.8,
            )
        ],
    ),
    "weighted_components": Example(
        _students(("a", 1, 1, 1, {"exam_1": -100, "exam_2_max_points": 0})),
        [
            ("a", 1, "homework", 0.4, 0.0, 0.4),
            ("a", 2, "quiz", 0.3, 0.4, 0.7),
            ("a", 3, "exam_1", -0.05, 0.7, 0.65),
            ("a", 4, "exam_2", None, 0.65, 0.65),
            ("a", 5, "exam_3", 0.15, 0.65, 0.8),
        ],
    ),
    "late_submissions": Example(
        {
            "hw_exam_grades": [
                sheet_row(
                    sid,
                    homework_1_submission_time=FIRST_DUE + hours * HOUR,
                    homework_2_submission_time=None,
                )
                for sid, hours in [
                    ("a", 0),
                    ("A", 9),
                    ("b", 0.5),
                    ("b", 0.5),
                    ("c", 3),
                    ("", 7),
                    (None, 7),
                ]
            ]
        },
        [
            ("homework_1", 3, 2, 2 / 3, 1.75, 3.0),
            ("homework_2", 0, 0, None, None, None),
            ("homework_3", 3, 0, 0.0, None, None),
        ],
        "assessment RLIKE 'homework_[123]$'",
    ),
    # 5/15 and 4/12 are the same score ratio, so they tie.
    "quiz_comparisons": Example(
        {
            "quiz_grades": [
                quiz_row(*attempt)
                for attempt in [
                    *[
                        ("a@x", 2, 5),
                        ("A@x", 2, 1),
                        ("a@x", 5, 4),
                        ("a@x", 1, None),
                        ("b@x", 2, 15),
                        ("b@x", 5, 4),
                    ]
                    * 2,
                    *[("c@x", 2, 9), (None, 2, 1), (None, 5, 1)],
                ]
            ]
        },
        [(2, 5, 2, 2 / 3, 1 / 3, 1, 0, 1, None)],
    ),
    "homework_completion_rates": Example(
        {
            "roster": [
                roster_row(netid, None, section)
                for netid, section in [
                    ("a", 1),
                    (" A", 1),
                    ("b", 1),
                    ("c", 1),
                    ("d", 1),
                    ("a", None),
                    ("", 2),
                ]
            ],
            "hw_exam_grades": [
                sheet_row("a", homework_1=0, homework_1_submission_time=None),
                sheet_row("b", homework_1=None),
                *(
                    sheet_row(sid, homework_1=None, homework_1_submission_time=None)
                    for sid in "ac"
                ),
            ],
        },
        [(1, 1, 4, 2, 0.5), (0, 1, 1, 1, 1.0)],
        "homework_no = 1",
    ),
    # Regression slope: the missed homework 10 is 4.5 above the mean index, and the ten squared deviations sum to 82.5.
    "student_performance_trends": Example(
        _students(
            ("level", 1, 0.5, 1, {}),
            ("missed", 1, 1, 1, {"homework_10": None}),
            (
                "single",
                1,
                1,
                1,
                {f"homework_{number}_max_points": None for number in range(2, 11)},
            ),
        ),
        [
            ("level", 10, 0.5, 0.5, 0.0, "flat"),
            ("missed", 10, 1.0, 0.8, -4.5 / 82.5, "falling"),
            ("single", 1, 1.0, None, None, None),
        ],
    ),
    "section_score_profiles": Example(
        SAMPLE_COHORT,
        [
            (1, 4, 0.7375, 0.175, 0.65, 1.0, None, 0.66),
            (0, 1, 0.35, None, 0.35, 0.0, None, 0.66),
        ],
    ),
    "section_top_students": Example(
        SAMPLE_COHORT,
        [
            (1, 1, "a", 1.0, "A", 4),
            (1, 2, "b", 0.65, "D", 4),
            (1, 3, "c", 0.65, "D", 4),
            (0, 1, "e", 0.35, "F", 1),
        ],
    ),
    # Losing 70 points on exam 3 gives a final score of 89.5%; losing 76 gives 88.6%.
    "borderline_students": Example(
        _students(
            *(
                (sid, 1, 1, 1, {"exam_3": points})
                for sid, points in [("a", 100), ("b", 30), ("c", 24)]
            ),
            ("u", 1, 1, 1, {"exam_3_max_points": None}),
        ),
        [
            ("b", 1, 0.895, "A", "lifted_by_rounding", "B"),
            ("c", 1, 0.886, "B", "one_point_short", "A"),
        ],
    ),
    "stream_latest_corrections": Example(
        {"sheet_corrections": CORRECTIONS},
        [
            ("a", "exam_3", 2, 50, None, TERM_START + 5 * HOUR),
            ("a", "exam_1", 4, None, None, TERM_START + 24 * HOUR),
            ("a", "homework_1", 5, 80, None, TERM_START + 30 * HOUR),
        ],
    ),
    "stream_daily_correction_counts": Example(
        {"sheet_corrections": CORRECTIONS},
        [
            (date(2019, 9, 1), "exam_3", 3, 0, 1),
            (date(2019, 9, 1), "exam_1", 1, 0, 0),
            (date(2019, 9, 2), "exam_1", 1, 1, 0),
            (date(2019, 9, 2), "homework_1", 1, 0, 0),
        ],
    ),
    "stream_section_quiz_means": Example(
        {
            "roster": [
                roster_row(*row)
                for row in [
                    ("a", " A@X"),
                    ("b", "a@x"),
                    ("a", "a@x", None),
                    ("c", None),
                ]
            ],
            "quiz_grades": [
                *[quiz_row("a@x", 1, 2)] * 2,
                quiz_row("A@x", 1, 8, delivered_at=TERM_START + HOUR),
                quiz_row("a@x", 1, None, delivered_at=TERM_START + 9 * HOUR),
                *(quiz_row(email, 1, 11) for email in (None, "", " a@x")),
            ],
        },
        [(section, 1, 3, 4.0, 2, 8, TERM_START + HOUR) for section in (0, 1)],
    ),
}
