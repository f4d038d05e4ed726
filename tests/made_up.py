"""Builders for small test tables. All people, addresses and malformed files are synthetic."""

import random
from collections.abc import Mapping
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from markloom.course import STANDARD_COURSE
from markloom.sources.layout import quiz_file
from markloom.sources.tables import SCHEMAS

TERM_START = datetime(2019, 9, 1, tzinfo=UTC)
INT_MAX = 2**31 - 1
EDGE_CASE_NAMES = [
    "Ann",
    "ann",
    " Ann ",
    "O'Neil, Jr.",
    'Bo "Bee"',
    '"',
    '""',
    "back\\slash\\",
    '\\"',
    "two\nlines",
    "two\r\nlines",
    "carriage\rreturn",
    "#hash",
    " ",
    "\ttab",
    "null",
    "Zo\N{LATIN SMALL LETTER E WITH DIAERESIS}",
    "Zoe\N{COMBINING DIAERESIS}",
    "Strauß",
    "\N{GRINNING FACE}",
    "\N{FULLWIDTH LATIN CAPITAL LETTER A}",
]
_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def arrow_table(name: str, rows: list[dict]) -> pa.Table:
    """Build an Arrow table with the named table's schema, filling missing columns with nulls."""
    columns = [column.split() for column in SCHEMAS[name].split(",")]
    return pa.Table.from_pylist(
        rows, pa.schema([(column, _ARROW_TYPES[dtype]) for column, dtype in columns])
    )


def write_tables(output_dir: Path, tables: Mapping[str, list[dict]]) -> str:
    """Write every table as Parquet and return the directory path. Omitted tables are written empty."""
    output_dir.mkdir(parents=True, exist_ok=True)
    for name in SCHEMAS:
        pq.write_table(
            arrow_table(name, tables.get(name, [])), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


def roster_row(
    netid: str | None, email: str | None, section: int | None = 1, **others
) -> dict:
    row = {"student_number": 1234567, "full_name": "Doe, Ann", "section_id": section}
    return {**row, "netid": netid, "email_address": email, **others}


def sheet_row(
    sid: str | None,
    first: str | None = "Ann",
    last: str | None = "Doe",
    share: float = 1,
    **others,
) -> dict:
    """Build a score sheet row where each assessment earns ``share`` of its max points, submitted at the deadline."""
    row = {"sid": sid, "first_name": first, "last_name": last}
    for item in STANDARD_COURSE.sheet_assessments:
        row[item.name] = round(item.max_points * share)
        row[item.max_column] = item.max_points
        row[item.time_column] = item.due_at
    return {**row, **others}


def quiz_row(
    email: str | None,
    quiz_no: int,
    grade: int | None,
    first: str | None = "Ann",
    **others,
) -> dict:
    row = {
        "email": email,
        "first_name": first,
        "last_name": "Doe",
        "grade": grade,
        "delivered_at": TERM_START,
    }
    return {**row, "file_name": quiz_file(quiz_no), **others}


def correction_row(
    number: int,
    sid: str | None,
    target: str,
    points: int | None,
    hour: int = 0,
    **others,
) -> dict:
    timestamp = TERM_START + timedelta(hours=hour)
    row = {
        "correction_id": number,
        "sid": sid,
        "target_column": target,
        "new_points": points,
    }
    return {**row, "changed_at": timestamp, "logged_at": timestamp, **others}


def upload_row(folder: str, name: str, text: str, day: int = 0) -> dict:
    return {
        "course_folder": folder,
        "file_name": name,
        "modified_at": TERM_START + timedelta(day),
        "csv_text": text,
    }


def make_valid_students(
    score_ratios: list[tuple[float, float]],
) -> dict[str, list[dict]]:
    """Build valid roster, score sheet and quiz rows for one student per (sheet ratio, quiz ratio) pair."""
    tables = {"roster": [], "hw_exam_grades": [], "quiz_grades": []}
    for i, (sheet_ratio, quiz_ratio) in enumerate(score_ratios, start=1):
        sid = f"axd{i:05d}"
        email = f"ann{i}@campus.example"
        tables["roster"].append(roster_row(sid.upper(), email.upper()))
        tables["hw_exam_grades"].append(sheet_row(sid, share=sheet_ratio))
        for quiz in STANDARD_COURSE.quizzes:
            tables["quiz_grades"].append(
                quiz_row(email, quiz.number, round(quiz.max_points * quiz_ratio))
            )
    return tables


def awkward_tables(seed: int = 0) -> dict[str, list[dict]]:
    """Generate all tables with far more data quality issues than real data has."""
    rng = random.Random(seed)
    tables = _generate_dirty_cohort(rng)
    sids = [row.get("sid") for row in tables["hw_exam_grades"]]
    return {
        **tables,
        "sheet_corrections": _generate_dirty_corrections(rng, sids[:40]),
        "registrations": _generate_dirty_registrations(rng, sids),
        "course_files": _generate_dirty_uploads(rng),
        "assessments": [
            {"assessment": name, "category": category, "max_points": max_points}
            for name, category, max_points in [
                ("homework_1", "homework", 80),
                ("homework_2", "Homework", INT_MAX),
                ("homework_3", "Homework", INT_MAX),
                ("homework_10", "homework", 0),
                ("exam_1", "exam", -5),
                ("exam_2", "mixed", 100),
                ("quiz_1", "mixed", 11),
                ("Quiz_2", "mixed", 15),
                ("essay", 'un"listed', 7),
            ]
        ],
        "grading_policies": [
            dict(zip(arrow_table("grading_policies", []).column_names, policy))
            for policy in [
                ("current", 5, 10, 15, 30, 40, 90, 80, 70, 60),
                ("bands out of order", 20, 20, 20, 20, 20, 70, 80, 40, 40),
                ("negative", -5, 20, 15, 30, 40, 90, 80, 70, 60),
                ("overflowing", INT_MAX, INT_MAX, 2, 50, 50, 90, 80, 70, 60),
            ]
        ],
    }


def _maybe_inject_fault(
    rng: random.Random, value: object, *faults: object, rate: float = 0.15
) -> object:
    return rng.choice(faults) if rng.random() < rate else value


def _corrupt_key(rng: random.Random, key: str) -> str | None:
    i = rng.randrange(len(key) - 1)
    head, tail = key[:i], key[i + 1 :]
    typos = [
        head + tail,
        head + "é" + tail,
        head + "z" + key[i:],
        head + tail[0] + key[i] + tail[1:],
        key + "x",
    ]
    whitespace_variants = [
        f" {key}\t",
        head + "\v" + key[i:],
        key + "\N{NO-BREAK SPACE}",
        key + "\n",
        " ",
    ]
    return _maybe_inject_fault(
        rng, key, None, "", key.swapcase(), key.swapcase(), *whitespace_variants, *typos
    )


def _generate_dirty_cohort(rng: random.Random) -> dict[str, list[dict]]:
    roster, sheet, quizzes = [], [], []
    for i in range(260):
        sid = _maybe_inject_fault(
            rng, f"assd{i:05d}", "shared", f"assd{i - 1:05d}", rate=0.2
        )
        email = _maybe_inject_fault(
            rng,
            f"jess{i}@c.example",
            "guest@c.example",
            f"jess{i - 1}@c.example",
            "a@b@c",
        )
        first = rng.choice(EDGE_CASE_NAMES)
        last = rng.choice(EDGE_CASE_NAMES)
        section = rng.choice([None, 0, 1, 1, 1, 2, 2**40, i])
        score_ratio = rng.choice([0, 0.5, rng.random(), 0.9])

        scores = sheet_row(sid, first, last, score_ratio)
        for item in STANDARD_COURSE.sheet_assessments:
            delay = rng.choice(
                [
                    timedelta(microseconds=1),
                    timedelta(hours=-3),
                    timedelta(rng.random()),
                ]
            )
            scores[item.name] = _maybe_inject_fault(
                rng, scores[item.name], None, -1, -900, 0, 250, 40, 55
            )
            scores[item.max_column] = _maybe_inject_fault(
                rng, item.max_points, None, 0, -10, 50, rate=0.05
            )
            scores[item.time_column] = _maybe_inject_fault(
                rng, item.due_at, None, item.due_at + delay, rate=0.4
            )
        if i % 50 == 1:
            scores |= {
                name: INT_MAX
                for item in STANDARD_COURSE.homeworks[:3]
                for name in (item.name, item.max_column)
            }
        if i % 50 == 2:
            scores |= {
                item.max_column: 0 for item in STANDARD_COURSE.homeworks[i % 3 :]
            }

        for _ in range(rng.choice([0, 1, 1, 1, 1, 1, 2, 2])):
            roster.append(
                roster_row(
                    _corrupt_key(rng, sid.replace("ss", "ß")),
                    _corrupt_key(rng, email.upper().replace("SS", "ß")),
                    _maybe_inject_fault(rng, section, None, 0, 3),
                    student_number=_maybe_inject_fault(
                        rng, 1_000_000, None, 999_999, 9_999_999, 10**7, -123_456
                    ),
                    full_name=_maybe_inject_fault(
                        rng, f"{last}, {first}", None, "", first
                    ),
                )
            )
        for _ in range(rng.choice([0, 1, 1, 1, 1, 1, 2, 2])):
            fault = _maybe_inject_fault(
                rng,
                {},
                {"exam_1": 1},
                {"first_name": "Bo"},
                {"last_name": ""},
                {"first_name": None},
            )
            sheet.append({**scores, "sid": _corrupt_key(rng, sid), **fault})
        for _ in range(rng.choice([0, 1, 6, 9, 12])):
            row = quiz_row(
                _corrupt_key(rng, email),
                rng.choice([1, 2, 3, 4, 5, 1, 2, 3, 4, 5, 6, 999, 1000]),
                _maybe_inject_fault(rng, rng.randint(5, 11), None, -3, 0, 40),
                _maybe_inject_fault(
                    rng, first, None, "", "Bo", first.swapcase(), first + " "
                ),
                last_name=_maybe_inject_fault(rng, last, None, "Roe", rate=0.05),
                delivered_at=TERM_START + timedelta(rng.randrange(2)),
            )
            name = _maybe_inject_fault(
                rng,
                row["file_name"],
                "quiz_01_grades.csv",
                "quiz_1_grades.csv\n",
                "Quiz_1_grades.csv",
            )
            quizzes += [{**row, "file_name": name}] * rng.choice([1, 1, 1, 3])
    return {
        "roster": [*roster, {}],
        "hw_exam_grades": [*sheet, {}],
        "quiz_grades": quizzes,
    }


def _generate_dirty_corrections(
    rng: random.Random, sids: list[str | None]
) -> list[dict]:
    targets = [
        "exam_1",
        "exam_1",
        "homework_10",
        "first_name",
        "last_name",
        "Exam 1",
        "exam_1_max_points",
        "",
    ]
    rows = []
    for i in range(300):
        sid = rng.choice(sids)
        row = correction_row(
            i,
            sid and _maybe_inject_fault(rng, sid, sid.upper()),
            rng.choice(targets),
            _maybe_inject_fault(rng, i, None),
            hour=rng.choice([0, 0, 3, 23, 24, -500_000]),
            new_text=rng.choice([None, None, "", "Bo"]),
        )
        row["logged_at"] += rng.choice(
            [timedelta(-1), timedelta(1), timedelta(1, microseconds=1)]
        )
        rows += [row] * rng.choice([1, 1, 3])
    return rng.sample(rows, len(rows))


def _generate_dirty_registrations(
    rng: random.Random, sids: list[str | None]
) -> list[dict]:
    return [
        {
            "registration_id": registration_id,
            "student_number": _maybe_inject_fault(
                rng, 1_000_000, None, 999_999, 9_999_999, 10**7, -123_456
            ),
            "first_name": rng.choice([*EDGE_CASE_NAMES, None, ""]),
            "middle_name": rng.choice([None, "", "ßo", "Bo"]),
            "last_name": rng.choice([*EDGE_CASE_NAMES, None, ""]),
            "modifier": rng.choice([None, "", "Jr."]),
            "netid": rng.choice([None, "", rng.choice(sids)]),
            "email": rng.choice([None, "", " straße@c.example"]),
            "section_id": rng.choice([None, 1]),
        }
        for registration_id in range(-20, 80)
    ]


def _generate_dirty_uploads(rng: random.Random) -> list[dict]:
    raw_scores = [
        "80.0",
        "7.5",
        "7,5",
        "EX",
        "",
        "-3",
        "-0",
        " 5",
        "5.",
        "1e3",
        "0.1234567",
        "3000000000",
        "9" * 25,
        "0",
    ]
    timestamps = [
        "2019-09-04 21:13:02-07:00",
        "2019-09-04 21:13:02 -0700",
        "2020-02-29 00:00:00+18:00",
        "2019-09-04 21:13:02 +05:45",
        "2019-02-29 00:00:00+00:00",
        "2019-09-04 24:00:00-07:00",
        "2019-09-04 21:13:60-07:00",
        "2019-09-04 21:13:02+18:01",
        "2019-09-04 21:13:02+0060",
        "2019-09-04 21:13:02",
        "2019-09-04T21:13:02Z",
        "1500-03-01 12:00:00+00:00",
    ]
    rows = []
    for folder in [f"term {i % 2}/course_{i}" for i in range(24)]:
        students = [
            (f"axd{i}", rng.choice(["Ann", 'Bo "B"', "Cy, Jr.", " Di", "Zoë"]))
            for i in range(7)
        ]
        titles = [
            f"Homework {number}"
            for number in rng.sample(range(1, 15), rng.choice([0, 1, 3, 12]))
        ]
        titles += _maybe_inject_fault(
            rng,
            ["Exam 1", "Exam 2", "Exam 3"],
            ["Exam 1"],
            ["Exam 01", "Exam 4", "Exam 1000"],
        )
        files = {
            "roster.csv": [
                {
                    "ID": _maybe_inject_fault(
                        rng, "1234567", "", "12345678901", " 1", "-1", "007"
                    ),
                    "Name": f"Doe, {name}",
                    "NetID": _maybe_inject_fault(
                        rng, sid.upper(), f" {sid}", "", " ", "aß1"
                    ),
                    "Email Address": f"{sid}@c.example".upper(),
                    "Section": _maybe_inject_fault(rng, "1", "", "2", "two"),
                }
                for sid, name in students
            ],
            "hw_exam_grades.csv": [
                {
                    "First Name": name,
                    "Last Name": "Doe",
                    "SID": _maybe_inject_fault(rng, sid, sid.upper(), "axd0", ""),
                }
                | {
                    title: _maybe_inject_fault(
                        rng, f"{rng.uniform(20, 50):.1f}", *raw_scores
                    )
                    for title in titles
                }
                | {
                    f"{title} - Max Points": _maybe_inject_fault(
                        rng, "50", *raw_scores, rate=0.05
                    )
                    for title in titles
                }
                | {
                    f"{title} - Submission Time": _maybe_inject_fault(
                        rng, timestamps[0], *timestamps
                    )
                    for title in titles
                }
                for sid, name in students
            ],
        }
        unexpected_file = rng.choice(
            [quiz_file(12), "quiz_01_grades.csv", "a.CSV", "é.txt"]
        )
        for name in [*map(quiz_file, range(1, 6)), unexpected_file]:
            files[name] = [
                {"Last Name": "Doe", "First Name": first, "Email": f"{sid}@C.example"}
                | {"Grade": _maybe_inject_fault(rng, "9", *raw_scores)}
                for sid, first in rng.choices(students, k=8)
            ]
        rows += [
            upload_row(
                folder, name, _generate_dirty_csv(rng, records), rng.randrange(90)
            )
            for name, records in files.items()
            if rng.random() > 0.03
        ]
    long_field = '"' + 'a,""' * 20_000 + '"'
    rows.append(
        upload_row(
            "strays",
            "long.csv",
            f"text,n\n{long_field},1\n{long_field}x,2\n" + '"",' * 20_000,
        )
    )
    rows.append(upload_row("strays", "one_column.csv", '""\n""\n \nx\r'))
    return rng.sample(rows, len(rows))


def _generate_dirty_csv(rng: random.Random, records: list[dict[str, str]]) -> str:
    def format_row(fields: list[str]) -> str:
        quoted = ('"' + field.replace('"', '""') + '"' for field in fields)
        return ",".join(
            q if set(f) & set('",') or rng.random() < 0.1 else f
            for f, q in zip(fields, quoted)
        )

    columns = list(records[0])
    columns = _maybe_inject_fault(
        rng,
        columns,
        rng.sample(columns, len(columns)),
        columns[:-2],
        [*columns, ""],
        rate=0.3,
    )
    columns = _maybe_inject_fault(
        rng, columns, [*columns, rng.choice(columns).lower().replace(" ", "_")]
    )
    header = _maybe_inject_fault(
        rng,
        format_row(columns),
        format_row(columns).lower(),
        format_row(columns).upper(),
        format_row(columns) + '"',
        rate=0.1,
    )
    lines = [*_maybe_inject_fault(rng, [], ["", ""]), header]
    for record in records:
        line = format_row([record.get(column, "1") for column in columns])
        faults = [
            [line, line],
            ["", line],
            [line + ",extra"],
            [line[: len(line) // 2]],
            [f'"{line}'],
            [line + "\r"],
        ]
        lines += _maybe_inject_fault(
            rng, [line], *faults, [line, header], ['a"b,c'], ['"a"b,c'], ['"a\n"', line]
        )
    line_ending = rng.choice(["\n", "\n", "\r\n"])
    text = (
        _maybe_inject_fault(rng, "", "\N{BYTE ORDER MARK}")
        + line_ending.join(lines)
        + rng.choice(["", line_ending])
    )
    return _maybe_inject_fault(
        rng, text, "", "\N{BYTE ORDER MARK}", "\n\r\n", header, rate=0.05
    )
