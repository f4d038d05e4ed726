"""Profile upload folders and detect data quality issues before loading."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_except,
    array_size,
    bool_or,
    col,
    collect_list,
    count,
    explode_outer,
    expr,
    get,
    greatest,
    isnotnull,
    isnull,
    lit,
    lower,
    octet_length,
    regexp_extract,
    sort_array,
    when,
)

from markloom.course import STANDARD_COURSE, Course
from markloom.functions.csv_text import (
    DECIMAL_PATTERN,
    INTEGER_PATTERN,
    has_valid_quoting,
    split_fields,
    to_instant,
)
from markloom.functions.generators import pushdown_barrier, posexplode_unfiltered
from markloom.functions.keys import empty_to_null
from markloom.sources.layout import (
    ASSESSMENT_NUMBER,
    ROSTER_FILE,
    SHEET_FILE,
    quiz_number,
    required_files,
)
from markloom.uploads.records import (
    FILE_KEY_COLUMNS,
    filter_csv_files,
    filter_files_by_name,
    parse_header_names,
    split_into_line_blocks,
)

# Ordered from narrowest to widest. Each numeric type can also hold the values of the preceding ones.
COLUMN_TYPES = ("int", "bigint", "double", "timestamp", "string")


def folder_inventory(files: DataFrame, course: Course = STANDARD_COURSE) -> DataFrame:
    """Summarise each folder's size, its present and missing input files, and whether it can be graded."""
    file_name = col("file_name")
    quiz_no = quiz_number("file_name")
    is_other = isnull(quiz_no) & ~file_name.isin(ROSTER_FILE, SHEET_FILE)
    quiz_numbers = sort_array(collect_list(quiz_no))
    folders = files.groupBy("course_folder").agg(
        count("*").alias("n_files"),
        F.sum(octet_length("csv_text")).alias("n_bytes"),
        bool_or(file_name == ROSTER_FILE).alias("has_roster"),
        bool_or(file_name == SHEET_FILE).alias("has_sheet"),
        quiz_numbers.alias("quiz_numbers"),
        array_except(lit(course.quiz_numbers), quiz_numbers).alias("missing_quizzes"),
        sort_array(collect_list(when(is_other, file_name))).alias("other_files"),
    )
    return folders.withColumn(
        "is_complete", expr("has_roster AND has_sheet AND size(missing_quizzes) = 0")
    )


def folder_readiness(files: DataFrame, course: Course = STANDARD_COURSE) -> DataFrame:
    """Return each folder's ``first_upload_at``, its missing required files, and when the last required file arrived.

    Reads no file content and keeps a fixed number of timestamps per folder, so it also works on a stream.
    """
    arrival_times = {
        name: F.max(when(col("file_name") == name, col("modified_at")))
        for name in sorted(required_files(course))
    }
    missing_files = array_compact(
        array(
            *(
                when(isnull(arrived_at), name)
                for name, arrived_at in arrival_times.items()
            )
        )
    )
    return files.groupBy("course_folder").agg(
        F.min("modified_at").alias("first_upload_at"),
        missing_files.alias("missing_files"),
        when(array_size(missing_files) == 0, greatest(*arrival_times.values())).alias(
            "ready_at"
        ),
    )


def infer_schemas(files: DataFrame) -> DataFrame:
    """Infer the narrowest type that fits all values in each column of each CSV file, without sampling."""
    valid_lines = F.filter("body", lambda line: (line != "") & has_valid_quoting(line))
    cells = (
        split_into_line_blocks(filter_csv_files(files))
        .select(*FILE_KEY_COLUMNS, "header", explode_outer(valid_lines).alias("line"))
        .withColumn("fields", pushdown_barrier(split_fields(col("line"))))
        .select(
            *FILE_KEY_COLUMNS,
            "fields",
            posexplode_unfiltered("header").alias("index", "text"),
        )
        .withColumn("rank", pushdown_barrier(_type_rank(get("fields", "index"))))
    )
    min_rank, max_rank = F.min("rank"), F.max("rank")
    types_compatible = (max_rank <= COLUMN_TYPES.index("double")) | (
        min_rank == max_rank
    )
    group_keys = [
        *FILE_KEY_COLUMNS,
        (col("index") + 1).alias("field_no"),
        empty_to_null("text").alias("header_text"),
    ]
    return cells.groupBy(group_keys).agg(
        when(types_compatible, lit(list(COLUMN_TYPES))[max_rank])
        .otherwise("string")
        .alias("inferred_type"),
        count("rank").alias("n_values"),
        (count("fields") - count("rank")).alias("n_nulls"),
    )


def _type_rank(value: Column) -> Column:
    """Return the index in `COLUMN_TYPES` of the first type that fits the value, or null if it is null or empty."""
    rank = COLUMN_TYPES.index
    integer_rank = (
        when(isnotnull(value.try_cast("int")), rank("int"))
        .when(isnotnull(value.try_cast("bigint")), rank("bigint"))
        .otherwise(rank("double"))
    )
    return (
        when(value.rlike(INTEGER_PATTERN), integer_rank)
        .when(value.rlike(DECIMAL_PATTERN), rank("double"))
        .when(isnotnull(to_instant(value)), rank("timestamp"))
        .when(value != "", rank("string"))
    )


def audit_sheet_headers(files: DataFrame) -> DataFrame:
    """Classify score sheet headers by role, flagging duplicate names and unpaired points or max points columns."""
    name = col("normal_name")
    role = col("column_role")
    assessment_pattern = rf"\A(HOMEWORK|EXAM)_{ASSESSMENT_NUMBER}"
    role_expr = (
        when(name.contains("SUBMISSION"), "dropped")
        .when(name.isin("FIRST_NAME", "LAST_NAME", "SID"), "identity")
        .when(name.rlike(rf"{assessment_pattern}\z"), "points")
        .when(name.rlike(rf"{assessment_pattern}_-_MAX_POINTS\z"), "max_points")
        .otherwise("other")
    )
    is_mark = role.isin("points", "max_points")
    # In both windows, a partition holds fields from a single header line.
    name_window = Window.partitionBy(
        "course_folder", "category", "assessment_no", "normal_name"
    )
    assessment_window = Window.partitionBy("course_folder", "category", "assessment_no")
    return (
        parse_header_names(filter_files_by_name(files, SHEET_FILE))
        .select(
            "course_folder",
            posexplode_unfiltered("names").alias("index", "normal_name"),
        )
        .select(
            "course_folder",
            (col("index") + 1).alias("field_no"),
            name,
            role_expr.alias("column_role"),
        )
        .withColumn(
            "category",
            when(is_mark, lower(regexp_extract(name, assessment_pattern, 1))),
        )
        .withColumn(
            "assessment_no",
            when(is_mark, regexp_extract(name, assessment_pattern, 2).cast("int")),
        )
        .withColumn(
            "lone",
            F.min(role).over(assessment_window) == F.max(role).over(assessment_window),
        )
        .withColumn("collides", count("*").over(name_window) > 1)
        .withColumn("unpaired", is_mark & col("lone"))
        .drop("lone")
    )
