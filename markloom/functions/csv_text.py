"""Parse a column of CSV text into lines, fields and typed values.

Uploads are hand-edited, so parsing is stricter than Spark's permissive CSV reader: a line break always
ends a record, and a line with a stray quote is detected rather than merged with adjacent lines.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    get,
    lit,
    regexp_replace,
    replace,
    split,
    substr,
    upper,
    when,
)

from markloom.functions.keys import empty_to_null

BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"

# A field is either fully quoted (group 1) or has no quotes (group 2). Possessive quantifiers keep matching linear
# and prevent stack overflows on long lines.
_FIELD_PATTERN = r'(?:"([^"]*+(?:""[^"]*+)*+)"|([^",]*+))'
_LINE_PATTERN = rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+\z"

INTEGER_PATTERN = r"\A-?[0-9]+\z"
DECIMAL_PATTERN = r"\A-?[0-9]+\.[0-9]+\z"
_MARK_PATTERN = r"\A-?[0-9]{1,9}(?:\.[0-9]{1,6})?\z"
_CODE_PATTERN = r"\A[0-9]{1,9}\z"
_TIMESTAMP_PATTERN = (
    r"\A[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2} ?[+-][0-9]{2}:?[0-9]{2}\z"
)


def split_lines(text: Column) -> Column:
    """Strip any leading byte-order mark and split on LF or CRLF, keeping empty lines."""
    without_bom = when(
        text.startswith(BYTE_ORDER_MARK), substr(text, lit(2))
    ).otherwise(text)
    return split(replace(without_bom, lit("\r\n"), lit("\n")), "\n")


def has_valid_quoting(line: Column) -> Column:
    return ~line.contains('"') | line.rlike(_LINE_PATTERN)


def split_fields(line: Column) -> Column:
    """Split a line with valid quoting into unquoted, untrimmed fields."""
    # Lines never contain a line feed, so it is safe to use as a temporary field delimiter.
    delimited = regexp_replace(concat(lit(","), line), f",{_FIELD_PATTERN}", "\n$1$2")
    unquoted = replace(substr(delimited, lit(2)), lit('""'), lit('"'))
    return when(line.contains('"'), split(unquoted, "\n")).otherwise(split(line, ","))


def normalise_header(text: Column) -> Column:
    """Normalise a header for lookup: convert to upper case and replace spaces with underscores."""
    return replace(upper(text), lit(" "), lit("_"))


def field_at(fields: Column | str, position: Column) -> Column:
    """Return the field at a 1-based position, or null if it is empty or the position is 0 or out of bounds."""
    return empty_to_null(get(fields, position - 1))


def to_mark(text: Column) -> Column:
    """Parse a mark such as ``80``, ``-1`` or ``7.5``. Invalid values, such as ``7,5`` or ``absent``, become null."""
    return when(text.rlike(_MARK_PATTERN), text.try_cast("double"))


def to_code(text: Column) -> Column:
    """Parse a student or section number of one to nine digits. Invalid values become null."""
    return when(text.rlike(_CODE_PATTERN), text.try_cast("int"))


def to_instant(text: Column) -> Column:
    """A valid time with its offset, such as ``2019-09-04 21:13:02-07:00`` or ``... -0700``; else null."""
    return when(text.rlike(_TIMESTAMP_PATTERN), text.try_cast("timestamp_ltz"))
