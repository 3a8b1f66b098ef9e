"""Strict parsing of CSV lines and field values.

Spark's CSV reader applies one schema to all files by position and silently repairs stray quotes.
Exports vary in column order and malformed lines must be reported, so lines are split here instead.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from holdfast.functions.numeric import finite_or_null

# Missing-value markers written by spreadsheet and DataFrame tools.
MISSING_TOKENS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

# Possessive quantifiers keep matching linear-time and avoid stack overflows on very long fields.
_FIELD_PATTERN = r'(?:"(?:[^"\r\n]++|"")*+"|[^",\r\n]*+)'
_LINE_PATTERN = rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+\z"
_TIMESTAMP_PATTERN = (
    r"\A(?!0000)\d{4}-\d\d-\d\d(?:[ T](?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d)?\z"
)
_DECIMAL_PATTERN = r"\A[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?\z"
_MICROSECOND = "INTERVAL 1 MICROSECOND"


def split_fields(line: Column) -> Column:
    """Split a line into fields, keeping quotes. Return null on a line break or misplaced quote."""
    is_plain = ~(line.contains('"') | line.contains("\n") | line.contains("\r"))
    quoted_fields = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(f"({_FIELD_PATTERN}),")
    )
    return F.when(is_plain, F.split(line, ",")).when(
        line.rlike(_LINE_PATTERN), quoted_fields
    )


def unquote(field: Column) -> Column:
    """Strip the enclosing quotes from a well-formed field and unescape doubled quotes."""
    unquoted = F.replace(
        field.substr(F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return F.when(field.startswith('"'), unquoted).otherwise(field)


def null_if_missing(text: Column) -> Column:
    """Replace any value in ``MISSING_TOKENS`` with null."""
    return F.when(~text.isin(*MISSING_TOKENS), text)


def parse_timestamp(text: Column, pattern: str | None = None) -> Column:
    """Parse text as ``timestamp_ntz`` using a Spark datetime ``pattern``; return null if invalid.

    The default format is ``YYYY-MM-DD``, with an optional ``HH:MM:SS`` after a space or ``T``.
    """
    if pattern is None:
        return F.when(text.rlike(_TIMESTAMP_PATTERN), text.try_cast("timestamp_ntz"))
    # Parse as UTC so the session time zone cannot shift the wall-clock time.
    utc_ts = F.try_to_timestamp(F.concat(text, F.lit(" Z")), F.lit(f"{pattern} X"))
    return F.expr("TIMESTAMP_NTZ '1970-01-01'") + F.unix_micros(utc_ts) * F.expr(
        _MICROSECOND
    )


def parse_amount(text: Column) -> Column:
    """Parse a finite double with optional sign, point and exponent; return null if invalid."""
    return F.when(text.rlike(_DECIMAL_PATTERN), finite_or_null(text.try_cast("double")))


def parse_label(text: Column) -> Column:
    """Parse ``0``, ``0.0``, ``1`` or ``1.0`` as a binary label; return null otherwise."""
    return F.when(text.isin("0", "0.0"), 0).when(text.isin("1", "1.0"), 1)
