"""Column expressions for strict parsing and validation of the raw CSV files.

Spark's CSV reader is too permissive for validation: it accepts ``1e5``, ``NaN`` and
padded numbers, and silently skips blank lines.
"""

import operator
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    get,
    length,
    lit,
    regexp_extract_all,
    replace,
    split,
    substr,
    transform,
    when,
)
from pyspark.sql.types import StructType

# CSV dialect: CRLF, CR or LF line endings, comma-delimited without quoting or trimming, two null markers.
LINE_END = r"\r\n?|\n"
FIRST_LINE = r"\A[^\r\n]*"
SEPARATOR = ","
NULL_TEXTS = ("NA", "")
# Header-based parsing also allows fully quoted fields, with embedded quotes escaped by doubling.
_FIELD_PATTERN = r'"(?:[^"]|"")*+"|[^",]*+'

# Regex for the values of each type. The integer part of a double is limited to 308 digits to avoid overflow.
TYPE_PATTERNS = {
    "int": r"-?[0-9]+",
    "bigint": r"-?[0-9]+",
    "double": r"-?(?>0*[0-9]{1,308})(?:\.[0-9]+)?",
    "date": r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}",
    "boolean": r"(?i:true|false)",
    "string": r"[^,]*",
}
# A regex match isn't enough for these types: a number may be out of range, or a date may not exist.
_CHECKED_BY_CAST = ("int", "bigint", "date")


def split_lines(text: Column) -> Column:
    """Split text into lines, dropping line endings and keeping empty lines."""
    return split(text, LINE_END)


def split_fields(line: Column) -> Column:
    """Split a line into fields, keeping empty ones."""
    return split(line, SEPARATOR)


def split_quoted_fields(line: Column) -> Column:
    """Split a line into fields and unquote them. Return null if the quoting is malformed."""

    def unquote(field: Column) -> Column:
        unescaped = replace(
            substr(field, lit(2), length(field) - 2), lit('""'), lit('"')
        )
        return when(field.startswith('"'), unescaped).otherwise(field)

    terminated_line = concat(line, lit(SEPARATOR))
    field_pattern = f"({_FIELD_PATTERN}){SEPARATOR}"
    unquoted_fields = transform(
        regexp_extract_all(terminated_line, lit(field_pattern)), unquote
    )
    return when(~line.contains('"'), split_fields(line)).when(
        matches_pattern(terminated_line, f"(?:{field_pattern})*+"), unquoted_fields
    )


def is_null_text(field: Column) -> Column:
    """Check whether a field is a null marker."""
    return field.isin(*NULL_TEXTS)


def matches_pattern(text: Column, pattern: str) -> Column:
    """Check whether the entire text matches a regular expression."""
    return text.rlike(rf"\A(?:{pattern})\z")


def is_valid_line(line: Column, fields: Column, schema: StructType) -> Column:
    """Check that a line has one null or correctly typed field per column. ``fields`` is from :func:`split_fields`."""
    dtypes = [field.dataType.simpleString() for field in schema]
    line_pattern = SEPARATOR.join(
        f"(?:{'|'.join([TYPE_PATTERNS[dtype], *NULL_TEXTS])})" for dtype in dtypes
    )
    fields_to_cast = (
        (get(fields, index), dtype)
        for index, dtype in enumerate(dtypes)
        if dtype in _CHECKED_BY_CAST
    )
    cast_checks = (
        is_null_text(text) | text.try_cast(dtype).isNotNull()
        for text, dtype in fields_to_cast
    )
    return reduce(operator.and_, cast_checks, matches_pattern(line, line_pattern))


def fields_match_schema(fields: Column, schema: StructType) -> Column:
    """Check that each field, one per column, is null or valid for its type. String columns accept any value."""

    def matches_type(text: Column, dtype: str) -> Column:
        in_range = (
            text.try_cast(dtype).isNotNull() if dtype in _CHECKED_BY_CAST else lit(True)
        )
        return is_null_text(text) | (
            matches_pattern(text, TYPE_PATTERNS[dtype]) & in_range
        )

    indexed_dtypes = enumerate(field.dataType.simpleString() for field in schema)
    return reduce(
        operator.and_,
        (
            matches_type(get(fields, index), dtype)
            for index, dtype in indexed_dtypes
            if dtype != "string"
        ),
    )


def cast_fields(fields: Column, schema: StructType) -> list[Column]:
    """Cast the fields of a valid line to the columns of ``schema``."""
    raw_values = (get(fields, index) for index in range(len(schema)))
    return [
        when(~is_null_text(text), text.try_cast(column.dataType)).alias(column.name)
        for text, column in zip(raw_values, schema, strict=True)
    ]
