"""Header-derived columns and the translation of Spark pushdown filters into WARC header predicates."""

import operator
from collections.abc import Callable

from pyspark.sql import datasource as ds

from tillscope.llm.warc.records import HeaderPredicate

# Maps each column name to its WARC header.
HEADER_COLUMNS = {
    "record_type": "WARC-Type",
    "record_id": "WARC-Record-ID",
    "date": "WARC-Date",
    "target_uri": "WARC-Target-URI",
    "payload_digest": "WARC-Payload-Digest",
    "refers_to": "WARC-Refers-To",
    "content_type": "Content-Type",
    "content_length": "Content-Length",
}
_COMPARISONS = {
    ds.EqualTo: operator.eq,
    ds.GreaterThan: operator.gt,
    ds.GreaterThanOrEqual: operator.ge,
    ds.LessThan: operator.lt,
    ds.LessThanOrEqual: operator.le,
    ds.StringStartsWith: str.startswith,
    ds.StringEndsWith: str.endswith,
    ds.StringContains: operator.contains,
}


def get_header_value(headers: dict[str, str], column: str) -> str | int | None:
    """Return the value of one of the ``HEADER_COLUMNS`` from a record's headers."""
    value = headers.get(HEADER_COLUMNS[column].lower())
    return int(value) if column == "content_length" else value


def compile_header_predicate(condition: ds.Filter) -> HeaderPredicate | None:
    """Compile a Spark filter into a header predicate, or return None if it can't be pushed down.

    The predicate follows SQL three-valued logic and returns None for unknown.
    """
    if isinstance(condition, ds.Not):
        child_predicate = compile_header_predicate(condition.child)
        return child_predicate and (
            lambda headers: (
                None if (result := child_predicate(headers)) is None else not result
            )
        )
    column, *nested_fields = condition.attribute
    predicate = (
        None
        if nested_fields or column not in HEADER_COLUMNS
        else _compile_value_predicate(condition)
    )
    return predicate and (lambda headers: predicate(get_header_value(headers, column)))


def _compile_value_predicate(
    condition: ds.Filter,
) -> Callable[[str | int | None], bool | None] | None:
    match condition:
        case ds.IsNull():
            return lambda value: value is None
        case ds.IsNotNull():
            return lambda value: value is not None
        case ds.EqualNullSafe(value=expected):
            return lambda value: value == expected
        case ds.In(value=allowed_values) if None not in allowed_values:
            return lambda value: None if value is None else value in allowed_values
        case _ if type(condition) in _COMPARISONS and condition.value is not None:
            compare = _COMPARISONS[type(condition)]
            return lambda value: (
                None if value is None else compare(value, condition.value)
            )
    return None
