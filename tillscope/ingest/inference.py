"""Column type inference for each upload, used to detect schema drift."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_and,
    coalesce,
    col,
    count,
    get,
    lit,
    posexplode,
    regexp_extract,
    size,
    when,
)

from tillscope.functions.csv_fields import (
    FIRST_LINE,
    TYPE_PATTERNS,
    matches_pattern,
    is_null_text,
    split_fields,
)
from tillscope.ingest.lines import explode_numbered_lines, filter_uploads, with_fields
from tillscope.sources.tables import RAW_DATASETS

# One bit per type, in order of precedence. A column gets the first type compatible with all its values.
_TYPE_BITS = {"bigint": 1, "double": 2, "date": 4, "boolean": 8}


def infer_column_types(uploads: DataFrame) -> DataFrame:
    """Return the inferred type and non-null value count for each column of each upload.

    Uses every line whose field count matches the header. Uploads without a header produce no rows.
    """
    header = regexp_extract("file_text", FIRST_LINE, 0)
    uploads_with_header = (
        filter_uploads(uploads, *RAW_DATASETS)
        .filter(header != "")
        .withColumn("names", split_fields(header))
    )
    # Keep the header line, without counting it as a value, so that empty columns still get an output row.
    complete_lines = with_fields(
        explode_numbered_lines(uploads_with_header, keep=["names"])
    ).filter(size("fields") == size("names"))
    cells = complete_lines.select("*", posexplode("fields").alias("column", "field"))
    type_mask = when(
        (col("line_number") > 1) & ~is_null_text(col("field")),
        _compatible_type_mask(col("field")),
    )
    column_groups = cells.withColumn("fitting", type_mask).groupBy(
        "upload_id",
        (col("column") + 1).alias("column_position"),
        "file_name",
        get("names", col("column")).alias("header_name"),
    )
    candidate_types = (
        when(bit_and("fitting").bitwiseAND(bit) != 0, dtype)
        for dtype, bit in _TYPE_BITS.items()
    )
    return column_groups.agg(
        coalesce(*candidate_types, lit("string")).alias("inferred_type"),
        count("fitting").alias("value_count"),
    )


def _compatible_type_mask(field: Column) -> Column:
    """Return a bitmask of the types that can represent the field. Up to 18 digits always fit in a bigint."""
    return (
        when(
            matches_pattern(field, r"-?[0-9]{1,18}"),
            _TYPE_BITS["bigint"] | _TYPE_BITS["double"],
        )
        .when(matches_pattern(field, r"-?[0-9]+(?:\.[0-9]+)?"), _TYPE_BITS["double"])
        .when(
            matches_pattern(field, TYPE_PATTERNS["date"])
            & field.try_cast("date").isNotNull(),
            _TYPE_BITS["date"],
        )
        .when(matches_pattern(field, TYPE_PATTERNS["boolean"]), _TYPE_BITS["boolean"])
        .otherwise(0)
    )
