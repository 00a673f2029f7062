"""Reading CSV lines by the names in their file's first line, in any order of columns and with quoted fields."""

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    array_size,
    coalesce,
    col,
    explode,
    format_string,
    get,
    lit,
    regexp_replace,
    size,
    sort_array,
    struct,
    translate,
    when,
)

from tillscope.functions.csv_fields import fields_match_schema, split_quoted_fields
from tillscope.operators.skew import join_lookup
from tillscope.sources.enriched import HEADER_NAMES
from tillscope.sources.tables import Dataset

LOADED = "loaded"
BAD_LINE = "bad_line"
BAD_HEADER = "bad_header"
_BOM_PATTERN = "\\A\ufeff"


def validate_by_header(lines: DataFrame, dataset: Dataset) -> DataFrame:
    """Of one dataset's numbered lines, those after the first, with their ``status`` and ``fields`` in its own order.

    A file is told by its upload_id or its path. Its header must name each column once, in any ASCII case; other names
    are ignored. A line must be well quoted, have as many fields as the header, and fit the columns' types.
    """
    # Structs compare their null fields as equal, and each line has only one of the two.
    in_files = lines.withColumn("_file", struct("upload_id", "path"))
    layouts = _parse_header_layouts(in_files.filter(col("line_number") == 1), dataset)
    placed = join_lookup(in_files.filter(col("line_number") > 1), layouts, ["_file"])
    split = placed.withColumn(
        "_all", _evaluate_once(split_quoted_fields(col("line_text")))
    )
    own = array(
        *(get("_all", get("_places", index)) for index in range(len(dataset.schema)))
    )
    is_sound = (array_size("_all") == col("_width")) & fields_match_schema(
        col("fields"), dataset.schema
    )
    status = (
        when(col("_width").isNull(), BAD_HEADER)
        .when(is_sound, LOADED)
        .otherwise(BAD_LINE)
    )
    return split.withColumn("fields", _evaluate_once(own)).select(
        *lines.columns, "fields", status.alias("status")
    )


def file_label() -> Column:
    """How messages name the file of a line."""
    return coalesce("path", format_string("upload %d (%s)", "upload_id", "file_name"))


def find_files_with_invalid_header(lines: DataFrame, dataset: Dataset) -> DataFrame:
    """The ``file`` label of each file of these lines that has data but no usable header."""
    in_files = lines.withColumn("_file", file_label())
    usable = _parse_header_layouts(in_files.filter(col("line_number") == 1), dataset)
    with_data = in_files.filter(col("line_number") > 1).select("_file").distinct()
    return with_data.join(usable, "_file", "left_anti").toDF("file")


def _parse_header_layouts(headers: DataFrame, dataset: Dataset) -> DataFrame:
    """Per usable header, its number of fields and the place of each of the dataset's columns among them."""
    unmarked = regexp_replace("line_text", _BOM_PATTERN, "")
    text = translate(unmarked, string.ascii_uppercase, string.ascii_lowercase)
    needed = [HEADER_NAMES.get(name, name).lower() for name in dataset.schema.names]
    named = headers.select(
        "_file", _evaluate_once(split_quoted_fields(text)).alias("names")
    )
    usable = named.filter(
        sort_array(F.filter("names", lambda name: name.isin(needed)))
        == lit(sorted(needed))
    )
    places = array(
        *((array_position("names", name) - 1).cast("int") for name in needed)
    )
    return usable.select(
        "_file", size("names").alias("_width"), places.alias("_places")
    )


def _evaluate_once(value: Column) -> Column:
    """As the output of a generator, ``value`` is computed once and not again inside every filter that uses it."""
    return explode(array(value))
