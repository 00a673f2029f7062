"""Splitting uploads into lines and sorting these into typed rows and rejects."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    inline,
    lit,
    octet_length,
    posexplode,
    sequence,
    size,
    struct,
    transform,
    when,
)

from tillscope.functions.csv_fields import (
    is_valid_line,
    split_fields,
    split_lines,
    cast_fields,
)
from tillscope.plans.sizing import ensure_min_parallelism
from tillscope.sources.tables import RAW_DATASETS, Dataset

# An upload above this size is shared out among tasks, in blocks of this many lines.
LONG_TEXT_BYTES = 1_000_000
LINES_PER_BLOCK = 2000


def filter_uploads(uploads: DataFrame, *datasets: Dataset) -> DataFrame:
    """The uploads named like a file of one of the datasets."""
    return uploads.filter(
        col("file_name").isin([dataset.file_name for dataset in datasets])
    )


def explode_numbered_lines(uploads: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Every non-empty line as line_text, with upload_id, file_name and a line_number that counts all lines from 1.

    Ordinary uploads are split where they are read. Only long ones are shuffled, so that a file that
    holds a large share of all lines isn't parsed by a single task.
    """
    kept = ["upload_id", "file_name", *keep]
    text = col("file_text")
    is_long = octet_length(text) > LONG_TEXT_BYTES
    lines = split_lines(text).alias("lines")
    whole = ensure_min_parallelism(uploads.filter(~is_long)).select(
        *kept, lit(1).alias("first_line"), lines
    )
    blocks = transform(
        sequence(lit(1), size("lines"), lit(LINES_PER_BLOCK)),
        lambda first: struct(
            first.alias("first_line"),
            F.slice("lines", first, LINES_PER_BLOCK).alias("lines"),
        ),
    )
    cut = uploads.filter(is_long).select(*kept, lines).select(*kept, inline(blocks))
    pieces = whole.union(cut.repartition("upload_id", "first_line"))
    placed = pieces.select(
        *kept, "first_line", posexplode("lines").alias("offset", "line_text")
    )
    line_number = (col("first_line") + col("offset")).alias("line_number")
    return placed.filter(col("line_text") != "").select(*kept, line_number, "line_text")


def with_fields(lines: DataFrame) -> DataFrame:
    """Add ``fields``, the split line_text."""
    # As the output of a generator the split is done once, not again inside every filter on a field.
    return lines.withColumn("fields", explode(array(split_fields(col("line_text")))))


def validate_lines(lines: DataFrame, *datasets: Dataset) -> DataFrame:
    """Add ``fields`` and ``is_good`` to rows with a file_name and a line_text."""
    line, fields = col("line_text"), col("fields")
    is_good = _case_by_dataset(
        datasets, lambda dataset: is_valid_line(line, fields, dataset.schema)
    )
    return with_fields(lines).withColumn("is_good", is_good)


def validate_uploads(
    uploads: DataFrame, datasets: Sequence[Dataset] = RAW_DATASETS
) -> DataFrame:
    """The checked lines of the uploads, with upload_id and line_number. First lines and empty lines are skipped."""
    return validate_lines(
        explode_numbered_lines(filter_uploads(uploads, *datasets)).filter(
            col("line_number") > 1
        ),
        *datasets,
    )


def parse_valid_lines(
    checked: DataFrame, dataset: Dataset, keep: Sequence[str] = ()
) -> DataFrame:
    """The good lines of one dataset as typed rows, after the columns to ``keep``. Repeats and nulls stay."""
    good = checked.filter((col("file_name") == dataset.file_name) & col("is_good"))
    return good.select(*keep, *cast_fields(col("fields"), dataset.schema))


def get_rejected_lines(checked: DataFrame) -> DataFrame:
    """The bad lines from :func:`check_uploads`, whole, each with its place and reason."""
    expected_fields = _case_by_dataset(
        RAW_DATASETS, lambda dataset: lit(len(dataset.schema))
    )
    reason = (
        when(size("fields") == expected_fields, "bad_value")
        .otherwise("field_count")
        .alias("reason")
    )
    return checked.filter(~col("is_good")).select(
        "upload_id", "line_number", "file_name", reason, "line_text"
    )


def parse_uploads(uploads: DataFrame, dataset: Dataset) -> DataFrame:
    """The typed rows that all uploads of one dataset hold."""
    return parse_valid_lines(validate_uploads(uploads, [dataset]), dataset)


def _case_by_dataset(
    datasets: Sequence[Dataset], value: Callable[[Dataset], Column]
) -> Column:
    """The ``value`` for the dataset that each row's file_name names."""
    return coalesce(
        *(
            when(col("file_name") == dataset.file_name, value(dataset))
            for dataset in datasets
        )
    )
