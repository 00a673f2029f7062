"""Single-pass profiling of row and null counts, reported through ``logging``."""

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql.functions import count

from tillscope.sources.schemas import quoted
from tillscope.sources.sinks import store_table

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Profile:
    """A table's row count and per-column null counts, in column order."""

    rows: int
    nulls: dict[str, int]

    @classmethod
    def from_counts(
        cls, columns: Sequence[str], counts: Mapping[str, int]
    ) -> "Profile":
        """Build a profile from the results of :func:`profile_counts`."""
        total = counts["rows"]
        return cls(
            total,
            {
                name: total - counts.get(f"filled_{index}", total)
                for index, name in enumerate(columns)
            },
        )

    @property
    def columns(self) -> int:
        """The number of columns."""
        return len(self.nulls)

    def report(self, table_name: str) -> None:
        """Log the profile under the table's name."""
        log.info(
            "%s: %d rows, %d columns, nulls per column %s",
            table_name,
            self.rows,
            self.columns,
            self.nulls,
        )


def profile_counts(rows: DataFrame) -> list[Column]:
    """Return aggregate expressions for the row count and the non-null count of each nullable column."""
    non_null_counts = (
        count(quoted(field.name)).alias(f"filled_{index}")
        for index, field in enumerate(rows.schema)
        if field.nullable
    )
    return [count("*").alias("rows"), *non_null_counts]


def profile(rows: DataFrame) -> Profile:
    """Compute the row count and per-column null counts."""
    return Profile.from_counts(
        rows.columns, rows.agg(*profile_counts(rows)).first().asDict()
    )


def write_and_profile(
    table_name: str, rows: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write a table, log the profile observed during the write, and return the table read back from storage."""
    observation = Observation()
    stored_df = store_table(
        rows.observe(observation, *profile_counts(rows)), path, partition_by
    )
    Profile.from_counts(rows.columns, observation.get).report(table_name)
    return stored_df


def log_shape(table_name: str, rows: DataFrame) -> None:
    """Log a table's row and column counts."""
    log.info("%s: %d rows, %d columns", table_name, rows.count(), len(rows.columns))


def log_preview(table_name: str, rows: DataFrame, limit: int = 5) -> None:
    """Log a table's schema and its first ``limit`` rows."""
    lines = "".join(f"\n  {row.asDict()}" for row in rows.take(limit))
    log.info("%s: %s%s", table_name, rows.schema.simpleString(), lines)
