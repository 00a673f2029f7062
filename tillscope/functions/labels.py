"""Band and category labels used as grouping keys in reports."""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import col, grouping, when


@dataclass(frozen=True)
class Bands:
    """Bins a column into three bands: below ``low``, ``low`` to ``high`` inclusive, and above ``high`` or null."""

    column: str
    low: float
    high: float
    names: tuple[str, str, str]

    def label(self) -> Column:
        """Return the band label for each row."""
        value = col(self.column)
        low_label, mid_label, high_label = self.names
        return (
            when(value < self.low, low_label)
            .when(value <= self.high, mid_label)
            .otherwise(high_label)
        )


# Thresholds: floor area in square feet, local fuel price, price index, unemployment in percent.
SIZE_BANDS = Bands(
    "store_size", 100_000, 180_000, ("Small Store", "Medium Store", "Large Store")
)
FUEL_BANDS = Bands(
    "fuel_price", 3, 3.7, ("Low Fuel Price", "Medium Fuel Price", "High Fuel Price")
)
CPI_BANDS = Bands("cpi", 150, 220, ("Low CPI", "Medium CPI", "High CPI"))
UNEMPLOYMENT_BANDS = Bands(
    "unemployment",
    6,
    9,
    ("Low Unemployment", "Medium Unemployment", "High Unemployment"),
)


def holiday_group() -> Column:
    """Return 'Holiday Week' where is_holiday is true and 'Normal Week' where it is false or null."""
    return when(col("is_holiday"), "Holiday Week").otherwise("Normal Week")


def subtotal_label(column: str, label: str) -> Column:
    """Return ``label`` for cube subtotals over ``column``, else its value as a string. Nulls in the data stay null."""
    return when(grouping(column) == 1, label).otherwise(col(column).cast("string"))
