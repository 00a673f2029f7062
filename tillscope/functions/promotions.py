"""Column expressions that identify promotion weeks from markdowns."""

import operator
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from tillscope.functions.money import FLOAT_TOLERANCE
from tillscope.sources.schemas import MARKDOWNS


def markdown_total() -> Column:
    """Sum the five markdown columns, treating nulls as 0 and including negative values."""
    return reduce(operator.add, (coalesce(name, lit(0.0)) for name in MARKDOWNS))


def has_markdown() -> Column:
    """Check whether markdown_total is positive, beyond floating-point tolerance."""
    return col("markdown_total") > FLOAT_TOLERANCE


def has_no_markdown() -> Column:
    """Check whether markdown_total is 0 within tolerance. A negative total fails both this and :func:`has_markdown`."""
    return F.abs("markdown_total") <= FLOAT_TOLERANCE
