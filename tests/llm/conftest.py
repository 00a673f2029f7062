import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

# Column names the operators use internally, plus one that needs quoting.
CONFLICTING_COLUMN_NAMES = "row lines line size cell draw digest kept count key copies score rule host payload n_words a.b".split()


@pytest.fixture(scope="session")
def cluttered():
    """Return a function that adds columns with conflicting names to a DataFrame."""
    return lambda df: df.select(
        "*", *(lit(name).alias(name) for name in CONFLICTING_COLUMN_NAMES)
    )


@pytest.fixture(scope="session")
def documents(table, cluttered):
    """Return a factory for document DataFrames with conflicting columns. IDs start at 0 unless ``ids`` is given."""

    def create_documents(texts, ids=None, langs=None, sources=None) -> DataFrame:
        count = len(texts)
        columns = (
            ids or range(count),
            texts,
            langs or ["xx"] * count,
            sources or ["web"] * count,
        )
        return cluttered(
            table(
                "doc_id bigint, text string, lang string, source string",
                zip(*columns, strict=True),
            )
        )

    return create_documents
