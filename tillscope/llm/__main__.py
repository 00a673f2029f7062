"""CLI for running a single corpus operator: ``python -m tillscope.llm QUERY CORPUS_FOLDER OUTPUT_FOLDER``."""

import argparse
import inspect
from collections.abc import Sequence

from tillscope.llm import queries
from tillscope.session import build_session
from tillscope.sources.sinks import store_table


def main(arguments: Sequence[str] | None = None) -> None:
    """Run one operator over a corpus and store its result as Parquet."""
    functions = inspect.getmembers(queries, inspect.isfunction)
    queries_by_name = {
        name: query for name, query in functions if query.__module__ == queries.__name__
    }
    parser = argparse.ArgumentParser(
        prog="python -m tillscope.llm",
        description=main.__doc__,
        epilog="\n".join(
            f"{name:<25}{query.__doc__}" for name, query in queries_by_name.items()
        ),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument("query", choices=queries_by_name, metavar="query")
    parser.add_argument("corpus_folder")
    parser.add_argument("output_folder")
    options = parser.parse_args(arguments)
    store_table(
        queries_by_name[options.query](build_session(), options.corpus_folder),
        options.output_folder,
    ).show()


if __name__ == "__main__":
    main()
