"""CLI entry point for ``python -m tillscope`` and ``spark-submit tillscope/__main__.py``."""

from tillscope.cli import main

main()
