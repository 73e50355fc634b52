"""CLI entry point for `python -m casaflow` and `spark-submit`."""

from casaflow.cli import main

main()
