"""The ``holdfast`` CLI: one subcommand per job, for scheduled or interactive use."""

from __future__ import annotations

import logging
import sys
from collections.abc import Sequence

from pyspark.sql import SparkSession

from holdfast.cli.options import parse_options
from holdfast.session import build_session


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run a command, show or write any resulting DataFrame, and return the exit code."""
    options = parse_options(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("holdfast").setLevel(logging.INFO)
    spark = spark or build_session(options.master, dict(options.conf))
    try:
        result = options.command(spark, options)
    except (ValueError, FileNotFoundError) as error:
        print(f"holdfast: {error}", file=sys.stderr)
        return 1
    if result is not None and options.output:
        result.write.parquet(options.output)
    elif result is not None:
        result.show(options.rows, truncate=False)
    return 0
