"""Helpers for materializing DataFrames, all of which tolerate executor loss."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame

from holdfast.session import defaults, shared_path
from holdfast.sources.folders import Folder

# Allow AQE to coalesce small partitions in cached plans, as it does for uncached ones.
_ADAPTIVE_CACHE_SETTINGS = {
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true"
}


def checkpointed(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows`` to the shared checkpoint directory, truncating the lineage."""
    shared_path(rows.sparkSession)
    return rows.checkpoint()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` for the duration of a ``with`` block.

    The cache is materialized eagerly, so downstream plans have accurate size statistics and
    broadcast the DataFrame only if it is small.
    """
    with defaults(rows.sparkSession, _ADAPTIVE_CACHE_SETTINGS):
        rows.persist()
    try:
        rows.count()
        yield rows
    finally:
        rows.unpersist()


@contextmanager
def stored(rows: DataFrame) -> Iterator[DataFrame]:
    """Store ``rows`` as a table in the shared directory for the duration of a ``with`` block.

    Prefer this to ``cached`` for chained steps. A cached DataFrame embeds its plan in every
    downstream plan, so plan size multiplies along the chain. A table is one scan of known size.
    """
    spark = rows.sparkSession
    with Folder(spark, shared_path(spark)).workspace() as temp_dir:
        yield (temp_dir / "rows").store(rows)
