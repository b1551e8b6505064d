"""Spark session setup: default configuration and the shared checkpoint directory."""

from __future__ import annotations

import tempfile
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Results do not depend on these settings; the library also runs in an externally created session.
SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # Sized for the few hundred stages that a cycle compiles and reruns every five minutes.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording a Python call site for every column costs more than planning the query.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create the Spark session. ``master`` defaults to the one passed to spark-submit."""
    builder = SparkSession.builder.appName("holdfast").config(
        map={**SETTINGS, **(settings or {})}
    )
    if master:
        builder = builder.master(master)
    return builder.getOrCreate()


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local or local-cluster mode."""
    return spark.sparkContext.master.partition("[")[0] in ("local", "local-cluster")


def shared_path(spark: SparkSession) -> str:
    """The folder named in ``spark.checkpoint.dir``, after making sure ``checkpoint()`` works.

    Only a session on one machine may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    path = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not path:
        if not is_local(spark):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        path = tempfile.mkdtemp(prefix="holdfast-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(path)
    return path


@contextmanager
def defaults(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily apply any of the given settings that are not already set on the session."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
