"""Build a single index over many web archives, ordered by URL and time, by external merge sort.

Tasks sort their captures into *runs* of CDXJ lines and split them at shared range boundaries. Each
range is then shuffled to one task, which merges its slice of every run with a loser tree. The task
buffers only one block per run, because blocks arrive in exactly the order the merge consumes them.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterator
from functools import partial
from itertools import batched, chain, groupby
from typing import NamedTuple

import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from holdfast.llm.arrays import Batches, rows_to_batches, batches_to_rows
from holdfast.llm.corpus import materialize
from holdfast.llm.loser_tree import merge_runs
from holdfast.operators.relational import with_preceding_aggregates

_SAMPLES_PER_RANGE = 50
_MAX_SAMPLES = 500_000
_MERGED = pa.schema([("place", pa.int64()), ("line", pa.string())])
_BLOCK = pa.schema(
    [
        ("range_no", pa.int32()),
        ("after", pa.string()),
        ("run_no", pa.int64()),
        ("block_no", pa.int32()),
        ("is_last", pa.bool_()),
        ("lines", pa.string()),
    ]
)


class _Block(NamedTuple):
    """Consecutive lines of one run within one range. ``after`` is the preceding line, if any."""

    range_no: int
    after: str | None
    run_no: int
    block_no: int
    is_last: bool
    lines: str


def url_key(url: Column | str) -> Column:
    """Convert a URL to a SURT-style key, so equivalent URLs match and a site's pages sort together.

    ``https://WWW.Example.org:443/A/?b=1&a=2#top`` becomes ``org,example)/a?a=2&b=1``. Tracking
    parameters are removed, and a null URL becomes ``)/``.
    """
    text = F.regexp_replace(
        F.lower(F.trim(F.coalesce(url, F.lit("")))), r"[\x00-\x20]", "%20"
    )
    pattern = (
        r"^(?:[a-z][a-z0-9+.-]*+://)?(?:[^/?#@]*+@)?([^/?#]*+)([^?#]*+)\??([^#]*+)"
    )
    host, path, query = (F.regexp_extract(text, pattern, group) for group in (1, 2, 3))
    labels = F.split(F.regexp_replace(host, r"^www[0-9]*\.|:(80|443)$", ""), r"\.")
    parameters = F.filter(
        F.split(query, "&"), lambda x: (x != "") & ~x.startswith("utm_")
    )
    return F.concat_ws(
        "?",
        F.concat(
            F.array_join(F.reverse(labels), ","), F.lit(")/"), F.btrim(path, F.lit("/"))
        ),
        F.nullif(F.array_join(F.sort_array(parameters), "&"), F.lit("")),
    )


def merge_captures(
    captures: DataFrame, run_lines: int = 100_000, block_lines: int = 64
) -> DataFrame:
    """Globally sort the output of ``read_archives`` across all archives and add ``url_key``.

    ``range_no`` and ``place`` define the order: by URL key, then ``fetched_at``, with ties broken
    by the rest of the CDXJ ``line``. Duplicate rows are preserved and null timestamps sort first.
    There is one range per shuffle partition, and a single URL may span several ranges.
    """
    spark = captures.sparkSession
    captures = captures.drop("payload", "range_no", "place", "url_key", "line")
    json_opts = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}
    digits = F.regexp_replace(F.col("fetched_at").cast("string"), "[^0-9]", "")
    timestamp = F.coalesce(digits, F.lit("-"))
    line = F.concat_ws(
        " ", url_key("url"), timestamp, F.to_json(F.struct("*"), json_opts)
    )
    lines = materialize(captures.select(line.alias("line")), "captures")

    n_ranges = int(spark.conf.get("spark.sql.shuffle.partitions"))
    splitters = spark.sparkContext.broadcast(_sample_range_boundaries(lines, n_ranges))
    build_runs = partial(
        _build_sorted_runs,
        splitters=splitters,
        run_lines=run_lines,
        block_lines=block_lines,
    )
    merged = (
        lines.mapInArrow(
            lambda batches: rows_to_batches(build_runs(batches), _BLOCK, 256),
            from_arrow_schema(_BLOCK),
        )
        .repartitionById(n_ranges, "range_no")
        .sortWithinPartitions("after", "run_no", "block_no")
        .mapInArrow(_merge_range, from_arrow_schema(_MERGED))
        .withColumn("range_no", F.spark_partition_id())
    )
    key, _, fields = (F.split("line", " ", 3)[i] for i in range(3))
    return (
        materialize(merged, "capture-index")
        .withColumns(
            {"url_key": key, "capture": F.from_json(fields, captures.schema, json_opts)}
        )
        .select("range_no", "place", "url_key", "capture.*", "line")
    )


def add_capture_history(index: DataFrame) -> DataFrame:
    """Add a 1-based ``visit`` number per URL key and a ``changed`` flag for payload changes.

    The first visit counts as a change.
    """
    visits = index.selectExpr(
        "*", "1 AS visits", "struct(range_no, place, payload_digest) AS seen"
    )
    history = with_preceding_aggregates(
        visits, ["url_key"], ["range_no", "place"], ["visits"], ["seen"]
    )
    return history.selectExpr(
        *index.columns,
        "visits_before + 1 AS visit",
        "seen_before IS NULL OR NOT seen_before.payload_digest <=> payload_digest AS changed",
    )


def _sample_range_boundaries(lines: DataFrame, n_ranges: int) -> list[str]:
    """Estimate boundaries that split ``lines`` into roughly equal ranges, from a bounded sample."""
    size = min(_SAMPLES_PER_RANGE * n_ranges, _MAX_SAMPLES)
    sample = sorted(
        row.line for row in lines.orderBy(F.xxhash64("line")).limit(size).collect()
    )
    return sample and [sample[i * len(sample) // n_ranges] for i in range(1, n_ranges)]


def _build_sorted_runs(
    batches: Batches, splitters: Broadcast, run_lines: int, block_lines: int
) -> Iterator[_Block]:
    runs = batched((line for (line,) in batches_to_rows(batches)), run_lines)
    for run_no, run in enumerate(runs, TaskContext.get().partitionId() << 32):
        for range_no, lines in groupby(
            sorted(run), partial(bisect_right, splitters.value)
        ):
            blocks = list(batched(lines, block_lines))
            previous_line = None
            for block_no, block in enumerate(blocks):
                is_last = block_no == len(blocks) - 1
                yield _Block(
                    range_no, previous_line, run_no, block_no, is_last, "\n".join(block)
                )
                previous_line = block[-1]


def _merge_range(batches: Batches) -> Batches:
    """Merge blocks presorted by their preceding line, which puts each run's initial block first."""
    blocks, first_blocks = map(_Block._make, batches_to_rows(batches)), []
    for block in blocks:
        if block.after is not None:
            blocks = chain([block], blocks)
            break
        first_blocks.append(block)

    def iter_run(block: _Block) -> Iterator[str]:
        yield from block.lines.split("\n")
        while not block.is_last:
            block = next(blocks)
            yield from block.lines.split("\n")

    return rows_to_batches(
        enumerate(merge_runs(list(map(iter_run, first_blocks)))), _MERGED
    )
