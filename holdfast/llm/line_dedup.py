"""Remove lines that many documents share, such as menus, banners and footers.

Duplicate detection shuffles only 128-bit line hashes. Rows are range-partitioned by hash and
document id to avoid skew, so a line found in a third of the corpus is spread over many tasks.
"""

from __future__ import annotations

import struct
from collections.abc import Iterable, Iterator
from functools import partial
from hashlib import sha256
from itertools import chain, groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from holdfast.llm.arrays import Batches, rows_to_batches, batches_to_rows
from holdfast.llm.corpus import materialize_for_join, documents, materialize
from holdfast.llm.words import iter_text_chunks, to_utf8_bytes

_KEY_COLUMNS = ("key_high", "key_low")
_OCCURRENCE_SCHEMA = pa.schema(
    [(name, pa.int64()) for name in (*_KEY_COLUMNS, "doc_id")]
    + [(name, pa.int32()) for name in ("line_no", "n_lines")]
)
_DECISION_SCHEMA = _OCCURRENCE_SCHEMA.append(pa.field("settled", pa.bool_()))

_KEPT_RUNS = """filter(
    zip_with(array_prepend(dropped, -1), array_append(dropped, n_lines),
             (before, after) -> named_struct('first', before + 1, 'length', after - before - 1)),
    run -> run.length > 0)"""


def build_keep_bitmaps(
    docs: DataFrame, min_chars: int = 20, min_documents: int = 3
) -> DataFrame:
    """Return ``n_lines``, ``n_dropped`` and a ``keep`` bitmap for each document with dropped lines.

    Texts are split on line feeds. A line's key is the line with ASCII whitespace trimmed and A to Z
    lowercased. If a key has at least ``min_chars`` code points and appears in at least
    ``min_documents`` documents, only the document with the largest id keeps it, including any
    repeats. ``keep`` is run-length encoded as the zero-based ``first`` line and the ``length`` of
    each run of kept lines. Documents absent from the result keep all their lines.

    A null or empty text counts as one empty line. See ``holdfast.llm`` for the handling of null or
    duplicate ids, extra columns and empty tables.
    """
    line_hashes = documents(docs).mapInArrow(
        partial(_hash_lines, min_chars=min_chars), from_arrow_schema(_OCCURRENCE_SCHEMA)
    )
    sort_keys = [*_KEY_COLUMNS, F.desc("doc_id")]
    # Materialize first, because range partitioning reads its input twice.
    partitioned = materialize(line_hashes, "lines").repartitionByRange(*sort_keys)
    drop_candidates = partitioned.sortWithinPartitions(
        *sort_keys, "line_no"
    ).mapInArrow(
        lambda batches: rows_to_batches(
            _find_duplicate_lines(batches_to_rows(batches), min_documents),
            _DECISION_SCHEMA,
        ),
        from_arrow_schema(_DECISION_SCHEMA),
    )
    decisions = materialize(drop_candidates, "line-verdicts")
    boundary_duplicates = _resolve_boundary_keys(
        decisions.where("NOT settled"), min_documents
    )
    bitmaps = (
        decisions.where("settled")
        .unionByName(boundary_duplicates)
        .groupBy("doc_id", "n_lines")
        .agg(F.sort_array(F.collect_list("line_no")).alias("dropped"))
        .selectExpr(
            "doc_id", "n_lines", "size(dropped) AS n_dropped", f"{_KEPT_RUNS} AS keep"
        )
    )
    return materialize_for_join(bitmaps, "line-bitmaps")


def apply_bitmaps(docs: DataFrame, bitmaps: DataFrame) -> DataFrame:
    """Return each row of ``docs`` as the struct ``row``, with its ``kept_text`` and ``n_dropped``.

    A text without a bitmap is unchanged, even if null. A text with all lines dropped becomes empty.
    """
    kept_runs = "transform(keep, run -> slice(lines, run.first + 1, run.length))"
    # The single-element array binds the lines to a variable, so the text is split once, not per run.
    kept_lines = (
        f"transform(array(split(row.text, '\\n')), lines -> flatten({kept_runs}))[0]"
    )
    return (
        docs.select("doc_id", F.struct("*").alias("row"))
        .join(bitmaps, "doc_id", "left")
        .selectExpr(
            "row",
            f"if(keep IS NULL, row.text, array_join({kept_lines}, '\\n')) AS kept_text",
            "bigint(coalesce(n_dropped, 0)) AS n_dropped",
        )
    )


def _hash_lines(batches: Batches, min_chars: int) -> Batches:
    unpack_hash = struct.Struct("<qq").unpack_from

    def iter_occurrences() -> Iterator[tuple]:
        for chunk in iter_text_chunks(batches):
            for doc_id, text in zip(
                chunk["doc_id"].to_pylist(), to_utf8_bytes(chunk["text"]), strict=True
            ):
                lines = text.lower().split(b"\n")
                for line_no, key in enumerate(map(bytes.strip, lines)):
                    if len(key.decode(errors="replace")) >= min_chars:
                        yield *unpack_hash(sha256(key).digest()), doc_id, line_no, len(
                            lines
                        )

    return rows_to_batches(iter_occurrences(), _OCCURRENCE_SCHEMA)


def _find_duplicate_lines(
    occurrences: Iterable[tuple], min_documents: int
) -> Iterator[tuple]:
    """Stream a sorted partition and yield the lines to drop, buffering only a few documents' rows.

    The first and last keys may span partitions, so the lines from their first ``min_documents``
    documents are yielded with ``settled`` false. Lines from later documents are always dropped.
    """
    buffered_docs: list[list[tuple]] = []
    for key_index, (_, key_rows) in enumerate(groupby(occurrences, itemgetter(0, 1))):
        if key_index == 1:
            yield from ((*line, False) for line in chain(*buffered_docs))
        elif len(buffered_docs) == min_documents:
            yield from ((*line, True) for line in chain(*buffered_docs[1:]))
        by_document = map(itemgetter(1), groupby(key_rows, itemgetter(2)))
        buffered_docs = [list(lines) for lines in islice(by_document, min_documents)]
        yield from ((*line, True) for line in chain.from_iterable(by_document))
    yield from ((*line, False) for line in chain(*buffered_docs))


def _resolve_boundary_keys(boundary_rows: DataFrame, min_documents: int) -> DataFrame:
    """Find the lines to drop for keys at partition boundaries, using a few documents per partition."""
    key_window = Window.partitionBy(*_KEY_COLUMNS)
    return (
        boundary_rows.withColumn(
            "place", F.dense_rank().over(key_window.orderBy(F.desc("doc_id")))
        )
        .withColumn("holders", F.max("place").over(key_window))
        .where(f"place > 1 AND holders >= {int(min_documents)}")
        .select(boundary_rows.columns)
    )
