"""Build, refresh and read the persisted search index over error logs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdfast.bank import IS_ERROR
from holdfast.operators.search import Index, code_postings
from holdfast.schemas import LOGS, TableSpec
from holdfast.sources.folders import Folder
from holdfast.sources.tables import BatchMarkers, Snapshots
from holdfast.sources.warehouse import Warehouse

DOCUMENTS = LOGS.extended("documents")
POSTINGS = TableSpec.of(
    "postings",
    term="string",
    error_code="string",
    doc_length="int",
    documents="bigint",
    term_count="int",
)


class SearchIndex:
    """An inverted index of a warehouse's logs, stored as segments that each cover a set of batches.

    A segment stores documents, postings, and document and term counts. All statistics are additive
    across segments, so a refresh appends a segment without rewriting existing ones. Segments and
    rebuilds are published atomically: an interrupted write leaves the index unchanged.
    """

    def __init__(self, warehouse: Warehouse) -> None:
        self._logs = warehouse.table(LOGS)
        self._builds = Snapshots(warehouse.folder / "search_index")

    def build(self) -> Index:
        """Index all logs, replacing any existing index."""
        logs, marks = self._logs.contents()
        with self._builds.publishing() as staging:
            _add_segment(Snapshots(staging), logs, marks)
        return self.read()

    def refresh(self) -> Index:
        """Incrementally index log batches not yet covered by a segment. Intended to run hourly."""
        if not self._builds.exists():
            return self.build()
        indexed_marks = self.segments()[-1].read_note("segment")["marks"]
        marks = self._logs.marks()
        if marks != indexed_marks:
            segments = Snapshots(self._builds.current())
            _add_segment(segments, self._logs.added(indexed_marks, marks), marks)
        return self.read()

    def segments(self) -> list[Folder]:
        """Return the current index's segments, starting with the one from its full build."""
        return Snapshots(self._builds.current()).versions()

    def read(self, segments: Sequence[Folder] | None = None) -> Index:
        """Read the full index, or only the given segments."""
        segments = self.segments() if segments is None else segments
        segment_metadata = [segment.read_note("segment") for segment in segments]
        document_count, term_count = (
            sum(meta[key] for meta in segment_metadata)
            for key in ("documents", "terms")
        )
        tables = (
            self._builds.folder.scan(
                spec.ddl, [segment / spec.name for segment in segments]
            )
            for spec in (DOCUMENTS, POSTINGS)
        )
        return Index(
            *tables, document_count, term_count / document_count if term_count else 1.0
        )


def _add_segment(segments: Snapshots, logs: DataFrame, marks: BatchMarkers) -> None:
    with segments.publishing() as staging:
        # Cluster by error code and timestamp so searches can skip non-matching files and pages.
        clustered_df = logs.where(IS_ERROR).hint("rebalance", "error_code")
        clustered_df = clustered_df.sortWithinPartitions(
            "error_code", "event_timestamp"
        )
        documents = (staging / DOCUMENTS.name).store(clustered_df)
        postings = (staging / POSTINGS.name).store(code_postings(documents))
        term_count = postings.agg(
            F.expr("coalesce(sum(documents * term_count), 0)")
        ).first()[0]
        metadata = {"documents": documents.count(), "terms": term_count, "marks": marks}
        staging.write_note("segment", metadata)
