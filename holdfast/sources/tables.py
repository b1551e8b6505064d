"""Tables backed by plain Parquet, with writes that are safe to retry after a job failure.

Every write is staged in a hidden directory and committed by an atomic rename. Committed files are
never modified or deleted, so a job can read the table it is writing, and the inputs of a running
query remain valid.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Collection, Mapping, Sequence
from contextlib import AbstractContextManager
from datetime import date, datetime
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdfast.functions.times import timestamp_literal, utc_now, in_time_range
from holdfast.operators.quality import conform_to_schema
from holdfast.operators.relational import first_per_key, union_by_name
from holdfast.schemas import TableSpec
from holdfast.sources.folders import Folder

BUCKETS_SETTING = "spark.holdfast.table.buckets"

# High-water marks: the number of batches each writer has committed to a table.
BatchMarkers = Mapping[str, int]


def format_batch_name(writer: str, batch_id: int) -> str:
    """Format a batch name. A writer's batch IDs must increase but need not be contiguous."""
    return f"{writer}@{batch_id}"


class Snapshots:
    """Versioned snapshots of a directory. The highest version is the current one."""

    def __init__(self, folder: Folder) -> None:
        self.folder = folder

    def versions(self) -> list[Folder]:
        """Return all versions, oldest first."""
        return [
            self.folder / f"version={version}"
            for version in self.folder.labels("version")
        ]

    def exists(self) -> bool:
        """Return whether any version has been committed."""
        return bool(self.versions())

    def current(self) -> Folder:
        """Return the latest version."""
        versions = self.versions()
        if not versions:
            raise FileNotFoundError(f"nothing has been published in {self.folder.path}")
        return versions[-1]

    def publishing(self) -> AbstractContextManager[Folder]:
        """Yield a staging directory that is committed as the next version on success."""
        next_version = max(map(int, self.folder.labels("version")), default=0) + 1
        return (self.folder / f"version={next_version:09d}").publishing()


class _BatchedTable:
    """Base class for tables that commit named batches atomically and idempotently.

    A batch is named ``writer``, or by ``format_batch_name`` if the writer has several. Each
    writer's batches are stored under contiguous sequence numbers, so one high-water mark per writer
    identifies all committed batches without listing them. A *version* holds the compacted rows of
    the batches up to its high-water marks.
    """

    def __init__(self, folder: Folder, spec: TableSpec) -> None:
        self.folder = folder
        self.spec = spec
        self._versions = Snapshots(folder / "_compacted")

    def marks(self) -> BatchMarkers:
        """Return the number of batches each writer has committed."""
        return _batch_counts(self._reached(self._compacted()))

    def has(self, batch: str) -> bool:
        """Return whether this batch, or a later one from the same writer, has been committed."""
        writer, batch_id = _parse_batch_name(batch)
        return batch_id <= self.last_number(writer)

    def last_number(self, writer: str) -> int:
        """Return the writer's latest batch ID, or -1 if it has none."""
        return self._mark(writer, self._compacted())[1]

    def _store(self, batch: str, write_fn: Callable[[Folder], None]) -> bool:
        writer, batch_id = _parse_batch_name(batch)
        count, last_batch_id = self._mark(writer, self._compacted())
        if batch_id <= last_batch_id:
            return False
        with self._batch(writer, count + 1).publishing() as staging:
            write_fn(staging)
            staging.write_note("batch", {"number": batch_id})
        return True

    def _mark(
        self, writer: str, compacted_marks: Mapping[str, list[int]]
    ) -> tuple[int, int]:
        """Find a writer's batch count and last batch ID, probing forward from the compacted one."""
        compacted_count, last_batch_id = compacted_marks.get(writer, (0, -1))
        count, step = compacted_count, 1
        while step:
            if self._batch(writer, count + step).exists():
                count, step = count + step, 2 * step
            else:
                step //= 2
        if count > compacted_count:
            last_batch_id = self._batch(writer, count).read_note("batch")["number"]
        return count, last_batch_id

    def _reached(
        self, compacted_marks: Mapping[str, list[int]]
    ) -> dict[str, tuple[int, int]]:
        writers = sorted({*compacted_marks, *self.folder.labels("writer")})
        return {writer: self._mark(writer, compacted_marks) for writer in writers}

    def _compacted(
        self, versions: Sequence[Folder] | None = None
    ) -> dict[str, list[int]]:
        """Return each writer's batch count and last batch ID as of the latest version."""
        versions = self._versions.versions() if versions is None else versions
        return versions[-1].read_note("marks") if versions else {}

    def _loose(
        self, versions: Sequence[Folder]
    ) -> tuple[list[Folder], dict[str, tuple[int, int]]]:
        """Return the batches not compacted into ``versions`` and the current high-water marks."""
        compacted_marks = self._compacted(versions)
        marks = self._reached(compacted_marks)
        return (
            self._between(_batch_counts(compacted_marks), _batch_counts(marks)),
            marks,
        )

    def _between(
        self, start_marks: BatchMarkers, end_marks: BatchMarkers
    ) -> list[Folder]:
        return [
            self._batch(writer, index + 1)
            for writer, count in end_marks.items()
            for index in range(start_marks.get(writer, 0), count)
        ]

    def _batch(self, writer: str, sequence_number: int) -> Folder:
        return self.folder / f"writer={writer}" / f"batch={sequence_number:09d}"


class AppendTable(_BatchedTable):
    """An append-only table.

    Tables with an event time are partitioned by the table's period, so trailing-window queries can
    prune old partitions while batches with late data still produce few files. Compaction then
    clusters the rows by day.
    """

    def __init__(self, folder: Folder, spec: TableSpec) -> None:
        super().__init__(folder, spec)
        self._attachment = folder / "_attached"
        self._layout = spec.ddl + (", period date" if spec.event_time else "")

    def attach(self, path: str) -> None:
        """Register external Parquet data as part of the table without copying or modifying it."""
        source = Folder(self.folder.spark, path)
        if not source.exists():
            raise FileNotFoundError(f"there is no data to attach at {path}")
        path = source.absolute().path
        if not self._attachment.exists():
            with self._attachment.publishing() as staging:
                staging.write_note("source", {"path": path})
        elif self._attachment.read_note("source")["path"] != path:
            raise ValueError(f"{self.spec.name} already has other data attached")

    def append(
        self, df: DataFrame, batch: str, written_at: datetime | None = None
    ) -> bool:
        """Append ``df`` by column name unless the batch is a replay. Return True if written."""
        df = conform_to_schema(df, self.spec, written_at or utc_now())
        return self._store(batch, partial(self._write, df))

    def compact(self) -> int:
        """Compact new batches into larger files and return the number of batches compacted.

        Subsequent reads use the compacted files. The original batches are retained for change
        feeds and for queries that are already running.
        """
        commit_context = self._versions.publishing()
        uncompacted, marks = self._loose(self._versions.versions())
        if not uncompacted:
            return 0
        df = self._scan(self.folder, uncompacted)
        if time_col := self.spec.event_time:
            df = (
                df.withColumn("day", F.to_date(time_col))
                .hint("rebalance", "day")
                .drop("day")
            )
        else:
            df = df.hint("rebalance")
        with commit_context as staging:
            self._write(df, staging)
            staging.write_note("marks", marks)
        return len(uncompacted)

    def read(
        self, since: datetime | None = None, until: datetime | None = None
    ) -> DataFrame:
        """Read the table, optionally filtered to ``[since, until)`` if it has an event time."""
        if not self.spec.event_time:
            return self.contents()[0]
        predicate = F.lit(True)
        if since:
            predicate &= F.col("period") >= self._period(timestamp_literal(since))
        if until:
            predicate &= F.col("period") <= self._period(timestamp_literal(until))
        return self.contents(predicate)[0].where(
            in_time_range(self.spec.event_time, since, until)
        )

    def read_days(self, days: Collection[date]) -> DataFrame:
        """Read the rows whose event time falls on ``days``, pruning all other partitions."""
        date_literals = [F.expr(f"DATE '{day}'") for day in days]
        df, _ = self.contents(
            F.col("period").isin(list(map(self._period, date_literals)))
        )
        return df.where(F.to_date(self.spec.event_time).isin(date_literals))

    def contents(
        self, partition_filter: Column | None = None
    ) -> tuple[DataFrame, BatchMarkers]:
        """Return the rows, with optional partition pruning, and the high-water marks read up to."""
        versions = self._versions.versions()
        uncompacted, marks = self._loose(versions)
        dfs = []
        if self._attachment.exists():
            source_path = self._attachment.read_note("source")["path"]
            dfs.append(
                self.folder.spark.read.schema(self.spec.ddl).parquet(source_path)
            )
        if versions:
            dfs.append(self._scan(self._versions.folder, versions, partition_filter))
        if uncompacted or not dfs:
            dfs.append(self._scan(self.folder, uncompacted, partition_filter))
        return union_by_name(dfs), _batch_counts(marks)

    def added(self, start_marks: BatchMarkers, end_marks: BatchMarkers) -> DataFrame:
        """Return the rows appended after ``start_marks``, up to and including ``end_marks``."""
        return self._scan(self.folder, self._between(start_marks, end_marks))

    def stream(self) -> DataFrame:
        """Read appended rows as a stream, excluding attached external data."""
        self.folder.create()
        reader = self.folder.spark.readStream.schema(
            f"writer string, batch int, {self._layout}"
        )
        return reader.parquet(self.folder.path).selectExpr(*self.spec.columns)

    def _period(self, time_col: Column | str) -> Column:
        day = F.to_date(time_col)
        return day if self.spec.period == "day" else F.trunc(day, self.spec.period)

    def _write(self, df: DataFrame, target: Folder) -> None:
        writer = df.write
        if time_col := self.spec.event_time:
            writer = df.withColumn("period", self._period(time_col)).write.partitionBy(
                "period"
            )
        writer.mode("append").parquet(target.path)

    def _scan(
        self,
        base_dir: Folder,
        folders: Sequence[Folder],
        predicate: Column | None = None,
    ) -> DataFrame:
        df = base_dir.scan(self._layout, folders, partitioned=True)
        return (df if predicate is None else df.where(predicate)).selectExpr(
            *self.spec.columns
        )


class KeyedTable(_BatchedTable):
    """A merge-on-read table with one row per key. Supports upserts from one job at a time.

    An upsert writes only its own rows, which are merged with the base snapshot at read time until
    ``compact`` rewrites the base. The base is hash-partitioned on the first column. The bucket
    count is read from ``BUCKETS_SETTING`` at write time and defaults to the number of cores.
    """

    def __init__(self, folder: Folder, spec: TableSpec) -> None:
        super().__init__(folder, spec)
        self.keys = spec.composite_key or (spec.key,)

    def exists(self) -> bool:
        """Return whether a base snapshot has been written."""
        return self._versions.exists()

    def replace(self, df: DataFrame, batch: str = "base") -> None:
        """Overwrite the table with ``df`` (one row per key) and record the batch as committed."""
        marks, (writer, batch_id) = self._reached(self._compacted()), _parse_batch_name(
            batch
        )
        marks[writer] = _batch_counts(marks).get(writer, 0), batch_id
        self._write_base(conform_to_schema(df, self.spec, utc_now()), marks)

    def upsert(self, df: DataFrame, batch: str) -> bool:
        """Upsert ``df`` (one row per key) unless the batch is a replay. Return True if written."""
        commit_sequence = F.lit(sum(self.marks().values())).cast("long")
        df = conform_to_schema(df, self.spec, utc_now()).withColumn(
            "turn", commit_sequence
        )
        return self._store(
            batch, lambda target: df.write.mode("append").parquet(target.path)
        )

    def compact(self) -> int:
        """Merge pending upserts into a new base snapshot and return the number of batches."""
        base_dirs = self._versions.versions()[-1:]
        upserts, marks = self._loose(base_dirs)
        if upserts:
            self._write_base(self._overlaid(base_dirs, upserts), marks)
        return len(upserts)

    def read(self, only: DataFrame | None = None) -> DataFrame:
        """Read the table, optionally filtered to rows that match ``only`` on the first column.

        With ``only``, unneeded buckets are pruned and rows are filtered before any shuffle.
        """
        base_dirs = self._versions.versions()[-1:]
        return self._overlaid(base_dirs, self._loose(base_dirs)[0], only)

    def _overlaid(
        self,
        base_dirs: Sequence[Folder],
        upserts: Sequence[Folder],
        only: DataFrame | None = None,
    ) -> DataFrame:
        if only is not None and base_dirs:
            bucket_ids = only.select(
                self._bucket(base_dirs[0].read_note("layout")["buckets"])
            ).distinct()
            buckets = (
                base_dirs[0] / f"bucket={index}" for (index,) in bucket_ids.collect()
            )
            base_dirs = [bucket for bucket in buckets if bucket.exists()]
        base = self.folder.scan(self.spec.ddl, base_dirs).selectExpr(*self.spec.columns)
        changes = self.folder.scan(f"{self.spec.ddl}, turn bigint", upserts)
        if only is not None:
            keys_df = only.select(self.spec.key).distinct()
            base, changes = (
                _null_safe_join(df, keys_df, "left_semi") for df in (base, changes)
            )
        if not upserts:
            return base
        latest = first_per_key(changes, self.keys, [F.desc("turn")]).drop("turn")
        return _null_safe_join(
            base, changes.select(*self.keys), "left_anti"
        ).unionByName(latest)

    def _write_base(self, df: DataFrame, marks: Mapping[str, tuple[int, int]]) -> None:
        cores = df.sparkSession.sparkContext.defaultParallelism
        num_buckets = int(df.sparkSession.conf.get(BUCKETS_SETTING, str(cores)))
        bucketed_df = df.withColumn("bucket", self._bucket(num_buckets)).hint(
            "rebalance", "bucket"
        )
        with self._versions.publishing() as staging:
            bucketed_df.write.partitionBy("bucket").mode("append").parquet(staging.path)
            staging.write_note("layout", {"buckets": num_buckets})
            staging.write_note("marks", marks)

    def _bucket(self, num_buckets: int) -> Column:
        return F.pmod(
            F.xxhash64(F.col(self.spec.key).cast(self.spec.fields[0].type)), num_buckets
        )


class DailyTable:
    """A table partitioned by its first column, a date, that supports partition overwrites."""

    def __init__(self, folder: Folder, spec: TableSpec) -> None:
        self.spec = spec
        self._snapshots = Snapshots(folder)

    def replace_days(self, df: DataFrame, days: Sequence[date]) -> None:
        """Overwrite the partitions for ``days`` with ``df``, leaving all others unchanged."""
        with self._snapshots.publishing() as staging:
            daily_df = conform_to_schema(df, self.spec, utc_now()).hint(
                "rebalance", self.spec.key
            )
            daily_df.write.partitionBy(self.spec.key).mode("append").parquet(
                staging.path
            )
            staging.write_note("run", {"days": [day.isoformat() for day in days]})

    def read(self) -> DataFrame:
        """Read the latest version of each daily partition."""
        latest_partitions = {
            day: version / f"{self.spec.key}={day}"
            for version in self._snapshots.versions()
            for day in version.read_note("run")["days"]
        }
        folders = [folder for folder in latest_partitions.values() if folder.exists()]
        df = self._snapshots.folder.scan(self.spec.ddl, folders, partitioned=True)
        return df.selectExpr(*self.spec.columns)


def _null_safe_join(df: DataFrame, keys_df: DataFrame, how: str) -> DataFrame:
    """Join on all columns of ``keys_df`` using null-safe equality."""
    aliased_keys = keys_df.selectExpr(*(f"{key} AS _{key}" for key in keys_df.columns))
    return df.join(
        aliased_keys, [F.expr(f"{key} <=> _{key}") for key in keys_df.columns], how
    )


def _batch_counts(marks: Mapping[str, Sequence[int]]) -> BatchMarkers:
    return {writer: count for writer, (count, _) in marks.items() if count}


def _parse_batch_name(batch: str) -> tuple[str, int]:
    if not (match := re.fullmatch(r"([A-Za-z0-9_.-]+)(?:@([0-9]+))?", batch)):
        raise ValueError(
            f"a batch name may hold letters, digits, _, . and - only: {batch!r}"
        )
    return match[1], int(match[2] or 0)
