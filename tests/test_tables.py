"""Tests that table writes are atomic and idempotent, and leave no partial output on failure."""

from __future__ import annotations

from datetime import date, datetime
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from holdfast.schemas import ACCOUNTS, CUSTOMERS, TRANSACTIONS, TableSpec
from holdfast.session import shared_path
from holdfast.sources.folders import Folder, scratch_folder
from holdfast.sources.tables import (
    AppendTable,
    DailyTable,
    KeyedTable,
    Snapshots,
    format_batch_name,
)
from holdfast.sources.warehouse import Warehouse
from tests.support import (
    AS_OF,
    DAY,
    SimulatedCrash,
    account,
    assert_results_equal,
    customer,
    expire_batches,
    make_df,
    physical_plan,
    posting,
    settings,
    values,
)

PAIRS = TableSpec.of("pairs", key="string", value="int")
DAYS = TableSpec.of("days", day="date", value="int")


def make_pairs_df(spark, pairs):
    return make_df(
        spark, PAIRS, [{"key": key, "value": value} for key, value in pairs.items()]
    )


def test_append_matches_columns_by_name_and_defaults_missing_columns(spark, warehouse):
    accounts = warehouse.table(ACCOUNTS)
    customers = warehouse.table(CUSTOMERS)
    df = make_df(spark, ACCOUNTS, [account()])
    accounts.append(df.select(*reversed(df.columns)), "null-status")
    accounts.append(df.drop("account_status"), "no-status")
    customers.append(
        make_df(spark, CUSTOMERS, [customer()]).drop("created_at"), "undated", AS_OF
    )
    assert values(accounts.read(), "account_id", "account_status") == [
        ("A1", "ACTIVE"),
        ("A1", None),
    ]
    assert values(customers.read(), "created_at") == [AS_OF]


def test_append_casts_values_to_schema_types(spark, warehouse):
    table = warehouse.table(ACCOUNTS)
    table.append(
        spark.sql("SELECT 7 ACCOUNT_ID, 'C' customer_id, 3 available_balance"), "loose"
    )
    assert values(table.read(), "account_id", "available_balance") == [("7", 3.0)]


def test_append_rejects_schema_mismatch_and_invalid_batch_name(spark, warehouse):
    table = warehouse.table(ACCOUNTS)
    df = make_df(spark, ACCOUNTS, [account()])
    with pytest.raises(ValueError, match="no column colour"):
        table.append(df.withColumn("colour", F.lit("red")), "wide")
    with pytest.raises(ValueError, match="needs the column customer_id"):
        table.append(df.drop("customer_id"), "narrow")
    with pytest.raises(ValueError, match="batch name"):
        table.append(df, "../elsewhere")
    assert table.marks() == {}


def test_batch_replay_is_idempotent(spark, folder):
    table = AppendTable(folder, PAIRS)
    assert table.append(make_pairs_df(spark, {"a": 1}), "1")
    assert not table.append(make_pairs_df(spark, {"a": 2}), "1")
    start_offsets = table.marks()
    assert table.append(make_pairs_df(spark, {"a": 1}), "2024-01-31")
    assert values(table.read(), "value") == [1, 1]
    assert values(table.added(start_offsets, table.marks()), "value") == [1]


@pytest.mark.parametrize("store", [AppendTable.append, KeyedTable.upsert])
def test_batch_replay_is_detected_after_compaction_and_expiry(spark, folder, store):
    table = (AppendTable if store is AppendTable.append else KeyedTable)(folder, PAIRS)
    for batch_id in (3, 10, 11):
        assert store(
            table,
            make_pairs_df(spark, {str(batch_id): batch_id}),
            format_batch_name("feed", batch_id),
        )
    table.compact()
    expire_batches(folder)
    for batch_id, is_new in ((3, False), (11, False), (12, True), (12, False)):
        assert (
            store(
                table,
                make_pairs_df(spark, {str(batch_id): -1}),
                format_batch_name("feed", batch_id),
            )
            is is_new
        )
    assert values(table.read(), "value") == [-1, 3, 10, 11]
    assert table.marks() == {"feed": 4}


def test_batches_are_counted_without_full_listing(folder, monkeypatch):
    for sequence in range(1, 17_281):
        (batch_dir := Path(folder.path, "writer=feed", f"batch={sequence:09d}")).mkdir(
            parents=True
        )
    (batch_dir / "_batch.json").write_text('{"number": 20000}')
    exists_calls, original_exists = [], Folder.exists
    monkeypatch.setattr(
        Folder,
        "exists",
        lambda self: exists_calls.append(self) or original_exists(self),
    )
    assert AppendTable(folder, PAIRS).marks() == {"feed": 17_280}
    assert len(exists_calls) < 100


def test_failed_write_leaves_no_partial_output(spark, folder):
    table = AppendTable(folder, PAIRS)
    failing_df = spark.range(8).selectExpr(
        "if(id < 7, id, raise_error('made-up failure')) AS value"
    )
    with pytest.raises(Exception, match="made-up failure"):
        table.append(failing_df, "batch")
    assert [path for path in Path(folder.path).rglob("*") if path.is_file()] == []
    assert table.append(make_pairs_df(spark, {"a": 1}), "batch")


def test_first_commit_wins_with_concurrent_writers(folder):
    snapshots = Snapshots(folder)
    with pytest.raises(FileExistsError), snapshots.publishing() as slow_staging:
        slow_staging.write_note("writer", {"name": "slow"})
        with snapshots.publishing() as fast_staging:
            fast_staging.write_note("writer", {"name": "fast"})
    assert [version.read_note("writer") for version in snapshots.versions()] == [
        {"name": "fast"}
    ]


def test_snapshot_is_not_visible_until_committed(folder):
    snapshots = Snapshots(folder)
    with pytest.raises(SimulatedCrash), snapshots.publishing():
        assert not snapshots.exists()
        raise SimulatedCrash
    with pytest.raises(FileNotFoundError):
        snapshots.current()


def test_trailing_window_prunes_older_month_partitions(spark, warehouse):
    table = warehouse.table(TRANSACTIONS)
    rows = [posting(float(age), AS_OF - age * DAY) for age in (1, 10, 11, 90)]
    table.append(make_df(spark, TRANSACTIONS, rows), "history")
    recent_df = table.read(since=AS_OF - 10 * DAY)
    assert values(recent_df, "amount") == [1.0, 10.0]
    assert ">= 2024-01-01" in physical_plan(recent_df).partition("PartitionFilters")[2]


def test_compaction_merges_files_and_preserves_rows(spark, warehouse):
    table = warehouse.table(TRANSACTIONS)

    def append_batches(*amounts):
        for amount in amounts:
            rows = [posting(amount), posting(-amount, datetime(1969, 7, 20))]
            table.append(make_df(spark, TRANSACTIONS, rows), f"part-{amount}")

    append_batches(1.0, 2.0, 3.0)
    pre_compaction_df = table.read()
    assert (table.compact(), table.compact()) == (3, 0)
    assert len(table.read().inputFiles()) == 2
    append_batches(4.0, 5.0)
    assert table.compact() == 2
    append_batches(1.0, 6.0)
    assert values(table.read(since=AS_OF - 30 * DAY), "amount") == [
        1.0,
        2.0,
        3.0,
        4.0,
        5.0,
        6.0,
    ]
    assert (table.read().count(), pre_compaction_df.count()) == (12, 6)


def test_attached_data_is_read_in_place(spark, folder):
    source = folder / "source"
    table = AppendTable(folder / "table", PAIRS)
    source.store(make_pairs_df(spark, {"a": 1}))
    for _ in range(2):
        table.attach(source.path)
    table.append(make_pairs_df(spark, {"b": 2}), "later")
    assert values(table.read(), "value") == [1, 2]
    with pytest.raises(ValueError, match="other data attached"):
        table.attach(folder.path)


def test_latest_upsert_wins_before_and_after_compaction(spark, folder):
    table = KeyedTable(folder, PAIRS)
    expected = {"a": 0, "b": 0, None: 0}
    table.replace(make_pairs_df(spark, expected))
    changes = [{"a": 1, None: 1}, {"a": 2}, {"c": 3, "a": 3}, {"b": 4}, {"c": 5}]
    for batch_name, change in zip("zyxwv", changes, strict=True):
        assert table.upsert(make_pairs_df(spark, change), batch_name)
        if batch_name == "x":
            assert (table.compact(), table.compact()) == (3, 0)
        assert not table.upsert(make_pairs_df(spark, {"a": -1}), "z")
        expected |= change
        assert_results_equal(table.read(), make_pairs_df(spark, expected))
    lookup_keys_df = make_pairs_df(spark, {"a": 0, None: 0, "absent": 0})
    assert values(table.read(only=lookup_keys_df), "key", "value") == [
        ("a", 3),
        (None, 1),
    ]


def test_key_lookup_scans_only_matching_bucket(spark, folder):
    table = KeyedTable(folder, PAIRS)
    with settings(spark, {"spark.holdfast.table.buckets": "8"}):
        table.replace(make_pairs_df(spark, {str(i): i for i in range(2000)}))
    result_df = table.read(only=make_pairs_df(spark, {"7": 0}))
    assert values(result_df, "value") == [7]
    assert (len(result_df.inputFiles()), len(table.read().inputFiles())) == (1, 8)


def test_replace_days_overwrites_only_specified_partitions(spark, folder):
    table = DailyTable(folder, DAYS)
    days = [date(2024, 1, day) for day in (1, 2, 3)]
    table.replace_days(
        make_df(spark, DAYS, [{"day": day, "value": 1} for day in days]), days
    )
    table.replace_days(make_df(spark, DAYS, [{"day": days[1], "value": 2}]), days[1:])
    assert values(table.read(), "day", "value") == [(days[0], 1), (days[1], 2)]


def test_opening_missing_warehouse_fails_without_creating_it(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="no warehouse"):
        Warehouse.existing(spark, str(tmp_path / "typo"))
    assert list(tmp_path.iterdir()) == []


def test_scratch_folder_uses_session_checkpoint_dir(spark, tmp_path):
    conf_overrides = {
        "spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false",
        "spark.checkpoint.dir": str(tmp_path),
    }
    session = spark.newSession()
    shared_path(spark)
    for key, value in conf_overrides.items():
        session.conf.set(key, value)
    assert Path(scratch_folder(session, "test").path).parent == tmp_path


def test_shared_path_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_path(SimpleNamespace(sparkContext=context, conf={}))
