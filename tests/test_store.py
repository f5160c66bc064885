import re
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import lit

from afterbell import schemas
from afterbell.execution import run_in_parallel, new_scratch_path, get_shared_dir
from afterbell.files import Folder
from afterbell.jobs.research import publish_feature_panel
from afterbell.store.table import (
    ConcurrentWriteError,
    DuplicateKeyError,
    NoSuchTableError,
    Table,
)
from afterbell.store.warehouse import ARCHIVE, PRICES, Warehouse
from tests.builders import make_bars, day, make_df, corrupt_files, values
from tests.shuffles import planned_as_large, written_plans


def closes(spark, close_by_offset):
    rows = (
        {"ticker": "1000", "date": day(n), "close": close}
        for n, close in close_by_offset.items()
    )
    return make_df(spark, schemas.PRICES, rows)


@pytest.fixture
def table(spark, warehouse):
    warehouse[PRICES].replace(closes(spark, {-1: 1, 0: 2}))
    return warehouse[PRICES]


def test_unwritten_table_reads_as_empty(warehouse):
    assert schemas.assert_schema(
        warehouse[PRICES].read(), schemas.PRICES, "prices"
    ).isEmpty()


def test_upsert_replaces_whole_rows_and_is_idempotent(spark, table):
    for _ in range(2):
        assert table.upsert(closes(spark, {0: None, 1: 3})) == 2
        assert values(table.read(), "date", "close") == [
            (day(-1), 1),
            (day(0), None),
            (day(1), 3),
        ]


@pytest.fixture
def too_many_to_broadcast(spark, monkeypatch):
    monkeypatch.setattr("afterbell.store.table.MAX_BROADCAST_ROWS", 0)
    with planned_as_large(spark):
        yield


def test_large_upsert_shuffles_and_sorts_once(spark, table, too_many_to_broadcast):
    prior_year_dir, _ = table.folders()
    with written_plans() as plans:
        assert table.upsert(closes(spark, {0: None, 1: 3})) == 2
    assert (plans["prices"].count("Exchange"), plans["prices"].count("Sort [")) == (
        1,
        1,
    )
    assert values(table.read(), "date", "close") == [
        (day(-1), 1),
        (day(0), None),
        (day(1), 3),
    ]
    assert prior_year_dir in table.folders()


@pytest.mark.parametrize("spec", [PRICES, ARCHIVE], ids=lambda spec: spec.name)
def test_large_upsert_with_null_and_duplicate_keys(
    spark, warehouse, too_many_to_broadcast, spec
):
    def make_batch(close, *tickers):
        bar = {"source": "", "dataset": "prices", "date": day(0), "close": close}
        return make_df(
            spark, spec.schema, [bar | {"ticker": ticker} for ticker in tickers]
        )

    table = warehouse[spec]
    table.upsert(make_batch(1, None, "1000", "2000"))
    table.append(make_batch(2, "1000", "2000"))
    assert [table.upsert(make_batch(3, None, "1000")), table.upsert(make_batch(4))] == [
        2,
        0,
    ]
    with pytest.raises(DuplicateKeyError):
        table.upsert(make_batch(5, "1000", "1000"))
    actual = values(table.read(), "ticker", "close")
    assert actual == [(None, 1), (None, 3), ("1000", 3), ("2000", 1), ("2000", 2)]


def test_large_upsert_distributes_single_month_across_tasks(
    spark, warehouse, too_many_to_broadcast
):
    month_bars = [
        bar for ticker in range(1000, 1010) for bar in make_bars(range(20), str(ticker))
    ]
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    try:
        warehouse[PRICES].upsert(make_df(spark, schemas.PRICES, month_bars))
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    (partition_dir,) = warehouse[PRICES].folders()
    assert len(list(Path(partition_dir).glob("*.parquet"))) > 1


def test_upsert_rewrites_only_affected_partitions(spark, table):
    prior_year_dir, current_year_dir = table.folders()
    assert table.upsert(closes(spark, {})) == 0
    assert table.folders() == [prior_year_dir, current_year_dir]
    table.upsert(closes(spark, {1: 3}))
    assert prior_year_dir in table.folders()
    assert current_year_dir not in table.folders()


def test_daily_upsert_rewrites_one_month_and_range_read_prunes_partitions(
    spark, table, capsys
):
    table.upsert(closes(spark, {31: 3, 60: 4}))
    dirs_before = set(table.folders())
    table.upsert(closes(spark, {32: 5}))
    (rewritten_dir,) = set(table.folders()) - dirs_before
    assert rewritten_dir.endswith("/year=2024/month=2024-02-01")

    for other_dir in set(table.folders()) - {rewritten_dir}:
        corrupt_files(Path(other_dir), "*.parquet")
    february_df = table.read_days(day(32), day(59))
    assert values(february_df, "close") == [5]
    assert table.last_date(day(59)) == day(32)
    february_df.explain("formatted")
    assert re.search(
        r"PartitionFilters: \[.*month.* >= 2024-02-01", capsys.readouterr().out
    )


def test_last_date_searches_across_month_partitions(spark, table):
    table.upsert(closes(spark, {70: 3}))
    actual = [table.last_date(as_of) for as_of in (None, day(69), day(-1), day(-2))]
    assert actual == [day(70), day(0), day(-1), None]


def test_published_table_is_readable_by_name(spark, warehouse):
    warehouse[PRICES].replace(closes(spark, {-1: 1, 0: 2}))
    for _ in range(2):
        published_df = publish_feature_panel(warehouse)
    actual_df = Warehouse(spark, warehouse.root.path).read("feature_panel")
    assert (actual_df.dtypes, values(actual_df, "close")) == (
        published_df.dtypes,
        [1, 2],
    )
    with pytest.raises(NoSuchTableError):
        warehouse.read("tea_leaves")


def test_read_snapshot_is_isolated_from_later_write(spark, table):
    snapshot_df = table.read()
    table.replace(closes(spark, {}))
    assert values(snapshot_df, "close") == [1, 2]
    assert table.read().isEmpty()


def test_upsert_rejects_duplicate_keys_and_schema_mismatch(spark, table):
    updates_df = closes(spark, {5: 9})
    with pytest.raises(DuplicateKeyError):
        table.upsert(updates_df.union(updates_df))
    with pytest.raises(schemas.SchemaError):
        table.upsert(updates_df.withColumn("volume", lit(1.5)))
    assert values(table.read(), "close") == [1, 2]


def test_write_interrupted_before_commit_leaves_table_unchanged(
    spark, table, monkeypatch
):
    def raise_interrupt(*_):
        raise KeyboardInterrupt

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(Folder, "move", raise_interrupt)
        table.upsert(closes(spark, {-1: 7, 0: 8}))
    assert values(table.read(), "close") == [1, 2]
    table.upsert(closes(spark, {0: 9}))
    assert values(table.read(), "close") == [1, 9]


def test_concurrent_write_conflict_fails_slower_writer_without_data_loss(
    spark, table, monkeypatch
):
    def upsert_during_compaction(existing_df):
        table.upsert(closes(spark, {1: 3}))
        return existing_df

    monkeypatch.setattr("afterbell.store.table._FOLDERS_PER_PILE", 1)
    with pytest.raises(ConcurrentWriteError):
        table.compact(upsert_during_compaction)
    assert values(table.read(), "close") == [1, 2, 3]


def test_append_new_skips_existing_keys_and_compacts_folders(spark, table, monkeypatch):
    monkeypatch.setattr("afterbell.store.table._FOLDERS_PER_PILE", 2)
    table.append_new(closes(spark, {0: 8, 1: 3}))
    assert len(table.folders()) == 3
    table.append_new(closes(spark, {1: 9, 2: 4}))
    assert len(table.folders()) == 3
    table.compact()
    assert len(table.folders()) == 2
    assert values(table.read(), "close") == [1, 2, 3, 4]


@pytest.mark.parametrize("write", [Table.upsert, Table.append_new])
def test_first_write_persists_seed_data(spark, tmp_path, write):
    seeded_table = Table(
        spark, str(tmp_path), PRICES, seed=lambda: closes(spark, {-1: 1})
    )
    write(seeded_table, closes(spark, {0: 2}))
    assert values(Table(spark, str(tmp_path), PRICES).read(), "close") == [1, 2]


def test_arbitrary_string_partition_values_round_trip(spark, warehouse):
    sources = sorted(["", "007", "a/b=c%20 *", "{x}", "Zé"])
    table = warehouse[ARCHIVE]
    for close in (1, 2):
        key = {"dataset": "prices", "ticker": "1000", "date": day(0)}
        rows = [{"source": source, "close": close, **key} for source in sources]
        table.upsert(make_df(spark, schemas.ARCHIVE, rows))
    assert values(table.read(), "source", "close") == [
        (source, 2) for source in sources
    ]
    assert any(
        path.endswith("/source=007/dataset=prices/year=2024")
        for path in table.folders()
    )


def test_scratch_path_is_under_configured_checkpoint_dir(spark):
    assert new_scratch_path(spark, "job").startswith(
        spark.conf.get("spark.checkpoint.dir")
    )


def test_shared_dir_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(SimpleNamespace(sparkContext=context, conf={}))


def test_run_in_parallel_waits_for_all_actions_before_raising(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        run_in_parallel(
            spark, [lambda: 1 / 0, lambda: results.append(spark.range(3).count())]
        )
    assert results == [3]
