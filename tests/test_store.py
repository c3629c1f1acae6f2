from pathlib import Path
from unittest import mock

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count, isnull, lit

from tests.helpers import row_multiset, make_df, collect_rows
from tillbeat.concurrency import run_concurrently
from tillbeat.operators.merging import add_to_totals, append_revisions, upsert
from tillbeat.sources import scratch
from tillbeat.sources.layouts import LONG, STRING, build_schema
from tillbeat.sources.store import Store, Table, by_id, by_month

COUNTS = Table("counts", build_schema(month_key=STRING, n=LONG), by_month())
NUMBERS = Table("numbers", build_schema(id=LONG))


def make_counts_df(spark, *rows):
    return make_df(spark, rows, COUNTS.schema)


def test_writes_become_visible_atomically_on_commit(spark, output_dir):
    store = Store(spark, output_dir)
    store.replace(COUNTS, make_counts_df(spark, ("202101", 1)))
    store.append(NUMBERS, spark.range(2))
    assert store.read(NUMBERS).count() == 2
    assert Store(spark, output_dir).listing() == {}

    store.commit(note="done")
    reader = Store(spark, output_dir)
    assert (
        reader.read(COUNTS).count(),
        reader.read(NUMBERS).count(),
        reader.marks,
    ) == (1, 2, {"note": "done"})


def test_reader_keeps_snapshot_when_table_is_replaced(spark, output_dir):
    store = Store(spark, output_dir)
    store.replace(NUMBERS, spark.range(2))
    store.commit()
    snapshot_df = store.read(NUMBERS)
    snapshot_dirs = store.folders(NUMBERS)
    store.replace(NUMBERS, spark.range(5))
    store.commit()
    assert (snapshot_df.count(), store.read(NUMBERS).count()) == (2, 5)
    assert store.superseded() == snapshot_dirs


def test_malformed_month_keys_round_trip(spark, output_dir):
    rows = [
        (key, 1) for key in (None, "", "202101", "000000", "03/0/2", "é=%", "other")
    ]
    store = Store(spark, output_dir)
    store.replace(COUNTS, make_counts_df(spark, *rows))
    assert row_multiset(store.read(COUNTS)) == row_multiset(rows)
    assert [Path(path).name for path in store.folders(COUNTS)] == [
        "month=000000",
        "month=202101",
        "month=other",
    ]


def test_conflicting_commit_fails_for_second_writer(spark, output_dir):
    first_writer = Store(spark, output_dir)
    second_writer = Store(spark, output_dir)
    first_writer.commit(writer=1)
    with pytest.raises(FileExistsError):
        second_writer.commit(writer=2)
    assert Store(spark, output_dir).marks == {"writer": 1}


def test_store_opens_at_latest_version(spark, output_dir):
    for commit_count in range(20):
        store = Store(spark, output_dir)
        assert store.version == commit_count
        store.commit()


def test_read_in_order_preserves_sort_order(spark, output_dir):
    store = Store(spark, output_dir)
    store.replace(NUMBERS, spark.range(5000, 0, -1, numPartitions=23))
    assert collect_rows(store.read_in_order(NUMBERS)) == [
        (n,) for n in range(5000, 0, -1)
    ]


@pytest.mark.parametrize(
    "table", [COUNTS, Table("plain", COUNTS.schema)], ids=["by month", "whole"]
)
def test_repeated_appends_are_compacted(spark, output_dir, table):
    store = Store(spark, output_dir)
    store.append(table, make_counts_df(spark, ("202102", 9)))
    with mock.patch("tillbeat.sources.store.MAX_FOLDERS_PER_PARTITION", 2):
        for n in range(5):
            assert collect_rows(
                store.append(table, make_counts_df(spark, ("202101", n)))
            ) == [("202101", n)]
    assert len(store.folders(table)) == 2
    assert row_multiset(store.read(table)) == row_multiset(
        [("202102", 9), *[("202101", n) for n in range(5)]]
    )


@mock.patch("tillbeat.sources.store.MAX_FOLDERS_PER_PARTITION", 2)
def test_revisions_are_compacted_separately_until_larger_than_base_table(
    spark, output_dir
):
    table = Table(
        "revised", build_schema(id=LONG, n=LONG), by_id("id"), revised_by="id"
    )
    store = Store(spark, output_dir)
    store.replace(table, spark.range(20_000).withColumn("n", lit(0)))
    (base_dir,) = store.folders(table)
    for rows in (
        [(1, 5), (1, 6), (2, None)],
        [(1, 7), (3, None)],
        [(2, 8), (-1, None)],
    ):
        append_revisions(
            store, table, make_df(spark, rows, table.schema), removed=isnull("n")
        )
    assert sorted(collect_rows(store.read(table).filter("id < 4"))) == [
        (0, 0),
        (1, 7),
        (2, 8),
    ] and base_dir in store.folders(table)
    store.append(table, spark.range(4, 30_000).withColumn("n", lit(1)))
    assert (
        store.read(table).agg(count("*"), F.sum("n")).first() == (29_999, 30_011)
        and len(store.folders(table, ["0"])) == 1
    )


def test_upsert_matches_null_keys_and_leaves_other_partitions_unchanged(
    spark, output_dir
):
    store = Store(spark, output_dir)
    store.replace(COUNTS, make_counts_df(spark, ("202101", 1), (None, 2), ("", 3)))
    january_dirs = store.folders(COUNTS, ["202101"])
    other_dirs = store.folders(COUNTS, ["other"])
    upsert(
        store, COUNTS, make_counts_df(spark, (None, 9), ("202102", 4)), ["month_key"]
    )
    assert row_multiset(store.read(COUNTS)) == row_multiset(
        [("202101", 1), (None, 9), ("", 3), ("202102", 4)]
    )
    assert store.folders(COUNTS, ["202101"]) == january_dirs
    assert store.superseded() == other_dirs


def test_partition_is_emptied_when_totals_reach_zero(spark, output_dir):
    store = Store(spark, output_dir)
    store.replace(COUNTS, make_counts_df(spark, ("202101", 1), ("202102", 2)))
    add_to_totals(
        store,
        COUNTS,
        make_counts_df(spark, ("202101", -1), ("202102", 1)),
        ["month_key"],
        "n",
    )
    assert collect_rows(store.read(COUNTS)) == [("202102", 3)]


def test_cleanup_removes_only_scratch_dirs_created_inside_context(spark):
    def get_scratch_dir(df):
        return Path(df.inputFiles()[0].removeprefix("file:")).parent

    outer_dir = get_scratch_dir(scratch.materialize(spark.range(1)))
    with scratch.cleaned_up():
        inner_dir = get_scratch_dir(scratch.materialize(spark.range(1)))
        (thread_dir,) = run_concurrently(
            spark, lambda: get_scratch_dir(scratch.materialize(spark.range(1)))
        )
        assert inner_dir.exists() and thread_dir.exists()
    assert outer_dir.exists() and not inner_dir.exists() and not thread_dir.exists()


def test_working_tables_are_deleted_on_discard_or_exit_unless_kept(spark):
    with scratch.WorkingTables() as working_tables:
        dfs = [working_tables.store(spark.range(1)) for _ in range(3)]
        files = [Path(df.inputFiles()[0].removeprefix("file:")) for df in dfs]
        working_tables.discard(dfs[0], spark.range(1))
        working_tables.keep(dfs[2])
        assert [file.exists() for file in files] == [False, True, True]
    assert [file.exists() for file in files] == [False, False, True]


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    cluster_session = mock.Mock(
        **{
            "sparkContext.master": "yarn",
            "sparkContext.getCheckpointDir.return_value": None,
        }
    )
    cluster_session.conf = {"spark.checkpoint.dir": "hdfs:///shared"}
    assert scratch.new_scratch_path(cluster_session, "step").startswith(
        "hdfs:///shared/"
    )
    cluster_session.conf = {}
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.new_scratch_path(cluster_session, "step")
