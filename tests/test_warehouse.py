"""Test that changes to warehouse tables are committed atomically."""

import os
import shutil
import time
from datetime import date, timedelta
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from tests.support import rows
from tillbook.changes.merging import distinct_folders, replace_by_key
from tillbook.operators.key_sets import KeySet
from tillbook.operators.relations import create_small_df
from tillbook.storage import files, scratch
from tillbook.storage.warehouse import FOLDER_COLUMN, ConcurrentWriteError, Warehouse


@pytest.fixture
def frame(spark):
    return lambda *records: create_small_df(
        spark, records, "id string, value int"
    ).coalesce(1)


def test_readers_see_only_committed_transactions(spark, warehouse, frame):
    warehouse.store("one", frame(("old", 1)))
    old_snapshot = warehouse.snapshot()
    with warehouse.transaction() as txn:
        txn.replace_all({"one": frame(("new", 1)), "two": frame(("new", 2))})
        assert rows(txn["one"]) == [("new", 1)]
        assert rows(warehouse["one"]) == [("old", 1)]
        assert "two" not in warehouse
    reopened = Warehouse(spark, warehouse.root)
    assert rows(reopened["one"].union(reopened["two"])) == [("new", 1), ("new", 2)]
    assert rows(old_snapshot["one"]) == [("old", 1)]


def test_failed_transaction_leaves_only_an_unused_folder(warehouse, frame):
    warehouse.store("table", frame(("old", 1)))
    with pytest.raises(ZeroDivisionError), warehouse.transaction() as txn:
        txn.replace("table", frame(("new", 1)))
        raise ZeroDivisionError
    assert rows(warehouse["table"]) == [("old", 1)]
    assert warehouse.unused_folders() == [
        f"{warehouse.root}/{txn.tables['table'].folders[0]}"
    ]


def test_concurrent_write_to_same_table_is_rejected(warehouse, frame):
    with pytest.raises(
        ConcurrentWriteError, match="table"
    ), warehouse.transaction() as txn:
        txn.replace("table", frame(("slow", 1)))
        warehouse.store("table", frame(("quick", 1)))
    assert rows(warehouse["table"]) == [("quick", 1)]


def read_parquet_rows(warehouse, table_name):
    """Read rows directly from the table's Parquet files, bypassing the warehouse reader."""
    folders = warehouse.snapshot().tables[table_name].folders
    return rows(
        warehouse.spark.read.parquet(
            *(f"{warehouse.root}/{folder}" for folder in folders)
        )
    )


def test_replace_by_key_persists_updates_deletes_and_reinserts_to_parquet(
    warehouse, frame
):
    warehouse.store(
        "table",
        frame(("a", 1), ("a", 2), ("b", 3), (None, 4), ("kept", 5), ("kept", 5)),
    )
    steps = [
        (
            [("a", 6), ("b", None), ("unknown", None)],
            [("a", 6), ("kept", 5), ("kept", 5), (None, 4)],
        ),
        ([(None, 7), ("a", None)], [("kept", 5), ("kept", 5), (None, 7)]),
        (
            [("b", 8), ("b", 9)],
            [("b", 8), ("b", 9), ("kept", 5), ("kept", 5), (None, 7)],
        ),
    ]
    for changes, expected in steps:
        with warehouse.transaction() as txn:
            replace_by_key(
                txn,
                "table",
                KeySet(frame(*changes).select("id")),
                frame(*changes).dropna(subset="value"),
            )
        assert (
            rows(warehouse["table"])
            == read_parquet_rows(warehouse, "table")
            == expected
        )


def test_replace_by_key_skips_folders_without_matching_keys(warehouse, frame):
    with warehouse.transaction() as txn:
        for batch in ([("a", 1), ("b", 1)], [("a", 2)], [("b", 3)]):
            txn.append("table", frame(*batch))
        original_folders = txn.tables["table"].folders
        replace_by_key(
            txn, "table", KeySet(frame(("b", 4)).select("id")), frame(("b", 4))
        )
    assert rows(warehouse["table"]) == [("a", 1), ("a", 2), ("b", 4)]
    assert set(original_folders) & set(txn.tables["table"].folders) == {
        original_folders[1]
    }


def test_cleanup_removes_only_folders_written_by_this_application(
    spark, tmp_path, frame
):
    Warehouse(spark, tmp_path / "first").store("table", frame(("inherited", 1)))
    shutil.copytree(tmp_path / "first", tmp_path / "second")
    warehouse = Warehouse(spark, tmp_path / "second", grace=timedelta(0))
    (preexisting_folder,) = (tmp_path / "second" / "table").iterdir()
    for value in (2, 3):
        with warehouse.transaction() as txn:
            txn.replace("table", frame(("a", value), ("b", value)), partition_by="id")
    assert rows(warehouse["table"]) == [("a", 3), ("b", 3)]
    assert len(list(preexisting_folder.parent.iterdir())) == 2
    assert [
        Path(folder.removeprefix("file:")) for folder in warehouse.unused_folders()
    ] == [preexisting_folder]


def test_dropped_side_table_folders_are_listed_as_unused(warehouse, frame):
    with warehouse.transaction() as txn:
        txn.append("table.notes", frame(("a", 1)))
    warehouse.store("table", frame(("a", 1)))
    assert warehouse.unused_folders() == [
        f"{warehouse.root}/{txn.tables['table.notes'].folders[0]}"
    ]


def test_commit_reregisters_table_missing_from_catalog(spark, warehouse, frame):
    with warehouse.transaction() as txn:
        txn.replace("table", frame(("a", 1)))
        txn.expose("table", "forgetful.exposed")
    spark.sql("DROP DATABASE forgetful CASCADE")
    warehouse.store("table", frame(("a", 2)))
    assert rows(spark.table("forgetful.exposed")) == [("a", 2)]


def test_only_specified_partitions_are_rewritten(spark, warehouse):
    jan, feb, mar = (date(2019, month, 1) for month in (1, 2, 3))

    def make_monthly_df(*records):
        return create_small_df(spark, records, "month date, value int")

    with warehouse.transaction() as txn:
        txn.replace(
            "table",
            make_monthly_df((jan, 1), (feb, 1), (None, 1)),
            partition_by="month",
        )
        txn.expose("table", "monthly.exposed")
        unchanged_folders = rows(
            txn.located("table").filter(F.col("month") == jan), FOLDER_COLUMN
        )
        folders_to_rewrite = distinct_folders(
            txn.located("table").filter(~F.col("month").eqNullSafe(jan))
        )
        txn.rewrite(
            "table",
            folders_to_rewrite,
            make_monthly_df((None, 2)),
            make_monthly_df((mar, 2)),
        )
    expected = [(jan, 1), (mar, 2), (None, 2)]
    assert (
        rows(warehouse["table"])
        == read_parquet_rows(warehouse, "table")
        == rows(spark.table("monthly.exposed"))
        == expected
    )
    assert (
        rows(txn.located("table").filter(F.col("month") == jan), FOLDER_COLUMN)
        == unchanged_folders
    )


def test_replace_split_allows_empty_output_table(warehouse, frame):
    with warehouse.transaction() as txn:
        txn.replace_split(
            frame(("a", 1)), F.lit("full"), {"empty": ["id", "value"], "full": ["id"]}
        )
    assert (rows(warehouse["empty"]), rows(warehouse["full"])) == ([], [("a",)])
    assert warehouse.unused_folders() == []


def test_temporary_warehouse_uses_session_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get(
        scratch.CHECKPOINT_SETTING, None
    ) or scratch.get_shared_folder(spark)
    assert Warehouse.temporary(spark).root.startswith(
        files.qualify_path(spark, checkpoint_dir)
    )


def test_checkpoint_cleans_up_upstream_shuffle_files(spark):
    local_dirs = (
        spark._jvm.org.apache.spark.SparkEnv.get()
        .blockManager()
        .diskBlockManager()
        .localDirsString()
    )

    def list_shuffle_files():
        return {
            name
            for path in local_dirs
            for _, _, names in os.walk(path)
            for name in names
            if name.startswith("shuffle")
        }

    initial_files = list_shuffle_files()
    deadline = time.monotonic() + 20
    grouped_df = spark.range(1000).groupBy(F.col("id") % 7).count()
    assert len(scratch.materialize(grouped_df).collect()) == 7
    while list_shuffle_files() - initial_files and time.monotonic() < deadline:
        time.sleep(0.05)
    assert not list_shuffle_files() - initial_files


@pytest.mark.parametrize(
    "master", ["yarn", "spark://host:7077", "local-cluster[2,1,1024]"]
)
def test_cluster_does_not_fall_back_to_local_checkpoint_dir(master):
    session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match=scratch.CHECKPOINT_SETTING):
        scratch.get_shared_folder(session)
