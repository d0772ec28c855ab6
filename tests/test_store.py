"""Tests that stores commit transactions atomically and never delete data files."""

import shutil
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from salesmart.model import STG_PEOPLE, Partitioning
from salesmart.session import run_concurrently
from salesmart.storage import files, scratch
from salesmart.storage.store import Partitions, Store
from tests.compare import collect_sorted_rows
from tests.rows import make_dataframe, write_tables


def ids(spark, folder, table="numbers"):
    return [row[0] for row in collect_sorted_rows(Store(spark, folder).read(table))]


def test_transactions_are_atomic(spark, tmp_path):
    with Store(spark, tmp_path).transaction() as txn:
        txn.replace("numbers", spark.range(2))
        assert not Store(spark, tmp_path).has("numbers")
    with pytest.raises(KeyboardInterrupt), Store(spark, tmp_path).transaction() as txn:
        txn.append("numbers", spark.range(5, 6))
        txn.replace("others", spark.range(1))
        assert txn.read("numbers").count() == 3
        raise KeyboardInterrupt
    assert ids(spark, tmp_path) == [0, 1]
    assert Store(spark, tmp_path).names() == ["numbers"]
    assert len(Store(spark, tmp_path).superseded_folders()) == 2


def test_conflicting_commit_is_rejected(spark, tmp_path):
    first_writer = Store(spark, tmp_path)
    second_writer = Store(spark, tmp_path)
    with first_writer.transaction() as txn:
        txn.replace("numbers", spark.range(1))
    with pytest.raises(FileExistsError), second_writer.transaction() as txn:
        txn.replace("numbers", spark.range(9))
    assert ids(spark, tmp_path) == [0]


def test_partition_overwrite_preserves_other_partitions_and_writes_plain_parquet(
    spark, tmp_path
):
    store = Store(spark, tmp_path)
    partitioning = Partitioning("tens", "id DIV 10")

    def delete_rows(*row_ids):
        with store.transaction() as txn:
            partitions = Partitions.of(
                spark.createDataFrame([(row_id,) for row_id in row_ids], "id long"),
                partitioning,
            )
            remaining_df = txn.read("numbers", partitions).filter(
                ~F.col("id").isin(*row_ids)
            )
            txn.replace_within("numbers", partitions, remaining_df)
        return set(store.folders("numbers"))

    with store.transaction() as txn:
        txn.replace("numbers", spark.range(31))
    first_folders = delete_rows(5)
    second_folders = delete_rows(15, 30)
    assert (
        len(first_folders),
        len(second_folders),
        len(first_folders & second_folders),
    ) == (4, 3, 2)
    assert collect_sorted_rows(spark.read.parquet(*second_folders)) == [
        (row_id,) for row_id in range(30) if row_id not in (5, 15)
    ]
    assert len(store.superseded_folders()) == 1


def test_finds_latest_version_without_listing_files(spark, tmp_path, monkeypatch):
    monkeypatch.delattr(files, "matching")
    for version in range(1, 19):
        with Store(spark, tmp_path).transaction() as txn:
            txn.record("last", str(version))
        assert Store(spark, tmp_path).note("last") == str(version)


@pytest.mark.parametrize("limit", [0, 2, 9])
def test_split_accounts_for_every_row(spark, tmp_path, limit):
    with Store(spark, tmp_path).transaction() as txn:
        df = spark.range(4).withColumn("why", F.lit("too high"))
        low_df, high_df = txn.split(
            df, F.col("id") < limit, "low", "high", labels=["why"]
        )
    assert (low_df.columns, high_df.columns) == (["id"], ["id", "why"])
    assert (ids(spark, tmp_path, "low"), ids(spark, tmp_path, "high")) == (
        [0, 1, 2, 3][:limit],
        [0, 1, 2, 3][limit:],
    )
    assert Store(spark, tmp_path).superseded_folders() == []


def test_in_place_overwrite_preserves_original_files(spark, tmp_path):
    folder = write_tables(tmp_path, stg_people=[("Ash", "Coast")])
    original_files = {path: path.read_bytes() for path in Path(folder).rglob("part-*")}
    with Store(spark, folder).transaction() as txn:
        txn.replace(STG_PEOPLE, make_dataframe(spark, STG_PEOPLE, [("Kim", "Hills")]))
    assert collect_sorted_rows(Store(spark, folder).read(STG_PEOPLE)) == [
        ("Kim", "Hills")
    ]
    assert all(path.read_bytes() == content for path, content in original_files.items())


def test_copied_store_reads_its_own_files(spark, tmp_path):
    with Store(spark, tmp_path / "with space").transaction() as txn:
        txn.replace("numbers", spark.range(2))
    shutil.copytree(tmp_path / "with space", tmp_path / "copy")
    assert (
        Store(spark, tmp_path / "copy")
        .folders("numbers")[0]
        .startswith(f"file:{tmp_path}/copy/")
    )
    assert (
        ids(spark, tmp_path / "copy") == ids(spark, tmp_path / "with space") == [0, 1]
    )


def test_scratch_scope_removes_only_its_own_folders(spark):
    unscoped_folder = scratch.create_scratch_folder(spark)
    with scratch.scratch_scope():
        (scoped_folder,) = run_concurrently(
            spark, lambda: scratch.create_scratch_folder(spark)
        )
    assert [
        Path(folder.removeprefix("file:")).exists()
        for folder in (unscoped_folder, scoped_folder)
    ] == [True, False]


def test_scratch_folder_is_created_under_checkpoint_dir(spark):
    folder = scratch.create_scratch_folder(spark)
    checkpoint_dir = (
        spark.conf.get(scratch.CHECKPOINT_DIR_CONF, None)
        or Path(spark.sparkContext.getCheckpointDir()).parent
    )
    assert str(checkpoint_dir) in folder


def test_checkpoint_dir_is_required_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=scratch.CHECKPOINT_DIR_CONF):
        scratch.create_scratch_folder(
            SimpleNamespace(conf={}, sparkContext=spark_context)
        )
