"""Tests for atomic tables and the shared working directory used by jobs."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanloom.storage import table as tables
from loanloom.storage.workspace import Workspace, get_shared_dir
from tests.support.results import rows


@pytest.fixture
def amounts(spark):
    def build_df(*pairs: tuple[str | None, int]) -> DataFrame:
        structs = [
            F.struct(F.lit(key).cast("string"), F.lit(n).cast("long"))
            for key, n in pairs
        ]
        return spark.range(1).select(F.inline(F.array(*structs))).toDF("key", "n")

    return build_df


def add_up(frame: DataFrame) -> DataFrame:
    return frame.groupBy("key").agg(F.sum("n").alias("n"))


def test_merge_rewrites_only_affected_partitions(workspace, amounts):
    table = workspace.table("sums", partition_by="key")
    table.merge(amounts(("a", 1), ("b/c=d", 2), (None, 3)), add_up)
    original_files = table.read(["a"]).inputFiles()
    table.merge(amounts(("b/c=d", 10), (None, 10), ("e", 10)), add_up)
    assert rows(workspace.table("sums").read()) == [
        ("a", 1),
        ("b/c=d", 12),
        ("e", 10),
        (None, 13),
    ]
    assert table.read(["a"]).inputFiles() == original_files


def test_named_batch_is_idempotent_across_restarts(workspace, amounts):
    for batch in ("january", "february", "january"):
        workspace.table("sums").merge(amounts(("a", 1)), add_up, batch)
    assert rows(workspace.table("sums").read()) == [("a", 2)]
    assert workspace.table("sums").batches == ["january", "february"]


def test_failed_write_leaves_table_unchanged_and_batch_uncommitted(workspace, amounts):
    table = workspace.table("sums")
    table.overwrite(amounts(("a", 1)))
    with pytest.raises(Exception, match="lost"):
        table.merge(
            amounts(("a", 1)).withColumn("n", F.raise_error("lost").cast("long")),
            add_up,
            "january",
        )
    assert rows(workspace.table("sums").read()) == [("a", 1)]
    assert workspace.table("sums").batches == []


def test_replace_partitions_clears_partitions_with_no_new_rows(workspace, amounts):
    table = workspace.table("sums", partition_by="key")
    table.overwrite(amounts(("a", 1), ("b", 2), ("c", 3)))
    table.replace_partitions(amounts(("a", 5)), ["a", "b"])
    with pytest.raises(ValueError, match="outside the partitions"):
        table.replace_partitions(amounts(("c", 5)), ["a"])
    assert rows(table.read()) == [("a", 5), ("c", 3)]
    assert table.read(["b"]).dtypes == table.read().dtypes


def test_rejects_concurrent_writer(workspace, amounts):
    first_writer = workspace.table("sums")
    second_writer = workspace.table("sums")
    first_writer.overwrite(amounts(("a", 1)))
    with pytest.raises(FileExistsError):
        second_writer.overwrite(amounts(("a", 2)))


def test_streaming_batches_are_deduplicated_by_highest_batch_id(workspace, amounts):
    def merge_batch(key: str, batch_id: int) -> list[str]:
        return workspace.table("sums", partition_by="key").merge(
            amounts((key, 1)), add_up, batch_id
        )

    assert [
        merge_batch(*batch) for batch in [("a", 0), ("b", 5000), ("a", 0), ("b", 5000)]
    ] == [["a"], ["b"], [], ["b"]]
    assert rows(workspace.table("sums").read()) == [("a", 1), ("b", 1)]


def test_merge_by_key_rewrites_only_changed_partitions(workspace, amounts):
    def max_by_key(frame: DataFrame) -> DataFrame:
        return frame.groupBy("key").agg(F.max("n").alias("n"))

    table = workspace.table("maxima", partition_by="key")
    table.overwrite(amounts(("a", 5), ("b", 5), (None, 5)))
    assert table.merge(
        amounts(("a", 4), ("b", 6), (None, 5)), max_by_key, keys=["key"]
    ) == ["b"]
    table.merge(amounts((None, 7)), max_by_key, keys=["key"])
    assert rows(table.read()) == [("a", 5), ("b", 6), (None, 7)]


def test_replaced_files_expire_after_retention_and_run_deletes_only_its_own(
    workspace, work_dir, amounts, monkeypatch
):
    clock = SimpleNamespace(now=0, time=lambda: clock.now)
    monkeypatch.setattr(tables, "time", clock)
    workspace.table("sums").overwrite(amounts(("a", 0)))
    (previous_run_dir,) = Path(work_dir, "sums").glob("write=*")
    table = workspace.table("sums")
    table.overwrite(amounts(("a", 1)))
    old_version_df = table.read()
    for version in range(6):
        table.overwrite(amounts(("a", version)))
    assert rows(old_version_df) == [("a", 1)] and table.expired_folders() == []

    clock.now += tables.RETENTION_SECONDS
    recent_version_df = table.read()
    table.overwrite(amounts(("a", 9)))
    assert len(list(Path(work_dir, "sums").glob("write=*"))) == 3
    assert rows(recent_version_df) == [("a", 5)] and table.expired_folders() == [
        str(previous_run_dir)
    ]


def test_iterate_deletes_intermediate_data_after_staging_result(
    workspace, work_dir, amounts
):
    result_df = workspace.iterate(
        lambda materialize: materialize(add_up(materialize(amounts(("a", 1))))),
        "result",
    )
    assert rows(result_df) == [("a", 1)] and not list(
        Path(work_dir, "scratch").iterdir()
    )


def test_local_session_uses_temp_dir_without_modifying_conf():
    session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="local[2]", getCheckpointDir=lambda: None),
    )
    assert Path(get_shared_dir(session)).is_dir() and session.conf == {}


def _make_fake_cluster_session(**settings: str) -> SimpleNamespace:
    return SimpleNamespace(
        conf=settings,
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )


def test_workspace_uses_cluster_checkpoint_dir():
    session = _make_fake_cluster_session(
        **{"spark.checkpoint.dir": "hdfs://cluster/checkpoints"}
    )
    assert Workspace(session).folder.root.startswith("hdfs://cluster/checkpoints/")


def test_cluster_session_does_not_fall_back_to_local_dir():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(_make_fake_cluster_session())
