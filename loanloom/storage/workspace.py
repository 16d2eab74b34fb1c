"""Shared working directory for a job's tables, checkpoints and models."""

import re
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import AbstractContextManager, contextmanager
from functools import cache
from tempfile import TemporaryDirectory
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from loanloom.storage.files import HadoopDirectory
from loanloom.storage.table import Table

CHECKPOINT_DIR_CONF = "spark.checkpoint.dir"
SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# Narrow rows compress well in a shuffle, so a default 64 MB partition can need ten times that much memory to sort.
SMALL_SHUFFLE_PARTITION_BYTES = 16 * 2**20

# Callback that iterative operators use to materialize each iteration; see `Workspace.materialize`.
Materialize = Callable[[DataFrame], DataFrame]


@cache
def _get_process_temp_dir() -> TemporaryDirectory:
    return TemporaryDirectory(prefix="loanloom-", ignore_cleanup_errors=True)


def get_shared_dir(spark: SparkSession) -> str:
    """Return the configured checkpoint directory, which must be accessible to all executors.

    The setting is optional only in local mode, which falls back to a temporary directory that is deleted on exit.
    """
    context = spark.sparkContext
    if (
        checkpoint_dir := spark.conf.get(CHECKPOINT_DIR_CONF, None)
        or context.getCheckpointDir()
    ):
        return checkpoint_dir
    if not re.fullmatch(r"local(\[.*\])?", context.master):
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_CONF} to a folder that all executors share"
        )
    return _get_process_temp_dir().name


@contextmanager
def configured(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session settings for actions that run inside the block."""
    original_settings = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_settings.items():
            spark.conf.set(name, value)


def eager_shuffle_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    """Within the block, delete each query's shuffle files on completion instead of waiting for garbage collection.

    For a chain of materialized steps, this limits shuffle disk usage to that of the largest step, not their sum.
    """
    return configured(spark, {SHUFFLE_CLEANUP_CONF: "true"})


def small_shuffle_partitions(
    spark: SparkSession, at_least: int
) -> AbstractContextManager[None]:
    """Within the block, use `at_least` shuffle partitions or more, and cap the target size for AQE coalescing."""
    num_partitions = str(
        max(at_least, int(spark.conf.get("spark.sql.shuffle.partitions")))
    )
    advisory_conf = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    advisory_bytes = (
        spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes(
            spark.conf.get(advisory_conf)
        )
    )
    return configured(
        spark,
        {
            "spark.sql.shuffle.partitions": num_partitions,
            advisory_conf: str(min(advisory_bytes, SMALL_SHUFFLE_PARTITION_BYTES)),
        },
    )


class Workspace:
    """A job's working directory.

    Reuse a `work_dir` to resume a job or overwrite its tables. If it is omitted, the job
    starts from scratch in a new directory under `spark.checkpoint.dir`.
    """

    def __init__(self, spark: SparkSession, work_dir: str | None = None):
        self.spark = spark
        self.folder = HadoopDirectory(
            spark, work_dir or f"{get_shared_dir(spark)}/loanloom-{uuid4().hex}"
        )

    def table(
        self,
        name: str,
        partition_by: str | None = None,
        sort_by: Sequence[str] = (),
        rebalance: bool = True,
    ) -> Table:
        """Return a handle to the named table, which may not exist yet."""
        return Table(
            self.spark, self.folder.path(name), partition_by, sort_by, rebalance
        )

    def stage(self, df: DataFrame, name: str) -> DataFrame:
        """Write `df` to the named table and register it as a temp view, replacing any existing table and view."""
        table = self.table(name)
        table.overwrite(df)
        staged_df = table.read()
        staged_df.createOrReplaceTempView(name)
        return staged_df

    def new_path(self, name: str) -> str:
        """Return a new unique path under `name`."""
        return self.folder.path(f"{name}/{uuid4().hex}")

    def materialize(self, df: DataFrame, compression: str | None = None) -> DataFrame:
        """Write an intermediate result to a scratch path and read it back.

        This truncates the lineage, survives executor loss, and gives the optimizer accurate size statistics.
        """
        path = self.new_path("scratch")
        df.write.parquet(path, compression=compression)
        return self.spark.read.schema(df.schema).parquet(path)

    @contextmanager
    def scratch(self) -> Iterator[Materialize]:
        """Yield a `materialize` whose files are deleted on exit. Use `self.materialize` for longer-lived results."""
        name = f"scratch/{uuid4().hex}"
        try:
            yield Workspace(self.spark, self.folder.path(name)).materialize
        finally:
            self.folder.remove(name)

    def iterate(
        self, compute: Callable[[Materialize], DataFrame], name: str
    ) -> DataFrame:
        """Run an iterative operator, stage its result as `name`, and delete its intermediate files."""
        with self.scratch() as materialize:
            return self.stage(compute(materialize), name)
