"""A Parquet table with atomic commits.

Spark's overwrite mode deletes before it writes, so an interrupted job would leave no data, and a merge
could not read the table it replaces. Instead, every write goes to a new directory, and a small commit
file then lists the directories that make up the table:

    <table>/write=<id>/[<partition column>=<value>/]part-*.parquet
    <table>/_commits/<version>.json

Concurrent writers are not supported.
"""

import json
import re
import time
from collections.abc import Callable, Iterable, Sequence
from dataclasses import asdict, dataclass, field
from urllib.parse import unquote
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from loanloom.storage.files import HadoopDirectory

SHARD_COLUMN = "shard"
SHARD_COUNT = 1024
IDS_PER_BLOCK_BITS = 20

# Retain files this long after a commit replaces them, since readers may still be using them.
RETENTION_SECONDS = 6 * 3600

# Identifies a write: a batch load's name, or a stream's monotonically increasing micro-batch ID.
BatchId = str | int | None

_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def compute_shard(id_column: str) -> Column:
    """Return the shard partition column for a table keyed by an ID.

    Blocks of about a million consecutive IDs share a shard. IDs are issued sequentially, so a batch of recent
    activity rewrites only a few partitions, whereas hash partitioning would touch them all.
    """
    return (
        F.pmod(F.shiftright(id_column, IDS_PER_BLOCK_BITS), SHARD_COUNT)
        .cast("int")
        .alias(SHARD_COLUMN)
    )


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create an empty DataFrame. Unlike `createDataFrame`, this starts no Python workers."""
    return spark.range(0).select(
        *(F.lit(None).cast(column.dataType).alias(column.name) for column in schema)
    )


@dataclass(frozen=True)
class _Commit:
    version: int = 0
    schema: dict = field(default_factory=dict)
    folders: list[str] = field(default_factory=list)
    batches: list[str] = field(default_factory=list)
    stream_batch: int | None = None
    changed_partitions: list[str] = field(default_factory=list)
    replaced_at: dict[str, float] = field(default_factory=dict)


def _get_commit_path(version: int) -> str:
    return f"_commits/{version:010d}.json"


def _parse_partition_value(folder: str) -> str:
    return unquote(folder.rpartition("=")[2])


def _get_write_dirs(folders: Iterable[str]) -> set[str]:
    return {folder.partition("/")[0] for folder in folders}


def _join_on_keys(
    existing_df: DataFrame, rows: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    new_keys_df = rows.select(
        *(F.col(key).alias(f"_new_{key}") for key in keys)
    ).distinct()
    return existing_df.join(
        new_keys_df, [F.col(key).eqNullSafe(F.col(f"_new_{key}")) for key in keys], how
    )


def _format_partition_values(values: Iterable) -> set[str]:
    return {_NULL_PARTITION if value is None else str(value) for value in values}


class Table:
    """A Parquet table, optionally partitioned by one low-cardinality column such as a month or shard.

    For partitioned tables, `rebalance` shuffles the data before writing to produce full-sized files, splitting large
    partitions across tasks. It can be disabled to avoid the shuffle when there are only a few partitions. Rows within
    each file are sorted by `sort_by`, so filters on those columns can skip most of the file.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        partition_by: str | None = None,
        sort_by: Sequence[str] = (),
        rebalance: bool = True,
    ):
        self.spark = spark
        self.folder = HadoopDirectory(spark, path)
        self.partition_by = partition_by
        self.sort_by = sort_by
        self.rebalance = rebalance
        self._commit = self._latest_commit()
        self._own_writes: set[str] = set()

    @property
    def exists(self) -> bool:
        """Whether the table has at least one commit."""
        return self._commit.version > 0

    @property
    def batches(self) -> list[str]:
        """Names of all applied batches, oldest first."""
        return list(self._commit.batches)

    def read(self, partitions: Iterable | None = None) -> DataFrame:
        """Read the table, or only the given partitions, as of when this instance was opened or last committed."""
        if not self.exists:
            raise FileNotFoundError(f"no table at {self.folder.root}")
        schema, folders = StructType.fromJson(self._commit.schema), self._commit.folders
        if partitions is not None:
            requested_partitions = _format_partition_values(partitions)
            folders = [
                folder
                for folder in folders
                if _parse_partition_value(folder) in requested_partitions
            ]
        if not folders:
            return create_empty_df(self.spark, schema)
        reader = self.spark.read.schema(schema).option("basePath", self.folder.root)
        return reader.parquet(*map(self.folder.path, folders)).to(schema)

    def overwrite(self, rows: DataFrame, batch: BatchId = None) -> None:
        """Overwrite the entire table."""
        new_folders = self._write(rows)
        self._publish(
            rows.schema,
            new_folders,
            map(_parse_partition_value, new_folders) if self.partition_by else (),
            batch,
        )

    def replace_partitions(
        self, rows: DataFrame, partitions: Iterable, batch: BatchId = None
    ) -> None:
        """Overwrite only the given partitions, clearing any that have no new rows."""
        target_partitions = _format_partition_values(partitions)
        new_folders = self._write(rows)
        if (
            unexpected_partitions := set(map(_parse_partition_value, new_folders))
            - target_partitions
        ):
            raise ValueError(
                f"rows lie outside the partitions being replaced: {sorted(unexpected_partitions)}"
            )
        retained_folders = [
            folder
            for folder in self._commit.folders
            if _parse_partition_value(folder) not in target_partitions
        ]
        self._publish(
            rows.schema, retained_folders + new_folders, target_partitions, batch
        )

    def merge(
        self,
        rows: DataFrame,
        combine: Callable[[DataFrame], DataFrame],
        batch: BatchId = None,
        keys: Sequence[str] = (),
    ) -> list[str]:
        """Write `combine(existing rows + new rows)` and return the rewritten partitions.

        Only partitions that receive new rows are read. Pass `keys` if `combine` processes each key independently: only
        existing rows that match an incoming key are then combined, and only partitions with changed rows are rewritten.

        The batch ID is committed together with the data, so replayed batches are skipped. Replaying a stream's latest
        micro-batch returns the same partitions as before, so downstream steps can catch up.
        """
        if self._has_applied(batch):
            return (
                list(self._commit.changed_partitions)
                if batch == self._commit.stream_batch
                else []
            )
        if not self.exists:
            self.overwrite(combine(rows), batch)
        elif not self.partition_by:
            self.overwrite(combine(self.read().unionByName(rows)), batch)
        elif keys:
            self._merge_by_key(rows, combine, batch, keys)
        else:
            affected_partitions = self.partitions_of(rows)
            self.replace_partitions(
                combine(self.read(affected_partitions).unionByName(rows)),
                affected_partitions,
                batch,
            )
        return list(self._commit.changed_partitions)

    def partitions_of(self, rows: DataFrame) -> list[str]:
        """Return the sorted, distinct partition values in `rows`."""
        return sorted(
            _format_partition_values(
                row[0] for row in rows.select(self.partition_by).distinct().collect()
            )
        )

    def expired_folders(self) -> list[str]:
        """Return the paths of write directories that no reader can still need and are safe to delete.

        A table instance only deletes its own expired writes. This lists those left by other runs, even interrupted ones.
        """
        retained_dirs = _get_write_dirs(self._commit.folders) | set(
            self._recently_replaced()
        )
        matches = filter(
            None,
            (re.match(r"write=v(\d+)-.*", name) for name in self.folder.children()),
        )
        candidate_dirs = (
            match[0] for match in matches if int(match[1]) <= self._commit.version
        )
        return [
            self.folder.path(name)
            for name in candidate_dirs
            if name not in retained_dirs
        ]

    def _has_applied(self, batch: BatchId) -> bool:
        if isinstance(batch, int) and self._commit.stream_batch is not None:
            return batch <= self._commit.stream_batch
        return batch is not None and str(batch) in self._commit.batches

    def _merge_by_key(
        self,
        rows: DataFrame,
        combine: Callable[[DataFrame], DataFrame],
        batch: BatchId,
        keys: Sequence[str],
    ) -> None:
        matched_df = _join_on_keys(
            self.read(self.partitions_of(rows)), rows, keys, "left_semi"
        )
        merged_df = combine(matched_df.unionByName(rows))
        if changed_partitions := self.partitions_of(
            merged_df.subtract(matched_df.select(*merged_df.columns))
        ):
            partition_value = F.coalesce(
                F.col(self.partition_by).cast("string"), F.lit(_NULL_PARTITION)
            )
            unmatched_df = _join_on_keys(
                self.read(changed_partitions), rows, keys, "left_anti"
            )
            self.replace_partitions(
                merged_df.filter(partition_value.isin(changed_partitions)).unionByName(
                    unmatched_df
                ),
                changed_partitions,
                batch,
            )
        elif batch is not None:
            self._publish(merged_df.schema, self._commit.folders, (), batch)

    def _latest_commit(self) -> _Commit:
        commit_files = [
            name for name in self.folder.children("_commits") if name.endswith(".json")
        ]
        return (
            _Commit(**json.loads(self.folder.read_text(f"_commits/{commit_files[-1]}")))
            if commit_files
            else _Commit()
        )

    def _write(self, rows: DataFrame) -> list[str]:
        write_dir = f"write=v{self._commit.version + 1}-{uuid4().hex}"
        self._own_writes.add(write_dir)
        if not self.partition_by:
            rows.write.parquet(self.folder.path(write_dir))
            return [write_dir]
        if self.rebalance:
            rows = rows.hint("rebalance", self.partition_by)
        sorted_df = rows.sortWithinPartitions(self.partition_by, *self.sort_by)
        sorted_df.write.partitionBy(self.partition_by).parquet(
            self.folder.path(write_dir)
        )
        return [
            f"{write_dir}/{child}"
            for child in self.folder.children(write_dir)
            if "=" in child
        ]

    def _recently_replaced(self) -> dict[str, float]:
        return {
            name: timestamp
            for name, timestamp in self._commit.replaced_at.items()
            if time.time() - timestamp < RETENTION_SECONDS
        }

    def _publish(
        self,
        schema: StructType,
        folders: list[str],
        changed_partitions: Iterable[str],
        batch: BatchId,
    ) -> None:
        previous_commit = self._commit
        newly_replaced = dict.fromkeys(
            _get_write_dirs(previous_commit.folders) - _get_write_dirs(folders),
            time.time(),
        )
        commit = _Commit(
            version=previous_commit.version + 1,
            schema=schema.toNullable().jsonValue(),
            folders=folders,
            batches=(
                [*previous_commit.batches, batch]
                if isinstance(batch, str)
                else previous_commit.batches
            ),
            stream_batch=(
                batch if isinstance(batch, int) else previous_commit.stream_batch
            ),
            changed_partitions=sorted(changed_partitions),
            replaced_at=self._recently_replaced() | newly_replaced,
        )
        self.folder.create_text(
            _get_commit_path(commit.version), json.dumps(asdict(commit))
        )
        self._commit = commit
        for write_dir in (
            self._own_writes - _get_write_dirs(folders) - set(commit.replaced_at)
        ):
            self.folder.remove(write_dir)
            self._own_writes.remove(write_dir)
