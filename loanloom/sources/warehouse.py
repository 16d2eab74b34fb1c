"""Read warehouse tables from a directory where each is stored as a `<name>.parquet` file or subdirectory."""

from collections.abc import Collection
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanloom.concurrency import run_concurrently
from loanloom.sources.footers import pick_one_file_per_schema
from loanloom.sources.schemas import SCHEMAS
from loanloom.storage.files import HadoopDirectory
from loanloom.storage.table import create_empty_df
from loanloom.storage.workspace import Workspace

# Streams process a backlog in micro-batches of this size, so an interruption loses little work.
MAX_BYTES_PER_BATCH = 256 * 2**30

# A narrow row takes about 20x its Parquet size in a hash table or sort, so Spark's default 128 MB split can
# use gigabytes of memory in one task.
SMALL_SPLIT_BYTES = 16 * 2**20
FILES_PER_SMALL_SPLIT = 32


class SchemaError(ValueError):
    """Raised when a source table is missing a declared column or stores it with a different type."""


def _find_schema_mismatches(table: str, df: DataFrame) -> list[str]:
    actual_types, mismatches = dict(df.dtypes), []
    for field in SCHEMAS[table]:
        expected_type = field.dataType.simpleString()
        if field.name not in actual_types:
            mismatches.append(f"{table}.{field.name} is missing")
        elif actual_types[field.name] != expected_type:
            mismatches.append(
                f"{table}.{field.name} is {actual_types[field.name]}, not {expected_type}"
            )
    return mismatches


def _create_small_split_session(spark: SparkSession) -> SparkSession:
    """Clone the session with a smaller split size, since a scan takes that setting from the session that created it."""
    session = spark.newSession()
    for name, value in spark.conf.getAll.items() - session.conf.getAll.items():
        session.conf.set(name, value)
    session.conf.set("spark.sql.files.maxPartitionBytes", SMALL_SPLIT_BYTES)
    session.conf.set(
        "spark.sql.files.openCostInBytes", SMALL_SPLIT_BYTES // FILES_PER_SMALL_SPLIT
    )
    return session


class Warehouse:
    """Reader for the source tables in one directory, always applying their declared schemas.

    With `small_splits`, each task reads at most `SMALL_SPLIT_BYTES`, rounded to whole row groups. Use it for jobs whose
    tasks keep nearly every input row in memory. The caller's session configuration is not modified.
    """

    def __init__(
        self, spark: SparkSession, source_dir: str, *, small_splits: bool = False
    ):
        self.spark = spark
        self.folder = HadoopDirectory(spark, source_dir)
        self.small_splits = small_splits

    def read(self, table: str) -> DataFrame:
        """Read the full table."""
        return self._scan(table, self._path(table))

    def file_sizes(self, table: str) -> DataFrame:
        """Return the warehouse-relative `name` and the `size` of each of the table's files, without opening them."""
        path_suffix = F.substr(
            "path", F.lit(len(self.folder.qualified_path(f"{table}.parquet")) + 1)
        )
        relative_path = F.concat(F.lit(f"{table}.parquet"), path_suffix)
        return self._listing(table).select(relative_path, "length").toDF("name", "size")

    def files(self, table: str) -> dict[str, int]:
        """Collect `file_sizes` into a dict keyed by name. Intended for tables with few files."""
        return dict(self.file_sizes(table).collect())

    def read_files(self, table: str, files: Collection[str]) -> DataFrame:
        """Read only the given `files` of the table."""
        if not files:
            return create_empty_df(self.spark, SCHEMAS[table])
        options = (
            {}
            if self.folder.is_file(f"{table}.parquet")
            else {"basePath": self._path(table)}
        )
        return self._scan(table, *map(self.folder.path, files), **options)

    def stream(self, table: str) -> DataFrame:
        """Read the table as a streaming file source."""
        path = self._path(table)
        if self.folder.is_file(f"{table}.parquet"):
            # File streams only accept directories and globs, so match the single file with a glob.
            path = self.folder.path(f"{{{table}}}.parquet")
        reader = self.spark.readStream.schema(SCHEMAS[table])
        return reader.option("maxBytesPerTrigger", MAX_BYTES_PER_BATCH).parquet(path)

    def tables(self) -> list[str]:
        """List the declared tables that exist in the directory."""
        return [table for table in SCHEMAS if self.folder.exists(f"{table}.parquet")]

    def check(
        self,
        *tables: str,
        every_file: bool = True,
        remember_in: Workspace | None = None,
    ) -> None:
        """Validate table schemas from Parquet footers, raising a `SchemaError` that lists missing or mistyped columns.

        Without this check Spark reads a missing column as nulls. Extra columns are allowed. If `every_file` is false,
        only one file per table is checked. Files that pass are cached in the `remember_in` workspace and are not
        reopened until they or the declared schema change.
        """
        listings = run_concurrently(
            self.spark,
            *(partial(self._listing, table) for table in tables if every_file),
        )
        multi_file_listings = {
            table: files_df
            for table, files_df in zip(tables, listings)
            if len(files_df.inputFiles()) > 1
        }
        caches = {
            table: remember_in.table(f"_checked/{table}")
            for table in multi_file_listings
            if remember_in
        }
        unchecked_files = multi_file_listings | {
            table: multi_file_listings[table].subtract(cache.read())
            for table, cache in caches.items()
            if cache.exists
        }
        results = run_concurrently(
            self.spark,
            *(
                partial(self._problems, table, unchecked_files.get(table))
                for table in tables
            ),
        )
        if mismatches := [
            mismatch for table_mismatches in results for mismatch in table_mismatches
        ]:
            raise SchemaError("; ".join(mismatches))
        for table, cache in caches.items():
            cache.overwrite(multi_file_listings[table])

    def _scan(self, table: str, *paths: str, **options: str) -> DataFrame:
        needs_smaller_splits = (
            self.small_splits
            and self.spark._jconf.filesMaxPartitionBytes() > SMALL_SPLIT_BYTES
        )
        session = (
            _create_small_split_session(self.spark)
            if needs_smaller_splits
            else self.spark
        )
        df = session.read.schema(SCHEMAS[table]).options(**options).parquet(*paths)
        # A union uses the session of its left side, here the caller's. The optimizer prunes that empty side.
        return (
            create_empty_df(self.spark, df.schema).limit(0).union(df)
            if needs_smaller_splits
            else df
        )

    def _problems(self, table: str, files_df: DataFrame | None) -> list[str]:
        if files_df is None:
            return _find_schema_mismatches(
                table, self.spark.read.parquet(self._path(table))
            )
        for path in pick_one_file_per_schema(files_df):
            if mismatches := _find_schema_mismatches(
                table,
                self.spark.read.option("basePath", self._path(table)).parquet(path),
            ):
                return [
                    f"the files of {table} disagree with its schema: {mismatch} in {path}"
                    for mismatch in mismatches
                ]
        return []

    def _listing(self, table: str) -> DataFrame:
        """Return each file's `path`, `length` and `version`, a hash of its modification time and the declared schema."""
        version = F.xxhash64(
            "modificationTime", F.lit(SCHEMAS[table].simpleString())
        ).alias("version")
        return (
            self.spark.read.format("binaryFile")
            .load(self._path(table))
            .select("path", "length", version)
        )

    def _path(self, table: str) -> str:
        return self.folder.path(f"{table}.parquet")


def read_snapshots_in_small_splits(spark: SparkSession, source_dir: str) -> DataFrame:
    """Read all snapshots in small splits, for jobs that group by loan and so hash or sort every row of a split."""
    return Warehouse(spark, source_dir, small_splits=True).read("loan_snapshots")
