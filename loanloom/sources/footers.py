"""Group Parquet files by schema, reading only their footers on the executors."""

import re
from collections.abc import Iterator
from hashlib import sha256
from urllib.parse import quote

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def pick_one_file_per_schema(files_df: DataFrame) -> Iterator[str]:
    """Return the lexicographically first `path` for each distinct schema among the files.

    A file that Arrow cannot open, such as one in storage only Spark can access, is treated as having a unique schema.
    """

    def get_schema_fingerprint(path: str) -> str:
        try:
            file_system, file_path = FileSystem.from_uri(
                quote(re.sub("^s3a:", "s3:", path), safe=":/@")
            )
            schema = pq.read_metadata(file_path, filesystem=file_system).schema
        except (OSError, pa.ArrowException):
            return path
        return sha256(repr(list(schema)).encode()).hexdigest()

    def read_footers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.append_column(
                "layout",
                pa.array(
                    map(get_schema_fingerprint, batch["path"].to_pylist()), pa.string()
                ),
            )

    # Repartition because the listing is partitioned by file size, which is unrelated to the cost of reading footers.
    paths_df = files_df.select("path").repartition(
        files_df.sparkSession.sparkContext.defaultParallelism
    )
    fingerprints_df = paths_df.mapInArrow(read_footers, "path string, layout string")
    return (
        row.path
        for row in fingerprints_df.groupBy("layout")
        .agg(F.min("path").alias("path"))
        .toLocalIterator()
    )
