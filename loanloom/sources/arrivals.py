"""Split the snapshot archive into batches by arrival for incremental loading.

New data is detected by file rather than by timestamp, so a delivery may contain rows of any age. Before a delivery's
first batch is applied, its files and batches are recorded in a manifest stored with the table, so an interrupted run
resumes with exactly those. The archive is compared with the manifests on the executors, so the driver only collects
the file names of one delivery at a time.
"""

import json
from collections.abc import Iterator
from dataclasses import asdict, dataclass
from datetime import date, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanloom.functions.dates import timestamp_ntz_literal
from loanloom.sources.warehouse import Warehouse
from loanloom.storage.table import Table

SNAPSHOTS_TABLE = "loan_snapshots"

# Maximum number of files per delivery. Larger backlogs are ingested as consecutive deliveries.
FILES_PER_DELIVERY = 100_000

_MANIFEST_DIR = "_deliveries"


@dataclass(frozen=True)
class _DeliveryManifest:
    """A delivery's file sizes by name, and each batch's min and max arrival time, snapshot ID and date as strings."""

    files: dict[str, int]
    batches: list[list[str]]


def _build_manifest(
    warehouse: Warehouse, files: dict[str, int], incremental_since: datetime
) -> _DeliveryManifest:
    month = F.when(
        F.col("archived_at") >= timestamp_ntz_literal(incremental_since),
        F.last_day("archived_at"),
    )
    bounds = [
        agg_fn(name)
        for name in ("archived_at", "snapshot_id", "snapshot_date")
        for agg_fn in (F.min, F.max)
    ]
    batches = (
        warehouse.read_files(SNAPSHOTS_TABLE, files)
        .groupBy(month)
        .agg(*bounds)
        .collect()
    )
    return _DeliveryManifest(
        files, [list(map(str, batch)) for batch in sorted(row[1:] for row in batches)]
    )


def _build_batch_filter(
    min_arrival: str, max_arrival: str, min_id: str, max_id: str, *days: str
) -> Column:
    arrival_bounds = (
        timestamp_ntz_literal(datetime.fromisoformat(arrival))
        for arrival in (min_arrival, max_arrival)
    )
    # Spark cannot push down a filter on `archived_at` to Parquet because it has no time zone. The ID and date
    # predicates are logically redundant, but they let the scan skip files from other batches.
    return (
        F.col("archived_at").between(*arrival_bounds)
        & F.col("snapshot_id").between(int(min_id), int(max_id))
        & F.col("snapshot_date").between(*map(date.fromisoformat, days))
    )


def _list_next_files(warehouse: Warehouse, manifest_paths: list[str]) -> dict[str, int]:
    """Return the sizes, by name, of the next files not in any manifest. Raise if a recorded file's size has changed."""
    manifests_df = warehouse.spark.read.schema("files map<string, long>").json(
        manifest_paths
    )
    listing_df = warehouse.file_sizes(SNAPSHOTS_TABLE).join(
        manifests_df.select(F.explode("files").alias("name", "was")), "name", "left"
    )
    changed_or_new_df = listing_df.filter(
        ~F.col("size").eqNullSafe(F.col("was"))
    ).orderBy(F.isnull("was"), "name")
    files = changed_or_new_df.take(FILES_PER_DELIVERY)
    if files and files[0]["was"] is not None:
        raise ValueError(
            f"{files[0]['name']} has changed since it was loaded; load into a new folder"
        )
    return {name: size for name, size, _ in files}


def _deliveries(
    warehouse: Warehouse, table: Table, incremental_since: datetime
) -> Iterator[tuple[int, _DeliveryManifest]]:
    """Yield the number and manifest of the last recorded delivery, then of each new one.

    A new manifest is written only after the previous delivery has been processed.
    """
    folder = table.folder
    manifest_paths = [
        f"{_MANIFEST_DIR}/{name}"
        for name in folder.children(_MANIFEST_DIR)
        if name.endswith(".json")
    ]
    files = _list_next_files(warehouse, list(map(folder.path, manifest_paths)))
    if manifest_paths:
        yield len(manifest_paths), _DeliveryManifest(
            **json.loads(folder.read_text(manifest_paths[-1]))
        )
    while files:
        manifest = _build_manifest(warehouse, files, incremental_since)
        manifest_paths.append(f"{_MANIFEST_DIR}/{len(manifest_paths) + 1:010d}.json")
        folder.create_text(manifest_paths[-1], json.dumps(asdict(manifest)))
        yield len(manifest_paths), manifest
        files = (
            _list_next_files(warehouse, list(map(folder.path, manifest_paths)))
            if len(files) == FILES_PER_DELIVERY
            else {}
        )


def iter_pending_batches(
    warehouse: Warehouse, table: Table, incremental_since: datetime
) -> Iterator[tuple[str, DataFrame]]:
    """Yield the name and rows of each batch not yet committed to the table, without opening completed deliveries' files.

    Within a delivery, all history before `incremental_since` forms one batch, followed by one batch per calendar month.
    An empty archive yields a single empty batch so that an empty table can be created. Callers must apply each batch
    before requesting the next.
    """
    applied_batches = set(table.batches)
    for delivery_number, manifest in _deliveries(warehouse, table, incremental_since):
        for bounds in manifest.batches:
            if (
                batch_name := f"delivery {delivery_number} from {bounds[0]}"
            ) not in applied_batches:
                yield batch_name, warehouse.read_files(
                    SNAPSHOTS_TABLE, manifest.files
                ).filter(_build_batch_filter(*bounds))
    if not table.exists:
        yield "nothing yet", warehouse.read_files(SNAPSHOTS_TABLE, [])
