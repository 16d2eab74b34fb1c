"""Test that schema validation reads only Parquet footers and skips files it has already validated."""

import os
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from loanloom.sources.footers import pick_one_file_per_schema
from loanloom.sources.warehouse import SchemaError, Warehouse
from tests.support.tables import append_rows, lead


@pytest.fixture
def files(warehouse) -> list[Path]:
    """Return the three Parquet files of a table with timestamp and range columns."""
    source_dir = warehouse(leads=[lead(1)])
    for lead_id in (2, 3):
        append_rows(source_dir, "leads", [lead(lead_id)])
    return sorted(Path(source_dir, "leads.parquet").iterdir())


def test_schema_check_does_not_read_row_data(spark, files):
    # Deliberately corrupt each file by overwriting everything before its footer.
    for file in files:
        content = file.read_bytes()
        footer_offset = len(content) - 8 - int.from_bytes(content[-8:-4], "little")
        file.write_bytes(b"\xff" * footer_offset + content[footer_offset:])
        with pytest.raises(OSError):
            pq.read_table(file)
    Warehouse(spark, str(files[0].parents[1])).check("leads")


def test_validated_files_are_rechecked_only_after_mtime_changes(
    spark, files, workspace
):
    warehouse = Warehouse(spark, str(files[0].parents[1]))
    original_stat = files[1].stat()
    warehouse.check("leads", remember_in=workspace)
    files[1].write_bytes(files[1].read_bytes().replace(b"lead_uuid", b"lead_guid"))
    os.utime(files[1], ns=(original_stat.st_atime_ns, original_stat.st_mtime_ns))
    warehouse.check("leads", remember_in=workspace)
    os.utime(files[1], (original_stat.st_atime, original_stat.st_mtime + 1))
    with pytest.raises(SchemaError, match=f"lead_uuid is missing in .*{files[1].name}"):
        warehouse.check("leads", remember_in=workspace)


def test_picks_one_file_per_schema_and_every_unreachable_file(spark, files):
    table = pq.read_table(files[2])
    pq.write_table(table.set_column(0, "lead_id", table[0].cast(pa.int32())), files[2])
    paths = [
        *(f"file:{file}" for file in files),
        "store://a/1.parquet",
        "store://a/2.parquet",
    ]
    assert sorted(
        pick_one_file_per_schema(spark.createDataFrame(pa.table({"path": paths})))
    ) == [paths[0], *paths[2:]]
