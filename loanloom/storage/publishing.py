"""Publish reports as plain Parquet directories for downstream consumers."""

import json
from datetime import date
from uuid import uuid4

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from loanloom.storage.files import HadoopDirectory

_RUN_METADATA_FILE = "_run.json"


class Publication:
    """The output of one report run, stored at `<output directory>/<report>/report_date=<date>`.

    Data is written to a staging directory that readers ignore, then renamed to its final path once complete.
    This requires a file system with atomic directory renames. Published output is never overwritten.
    """

    def __init__(
        self, output: HadoopDirectory, name: str, report_date: date, **settings: date
    ):
        self.output = output
        self.name = name
        self.report_date = report_date
        self.settings = {key: value.isoformat() for key, value in settings.items()}
        self._folder = f"{name}/report_date={report_date}"

    def is_published(self) -> bool:
        """Return whether this run is already published. Raise `FileExistsError` if it used different settings."""
        if not self.output.exists(self._folder):
            return False
        if (stored_settings := self._record()["settings"]) != self.settings:
            path = self.output.path(self._folder)
            raise FileExistsError(
                f"{path} was published with {stored_settings}; choose another output folder"
            )
        return True

    def publish(self, df: DataFrame) -> None:
        """Write the DataFrame and publish it atomically."""
        staging_dir = f"{self.name}/_draft-{uuid4().hex}"
        df.write.parquet(self.output.path(staging_dir))
        metadata = {"settings": self.settings, "schema": df.schema.jsonValue()}
        self.output.create_text(
            f"{staging_dir}/{_RUN_METADATA_FILE}", json.dumps(metadata)
        )
        self.output.rename(staging_dir, self._folder)

    def read(self) -> DataFrame:
        """Read the published report."""
        schema = StructType.fromJson(self._record()["schema"])
        return self.output.spark.read.schema(schema).parquet(
            self.output.path(self._folder)
        )

    def _record(self) -> dict:
        return json.loads(self.output.read_text(f"{self._folder}/{_RUN_METADATA_FILE}"))
