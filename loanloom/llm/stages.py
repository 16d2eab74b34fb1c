"""Run a pipeline of checkpointed stages that can be resumed as long as its inputs are unchanged.

Each stage writes to a new directory, then commits by adding a manifest of everything its result depends on:

    <work folder>/<stage>/<id>/part-*.parquet
    <work folder>/<stage>/<id>/_manifest.json
"""

import json
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from hashlib import sha256
from importlib.resources import files
from pathlib import Path
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from loanloom.storage.files import HadoopDirectory
from loanloom.storage.workspace import Workspace, eager_shuffle_cleanup

# A (name, transform) pair. The transform takes the session, the previous stage's output and the source table directory.
Stage = tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]

_MANIFEST_FILE = "_manifest.json"


def files_fingerprint(spark: SparkSession, path: str) -> str:
    """Return a fingerprint that changes whenever a file under `path` is added, removed, resized or rewritten.

    Only file metadata is read.
    """
    file_hash = F.xxhash64("path", "length", "modificationTime")
    file_count, digest = (
        spark.read.format("binaryFile")
        .load(path)
        .agg(F.count("*"), F.bit_xor(file_hash))
        .first()
    )
    return f"{file_count} files, {digest}"


def code_fingerprint(*scripts: str) -> str:
    """Hash the source code of the corpus operators and the given scripts, which also covers their settings."""
    modules = sorted(
        (file for file in files(__package__).iterdir() if file.name.endswith(".py")),
        key=str,
    )
    return sha256(
        b"".join(file.read_bytes() for file in [*modules, *map(Path, scripts)])
    ).hexdigest()


@dataclass(frozen=True)
class StageResult:
    """A committed stage output at `name` in a work folder. `origin` is its lineage: the inputs and stages behind it."""

    folder: HadoopDirectory
    name: str
    origin: dict
    schema: dict

    @classmethod
    def write(
        cls, folder: HadoopDirectory, stage_name: str, lineage: dict, df: DataFrame
    ) -> "StageResult":
        """Write `df` as Parquet. The result is committed only once its manifest exists."""
        result_path = f"{stage_name}/{uuid4().hex}"
        manifest = {"origin": lineage, "schema": df.schema.jsonValue()}
        df.write.parquet(folder.path(result_path))
        folder.create_text(f"{result_path}/{_MANIFEST_FILE}", json.dumps(manifest))
        return cls(folder, result_path, **manifest)

    def read(self) -> DataFrame:
        """Read the stage output using its stored schema."""
        return self.folder.spark.read.schema(StructType.fromJson(self.schema)).parquet(
            self.folder.path(self.name)
        )


def list_stage_results(workspace: Workspace, stage_name: str) -> list[StageResult]:
    """List a stage's committed results from all runs in the workspace."""
    folder = workspace.folder
    result_paths = (f"{stage_name}/{child}" for child in folder.children(stage_name))
    committed_paths = (
        path for path in result_paths if folder.exists(f"{path}/{_MANIFEST_FILE}")
    )
    return [
        StageResult(
            folder, path, **json.loads(folder.read_text(f"{path}/{_MANIFEST_FILE}"))
        )
        for path in committed_paths
    ]


def run_stages(
    workspace: Workspace,
    stages: Sequence[Stage],
    df: DataFrame,
    source_dir: str,
    inputs: Mapping[str, str],
    keep_stages: bool = False,
) -> DataFrame:
    """Run the stages in order, resuming from the latest checkpoint with the same `inputs` and sequence of stages.

    Unless `keep_stages` is set, each result written by this run is deleted once the next one is committed. Results from
    other runs are never deleted.
    """
    stage_names = [name for name, _ in stages]
    num_completed = 0
    last_written = None
    lineages = [
        {"inputs": dict(inputs), "stages": stage_names[: index + 1]}
        for index in range(len(stage_names))
    ]
    for stage_number, (name, lineage) in enumerate(zip(stage_names, lineages), 1):
        for result in list_stage_results(workspace, name):
            if result.origin == lineage:
                num_completed, df = stage_number, result.read()
    with eager_shuffle_cleanup(workspace.spark):
        for (name, transform), lineage in zip(
            stages[num_completed:], lineages[num_completed:]
        ):
            result = StageResult.write(
                workspace.folder,
                name,
                lineage,
                transform(workspace.spark, df, source_dir),
            )
            if last_written and not keep_stages:
                # Delete the manifest first, so that a partially deleted result is never mistaken for a committed one.
                workspace.folder.remove(f"{last_written.name}/{_MANIFEST_FILE}")
                workspace.folder.remove(last_written.name)
            last_written, df = result, result.read()
    return df
