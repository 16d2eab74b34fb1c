"""Pipeline that turns raw documents into packed training sequences in five checkpointed stages.

Each stage takes a SparkSession, the output of the previous stage, and the source table directory. Every stage except
the last preserves its input columns.
"""

from hashlib import sha256

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanloom.llm.decontamination import drop_contaminated
from loanloom.llm.jaccard import drop_near_duplicates
from loanloom.llm.jobs import (
    END_OF_DOCUMENT,
    PACKING_TOKENIZER,
    READABLE,
    quality_model,
    read_table,
)
from loanloom.llm.packing import pack_documents
from loanloom.llm.parity import Similarity
from loanloom.llm.pii import fit_standard_tagger, redact_personal_data
from loanloom.llm.quality import select_by_quality
from loanloom.llm.stages import code_fingerprint, files_fingerprint, run_stages
from loanloom.llm.tokenization import read_tokenizer_file
from loanloom.storage.workspace import Workspace

SOURCES = ("documents", "labels", "benchmark")


def drop_junk(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality model classifies as likely junk.

    Null and blank texts are always dropped. Without labels, no other rows are dropped.
    """
    return select_by_quality(docs, quality_model(spark, docs, sf_dir), READABLE)


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate, keeping the smallest id per near-duplicate cluster. Rows with no id or no words are kept."""
    return drop_near_duplicates(docs, Similarity(width=5, percent=80))


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item. Null and empty texts never match."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholders and recompute `n_chars` if present. All rows are kept; null texts stay null."""
    redacted_df = redact_personal_data(docs, fit_standard_tagger())
    if "n_chars" not in docs.columns:
        return redacted_df
    return redacted_df.withColumn(
        "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into training sequences and return the segments with their token ids.

    A null or empty text produces only the end-of-document token.
    """
    return pack_documents(docs, PACKING_TOKENIZER, END_OF_DOCUMENT)


STAGES = [
    ("quality", drop_junk),
    ("near_duplicates", drop_copies),
    ("decontamination", drop_benchmark_leaks),
    ("pii", redact),
    ("packing", pack),
]


def run(
    spark: SparkSession,
    sf_dir: str,
    *,
    work_dir: str | None = None,
    keep_stages: bool = False,
) -> DataFrame:
    """Run the pipeline on the `documents` table, checkpointing each stage's output as Parquet for the next stage.

    Given the `work_dir` of an interrupted run, resume after its last completed stage, unless a source table, the
    tokenizer or the code has changed. Each checkpoint is deleted once the next one is written, unless `keep_stages`
    is set.
    """
    fingerprints = {
        name: files_fingerprint(spark, f"{sf_dir}/{name}.parquet") for name in SOURCES
    }
    fingerprints["tokenizer"] = sha256(
        read_tokenizer_file(PACKING_TOKENIZER)
    ).hexdigest()
    fingerprints["code"] = code_fingerprint(__file__)
    documents_df = read_table(spark, sf_dir, "documents")
    return run_stages(
        Workspace(spark, work_dir),
        STAGES,
        documents_df,
        sf_dir,
        fingerprints,
        keep_stages,
    )
