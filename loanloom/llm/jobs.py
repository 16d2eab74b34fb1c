"""Corpus jobs with production settings. Each reads its input tables from `<source_dir>/<name>.parquet`."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loanloom.llm.alignment import ALIGNMENT_COLUMNS, align_tokens
from loanloom.llm.batches import utf8_bytes
from loanloom.llm.decontamination import find_benchmark_items
from loanloom.llm.jaccard import near_duplicate_classes
from loanloom.llm.licenses import fit_standard_license_model, scan_licenses
from loanloom.llm.packing import pack_documents
from loanloom.llm.parity import Similarity
from loanloom.llm.pii import PATTERN_KINDS, find_personal_data, fit_standard_tagger
from loanloom.llm.quality import QualityModel, fit_quality_model, grade_quality
from loanloom.llm.style_tree import extract_main_text, learn_site_styles, parse_pages
from loanloom.llm.token_bytes import read_tokenizer
from loanloom.llm.token_counts import count_tokens
from loanloom.llm.token_links import count_links, build_identity_map, score_links
from loanloom.llm.toxicity import fit_toxicity, score_toxicity
from loanloom.llm.url_filters import (
    ALLOW,
    BLOCK,
    UrlRule,
    apply_rules,
    fit_url_model,
    classify_urls,
)
from loanloom.llm.whitening import (
    exact_scaled_squared_distance,
    fit_whitening,
    identity_error,
    whiten,
)
from loanloom.storage.workspace import Workspace

COUNTING_TOKENIZER = "piece_bpe_32k.model"
PACKING_TOKENIZER = "word_bpe_49k.json"
ALIGNED_TOKENIZERS = ("byte_bpe_50k.json", "piece_bpe_32k.model")
END_OF_DOCUMENT = 2
CONTEXT_LIMIT = 4096

URL_RULES = (
    UrlRule(ALLOW, "org", "/"),
    UrlRule(BLOCK, "example.org", "/es/"),
    UrlRule(BLOCK, "example.org", "/en/1"),
    UrlRule(ALLOW, "com", "/fr/"),
    UrlRule(BLOCK, "com", "/de/"),
)

# Embeddings are quantized to fixed point with this scale and zero point before whitening.
STEPS_PER_UNIT = 64
FIXED_POINT_ZERO = 1_000_000
WHITENED_COMPONENTS = 32

# Ordinal grades derived from the quality and toxicity labels, worst to best. READABLE means well-formed but toxic.
GRADES = JUNK, READABLE, CLEAN = range(3)


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read a source table: `documents`, `pages`, `labels`, `benchmark` or `embeddings`."""
    return spark.read.parquet(f"{source_dir}/{name}.parquet")


def _is_held_out() -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0


def _read_training_labels(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, "labels").filter(~_is_held_out())


def quality_model(
    spark: SparkSession, documents: DataFrame, source_dir: str
) -> QualityModel:
    """Fit the quality model on the labelled documents, excluding the 20% holdout set."""
    grade = (
        F.when(F.col("quality") == 0, JUNK)
        .when(F.col("toxic") == 1, READABLE)
        .otherwise(CLEAN)
    )
    ratings = (
        _read_training_labels(spark, source_dir)
        .dropna(subset="quality")
        .select("doc_id", grade.alias("grade"))
    )
    return fit_quality_model(documents, ratings, len(GRADES))


def license_scan(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each document's license family, all detected licenses, and the matching lines."""
    scanned = scan_licenses(
        read_table(spark, source_dir, "documents"), fit_standard_license_model()
    )
    return scanned.select("doc_id", "license", "licenses", "findings")


def jaccard_join(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cluster near-duplicate documents: connected components at 85% Jaccard similarity on four-word shingles."""
    documents = read_table(spark, source_dir, "documents")
    return near_duplicate_classes(documents, Similarity(width=4, percent=85)).drop(
        "n_rows"
    )


def benchmark_decontamination(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each document's contamination flag, maximum containment score, and matched benchmark item IDs."""
    documents, items = (
        read_table(spark, source_dir, name) for name in ("documents", "benchmark")
    )
    return find_benchmark_items(documents, items).select(
        "doc_id",
        (F.size("matches") > 0).alias("contaminated"),
        F.coalesce(F.array_max("matches.containment"), F.lit(0.0)).alias("containment"),
        F.col("matches.item_id").alias("item_ids"),
    )


def sequence_packing(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each document chunk's position in the packed training sequences, with a checksum of its token IDs."""
    chunks = pack_documents(
        read_table(spark, source_dir, "documents"), PACKING_TOKENIZER, END_OF_DOCUMENT
    )
    position_cols = ("sequence_id", "offset", "context_size", "step_id", "rank")
    return chunks.select(
        "doc_id",
        "start",
        "length",
        F.crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        *position_cols,
    )


def quality_grades(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each document's expected grade, its probability of grading above JUNK, and the resulting keep flag."""
    documents = read_table(spark, source_dir, "documents")
    score = F.col("tail_probabilities")[READABLE - 1]
    return grade_quality(documents, quality_model(spark, documents, source_dir)).select(
        "doc_id",
        (score >= 0.5).alias("keep"),
        score.alias("score"),
        "expected_grade",
        "tail_probabilities",
    )


def personal_data(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each document's PII spans as `kind:start:end`, with counts and a digest of the pattern-based matches."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        formatted = F.transform(
            spans,
            lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"]),
        )
        return F.array_join(formatted, ",")

    return find_personal_data(
        read_table(spark, source_dir, "documents"), fit_standard_tagger()
    ).select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in PATTERN_KINDS
        ),
        F.sha2(format_spans(filter_spans(*PATTERN_KINDS)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def token_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds the context limit."""
    return count_tokens(
        read_table(spark, source_dir, "documents"), COUNTING_TOKENIZER
    ).select(
        "doc_id",
        F.length(utf8_bytes("text")).cast("long").alias("n_bytes"),
        "n_tokens",
        (F.col("n_tokens") > CONTEXT_LIMIT).alias("over_limit"),
        "n_whole_tokens",
    )


def html_extraction(spark: SparkSession, source_dir: str) -> DataFrame:
    """Extract the main text of each page and count the removed blocks."""
    pages = parse_pages(read_table(spark, source_dir, "pages"))
    n_chars = F.length("text").cast("long").alias("n_chars")
    extracted = extract_main_text(pages, learn_site_styles(pages))
    return extracted.select(
        "page_id", "url", "text", n_chars, "n_removed_blocks", "n_template_blocks"
    )


def toxicity_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each document's toxicity probability. Labels in the 20% `held_out` set are excluded from training."""
    documents = read_table(spark, source_dir, "documents")
    scored = score_toxicity(
        documents, fit_toxicity(documents, _read_training_labels(spark, source_dir))
    )
    predicted = (F.col("score") >= 0.5).cast("int").alias("predicted")
    return scored.select("doc_id", _is_held_out().alias("held_out"), "score", predicted)


def url_filter(spark: SparkSession, source_dir: str) -> DataFrame:
    """Classify each page's URL. URLs matched by a rule are the training data for the models that classify the rest."""
    pages = read_table(spark, source_dir, "pages").select("page_id", "url")
    classified = classify_urls(
        pages, URL_RULES, fit_url_model(apply_rules(pages, URL_RULES))
    )
    return classified.select(
        "page_id", "host", "path", "rule", "verdict", "log_ratio", "probability"
    )


def token_alignment(spark: SparkSession, source_dir: str) -> DataFrame:
    """Align the output of two tokenizers for each document and score its token links by corpus frequency."""
    a, b = map(read_tokenizer, ALIGNED_TOKENIZERS)
    identity_map = build_identity_map(a, b)
    cols = ("doc_id", "n_a", "n_b", "n_groups")
    digest = (
        F.when(F.col("n_groups") > 0, F.sha2("groups", 256))
        .otherwise("")
        .alias("groups_sha256")
    )
    aligned = align_tokens(read_table(spark, source_dir, "documents"), a, b).select(
        *cols, digest, *ALIGNMENT_COLUMNS
    )
    with Workspace(spark).scratch() as store:
        materialized = store(aligned, compression="zstd")
        scored = score_links(
            materialized, count_links(materialized, identity_map), identity_map
        )
    return scored.select(*cols, "n_links", "n_best", "count_sum", "groups_sha256")


def embedding_whitening(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return one row per leading component of each valid embedding, with whitening diagnostics.

    A vector is invalid if any element is non-finite or overflows the fixed-point range.
    """

    def to_fixed_point(element: Column) -> Column:
        quantized = F.floor(element.cast("double") * STEPS_PER_UNIT)
        return F.when(
            F.abs(element) < 2.0**62 / STEPS_PER_UNIT, quantized + FIXED_POINT_ZERO
        )

    embeddings = read_table(spark, source_dir, "embeddings")
    vectors = embeddings.select(
        "vec_id", F.transform("embedding", to_fixed_point).alias("embedding")
    )
    model = fit_whitening(vectors, WHITENED_COMPONENTS)
    position = F.col("pos")
    whitened = whiten(vectors, model).withColumn(
        "deviation", exact_scaled_squared_distance(model)
    )
    return whitened.select("vec_id", "deviation", F.posexplode("whitened")).select(
        "vec_id",
        (position + 1).alias("component"),
        F.lit(model.count).cast("long").alias("n"),
        "deviation",
        F.col("col").alias("whitened"),
        F.lit(model.explained.tolist())
        .cast("array<double>")[position]
        .alias("explained"),
        F.lit(identity_error(vectors, model)).alias("identity_error"),
    )
