"""Corpus queries over a directory of ``documents``, ``labels`` and ``benchmark`` tables."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardlens.llm import (
    decontamination,
    language,
    mixing,
    passages,
    personal_data,
    quality,
    secrets,
    sharding,
    simhash,
    toxicity,
)
from cardlens.llm.identifiers import IDENTIFIERS
from cardlens.llm.spans import format_spans
from cardlens.operators.sizing import write_out
from cardlens.session import new_scratch_path

SHARDS = 8
SOURCE_WEIGHTS = (3, 1, 2)
MIX_CONFIG = mixing.MixConfig(scale=1.5, max_repeats=2, shards=SHARDS)
SHINGLE_WORDS = 3
MAX_BIT_DISTANCE = 2


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def train_toxicity_model(spark: SparkSession, data_dir: str) -> toxicity.ToxicityModel:
    """Train the toxicity model on the labelled documents, excluding the holdout set."""
    labels = read_table(spark, data_dir, "labels").where(~_is_held_out(folds=5, fold=0))
    return toxicity.fit_toxicity(read_table(spark, data_dir, "documents"), labels)


def create_slot_map(docs: DataFrame) -> sharding.SlotMap:
    """Create the initial slot map for the documents and store it in shared scratch storage."""
    spark = docs.sparkSession
    return sharding.SlotMapStore(spark, new_scratch_path(spark, "slot-map")).rebalance(
        docs, SHARDS
    )


def shard_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to one of eight shards, balanced by byte size.

    ``slot`` is the document's position within its ``shard``. The checksum of a null text is null.
    """
    docs = read_table(spark, data_dir, "documents")
    with_checksum = docs.withColumn("text_crc32", F.crc32(F.col("text").cast("binary")))
    return sharding.assign_shards(with_checksum, create_slot_map(docs)).select(
        "doc_id",
        "placement.size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "placement.shard",
        F.col("placement.position").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"),
        "placement.virtual_slot",
    )


def mix_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the words sampled from each document for a mix 1.5 times the corpus size."""
    docs = read_table(spark, data_dir, "documents")
    mix = mixing.mix_sources(
        docs, mixing.assign_cyclic_weights(docs, SOURCE_WEIGHTS), MIX_CONFIG
    )
    shards = F.array_join(F.col("mix.draws.shard").cast("array<string>"), ",").alias(
        "shards"
    )
    return mix.docs.select("doc_id", "mix.*", shards).drop("draws")


def score_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's toxicity probability. A fifth of the labels is held out."""
    docs = read_table(spark, data_dir, "documents")
    return toxicity.score_toxicity(docs, train_toxicity_model(spark, data_dir)).select(
        "doc_id",
        _is_held_out(folds=5, fold=0).alias("held_out"),
        "toxicity.score",
        (F.col("toxicity.score") >= toxicity.TOXICITY_THRESHOLD)
        .cast("int")
        .alias("predicted"),
        F.size("toxicity.hits").alias("n_hits"),
    )


def identify_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language from its text. A third of the documents is held out."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _is_held_out(folds=3, fold=1)
    return language.identify_language(
        docs, language.fit_language_model(docs.where(~held_out))
    ).select(
        "doc_id",
        held_out.alias("held_out"),
        F.col("language.name").alias("lang_pred"),
        "language.score",
    )


def judge_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's basic counts, quality probability and filter decision."""
    docs = read_table(spark, data_dir, "documents")
    signals = write_out(
        quality.compute_quality_signals(docs).select("doc_id", "quality")
    )
    scored = quality.judge_quality(signals, quality.fit_label_model(signals))
    count_fields = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    decision_fields = ["base_failed", "kept", "probability"]
    return scored.select(
        "doc_id", *[f"quality.{name}" for name in count_fields + decision_fields]
    )


def scan_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the credentials detected in each document."""
    scanned = secrets.scan_secrets(read_table(spark, data_dir, "documents"))
    kinds = [rule.kind for rule in secrets.BASE_RULES]
    return _build_span_report(scanned.select("doc_id", "secrets.spans"), kinds)


def remove_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate passages and return each text with its removed span and character counts."""
    docs = read_table(spark, data_dir, "documents")
    n_removed_chars = F.zeroifnull(F.length("text") - F.length("passages.text")).cast(
        "bigint"
    )
    return passages.remove_repeated_passages(docs).select(
        "doc_id",
        "passages.text",
        F.size("passages.removed").cast("bigint").alias("n_removed_spans"),
        n_removed_chars.alias("n_removed_chars"),
    )


def find_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the identifiers and quasi-identifiers in each document."""
    sanitised = personal_data.sanitise(read_table(spark, data_dir, "documents"))
    return _build_span_report(
        sanitised.select("doc_id", "personal_data.spans"), IDENTIFIERS
    )


def find_benchmark_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's benchmark contamination: overlapping words and matched items."""
    ngrams = decontamination.build_benchmark_ngrams(
        read_table(spark, data_dir, "benchmark")
    )
    annotated = decontamination.find_contamination(
        read_table(spark, data_dir, "documents"), ngrams
    )
    return annotated.select(
        "doc_id",
        "contamination.n_words",
        "contamination.n_hit",
        F.size("contamination.items").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("contamination.items", ","), 256).alias("items_sha256"),
        (F.col("contamination.n_hit") > 0).alias("contaminated"),
    )


def group_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and the lowest document id in its connected component."""
    docs = read_table(spark, data_dir, "documents")
    return simhash.near_duplicate_groups(docs, SHINGLE_WORDS, MAX_BIT_DISTANCE).select(
        F.col("document.id").alias("doc_id"),
        F.format_string("%016x", "fingerprint").alias("fingerprint"),
        F.col("first.id").alias("component_id"),
    )


def _is_held_out(folds: int, fold: int) -> Column:
    doc_fold = F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds
    return doc_fold.eqNullSafe(fold)


def _build_span_report(doc_spans: DataFrame, base_kinds: Iterable[str]) -> DataFrame:
    """Report each document's span counts by base kind, a hash of those spans, and all spans."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    return doc_spans.select(
        "doc_id",
        *[
            F.size(filter_spans(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in base_kinds
        ],
        F.sha2(format_spans(filter_spans(*base_kinds)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )
