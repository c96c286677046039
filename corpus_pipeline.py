"""A five-stage pipeline that turns raw documents into training shards using ``cardlens.llm``.

Each stage consumes the previous stage's output, and reads labels and benchmarks from the directory
``sf_dir``. All but the last return rows of their input unchanged, extra columns included. Every
stage accepts nulls in any column, duplicate rows and empty input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardlens.llm import decontamination, mixing, queries, sharding, simhash, toxicity
from cardlens.operators.naming import unique_column_name
from cardlens.operators.sizing import write_out


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a model trained on the ``sf_dir`` labels. Null texts are kept."""
    return toxicity.drop_toxic(docs, queries.train_toxicity_model(spark, sf_dir))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest ID in each near-duplicate cluster. Texts with no words form one cluster."""
    return simhash.drop_near_duplicates(
        docs, queries.SHINGLE_WORDS, queries.MAX_BIT_DISTANCE
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with n-gram overlap with the benchmark in ``sf_dir``. Null texts are kept."""
    ngrams = decontamination.build_benchmark_ngrams(
        queries.read_table(spark, sf_dir, "benchmark")
    )
    return decontamination.drop_contaminated(docs, ngrams)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document up to twice to match the source weights. Drop texts with no words."""
    weights = mixing.assign_cyclic_weights(docs, queries.SOURCE_WEIGHTS)
    return mixing.resample_documents(docs, weights, queries.MIX_CONFIG)


def assign_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add ``shard`` and within-shard ``position`` columns, overwriting them if they exist."""
    temp_col = unique_column_name("placement", docs)
    sharded_df = sharding.assign_shards(
        docs, queries.create_slot_map(docs), output=temp_col
    )
    shard_columns = {name: F.col(temp_col)[name] for name in ("shard", "position")}
    return sharded_df.withColumns(shard_columns).drop(temp_col)


STAGES = [
    ("toxicity", drop_toxic),
    ("simhash_near_dedup", drop_near_duplicates),
    ("benchmark_decontamination", drop_contaminated),
    ("source_mixing", mix_sources),
    ("sharding", assign_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages on ``documents``, writing each result as Parquet to the shared directory."""
    docs = queries.read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = write_out(stage(spark, docs, sf_dir))
    return docs
