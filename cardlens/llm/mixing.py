"""Mix sources to target weights by Sainte-Laguë apportionment, using only built-in functions.

The mix consists of fixed-size token blocks. Each block is allocated to the source with the highest
quotient ``weight / (2 * allocated blocks + 1)`` that still has tokens available. Blocks fill the
shards in allocation order, so each shard holds a whole number of blocks per source and rounding
errors do not accumulate across shards.

Seeded sampling then selects the contents of the blocks. Each source's documents are concatenated in
random order, once per allowed epoch, and its quotas are filled from the start of that stream. No
document is therefore sampled twice until every document in its source has been sampled once.
Sources remain DataFrame rows throughout, so neither their number nor their size is limited.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardlens.llm.columns import document_key, word_count
from cardlens.llm.hash_order import HashOrder
from cardlens.operators.naming import unique_column_name
from cardlens.operators.ordered import ordered_table, row_number, running_sum
from cardlens.operators.sizing import Measured, checkpoint, measure
from cardlens.operators.skew import balanced_join


@dataclass(frozen=True)
class MixConfig:
    """Configuration for source mixing.

    The token budget is ``scale`` times the corpus size, and each token is used at most
    ``max_repeats`` times. Blocks are sized so that a source of average weight is allocated
    ``blocks_per_source`` of them.
    """

    scale: float = 1.0
    max_repeats: int = 1
    shards: int = 8
    blocks_per_source: int = 1024
    seed: int = 0

    def __post_init__(self) -> None:
        if (
            self.scale < 0
            or min(self.max_repeats, self.shards, self.blocks_per_source) < 1
        ):
            raise ValueError(
                "the scale must not be negative, and the counts must be positive"
            )


@dataclass(frozen=True)
class MixResult:
    """The ``docs`` annotated with sampling results, and block ``quotas`` per source and shard."""

    docs: DataFrame
    quotas: DataFrame
    block_tokens: int


def assign_cyclic_weights(
    docs: DataFrame, weights: Sequence[float], source: str = "source"
) -> DataFrame:
    """Return ``(source, weight)`` rows, cycling ``weights`` over the sorted sources, nulls last."""
    sources = docs.select(F.col(source).alias("source")).distinct()
    numbered = (
        ordered_table(sources, [F.asc_nulls_last("source")])
        .add(number=row_number())
        .rows()
    )
    weight = F.lit([float(value) for value in weights])[
        (F.col("number") - 1) % len(weights)
    ]
    return numbered.select("source", weight.alias("weight"))


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    config: MixConfig,
    tokens: Column | None = None,
    source: str = "source",
    id_column: str = "doc_id",
    text: str = "text",
    output: str = "mix",
) -> MixResult:
    """Allocate the token budget across sources by ``weights``, a ``(source, weight)`` table.

    Each document is annotated with its ``size`` in ``tokens`` (word count by default, 0 for null),
    its source's ``source_size`` and ``target``, its sampled token count (``taken``), and its
    ``draws``: the ``shard`` and ``block`` where each sample starts, and the ``tokens`` used. An
    exhausted source's shortfall is redistributed to the others by weight. Only the last draw from
    a source can be a partial document.

    Null is treated as a regular source. Sources with a missing, null or non-positive weight are not
    sampled, and duplicate weight entries are summed. Duplicate rows are separate documents. See the
    package documentation for other edge cases.
    """
    size = (
        word_count(text)
        if tokens is None
        else F.greatest(tokens.cast("bigint"), F.lit(0))
    )
    # Wrap the source in a struct to make the join key null-safe.
    source_key = F.struct(F.col(source).cast("string").alias("source"))
    rank = F.xxhash64(F.lit("mix"), F.lit(config.seed), document_key(id_column, text))
    hash_order = HashOrder(docs, source_key, rank, size)

    sources = _with_weights(hash_order.totals(), weights, config)
    budget, tokens_per_weight, block_tokens = _compute_budget(sources, config)
    targets = sources.frame.withColumn(
        "target", F.least("supply", tokens_per_weight * F.col("weight"))
    )
    quotas = checkpoint(
        _apportion(targets, sources.rows, budget, block_tokens, config.shards)
    )

    key, plan, position = (
        unique_column_name(prefix, docs) for prefix in ("source", "plan", "place")
    )
    plans = _build_sampling_plans(targets, quotas).toDF(key, plan)
    with_offsets = hash_order.with_place(position).withColumn(key, source_key)
    joined = balanced_join(
        with_offsets, plans, [key], "left", probe=docs.select(source_key.alias(key))
    )
    result = _compute_draws(
        F.col(plan), F.col(position), block_tokens, config.max_repeats
    )
    return MixResult(
        joined.withColumn(output, result).drop(key, plan, position),
        quotas.select("group.source", "shard", "blocks"),
        block_tokens,
    )


def resample_documents(
    docs: DataFrame, weights: DataFrame, config: MixConfig
) -> DataFrame:
    """Return an unchanged copy of each row for every time :func:`mix_sources` samples it.

    Rows without words are never sampled. Texts are not truncated, so the last draw from a source is
    kept only if it covers at least half of its document.
    """
    mix_column = unique_column_name("mix", docs)
    annotated = mix_sources(docs, weights, config, output=mix_column).docs
    retained_draws = F.filter(
        F.col(mix_column)["draws"],
        lambda draw: 2 * draw["tokens"] >= F.col(mix_column)["size"],
    )
    return annotated.withColumn(mix_column, F.explode(retained_draws)).drop(mix_column)


def _with_weights(totals: DataFrame, weights: DataFrame, config: MixConfig) -> Measured:
    """Return each source's ``total`` tokens, ``weight`` and ``supply`` (its token capacity)."""
    source_key = F.struct(F.col("source").cast("string").alias("source")).alias("group")
    source_weights = weights.groupBy(source_key).agg(
        F.sum(F.col("weight").cast("double")).alias("weight")
    )
    weight = F.greatest("weight", F.lit(0.0))
    supply = F.when(weight > 0, config.max_repeats * F.col("total")).otherwise(0)
    joined = totals.join(source_weights, "group", "left")
    return measure(joined.withColumns({"weight": weight, "supply": supply}))


def _compute_budget(sources: Measured, config: MixConfig) -> tuple[float, float, int]:
    """Return the token budget, tokens per unit of weight, and tokens per block.

    Uses water-filling: sources are exhausted in ascending order of supply per unit of weight.
    Assuming that a given source is the first unexhausted one yields a lower bound on the tokens per
    unit of weight. The bound is exact for the right source, so the maximum is the true value.
    """
    supply, weight = F.col("supply"), F.col("weight")
    active_weight = F.when(supply > 0, weight)
    corpus_tokens, total_supply, total_weight, mean_weight = sources.frame.agg(
        F.sum("total"), F.sum(supply), F.sum(active_weight), F.avg(active_weight)
    ).first()
    if not total_supply:
        return 0.0, 0.0, 1
    budget = float(min(config.scale * corpus_tokens, total_supply))
    sorted_sources = ordered_table(
        sources.where(supply > 0), [supply / weight, "group"]
    )
    cumulative = sorted_sources.add(
        given=running_sum(supply), weighed=running_sum(weight)
    ).rows()
    lower_bound = (budget - F.col("given") + supply) / (
        total_weight - F.col("weighed") + weight
    )
    (tokens_per_weight,) = cumulative.agg(F.max(lower_bound)).first()
    return (
        budget,
        tokens_per_weight,
        max(1, int(tokens_per_weight * mean_weight / config.blocks_per_source)),
    )


def _apportion(
    targets: DataFrame,
    num_sources: int,
    budget: float,
    block_tokens: int,
    num_shards: int,
) -> DataFrame:
    """Return the ``blocks`` and ``tokens`` allocated to each source in each shard."""
    # Every other source is rounded down by less than one block, which bounds each allocation.
    max_blocks = F.least(
        F.ceil(F.col("supply") / block_tokens),
        F.ceil(F.col("target") / block_tokens) + num_sources,
    )
    block_index = F.col("won")
    tokens = F.col("tokens")
    candidates = (
        targets.where(F.col("target") > 0)
        .withColumn("won", F.explode(F.sequence(F.lit(0), max_blocks - 1)))
        .select(
            "group",
            (F.col("weight") / (2 * block_index + 1)).alias("quotient"),
            F.least(
                F.lit(block_tokens), F.col("supply") - block_index * block_tokens
            ).alias("tokens"),
        )
    )
    ranked = ordered_table(candidates, [F.desc("quotient"), "group"]).add(
        filled=running_sum(tokens)
    )
    budget_fraction = F.try_divide(F.col("filled") - tokens / 2, F.lit(budget))
    return (
        ranked.rows()
        .where(budget_fraction < 1)
        .groupBy(
            "group", F.floor(budget_fraction * num_shards).cast("int").alias("shard")
        )
        .agg(F.count("*").alias("blocks"), F.sum(tokens).alias("tokens"))
    )


def _build_sampling_plans(targets: DataFrame, quotas: DataFrame) -> DataFrame:
    """Return each source's token counts and per-shard end offsets (``ends``) in its stream."""
    end_offset = F.sum("tokens").over(Window.partitionBy("group").orderBy("shard"))
    shard_boundaries = (
        quotas.withColumn("end", end_offset)
        .groupBy("group")
        .agg(
            F.max("end").alias("quota"),
            F.sort_array(F.collect_list(F.struct("shard", "end"))).alias("ends"),
        )
    )
    plan = F.struct("total", "target", F.zeroifnull("quota").alias("quota"), "ends")
    return targets.join(shard_boundaries, "group", "left").select("group", plan)


def _compute_draws(
    plan: Column, position: Column, block_tokens: int, max_repeats: int
) -> Column:
    size = position["amount"]

    def build_draw(start: Column) -> Column:
        return F.struct(
            F.filter(plan["ends"], lambda shard: shard["end"] > start)[0][
                "shard"
            ].alias("shard"),
            F.floor(start / block_tokens).alias("block"),
            F.least(size, plan["quota"] - start).alias("tokens"),
        )

    epochs = F.sequence(F.lit(0), F.lit(max_repeats - 1))
    starts = F.transform(
        epochs, lambda epoch: epoch * plan["total"] + position["offset"]
    )
    draws = F.transform(
        F.filter(starts, lambda start: (start < plan["quota"]) & (size > 0)), build_draw
    )
    sampled_tokens = F.aggregate(
        draws, F.lit(0).cast("bigint"), lambda acc, x: acc + x["tokens"]
    )
    return F.struct(
        size.alias("size"),
        plan["total"].alias("source_size"),
        plan["target"].alias("target"),
        sampled_tokens.alias("taken"),
        draws.alias("draws"),
    )
