"""Compression-based language identification (Teahan, "Text classification and segmentation using
minimum cross-entropy", 2000).

Spark aggregates byte n-gram counts from the training texts into one context tree per language. The
trees are then fixed, and each text is assigned the language whose tree encodes it in the fewest
bits.
"""

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardlens.llm.columns import text_or_empty, to_utf8_bytes
from cardlens.llm.context_tree import MAX_ORDER, ContextTree, iter_ngrams
from cardlens.llm.tasks import map_slices, split_batches
from cardlens.operators.sizing import checkpoint, write_out

UNDETERMINED = "und"
_RESULT = "struct<name: string, score: double, bits: double>"


@dataclass(frozen=True)
class LanguageModel:
    """A context tree for each language, with contexts of up to ``order`` bytes.

    N-gram counts are stored in the ``nodes`` DataFrame. The sorted language names are split into
    ``groups``, and the trees in each group are loaded together.
    """

    order: int
    nodes: DataFrame
    groups: list[list[str]]

    def trees(self, languages: list[str]) -> dict[str, ContextTree]:
        """Collect the counts for ``languages`` and build their full context trees."""
        counts = (
            self.nodes.where(F.col("language").isin(languages)).toArrow().to_pandas()
        )
        return {
            name: ContextTree.from_counts(
                group["gram"].to_numpy(), group["n"].to_numpy()
            )
            for name, group in counts.sort_values("gram").groupby("language")
        }


def fit_language_model(
    docs: DataFrame,
    order: int = 3,
    max_nodes: int = 2_000_000,
    text: str = "text",
    language: str = "lang",
) -> LanguageModel:
    """Fit n-gram counts on all texts with a non-null language. Rows are not deduplicated.

    ``max_nodes`` limits the size of each broadcast, at about 32 bytes per node. Above the limit,
    the trees are split into groups and a corpus is scanned once per group, with the same result.
    A tree that exceeds the limit on its own is not split and forms its own group.
    """
    if not 0 <= order <= MAX_ORDER:
        raise ValueError(f"the order must be from 0 to {MAX_ORDER}")
    examples = docs.where(F.isnotnull(language)).select(
        F.col(language).cast("string").alias("language"),
        to_utf8_bytes(text).alias("data"),
    )
    max_order_counts = _sum_ngram_counts(
        examples.mapInArrow(
            lambda batches: _count_ngrams(batches, order),
            "language string, gram bigint, n bigint",
        )
    )
    suffixes = F.array(
        *[_last_bytes(F.col("gram"), length) for length in range(1, order + 2)]
    )
    nodes = checkpoint(
        _sum_ngram_counts(max_order_counts.withColumn("gram", F.explode(suffixes)))
    )
    return LanguageModel(order, nodes, _group_languages(nodes, max_nodes))


def identify_language(
    docs: DataFrame, model: LanguageModel, text: str = "text", output: str = "language"
) -> DataFrame:
    """Add the predicted language's ``name``, probability (``score``) and code length (``bits``).

    Ties resolve to the first name in sort order. Text that is null or has no letters is labeled
    ``und`` with score 0 and null bits, as is every text if the model has no languages. See the
    package documentation for other edge cases.
    """
    undetermined = F.struct(F.lit(UNDETERMINED), F.lit(0.0), F.lit(None)).cast(_RESULT)
    has_letter = text_or_empty(text).rlike(r"\p{L}")
    scored = docs.withColumn(output, undetermined)
    for pass_index, languages in enumerate(model.groups):
        prediction = _predict_language(model, languages, to_utf8_bytes(text))
        if pass_index:
            # Materialize the previous pass so that no task loads two groups of trees.
            scored = write_out(scored)
            prediction = _merge_predictions(F.col(output), prediction)
        scored = scored.withColumn(
            output, F.when(has_letter, prediction).otherwise(undetermined)
        )
    return scored


def _predict_language(
    model: LanguageModel, languages: list[str], data: Column
) -> Column:
    """Predict the most likely of ``languages``, with its probability normalized over that group."""
    trees, order = model.trees(languages), model.order
    trees_bc = model.nodes.sparkSession.sparkContext.broadcast(
        [tuple(trees[name]) for name in languages]
    )

    def predict_batch(texts: list[bytes]) -> Iterator[tuple]:
        bits = _code_lengths(
            texts, [ContextTree(*tree) for tree in trees_bc.value], order
        )
        min_bits = bits.min(axis=0)
        scores = 1 / np.exp2(min_bits - bits).sum(axis=0)
        return zip(
            [languages[index] for index in bits.argmin(axis=0)], scores, min_bits
        )

    return map_slices(data, predict_batch, _RESULT)


def _merge_predictions(previous: Column, current: Column) -> Column:
    """Select the better of two groups' predictions and renormalize its probability over both."""
    best = F.when(current["bits"] < previous["bits"], current).otherwise(previous)
    odds = [
        F.pow(F.lit(2), best["bits"] - pred["bits"]) / pred["score"]
        for pred in (previous, current)
    ]
    return best.withField("score", 1 / (odds[0] + odds[1]))


def _sum_ngram_counts(counts: DataFrame) -> DataFrame:
    return counts.groupBy("language", "gram").agg(F.sum("n").alias("n"))


def _group_languages(nodes: DataFrame, max_nodes: int) -> list[list[str]]:
    groups, remaining_capacity = [], 0
    for name, num_nodes in sorted(nodes.groupBy("language").count().collect()):
        if num_nodes > remaining_capacity:
            groups.append([])
            remaining_capacity = max_nodes
        groups[-1].append(name)
        remaining_capacity -= num_nodes
    return groups


def _last_bytes(ngram: Column, length: int) -> Column:
    marker = 1 << 8 * length
    return ngram.bitwiseAND(marker - 1).bitwiseOR(marker)


def _count_ngrams(
    batches: Iterator[pa.RecordBatch], order: int
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches):
        texts_by_language = defaultdict(list)
        for row in batch.to_pylist():
            texts_by_language[row["language"]].append(row["data"])
        for name, texts in texts_by_language.items():
            for ngrams, _ in iter_ngrams(texts, order):
                unique_ngrams, counts = np.unique(ngrams, return_counts=True)
                languages = pa.repeat(name, len(unique_ngrams))
                yield pa.record_batch(
                    {"language": languages, "gram": unique_ngrams, "n": counts}
                )


def _code_lengths(
    texts: list[bytes], trees: list[ContextTree], order: int
) -> np.ndarray:
    """Return code lengths in bits, indexed by (tree, text). N-gram lookups are deduplicated."""
    bits = np.zeros((len(trees), len(texts)))
    for ngrams, text_indices in iter_ngrams(texts, order):
        ngram_ids, unique_ngrams = pd.factorize(ngrams, sort=True)
        for row, tree in zip(bits, trees):
            row += np.bincount(
                text_indices, tree.code_lengths(unique_ngrams)[ngram_ids], len(texts)
            )
    return bits
