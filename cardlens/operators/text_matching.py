"""Substring and fuzzy string matching using equi-joins instead of all-pairs comparison."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardlens.operators.sizing import checkpoint, measure
from cardlens.operators.skew import balanced_join
from cardlens.session import get_shuffle_partitions

MAX_EDITS = 2
_SLOTS_PER_SEGMENT = 32
# Up to this many comparisons cost less than generating the wildcard patterns of a typical name.
DIRECT_COMPARISON_LIMIT = 256


def _substring_between(text: Column, start: Column, end: Column) -> Column:
    """Return the substring from zero-based offset ``start`` up to but excluding ``end``."""
    return F.substr(text, start + 1, end - start)


def with_contained_values(df: DataFrame, input_col: str, output_col: str) -> DataFrame:
    """Repeat each row for every ``input_col`` value that its own value contains, as ``output_col``.

    The column must be unique and not null. Each value is expanded into substrings of the lengths
    that occur, and those are looked up, so the work grows linearly with the number of values.
    """
    values = measure(df)
    text, length = F.col(input_col), F.col("_size")
    lengths = values.frame.agg(F.collect_set(F.length(text))).scalar()
    starts = F.sequence(F.lit(1), F.length(text) - length + 1)
    substrings = F.array_distinct(
        F.transform(starts, lambda start: F.substr(text, start, length))
    )
    candidates = (
        values.frame.withColumn("_sizes", lengths)
        .withColumn("_size", F.explode("_sizes"))
        .where(length <= F.length(text))
        .select(*df.columns, F.explode(substrings).alias(output_col))
    )
    return balanced_join(
        candidates, values.select(text.alias(output_col)), [output_col], "left_semi"
    )


def link_similar(
    entries: DataFrame,
    node_col: str,
    text_col: str,
    block: Sequence[str],
    direct_limit: int = DIRECT_COMPARISON_LIMIT,
) -> DataFrame:
    """Return edges ``(a, b)`` connecting nodes in a block whose texts are at most two edits apart.

    Two edits leave one of a text's three segments intact, so only entries that share a segment can
    match (Li, Deng, Wang and Feng, "Pass-Join", 2011). If at most ``direct_limit`` entries share
    it, their edit distance is computed. Entries with a more frequent segment are linked through
    wildcard patterns, which needs no pairwise comparisons. Both methods are exact.
    """
    entries = entries.select(
        F.col(node_col).alias("node"),
        F.col(text_col).alias("text"),
        F.struct(*block).alias("block"),
    )
    # Link exact duplicates directly, and fuzzy-match only one representative of each.
    distinct_texts = checkpoint(
        entries.groupBy("block", "text").agg(
            F.min("node").alias("node"),
            (F.min("node") < F.max("node")).alias("is_repeated"),
        )
    )
    duplicates = distinct_texts.where("is_repeated").select(
        "block", "text", F.col("node").alias("a")
    )
    exact_edges = (
        balanced_join(entries, duplicates, ["block", "text"])
        .select("a", "node")
        .toDF("a", "b")
    )

    segments = _explode_segments(distinct_texts.drop("is_repeated"))
    shared_segments = (
        segments.groupBy("third")
        .agg(
            F.count("*").alias("sharers"),
            (F.min("node") < F.max("node")).alias("is_shared"),
        )
        .where("is_shared")
        .select("third", (F.col("sharers") > direct_limit).alias("is_popular"))
    )
    candidates = checkpoint(
        balanced_join(segments, measure(shared_segments), ["third"])
    )
    edges = exact_edges.unionByName(
        _link_by_distance(candidates.where(~F.col("is_popular")))
    )
    frequent = candidates.where("is_popular").select("node", "text", "block")
    return (
        edges if frequent.isEmpty() else edges.unionByName(_link_by_patterns(frequent))
    )


def _explode_segments(entries: DataFrame) -> DataFrame:
    """Return one row per entry and segment it may share with a text up to two characters longer.

    ``is_own`` marks the three segments of the text itself.
    """
    # The first segment can only be a prefix and the last a suffix. The middle one is needed
    # only if there is one edit on either side of it, which shifts it by at most one character.
    placements = [
        f"named_struct('longer', {length_diff}, 'part', {segment}, 'shift', {shift})"
        for length_diff in range(MAX_EDITS + 1)
        for segment, shifts in enumerate(
            [[0], range(-1, 2 - length_diff), [-length_diff]]
        )
        for shift in shifts
    ]
    length_diff = F.col("longer")
    segment = F.col("part")
    shift = F.col("shift")
    length = F.length("text") + length_diff
    start, end = [
        (length * bound / 3).cast("int") + shift for bound in (segment, segment + 1)
    ]
    return entries.selectExpr("*", f"inline(array({', '.join(placements)}))").select(
        *entries.columns,
        F.xxhash64(
            "block", length, segment, _substring_between(F.col("text"), start, end)
        ).alias("third"),
        ((length_diff == 0) & (shift == 0)).alias("is_own"),
    )


def _link_by_distance(candidates: DataFrame) -> DataFrame:
    entry = F.struct("node", "text", "block")
    own_segments = candidates.where("is_own").select("third", entry.alias("owner"))
    pairs = own_segments.join(candidates.select("third", entry.alias("other")), "third")
    return pairs.where(
        (F.col("owner.node") != F.col("other.node"))
        & (F.col("owner.block") == F.col("other.block"))
        & (F.levenshtein("owner.text", "other.text", threshold=MAX_EDITS) >= 0)
    ).select(F.col("owner.node").alias("a"), F.col("other.node").alias("b"))


def _link_by_patterns(entries: DataFrame) -> DataFrame:
    """Link texts that share a pattern with two wildcards, each matching zero or one character.

    That is equivalent to being at most two edits apart. A wildcard takes one of 2n + 1 slots: the
    even ones lie between characters and the odd ones cover a character.
    """
    text = F.col("text")
    first = F.col("first")
    second = F.col("second")
    last_slot = F.length(text) * 2

    def text_between(after_slot: Column, before_slot: Column) -> Column:
        return _substring_between(
            text, F.shiftright(after_slot + 1, 1), F.shiftright(before_slot, 1)
        )

    pattern = F.array(
        text_between(F.lit(0), first),
        text_between(first, second),
        text_between(second, last_slot),
    )
    # Each text explodes into hundreds of rows, so repartition first, splitting long texts into
    # several slot ranges.
    start = F.col("start")
    step = F.lit(_SLOTS_PER_SEGMENT)
    patterns = (
        entries.withColumn("start", F.explode(F.sequence(F.lit(0), last_slot, step)))
        .repartition(
            get_shuffle_partitions(entries.sparkSession), "node", "text", "start"
        )
        .distinct()
        .withColumn(
            "first", F.explode(F.sequence(start, F.least(start + step - 1, last_slot)))
        )
        .withColumn("second", F.explode(F.sequence(first + first % 2, last_slot)))
        .select("node", "block", pattern.alias("pattern"))
    )
    # Only a 128-bit digest of block and pattern is shuffled. The texts are distinct, so the number
    # matching one pattern is bounded by the square of the alphabet size.
    digest = [
        F.xxhash64(F.lit(half), "block", "pattern").alias(half)
        for half in ("high", "low")
    ]
    min_node = F.min("node").over(Window.partitionBy("high", "low"))
    return patterns.select("node", *digest).select(
        min_node.alias("a"), F.col("node").alias("b")
    )
