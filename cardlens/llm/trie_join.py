"""Find all pairs of 64-bit values within a Hamming distance using a binary trie self-join.

The join traverses pairs of trie nodes. Each step into differing branches adds one error, and a
pair is pruned when it exceeds the error budget or either node is empty. Spark traverses the top of
the trie, a few bits per pass, with one row per value and node pair. A pair with few enough values
is processed by a single task. Larger pairs descend further, so dense regions are split as deeply
as needed and no task holds more than a fixed number of values.

Near the root every node is populated, so allowing errors there only multiplies the pairs. The join
avoids this with a search scheme (Kucherov et al., 2016). Values within distance k match exactly in
one of k + 1 bit blocks, so the trie is searched k + 1 times. Each search (``turn``) rotates a
different block to the root and allows errors only below it. Within that block, a value belongs to
one node pair per search.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardlens.operators.sizing import measure, write_out
from cardlens.operators.skew import balanced_join
from cardlens.session import get_shuffle_partitions

_BITS_PER_PASS = 4
_PAIR_BATCH_SIZE = 1 << 16
# Key of a node pair: search index, lower prefix, XOR of the two prefixes, and prefix length.
_PAIR_KEYS = ["turn", "prefix", "flips", "depth"]


@dataclass(frozen=True)
class _SearchScheme:
    """The bit rotations and error budgets used to search the trie."""

    max_distance: int

    @property
    def block_bits(self) -> int:
        return 64 // (self.max_distance + 1)

    def budget(self, depth: int) -> int:
        """Return the number of errors allowed within the first ``depth`` bits."""
        return self.max_distance if depth > self.block_bits else 0

    def rotations(self, column: str) -> Column:
        """Return an array with the rotated value for each search."""
        shifts = [
            search_index * self.block_bits
            for search_index in range(self.max_distance + 1)
        ]
        parts = [
            (F.shiftleft(column, n), F.shiftrightunsigned(column, -n % 64))
            for n in shifts
        ]
        return F.array(*[high.bitwiseOR(low) for high, low in parts])

    def new_pairs(self, search_index: int, rotated: np.ndarray) -> np.ndarray:
        """Undo the rotation of a 2 x n array of pairs, dropping those another search emits."""
        shift = search_index * self.block_bits
        pairs = rotated >> np.uint64(shift) | rotated << np.uint64(-shift % 64)
        for block in range(search_index + 1):
            mask = np.uint64(
                (2**self.block_bits - 1) << (64 - (block + 1) * self.block_bits)
            )
            block_matches = (pairs[0] ^ pairs[1]) & mask == 0
            pairs = pairs.compress(
                block_matches if block == search_index else ~block_matches, axis=1
            )
        return pairs


def find_hamming_pairs(
    values: DataFrame, max_distance: int, values_per_task: int = 250_000
) -> DataFrame:
    """Return each pair ``(a, b)`` of values within ``max_distance`` exactly once.

    The ``value`` column must be distinct. ``values`` is read more than once, so it should be
    materialized.
    """
    if values_per_task < 2:
        raise ValueError("a task must take at least two values")
    if not 0 <= max_distance < 64:
        raise ValueError("the distance must be from 0 to 63")
    scheme = _SearchScheme(max_distance)
    members, task_inputs = _assign_to_roots(values, scheme), []
    for depth in range(_BITS_PER_PASS, 65, _BITS_PER_PASS):
        members = _descend(members, depth, scheme)
        pairs = measure(_count_active_pairs(members, depth))
        is_large = F.col("size") > values_per_task
        small_pair_rows, large_pair_rows = (
            balanced_join(
                members,
                pairs.where(condition).select(*_PAIR_KEYS),
                _PAIR_KEYS,
                "left_semi",
            )
            for condition in (~is_large, is_large)
        )
        task_inputs.append(small_pair_rows)
        if pairs.frame.where(is_large).isEmpty():
            break
        members = write_out(large_pair_rows.select("turn", "value", "flips"))

    def search_node_pair(
        key: tuple, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        search_index, _, flips, depth = (field.as_py() for field in key)
        group_values = np.concatenate(
            [batch["value"].to_numpy() for batch in batches]
        ).view(np.uint64)
        for matches in _traverse_trie(
            np.sort(group_values), depth, flips % 2**64, scheme
        ):
            a, b = scheme.new_pairs(search_index, matches).view(np.int64)
            yield pa.record_batch({"a": a, "b": b})

    num_partitions = get_shuffle_partitions(values.sparkSession)
    partitioned = reduce(DataFrame.unionByName, task_inputs).repartition(
        num_partitions, *_PAIR_KEYS
    )
    return partitioned.groupBy(*_PAIR_KEYS).applyInArrow(
        search_node_pair, "a bigint, b bigint"
    )


def _node_prefix(depth: int) -> Column:
    return F.shiftleft(F.shiftright("value", 64 - depth), 64 - depth)


def _assign_to_roots(values: DataFrame, scheme: _SearchScheme) -> DataFrame:
    rotated = F.posexplode(scheme.rotations("value")).alias("turn", "value")
    return values.select(rotated, F.lit(0).cast("bigint").alias("flips"))


def _descend(members: DataFrame, depth: int, scheme: _SearchScheme) -> DataFrame:
    """Assign each value to the node pairs at ``depth`` reachable within its error budget."""
    free_bits = min(max(depth - scheme.block_bits, 0), _BITS_PER_PASS)
    new_flips = F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(2**free_bits - 1)))
    return (
        members.select("turn", "value", "flips", new_flips.alias("new_flips"))
        .withColumn(
            "flips", F.col("flips").bitwiseOR(F.shiftleft("new_flips", 64 - depth))
        )
        .where(F.bit_count("flips") <= scheme.budget(depth))
        .select(
            "turn",
            F.least(
                _node_prefix(depth), _node_prefix(depth).bitwiseXOR(F.col("flips"))
            ).alias("prefix"),
            "flips",
            F.lit(depth).alias("depth"),
            "value",
        )
    )


def _count_active_pairs(members: DataFrame, depth: int) -> DataFrame:
    """Return the ``size`` of each pair of non-empty nodes. Self-pairs need at least two values."""
    size = F.col("size")
    first_node_size = F.col("under_first")
    pair_counts = members.groupBy(*_PAIR_KEYS).agg(
        F.count("*").alias("size"),
        F.count_if(_node_prefix(depth) == F.col("prefix")).alias("under_first"),
    )
    return pair_counts.where(
        (size > 1) & ((F.col("flips") == 0) | first_node_size.between(1, size - 1))
    )


def _traverse_trie(
    values: np.ndarray, depth: int, flips: int, scheme: _SearchScheme
) -> Iterator[np.ndarray]:
    """Yield 2 x n arrays of matching pairs from the sorted values of one node pair.

    A node is an index range into ``values``. A frontier has one column per node pair: the start and
    end of both nodes, and the error count. Large frontiers are traversed depth-first in batches.
    """

    @cache
    def cumulative_ones(bit: int) -> np.ndarray:
        return np.append(0, values >> np.uint64(bit) & np.uint64(1) > 0).cumsum(
            dtype=np.int32
        )

    def get_children(start: np.ndarray, end: np.ndarray, bit: int) -> list[tuple]:
        middle = end - cumulative_ones(bit)[end] + cumulative_ones(bit)[start]
        return [(start, middle), (middle, end)]

    prefixes = values >> np.uint64(64 - depth)
    size = len(values)
    split = np.count_nonzero(prefixes == prefixes[0])
    root = [0, split, split if flips else 0, size, flips.bit_count()]
    stack = [(63 - depth, np.array(root, np.int32)[:, None])]
    while stack:
        bit, frontier = stack.pop()
        is_leaf_pair = (frontier[1] - frontier[0] == 1) & (
            frontier[3] - frontier[2] == 1
        )
        a = values[frontier[0, is_leaf_pair]]
        b = values[frontier[2, is_leaf_pair]]
        if (
            is_match := (a != b) & (np.bitwise_count(a ^ b) <= scheme.max_distance)
        ).any():
            yield np.stack([a[is_match], b[is_match]])
        if is_leaf_pair.all():
            continue
        a_start, a_end, b_start, b_end, errors = frontier.compress(
            ~is_leaf_pair, axis=1
        )
        child_pairs = []
        b_children = get_children(b_start, b_end, bit)
        for a_bit, a_node in enumerate(get_children(a_start, a_end, bit)):
            for b_bit, b_node in enumerate(b_children):
                child_errors = errors + (a_bit != b_bit)
                non_empty = (a_node[0] < a_node[1]) & (b_node[0] < b_node[1])
                is_active = (
                    non_empty
                    & (child_errors <= scheme.budget(64 - bit))
                    & (a_node[0] <= b_node[0])
                )
                child_pairs.append(
                    np.stack([*a_node, *b_node, child_errors]).compress(
                        is_active, axis=1
                    )
                )
        frontier = np.hstack(child_pairs)
        for start in range(0, frontier.shape[1], _PAIR_BATCH_SIZE):
            stack.append((bit - 1, frontier[:, start : start + _PAIR_BATCH_SIZE]))
