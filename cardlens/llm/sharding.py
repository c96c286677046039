"""Partitioning a corpus into size-balanced shards using a fixed set of virtual slots.

Each record hashes to one of a few thousand slots, and a small versioned map assigns each slot to a
shard. To rebalance or change the shard count, Spark sums the bytes per slot and a few slots are
reassigned; records in other slots do not move. Records are processed using only built-in Spark
functions.

Identical texts share a slot, and therefore a shard. They are salted by id only if their combined
size exceeds the target shard size.
"""

import json
from bisect import bisect_left, insort
from collections.abc import Sequence
from dataclasses import asdict, dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardlens.llm.columns import document_key, text_or_empty
from cardlens.llm.hash_order import HashOrder
from cardlens.operators.naming import unique_column_name
from cardlens.sources.folder import HadoopFolder

# Stop rebalancing once the largest and smallest shards differ by at most this fraction of the mean.
_TOLERANCE = 0.002


@dataclass(frozen=True)
class SlotMap:
    """A versioned slot-to-shard mapping, with the hashes of the hot texts to salt."""

    version: int
    shards: int
    shard_of_slot: list[int]
    spread_texts: list[int]

    def slot(self, id_column: str, text: str) -> Column:
        """Return a record's virtual slot."""
        text_hash = F.xxhash64(text)
        salted_hash = F.xxhash64(document_key(id_column, text))
        slot_hash = F.when(text_hash.isin(self.spread_texts), salted_hash).otherwise(
            text_hash
        )
        return F.pmod(slot_hash, F.lit(len(self.shard_of_slot))).cast("int")

    def shard(self, slot: Column) -> Column:
        """Look up a slot's shard. The map is a single literal in the plan, so no join is needed."""
        return F.from_json(F.lit(json.dumps(self.shard_of_slot)), "array<int>")[slot]


class SlotMapStore:
    """Stores each slot map version as a small file in a directory that Spark can write to."""

    def __init__(self, spark: SparkSession, path: str, slots: int = 4096):
        self._folder = HadoopFolder(spark, path)
        self._blank = SlotMap(
            version=0, shards=0, shard_of_slot=[-1] * slots, spread_texts=[]
        )

    def read(self, version: int | None = None) -> SlotMap:
        """Read the given version, or the latest. In an empty store, all slots are unassigned."""
        name = self._folder.last("v*.json") if version is None else _file_name(version)
        return (
            self._blank
            if name is None
            else SlotMap(**json.loads(self._folder.read(name)))
        )

    def rebalance(
        self,
        docs: DataFrame,
        shards: int,
        id_column: str = "doc_id",
        text: str = "text",
    ) -> SlotMap:
        """Rebalance the latest map by byte size, then store and return it as the next version.

        Empty slots, including all slots of an empty table, are assigned round-robin.
        """
        if shards < 1:
            raise ValueError("there must be a shard")
        slot_map = self.read()
        slot_sizes = _compute_slot_sizes(docs, slot_map, id_column, text)
        target_bytes = sum(slot_sizes) / shards
        if oversized := [
            slot for slot, size in enumerate(slot_sizes) if size > target_bytes
        ]:
            candidates = docs.where(slot_map.slot(id_column, text).isin(oversized))
            hot_hashes = sorted(
                {
                    *slot_map.spread_texts,
                    *_find_hot_text_hashes(target_bytes, candidates, text),
                }
            )
            slot_map = replace(slot_map, spread_texts=hot_hashes)
            slot_sizes = _compute_slot_sizes(docs, slot_map, id_column, text)
        assignments = _rebalance_slots(slot_map.shard_of_slot, slot_sizes, shards)
        balanced = replace(
            slot_map,
            version=slot_map.version + 1,
            shards=shards,
            shard_of_slot=assignments,
        )
        self._folder.create(_file_name(balanced.version), json.dumps(asdict(balanced)))
        return balanced


def record_bytes(text: str) -> Column:
    """Return the text's UTF-8 byte length (0 for null) plus one byte for the record terminator."""
    return F.octet_length(text_or_empty(text)).cast("bigint") + 1


def assign_shards(
    docs: DataFrame,
    slot_map: SlotMap,
    seed: int = 0,
    id_column: str = "doc_id",
    text: str = "text",
    output: str = "placement",
) -> DataFrame:
    """Add each record's ``size``, ``virtual_slot``, ``shard`` and ``position`` in the shard.

    Positions are contiguous from 0, in a seeded order independent of the input partitioning. Rows
    with the same id and text get consecutive positions. See the package docstring for other edge
    cases.
    """
    slot = slot_map.slot(id_column, text)
    placement = F.struct(
        record_bytes(text).alias("size"),
        slot.alias("virtual_slot"),
        slot_map.shard(slot).alias("shard"),
    )
    assigned = docs.withColumn(output, placement)
    sort_key = F.xxhash64(F.lit("shard"), F.lit(seed), document_key(id_column, text))
    temp_column = unique_column_name("place", assigned)
    with_offsets = HashOrder(
        assigned, F.col(output)["shard"], sort_key, F.lit(1)
    ).with_place(temp_column)
    position = F.col(temp_column)["offset"]
    return with_offsets.withColumn(
        output, F.col(output).withField("position", position)
    ).drop(temp_column)


def write_shards(assigned: DataFrame, path: str, placement: str = "placement") -> None:
    """Write the output of :func:`assign_shards` as Parquet to new ``path/shard=N`` partitions.

    Multiple tasks write each shard. Reading its files in name order preserves the record order.
    """
    sort_keys = ["shard", F.col(placement)["position"]]
    with_shard = assigned.withColumn("shard", F.col(placement)["shard"])
    sorted_docs = with_shard.repartitionByRange(*sort_keys).sortWithinPartitions(
        *sort_keys
    )
    sorted_docs.write.partitionBy("shard").parquet(path)


def _file_name(version: int) -> str:
    return f"v{version:08d}.json"


def _compute_slot_sizes(
    docs: DataFrame, slot_map: SlotMap, id_column: str, text: str
) -> list[int]:
    by_slot = docs.groupBy(slot_map.slot(id_column, text)).agg(
        F.sum(record_bytes(text))
    )
    slot_sizes = dict(by_slot.collect())
    return [slot_sizes.get(slot, 0) for slot in range(len(slot_map.shard_of_slot))]


def _find_hot_text_hashes(target_bytes: float, docs: DataFrame, text: str) -> list[int]:
    """Return the hashes of texts whose copies together exceed the target shard size.

    There are fewer such texts than shards, so they are safe to collect.
    """
    groups = docs.groupBy(F.xxhash64(text)).agg(
        F.sum(record_bytes(text)).alias("bytes")
    )
    return [
        text_hash
        for text_hash, _ in groups.where(F.col("bytes") > target_bytes).collect()
    ]


def _rebalance_slots(
    shard_of_slot: Sequence[int], slot_sizes: Sequence[int], shards: int
) -> list[int]:
    """Place unassigned slots, largest first, then move slots from the largest to smallest shard."""
    assignments = list(shard_of_slot)
    slots_by_shard: list[list[tuple[int, int]]] = [[] for _ in range(shards)]
    shard_sizes = [0] * shards

    def assign_slot(slot: int, shard: int) -> None:
        assignments[slot] = shard
        shard_sizes[shard] += slot_sizes[slot]
        insort(slots_by_shard[shard], (slot_sizes[slot], slot))

    unassigned = []
    for slot, shard in enumerate(shard_of_slot):
        if 0 <= shard < shards:
            assign_slot(slot, shard)
        else:
            unassigned.append(slot)
    for slot in sorted(unassigned, key=lambda slot: -slot_sizes[slot]):
        assign_slot(
            slot,
            shard_sizes.index(min(shard_sizes)) if slot_sizes[slot] else slot % shards,
        )

    while (gap := max(shard_sizes) - min(shard_sizes)) > _TOLERANCE * sum(
        shard_sizes
    ) / shards:
        largest = shard_sizes.index(max(shard_sizes))
        smallest = shard_sizes.index(min(shard_sizes))
        # Moving any slot smaller than the gap narrows it; a slot of half the gap closes it.
        index = bisect_left(slots_by_shard[largest], (gap / 2,))
        nearest = slots_by_shard[largest][max(index - 1, 0) : index + 1]
        candidates = [(size, slot) for size, slot in nearest if 0 < size < gap]
        if not candidates:
            break
        size, slot = min(candidates, key=lambda candidate: abs(candidate[0] - gap / 2))
        slots_by_shard[largest].remove((size, slot))
        shard_sizes[largest] -= size
        assign_slot(slot, smallest)
    return assignments
