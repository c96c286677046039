"""Shard sizes are balanced, positions are contiguous, and rebalancing reassigns few slots."""

import zlib
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from cardlens.llm import queries, sharding
from tests.helpers import assert_tables_equal, largest_partition_share, settings
from tests.llm.corpora import assert_preserves_input


@pytest.fixture
def store(spark, tmp_path):
    return sharding.SlotMapStore(spark, str(tmp_path / "maps"))


def make_corpus(spark, num_rows=20_000):
    text = F.repeat(
        F.concat(F.col("id").cast("string"), F.lit("é")), F.col("id") % 20 + 1
    )
    return spark.range(num_rows).select(F.col("id").alias("doc_id"), text.alias("text"))


def shard_skew_ratio(docs, slot_map):
    """Return the ratio of the largest to the smallest shard size in bytes."""
    placements_df = sharding.assign_shards(docs, slot_map).select("placement.*")
    sizes = dict(placements_df.groupBy("shard").sum("size").collect())
    assert sizes.keys() == set(range(slot_map.shards))
    return max(sizes.values()) / min(sizes.values())


def test_query_builds_eight_balanced_shards_with_contiguous_positions(
    spark, medium_data
):
    docs = queries.read_table(spark, medium_data, "documents")
    texts = {row.doc_id: row.text.encode() for row in docs.collect()}
    sizes = Counter()
    positions_by_shard = defaultdict(list)
    shards_by_text = defaultdict(set)
    for row in queries.shard_documents(spark, medium_data).collect():
        text = texts.pop(row.doc_id)
        assert (row.size, row.text_crc32) == (len(text) + 1, zlib.crc32(text))
        sizes[row.shard] += row.size
        positions_by_shard[row.shard].append(row.slot)
        shards_by_text[text].add(row.shard)
    assert not texts and sizes.keys() == set(range(8))
    assert max(sizes.values()) < 1.005 * min(sizes.values())
    assert all(
        sorted(positions) == list(range(len(positions)))
        for positions in positions_by_shard.values()
    )
    assert all(len(shards) == 1 for shards in shards_by_text.values())


def test_rebalance_reassigns_few_slots_and_retains_versions(spark, store):
    docs = make_corpus(spark)
    map_8, rerun_map, map_9, map_4 = (
        store.rebalance(docs, num_shards) for num_shards in (8, 8, 9, 4)
    )
    assert rerun_map.shard_of_slot == map_8.shard_of_slot
    target_shards = [
        new for old, new in zip(map_8.shard_of_slot, map_9.shard_of_slot) if old != new
    ]
    assert len(target_shards) < 4096 / 9 and target_shards.count(8) > 0.9 * len(
        target_shards
    )
    assert all(
        new == old
        for old, new in zip(map_9.shard_of_slot, map_4.shard_of_slot)
        if old < 4
    )
    assert (
        max(shard_skew_ratio(docs, slot_map) for slot_map in (map_8, map_9, map_4))
        < 1.005
    )
    assert (store.read(1), store.read(), map_4.version) == (map_8, map_4, 4)


def test_duplicates_exceeding_shard_size_are_split_across_shards(
    spark, store, as_if_large
):
    skewed_text = F.when(F.col("doc_id") % 3 == 0, "x" * 60).otherwise(F.col("text"))
    docs = make_corpus(spark).withColumn("text", skewed_text)
    slot_map = store.rebalance(docs, 8)
    assert len(slot_map.spread_texts) == 1
    assert shard_skew_ratio(docs, slot_map) < 1.005
    assert largest_partition_share(sharding.assign_shards(docs, slot_map)) < 0.3


def test_placements_are_independent_of_partitioning(spark, store):
    docs = make_corpus(spark, 500)
    slot_map = store.rebalance(docs, 3)
    expected = (
        sharding.assign_shards(docs, slot_map).select("doc_id", "placement.*").toArrow()
    )
    with settings(spark, {"spark.sql.shuffle.partitions": "3"}):
        actual = sharding.assign_shards(docs.repartition(5), slot_map)
        assert_tables_equal(actual.select("doc_id", "placement.*"), expected)


def test_shard_files_are_sorted_by_position(spark, store, tmp_path):
    docs = make_corpus(spark, 500)
    sharding.write_shards(
        sharding.assign_shards(docs, store.rebalance(docs, 3)), f"{tmp_path}/out"
    )
    assert_tables_equal(
        spark.read.parquet(f"{tmp_path}/out").select(docs.columns), docs
    )
    for shard in range(3):
        files = sorted((tmp_path / "out" / f"shard={shard}").glob("*.parquet"))
        placements = [
            placement
            for file in files
            for placement in pq.read_table(file)["placement"].to_pylist()
        ]
        assert [placement["position"] for placement in placements] == list(
            range(len(placements))
        )


def test_assigns_placement_to_every_edge_case_row(odd, store):
    def assign_two_shards(docs):
        return sharding.assign_shards(docs, store.rebalance(docs, 2))

    rows = assert_preserves_input(assign_two_shards, odd, "placement")
    assert all(row.placement.size == len((row.text or "").encode()) + 1 for row in rows)
    for shard in range(2):
        positions = sorted(
            row.placement.position for row in rows if row.placement.shard == shard
        )
        assert positions == list(range(len(positions)))
