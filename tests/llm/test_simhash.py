"""SimHash fingerprints, the trie join and near-duplicate groups match brute-force results."""

import random
from itertools import combinations

import pytest
import xxhash
from pyspark.sql import functions as F

from cardlens.llm import queries, simhash, trie_join
from tests.helpers import frame, largest_partition_share
from tests.llm.corpora import LONG_TEXT


def reference_fingerprint(text):
    words = text.encode().lower().split()
    shingles = (
        [words[i : i + 3] for i in range(max(len(words) - 2, 1))] if words else []
    )
    hashes = [
        xxhash.xxh64(b" ".join(shingle), seed=42).intdigest() for shingle in shingles
    ]
    bit_counts = [sum(value >> bit & 1 for value in hashes) for bit in range(64)]
    return sum(
        1 << bit for bit, count in enumerate(bit_counts) if 2 * count > len(hashes)
    )


def hamming_distance(left, right):
    return ((left ^ right) % 2**64).bit_count()


def test_fingerprints_match_reference():
    for text in ["", " \n", "One", "É\xa0b\x0bC", "a b c d", "a " * 70_000, LONG_TEXT]:
        assert simhash.fingerprint(text.encode(), 3) % 2**64 == reference_fingerprint(
            text
        )


@pytest.mark.parametrize(
    ("max_distance", "values_per_task"),
    [*[(bits, 10_000) for bits in (0, 1, 2, 3, 20)], (2, 150)],
)
def test_trie_join_returns_each_pair_within_max_distance_once(
    spark, max_distance, values_per_task
):
    rng = random.Random(10)
    values = {0, 2**63, 2**64 - 1, *[rng.getrandbits(40) for _ in range(300)]}
    for centre in [0, 2**64 - 1, *[rng.getrandbits(64) for _ in range(30)]]:
        for _ in range(20):
            values.add(
                centre ^ sum({1 << rng.randrange(64) for _ in range(rng.randint(0, 3))})
            )
    signed_values = sorted((value + 2**63) % 2**64 - 2**63 for value in values)
    values_df = frame(spark, "value bigint", [(value,) for value in signed_values])
    actual = trie_join.find_hamming_pairs(
        values_df, max_distance, values_per_task
    ).collect()
    expected = [
        pair
        for pair in combinations(signed_values, 2)
        if hamming_distance(*pair) <= max_distance
    ]
    assert sorted(tuple(sorted(pair)) for pair in actual) == expected


def test_deep_trie_descent_keeps_replication_bounded(spark):
    scheme = trie_join._SearchScheme(max_distance=2)
    values_df = spark.range(100).select(F.xxhash64("id").alias("value"))
    members_df = trie_join._assign_to_roots(values_df, scheme)
    for depth in range(4, 21, 4):
        members_df = trie_join._descend(members_df, depth, scheme)
    assert members_df.count() == 300


def test_query_returns_connected_components_of_near_duplicate_pairs(spark, medium_data):
    docs = queries.read_table(spark, medium_data, "documents").collect()
    fingerprints = {row.doc_id: reference_fingerprint(row.text) for row in docs}
    groups = {doc_id: {doc_id} for doc_id in fingerprints}
    for left_id, right_id in combinations(fingerprints, 2):
        if hamming_distance(fingerprints[left_id], fingerprints[right_id]) <= 2:
            merged = groups[left_id] | groups[right_id]
            groups |= dict.fromkeys(merged, merged)
    expected = [
        (doc_id, f"{fingerprints[doc_id]:016x}", min(groups[doc_id]))
        for doc_id in sorted(fingerprints)
    ]
    assert (
        sorted(queries.group_near_duplicates(spark, medium_data).collect()) == expected
    )


def test_groups_near_duplicates_transitively(spark, monkeypatch, as_if_large):
    monkeypatch.setattr(simhash, "fingerprint", lambda data, _: 2 ** int(data) - 1)
    rows = [(40 - bits, str(bits)) for bits in [*range(0, 30, 2), 31, 33]]
    deduplicated_df = simhash.drop_near_duplicates(
        frame(spark, "doc_id bigint, text string", rows)
    )
    assert sorted(deduplicated_df.collect()) == [(7, "33"), (12, "28")]


def test_large_duplicate_group_does_not_skew_partitions(spark, as_if_large):
    text = (
        F.when(F.col("id") % 2 == 0, F.col("id"))
        .otherwise(-1)
        .cast("string")
        .alias("text")
    )
    groups = simhash.near_duplicate_groups(
        spark.range(4000).select("id", text), id_column="id"
    )
    assert groups.where("first.id = 1").count() == 2000
    assert largest_partition_share(groups) < 0.35


def test_deduplicates_edge_case_rows_to_one_per_group(odd):
    groups = simhash.near_duplicate_groups(odd).collect()
    assert {(row.document.id, row.first.id) for row in groups} == {
        *[(doc_id, 1) for doc_id in (1, 2, 3, None)],
        *[(doc_id, doc_id) for doc_id in (4, 5, 6, 8, None)],
        (7, 6),
    }
    assert len(groups) == odd.count()
    deduplicated_df = simhash.drop_near_duplicates(odd)
    assert deduplicated_df.columns == odd.columns and {*deduplicated_df.collect()} <= {
        *odd.collect()
    }
    assert sorted(row.doc_id or 0 for row in deduplicated_df.collect()) == [
        0,
        1,
        4,
        5,
        6,
        6,
        8,
    ]
    assert simhash.drop_near_duplicates(odd.limit(0)).collect() == []
