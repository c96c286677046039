"""Tests for source mixing: token targets, Sainte-Laguë quotas and seeded document sampling."""

from collections import Counter

import pytest

from cardlens.llm import mixing, queries
from tests.helpers import frame, settings
from tests.llm.corpora import collect_by_doc_id, assert_preserves_input


def reference_capped_targets(sizes):
    """Allocate 150% of the total token count across sources using cyclic weights 3, 1, 2.

    Each target is capped at twice the source's size, and the excess is redistributed.
    """
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {source: (3, 1, 2)[i % 3] for i, source in enumerate(sorted_sources)}
    capped = {}
    while True:
        remaining_tokens = 1.5 * sum(sizes.values()) - sum(capped.values())
        uncapped = {
            source: weight for source, weight in weights.items() if source not in capped
        }
        targets = {
            source: remaining_tokens * weight / sum(uncapped.values())
            for source, weight in uncapped.items()
        }
        newly_capped = {
            source: 2 * sizes[source]
            for source in uncapped
            if targets[source] > 2 * sizes[source]
        }
        if not newly_capped:
            return targets | capped
        capped |= newly_capped


def make_sized_sources(spark, sizes):
    """Create enough ten-token documents to reach each source's token count."""
    sources = [source for source, size in sizes.items() for _ in range(size // 10)]
    rows = [(doc_id, "w " * 10, source) for doc_id, source in enumerate(sources)]
    return frame(spark, "doc_id bigint, text string, source string", rows)


def make_weights(spark, weights):
    return frame(spark, "source string, weight double", list(weights.items()))


def test_query_meets_redistributed_targets(spark, medium_data):
    docs = queries.read_table(spark, medium_data, "documents")
    docs_by_id = {row.doc_id: row for row in docs.collect()}
    sizes, sampled_tokens = Counter(), Counter()
    for doc in docs_by_id.values():
        sizes[doc.source] += len(doc.text.encode().split())
    targets = reference_capped_targets(sizes)
    for row in queries.mix_sources(spark, medium_data).collect():
        doc = docs_by_id.pop(row.doc_id)
        assert (row.size, row.source_size) == (
            len(doc.text.encode().split()),
            sizes[doc.source],
        )
        assert row.target == pytest.approx(targets[doc.source])
        assert 0 <= row.taken <= 2 * row.size
        sampled_tokens[doc.source] += row.taken
    assert not docs_by_id and sampled_tokens == pytest.approx(targets, rel=0.002)


def test_quotas_match_sequential_block_allocation(spark, as_if_large):
    sizes = {"a": 900, "b": 900, "c": 60, None: 540}
    weights = {"a": 53, "b": 23, "c": 41, None: 7}
    config = mixing.MixConfig(scale=0.5, shards=4, blocks_per_source=14)
    mix = mixing.mix_sources(
        make_sized_sources(spark, sizes), make_weights(spark, weights), config
    )
    assert mix.block_tokens == 30

    allocated_blocks, expected = Counter(), Counter()
    for block in range(40):
        eligible_sources = [
            source for source in sizes if 30 * allocated_blocks[source] < sizes[source]
        ]
        selected_source = max(
            eligible_sources,
            key=lambda source: weights[source] / (2 * allocated_blocks[source] + 1),
        )
        allocated_blocks[selected_source] += 1
        expected[selected_source, block // 10] += 1
    assert {
        (row.source, row.shard): row.blocks for row in mix.quotas.collect()
    } == expected

    sampled_tokens = Counter()
    for row in mix.docs.collect():
        for draw in row.mix.draws:
            sampled_tokens[row.source, draw.shard] += draw.tokens
    assert sampled_tokens == {
        source_shard: 30 * blocks for source_shard, blocks in expected.items()
    }


def test_sampling_depends_on_seed_but_not_partitioning(spark):
    docs = make_sized_sources(spark, {"a": 2000})
    weights = make_weights(spark, {"a": 1})

    def collect_sampled_tokens(df, seed):
        config = mixing.MixConfig(scale=1.5, max_repeats=3, seed=seed)
        return collect_by_doc_id(
            mixing.mix_sources(df, weights, config).docs, "mix.taken"
        )

    baseline = collect_sampled_tokens(docs, seed=1)
    assert Counter(baseline) == {10: 100, 20: 100}
    assert collect_sampled_tokens(docs, seed=2) != baseline
    with settings(spark, {"spark.sql.shuffle.partitions": "3"}):
        assert collect_sampled_tokens(docs.repartition(7), seed=1) == baseline


def test_excludes_sources_without_positive_weight(spark):
    docs = make_sized_sources(spark, dict.fromkeys("abcd", 30))
    weights = make_weights(spark, {"a": 1, "b": -1, "c": None})
    resampled_df = mixing.resample_documents(
        docs, weights, mixing.MixConfig(max_repeats=2)
    )
    assert sorted(resampled_df.collect()) == sorted(
        docs.where("source = 'a'").collect() * 2
    )


def test_meets_targets_on_edge_case_documents(odd):
    def mix_documents(docs):
        return mixing.mix_sources(
            docs, mixing.assign_cyclic_weights(docs, (3, 1, 2)), queries.MIX_CONFIG
        ).docs

    rows = assert_preserves_input(mix_documents, odd, "mix")
    sizes = Counter()
    sampled_tokens = Counter()
    for row in rows:
        sizes[row.source] += len((row.text or "").encode().split())
        sampled_tokens[row.source] += row.mix.taken
    assert {row.source: row.mix.target for row in rows} == pytest.approx(
        reference_capped_targets(sizes)
    )
    assert sampled_tokens == pytest.approx(reference_capped_targets(sizes), rel=0.002)
