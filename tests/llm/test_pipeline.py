"""Each stage consumes the previous stage's output, and built-in operators use no Python UDFs."""

import re
from collections import Counter

import pytest
from pyspark.sql import DataFrameWriter

import corpus_pipeline
from cardlens.llm import queries
from cardlens.llm.__main__ import main
from cardlens.operators.sizing import write_out
from tests.helpers import assert_tables_equal, frame, get_physical_plan
from tests.llm.corpora import generate_text


def run_stages(spark, docs, data_dir):
    """Run all stages and return the input rows followed by each stage's output rows."""
    results = [docs.collect()]
    for _, stage in corpus_pipeline.STAGES:
        docs = write_out(stage(spark, docs, data_dir))
        results.append(docs.collect())
    return results


def test_stages_filter_mix_and_shard_expected_documents(spark, medium_data):
    texts = [generate_text(seed, 2000) for seed in range(1, 41)]
    benchmark_text = queries.read_table(spark, medium_data, "benchmark").first().text
    # The insults are synthetic test data.
    texts += [
        "You stupid idiot, you pathetic loser.",
        texts[0].upper(),
        f"{generate_text(0, 50)} {benchmark_text}",
    ]
    rows = [(doc_id, text, "abc"[doc_id % 3]) for doc_id, text in enumerate(texts)]
    docs = frame(spark, "doc_id bigint, text string, source string", rows)
    *filtered, mixed, sharded = run_stages(spark, docs, medium_data)

    dropped_by_stage = [
        {*before} - {*after} for before, after in zip(filtered, filtered[1:])
    ]
    assert [[row.doc_id for row in dropped] for dropped in dropped_by_stage] == [
        [40],
        [41],
        [42],
    ]
    assert {*mixed} <= {*filtered[-1]} and max(Counter(mixed).values()) == 2
    assert Counter(row.source for row in mixed) == {"a": 28, "b": 11, "c": 21}
    assert Counter(row[:3] for row in sharded) == Counter(mixed)
    assert len({(row.shard, row.position) for row in sharded}) == len(mixed)


def test_stages_preserve_edge_case_values_and_extra_columns(spark, small_data, odd):
    input_rows, *stage_outputs, sharded = run_stages(spark, odd, small_data)
    assert all(
        {*rows} <= {*input_rows} and list(rows[0].asDict()) == odd.columns
        for rows in stage_outputs
    )
    assert [len(rows) for rows in stage_outputs[:3]] == [len(input_rows), 7, 7]
    assert len(sharded) == len(stage_outputs[-1]) and {
        row.shard for row in sharded
    } <= {*range(8)}


def test_all_stages_handle_empty_input(spark, small_data, odd):
    assert run_stages(spark, odd.limit(0), small_data) == [[]] * 6


def test_pipeline_assigns_documents_to_eight_shards(spark, small_data):
    result = corpus_pipeline.run(spark, small_data)
    columns = queries.read_table(spark, small_data, "documents").columns
    assert result.columns == [*columns, "shard", "position"]
    assert result.select("shard").distinct().count() == 8


@pytest.mark.parametrize(
    "name", ["shard_documents", "mix_sources", "judge_quality", "find_personal_data"]
)
def test_built_in_operators_avoid_python_udfs_and_cross_joins(
    spark, small_data, monkeypatch, name
):
    plans = []

    def capture_plans(target_class, method_name, get_dataframe):
        original_method = getattr(target_class, method_name)

        def wrapper(self, *args):
            plans.append(get_physical_plan(get_dataframe(self)))
            return original_method(self, *args)

        monkeypatch.setattr(target_class, method_name, wrapper)

    capture_plans(type(spark.range(0)), "checkpoint", lambda df: df)
    capture_plans(DataFrameWriter, "parquet", lambda writer: writer._df)
    write_out(getattr(queries, name)(spark, small_data))
    assert len(plans) > 1
    assert not re.search("Python|Arrow|Pandas|Cartesian|NestedLoop", "".join(plans))


@pytest.mark.parametrize(
    "name", ["identify_languages", "scan_secrets", "find_benchmark_passages"]
)
def test_scans_use_one_arrow_udf_pass_and_no_shuffle(spark, small_data, name):
    plan_nodes = re.findall(
        r"\n\(\d+\) (\w+)", get_physical_plan(getattr(queries, name)(spark, small_data))
    )
    assert plan_nodes.count("ArrowEvalPython") == 1 and "Exchange" not in plan_nodes


@pytest.mark.parametrize("name", ["shard_documents", "remove_repeated_passages"])
def test_shuffle_output_loss_does_not_change_results(
    spark, small_data, tmp_path, request, name
):
    main([name, "--data", small_data, "--output", f"{tmp_path}/undisturbed"])
    for fixture in ("as_if_large", "losing_outputs"):
        request.getfixturevalue(fixture)
    recomputed_df = getattr(queries, name)(spark, small_data)
    assert_tables_equal(recomputed_df, spark.read.parquet(f"{tmp_path}/undisturbed"))
