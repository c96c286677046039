"""Test ML models against their optimality conditions and on held-out data."""

from unittest.mock import patch

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.clustering import KMeans

from cardlens import sqlspec
from cardlens.operators.sizing import measure
from cardlens.plans.dataset import Dataset
from cardlens.plans.loading.cleaning import clean_loans
from cardlens.plans.models import approval, queries, segments, spending_patterns
from tests.helpers import frame, raw_table, run_sql, sorted_rows


@pytest.mark.parametrize("data", ["medium_data", "awkward_data"])
def test_approval_coefficients_converge_to_zero_gradient(spark, request, data):
    data_dir = request.getfixturevalue(data)
    loans = run_sql(sqlspec.get_statement("loans"), data_dir).to_pandas()
    loans = loans[loans.application_status.isin(["Y", "N"])]
    features = pd.DataFrame(
        {
            "intercept": True,
            "male": loans.gender == "Male",
            "married": loans.married == "Yes",
            "self_employed": loans.self_employed == "Yes",
            "credit_history": loans.credit_history == 1,
            "dependents": loans.dependents > 0,
        }
    ).astype(float)
    factors = (
        queries.loan_approval_factors(spark, data_dir).toPandas().set_index("term")
    )
    weights = np.log(factors.odds_ratio)
    errors = 1 / (1 + np.exp(-features @ weights)) - (loans.application_status == "Y")
    assert factors.row_count.to_dict() == features.sum().to_dict()
    assert (features.T @ errors + weights).abs().max() < 1e-7


def test_odds_ratios_are_one_without_labeled_rows(spark):
    loans = clean_loans(raw_table(spark, "loan_applications", [{"gender": "Male"}]))
    assert {
        row[1:] for row in sorted_rows(approval.compute_approval_odds_ratios(loans))
    } == {(0, 1.0)}


def test_scores_match_lookup_baseline_on_test_split(spark, medium_data, warehouse):
    scores = queries.loan_approval_scores(spark, medium_data, warehouse.path).toPandas()
    test = scores[scores.data_split == "test"]
    label_prob = test.approve_chance.where(
        test.application_status == "Y", 1 - test.approve_chance
    )
    baseline_sql = sqlspec.get_statement("lookup_table_log_loss")
    ((total_count, test_count, baseline_loss),) = sorted_rows(
        run_sql(baseline_sql, medium_data)
    )
    assert (len(scores), len(test)) == (total_count, test_count)
    assert -np.log(label_prob).mean() <= baseline_loss + 0.01
    assert ((scores.approve_chance >= 0.5) == (scores.predicted_status == "Y")).all()

    metrics = warehouse["approval_model"].read().first()
    assert metrics.log_loss == pytest.approx(-np.log(label_prob).mean())
    is_correct = test.predicted_status == test.application_status
    assert metrics.accuracy == pytest.approx(is_correct.mean())


def test_saved_model_scores_unseen_categories_and_ignores_gender_and_test_labels(
    spark, warehouse
):
    def make_loans(rows):
        return clean_loans(raw_table(spark, "loan_applications", rows))

    labeled_rows = [
        {
            "application_id": n,
            "income_band": "A",
            "application_status": "Y" if n % 5 else "N",
        }
        for n in [*range(1, 5), *range(5, 500, 5)]
    ]
    scores = approval.train_and_score(warehouse, make_loans(labeled_rows))
    assert {row.predicted_status for row in scores.collect()} == {"Y"}

    new_loans = make_loans(
        [
            {"gender": gender, "income_band": "new"}
            for gender in ("Male", "Female", None)
        ]
    )
    scored = approval.score(
        approval.load_approval_model(warehouse), new_loans
    ).collect()
    (probability,) = {row.approve_chance for row in scored}
    assert len(scored) == 3 and 0 < probability < 1


def check_segments(warehouse, transactions):
    members = (
        segments.segment_customers(warehouse, transactions)
        .toPandas()
        .set_index("cust_ssn")
    )
    customer_types = (
        transactions.select("cust_ssn", "transaction_type").dropna().toPandas()
    )
    counts = pd.crosstab(customer_types.cust_ssn, customer_types.transaction_type)
    assert members.txn_count.to_dict() == counts.sum(axis=1).to_dict()

    profiles = counts.div(counts.sum(axis=1), axis=0).loc[members.index]
    centroids = profiles.groupby(members.segment_no).mean()
    assigned_dist = np.linalg.norm(
        profiles.values - centroids.loc[members.segment_no].values, axis=1
    )
    nearest_dist = np.linalg.norm(
        profiles.values[:, None] - centroids.values, axis=2
    ).min(axis=1)
    distinct_count = len(profiles.drop_duplicates())
    assert np.abs(assigned_dist - members.centre_distance).max() < 1e-6
    assert (assigned_dist <= nearest_dist + 1e-9).mean() >= 0.98
    assert (
        len(profiles.assign(segment=members.segment_no).drop_duplicates())
        == distinct_count
    )
    assert len(centroids) == min(distinct_count, 5) and set(centroids.index) <= {
        1,
        2,
        3,
        4,
        5,
    }

    for segment_no, size, txn_type, share in sorted_rows(
        warehouse["segment_centres"].read()
    ):
        assert size == (members.segment_no == segment_no).sum()
        assert share == pytest.approx(centroids.loc[segment_no, txn_type])


def test_segmentation_on_typical_data(spark, medium_data, warehouse):
    check_segments(warehouse, Dataset(spark, medium_data).transactions)


def test_segmentation_on_edge_case_data(spark, awkward_data, warehouse, as_if_large):
    check_segments(warehouse, Dataset(spark, awkward_data).transactions)


def test_fewer_profiles_than_segments(spark, warehouse):
    rows = [
        (ssn, txn_type)
        for ssn in range(30)
        for txn_type in ["a", "ab", "aabb"][ssn % 3]
    ]
    check_segments(
        warehouse, frame(spark, "cust_ssn bigint, transaction_type string", rows)
    )


def test_all_segments_are_populated_when_only_rare_types_differ(spark, warehouse):
    common_types = [f"common {n}" for n in range(70)]
    rows = [
        (ssn, txn_type)
        for ssn in range(7)
        for txn_type in [*common_types, f"rare {ssn}"]
    ]
    check_segments(
        warehouse, frame(spark, "cust_ssn bigint, transaction_type string", rows)
    )


def test_trend_zero_fills_missing_months_and_requires_two_months(spark):
    def fit_trends(rows):
        ddl = "branch_code bigint, month_key string, transaction_value double"
        return sorted_rows(spending_patterns.fit_branch_trends(frame(spark, ddl, rows)))

    assert fit_trends([(1, "202311", 30.0), (2, "202401", None)]) == [
        (1, 3, 10.0, -15.0, "202402", -20.0),
        (2, 3, 0.0, 0.0, "202402", 0.0),
    ]
    assert fit_trends([(1, "202312", 30.0)]) == [(1, 1, 30.0, None, "202401", None)]


def test_segmentation_features_include_rare_types(spark, warehouse):
    # All customers use the 100 common types equally, so only the rare types separate the clusters.
    rows = [
        (ssn, txn_type)
        for ssn in range(50)
        for txn_type in [*map(str, range(100)), str(ssn), *[f"rare {ssn % 5}"] * 50]
    ]
    transactions = frame(spark, "cust_ssn bigint, transaction_type string", rows)
    with patch.object(KMeans, "fit", autospec=True, side_effect=KMeans.fit) as fit_spy:
        members = segments.segment_customers(warehouse, transactions).collect()
    assert fit_spy.call_args.args[1].first().features.size == 105
    assert len({(row.cust_ssn % 5, row.segment_no) for row in members}) == 5
    assert {row.segment_no for row in members} == {1, 2, 3, 4, 5}


def test_scoring_works_after_measuring_dataframe_in_same_session(spark, small_data):
    loans = measure(
        Dataset(spark, small_data).loans.where("application_status IN ('Y', 'N')")
    )
    scores = approval.score(approval.fit_approval_model(loans.frame), loans.frame)
    assert scores.where("approve_chance > 0").count() == loans.rows
