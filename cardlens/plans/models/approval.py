"""Logistic regression models of loan approval.

All features are categorical, so applications are pre-aggregated by feature combination. Training
on these weighted rows produces the same model as training on the individual applications.
"""

import uuid

import numpy as np
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardlens.operators.sizing import checkpoint
from cardlens.operators.skew import balanced_join
from cardlens.plans.reports.loans import is_approved, is_rejected
from cardlens.session import new_scratch_path, run_concurrently
from cardlens.sources.warehouse import Warehouse

# Features used for scoring. Gender and marital status are intentionally excluded.
FEATURE_COLUMNS = (
    "dependents",
    "education",
    "self_employed",
    "credit_history",
    "property_area",
    "income_band",
)
_NUM_HASH_FEATURES = 2**12
_MIN_PROBABILITY = 1e-6


def _is_decided() -> Column:
    return is_approved() | is_rejected()


def compute_approval_odds_ratios(loans: DataFrame) -> DataFrame:
    """Compute the adjusted odds ratio of each binary feature over decided applications.

    The coefficients minimise the total log loss plus an L2 penalty of half their sum of squares,
    including the intercept.
    """
    terms = {
        "intercept": F.lit(True),
        "male": F.col("gender") == "Male",
        "married": F.col("married") == "Yes",
        "self_employed": F.col("self_employed") == "Yes",
        "credit_history": F.col("credit_history") == 1,
        "dependents": F.col("dependents") > 0,
    }
    flags = [
        F.when(condition, 1).otherwise(0).alias(term)
        for term, condition in terms.items()
    ]
    # Safe to collect: five binary features produce at most 32 rows.
    groups = (
        loans.where(_is_decided())
        .groupBy(*flags)
        .agg(F.count("*"), F.count_if(is_approved()))
    )
    counts = np.array(groups.collect(), dtype=np.int64).reshape(-1, len(terms) + 2)
    design = counts[:, :-2]
    decided_counts = counts[:, -2]
    approved_counts = counts[:, -1]
    odds_ratios = np.exp(_fit_ridge_logistic(design, decided_counts, approved_counts))
    factors = [
        F.struct(F.lit(term), F.lit(int(row_count)).cast("bigint"), F.lit(float(ratio)))
        for term, row_count, ratio in zip(terms, decided_counts @ design, odds_ratios)
    ]
    return loans.sparkSession.range(1, numPartitions=1).select(
        F.inline(F.array(*factors)).alias("term", "row_count", "odds_ratio")
    )


def _fit_ridge_logistic(
    design: np.ndarray, trials: np.ndarray, successes: np.ndarray
) -> np.ndarray:
    """Fit with Newton's method, capping each step's log-odds change at 1 to ensure convergence."""
    weights = np.zeros(design.shape[1])
    for _ in range(1000):
        probs = 1 / (1 + np.exp(-design @ weights))
        gradient = design.T @ (trials * probs - successes) + weights
        hessian = (design.T * (trials * probs * (1 - probs))) @ design + np.eye(
            len(weights)
        )
        step = np.linalg.solve(hessian, gradient)
        weights -= step / np.abs(design @ step).max(initial=1.0)
        if np.abs(step).max() < 1e-11:
            break
    return weights


def with_data_split(loans: DataFrame) -> DataFrame:
    """Add ``data_split``: ``test`` or ``train`` based on ID, or ``unlabelled`` if undecided."""
    split = F.when(F.col("application_id") % 5 == 0, "test").otherwise("train")
    return loans.withColumn(
        "data_split", F.when(_is_decided(), split).otherwise("unlabelled")
    )


def _categorical_features() -> dict[str, Column]:
    """Build string features from the ``traits`` struct, treating null as a separate category."""
    source_columns = {name: [name] for name in FEATURE_COLUMNS}
    source_columns["credit_and_income"] = ["credit_history", "income_band"]
    return {
        name: F.to_json(F.struct(*[f"traits.{column}" for column in columns]))
        for name, columns in source_columns.items()
    }


def fit_approval_model(labelled_loans: DataFrame) -> PipelineModel:
    """Train a model that predicts approval probability, using decided applications.

    Feature hashing keeps the model size fixed at any cardinality and gives unseen values no weight.
    """
    grouped = labelled_loans.groupBy(
        F.struct(*FEATURE_COLUMNS).alias("traits"),
        is_approved().cast("double").alias("label"),
    ).agg(F.count("*").alias("weight"))
    # Add one approval and one rejection with null features as a prior, so a fit always exists.
    prior = labelled_loans.sparkSession.range(2, numPartitions=1).select(
        F.col("id").cast("double").alias("label"), F.lit(1).alias("weight")
    )
    training = checkpoint(
        grouped.unionByName(prior, allowMissingColumns=True).withColumns(
            _categorical_features()
        )
    )
    (total_weight,) = training.agg(F.sum("weight")).first()
    hasher = FeatureHasher(
        inputCols=list(_categorical_features()),
        outputCol="features",
        numFeatures=_NUM_HASH_FEATURES,
    )
    # Spark averages the loss, so this regParam puts a standard normal prior on each coefficient.
    regression = LogisticRegression(
        weightCol="weight", regParam=1 / total_weight, standardization=False, tol=1e-4
    )
    # Save and reload the model to drop its training summary. The summary references the session,
    # which cannot be serialized for tasks once DataFrame.observe has been used.
    path = new_scratch_path(labelled_loans.sparkSession, "model")
    Pipeline(stages=[hasher, regression]).fit(training).save(path)
    return PipelineModel.load(path)


def score(model: PipelineModel, loans: DataFrame) -> DataFrame:
    """Add ``approve_chance`` and ``predicted_status``, scoring each feature combination once."""
    applications = loans.withColumn("traits", F.struct(*FEATURE_COLUMNS))
    probability = vector_to_array("probability")[1]
    clipped = F.least(
        F.greatest(probability, F.lit(_MIN_PROBABILITY)), F.lit(1 - _MIN_PROBABILITY)
    )
    unique_features = (
        applications.select("traits").distinct().withColumns(_categorical_features())
    )
    scores = model.transform(unique_features).select(
        "traits", clipped.alias("approve_chance")
    )
    predicted_status = F.when(F.col("approve_chance") >= 0.5, "Y").otherwise("N")
    return balanced_join(applications, scores, ["traits"]).select(
        *loans.columns, "approve_chance", predicted_status.alias("predicted_status")
    )


def evaluate_test_split(scores: DataFrame) -> DataFrame:
    """Compute mean log loss and accuracy on the ``test`` split."""
    probability = F.col("approve_chance")
    log_loss = -F.log(F.when(is_approved(), probability).otherwise(1 - probability))
    is_correct = F.col("predicted_status") == F.col("application_status")
    return scores.where(F.col("data_split") == "test").agg(
        F.count("*").alias("test_rows"),
        F.avg(log_loss).alias("log_loss"),
        F.avg(is_correct.cast("int")).alias("accuracy"),
    )


def train_and_score(warehouse: Warehouse, loans: DataFrame) -> DataFrame:
    """Fit a model on the ``train`` split and return scores for all applications.

    Scores are written to ``approval_scores``. The saved model's path and its ``test`` metrics are
    written to ``approval_model``.
    """
    applications = with_data_split(loans)
    model = fit_approval_model(applications.where(F.col("data_split") == "train"))
    model_path = f"{warehouse.path}/_models/approval-{uuid.uuid4().hex}"
    scores = score(model, applications).select(
        "application_id",
        "application_status",
        "data_split",
        "approve_chance",
        "predicted_status",
    )
    table = warehouse["approval_scores"]
    run_concurrently(
        warehouse.spark, lambda: model.save(model_path), lambda: table.replace(scores)
    )
    metrics = evaluate_test_split(table.read()).withColumn(
        "model_path", F.lit(model_path)
    )
    warehouse["approval_model"].replace(metrics)
    return table.read()


def load_approval_model(warehouse: Warehouse) -> PipelineModel:
    """Load the latest model saved by :func:`train_and_score`, for scoring new applications."""
    return PipelineModel.load(warehouse["approval_model"].read().first().model_path)
