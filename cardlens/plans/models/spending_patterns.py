"""Closed-form spending models: branch trends and purchase outlier detection."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardlens.functions import dates
from cardlens.operators.sizing import checkpoint
from cardlens.operators.skew import balanced_join
from cardlens.plans.measures import zero_if_null, total_value


def fit_branch_trends(transactions: DataFrame) -> DataFrame:
    """Fit a least-squares line to each branch's monthly totals and forecast the next month.

    All branches use the same date range. Months without transactions count as zero and contribute
    nothing to the regression sums, so no gap filling is needed.
    """
    monthly_totals = checkpoint(
        transactions.dropna(subset=["branch_code", "month_key"])
        .groupBy("branch_code", "month_key")
        .agg(F.rint(zero_if_null(total_value()) * 100).alias("cents"))
        .select(
            "branch_code", dates.month_index(F.col("month_key")).alias("month"), "cents"
        )
    )
    period = monthly_totals.agg(
        F.struct(F.min("month").alias("first"), F.max("month").alias("last"))
    )
    first_month = F.col("period.first")
    last_month = F.col("period.last")
    sums = (
        monthly_totals.withColumn("period", period.scalar())
        .groupBy("branch_code", "period")
        .agg(
            F.sum("cents").alias("cents"),
            F.sum(
                (F.col("month") - (first_month + last_month) / 2) * F.col("cents")
            ).alias("moment"),
        )
    )
    num_months = (last_month - first_month + 1).cast("double")
    mean = F.col("cents") / 100 / num_months
    slope = F.try_divide(
        F.col("moment") / 100, num_months * (num_months * num_months - 1) / 12
    )
    return sums.select(
        "branch_code",
        num_months.cast("int").alias("month_count"),
        mean.alias("mean_total"),
        slope.alias("monthly_slope"),
        dates.month_index_to_key(last_month + 1).alias("forecast_month"),
        (mean + slope * (num_months + 1) / 2).alias("forecast_total"),
    )


def find_outlier_purchases(
    transactions: DataFrame, z_threshold: float = 4.0
) -> DataFrame:
    """Find purchases whose log amount has a z-score above ``z_threshold`` within their type.

    ``typical_value`` is the type's geometric mean. Types with one distinct amount have no outliers.
    """
    columns = ["transaction_id", "cust_ssn", "transaction_type", "transaction_value"]
    value = F.col("transaction_value")
    purchases = transactions.where(
        F.isnotnull("transaction_type") & (value > 0)
    ).select(columns)
    type_stats = (
        purchases.groupBy("transaction_type")
        .agg(
            F.avg(F.log(value)).alias("mean"),
            F.when(F.min(value) < F.max(value), F.stddev_samp(F.log(value))).alias(
                "deviation"
            ),
        )
        .where(F.col("deviation") > 0)
    )
    z_score = F.try_divide(F.log(value) - F.col("mean"), F.col("deviation"))
    return (
        balanced_join(purchases, type_stats, ["transaction_type"])
        .select(*columns, F.exp("mean").alias("typical_value"), z_score.alias("score"))
        .where(F.col("score") > z_threshold)
    )
