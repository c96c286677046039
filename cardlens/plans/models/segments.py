"""K-means segmentation of customers by their mix of transaction types.

Spark's KMeans produces initial assignments from sparse vectors over all types. Join-based
iterations then compute exact centroids and distances, fill empty segments, and reassign customers
until nearly all belong to their nearest centroid. This usually converges in the first iteration.
"""

from pyspark.ml.clustering import KMeans
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cardlens.operators.ordered import ordered_table, row_number
from cardlens.operators.sizing import Measured, checkpoint, measure, write_out
from cardlens.operators.skew import balanced_join
from cardlens.sources.warehouse import Warehouse

_MAX_MISASSIGNED_FRACTION = 0.01
# Floating-point tolerance within which squared distances are treated as equal.
_DISTANCE_TOLERANCE = 1e-13


def segment_customers(
    warehouse: Warehouse, transactions: DataFrame, num_segments: int = 5, seed: int = 0
) -> DataFrame:
    """Return each customer's segment and distance to its centroid.

    A customer's profile is the share of each type in their transactions. Segment sizes and each
    centroid's share per type are written to ``segment_centres``.
    """
    shares = _compute_type_shares(transactions)
    assignments = _initialize_segments(shares, num_segments, seed)
    while True:
        centroids = _compute_centroids(shares, assignments)
        distances = _compute_centroid_distances(
            shares, assignments, centroids, num_segments
        )
        assignments = _refine_segments(distances, num_segments)
        if assignments is None:
            break
    warehouse["segment_centres"].replace(centroids)
    centroid_distance = F.sqrt(F.greatest("own", F.lit(0.0))).alias("centre_distance")
    return distances.select("cust_ssn", "txn_count", "segment_no", centroid_distance)


def _compute_type_shares(transactions: DataFrame) -> Measured:
    """Compute customer profiles in long format: one row per customer and transaction type used."""
    counts = measure(
        transactions.dropna(subset=["cust_ssn", "transaction_type"])
        .groupBy("cust_ssn", "transaction_type")
        .count()
    )
    totals = counts.frame.groupBy("cust_ssn").agg(F.sum("count").alias("total"))
    share = (F.col("count") / F.col("total")).alias("share")
    return measure(
        balanced_join(counts, totals, ["cust_ssn"]).select(*counts.frame.columns, share)
    )


def build_profile_vectors(shares: Measured) -> DataFrame:
    """Build a sparse ``features`` vector per customer, with one dimension per transaction type."""
    types = measure(shares.frame.select("transaction_type").distinct())
    indexed_types = (
        ordered_table(types, ["transaction_type"]).add(number=row_number()).rows()
    )
    entry = F.struct((F.col("number") - 1).alias("index"), "share")
    profiles = balanced_join(shares, indexed_types, ["transaction_type"]).groupBy(
        "cust_ssn"
    )
    # No built-in function creates a sparse vector, but from_json can parse one from its fields.
    fields = F.struct(
        F.lit(0).alias("type"),
        F.lit(types.rows).alias("size"),
        F.col("entries.index").alias("indices"),
        F.col("entries.share").alias("values"),
    )
    schema = StructType().add("features", VectorUDT())
    vector = F.from_json(F.to_json(F.struct(fields.alias("features"))), schema)[
        "features"
    ]
    entries = profiles.agg(F.sort_array(F.collect_list(entry)).alias("entries"))
    return entries.select("cust_ssn", vector.alias("features"))


def _initialize_segments(shares: Measured, num_segments: int, seed: int) -> DataFrame:
    """Assign an initial ``segment_no`` to each customer."""
    if not shares.rows:
        return shares.frame.select("cust_ssn", F.lit(1).alias("segment_no"))
    vectors = checkpoint(build_profile_vectors(shares))
    # The block solver fails if there are fewer distinct vectors than segments.
    model = KMeans(k=num_segments, seed=seed, maxIter=50, tol=1e-3, solver="row").fit(
        vectors
    )
    segment_no = (F.col("prediction") + 1).alias("segment_no")
    return model.transform(vectors).select("cust_ssn", segment_no)


def _compute_centroids(shares: Measured, assignments: DataFrame) -> DataFrame:
    """Compute ``mean_share`` per segment and transaction type, along with ``segment_size``."""
    sizes = assignments.groupBy("segment_no").agg(F.count("*").alias("segment_size"))
    mean_share = (F.col("shares") / F.col("segment_size")).alias("mean_share")
    return checkpoint(
        balanced_join(shares, assignments, ["cust_ssn"])
        .groupBy("segment_no", "transaction_type")
        .agg(F.sum("share").alias("shares"))
        .join(F.broadcast(sizes), "segment_no")
        .select("segment_no", "segment_size", "transaction_type", mean_share)
    )


def _compute_centroid_distances(
    shares: Measured, assignments: DataFrame, centroids: DataFrame, num_segments: int
) -> DataFrame:
    """Compute each customer's squared distances to the assigned and nearest centroids.

    ``own`` and ``best`` hold these distances, and ``nearest`` is the nearest segment's number.
    Expanding the distance as |x|^2 - 2 * dot(x, c) + |c|^2 means only the transaction types a
    customer uses need to be processed.
    """
    segment_nos = range(1, num_segments + 1)
    share = F.col("share")
    segment_means = [
        F.when(F.col("segment_no") == n, F.col("mean_share")) for n in segment_nos
    ]
    coordinates = F.array(
        *[F.coalesce(F.max(mean), F.lit(0.0)) for mean in segment_means]
    )
    per_type = centroids.groupBy("transaction_type").agg(coordinates.alias("centres"))
    # An empty segment has no centroid, so its norm and all distances to it are null.
    squared_norms = centroids.agg(
        *[F.sum(mean * mean) for mean in segment_means]
    ).first()
    squared_distances = [
        F.sum(share * (share - 2 * F.col("centres")[index])) + F.lit(squared_norm)
        for index, squared_norm in enumerate(squared_norms)
    ]
    per_customer = (
        balanced_join(shares, per_type, ["transaction_type"])
        .groupBy("cust_ssn")
        .agg(
            F.sum("count").alias("txn_count"),
            F.bit_xor(F.xxhash64("transaction_type", share)).alias("profile"),
            F.array(*squared_distances).alias("distances"),
        )
    )
    min_distance = F.array_min("distances")
    is_nearest = F.transform(
        "distances", lambda d: d <= min_distance + _DISTANCE_TOLERANCE
    )
    return checkpoint(
        per_customer.join(assignments, "cust_ssn").select(
            "cust_ssn",
            "txn_count",
            "profile",
            "segment_no",
            F.element_at("distances", F.col("segment_no")).alias("own"),
            min_distance.alias("best"),
            F.array_position(is_nearest, True).cast("int").alias("nearest"),
        )
    )


def _refine_segments(distances: DataFrame, num_segments: int) -> DataFrame | None:
    """Return updated segment assignments, or ``None`` if they have converged.

    Filling an empty segment and reassigning customers to their nearest centroid both reduce the
    sum of squared distances, which guarantees termination.
    """
    is_misassigned = F.col("own") > F.col("best") + _DISTANCE_TOLERANCE
    stats = distances.agg(
        F.count("*").alias("customers"),
        F.count_if(is_misassigned).alias("misplaced"),
        F.collect_set("segment_no").alias("used"),
        F.max_by(
            "profile", F.when(F.col("own") > _DISTANCE_TOLERANCE, F.col("own"))
        ).alias("farthest"),
    ).first()
    empty_segments = set(range(1, num_segments + 1)) - set(stats.used)
    if empty_segments and stats.farthest is not None:
        reassignment = F.when(F.col("profile") == stats.farthest, min(empty_segments))
    elif stats.misplaced > stats.customers * _MAX_MISASSIGNED_FRACTION:
        reassignment = F.when(is_misassigned, F.col("nearest"))
    else:
        return None
    segment_no = reassignment.otherwise(F.col("segment_no")).alias("segment_no")
    return write_out(distances.select("cust_ssn", segment_no))
