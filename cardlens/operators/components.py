"""Connected components of a graph of 64-bit ids.

Implements randomised contraction (Boegeholz, Brand and Todor, "In-database connected component
analysis", 2020). In each iteration, every node picks the lowest-ranked of itself and its neighbours
as its leader, and edges are remapped to those leaders. The graph only shrinks, completed components
drop out, and even a long chain takes a logarithmic number of iterations. Adjacency lists are never
materialized. Before each iteration, tasks apply path compression to their local edges, which avoids
most of the small final iterations.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardlens.operators.local_stars import as_local_stars
from cardlens.operators.sizing import Measured, measure, write_out
from cardlens.operators.skew import balanced_join


def link_to_group_min(members: DataFrame, node: str) -> DataFrame:
    """Return edges ``(a, b)`` connecting nodes with equal, non-null values in all other columns.

    Each node is linked to its group's minimum, so a group of n needs n - 1 edges, not all pairs.
    """
    group_keys = [name for name in members.columns if name != node]
    group_mins = (
        members.groupBy(*group_keys)
        .agg(F.min(node).alias("a"), F.max(node).alias("highest"))
        .where(F.col("a") < F.col("highest"))
        .drop("highest")
    )
    return balanced_join(members, measure(group_mins), group_keys).select(
        "a", F.col(node).alias("b")
    )


def with_component(nodes: DataFrame, node: str, edges: DataFrame) -> DataFrame:
    """Label each unique node with ``component``, a representative id of its connected component."""
    leader_maps = []
    active_edges = _deduplicate_edges(edges)
    while active_edges.rows:
        leaders = _choose_leaders(active_edges.frame, len(leader_maps))
        leader_maps.append(leaders)
        a_remapped = _replace_with_leaders(
            active_edges.frame, "a", leaders, probe=active_edges
        )
        active_edges = _deduplicate_edges(
            _replace_with_leaders(a_remapped, "b", leaders, probe=active_edges)
        )

    labelled = nodes.withColumn("component", F.col(node))
    if not leader_maps:
        return labelled
    # Later mappings are smaller, so resolving them first processes each mapping's rows only once.
    resolved = leader_maps.pop()
    while leader_maps:
        previous = leader_maps.pop()
        resolved = measure(
            _replace_with_leaders(previous.frame, "leader", resolved, probe=previous)
        )
    return _replace_with_leaders(labelled, "component", resolved, probe=False)


def _deduplicate_edges(edges: DataFrame) -> Measured:
    non_loop_edges = edges.where(F.col("a") != F.col("b"))
    normalized = non_loop_edges.select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    )
    return measure(as_local_stars(normalized.distinct()), write_out)


def _rank(node: str, iteration: int) -> Column:
    # Ranking by id contracts local stars in one step; a new random ranking shortens any chain.
    return F.col(node) if iteration % 2 == 0 else F.xxhash64(F.lit(iteration), node)


def _choose_leaders(edges: DataFrame, iteration: int) -> Measured:
    symmetric_edges = edges.select(
        F.stack(F.lit(2), "a", "b", "b", "a").alias("member", "neighbour")
    )
    min_neighbours = symmetric_edges.groupBy("member").agg(
        F.min_by("neighbour", _rank("neighbour", iteration)).alias("neighbour")
    )
    has_lower_neighbour = _rank("neighbour", iteration) < _rank("member", iteration)
    leader = F.when(has_lower_neighbour, F.col("neighbour")).otherwise(F.col("member"))
    return measure(min_neighbours.select("member", leader.alias("leader")))


def _replace_with_leaders(
    df: DataFrame, column: str, leaders: Measured, probe: Measured | bool
) -> DataFrame:
    """Replace the ids in ``column`` with their leaders, leaving unmatched ids unchanged."""
    lookup = leaders.select(
        F.col("member").alias(column), F.col("leader").alias("_leader")
    )
    joined = balanced_join(df, lookup, [column], "left", probe)
    return joined.withColumn(column, F.coalesce("_leader", column)).drop("_leader")
