"""Tests for connected components and fuzzy name matching against brute-force results."""

import random
from itertools import combinations, pairwise
from operator import itemgetter

import pyarrow.parquet as pq
import pytest

from cardlens.operators.components import with_component
from cardlens.operators.text_matching import link_similar
from cardlens.plans.identity import linking
from cardlens.plans.identity.queries import resolve_duplicate_customers
from tests.brute_force import edit_distance, find_components_by_node
from tests.helpers import frame, collect_rows, raw_table, settings, sorted_rows


def check_components(spark, nodes, edges):
    components_df = with_component(
        frame(spark, "id bigint", [(node,) for node in nodes]),
        "id",
        frame(spark, "a bigint, b bigint", edges),
    )
    labels = dict(collect_rows(components_df.select("id", "component")))
    actual = {
        node: {other for other in nodes if labels[other] == labels[node]}
        for node in nodes
    }
    assert actual == find_components_by_node(nodes, edges)


@pytest.mark.parametrize("in_one_task", ["true", "false"])
def test_long_chain_in_id_order_forms_one_component(spark, in_one_task):
    with settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": in_one_task}
    ):
        check_components(spark, range(1001), list(pairwise(range(1000))))


def test_star_graph_self_loops_and_duplicate_edges_without_broadcasts(
    spark, as_if_large
):
    rng = random.Random(3)
    star_edges = [(leaf, 99) for leaf in range(40)]
    sparse_edges = [(rng.randrange(40, 99), rng.randrange(40, 99)) for _ in range(30)]
    check_components(
        spark,
        range(-1, 100),
        [*star_edges, *sparse_edges, *sparse_edges, (5, 5), (-1, -1)],
    )


@pytest.mark.parametrize("direct_limit", [0, 3, 1000])
def test_links_exactly_the_pairs_within_edit_distance_two(spark, direct_limit):
    rng = random.Random(4)

    def add_typos(word):
        for _ in range(rng.randrange(5)):
            pos = rng.randrange(len(word) + 1)
            word = (
                word[:pos]
                + rng.choice(["", "a", "é", "🏠"])
                + word[pos + rng.randrange(2) :]
            )
        return word

    words = ["".join(rng.choices("abé🏠", k=rng.randrange(12))) for _ in range(600)]
    pairs = [(word, add_typos(word)) for word in words]
    rows = [
        (2 * n + side, pair[side], n) for n, pair in enumerate(pairs) for side in (0, 1)
    ]
    words_df = frame(spark, "id bigint, word string, pair int", rows)
    edges = collect_rows(link_similar(words_df, "id", "word", ["pair"], direct_limit))
    expected_edges = {
        (2 * n, 2 * n + 1) for n, pair in enumerate(pairs) if edit_distance(*pair) <= 2
    }
    assert {
        tuple(sorted(edge)) for edge in edges if edge[0] != edge[1]
    } == expected_edges
    assert 300 < len(expected_edges) < 550


def test_large_block_of_similar_strings_needs_far_fewer_edges_than_pairs(spark):
    rows = [(n, f"ann {n:04d}", 0) for n in range(2000)]
    words_df = frame(spark, "id bigint, word string, home int", rows)
    edges_df = link_similar(words_df, "id", "word", ["home"])
    assert edges_df.count() < 2000 * 200
    assert (
        len(find_components_by_node(range(2000), collect_rows(edges_df.distinct()))[0])
        == 2000
    )


def test_customers_are_linked_transitively_by_similar_name_and_shared_ssn(spark):
    def make_customer(ssn, first_name, zip_text="07501", street="Elm"):
        address = {"cust_zip": zip_text, "street_name": street}
        return {"ssn": ssn, "first_name": first_name, "last_name": "Roe", **address}

    name_chain = [
        make_customer(5, "anna"),
        make_customer(4, " ANNABE\t", " 7501"),
        make_customer(3, "annabell"),
        make_customer(3, "annabell"),
    ]
    second_address = [
        make_customer(3, "bo", street="Oak"),
        make_customer(9, "bob", street="Oak"),
    ]
    unmatched = [
        make_customer(6, "anna", street="elm"),
        make_customer(7, "anna", "07501-1"),
        make_customer(8, None),
    ]
    null_ssn_row = make_customer(None, "anna")
    customers_df = raw_table(
        spark,
        "card_customers",
        [*name_chain, *second_address, *unmatched, null_ssn_row],
    )
    assert sorted_rows(linking.resolve_people(customers_df)) == [
        *[(3, 3, 4), (4, 3, 4), (5, 3, 4)],
        *[(6, 6, 1), (7, 7, 1), (8, 8, 1)],
        (9, 3, 4),
    ]


@pytest.mark.parametrize("data", ["medium_data", "awkward_data"])
def test_resolve_duplicate_customers_matches_brute_force(spark, request, data):
    data_dir = request.getfixturevalue(data)
    rows = pq.read_table(f"{data_dir}/card_customers.parquet").to_pylist()
    candidates = []
    for row in rows:
        required_values = itemgetter(
            "ssn", "first_name", "last_name", "cust_zip", "street_name"
        )(row)
        ssn, first_name, last_name, zip_text, street = required_values
        if (
            None not in required_values
            and zip_text.isascii()
            and zip_text.strip().lstrip("+-").isdigit()
        ):
            if abs(int(zip_text)) < 2**31:
                name = f"{first_name.strip()} {last_name.strip()}".lower()
                candidates.append((ssn, (int(zip_text), street), name))
    edges = [
        (a[0], b[0])
        for a, b in combinations(candidates, 2)
        if a[1] == b[1] and edit_distance(a[2], b[2]) <= 2
    ]
    components = find_components_by_node({row["ssn"] for row in rows} - {None}, edges)
    expected = sorted(
        (ssn, min(component), len(component)) for ssn, component in components.items()
    )
    assert sorted_rows(resolve_duplicate_customers(spark, data_dir)) == expected
