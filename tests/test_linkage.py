"""Test graph algorithms and fuzzy name matching against brute-force implementations."""

import random
from datetime import date
from itertools import combinations, product

from pyspark.sql.functions import col, lit

from repeatscan.operators.graphs import find_roots, with_cluster_columns
from repeatscan.operators.linkage import cluster_linked_requests, build_transfer_lineage
from repeatscan.operators.near_names import (
    build_person_table,
    build_near_name_edges,
    find_near_name_pairs,
)
from repeatscan.settings import TRANSFER_ENDPOINT
from tests.support import patch, request, table, collect_tuples


def is_one_edit_apart(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    shorter, longer = sorted((a, b), key=len)
    return any(longer[:i] + longer[i + 1 :] == shorter for i in range(len(longer)))


def classify_near_match(a, b):
    (a_first, a_last), (b_first, b_last) = a, b
    if a_last == b_last and is_one_edit_apart(a_first, b_first):
        return "first_name"
    if a_first == b_first and is_one_edit_apart(a_last, b_last):
        return "last_name"
    return "swapped" if a == b[::-1] else None


def test_connected_components_of_chain_star_and_random_graphs(spark):
    rng = random.Random(1)
    edges = [(node, node + 1) for node in range(600)]
    edges += [(999, node) for node in range(700, 999)]
    edges += [
        (rng.randrange(1000, 1300), rng.randrange(1000, 1300)) for _ in range(180)
    ]
    edges += [(650, 650), (651, 652), (652, 651)]

    cluster_by_node = {node: {node} for node in range(1300)}
    for a, b in edges:
        merged = cluster_by_node[a] | cluster_by_node[b]
        cluster_by_node.update(dict.fromkeys(merged, merged))

    clustered = with_cluster_columns(
        spark.range(1300), "id", spark.createDataFrame(edges)
    )
    assert sorted(collect_tuples(clustered)) == [
        (n, min(c), len(c)) for n, c in sorted(cluster_by_node.items())
    ]


def test_roots_are_found_at_any_depth(spark):
    chain_edges = spark.range(1, 300).select("id", col("id") - 1)
    star_edges = spark.range(1000, 1100).select("id", lit(150))
    expected = [(node, node - 1, 0, node) for node in range(1, 300)]
    expected += [(node, 150, 0, 151) for node in range(1000, 1100)]
    assert sorted(collect_tuples(find_roots(chain_edges.union(star_edges)))) == expected


def test_near_name_pairs_match_brute_force(spark):
    names = [
        "".join(letters)
        for size in range(1, 6)
        for letters in product("aя𠮷", repeat=size)
    ]
    persons = {(name, other) for name in names for other in ("a", "aя")}
    persons |= {(other, name) for name, other in persons}
    persons = random.Random(2).sample(sorted(persons), 350)
    persons += [("x" * 300 + suffix, "long") for suffix in ("", "y", "z", "yy")]
    rows = [request(i, first_name=a, last_name=b) for i, (a, b) in enumerate(persons)]
    rows += [
        request(900, first_name="a", dob=None),
        request(901, first_name="b", dob=None),
    ]
    rows += [
        request(902, first_name="a"),
        request(903, first_name="b", dob=date(1999, 1, 1)),
    ]

    expected = [
        (a, b, kind)
        for a, b in combinations(range(len(persons)), 2)
        if (kind := classify_near_match(persons[a], persons[b]))
    ]
    actual = find_near_name_pairs(build_person_table(table(spark, "requests", rows)))
    assert {kind for *_, kind in expected} == {"first_name", "last_name", "swapped"}
    assert sorted(collect_tuples(actual, "person_a", "person_b", "kind")) == expected


def test_near_name_clique_produces_linear_edge_count(spark):
    rows = [request(i, first_name=chr(0x4E00 + i)) for i in range(200)]
    assert (
        build_near_name_edges(
            build_person_table(table(spark, "requests", rows))
        ).count()
        == 199
    )


def test_link_keys_do_not_match_across_columns(spark):
    rows = [
        request(1, barcode="7"),
        request(2, first_name="ANN", requisition_number="R"),
        request(3, first_name=None, requisition_number="R", barcode=""),
        request(4, first_name=None, requisition_number="7", barcode=""),
        request(5, first_name="An", last_name="nLee"),
    ]
    clusters = cluster_linked_requests(table(spark, "requests", rows))
    assert sorted(collect_tuples(clusters)) == [
        (1, 1, 3),
        (2, 1, 3),
        (3, 1, 3),
        (4, 4, 1),
        (5, 5, 1),
    ]


def test_transfer_parent_is_latest_previous_barcode_owner(spark):
    def make_transfer_patch(patch_id, request_id, barcode):
        document = {"specimen": {"barcode": barcode}}
        return patch(
            patch_id, request_id, document, created_by_endpoint=TRANSFER_ENDPOINT
        )

    barcodes = {1: "7", 2: "7", 3: "8", 4: None, 5: "7"}
    requests = [
        request(request_id, barcode=code) for request_id, code in barcodes.items()
    ]
    patches = [
        make_transfer_patch(1, 1, "7"),
        make_transfer_patch(2, 2, "7"),
        make_transfer_patch(3, 3, "7"),
    ]
    patches += [
        make_transfer_patch(4, 4, 7),
        make_transfer_patch(5, 4, ""),
        make_transfer_patch(6, 4, "8"),
        make_transfer_patch(7, 4, "7"),
    ]
    lineage = build_transfer_lineage(
        table(spark, "requests", requests), table(spark, "patches", patches)
    )
    assert sorted(collect_tuples(lineage)) == [(2, 1, 1, 1), (3, 2, 1, 2), (4, 3, 1, 3)]
