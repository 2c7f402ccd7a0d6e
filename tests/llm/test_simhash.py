import random

import numpy as np
import pyarrow as pa
import pytest

from tests.llm import plain
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    DUPLICATE_TEXT,
    collect_by_id,
    generate_text,
    capture_write_plans,
)
from threadmood.llm import queries
from threadmood.llm.components import connected_components
from threadmood.llm.simhash import find_similar_pairs, find_near_duplicate_groups
from threadmood.llm.steps import materialize
from threadmood.scaling.sizes import fits_broadcast


@pytest.mark.parametrize(
    "distance, segments", [(2, 32), (2, 4), (3, 16), (1, 64), (0, 1)]
)
def test_finds_each_pair_within_hamming_distance_once(
    spark, as_if_large, distance, segments
):
    rng = random.Random(distance)
    values = [0, 2**64 - 1, 2**63, 0x5555AAAA3333CCCC]
    for _ in range(400):
        flipped_bits = rng.sample(
            [0, 1, 2, 3, 4, 30, 31, 32, 33, 62, 63], rng.randint(1, 3)
        )
        values.append(rng.choice(values) ^ sum(1 << bit for bit in flipped_bits))
    fingerprints = dict(enumerate(set(values)))
    signed = np.array(list(fingerprints.values()), np.uint64).view(np.int64)
    fingerprints_df = spark.createDataFrame(
        pa.table({"node": list(fingerprints), "fingerprint": signed})
    )
    pairs = find_similar_pairs(fingerprints_df, distance, segments).collect()
    assert sorted(
        tuple(sorted(pair)) for pair in pairs
    ) == plain.find_near_duplicate_pairs(fingerprints, distance)


def test_connected_components_handles_chains_hubs_and_duplicate_edges(
    spark, as_if_large
):
    chain = random.Random(0).sample(range(100), 100)
    edges = [
        *zip(chain, chain[1:]),
        *((500, leaf) for leaf in range(200, 400)),
        (7, 7),
        (601, 600),
    ]
    edges_df = spark.createDataFrame(
        [*edges, (600, 601), (None, 900)], "a long, b long"
    )
    expected = plain.components({node for edge in edges for node in edge}, edges)
    actual = collect_by_id(connected_components(edges_df), "root", key="node")
    assert actual == {node: root for node, root in expected.items() if node != root}


def test_handles_edge_cases_and_empty_input(odd_docs, no_docs):
    fingerprints = {
        doc_id: plain.simhash(text) for doc_id, text in EDGE_CASE_TEXTS.items()
    }
    roots = plain.components(
        fingerprints, plain.find_near_duplicate_pairs(fingerprints, 2)
    )
    actual = collect_by_id(
        find_near_duplicate_groups(odd_docs), "fingerprint", "component_id"
    )
    assert {
        doc_id: (value % 2**64, root) for doc_id, (value, root) in actual.items()
    } == {doc_id: (fingerprints[doc_id], roots[doc_id]) for doc_id in fingerprints}
    assert actual[3] == (0, 1) and actual[5][1] == 4
    assert find_near_duplicate_groups(no_docs).count() == 0


def test_report_matches_all_pairs_reference(spark, sample_dir, sample_texts):
    fingerprints = {
        doc_id: plain.simhash(text) for doc_id, text in sample_texts.items()
    }
    roots = plain.components(
        fingerprints, plain.find_near_duplicate_pairs(fingerprints, 2)
    )
    actual = collect_by_id(
        queries.near_duplicates(spark, sample_dir), "fingerprint", "component_id"
    )
    assert actual == {
        doc_id: (f"{fingerprints[doc_id]:016x}", roots[doc_id])
        for doc_id in fingerprints
    }


def test_cells_are_shuffled_even_when_fingerprints_fit_broadcast(spark):
    fingerprints_df = materialize(
        spark.range(64).selectExpr("id AS node", "id AS fingerprint"), "classes"
    )
    assert fits_broadcast(fingerprints_df)
    pairs_df = find_similar_pairs(fingerprints_df)
    assert sorted(map(tuple, pairs_df.collect())) == plain.find_near_duplicate_pairs(
        {n: n for n in range(64)}, 2
    )
    assert "Broadcast" not in pairs_df._jdf.queryExecution().executedPlan().toString()


def test_per_document_tables_are_not_broadcast(docs_of, monkeypatch):
    plans = capture_write_plans(monkeypatch)
    docs = docs_of({1: DUPLICATE_TEXT, 2: generate_text(2, 30), 3: DUPLICATE_TEXT})
    groups_df = materialize(find_near_duplicate_groups(docs), "groups")
    assert collect_by_id(groups_df, "component_id") == {1: 1, 2: 2, 3: 1}
    assert plans and not any("Broadcast" in plan for plan in plans)


def test_large_edge_list_is_shuffled_despite_small_file_size(spark, monkeypatch):
    plans = capture_write_plans(monkeypatch)
    edges_df = (
        spark.range(90_000)
        .filter("id % 3 > 0")
        .selectExpr("id AS one", "id - 1 AS other")
    )
    roots = collect_by_id(connected_components(edges_df), "root", key="node")
    assert roots == {node: node - node % 3 for node in range(90_000) if node % 3}
    assert plans and not any("Broadcast" in plan for plan in plans)
