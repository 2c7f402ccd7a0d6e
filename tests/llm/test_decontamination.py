import random

import pytest

from tests.llm import plain
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    DUPLICATE_TEXT,
    collect_by_id,
    spans_to_tuples,
    make_text_table,
    with_conflicting_columns,
)
from tests.support import assert_same_table, run_sql
from threadmood.llm import queries, queries_sql, steps
from threadmood.llm.decontamination import find_contamination


def found(docs, items, **options):
    benchmark = docs.sparkSession.createDataFrame(make_text_table(items, "item_id"))
    rows = collect_by_id(
        find_contamination(docs, with_conflicting_columns(benchmark), **options)
    )
    assert all(
        row["n_hit"] == sum(end - start for start, end in spans_to_tuples(row["spans"]))
        for row in rows.values()
    )
    return {
        doc_id: (r["n_words"], spans_to_tuples(r["spans"]), r["item_ids"])
        for doc_id, r in rows.items()
    }


def test_detects_ten_word_overlap_but_not_nine(docs_of):
    items = [(1, "a b c d e f g h i j k l"), (2, "Red, fox!")]
    texts = {
        1: "x B-c d e f g h i j K y",
        2: "a b c d e f g h i",
        3: "red fox. RED FOX red",
        4: "É",
    }
    assert found(docs_of(texts), [*items, (3, "é")]) == {
        1: (12, [(1, 11)], [1]),
        2: (9, [], []),
        3: (5, [(0, 4)], [2]),
        4: (1, [], []),
    }


@pytest.mark.parametrize(
    "window, gram, broadcast", [(10, 6, True), (10, 2, False), (7, 9, True)]
)
def test_repetitive_texts_match_reference_implementation(
    docs_of, as_if_large, monkeypatch, window, gram, broadcast
):
    monkeypatch.setattr(steps, "MAX_BROADCAST_BYTES", 1 << 20 if broadcast else 0)
    rng = random.Random(gram)

    def random_text(n_words):
        return " ".join(rng.choices("abc", [6, 3, 1], k=n_words))

    texts = {doc_id: random_text(rng.randrange(60)) for doc_id in range(80)} | {
        80: "a " * 300
    }
    items = [
        *enumerate(map(random_text, [6, 8, 9, 10, 11, 30, 45])),
        (7, "a " * 40),
        (8, "c c c"),
    ]
    expected = plain.contamination(texts, items, window)
    assert found(docs_of(texts), items, window=window, gram=gram) == expected


@pytest.mark.parametrize("broadcast_bytes", [0, 1 << 20])
def test_edge_case_rows(odd_docs, monkeypatch, broadcast_bytes):
    monkeypatch.setattr(steps, "MAX_BROADCAST_BYTES", broadcast_bytes)
    items = [
        (1, DUPLICATE_TEXT[:90]),
        (1, DUPLICATE_TEXT[:90]),
        (2, None),
        (3, "?!"),
        (None, "ONE"),
        (5, "x y İ"),
    ]
    assert found(odd_docs, items) == plain.contamination(EDGE_CASE_TEXTS, items)


def test_empty_tables(docs_of, no_docs):
    assert found(no_docs, [(1, DUPLICATE_TEXT)]) == {}
    assert found(docs_of({1: "a b"}), []) == {1: (2, [], [])}


def test_benchmark_overlap_matches_reference_sql(spark, sample_dir):
    expected = run_sql(queries_sql.BENCHMARK_OVERLAP, sample_dir)
    assert_same_table(queries.benchmark_overlap(spark, sample_dir).toArrow(), expected)
