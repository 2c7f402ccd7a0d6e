import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.samples import EDGE_CASE_TEXTS, collect_by_id, generate_text
from threadmood.llm import language_id, queries
from threadmood.llm.corpus import assign_fold, read_table
from threadmood.llm.language_id import (
    extract_document_features,
    identify_languages,
    extract_page_features,
)

# Two synthetic languages labeled with real language codes. "xo" is equally frequent in both.
GERMAN_TEXT = generate_text(0, 200, ["ka", "ki", "ku"]) + " xo" * 20
FRENCH_TEXT = generate_text(0, 200, ["me", "my", "mw"]) + " xo" * 20


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (GERMAN_TEXT, "de"),
        (FRENCH_TEXT, " FR"),
        (None, "fr"),
        (GERMAN_TEXT, None),
        (GERMAN_TEXT, ""),
    ]
    return language_id.train_text_model(
        spark.createDataFrame(rows, "text string, lang string")
    )


def identify_page_languages(spark, model, pages):
    """Return (language, confidence) for each page, given as (host, declared language, text)."""
    rows = [
        (
            page_id,
            f"https://{host}/x",
            f"<html lang='{declared_lang}'><script>{FRENCH_TEXT}</script><p>{text}</p>",
        )
        for page_id, (host, declared_lang, text) in enumerate(pages)
    ]
    pages_df = spark.createDataFrame(rows, "page_id long, url string, html string")
    predictions = collect_by_id(
        identify_languages(extract_page_features(pages_df), model),
        "language",
        "confidence",
    )
    return [predictions[page_id] for page_id in range(len(pages))]


def test_lang_attribute_tld_host_and_domain_each_resolve_ambiguous_text(
    spark, model, as_if_large
):
    unambiguous_pages = [
        ("a.one.com", "de", GERMAN_TEXT),
        ("b.two.com", "fr", FRENCH_TEXT),
    ] * 20
    expected = {
        ("x.org", "fr-CA", "xo"): "fr",
        ("y.net", "DE", "xo"): "de",
        ("x.fr", "", "xo"): "fr",
        ("x.at", "", "xo"): "de",
        ("b.two.com", "", "xo"): "fr",
        ("new.two.com", "", "xo"): "fr",
        ("new.one.com", "", "xo"): "de",
        ("a.one.com", "de", FRENCH_TEXT): "fr",
    }
    predictions = identify_page_languages(
        spark, model, [*expected, *unambiguous_pages]
    )[: len(expected)]
    assert [language for language, _ in predictions] == list(expected.values())
    assert min(confidence for _, confidence in predictions) > 0.7
    assert predictions[4][1] > predictions[5][1]


def test_uninformative_lang_attribute_gives_low_confidence(spark, model):
    pages = [
        (f"{i}.com", "de", text)
        for i in range(100)
        for text in (GERMAN_TEXT, FRENCH_TEXT)
    ]
    assert (
        identify_page_languages(spark, model, [("new.com", "de", "xo"), *pages])[0][1]
        < 0.55
    )


def test_rejects_unseen_scripts_and_texts_without_letters(spark, model):
    rows = [
        (1, None, None),
        (2, "nonsense", "<p>12 34"),
        (3, "//a.de", "Привет, как дела сегодня"),
    ]
    pages = spark.createDataFrame(
        [*rows, rows[0], (None, "", "")], "page_id long, url string, html string"
    )
    predictions = collect_by_id(
        identify_languages(extract_page_features(pages), model), "language", "accepted"
    )
    assert predictions == dict.fromkeys([1, 2, 3], ("und", False))


def test_edge_case_rows_empty_input_and_untrained_model(odd_docs):
    docs = odd_docs.withColumns({"lang": F.lit("xx"), "source": F.lit(None)})
    model = language_id.train_text_model(docs)
    predictions = collect_by_id(
        identify_languages(extract_document_features(docs), model), "language"
    )
    assert predictions.keys() == EDGE_CASE_TEXTS.keys()
    assert [predictions[doc_id] for doc_id in range(1, 8)] == ["und"] * 3 + ["xx"] * 4
    assert (
        identify_languages(extract_document_features(docs.limit(0)), model).count() == 0
    )
    untrained_model = language_id.train_text_model(docs.limit(0))
    assert not any(
        collect_by_id(
            identify_languages(extract_document_features(docs), untrained_model),
            "accepted",
        ).values()
    )


def test_held_out_accuracy_on_short_texts(spark, sample_dir):
    docs = read_table(spark, sample_dir, "documents")
    model = language_id.train_text_model(docs.filter(assign_fold(2) == 0))
    held_out = docs.filter(assign_fold(2) == 1).withColumn(
        "text", F.substring("text", 150, 40)
    )
    held_out = held_out.filter(F.length("text") == 40)
    predictions = collect_by_id(
        identify_languages(extract_document_features(held_out), model), "language"
    )
    assert (
        np.mean(
            [
                predictions[doc_id] == lang
                for doc_id, lang in collect_by_id(held_out, "lang").items()
            ]
        )
        > 0.95
    )


def test_languages_query_covers_pages_and_documents(spark, sample_dir, sample_rows):
    expected = {
        ("documents", row["doc_id"]): row["lang"] for row in sample_rows("documents")
    }
    for row in sample_rows("pages"):
        expected["pages", row["page_id"]] = re.search('lang="(..)"', row["html"])[1]
    actual = {
        row[:2]: row.language for row in queries.languages(spark, sample_dir).collect()
    }
    assert (
        actual.keys() == expected.keys()
        and np.mean([actual[key] == expected[key] for key in expected]) > 0.99
    )
