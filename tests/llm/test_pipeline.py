import os

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    generate_text,
    capture_write_plans,
)
from threadmood.llm.corpus import DOCUMENT_COLUMNS, TABLE_SCHEMAS

BENCHMARK_ITEM = generate_text(100, 15)
# The password is a fake test value.
TEXTS = {doc_id: generate_text(doc_id, 300) for doc_id in range(10)} | {
    10: "12 34 !!",
    11: generate_text(0, 300).upper().replace("É", "é"),
    12: f"{generate_text(12, 200)} {BENCHMARK_ITEM}",
    13: f"{generate_text(13, 200)} password: made-up-value",
}


@pytest.fixture(scope="module")
def corpus_dir(spark, tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("corpus")
    documents = [
        (doc_id, text, "xx", "web", len(text)) for doc_id, text in TEXTS.items()
    ]
    for name, rows in {
        "documents": documents,
        "benchmark": [(1, BENCHMARK_ITEM)],
    }.items():
        spark.createDataFrame(rows, TABLE_SCHEMAS[name]).write.parquet(
            f"{base_dir}/{name}.parquet"
        )
    return str(base_dir)


def test_pipeline_applies_all_stages(spark, corpus_dir):
    tokenizer = Tokenizer.from_file(f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json")
    packed = collect_by_id(corpus_pipeline.run(spark, corpus_dir), "ids")
    texts = {
        doc_id: tokenizer.decode(np.frombuffer(ids, "<u4")[:-1].tolist())
        for doc_id, ids in packed.items()
    }
    redacted = TEXTS[13].replace("made-up-value", "[REDACTED]")
    assert texts == {doc_id: TEXTS[doc_id] for doc_id in range(10)} | {13: redacted}


def test_redaction_updates_n_chars(spark, corpus_dir):
    docs = spark.read.parquet(f"{corpus_dir}/documents.parquet")
    rows = collect_by_id(
        corpus_pipeline.hide_secrets(spark, docs, corpus_dir), "text", "n_chars"
    )
    assert all(len(text) == n_chars for text, n_chars in rows.values())


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_stages_handle_edge_cases_and_empty_input(
    spark, odd_docs, corpus_dir, name, stage
):
    null_columns = {
        "source": F.lit(None).cast("string"),
        "n_chars": F.lit(None).cast("long"),
    }
    docs = odd_docs.withColumns(
        null_columns | {"lang": F.when(F.col("doc_id") > 4, "xx")}
    )
    result_df = stage(spark, docs, corpus_dir)
    dropped_ids = {"language_id": {-3, 1, 2, 3}, "near_dedup": {2, 3, 5}}.get(
        name, set()
    )
    ids = [
        row.doc_id
        for row in (
            result_df.filter("piece = 0") if name == "packing" else result_df
        ).collect()
    ]
    assert sorted(ids) == sorted(EDGE_CASE_TEXTS.keys() - dropped_ids)
    assert name == "packing" or tuple(result_df.columns) == DOCUMENT_COLUMNS
    assert stage(spark, docs.limit(0), corpus_dir).count() == 0


def test_language_filter_keeps_all_docs_when_none_are_labelled(spark, corpus_dir):
    docs = spark.read.parquet(f"{corpus_dir}/documents.parquet")
    unlabelled_df = docs.withColumn("lang", F.lit(None).cast("string"))
    assert corpus_pipeline.keep_known_languages(
        spark, unlabelled_df, corpus_dir
    ).count() == len(TEXTS)


def test_drops_near_duplicates_without_broadcasting_grid_cells(
    spark, corpus_dir, monkeypatch
):
    docs = spark.read.parquet(f"{corpus_dir}/documents.parquet")
    plans = capture_write_plans(monkeypatch)
    deduped_df = corpus_pipeline.drop_near_duplicates(spark, docs, corpus_dir)
    assert collect_by_id(deduped_df).keys() == TEXTS.keys() - {11}
    (cell_join,) = (
        line for plan in plans for line in plan.splitlines() if "Join [cell" in line
    )
    assert "Broadcast" not in cell_join
