"""From raw documents to packed training sequences, in five stages.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the data directory, and processes
the full output of the previous stage. All but the last return only the ``documents`` columns.
Every stage drops rows with a null ``doc_id``, deduplicates by ``doc_id`` (keeping the maximum
text), treats null text as empty, and returns an empty result for empty input.

Run it with ``spark-submit corpus_pipeline.py DATA_FOLDER OUTPUT_FOLDER``.
"""

import argparse
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threadmood.llm import language_id
from threadmood.llm.corpus import (
    DOCUMENT_COLUMNS,
    read_table,
    deduplicate_by_key,
    exclude_documents,
)
from threadmood.llm.decontamination import find_contamination
from threadmood.llm.packing import assemble_sequences, pack_pieces
from threadmood.llm.secret_scan import redact_secrets
from threadmood.llm.simhash import find_near_duplicate_groups
from threadmood.llm.steps import materialize_with_cleanup
from threadmood.llm.tokenizing import tokenize_pieces
from threadmood.session import get_session


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep documents confidently classified as one of the languages in the ``lang`` column.

    Texts without letters are dropped. If no row has a ``lang`` label, the filter is skipped.
    """
    docs = deduplicate_by_key(docs, *DOCUMENT_COLUMNS)
    model = language_id.train_text_model(docs)
    if not model.languages:
        return docs
    predictions = language_id.identify_languages(
        language_id.extract_document_features(docs), model
    )
    return exclude_documents(docs, predictions.filter(~F.col("accepted")))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the smallest ``doc_id`` in each near-duplicate group; blank texts form one group."""
    docs = deduplicate_by_key(docs, *DOCUMENT_COLUMNS)
    groups = find_near_duplicate_groups(docs, shingle=3, max_distance=2)
    return exclude_documents(
        docs, groups.filter(F.col("doc_id") != F.col("component_id"))
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a passage from the ``benchmark`` table in ``sf_dir``."""
    docs = deduplicate_by_key(docs, *DOCUMENT_COLUMNS)
    contamination = find_contamination(docs, read_table(spark, sf_dir, "benchmark"))
    return exclude_documents(docs, contamination.filter(F.col("n_hit") > 0))


def hide_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact credentials with a placeholder and adjust ``n_chars`` by the change in length."""
    docs = deduplicate_by_key(docs, *DOCUMENT_COLUMNS)
    redacted = redact_secrets(docs.withColumn("size_before", F.length("text")))
    length_delta = F.coalesce(F.length("text") - F.col("size_before"), F.lit(0))
    return redacted.withColumn("n_chars", F.col("n_chars") + length_delta).select(
        *DOCUMENT_COLUMNS
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document piece, with its token ``ids`` and position in a sequence."""
    return pack_pieces(tokenize_pieces(docs))


STAGES = [
    ("language_id", keep_known_languages),
    ("near_dedup", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("secret_scan", hide_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing the output of each stage."""
    df = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        df = materialize_with_cleanup(spark, partial(stage, spark, df, sf_dir), name)
    return df


def main() -> None:
    """Run the pipeline and write the packed sequences to a new directory."""
    parser = argparse.ArgumentParser(description=__doc__.partition("\n")[0])
    parser.add_argument(
        "data", help="folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="new folder for the sequences")
    args = parser.parse_args()
    assemble_sequences(run(get_session(), args.data)).write.parquet(args.output)


if __name__ == "__main__":
    main()
