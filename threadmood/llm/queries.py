"""Predefined reports over a data directory, each applying one operator to a whole table.

Large outputs are reduced to digests so that runs are cheap to compare.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from threadmood.llm import language_id, secret_scan, toxicity
from threadmood.llm.corpus import assign_fold, read_table
from threadmood.llm.decontamination import find_contamination
from threadmood.llm.language_model import score_documents
from threadmood.llm.packing import pack_pieces
from threadmood.llm.repeats import remove_repeats
from threadmood.llm.simhash import find_near_duplicate_groups
from threadmood.llm.tokenizing import tokenize_pieces

TOXICITY_THRESHOLD = 0.3


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words in each document covered by a 10-gram shared with a benchmark item."""
    docs_df, benchmark_df = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    item_ids = F.sort_array(F.col("item_ids").cast("array<string>"))
    return find_contamination(docs_df, benchmark_df).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join(item_ids, ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document piece in the 2048-token training sequences."""
    pieces_df = tokenize_pieces(read_table(spark, data_dir, "documents"))
    return pack_pieces(pieces_df.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log probability under a trigram model trained on 90% of the corpus."""
    return score_documents(
        read_table(spark, data_dir, "documents"), held_out=assign_fold(10) == 0
    )


def languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify the language of each web page and document; ``origin`` names the source table.

    The documents' ``lang`` is used only as the text model's training label, not as a feature.
    """
    docs_df = read_table(spark, data_dir, "documents")
    model = language_id.train_text_model(docs_df)

    def predict_with_origin(origin: str, features_df: DataFrame) -> DataFrame:
        predictions_df = language_id.identify_languages(features_df, model)
        return predictions_df.select(F.lit(origin).alias("origin"), "*")

    pages_df = predict_with_origin(
        "pages", language_id.extract_page_features(read_table(spark, data_dir, "pages"))
    )
    return pages_df.union(
        predict_with_origin("documents", language_id.extract_document_features(docs_df))
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and near-duplicate group, linking at Hamming distance <= 2."""
    groups_df = find_near_duplicate_groups(read_table(spark, data_dir, "documents"))
    return groups_df.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's credential spans and match counts for the three base rules.

    Base rule spans cover the full match, so an assignment's span starts at the variable name.
    """

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda secret: secret.kind.isin(*kinds))

    def format_spans(matches: Column) -> Column:
        spans = F.transform(
            matches, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        )
        return F.array_join(spans, ",")

    base_kinds = [rule.kind for rule in secret_scan.BASE_RULES]
    rules = [
        rule._replace(spans_match=rule.kind in base_kinds) for rule in secret_scan.RULES
    ]
    return secret_scan.find_secrets(
        read_table(spark, data_dir, "documents"), rules
    ).select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        F.sha2(format_spans(filter_by_kind(*base_kinds)), 256).alias("base_sha256"),
        format_spans(F.col("secrets")).alias("spans"),
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of each document is removed as 50-byte duplicates of earlier documents."""
    return remove_repeats(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained with 25% of the labels held out."""
    docs_df, labels_df = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    held_out = assign_fold(4) == 2
    model = toxicity.train_toxicity_model(docs_df, labels_df.filter(~held_out))
    return toxicity.score_toxicity(docs_df, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        (F.col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted"),
    )
