"""Identify languages by combining text, markup and URL features with Bayes' rule.

    P(language | all) ~ P(text | language) * P(declared | language) * P(language | URL)

The text likelihood comes from a byte trigram model. The other two factors are estimated from the
corpus itself: each row casts a soft vote based on its text alone, and the votes are aggregated by
declared language, top-level domain (TLD), domain and host. Priors are smoothed hierarchically:
host towards domain, domain towards TLD, and TLD towards the whole corpus. As a result, a short
text on a German site is classified as German, and a boilerplate ``lang="en"`` has little weight.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from threadmood.llm.buffers import to_bytes_and_offsets, rebatch_by_bytes
from threadmood.llm.corpus import get_document_texts, null_as_empty, deduplicate_by_key
from threadmood.llm.steps import materialize
from threadmood.scaling.skew import lookup_join
from threadmood.scaling.workers import register_pickle_by_value

register_pickle_by_value(__name__)

# The ISO 639 code for a text in none of the model's languages.
UNKNOWN_LANGUAGE = "und"
MAX_LANGUAGES = 256
# Country-code TLDs that indicate a single language.
TLDS_BY_LANGUAGE = {
    "de": ("at", "de"),
    "en": ("au", "ie", "nz", "uk", "us"),
    "es": ("ar", "cl", "es", "mx", "pe"),
    "fr": ("fr",),
    "it": ("it",),
    "ja": ("jp",),
    "nl": ("nl",),
    "pl": ("pl",),
    "pt": ("br", "pt"),
    "ru": ("ru",),
    "zh": ("cn", "tw"),
}

_BUCKET_BITS = 16
_NUM_BUCKETS = 1 << _BUCKET_BITS
# Fraction of trigrams in any language that are noise, such as names, codes and quotations.
_NOISE = 0.05
# Assumed fraction of rows with uninformative markup or URL, so neither overrides unambiguous text.
_STRAY = 0.01
# Prior weight of a declared language or country-code TLD before the votes are applied.
_TRUST = 0.8

_DECLARED_LANG_PATTERN = (
    r"""(?i)<html\b[^<>]*?[\s:]lang\s*=\s*["']?([a-z]{2,3})(?![a-z])"""
)
_MARKUP_PATTERN = r"(?is)<(script|style|nav|footer|aside)\b.*?(?:</\1\s*>|\z)|<!--.*?(?:-->|\z)|<[^<>]*>|&#?\w+;"
_HOST_PATTERN = r"^(?:[a-z][a-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]*[^/?#:.])"
_DOMAIN_PATTERN = (
    r"(?:^|\.)([^.]+\.(?:(?:ac|co|com|edu|gov|net|org)\.[a-z]{2}|[a-z]+))$"
)
_TLD_PATTERN = r"\.([a-z]+)$"


class TextModel(NamedTuple):
    """Per-language log-likelihood ratio of each trigram bucket against a uniform distribution."""

    languages: tuple[str, ...]
    log_odds: np.ndarray


def train_text_model(labelled_df: DataFrame) -> TextModel:
    """Train a byte trigram model from ``text`` and ``lang``, skipping rows that lack either.

    The model has a fixed size per language. Raises ``ValueError`` if there are more than
    ``MAX_LANGUAGES`` languages.
    """
    df = labelled_df.select(
        F.col("text").cast("string"), F.lower(F.trim("lang")).alias("lang")
    )
    df = df.filter(~F.col("lang").isin("", UNKNOWN_LANGUAGE))
    language_rows = (
        df.select("lang").distinct().orderBy("lang").limit(MAX_LANGUAGES + 1).collect()
    )
    if len(language_rows) > MAX_LANGUAGES:
        raise ValueError(f"More than {MAX_LANGUAGES} languages are labelled")
    languages = tuple(row.lang for row in language_rows)

    def count_trigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((len(languages), _NUM_BUCKETS), np.int64)
        for batch in rebatch_by_bytes(batches):
            for language in batch["lang"].unique():
                buckets, _ = _hash_trigrams(
                    batch["text"].filter(pc.equal(batch["lang"], language))
                )
                counts[languages.index(language.as_py())] += np.bincount(
                    buckets, None, _NUM_BUCKETS
                )
        flat_indices = np.flatnonzero(counts)
        yield pa.record_batch(
            {"cell": flat_indices, "count": counts.ravel()[flat_indices]}
        )

    partial_counts = df.filter(F.isnotnull("text")).mapInArrow(
        count_trigrams, "cell long, count long"
    )
    flat_indices, totals = partial_counts.groupBy("cell").sum("count").toArrow().columns
    counts = np.zeros((len(languages), _NUM_BUCKETS))
    counts.ravel()[flat_indices.to_numpy()] = totals.to_numpy()
    frequencies = counts / np.maximum(counts[:, 1:].sum(axis=1, keepdims=True), 1)
    log_odds = np.log((1 - _NOISE) * frequencies * _NUM_BUCKETS + _NOISE).astype(
        np.float32
    )
    log_odds[:, 0] = 0
    return TextModel(languages, log_odds)


def extract_page_features(pages: DataFrame) -> DataFrame:
    """Build the ``identify_languages`` input from raw pages, using ``page_id`` as ``doc_id``."""
    return deduplicate_by_key(pages, "page_id", "html", "url").select(
        F.col("page_id").alias("doc_id"),
        F.regexp_replace(null_as_empty("html"), _MARKUP_PATTERN, " ").alias("text"),
        F.regexp_extract(null_as_empty("html"), _DECLARED_LANG_PATTERN, 1).alias(
            "declared"
        ),
        F.regexp_extract(F.lower(F.trim(null_as_empty("url"))), _HOST_PATTERN, 1).alias(
            "host"
        ),
    )


def extract_document_features(docs: DataFrame) -> DataFrame:
    """Build the ``identify_languages`` input from plain-text documents, using ``source`` as host."""
    return docs.select(
        "doc_id", "text", F.lit("").alias("declared"), F.col("source").alias("host")
    )


def identify_languages(
    features: DataFrame,
    model: TextModel,
    min_confidence: float = 0.5,
    smoothing: float = 10.0,
) -> DataFrame:
    """Predict the language of each ``doc_id`` from its ``text``, ``declared`` language and ``host``.

    Returns ``doc_id``, ``language``, its posterior ``confidence``, the text-only prediction
    ``text_language``, and ``accepted``, which is true for a known language with at least
    ``min_confidence``. Each group's prior excludes the row's own vote (leave-one-out) and gives
    the parent prior the weight of ``smoothing`` rows.

    Text that matches no language, is null or has no letters is labelled ``UNKNOWN_LANGUAGE``. Null
    or empty ``declared`` and ``host`` values provide no evidence. Ties resolve to
    ``UNKNOWN_LANGUAGE`` first, then alphabetically. Rows with a null ``doc_id`` are dropped, rows
    are deduplicated by ``doc_id``, and other columns are ignored.
    """
    labels = (UNKNOWN_LANGUAGE, *model.languages)
    df = materialize(
        _with_group_keys(_compute_text_likelihoods(features, model)), "text-evidence"
    )
    levels = ("declared", "suffix", "domain", "host")
    vote_sums = F.array(*(F.sum(F.col("vote")[i]) for i in range(len(labels)))).alias(
        "votes"
    )
    exploded_votes = df.select(
        F.explode(F.array(F.lit("all"), *levels)).alias("group"), "vote"
    )
    group_votes = materialize(exploded_votes.groupBy("group").agg(vote_sums), "votes")
    global_row = group_votes.filter(F.col("group") == "all").first()
    global_prior = np.array(global_row.votes if global_row else [0.0] * len(labels)) + 1
    global_prior = F.lit(global_prior / global_prior.sum())
    for level in levels:
        level_votes = group_votes.filter(F.col("group").startswith(level)).toDF(
            level, f"{level}_votes"
        )
        df = lookup_join(df, level_votes, level, "left", spread_by="doc_id")

    def smooth_prior(level: str, parent_prior: Column) -> Column:
        other_votes = F.zip_with(
            f"{level}_votes", "vote", lambda total, vote: F.abs(total - vote)
        )
        smoothed = _normalize_weights(
            F.zip_with(other_votes, parent_prior, lambda n, p: n + smoothing * p)
        )
        return F.when(F.col(level) != f"{level}:", smoothed).otherwise(parent_prior)

    def build_initial_prior(
        level: str, codes_by_language: dict[str, tuple[str, ...]]
    ) -> Column:
        matches = (
            F.col(level).isin(
                [f"{level}:{code}" for code in codes_by_language.get(label, ())]
            )
            for label in labels
        )
        match_weights = F.array(
            *(is_match.cast("double") * _TRUST for is_match in matches)
        )
        return _normalize_weights(
            F.zip_with(match_weights, global_prior, lambda w, p: w + (1 - _TRUST) * p)
        )

    def mix_with_global_prior(probs_col: str) -> Column:
        return F.zip_with(
            probs_col,
            global_prior,
            lambda p, global_p: (1 - _STRAY) * p + _STRAY * global_p,
        )

    declared_codes = {label: (label,) for label in model.languages}
    markup_ratio = F.zip_with(
        mix_with_global_prior("by_markup"),
        global_prior,
        lambda p, global_p: p / global_p,
    )
    prior = F.zip_with(
        mix_with_global_prior("by_address"), markup_ratio, lambda p, ratio: p * ratio
    )
    posterior_df = (
        df.withColumn(
            "by_markup",
            smooth_prior("declared", build_initial_prior("declared", declared_codes)),
        )
        .withColumn(
            "by_address",
            smooth_prior("suffix", build_initial_prior("suffix", TLDS_BY_LANGUAGE)),
        )
        .withColumn("by_address", smooth_prior("domain", F.col("by_address")))
        .withColumn("by_address", smooth_prior("host", F.col("by_address")))
        .withColumn(
            "posterior",
            _normalize_weights(F.zip_with("vote", prior, lambda a, b: a * b)),
        )
    )

    def argmax_language(probs_col: str) -> Column:
        position = F.array_position(probs_col, F.array_max(probs_col)).cast("int")
        return F.element_at(F.lit(list(labels)), position)

    language = argmax_language("posterior")
    confidence = F.array_max("posterior")
    return posterior_df.select(
        "doc_id",
        language.alias("language"),
        confidence.alias("confidence"),
        argmax_language("vote").alias("text_language"),
        ((language != UNKNOWN_LANGUAGE) & (confidence >= min_confidence)).alias(
            "accepted"
        ),
    )


def _normalize_weights(weights: Column) -> Column:
    """Normalize the weights to sum to 1; an all-zero array is unchanged."""
    return F.aggregate(
        weights,
        F.lit(0.0),
        lambda total, weight: total + weight,
        lambda total: F.transform(
            weights, lambda w: F.when(total > 0, w / total).otherwise(0.0)
        ),
    )


def _with_group_keys(df: DataFrame) -> DataFrame:
    """Add a ``level:value`` grouping key for each level; a bare ``level:`` marks a missing value."""
    host = F.lower(null_as_empty("host"))
    group_values = {
        "declared": F.lower(null_as_empty("declared")),
        "suffix": F.regexp_extract(host, _TLD_PATTERN, 1),
        "domain": F.regexp_extract(host, _DOMAIN_PATTERN, 1),
        "host": host,
    }
    group_keys = {
        level: F.concat(F.lit(f"{level}:"), value)
        for level, value in group_values.items()
    }
    return df.withColumns(group_keys)


def _compute_text_likelihoods(features: DataFrame, model: TextModel) -> DataFrame:
    """Replace ``text`` with ``vote``: normalized likelihoods, or zeros for text without letters."""
    broadcast_log_odds = features.sparkSession.sparkContext.broadcast(model.log_odds)

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_bytes(batches):
            buckets, starts = _hash_trigrams(batch["text"])
            sums = [
                np.add.reduceat(log_odds[buckets], starts, dtype=float)
                for log_odds in broadcast_log_odds.value
            ]
            # Each byte appears in three trigrams, so divide by 3 to count it only once.
            scores = np.column_stack([np.zeros(len(starts)), *sums]) / 3
            votes = np.exp(scores - scores.max(axis=1, keepdims=True))
            votes *= (np.logical_or.reduceat(buckets, starts) / votes.sum(axis=1))[
                :, None
            ]
            vote_lists = pa.FixedSizeListArray.from_arrays(
                votes.ravel(), votes.shape[1]
            )
            vote_column = vote_lists.cast(pa.list_(pa.float64()))
            yield batch.drop_columns("text").append_column("vote", vote_column)

    texts = get_document_texts(features, "declared", "host")
    texts = texts.withColumns(
        {name: null_as_empty(name) for name in ("declared", "host")}
    )
    return texts.mapInArrow(
        score_batches, "doc_id long, declared string, host string, vote array<double>"
    )


def _hash_trigrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hash the trigram centered on each byte.

    Returns the bucket of each byte (0 for non-letters) and the start offset of each text.
    """
    lowercased = pc.utf8_lower(texts).cast(pa.string())
    data, offsets = to_bytes_and_offsets(
        pc.binary_join_element_wise(lowercased, "", " ")
    )
    is_letter = (data >= 0x80) | ((data >= ord("a")) & (data <= ord("z")))
    padded = np.pad(data * is_letter, 1).astype(np.uint32)
    trigrams = padded[:-2] << 16 | padded[1:-1] << 8 | padded[2:]
    buckets = trigrams * np.uint32(0x9E3779B1) >> (32 - _BUCKET_BITS)
    return (np.maximum(buckets, 1) * is_letter).astype(np.intp), offsets[:-1]
