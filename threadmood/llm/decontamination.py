"""Find benchmark passages in training documents by winnowing, using only native Spark expressions.

In each sliding window of word k-grams, only the minimum hash is kept as a fingerprint
(Schleimer, Wilkerson and Aiken, 2003). Selection depends only on the words in the window, so a
document and an item that share a full window also share a fingerprint inside it. Each match is
then extended word by word, which keeps the result exact even when hashes collide.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from threadmood.llm.corpus import (
    get_document_texts,
    extract_lowercase_words,
    null_as_empty,
)
from threadmood.llm.steps import is_broadcastable, materialize
from threadmood.scaling.skew import lookup_join

# ASCII letters and digits, plus all non-ASCII characters.
WORD_PATTERN = r"[0-9A-Za-z\x{80}-\x{10FFFF}]+"


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, window: int = 10, gram: int = 6
) -> DataFrame:
    """Find each document's words that fall in a ``window``-word match with a benchmark item.

    Returns ``doc_id``, ``n_words``, ``n_hit``, the maximal ``spans`` of matched words (zero-based,
    end-exclusive) and the sorted ``item_ids``. Matching ignores ASCII case and punctuation. Items
    shorter than the window must match in full, and items with no words never match. Duplicate
    items count once. Items with a null ID still match but are omitted from ``item_ids``.
    ``gram`` affects only performance.

    Null or empty text has no words. Rows with a null ``doc_id`` are dropped, duplicate IDs keep
    the greatest text, and other columns are ignored. Either input may be empty.
    """
    texts = get_document_texts(docs)
    spans = F.collect_set(F.struct("first", "last"))
    hit_positions = F.transform(
        spans, lambda span: F.sequence(span["first"], span["last"])
    )
    hits_by_doc = (
        _find_shared_spans(texts, benchmark, window, min(gram, window))
        .groupBy("doc_id")
        .agg(
            F.sort_array(F.array_distinct(F.flatten(hit_positions))).alias("hit"),
            F.sort_array(F.collect_set("item_id")).alias("item_ids"),
        )
    )
    word_counts = texts.select(
        "doc_id", F.regexp_count("text", F.lit(WORD_PATTERN)).alias("n_words")
    )
    return word_counts.join(hits_by_doc, "doc_id", "left").select(
        "doc_id",
        F.col("n_words").cast("long"),
        F.coalesce(F.array_size("hit"), F.lit(0)).cast("long").alias("n_hit"),
        F.coalesce(_positions_to_spans(F.col("hit")), F.array()).alias("spans"),
        F.coalesce("item_ids", F.array()).alias("item_ids"),
    )


def _find_shared_spans(
    texts: DataFrame, benchmark: DataFrame, window: int, gram: int
) -> DataFrame:
    """Return ``doc_id``, ``item_id`` and ``first``/``last`` word positions of long enough matches."""
    words = extract_lowercase_words(null_as_empty("text"), WORD_PATTERN).alias("words")
    min_length = F.least(F.size("words"), F.lit(window))
    # Short items need denser fingerprints. Powers of two keep the number of densities small.
    powers_of_two = F.filter(
        F.lit([1 << bit for bit in range(window.bit_length())]),
        lambda n: n <= min_length,
    )
    guarantee = F.when(min_length == window, window).otherwise(
        F.array_max(powers_of_two)
    )
    items = benchmark.select("item_id", words).filter(F.size("words") > 0)
    items = items.withColumns({"needed": min_length, "guarantee": guarantee})
    item_fingerprints = _with_context(_winnow(items, gram), window, gram)
    index = materialize(item_fingerprints.drop("position").distinct(), "item-prints")
    hits = materialize(
        _match_fingerprints(texts.select("doc_id", words), index, window, gram), "hits"
    )

    index = index.withColumnsRenamed({"before": "item_before", "onward": "item_onward"})
    extended = lookup_join(
        hits, index, "fingerprint", "inner", spread_by="doc_id"
    ).select(
        "doc_id",
        "item_id",
        "needed",
        (F.col("position") - _common_prefix_length("before", "item_before")).alias(
            "first"
        ),
        (F.col("position") + _common_prefix_length("onward", "item_onward") - 1).alias(
            "last"
        ),
    )
    return extended.filter(F.col("last") - F.col("first") + 1 >= F.col("needed"))


def _match_fingerprints(
    docs: DataFrame, index: DataFrame, window: int, gram: int
) -> DataFrame:
    """Fingerprint the documents' ``words`` and keep the fingerprints found in the item index."""
    guarantees = [
        row.guarantee for row in index.select("guarantee").distinct().collect()
    ]
    exploded_guarantee = F.explode(F.lit(sorted(guarantees) or [window]))
    doc_fingerprints = _winnow(docs.withColumn("guarantee", exploded_guarantee), gram)
    item_fingerprints = materialize(
        index.select("fingerprint").distinct(), "fingerprints"
    )
    if is_broadcastable(item_fingerprints):
        hits = doc_fingerprints.join(
            F.broadcast(item_fingerprints), "fingerprint", "left_semi"
        )
    else:
        # Shuffle fingerprints without ``words``, then join only the matches back to the documents.
        candidates = materialize(doc_fingerprints.drop("words"), "document-prints")
        candidates = lookup_join(
            candidates,
            item_fingerprints,
            "fingerprint",
            "left_semi",
            spread_by="doc_id",
        )
        matches = F.collect_list(
            F.struct("guarantee", "position", "fingerprint")
        ).alias("found")
        hits = docs.join(candidates.groupBy("doc_id").agg(matches), "doc_id")
        hits = hits.select("doc_id", "words", F.inline("found"))
    return _with_context(hits, window, gram).drop("guarantee")


def _winnow(df: DataFrame, gram: int) -> DataFrame:
    """Emit ``fingerprint`` and ``position`` rows, at least one per ``guarantee``-word window."""
    words = F.col("words")
    window_start = F.col("at")
    position = F.col("position")
    gram_length = F.least("guarantee", F.lit(gram))

    def hash_gram(_: Column, start: Column) -> Column:
        gram_words = (
            F.when(gram_length > offset, F.get(words, start + offset))
            for offset in range(gram)
        )
        return F.xxhash64("guarantee", *gram_words)

    def min_hash_position(start: Column) -> Column:
        hashes = F.slice("grams", start + 1, F.col("guarantee") - gram_length + 1)
        return start + F.array_position(hashes, F.array_min(hashes)).cast("int") - 1

    last_start = F.size(words) - F.col("guarantee")
    return (
        df.withColumn("grams", F.transform(words, hash_gram))
        .withColumn(
            "at", F.explode(F.when(last_start >= 0, F.sequence(F.lit(0), last_start)))
        )
        .withColumn("position", min_hash_position(window_start))
        .filter(
            (window_start == 0)
            | (position != min_hash_position(F.greatest(window_start - 1, F.lit(0))))
        )
        .withColumn("fingerprint", F.get("grams", position))
        .drop("grams", "at")
    )


def _with_context(fingerprints: DataFrame, window: int, gram: int) -> DataFrame:
    """Replace ``words`` with the context ``before`` the position (reversed) and ``onward`` from it."""
    position = F.col("position")
    lookback = F.least(position, window - F.least("guarantee", F.lit(gram)))
    before = F.reverse(F.slice("words", position - lookback + 1, lookback))
    context = {"before": before, "onward": F.slice("words", position + 1, window)}
    return fingerprints.withColumns(context).drop("words")


def _common_prefix_length(left: str, right: str) -> Column:
    is_equal = F.zip_with(left, right, lambda a, b: a.eqNullSafe(b))
    return F.array_position(F.array_append(is_equal, False), False) - 1


def _positions_to_spans(positions: Column) -> Column:
    """Collapse sorted, distinct positions into maximal contiguous spans."""
    starts = F.filter(
        positions, lambda pos, i: ~F.get(positions, i - 1).eqNullSafe(pos - 1)
    )
    lasts = F.filter(
        positions, lambda pos, i: ~F.get(positions, i + 1).eqNullSafe(pos + 1)
    )
    return F.zip_with(
        starts,
        lasts,
        lambda start, last: F.struct(start.alias("start"), (last + 1).alias("end")),
    )
