"""Score documents for toxicity after reversing obfuscation used to evade word lists.

The classifier learns a short, interpretable list of cues (words and word prefixes). A logistic
regression then combines a text's cue weights with its length: a single slur counts regardless of
text length, while words that are only sometimes insults must be frequent.
"""

import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from threadmood.llm.corpus import get_document_texts
from threadmood.llm.deobfuscation import deobfuscate_texts, train_character_model
from threadmood.llm.steps import broadcast_if_small, materialize
from threadmood.scaling.scratch import scratch_scope
from threadmood.scaling.workers import register_pickle_by_value

register_pickle_by_value(__name__)

STEM_LENGTHS = (3, 5, 7)
# Minimum log-likelihood ratio for a cue, after discounting toxic examples covered by earlier cues.
_MIN_EVIDENCE = 4.0
# A toxic example's weight is multiplied by this factor for each selected cue it contains.
_COVERED_DISCOUNT = 0.5
# Prior coefficients of the logistic regression, and the L2 regularization strength towards them.
_PRIOR_CURVE = (-4.0, 0.0, 0.0, 0.0)
_PRIOR_STRENGTH = 0.1
_FIT_ITERATIONS = 2000
# Tie-breakers for terms with equal evidence: higher initial evidence first, then the longer term.
_TERM_SORT_KEYS = [
    ("first_evidence", "descending"),
    ("length", "descending"),
    ("term", "ascending"),
]


class ToxicityModel(NamedTuple):
    """The character model, cue weights and logistic regression coefficients."""

    characters: np.ndarray
    cues: dict[str, float]
    curve: tuple[float, ...]


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 50_000,
    fetch_size: int = 2_000,
) -> ToxicityModel:
    """Train the character model on all ``docs`` and the classifier on the labelled ones.

    The classifier is fitted on at most ``max_examples`` distinct labelled texts, sampled by hash.
    All their terms are candidate cues and are collected ``fetch_size`` at a time, which does not
    affect the result. Null ``toxic`` labels and labels without a matching document are ignored;
    if a document has several labels, the maximum is used. Identical texts are deduplicated and
    treated as toxic if at least half of them are. Without toxic examples, all scores are near 0.
    """
    texts = get_document_texts(docs)
    char_model = train_character_model(texts)
    labelled = labels.select(
        "doc_id", (F.col("toxic").cast("int") > 0).alias("toxic")
    ).dropna()
    labelled = labelled.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    labelled = labelled.join(
        texts.select("doc_id", F.xxhash64("text").alias("digest")), "doc_id"
    )
    is_toxic = 2 * F.count_if("toxic") >= F.count("*")
    labelled = labelled.groupBy("digest").agg(
        F.min("doc_id").alias("doc_id"), is_toxic.alias("toxic")
    )
    with scratch_scope(docs.sparkSession):
        sampled = materialize(
            labelled.orderBy("digest").limit(max_examples).drop("digest"), "labels"
        )
        deobfuscated = deobfuscate_texts(
            texts.join(broadcast_if_small(sampled), "doc_id"), char_model
        )
        examples = materialize(_extract_distinct_words(deobfuscated), "examples")
        cues = _learn_cue_weights(examples, fetch_size)
        training_data = _build_features(examples, cues).toArrow().sort_by("doc_id")
    features = training_data["features"].combine_chunks().flatten().to_numpy()
    coefficients = _fit_logistic_regression(
        features.reshape(-1, len(_PRIOR_CURVE)), training_data["toxic"].to_numpy()
    )
    return ToxicityModel(char_model, cues, coefficients)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return each ``doc_id`` with the toxicity ``score`` (0 to 1) of its deobfuscated text.

    The score depends only on the text, so identical texts score the same. Null or empty text
    scores like any text without cues. Rows with a null ``doc_id`` are dropped, duplicate ids are
    deduplicated by keeping the maximum text, and other columns are ignored.
    """
    # A text without cues scores the same as an empty one, so it does not need to be tokenized.
    cue_pattern = "|".join(re.escape(cue.removesuffix("*")) for cue in model.cues)
    words = _extract_distinct_words(
        deobfuscate_texts(get_document_texts(docs), model.characters, cue_pattern)
    )
    logit = sum(
        F.col("features")[i] * coefficient for i, coefficient in enumerate(model.curve)
    )
    return _build_features(words, model.cues).select(
        "doc_id", (1 / (1 + F.exp(-logit))).alias("score")
    )


def _extract_distinct_words(texts: DataFrame) -> DataFrame:
    words = F.array_distinct(F.regexp_extract_all("text", F.lit(r"\p{L}+"), 0))
    return texts.withColumn("words", words).drop("text")


def _word_and_stems(word: Column) -> Column:
    """Return the word and its ``*``-suffixed stems; a stem is null if the word is too short."""
    stems = (
        F.when(F.length(word) >= length, F.concat(word.substr(1, length), F.lit("*")))
        for length in STEM_LENGTHS
    )
    return F.array(word, *stems)


def _build_features(df: DataFrame, cues: dict[str, float]) -> DataFrame:
    """Replace ``words`` with ``features``: intercept, cue indicator, cue weight and length."""
    columns = pa.array(list(cues), pa.string()), pa.array(cues.values(), pa.float64())
    weights = df.sparkSession.createDataFrame(pa.table(columns, ["term", "weight"]))
    words = df.select(
        "*", F.size("words").alias("size"), F.explode_outer("words").alias("word")
    )
    terms = words.withColumn("term", F.explode(_word_and_stems(F.col("word"))))
    total_weight = F.coalesce(F.sum("weight"), F.lit(0.0))
    has_cue = (total_weight > 0).cast("double")
    log_length = F.log1p(F.max("size"))
    features = F.array(F.lit(1.0), has_cue, F.log1p(total_weight), has_cue * log_length)
    weighted_terms = terms.join(F.broadcast(weights), "term", "left")
    return weighted_terms.groupBy(df.drop("words").columns).agg(
        features.alias("features")
    )


def _learn_cue_weights(examples: DataFrame, fetch_size: int) -> dict[str, float]:
    toxic_ids = examples.filter("toxic").select("doc_id").toArrow().sort_by("doc_id")
    base_rate = (len(toxic_ids) + 0.5) / (examples.count() + 1)
    indexed_ids = toxic_ids.append_column(
        "owner", pa.array(np.arange(len(toxic_ids), dtype="i4"))
    )
    toxic_examples = examples.join(
        F.broadcast(examples.sparkSession.createDataFrame(indexed_ids)), "doc_id"
    )
    term = F.explode(
        F.array_distinct(F.flatten(F.transform("words", _word_and_stems)))
    ).alias("term")
    term_stats = materialize(
        _find_candidate_terms(examples.select("toxic", term).dropna(), base_rate),
        "terms",
    )
    postings = toxic_examples.select("owner", term).join(
        broadcast_if_small(term_stats), "term"
    )
    postings = postings.groupBy(term_stats.columns).agg(
        F.sort_array(F.array_agg("owner")).alias("owners")
    )
    candidates = materialize(
        postings.withColumn("length", F.length("term")), "candidates"
    )
    return _greedy_weighted_cover(candidates, len(toxic_ids), base_rate, fetch_size)


def _find_candidate_terms(terms: DataFrame, base_rate: float) -> DataFrame:
    """Return each candidate ``term`` with its non-toxic count (``misses``) and initial evidence."""
    hits = F.count_if("toxic")
    misses = F.count_if(~F.col("toxic"))
    evidence = sum(
        count * F.log(F.greatest(count, F.lit(1)) / F.count("*") / prior)
        for count, prior in ((hits, base_rate), (misses, 1 - base_rate))
    )
    is_overrepresented = (hits > 1) & (hits / base_rate > 2 * misses / (1 - base_rate))
    counts = terms.groupBy("term").agg(
        misses.alias("misses"),
        F.when(is_overrepresented, evidence).alias("first_evidence"),
    )
    return counts.filter(F.col("first_evidence") >= _MIN_EVIDENCE)


def _greedy_weighted_cover(
    candidates: DataFrame, num_toxic: int, base_rate: float, fetch_size: int
) -> dict[str, float]:
    """Greedily select the highest-evidence cue, discount the toxic examples it covers, and repeat.

    This excludes words that only co-occur with a cue, such as the rest of a widely copied text.
    Evidence never increases, so the best fetched term is the global best as long as it exceeds
    the batch's minimum evidence at fetch time. Once no term does, Spark re-ranks all candidates.
    """
    example_weights = np.ones(num_toxic)
    covered = []
    cue_weights = {}
    while True:
        top_terms = _select_top_terms(
            candidates, example_weights, covered, base_rate, fetch_size
        )
        postings = top_terms["owners"].combine_chunks()
        misses = top_terms["misses"].to_numpy()
        evidence = top_terms["evidence"].to_numpy()
        is_eligible = np.ones(len(top_terms), bool)
        is_last_batch = len(top_terms) < fetch_size
        threshold = 0 if is_last_batch else evidence.min()
        while is_eligible.any():
            best = int((evidence * is_eligible).argmax())
            hits = postings[best].values.to_numpy().copy()
            cue_weights[top_terms["term"][best].as_py()] = float(
                np.log1p(len(hits) / (misses[best] + 1))
            )
            example_weights[hits] *= _COVERED_DISCOUNT
            covered.append(hits)
            evidence = _log_likelihood_ratios(
                postings, misses, example_weights, base_rate
            )
            is_eligible &= (evidence > threshold) & (evidence >= _MIN_EVIDENCE)
            is_eligible &= _occurs_in_other_examples(postings, hits)
        if is_last_batch:
            return cue_weights


def _select_top_terms(
    candidates: DataFrame,
    example_weights: np.ndarray,
    covered: list,
    base_rate: float,
    limit: int,
) -> pa.Table:
    """Return the top ``limit`` terms by remaining ``evidence``, sorted by ``_TERM_SORT_KEYS``.

    ``covered`` holds the toxic example indices of each cue selected so far. A term is excluded if
    its toxic examples are a subset of any one cue's.
    """

    def score_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            evidence = _log_likelihood_ratios(
                batch["owners"], batch["misses"].to_numpy(), example_weights, base_rate
            )
            remaining = batch.append_column("evidence", pa.array(evidence))
            remaining = remaining.filter(evidence >= _MIN_EVIDENCE)
            is_eligible = np.ones(len(remaining), bool)
            for hits in covered:
                is_eligible &= _occurs_in_other_examples(remaining["owners"], hits)
            yield remaining.filter(is_eligible)

    scored = candidates.mapInArrow(
        score_terms, candidates.withColumn("evidence", F.lit(0.0)).schema
    )
    tie_breakers = (
        F.asc(name) if direction == "ascending" else F.desc(name)
        for name, direction in _TERM_SORT_KEYS
    )
    return (
        scored.orderBy(F.desc("evidence"), *tie_breakers)
        .limit(limit)
        .toArrow()
        .sort_by(_TERM_SORT_KEYS)
    )


def _log_likelihood_ratios(
    postings: pa.ListArray,
    misses: np.ndarray,
    example_weights: np.ndarray,
    base_rate: float,
) -> np.ndarray:
    """Return each term's log-likelihood ratio, weighting toxic examples by ``example_weights``."""
    weighted_hits = (
        _sum_per_term(postings, example_weights[postings.flatten().to_numpy()]) + 1e-9
    )
    precision = weighted_hits / (weighted_hits + misses)
    miss_llr = misses * np.log(np.maximum(1 - precision, 1e-9) / (1 - base_rate))
    return (weighted_hits * np.log(precision / base_rate) + miss_llr) * (
        precision > base_rate
    )


def _occurs_in_other_examples(
    postings: pa.ListArray, example_indices: np.ndarray
) -> np.ndarray:
    """Return whether each term occurs in a toxic example outside ``example_indices``."""
    return (
        _sum_per_term(
            postings, ~np.isin(postings.flatten().to_numpy(), example_indices)
        )
        > 0
    )


def _sum_per_term(postings: pa.ListArray, values: np.ndarray) -> np.ndarray:
    sizes = postings.value_lengths().to_numpy()
    return np.add.reduceat(values, sizes.cumsum() - sizes)


def _fit_logistic_regression(
    features: np.ndarray, is_toxic: np.ndarray
) -> tuple[float, ...]:
    """Fit a logistic regression using Newton steps with a fixed bound on the Hessian.

    The length feature is centred during fitting, so it only gets a slope if the data supports one.
    """
    centring = np.eye(len(_PRIOR_CURVE))
    centring[1, 3] = -features[:, 3].sum() / max(features[:, 1].sum(), 1)
    features = features @ centring
    hessian_bound = features.T @ features / 4 + _PRIOR_STRENGTH * np.eye(
        len(_PRIOR_CURVE)
    )
    coefficients = np.array(_PRIOR_CURVE)
    for _ in range(_FIT_ITERATIONS):
        residuals = is_toxic - 1 / (1 + np.exp(-(features @ coefficients)))
        gradient = residuals @ features - _PRIOR_STRENGTH * (
            coefficients - _PRIOR_CURVE
        )
        coefficients += np.linalg.solve(hessian_bound, gradient)
    return tuple((centring @ coefficients).tolist())
