import random
from itertools import product
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest

from tests.llm.samples import EDGE_CASE_TEXTS, collect_by_id, generate_text
from threadmood.llm import queries
from threadmood.llm.deobfuscation import Decoder, build_lattice
from threadmood.llm.toxicity import score_toxicity, train_toxicity_model

# The insults and their obfuscated forms are synthetic test data.
INSULTS = ["idiot", "loser", "stupid", "worthless"]
OBFUSCATED_INSULTS = {
    "1d10t": "idiot",
    "ID!OT!": "idiot!",
    "l o s e r": "loser",
    "s.t.u.p.1.d!": "stupid!",
    "$tuuuuupid": "stupid",
    "w0rth1e$$$$": "worthless",
    "1000ser": "loser",
    "idiiot": "idiot",
    "lo_ser": "loser",
    "w 0 r 7 h l e 5 5": "worthless",
    "stu pid": "stupid",
    "wor th less": "worthless",
    "id\N{ZERO WIDTH SPACE}i\N{SOFT HYPHEN}ot": "idiot",
    "i. d. i. o. t": "idiot",
    "i - d - i - o - t": "idiot",
    "l  o  s  e  r": "loser",
    "s. t  u--p . 1 d": "stupid",
    "id--iot": "idiot",
    "stu  pid": "stupid",
    "lo" + "_*" * 50 + "ser": "loser",
}
# Synthetic text with 2,744 distinct words.
LONG_TOXIC_TEXT = " ".join(map("".join, product("bcfghjkmpqvxyz", repeat=3)))


@pytest.fixture(scope="module")
def model(spark, docs_of):
    texts = {
        i: generate_text(i, 40) + (f" {INSULTS[i % 4]}" if i < 40 else "")
        for i in range(200)
    }
    labels = [(i, int(i < 40)) for i in texts] + [
        (0, 0),
        (50, None),
        (None, 1),
        (999, 1),
    ]
    return train_toxicity_model(
        docs_of(texts), spark.createDataFrame(labels, "doc_id long, toxic int")
    )


def test_character_model_probabilities_sum_to_one(model):
    assert np.exp(model.characters).reshape(-1, 28).sum(axis=1) == pytest.approx(
        1, abs=1e-5
    )


def test_decoder_deobfuscates_insults_and_preserves_clean_text(model):
    decoder = Decoder(model.characters)
    for obfuscated, word in OBFUSCATED_INSULTS.items():
        assert decoder.restore(f"Tako 😀 {obfuscated} mé") == f"tako 😀 {word} mé"
    for text in (
        "",
        "x",
        "tako 2024, $15!!!",
        "tako$$$ neri",
        "4 + 3",
        generate_text(7, 50),
    ):
        assert decoder.restore(text) == text


def test_decoder_preserves_separators_between_words(model):
    decoder = Decoder(model.characters)
    for text in ("tako.  neri - suko... lindor", " . - ", "-- tako --", "1 - 2 - 3"):
        assert decoder.restore(text) == text
    assert (
        decoder.restore("...  tako - i. d. i. o. t.  neri --")
        == "...  tako - idiot.  neri --"
    )
    assert decoder.restore("s t u p i d   l o s e r") == "stupid   loser"
    assert decoder.restore("s.t.u.p.i.d  l o s e r") == "stupid  loser"


def test_viterbi_matches_exhaustive_search(model):
    decoder = Decoder(model.characters)
    rng = random.Random(0)
    for segment in ("".join(rng.choices("id01t$ .oé", k=7)) for _ in range(100)):
        scores = {}
        for path in product(*build_lattice(segment)):
            text = "".join(candidate for candidate, _ in path)
            score = decoder.advance(0, f"{text} ")[1] - sum(cost for _, cost in path)
            scores[text] = max(score, scores.get(text, score))
        assert scores[decoder.best_reading(segment)] == pytest.approx(
            max(scores.values())
        )


def test_detects_single_obfuscated_insult_in_long_text(docs_of, model):
    texts = {
        i: f"{generate_text(i, 3000)} {obfuscated}"
        for i, obfuscated in enumerate(OBFUSCATED_INSULTS)
    }
    scores = collect_by_id(
        score_toxicity(docs_of(texts | {-1: generate_text(0, 3000)}), model), "score"
    )
    assert scores.pop(-1) < 0.05 and min(scores.values()) > 0.5


def test_scores_follow_logistic_curve_for_word_and_prefix_cues(docs_of, model):
    manual_model = model._replace(
        cues={"idiot": 2.0, "mét*": 0.5}, curve=(-3.0, 1.0, 2.0, -0.5)
    )
    # Each case is (text, total cue weight, distinct word count).
    cases = [
        ("tako neri", 0, 2),
        ("idiots komé", 0, 2),
        ("Idiot, métako méta méta", 3.0, 3),
    ]
    scores_df = score_toxicity(
        docs_of({doc_id: case[0] for doc_id, case in enumerate(cases)}), manual_model
    )
    for doc_id, score in collect_by_id(scores_df, "score").items():
        _, weight, word_count = cases[doc_id]
        logit = (
            -3 + (weight > 0) * (1 - 0.5 * np.log1p(word_count)) + 2 * np.log1p(weight)
        )
        assert score == pytest.approx(1 / (1 + np.exp(-logit)))


def test_handles_edge_cases_empty_input_and_no_toxic_labels(
    spark, odd_docs, no_docs, model
):
    scores = collect_by_id(score_toxicity(odd_docs, model), "score")
    assert scores == dict.fromkeys(EDGE_CASE_TEXTS, scores[1]) and 0 < scores[1] < 0.02
    assert score_toxicity(no_docs, model).count() == 0
    labels_df = spark.createDataFrame([(1, 0), (4, None)], "doc_id long, toxic int")
    for docs in (odd_docs, no_docs):
        baseline_model = train_toxicity_model(docs, labels_df)
        assert (
            max(
                collect_by_id(
                    score_toxicity(odd_docs, baseline_model), "score"
                ).values()
            )
            < 0.02
        )


def train_test_model(spark, docs_of, toxic_texts, **options):
    """Train a model on 200 short texts (40 containing an insult) plus ``toxic_texts``."""
    texts = {
        i: generate_text(i, 40) + (f" {INSULTS[i % 4]}" if i < 40 else "")
        for i in range(200)
    }
    texts |= {-i: text for i, text in enumerate(toxic_texts, 1)}
    labels_df = spark.createDataFrame(
        [(i, int(i < 40)) for i in texts], "doc_id long, toxic int"
    )
    return train_toxicity_model(docs_of(texts), labels_df, **options)


@pytest.mark.parametrize("ending", ["", " {}"], ids=["equal", "nearly equal"])
def test_duplicates_of_long_toxic_text_do_not_displace_insult_cues(
    spark, docs_of, ending
):
    skewed_model = train_test_model(
        spark, docs_of, [LONG_TOXIC_TEXT + ending.format(i) for i in range(100)]
    )
    texts = {
        i: f"{generate_text(300 + i, 40)} {word}"
        for i, word in enumerate(["tako", *INSULTS])
    }
    scores = collect_by_id(score_toxicity(docs_of(texts), skewed_model), "score")
    assert scores.pop(0) < 0.05 and min(scores.values()) > 0.5


def test_training_sample_deduplicates_identical_texts(spark, docs_of):
    baseline, with_duplicates = (
        train_test_model(spark, docs_of, ["tako idiot"] * copies, max_examples=201)
        for copies in (1, 1000)
    )
    assert (
        with_duplicates.cues == baseline.cues
        and with_duplicates.curve == pytest.approx(baseline.curve)
    )


def test_cues_are_independent_of_fetch_size(spark, docs_of):
    rng = random.Random(0)
    toxic_texts = [
        " ".join(rng.sample([*INSULTS, "fool", "clown", "jerk"], 2)) for _ in range(30)
    ]
    batched, unbatched = (
        train_test_model(spark, docs_of, toxic_texts, fetch_size=size)
        for size in (5, 100_000)
    )
    assert (
        list(batched.cues.items()) == list(unbatched.cues.items())
        and len(batched.cues) > 5
    )


def test_report_recall_and_precision_on_held_out_set(spark, sample_dir):
    dataset_dir = Path(sample_dir).with_name("sf0.1")
    predicted = collect_by_id(
        queries.toxicity_scores(spark, str(dataset_dir)).filter("held_out"), "predicted"
    )
    labels = pq.read_table(dataset_dir / "labels.parquet").to_pylist()
    pairs = [
        (row["toxic"], predicted[row["doc_id"]])
        for row in labels
        if row["doc_id"] in predicted
    ]
    true_pos, false_neg, false_pos = map(pairs.count, [(1, 1), (1, 0), (0, 1)])
    assert (
        true_pos / (true_pos + false_neg) > 0.85
        and true_pos / (true_pos + false_pos) > 0.95
    )
