import json
import re
import sys
from types import SimpleNamespace

import numpy as np
import pytest
from pyspark.errors import PythonException

from tests.support import (
    WEIGHTS,
    assert_same_table,
    comment,
    output,
    run_sql,
    values,
    weight,
)
from tests.tiny_network import build_export_files
from threadmood.jobs.scoring import merge_model_outputs, score_backlog
from threadmood.models import pretrained
from threadmood.models.base import PythonModel
from threadmood.models.word_weights import BIAS_TOKEN, WordWeightModel
from threadmood.operators import scoring
from threadmood.plans.scoring import pretrained_emotions, pretrained_sentiment
from threadmood.plans.scoring_sql import SCORE_EMOTIONS
from threadmood.plans.shared_sql import scored as scored_sql
from threadmood.schemas import EMOTIONS, SENTIMENT_COLUMNS, SENTIMENTS
from threadmood.sources.parquet import read_table

BODIES = [
    "",
    " ",
    "😀",
    "GOOD good",
    "goodbad",
    "bad3goodébad",
    " a" * 511 + " bad good",
]
BODIES += ["\N{KELVIN SIGN}good"]


@pytest.fixture
def texts(frame):
    return frame(
        "forum_comments", [comment(str(i), body=body) for i, body in enumerate(BODIES)]
    )


@pytest.mark.parametrize("max_broadcast", [100, 0], ids=["broadcast", "joined"])
@pytest.mark.parametrize(
    ("max_tokens", "bias_rows", "bias"),
    [(512, [], (0, 1, 0)), (None, [weight(BIAS_TOKEN, "negative", 0.5)], (0.5, 0, 0))],
)
def test_logits_equal_sum_of_word_weights(
    frame, texts, max_broadcast, max_tokens, bias_rows, bias
):
    unrelated_weights = [
        weight("good", "joy", 9.0),
        weight("good", "negative", 9.0, "other"),
    ]
    weights_df = frame("model_weights", WEIGHTS + unrelated_weights + bias_rows)
    model = WordWeightModel(
        weights_df, "sentiment", SENTIMENTS, max_tokens, max_broadcast
    )
    for body, logits in model.with_logits(texts).select("body", "logits").collect():
        tokens = [word.lower() for word in re.findall("[A-Za-z]+", body)[:max_tokens]]
        assert logits == list(
            np.add([2 * tokens.count("bad"), 0, 2 * tokens.count("good")], bias)
        )


@pytest.mark.parametrize(
    ("weights", "body"), [([], "good"), (WEIGHTS, ""), (WEIGHTS, None)]
)
def test_predicts_neutral_without_weights_or_text(frame, weights, body):
    model = WordWeightModel(frame("model_weights", weights), "sentiment", SENTIMENTS)
    scored_df = scoring.with_sentiment(
        frame("forum_comments", [comment("a", body=body)]), model
    )
    assert values(scored_df, "pred_label") == ["neutral"]


def test_python_model_supports_custom_predictor_and_labels(texts):
    def load_predictor():
        return lambda batch: [
            [len(text), 3.0] if len(batch) <= 3 else None for text in batch
        ]

    scores_df = scoring.compute_emotion_scores(
        texts, PythonModel(["long", "so.so"], load_predictor, batch_size=3)
    )
    assert scores_df.columns == ["comment_id", "long", "so.so"]
    for comment_id, long_score, _ in scores_df.collect():
        assert long_score == pytest.approx(
            1 / (1 + np.exp(3 - len(BODIES[int(comment_id)])))
        )


def test_deduplicates_texts_before_inference(frame):
    def load_predictor():
        return lambda batch: [[len(batch), 0.0, 0.0]] * len(batch)

    duplicates_df = frame(
        "forum_comments", [comment(f"c{i}", body="same") for i in range(200)]
    )
    scored_df = PythonModel(SENTIMENTS, load_predictor).with_logits(duplicates_df)
    assert values(scored_df, "logits") == [[1.0, 0.0, 0.0]] * 200


def test_invalid_model_labels_or_logits_raise(texts):
    with pytest.raises(ValueError, match="labels"):
        scoring.with_sentiment(texts, PythonModel(["positive", "negative"], dict))
    single_logit_model = PythonModel(
        SENTIMENTS, lambda: lambda batch: [[0.0]] * len(batch)
    )
    with pytest.raises(PythonException, match="3 finite logits"):
        scoring.with_sentiment(texts, single_logit_model).collect()


def test_score_backlog_scores_only_unlabelled_comments(store_with):
    def make_positive_model(expected_text):
        def predict(batch):
            return [
                [0.0, 0.0, 1.0] if text == expected_text else None for text in batch
            ]

        return PythonModel(SENTIMENTS, lambda: predict)

    comments = [comment("a"), *(comment(name, label=None, body=name) for name in "bc")]
    store = store_with(forum_comments=comments)
    assert values(
        score_backlog(store, make_positive_model("b"), max_comments=1), "comment_id"
    ) == ["b"]
    assert values(score_backlog(store, make_positive_model("c")), "comment_id") == ["c"]
    assert score_backlog(store, make_positive_model(None)).count() == 0
    assert values(store.comments.read(), "pred_label") == [
        "neutral",
        "positive",
        "positive",
    ]


def test_merge_model_outputs_is_idempotent_and_updates_only_sentiment(
    store_with, frame
):
    store = store_with(forum_comments=[comment("a"), comment("b", label=None)])
    original_rows = values(store.comments.read().drop(*SENTIMENT_COLUMNS))
    outputs = [
        output(2, "a", [0.0, 0.0, 900.0]),
        output(1, "a", [5.0, 0.0, 0.0]),
        output(3, "a", [5.0, None, 0.0]),
        output(4, "unknown", [5.0, 0.0, 0.0]),
    ]
    for _ in range(2):
        merge_model_outputs(store, frame("model_logits", outputs))
    assert values(store.comments.read().drop(*SENTIMENT_COLUMNS)) == original_rows
    assert values(store.comments.read(), "comment_id", *SENTIMENT_COLUMNS) == [
        ("a", 0.0, 0.0, 1.0, "positive"),
        ("b", None, None, None, None),
    ]


def test_onnx_inference_matches_reference_sql(spark, awkward_dir, tmp_path):
    weights = read_table(spark, awkward_dir, "model_weights").toArrow().to_pylist()
    for name, labels, query, sql in (
        (
            "sentiment",
            SENTIMENTS,
            pretrained_sentiment,
            f"FROM {scored_sql('forum_comments')}",
        ),
        ("emotion", EMOTIONS, pretrained_emotions, SCORE_EMOTIONS),
    ):
        model_weights = [
            row for row in weights if row["model"] == name and row["label"] in labels
        ]
        (tmp_path / name).mkdir()
        for file_name, content in build_export_files(model_weights, labels).items():
            (tmp_path / name / file_name).write_bytes(content)
        actual = query(spark, awkward_dir, str(tmp_path / name)).toArrow()
        assert_same_table(actual, run_sql(sql, awkward_dir))


def test_onnx_input_batches_are_truncated_and_padded(spark, tmp_path, monkeypatch):
    onnxruntime = pytest.importorskip("onnxruntime")
    tokenizers = pytest.importorskip("tokenizers")
    tokenizer = tokenizers.Tokenizer(
        tokenizers.models.WordLevel({"?": 0, "a": 5}, unk_token="?")
    )
    tokenizer.pre_tokenizer = tokenizers.pre_tokenizers.Whitespace()
    tokenizer.save(str(tmp_path / "tokenizer.json"))
    config = {
        "id2label": {str(label_id): f"label{label_id}" for label_id in (10, 2, 0)}
    }
    (tmp_path / "config.json").write_text(json.dumps(config))
    assert pretrained.onnx_model(spark, tmp_path).labels == (
        "label0",
        "label2",
        "label10",
    )

    echo_session = SimpleNamespace(
        get_inputs=lambda: [
            SimpleNamespace(name=name) for name in ("input_ids", "attention_mask")
        ],
        run=lambda _, feed: [np.hstack([feed["input_ids"], feed["attention_mask"]])],
    )
    monkeypatch.setattr(onnxruntime, "InferenceSession", lambda *_, **__: echo_session)
    monkeypatch.setattr(pretrained, "_task_share", lambda: (1, None))
    predict = pretrained._load_onnx(str(tmp_path), max_tokens=2, pad_id=1)
    assert predict(["a b a", "a"]).tolist() == [[5, 0, 1, 1], [5, 1, 1, 0]]


def test_transformers_outputs_are_ordered_by_label_id(monkeypatch):
    def classify(batch, **options):
        assert (options["max_length"], options["function_to_apply"]) == (512, "none")
        return [
            [{"label": "up", "score": 2.0}, {"label": "down", "score": -1.0}]
            for _ in batch
        ]

    classify.model = SimpleNamespace(
        config=SimpleNamespace(id2label={1: "up", 0: "down"})
    )
    fake_transformers = SimpleNamespace(pipeline=lambda *_, **__: classify)
    monkeypatch.setitem(sys.modules, "transformers", fake_transformers)
    monkeypatch.setattr(pretrained, "_task_share", lambda: (1, None))
    assert pretrained._load_transformers("any", 512)(["text"]) == [[-1.0, 2.0]]
