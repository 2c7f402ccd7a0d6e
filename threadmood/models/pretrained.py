"""Pretrained neural text classifiers, run in batches on the executors.

Inference runtimes are imported lazily when a model is loaded, so the rest of the library works
without them.
"""

import json
import os
import posixpath
from collections.abc import Sequence
from pathlib import Path
from urllib.parse import urlparse

import numpy as np
from pyspark import SparkFiles, TaskContext
from pyspark.sql import SparkSession

from threadmood.models.base import (
    INFERENCE_BATCH_SIZE,
    MAX_TOKENS,
    PredictFn,
    PythonModel,
)
from threadmood.scaling.workers import register_pickle_by_value

register_pickle_by_value(__name__)


def onnx_model(
    spark: SparkSession,
    folder: str,
    labels: Sequence[str] | None = None,
    max_tokens: int = MAX_TOKENS,
    batch_size: int = INFERENCE_BATCH_SIZE,
) -> PythonModel:
    """A classifier exported as ``model.onnx``, ``tokenizer.json`` and ``config.json``.

    A folder on HDFS or in object storage is copied to each executor once; a plain path must be
    mounted on all of them. ``labels`` name the logits, by default as ``config.json`` does.
    """
    folder = str(folder).rstrip("/")
    if _is_remote(folder):
        spark.sparkContext.addFile(folder, recursive=True)
    config = json.loads(
        (_resolve_local_path(folder) / "config.json").read_text(encoding="utf-8")
    )
    if labels is None:
        labels = [
            config["id2label"][label_id]
            for label_id in sorted(config["id2label"], key=int)
        ]
    pad_id = config.get("pad_token_id") or 0
    return PythonModel(
        labels, lambda: _load_onnx(folder, max_tokens, pad_id), batch_size
    )


def transformers_model(
    name: str,
    labels: Sequence[str],
    max_tokens: int = MAX_TOKENS,
    batch_size: int = INFERENCE_BATCH_SIZE,
) -> PythonModel:
    """Create a sequence classifier from a Hugging Face name or path.

    Requires ``transformers`` and ``torch``.
    """
    return PythonModel(labels, lambda: _load_transformers(name, max_tokens), batch_size)


def _is_remote(folder: str) -> bool:
    return urlparse(folder).scheme not in ("", "file")


def _resolve_local_path(folder: str) -> Path:
    if _is_remote(folder):
        return Path(SparkFiles.get(posixpath.basename(folder)))
    return Path(urlparse(folder).path)


def _task_share() -> tuple[int, str | None]:
    """Return the CPU count and GPU address, if any, that Spark allocated to the current task."""
    task_context = TaskContext.get()
    gpu = task_context.resources().get("gpu")
    return task_context.cpus(), gpu.addresses[0] if gpu else None


def _load_onnx(folder: str, max_tokens: int, pad_id: int) -> PredictFn:
    import onnxruntime
    from tokenizers import Tokenizer

    # Spark already runs one task per core, so per-task thread pools would oversubscribe the CPU.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    model_dir = _resolve_local_path(folder)
    tokenizer = Tokenizer.from_file(str(model_dir / "tokenizer.json"))
    tokenizer.enable_truncation(max_tokens)
    tokenizer.enable_padding(pad_id=pad_id)
    options = onnxruntime.SessionOptions()
    options.intra_op_num_threads, gpu = _task_share()
    gpu_providers = [("CUDAExecutionProvider", {"device_id": gpu})] if gpu else []
    session = onnxruntime.InferenceSession(
        str(model_dir / "model.onnx"),
        options,
        providers=[*gpu_providers, "CPUExecutionProvider"],
    )
    fields = {
        "input_ids": "ids",
        "attention_mask": "attention_mask",
        "token_type_ids": "type_ids",
    }
    input_fields = {node.name: fields[node.name] for node in session.get_inputs()}

    def predict(texts: list[str]) -> np.ndarray:
        encodings = tokenizer.encode_batch_fast(texts)
        input_feed = {
            name: np.array(
                [getattr(encoding, field) for encoding in encodings], dtype=np.int64
            )
            for name, field in input_fields.items()
        }
        return session.run(None, input_feed)[0]

    return predict


def _load_transformers(name: str, max_tokens: int) -> PredictFn:
    from transformers import pipeline

    _, gpu = _task_share()
    classifier = pipeline(
        "text-classification", model=name, device=int(gpu) if gpu else -1
    )
    label_names = [
        label for _, label in sorted(classifier.model.config.id2label.items())
    ]
    options = {"top_k": None, "function_to_apply": "none", "truncation": True}

    def predict(texts: list[str]) -> list[list[float]]:
        outputs = classifier(
            texts, batch_size=len(texts), max_length=max_tokens, **options
        )
        logits_by_label = (
            {item["label"]: item["score"] for item in output} for output in outputs
        )
        return [[logits[label] for label in label_names] for logits in logits_by_label]

    return predict
