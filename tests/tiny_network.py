"""A synthetic single-layer test model, serialized as a standard ONNX export.

The model is an embedding lookup, a masked sum and a bias. It exercises the real tokenizer,
truncation, padding, batching and ONNX Runtime, but does not test model accuracy.
"""

import json
from collections.abc import Sequence

import numpy as np
from tokenizers import Regex, Tokenizer, models, normalizers, pre_tokenizers

_INT64, _DOUBLE = 7, 11


def build_export_files(weights: list[dict], labels: Sequence[str]) -> dict[str, bytes]:
    """Build model, tokenizer and config files that produce the same logits as the word weights."""
    tokens = ["[UNK]", "[PAD]", *sorted({row["token"] for row in weights})]
    vocab = {token: token_id for token_id, token in enumerate(tokens)}
    tokenizer = Tokenizer(models.WordLevel(vocab, unk_token="[UNK]"))
    letters_only = normalizers.Replace(Regex("[^A-Za-z]+"), " ")
    tokenizer.normalizer = normalizers.Sequence([letters_only, normalizers.Lowercase()])
    tokenizer.pre_tokenizer = pre_tokenizers.WhitespaceSplit()
    embedding = np.zeros((len(tokens), len(labels)))
    for row in weights:
        embedding[vocab[row["token"]], labels.index(row["label"])] = row["weight"]
    bias = np.array([float(label == "neutral") for label in labels])
    config = {"id2label": dict(enumerate(labels)), "pad_token_id": vocab["[PAD]"]}
    return {
        "model.onnx": _encode_onnx_model(embedding, bias),
        "tokenizer.json": tokenizer.to_str().encode(),
        "config.json": json.dumps(config).encode(),
    }


def _encode_onnx_model(embedding: np.ndarray, bias: np.ndarray) -> bytes:
    """Encode an ONNX ModelProto manually, because the onnx package is not installed."""

    def make_initializer(name, array):
        data_type = _DOUBLE if array.dtype == np.float64 else _INT64
        dims = ((1, size) for size in array.shape)
        return 5, _encode_message(
            *dims, (2, data_type), (8, name), (9, array.tobytes())
        )

    def make_node(op_type, inputs, output, **attributes):
        attr_fields = (
            (5, _encode_message((1, k), (3, v), (20, 2))) for k, v in attributes.items()
        )
        return 1, _encode_message(
            *((1, name) for name in inputs), (2, output), (4, op_type), *attr_fields
        )

    def make_value_info(name, data_type):
        return _encode_message(
            (1, name), (2, _encode_message((1, _encode_message((1, data_type)))))
        )

    graph = _encode_message(
        make_node("Gather", ["embedding", "input_ids"], "embedded"),
        make_node("Cast", ["attention_mask"], "mask", to=_DOUBLE),
        make_node("Unsqueeze", ["mask", "middle"], "mask_row"),
        make_node("MatMul", ["mask_row", "embedded"], "pooled_row"),
        make_node("Squeeze", ["pooled_row", "middle"], "pooled"),
        make_node("Add", ["pooled", "bias"], "logits"),
        (2, "stand_in"),
        make_initializer("embedding", embedding),
        make_initializer("bias", bias),
        make_initializer("middle", np.array([1], dtype=np.int64)),
        (11, make_value_info("input_ids", _INT64)),
        (11, make_value_info("attention_mask", _INT64)),
        (12, make_value_info("logits", _DOUBLE)),
    )
    return _encode_message((1, 8), (7, graph), (8, _encode_message((2, 17))))


def _encode_message(*fields: tuple[int, int | str | bytes]) -> bytes:
    encoded = b""
    for field_number, value in fields:
        if isinstance(value, int):
            encoded += _encode_varint(field_number << 3) + _encode_varint(value)
        else:
            payload = value.encode() if isinstance(value, str) else value
            encoded += (
                _encode_varint(field_number << 3 | 2)
                + _encode_varint(len(payload))
                + payload
            )
    return encoded


def _encode_varint(value: int) -> bytes:
    return (
        bytes([value])
        if value < 128
        else bytes([value & 127 | 128]) + _encode_varint(value >> 7)
    )
