"""Tests for the ONNX scorer, using a toy model whose logits are the sum of its token weights."""

import numpy as np
import pytest

from duebook.news.pretrained import PretrainedScorer
from duebook.operators.small import create_local_df

pytest.importorskip("onnxruntime")
tokenizers = pytest.importorskip("tokenizers")

# Logits of NEG, NEU and POS per token.
WEIGHTS = {"[UNK]": [0, 0, 0], "[CLS]": [0, 1, 0], "sobe": [0, 0, 3], "cai": [2, 0, 0]}
FLOAT, INT64 = 1, 7


def encode_varint(number):
    return (
        bytes([number])
        if number < 128
        else bytes([number & 127 | 128]) + encode_varint(number >> 7)
    )


def encode_protobuf_message(*fields):
    """Encode (field number, value) pairs as protobuf by hand, since the onnx package is not a dependency."""
    encoded = b""
    for field_number, value in fields:
        if isinstance(value, int):
            encoded += encode_varint(field_number << 3) + encode_varint(value)
        else:
            payload = value.encode() if isinstance(value, str) else value
            encoded += (
                encode_varint(field_number << 3 | 2)
                + encode_varint(len(payload))
                + payload
            )
    return encoded


def build_toy_onnx_model():
    def encode_value_info(name, elem_type):
        return encode_protobuf_message(
            (1, name),
            (2, encode_protobuf_message((1, encode_protobuf_message((1, elem_type))))),
        )

    weights = np.array(list(WEIGHTS.values()), dtype="<f4").tobytes()
    keepdims_attr = encode_protobuf_message((1, "keepdims"), (3, 0), (20, 2))
    graph = encode_protobuf_message(
        (
            1,
            encode_protobuf_message(
                (1, "weights"), (1, "input_ids"), (2, "rows"), (4, "Gather")
            ),
        ),
        (
            1,
            encode_protobuf_message(
                (1, "rows"),
                (1, "axis"),
                (2, "logits"),
                (4, "ReduceSum"),
                (5, keepdims_attr),
            ),
        ),
        (2, "toy"),
        (
            5,
            encode_protobuf_message(
                (1, len(WEIGHTS)), (1, 3), (2, FLOAT), (8, "weights"), (9, weights)
            ),
        ),
        (
            5,
            encode_protobuf_message(
                (1, 1), (2, INT64), (8, "axis"), (9, (1).to_bytes(8, "little"))
            ),
        ),
        (11, encode_value_info("input_ids", INT64)),
        (12, encode_value_info("logits", FLOAT)),
    )
    return encode_protobuf_message(
        (1, 8), (7, graph), (8, encode_protobuf_message((2, 13)))
    )


def expected_polarity(*tokens):
    exp_logits = np.exp(
        np.sum([WEIGHTS[token] for token in ("[CLS]", *tokens)], axis=0)
    )
    return (exp_logits[2] - exp_logits[0]) / exp_logits.sum()


def test_scores_full_titles_in_token_windows(spark, tmp_path):
    tokenizer = tokenizers.Tokenizer(
        tokenizers.models.WordLevel({t: n for n, t in enumerate(WEIGHTS)}, "[UNK]")
    )
    tokenizer.pre_tokenizer = tokenizers.pre_tokenizers.Whitespace()
    tokenizer.post_processor = tokenizers.processors.TemplateProcessing(
        "[CLS] $A", special_tokens=[("[CLS]", 1)]
    )
    tokenizer.save(str(tmp_path / "tokenizer.json"))
    (tmp_path / "model.onnx").write_bytes(build_toy_onnx_model())
    expected = {
        "safra sobe": expected_polarity("sobe"),
        "cai cai sobe": expected_polarity("cai", "cai", "sobe"),
        "a b c d e f cai": 2 * expected_polarity("cai") / 10,
        "sobe": 0,
        "": 0,
    }
    scorer = PretrainedScorer(
        str(tmp_path / "model.onnx"), str(tmp_path / "tokenizer.json"), max_tokens=4
    )
    scored_df = scorer(
        create_local_df(
            spark, [[title] for title in expected], "title string"
        ).coalesce(1)
    )
    assert {
        title: float(score) for title, score in scored_df.collect()
    } == pytest.approx(expected, abs=1e-4)
