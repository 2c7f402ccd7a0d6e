import random

import pytest
from pyspark.sql import functions as F

from tests.llm.samples import (
    collect_by_id,
    generate_text,
    spans_to_tuples,
    has_no_python_udfs,
    with_conflicting_columns,
)
from threadmood.llm.chat import (
    ChatTemplate,
    format_chats,
    extract_trained_text,
    parse_turns,
)

# All conversations in this module are synthetic.
TURNS_SCHEMA = "conv_id long, turn long, role string, text string"


def round_trip_chats(spark, rows, template=ChatTemplate(), **options):
    """Format the chats, parse them back and return (turns, trained text) per conversation."""
    chats = format_chats(
        with_conflicting_columns(spark.createDataFrame(rows, TURNS_SCHEMA)),
        template,
        **options,
    )
    text, results = F.col("formatted"), {}
    parsed_cols = parse_turns(text, template), extract_trained_text(
        text, F.col("loss_spans"), template
    )
    parts = chats.orderBy("part").select("conv_id", text, *parsed_cols).collect()
    for conv_id, formatted, turns, trained_text in parts:
        assert not any(token in formatted for token in template.reserved)
        prev_turns, prev_text = results.get(conv_id, ([], ""))
        results[conv_id] = (
            prev_turns + list(map(tuple, turns)),
            prev_text + trained_text,
        )
    return results


def test_consecutive_turns_with_same_role_share_header(spark):
    rows = [
        (1, 3, "assistant", "Yes</s>"),
        (1, 0, "user", "😀"),
        (1, 1, "user", "?"),
        (1, 4, "assistant", ""),
    ]
    chats = format_chats(spark.createDataFrame(rows, TURNS_SCHEMA))
    text, spans = collect_by_id(chats, "formatted", "loss_spans", key="conv_id")[1]
    assert text == (
        "<|role|>user<|text|>😀<|text|>?<|end|>\n<|role|>assistant<|text|>Yes<␛/s><|text|><|end|>\n"
    )
    assert [text[start:end] for start, end in spans_to_tuples(spans)] == [
        "Yes<␛/s>",
        "",
    ]
    assert has_no_python_udfs(chats)


@pytest.mark.parametrize(
    "template", [ChatTemplate(), ChatTemplate("[R]", "[T]", "$.", ("aa",), "\\")]
)
def test_arbitrary_text_and_roles_round_trip(spark, template):
    rng = random.Random(0)
    control_tokens = [template.role, template.text, template.end, *template.reserved]
    fragments = [
        *control_tokens,
        *(c[:3] for c in control_tokens),
        *(c[1:] for c in control_tokens),
        *"␛\\$\n\ra😀",
    ]

    def random_text():
        return "".join(rng.choices(fragments, k=rng.randrange(8)))

    chats = {
        conv_id: [
            (rng.choice(["user", "assistant", random_text()]), random_text())
            for _ in range(conv_id + 1)
        ]
        for conv_id in range(40)
    }
    rows = [
        (conv_id, i, *turn)
        for conv_id, turns in chats.items()
        for i, turn in enumerate(turns)
    ]
    rng.shuffle(rows)
    assert round_trip_chats(spark, rows, template, turns_per_part=16) == {
        conv_id: (turns, "".join(text for role, text in turns if role == "assistant"))
        for conv_id, turns in chats.items()
    }


def test_edge_case_rows_and_empty_input(spark):
    long_text = generate_text(0, 50_000)
    rows = [
        (1, None, "user", "last"),
        (1, 2, "assistant", long_text),
        (1, 1, None, None),
        (None, 0, "", ""),
    ]
    rows += [(2, 0, "user", "b"), (2, 0, "user", "a"), (2, 0, "user", "a")]
    assert round_trip_chats(spark, rows) == {
        1: ([("", ""), ("assistant", long_text), ("user", "last")], long_text),
        2: ([("user", "a"), ("user", "a"), ("user", "b")], ""),
    }
    assert round_trip_chats(spark, []) == {}


def test_splits_large_conversation_into_parts(spark):
    turns = spark.range(5000).selectExpr(
        "1L AS conv_id", "id AS turn", "'user' AS role", "'a' AS text"
    )
    sizes = (
        format_chats(turns).select(F.size(parse_turns(F.col("formatted")))).collect()
    )
    assert sorted(size for (size,) in sizes) == [904, 1024, 1024, 1024, 1024]


def test_parts_fill_to_size_limit_regardless_of_turn_numbering(spark, as_if_large):
    turn_numbers = {
        "unnumbered": [None] * 25,
        "tied": [7] * 25,
        "mixed": [None, *range(-4, 20)],
        "sparse": [i * 10**12 for i in range(10)],
    }
    rows = [
        (conv_id, turn_number, "assistant", f"{i % 3}")
        for conv_id, turns in enumerate(turn_numbers.values())
        for i, turn_number in enumerate(turns)
    ]
    chats = format_chats(spark.createDataFrame(rows, TURNS_SCHEMA), turns_per_part=10)
    parts = chats.withColumn("turns", parse_turns(F.col("formatted"))).orderBy(
        "conv_id", "part"
    )
    actual = parts.collect()
    sizes = [(row.part, row.n_parts, len(row.turns)) for row in actual]
    assert sizes == [(0, 3, 10), (1, 3, 10), (2, 3, 5)] * 3 + [(0, 1, 10)]
    sorted_rows = sorted(
        rows, key=lambda row: (row[0], row[1] is None, row[1] or 0, row[3])
    )
    assert [turn.text for row in actual for turn in row.turns] == [
        row[3] for row in sorted_rows
    ]
    assert has_no_python_udfs(chats)


@pytest.mark.parametrize(
    "changes", [{"end": "#"}, {"end": "##"}, {"end": "<|text|>"}, {"escape_sign": "|"}]
)
def test_rejects_ambiguous_templates(changes):
    with pytest.raises(ValueError):
        ChatTemplate(**changes)
