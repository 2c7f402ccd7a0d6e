"""Format conversations as training text with a loss mask, using only native Spark expressions.

Adjacent turns with the same role share a header, but each keeps its own text marker so the turns
can be parsed back losslessly::

    <|role|>user<|text|>Hello<|text|>Anyone there?<|end|>
    <|role|>assistant<|text|>Yes.<|end|>
"""

import re
from dataclasses import dataclass
from itertools import permutations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from threadmood.llm.corpus import null_as_empty
from threadmood.llm.steps import materialize
from threadmood.scaling.ordering import with_row_index
from threadmood.scaling.skew import lookup_join

TURNS_PER_PART = 1024


@dataclass(frozen=True)
class ChatTemplate:
    """The role, text and end markers, other control strings to escape, and the escape character."""

    role: str = "<|role|>"
    text: str = "<|text|>"
    end: str = "<|end|>"
    reserved: tuple[str, ...] = (
        "<s>",
        "</s>",
        "[INST]",
        "[/INST]",
        "<<SYS>>",
        "<</SYS>>",
        "<|im_start|>",
        "<|im_end|>",
        "<|endoftext|>",
    )
    escape_sign: str = "\N{SYMBOL FOR ESCAPE}"

    def __post_init__(self):
        markers = self.role, self.text, self.end
        if any(
            len(text) < 2 or self.escape_sign in text
            for text in (*markers, *self.reserved)
        ):
            raise ValueError(
                "A control string has two characters or more, and no escape sign"
            )
        if len(self.escape_sign) != 1 or any(
            a in b for a, b in permutations(markers, 2)
        ):
            raise ValueError(
                "The escape sign is one character, and no marker contains another"
            )
        if any(
            a.startswith(b[i:])
            for a in markers
            for b in markers
            for i in range(1, len(b))
        ):
            raise ValueError("No marker may begin with what one ends in")

    def escape(self, text: Column) -> Column:
        """Double each escape character and insert one after each control string's first character."""
        control_pattern = "|".join(
            map(re.escape, (self.role, self.text, self.end, *self.reserved))
        )
        doubled = F.replace(text, F.lit(self.escape_sign), F.lit(2 * self.escape_sign))
        return F.regexp_replace(
            doubled, f"(?s)(?={control_pattern}).", f"$0\\{self.escape_sign}"
        )

    def unescape(self, text: Column) -> Column:
        """Reverse ``escape``, restoring the original text exactly."""
        return F.regexp_replace(text, f"(?s){re.escape(self.escape_sign)}(.)", "$1")


def format_chats(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    trained_role: str = "assistant",
    turns_per_part: int = TURNS_PER_PART,
) -> DataFrame:
    """Render ``conv_id``, ``turn``, ``role``, ``text`` rows as one ``formatted`` text per ``part``.

    ``loss_spans`` holds the span of each ``trained_role`` text as zero-based, end-exclusive code
    point offsets. Conversations are split every ``turns_per_part`` rows, regardless of turn
    numbering, so that none has to fit in a single row. Concatenating the ``n_parts`` parts,
    numbered from 0, gives a text that parses back to the full conversation.

    Null text and roles are treated as empty, and rows with a null ``conv_id`` are dropped. Null
    turns sort last, ties are broken by role and text, and duplicate rows are kept. Other columns
    are ignored.
    """
    if turns_per_part < 1:
        raise ValueError("turns_per_part must be at least 1")
    turn = F.struct(
        F.isnull("turn").alias("is_unnumbered"),
        "turn",
        null_as_empty("role").alias("role"),
        null_as_empty("text").alias("text"),
    )
    df = turns.select("conv_id", turn.alias("turn")).filter(F.isnotnull("conv_id"))
    parts = _with_part_numbers(df, turns_per_part).groupBy("conv_id", "part", "n_parts")
    sorted_turns = parts.agg(F.sort_array(F.collect_list("turn")).alias("turns"))

    def build_segments(run: Column) -> Column:
        texts = F.transform(
            run.texts,
            lambda text: F.array(
                _make_segment(F.lit(template.text)),
                _make_segment(template.escape(text), run.role == trained_role),
            ),
        )
        header = _make_segment(
            F.concat(F.lit(template.role), template.escape(run.role))
        )
        footer = _make_segment(F.lit(f"{template.end}\n"))
        return F.concat(F.array(header), F.flatten(texts), F.array(footer))

    segmented = sorted_turns.withColumn(
        "segments",
        F.flatten(F.transform(_merge_adjacent_turns("turns"), build_segments)),
    )
    return segmented.select(
        "conv_id",
        "part",
        "n_parts",
        F.array_join("segments.text", "").alias("formatted"),
        _compute_loss_spans("segments").alias("loss_spans"),
    )


def parse_turns(formatted: Column, template: ChatTemplate = ChatTemplate()) -> Column:
    """Parse a formatted conversation into the ``role`` and original ``text`` of each turn."""

    def parse_run(fields: Column) -> Column:
        role = template.unescape(fields[0]).alias("role")
        texts = F.transform(F.filter(fields, lambda _, i: i > 0), template.unescape)
        return F.transform(texts, lambda text: F.struct(role, text.alias("text")))

    run_pattern = f"(?s){re.escape(template.role)}(.*?){re.escape(template.end)}"
    runs = F.regexp_extract_all(formatted, F.lit(run_pattern), 1)
    fields = F.transform(runs, lambda text: F.split(text, re.escape(template.text)))
    return F.flatten(F.transform(fields, parse_run))


def extract_trained_text(
    formatted: Column, spans: Column, template: ChatTemplate = ChatTemplate()
) -> Column:
    """Concatenate the text in the loss spans, without a separator, and unescape it."""
    texts = F.transform(
        spans, lambda span: formatted.substr(span.start + 1, span.end - span.start)
    )
    return template.unescape(F.array_join(texts, ""))


def _with_part_numbers(df: DataFrame, turns_per_part: int) -> DataFrame:
    """Add ``part`` and ``n_parts``, ranking rows only in conversations that need splitting."""
    turn_counts = df.groupBy("conv_id").count()
    long_ids = materialize(
        turn_counts.filter(F.col("count") > turns_per_part).drop("count"), "long-chats"
    )
    single_part_cols = {"part": F.lit(0).cast("long"), "n_parts": F.lit(1).cast("long")}
    if long_ids.isEmpty():
        return df.withColumns(single_part_cols)
    short_chats, long_chats = (
        lookup_join(df, long_ids, "conv_id", how, spread_by="turn")
        for how in ("left_anti", "left_semi")
    )
    return short_chats.withColumns(single_part_cols).unionByName(
        _split_into_parts(long_chats, turns_per_part)
    )


def _split_into_parts(df: DataFrame, turns_per_part: int) -> DataFrame:
    """Assign parts using a global sort that distributes each conversation across many tasks."""
    # A unique ID spreads even duplicate rows across tasks; materializing keeps it stable on retry.
    sort_key = F.struct(
        "conv_id", "turn", F.monotonically_increasing_id().alias("copy")
    )
    ranked = with_row_index(
        materialize(df.select(sort_key.alias("key")), "long-turns"), "key"
    )
    ranked = ranked.select("key.conv_id", "key.turn", "row_index")
    bounds = F.min("row_index").alias("first_index"), F.max("row_index").alias(
        "last_index"
    )
    index_ranges = materialize(ranked.groupBy("conv_id").agg(*bounds), "extents")
    return lookup_join(
        ranked, index_ranges, "conv_id", "inner", spread_by="row_index"
    ).selectExpr(
        "conv_id",
        "turn",
        f"(row_index - first_index) div {turns_per_part} AS part",
        f"(last_index - first_index) div {turns_per_part} + 1 AS n_parts",
    )


def _merge_adjacent_turns(turns_col: str) -> Column:
    """Merge each run of adjacent turns with the same role into a ``role``, ``texts`` struct."""

    def merge(runs: Column, turn: Column) -> Column:
        last_run = F.try_element_at(runs, F.lit(-1))
        extended_run = last_run.withField(
            "texts", F.array_append(last_run.texts, turn.text)
        )
        new_run = F.struct(turn.role.alias("role"), F.array(turn.text).alias("texts"))
        merged = F.array_append(F.slice(runs, 1, F.size(runs) - 1), extended_run)
        return F.when(last_run.role == turn.role, merged).otherwise(
            F.array_append(runs, new_run)
        )

    empty_runs = F.array().cast("array<struct<role: string, texts: array<string>>>")
    return F.aggregate(turns_col, empty_runs, merge)


def _make_segment(text: Column, is_trained: Column | bool = False) -> Column:
    return F.struct(text.alias("text"), F.lit(is_trained).alias("is_trained"))


def _compute_loss_spans(segments_col: str) -> Column:
    def add_segment(acc: Column, segment: Column) -> Column:
        end = (acc.end + F.length(segment.text)).alias("end")
        updated_spans = F.array_append(acc.spans, F.struct(acc.end.alias("start"), end))
        return F.struct(
            end,
            F.when(segment.is_trained, updated_spans)
            .otherwise(acc.spans)
            .alias("spans"),
        )

    empty_spans = F.array().cast("array<struct<start: int, end: int>>")
    initial = F.struct(F.lit(0).alias("end"), empty_spans.alias("spans"))
    return F.aggregate(segments_col, initial, add_segment, lambda acc: acc.spans)
