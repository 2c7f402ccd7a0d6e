"""Synthetic test data and helpers for inspecting results."""

import random

import pyarrow as pa
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

CONFLICTING_COLUMN_NAMES = """
    words at position fingerprint found rank size salt row count block node root start end tree part
    term vote group passes gaps n_words kept score guarantee turns segments size_before
""".split()


def generate_text(
    seed, n_words, syllables=("ta", "ne", "ri", "ko", "su", "mé", "lin", "dor")
):
    rng = random.Random(seed)
    words = (
        "".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(n_words)
    )
    return "".join(
        word + rng.choice([" "] * 8 + [". ", ".\n"]) for word in words
    ).strip()


def make_text_table(rows, key="doc_id"):
    rows = [{key: row_id, "text": text} for row_id, text in rows]
    return pa.Table.from_pylist(rows, pa.schema({key: pa.int64(), "text": pa.string()}))


def with_conflicting_columns(df):
    return df.withColumns({name: F.lit("clash") for name in CONFLICTING_COLUMN_NAMES})


def collect_by_id(df, *columns, key="doc_id"):
    """Collect ``df`` into a dict indexed by ``key``, asserting that the key is unique.

    Values are full rows if no ``columns`` are given, scalars for one column and tuples for several.
    """
    rows = df.toArrow().to_pylist()
    by_id = {row[key]: tuple(map(row.get, columns)) if columns else row for row in rows}
    assert len(by_id) == len(rows)
    return (
        {row_id: row[0] for row_id, row in by_id.items()}
        if len(columns) == 1
        else by_id
    )


def spans_to_tuples(spans):
    return [(span["start"], span["end"]) for span in spans]


def has_no_python_udfs(df):
    plan = df._jdf.queryExecution().executedPlan().toString()
    return not any(node in plan for node in ("Python", "InArrow", "InPandas"))


DUPLICATE_TEXT = generate_text(1, 60)
# Expected text per doc_id after the operators deduplicate EDGE_CASE_ROWS and handle its nulls.
EDGE_CASE_TEXTS = {
    -3: "😀 ÉTÉ Été\x00\x0b x y İ K <|endoftext|>",
    1: "",
    2: "",
    3: " \t\n ",
    4: DUPLICATE_TEXT,
    5: DUPLICATE_TEXT,
    6: "z " + generate_text(2, 30),
    7: generate_text(3, 40_000) + " " + DUPLICATE_TEXT,
    2**62 + 1: "one",
}
EDGE_CASE_ROWS = [
    *(EDGE_CASE_TEXTS | {1: None}).items(),
    (None, DUPLICATE_TEXT),
    (4, DUPLICATE_TEXT),
    (6, "a"),
    (6, None),
]


def capture_write_plans(monkeypatch):
    """Return a list that records the physical plan of every subsequent Parquet write."""
    plans = []
    original_write = DataFrameWriter.parquet

    def recording_write(writer, *args, **kwargs):
        plans.append(writer._df._jdf.queryExecution().executedPlan().toString())
        original_write(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", recording_write)
    return plans
