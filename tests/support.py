"""Helpers for building small test tables and comparing results."""

import math
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema

from threadmood import schemas

NOW = datetime(2024, 1, 31, tzinfo=UTC)
NOW_EPOCH = int(NOW.timestamp())
DAY = 86_400


class Stopped(InterruptedError):
    """Simulates a job losing its connection to the cluster or storage."""


def at(epoch):
    return datetime.fromtimestamp(epoch, UTC)


def community(name, priority=0):
    return {"name": name, "priority": priority}


def post(post_id, subreddit_name="cats", fetch_type="hot", **changes):
    row = {"post_id": post_id, "title": "a title", "author": "ann", "score": 1}
    row |= {"created_utc": NOW_EPOCH, "created_datetime": NOW}
    return row | {"fetch_type": fetch_type, "subreddit_name": subreddit_name} | changes


def comment(
    comment_id, post_id="p1", label="neutral", scores=None, epoch=NOW_EPOCH, **changes
):
    row = {
        "comment_id": comment_id,
        "post_id": post_id,
        "author": "Bob",
        "body": "text",
    }
    row |= {
        "score": 1,
        "created_utc": epoch,
        "created_datetime": at(epoch),
        "pred_label": label,
    }
    scores = scores or ((0.25, 0.5, 0.25) if label else ())
    return row | dict(zip(schemas.SCORE_COLUMNS, scores)) | changes


def make_listing_entry(
    post_id, listing="hot", rank=1, subreddit="Cats", run_no=1, **changes
):
    row = {
        "subreddit": subreddit,
        "listing": listing,
        "listing_rank": rank,
        "id": post_id,
    }
    row |= {
        "title": "A Title",
        "author": "Ann",
        "score": 1,
        "created_utc": NOW_EPOCH - 0.5,
    }
    return row | {"run_no": run_no, "fetched_at": NOW} | changes


def node(node_id, post_id="p1", parent=None, position=1, **changes):
    parent_id = f"t1_{parent}" if parent else f"t3_{post_id}"
    row = {"post_id": post_id, "id": node_id, "parent_id": parent_id, "kind": "comment"}
    row |= {"position": position, "author": "Bob", "body": "text", "score": 1}
    return row | {"created_utc": NOW_EPOCH + 0.5} | changes


def make_request(request_id, request_type, name):
    return dict(
        zip(schemas.COMMUNITY_REQUESTS.names, (request_id, request_type, name, NOW))
    )


def output(prediction_id, comment_id, logits):
    return {"prediction_id": prediction_id, "comment_id": comment_id, "logits": logits}


def weight(token, label, value, model="sentiment"):
    return {"token": token, "model": model, "label": label, "weight": value}


WEIGHTS = [weight("good", "positive", 2.0), weight("bad", "negative", 2.0)]


def make_arrow_table(name, rows):
    return pa.Table.from_pylist(list(rows), to_arrow_schema(schemas.TABLES[name]))


def add_parquet_file(data_dir, name, rows):
    """Append ``rows`` as a new Parquet file to table ``name`` under ``data_dir``."""
    table_dir = Path(data_dir, f"{name}.parquet")
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        make_arrow_table(name, rows),
        table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet",
    )


def values(df: DataFrame, *columns):
    """Collect rows as sorted tuples, or as scalars if a single column is given."""
    rows = [
        tuple(row.values()) for row in df.select(*columns or "*").toArrow().to_pylist()
    ]
    return [row[0] if len(columns) == 1 else row for row in sorted(rows, key=_sort_key)]


def run_sql(sql, data_dir) -> pa.Table:
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for path in Path(data_dir).glob("*.parquet"):
            source = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {path.stem} AS FROM '{source}'")
        return pa.table(connection.sql(sql))


def assert_same_table(actual: pa.Table, expected: pa.Table):
    """Assert equal columns, types and rows, ignoring row order and small floating-point error."""
    assert actual.column_names == expected.column_names
    assert _type_names(actual) == _type_names(expected)
    assert_same_rows(_to_tuples(actual), _to_tuples(expected))


def assert_same_rows(actual, expected):
    actual = sorted(actual, key=_sort_key)
    expected = sorted(expected, key=_sort_key)
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), (actual_row, expected_row)
    assert len(actual) == len(expected)


def _to_tuples(table):
    return list(zip(*(column.to_pylist() for column in table.columns)))


def _type_names(table):
    return [
        str(dtype).removeprefix("large_").partition("[")[0]
        for dtype in table.schema.types
    ]


def _values_match(found, wanted):
    if isinstance(found, float) and isinstance(wanted, float):
        return math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-15)
    return found == wanted


def _sort_key(row):
    """Sort by non-null, non-float values first so floating-point error cannot misalign rows."""
    exact_values = (value for value in row if not isinstance(value, float | None))
    return [(type(value).__name__, value) for value in exact_values], repr(row)
