"""Tests for the CSV and JSON Lines sources, using synthetic malformed files."""

import json
from pathlib import Path

import pytest

from tests.support import post, values
from threadmood import schemas
from threadmood.jobs import landing
from threadmood.plans.communities import fetch_type_counts
from threadmood.sources import csv_files, json_lines

SCHEMA = schemas.columns(
    id=schemas.TEXT, text=schemas.TEXT, votes=schemas.INT, karma=schemas.LONG
)

CSV_RECORDS = {
    'a,"x, ""y""\r\n z\n\r",1,2': ("a", 'x, "y"\r\n z\n\r', 1, 2),
    "b, \tbare \\ ,-1,3000000000": ("b", "bare \\ ", -1, 3_000_000_000),
    'c,  " quoted ",3000000000,"7"': ("c", " quoted ", None, 7),
    'd,"",1.5,"1,000"': ("d", None, None, None),
    "e,short": ("e", "short", None, None),
    "f,short,5": ("f", "short", 5, None),
    'g,"ends in\r"': ("g", "ends in\r", None, None),
    'h,"ends in\r",': ("h", "ends in\r", None, None),
    "i,long,1,2,surplus": ("i", "long", 1, 2),
    "#j,é😀,5 ,n/a": ("#j", "é😀", None, None),
    ",,,": (None, None, None, None),
}


def write(directory: Path, name: str, content: str) -> str:
    directory.mkdir(parents=True, exist_ok=True)
    (directory / name).write_bytes(content.encode())
    return str(directory)


def read_json_records(directory):
    contents = (path.read_bytes() for path in Path(directory).glob("*.json"))
    return [json.loads(line) for content in contents for line in content.splitlines()]


@pytest.mark.parametrize("line_ends", [["\n"], ["\r\n"], ["\r\n", "\n\n", "\r\n\r\n"]])
def test_read_raw_parses_csv_edge_cases(spark, tmp_path, line_ends):
    lines = ["any,header", *CSV_RECORDS]
    content = "".join(
        line + line_ends[i % len(line_ends)] for i, line in enumerate(lines)
    )
    records_df = csv_files.read_raw(
        spark, write(tmp_path, "a b+%20é.csv", content), SCHEMA
    )
    assert records_df.collect() == [
        ("a b+%20é.csv", *row) for row in CSV_RECORDS.values()
    ]
    assert [row.votes for row in records_df.select("votes").collect()] == [
        row[2] for row in CSV_RECORDS.values()
    ]


@pytest.mark.parametrize("split_bytes", ["7", "128m"])
def test_csv_parsing_is_independent_of_split_size(
    spark, tmp_path, settings, split_bytes
):
    write(
        tmp_path,
        "a.csv",
        '\nheader\na,ab\uffffcd,5,100\nb,5" tall,1,2\nc,"two\nlines",3',
    )
    with settings({"spark.sql.files.maxPartitionBytes": split_bytes}):
        assert values(
            csv_files.read_raw(spark, tmp_path, SCHEMA).drop("file_name")
        ) == [
            ("a", "ab\uffffcd", 5, 100),
            ("b", '5" tall', 1, 2),
            ("c", "two\nlines", 3, None),
        ]


@pytest.mark.parametrize("name", ["_b", ".b"])
def test_readers_raise_on_hidden_files(spark, tmp_path, name):
    for file_name in ("a.csv", f"{name}.csv", f"{name}.jsonl"):
        write(tmp_path, file_name, "id\nx\n")
    for read in (csv_files.read_raw, csv_files.stream_raw):
        with pytest.raises(ValueError, match="b.csv"):
            read(spark, tmp_path, SCHEMA)
    for read in (json_lines.read_listings, json_lines.read_threads):
        with pytest.raises(ValueError, match="b.jsonl"):
            read(spark, tmp_path)


def test_read_raw_ignores_non_csv_files(spark, tmp_path):
    write(tmp_path, "next.csv.tmp", "id\nx\n")
    for directory in (tmp_path, tmp_path / "missing"):
        with pytest.raises(FileNotFoundError):
            csv_files.read_raw(spark, directory, SCHEMA)
    write(tmp_path, "empty.csv", "id\n")
    assert csv_files.read_raw(spark, tmp_path, SCHEMA).count() == 0


def test_csv_round_trips_through_both_readers(spark, tmp_path):
    texts = [
        " edges ",
        '"',
        '""',
        "\\",
        '\\"',
        "a,b",
        "\r\n",
        "x\r",
        "#",
        "é😀",
        '\0"',
        None,
    ]
    rows = [(str(i), text, i, None) for i, text in enumerate(texts)]
    for _ in range(2):
        csv_files.write_folder(
            spark.createDataFrame(rows, SCHEMA), tmp_path, "overwrite"
        )
    assert values(csv_files.read_folder(spark, tmp_path, SCHEMA)) == sorted(rows)
    assert values(
        csv_files.read_raw(spark, tmp_path, SCHEMA).drop("file_name")
    ) == sorted(rows)


def test_corrupt_listing_lines_are_flagged_and_quarantined(spark, tmp_path):
    valid_lines = [
        '{"id": "a\\u00e9", "title": "", "created_utc": 5, "more": [1]}',
        ' {"score": null}\r',
    ]
    corrupt_lines = [
        '{"id": "cut',
        '{"id": "a"}{"id": "b"}',
        '{"id": "a"}, {"id": "b"}',
        '{"id": "a"} and more',
        '{"id": "a"}]}',
        '{"id": "a"}], "x": [1',
        '{"id": "a"}], "ended": true}',
        '[{"id": "a"}]',
        "null",
        "{'id': 'a'}",
        '{"id": "a", "score": "1"}',
        '{"id": "a", "score": 1.5}',
        '{"id": "a", "listing_rank": 3000000000}',
        '{"id": "a", "created_utc": "NaN"}',
    ]
    input_dir = write(
        tmp_path / "in", "a.jsonl", "\n".join([*corrupt_lines, "", " \t", *valid_lines])
    )
    write(tmp_path / "in", "b.jsonl.tmp", "{}")
    listings_df = landing.ingest_listings(spark, input_dir, tmp_path / "aside")
    assert values(listings_df, "is_corrupt", "id", "title", "created_utc") == [
        (False, None, None, None),
        (False, "aé", "", 5.0),
        *[(True, None, None, None)] * len(corrupt_lines),
    ]
    assert [
        record["line"] for record in read_json_records(tmp_path / "aside/listings")
    ] == corrupt_lines


def test_ingest_threads_drops_stubs_and_quarantines_invalid_fetches(spark, tmp_path):
    tree = [
        {"id": "a", "kind": "comment"},
        {"id": "b", "kind": "more"},
        None,
        {"kind": "comment"},
    ]
    fetches = [
        {"post_id": "p1", "comments": tree},
        {"post_id": "p2", "comments": []},
        {"post_id": "p3", "error": "timed out"},
        {"comments": tree},
        {"post_id": "p4", "comments": [*tree, {"kind": "more", "score": "hidden"}]},
    ]
    input_dir = write(tmp_path / "in", "a.jsonl", "\n".join(map(json.dumps, fetches)))
    nodes_df = landing.ingest_threads(spark, input_dir, tmp_path / "aside")
    assert values(nodes_df, "post_id", "position", "id") == [
        ("p1", 1, "a"),
        ("p1", 4, None),
    ]
    reasons = [
        record["reason"] for record in read_json_records(tmp_path / "aside/threads")
    ]
    assert reasons == ["fetch_failed", "no_post_id", "corrupt"]


def test_fetch_type_counts_are_also_written_as_json(spark, data_dir, tmp_path):
    posts = [post("p1"), post("p2"), post("p3", fetch_type="new")]
    fetch_type_counts(spark, data_dir(forum_posts=posts), str(tmp_path / "json"))
    expected = {"subreddit_name": "cats", "posts_count": {"hot": 2, "new": 1}}
    assert read_json_records(tmp_path / "json") == [expected]
