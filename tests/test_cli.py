import json
from pathlib import Path

import pytest

from tests.support import (
    NOW_EPOCH,
    WEIGHTS,
    add_parquet_file,
    make_listing_entry,
    node,
    values,
)
from threadmood.cli import main
from threadmood.sources.database import Database
from threadmood.sources.store import Store


def test_end_to_end_from_empty_store_to_report(spark, tmp_path, capsys):
    store_dir, landing_dir, report_dir = (
        str(tmp_path / name) for name in ("store", "landed", "report")
    )
    records_by_source = {
        "listings": [make_listing_entry("p1", fetched_at=None), {"id": "incomplete"}],
        "threads": [
            {"post_id": "p1", "comments": [node("a", body="good"), node(None)]}
        ],
    }
    for name, records in records_by_source.items():
        (tmp_path / "landed" / name).mkdir(parents=True)
        (tmp_path / "landed" / name / "1.jsonl").write_text(
            "\n".join(map(json.dumps, records))
        )
    add_parquet_file(landing_dir, "model_weights", WEIGHTS)
    add_parquet_file(
        landing_dir,
        "thread_nodes",
        [node("b", body="bad", created_utc=NOW_EPOCH - 1.0)],
    )

    main(["init", store_dir])
    main(["add", store_dir, "cats", "dogs"])
    main(["delete", store_dir, "dogs"])
    main(["fetch", store_dir, landing_dir])
    main(["stream", "comments", store_dir, landing_dir])
    main(["score", store_dir, "--model", f"weights:{landing_dir}"])
    main(["compact", store_dir])
    main(["--out", report_dir, "query", "community_summary", store_dir])
    assert values(spark.read.parquet(report_dir)) == [("cats", 1, 2, 50.0, 50.0)]

    capsys.readouterr()
    main(
        [
            "query",
            "daily_sentiment",
            store_dir,
            "--now",
            "2024-03-01",
            "--community",
            "cats",
        ]
    )
    stdout = capsys.readouterr().out
    assert "2024-01-31" in stdout and "2024-01-30" not in stdout

    main(["publish", store_dir, f"{report_dir}-site"])
    main(
        ["look-up", f"{report_dir}-site", "cats", "--fields", "priority", "posts_count"]
    )
    assert json.loads(capsys.readouterr().out) == {"priority": 0, "posts_count": 1}

    main(["purge", store_dir, "cats"])
    assert [table.read().count() for table in Store(spark, store_dir).tables] == [
        0,
        0,
        0,
    ]


def test_csv_import_database_round_trip_and_export(spark, data_dir, tmp_path):
    store_dir = data_dir()
    export_dir = str(tmp_path / "exports")
    records = {
        "posts": f"p2,cats,title,ann,1,0,{NOW_EPOCH},,hot",
        "comments": "c1,p2,,Bob,hi,1,5",
    }
    for name, record in records.items():
        Path(export_dir, "raw", name).mkdir(parents=True)
        Path(export_dir, "raw", name, "1.csv").write_text(f"header\n{record}\n")

    main(
        [
            "--out",
            f"{export_dir}/seen",
            "--format",
            "json",
            "watch",
            store_dir,
            export_dir,
        ]
    )
    assert values(spark.read.json(f"{export_dir}/seen"), "id") == ["c1", "p2"]
    main(["process", export_dir])
    main(["load", store_dir, export_dir, "--retire"])
    assert not list(Path(export_dir, "raw").rglob("*.csv"))

    url = Database.of_session(spark).url
    main(["to-database", store_dir, url])
    main(["reset", store_dir])
    main(
        [
            "from-database",
            store_dir,
            url,
            "--tables",
            "COMMUNITIES",
            "FORUM_POSTS",
            "FORUM_COMMENTS",
        ]
    )
    main(["export", store_dir, export_dir])
    assert values(spark.read.json(f"{export_dir}/forum_posts.json"), "post_id") == [
        "p1",
        "p2",
    ]


def test_lists_queries_with_descriptions(capsys):
    main(["queries"])
    assert "The ten most discussed posts" in capsys.readouterr().out


def test_invalid_arguments_exit_with_error_message(spark, sample_dir, tmp_path):
    with pytest.raises(SystemExit, match="exists already"):
        main(["--out", str(tmp_path), "query", "post_counts", sample_dir])
    with pytest.raises(SystemExit, match="unexpected .*community"):
        main(["query", "score_kde", sample_dir, "--community", "cats"])
    with pytest.raises(SystemExit, match="missing .*model_dir"):
        main(["query", "pretrained_sentiment", sample_dir])
