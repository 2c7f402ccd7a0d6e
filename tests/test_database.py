"""Tests for JDBC reads and writes, using embedded Derby so no database server is needed."""

import pytest
from pyspark.sql import DataFrameWriter

from tests.support import comment, community, values
from threadmood.sources.database import JDBC_URL_CONF_KEY, Database


@pytest.mark.parametrize("pattern", ["{}", "it's {} ", "😀{}" * 40])
def test_reads_are_partitioned_evenly_by_key(spark, frame, pattern):
    communities = [community(pattern.replace("{}", str(i**3))) for i in range(800)]
    database = Database.of_session(spark)
    database.replace_tables({"communities": frame("communities", communities)})
    partition_ids_df = database.read_table("communities").selectExpr(
        "spark_partition_id() AS task"
    )
    partition_sizes = values(partition_ids_df.groupBy("task").count(), "count")
    assert sum(partition_sizes) == 800
    assert partition_sizes == pytest.approx([100] * 8, rel=0.1)


def test_task_retry_leaves_no_duplicate_rows(spark, frame, monkeypatch):
    original_jdbc = DataFrameWriter.jdbc
    extra_appends = []

    def duplicate_first_append(writer, url, table, mode, properties):
        if mode == "append" and not extra_appends:
            extra_appends.append(original_jdbc(writer, url, table, mode, properties))
        original_jdbc(writer, url, table, mode, properties)

    monkeypatch.setattr(DataFrameWriter, "jdbc", duplicate_first_append)
    database = Database.of_session(spark)
    database.replace_tables({"forum_comments": frame("forum_comments", [comment("a")])})
    assert extra_appends and values(
        database.read_table("forum_comments"), "comment_id"
    ) == ["a"]


def test_jdbc_url_is_read_from_session_config(spark):
    spark.conf.set(JDBC_URL_CONF_KEY, "jdbc:derby:memory:named")
    try:
        assert Database.of_session(spark).url == "jdbc:derby:memory:named"
    finally:
        spark.conf.unset(JDBC_URL_CONF_KEY)
