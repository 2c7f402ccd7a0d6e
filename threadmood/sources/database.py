"""JDBC source and sink for the three core tables."""

from collections.abc import Mapping
from contextlib import closing
from dataclasses import dataclass, field
from urllib.parse import urlparse

from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threadmood import schemas
from threadmood.scaling.scratch import is_local, create_scratch_folder
from threadmood.sources import files
from threadmood.sources.parquet import empty_table

JDBC_URL_CONF_KEY = "spark.threadmood.jdbc.url"

# Keys (each table's first column) use VARCHAR: some databases cannot index Spark's default text type.
_MAX_KEY_LENGTH = 512
_MAX_WRITE_ATTEMPTS = 3


@dataclass(frozen=True)
class Database:
    """A JDBC database with its ``url``, connection ``properties`` and connection limit."""

    spark: SparkSession
    url: str = field(repr=False)
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 8

    @classmethod
    def of_session(cls, spark: SparkSession) -> "Database":
        """Return the database configured by ``spark.threadmood.jdbc.url``.

        If it is unset, local mode falls back to a temporary embedded Derby database. Derby needs
        a local disk and no remote executors, so the setting is required everywhere else.
        """
        url = spark.conf.get(JDBC_URL_CONF_KEY, None)
        if url:
            return cls(spark, url)
        scratch_dir = (
            create_scratch_folder(spark, "database") if is_local(spark) else None
        )
        if scratch_dir is None or not files.is_on_local_disk(spark, scratch_dir):
            raise RuntimeError(
                f"Set {JDBC_URL_CONF_KEY} to a database that all executors can reach"
            )
        folder = urlparse(scratch_dir).path
        spark._jvm.System.setProperty("derby.stream.error.file", f"{folder}/derby.log")
        return cls(spark, f"jdbc:derby:{folder}/forum;create=true")

    def replace_tables(self, tables: Mapping[str, DataFrame]) -> None:
        """Overwrite the given tables; ``tables`` must list parents before children.

        Missing tables are created with an index on their key. Existing tables are truncated to
        preserve their constraints; if foreign keys prevent that, add Spark's ``cascadeTruncate``
        option to the properties.
        """
        for name in reversed(tables):
            if self._exists(name):
                self._empty(name)
            else:
                self._create(name, tables[name])
        for name, df in tables.items():
            self._fill(name, df)

    def read_table(self, name: str, db_table: str | None = None) -> DataFrame:
        """Read a core table with its declared schema, range-partitioned by key across connections."""
        table = db_table or name
        schema = schemas.TABLES[name]
        predicates = self._key_ranges(
            table, self._dialect().quoteIdentifier(schema.names[0])
        )
        properties = {"fetchsize": "10000", **self.properties}
        df = self.spark.read.jdbc(
            self.url, table, predicates=predicates, properties=properties
        )
        return df.select(*schema.names).to(schema)

    def _exists(self, name: str) -> bool:
        try:
            self._query(f"SELECT * FROM {name}")
        except (AnalysisException, Py4JJavaError):
            return False
        return True

    def _create(self, name: str, df: DataFrame) -> None:
        key = schemas.TABLES[name].names[0]
        key_length = max(
            df.agg(F.max(F.octet_length(key))).first()[0] or 0, _MAX_KEY_LENGTH
        )
        writer = empty_table(self.spark, schemas.TABLES[name]).write
        writer = writer.option("createTableColumnTypes", f"{key} VARCHAR({key_length})")
        writer.jdbc(self.url, name, "error", dict(self.properties))

        properties = self.spark._jvm.java.util.Properties()
        for property_name, value in self.properties.items():
            properties.setProperty(property_name, value)
        quoted_key = self._dialect().quoteIdentifier(key)
        connect = self.spark._jvm.java.sql.DriverManager.getConnection
        with closing(connect(self.url, properties)) as connection:
            connection.createStatement().execute(
                f"CREATE INDEX {name}_key ON {name} ({quoted_key})"
            )

    def _empty(self, name: str) -> None:
        writer = empty_table(self.spark, schemas.TABLES[name]).write.option(
            "truncate", True
        )
        writer.jdbc(self.url, name, "overwrite", dict(self.properties))

    def _fill(self, name: str, df: DataFrame) -> None:
        # Verify the row count: a task lost just after committing is retried and inserts duplicates.
        expected_count = df.count()
        for _ in range(_MAX_WRITE_ATTEMPTS):
            writer = df.write.options(numPartitions=self.connections, batchsize=10_000)
            writer.jdbc(self.url, name, "append", dict(self.properties))
            if self._count(name) == expected_count:
                return
            self._empty(name)
        raise RuntimeError(f"Could not write exactly {expected_count} rows to {name}")

    def _count(self, table: str) -> int:
        return int(self._query(f"SELECT COUNT(*) AS n FROM {table}").first()[0])

    def _key_ranges(self, table: str, key: str) -> list[str]:
        """Build predicates for evenly sized partitions, with bounds from one scan of the key index.

        Each predicate repeats all earlier bounds, so every row matches exactly one predicate
        regardless of collation.
        """
        partition_size = self._count(table) // self.connections + 1
        sorted_sql = f"SELECT {key} FROM {table} ORDER BY {key}"
        numbered_sql = (
            f"SELECT {key}, ROW_NUMBER() OVER () AS n FROM ({sorted_sql}) in_order"
        )
        bounds_df = self._query(
            f"SELECT n, {key} FROM ({numbered_sql}) numbered WHERE MOD(n, {partition_size}) = 0"
        )
        predicates, lower_bounds = [], []
        for _, upper_bound in sorted(bounds_df.dropna().collect()):
            literal = self._dialect().compileValue(upper_bound)
            predicates.append(" AND ".join([*lower_bounds, f"{key} <= {literal}"]))
            lower_bounds.append(f"{key} > {literal}")
        return [
            *predicates,
            " AND ".join([*lower_bounds, f"{key} IS NOT NULL"]),
            f"{key} IS NULL",
        ]

    def _query(self, sql: str) -> DataFrame:
        return self.spark.read.load(
            format="jdbc", url=self.url, query=sql, **self.properties
        )

    def _dialect(self):
        return self.spark._jvm.org.apache.spark.sql.jdbc.JdbcDialects.get(self.url)
