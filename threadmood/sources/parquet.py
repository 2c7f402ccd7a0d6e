"""Plain Parquet tables, each stored as a file or folder at ``<data folder>/<name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from threadmood import schemas
from threadmood.sources import files

# By default, a file stream ignores files more than a week older than the newest it has seen.
UNLIMITED_FILE_AGE_OPTIONS = {"maxFileAge": "36500d"}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table from ``data_dir`` with its declared schema."""
    return spark.read.schema(schemas.TABLES[name]).parquet(
        files.join(data_dir, f"{name}.parquet")
    )


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read a table as a stream of its existing and newly arriving files."""
    reader = spark.readStream.schema(schemas.TABLES[name]).options(
        **UNLIMITED_FILE_AGE_OPTIONS
    )
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # A file stream accepts a single file only as a glob pattern, hence the braces.
    return reader.parquet(files.join(data_dir, f"{{{name}}}.parquet"))


def empty_table(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return a typed DataFrame that the optimizer knows is empty, so it can eliminate joins."""
    null_columns = [
        F.lit(None).cast(field.dataType).alias(field.name) for field in schema
    ]
    return spark.range(1).select(*null_columns).filter(F.lit(False))
