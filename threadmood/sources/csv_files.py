"""Read and write folders of CSV files with headers, using a single dialect.

Quoted fields may span lines, so files are not splittable: Spark reads each in one task, and
parallelism depends on the number of files. Records per output file are therefore capped.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from threadmood import schemas
from threadmood.sources import files
from threadmood.sources.parquet import UNLIMITED_FILE_AGE_OPTIONS

# Quotes are escaped by doubling and backslashes are literal. The line separator is explicit: with
# auto-detection, Spark rewrites line breaks inside quoted text and drops records from files that
# mix LF and CRLF.
DIALECT = {"header": True, "escape": '"', "lineSep": "\n", "timeZone": "UTC"}
_READ_OPTIONS = DIALECT | {
    "multiLine": True,
    "ignoreLeadingWhiteSpace": True,
    "charToEscapeQuoteEscaping": '"',  # defaults to NUL, which is then stripped from quoted text
    "pathGlobFilter": "*.csv",
}
_WRITE_OPTIONS = DIALECT | {
    "quoteAll": True,  # preserves leading and trailing whitespace
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "maxRecordsPerFile": 250_000,
}

# Spark stores the raw text of records with too few or too many fields in this column.
_CORRUPT_RECORD_COLUMN = "uneven_record"
_RAW_READ_OPTIONS = _READ_OPTIONS | {
    "columnNameOfCorruptRecord": _CORRUPT_RECORD_COLUMN
}


def read_raw(spark: SparkSession, folder: str, schema: StructType) -> DataFrame:
    """Read a folder's ``*.csv`` files, mapping fields by position and adding ``file_name``.

    Records may end in LF or CRLF. Empty or missing fields and malformed numbers become null, and
    the rest of the record is kept. Raises if the folder has no CSV files or contains a hidden one.
    """
    files.check_no_hidden_files(spark, folder, ".csv")
    reader = spark.read.schema(_to_string_schema(schema)).options(**_RAW_READ_OPTIONS)
    raw_df = _require_files(spark, folder, reader)
    return raw_df.select(files.source_file_name(), *_cast_fields(schema))


def stream_raw(spark: SparkSession, folder: str, schema: StructType) -> DataFrame:
    """Stream CSV files as in ``read_raw``, adding each file's modification time as ``landed_at``."""
    files.check_no_hidden_files(spark, folder, ".csv")
    reader = spark.readStream.schema(_to_string_schema(schema))
    raw_df = reader.options(**_RAW_READ_OPTIONS, **UNLIMITED_FILE_AGE_OPTIONS).csv(
        str(folder)
    )
    landed_at = F.col("_metadata.file_modification_time").alias("landed_at")
    return raw_df.select(files.source_file_name(), landed_at, *_cast_fields(schema))


def write_folder(rows: DataFrame, folder: str, mode: str = "error") -> None:
    """Write ``rows`` as CSV files of bounded size, using the given Spark save ``mode``."""
    rows.write.mode(mode).options(**_WRITE_OPTIONS).csv(str(folder))


def read_folder(spark: SparkSession, folder: str, schema: StructType) -> DataFrame:
    """Read CSV files written by ``write_folder``. Empty strings are read as null."""
    return _require_files(
        spark, folder, spark.read.schema(schema).options(**_READ_OPTIONS)
    )


def _require_files(spark: SparkSession, folder: str, reader) -> DataFrame:
    df = reader.csv(str(folder)) if files.exists(spark, folder) else None
    if df is None or not df.inputFiles():
        raise FileNotFoundError(f"No CSV file in {folder}")
    return df


def _to_string_schema(schema: StructType) -> StructType:
    return schemas.columns(
        **dict.fromkeys([*schema.names, _CORRUPT_RECORD_COLUMN], schemas.TEXT)
    )


def _cast_fields(schema: StructType) -> list[Column]:
    typed_cols = []
    for index, field in enumerate(schema):
        value = _strip_trailing_cr(field.name, later=schema.names[index + 1 :])
        if field.dataType != schemas.TEXT:
            value = F.when(
                value.rlike(r"\A[+-]?[0-9]+\z"), value.try_cast(field.dataType)
            )
        typed_cols.append(value.alias(field.name))
    return typed_cols


def _strip_trailing_cr(col_name: str, later: list[str]) -> Column:
    """Strip the CR that a CRLF leaves on a record's last field, unless that field is quoted."""
    value = F.col(col_name)
    has_trailing_cr = value.endswith("\r")
    if later:
        ends_with_unquoted_text = ~F.col(_CORRUPT_RECORD_COLUMN).rlike(r'[,"]\s*\z')
        has_trailing_cr &= F.coalesce(*later).isNull() & ends_with_unquoted_text
    return F.when(has_trailing_cr, F.left(value, F.length(value) - 1)).otherwise(value)
