"""File utilities built on the Hadoop FileSystem API, so they support any path Spark can read."""

from contextlib import closing

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F


def join(folder: str, *names: str) -> str:
    """Join path parts with slashes, leaving a scheme such as ``s3a://`` intact."""
    return "/".join([str(folder).rstrip("/"), *names])


def source_file_name() -> Column:
    """Return a ``file_name`` column with the name of each row's source file."""
    # Spark encodes the name as a URI path, where "+" is literal and must not decode to a space.
    encoded_name = F.replace(F.col("_metadata.file_name"), F.lit("+"), F.lit("%2B"))
    return F.url_decode(encoded_name).alias("file_name")


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    fs, hadoop_path = _locate(spark, path)
    return fs.exists(hadoop_path)


def is_on_local_disk(spark: SparkSession, path: str) -> bool:
    """Return whether ``path``, resolved against the default file system, is on the local disk."""
    fs, _ = _locate(spark, path)
    return fs.getUri().getScheme() == "file"


def names_in(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of the entries in ``folder``, or an empty list if it is missing."""
    fs, hadoop_path = _locate(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    statuses = fs.listStatus(hadoop_path)
    # Concatenate the paths in the JVM to avoid several Py4J calls per entry.
    paths = getattr(spark._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
    joined_paths = (
        getattr(spark._jvm, "scala.Predef").genericWrapArray(paths).mkString("\0")
    )
    return sorted(path.rpartition("/")[2] for path in joined_paths.split("\0") if path)


def check_no_hidden_files(spark: SparkSession, folder: str, suffix: str) -> None:
    """Raise if an input file name starts with ``_`` or ``.``, as Spark would silently skip it."""
    for name in names_in(spark, folder):
        if name.startswith(("_", ".")) and name.endswith(suffix):
            raise ValueError(
                f"Spark does not read hidden files; rename {join(folder, name)}"
            )


def fingerprint(spark: SparkSession, folder: str, suffix: str) -> str:
    """Return a hash of file metadata that changes when a file is added, modified or removed."""
    files_df = spark.read.load(str(folder), "binaryFile", pathGlobFilter=f"*{suffix}")
    digest = files_df.agg(
        F.bit_xor(F.xxhash64("path", "length", "modificationTime"))
    ).first()[0]
    return f"{(digest or 0) % 2**64:016x}"


def make_folder(spark: SparkSession, folder: str) -> None:
    """Create ``folder`` and any missing parents."""
    fs, hadoop_path = _locate(spark, folder)
    fs.mkdirs(hadoop_path)


def make_temporary_folder(spark: SparkSession, folder: str) -> None:
    """Create ``folder``, which must not exist, and mark it for deletion on application exit."""
    fs, hadoop_path = _locate(spark, folder)
    if fs.exists(hadoop_path):
        raise FileExistsError(folder)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)


def release_temporary_folder(spark: SparkSession, folder: str) -> None:
    """Delete ``folder`` now, but only if ``make_temporary_folder`` created it in this application."""
    fs, hadoop_path = _locate(spark, folder)
    if fs.cancelDeleteOnExit(hadoop_path):
        fs.delete(hadoop_path, True)


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a small file, failing if ``path`` already exists."""
    fs, hadoop_path = _locate(spark, path)
    with closing(fs.create(hadoop_path, False)) as stream:
        stream.write(content)


def read_bytes(spark: SparkSession, path: str) -> bytes:
    """Read a small file."""
    fs, hadoop_path = _locate(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return stream.readAllBytes()


def move(spark: SparkSession, source: str, target: str) -> None:
    """Move a file, failing if ``target`` already exists."""
    fs, source_path = _locate(spark, source)
    _, target_path = _locate(spark, target)
    if fs.exists(target_path):
        raise FileExistsError(target)
    fs.mkdirs(target_path.getParent())
    if not fs.rename(source_path, target_path):
        raise OSError(f"Could not move {source} to {target}")


def _locate(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(str(path))
    return (
        hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()),
        hadoop_path,
    )
