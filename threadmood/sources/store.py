"""Storage for the core tables (communities, posts, comments) and job-specific side tables."""

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from threadmood import schemas
from threadmood.scaling.scratch import create_scratch_folder
from threadmood.sources import files
from threadmood.sources.table import Table

_TABLE_LAYOUTS = {
    "communities": {"key": ["name"]},
    "forum_posts": {"key": ["post_id"], "cluster_by": "subreddit_name"},
    "forum_comments": {
        "key": ["comment_id"],
        "cluster_by": "created_datetime",
        "pending": "pred_label",
    },
}


class Store:
    """The tables stored under ``root``.

    If ``base`` is given, that store supplies the initial rows and is never modified.
    """

    def __init__(self, spark: SparkSession, root: str, base: "Store | None" = None):
        self.spark = spark
        self.root = str(root)
        self._base = base
        self.communities = self._main_table("communities")
        self.posts = self._main_table("forum_posts")
        self.comments = self._main_table("forum_comments")

    @classmethod
    def working_copy(cls, spark: SparkSession, root: str) -> "Store":
        """Create a temporary shallow clone of the store at ``root``; no data is copied."""
        return cls(spark, create_scratch_folder(spark, "store"), base=cls(spark, root))

    @property
    def tables(self) -> tuple[Table, Table, Table]:
        """The three core tables, parents before children."""
        return self.communities, self.posts, self.comments

    def side_table(
        self, name: str, schema: StructType, *key: str, cluster_by: str | None = None
    ) -> Table:
        """Return a job-specific table, which reads as empty until its first write."""
        return Table(self.spark, files.join(self.root, name), schema, key, cluster_by)

    def checkpoint_folder(self, stream_name: str) -> str:
        """Return a stream's checkpoint location, which changes on reset so the stream starts over."""
        reset_version = self._resets().version()
        return files.join(
            self.root,
            f"checkpoints.{reset_version}" if reset_version else "checkpoints",
            stream_name,
        )

    def create_missing_tables(self) -> None:
        """Create any missing core tables at startup, preserving existing rows."""
        for table in self.tables:
            if not table.exists():
                table.clear()

    def reset(self) -> None:
        """Clear the side tables, then the core tables, children first to avoid orphaned rows."""
        for name in files.names_in(self.spark, self.root):
            side_table = self.side_table(name, StructType())
            if (
                name not in (*_TABLE_LAYOUTS, self._resets().name)
                and side_table.exists()
            ):
                side_table.clear()
        for table in (*reversed(self.tables), self._resets()):
            table.clear()

    def _resets(self) -> Table:
        return self.side_table("resets", StructType())

    def _main_table(self, name: str) -> Table:
        base = self._base._main_table(name) if self._base else None
        folder = files.join(self.root, name)
        schema = schemas.TABLES[name]
        return Table(
            self.spark,
            folder,
            schema,
            **_TABLE_LAYOUTS[name],
            base=base,
            must_exist=True,
        )
