"""A versioned, merge-on-read Parquet table with atomic writes.

Parquet files are immutable, so each write creates a new numbered folder, which is committed once
its ``_SUCCESS`` marker exists::

    forum_comments.parquet                      initial rows (optional)
    forum_comments/000001-append-fetched.7
    forum_comments/000002-fill-scored.7

Write cost is therefore proportional to the change, interrupted writes are invisible, and each
DataFrame is a snapshot of the table at read time. Concurrency control is optimistic: a write raises
``WriteConflict`` and changes nothing if another writer has intervened since the table was read.
"""

import re
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import suppress
from dataclasses import dataclass, field
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from threadmood import schemas
from threadmood.scaling.pruning import exclude_superseded_rows
from threadmood.scaling.sizes import estimate_size_bytes, fits_broadcast
from threadmood.sources import files
from threadmood.sources.parquet import empty_table

# Every N delta writes, compact the table if the deltas make up at least this fraction of its size.
COMPACT_AFTER_WRITES = 100
COMPACTION_THRESHOLD = 0.1
# If the upserted keys are too large to broadcast, compact as soon as deltas reach this fraction.
IMMEDIATE_COMPACTION_THRESHOLD = 0.25

_WRITE_FOLDER_PATTERN = re.compile(
    r"(\d+)-(append|upsert|fill|replace|clear)-([\w.-]+)", re.ASCII
)
_COMPACTED_PREFIX = "compacted."
# Metadata columns stored on every row: the number and label of its write.
_WRITE_METADATA_TYPES = {"write_no": schemas.INT, "written_by": schemas.TEXT}


class WriteConflict(OSError):
    """Another job wrote to the table concurrently. Nothing was changed, so it is safe to retry."""


class _Write(NamedTuple):
    number: int
    kind: str
    label: str
    path: str

    @property
    def is_whole_table(self) -> bool:
        return self.kind in ("replace", "clear")


@dataclass
class Table:
    """A table stored in ``folder``, optionally taking its initial rows from ``base``.

    A write's optional ``label`` is an idempotency key: reusing it writes nothing and returns the
    rows of the original write, which makes retries and replays safe.
    """

    spark: SparkSession
    folder: str
    schema: StructType
    key: Sequence[str] = ()
    # `cluster_by` is the most common filter column; the `pending` column is null until `fill` sets it.
    cluster_by: str | None = None
    pending: str | None = None
    base: "Table | None" = None
    must_exist: bool = False
    _known_finished: set[_Write] = field(default_factory=set, init=False, repr=False)
    _bulk_scans: dict = field(default_factory=dict, init=False, repr=False)
    _last_read: list[_Write] | None = field(default=None, init=False, repr=False)

    @property
    def name(self) -> str:
        """The last component of the table's path."""
        return self.folder.rpartition("/")[2]

    def exists(self) -> bool:
        """Return whether the table has been created, even if it is empty."""
        return self.version() > 0 or self._has_starting_rows()

    def has(self, label: str) -> bool:
        """Return whether a write with this label has been committed."""
        return any(self._history(lambda write: write.label == label))

    def latest_label(self, prefix: str) -> str | None:
        """Return the most recently committed label that starts with ``prefix``, if any."""
        writes = self._history(lambda write: write.label.startswith(prefix))
        return next((write.label for write in writes), None)

    def version(self) -> int:
        """Return the latest committed write number, or 0; it changes whenever the rows may have."""
        return next((write.number for write in self._history(lambda _: True)), 0)

    def read(self, *, with_label: bool = False) -> DataFrame:
        """Read the current rows; ``with_label`` adds each row's write label as ``written_by``."""
        df = self._current_rows(self._snapshot())
        return df.drop("write_no") if with_label else df.drop(*_WRITE_METADATA_TYPES)

    def versions(self) -> DataFrame:
        """Read current rows plus those superseded by upserts; cheaper than ``read`` for key lookups."""
        return self._stacked_rows(self._snapshot()).drop(*_WRITE_METADATA_TYPES)

    def written(self, prefix: str) -> DataFrame:
        """Read the rows originally written under labels with this prefix, with ``written_by``."""
        matching_writes = list(
            self._history(lambda write: write.label.startswith(prefix))
        )
        return self._scan(matching_writes).drop("write_no")

    def append(self, df: DataFrame, label: str | None = None) -> DataFrame:
        """Append rows, whose keys must be new, and return them as stored."""
        return self._write("append", df, label)

    def upsert(self, df: DataFrame, label: str | None = None) -> DataFrame:
        """Upsert rows by key and return them as stored.

        Readers drop superseded rows with a join. The table is compacted only when the deltas are
        a significant fraction of its size, which bounds write amplification.
        """
        return self._write("upsert", df, label)

    def fill(
        self, transform: Callable[[DataFrame], DataFrame], label: str | None = None
    ) -> DataFrame:
        """Apply ``transform`` to all rows whose ``pending`` column is null and upsert the result.

        Each new row replaces the one with the same key. The superseded rows are exactly the
        pending rows, so readers drop them with a filter instead of the join a plain upsert needs.
        """
        live_writes = self._snapshot()
        recent_df = (
            self._current_rows(live_writes)
            .filter(_since_last_fill(live_writes))
            .drop(*_WRITE_METADATA_TYPES)
        )
        filled_df = transform(recent_df.filter(F.isnull(self.pending)))
        self._last_read = live_writes
        return self._write("fill", filled_df, label)

    def replace(self, df: DataFrame, label: str | None = None) -> DataFrame:
        """Overwrite the table with ``df`` and return the rows as stored."""
        return self._write("replace", df, label)

    def clear(self) -> None:
        """Truncate the table, keeping it readable with its schema and making all labels reusable."""
        self._last_read = None
        self._write("clear", empty_table(self.spark, self.schema), None)

    def compact(self) -> None:
        """Rewrite the table as one folder, sorted by ``cluster_by`` to enable data skipping."""
        df = self.read(with_label=True)
        sorted_df = df.orderBy(self.cluster_by, *self.key) if self.cluster_by else df
        self._commit(
            "replace", sorted_df, _COMPACTED_PREFIX + uuid.uuid4().hex, self._attempts()
        )

    def _write(self, kind: str, df: DataFrame, label: str | None) -> DataFrame:
        label, attempts = label or uuid.uuid4().hex, self._attempts()
        if committed_writes := list(
            self._history(lambda write: write.label == label, attempts)
        ):
            self._last_read = None
            return self._scan(committed_writes).drop(*_WRITE_METADATA_TYPES)
        # Select by name first to fail on a missing column, which `to` would fill with nulls.
        typed_df = df.select(*self.schema.names).to(self.schema)
        live_writes = self._commit(
            kind, typed_df.withColumn("written_by", F.lit(label)), label, attempts
        )
        if self._is_worth_compacting(live_writes):
            with suppress(WriteConflict):
                self.compact()
        return self._scan(live_writes[-1:]).drop(*_WRITE_METADATA_TYPES)

    def _commit(
        self, kind: str, df: DataFrame, label: str, before: list[_Write]
    ) -> list[_Write]:
        """Commit the next write after ``before`` and return the live writes; raise on conflict."""
        number = max((write.number for write in before), default=0) + 1
        write = self._parse(f"{number:06d}-{kind}-{label}")
        if write is None:
            raise ValueError(
                f"A label holds only letters, digits, '_', '.' and '-': {label!r}"
            )
        read_snapshot = (
            self._live_writes(before) if self._last_read is None else self._last_read
        )
        self._last_read = None
        writer = df.withColumn("write_no", F.lit(number)).write
        writer.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", False
        ).parquet(write.path)
        other_attempts = [attempt for attempt in self._attempts() if attempt != write]
        if (
            other_attempts != before
            or self._live_writes(other_attempts) != read_snapshot
        ):
            raise WriteConflict(f"Another job has written to {self.folder} meanwhile")
        files.write_bytes(self.spark, files.join(write.path, "_SUCCESS"), b"")
        return self._live_writes([*read_snapshot, write])

    def _is_worth_compacting(self, live_writes: Sequence[_Write]) -> bool:
        deltas = [write for write in live_writes if not write.is_whole_table]
        if deltas and len(deltas) % COMPACT_AFTER_WRITES == 0:
            threshold = COMPACTION_THRESHOLD
        elif live_writes[-1].kind == "upsert" and not fits_broadcast(
            self._upserted_keys(live_writes)
        ):
            threshold = IMMEDIATE_COMPACTION_THRESHOLD
        else:
            return False
        total_bytes = estimate_size_bytes(self._stacked_rows(live_writes))
        return estimate_size_bytes(self._scan(deltas)) >= threshold * total_bytes

    def _parse(self, name: str) -> _Write | None:
        match = _WRITE_FOLDER_PATTERN.fullmatch(name)
        return match and _Write(
            int(match[1]), match[2], match[3], files.join(self.folder, name)
        )

    def _attempts(self) -> list[_Write]:
        """List all write attempts, committed or not, oldest first."""
        return sorted(
            filter(None, map(self._parse, files.names_in(self.spark, self.folder)))
        )

    def _is_finished(self, write: _Write) -> bool:
        marker_path = files.join(write.path, "_SUCCESS")
        if write not in self._known_finished and files.exists(self.spark, marker_path):
            self._known_finished.add(write)
        return write in self._known_finished

    def _history(
        self, predicate: Callable[[_Write], bool], attempts: list[_Write] | None = None
    ) -> Iterator[_Write]:
        """Yield committed writes matching ``predicate``, newest first, back to the last ``clear``."""
        for write in reversed(self._attempts() if attempts is None else attempts):
            if predicate(write) and self._is_finished(write):
                yield write
            if write.kind == "clear" and self._is_finished(write):
                return

    def _live_writes(self, attempts: list[_Write]) -> list[_Write]:
        """Return the committed writes from the last full overwrite onward, oldest first."""
        live_writes = []
        for write in filter(self._is_finished, reversed(attempts)):
            live_writes.append(write)
            if write.is_whole_table:
                break
        return live_writes[::-1]

    def _snapshot(self) -> list[_Write]:
        """Return the live writes and record them for the next write's conflict check."""
        self._last_read = self._live_writes(self._attempts())
        return self._last_read

    def _scan(self, writes: Sequence[_Write]) -> DataFrame:
        schema = schemas.columns(self.schema, **_WRITE_METADATA_TYPES)
        if not writes:
            return empty_table(self.spark, schema)
        return self.spark.read.schema(schema).parquet(*(write.path for write in writes))

    def _has_starting_rows(self) -> bool:
        if self.base:
            return self.base.exists()
        return files.exists(self.spark, f"{self.folder}.parquet")

    def _starting_rows(self) -> DataFrame:
        if not self._has_starting_rows():
            if self.must_exist and not self.exists():
                raise FileNotFoundError(f"No table at {(self.base or self).folder}")
            return self._scan([])
        if self.base:
            df = self.base.read()
        else:
            df = self.spark.read.schema(self.schema).parquet(f"{self.folder}.parquet")
        return df.withColumns({"write_no": F.lit(0), "written_by": F.lit("")})

    def _stacked_rows(self, live_writes: Sequence[_Write]) -> DataFrame:
        """Union the base data with its deltas, excluding rows superseded by a fill."""
        base_write = next(
            (write for write in live_writes if write.is_whole_table), None
        )
        # The base data is immutable and may have a million files, so cache its file listing.
        if base_write not in self._bulk_scans:
            self._bulk_scans = {
                base_write: (
                    self._scan([base_write]) if base_write else self._starting_rows()
                )
            }
        df = self._bulk_scans[base_write]
        if deltas := [write for write in live_writes if write != base_write]:
            df = df.union(self._scan(deltas))
        if any(write.kind == "fill" for write in live_writes):
            return df.filter(F.isnotnull(self.pending) | _since_last_fill(live_writes))
        return df

    def _upserted_keys(self, live_writes: Sequence[_Write]) -> DataFrame:
        upserts = [write for write in live_writes if write.kind == "upsert"]
        return self._scan(upserts).select(*self.key, "write_no")

    def _current_rows(self, live_writes: Sequence[_Write]) -> DataFrame:
        df = self._stacked_rows(live_writes)
        if not any(write.kind == "upsert" for write in live_writes):
            return df
        # An anti join allows predicate pushdown, unlike selecting the latest version per key.
        return exclude_superseded_rows(
            df, self._upserted_keys(live_writes), *self.key, version="write_no"
        )


def _since_last_fill(live_writes: Sequence[_Write]) -> Column:
    last_fill_no = max(
        (write.number for write in live_writes if write.kind == "fill"), default=0
    )
    return F.col("write_no") >= last_fill_no
