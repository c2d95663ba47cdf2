"""A versioned Parquet table with atomic commits.

Spark writes each change to a new directory; a small numbered JSON commit file then lists the directories that make up
the table. Files are never overwritten, so a failed job leaves the table unchanged, a merge can read the table it
replaces, and earlier versions remain readable. A table supports one writer at a time, plus concurrent compaction.

Merges use merge-on-read: only changed rows are appended, as revisions. Reads resolve each key to its latest revision
until ``fold`` compacts the revisions into the base data. Only rows with updated or deleted keys are shuffled.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Collection, Iterable, Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from tillhouse.functions.rows import quoted
from tillhouse.functions.times import utc_date
from tillhouse.operators.evolution import conform, empty_frame, evolve_schema
from tillhouse.operators.ranking import latest_by_key
from tillhouse.operators.sieve import KeyFilter
from tillhouse.storage.folder import Folder
from tillhouse.storage.layout import Layout, balanced, partition_path

Watermarks = Mapping[str, int]

# Revision metadata columns: the tombstone flag and the table version that wrote the revision.
DELETED, REVISION = "_deleted", "_revision"
# True if the revision inserts a new key and so supersedes no existing row.
ADDED = "_added"

# Most tables are dominated by hashed IDs and JSON text, which compress poorly with Snappy.
COMPRESSION = "zstd"


class WriteConflict(RuntimeError):
    """Raised when concurrent writes conflict. The failed write commits nothing."""


@dataclass(frozen=True)
class Commit:
    """Metadata for one table version."""

    version: int = 0
    committed_at: str = ""
    schema: dict = field(default_factory=lambda: StructType().jsonValue())
    # Maps each data directory to its partition.
    folders: dict[str, str] = field(default_factory=dict)
    # The data directories that hold revisions, and their merge key columns.
    revisions: list[str] = field(default_factory=list)
    key: list[str] = field(default_factory=list)
    # Directories containing the rows added or revised in this version.
    changes: list[str] = field(default_factory=list)
    # Per-writer watermarks, committed atomically with the data so the two stay consistent.
    marks: dict[str, int] = field(default_factory=dict)
    oldest_readable: int = 1


class Table:
    """A versioned table under ``path``, partitioned by ``layout``."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        layout: Layout = (),
        name: str | None = None,
    ):
        self.spark = spark
        self.folder = Folder(spark, path)
        self.name = name or path
        self._layout = layout
        self._latest = Commit()
        self._replaced_sizes: dict[tuple[str, ...], int] = {}

    @property
    def head(self) -> Commit:
        """The latest commit; version 0 if the table has never been written."""
        if self.folder.exists(_commit_file(self._latest.version + 1)):
            self._latest = self.commit(self.folder.count("commits/*.json"))
        return self._latest

    @property
    def exists(self) -> bool:
        return self.head.version > 0

    @property
    def schema(self) -> StructType:
        return StructType.fromJson(self.head.schema)

    @property
    def partitions(self) -> set[str]:
        return set(self.head.folders.values())

    @property
    def layout(self) -> Layout:
        """The declared partition layout; empty if the table contains unpartitioned files, such as attached ones."""
        partitions = self.partitions
        if "" in partitions:
            return ()
        partition_columns = [partition_field.name for partition_field in self._layout]
        if (
            partitions
            and [segment.split("=")[0] for segment in min(partitions).split("/")]
            != partition_columns
        ):
            raise ValueError(
                f"{self.name} is stored in another layout than the declared one"
            )
        return self._layout

    @property
    def unfolded_merges(self) -> int:
        """The number of revision writes not yet compacted by ``fold``."""
        return len({name.split("/")[1] for name in self.head.revisions})

    def reached(self, marks: Watermarks) -> bool:
        """Return whether these watermarks, or later ones, have already been committed."""
        committed = self.head.marks
        return bool(marks) and all(
            name in committed and committed[name] >= mark
            for name, mark in marks.items()
        )

    def commit(self, version: int) -> Commit:
        """Load the commit metadata for a version."""
        return Commit(**json.loads(self.folder.read_text(_commit_file(version))))

    def history(self) -> list[Commit]:
        """Return the commits of all readable versions, oldest first."""
        head = self.head
        return [
            self.commit(version)
            for version in range(head.oldest_readable, head.version + 1)
        ]

    def version_at(self, timestamp: datetime) -> int:
        """Return the table version as of a timezone-aware timestamp."""
        versions = [
            c.version
            for c in self.history()
            if datetime.fromisoformat(c.committed_at) <= timestamp
        ]
        if not versions:
            raise LookupError(f"{self.name} has no readable version at {timestamp}")
        return versions[-1]

    def read(
        self, version: int | None = None, partitions: Collection[str] | None = None
    ) -> DataFrame:
        """Read a version (the latest by default), optionally limited to the given partitions."""
        head = self.head
        version = head.version if version is None else version
        if not head.oldest_readable <= version <= head.version:
            raise LookupError(f"{self.name} has no readable version {version}")
        commit = head if version == head.version else self.commit(version)
        data_dirs = {
            name
            for name, part in commit.folders.items()
            if partitions is None or part in partitions
        }
        schema = StructType.fromJson(commit.schema)
        if not commit.revisions:
            return self._scan(sorted(data_dirs), schema)
        revision = col(REVISION)
        is_insert = col(ADDED).eqNullSafe(True)
        df = self._scan(sorted(data_dirs), _revision_schema(schema)).filter(
            revision.isNull() | is_insert
        )
        replacements_df = self._scan(commit.revisions, _revision_schema(schema)).filter(
            ~is_insert
        )
        max_revision_df = replacements_df.groupBy(commit.key).agg(
            F.max(revision).alias("_newest")
        )
        df = self._replaced_keys(commit, replacements_df).lookup(df, max_revision_df)
        unchanged_df = df.filter(col("_newest").isNull() | (revision > col("_newest")))
        predicate = ~col(DELETED)
        if partitions is not None:
            predicate &= partition_path(self.layout).isin(list(partitions))
        updated_df = latest_by_key(replacements_df, commit.key, [REVISION]).filter(
            predicate
        )
        columns = [quoted(name) for name in schema.names]
        return unchanged_df.select(columns).union(updated_df.select(columns))

    def read_days(self, start_date: date, end_date: date = date.max) -> DataFrame:
        """Read an inclusive UTC date range from a time-partitioned table. Other partitions are not listed or read."""
        time_field = self._layout[0]
        partitions = [
            part
            for part in self.partitions
            if not part or time_field.overlaps(part, start_date, end_date)
        ]
        return self.read(partitions=partitions).filter(
            utc_date(time_field.column).between(str(start_date), str(end_date))
        )

    def changes_since(self, version: int, end_version: int | None = None) -> DataFrame:
        """Return the rows appended or revised after ``version``, up to and including ``end_version``.

        Deleted rows carry only their key. Returns a full snapshot if ``version`` is 0 or the required history
        has been dropped.
        """
        head = self.head
        end_version = head.version if end_version is None else end_version
        if version == 0:
            return self.read(end_version)
        commits = [self.commit(v) for v in range(version + 1, end_version + 1)]
        if any(
            commit.changes and commit.version < head.oldest_readable
            for commit in commits
        ):
            return self.read(end_version)
        return self._scan(
            [name for commit in commits for name in commit.changes], self.schema
        )

    def revised_keys(self) -> DataFrame:
        """Return the keys of the revisions not yet compacted by ``fold``."""
        return self._scan(self.head.revisions, self.schema).select(self.head.key)

    def partitions_of(self, df: DataFrame) -> set[str]:
        """Return the distinct partition paths of the rows in ``df``."""
        return {
            row[0]
            for row in df.select(partition_path(self.layout)).distinct().collect()
        }

    def create(self, schema: StructType) -> None:
        """Create an empty table if it does not exist."""
        if not self.exists:
            self._commit(
                Commit(), schema=evolve_schema(StructType(), schema).jsonValue()
            )

    def attach(
        self, path: str, schema: StructType, marks: Watermarks | None = None
    ) -> None:
        """Initialize the table from external Parquet files, which are read in place and never modified."""
        self._commit(
            Commit(),
            marks,
            schema=schema.jsonValue(),
            folders={path: ""},
            changes=[path],
        )

    def append(self, df: DataFrame, marks: Watermarks | None = None) -> None:
        """Append rows. The write is skipped if its watermarks are already committed, making replays idempotent."""
        if not self.reached(marks or {}):
            self.replace(df, (), marks)

    def overwrite(self, df: DataFrame, marks: Watermarks | None = None) -> None:
        """Replace all rows in the table."""
        self.replace(df, self.partitions, marks)

    def replace(
        self,
        df: DataFrame,
        partitions: Collection[str],
        marks: Watermarks | None = None,
    ) -> None:
        """Atomically drop the given partitions and append rows, evolving the schema to include new columns."""
        if partitions and not self.partitions.issubset(partitions):
            self.fold()
        base, layout = self.head, self.layout
        schema = evolve_schema(StructType.fromJson(base.schema), df.schema)
        new_dirs = self._write(balanced(conform(df, schema), layout), layout)
        self._swap(
            base,
            partitions,
            new_dirs,
            marks,
            schema=schema.jsonValue(),
            changes=list(new_dirs),
        )

    def revise(
        self, df: DataFrame, keys: Sequence[str], marks: Watermarks | None = None
    ) -> None:
        """Append revisions that upsert rows by ``keys``, or delete them where ``DELETED`` is true."""
        if list(keys) != self.head.key:
            self.fold()
        base, layout = self.head, self.layout
        schema = evolve_schema(
            StructType.fromJson(base.schema), df.drop(DELETED, ADDED).schema
        )
        df = conform(
            df.withColumn(REVISION, lit(base.version + 1)), _revision_schema(schema)
        )
        new_dirs = self._write(balanced(df, layout), layout)
        commit_fields = {
            "changes": list(new_dirs),
            "revisions": list(new_dirs),
            "key": list(keys),
        }
        self._swap(
            base, (), new_dirs, marks, schema=schema.jsonValue(), **commit_fields
        )

    def fold(self) -> None:
        """Compact pending revisions by rewriting the affected partitions, so reads become plain scans again."""
        base, layout = self.head, self.layout
        if base.revisions:
            base_df = self._scan(base.folders.keys() - set(base.revisions), self.schema)
            superseded_df = base_df.join(self.revised_keys(), base.key, "left_semi")
            partitions = self.partitions_of(superseded_df) | {
                base.folders[name] for name in base.revisions
            }
            self._swap(
                base,
                partitions,
                self._write(
                    balanced(self.read(base.version, partitions), layout), layout
                ),
            )

    def rewrite(
        self,
        partitions: Collection[str],
        transform: Callable[[DataFrame], DataFrame],
        **parquet_options: str,
    ) -> None:
        """Rewrite partitions with ``transform`` for maintenance, without recording changes for downstream layers.

        ``transform`` must add partition columns with ``labelled`` or ``balanced``. Concurrent appends are preserved.
        """
        while (base := self.head).revisions:
            self.fold()
        new_dirs = self._write(
            transform(self.read(base.version, partitions)),
            self.layout,
            **parquet_options,
        )
        self._swap(base, partitions, new_dirs)

    def advance(self, marks: Watermarks | None, schema: StructType) -> None:
        """Record new watermarks and columns in a metadata-only commit."""
        schema = evolve_schema(self.schema, schema)
        if (marks and not self.reached(marks)) or schema.names != self.schema.names:
            self._commit(self.head, marks, schema=schema.jsonValue())

    def drop_history(self) -> list[str]:
        """Expire earlier versions and delete the superseded directories written by this instance.

        Returns the remaining superseded directories written by other runs. Those are never deleted
        here; they are left to the storage retention process.
        """
        base = self.head
        commits = [self.commit(version) for version in range(1, base.version + 1)]
        superseded_dirs = {
            name for c in commits for name in (*c.folders, *c.changes)
        } - base.folders.keys()
        if base.oldest_readable < base.version:
            self._commit(base, oldest_readable=base.version + 1)
        unowned_dirs = (
            name for name in sorted(superseded_dirs) if not self.folder.remove_own(name)
        )
        return [
            self.folder.locate(name)
            for name in unowned_dirs
            if self.folder.exists(name)
        ]

    def _replaced_keys(self, commit: Commit, replacements_df: DataFrame) -> KeyFilter:
        """Build a filter over a version's updated and deleted keys, caching its size across consecutive reads."""
        keys_df = replacements_df.select(commit.key)
        revision_dirs = tuple(commit.revisions)
        if (size := self._replaced_sizes.get(revision_dirs)) is None:
            size = KeyFilter.of(keys_df).size
            self._replaced_sizes = {revision_dirs: size}
        return KeyFilter(keys_df, size)

    def _write(self, df: DataFrame, layout: Layout, **options: str) -> dict[str, str]:
        output_dir = self.folder.make_unique("data/")
        codec = (
            self.spark.conf.get("spark.sql.parquet.compression.codec", None)
            or COMPRESSION
        )
        writer = df.write.mode("append").option("compression", codec).options(**options)
        writer.partitionBy(
            [partition_field.name for partition_field in layout]
        ).parquet(self.folder.locate(output_dir))
        leaf_dirs = self.folder.names(output_dir + "/*=*" * len(layout))
        return {name: name[len(output_dir) + 1 :] for name in leaf_dirs}

    def _scan(self, data_dirs: Iterable[str], schema: StructType) -> DataFrame:
        paths = [self.folder.locate(name) for name in data_dirs]
        return (
            self.spark.read.schema(schema).parquet(*paths)
            if paths
            else empty_frame(self.spark, schema)
        )

    def _swap(
        self,
        base: Commit,
        partitions: Collection[str],
        new_dirs: dict[str, str],
        marks: Watermarks | None = None,
        **commit_fields,
    ) -> None:
        """Commit ``new_dirs`` in place of the directories that the given partitions had in ``base``."""
        head = self.head
        superseded_dirs = {
            name for name, part in base.folders.items() if part in partitions
        }
        if not superseded_dirs <= head.folders.keys() or (
            marks and head.marks != base.marks
        ):
            raise WriteConflict(
                f"another job changed {self.name} meanwhile; run this one again"
            )
        retained_dirs = {
            name: part
            for name, part in head.folders.items()
            if name not in superseded_dirs
        }
        revisions = [
            name for name in head.revisions if name in retained_dirs
        ] + commit_fields.pop("revisions", [])
        self._commit(
            head,
            marks,
            folders=retained_dirs | new_dirs,
            revisions=revisions,
            **commit_fields,
        )

    def _commit(
        self, base: Commit, marks: Watermarks | None = None, **commit_fields
    ) -> None:
        commit = replace(
            base,
            version=base.version + 1,
            committed_at=datetime.now(UTC).isoformat(),
            marks=base.marks | dict(marks or {}),
            **({"changes": []} | commit_fields),
        )
        self.folder.publish_text(
            _commit_file(commit.version), json.dumps(asdict(commit))
        )
        self._latest = commit


def _revision_schema(schema: StructType) -> StructType:
    return (
        StructType(list(schema))
        .add(DELETED, "boolean")
        .add(REVISION, "long")
        .add(ADDED, "boolean")
    )


def _commit_file(version: int) -> str:
    return f"commits/{version:010d}.json"
