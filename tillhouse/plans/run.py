"""Run configuration and input version tracking for incremental batch jobs."""

from __future__ import annotations

from collections.abc import Collection, Mapping
from dataclasses import dataclass, field
from datetime import date, timedelta

from pyspark.sql import DataFrame

from tillhouse.identity.identifiers import SHARING_LIMIT
from tillhouse.risk.scores import EQUAL_WEIGHTS, FLAG_THRESHOLD, Weights
from tillhouse.sources.tables import Source
from tillhouse.storage.table import Table


@dataclass(frozen=True)
class Run:
    """Configuration for one pipeline run. Run IDs must increase; reusing an ID resumes that run."""

    run_id: int
    # Source for the Bronze jobs. If None, no source tables are loaded, e.g. when streams populate Bronze.
    source: Source | None = None
    # Source tables to load in this run. Defaults to all but the order CDC feed, which ``change_feed`` enables.
    tables: Collection[str] | None = None
    change_feed: bool = False
    # Source tables to load incrementally instead of in full, mapped to their high-water mark timestamp columns.
    incremental: Mapping[str, str] = field(default_factory=dict)
    # Lookback before the high-water mark, to catch rows that become visible later than their timestamp.
    overlap: timedelta = timedelta(0)
    # Other source tables that deliver only new and changed rows, so a missing row is not treated as a delete.
    partial: Collection[str] = ()
    # New order source columns to promote to the unified orders and order facts, in this and all later runs.
    adopt: Collection[str] = ()
    # Whether to close the history of accounts that are missing from a full extract.
    close_deleted: bool = False
    # Whether to resolve identities by the trust hierarchy instead of any shared identifier. Persists for later runs.
    by_trust: bool = False
    sharing_limit: int = SHARING_LIMIT
    # As-of date for risk scoring. Defaults to the latest order date.
    run_date: date | None = None
    weights: Weights = EQUAL_WEIGHTS
    threshold: float = FLAG_THRESHOLD
    # Whether to retrain the fraud model even if a saved model exists.
    retrain: bool = False

    def loads(self, name: str) -> bool:
        """Return whether this run loads the given source table."""
        if self.source is None:
            return False
        if name == "topic_messages":
            return self.change_feed or name in (self.tables or ())
        return self.tables is None or name in self.tables


class IncrementalInputs:
    """Track which input table versions have not yet been processed into a target table.

    A job commits ``marks`` atomically with its output rows, so each change is applied exactly once.
    """

    def __init__(self, target: Table, *inputs: Table):
        self._seen = target.head.marks
        self.marks = {table.name: table.head.version for table in inputs}
        self.pending = not target.reached(self.marks)
        self.first = self._seen.keys().isdisjoint(self.marks)

    def seen(self, table: Table) -> int:
        """Return the last processed version of an input table, or 0 if it has never been processed."""
        return self._seen.get(table.name, 0)

    def moved(self, table: Table) -> bool:
        """Return whether an input table has unprocessed versions."""
        return self.marks[table.name] > self.seen(table)

    def changes(self, table: Table) -> DataFrame:
        """Return the rows inserted or updated in an input table since its last processed version."""
        return table.changes_since(self.seen(table), self.marks[table.name])

    def earlier(self, table: Table) -> DataFrame:
        """Return an input table's last processed snapshot, or an empty DataFrame if it is no longer readable."""
        is_readable = self.seen(table) >= table.head.oldest_readable
        return table.read(self.seen(table)) if is_readable else table.read().limit(0)
