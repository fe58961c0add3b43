"""Staging area for import sets, their source requests, the export ledger and the archive.

All tables belong to one ``TableSet``, so any number of intake runs, export cycles and archive passes can run
concurrently. ``sets``, ``requests``, ``ledger`` and ``archive`` are history tables, which intake and export never
read. They read only the small state tables: the ``pending`` sets, and the interval sets that track processed requests
(``handled``), exported set numbers (``exported``) and imported earlier sets (``absorbed``).
"""

from collections.abc import Callable
from copy import copy
from functools import cache
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    current_timestamp,
    desc,
    lit,
    trim,
    when,
)

from ledgerloom.functions.columns import array_size_or_zero
from ledgerloom.functions.numbers import parse_digits
from ledgerloom.operators.intervals import (
    INTERVAL_SCHEMA,
    IntervalKey,
    semi_join_intervals,
    merge_intervals,
    anti_join_intervals,
    parse_interval_key,
    to_intervals,
)
from ledgerloom.operators.joins import semi_join_parents, first_per_key, union_all
from ledgerloom.orders.layouts import STAGED_SET_SCHEMA
from ledgerloom.orders.validation import ERROR_SCHEMA
from ledgerloom.runtime import pin, new_work_folder
from ledgerloom.sinks.manifests import Change, Snapshot, TableSet
from ledgerloom.sources.tables import ErpTables, table_fingerprint

# Columns that uniquely identify a request. Inbox table rows have no folder or file name.
REQUEST_KEY = ["payload_id", "folder", "file_name"]

_SET_SCHEMA = f"{STAGED_SET_SCHEMA}, payload_id bigint, order_pos int, file_name string, staged_by string"
_SCHEMAS = {
    "sets": _SET_SCHEMA,
    "requests": f"payload_id bigint, folder string, file_name string, {ERROR_SCHEMA}, payload string",
    "ledger": (
        "import_set_no string, cycle int, header_file string, line_file string, error string, recorded_at timestamp"
    ),
    "archive": f"{_SET_SCHEMA}, archived_in int",
    "pending": f"{_SET_SCHEMA}, queued_after bigint",
    "handled": INTERVAL_SCHEMA,
    "exported": INTERVAL_SCHEMA,
    "absorbed": INTERVAL_SCHEMA,
}


def request_interval_key() -> IntervalKey:
    """Return the interval key of a request: its row id, or its file name scoped to its folder."""
    file_key = parse_interval_key("file_name")
    is_table_row = col("file_name").isNull()
    return IntervalKey(
        concat_ws("/", "folder", file_key.scope),
        when(is_table_row, col("payload_id")).otherwise(file_key.number),
    )


def set_interval_key() -> IntervalKey:
    """Return the interval key of an import set."""
    return parse_interval_key("import_set_no")


def is_flagged_exported() -> Column:
    """Return whether a set's ``exported`` flag is ``Y`` after trimming spaces. Never null."""
    return trim("exported").eqNullSafe("Y")


def filter_unexported_sets(sets: DataFrame) -> DataFrame:
    """Keep sets that are not flagged as exported. Sets without a number are dropped, as they cannot be exported."""
    return sets.filter(~is_flagged_exported() & (col("import_set_no") != ""))


def filter_sets_with_lines(sets: DataFrame) -> DataFrame:
    """Keep sets with at least one order line. The ERP cannot import empty sets, so they stay pending."""
    return sets.filter(array_size_or_zero("order_lines") > 0)


def repartition_sets(sets: DataFrame) -> DataFrame:
    """Repartition by set number. Pending sets are concentrated in the newest files, which only a few tasks read."""
    return sets.repartition("import_set_no")


class ExportLedger:
    """Log of all export attempts as of one snapshot. An entry without an error marks its set as exported."""

    def __init__(self, snapshot: Snapshot) -> None:
        self._snapshot = snapshot
        self.last_cycle: int = snapshot.values.get("last_cycle", 0)

    def entries(self) -> DataFrame:
        """Return the export attempts of all cycles."""
        return self._snapshot.read("ledger")

    def exported(self) -> DataFrame:
        """Return the successful attempts, at most one per set."""
        return self.entries().filter(col("error").isNull())

    def marked(self, sets: DataFrame) -> DataFrame:
        """Keep sets that have a successful entry, without scanning the ledger table."""
        return semi_join_intervals(
            sets, set_interval_key(), self._snapshot.read("exported")
        )

    def unmarked(self, sets: DataFrame) -> DataFrame:
        """Keep sets that have no successful entry, without scanning the ledger table."""
        return (
            anti_join_intervals(
                sets, set_interval_key(), self._snapshot.read("exported")
            )
            if self._snapshot.has("exported")
            else sets
        )

    def record(
        self, change: Change, attempts: DataFrame, cycle: int | None
    ) -> DataFrame:
        """Write a cycle's attempts to ``change``, skipping already exported sets, and return the new entries."""
        cycle = max(cycle or 0, self.last_cycle + 1)
        entries = self.unmarked(
            attempts.select("import_set_no", "header_file", "line_file", "error")
        )
        change.assign("last_cycle", cycle)
        segments = change.write(
            ledger=entries.withColumns(
                {"cycle": lit(cycle), "recorded_at": current_timestamp()}
            ),
            exported=to_intervals(
                entries.filter(col("error").isNull()), set_interval_key()
            ),
        )
        return self._snapshot.owner.read("ledger", [segments["ledger"]])


class StagingArea:
    """Order intake and export state, stored in one folder. Reads see the latest commit unless pinned with ``at``.

    ``earlier_sets`` is a read-only table of sets that were staged externally. Once an archive pass imports them, the
    staging area's copy is authoritative, and the external table is read only if it has changed, to pick up new sets.
    """

    def __init__(
        self, spark: SparkSession, folder: str, earlier_sets: DataFrame | None = None
    ) -> None:
        self.spark = spark
        self.folder = folder
        self.tables = TableSet(spark, folder, _SCHEMAS)
        self.snapshot: Callable[[], Snapshot] = self.tables.snapshot
        self._earlier_sets = earlier_sets
        self._earlier_stamp = cache(lambda: table_fingerprint(earlier_sets))
        self._last_earlier_number = cache(
            lambda: earlier_sets.agg(F.max(parse_digits("import_set_no"))).first()[0]
        )

    def at(self, snapshot: Snapshot | None = None) -> Self:
        """Return a view pinned to one snapshot (the latest by default), so that multiple reads are consistent."""
        view = copy(self)
        pinned_snapshot = snapshot or self.snapshot()
        view.snapshot = lambda: pinned_snapshot
        return view

    def transact[Result](self, operation: Callable[[Self, Change], Result]) -> Result:
        """Run ``operation`` via ``TableSet.transact``, also passing it a view pinned to the change's base snapshot."""
        return self.tables.transact(
            lambda change: operation(self.at(change.base), change)
        )

    @property
    def ledger(self) -> ExportLedger:
        """The export ledger."""
        return ExportLedger(self.snapshot())

    def taken_in(self) -> DataFrame:
        """Return the unarchived sets staged by intake, each with its source request and intake run."""
        return self.snapshot().read("sets").filter(col("payload_id").isNotNull())

    def requests(self) -> DataFrame:
        """Return all processed requests, whether accepted or rejected."""
        return self.snapshot().read("requests")

    def quarantine(self) -> DataFrame:
        """Return the rejected requests with their error and raw payload."""
        return self.requests().filter(col("error_no").isNotNull())

    def unseen(self, requests: DataFrame) -> DataFrame:
        """Keep requests that have not been processed, without scanning the request or set history."""
        return anti_join_intervals(
            requests, request_interval_key(), self.snapshot().read("handled")
        )

    def earlier_sets(self) -> DataFrame | None:
        """Return the externally staged sets not yet imported by an archive pass, or ``None`` if no scan is needed."""
        snapshot = self.snapshot()
        fingerprint = snapshot.values.get("absorbed_table")
        if self._earlier_sets is None or (
            fingerprint is not None and fingerprint == self._earlier_stamp()
        ):
            return None
        if not snapshot.has("absorbed"):
            return self._earlier_sets
        return anti_join_intervals(
            self._earlier_sets, set_interval_key(), snapshot.read("absorbed")
        )

    def stored_sets(self) -> DataFrame:
        """Return the unarchived sets as stored, without applying the ledger."""
        local_sets = self.snapshot().read("sets")
        external_sets = self.earlier_sets()
        return (
            local_sets
            if external_sets is None
            else union_all([local_sets, external_sets])
        )

    def sets(self) -> DataFrame:
        """Return the unarchived sets with their export cycle and the ``exported`` flag updated from the ledger."""
        view = self.at()
        export_cycles = view.ledger.exported().select(
            "import_set_no", col("cycle").alias("marked_in_cycle")
        )
        exported_flag = when(col("marked_in_cycle").isNotNull(), "Y").otherwise(
            col("exported")
        )
        return (
            view.stored_sets()
            .join(export_cycles, "import_set_no", "left")
            .withColumn("exported", exported_flag)
        )

    def archived(self) -> DataFrame:
        """Return the archived sets, each with the pass that archived it."""
        return self.snapshot().read("archive")

    def pending(self) -> DataFrame:
        """Return the sets that are neither flagged as exported nor recorded as exported in the ledger."""
        view = self.at()
        return view._still_pending(view.earlier_sets())

    def last_set_number(self) -> int:
        """Return the highest all-digit set number ever used, including by archived sets, or 0 if there is none."""
        view = self.at()
        values = view.snapshot().values
        max_external_number = (
            None if view.earlier_sets() is None else self._last_earlier_number()
        )
        return max(
            values.get("last_set", 0),
            values.get("last_absorbed_set", 0),
            int(max_external_number or 0),
        )

    def enqueue(self, sets: DataFrame) -> None:
        """Upsert external sets into the pending queue. A queued set is dequeued if it arrives flagged as exported."""

        def append(view: Self, change: Change) -> None:
            tombstones = semi_join_parents(
                sets.filter(is_flagged_exported()),
                change.base.read("pending"),
                ["import_set_no"],
            )
            updates = pin(
                view.ledger.unmarked(filter_unexported_sets(sets)).unionByName(
                    tombstones
                )
            )
            if not updates.isEmpty():
                change.write(
                    pending=updates.withColumn(
                        "queued_after", lit(change.base.version).cast("bigint")
                    )
                )

        self.transact(append)

    def mark(self, attempts: DataFrame, cycle: int | None = None) -> DataFrame:
        """Atomically record an export cycle's attempts and return the entries of the sets newly marked as exported.

        If a concurrent cycle marked a set first, its entry is kept. The pending table is then pruned, so the next
        cycle does not read sets that this one exported.
        """
        self.tables.compact("exported", merge_intervals)
        entries = self.transact(
            lambda view, change: view.ledger.record(change, attempts, cycle)
        )
        self.transact(StagingArea._prune_pending)
        return entries.filter(col("error").isNull())

    def absorb_earlier_sets(self, change: Change) -> None:
        """Mark the externally staged sets as imported so they are not reread. The same change must also store them."""
        if (external_sets := self.earlier_sets()) is not None:
            change.assign("absorbed_table", self._earlier_stamp())
            change.assign("last_absorbed_set", self.last_set_number())
            pending = self.ledger.unmarked(filter_unexported_sets(external_sets))
            change.write(
                absorbed=to_intervals(external_sets, set_interval_key()),
                pending=pending,
            )

    def _still_pending(self, external_sets: DataFrame | None = None) -> DataFrame:
        snapshot = self.snapshot()
        queued = snapshot.read("pending")
        sets = self.ledger.unmarked(
            queued
            if external_sets is None
            else union_all([queued, filter_unexported_sets(external_sets)])
        )
        if snapshot.has("pending"):
            sets = first_per_key(
                sets,
                ["import_set_no"],
                [desc("queued_after"), array_size_or_zero("order_lines").desc()],
            )
        return filter_unexported_sets(sets)

    def _prune_pending(self, change: Change) -> None:
        if change.base.has("pending"):
            change.drop("pending", change.base.segments("pending"))
            if not (remaining := self._still_pending()).isEmpty():
                change.write(pending=remaining)


def open_staging(
    spark: SparkSession, tables: ErpTables, folder: str | None
) -> StagingArea:
    """Open the staging area in ``folder`` (or a new work folder), with ``staged_orders`` as its ``earlier_sets``."""
    return StagingArea(
        spark, folder or new_work_folder(spark, "staging"), tables["staged_orders"]
    )
