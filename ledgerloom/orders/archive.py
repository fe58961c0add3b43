"""Archival of exported import sets, so that staging holds mostly pending sets."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from ledgerloom.functions.columns import array_size_or_zero
from ledgerloom.operators.intervals import merge_intervals
from ledgerloom.operators.joins import union_all
from ledgerloom.orders.staging import StagingArea, is_flagged_exported, open_staging
from ledgerloom.sinks.manifests import Change, Segment
from ledgerloom.sources.tables import Source, open_tables


def write_archive_segments(
    staging: StagingArea, change: Change, pass_number: int | None = None
) -> list[Segment]:
    """Write exported sets to the archive and the rest to staging, and return the uncommitted archive segments.

    Sets are moved whole and unchanged, except that those marked in the ledger get their ``exported`` flag set.
    """
    sets = staging.stored_sets()
    unflagged = sets.filter(~is_flagged_exported())
    ledger_exported = staging.ledger.marked(unflagged).withColumn("exported", lit("Y"))
    exported = sets.filter(is_flagged_exported()).unionByName(ledger_exported)
    if exported.isEmpty():
        return []
    pass_number = max(pass_number or 0, change.base.values.get("last_pass", 0) + 1)
    change.assign("last_pass", pass_number)
    change.drop("sets", change.base.segments("sets"))
    staging.absorb_earlier_sets(change)
    segments = change.write(
        archive=exported.withColumn("archived_in", lit(pass_number)),
        sets=staging.ledger.unmarked(unflagged).hint("rebalance"),
    )
    return [segments["archive"]]


def run_archive_pass(staging: StagingArea, pass_number: int | None = None) -> DataFrame:
    """Move all non-pending sets to the archive and return them. Passes are numbered from 1.

    Both stores are updated in one atomic commit, so readers see each set exactly once and a failed pass can be retried.
    Intake and export can run concurrently. A pass that archives any sets also compacts the small files they wrote.
    """
    archived_segments = staging.transact(
        lambda view, change: write_archive_segments(view, change, pass_number)
    )
    if archived_segments:
        staging.tables.compact("absorbed", merge_intervals)
        staging.tables.compact("requests")
        staging.tables.compact("ledger")
    return staging.tables.read("archive", archived_segments)


def list_set_locations(staging: StagingArea) -> DataFrame:
    """Return every set ever staged, with its current ``store``, archive pass number and line count."""
    view = staging.at()
    stores = {
        "staging": view.stored_sets().withColumn("archived_in", lit(None)),
        "archive": view.archived(),
    }
    line_count = array_size_or_zero("order_lines.line_no").alias("line_count")
    return union_all(
        sets.select(
            "import_set_no", lit(store).alias("store"), "archived_in", line_count
        )
        for store, sets in stores.items()
    )


def staging_archive(
    spark: SparkSession, source: Source, *, staging: str | None = None
) -> DataFrame:
    """Archive the exported sets of a staging area and return the location of every set."""
    staging_area = open_staging(spark, open_tables(spark, source), staging)
    run_archive_pass(staging_area)
    return list_set_locations(staging_area)
