"""Tests for archive passes: which sets are archived, subsequent reads, and interrupted or concurrent runs."""

import pytest
from ledgerloom.orders.archive import run_archive_pass, list_set_locations
from ledgerloom.orders.intake import ingest_requests
from ledgerloom.orders.staging import open_staging
from ledgerloom.sources.tables import open_tables
from tests.sample_data import make_df, read_table, collect_dicts, collect_sorted_tuples
from tests.sample_orders import order, requests


@pytest.fixture
def reopen(spark, tmp_path):
    """Return a function that appends sets to `staged_orders` and reopens the staging area as a new job would."""

    def append_and_reopen(*staged_sets):
        if staged_sets:
            make_df(spark, "staged_orders", list(staged_sets)).write.mode(
                "append"
            ).parquet(f"{tmp_path}/staged_orders.parquet")
        return open_staging(
            spark, open_tables(spark, str(tmp_path)), f"{tmp_path}/staging"
        )

    return append_and_reopen


def ingest_one_order(staging, request_id):
    return ingest_requests(
        make_df(
            staging.spark, "orders_received", requests(order(), first_id=request_id)
        ),
        staging,
    ).first()


def get_archive_locations(staging):
    return collect_sorted_tuples(
        list_set_locations(staging).select("import_set_no", "archived_in")
    )


def test_archives_exported_sets_unchanged(spark, rough_folder):
    source_rows = sorted(
        read_table(rough_folder, "staged_orders"), key=lambda row: row["import_set_no"]
    )
    staging = open_staging(spark, open_tables(spark, rough_folder), None)
    archived_df = run_archive_pass(staging)
    for sets_df, is_exported in [
        (archived_df, True),
        (staging.archived(), True),
        (staging.stored_sets(), False),
    ]:
        expected = [
            row
            for row in source_rows
            if ((row["exported"] or "").strip(" ") == "Y") == is_exported
        ]
        assert (
            collect_dicts(sets_df.select(*source_rows[0]), "import_set_no")
            == expected
            != []
        )
