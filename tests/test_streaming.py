"""Tests for the streaming jobs across micro-batches, restarts and batch replays."""

import json
import time
from collections import defaultdict
from datetime import datetime, timedelta

import pytest
from ledgerloom.orders.intake import build_acknowledgements
from ledgerloom.orders.staging import StagingArea, open_staging
from ledgerloom.parameters import ParameterError
from ledgerloom.runtime import get_shared_folder
from ledgerloom.sinks.folders import Folder
from ledgerloom.sources.tables import open_tables
from ledgerloom.streaming import inbox_monitors, orders, payables
from ledgerloom.streaming.micro_batches import read_stream
from tests import plain_intake
from tests.reading import unreadable
from tests.sample_data import (
    make_df,
    make_tables,
    read_table,
    settings,
    collect_sorted_tuples,
)
from tests.sample_orders import order, requests, make_staged_set


class StreamHarness:
    """Manages source directories for streaming tests and simulates a crash after each run."""

    def __init__(self, spark, path):
        self.spark = spark
        self.path = path
        self.state = f"{path}/state"

    def stream(self, table):
        (self.path / table).mkdir(exist_ok=True)
        return read_stream(self.spark, table, f"{self.path}/{table}")

    def add(self, table, rows):
        make_df(self.spark, table, rows).write.mode("append").parquet(
            f"{self.path}/{table}"
        )

    def run(self, query):
        """Wait for the query to finish, then delete its latest commit file so a restart replays the last batch."""
        query.awaitTermination()
        latest_commit = max(
            self.path.glob("state/**/commits/[0-9]*"),
            key=lambda commit: commit.stat().st_mtime_ns,
        )
        latest_commit.unlink()
        latest_commit.with_name(f".{latest_commit.name}.crc").unlink(missing_ok=True)


@pytest.fixture
def arrivals(spark, tmp_path):
    with settings(spark, {"spark.sql.shuffle.partitions": "2"}):
        yield StreamHarness(spark, tmp_path)


def split_into_thirds(rows):
    chunk_size = len(rows) // 3 + 1
    return [
        rows[start : start + chunk_size] for start in range(0, len(rows), chunk_size)
    ]


def test_streaming_intake_matches_batch_result(spark, tiny_folder, arrivals):
    staging = open_staging(spark, open_tables(spark, tiny_folder), arrivals.state)
    rows = sorted(read_table(tiny_folder, "orders_received"), key=lambda row: row["id"])
    for batch in split_into_thirds(rows):
        arrivals.add("orders_received", batch)
        arrivals.run(
            orders.start_order_intake(arrivals.stream("orders_received"), staging)
        )
    assert collect_sorted_tuples(
        build_acknowledgements(staging.taken_in())
    ) == plain_intake.expected_acknowledgements(tiny_folder)
    assert staging.quarantine().count() == sum(
        bool(plain_intake.first_error(row["payload"]))
        for row in rows
        if not row["processed"]
    )


def test_backlog_is_processed_in_order_across_micro_batches(spark, arrivals, tmp_path):
    for payload_id in (1, 2, 3):
        requests_df = make_df(
            spark, "orders_received", requests(order(), first_id=payload_id)
        )
        requests_df.coalesce(1).write.mode("append").parquet(f"{tmp_path}/inbox")
    staging = StagingArea(spark, arrivals.state)
    inbox_stream = read_stream(spark, "orders_received", f"{tmp_path}/inbox", 1)
    orders.start_order_intake(inbox_stream, staging).awaitTermination()
    assert len(staging.snapshot().segments("sets")) == 3
    assert collect_sorted_tuples(
        staging.taken_in().select("payload_id", "import_set_no")
    ) == [(1, "1"), (2, "2"), (3, "3")]


def test_request_files_are_ingested_incrementally(spark, arrivals, tmp_path):
    staging = StagingArea(spark, arrivals.state)
    inbox_dir = tmp_path / "inbox"
    inbox_dir.mkdir()
    for payload_id in (5, 6):
        # Parsing the duplicate JSON key requires a session config, which must propagate to the stream's own session.
        (inbox_dir / f"{payload_id}.json").write_text(
            '{"header": 1, ' + json.dumps(order(), indent=2)[1:]
        )
        arrivals.run(orders.start_order_intake(Folder(spark, str(inbox_dir)), staging))
    assert collect_sorted_tuples(
        staging.taken_in().select("payload_id", "import_set_no")
    ) == [(5, "1"), (6, "2")]


def test_pending_import_sets_are_retried_without_new_input(spark, arrivals, tmp_path):
    staging = StagingArea(spark, arrivals.state)
    blocking_dir = tmp_path / "files" / "SOL2.txt"

    def run_export_cycle():
        folder = Folder(spark, str(blocking_dir.parent))
        orders.start_order_export(
            arrivals.stream("staged_orders"), staging, folder, every=None
        ).awaitTermination()
        return [row[0] for row in collect_sorted_tuples(staging.ledger.exported())]

    blocking_dir.mkdir(parents=True)
    arrivals.add(
        "staged_orders",
        [make_staged_set("1"), make_staged_set("2"), make_staged_set("3", lines=0)],
    )
    assert run_export_cycle() == ["1"]
    blocking_dir.rmdir()
    assert run_export_cycle() == ["1", "2"]
    arrivals.add("staged_orders", [make_staged_set("3")])
    assert run_export_cycle() == run_export_cycle() == ["1", "2", "3"]
    assert staging.ledger.last_cycle == 3


def test_later_export_cycle_skips_ledger_history_and_cleans_up_checkpoints(
    spark, arrivals, tmp_path
):
    staging = StagingArea(spark, arrivals.state)
    folder = Folder(spark, f"{tmp_path}/files")
    get_shared_folder(spark)
    checkpoint_dir = Folder(spark, spark.sparkContext.getCheckpointDir())
    initial_checkpoints = set(checkpoint_dir.names())
    for set_numbers in (["1", "/never"], ["2"]):
        arrivals.add(
            "staged_orders", [make_staged_set(set_no) for set_no in set_numbers]
        )
        with unreadable(tmp_path, "state/data/*/ledger"):
            orders.start_order_export(
                arrivals.stream("staged_orders"), staging, folder, every=None
            ).awaitTermination()
    assert collect_sorted_tuples(
        staging.ledger.entries()
        .filter("cycle = 2")
        .selectExpr("import_set_no", "error IS NULL")
    ) == [("/never", False), ("2", True)]
    assert set(checkpoint_dir.names()) <= initial_checkpoints


def test_export_picks_up_ingested_orders_on_startup(spark, arrivals, tmp_path):
    staging = StagingArea(spark, arrivals.state)
    arrivals.add("orders_received", requests(order()))
    orders.start_order_intake(
        arrivals.stream("orders_received"), staging
    ).awaitTermination()
    query = orders.start_order_export(
        None, staging, Folder(spark, f"{tmp_path}/files"), every=timedelta(0)
    )
    deadline = time.monotonic() + 50
    while query.lastProgress is None and time.monotonic() < deadline:
        query.awaitTermination(0.2)
    query.stop()
    assert collect_sorted_tuples(staging.ledger.exported().select("header_file")) == [
        ("SOH1.txt",)
    ]


def test_monitor_counts_late_requests_in_their_event_time_window(
    spark, rough_folder, arrivals
):
    rows = read_table(rough_folder, "orders_received")
    counts_by_window = defaultdict(list)
    for batch in split_into_thirds(rows):
        arrivals.add("orders_received", batch)
        arrivals.run(
            inbox_monitors.start_intake_monitor(
                arrivals.stream("orders_received"), arrivals.state
            )
        )
    for row in rows:
        accepted = (
            []
            if plain_intake.first_error(row["payload"])
            else plain_intake.parse_orders(row["payload"])
        )
        start = row["created_at"].replace(
            minute=row["created_at"].minute // 30 * 30, second=0, microsecond=0
        )
        counts_by_window[start].append(
            (
                1,
                not accepted,
                len(accepted),
                sum(len(parsed_order["lines"]) for parsed_order in accepted),
            )
        )
    expected = [
        (start, *map(sum, zip(*counts, strict=True)))
        for start, counts in sorted(counts_by_window.items())
    ]
    assert (
        collect_sorted_tuples(
            inbox_monitors.open_traffic_table(spark, arrivals.state).read()
        )
        == expected
    )


def test_resubmissions_are_detected_across_batches(spark, arrivals):
    for batch in split_into_thirds(requests("a", "b", "a", "A", "a", "a", "a ", "b")):
        arrivals.add("orders_received", batch)
        query = inbox_monitors.start_resubmission_alerts(
            arrivals.stream("orders_received"), arrivals.state
        )
        arrivals.run(query)
    (state_operator,) = query.lastProgress.stateOperators
    assert (
        state_operator.numRowsTotal == 4
        and "rocksdbPutCount" in state_operator.customMetrics
    )
    alerts_df = inbox_monitors.read_resubmission_alerts(spark, arrivals.state).drop(
        "first_created_at"
    )
    assert collect_sorted_tuples(alerts_df) == [
        (3, 1, 2),
        (5, 1, 3),
        (6, 1, 4),
        (8, 2, 2),
    ]


def test_order_totals_upsert_resent_lines(spark, arrivals):
    def make_line(line_no, price, modified="2024-01-01", po_no=1):
        key = {"po_no": po_no, "company_no": "C1", "line_no": line_no}
        return key | {
            "qty_ordered": 1,
            "unit_price": price,
            "date_last_modified": modified,
        }

    tables = make_tables(
        spark,
        po_hdr=[
            {"po_no": po_no, "company_no": "C1", "order_date": "2024-01-01"}
            for po_no in (1, 2)
        ],
    )
    for batch in [
        [make_line(3, 30), make_line(1, 5, po_no=404)],
        [make_line(1, 8, "2024-02-01"), make_line(3, 30)],
        [make_line(1, 10), make_line(2, 20)],
    ]:
        arrivals.add("po_line", batch)
        arrivals.run(
            payables.start_order_totals(
                arrivals.stream("po_line"), tables, arrivals.state
            )
        )
    assert collect_sorted_tuples(payables.order_totals(spark, arrivals.state)) == [
        (1, "C1", [1, 2, 3], 58)
    ]
    assert collect_sorted_tuples(
        payables.open_order_table(spark, arrivals.state).read().select("lines.value")
    ) == [([8, 20, 30],)]


def test_voucher_balances_count_duplicate_payments_but_ignore_replayed_batches(
    spark, arrivals
):
    tables = make_tables(spark, apinv_hdr=[{"voucher_no": 1, "invoice_amount": 20}])
    payment = {
        "voucher_no": 1,
        "amount_paid": 10,
        "terms_amount_taken": 1,
        "check_date": "2024-05-01",
    }
    for batch in [
        [payment, payment | {"void": "Y"}],
        [payment, payment | {"voucher_no": 2}],
        [{"voucher_no": 1, "check_date": "2020-01-01"}],
    ]:
        arrivals.add("payment_detail", batch)
        arrivals.run(
            payables.start_voucher_balances(
                arrivals.stream("payment_detail"), tables, arrivals.state
            )
        )
    last_check_date = datetime(2024, 5, 1)
    assert collect_sorted_tuples(
        payables.open_balance_table(spark, arrivals.state).read()
    ) == [(1, 3, 22, last_check_date, -2), (2, 1, 11, last_check_date, None)]


@pytest.mark.parametrize("longest_delay", [None, timedelta(days=365)])
def test_receipts_and_vouchers_join_regardless_of_arrival_order(
    spark, arrivals, longest_delay
):
    start = datetime(2024, 3, 1, 12)
    window = timedelta(hours=720)
    one_ms = timedelta(milliseconds=1)

    def make_receipt(receipt_number, po_no):
        return {
            "receipt_number": receipt_number,
            "po_number": po_no,
            "delete_flag": "N",
            "date_created": start,
        }

    def make_voucher(voucher_no, po_no, offset):
        return {
            "voucher_no": voucher_no,
            "po_no": po_no,
            "date_created": start + offset,
        }

    batches = [
        (
            [make_receipt(1, 10), make_receipt(1, 10), make_receipt(3, None)],
            [make_voucher(5, 20, timedelta(0)), make_voucher(6, 20, -one_ms)],
        ),
        (
            [make_receipt(2, 20), make_receipt(1, 10)],
            [
                make_voucher(7, 10, window),
                make_voucher(8, 10, window + one_ms),
                make_voucher(9, None, one_ms),
            ],
        ),
    ]
    for receipts, vouchers in batches:
        arrivals.add("receipt_line", receipts)
        arrivals.add("apinv_hdr", vouchers)
        streams = arrivals.stream("receipt_line"), arrivals.stream("apinv_hdr")
        arrivals.run(
            payables.start_receipt_voucher_match(
                *streams, arrivals.state, longest_delay=longest_delay
            )
        )
    assert collect_sorted_tuples(
        payables.read_receipt_voucher_matches(spark, arrivals.state)
    ) == [
        (1, 7, 10, start, start + window),
        (2, 5, 20, start, start),
    ]


def test_salting_spreads_skewed_join_key_across_tasks(spark, arrivals):
    receipt_defaults = {"date_created": "2024-03-01", "delete_flag": "N"}
    arrivals.add(
        "receipt_line",
        [
            {"receipt_number": number, "po_number": 1} | receipt_defaults
            for number in range(40)
        ],
    )
    arrivals.add(
        "apinv_hdr", [{"voucher_no": 1, "po_no": 1, "date_created": "2024-03-02"}]
    )
    streams = arrivals.stream("receipt_line"), arrivals.stream("apinv_hdr")
    payables.start_receipt_voucher_match(
        *streams, arrivals.state, salts=8
    ).awaitTermination()
    counts_per_file = (
        spark.read.parquet(f"{arrivals.state}/pairs/*")
        .groupBy("_metadata.file_name")
        .count()
        .collect()
    )
    assert (
        len(counts_per_file) == 2 and sum(count for _, count in counts_per_file) == 40
    )
    with pytest.raises(ParameterError):
        payables.start_receipt_voucher_match(*streams, arrivals.state, salts=2)
