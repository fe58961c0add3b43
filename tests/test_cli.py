"""Tests for the command-line interface."""

import json

import pytest

from ledgerloom.catalog import jobs
from ledgerloom.cli import main
from tests.sample_data import (
    read_gzipped_json_lines,
    read_json_lines,
    read_table,
    settings,
    collect_sorted_tuples,
)
from tests.sample_orders import order

pytestmark = pytest.mark.usefixtures("spark")


def run(command: str) -> int:
    return main(command.split())


def test_list_prints_every_job(capsys):
    assert run("list") == 0
    assert [
        line.split(":")[0] for line in capsys.readouterr().out.splitlines()
    ] == list(jobs())


def test_run_job_with_parameters(spark, tiny_folder, tmp_path):
    assert (
        run(
            f"run item_list --input {tiny_folder} --set limit=3 --set order=asc --result {tmp_path}/items"
        )
        == 0
    )
    assert spark.read.parquet(f"{tmp_path}/items").count() == 3


def test_run_accepts_extract_load_output_as_input(spark, tiny_folder, tmp_path):
    assert (
        run(
            f'run erp_extract_load --input {tiny_folder} --set output={tmp_path}/loads --set tables=["inv_mast"]'
        )
        == 0
    )
    assert (
        run(
            f"run item_list --input {tmp_path}/loads --set limit=3 --result {tmp_path}/items"
        )
        == 0
    )
    assert spark.read.parquet(f"{tmp_path}/items").count() == 3


@pytest.mark.parametrize(
    "command",
    [
        "run payables_aging --set report_date=soon",
        "run payables_aging --set colour=red",
        "run voucher_feed --set colour=red",
        "run item_list --set limit=ten",
        "run payments_on_day",
    ],
)
def test_invalid_parameter_prints_error_and_exits_with_code_2(
    tiny_folder, capsys, command
):
    assert run(f"{command} --input {tiny_folder}") == 2
    assert capsys.readouterr().err.startswith("ledgerloom: ")


def test_publish_feeds(tiny_folder, tmp_path):
    assert (
        run(
            f"publish-payables --input {tiny_folder} --output {tmp_path} --feeds suppliers --source-id WEST"
        )
        == 0
    )
    assert {
        document["erpSourceId"]
        for document in read_gzipped_json_lines(tmp_path / "suppliers")
    } == {"WEST"}
    path_args = f"--input {tiny_folder} --output {tmp_path}/orders"
    feed_command = (
        f"publish-feed purchase_orders {path_args} --filter company=C1 --limit 4"
    )
    assert run(feed_command) == run(f"{feed_command} --page-files") == 0
    assert [
        document["companyId"]
        for document in read_json_lines(tmp_path / "orders" / "batch-00000001")
    ] == ["C1"] * 4
    assert (tmp_path / "orders" / "batch-00000002" / "page-000002.json").exists()


@pytest.mark.parametrize(
    ("kind", "table", "columns"),
    [
        ("purchase-orders", "po_hdr", ["po_no"]),
        ("purchase-orders", "po_hdr", ["po_no", "company_no"]),
        ("sales-orders", "oe_order_line", ["order_no"]),
        ("items", "inv_mast", ["item_id"]),
    ],
)
def test_lookup_reads_requests_from_csv(
    spark, tiny_folder, tmp_path, kind, table, columns
):
    existing_row = max(
        read_table(tiny_folder, table), key=lambda row: next(iter(row.values()))
    )
    (tmp_path / "requests.csv").write_text(
        "404\n" + ",".join(str(existing_row[name]) for name in columns)
    )
    assert (
        run(
            f"lookup {kind} --input {tiny_folder} --requests {tmp_path}/requests.csv --result {tmp_path}/out"
        )
        == 0
    )
    assert collect_sorted_tuples(
        spark.read.parquet(f"{tmp_path}/out").select("found")
    ) == [(False,), (True,)]


def test_answer_queries_document_store(spark, tiny_folder, tmp_path):
    item_ids = sorted(
        filter(None, {row["item_id"] for row in read_table(tiny_folder, "inv_mast")})
    )
    (tmp_path / "requests.csv").write_text(f"404\n{item_ids[len(item_ids) // 2]}")
    assert (
        run(
            f"run document_store_build --input {tiny_folder} --set output={tmp_path} --set collections=items"
        )
        == 0
    )
    for name, query_args in {
        "found": f"--requests {tmp_path}/requests.csv",
        "position": "--page 3 --limit 2",
    }.items():
        assert (
            run(
                f"answer items --store {tmp_path} {query_args} --result {tmp_path}/{name}"
            )
            == 0
        )
    assert collect_sorted_tuples(
        spark.read.parquet(f"{tmp_path}/found").select("found")
    ) == [(False,), (True,)]
    assert collect_sorted_tuples(
        spark.read.parquet(f"{tmp_path}/position").select("position")
    ) == [(5,), (6,)]
    assert run(f"answer items --store {tmp_path} --changed-since 2024-01-01") == 2


def test_carry_orders_ingests_json_files_into_new_staging_area(tmp_path):
    (tmp_path / "1.json").write_text(json.dumps(order()))
    assert (
        run(
            f"carry-orders --inbox {tmp_path} --json-files --staging {tmp_path}/staging --output {tmp_path}/out"
        )
        == 0
    )
    assert (tmp_path / "out" / "SOH1.txt").read_text().startswith("0001\t42\t\tC1\t3\t")


def test_batch_and_streaming_order_pipelines_write_identical_files(
    spark, tiny_folder, tmp_path
):
    input_args = f"--inbox {tiny_folder}/orders_received.parquet --earlier-sets {tiny_folder}/staged_orders.parquet"
    assert (
        run(
            f"carry-orders {input_args} --staging {tmp_path}/staging --output {tmp_path}/batch"
        )
        == 0
    )
    path_args = (
        f"--input {tiny_folder} --state {tmp_path}/state --output {tmp_path}/streamed"
    )
    assert (
        run(f"stream intake {path_args} --once")
        == run(f"stream export {path_args} --once")
        == 0
    )
    batch_files, stream_files = (
        {path.name: path.read_bytes() for path in (tmp_path / name).iterdir()}
        for name in ("batch", "streamed")
    )
    assert stream_files == batch_files != {}


@pytest.mark.parametrize(
    "stream",
    [
        "intake-monitor",
        "resubmissions",
        "order-totals",
        "voucher-balances",
        "receipt-matches",
    ],
)
def test_stateful_stream_processes_available_data_and_stops(
    spark, tiny_folder, tmp_path, stream
):
    with settings(spark, {"spark.sql.shuffle.partitions": "2"}):
        assert (
            run(f"stream {stream} --input {tiny_folder} --state {tmp_path} --once") == 0
        )
    assert len(list(tmp_path.glob("*/batch-00000001"))) == 1


def test_publish_payables_gzips_output_unless_compression_is_disabled(
    tiny_folder, tmp_path
):
    base_command = f"publish-payables --input {tiny_folder} --feeds purchase_orders --output {tmp_path}"
    assert (
        run(f"{base_command}/packed")
        == run(f"{base_command}/plain --compression none")
        == 0
    )
    gzip_dir, plain_dir = (
        tmp_path / name / "purchase_orders" for name in ("packed", "plain")
    )
    assert sorted(map(json.dumps, read_gzipped_json_lines(gzip_dir))) == sorted(
        map(json.dumps, read_json_lines(plain_dir))
    )
    sizes = [
        sum(path.stat().st_size for path in folder.glob("part-*"))
        for folder in (gzip_dir, plain_dir)
    ]
    assert 0 < 5 * sizes[0] < sizes[1]
