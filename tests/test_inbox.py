"""Tests for the request file data source: file discovery, partitioning and incremental listing."""

import json
import os
import time
from datetime import timedelta

import pytest
from pyarrow import fs
from pyspark.sql.functions import spark_partition_id

from ledgerloom.orders.intake import ingest_requests
from ledgerloom.orders.staging import StagingArea
from ledgerloom.sinks.folders import Folder
from ledgerloom.sources import inbox
from ledgerloom.streaming.orders import start_order_intake
from tests.sample_data import collect_sorted_tuples
from tests.sample_orders import order

SETTLE_SECONDS = 0.02


@pytest.fixture(autouse=True)
def short_settling_time(monkeypatch):
    monkeypatch.setattr(inbox, "SETTLING_TIME", timedelta(seconds=SETTLE_SECONDS))


def deliver_files(folder, *file_names):
    folder.mkdir(parents=True, exist_ok=True)
    for name in file_names:
        (folder / name).write_text("" if "empty" in name else json.dumps(order()))
    time.sleep(3 * SETTLE_SECONDS)


class Poller:
    """Simulate a streaming query by reading one micro-batch from the source per poll."""

    def __init__(self, url, settling_seconds=SETTLE_SECONDS):
        source = inbox.RequestFiles(
            {"url": url, "tasks": "4", "settling_seconds": settling_seconds}
        )
        self.reader = source.streamReader(None)
        self.marks = self.reader.initialOffset()
        self.tasks = []

    def poll(self):
        start_offset, self.marks = self.marks, self.reader.latestOffset()
        self.tasks = self.reader.partitions(start_offset, self.marks)
        rows = [
            row
            for partition in self.tasks
            for batch in self.reader.read(partition)
            for row in batch.to_pylist()
        ]
        return sorted("/".join(filter(None, row.values())) for row in rows)


def test_emits_each_file_once_and_skips_listing_unchanged_folder(tmp_path):
    poller = Poller(tmp_path.as_uri())
    deliver_files(tmp_path / "folder.json", "1.json")
    deliver_files(tmp_path, "1.json", "_2.json", ".3.json", "empty.json", "4.part")
    assert poller.poll() == [".3.json", "1.json", "_2.json", "empty.json"]
    assert poller.poll() == poller.tasks == []
    os.utime(tmp_path / "4.part", (0, 0))
    (tmp_path / "4.part").rename(tmp_path / "4.json")
    deliver_files(tmp_path, "0.json")
    assert poller.poll() == ["0.json", "4.json"]


def test_reemits_file_until_settling_time_elapses(tmp_path):
    poller = Poller(tmp_path.as_uri(), settling_seconds=600)
    deliver_files(tmp_path, "1.json")
    assert poller.poll() == poller.poll() == ["1.json"]


def test_lists_only_changed_subfolders_and_fully_reads_moved_in_subfolder(tmp_path):
    root = tmp_path / "inbox"
    poller = Poller(f"{tmp_path.as_uri()}/inbox/*")
    for folder in (tmp_path / "prepared", root / "east", root / "west"):
        deliver_files(folder, f"{folder.name}.json")
    assert poller.poll() == ["east/east.json", "west/west.json"]
    (root / "west").rename(tmp_path / "retired")
    (tmp_path / "prepared").rename(root / "west")
    assert poller.poll() == ["west/prepared.json"]
    assert {partition.value[0] for partition in poller.tasks} == {"west"}
    (root / "west").rename(tmp_path / "cleared")
    assert list(poller.reader.read(poller.tasks[0])) == []
    root.rename(tmp_path / "unmounted")
    with pytest.raises(FileNotFoundError):
        list(poller.reader.read(poller.tasks[0]))


def test_filesystem_without_arrival_times_falls_back_to_full_listing(
    tmp_path, monkeypatch
):
    remote_fs = fs.SubTreeFileSystem(str(tmp_path), fs.LocalFileSystem())
    monkeypatch.setattr(inbox, "open_store", lambda url: (remote_fs, "inbox"))
    poller = Poller("remote://inbox/*")
    for subfolder in ("east", "west"):
        deliver_files(tmp_path / "inbox" / subfolder, "1.json", "notes.txt")
    assert (
        poller.poll() == poller.poll() == ["east/1.json", "west/1.json"]
        and len(poller.tasks) == 2
    )


def test_file_listing_is_balanced_across_partitions(spark, tmp_path):
    deliver_files(tmp_path, *[f"{i}.json" for i in range(400)])
    folder = Folder(spark, str(tmp_path))
    num_tasks = spark.sparkContext.defaultParallelism
    files_df = inbox.list_requests(folder, {}, inbox.current_watermarks(folder)).files
    partition_sizes = [
        count for _, count in files_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 400 and max(partition_sizes) <= 400 / num_tasks + 30


def test_batch_run_commits_watermarks_with_staged_requests(spark, tmp_path):
    root = tmp_path / "in box"
    staging = StagingArea(spark, f"{tmp_path}/staging")
    for subfolder in ("west", "east"):
        deliver_files(root / subfolder, "7.json")
    assert ingest_requests(Folder(spark, f"{root}/*"), staging).count() == 2
    assert collect_sorted_tuples(staging.requests().select("folder")) == [
        (f"file:{root}/east",),
        (f"file:{root}/west",),
    ]
    assert (
        inbox.current_watermarks(Folder(spark, f"{root}/*"))
        in staging.snapshot().values.values()
    )
    assert (
        ingest_requests(Folder(spark, f"{root}/*"), staging).count() == 0
        and staging.snapshot().version == 1
    )


def test_restarted_stream_reads_only_new_files(spark, tmp_path):
    root = tmp_path / "inbox"
    staging = StagingArea(spark, f"{tmp_path}/staging")
    input_row_counts = []
    for subfolder, file_names in [
        ("east", ["5.json", "empty.json", ".6.json"]),
        ("east", ["2.json"]),
        ("west", ["2.json"]),
    ]:
        deliver_files(root / subfolder, *file_names)
        query = start_order_intake(Folder(spark, f"{root}/*"), staging)
        query.awaitTermination()
        input_row_counts.append(
            sum(progress.numInputRows for progress in query.recentProgress)
        )
    assert input_row_counts == [3, 1, 1]
    assert collect_sorted_tuples(
        staging.taken_in().select("import_set_no", "file_name")
    ) == [
        ("1", ".6.json"),
        ("2", "5.json"),
        ("3", "2.json"),
        ("4", "2.json"),
    ]
    assert collect_sorted_tuples(staging.quarantine().select("file_name")) == [
        ("empty.json",)
    ]
