"""Tests for atomic batch publishing, upserts and the shared checkpoint directory."""

import tempfile
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import lit

from ledgerloom.runtime import pin, get_shared_folder
from ledgerloom.sinks.batches import BatchLog
from ledgerloom.sinks.keyed_table import KeyedTable
from tests.sample_data import collect_sorted_tuples


def test_batch_is_not_visible_until_committed(spark, tmp_path):
    log = BatchLog(spark, str(tmp_path))
    with log.publish() as batch:
        spark.range(3).write.parquet(batch.uri)
        assert log.numbers() == []
    with pytest.raises(KeyboardInterrupt), log.publish() as batch:
        spark.range(5).write.parquet(batch.uri)
        raise KeyboardInterrupt
    assert log.read("id bigint").count() == 3
    assert [path.name for path in tmp_path.iterdir()] == ["batch-00000001"]


def test_concurrent_writer_that_commits_last_fails(spark, tmp_path):
    log = BatchLog(spark, str(tmp_path))
    with pytest.raises(FileExistsError), log.publish() as batch:
        spark.range(5).write.parquet(batch.uri)
        log.append(spark.range(2))
    assert log.read("id bigint").count() == 2


def test_upserts_replace_by_key_across_compactions(spark, tmp_path):
    table = KeyedTable(
        spark, str(tmp_path), "id bigint, version int", ["id"], most_changes=3
    )
    expected = {}
    assert table.read().count() == 0
    for version in range(11):
        snapshot_df = table.read()
        expected_snapshot = sorted(expected.items())
        ids = range(version % 4, 12, version % 3 + 1)
        table.upsert(
            spark.range(ids.start, ids.stop, ids.step).withColumn(
                "version", lit(version)
            )
        )
        expected |= dict.fromkeys(ids, version)
        assert collect_sorted_tuples(table.read()) == sorted(expected.items())
        assert collect_sorted_tuples(snapshot_df) == expected_snapshot
        assert len({path.split("/")[-2] for path in table.read().inputFiles()}) <= 4


def test_upsert_is_applied_once_per_batch_number(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), "id bigint", ["id"])
    table.upsert(spark.range(1), number=1)
    table.upsert(spark.range(5), number=1)
    assert table.read().count() == 1


def test_checkpointed_dataframe_is_computed_once(spark):
    rows_processed = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_processed.add(len(batch))
            yield batch

    checkpointed_df = pin(spark.range(100).mapInArrow(count_rows, "id bigint"))
    assert (checkpointed_df.count(), checkpointed_df.count(), rows_processed.value) == (
        100,
        100,
        100,
    )


def test_checkpoint_dir_is_taken_from_session_conf():
    checkpoint_dirs = ["file:/elsewhere/1"]
    context = SimpleNamespace(
        getCheckpointDir=lambda: checkpoint_dirs[-1],
        setCheckpointDir=checkpoint_dirs.append,
    )
    session = SimpleNamespace(
        conf={"spark.checkpoint.dir": "hdfs://cluster/shared/"}, sparkContext=context
    )
    assert (
        get_shared_folder(session)
        == get_shared_folder(session)
        == "hdfs://cluster/shared"
    )
    assert checkpoint_dirs[1:] == ["hdfs://cluster/shared"]


def test_local_session_defaults_to_temp_checkpoint_dir(tmp_path, monkeypatch):
    monkeypatch.setattr(tempfile, "tempdir", str(tmp_path))
    checkpoint_dirs = [None]
    context = SimpleNamespace(
        master="local[2]",
        getCheckpointDir=lambda: checkpoint_dirs[-1],
        setCheckpointDir=checkpoint_dirs.append,
    )
    session = SimpleNamespace(conf={}, sparkContext=context)
    assert (
        {get_shared_folder(session), get_shared_folder(session)}
        == set(map(str, tmp_path.iterdir()))
        == set(checkpoint_dirs[1:])
    )


def test_cluster_session_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(conf={}, sparkContext=context))
