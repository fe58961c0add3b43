"""Test helpers for checking which files and how many rows a job reads."""

from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path

import pytest
from pyspark.sql import SparkSession


@contextmanager
def unreadable(root: Path, *folders: str) -> Iterator[list[Path]]:
    """Temporarily corrupt the existing Parquet files in the matching folders, so any job that opens one fails."""
    originals = {
        path: path.read_bytes()
        for folder in folders
        for path in root.glob(f"{folder}/**/part-*.parquet")
    }
    for path, content in originals.items():
        # Zero-fill the file but keep its size, because a table opened inside the block caches file sizes.
        path.write_bytes(bytes(len(content)))
    try:
        yield list(originals)
    finally:
        for path, content in originals.items():
            path.write_bytes(content)


@contextmanager
def scanned_rows(spark: SparkSession, *tables: str) -> Iterator[Counter]:
    """Count file scan output rows per table, matched by path. Counts are set on exit; write actions are not tracked."""
    df_class = type(spark.range(0))
    executions = []
    row_counts = Counter()

    def track_executions(action):
        return lambda df: executions.append(df._jdf.queryExecution()) or action(df)

    with pytest.MonkeyPatch.context() as patch:
        for name in ("checkpoint", "collect", "toArrow"):
            patch.setattr(df_class, name, track_executions(getattr(df_class, name)))
        yield row_counts
    for scan in (
        scan
        for execution in executions
        for scan in _iter_scan_nodes(execution.executedPlan())
    ):
        paths = scan.relation().location().rootPaths().toString()
        for table in (table for table in tables if f"/{table}" in paths):
            row_counts[table] += scan.metrics().apply("numOutputRows").value()


def _iter_scan_nodes(node) -> Iterator:
    node_type = node.getClass().getSimpleName()
    if node_type == "FileSourceScanExec":
        yield node
    elif node_type == "AdaptiveSparkPlanExec":
        yield from _iter_scan_nodes(node.executedPlan())
    elif node_type.endswith("QueryStageExec"):
        yield from _iter_scan_nodes(node.plan())
    for index in range(node.children().size()):
        yield from _iter_scan_nodes(node.children().apply(index))
