"""Runtime helpers for checkpointing, temporary session settings and concurrent Spark jobs."""

import atexit
import re
import shutil
import tempfile
import threading
import uuid
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from urllib.parse import urlsplit

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_scoped_checkpoints: ContextVar[list[DataFrame] | None] = ContextVar(
    "short_lived_pins", default=None
)
_settings_lock = threading.Lock()
_settings_ref_counts: Counter[tuple[SparkSession, str]] = Counter()
_original_settings: dict[tuple[SparkSession, str], str | None] = {}


def get_shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint folder shared by all executors, setting it on the SparkContext if needed.

    The folder must be configured except in local mode, which falls back to a temporary folder deleted on exit.
    """
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if not folder:
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise RuntimeError(
                f"Set {SHARED_FOLDER_SETTING} to a folder that all executors share"
            )
        folder = tempfile.mkdtemp(prefix="ledgerloom-")
        atexit.register(shutil.rmtree, folder, ignore_errors=True)
    folder = folder.rstrip("/")
    if urlsplit(folder).path not in (sc.getCheckpointDir() or ""):
        sc.setCheckpointDir(folder)
    return folder


def new_work_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared folder, for jobs without an explicit output location."""
    return f"{get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def pin(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to the shared folder, so its partitioning and row order survive executor loss."""
    get_shared_folder(df.sparkSession)
    checkpointed_df = df.checkpoint()
    if (checkpoints := _scoped_checkpoints.get()) is not None:
        checkpoints.append(checkpointed_df)
    return checkpointed_df


@contextmanager
def short_lived_pins() -> Iterator[None]:
    """On exit, delete the checkpoints that ``pin`` created in the block, regardless of Spark's cleanup settings."""
    checkpoints: list[DataFrame] = []
    token = _scoped_checkpoints.set(checkpoints)
    try:
        yield
    finally:
        _scoped_checkpoints.reset(token)
        for df in checkpoints:
            spark, checkpoint_file = (
                df.sparkSession,
                df._jdf.queryExecution().analyzed().rdd().getCheckpointFile(),
            )
            path = spark._jvm.org.apache.hadoop.fs.Path(checkpoint_file.get())
            path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


@contextmanager
def session_settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session settings. Each is reference-counted and restored when its last user exits."""
    with _settings_lock:
        for name, value in values.items():
            _original_settings.setdefault((spark, name), spark.conf.get(name, None))
            _settings_ref_counts[spark, name] += 1
            spark.conf.set(name, value)
    try:
        yield
    finally:
        with _settings_lock:
            _settings_ref_counts.subtract((spark, name) for name in values)
            for name in (
                name for name in values if not _settings_ref_counts[spark, name]
            ):
                del _settings_ref_counts[spark, name]
                if (original_value := _original_settings.pop((spark, name))) is None:
                    spark.conf.unset(name)
                else:
                    spark.conf.set(name, original_value)


def run_concurrently[Item, Result](
    spark: SparkSession, job: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run one independent Spark job per item concurrently, and return the results in input order.

    A failure is raised only after the other jobs have finished, so their work is not lost.
    """
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(job), item)
            for item in items
        ]
    return [future.result() for future in futures]
