"""A batch and streaming data source for order requests that arrive as JSON files.

An inbox is a single folder, or all of its subfolders if the path ends in ``/*``. The source offset holds a watermark
per folder: the time up to which its files have been emitted. Folders unchanged since their watermark are not listed.
A changed folder is sharded across tasks, each of which streams the file names, stats only its own shard, and emits the
files that arrived after the watermark. Arrival time is the file's ctime, which renames update and senders cannot
backdate.

Only mounted file systems provide ctime. On other file systems, each folder is listed by a single task and all of its
files are emitted. Delivery is at-least-once in both cases, and the staging area is responsible for deduplication.
"""

import json
import os
import sys
import time
import zlib
from collections.abc import Iterator
from datetime import timedelta
from itertools import batched
from typing import NamedTuple

import pyarrow as pa
from pyarrow import fs
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, concat_ws, lit, regexp_replace, xxhash64
from pyspark.sql.datasource import (
    DataSource,
    DataSourceReader,
    DataSourceStreamReader,
    InputPartition,
)

from ledgerloom.functions.numbers import parse_digits
from ledgerloom.sinks.folders import Folder
from ledgerloom.sinks.named_files import file_content, open_store

# Pickle this module by value so that the package does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Watermarks lag the current time by this much, to allow for coarse or cached file timestamps and clock skew.
SETTLING_TIME = timedelta(minutes=2)

_ALL_SUBFOLDERS = "/*"
_NAMES_PER_BATCH = 10_000
_SIGN_BIT = -(2**63)

# Watermarks in nanoseconds, keyed by "<inode>/<subfolder>". A replaced folder has a new inode and thus no watermark.
type Marks = dict[str, int]


class Listing(NamedTuple):
    """File rows from the data source, together with the inbox they were listed from.

    Spark's built-in readers skip empty files and names starting with ``_`` or ``.``, but here every ``*.json`` file is
    a request. Senders should therefore write to a file with a different extension and then rename it.
    """

    inbox: Folder
    files: DataFrame

    def requests(self) -> DataFrame:
        """Return the listing with ``folder`` and ``payload_id`` columns added, without reading any files.

        A file is identified by its folder and name. The ID only determines the numbering order: it is the number in a
        name like ``1041.json``, or a negative hash of any other name.
        """
        stem = regexp_replace("file_name", r"\.json\z", "")
        payload_id = coalesce(
            parse_digits(stem).try_cast("bigint"), xxhash64(stem).bitwiseOR(_SIGN_BIT)
        )
        folder = concat_ws("/", lit(self._root().uri), "subfolder")
        return self.files.withColumns({"payload_id": payload_id, "folder": folder})

    def content(self) -> Column:
        """Return a column with the text content of each row's file."""
        return file_content(self._root(), concat_ws("/", "subfolder", "file_name"))

    def _root(self) -> Folder:
        return (
            self.inbox.parent
            if self.inbox.uri.endswith(_ALL_SUBFOLDERS)
            else self.inbox
        )


# A DataFrame with the inbox table's schema, a folder with one request per file, or a listing of such a folder.
type Inbox = DataFrame | Folder | Listing


def current_watermarks(inbox: Folder) -> Marks:
    """Return the watermarks to commit once a listing started after this call has been processed."""
    return _FileLister(_reader_options(inbox)).latestOffset()


def list_requests(inbox: Folder, start: Marks, end: Marks) -> Listing:
    """List the request files that may have arrived between the ``start`` and ``end`` watermarks."""
    inbox.spark.dataSource.register(RequestFiles)
    reader = inbox.spark.read.options(
        **_reader_options(inbox), start=json.dumps(start), end=json.dumps(end)
    )
    return Listing(inbox, reader.format(RequestFiles.name()).load())


def stream_requests(inbox: Folder) -> DataFrame:
    """Return a stream of request files. Spark stores the watermarks as offsets in the query's checkpoint."""
    inbox.spark.dataSource.register(RequestFiles)
    return (
        inbox.spark.readStream.options(**_reader_options(inbox))
        .format(RequestFiles.name())
        .load()
    )


def _reader_options(inbox: Folder) -> dict[str, str]:
    return {
        "url": inbox.url,
        "tasks": str(inbox.spark.sparkContext.defaultParallelism),
        "settling_seconds": str(SETTLING_TIME.total_seconds()),
    }


class _FileLister(DataSourceStreamReader):
    def __init__(self, options: dict[str, str]) -> None:
        self._url = options["url"].removesuffix(_ALL_SUBFOLDERS)
        self._in_subfolders = self._url != options["url"]
        self._tasks = int(options["tasks"])
        self._settling = int(float(options["settling_seconds"]) * 1e9)

    def initialOffset(self) -> dict[str, int]:
        return {}

    def latestOffset(self) -> dict[str, int]:
        filesystem, root = open_store(self._url)
        cutoff_ns = time.time_ns() - self._settling
        watermarks = {}
        for subfolder in (
            _list_names(filesystem, root, fs.FileType.Directory)
            if self._in_subfolders
            else [""]
        ):
            if isinstance(filesystem, fs.LocalFileSystem):
                status = os.stat(f"{root}/{subfolder}")
                watermarks[f"{status.st_ino}/{subfolder}"] = min(
                    status.st_ctime_ns + self._settling, cutoff_ns
                )
            else:
                watermarks[f"/{subfolder}"] = cutoff_ns
        return dict(sorted(watermarks.items()))

    def partitions(
        self, start: dict[str, int], end: dict[str, int]
    ) -> list[InputPartition]:
        changed_folders = [
            folder
            for folder, watermark in end.items()
            if start.get(folder) != watermark
        ]
        num_shards = (
            max(self._tasks // max(len(changed_folders), 1), 1)
            if self._url.startswith("file:")
            else 1
        )
        return [
            InputPartition(
                (folder.partition("/")[2], start.get(folder, -1), shard, num_shards)
            )
            for folder in changed_folders
            for shard in range(num_shards)
        ]

    def read(self, partition: InputPartition | None) -> Iterator[pa.RecordBatch]:
        # Spark passes a single None partition when partitions() returns an empty list.
        for names in (
            batched(self._arrivals(*partition.value), _NAMES_PER_BATCH)
            if partition
            else []
        ):
            subfolder = pa.scalar(partition.value[0] or None, pa.string())
            yield pa.record_batch(
                {"subfolder": pa.repeat(subfolder, len(names)), "file_name": names}
            )

    def _arrivals(
        self, subfolder: str, watermark: int, share: int, num_shards: int
    ) -> Iterator[str]:
        filesystem, root = open_store(self._url)
        path = f"{root}/{subfolder}".removesuffix("/")
        # A subfolder may have been deleted. A missing inbox must raise, or its files would be silently skipped.
        if [info.type for info in filesystem.get_file_info([root, path])] == [
            fs.FileType.Directory,
            fs.FileType.NotFound,
        ]:
            return
        if not isinstance(filesystem, fs.LocalFileSystem):
            yield from (
                name
                for name in _list_names(filesystem, path, fs.FileType.File)
                if name.endswith(".json")
            )
            return
        with os.scandir(path) as entries:
            for entry in entries:
                in_shard = (
                    entry.name.endswith(".json")
                    and zlib.crc32(os.fsencode(entry.name)) % num_shards == share
                )
                if in_shard and _arrived_after(entry, watermark):
                    yield entry.name


class _BatchListingReader(DataSourceReader):
    def __init__(self, options: dict[str, str]) -> None:
        self._lister = _FileLister(options)
        self._marks = json.loads(options["start"]), json.loads(options["end"])

    def partitions(self) -> list[InputPartition]:
        return self._lister.partitions(*self._marks)

    def read(self, partition: InputPartition | None) -> Iterator[pa.RecordBatch]:
        return self._lister.read(partition)


class RequestFiles(DataSource):
    """A data source that lists request files by ``subfolder`` (null for a single-folder inbox) and ``file_name``."""

    @classmethod
    def name(cls) -> str:
        return "order_request_files"

    def schema(self) -> str:
        return "subfolder string, file_name string"

    def reader(self, schema: object) -> DataSourceReader:
        return _BatchListingReader(self.options)

    def streamReader(self, schema: object) -> DataSourceStreamReader:
        return _FileLister(self.options)


def _list_names(store: fs.FileSystem, path: str, kind: fs.FileType) -> list[str]:
    return [
        entry.base_name
        for entry in store.get_file_info(fs.FileSelector(path))
        if entry.type == kind
    ]


def _arrived_after(entry: os.DirEntry, watermark: int) -> bool:
    try:
        return (
            entry.is_file()
            and entry.stat(follow_symlinks=False).st_ctime_ns > watermark
        )
    except FileNotFoundError:
        return False
