"""A feed materialized as JSON documents, laid out so that each request scans little more than the rows it returns.

Each version of the store consists of three Parquet tables:

- ``documents``, numbered by ``position`` in feed order and split into equal-sized partitions (``part``) with small row
  groups. A page is a range of positions, so its partition can be computed directly and the scan skips to its block,
  a position range the size of the largest page. Old documents can also change, so each block is sorted by change time.
  This clusters its recent changes in one row group and lets changed-since requests skip the others.
- ``keys``, an index from lookup key to position, partitioned into hash buckets. Bloom filters on keys and positions let
  the scan skip row groups that contain none of the requested values.
- ``bounds``, with the latest change time and the last sort key of each partition.

Readers load the partition paths they need directly, so other partitions are never listed.
"""

import json
import math
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    asc,
    col,
    explode,
    from_json,
    lit,
    max_by,
    min_by,
    pmod,
    posexplode,
    struct,
    to_json,
    xxhash64,
)
from pyspark.sql.types import StructType

from ledgerloom.defaults import SOURCE_ID
from ledgerloom.functions.columns import ColumnOrName, record
from ledgerloom.functions.dates import timestamp_literal
from ledgerloom.functions.text import external_id
from ledgerloom.operators.filters import changed_since
from ledgerloom.operators.paging import (
    LARGEST_PAYABLES_PAGE,
    Page,
    pagination_columns,
    page_count,
)
from ledgerloom.operators.pruning import KeyFilter, bloom_filter_options
from ledgerloom.operators.skew import salted_join
from ledgerloom.parameters import Moment, ParameterError
from ledgerloom.runtime import pin, run_concurrently
from ledgerloom.serving.collections import COLLECTIONS, Collection
from ledgerloom.sinks.batches import BatchLog, read_parquet
from ledgerloom.sinks.documents import document_to_json
from ledgerloom.sinks.folders import Folder
from ledgerloom.sources.tables import ErpTables
from ledgerloom.task_sizes import scale_document_partitions

DOCUMENTS_PER_GROUP = 100
KEYS_PER_GROUP = 1_000

_LAYOUT_NOTE = "_layout"
_NO_DOCUMENT = 0
_CURSOR_FORMAT = {
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "mode": "FAILFAST",
}
# The document column is never filtered on, and its min/max statistics would bloat the Parquet footers.
_PLAIN_TEXT = {
    "parquet.enable.dictionary#document": "false",
    "parquet.column.statistics.enabled#document": "false",
}


def store_documents(
    tables: ErpTables,
    name: str,
    folder: Folder,
    source_id: str = SOURCE_ID,
    part_rows: int | None = None,
) -> None:
    """Build all documents of a collection and publish them as the next version of its store in ``folder``.

    By default, the partition size is a multiple of the largest page size and grows with the square root of the document
    count. This keeps both the size and the number of partitions moderate.
    """
    collection = COLLECTIONS[name]
    envelope = collection.feed.envelope(tables, Page(1, 1))
    with scale_document_partitions(envelope):
        total = envelope.first().total
        part_rows = part_rows or LARGEST_PAYABLES_PAGE * (
            1 + math.isqrt(total) // 1_000
        )
        df = _to_stored_rows(
            collection, collection.feed.build_pages(tables, part_rows), source_id
        )
    num_partitions = max(math.ceil(total / part_rows), 1)
    schema = df.drop("part").schema
    with scale_document_partitions(df), BatchLog(
        folder.spark, (folder / name).uri
    ).publish() as version:
        options = (
            bloom_filter_options("position", rows_per_group=DOCUMENTS_PER_GROUP)
            | _PLAIN_TEXT
        )
        sort_columns = [
            page_count(col("position"), LARGEST_PAYABLES_PAGE),
            "changed_at",
            "position",
        ]
        _write_folders(
            df, version / "documents", "part", num_partitions, sort_columns, options
        )
        documents = folder.spark.read.schema(df.schema).parquet(
            (version / "documents").uri
        )

        def write_keys() -> None:
            keys = documents.select(explode("keys").alias("key"), "position")
            if collection.lookup.dead_keys is not None:
                keys = keys.union(
                    collection.lookup.dead_keys(tables).withColumn(
                        "position", lit(_NO_DOCUMENT)
                    )
                )
            first_positions = (
                keys.dropna().groupBy("key").agg(F.min("position").alias("position"))
            )
            index = first_positions.withColumn("bucket", _hash_bucket(num_partitions))
            options = bloom_filter_options("key", rows_per_group=KEYS_PER_GROUP)
            _write_folders(
                index, version / "keys", "bucket", num_partitions, ["key"], options
            )

        def write_bounds() -> None:
            aggs = F.max("changed_at").alias("changed_at"), max_by(
                "sort_key", "position"
            ).alias("sort_key")
            documents.groupBy("part").agg(*aggs).write.parquet((version / "bounds").uri)

        run_concurrently(folder.spark, lambda step: step(), [write_keys, write_bounds])
        layout = {
            "total": total,
            "part_rows": part_rows,
            "buckets": num_partitions,
            "schema": schema.jsonValue(),
        }
        version.write_note(_LAYOUT_NOTE, json.dumps(layout))


def _to_stored_rows(
    collection: Collection, pages_df: DataFrame, source_id: str
) -> DataFrame:
    changed_at = array_max(array(*collection.change_times).cast("array<timestamp_ntz>"))
    return pages_df.select(
        "position",
        external_id(*collection.id_columns).alias("document_id"),
        (F.size(collection.lines) if collection.lines else lit(None))
        .cast("bigint")
        .alias("line_count"),
        changed_at.alias("changed_at"),
        # Spark pushes date predicates down to Parquet, but not timestamp_ntz predicates.
        changed_at.cast("date").alias("changed_on"),
        struct(*collection.feed.order).alias("sort_key"),
        collection.lookup.document_keys().alias("keys"),
        document_to_json(collection.feed.document(source_id)).alias("document"),
        col("page").cast("int").alias("part"),
    )


def _hash_bucket(buckets: int) -> Column:
    return pmod(xxhash64("key"), lit(buckets)).cast("int")


def _write_folders(
    rows: DataFrame,
    target: Folder,
    by: str,
    count: int,
    order: list[ColumnOrName],
    options: dict[str, str],
) -> None:
    """Write one sorted file for each of ``count`` consecutive values of partition column ``by``, one task per file."""
    sorted_df = rows.repartitionById(count, by).sortWithinPartitions(by, *order)
    sorted_df.write.options(**options).partitionBy(by).parquet(target.uri)


class DocumentStore:
    """A snapshot of a stored collection's latest version. It needs no source tables and is unaffected by new versions.

    Every result has the columns ``position``, ``document_id``, ``line_count``, ``changed_at``, ``cursor`` and the JSON
    ``document``.
    """

    def __init__(self, spark: SparkSession, folder: str, name: str) -> None:
        self.collection = COLLECTIONS[name]
        self._spark = spark
        self._version = BatchLog(spark, f"{folder}/{name}").latest()
        layout = json.loads(self._version.read_note(_LAYOUT_NOTE))
        self.total: int = layout["total"]
        self._part_rows = layout["part_rows"]
        self._buckets = layout["buckets"]
        self._schema = StructType.fromJson(layout["schema"])

    def lookup(self, requests: DataFrame) -> DataFrame:
        """Return each distinct request with a ``found`` flag and its document. Accepts any number of requests."""
        lookup = self.collection.lookup
        deduped = pin(requests.to(StructType.fromDDL(lookup.request_schema)).distinct())
        request = struct(*deduped.columns).alias("request")
        probes = deduped.select(
            request, posexplode(lookup.request_keys()).alias("choice", "key")
        )
        index = KeyFilter(probes.select("key")).apply(
            self._keys(_values(probes, _hash_bucket(self._buckets))), "key"
        )
        hits = (
            probes.join(index, "key")
            .groupBy("request")
            .agg(min_by("position", "choice").alias("position"))
        )
        hits = pin(hits.filter(col("position") != _NO_DOCUMENT))
        candidates = self._documents(
            _values(hits, page_count(col("position"), self._part_rows))
        )
        documents = KeyFilter(hits.select("position")).apply(candidates, "position")
        matched = salted_join(hits, documents, ["position"], ["request"])
        unmatched = deduped.select(request).join(hits, "request", "left_anti")
        results = matched.unionByName(unmatched, allowMissingColumns=True)
        return results.select(
            "request.*",
            col("position").isNotNull().alias("found"),
            *_response_columns(),
        )

    def changed_since(self, since: Moment) -> DataFrame:
        """Return the full documents changed at or after ``since``, pruning partitions with no such changes."""
        if not self.collection.change_times:
            raise ParameterError(
                f"The documents of {self.collection.feed.name} have no change time"
            )
        partition_ids = _values(
            changed_since(self._bounds(), since, "changed_at"), col("part")
        )
        recent = self._documents(partition_ids).filter(
            col("changed_on") >= timestamp_literal(since).cast("date")
        )
        return changed_since(recent, since, "changed_at").select(*_response_columns())

    def last_page(self, size: int) -> Page:
        """Return the last page of the feed for the given page size."""
        return Page(max(math.ceil(self.total / size), 1), size)

    def page(self, page: Page) -> DataFrame:
        """Return one page with its pagination columns. The cost is independent of the page offset."""
        envelope = pagination_columns(
            lit(self.total).cast("bigint"), page.number, page.size
        )
        return self._run(page.offset + 1, page.size).withColumns(envelope)

    def page_after(self, cursor: str, size: int) -> DataFrame:
        """Return the page of documents after ``cursor``, which may come from this version or an earlier one.

        Page numbers shift as documents are added or removed. Cursor pagination neither skips nor repeats documents.
        """
        row_key = col("sort_key")
        cursor_key = from_json(
            lit(cursor), self._schema["sort_key"].dataType, _CURSOR_FORMAT
        )
        order = self.collection.feed.order

        def build_comparison_key(asc_key: Column, desc_key: Column) -> Column:
            return record(
                **{
                    name: (asc_key if order[name] is asc else desc_key)[name]
                    for name in order
                }
            )

        is_after = build_comparison_key(row_key, cursor_key) > build_comparison_key(
            cursor_key, row_key
        )
        part = self._bounds().filter(is_after).agg(F.min("part")).first()[0]
        start = (
            self._documents([part]).filter(is_after).agg(F.min("position")).first()[0]
            if part
            else self.total + 1
        )
        return self._run(start, size)

    def _run(self, first: int, size: int) -> DataFrame:
        last = min(first + size - 1, self.total)
        first_part, last_part = (
            (position - 1) // self._part_rows + 1 for position in (first, last)
        )
        partition_ids = range(first_part, last_part + 1) if first <= last else []
        return (
            self._documents(partition_ids)
            .filter(col("position").between(first, last))
            .select(*_response_columns())
        )

    def _documents(self, parts: Iterable[int]) -> DataFrame:
        return read_parquet(
            self._spark,
            self._schema,
            [f"{self._version.uri}/documents/part={part}" for part in parts],
        )

    def _keys(self, buckets: Iterable[int]) -> DataFrame:
        folder = self._version / "keys"
        names = filter(folder.holds, (f"bucket={bucket}" for bucket in buckets))
        return read_parquet(
            self._spark,
            "key string, position bigint",
            [f"{folder.uri}/{name}" for name in names],
        )

    def _bounds(self) -> DataFrame:
        schema = StructType([self._schema["changed_at"], self._schema["sort_key"]]).add(
            "part", "integer"
        )
        return read_parquet(self._spark, schema, [f"{self._version.uri}/bounds"])


def _values(rows: DataFrame, partition_id: Column) -> list[int]:
    """Collect the distinct partition or bucket IDs. A store has few enough of them to collect on the driver."""
    return [row[0] for row in rows.select(partition_id).distinct().collect()]


def _response_columns() -> list[ColumnOrName]:
    cursor = to_json("sort_key", _CURSOR_FORMAT).alias("cursor")
    return ["position", "document_id", "line_count", "changed_at", cursor, "document"]
