"""Build document stores and serve batches of requests from them."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    lit,
    max_by,
    rtrim,
    struct,
)

from ledgerloom.defaults import SOURCE_ID
from ledgerloom.functions.text import external_id
from ledgerloom.operators.joins import union_all
from ledgerloom.operators.ordered import number_rows
from ledgerloom.operators.paging import Page
from ledgerloom.parameters import Moment, select_names, require_text
from ledgerloom.runtime import run_concurrently, new_work_folder
from ledgerloom.serving.collections import COLLECTIONS
from ledgerloom.serving.store import DocumentStore, store_documents
from ledgerloom.sinks.batches import BatchLog
from ledgerloom.sinks.documents import document_to_json
from ledgerloom.sinks.folders import Folder
from ledgerloom.sources.tables import Source, open_tables
from ledgerloom.task_sizes import scale_document_partitions, materialize_documents

LAST_PAGE = "last"

_RESPONSE_COLUMNS = ("document_id", "line_count", "document")


def build_stores(
    spark: SparkSession,
    source: Source,
    folder: str | None = None,
    collections: Sequence[str] | None = None,
    source_id: str = SOURCE_ID,
) -> dict[str, DocumentStore]:
    """Write the named collections (default: all) to ``folder`` or a new work folder, and return the stores by name."""
    names, source_id = select_names(
        collections, COLLECTIONS, "collection"
    ), require_text(source_id, "source id")
    tables, folder = open_tables(spark, source), folder or new_work_folder(
        spark, "document-store"
    )
    run_concurrently(
        spark,
        lambda name: store_documents(tables, name, Folder(spark, folder), source_id),
        names,
    )
    return {name: DocumentStore(spark, folder, name) for name in names}


def resolve_page(
    store: DocumentStore, page_number: int | str | None, limit: int | None
) -> Page:
    """Resolve a page number (or ``last``) and a limit to a ``Page``, using the pagination rules of the store's feed."""
    page_factory = (
        Page.of_items if store.collection.feed.name == "items" else Page.of_payables
    )
    return (
        store.last_page(page_factory(limit=limit).size)
        if page_number == LAST_PAGE
        else page_factory(page_number, limit)
    )


def build_lookup_responses(store: DocumentStore, requests: DataFrame) -> DataFrame:
    """Build rows for ``publish_responses`` that pair each request with its matching document, if any."""
    results = store.lookup(requests)
    request_id = external_id(*results.columns[: results.columns.index("found")])
    return results.select(
        request_id.alias("request"),
        col("found").cast("bigint").alias("position"),
        *_RESPONSE_COLUMNS,
    )


def build_changed_since_response(store: DocumentStore, since: Moment) -> DataFrame:
    """Build rows for ``publish_responses`` that list the documents changed at or after ``since``."""
    return _listed(str(since), store.changed_since(since))


def build_page_response(
    store: DocumentStore, page_number: int | str, limit: int | None = None
) -> DataFrame:
    """Build rows for ``publish_responses`` that list one page of documents."""
    return _listed(
        str(page_number), store.page(resolve_page(store, page_number, limit))
    )


def publish_responses(
    responses: Mapping[str, DataFrame], output: str | None = None
) -> DataFrame:
    """Write responses as the next batch of ``output``, in JSON Lines partitioned by kind, and return their metadata.

    Each row pairs a ``request`` with one of its documents, with a 1-based ``position`` in feed order. A request
    with no documents gets a single row at position 0, so clients can distinguish an empty response from a lost one.
    """
    responses_df = materialize_documents(
        union_all(
            df.select(lit(kind).alias("kind"), "*") for kind, df in responses.items()
        )
    )
    with BatchLog(
        responses_df.sparkSession,
        output or new_work_folder(responses_df.sparkSession, "answers"),
    ).publish() as batch:
        responses_df.select("kind", _response_json_line()).write.partitionBy(
            "kind"
        ).text(batch.uri)
    return responses_df.drop("document")


def _response_json_line() -> Column:
    """Serialize a response row, embedding the stored JSON verbatim to avoid parsing it or dropping null fields."""
    json_prefix = rtrim(document_to_json(struct("request", "position")), lit("}"))
    return concat(
        json_prefix, lit(',"document":'), coalesce("document", lit("null")), lit("}")
    )


def _listed(request_id: str, documents: DataFrame) -> DataFrame:
    with scale_document_partitions(documents):
        numbered_df, row_count = number_rows(documents, ["position"])
    if not row_count:
        numbered_df = union_all(
            [numbered_df, documents.sparkSession.range(1).toDF("position")]
        )
    return numbered_df.select(
        lit(request_id).alias("request"), "position", *_RESPONSE_COLUMNS
    )


def document_store_build(
    spark: SparkSession,
    source: Source,
    *,
    output: str | None = None,
    collections: Sequence[str] | None = None,
    source_id: str = SOURCE_ID,
) -> DataFrame:
    """Build the document stores for serving, and return control totals read back from each store."""
    return union_all(
        store.page(Page(1, store.total or 1)).agg(
            lit(name).alias("collection"),
            count("*").alias("documents"),
            F.sum("line_count").alias("lines"),
            max_by("document_id", "position").alias("last_document"),
        )
        for name, store in build_stores(
            spark, source, output, collections, source_id
        ).items()
    )
