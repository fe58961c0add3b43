"""Write documents as JSON Lines, preserving null fields."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import to_json

from ledgerloom.functions.dates import ISO_PATTERN
from ledgerloom.runtime import new_work_folder
from ledgerloom.sinks.batches import BatchLog
from ledgerloom.task_sizes import scale_document_partitions

COMPRESSIONS = ("gzip", "none")

_JSON_OPTIONS = {"ignoreNullFields": "false", "timestampNTZFormat": ISO_PATTERN}
# Field names make up most of a document, so the fastest level already achieves nearly the best compression ratio.
_FAST_GZIP_OPTIONS = {"zlib.compress.level": "BEST_SPEED"}


def document_to_json(document: Column) -> Column:
    """Serialize a struct column to JSON in the same format as ``write_documents``."""
    return to_json(document, _JSON_OPTIONS)


def write_documents(
    documents: DataFrame, path: str, compression: str | None = None
) -> None:
    """Write one JSON object per row to a new folder. ``compression`` defaults to the session configuration."""
    options = _JSON_OPTIONS | (_FAST_GZIP_OPTIONS if compression == "gzip" else {})
    with scale_document_partitions(documents):
        documents.write.options(**options).json(path, compression=compression)


def publish_documents(
    documents: DataFrame, name: str, output: str | None = None
) -> None:
    """Publish the documents as the next batch in ``output``, by default a new work folder named after ``name``."""
    spark = documents.sparkSession
    with BatchLog(spark, output or new_work_folder(spark, name)).publish() as batch:
        write_documents(documents, batch.uri)
