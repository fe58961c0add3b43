"""Full export of the payables feeds."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from ledgerloom.defaults import SOURCE_ID
from ledgerloom.feeds.feed import Feed
from ledgerloom.feeds.payables_feeds import get_payables_feeds
from ledgerloom.operators.joins import union_all
from ledgerloom.parameters import select_names, require_text
from ledgerloom.runtime import run_concurrently, new_work_folder
from ledgerloom.sinks.documents import COMPRESSIONS, write_documents
from ledgerloom.sinks.folders import Folder
from ledgerloom.sources.tables import Source, open_tables


def payables_feed_run(
    spark: SparkSession,
    source: Source,
    *,
    output: str | None = None,
    feeds: Sequence[str] | None = None,
    source_id: str = SOURCE_ID,
    compression: str = "gzip",
) -> DataFrame:
    """Write each payables feed to ``output/<feed>`` and return the document count per feed.

    Each feed's folder is published atomically, so rerunning with the same ``output`` writes only the missing feeds.
    Use a new ``output`` for a fresh export.

    Uncompressed documents are over ten times the size of the source tables, so the JSON Lines files are gzipped unless
    ``compression`` is ``none``.
    """
    selected_feeds, source_id = get_payables_feeds(feeds), require_text(
        source_id, "source id"
    )
    (compression,) = select_names([compression], COMPRESSIONS, "compression")
    tables = open_tables(spark, source)
    output_folder = Folder(spark, output or new_work_folder(spark, "payables"))

    def write_feed(feed: Feed) -> None:
        with (output_folder / feed.name).publish() as folder:
            write_documents(
                feed.documents(feed.build(tables), source_id), folder.uri, compression
            )

    run_concurrently(
        spark,
        write_feed,
        [feed for feed in selected_feeds if not (output_folder / feed.name).exists()],
    )
    return union_all(
        spark.read.text((output_folder / feed.name).uri).agg(
            lit(feed.name).alias("feed"), count("*").alias("documents")
        )
        for feed in selected_feeds
    )
