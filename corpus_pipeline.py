"""Five-stage pipeline that turns raw documents into a training data mix.

Each stage takes the Spark session, the output of the previous stage, and the directory of the corpus tables. All but
the last return the same columns as ``documents``.

Every stage processes the full text without truncation. Null and empty texts pass the filters but are excluded from the
mix, and empty input produces empty output. Rows with duplicate ids are evaluated independently until the second stage
deduplicates them; that stage keeps all rows with a null id. Extra columns pass through unchanged, regardless of name.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, size, struct, when

from ledgerloom.llm.corpus import read_table, temp_column_name, word_count
from ledgerloom.llm.decontamination import drop_contaminated
from ledgerloom.llm.mixing import explode_copies
from ledgerloom.llm.near_duplicates import drop_near_duplicates
from ledgerloom.llm.queries import plan_default_mix, fit_default_toxicity_model
from ledgerloom.llm.secret_scan import mask_secrets, scan_secrets
from ledgerloom.llm.toxicity import drop_toxic
from ledgerloom.parameters import ParameterError
from ledgerloom.runtime import new_work_folder
from ledgerloom.sinks.folders import Folder
from ledgerloom.sources.tables import table_fingerprint

_INPUT_METADATA_KEY = "_input"


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a model trained on the ``labels`` table in ``sf_dir``."""
    return drop_toxic(docs, fit_default_toxicity_model(docs, sf_dir))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest id in each cluster of near-duplicates, linked by 80% similarity on five-word shingles."""
    return drop_near_duplicates(docs)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the text overlaps the ``benchmark`` table in ``sf_dir``."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def redact_secrets(
    spark: SparkSession, docs: DataFrame, sf_dir: str, ledger: str | None = None
) -> DataFrame:
    """Mask all secrets and, if the ``n_chars`` column exists, recompute it for the redacted rows."""
    spans_col = temp_column_name(docs, "secrets")
    masked = mask_secrets(scan_secrets(docs, ledger, name=spans_col), name=spans_col)
    if "n_chars" in docs.columns:
        masked = masked.withColumn(
            "n_chars",
            when(size(spans_col) > 0, length("text")).otherwise(col("n_chars")),
        )
    return masked.drop(spans_col)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents using the default mix, numbering copies from 1 in ``copy`` (``_copy`` on a name collision)."""
    docs_with_size = docs.select(
        "doc_id", "source", word_count().alias("size"), struct("*").alias("row")
    )
    mixed = explode_copies(plan_default_mix(docs_with_size))
    return mixed.select("row.*", col("copy").alias(temp_column_name(docs, "copy")))


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("secrets", redact_secrets),
    ("mixing", mix_sources),
]


def run(
    spark: SparkSession,
    sf_dir: str,
    output: str | None = None,
    ledger: str | None = None,
) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the training mix.

    Each stage is checkpointed as Parquet in a subfolder of ``output`` (by default a new folder in the shared work
    directory), and the next stage reads from that checkpoint. Reusing the ``output`` of an interrupted run skips the
    completed stages, and raises ``ParameterError`` if the input tables have changed. Runs that share a ``ledger`` scan
    each text for secrets only once.
    """
    output_dir = Folder(spark, output or new_work_folder(spark, "corpus"))
    docs, *reference_tables = (
        read_table(spark, sf_dir, name) for name in ("documents", "labels", "benchmark")
    )
    input_fingerprint = " ".join(
        str(table_fingerprint(table)) for table in (docs, *reference_tables)
    )
    for stage_number, (name, stage) in enumerate(STAGES, 1):
        stage_dir = output_dir / f"{stage_number}-{name}"
        if not stage_dir.exists():
            stage_fn = (
                partial(stage, ledger=ledger) if stage is redact_secrets else stage
            )
            with stage_dir.publish() as temp_dir:
                stage_fn(spark, docs, sf_dir).write.parquet(temp_dir.uri)
                temp_dir.write_note(_INPUT_METADATA_KEY, input_fingerprint)
        elif stage_dir.read_note(_INPUT_METADATA_KEY) != input_fingerprint:
            raise ParameterError(
                f"{stage_dir.uri} was made from other tables; give this run an output of its own"
            )
        docs = spark.read.parquet(stage_dir.uri)
    return docs
