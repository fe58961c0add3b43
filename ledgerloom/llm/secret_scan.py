"""Incremental secret scanning across all versions of a corpus, with a ledger to skip content a rule already scanned.

A *blob* is a distinct text, identified by its SHA-256. The ledger is a folder of batches that records which rule
versions each blob was scanned with and the offsets of their matches. It never stores the secrets themselves. Only
built-in Spark functions are used.
"""

import hashlib
from collections.abc import Sequence
from dataclasses import astuple, dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_distinct,
    array_except,
    array_position,
    col,
    collect_list,
    concat,
    flatten,
    lit,
    size,
    sort_array,
    transform,
    when,
)

from ledgerloom.functions.columns import null_to_empty_array, record
from ledgerloom.llm.corpus import (
    attach_texts,
    content_digest,
    whole_text,
    join_by_digest,
)
from ledgerloom.llm.scratch import scratch_tables
from ledgerloom.llm.spans import find_matches, mask_spans
from ledgerloom.operators.joins import broadcast_if_small
from ledgerloom.runtime import new_work_folder
from ledgerloom.sinks.batches import BatchLog

LEDGER_SCHEMA = "digest binary, rules array<string>, findings array<struct<rule: string, start: int, end: int>>"
_SPAN_BYTES = 56


@dataclass(frozen=True)
class Rule:
    """Detection rule for one type of secret.

    Only texts containing the substring ``clue`` are searched. A ``pattern`` match is reported if the ``confirm`` regex
    also matches within it.
    """

    kind: str
    pattern: str
    confirm: str = ""
    clue: str = ""

    @property
    def version(self) -> str:
        """Fingerprint of all the rule's fields, so that editing a rule triggers a rescan for that rule only."""
        return f"{self.kind}@{hashlib.sha256(repr(astuple(self)).encode()).hexdigest()[:16]}"


GENERIC_RULES = (
    Rule(
        "assign",
        r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*+[:=]\x20*+["']?[A-Za-z0-9+/_.=-]+""",
        confirm=r"""^[^:=]++[:=][\x20"']*+.{8}""",
    ),
    Rule("access", "AKIA[A-Z0-9]{12,}", clue="AKIA"),
    Rule("hex", "[0-9a-f]{32,}"),
)
FORMAT_RULES = (
    Rule(
        "private_key",
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----(?:[^-]++|-(?!----))*+-----END [A-Z ]{0,20}PRIVATE KEY-----",
        clue="PRIVATE KEY",
    ),
    Rule(
        "web_token", r"(?<![\w-])eyJ[\w-]{8,}+\.eyJ[\w-]{8,}+\.[\w-]{8,}+", clue=".eyJ"
    ),
    Rule(
        "service_token",
        r"(?<![\w-])(?:gh[opsur]_[A-Za-z0-9]{36,}|xox[abprs]-[A-Za-z0-9-]{10,})",
    ),
    Rule("url_login", r"(?<=://)[^\s/:@]++:[^\s/@]++(?=@)", clue="://"),
)
RULES = GENERIC_RULES + FORMAT_RULES


def scan_secrets(
    versions_df: DataFrame,
    ledger: str | None = None,
    rules: Sequence[Rule] = RULES,
    name: str = "secrets",
) -> DataFrame:
    """Add a column ``name`` of secret spans (``start``, ``end``, ``kind``), sorted by start offset, then by rule.

    ``versions_df`` has one row per path and revision, with a ``text`` column and any other columns. The (blob, rule
    version) pairs missing from the ledger are scanned and appended atomically as one batch. Findings for the given
    rules are then joined back to every row with that text; null or empty text has none. If ``ledger`` is omitted, a new
    one is created in the shared folder. Concurrent runs may store the same finding, which is deduplicated on read.
    """
    spark = versions_df.sparkSession
    rules = list(dict.fromkeys(rules))
    batch_log = BatchLog(spark, ledger or new_work_folder(spark, "secret-ledger"))
    with scratch_tables(spark) as save:
        pending_df = save(
            _find_pending_scans(versions_df, batch_log.read(LEDGER_SCHEMA), rules)
        )
        if not pending_df.isEmpty():
            findings = concat(*[_find_rule_matches(rule) for rule in rules]).alias(
                "findings"
            )
            batch_log.append(
                attach_texts(pending_df, versions_df, whole_text()).select(
                    "digest", "rules", findings
                )
            )
    findings_df = _current_findings(batch_log.read(LEDGER_SCHEMA), rules).toDF(
        "digest", name
    )
    # Most blobs have no secrets, so the findings can usually be broadcast, which avoids shuffling the texts again.
    findings_df = broadcast_if_small(findings_df, _SPAN_BYTES * (size(name) + 1))
    return join_by_digest(versions_df, whole_text(), findings_df).withColumn(
        name, null_to_empty_array(name)
    )


def mask_secrets(
    scanned_df: DataFrame, mask: str = "[REDACTED]", name: str = "secrets"
) -> DataFrame:
    """Redact the spans added by ``scan_secrets``. Texts without spans, including nulls, are unchanged."""
    masked = mask_spans(whole_text(), col(name), mask)
    return scanned_df.withColumn(
        "text", when(size(name) > 0, masked).otherwise(col("text"))
    )


def _find_pending_scans(
    versions_df: DataFrame, ledger: DataFrame, rules: Sequence[Rule]
) -> DataFrame:
    """Return each blob with the ``rules`` not yet run on it. A blob has one ledger row per run that scanned it."""
    blobs_df = versions_df.select(
        content_digest(whole_text()).alias("digest")
    ).distinct()
    scanned_df = ledger.groupBy("digest").agg(
        flatten(collect_list("rules")).alias("seen")
    )
    pending_rules = array_except(
        lit([rule.version for rule in rules]), null_to_empty_array("seen")
    )
    return (
        blobs_df.join(scanned_df, "digest", "left")
        .select("digest", pending_rules.alias("rules"))
        .filter(size("rules") > 0)
    )


def _find_rule_matches(rule: Rule) -> Column:
    matches = find_matches(col("text"), rule.pattern, rule.clue)
    confirmed = F.filter(matches, lambda match: match["value"].rlike(rule.confirm))
    version = lit(rule.version)
    spans = transform(
        confirmed,
        lambda match: record(rule=version, start=match["start"], end=match["end"]),
    )
    return null_to_empty_array(when(array_contains("rules", version), spans))


def _current_findings(ledger: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return the deduplicated spans of each blob with findings, excluding those from outdated rule versions."""
    rule_versions = lit([rule.version for rule in rules])
    kinds = lit([rule.kind for rule in rules])
    indexed_spans = transform(
        array_distinct(flatten(collect_list("findings"))),
        lambda span: record(
            start=span["start"],
            place=array_position(rule_versions, span["rule"]),
            end=span["end"],
        ),
    )
    secrets = transform(
        sort_array(F.filter(indexed_spans, lambda span: span["place"] > 0)),
        lambda span: record(
            start=span["start"], end=span["end"], kind=kinds[span["place"] - 1]
        ),
    )
    return ledger.filter(size("findings") > 0).groupBy("digest").agg(secrets)
