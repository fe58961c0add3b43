"""Test secret and PII detection against Python's re module. All credentials and personal data here are fake."""

import hashlib
import random
import re

from pyspark.sql import functions as F
from pyspark.sql.functions import size

from ledgerloom.llm import queries
from ledgerloom.llm.personal_data import find_personal_data, mask_personal_data
from ledgerloom.llm.secret_scan import (
    GENERIC_RULES,
    LEDGER_SCHEMA,
    Rule,
    mask_secrets,
    scan_secrets,
)
from ledgerloom.sinks.batches import BatchLog
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    assert_extra_columns_preserved,
    make_documents_df,
    get_executed_plan,
    random_fragment_texts,
)
from tests.sample_data import read_table


def extract_digits(match):
    return [int(digit) for digit in re.findall("[0-9]", match[0])]


def is_luhn_valid(digits):
    return (
        sum(digits[::-2]) + sum(sum(divmod(2 * digit, 10)) for digit in digits[-2::-2])
    ) % 10 == 0


SECRET_PATTERNS = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        lambda match: len(match[2]) >= 8,
    ),
    "access": ("AKIA[A-Z0-9]+", lambda match: len(match[0]) >= 16),
    "hex": ("[0-9a-f]+", lambda match: len(match[0]) >= 32),
}
PII_PATTERNS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda match: True),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda match: max(map(int, match[0].split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([\x20-]?[0-9])+",
        lambda match: 12 <= len(extract_digits(match)) <= 19
        and is_luhn_valid(extract_digits(match)),
    ),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda match: 9 <= len(extract_digits(match)) <= 15,
    ),
}


def reference_spans(text, patterns):
    spans = [
        (match.start(), priority, match.end(), kind)
        for priority, (kind, (pattern, is_valid)) in enumerate(patterns.items())
        for match in re.finditer(pattern, text or "")
        if is_valid(match)
    ]
    return [(start, end, kind) for start, _, end, kind in sorted(spans)]


def assert_report_matches(report_df, data_dir, patterns):
    texts = {row["doc_id"]: row["text"] for row in read_table(data_dir, "documents")}
    rows = report_df.collect()
    assert sorted(row.doc_id for row in rows) == sorted(texts) and any(
        row.spans for row in rows
    )
    for row in rows:
        spans = [
            f"{kind}:{start}:{end}"
            for start, end, kind in reference_spans(texts[row.doc_id], patterns)
        ]
        assert row.base_sha256 == hashlib.sha256(",".join(spans).encode()).hexdigest()
        assert [row[f"n_{kind}"] for kind in patterns] == [
            sum(span.startswith(kind) for span in spans) for kind in patterns
        ]
        assert set(spans) <= set(row.spans.split(","))


def test_reports_match_python_reference(spark, small_folder):
    assert_report_matches(
        queries.secret_findings(spark, small_folder), small_folder, SECRET_PATTERNS
    )
    assert_report_matches(
        queries.personal_data_findings(spark, small_folder), small_folder, PII_PATTERNS
    )


def test_detects_secrets_in_fuzzed_and_edge_case_texts(spark):
    fragments = [
        "token",
        "PassWord",
        "api_key",
        "ſecret",
        "=",
        " : ",
        '"',
        "'",
        " ",
        "\n",
        "\U0001f600",
        "abc",
        "AKIA",
    ]
    fragments += ["1234567", "ABCDEFGH012", "0123456789abcdef", "token=", "secret='"]
    rows = [
        *enumerate(random_fragment_texts(random.Random(1), fragments, 3_000)),
        *EDGE_CASE_ROWS,
    ]
    results = scan_secrets(
        make_documents_df(spark, rows), rules=GENERIC_RULES
    ).collect()
    assert (
        len(results) == len(rows)
        and {span.kind for row in results for span in row.secrets}
        == SECRET_PATTERNS.keys()
    )
    assert all(
        [tuple(span) for span in row.secrets]
        == reference_spans(row.text, SECRET_PATTERNS)
        for row in results
    )
    assert_extra_columns_preserved(results)


def test_detects_pii_in_fuzzed_and_edge_case_texts(spark):
    fragments = [
        "a",
        "_d",
        "@",
        "b.c",
        "@e.f",
        ".",
        "1.2",
        ".255",
        ".256",
        "0000000000007",
        " ",
        "-",
        "\U0001f600",
    ]
    fragments += ["4111 1111", "11111111", "+1", " (555) ", "010-0199", "4242"]
    rows = [
        *enumerate(random_fragment_texts(random.Random(2), fragments, 5_000)),
        *EDGE_CASE_ROWS,
    ]
    pii_df = find_personal_data(make_documents_df(spark, rows))
    results = pii_df.collect()
    assert len(results) == len(rows)
    assert {
        span.kind for row in results for span in row.personal_data
    } >= PII_PATTERNS.keys()
    for row in results:
        assert [
            span[:3] for span in row.personal_data if span.kind != "ssn"
        ] == reference_spans(row.text, PII_PATTERNS)
    assert_extra_columns_preserved(results)
    assert not re.search("Python|Arrow|Pandas|Exchange", get_executed_plan(pii_df))


def test_long_runs_and_many_spans_do_not_overflow_or_hang(spark):
    texts = [
        "7" * 300_000,
        "7 " * 200_000,
        "a" * 300_000 + "@",
        "x@" + "y." * 100_000 + "z",
        "é a@b.c " * 20_000,
    ]
    masked_df = mask_personal_data(
        find_personal_data(make_documents_df(spark, enumerate(texts))), "#"
    ).orderBy("doc_id")
    assert [row.text for row in masked_df.collect()] == [
        *texts[:3],
        "#",
        "é # " * 20_000,
    ]


def test_validates_checksums_and_adjusts_score_by_context(spark):
    cases = {
        "4111 1111 1111 1111": [("card", 0.6)],
        "my Visa is 4111 1111 1111 1111": [("card", 0.9)],
        "4111 1111 1111 1111 is the tracking code": [("card", 0.3)],
        "my Visa is 4111 1111 1111 1112": [],
        "GB82 WEST 1234 5698 7654 32": [("iban", 0.7)],
        "BE68 5390 0754 7034 EUR": [("iban", 0.7)],
        "AT61 1904 3002 3457 3201 BIC": [("iban", 1.0)],
        "BE68 5390 0754 7035 EUR": [],
        "IBAN DE89370400440532013000.": [("iban", 1.0)],
        "IBAN DE88370400440532013000.": [],
        "SSN 219-09-9999": [("ssn", 0.6)],
        "part 219-09-9999": [],
        "SSN 666-09-9999": [],
    }
    results = find_personal_data(make_documents_df(spark, enumerate(cases))).collect()
    assert {
        row.text: [span[2:] for span in row.personal_data] for row in results
    } == cases


def test_masks_overlapping_secrets_and_known_formats(spark):
    private_key = (
        "-----BEGIN RSA PRIVATE KEY-----\nbWFkZSB1cA==\n-----END RSA PRIVATE KEY-----"
    )
    cases = {
        f"\U0001f600 token = {'ab' * 20} \ufeffend": "\U0001f600 # \ufeffend",
        f"\ufeff{private_key}!": "\ufeff#!",
        "see https://ann:hunter@example.org/": "see https://#@example.org/",
        f"eyJ{'x' * 9}.eyJ{'y' * 9}.{'z' * 9} ghp_{'Z' * 36}": "# #",
        "nothing": "nothing",
        None: None,
    }
    masked_df = mask_secrets(
        scan_secrets(make_documents_df(spark, enumerate(cases))), "#"
    ).orderBy("doc_id")
    assert [row.text for row in masked_df.collect()] == list(cases.values())


def test_incremental_scan_processes_each_blob_once_per_rule_version(spark, tmp_path):
    ledger = BatchLog(spark, str(tmp_path))
    pin_rule = Rule("pin", "[0-9]{4}")
    code_rule = Rule("code", "x+")

    def scan(texts, rules):
        files_df = spark.createDataFrame(
            list(zip("abc", texts, strict=False)), "path string, text string"
        )
        results = scan_secrets(files_df, str(tmp_path), rules).orderBy("path").collect()
        num_scanned_pairs = (
            ledger.read(LEDGER_SCHEMA).agg(F.sum(size("rules"))).first()[0]
        )
        return [
            [tuple(span) for span in row.secrets] for row in results
        ], num_scanned_pairs

    both_spans = [(0, 4, "pin"), (5, 7, "code")]
    assert scan(["1234 xx", "1234 xx", "clean"], [pin_rule, code_rule]) == (
        [both_spans, both_spans, []],
        4,
    )
    assert scan(["1234 xx", "x"], [pin_rule, code_rule]) == (
        [both_spans, [(0, 1, "code")]],
        6,
    )
    assert scan(["1234 xx", "x"], [pin_rule, Rule("code", "xx")]) == (
        [both_spans, []],
        8,
    )
    assert scan(["x"], [pin_rule, code_rule]) == ([[(0, 1, "code")]], 8)
    assert ledger.numbers() == [1, 2, 3]
    # Simulate a run concurrent with the first one that wrote duplicate findings.
    ledger.append(ledger.read(LEDGER_SCHEMA, numbers=[1]))
    assert scan(["1234 xx"], [pin_rule, code_rule])[0] == [both_spans]
