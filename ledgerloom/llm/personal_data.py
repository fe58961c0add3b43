"""PII detection: regexes find candidate spans, validators confirm them, and context keywords adjust their scores.

Only built-in Spark functions are used. The patterns repeat groups possessively and only start matching at the beginning
of a character run, so a very long run neither overflows the stack nor is rescanned from every offset.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    concat,
    conv,
    forall,
    greatest,
    least,
    left,
    lit,
    regexp_replace,
    replace,
    reverse,
    size,
    sort_array,
    split,
    substr,
    transform,
    when,
)

from ledgerloom.functions.columns import record
from ledgerloom.llm.corpus import temp_column_name, whole_text
from ledgerloom.llm.spans import find_matches, mask_spans

CONTEXT_SCORE_ADJUSTMENT = 0.3


def _extract_digits(value: Column) -> Column:
    return regexp_replace(value, "[^0-9]", "")


def passes_luhn(digits: Column) -> Column:
    """Check the Luhn checksum: after doubling every second digit from the right, the digit sum must end in 0."""

    def weight_digit(digit: Column, index: Column) -> Column:
        weighted = digit.cast("int") * (index % 2 + 1)
        return when(weighted > 9, weighted - 9).otherwise(weighted)

    terms = transform(split(reverse(digits), ""), weight_digit)
    return aggregate(terms, lit(0), lambda acc, value: acc + value) % 10 == 0


def passes_mod_97(iban: Column) -> Column:
    """Check the IBAN checksum: with the first four characters moved to the end and A-Z as 10-35, mod 97 must be 1."""

    def update_remainder(remainder: Column, character: Column) -> Column:
        value = conv(character, 36, 10).cast("int")
        return (remainder * when(value > 9, 100).otherwise(10) + value) % 97

    rearranged = concat(substr(iban, lit(5)), left(iban, lit(4)))
    return aggregate(split(rearranged, ""), lit(0), update_remainder) == 1


def _is_ip(value: Column) -> Column:
    return forall(
        split(value, r"\."),
        lambda octet: coalesce(octet.try_cast("int") <= 255, lit(False)),
    )


def _is_card(value: Column) -> Column:
    return when(
        F.length(_extract_digits(value)).between(12, 19),
        passes_luhn(_extract_digits(value)),
    ).otherwise(False)


def _is_phone(value: Column) -> Column:
    return F.length(_extract_digits(value)).between(9, 15)


def _is_iban(value: Column) -> Column:
    iban = replace(value, lit(" "))
    return F.length(iban).between(15, 34) & passes_mod_97(iban)


def _is_social_security_number(value: Column) -> Column:
    """Reject SSNs that are never issued: areas 000, 666 and 900-999, group 00 and serial 0000."""
    return ~value.rlike("^(000|666|9)|-00-|-0000")


@dataclass(frozen=True)
class Recognizer:
    """Detection rule for one type of PII.

    A ``pattern`` match that passes the ``confirm`` validator gets the base ``score``. A nearby ``supporting`` keyword
    raises the score and an ``opposing`` keyword lowers it. If ``certain`` is set, spans bypass the score threshold.
    """

    kind: str
    pattern: str
    score: float
    supporting: str
    opposing: str = "dummy|fake|sample"
    confirm: Callable[[Column], Column] | None = None
    clue: str = ""
    certain: bool = False


# Countries whose IBAN ends in a full group of four, keyed by IBAN length. Without the exact length, a short word after
# the IBAN would be matched as an extra group.
_IBAN_COUNTRIES_BY_LENGTH = {
    16: "BE",
    20: "AT|BA|EE|KZ|LT|LU|MN|XK",
    24: "AD|CZ|ES|MD|PK|RO|SA|SE|SK|TN|VG",
    28: "AL|AZ|BY|CY|DO|GT|HN|HU|LB|NI|PL|SV",
    32: "LC",
}
_IBAN_FULL_GROUPS_PATTERN = "|".join(
    rf"(?<=(?:{codes})..)(?:\x20[A-Z0-9]{{4}}){{{length // 4 - 1}}}"
    for length, codes in _IBAN_COUNTRIES_BY_LENGTH.items()
)

RECOGNIZERS = (
    Recognizer(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        score=0.7,
        supporting="e-?mail|mail|contact|write",
        clue="@",
        certain=True,
    ),
    Recognizer(
        "ip",
        r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}",
        score=0.6,
        supporting="ip|address|host|client|server",
        opposing="version|release|build|section",
        confirm=_is_ip,
        certain=True,
    ),
    Recognizer(
        "card",
        r"[0-9](?:[\x20-]?[0-9]){11,}+",
        score=0.6,
        supporting="card|credit|debit|visa|mastercard|cvv|expires",
        opposing="order|invoice|tracking|isbn|serial",
        confirm=_is_card,
        certain=True,
    ),
    Recognizer(
        "phone",
        r"\+[0-9][\x20().0-9-]+[0-9]",
        score=0.6,
        supporting="phone|telephone|tel|mobile|call|fax",
        confirm=_is_phone,
        clue="+",
        certain=True,
    ),
    Recognizer(
        "iban",
        r"[A-Z](?<![A-Za-z0-9]{2})[A-Z][0-9]{2}"
        f"(?:{_IBAN_FULL_GROUPS_PATTERN}|"
        r"[A-Z0-9]{11,30}|(?:\x20[A-Z0-9]{4}){2,7}(?:\x20[A-Z0-9]{1,3})?)(?![A-Za-z0-9])",
        score=0.7,
        supporting="iban|account|bank|transfer|bic",
        confirm=_is_iban,
    ),
    Recognizer(
        "ssn",
        r"[0-9](?<![0-9-][0-9])[0-9]{2}-[0-9]{2}-[0-9]{4}(?![0-9-])",
        score=0.3,
        supporting="ssn|social security|taxpayer",
        confirm=_is_social_security_number,
        clue="-",
    ),
)


def _apply_recognizer(
    text: Column, recognizer: Recognizer, recognizer_index: int, min_score: float
) -> Column:
    def score_match(match: Column) -> Column:
        def has_keyword(keywords: str) -> Column:
            return match["context"].rlike(rf"(?i)\b(?:{keywords})\b").cast("int")

        score = recognizer.score + CONTEXT_SCORE_ADJUSTMENT * (
            has_keyword(recognizer.supporting) - has_keyword(recognizer.opposing)
        )
        return record(
            start=match["start"],
            place=lit(recognizer_index),
            end=match["end"],
            kind=lit(recognizer.kind),
            score=F.round(least(greatest(score, lit(0.0)), lit(1.0)), 6),
        )

    matches = find_matches(text, recognizer.pattern, recognizer.clue)
    if recognizer.confirm:
        matches = F.filter(matches, lambda match: recognizer.confirm(match["value"]))
    spans = transform(matches, score_match)
    return (
        spans
        if recognizer.certain
        else F.filter(spans, lambda span: span["score"] >= min_score)
    )


def find_personal_data(
    documents: DataFrame,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = 0.5,
) -> DataFrame:
    """Add a ``personal_data`` column of PII spans (``start``, ``end``, ``kind``, ``score``), without a shuffle.

    Spans are sorted by start offset, then by recognizer order, and spans of different kinds may overlap. A match that
    fails validation is dropped entirely. Null or empty text yields no spans.
    """
    text_col = temp_column_name(documents, "whole_text")
    span_arrays = [
        _apply_recognizer(col(text_col), recognizer, i, min_score)
        for i, recognizer in enumerate(recognizers)
    ]
    spans = transform(
        sort_array(concat(*span_arrays)), lambda span: span.dropFields("place")
    )
    return (
        documents.withColumn(text_col, whole_text())
        .withColumn("personal_data", spans)
        .drop(text_col)
    )


def mask_personal_data(scanned_df: DataFrame, mask: str = "[REDACTED]") -> DataFrame:
    """Redact the spans added by ``find_personal_data``. Texts without spans, including nulls, are unchanged."""
    masked = mask_spans(whole_text(), col("personal_data"), mask)
    return scanned_df.withColumn(
        "text", when(size("personal_data") > 0, masked).otherwise(col("text"))
    )
