"""Find, format and mask text spans using built-in Spark functions.

A span is a struct with 0-based code point offsets ``start`` (inclusive) and ``end`` (exclusive). No step resolves an
offset by scanning from the start of the text, which avoids quadratic time on long texts with many spans.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    coalesce,
    concat,
    concat_ws,
    decode,
    encode,
    get,
    greatest,
    length,
    lit,
    log2,
    regexp_extract_all,
    sequence,
    size,
    split,
    substring,
    transform,
    when,
)

from ledgerloom.functions.columns import evaluate_once, null_to_empty_array, record

CONTEXT_CHARACTERS = 40
_UTF32_BYTE_ORDER_MARK = b"\x00\x00\xfe\xff"


def _prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute an inclusive scan of non-negative numbers with an associative operator, doubling the stride each pass."""
    passes = sequence(lit(0), log2(size(values) + 1).cast("int"))

    def apply_pass(acc: Column, pass_index: Column) -> Column:
        stride = F.pow(lit(2), pass_index).cast("int")
        return transform(
            acc, lambda value, i: combine(value, coalesce(get(acc, i - stride), lit(0)))
        )

    return aggregate(passes, values, apply_pass)


def find_matches(text: Column, pattern: str, required_substring: str = "") -> Column:
    """Return the leftmost non-overlapping matches as (``start``, ``end``, ``value``, ``context``) structs.

    The context is the text on both sides, stopping at adjacent matches. ``required_substring`` is a prefilter: the
    pattern cannot match without it, so texts that lack it are skipped. The pattern must not match the empty string.
    """

    def build_matches(values: Column, gaps: Column) -> Column:
        def build_match(end: Column, i: Column) -> Column:
            width = lit(CONTEXT_CHARACTERS)
            context = concat_ws(
                " ", F.right(gaps[i], width), F.left(gaps[i + 1], width)
            )
            return record(
                start=end - length(values[i]), end=end, value=values[i], context=context
            )

        offset_deltas = transform(
            values, lambda value, i: length(gaps[i]) + length(value)
        )
        return transform(
            _prefix_scan(offset_deltas, lambda left, right: left + right), build_match
        )

    def build_if_nonempty(values: Column) -> Column:
        return when(
            size(values) > 0,
            evaluate_once(
                split(text, pattern), lambda gaps: build_matches(values, gaps)
            ),
        )

    return null_to_empty_array(
        when(
            text.contains(required_substring),
            evaluate_once(regexp_extract_all(text, lit(pattern), 0), build_if_nonempty),
        )
    )


def format_spans(spans: Column) -> Column:
    """Format spans that have a ``kind`` field as a comma-separated string of ``kind:start:end`` entries."""
    entries = transform(
        spans, lambda span: concat_ws(":", span["kind"], span["start"], span["end"])
    )
    return array_join(entries, ",")


def mask_spans(text: Column, spans: Column, mask: str) -> Column:
    """Replace each span with ``mask``. Spans must be sorted by start; overlapping spans are merged into one mask."""

    def apply_masks(utf32_bytes: Column, ends: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            segment = substring(utf32_bytes, 4 * start + 1, 4 * (end - start))
            return decode(concat(lit(_UTF32_BYTE_ORDER_MARK), segment), "UTF-32")

        def max_end_before(i: Column) -> Column:
            return coalesce(get(ends, i - 1), lit(0))

        def build_segment(span: Column, i: Column) -> Column:
            segment = concat(slice_text(max_end_before(i), span["start"]), lit(mask))
            return when(span["start"] >= max_end_before(i), segment)

        suffix = slice_text(max_end_before(size(ends)), length(text))
        return concat(array_join(transform(spans, build_segment), ""), suffix)

    running_max_ends = _prefix_scan(
        transform(spans, lambda span: span["end"]), greatest
    )
    return evaluate_once(
        encode(text, "UTF-32"),
        lambda encoded: evaluate_once(
            running_max_ends, lambda ends: apply_masks(encoded, ends)
        ),
    )
