"""Tests for merge-path token alignment, checked against a brute-force pairwise comparison."""

import base64
import hashlib
import random
import re
from collections import Counter
from functools import cache
from itertools import accumulate, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
import tokenizers
from pyspark.sql.functions import lit

from ledgerloom.llm import queries
from ledgerloom.llm.merge_path import find_overlaps, split_diagonals
from ledgerloom.llm.token_alignment import (
    ID_BITS,
    align_tokens,
    count_links,
    score_links,
)
from ledgerloom.llm.token_counts import get_tokenizer_path
from ledgerloom.llm.vocabularies import LOADERS
from ledgerloom.parameters import ParameterError
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    assert_extra_columns_preserved,
    make_documents_df,
    get_executed_plan,
    random_fragment_texts,
)
from tests.sample_data import read_table, collect_sorted_tuples

BYTES = "byte_bpe_50k.json"
PIECES = "piece_bpe_32k.model"


@cache
def libraries():
    byte_tokenizer = tokenizers.Tokenizer.from_file(get_tokenizer_path(BYTES))
    byte_tokenizer.encode_special_tokens = True
    piece_tokenizer = sentencepiece.SentencePieceProcessor(
        model_file=get_tokenizer_path(PIECES)
    )
    # The tiktoken rank file stores the same vocabulary as raw bytes.
    ranks = map(
        bytes.split,
        Path(get_tokenizer_path("byte_bpe_50k.tiktoken")).read_bytes().splitlines(),
    )
    return (
        byte_tokenizer,
        {int(token_id): base64.b64decode(token_b64) for token_b64, token_id in ranks},
        piece_tokenizer,
    )


def reference_tokens(text):
    """Return the (id, start, end) of every token, as one list per tokenizer."""
    byte_tokenizer, bytes_by_id, piece_tokenizer = libraries()
    ids = byte_tokenizer.encode(
        f" {text}", add_special_tokens=False
    ).ids, piece_tokenizer.encode(text or "")
    token_bytes = [bytes_by_id[token_id] for token_id in ids[0]], [
        (
            bytes.fromhex(piece[3:5])
            if re.fullmatch("<0x..>", piece)
            else piece.replace("▁", " ").encode()
        )
        for piece in map(piece_tokenizer.id_to_piece, ids[1])
    ]
    if not text or any(b"".join(side) != f" {text}".encode() for side in token_bytes):
        return [], []
    spans = [pairwise(accumulate(map(len, side), initial=0)) for side in token_bytes]
    return [
        [(token_id, *span) for token_id, span in zip(*side, strict=True)]
        for side in zip(ids, spans, strict=True)
    ]


def reference_groups(text):
    sides = reference_tokens(text)
    shared_boundaries = {end for *_, end in sides[0]} & {end for *_, end in sides[1]}
    groups = [[[]], [[]]]
    for tokens, side_groups in zip(sides, groups, strict=True):
        for token_id, _, end in tokens:
            side_groups[-1].append(token_id)
            side_groups += [[]] * (end in shared_boundaries)
    return list(zip(*groups, strict=True))[:-1]


def serialize_groups(groups):
    return ";".join(
        "|".join(",".join(map(str, side)) for side in group) for group in groups
    )


def align(documents_df, **options):
    return align_tokens(
        documents_df, get_tokenizer_path(BYTES), get_tokenizer_path(PIECES), **options
    )


@pytest.mark.parametrize("piece_steps", [1, 2, 3, 7, 64, 1000])
@pytest.mark.parametrize(
    ("a_tokens", "b_tokens"), [(1, 1), (1, 90), (90, 2), (60, 70), (200, 200)]
)
def test_find_overlaps_is_independent_of_chunk_size(piece_steps, a_tokens, b_tokens):
    rng = random.Random(a_tokens)
    a, b = (
        [0, *sorted(rng.sample(range(1, 200), n_tokens - 1)), 200]
        for n_tokens in (a_tokens, b_tokens)
    )
    expected = [
        (i, j, sum(0 < boundary <= max(a[i], b[j]) for boundary in set(a) & set(b)))
        for i in range(a_tokens)
        for j in range(b_tokens)
        if max(a[i], b[j]) < min(a[i + 1], b[j + 1])
    ]
    assert (
        list(
            zip(
                *find_overlaps(np.array(a[1:]), np.array(b[1:]), piece_steps),
                strict=True,
            )
        )
        == expected
    )


def test_split_diagonals_matches_sequential_merge():
    a, b = [2, 3, 7, 9], [1, 3, 4, 5, 9]
    merged = sorted([(end, "a") for end in a] + [(end, "b") for end in b])
    expected = list(accumulate((side == "a" for _, side in merged), initial=0))
    assert split_diagonals(np.array(a), np.array(b), np.arange(10)).tolist() == expected


@pytest.mark.parametrize("name", [BYTES, PIECES])
def test_deduplicated_word_encoding_matches_full_text_encoding(name):
    path, calls = Path(get_tokenizer_path(name)), []
    vocabulary = LOADERS[path.suffix](path.read_bytes())
    spy = vocabulary._replace(
        encode_each=lambda texts: calls.append(texts) or vocabulary.encode_each(texts)
    )
    spaces = [
        " ",
        " ",
        " ",
        "\n",
        "\t",
        "\x1c",
        "\x85",
        "\xa0",
        "\u1680",
        "\u180e",
        "\u2003",
        "\u2028",
        "\u3000",
    ]
    texts = [
        "",
        *random_fragment_texts(
            random.Random(6),
            [*spaces, "a", "the", "'s", "'", "7", ".", "é", "Ж", "の", "中"],
            20_000,
        ),
    ]
    assert spy.encode(pa.array(texts)).equals(vocabulary.encode_each(texts))
    assert vocabulary.by_word and texts not in calls


def test_aligns_edge_case_texts_without_shuffle(spark):
    fragments = [
        "the",
        " ",
        "  ",
        "\n",
        "é",
        "中",
        "\U0001f9ea",
        "<s>",
        "<|endoftext|>",
        "<0x41>",
        "'ll",
        "12",
        "\xad",
    ]
    rows = [
        *EDGE_CASE_ROWS,
        (-1, "a ▁ is read as a space"),
        *enumerate(random_fragment_texts(random.Random(5), fragments, 300)),
    ]
    aligned_df = align(make_documents_df(spark, rows).withColumn("links", lit("stale")))
    aligned_rows = aligned_df.collect()
    assert len(aligned_rows) == len(rows) and "Exchange" not in get_executed_plan(
        aligned_df
    )
    assert {row.doc_id for row in aligned_rows if not row.a_ids} == {-1, 9001, 9002}
    for row in aligned_rows:
        groups = reference_groups(row.text)
        group_bounds = pairwise(zip([0, *row.a_cuts], [0, *row.b_cuts], strict=True))
        assert [
            (row.a_ids[a:next_a], row.b_ids[b:next_b])
            for (a, b), (next_a, next_b) in group_bounds
        ] == groups
        assert row.groups == serialize_groups(groups)
        assert [divmod(link, 2**ID_BITS) for link in row.links] == [
            (a[-1], b[-1]) for a, b in groups
        ]
    assert_extra_columns_preserved(aligned_rows)


def test_overlaps_lists_all_token_pairs_sharing_bytes(spark):
    for row in align(
        make_documents_df(spark, [*EDGE_CASE_ROWS[:-1], (1, "unbelievably 12345 Жук")]),
        overlaps=True,
    ).collect():
        a, b = reference_tokens(row.text)
        pairs = [
            (i, j, min(x[2], y[2]) - max(x[1], y[1]))
            for i, x in enumerate(a)
            for j, y in enumerate(b)
        ]
        assert [tuple(overlap) for overlap in row.overlaps] == [
            pair for pair in pairs if pair[2] > 0
        ]


def test_tied_links_are_all_marked_best(spark):
    link_1, link_2, link_3 = (a_id * 2**ID_BITS + 9 for a_id in (1, 2, 3))
    rows = [
        (1, [link_1, link_3, link_1]),
        (2, [link_2]),
        (2, [link_2]),
        (3, []),
        (4, None),
    ]
    aligned_df = spark.createDataFrame(rows, "doc_id int, links array<bigint>")
    assert collect_sorted_tuples(count_links(aligned_df).drop("link")) == [
        (1, 9, 2, True),
        (2, 9, 2, True),
        (3, 9, 1, False),
    ]
    assert collect_sorted_tuples(score_links(aligned_df).drop("links")) == [
        (1, 2, 5),
        (2, 1, 2),
        (2, 1, 2),
        (3, 0, 0),
        (4, 0, 0),
    ]


def test_report_matches_reference_implementation(spark, small_folder):
    groups_by_doc = {
        row["doc_id"]: reference_groups(row["text"])
        for row in read_table(small_folder, "documents")
    }
    link_counts = Counter(
        (a[-1], b[-1]) for groups in groups_by_doc.values() for a, b in groups
    )
    max_count_by_b_id = {
        b_id: count for (_, b_id), count in reversed(link_counts.most_common())
    }
    expected = [
        (
            doc_id,
            *(sum(len(group[side]) for group in groups) for side in (0, 1)),
            len(groups),
            len(groups),
            sum(
                link_counts[a[-1], b[-1]] == max_count_by_b_id[b[-1]] for a, b in groups
            ),
            sum(link_counts[a[-1], b[-1]] for a, b in groups),
            (
                hashlib.sha256(serialize_groups(groups).encode()).hexdigest()
                if groups
                else ""
            ),
        )
        for doc_id, groups in sorted(groups_by_doc.items())
    ]
    assert (
        collect_sorted_tuples(queries.token_alignment(spark, small_folder)) == expected
    )


def test_rejects_unknown_tokenizer_format(spark):
    with pytest.raises(ParameterError):
        align_tokens(
            make_documents_df(spark, []), get_tokenizer_path(BYTES), "vocabulary.txt"
        )
