"""Language identification using kernel ridge regression with a blended-spectrum presence kernel.

The kernel of two texts is the number of character n-grams of length 1 to 4 that they share, divided by the geometric
mean of their distinct n-gram counts. The Nystrom approximation restricts the model to kernel values against a fixed
number of landmark texts, and a one-vs-rest ridge regression is fitted for each language.
"""

from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_repeat,
    arrow_udf,
    broadcast,
    col,
    collect_list,
    lit,
    zip_with,
)

from ledgerloom.llm.corpus import whole_text, with_struct_fields
from ledgerloom.llm.gram_presence import (
    MAX_TEXTS,
    NgramPresence,
    iter_bands,
    build_ngram_presence,
)
from ledgerloom.llm.samples import sample_keys_by_class
from ledgerloom.llm.scratch import scratch_tables
from ledgerloom.llm.words import apply_in_chunks, iter_chunk_slices
from ledgerloom.parameters import ParameterError

UNDETERMINED = "und"

# Each text in a chunk becomes a column of a dense matrix, so chunks are limited to 128 texts.
_CHUNK_OPTIONS = {"piece_bytes": 2**17, "row_bytes": 2**10}


class LanguageModel(NamedTuple):
    """Language labels, landmark n-grams, and per-n-gram weights (the landmark matrix times the coefficients).

    The kernel is a product of presence matrices, so (texts x landmarks) x coefficients can be computed as
    texts x (landmarks x coefficients), at a cost that does not grow with the number of landmarks.
    """

    languages: list[str]
    grams: np.ndarray
    weights: np.ndarray


def fit_language_model(
    documents: DataFrame,
    examples_per_language: int = 2_000,
    landmarks: int = 512,
    landmark_chars: int = 2**21,
    ridge: float = 0.01,
) -> LanguageModel:
    """Fit a ``lang`` classifier on the full text of at most ``examples_per_language`` documents per language.

    Documents are sampled by a hash of ``doc_id``, and ``landmarks`` are selected round-robin across languages; having
    more languages than landmarks is an error. To bound the model size, each language skips texts that exceed its
    remaining share of ``landmark_chars``, falling back to its shortest text if none fits. Rows with a null id, a null
    language or no letters are ignored. Rows with the same id and language are deduplicated to the minimum text.
    """
    if landmarks > MAX_TEXTS:
        raise ParameterError(f"Expected at most {MAX_TEXTS} landmarks, got {landmarks}")
    labeled_df = documents.select("doc_id", "lang", whole_text().alias("text"))
    sampled_keys_df = sample_keys_by_class(
        labeled_df, "doc_id", "lang", examples_per_language, landmarks
    )
    sample_df = (
        labeled_df.join(sampled_keys_df, ["doc_id", "lang"])
        .groupBy("lang", "place")
        .agg(F.min("text").alias("text"))
    )
    with scratch_tables(documents.sparkSession) as save:
        examples_df = save(sample_df.filter(col("text").rlike(r"\p{L}")))
        length_rows = sorted(
            examples_df.select("place", "lang", F.length("text")).collect()
        )
        languages = sorted({row.lang for row in length_rows})
        if not languages:
            return LanguageModel(
                [UNDETERMINED], np.zeros(1, np.uint64), np.zeros((1, 1), np.float32)
            )
        basis = _build_landmark_basis(
            examples_df,
            _select_within_budget(length_rows, landmark_chars // len(languages))[
                :landmarks
            ],
        )
        augmented_matrix = _normal_equations(examples_df, basis, languages)
    gram_matrix, rhs = np.hsplit(augmented_matrix, [len(augmented_matrix)])
    # Duplicate landmarks would make the system singular without the diagonal jitter.
    penalty = ridge * (
        basis.times(basis.grams, basis.rows) + 0.01 * np.eye(len(gram_matrix))
    )
    coefficients = np.linalg.solve(gram_matrix + penalty, rhs).astype(np.float32)
    weights = [
        basis.rows(batch) @ coefficients
        for batch in iter_bands(np.arange(len(basis.grams)))
    ]
    return LanguageModel(languages, basis.grams, np.concatenate(weights))


def identify_languages(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Add the predicted language ``lang_pred`` and its ``score``, the highest regression output clipped to [0, 1].

    Texts that are null or have no letters get ``und`` with a score of 0, as do all texts if the model had no training
    data. Ties go to the language that sorts first. Long texts are not truncated; n-grams that occur in no landmark
    lower the score without favouring any language.
    """
    model_broadcast = documents.sparkSession.sparkContext.broadcast(tuple(model))

    @arrow_udf("struct<lang_pred: string, score: double>")
    def predict_language(texts: pa.Array) -> pa.Array:
        return apply_in_chunks(
            lambda chunk: _predict(chunk, *model_broadcast.value),
            texts,
            **_CHUNK_OPTIONS,
        )

    return with_struct_fields(documents, predict_language(whole_text()))


def _select_within_budget(length_rows: list[Row], char_budget: int) -> list[tuple]:
    """Return the ``(place, lang)`` keys of the examples within each language's budget, in round-robin order."""
    candidates = []
    for language, rows in groupby(
        sorted(length_rows, key=itemgetter(1)), itemgetter(1)
    ):
        lengths, remaining, selected = (
            {position: length for position, _, length in rows},
            char_budget,
            [],
        )
        for position, length in lengths.items():
            if length <= remaining:
                remaining -= length
                selected.append(position)
        candidates += [
            (rank, language, position)
            for rank, position in enumerate(selected or [min(lengths, key=lengths.get)])
        ]
    return [(position, language) for _, language, position in sorted(candidates)]


def _build_landmark_basis(examples_df: DataFrame, keys: list[tuple]) -> NgramPresence:
    keys_df = examples_df.sparkSession.createDataFrame(
        keys, examples_df.select("place", "lang").schema
    )
    texts = (
        examples_df.join(broadcast(keys_df), keys_df.columns)
        .select("text")
        .toArrow()
        .sort_by("text")
    )
    return build_ngram_presence(texts["text"].combine_chunks())


def _normal_equations(
    examples_df: DataFrame, basis: NgramPresence, languages: list[str]
) -> np.ndarray:
    """Compute the augmented matrix [K'K | K'Y] for the example-by-landmark kernel K and the one-vs-rest targets Y."""
    basis_broadcast = examples_df.sparkSession.sparkContext.broadcast(tuple(basis))
    shape = len(basis.scales), len(basis.scales) + len(languages)

    def compute_partial_products(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        landmarks = NgramPresence(*basis_broadcast.value)
        total = np.zeros(shape)
        for batch in batches:
            targets = batch["lang"].to_numpy(zero_copy_only=False)[:, None] == np.array(
                languages, object
            )
            for chunk in iter_chunk_slices(batch["text"], **_CHUNK_OPTIONS):
                kernel = build_ngram_presence(batch["text"][chunk]).times(
                    landmarks.grams, landmarks.rows
                )
                total += kernel.T @ np.hstack([kernel, targets[chunk]])
        if total.any():
            yield pa.record_batch(
                {"landmark": np.arange(shape[0]), "products": list(total)}
            )

    partials_df = examples_df.select("lang", "text").mapInArrow(
        compute_partial_products, "landmark bigint, products array<double>"
    )
    elementwise_sum = aggregate(
        collect_list("products"),
        array_repeat(lit(0.0), shape[1]),
        lambda acc, x: zip_with(acc, x, lambda left, right: left + right),
    )
    totals = (
        partials_df.groupBy("landmark")
        .agg(elementwise_sum.alias("products"))
        .toArrow()
        .sort_by("landmark")
    )
    return totals["products"].combine_chunks().flatten().to_numpy().reshape(shape)


def _predict(
    texts: pa.Array, languages: list[str], ngrams: np.ndarray, weights: np.ndarray
) -> pa.Array:
    raw_scores = build_ngram_presence(texts).times(
        ngrams, lambda indices: weights[indices]
    )
    has_letter = np.array(
        [any(map(str.isalpha, text)) for text in texts.to_pylist()], bool
    )
    labels = pa.array([*languages, UNDETERMINED]).take(
        np.where(has_letter, raw_scores.argmax(axis=1), len(languages))
    )
    scores = np.where(has_letter, raw_scores.max(axis=1).clip(0, 1), 0).astype(
        np.float64
    )
    return pa.StructArray.from_arrays(
        [labels, pa.array(scores)], ["lang_pred", "score"]
    )
