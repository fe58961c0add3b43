"""Toxicity scoring with FTRL-Proximal logistic regression over hashed word n-grams and skip-grams.

Training runs on a bounded sample in three steps. First, Spark aggregates statistics per hash bucket over the whole
sample, which eliminates most buckets. Next, the examples are converted to sparse rows over the remaining buckets.
Finally, a single learner streams those rows, so the model does not depend on partitioning. The L1 penalty leaves only
a few thousand of the 2**26 buckets with a non-zero weight, so the model is broadcast and scoring needs no shuffle.
"""

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    count,
    count_if,
    lit,
    xxhash64,
)

from ledgerloom.llm.corpus import temp_column_name, whole_text, with_struct_fields
from ledgerloom.llm.ftrl import Example, Ftrl, sigmoid
from ledgerloom.llm.samples import sample_keys
from ledgerloom.llm.scratch import SMALL_BATCH_CONF, scratch_tables
from ledgerloom.llm.words import (
    PUNCTUATION_DELIMITERS,
    TokenizedTexts,
    hash_ngrams,
    apply_in_chunks,
    offsets_to_row_indices,
    iter_chunk_slices,
    tokenize_texts,
)
from ledgerloom.runtime import session_settings

TOXICITY_THRESHOLD = 0.5
BUCKET_BITS = 26
# Word offsets for bigrams and for skip-grams that skip one or two words.
WORD_PAIR_OFFSETS = ((0, 1), (0, 2), (0, 3))
# Longer words also emit prefixes of these lengths, so inflections of the same stem share features.
STEM_LENGTHS = (4, 6)

_PAIR_FEATURE_VALUE = 0.5
_RATIO_SMOOTHING = 10.0
_PREFILTER_MASK = 2**20 - 1
_TRAINING_CHUNK_BYTES = 2**19
# Each 32-bit entry packs the bucket's offset within its range, the label, and the quantized value (rounded up).
_RANGE_BITS = 20
_VALUE_BITS = 11
_VALUE_STEPS = 64


class ToxicityModel(NamedTuple):
    """Sparse model: sorted buckets with non-zero weights, those weights, the bias, and the text length floor."""

    buckets: np.ndarray
    weights: np.ndarray
    bias: float
    shortest_text: int


def fit_toxicity_model(
    documents: DataFrame,
    labels: DataFrame,
    max_examples: int = 20_000,
    length_floor: int = 200,
    learner: Ftrl = Ftrl(),
) -> ToxicityModel:
    """Train on the full texts of up to ``max_examples`` documents that have a ``toxic`` label (0 or 1) in ``labels``.

    Documents are sampled by a hash of ``doc_id``; null ids and labels are ignored. Duplicate ids are reduced to one
    example with the maximum label and the lexicographically smallest text. With no examples, the model always scores 0.

    Features depend only on the words of a text, not its raw bytes, and there is no length limit. Each n-gram's value
    is proportional to the square root of its frequency relative to the word count. The word count is floored at
    ``length_floor`` so that a single word cannot dominate a short text. Null and empty texts affect only the bias.
    """
    valid_labels = labels.select("doc_id", col("toxic").cast("int")).dropna()
    valid_labels = valid_labels.join(documents.select("doc_id"), "doc_id", "left_semi")
    sampled_labels = valid_labels.join(
        sample_keys(valid_labels, "doc_id", max_examples), "doc_id"
    )
    sampled_labels = sampled_labels.groupBy("doc_id").agg(
        (F.max("toxic") > 0).alias("toxic")
    )
    texts = documents.select("doc_id", whole_text().alias("text")).join(
        broadcast(sampled_labels), "doc_id"
    )
    with session_settings(documents.sparkSession, SMALL_BATCH_CONF), scratch_tables(
        documents.sparkSession
    ) as save:
        examples = save(
            texts.groupBy("doc_id", "toxic").agg(F.min("text").alias("text"))
        )
        num_examples, num_toxic = examples.agg(count("*"), count_if("toxic")).first()
        if not num_examples:
            return ToxicityModel(
                np.empty(0, np.int64), np.empty(0), -math.inf, length_floor
            )
        candidates = _select_candidate_buckets(
            examples, (num_toxic + 1) / (num_examples + 2), length_floor, learner.l1
        )
        buckets, scales = (
            column.to_numpy()
            for column in save(candidates).toArrow().sort_by("bucket").columns
        )
        training_rows = save(
            _build_training_rows(examples, buckets, scales, length_floor)
        )
        state = np.zeros((2, len(buckets) + 1))
        for epoch in range(1, learner.epochs + 1):
            state = _run_epoch(training_rows, learner, state, epoch)
    weights = learner.weights(state, learner.epochs)
    nonzero = np.flatnonzero(weights[:-1])
    return ToxicityModel(
        buckets[nonzero],
        weights[nonzero] * scales[nonzero],
        float(weights[-1]),
        length_floor,
    )


def score_toxicity(
    documents: DataFrame, model: ToxicityModel, output_col: str = "score"
) -> DataFrame:
    """Add the probability that each full text is toxic. Texts with no words are scored by the bias alone."""
    broadcast_model = documents.sparkSession.sparkContext.broadcast(tuple(model))

    @arrow_udf("double")
    def score_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        local_model = ToxicityModel(*broadcast_model.value)
        prefilter = _build_prefilter(local_model.buckets)
        for batch in batches:
            yield apply_in_chunks(
                lambda texts: _score(texts, local_model, prefilter), batch
            )

    return documents.withColumn(output_col, score_udf(whole_text()))


def drop_toxic(
    documents: DataFrame, model: ToxicityModel, threshold: float = TOXICITY_THRESHOLD
) -> DataFrame:
    """Return the documents that score below ``threshold``, preserving the input schema."""
    score_col = temp_column_name(documents, "score")
    return (
        score_toxicity(documents, model, score_col)
        .filter(col(score_col) < threshold)
        .drop(score_col)
    )


def _hash_ngrams(words: TokenizedTexts) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield (row indices, buckets) for each feature type. Word pairs hash to odd buckets, words and stems to even."""

    def to_buckets(hashes: np.ndarray, parity: int) -> np.ndarray:
        return (hashes >> np.uint64(65 - BUCKET_BITS)).astype(np.int64) * 2 + parity

    row_indices = offsets_to_row_indices(words.bounds)
    hashes = words.hashes()
    yield row_indices, to_buckets(hashes, 0)
    vocab_strings = words.vocabulary.cast(pa.large_string())
    for stem_length in STEM_LENGTHS:
        stems = pc.utf8_replace_slice(vocab_strings, stem_length, 2**31, "-").cast(
            pa.large_binary()
        )
        is_truncated = (pc.utf8_length(vocab_strings).to_numpy() > stem_length)[
            words.codes
        ]
        yield row_indices[is_truncated], to_buckets(
            words._replace(vocabulary=stems).hashes()[is_truncated], 0
        )
    for offsets in WORD_PAIR_OFFSETS:
        pair_hashes, positions = hash_ngrams(hashes, row_indices, offsets)
        yield row_indices[positions], to_buckets(pair_hashes, 1)


def extract_text_features(
    texts: pa.Array, length_floor: int, prefilter: np.ndarray | None = None
) -> tuple[np.ndarray, ...]:
    """Return sparse (row index, bucket, value) arrays in row order, limited to buckets passing ``prefilter`` if set."""
    normalized = pc.replace_substring_regex(
        pc.utf8_lower(texts), r"[^\pL\pM\pN\x00-\x7F]", " "
    )
    words = tokenize_texts(normalized, PUNCTUATION_DELIMITERS)
    packed_keys = []
    for row_indices, buckets in _hash_ngrams(words):
        selected = (
            slice(None)
            if prefilter is None
            else np.flatnonzero(prefilter[buckets & _PREFILTER_MASK])
        )
        packed_keys.append(
            row_indices[selected].astype(np.int64) << BUCKET_BITS | buckets[selected]
        )
    packed_keys, counts = np.unique(np.concatenate(packed_keys), return_counts=True)
    row_indices = packed_keys >> BUCKET_BITS
    buckets = packed_keys & (2**BUCKET_BITS - 1)
    length_norms = np.maximum(np.diff(words.bounds) / length_floor, 1.0)
    values = np.sqrt(counts / length_norms[row_indices]) * np.where(
        buckets % 2, _PAIR_FEATURE_VALUE, 1.0
    )
    return (
        row_indices.astype(np.int32),
        buckets.astype(np.int32),
        values.astype(np.float32),
    )


def _build_prefilter(buckets: np.ndarray) -> np.ndarray:
    """Build a fast membership filter for ``buckets``, with no false negatives and few false positives."""
    prefilter = np.zeros(_PREFILTER_MASK + 1, bool)
    prefilter[buckets & _PREFILTER_MASK] = True
    return prefilter


def _weighted_features(
    texts: pa.Array, model: ToxicityModel, prefilter: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return (row index, index into ``model.buckets``, weighted value) arrays for the features in the model."""
    row_indices, buckets, values = extract_text_features(
        texts, model.shortest_text, prefilter
    )
    feature_ids = np.searchsorted(model.buckets, buckets)
    in_model = np.append(model.buckets, -1)[feature_ids] == buckets
    return (
        row_indices[in_model],
        feature_ids[in_model],
        model.weights[feature_ids[in_model]] * values[in_model],
    )


def _score(texts: pa.Array, model: ToxicityModel, prefilter: np.ndarray) -> pa.Array:
    row_indices, _, weighted_values = _weighted_features(texts, model, prefilter)
    return pa.array(
        sigmoid(np.bincount(row_indices, weighted_values, len(texts)) + model.bias)
    )


def _select_candidate_buckets(
    examples: DataFrame, prior: float, length_floor: int, l1: float
) -> DataFrame:
    """Select the buckets to train on, each with a ``scale`` factor for its feature values.

    The scale is the absolute log-count ratio between the two classes (Wang and Manning, 2012). Without it, the model
    fits the toxic examples with common words before it learns the rare, discriminative ones. Buckets that occur in
    only one example are dropped as noise. So are buckets whose full-sample gradient, for a model that predicts only
    the ``prior``, does not exceed ``l1`` in magnitude.
    """

    def pack_entries_by_range(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        range_ids = np.arange(2 ** (BUCKET_BITS - _RANGE_BITS))
        for rows in (
            batch[chunk]
            for batch in batches
            for chunk in iter_chunk_slices(batch["text"], _TRAINING_CHUNK_BYTES)
        ):
            row_indices, buckets, values = extract_text_features(
                rows["text"], length_floor
            )
            bucket_label_keys = (
                buckets.astype(np.int64) << 1
                | rows["toxic"].to_numpy(zero_copy_only=False)[row_indices]
            )
            entries = np.sort(
                bucket_label_keys << _VALUE_BITS
                | np.ceil(values * _VALUE_STEPS).astype(np.int64)
            )
            parts = np.split(
                entries.astype(np.uint32), np.searchsorted(entries, range_ids[1:] << 32)
            )
            yield pa.record_batch(
                {"range": range_ids, "entries": [part.tobytes() for part in parts]}
            )

    def select_in_range(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        doc_counts, value_sums = np.zeros((2, 2**_RANGE_BITS, 2), np.int64)
        for entries in (
            np.frombuffer(part.as_buffer(), np.uint32)
            for batch in batches
            for part in batch["entries"]
        ):
            bucket_label_keys, values = np.divmod(
                entries.astype(np.int64), 2**_VALUE_BITS
            )
            np.add.at(doc_counts.reshape(-1), bucket_label_keys, 1)
            np.add.at(value_sums.reshape(-1), bucket_label_keys, values)
        bucket_offsets = np.flatnonzero(np.add(*doc_counts.T) > 1)
        num_clean, num_toxic = doc_counts[bucket_offsets].T
        scales = np.abs(
            np.log(
                (num_toxic / prior + _RATIO_SMOOTHING)
                / (num_clean / (1 - prior) + _RATIO_SMOOTHING)
            )
        )
        exceeds_l1 = (
            scales
            * np.abs(value_sums[bucket_offsets] @ [prior, prior - 1])
            / _VALUE_STEPS
            > l1
        )
        yield pa.record_batch(
            {
                "bucket": key[0].as_py() << _RANGE_BITS | bucket_offsets[exceeds_l1],
                "scale": scales[exceeds_l1],
            }
        )

    entries = examples.mapInArrow(pack_entries_by_range, "range bigint, entries binary")
    return entries.groupBy("range").applyInArrow(
        select_in_range, "bucket bigint, scale double"
    )


def _build_training_rows(
    examples: DataFrame, buckets: np.ndarray, scales: np.ndarray, length_floor: int
) -> DataFrame:
    broadcast_model = examples.sparkSession.sparkContext.broadcast(
        (buckets, scales, 0.0, length_floor)
    )

    @arrow_udf("columns array<int>, inputs array<float>")
    def vectorize_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        scaling_model = ToxicityModel(*broadcast_model.value)
        prefilter = _build_prefilter(scaling_model.buckets)
        for texts in (
            batch[chunk]
            for batch in batches
            for chunk in iter_chunk_slices(batch, _TRAINING_CHUNK_BYTES)
        ):
            row_indices, feature_ids, values = _weighted_features(
                texts, scaling_model, prefilter
            )
            offsets = np.searchsorted(row_indices, np.arange(len(texts) + 1)).astype(
                np.int32
            )
            fields = [
                pa.ListArray.from_arrays(offsets, array)
                for array in (np.int32(feature_ids), np.float32(values))
            ]
            yield pa.StructArray.from_arrays(fields, ["columns", "inputs"])

    return with_struct_fields(examples, vectorize_udf("text")).drop("text")


def _run_epoch(
    training_rows: DataFrame, learner: Ftrl, state: np.ndarray, epoch: int
) -> np.ndarray:
    """Train for one epoch. Updates are sequential, so one task streams the rows, ordered by a hash of id and epoch."""

    def iter_examples(batches: Iterator[pa.RecordBatch]) -> Iterator[Example]:
        for batch in batches:
            for feature_ids, values, label in zip(
                batch["columns"], batch["inputs"], batch["toxic"], strict=True
            ):
                yield feature_ids.values.to_numpy(), values.values.to_numpy(), label.as_py()

    def train_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield pa.record_batch(
            list(learner.learn(state, epoch, iter_examples(batches))),
            ["pull", "squares"],
        )

    shuffled = training_rows.coalesce(1).sortWithinPartitions(
        xxhash64("doc_id", lit(epoch)), "doc_id"
    )
    return np.stack(
        shuffled.mapInArrow(train_partition, "pull double, squares double")
        .toArrow()
        .columns
    )
