"""Tests for the toxicity and language models on held-out data and edge cases. Insults and languages are synthetic."""

import math
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, concat, crc32, lit, repeat, when, xxhash64

from ledgerloom.llm import queries
from ledgerloom.llm.ftrl import Ftrl
from ledgerloom.llm.gram_presence import build_ngram_presence
from ledgerloom.llm.language_id import fit_language_model, identify_languages
from ledgerloom.llm.samples import sample_keys
from ledgerloom.llm.toxicity import (
    drop_toxic,
    fit_toxicity_model,
    score_toxicity,
    extract_text_features,
)
from ledgerloom.parameters import ParameterError
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    assert_extra_columns_preserved,
    make_documents_df,
    get_executed_plan,
    random_words,
)
from tests.sample_data import MANY_PARTITIONS_CONF, read_table, settings

LABELLED_SCHEMA = "doc_id bigint, text string, lang string"


def test_toxicity_recall_and_false_positive_rate_on_held_out_data(spark, large_folder):
    labels = {row["doc_id"]: row["toxic"] for row in read_table(large_folder, "labels")}
    rows = queries.toxicity_scores(spark, large_folder).collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0) for row in rows
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.5) for row in rows
    )
    held_out = [row for row in rows if row.held_out]
    clean, toxic = (
        [row.predicted for row in held_out if labels.get(row.doc_id) == label]
        for label in (0, 1)
    )
    assert np.mean(toxic) > 0.88 and np.mean(clean) < 0.01


def test_held_out_labels_do_not_leak_into_training(spark, small_folder, tmp_path):
    labels, documents = (
        spark.read.parquet(f"{small_folder}/{name}.parquet")
        for name in ("labels", "documents")
    )
    flipped = when(
        crc32(col("doc_id").cast("string")) % 5 == 0, 1 - col("toxic")
    ).otherwise(col("toxic"))
    labels.withColumn("toxic", flipped).write.parquet(f"{tmp_path}/labels.parquet")
    baseline_model = queries.fit_default_toxicity_model(documents, small_folder)
    flipped_model = queries.fit_default_toxicity_model(
        documents.repartition(5), str(tmp_path)
    )
    assert (
        all(map(np.array_equal, baseline_model, flipped_model))
        and 0 < len(baseline_model.buckets) < 2_000
    )


def test_toxicity_model_learns_skip_grams_and_scores_edge_cases(spark):
    rng = random.Random(3)

    def make_text(is_toxic):
        first, last = ("you", "grub") if is_toxic else ("grub", "you")
        return " ".join(
            [
                *random_words(rng, 8),
                first,
                *random_words(rng, 1),
                last,
                *random_words(rng, 8),
            ]
        )

    rows = [(doc_id, make_text(doc_id % 4 == 0)) for doc_id in range(800)]
    labels = [(doc_id, int(doc_id % 4 == 0)) for doc_id in range(600)] + [
        (0, 1),
        (1, None),
        (None, 1),
        (9001, 0),
    ]
    documents = make_documents_df(spark, rows + EDGE_CASE_ROWS)
    model = fit_toxicity_model(
        documents, spark.createDataFrame(labels, "doc_id bigint, toxic int")
    )
    scored = score_toxicity(documents, model).collect()
    assert len(scored) == len(rows + EDGE_CASE_ROWS) and all(
        0 <= row.score <= 1 for row in scored
    )
    assert {row.doc_id for row in scored if row.score >= 0.5} == set(range(0, 800, 4))
    filtered_df = drop_toxic(documents.withColumn("score", lit("own")), model)
    assert (
        filtered_df.columns == [*documents.columns, "score"]
        and get_executed_plan(filtered_df).count("ArrowEvalPython") == 1
    )
    assert_extra_columns_preserved(filtered_df.collect())


def test_toxicity_scores_are_zero_without_labels(spark):
    documents = make_documents_df(spark, EDGE_CASE_ROWS)
    model = fit_toxicity_model(
        documents, spark.createDataFrame([], "doc_id bigint, toxic int")
    )
    assert {row.score for row in score_toxicity(documents, model).collect()} == {0.0}


def test_single_ftrl_step_matches_hand_computed_weights():
    learner = Ftrl(alpha=1, beta=1, l1=0.75, l2=0, epochs=1)
    state = learner.learn(
        np.zeros((2, 4)), 1, [(np.array([0, 1]), np.array([1.0, 4.0]), 1)]
    )
    assert learner.weights(state, 1).tolist() == pytest.approx(
        [0, (2 - 0.75) / (1 + 2), 0, 0.5 / 1.5]
    )


def test_toxicity_model_is_invariant_to_partitioning_and_text_padding(
    spark, small_folder
):
    labels, documents = (
        spark.read.parquet(f"{small_folder}/{name}.parquet")
        for name in ("labels", "documents")
    )
    padded = documents.repartition(8).withColumn(
        "text", concat("text", repeat(lit(" "), 80_000))
    )
    with settings(spark, MANY_PARTITIONS_CONF | {"spark.sql.shuffle.partitions": "30"}):
        padded_model = fit_toxicity_model(padded, labels)
    assert all(map(np.array_equal, padded_model, fit_toxicity_model(documents, labels)))


def reference_ftrl(examples, epoch_orders, learner):
    """Run the published FTRL algorithm on dicts, using the features that pass screening. Key ``None`` is the bias."""
    prior = (sum(label for _, label in examples) + 1) / (len(examples) + 2)
    clean_counts, toxic_counts = (
        Counter(key for row, label in examples if label == target for key in row)
        for target in (0, 1)
    )
    scales = {
        key: abs(
            math.log(
                (toxic_counts[key] / prior + 10)
                / (clean_counts[key] / (1 - prior) + 10)
            )
        )
        for key, doc_freq in (clean_counts + toxic_counts).items()
        if doc_freq > 1
    }
    initial_gradient = defaultdict(float)
    z = defaultdict(float)
    n = defaultdict(float)
    for row, label in examples:
        for key, value in row.items():
            initial_gradient[key] += (prior - label) * math.ceil(64 * value) / 64
    scales = {
        key: scale
        for key, scale in scales.items()
        if scale * abs(initial_gradient[key]) > learner.l1
    } | {None: 1}

    def compute_weight(key, l1):
        excess = max(abs(z[key]) - (0 if key is None else l1), 0)
        return -math.copysign(excess, z[key]) / (
            (learner.beta + math.sqrt(n[key])) / learner.alpha + learner.l2
        )

    for epoch, order in enumerate(epoch_orders, 1):
        for row, label in (examples[index] for index in order):
            x = {
                key: value * scales[key]
                for key, value in (row | {None: 1.0}).items()
                if key in scales
            }
            w = {key: compute_weight(key, epoch * learner.l1) for key in x}
            error = 1 / (1 + math.exp(-sum(w[key] * x[key] for key in x))) - label
            for key in x:
                prev_n, n[key] = n[key], n[key] + (error * x[key]) ** 2
                z[key] += (
                    error * x[key]
                    - (math.sqrt(n[key]) - math.sqrt(prev_n)) / learner.alpha * w[key]
                )
    return {
        key: value * scales[key]
        for key in scales
        if (value := compute_weight(key, len(epoch_orders) * learner.l1))
    }


def test_toxicity_model_matches_reference_ftrl(spark):
    rng = random.Random(8)
    learner = Ftrl(l1=0.2, epochs=2)
    texts = [
        " ".join(random_words(rng, rng.randrange(400), 900) + ["grub"] * (i % 3 == 0))
        for i in range(90)
    ]
    documents = make_documents_df(spark, enumerate(texts)).withColumn(
        "toxic", col("doc_id") % 3 == 0
    )
    features = [extract_text_features(pa.array([text]), 200)[1:] for text in texts]
    examples = [
        (dict(zip(*map(np.ndarray.tolist, row), strict=True)), i % 3 == 0)
        for i, row in enumerate(features)
    ]
    epoch_orders = [
        [row.doc_id for row in documents.orderBy(xxhash64("doc_id", lit(i))).collect()]
        for i in (1, 2)
    ]
    model = fit_toxicity_model(documents, documents, learner=learner)
    weights = dict(zip(model.buckets.tolist(), model.weights, strict=True)) | {
        None: model.bias
    }
    assert (
        weights
        == pytest.approx(reference_ftrl(examples, epoch_orders, learner), abs=1e-6)
        and len(weights) > 20
    )


def test_sample_keys_is_bounded_and_invariant_to_partitioning(spark):
    ids = spark.range(5_000).union(spark.range(100))
    sample = sorted(sample_keys(ids, "id", 50).collect())
    assert len(set(sample)) == 50 and sample == sorted(
        sample_keys(ids.repartition(3), "id", 50).collect()
    )


def test_language_accuracy_on_held_out_data(spark, small_folder):
    languages = {
        row["doc_id"]: row["lang"] for row in read_table(small_folder, "documents")
    }
    rows = queries.language_predictions(spark, small_folder).collect()
    assert len(rows) == len(languages) and all(0 <= row.score <= 1 for row in rows)
    assert (
        np.mean(
            [row.lang_pred == languages[row.doc_id] for row in rows if row.held_out]
        )
        > 0.98
    )


def grams_of(text):
    return {text[i : i + n] for n in range(1, 5) for i in range(len(text) - n + 1)}


def reference_kernel(rows, columns):
    return np.array(
        [
            [len(left & right) / math.sqrt(len(left) * len(right)) for right in columns]
            for left in rows
        ]
    )


def test_kernel_is_cosine_similarity_of_ngram_sets():
    normalized_texts = {
        "Banana, band!": " banana band ",
        "": " ",
        "42 bandé": " bandé ",
        "a": " a ",
    }
    ngrams = list(map(grams_of, normalized_texts.values()))
    presence = build_ngram_presence(pa.array(list(normalized_texts)))
    assert presence.times(presence.grams, presence.rows) == pytest.approx(
        reference_kernel(ngrams, ngrams)
    )


def test_language_scores_match_ridge_regression_and_ties_pick_first_language(spark):
    rng = random.Random(2)
    alphabets = {"one": "abcd", "three": "cdef", "two": "bcde"}
    rows = [
        (i, "".join(rng.choices(alphabets[lang], k=30)), lang)
        for i, lang in enumerate([*alphabets] * 20)
    ]
    # Only the one short text per language fits within the landmark character budget.
    landmarks = [
        (100 + i, letters * 2, lang)
        for i, (lang, letters) in enumerate(alphabets.items())
    ]
    examples = spark.createDataFrame(rows + landmarks, LABELLED_SCHEMA)
    ngrams = [grams_of(f" {text} ") for _, text, _ in rows + landmarks]
    kernel = reference_kernel(ngrams, ngrams[-3:])
    targets = np.array(
        [
            [lang == candidate for candidate in alphabets]
            for *_, lang in rows + landmarks
        ]
    )
    expected_scores = kernel @ np.linalg.solve(
        kernel.T @ kernel + 0.5 * (kernel[-3:] + 0.01 * np.eye(3)), kernel.T @ targets
    )
    model = fit_language_model(examples, landmark_chars=30, ridge=0.5)
    predictions = sorted(identify_languages(examples, model).collect())
    assert [row.lang_pred for row in predictions] == [
        [*alphabets][index] for index in expected_scores.argmax(axis=1)
    ]
    assert [row.score for row in predictions] == pytest.approx(
        expected_scores.max(axis=1).clip(0, 1), abs=1e-5
    )
    zero_weight_model = model._replace(weights=np.zeros_like(model.weights))
    assert {
        row.lang_pred
        for row in identify_languages(examples, zero_weight_model).collect()
    } == {"one"}


def test_identifies_language_of_long_texts_with_many_distinct_ngrams(spark):
    rng = random.Random(5)
    scripts = {"latin": (0x61, 26), "cyrillic": (0x430, 32), "hangul": (0xAC00, 2_000)}
    scripts["han"] = (0x4E00, 3_000)

    def make_text(lang, num_words):
        letters = [chr(scripts[lang][0] + offset) for offset in range(scripts[lang][1])]
        return " ".join(
            "".join(rng.choices(letters, k=rng.randint(2, 7))) for _ in range(num_words)
        )

    rows = [
        (i, make_text(lang, 100_000 if i < 4 else 60), lang)
        for i, lang in enumerate([*scripts] * 25)
    ]
    documents = spark.createDataFrame(rows, LABELLED_SCHEMA)
    predictions = identify_languages(
        documents, fit_language_model(documents, landmark_chars=2**18)
    )
    assert predictions.filter("lang_pred = lang AND score > 0").count() == len(rows)


def test_language_identification_handles_edge_cases(spark):
    rng = random.Random(4)
    alphabets = {"latin": "abcde ", "greek": "αβγδε ", "han": "中文字", None: "xyz"}
    rows = [
        (i, "".join(rng.choices(alphabets[lang], k=40)), lang)
        for i, lang in enumerate([*alphabets] * 30)
    ]
    examples = spark.createDataFrame(
        [*rows, rows[0], (999, None, "mute")], LABELLED_SCHEMA
    )
    model = fit_language_model(examples, examples_per_language=20, landmarks=12)
    assert model.languages == ["greek", "han", "latin"]
    input_rows = [
        *EDGE_CASE_ROWS,
        (1, "ΒΑΔΕ ΓΑΒ"),
        (2, "12 + 3 €"),
        (3, "文字中"),
        (4, "1 " * 100_000 + "dead bee cab"),
    ]
    predictions = identify_languages(
        make_documents_df(spark, input_rows), model
    ).collect()
    assert len(predictions) == len(input_rows)
    assert {
        row.doc_id for row in predictions if (row.lang_pred, row.score) == ("und", 0)
    } == {9001, 9002, 9003, 2}
    assert [row.lang_pred for row in predictions if row.doc_id in (1, 3, 4)] == [
        "greek",
        "han",
        "latin",
    ]
    assert_extra_columns_preserved(predictions)
    with pytest.raises(ParameterError):
        fit_language_model(examples, landmarks=2)
