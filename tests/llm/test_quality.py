from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from scoreloom.llm.quality import (
    TEXT_STATISTIC_NAMES,
    FactorizationMachine,
    QualitySettings,
    classify_quality,
    extract_features,
    fit_quality,
)
from tests.llm.corpus import create_documents_df, random_words, random_text
from tests.support import collect_sorted_rows

LABELS_SCHEMA = "doc_id BIGINT, quality INT"
SMALL_SETTINGS = QualitySettings(buckets=512)


@pytest.fixture
def machine_and_rows():
    weights = np.random.default_rng(0).normal(
        0, 0.3, (len(TEXT_STATISTIC_NAMES) + 32, 4)
    )
    model = FactorizationMachine(np.array([0.3]), weights, np.zeros(1), np.ones(1))
    features = extract_features(
        pa.array(["A b, a.\nc", "", "x x x 1"]), [pa.array([5, -9, 5])], 32
    )
    return model, model.standardise(features)


def test_linear_time_margin_matches_explicit_pairwise_sum(machine_and_rows):
    model, features = machine_and_rows
    for margin, start, end in zip(
        model.margins(features)[0], features.offsets, features.offsets[1:]
    ):
        terms = (
            model.table[features.slots[start:end]] * features.values[start:end, None]
        )
        assert margin == pytest.approx(
            0.3
            + terms[:, 0].sum()
            + sum(a[1:] @ b[1:] for a, b in combinations(terms, 2))
        )


def test_gradient_matches_finite_difference_of_log_loss(machine_and_rows):
    (model, features), labels = machine_and_rows, np.array([1, 0, 0])
    direction = np.random.default_rng(1).normal(size=model.table.shape)

    def compute_log_loss(step):
        margins, _ = model._replace(table=model.table + step * direction).margins(
            features
        )
        return np.logaddexp(0, (1 - 2 * labels) * margins).mean()

    assert (model.gradient(features, labels)[1] * direction).sum() == pytest.approx(
        (compute_log_loss(1e-6) - compute_log_loss(-1e-6)) / 2e-6
    )


def test_learns_xor_interaction_between_word_and_metadata(spark):
    rows = [
        (doc_id, ["apple", "berry"][doc_id % 2], ["blog", "shop"][doc_id // 2 % 2])
        for doc_id in range(400)
    ]
    labels = [(doc_id, (doc_id + doc_id // 2) % 2) for doc_id in range(400)]
    docs_df = create_documents_df(
        spark, rows, "doc_id BIGINT, text STRING, site STRING"
    )
    model = fit_quality(
        docs_df,
        spark.createDataFrame(labels[:300], LABELS_SCHEMA),
        ["site"],
        SMALL_SETTINGS,
    )
    assert (
        collect_sorted_rows(classify_quality(docs_df, model), "doc_id", "predicted")
        == labels
    )


def test_separates_spam_from_prose_on_held_out_and_edge_case_rows(spark):
    # Synthetic spam: a few uppercase words repeated many times.
    def make_spam(seed, repeats=15):
        return "!! ".join(random_words(seed, 4) * repeats).upper()

    rows = [
        (
            doc_id,
            random_text(doc_id, 60) if doc_id % 3 else make_spam(doc_id),
            float(doc_id % 7),
        )
        for doc_id in range(300)
    ]
    mostly_spam = f"{random_text(1, 500)} {make_spam(1, 60_000)}"
    edge_case_rows = [
        (None, "no id", None),
        (400, None, None),
        (401, "", float("nan")),
        (402, mostly_spam, -1.0),
        rows[1],
    ]
    labels = [(doc_id, int(doc_id % 3 > 0)) for doc_id in range(200)] + [
        (None, 1),
        (1, 1),
        (2, None),
        (4, 7),
        (999, 0),
    ]
    docs_df = create_documents_df(
        spark, rows + edge_case_rows, "doc_id BIGINT, text STRING, size DOUBLE"
    )
    model = fit_quality(
        docs_df, spark.createDataFrame(labels, LABELS_SCHEMA), ["size"], SMALL_SETTINGS
    )
    scored_pdf = classify_quality(docs_df, model).toPandas()
    assert len(scored_pdf) == 305 and scored_pdf.score.between(0, 1).all()
    eval_pdf = scored_pdf[
        scored_pdf.doc_id.between(200, 299) | (scored_pdf.doc_id == 402)
    ]
    assert (eval_pdf.predicted == (eval_pdf.doc_id % 3 > 0)).all()
    retrained_model = fit_quality(
        docs_df.repartition(5),
        spark.createDataFrame(labels[::-1], LABELS_SCHEMA),
        ["size"],
        SMALL_SETTINGS,
    )
    np.testing.assert_array_equal(retrained_model.machine.table, model.machine.table)


def test_scores_one_half_without_labels_and_learns_from_single_label(spark):
    docs_df = create_documents_df(spark, [(1, "some text"), (2, None)])
    untrained_model = fit_quality(
        docs_df, spark.createDataFrame([], LABELS_SCHEMA), settings=SMALL_SETTINGS
    )
    assert collect_sorted_rows(classify_quality(docs_df, untrained_model)) == [
        (1, 0.5, 1),
        (2, 0.5, 1),
    ]
    assert (
        classify_quality(create_documents_df(spark, []), untrained_model).collect()
        == []
    )
    negative_only_model = fit_quality(
        docs_df, spark.createDataFrame([(1, 0)], LABELS_SCHEMA), settings=SMALL_SETTINGS
    )
    assert collect_sorted_rows(
        classify_quality(docs_df, negative_only_model), "doc_id", "predicted"
    )[0] == (1, 0)
