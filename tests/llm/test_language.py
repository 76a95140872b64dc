import random
import zlib

import numpy as np
import pytest

from stockferry.llm import queries
from stockferry.llm.language import (
    TrainingConfig,
    fit_language_model,
    predict_languages,
)
from tests.llm.corpus import documents, make_edge_case_rows
from tests.support import to_multiset

# Synthetic languages. The first is written in two scripts (Latin and Cyrillic).
LANGUAGE_SYLLABLES = [
    ("twin", "ka ri mo tu ne"),
    ("twin", "ка ри мо ту не"),
    ("other", "sch ung ber lich ei"),
]


def generate_language_text(syllables, seed):
    rng = random.Random(seed)
    return " ".join("".join(rng.choices(syllables.split(), k=3)) for _ in range(60))


@pytest.fixture(scope="module")
def labelled():
    rows = [
        (
            n,
            generate_language_text(LANGUAGE_SYLLABLES[n % 3][1], n),
            LANGUAGE_SYLLABLES[n % 3][0],
        )
        for n in range(90)
    ]
    return [
        *rows,
        *[rows[0]] * 50,
        (200, generate_language_text("zy xq", 0), None),
        (201, None, "mute"),
        (202, "123", "mute"),
    ]


@pytest.fixture(scope="module")
def model(spark, labelled):
    return fit_language_model(
        documents(spark, labelled), TrainingConfig(sample_rows=25)
    )


def test_held_out_accuracy(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    labels = dict(
        queries.read_table(spark, data_dir, "documents")
        .select("doc_id", "lang")
        .collect()
    )
    report = queries.identify_languages(spark, data_dir).collect()
    held_out = [row for row in report if row.held_out]
    assert {row.doc_id for row in held_out} == {
        doc_id for doc_id in labels if zlib.crc32(str(doc_id).encode()) % 3 == 1
    }
    assert len(report) == len(labels) and all(0 <= row.score <= 1 for row in report)
    assert np.mean([row.lang_pred == labels[row.doc_id] for row in held_out]) >= 0.97
    assert np.mean([row.rejected for row in held_out]) <= 0.05


def test_model_has_centroids_for_each_script_of_a_language(model):
    assert set(model.languages) == {"other", "twin"}
    assert np.linalg.norm(model.centroids, axis=0) == pytest.approx(1, abs=1e-4)
    for lang, syllables in LANGUAGE_SYLLABLES:
        predicted, score, rejected = model.classify(
            generate_language_text(syllables, "unseen").upper()
        )
        assert (predicted, rejected) == (lang, False) and score > 0.9


def test_unknown_language_is_rejected_but_assigned_nearest_label(model):
    predicted, _, rejected = model.classify(generate_language_text("zy xq wob", 1))
    assert rejected and predicted in model.languages


def test_model_is_independent_of_row_order(spark, labelled, model):
    refitted_model = fit_language_model(
        documents(spark, labelled[::-1]).coalesce(1), TrainingConfig(sample_rows=25)
    )
    assert np.array_equal(refitted_model.centroids, model.centroids)


def test_only_texts_without_letters_are_undetermined(spark, model):
    rows = [*make_edge_case_rows(), (1, "12 + 3 🎁 \N{COMBINING ACUTE ACCENT}")]
    predictions = predict_languages(documents(spark, rows), model).collect()
    assert len(predictions) == len(rows)
    assert {row.doc_id for row in predictions if row[1:] == ("und", 0, True)} == {
        9000,
        9001,
        9002,
        1,
    }


def test_empty_training_or_prediction_input(spark, model):
    empty_model = fit_language_model(documents(spark, []))
    assert list(
        to_multiset(predict_languages(documents(spark, [(1, "text")]), empty_model))
    ) == [(1, "und", 0, True)]
    assert predict_languages(documents(spark, []), model).collect() == []
