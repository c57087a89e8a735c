"""Tests for classifying held-out texts and rejecting unknown languages, using synthetic data."""

import base64
import random

import numpy as np
import pytest

from farelake.llm import language
from tests import rows
from tests.llm.texts import collect_sorted_by_id, documents, generate_prose

# The second language is written in two scripts.
LANGUAGE_STYLES = [
    ("north", "sk rv ld fj gr nn yr ok un ar".split(), ["ok", "at"]),
    ("south", "la mi to ra ne po si cu de ba".split(), ["la", "de"]),
    ("south", list(map(chr, range(0x430, 0x440))), ["и"]),
]


def generate_labelled_texts(
    texts_per_style: int, min_words: int
) -> list[tuple[str, str]]:
    return [
        (lang, generate_prose(min_words + seed, (min_words, seed), *style))
        for lang, *style in LANGUAGE_STYLES
        for seed in range(texts_per_style)
    ]


@pytest.fixture(scope="module")
def training(spark):
    invalid_rows = [(None, "no label"), ("digits", "123"), ("nothing", None)]
    duplicates = [("north", "skrv " * 50)] * 200
    return spark.createDataFrame(
        generate_labelled_texts(60, 100) + invalid_rows + duplicates,
        "lang string, text string",
    )


@pytest.fixture(scope="module")
def model(training) -> language.LanguageModel:
    return language.fit_language_model(training, sample_size=100)


def test_held_out_texts_of_any_length_are_identified_and_accepted(spark, model):
    langs, texts = zip(
        *generate_labelled_texts(10, 12),
        *generate_labelled_texts(10, 300),
        *generate_labelled_texts(1, 30_000),
    )
    actual = collect_sorted_by_id(
        language.identify_languages(documents(spark, texts), model)
    )
    assert [(row.lang_pred, row.rejected) for row in actual] == [
        (lang, False) for lang in langs
    ]
    assert all(0 < row.score <= 1 for row in actual)


def test_fits_separate_centroid_per_script(spark, training, model):
    docs = documents(
        spark,
        [text for lang, text in generate_labelled_texts(3, 130) if lang == "south"],
    )
    single_centroid_model = language.fit_language_model(
        training, sample_size=100, centroids=1
    )
    assert single_centroid_model.languages == ("north", "south")
    actual, baseline = (
        collect_sorted_by_id(language.identify_languages(docs, fitted))
        for fitted in (model, single_centroid_model)
    )
    assert all(
        row.score > 1.15 * baseline_row.score
        for row, baseline_row in zip(actual, baseline, strict=True)
    )


def test_prediction_uses_full_text(spark, model):
    text = f"{generate_prose(60, 1, *LANGUAGE_STYLES[1][1:])} {generate_prose(5000, 1, *LANGUAGE_STYLES[0][1:])}"
    assert (
        language.identify_languages(documents(spark, [text]), model).first().lang_pred
        == "north"
    )


def test_texts_far_from_every_centroid_are_rejected(spark, model):
    outliers = [
        generate_prose(200, 1),
        base64.b64encode(random.Random(1).randbytes(900)).decode(),
        "日",
    ]
    non_alphabetic = [None, "", " 12 ?! \u0301"]
    docs = documents(spark, outliers + non_alphabetic)
    actual = collect_sorted_by_id(language.identify_languages(docs, model))
    assert all(row.lang_pred in model.languages for row in actual[:3])
    assert [row[2:4] for row in actual[3:]] == [("und", 0.0)] * 3
    assert language.drop_unknown_languages(docs, model).isEmpty()


def test_model_is_invariant_to_row_order_and_duplicates(training, model):
    refitted = language.fit_language_model(
        training.union(training).repartition(5), sample_size=100
    )
    assert refitted.languages == model.languages
    assert np.allclose(refitted.centroids, model.centroids)


def test_model_fitted_without_labels_rejects_only_non_alphabetic_texts(spark, training):
    empty_model = language.fit_language_model(training.filter("lang IS NULL"))
    actual = collect_sorted_by_id(
        language.identify_languages(documents(spark, ["text", "1"]), empty_model)
    )
    assert [row[2:] for row in actual] == [("und", 0.0, False), ("und", 0.0, True)]


def test_ties_are_broken_by_language_name(spark):
    tied_df = spark.createDataFrame(
        [("b", "same"), ("a", "same")], "lang string, text string"
    )
    result_df = language.identify_languages(
        tied_df, language.fit_language_model(tied_df)
    )
    assert rows.values(result_df, "lang_pred") == ["a", "a"]
