from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest

from loadlens.llm import language, queries
from tests.comparing import collect_sorted_rows
from tests.llm.corpora import documents, prose

# Syllables for three synthetic languages.
SYLLABLES = {
    "aa": "an ble th er ing",
    "bb": "sch ung ein ä keit",
    "cc": "да не ко ст ра",
}


def sample(lang: str, seed: int, num_words: int) -> str:
    return prose(seed, num_words, SYLLABLES[lang])


@pytest.fixture(scope="module")
def labelled():
    rows = [
        (seed, sample(lang, seed, 60), lang) for lang in SYLLABLES for seed in range(20)
    ]
    return [
        *rows,
        (1, None, "aa"),
        (2, "", "dd"),
        (3, sample("aa", 0, 50), None),
        rows[0],
    ]


def test_prediction_uses_full_text_and_handles_edge_cases(spark, labelled):
    model = language.train_language_model(
        documents(spark, labelled, "window"), steps=60
    )
    assert model.languages == ("aa", "bb", "cc")
    expected = {sample(lang, 99, 8): lang for lang in SYLLABLES}
    expected[f"{sample('aa', 1, 3000)} {sample('bb', 1, 60_000)}"] = "bb"
    expected |= {None: "und", "": "und", "12 + 3 = 15 😀": "und"}
    docs = documents(
        spark, [(None, text) for text in expected] * 2, "score", "lang_pred", "other"
    )
    result_df = language.identify_language(docs, model)
    assert result_df.columns == docs.columns and result_df.count() == 2 * len(expected)
    for text, lang, score in collect_sorted_rows(
        result_df, "text", "lang_pred", "score"
    ):
        assert lang == expected[text] and (
            score == 0 if lang == "und" else 0.5 < score <= 1
        )
    assert language.identify_language(documents(spark, []), model).collect() == []


def test_training_on_bounded_sample_is_independent_of_row_order(spark, labelled):
    model, reversed_model = (
        language.train_language_model(documents(spark, rows), most_windows=50, steps=3)
        for rows in (labelled, labelled[::-1])
    )
    assert all(map(np.array_equal, model.weights, reversed_model.weights))


@pytest.mark.parametrize(
    "rows, expected", [([], ("und", 0)), ([(1, "text", "aa")], ("aa", 1))]
)
def test_handles_fewer_than_two_training_languages(spark, rows, expected):
    model = language.train_language_model(documents(spark, rows))
    result_df = language.identify_language(documents(spark, [(1, "word")]), model)
    assert collect_sorted_rows(result_df, "lang_pred", "score") == [expected]


def test_probabilities_match_naive_convolution():
    model = language._init_model(("aa", "bb", "cc"), 2, np.random.default_rng(2))
    text = f"ABC {sample('cc', 0, 30)}"
    data = text.encode().lower()
    expected = np.zeros(3)
    embedded = model.embedding[[*data, *[256] * 2 * language.WINDOW_SIZE]]
    for start in range(0, len(data), language.WINDOW_SIZE):
        pooled = []
        for weights, width in zip(
            model.filters.T, np.repeat(language.FILTER_WIDTHS, 2)
        ):
            patches = (
                embedded[start + offset :][:width].ravel()
                for offset in range(language.WINDOW_SIZE)
            )
            pooled.append(max(patch @ weights[: len(patch)] for patch in patches))
        exp_logits = np.exp(
            np.maximum(pooled + model.filter_bias, 0) @ model.output + model.output_bias
        )
        expected += (
            exp_logits
            / exp_logits.sum()
            * len(data[start:][: language.WINDOW_SIZE])
            / len(data)
        )
    assert language._predict_probabilities(model, pa.array([text]))[0] == pytest.approx(
        expected, rel=1e-5
    )


def test_ties_resolve_to_first_language(spark):
    model = language._init_model(("aa", "bb"), 2, np.random.default_rng(2))
    model.output[:] = 0
    result_df = language.identify_language(documents(spark, [(1, "word")]), model)
    assert collect_sorted_rows(result_df, "lang_pred", "score") == [("aa", 0.5)]


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(1)
    initial_model = language._init_model(("aa", "bb"), 2, rng)
    model = language.LanguageModel(
        initial_model.languages, *(w.astype(float) for w in initial_model.weights)
    )
    windows = rng.integers(256, size=(3, language.WINDOW_SIZE + 4))
    targets = np.array([0, 1, 1])

    def compute_loss() -> float:
        probabilities = model.classify(model.convolve(windows)[1].max(axis=0))[1]
        return -np.log(probabilities[np.arange(3), targets]).mean()

    for weight, gradient in zip(
        model.weights, language.compute_gradients(model, windows, targets)
    ):
        loss_before = compute_loss()
        delta = 1e-7 * rng.standard_normal(weight.shape) * (gradient != 0)
        weight += delta
        assert gradient.any() and compute_loss() - loss_before == pytest.approx(
            (gradient * delta).sum(), rel=1e-3
        )


def test_accuracy_on_held_out_documents(spark, recorded):
    ground_truth_df = spark.read.parquet(f"{recorded}/documents.parquet")
    held_out_df = (
        queries.identify_languages(spark, recorded)
        .filter("held_out")
        .join(ground_truth_df, "doc_id")
    )
    count, accuracy = held_out_df.selectExpr(
        "count(*)", "avg(int(lang = lang_pred))"
    ).first()
    assert count > 200 and accuracy >= 0.98
