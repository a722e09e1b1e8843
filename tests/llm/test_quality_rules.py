from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from loadlens.llm import quantile_sketch
from loadlens.llm.quality_rules import SIGNALS, filter_documents, evaluate_documents
from tests.comparing import assert_rows
from tests.llm.corpora import documents, make_edge_case_rows, prose, table, split_words


def compute_expected_counts(text: str | None) -> tuple:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated = {
        start + i
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for i in range(8)
    }
    symbols = re.findall("[#*$%&|<>]", text or "")
    counts = (
        len(words),
        sum(map(len, words)),
        len(symbols),
        len(lines) - len(set(lines)),
    )
    return (
        *counts,
        len(repeated),
        len(words) < 20 or 100 * len(repeated) > 30 * len(words),
    )


def test_metrics_match_reference_counts(spark):
    rng = random.Random(0)
    nine_words = "a b c d e f g h i "
    fragments = ["a ", "a ", "a ", "b\n", "A\r\n", "<é> ", " \n", "a\t"]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(90))) for _ in range(150)]
    # A repeated-word ratio of exactly 30% passes; slightly more fails.
    texts += [f"{nine_words}{prose(1, filler)} {nine_words}" for filler in (42, 41)] + [
        "x " * 9
    ]
    rows = [*enumerate(texts, 1000), *make_edge_case_rows()]
    assert_rows(
        evaluate_documents(
            documents(spark, rows, "n_words", "group", "identity", "kept")
        ),
        "doc_id n_words word_chars n_symbols n_dup_lines n_repeat_words base_failed",
        [(doc_id, *compute_expected_counts(text)) for doc_id, text in rows],
    )


def test_thresholds_depend_on_language_and_source(spark):
    def make_compound_text(seed: int) -> str:
        return prose(seed, 80, "schaft keiten ungen lichen werks ober")

    def make_markup_text(seed: int) -> str:
        return prose(seed, 80).replace(" ", "| ", 30)

    baseline_rows = [(prose(seed, 80), "en", "news") for seed in range(300)]
    baseline_rows += [(make_markup_text(seed), "en", "wiki") for seed in range(60)]
    baseline_rows += [(make_compound_text(seed), None, None) for seed in range(60)]
    cases = {
        (make_markup_text(1), "en", "news"): "symbols",
        (make_compound_text(1), "en", "rare"): "long_words",
        (make_compound_text(1), None, "rare"): "",
        (make_compound_text(1), "rare", "rare"): "long_words",
        (prose(1, 80).upper(), "en", "wiki"): "capitals",
        (prose(1, 80) + "\nbuy now" * 4, "en", "news"): "repeated_lines",
        (" ".join(f"{n} word" for n in range(40)), "en", "news"): "letterless_words",
        (re.sub(r"(\w+)", r"\1 \1 \1", prose(1, 30)), "en", "news"): "doubled_words",
    }
    docs = documents(
        spark, [(doc_id, *row) for doc_id, row in enumerate([*cases, *baseline_rows])]
    )
    reasons = enumerate([*cases.values(), *[""] * len(baseline_rows)])
    expected = [(doc_id, reason, not reason) for doc_id, reason in reasons]
    assert_rows(evaluate_documents(docs), "doc_id exceeded kept", expected)


def compute_expected_violations(row, group_rows: list, corpus: list) -> str:
    """Return the signals exceeding their thresholds, using exact quantiles rounded up to sketch bucket bounds."""

    def compute_quantile(
        rows: list, q: float, numerator: str, denominator: str | None = None
    ) -> float:
        values = [
            record[numerator] / (record[denominator] if denominator else 1)
            for record in rows
        ]
        exact = max(
            np.quantile(values, q, method="inverted_cdf"), quantile_sketch.MIN_VALUE
        )
        return 1.02 ** np.ceil(np.log(exact) / np.log(1.02))

    def compute_threshold(signal: tuple[str, str]) -> float:
        q1, q3 = (compute_quantile(group_rows, q, *signal) for q in (0.25, 0.75))
        tail_spread = compute_quantile(corpus, 0.99, *signal) - compute_quantile(
            corpus, 0.75, *signal
        )
        noise_levels = [
            max(q3, 1) / compute_quantile(group_rows, 0.25, col) ** 0.5
            for col in ("n_words", signal[1])
        ]
        return q3 + 3 * max(q3 - q1, noise_levels[0], min(tail_spread, noise_levels[1]))

    return ",".join(
        name
        for name, cols in SIGNALS.items()
        if row[cols[0]] / row[cols[1]] > compute_threshold(cols)
    )


def test_violations_match_exact_quantiles_and_vary_by_group(spark):
    def make_noisy_text(seed: int, num_words: int) -> str:
        symbol_ratio = seed % 5 == 0 and seed / 100
        return prose(seed, num_words).replace(
            " ", "# ", int(symbol_ratio * num_words)
        ) + "\nmore" * (seed % 7)

    word_counts = {"short": 40, "long": 900}
    rows = [
        (make_noisy_text(seed, word_counts[source]), "en", source)
        for source in word_counts
        for seed in range(60)
    ]
    docs = documents(spark, [(doc_id, *row) for doc_id, row in enumerate(rows)])
    results = evaluate_documents(docs).orderBy("doc_id").collect()
    assert not any(row.base_failed for row in results)
    for group_rows in (results[:60], results[60:]):
        assert all(
            row.exceeded == compute_expected_violations(row, group_rows, results)
            for row in group_rows
        )
    # Both have a symbol-to-word ratio of 0.3, which is within sampling noise only for short texts.
    assert results[30].kept and not results[90].kept


def test_value_equal_to_threshold_passes(spark):
    docs = documents(spark, enumerate([prose(0, 30).replace(" ", "# ") + "#"] * 9))
    assert_rows(
        evaluate_documents(docs, reach=0),
        "n_words n_symbols kept",
        [(30, 30, True)] * 9,
    )


def test_filter_preserves_columns_and_duplicates_without_python_udfs(spark):
    valid_rows = [(1, prose(1, 20)), (1, prose(1, 20)), (None, prose(2, 60_000))]
    invalid_rows = [(1, prose(1, 19)), (None, None), (3, "")]
    filtered_df = filter_documents(
        documents(spark, valid_rows + invalid_rows, "identity", "row")
    )
    assert_rows(
        filtered_df,
        "doc_id text identity row",
        [(*row, "mine", "mine") for row in valid_rows],
    )
    plan = filtered_df._jdf.queryExecution().executedPlan().toString()
    assert not re.search("Python|Arrow|Pandas|hashpartitioning", plan)


def test_handles_empty_input(spark):
    assert evaluate_documents(documents(spark, [])).collect() == []


def test_merged_sketches_approximate_global_quantiles(spark):
    values = np.random.default_rng(0).lognormal(0, 2, 3000)
    rows = [(i % 7, value) for i, value in enumerate([*values, None])]
    values_df = table(spark, "part int, value double", rows)
    sketches_df = quantile_sketch.sketch(values_df, ["part"], F.col("value"))
    count, *estimates = quantile_sketch.quantiles(
        sketches_df, [], {"low": 0.1, "high": 0.9}
    ).first()
    exact = np.quantile(values, [0.1, 0.9], method="inverted_cdf")
    assert count == 3000 and estimates == pytest.approx(exact * 1.01, rel=0.01)
