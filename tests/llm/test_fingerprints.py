from __future__ import annotations

import pytest

from loadlens.llm.fingerprints import fingerprint, estimate_jaccard, cluster_documents
from tests.comparing import assert_rows
from tests.llm.corpora import (
    cluster_by_brute_force,
    documents,
    replace_random_words,
    make_near_duplicate_texts,
    make_edge_case_rows,
    prose,
    build_shingles,
    table,
)


def test_jaccard_estimate_is_close_to_exact_similarity(spark):
    base = prose(1, 400)
    candidates = [
        *(replace_random_words(base, 0, edits) for edits in (0, 5, 20, 60)),
        prose(2, 400),
        None,
    ]
    pairs_df = table(
        spark,
        "one string, other string",
        [(base, candidate) for candidate in candidates],
    )
    estimates = pairs_df.select(
        "other", estimate_jaccard(fingerprint("one"), fingerprint("other"))
    ).collect()
    for candidate, estimate in estimates:
        base_shingles = build_shingles(base, 5)
        candidate_shingles = build_shingles(candidate, 5)
        exact = len(base_shingles & candidate_shingles) / len(
            base_shingles | candidate_shingles
        )
        assert estimate == pytest.approx(
            exact, abs=3 * (exact * (1 - exact) / 128) ** 0.5
        )


def test_fingerprint_depends_only_on_text(spark):
    rows = make_edge_case_rows()
    docs = documents(spark, rows + rows[::-1], "fingerprint")
    fingerprint_rows = docs.select("text", fingerprint("text")).collect()
    by_text = dict(fingerprint_rows)
    assert len(fingerprint_rows) == 2 * len(rows) and len(set(fingerprint_rows)) == len(
        by_text
    )
    assert by_text[None] == by_text[""] == "0" * 512
    assert len(set(by_text.values())) == len(by_text) - 2


def test_clusters_match_brute_force(spark):
    texts = [*make_near_duplicate_texts(), None, "", ""]
    expected = list(enumerate(cluster_by_brute_force(texts, 5)))
    rows = [*enumerate(texts), (0, texts[0]), (None, texts[0]), (None, "alone")]
    clusters_df = cluster_documents(documents(spark, rows, "class_id"))
    assert_rows(
        clusters_df, "doc_id class_id", [*expected, (0, 0), (None, 0), (None, None)]
    )


def test_handles_empty_input(spark):
    assert documents(spark, []).select(fingerprint("text")).collect() == []
