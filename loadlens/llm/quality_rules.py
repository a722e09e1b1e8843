"""Quality rules with thresholds learned per language and source, using only built-in functions.

A document fails outright if it is very short or highly repetitive. The rest are measured on several
*signals*, where higher is always worse. Each signal's threshold lies well above the upper quartile
for the document's language and source. Long words are therefore accepted in groups where they are
common, and a clean group loses no documents, unlike with a fixed percentile cutoff.

The margin above the quartile is measured in *spreads*, also derived from the quantile sketches. A
spread is the group's interquartile range (IQR), with two lower bounds because the IQR is zero for
rare signals. The first is the sampling *noise* of a ratio in one of the group's short documents,
which decreases with the square root of the word count. The second is the corpus-wide tail up to the
99th percentile, capped at the noise for the signal's own denominator. Any longer tail is attributed
to low-quality documents.

A null text has no words and fails. A null language or source forms its own group. Texts are never
truncated. Duplicate rows are each counted and get the same result, and a value equal to its
threshold passes. Empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_join,
    array_remove,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    explode,
    get,
    greatest,
    inline,
    least,
    length,
    lit,
    map_from_arrays,
    map_from_entries,
    regexp_count,
    size,
    sort_array,
    split,
    sqrt,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
    zip_with,
)

from loadlens.execution import materialize
from loadlens.llm import quantile_sketch
from loadlens.llm.expressions import bind_once
from loadlens.operators.joins import look_up

MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30
REPEAT_NGRAM_SIZE = 8

# Each signal's numerator and denominator.
SIGNALS = {
    "long_words": ("word_chars", "n_words"),
    "symbols": ("n_symbols", "n_words"),
    "repeated_lines": ("n_dup_lines", "n_lines"),
    "capitals": ("n_capitals", "word_chars"),
    "letterless_words": ("n_letterless_words", "n_words"),
    "doubled_words": ("n_doubled_words", "n_words"),
}
QUANTILES = {"lower": 0.25, "upper": 0.75, "tail": 0.99}


def evaluate_documents(
    docs: DataFrame, reach: float = 3.0, min_docs: int = 50
) -> DataFrame:
    """Return each row's ``doc_id``, metrics, ``base_failed``, ``kept`` and ``exceeded`` signals.

    Each threshold is the upper quartile plus ``reach`` times the spread. A group with fewer than
    ``min_docs`` documents falls back to the thresholds for its language, then for the corpus.
    Columns other than ``doc_id``, ``text``, ``lang`` and ``source`` are ignored.
    """
    return _evaluate_rules(docs, col("doc_id"), reach, min_docs)


def filter_documents(
    docs: DataFrame, reach: float = 3.0, min_docs: int = 50
) -> DataFrame:
    """Return the rows that :func:`evaluate_documents` keeps, with all columns unchanged.

    Rows are materialized with their metrics and joined only to the thresholds table, so no text is
    shuffled as long as that table is small enough to broadcast.
    """
    evaluated = _evaluate_rules(docs, struct("*").alias("row"), reach, min_docs)
    return evaluated.filter("kept").select("row.*")


def measures(text: Column) -> Column:
    """Return a struct of the counts used by the rules. Words are split on ASCII whitespace."""
    text = coalesce(text, lit(""))

    def compute_counts(parts: Column) -> Column:
        words, lines = parts["words"], parts["lines"]
        counts = {
            "n_words": size(words),
            "word_chars": length(array_join(words, "")),
            "n_symbols": regexp_count(text, lit("[#*$%&|<>]")),
            "n_dup_lines": size(lines) - size(array_distinct(lines)),
            "n_repeat_words": bind_once(
                _ngram_hashes(words), _count_words_in_repeated_ngrams
            ),
            "n_lines": size(lines),
            "n_capitals": regexp_count(text, lit(r"\p{Lu}")),
            "n_letterless_words": regexp_count(
                concat(lit(" "), text), lit(r"\s[^\s\p{L}]++(?!\S)")
            ),
            "n_doubled_words": size(
                F.filter(words, lambda word, i: word == get(words, i + 1))
            ),
        }
        return struct(
            *(value.cast("bigint").alias(name) for name, value in counts.items())
        )

    words = array_remove(split(text, r"\s"), "")
    lines = F.filter(split(text, "\n"), lambda line: line.rlike(r"\S"))
    return bind_once(struct(words.alias("words"), lines.alias("lines")), compute_counts)


def _ngram_hashes(words: Column) -> Column:
    """Compute a 64-bit hash of each word n-gram by combining the hashes of its two halves."""
    hashes = words
    for half_size in (2**power for power in range(REPEAT_NGRAM_SIZE.bit_length() - 1)):
        hashes = _hash_pairs_at_offset(hashes, half_size)
    return F.slice(hashes, 1, greatest(size(words) - REPEAT_NGRAM_SIZE + 1, lit(0)))


def _hash_pairs_at_offset(items: Column, offset: int) -> Column:
    def hash_pairs(values: Column) -> Column:
        shifted = F.slice(values, offset + 1, size(values))
        return zip_with(values, shifted, lambda left, right: xxhash64(left, right))

    return bind_once(items, hash_pairs)


def _count_words_in_repeated_ngrams(windows: Column) -> Column:
    """Count the words covered by an n-gram that occurs more than once."""

    def find_repeated_starts(sorted_ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, i: Column) -> Column:
            neighbors = (get(sorted_ngrams, i + step)["hash"] for step in (-1, 1))
            return ngram["hash"].isin(*neighbors)

        return sort_array(F.filter(sorted_ngrams, is_duplicate)["start"])

    def count_covered_words(starts: Column) -> Column:
        def count_non_overlapping(start: Column, i: Column) -> Column:
            return least(get(starts, i + 1) - start, lit(REPEAT_NGRAM_SIZE))

        return aggregate(
            transform(starts, count_non_overlapping), lit(0), lambda acc, n: acc + n
        )

    ngrams = transform(windows, lambda x, i: struct(x.alias("hash"), i.alias("start")))
    n_repeated = bind_once(
        bind_once(sort_array(ngrams), find_repeated_starts), count_covered_words
    )
    return when(size(array_distinct(windows)) < size(windows), n_repeated).otherwise(0)


def _evaluate_rules(
    docs: DataFrame, passthrough_col: Column, reach: float, min_docs: int
) -> DataFrame:
    n_words = col("n_words")
    too_repetitive = 100 * col("n_repeat_words") > MAX_REPEATED_PERCENT * n_words
    # Null struct fields compare equal, which makes the join key null-safe.
    group = struct("lang", "source").alias("group")
    counts = materialize(
        docs.select(passthrough_col, group, inline(array(measures(col("text")))))
    )
    metrics = counts.withColumn("base_failed", (n_words < MIN_WORDS) | too_repetitive)
    thresholds = _compute_thresholds(
        metrics.filter(~col("base_failed")), reach, min_docs
    )
    exceeded = (
        when(_signal_ratio(name) > col("limits")[name], name) for name in SIGNALS
    )
    return (
        look_up(metrics, thresholds, ["group"], "left")
        .withColumn("exceeded", concat_ws(",", *exceeded))
        .withColumn("kept", ~col("base_failed") & (col("exceeded") == ""))
        .drop("group", "limits")
    )


def _signal_ratio(name: str) -> Column:
    return try_divide(*SIGNALS[name])


def _compute_thresholds(metrics: DataFrame, reach: float, min_docs: int) -> DataFrame:
    """Return each ``group`` with ``limits``, a struct holding one threshold per signal."""

    def compute_threshold(name: str) -> Column:
        profile, (_, denominator) = col("profile"), SIGNALS[name]
        lower, upper, tail = (
            profile[name][field] for field in ("lower", "upper", "corpus_tail")
        )

        def estimate_noise(count_col: str) -> Column:
            return greatest(upper, lit(1.0)) / sqrt(profile[count_col]["lower"])

        spread = greatest(
            upper - lower,
            estimate_noise("n_words"),
            least(tail, estimate_noise(denominator)),
        )
        return (upper + reach * spread).alias(name)

    thresholds = struct(*map(compute_threshold, SIGNALS)).alias("limits")
    return materialize(
        _compute_group_quantiles(metrics, min_docs).select("group", thresholds)
    )


def _compute_group_quantiles(metrics: DataFrame, min_docs: int) -> DataFrame:
    """Return each ``group`` with ``profile``, a map of signal and denominator names to quantiles."""
    sketch_cols = {name: _signal_ratio(name) for name in SIGNALS}
    sketch_cols |= {
        denominator: col(denominator) for _, denominator in SIGNALS.values()
    }
    values_by_name = map_from_arrays(
        lit(list(sketch_cols)), array(*sketch_cols.values())
    )
    values = metrics.select("group", explode(values_by_name).alias("name", "value"))
    sketches = materialize(
        quantile_sketch.sketch(values, ["group", "name"], col("value"))
    )
    sketches = sketches.withColumn("language", struct("group.lang"))

    def compute_quantiles(keys: list[str], level: str, min_count: int) -> DataFrame:
        level_quantiles = when(col("count") >= min_count, struct(*QUANTILES)).alias(
            level
        )
        return quantile_sketch.quantiles(sketches, keys, QUANTILES).select(
            *keys, level_quantiles
        )

    levels = compute_quantiles(["group", "language", "name"], "own", min_docs)
    for keys, level, min_count in (
        (["language", "name"], "of_language", min_docs),
        (["name"], "of_corpus", 0),
    ):
        levels = look_up(levels, compute_quantiles(keys, level, min_count), keys)
    baseline = coalesce("own", "of_language", "of_corpus")
    tail = col("of_corpus.tail") - col("of_corpus.upper")
    entries = collect_list(struct("name", baseline.withField("corpus_tail", tail)))
    return levels.groupBy("group").agg(map_from_entries(entries).alias("profile"))
