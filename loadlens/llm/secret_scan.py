"""Finding and redacting credentials, in built-in functions only.

A broad pattern finds *candidates*: long tokens, assigned values, passwords in URLs and private
keys. Most of them are long words, checksums or placeholders. A random forest, trained on labelled
findings and compiled into a SQL expression, tells the secrets from those. Nothing is shuffled.

A *finding* is a row of ``candidate``, the text ``before`` and ``after`` it, and the ``path`` of its
document. For training it also has ``is_secret``.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_max,
    coalesce,
    col,
    concat_ws,
    expr,
    get,
    isnotnull,
    left,
    lit,
    regexp_count,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    right,
    size,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from loadlens.execution import with_costly_column
from loadlens.llm.expressions import bind_once, running_totals
from loadlens.llm.forest import RandomForest

REDACTION_MARKER = "[SECRET]"
CONTEXT_CHARS = 48

# Words of which identifiers and placeholders are usually made.
DICTIONARY = """
access account admin api application auth bar build cache change client config connection
controller data default demo dummy enter environ error example factory false file foo get handler
here hidden home index insert internal key list local main manager message name none null number
password path placeholder private project public redacted replace request response sample secret
server service session settings source string system test the this todo token true type undefined
user value with your
""".split()

# Words that go with a credential, a password in particular, an identifier, or a stand-in.
_SECRET_WORDS = "key|token|secret|credentials?|auth|authorization|bearer|apikey"
_PASSWORD_WORDS = "password|passwd|passphrase|pass|pwd"
_IDENTIFIER_WORDS = (
    r"sha\d*|md5|hash|checksum|digest|commit|revision|etag|u?u?id|base64|integrity"
)
_EXAMPLE_WORDS = r"example(?!\.\w)|sample|dummy|fake|placeholder"

# Parts of the paths of harmless files, and of files that tend to hold credentials.
_HARMLESS_PATHS = "tests?|examples?|samples?|fixtures?|docs?|readme|lock"
_SENSITIVE_PATHS = "env|config|settings|secrets?|credentials|deploy|prod|production"

# How the credentials of widely used services and formats begin.
_ISSUER_PREFIXES = "AKIA|ASIA|AIza|gh[pousr]_|github_pat_|glpat-|xox[abprs]-|[sr]k_live_|sk-|eyJ|-----BEGIN"

# A private key may have headers, and its line breaks may be escaped or lie between quoted lines.
# It needs a body, and without an END line it reaches only as far as lines of base64 do.
_KEY_LABEL = r"[A-Z0-9 ]{0,20}PRIVATE KEY(?: BLOCK)?-----"
_BASE64 = "[A-Za-z0-9+/=]"
_BREAK = r"""(?:[\s"']|\\[nr]|[,+](?=\s))"""
_PRIVATE_KEY_PATTERN = (
    rf"-----BEGIN {_KEY_LABEL}{_BREAK}*+(?:[A-Za-z-]++: [^\n\\]*+{_BREAK}++)*+{_BASE64}{{24,}}+"
    rf"(?:(?:{_BREAK}++{_BASE64}{{24,}}+)*+(?:{_BREAK}++{_BASE64}++){{0,2}}{_BREAK}*+"
    rf"-----END {_KEY_LABEL}|(?:{_BREAK}++{_BASE64}{{24,}}+)*+(?:{_BREAK}++{_BASE64}++(?<==))?)"
)

# A value is taken whole only after a name that suggests a credential. Any other may be a URL or a
# command with a credential somewhere inside.
_SECRET_ASSIGNMENT_PATTERN = rf"""[=:](?<=(?i:{_SECRET_WORDS}|{_PASSWORD_WORDS})["'\]]{{0,2}}\h{{0,40}}[=:])[=>]?\h*+"""
_PLAIN_VALUE_LOOKAHEAD = r"(?!-----BEGIN|(?i:bearer|basic|token) |\w*:?//)"

# A match is a candidate, with the operator, blanks and quote that lead up to it if it is a value.
_CANDIDATE_PATTERNS = (
    _PRIVATE_KEY_PATTERN,
    r""":[^\s"':@/]{4,}+(?=@)""",
    *(
        rf"{_SECRET_ASSIGNMENT_PATTERN}{end}{_PLAIN_VALUE_LOOKAHEAD}(?:[^{end}\\\n]|\\.){{6,}}+(?={end})"
        for end in "\"'"
    ),
    rf"""{_SECRET_ASSIGNMENT_PATTERN}{_PLAIN_VALUE_LOOKAHEAD}(?:[^\s"',;&]|[,;&](?![\w ]{{1,30}}=|[\s"']|\z)){{6,}}+""",
    rf"""[=:][=>]?+\h*+["']?{_PLAIN_VALUE_LOOKAHEAD}(?![\w-]++[=:]\h*+["']?\w)[^\s"',;&]{{6,}}+""",
    r"""(?<![\w+/-])[\w+/-]{16,}+(?:\.[\w-]{10,}+){0,2}(?:==?+(?!\h*+["']|[\w$<{]))?""",
)
_CANDIDATE_REGEX = rf"(?:(?<![\w+/-])|(?=[=:]))(?:{'|'.join(_CANDIDATE_PATTERNS)})"
_ASSIGNMENT_PREFIX_PATTERN = r"""\A(?:[=:][=>]?\h*["']?)?"""
_CHARACTER_RUNS = "[a-z]+|[A-Z]+|[0-9]+|[^a-zA-Z0-9]+"


def train_secret_filter(
    findings: DataFrame, most_findings: int = 20_000, trees: int = 24, depth: int = 10
) -> RandomForest:
    """Fit the forest to at most ``most_findings`` distinct labelled findings, drawn by a hash.

    Findings without a label or a candidate are skipped, and there must be some others. Only their
    features are collected, never the candidates themselves.
    """
    columns = "candidate", "before", "after", "path", "is_secret"
    usable = findings.filter(isnotnull("is_secret") & (F.length("candidate") > 0))
    measured = usable.select(
        xxhash64(*columns).alias("draw"),
        features(*map(col, columns[:4])).alias("features"),
        col("is_secret").cast("double"),
    )
    sample = measured.distinct().orderBy("draw").limit(most_findings).collect()
    if not sample:
        raise ValueError("there is no labelled finding to learn from")
    values = np.array([row["features"] for row in sample])
    labels = np.array([row["is_secret"] for row in sample])
    return RandomForest.fit(
        values, labels, measured.schema["features"].dataType.names, trees, depth
    )


def scan_secrets(
    docs: DataFrame,
    forest: RandomForest,
    path: str | None = "source",
    least_score: float = 0.5,
) -> DataFrame:
    """Add each ``text``'s ``n_candidates``, its ``secrets``, and the text with those ``redacted``.

    A secret is a candidate that scores ``least_score`` or more. It is given by its ``start`` (in
    code points, from 0), ``length`` and ``score``. The column ``path`` tells where a text is from;
    it may be null, or ``None`` if there is none. Columns with the three new names are replaced and
    all others kept. A null text has no candidates and stays null. Each row is scanned alone and
    whole, however long or often repeated, and an empty table gives no rows.
    """
    added = {
        "n_candidates": size("candidates").cast("bigint"),
        "secrets": F.filter(
            _candidate_spans(), lambda span: span["score"] >= least_score
        ),
        "redacted": _redacted_text(least_score),
    }
    kept = (
        _input_column(docs, name).alias(name)
        for name in docs.columns
        if name.lower() not in added
    )
    return (
        _score_candidates(docs, forest, path).withColumns(added).select(*kept, *added)
    )


def redact_secrets(
    docs: DataFrame,
    forest: RandomForest,
    path: str | None = "source",
    least_score: float = 0.5,
) -> DataFrame:
    """The same rows and columns, with each ``text`` as :func:`scan_secrets` redacts it.

    A column ``n_chars`` is corrected where a text has changed.
    """
    columns = {name: _input_column(docs, name) for name in docs.columns} | {
        "text": col("redacted")
    }
    if "n_chars" in columns:
        new_length = when(array_max("scores") >= least_score, F.length("redacted"))
        columns["n_chars"] = new_length.otherwise(columns["n_chars"])
    rows = _score_candidates(docs, forest, path).withColumn(
        "redacted", _redacted_text(least_score)
    )
    return rows.select(*(value.alias(name) for name, value in columns.items()))


def features(candidate: Column, before: Column, after: Column, path: Column) -> Column:
    """A struct of the numbers by which the forest judges a finding. Nulls count as empty."""

    def measure(finding: Column) -> Column:
        value = finding["value"]
        lead = finding["before"]
        length = F.length(finding["value"])

        def share(pattern: str) -> Column:
            return 1 - F.length(regexp_replace(value, pattern, "")) / length

        def follows(words: str) -> Column:
            return lead.rlike(
                rf"(?:(?<![A-Za-z])|(?<=[a-z])(?=[A-Z]))(?i:{words})(?: is)?\W*\z"
            )

        def mentions(part: str, words: str) -> Column:
            return finding[part].rlike(f"(?i)(?<![a-z])(?:{words})(?![a-z])")

        measures = {
            "length": length,
            "transitions": (regexp_count(value, lit(_CHARACTER_RUNS)) - 1) / length,
            "repeats": share(r"(.)(?=\1)"),
            "digits": share("[0-9]"),
            "capitals": share("[A-Z]"),
            "hex_digits": share("[0-9a-fA-F-]"),
            "punctuation": share("[^A-Za-z0-9]"),
            "dictionary_coverage": share(f"(?i){'|'.join(DICTIONARY)}"),
            "is_template": value.rlike(
                r"^(?:[<{\[*]|[$%](?:[{(]|[A-Z_]+%?\z)|[A-Za-z_.]+[(\[])"
            ),
            "blanks": share(" "),
            "issuer_prefix": value.rlike(f"^(?:{_ISSUER_PREFIXES})"),
            "is_assigned": lead.rlike(r"""[=:]>? ?["']?\z"""),
            "in_url_login": lead.rlike(r"://[^\s/:]*:\z")
            & finding["after"].startswith("@"),
            "after_secret_word": follows(_SECRET_WORDS),
            "after_password_word": follows(_PASSWORD_WORDS),
            "after_identifier_word": follows(_IDENTIFIER_WORDS),
            "before_example_word": mentions("after", _EXAMPLE_WORDS),
            "harmless_path": mentions("path", _HARMLESS_PATHS),
            "sensitive_path": mentions("path", _SENSITIVE_PATHS),
        }
        return struct(
            *(each.cast("double").alias(name) for name, each in measures.items())
        )

    parts = {
        "value": candidate,
        "before": regexp_replace(right(before, lit(2 * CONTEXT_CHARS)), r"\h+", " "),
        "after": left(after, lit(CONTEXT_CHARS)),
        "path": path,
    }
    filled = (coalesce(part, lit("")).alias(name) for name, part in parts.items())
    return bind_once(struct(*filled), measure)


def _input_column(docs: DataFrame, name: str) -> Column:
    """One of the caller's columns, which go by number during a scan so that no name can clash."""
    return col(f"own{docs.columns.index(name)}")


def _score_candidates(
    docs: DataFrame, forest: RandomForest, path: str | None
) -> DataFrame:
    """Each row's :func:`_own` columns, its ``candidates``, their ``scores`` and the ``gaps``."""
    origin = _input_column(docs, path) if path else lit(None).cast("string")
    rows = docs.toDF(*(f"own{place}" for place in range(len(docs.columns))))
    rows = rows.withColumns({"text": _input_column(docs, "text"), "path": origin})
    text = coalesce("text", lit(""))
    candidates = col("candidates")
    gaps = col("gaps")

    def measure(candidate: Column, at: Column) -> Column:
        before = concat_ws("", get(candidates, at - 1), gaps[at])
        return features(candidate, before, gaps[at + 1], col("path"))

    def with_lead(gap: Column, at: Column) -> Column:
        return concat_ws(
            "", gap, regexp_extract(get("matches", at), _ASSIGNMENT_PREFIX_PATTERN, 0)
        )

    # A text is its gaps with a candidate between each and the next.
    unmatched = when(size("matches") > 0, split(text, _CANDIDATE_REGEX)).otherwise(
        array(text)
    )
    steps = {
        "matches": regexp_extract_all(text, lit(_CANDIDATE_REGEX), 0),
        "candidates": transform(
            "matches", lambda each: regexp_replace(each, _ASSIGNMENT_PREFIX_PATTERN, "")
        ),
        "gaps": transform(unmatched, with_lead),
        "features": transform(candidates, measure),
        "scores": expr(f"transform(features, each -> {forest.to_sql('each')})"),
    }
    for name, value in steps.items():
        rows = with_costly_column(rows, name, value)
    return rows


def _candidate_spans() -> Column:
    """The ``start``, ``length`` and ``score`` of every candidate."""
    candidates = col("candidates")
    strides = transform(
        candidates, lambda each, at: F.length(col("gaps")[at]) + F.length(each)
    )

    def span(end: Column, at: Column) -> Column:
        length = F.length(candidates[at])
        score = col("scores")[at]
        return struct(
            (end - length).alias("start"), length.alias("length"), score.alias("score")
        )

    return transform(bind_once(strides, running_totals), span)


def _redacted_text(least_score: float) -> Column:
    def with_candidate(gap: Column, at: Column) -> Column:
        is_secret = get("scores", at) >= least_score
        return concat_ws(
            "", gap, when(is_secret, REDACTION_MARKER).otherwise(get("candidates", at))
        )

    return when(isnotnull("text"), array_join(transform("gaps", with_candidate), ""))
