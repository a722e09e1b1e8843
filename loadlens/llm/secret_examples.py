"""Synthetic labelled findings for training the secret filter until a team has labelled its own.

Every value is generated from hashes of the row number. None is or was a real credential.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    base64,
    col,
    concat,
    format_string,
    initcap,
    inline,
    left,
    lit,
    pmod,
    regexp_replace,
    repeat,
    reverse,
    right,
    sha2,
    size,
    split,
    struct,
    transform,
    translate,
    unhex,
    upper,
)

from loadlens.llm.secret_scan import DICTIONARY

# Text that precedes a value, grouped by the kind of value it suggests.
_SECRET_PREFIXES = (
    'token = "',
    'TOKEN = "',
    "api_key: ",
    "SECRET_ACCESS_KEY=",
    "Authorization: Bearer ",
    '"clientSecret": "',
    "?access_token=",
    "and the key is ",
)
_PASSWORD_PREFIXES = (
    'password = "',
    "DB_PASSWORD=",
    "passwd: ",
    "'pwd': '",
    "pass\t=>  '",
)
_LOGIN_PREFIXES = ("postgres://app:", "https://deploy:")
_IDENTIFIER_PREFIXES = (
    "commit ",
    "sha256: ",
    'checksum = "',
    "request_id=",
    "ETag: ",
    ";base64,",
)
_NEUTRAL_PREFIXES = ('name = "', "Note: ", "license: ", "path=", '"type": "', "mailto:")
_PROSE_PREFIXES = ("", "as shown in the ", "Siehe auch ", "de la, ", "line.\n", "| ")

_NEUTRAL_PATHS = ("", "crawl", "forum/thread", "src/main.py")
_HARMLESS_PATHS = ("tests/login.py", "docs/setup.md", "examples/client.js", "yarn.lock")
_SENSITIVE_PATHS = (".env", "config/production.yml", "deploy/secrets.sh")

_PLACEHOLDERS = (
    "your_api_key_here",
    "YOUR-ACCESS-TOKEN",
    "<insert-secret-here>",
    "${SERVICE_TOKEN}",
    "{{vault_password}}",
    "os.environ[",
    "getpass()",
    "changeme",
    "********",
    "[SECRET]",
    "x" * 32,
    "0" * 40,
)
_SYLLABLES = "an ble ch de ea ein er ge ha ing keit lich ly ment nd on ou que re sch st th tion ung"


def generate_synthetic_findings(spark: SparkSession, count: int = 4000) -> DataFrame:
    """Generate ``count`` rows of ``candidate``, ``before``, ``after``, ``path`` and ``is_secret``."""
    digest = sha2(col("id").cast("string"), 512)
    encoded = regexp_replace(base64(unhex(digest)), r"[\s=]", "")
    seed_df = spark.range(count).select(
        "id",
        digest.alias("hex"),
        encoded.alias("base64"),
        translate(encoded, "+/", "").alias("mixed"),
        translate(digest, "abcdef", "").alias("digits"),
        array(*(_random_choice(f"word{n}", *DICTIONARY) for n in range(4))).alias(
            "words"
        ),
        concat(
            *(_random_choice(f"part{n}", *_SYLLABLES.split()) for n in range(14))
        ).alias("prose"),
    )
    value_columns = {
        kind: array(*map(lit, exprs)) for kind, exprs in _value_generators().items()
    }
    return seed_df.withColumns(value_columns).select(
        inline(array(_random_choice("case", *_finding_generators())))
    )


def _value_generators() -> dict[str, tuple[Column | str, ...]]:
    """Map each kind of value to the expressions that generate it. Many findings share a kind."""
    uuid = regexp_replace("hex", "^(.{8})(.{4})(.{4})(.{4})(.{12}).*", "$1-$2-$3-$4-$5")
    hex_string = _truncate_to_random_length("hex", 32, 40, 64)
    identifiers = hex_string, upper(hex_string), uuid
    opaque_tokens = _truncate_to_random_length(
        "mixed", 20, 24, 32, 48
    ), _truncate_to_random_length("base64", 40, 64)
    passwords = _truncate_to_random_length("mixed", 8, 10, 14), _concat_parts(
        initcap(_truncate_to_random_length("prose", 5, 8)),
        _truncate_to_random_length("digits", 3),
    )
    special_char = _random_choice("sign", *"!#$%&(*,;?@^~")
    passwords += (
        _concat_parts(
            _truncate_to_random_length("mixed", 3, 5, 9),
            special_char,
            right("mixed", lit(6)),
        ),
        _concat_parts(
            initcap(_truncate_to_random_length("prose", 4, 9)),
            _truncate_to_random_length("digits", 2, 4),
            special_char,
        ),
    )
    issued_credentials = (
        _concat_parts("AKIA", upper(_truncate_to_random_length("mixed", 16))),
        _concat_parts(
            _random_choice("issuer", "ghp_", "sk_live_", "AIza", "glpat-"),
            _truncate_to_random_length("mixed", 24, 36),
        ),
        _concat_parts(
            "xoxb-",
            _truncate_to_random_length("digits", 12),
            "-",
            _truncate_to_random_length("mixed", 24),
        ),
        _concat_parts(
            "eyJ",
            _truncate_to_random_length("mixed", 30),
            ".eyJ",
            reverse("mixed"),
            ".",
            _truncate_to_random_length("mixed", 43),
        ),
        _concat_parts(
            "-----BEGIN PRIVATE KEY-----\n",
            col("base64"),
            "\n-----END PRIVATE KEY-----",
        ),
        _concat_parts(
            "-----BEGIN PRIVATE KEY-----\nProc-Type: 4,ENCRYPTED\n\n",
            repeat("base64", 9),
        ),
    )
    masked_credentials = (
        _concat_parts("ghp_", "x" * 36),
        _concat_parts("AKIA", "X" * 16),
        _concat_parts("sk_live_your_key_here"),
    )
    names = (
        array_join("words", "_"),
        array_join("words", "/"),
        upper(array_join("words", "_")),
        array_join(transform("words", lambda word: initcap(word)), ""),
        array_join(F.slice("words", 1, 2), "."),
    )
    variable_name = left(array_join("words", "_"), _random_choice("length", 5, 8, 14))
    templates = (
        *(
            format_string(fmt, upper(variable_name))
            for fmt in ("${%s}", "$%s", "%%%s%%")
        ),
        *(format_string(fmt, variable_name) for fmt in ("{{%s}}", "<%s>", "%s()")),
    )
    word = _truncate_to_random_length("prose", 7, 16, 17, 19, 22, 27)
    long_words = word, initcap(word), upper(word)
    numbers = _truncate_to_random_length("digits", 8, 16, 19), _concat_parts(
        initcap(_truncate_to_random_length("prose", 3, 6)), "-2.0"
    )
    return {
        "identifiers": identifiers,
        "opaque": opaque_tokens,
        "passwords": passwords,
        "issued": issued_credentials,
        "placeholders": _PLACEHOLDERS,
        "stock_logins": ("password", "secret", "${PASS}"),
        "masked": masked_credentials,
        "names": names,
        "templates": templates,
        "phrases": (array_join("words", " "), word, initcap(word)),
        "long_words": long_words,
        "numbers": numbers,
    }


def _finding_generators() -> list[Column]:
    """Return one generator expression for each kind of finding."""
    credential_prefixes = _SECRET_PREFIXES + _PASSWORD_PREFIXES
    generic_prefixes = _PROSE_PREFIXES + _NEUTRAL_PREFIXES
    return [
        _build_finding(True, "identifiers", credential_prefixes),
        _build_finding(True, "opaque", credential_prefixes),
        _build_finding(
            True,
            "issued",
            (*_SECRET_PREFIXES, *generic_prefixes, "key_id = ", '"keyId": "'),
        ),
        _build_finding(
            True, "passwords", _PASSWORD_PREFIXES, _NEUTRAL_PATHS + _SENSITIVE_PATHS
        ),
        _build_finding(
            True, "passwords opaque", _LOGIN_PREFIXES, trails=("@db.host:5432/app",)
        ),
        _build_finding(True, "opaque", _NEUTRAL_PREFIXES, _SENSITIVE_PATHS),
        _build_finding(
            False, "opaque", generic_prefixes, _NEUTRAL_PATHS + _HARMLESS_PATHS
        ),
        _build_finding(
            False,
            "passwords",
            _PASSWORD_PREFIXES,
            _HARMLESS_PATHS,
            ('"  # dummy', " (example)"),
        ),
        _build_finding(False, "identifiers opaque", _IDENTIFIER_PREFIXES),
        _build_finding(False, "identifiers numbers", generic_prefixes),
        _build_finding(False, "placeholders masked names", credential_prefixes),
        _build_finding(False, "templates", _PASSWORD_PREFIXES + credential_prefixes),
        _build_finding(
            False, "stock_logins", _LOGIN_PREFIXES, trails=("@localhost/db",)
        ),
        _build_finding(False, "phrases", credential_prefixes),
        _build_finding(False, "names masked", generic_prefixes),
        _build_finding(False, "long_words", generic_prefixes),
    ]


def _build_finding(
    is_secret: bool,
    value_kinds: str,
    prefixes: tuple[str, ...],
    paths: tuple[str, ...] = _NEUTRAL_PATHS + _HARMLESS_PATHS + _SENSITIVE_PATHS,
    trails: tuple[str, ...] = ("", '"\n', " and so on", ", or"),
) -> Column:
    return struct(
        _random_element("value", concat(*value_kinds.split())).alias("candidate"),
        _random_choice("lead", *prefixes).alias("before"),
        _random_choice("trail", *trails).alias("after"),
        _random_choice("path", *paths).alias("path"),
        lit(is_secret).alias("is_secret"),
    )


def _random_choice(salt: str, *options: Column | str | int) -> Column:
    """Pick one option per row by hashing its ``id``. Different salts give independent choices."""
    if all(isinstance(option, str) for option in options):
        choices = split(lit("\0".join(options)), "\0")
    else:
        choices = array(*map(lit, options))
    return _random_element(salt, choices, lit(len(options)))


def _random_element(
    salt: str, choices: Column, n_choices: Column | None = None
) -> Column:
    return choices[
        pmod(F.hash("id", lit(salt)), size(choices) if n_choices is None else n_choices)
    ]


def _truncate_to_random_length(column_name: str, *lengths: int) -> Column:
    return left(column_name, _random_choice("length", *lengths))


def _concat_parts(*parts: Column | str) -> Column:
    return concat(*map(lit, parts))
