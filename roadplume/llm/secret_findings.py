"""Synthetic training data for teams without triaged findings. All values derive from row ids; none is a real secret.

Positive examples are credentials in their published formats. Negative examples are common false positives: checksums,
identifiers, placeholders, long numbers and long words built from the corpus. Append triaged findings with
`unionByName` as they become available.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    base64,
    col,
    concat,
    concat_ws,
    initcap,
    inline,
    left,
    lit,
    md5,
    pmod,
    regexp_replace,
    repeat,
    replace,
    sequence,
    sha2,
    split,
    struct,
    transform,
    translate,
    unhex,
    upper,
    when,
    xxhash64,
)

from roadplume.llm.secret_scan import CODE_WORDS

# Variable names, assignment syntaxes, well-known key prefixes and typical file paths.
_SECRET_NAMES = "token password passwd secret api_key apikey client_secret access_token auth_token db_password".split()
_NON_SECRET_NAMES = "commit sha1 sha256 md5 checksum digest etag revision integrity request_id uuid".split()
_PLAIN_NAMES = "name title class see".split()
_ASSIGNMENTS = ["=", " = ", ": ", '="', ' = "', " = '", '": "']
_KEY_PREFIXES = "ghp_ gho_ glpat- sk_live_ sk- xoxb- AIza npm_ hf_ eyJ".split()
_PATHS = [
    "",
    "",
    "web",
    "forum",
    "src/client.py",
    "config/settings.yml",
    "deploy/.env",
    "docs/setup.md",
]
_FIXTURE_PATHS = [
    "tests/fixtures/login.json",
    "test/mocks/server.py",
    "examples/login.js",
]


def generate_synthetic_findings(
    spark: SparkSession, dictionary: list[str], n_rows: int = 6000
) -> DataFrame:
    """Generate `n_rows` labelled findings, sampling natural-language words from `dictionary`."""
    components = spark.range(n_rows, numPartitions=4).withColumns(
        {
            "hex": left(
                sha2(col("id").cast("string"), 256),
                _random_choice([16, 18, 20, 24, 32, 40, 64], "hex"),
            ),
            "noise": translate(
                base64(unhex(sha2(col("id").cast("string"), 384))), "+/", ""
            ),
            "size": 16 + _random_int(32, "size"),
            "secret_name": concat(
                _random_choice(_SECRET_NAMES, "name"),
                _random_choice(_ASSIGNMENTS, "assignment"),
            ),
            "harmless_name": concat(
                _random_choice(_NON_SECRET_NAMES, "name"),
                _random_choice([" ", *_ASSIGNMENTS], "assignment"),
            ),
            "plain_name": concat(
                _random_choice(_PLAIN_NAMES, "name"),
                _random_choice(_ASSIGNMENTS, "assignment"),
            ),
            "prose": _random_words(dictionary),
            "code": _random_words(CODE_WORDS),
        }
    )
    templates = _finding_templates()
    findings = components.select(
        "id",
        "prose",
        inline(F.slice(array(*templates), col("id") % len(templates) + 1, 1)),
    )
    is_fixture = col("is_secret") & (_random_int(12, "fixture") == 0)
    before = concat_ws(" ", F.slice("prose", 9, 2), when(is_fixture, "dummy"), "lead")

    def maybe_uppercase(text: Column) -> Column:
        return when(_random_int(6, "case") == 0, upper(text)).otherwise(text)

    return findings.select(
        when(is_fixture, _random_choice(_FIXTURE_PATHS, "path"))
        .otherwise(_random_choice(_PATHS, "path"))
        .alias("path"),
        maybe_uppercase(before).alias("before"),
        maybe_uppercase(col("value")).alias("value"),
        concat_ws(" ", lit(""), F.slice("prose", 11, 2)).alias("after"),
        (col("is_secret") & ~is_fixture).alias("is_secret"),
    )


def _finding_templates() -> list[Column]:
    hex_value = col("hex")
    random_chars = col("noise")
    length = col("size")
    empty = lit("")
    secret_name = col("secret_name")
    non_secret_name = col("harmless_name")
    plain_name = col("plain_name")
    random_text = left(random_chars, length)
    compound_word = left(concat_ws("", "prose"), 16 + _random_int(8, "compound"))
    base32 = translate(upper(random_chars), "0189", "")
    access_key = concat(
        _random_choice(["AKIA", "ASIA"], "prefix"), left(base32, lit(16))
    )
    url = concat_ws(
        "/",
        lit("//www.example.org"),
        F.slice("code", 1, 3),
        _random_int(3000, "page").cast("string"),
    )
    identifier_words = F.slice("code", 1, 3 + _random_int(3, "words"))
    uuid = regexp_replace(
        md5(random_chars), "(.{8})(.{4})(.{4})(.{4})(.{12})", "$1-$2-$3-$4-$5"
    )
    secrets = [
        (secret_name, hex_value),
        (
            secret_name,
            concat(hex_value, _random_choice(["", "!", "#$", "%&*"], "ending")),
        ),
        (secret_name, random_text),
        (
            secret_name,
            translate(
                left(random_chars, 8 + _random_int(8, "short")), "AEIOU", "!@#$%"
            ),
        ),
        (secret_name, uuid),
        (lit("Authorization: Bearer "), random_text),
        (
            empty,
            concat(
                _random_choice(_KEY_PREFIXES, "prefix"), left(random_chars, length + 8)
            ),
        ),
        (empty, access_key),
        (_random_choice(["", "access_key_id = "], "lead"), access_key),
    ]
    false_positives = [
        (non_secret_name, hex_value),
        (non_secret_name, random_text),
        (empty, hex_value),
        (_random_choice(["", "id: "], "lead"), uuid),
        (empty, translate(left(hex_value, lit(19)), "abcdef", "012345")),
        (empty, compound_word),
        (empty, initcap(compound_word)),
        (empty, upper(compound_word)),
        (_random_choice(["token ", "key "], "lead"), compound_word),
        (plain_name, left(compound_word, 8 + _random_int(12, "short"))),
        (empty, concat_ws("", transform(identifier_words, lambda word: initcap(word)))),
        (
            empty,
            replace(
                concat_ws("_", identifier_words),
                lit("_"),
                _random_choice(["_", "-", "/"], "separator"),
            ),
        ),
        (lit("https:"), url),
        (secret_name, concat_ws("_", identifier_words)),
        (
            secret_name,
            repeat(_random_choice(["x", "0", "*"], "mask"), length.cast("int")),
        ),
    ]
    labelled = [(True, *template) for template in secrets] + [
        (False, *template) for template in false_positives
    ]
    return [
        struct(
            lit(label).alias("is_secret"), prefix.alias("lead"), value.alias("value")
        )
        for label, prefix, value in labelled
    ]


def _random_int(upper_bound: int, salt: str | Column) -> Column:
    """Return a deterministic pseudorandom integer in [0, `upper_bound`), derived from the row id and `salt`."""
    return pmod(xxhash64("id", lit(salt)), lit(upper_bound)).cast("int")


def _random_choice(options: list, salt: str) -> Column:
    return lit(options)[_random_int(len(options), salt)]


def _random_words(dictionary: list[str], count: int = 12) -> Column:
    words = split(lit(" ".join(dictionary)), " ")
    return transform(
        sequence(lit(1), lit(count)),
        lambda index: words[_random_int(len(dictionary), index)],
    )
