"""Synthetic labelled findings to bootstrap the secret classifier when no labelled data exists.

Every value is generated from a hash of the row id. None is a real credential.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from starloom.functions.text import string_literal
from starloom.llm.secret_features import (
    CREDENTIAL_WORDS,
    DICTIONARY,
    IDENTIFIER_WORDS,
    KEY_PREFIXES,
)

_PATHS = (
    "",
    "",
    "news.site.org",
    "src/main.py",
    "deploy/.env",
    "config/app.yaml",
    "README.md",
)
_EXAMPLE_PATHS = ("tests/test_login.py", "docs/example.md", "fixtures/users.json")
_OPERATORS = (' = "', "='", "=", ": ", '": "', " ")
_UUID_GROUPS = "(.{8})(.{4})(.{4})(.{4})(.{12}).*"
_PLACEHOLDERS = (
    "your_api_key_here",
    "<YOUR-TOKEN>",
    "changeme",
    "x" * 16,
    "$DB_PASSWORD",
)


def _random_int_sql(salt: str, low: int, high: int) -> str:
    return f"int({low} + pmod(xxhash64(id, '{salt}'), {high - low + 1}))"


def _random_choice_sql(salt: str, choices: Sequence[str]) -> str:
    return f"elt({_random_int_sql(salt, 1, len(choices))}, {', '.join(choices)})"


def _random_word_sql(salt: str, words: Sequence[str] = DICTIONARY) -> str:
    words_literal = string_literal("\t".join(words))
    return f"split({words_literal}, '\\t')[{_random_int_sql(salt, 0, len(words) - 1)}]"


def _build_value_expressions() -> dict[str, str]:
    operator = _random_word_sql("operator", _OPERATORS)
    digest = "sha2(string(id), 256)"
    return {
        "hex": f"left({digest}, {_random_choice_sql('size', ['32', '40', '64'])})",
        "uuid": f"regexp_replace({digest}, '{_UUID_GROUPS}', '$1-$2-$3-$4-$5')",
        "digits": f"left(translate({digest}, 'abcdef', '739152'), {_random_int_sql('size', 8, 24)})",
        "letters": f"translate({digest}, '0123456789bcf', 'toinshrleaoun')",
        "noise": "translate(base64(unhex(sha2(string(id), 384))), '+/', 'xQ')",
        "blob": f"left(base64(unhex(sha2(string(id), 384))), {_random_int_sql('size', 20, 64)})",
        "words": f"array({', '.join(_random_word_sql(salt) for salt in 'abcd')})",
        "phrase": f"concat({_random_word_sql('a')}, {_random_int_sql('b', 1, 9999)}, {_random_word_sql('c', '!#$%*')})",
        "prose": f"concat({_random_word_sql('e')}, ' ', {_random_word_sql('f', ('the', 'and', 'was', 'of', '|'))}, ' ')",
        "credential": f"concat({_random_word_sql('e')}, '_', {_random_word_sql('f', CREDENTIAL_WORDS)}, {operator})",
        "identifier": f"concat({_random_word_sql('f', IDENTIFIER_WORDS)}, {operator})",
        "setting": f"concat({_random_word_sql('f', ('name', 'href', 'class', 'id', 'date'))}, {operator})",
    }


def _kinds() -> list[tuple[str, str, str]]:
    """Return ``(is_secret, before, candidate)`` SQL expressions for each kind of finding."""
    any_context = _random_choice_sql(
        "lead", ["prose", "prose", "credential", "setting"]
    )
    benign_context = _random_choice_sql("lead", ["prose", "identifier", "setting"])
    hex_value = _random_choice_sql("form", ["hex", "hex", "upper(hex)", "uuid"])
    long_word = f"left(letters, {_random_int_sql('size', 16, 32)})"
    joined_words = (
        f"array_join(words, {_random_word_sql('joint', ('_', '-', '/', '.', ''))})"
    )
    suffix = _random_choice_sql(
        "suffix", ["''", "''", "left(digits, 2)", "concat('-', left(digits, 8))"]
    )
    return [
        (
            "true",
            any_context,
            f"concat({_random_word_sql('prefix', KEY_PREFIXES[:2])}, upper(left(noise, 16)))",
        ),
        (
            "true",
            any_context,
            f"concat({_random_word_sql('prefix', KEY_PREFIXES)}, left(noise, length(blob)))",
        ),
        (
            "true",
            any_context,
            f"concat({_random_word_sql('prefix', KEY_PREFIXES[-2:])}, repeat(blob, 9))",
        ),
        ("true", "credential", "blob"),
        ("true", "credential", hex_value),
        (
            "NOT is_example",
            "credential",
            _random_choice_sql("form", ["phrase", "initcap(phrase)"]),
        ),
        ("true", "credential", f"left(noise, {_random_int_sql('size', 8, 20)})"),
        ("false", benign_context, hex_value),
        ("false", benign_context, _random_choice_sql("form", ["blob", "phrase"])),
        ("false", benign_context, "digits"),
        (
            "false",
            any_context,
            _random_choice_sql(
                "form", [f"{f}({long_word})" for f in ("", "initcap", "upper")]
            ),
        ),
        (
            "false",
            any_context,
            f"concat({_random_choice_sql('form', [joined_words, f'upper({joined_words})'])}, {suffix})",
        ),
        ("false", any_context, "replace(initcap(array_join(words, ' ')), ' ')"),
        ("false", "credential", _random_word_sql("form", _PLACEHOLDERS)),
    ]


def generate_synthetic_findings(spark: SparkSession, per_kind: int = 250) -> DataFrame:
    """Generate labelled keys, passwords, digests, names and placeholders in typical contexts."""
    when_clauses = [
        f"WHEN {index} THEN named_struct('before', {before}, 'candidate', {value},"
        f" 'is_secret', {is_secret})"
        for index, (is_secret, before, value) in enumerate(_kinds())
    ]
    context_id = _random_int_sql("setting", 0, 9)
    base_df = spark.range(0, per_kind * len(when_clauses), numPartitions=1).selectExpr(
        "id",
        f"if({context_id} = 0, {_random_word_sql('path', _EXAMPLE_PATHS)}, {_random_word_sql('path', _PATHS)}) AS path",
        f"if({context_id} = 1, ' # dummy value', ' and so on') AS after",
        f"{context_id} <= 1 AS is_example",
        *[f"{value} AS {name}" for name, value in _build_value_expressions().items()],
    )
    finding_sql = f"CASE id div {per_kind} {' '.join(when_clauses)} END"
    return base_df.selectExpr(
        "path", "after", f"inline(transform(array(0), _ -> {finding_sql}))"
    )
