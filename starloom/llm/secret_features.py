"""Patterns that match candidate secrets, and features that separate them from false positives."""

from __future__ import annotations

import re
from collections.abc import Sequence

from starloom.functions.text import string_literal
from starloom.llm.expressions import let

# Number of context characters on each side of a candidate.
CONTEXT_CHARS = 40

# Prefixes of well-known API keys, JWTs and private keys.
KEY_PREFIXES = (
    "AKIA",
    "ASIA",
    "AIza",
    "ghp_",
    "gho_",
    "ghs_",
    "github_pat_",
    "glpat-",
    "hf_",
    "npm_",
    "pypi-",
    "sk-",
    "sk_live_",
    "rk_live_",
    "xoxb-",
    "xoxp-",
    "eyJ",
    "-----BEGIN",
)
# Keywords that precede a credential, and keywords that precede a digest or an identifier.
CREDENTIAL_WORDS = (
    "token",
    "secret",
    "password",
    "passwd",
    "pwd",
    "key",
    "auth",
    "bearer",
    "credential",
)
IDENTIFIER_WORDS = (
    "commit",
    "sha256",
    "sha1",
    "md5",
    "hash",
    "checksum",
    "digest",
    "etag",
    "uuid",
    "request_id",
    "revision",
    "integrity",
    "base64",
)
# Keywords that mark a value or a file as example or test data.
EXAMPLE_WORDS = (
    "example",
    "sample",
    "dummy",
    "fake",
    "placeholder",
    "test",
    "mock",
    "fixture",
)
# Common words in English and source code.
DICTIONARY = tuple("""
    about access account action add admin all and api app application array auth back base buffer
    build button cache call change check class click client code com config connection content
    context control count create current data date default delete document element end enter error
    event example factory field file filter find for form format from function get group handle
    header here home host http image index info input insert install instance inter item key last
    length library line link list load local log main manager message method model module name
    network new node not number object open option order out page parameter pass path place port
    process product project property public query read replace request resource response result run
    secret select server service session set size source start state static status store string
    system table target template test text that the this time token type update url user util value
    version view window with word work write your
    """.split())

_KEY_HEADER = "-----BEGIN [A-Z ]{0,20}PRIVATE KEY(?: BLOCK)?-----"
_PADDING = rf"[ \t]{{0,{CONTEXT_CHARS}}}"
# Cheap lookarounds come first, so the keyword lookbehind only runs after a colon or an equals sign.
_AFTER_CREDENTIAL = (
    rf"(?<=[:= \t])(?=\S{{5}})(?<![^\s:=] )(?<=[:=]{_PADDING})"
    rf"""(?<=(?i:{"|".join(CREDENTIAL_WORDS)})\w{{0,12}}["']?{_PADDING}[:=]{_PADDING})"""
)

CANDIDATE_PATTERN = "|".join(
    [
        # A complete private key of any length, or one truncated before its END line.
        _KEY_HEADER + r"(?:[^-]++|-(?!----))*+-----END [A-Z ]{0,30}-----",
        _KEY_HEADER + r"(?:(?:\s|\\[rn])*+[A-Za-z0-9+/=]{16,}+)++",
        # A quoted value in an assignment, a password in a URL, or a variable's value.
        r"""(?<=["':=])(?:(?<=[=:] ?["'])[^\s"']{8,}+(?=["'])"""
        r"""|(?<=:)[^\s:/@"']{6,}+(?=@)|(?<==)[^\s"'&;,=]{8,}+={0,2})""",
        # An unquoted credential value, unless it is a URL or a nested assignment.
        _AFTER_CREDENTIAL + r"""(?:(?<==)[^\s"'&;,=]{5,}+|(?<!=)(?!//)"""
        r"""(?![\w+.:-]{1,40}(?:://|=[^\s"'&;,=]{8}))[^\s"']{4,}[^\s"'.,;])""",
        # Any long sequence of characters commonly used in keys.
        r"(?<![\w+/-])[\w+/-]{16,}+(?:\.[\w-]{16,}+){0,2}(?:={1,2}(?![^\s.,;]))?",
    ]
)


def _regex_alternation(words: Sequence[str]) -> str:
    return "|".join(map(re.escape, sorted(words, key=len, reverse=True)))


def _match_ratio_sql(pattern: str, text_sql: str = "candidate") -> str:
    unmatched_length = (
        f"length(regexp_replace({text_sql}, {string_literal(pattern)}, ''))"
    )
    return f"1 - {unmatched_length} / greatest(length(candidate), 1)"


def _match_flag_sql(text_sql: str, pattern: str) -> str:
    return f"if({text_sql} RLIKE {string_literal(pattern)}, 1, 0)"


def features(dictionary: Sequence[str]) -> str:
    """Build SQL for the feature array from ``candidate``, ``path``, ``before`` and ``after``."""
    # Transition ratios count characters followed by one from a different character class.
    feature_exprs = [
        "length(candidate)",
        _match_ratio_sql(r"[0-9](?=[A-Za-z])|[A-Za-z](?=[0-9])"),
        _match_ratio_sql(r"[a-z](?=[A-Z])|[A-Z](?=[a-z])"),
        _match_ratio_sql(r"[A-Za-z0-9](?=[^A-Za-z0-9])|[^A-Za-z0-9](?=[A-Za-z0-9])"),
        _match_ratio_sql(r"(.)(?=\1)"),
        _match_ratio_sql("[0-9]"),
        _match_ratio_sql("[A-Z]"),
        _match_ratio_sql("[0-9A-Fa-f-]"),
        _match_ratio_sql(_regex_alternation(dictionary), "lower(candidate)"),
        _match_flag_sql("candidate", f"^({_regex_alternation(KEY_PREFIXES)})"),
        _match_flag_sql("lower(path)", _regex_alternation(EXAMPLE_WORDS)),
        _match_flag_sql(
            "lower(path)",
            r"\.(env|ini|cfg|conf|ya?ml|properties|pem)$|config|credential",
        ),
        _match_flag_sql(
            "lead",
            rf"({_regex_alternation(CREDENTIAL_WORDS)})\w{{0,12}}\W{{1,5}}$|://[^\s/:]+:$",
        ),
        _match_flag_sql("lead", rf"({_regex_alternation(IDENTIFIER_WORDS)})\W{{1,5}}$"),
        _match_flag_sql("lead", r"""[=:] ?["']?$"""),
        _match_flag_sql(
            "concat(lead, ' ', lower(after))",
            rf"\b({_regex_alternation(EXAMPLE_WORDS)})\b(?!\.\w)",
        ),
    ]
    normalized_before = r"regexp_replace(lower(before), '[ \t]+', ' ')"
    return let(
        f"CAST(array({', '.join(feature_exprs)}) AS ARRAY<DOUBLE>)",
        lead=normalized_before,
    )
