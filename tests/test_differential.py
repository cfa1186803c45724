"""Differential checks: Spark's features against Python ``re`` with the definitions' own patterns."""

import random
import re

import pytest

from tagwarden.functions.lexical import LEXICAL_FEATURES, lexical_columns
from tagwarden.functions.obfuscation import DANGEROUS_WORDS, SPREAD_KEYWORDS, obfuscation_columns

# Characters the random texts are drawn from: markup, keywords' letters, spaces of
# several kinds, a zero-width space, non-ASCII letters and an emoji.
ALPHABET = list("onONscriptalertdfu=()<>.'\"/:?&_1 \t\r\n") + ["é", "ж", "​", " ", "\U0001f600"]
WORDS = ["script", "onload=", "alert(", "document.", "function f(", "x=function(", "http://a.b", "?id=", "'s'", "<svg"]


def random_texts(n: int, seed: int) -> list[str]:
    rng = random.Random(seed)
    out = []
    for _ in range(n):
        parts = []
        for _ in range(rng.randint(0, 12)):
            parts.append(rng.choice(WORDS) if rng.random() < 0.3 else "".join(rng.choices(ALPHABET, k=rng.randint(1, 6))))
        out.append("".join(parts))
    return out


def python_lexical(text: str) -> dict:
    out = {}
    for name, kind, pattern in LEXICAL_FEATURES:
        if kind == "length":
            out[name] = len(text)
        elif kind in ("min_str", "max_str"):
            lengths = [len(s) for s in re.findall(pattern, text)]
            out[name] = (min(lengths) if kind == "min_str" else max(lengths)) if lengths else 0
        elif kind == "count_cs":
            out[name] = len(re.findall(pattern, text))
        else:
            out[name] = len(re.findall(pattern, text, re.IGNORECASE))
    return out


def spread(word: str) -> str:
    return ".*".join(word)


@pytest.fixture(scope="module")
def texts():
    return random_texts(600, 11)


def test_lexical_features_match_python_re(spark, texts):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, text string")
    for row in df.select("i", *lexical_columns("text")).collect():
        want = python_lexical(texts[row.i])
        got = {k: row[k] for k in want}
        assert got == want, texts[row.i]


def test_obfuscation_flags_match_python_re(spark, texts):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, text string")
    for row in df.select("i", *obfuscation_columns("text")).collect():
        t = texts[row.i]
        for name, word in SPREAD_KEYWORDS:
            assert row[name] == int(bool(re.search(spread(word), t, re.IGNORECASE))), (name, t)
        dangerous = any(re.search(spread(w), t, re.IGNORECASE) for w in DANGEROUS_WORDS)
        assert row.js_has_dangerous == int(dangerous), t
        assert row.js_has_on_event == int(bool(re.search(r"o.*n\w+\s*=", t, re.IGNORECASE))), t
        assert row.word_count == len(re.findall(r"\b\w+\b", t))
        assert row.tag_count == len(re.findall(r"</?\w+", t))
        assert row.attribute_count == len(re.findall(r"\w+\s*=", t))
        assert row.has_nested_tags == int(bool(re.search(r"<[^>]*<", t)))


def python_compact(text: str) -> dict:
    """The compact features written directly from their definitions with the standard library."""
    import string
    from urllib.parse import parse_qs, urlparse

    from tagwarden.functions.compact import CREDENTIAL_WORDS, QUERY_KEYWORDS, STATEMENT_WORDS

    low = text.lower()
    try:
        params = parse_qs(urlparse(text).query)
        keywords = sum(any(k in n.lower() for k in QUERY_KEYWORDS) for n in params)
        keywords += sum(any(k in v.lower() for k in QUERY_KEYWORDS) for vs in params.values() for v in vs)
    except ValueError:
        keywords = sum(k in low for k in QUERY_KEYWORDS)
    literals = [len(s) for s in re.findall(r"[\"'`]([^\"']{1,50})[\"'`]", text)]
    calls = [c for c in re.findall(r"\b\w+\s*\(", text) if not any(w in c.lower() for w in STATEMENT_WORDS)]

    def flag(pattern: str) -> int:
        return int(bool(re.search(pattern, text, re.IGNORECASE)))

    return {
        "url_length": len(text),
        "url_special_characters": sum(c in string.punctuation and c != "'" for c in text),
        "url_tag_script": flag(r"<script[^>]*>"),
        "url_cookie": int(any(w in low for w in CREDENTIAL_WORDS)),
        "url_number_keywords_param": min(keywords, 10),
        "url_number_domain": len(set(re.findall(r"(?:https?://)?([a-zA-Z0-9.-]+\.[a-zA-Z]{2,})", text))),
        "html_tag_meta": flag(r"<meta[^>]*>"),
        "html_tag_div": flag(r"<div[^>]*>"),
        "html_attr_href": flag(r"href\s*="),
        "js_dom_document": flag(r"\bdocument\b"),
        "js_method_alert": flag(r"\balert\s*\("),
        "js_min_length": min(literals) if literals else 0,
        "js_min_function_calls": len(calls),
        "js_string_max_length": max(literals) if literals else 0,
        "html_length": len(text) if "<" in text and ">" in text else 0,
    }


def test_compact_features_match_python(spark, texts):
    from tagwarden.functions.compact import compact_columns

    extra = ["http://a.example.com/x?user=admin&q=login&id=&token", "https://[::1/?id=1", "//h/?na\nme=x#id=2"]
    cases = texts + extra
    df = spark.createDataFrame([(i, t) for i, t in enumerate(cases)], "i int, text string")
    for row in df.select("i", *compact_columns("text")).collect():
        want = python_compact(cases[row.i])
        got = {k: row[k] for k in want}
        assert got == want, cases[row.i]
