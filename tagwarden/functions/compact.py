"""The 25 compact features: presence flags, query-string keywords, domains, literals."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from .text import SPACE, WORD, col_of

# Words whose presence marks a credential-bearing text (url_cookie).
CREDENTIAL_WORDS: list[str] = ["cookie", "session", "token", "auth", "csrf", "jwt", "bearer"]

# Query-string keywords counted by url_number_keywords_param.
QUERY_KEYWORDS: list[str] = [
    "signup", "login", "register", "auth", "authenticate", "query", "search", "filter", "sort",
    "order", "user", "admin", "password", "secret", "key", "token", "id", "email", "phone", "name",
]

# A call whose lower-cased text holds one of these is a statement, not a call.
STATEMENT_WORDS: list[str] = ["if", "else", "for", "while", "switch", "function"]

COMPACT_NAMES: list[str] = [
    "url_length",
    "url_special_characters",
    "url_tag_script",
    "url_cookie",
    "url_number_keywords_param",
    "url_number_domain",
    "html_tag_script",
    "html_tag_meta",
    "html_tag_link",
    "html_tag_div",
    "html_tag_style",
    "html_attr_background",
    "html_attr_href",
    "html_attr_src",
    "html_event_onmouseout",
    "js_file",
    "js_dom_location",
    "js_dom_document",
    "js_method_getElementsByTagName",
    "js_method_getElementById",
    "js_method_alert",
    "js_min_length",
    "js_min_function_calls",
    "js_string_max_length",
    "html_length",
]

NOT_WORD = f"(?!{WORD})"
NO_WORD_BEFORE = f"(?<!{WORD})"


def _flag(t: Column, pattern: str) -> Column:
    return F.regexp_like(t, F.lit("(?iu)" + pattern)).cast("int")


def _contains_any(c: Column, words: list[str]) -> Column:
    out = F.lit(False)
    for w in words:
        out = out | c.contains(w)
    return out


def url_decode_lenient(c: Column) -> Column:
    """URL-decode, treating a ``%`` not followed by two hex digits as a literal ``%``."""
    fixed = F.regexp_replace(c, F.lit("%(?![0-9A-Fa-f]{2})"), F.lit("%25"))
    return F.coalesce(F.try_url_decode(fixed), c)


def query_keyword_count(t: Column) -> Column:
    """Keyword-holding query names (distinct) and values (each), at most 10.

    Tabs, carriage returns and line feeds are removed first, as URL parsers
    do.  The query is what follows the first ``?`` once the ``#`` fragment is
    cut; pairs split on ``&`` and pairs with no value are dropped.  When the
    host part is unparsable (an unbalanced ``[``) the count falls back to the
    keywords found anywhere in the text, also at most 10.
    """
    url = F.regexp_replace(t, F.lit("[\t\r\n]"), F.lit(""))
    before_fragment = F.substring_index(url, "#", 1)
    has_query = before_fragment.contains("?")
    query = F.substring(before_fragment, F.instr(before_fragment, "?") + 1, 1 << 30)
    kv = F.transform(
        F.filter(F.split(query, "&"), lambda p: p.contains("=")),
        lambda p: F.struct(
            url_decode_lenient(F.regexp_replace(F.split(p, "=", 2)[0], F.lit(r"\+"), F.lit(" "))).alias("k"),
            F.lower(url_decode_lenient(F.regexp_replace(F.split(p, "=", 2)[1], F.lit(r"\+"), F.lit(" ")))).alias("v"),
        ),
    )
    kv = F.filter(kv, lambda s: F.length(s["v"]) > 0)
    names = F.array_distinct(F.transform(kv, lambda s: s["k"]))
    n_names = F.size(F.filter(names, lambda k: _contains_any(F.lower(k), QUERY_KEYWORDS)))
    n_values = F.size(F.filter(kv, lambda s: _contains_any(s["v"], QUERY_KEYWORDS)))
    parsed = F.least(n_names + n_values, F.lit(10))
    netloc = F.regexp_extract(url, r"^(?:[A-Za-z][A-Za-z0-9+.-]*:)?//([^/?#]*)", 1)
    bad_host = (netloc.contains("[") & ~netloc.contains("]")) | (netloc.contains("]") & ~netloc.contains("["))
    lowered = F.lower(t)
    fallback = sum((lowered.contains(w).cast("int") for w in QUERY_KEYWORDS), F.lit(0))
    return (
        F.when(t.isNull(), F.lit(None))
        .when(bad_host, F.least(fallback, F.lit(10)))
        .when(has_query, parsed)
        .otherwise(F.lit(0))
    )


def compact_columns(text: Column | str = "text") -> list[Column]:
    t = col_of(text)
    literals = F.transform(
        F.regexp_extract_all(t, F.lit("""["'`]([^"']{1,50})["'`]"""), 1), lambda s: F.length(s)
    )
    calls = F.regexp_extract_all(t, F.lit(f"{NO_WORD_BEFORE}{WORD}++{SPACE}*+\\("), 0)
    script = _flag(t, "<script[^>]*+>")
    cols = {
        "url_length": F.length(t),
        "url_special_characters": F.regexp_count(t, F.lit(r"[!-&(-/:-@\[-`{-~]")),
        "url_tag_script": script,
        "url_cookie": _flag(t, "(?:" + "|".join(CREDENTIAL_WORDS) + ")"),
        "url_number_keywords_param": query_keyword_count(t),
        "url_number_domain": F.size(
            F.array_distinct(F.regexp_extract_all(t, F.lit(r"(?<![a-zA-Z0-9.-])([a-zA-Z0-9.-]+\.[a-zA-Z]{2,})"), 1))
        ),
        "html_tag_script": script,
        "html_tag_meta": _flag(t, "<meta[^>]*+>"),
        "html_tag_link": _flag(t, "<link[^>]*+>"),
        "html_tag_div": _flag(t, "<div[^>]*+>"),
        "html_tag_style": _flag(t, "<style[^>]*+>"),
        "html_attr_background": _flag(
            t, f"background{SPACE}*+=|style{SPACE}*+=[^>]*background|bgcolor{SPACE}*+="
        ),
        "html_attr_href": _flag(t, f"href{SPACE}*+="),
        "html_attr_src": _flag(t, f"src{SPACE}*+="),
        "html_event_onmouseout": _flag(t, f"onmouseout{SPACE}*+="),
        "js_file": _flag(
            t,
            f"\\.js{NOT_WORD}|<script[^>]*src{SPACE}*={SPACE}*[\"'][^\"']+\\.js|(?d)import.*\\.js|require.*\\.js",
        ),
        "js_dom_location": _flag(t, f"{NO_WORD_BEFORE}location{NOT_WORD}"),
        "js_dom_document": _flag(t, f"{NO_WORD_BEFORE}document{NOT_WORD}"),
        "js_method_getElementsByTagName": _flag(t, "getElementsByTagName"),
        "js_method_getElementById": _flag(t, "getElementById"),
        "js_method_alert": _flag(t, f"{NO_WORD_BEFORE}alert{SPACE}*+\\("),
        "js_min_length": F.when(t.isNotNull(), F.coalesce(F.array_min(literals), F.lit(0))),
        "js_min_function_calls": F.size(F.filter(calls, lambda c: ~_contains_any(F.lower(c), STATEMENT_WORDS))),
        "js_string_max_length": F.when(t.isNotNull(), F.coalesce(F.array_max(literals), F.lit(0))),
        "html_length": F.when(t.contains("<") & t.contains(">"), F.length(t)).otherwise(
            F.when(t.isNotNull(), F.lit(0))
        ),
    }
    out = []
    for name in COMPACT_NAMES:
        c = cols[name]
        if name == "js_min_function_calls":
            c = F.when(t.isNotNull(), c)
        out.append(c.cast("int").alias(name))
    return out
