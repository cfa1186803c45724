"""The 80 lexical features of the detector, as native Spark expressions.

Each feature is computed over the whole raw text; nothing is decoded. Unless
stated otherwise a feature is the number of non-overlapping, case-insensitive
matches of its pattern. The features, in model order, follow table A.6 of the
XSShield study: 29 HTML, 29 JavaScript and 22 URL features.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql import functions as F

from .text import SPACE, WORD, WORD_CHARS, col_of

# The 80 lexical features in model order, with their patterns written in the
# Python regex dialect (``\w`` and ``\s`` are Unicode classes).  A kind of
# "count" counts case-insensitive matches, "count_cs" counts case-sensitive
# matches, "length" is the number of code points, and "min_str" / "max_str"
# are the shortest / longest quoted string literal (0 when there is none).
LEXICAL_FEATURES: list[tuple[str, str, str]] = [
    ("html_tag_main", "count", r"<main"),
    ("html_tag_section", "count", r"<section"),
    ("html_tag_script", "count", r"<script"),
    ("html_tag_iframe", "count", r"<iframe"),
    ("html_tag_meta", "count", r"<meta"),
    ("html_tag_link", "count", r"<link"),
    ("html_tag_svg", "count", r"<svg"),
    ("html_tag_form", "count", r"<form"),
    ("html_tag_div", "count", r"<div"),
    ("html_tag_style", "count", r"<style"),
    ("html_tag_img", "count", r"<img"),
    ("html_tag_input", "count", r"<input"),
    ("html_tag_textarea", "count", r"<textarea"),
    ("html_attr_selected", "count", r"selected\s*="),
    ("html_attr_target", "count", r"target\s*="),
    ("html_attr_class", "count", r"class\s*="),
    ("html_attr_action", "count", r"action\s*="),
    ("html_attr_background", "count", r"background\s*="),
    ("html_attr_href", "count", r"href\s*="),
    ("html_attr_src", "count", r"src\s*="),
    ("html_attr_http_equiv", "count", r"http-equiv\s*="),
    ("html_event_enhance", "count", r"enhance\s*="),
    ("html_event_onclick", "count", r"onclick\s*="),
    ("html_event_onfocus", "count", r"onfocus\s*="),
    ("html_event_onload", "count", r"onload\s*="),
    ("html_event_omouseover", "count", r"omouseover\s*="),
    ("html_event_onmouseover", "count", r"onmouseover\s*="),
    ("html_event_onsubmit", "count", r"onsubmit\s*="),
    ("html_length", "length", ""),
    ("js_dom_document", "count", r"document\."),
    ("js_dom_window", "count", r"window\."),
    ("js_dom_navigator", "count", r"navigator\."),
    ("js_dom_location", "count", r"location\."),
    ("js_dom_localStorage", "count", r"localStorage\."),
    ("js_dom_sessionStorage", "count", r"sessionStorage\."),
    ("js_dom_history", "count", r"history\."),
    ("js_dom_console", "count", r"console\."),
    ("js_dom_alert", "count", r"alert\("),
    ("js_prop_cookie", "count", r"\.cookie"),
    ("js_prop_referrer", "count", r"\.referrer"),
    ("js_prop_innerHTML", "count", r"\.innerHTML"),
    ("js_prop_textContent", "count", r"\.textContent"),
    ("js_prop_value", "count", r"\.value"),
    ("js_prop_href", "count", r"\.href"),
    ("js_prop_src", "count", r"\.src"),
    ("js_prop_classList", "count", r"\.classList"),
    ("js_method_getAttribute", "count", r"\.getAttribute\("),
    ("js_method_setAttribute", "count", r"\.setAttribute\("),
    ("js_method_write", "count", r"\.write\("),
    ("js_method_getElementsByTagName", "count", r"\.getElementsByTagName\("),
    ("js_method_getElementById", "count", r"\.getElementById\("),
    ("js_method_fromCharCode", "count", r"\.fromCharCode\("),
    ("js_min_length", "min_str", r"""["']([^"']*)["']"""),
    ("js_max_length", "max_str", r"""["']([^"']*)["']"""),
    ("js_define_function", "count", r"function\s+\w+\s*\(|\w+\s*=\s*function\s*\("),
    ("js_function_calls", "count", r"\w+\s*\("),
    ("js_file", "count", r"""\.js["']"""),
    ("js_pseudo_protocol", "count", r"javascript:|data:|vbscript:"),
    ("url_length", "length", ""),
    ("url_tag_script", "count", r"script"),
    ("url_tag_iframe", "count", r"iframe"),
    ("url_tag_link", "count", r"link"),
    ("url_tag_frame", "count", r"frame"),
    ("url_tag_form", "count", r"form"),
    ("url_tag_style", "count", r"style"),
    ("url_tag_video", "count", r"video"),
    ("url_tag_img", "count", r"img"),
    ("url_tag_main", "count", r"main"),
    ("url_tag_section", "count", r"section"),
    ("url_tag_article", "count", r"article"),
    ("url_attr_action", "count", r"action"),
    ("url_attr_data", "count", r"data"),
    ("url_attr_src", "count", r"src"),
    ("url_event_onerror", "count", r"onerror"),
    ("url_event_onload", "count", r"onload"),
    ("url_event_onmouseover", "count", r"onmouseover"),
    ("url_keywords_param", "count", r"[\?&]\w+="),
    ("url_keywords_evil", "count", r"(alert|prompt|confirm|eval|script|iframe)"),
    ("url_cookie", "count", r"cookie"),
    ("url_number_domain", "count_cs", r"https?://([\w\.]+)"),
]

LEXICAL_NAMES: list[str] = [name for name, _, _ in LEXICAL_FEATURES]

# Patterns that backtrack badly on hostile input are replaced by ones that give
# the same match count in linear time: possessive quantifiers where the next
# token cannot be a word or space character, and a word-run start in place of
# a leading ``\w+`` (the match count is unchanged because every earlier match
# ends with ``(``, which is not a word character).
_LINEAR_REWRITES: dict[str, str] = {
    "js_define_function": (
        rf"function{SPACE}++{WORD}++{SPACE}*+\(|(?<!{WORD}){WORD}++{SPACE}*+={SPACE}*+function{SPACE}*+\("
    ),
    "js_function_calls": rf"{WORD}{SPACE}*+\(",
    "url_keywords_param": rf"[?&]{WORD}++=",
    "url_number_domain": rf"https?://[{WORD_CHARS}.]++",
}

# Searching a text for fixed characters costs far less than a pattern, and most texts hold few of the
# keywords.  Every match of a pattern holds one of these parts; for other patterns it is what precedes ``\s``.
_FIXED_PARTS: dict[str, list[str]] = {
    "js_define_function": ["function"],
    "js_function_calls": ["("],
    "js_file": [".js"],
    "js_pseudo_protocol": ["script:", "data:"],
    "url_keywords_param": ["="],
    "url_keywords_evil": ["alert", "prompt", "confirm", "eval", "script", "iframe"],
    "url_number_domain": ["://"],
}


def fixed_parts(name: str, pattern: str) -> list[str]:
    """Lower-case texts of which every match holds at least one."""
    return _FIXED_PARTS.get(name) or [pattern.split(r"\s")[0].replace("\\", "").lower()]


def folded(text: Column) -> Column:
    """Lower case for searching: the letters that patterns take for ``i`` and ``s`` regardless of case become these."""
    for letter, plain in (("\u0130", "i"), ("\u0131", "i"), ("\u017f", "s")):
        text = F.replace(text, F.lit(letter), F.lit(plain))
    return F.lower(text)


def java_pattern(python_pattern: str) -> str:
    """Spell Python's Unicode ``\\w`` and ``\\s`` as explicit Java classes."""
    return python_pattern.replace(r"[\w\.]", f"[{WORD_CHARS}.]").replace(r"\w", WORD).replace(r"\s", SPACE)


def spark_pattern(name: str, kind: str, pattern: str) -> str:
    body = _LINEAR_REWRITES.get(name) or java_pattern(pattern)
    return body if kind == "count_cs" else "(?iu)" + body


def lexical_columns(text: Column | str = "text") -> list[Column]:
    """The 80 feature columns, each an ``int`` and null when the text is null."""
    t = col_of(text)
    low = folded(t)
    cols: list[Column] = []
    literals = None
    for name, kind, pattern in LEXICAL_FEATURES:
        if kind == "length":
            expr = F.length(t)
        elif kind in ("min_str", "max_str"):
            if literals is None:
                literals = F.transform(
                    F.regexp_extract_all(t, F.lit(java_pattern(pattern)), 1), lambda s: F.length(s)
                )
            agg = F.array_min(literals) if kind == "min_str" else F.array_max(literals)
            expr = F.when(t.isNotNull(), F.coalesce(agg, F.lit(0)))
        else:
            absent = reduce(and_, [~F.contains(low, F.lit(part)) for part in fixed_parts(name, pattern)])
            expr = F.when(absent, F.lit(0)).otherwise(F.regexp_count(t, F.lit(spark_pattern(name, kind, pattern))))
        cols.append(expr.cast("int").alias(name))
    return cols


def duckdb_lexical_sql(text: str = "text") -> str:
    """The same 80 features as DuckDB select items, for cross-checking."""
    items = []
    for name, kind, pattern in LEXICAL_FEATURES:
        if kind == "length":
            e = f"length({text})"
        elif kind in ("min_str", "max_str"):
            fn = "list_min" if kind == "min_str" else "list_max"
            p = java_pattern(pattern).replace("'", "''")
            e = (
                f"CASE WHEN {text} IS NULL THEN NULL ELSE coalesce({fn}(list_transform("
                f"regexp_extract_all({text}, '{p}', 1), lambda s: length(s))), 0) END"
            )
        else:
            flag = "" if kind == "count_cs" else "(?i)"
            p = (flag + java_pattern(pattern)).replace("'", "''")
            e = f"len(regexp_extract_all({text}, '{p}'))"
        items.append(f"CAST({e} AS INTEGER) AS {name}")
    return ",\n  ".join(items)
