"""The 31 obfuscation features: spread-out keywords, encodings, structure and entropy.

A "spread-out keyword" flag is 1 when the letters of the word occur in order,
with any gaps, within one line, ignoring case.  Written naively as
``s.*c.*r.*i.*p.*t`` such a pattern backtracks exponentially on hostile text,
so each is anchored at a line start and scans with possessive negated classes,
which finds the earliest occurrence of every letter in turn in linear time.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from .text import SPACE, WORD, col_of

# Spread-out keywords, as feature name and word, in output order.
SPREAD_KEYWORDS: list[tuple[str, str]] = [
    ("html_has_script", "script"),
    ("js_has_alert", "alert"),
    ("js_has_prompt", "prompt"),
    ("js_has_confirm", "confirm"),
    ("js_has_console", "console"),
    ("has_javascript", "javascript"),
    ("has_vbscript", "vbscript"),
    ("js_has_document", "document"),
    ("js_has_window", "window"),
    ("js_has_inner_html", "innerhtml"),
    ("js_has_outer_html", "outerhtml"),
    ("html_has_iframe", "iframe"),
    ("html_has_svg", "svg"),
]

# Any of these words spread out within a line makes ``js_has_dangerous`` 1.
DANGEROUS_WORDS: list[str] = ["function", "join", "constructor", "array", "object", "eval", "fetch", "xml"]

OBFUSCATION_NAMES: list[str] = [
    "length",
    "word_count",
    "html_has_script",
    "js_has_on_event",
    "js_has_alert",
    "js_has_prompt",
    "js_has_confirm",
    "js_has_console",
    "has_javascript",
    "has_vbscript",
    "js_has_document",
    "js_has_window",
    "js_has_inner_html",
    "js_has_outer_html",
    "html_has_iframe",
    "html_has_svg",
    "js_has_dangerous",
    "quote_count",
    "equals_count",
    "sum_count",
    "has_url_encoding",
    "has_html_entities",
    "has_hex_encoding",
    "has_unicode",
    "special_char_ratio",
    "tag_count",
    "attribute_count",
    "comment_count",
    "entropy",
    "is_inside_quotes",
    "has_nested_tags",
]


def spread_pattern(word: str) -> str:
    """Linear-time pattern for "the letters of ``word`` in order within one line"."""
    parts = "".join(f"[^{ch}\\n]*+{ch}" for ch in word)
    return "(?iumd)^" + parts


def on_event_pattern() -> str:
    """Linear-time test for ``o.*n\\w+\\s*=`` (ignoring case, ``.`` stopping at a newline).

    It holds when, after the first ``o`` of some line, a word run on that line
    holds an ``n`` before its last character and is followed by optional space
    and ``=``.  The line is scanned run by run: the rest of the ``o``'s own run
    is tested first, then every later run once, so no run is rescanned from
    each of its letters.
    """
    w, sp = WORD, SPACE
    qualifies = f"(?={w}++{sp}*+=){w}*?n{w}"
    rest_of_o_run = f"(?={w}*+{sp}*+=){w}*?n{w}"
    later_runs = f"{w}*+(?:[^{WORD[1:-1]}\\n]++|(?!{qualifies}){w}++)*+{qualifies}"
    return f"(?iumd)^[^o\\n]*+o(?:{rest_of_o_run}|{later_runs})"


def _flag(t: Column, pattern: str) -> Column:
    return F.regexp_like(t, F.lit(pattern)).cast("int")


def _count(t: Column, pattern: str) -> Column:
    return F.regexp_count(t, F.lit(pattern)).cast("int")


def shannon_entropy(t: Column) -> Column:
    """-sum(p * log2 p) over the distinct code points of the text; 0 for empty text.

    The code points are sorted once, equal neighbours are read off as runs by
    one linear regex pass, and the run lengths are folded into the sum; all of
    it stays inside the JVM.
    """
    chars = F.regexp_extract_all(t, F.lit("(?s)."), 0)
    n = F.length(t).cast("double")
    runs = F.regexp_extract_all(F.array_join(F.sort_array(chars), ""), F.lit(r"(?s)(.)\1*+"), 0)
    # -sum(k/n * log2(k/n)) == log2(n) - sum(k * log2 k) / n, so n stays out of the loop.
    k_log_k = F.aggregate(
        F.transform(runs, lambda r: F.length(r).cast("double")), F.lit(0.0), lambda acc, k: acc + k * F.log2(k)
    )
    return F.when(t.isNull(), F.lit(None)).when(n == 0, F.lit(0.0)).otherwise(F.log2(n) - k_log_k / n)


def obfuscation_columns(text: Column | str = "text") -> list[Column]:
    t = col_of(text)
    spread = {name: _flag(t, spread_pattern(word)) for name, word in SPREAD_KEYWORDS}
    dangerous = F.greatest(*[_flag(t, spread_pattern(w)) for w in DANGEROUS_WORDS])
    length = F.length(t)
    dq = _count(t, '"')
    sq = _count(t, "'")
    cols = {
        "length": length,
        "word_count": _count(t, f"{WORD}++"),
        "js_has_on_event": _flag(t, on_event_pattern()),
        "js_has_dangerous": dangerous,
        "quote_count": dq + sq,
        "equals_count": _count(t, "="),
        "sum_count": _count(t, r"\+"),
        "has_url_encoding": F.when(t.isNotNull(), t.contains("%").cast("int")),
        "has_html_entities": _flag(t, r"&#?[xX]?[0-9a-fA-F]+;"),
        "has_hex_encoding": _count(t, r"\\x[0-9a-fA-F]{2}"),
        "has_unicode": _count(t, r"\\u[0-9a-fA-F]{4}"),
        "special_char_ratio": _count(t, r"""[<>()'"=;:]""") / F.greatest(length, F.lit(1)).cast("double"),
        "tag_count": _count(t, f"</?{WORD}++"),
        "attribute_count": _count(t, f"{WORD}{SPACE}*+="),
        "comment_count": _count(t, "<!--"),
        "entropy": shannon_entropy(t),
        "is_inside_quotes": ((dq > 2) | (sq > 2)).cast("int"),
        "has_nested_tags": _flag(t, "<[^>]*<"),
        **spread,
    }
    out = []
    for name in OBFUSCATION_NAMES:
        c = cols[name]
        c = c.cast("double") if name in ("special_char_ratio", "entropy") else c.cast("int")
        out.append(c.alias(name))
    return out
