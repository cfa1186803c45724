"""Column helpers for untrusted text.

Java's ``\\w`` and ``\\s`` are ASCII-only while the feature definitions are
written for Unicode word and space characters, so every pattern in this
package spells the classes out.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode word character: letters, numbers and the underscore.
WORD = r"[\p{L}\p{N}_]"
WORD_CHARS = r"\p{L}\p{N}_"
# Unicode white space: tab to carriage return, the four information
# separators, NEL and every space, line and paragraph separator.
SPACE = r"[\t-\r\x1c-\x1f\x85\p{Z}]"
SPACE_CHARS = r"\t-\r\x1c-\x1f\x85\p{Z}"


def col_of(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_space(c: Column | str) -> Column:
    """Remove leading and trailing Unicode white space (a byte-order mark stays)."""
    return F.regexp_replace(col_of(c), F.lit(rf"^{SPACE}++|(?<!{SPACE})(?:{SPACE}++)$"), F.lit(""))


def parse_whole_json(body: Column) -> Column:
    """The variant of a string that is one JSON value and nothing else, else null.

    ``try_parse_json`` stops after the first value.  So the body is put into an array before its own hash:
    text after its first value either breaks the array or moves the hash, which no body can hold itself.
    """
    seal = F.sha2(body.cast("binary"), 256)
    pair = F.try_parse_json(F.concat(F.lit("["), body, F.lit(',"'), seal, F.lit('"]')))
    sealed = F.try_variant_get(pair, "$[1]", "string") == seal
    return F.when(sealed, F.try_variant_get(pair, "$[0]", "variant"))


def parse_binary_label(c: Column | str) -> Column:
    """1 or 0 when the stripped cell is exactly ``1`` or ``0``, else null."""
    s = strip_space(c)
    return F.when(s == "1", F.lit(1)).when(s == "0", F.lit(0)).cast("int")


def parse_long(c: Column | str) -> Column:
    """The white-space-stripped cell as a 64-bit integer, null if it is not one."""
    s = strip_space(c)
    return F.when(s.rlike(r"^[+-]?[0-9]+$"), s.try_cast("bigint"))


def parse_int(c: Column | str) -> Column:
    s = strip_space(c)
    return F.when(s.rlike(r"^[+-]?[0-9]+$"), s.try_cast("int"))


def preview(c: Column | str, width: int = 100) -> Column:
    """The first ``width`` code points, followed by ``...`` only when the text is longer."""
    c = col_of(c)
    return F.when(F.length(c) > width, F.concat(F.substring(c, 1, width), F.lit("..."))).otherwise(c)
