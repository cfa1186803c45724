"""Encodings in which attacks travel, and what a URL parameter leaves of a text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def percent_encoded(text: Column) -> Column:
    """Every UTF-8 byte but ASCII letters, digits and ``-._~`` as ``%`` and two upper-case hex digits."""
    # Form encoding differs in three characters only; its own "+" can only be a space.
    encoded = F.url_encode(text)
    for form, percent in (("+", "%20"), ("*", "%2A"), ("%7E", "~")):
        encoded = F.replace(encoded, F.lit(form), F.lit(percent))
    return encoded


def entity_encoded(text: Column) -> Column:
    """Every code point but ASCII letters and digits as a decimal character reference."""
    letters = F.regexp_extract_all(text, F.lit("(?s)."), F.lit(0))
    return F.array_join(F.transform(letters, lambda c: F.when(c.rlike("^[A-Za-z0-9]$"), c).otherwise(F.concat(F.lit("&#"), F.ascii(c), F.lit(";")))), "")


def first_form_value(text: Column) -> Column:
    """What a server reads of a text that was put into a URL parameter without escaping it.

    The value ends before the first ``&`` or ``#``; ``+`` is a space, and ``%`` with two hex digits is
    decoded once.  Bytes that aren't UTF-8 become U+FFFD; any other ``%`` stays.
    """
    value = F.regexp_extract(text, "^[^&#]*", 0)
    decodable = F.regexp_replace(value, "%(?![0-9A-Fa-f]{2})", "%25")
    # An encoded surrogate is three invalid bytes, which Java would read as one; 0xFF is always invalid on its own.
    return F.url_decode(F.regexp_replace(decodable, "(?i)%ED(?=%[AB][0-9A-F])", "%FF"))
