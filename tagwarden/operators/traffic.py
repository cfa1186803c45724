"""Stored traffic: the API request log and captured raw HTTP requests.

Nothing here sends a request.  The request log is sanitized before anyone
reads it (secrets masked, bodies trimmed), and raw requests are exploded
into the fields a scanner would fuzz.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.text import SPACE, parse_whole_json, strip_space

# Request headers whose values are secrets, compared in lower case.
SECRET_REQUEST_HEADERS = ["authorization", "cookie", "proxy-authorization"]
# Response headers masked as well: the request secrets plus set-cookie.
SECRET_RESPONSE_HEADERS = SECRET_REQUEST_HEADERS + ["set-cookie"]
MASK = "***"
# Bodies that are not JSON are cut to this many code points.
BODY_LIMIT = 500
SHORT_ID_LENGTH = 8
# Methods whose bodies are never logged.
BODYLESS_METHODS = ["GET", "HEAD"]
# The value a fuzzing template puts where a payload goes.
FUZZ_MARKER = "FUZZ"


def distinct_requests(log: DataFrame) -> DataFrame:
    """One row per request_id; repeated log rows are identical copies."""
    return log.dropDuplicates(["request_id"])


def mask_headers(headers: Column, secret_names: list[str]) -> Column:
    """Same names, order and repeats; the value of a secret header becomes ``***``."""
    return F.transform(
        headers,
        lambda h: F.struct(
            h["name"].alias("name"),
            F.when(F.lower(h["name"]).isin(*secret_names), F.lit(MASK)).otherwise(h["value"]).alias("value"),
        ),
    )


def status_class(status: Column) -> Column:
    return (
        F.when(status.isNull(), F.lit(None).cast("string"))
        .when((status >= 100) & (status <= 499), F.concat((F.floor(status / 100)).cast("string"), F.lit("xx")))
        .otherwise(F.lit("other"))
    )


def logged_body(method: Column, body: Column) -> Column:
    is_json = parse_whole_json(body).isNotNull()
    return (
        F.when(method.isin(*BODYLESS_METHODS) | body.isNull() | (body == ""), F.lit(None).cast("string"))
        .when(is_json, body)
        .otherwise(F.substring(body, 1, BODY_LIMIT))
    )


def sanitize(log: DataFrame) -> DataFrame:
    """The safe form of request-log rows (apply to one row per request_id)."""
    return log.select(
        "request_id",
        F.substring("request_id", 1, SHORT_ID_LENGTH).alias("short_id"),
        "started_at",
        "method",
        "url",
        F.coalesce(F.col("client"), F.lit("Unknown")).alias("client"),
        mask_headers(F.col("headers"), SECRET_REQUEST_HEADERS).alias("headers"),
        logged_body(F.col("method"), F.col("body")).alias("body"),
        "status",
        status_class(F.col("status")).alias("status_class"),
        F.round("seconds", 3).alias("seconds"),
        mask_headers(F.col("response_headers"), SECRET_RESPONSE_HEADERS).alias("response_headers"),
    )


def url_path(url: Column) -> Column:
    """From the first ``/`` after ``://`` up to, not including, the first ``?``."""
    return F.regexp_extract(url, r"^(?:[^?]*?://[^/?]*)?([^?]*)", 1)


# --- captured raw requests --------------------------------------------------


def _pairs(items: Column) -> Column:
    """``name=value`` strings cut at the first ``=``; items without ``=`` are dropped."""
    kept = F.filter(items, lambda x: x.contains("="))
    return F.transform(
        kept, lambda x: F.struct(F.substring_index(x, "=", 1).alias("name"), F.substring(x, F.instr(x, "=") + 1, 1 << 30).alias("value"))
    )


def _numbered(kind: str, pairs: Column) -> Column:
    return F.transform(
        pairs,
        lambda p, i: F.struct(
            F.lit(kind).alias("kind"), i.alias("pos"), p["name"].alias("name"), p["value"].alias("value")
        ),
    )


def request_fields(raw_requests: DataFrame, keep_empty: bool = False) -> DataFrame:
    """One row per referer, form action, cookie and form field of each raw request.

    The request is cut at its first empty line into head and body (lines end
    in CRLF or LF).  Cookies come from head lines starting exactly
    ``Cookie:``, split on ``; ``; form fields from every non-empty body line,
    split on ``&``.  Nothing is decoded and repeated names all stay.  The
    explode happens row by row, so the job needs no shuffle.  With
    ``keep_empty`` a request without fields keeps one all-null field row.
    """
    lines = F.split(F.col("raw"), r"\r?\n")
    blank = F.array_position(lines, "")
    n = F.size(lines)
    head = F.when(blank > 0, F.slice(lines, 1, (blank - 1).cast("int"))).otherwise(lines)
    body = F.when(blank > 0, F.slice(lines, (blank + 1).cast("int"), n)).otherwise(F.array().cast("array<string>"))
    body = F.when(blank == n, F.array().cast("array<string>")).otherwise(body)

    referer = F.transform(
        F.filter(head, lambda line: line.startswith("Referer:")),
        lambda line: F.struct(
            F.lit(None).cast("string").alias("name"),
            F.regexp_extract(line, f"^Referer:{SPACE}*+([^\\t-\\r\\x1c-\\x1f\\x85\\p{{Z}}]+)", 1).alias("value"),
        ),
    )
    referer = F.filter(referer, lambda p: p["value"] != "")
    action = F.transform(
        F.filter(head, lambda line: line.startswith("POST ")),
        lambda line: F.struct(
            F.lit(None).cast("string").alias("name"),
            F.regexp_extract(line, f"^POST{SPACE}++([^\\t-\\r\\x1c-\\x1f\\x85\\p{{Z}}]+)", 1).alias("value"),
        ),
    )
    action = F.filter(action, lambda p: p["value"] != "")
    cookies = _pairs(
        F.flatten(
            F.transform(
                F.filter(head, lambda line: line.startswith("Cookie:")),
                lambda line: F.split(strip_space(F.substring(line, 8, 1 << 30)), "; "),
            )
        )
    )
    form_lines = F.filter(F.transform(body, lambda line: strip_space(line)), lambda line: line != "")
    forms = _pairs(F.flatten(F.transform(form_lines, lambda line: F.split(line, "&"))))
    fields = F.concat(
        _numbered("referer", referer), _numbered("action", action), _numbered("cookie", cookies), _numbered("form", forms)
    )
    explode = F.inline_outer if keep_empty else F.inline
    exploded = raw_requests.select("request_id", explode(fields))
    return exploded.select(
        "request_id",
        "kind",
        F.col("pos").cast("int").alias("pos"),
        "name",
        "value",
        (F.col("value") == F.lit(FUZZ_MARKER)).alias("is_marker"),
    )
