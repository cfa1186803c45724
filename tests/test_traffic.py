import pytest

from tagwarden.plans import traffic as plans

from .oracle import assert_same, duck_rows


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_traffic_jobs_match_sql(spark, data_root, scale, tmp_path):
    base = f"{data_root}/{scale}"
    safe = plans.sanitize_request_log(spark, base, out_dir=str(tmp_path / "safe"))
    assert_same(safe, plans.SANITIZE_REQUEST_LOG_SQL, base)
    assert_same(plans.status_class_summary(spark, base), plans.STATUS_CLASS_SUMMARY_SQL, base)
    assert_same(plans.slowest_requests(spark, base), plans.SLOWEST_REQUESTS_SQL, base)
    assert_same(plans.request_fields(spark, base), plans.REQUEST_FIELDS_SQL, base)


def test_no_secret_survives(spark, sf001, tmp_path):
    safe = plans.sanitize_request_log(spark, sf001, out_dir=str(tmp_path / "s"))
    for r in safe.select("headers", "response_headers").collect():
        for h in (r.headers or []) + (r.response_headers or []):
            if h.name.lower() in ("authorization", "cookie", "proxy-authorization", "set-cookie"):
                assert h.value == "***"


def test_latency_percentile_ranks(spark, sf001):
    got = {(r.method, r.path): r for r in plans.latency_percentiles(spark, sf001).collect()}
    _, rows = duck_rows(
        """SELECT method, regexp_extract(url, '^(?:[^?]*?://[^/?]*)?([^?]*)', 1) AS path, list(seconds ORDER BY seconds) AS s
           FROM (SELECT DISTINCT ON (request_id) * FROM request_log) WHERE seconds IS NOT NULL GROUP BY ALL""",
        sf001,
    )
    assert len(rows) == len(got)
    for method, path, s in rows:
        r = got[(method, path)]
        n = len(s)
        assert r.requests == n
        for q, v in ((0.5, r.p50), (0.95, r.p95), (0.99, r.p99)):
            ranks = [i + 1 for i, x in enumerate(s) if x == v]
            assert ranks and min(abs(k - q * n) for k in ranks) <= 0.01 * n + 1


def test_sanitize_rules_on_crafted_rows(spark):
    import datetime as dt

    from tagwarden.operators.traffic import sanitize

    # Made-up log rows for the test; the header values stand in for secrets.
    ts = dt.datetime(2026, 3, 1)
    h = [("Authorization", "Bearer abc"), ("COOKIE", "sid=1"), ("accept", "x"), ("cookie", "b=2")]
    rh = [("Set-Cookie", "sid=2"), ("server", "u")]
    long_text = "é" * 600
    rows = [
        ("a" * 36, ts, "GET", "/x", None, h, '{"a": 1}', 99, 0.0005, rh),
        ("b" * 36, ts, "POST", "/x", "1.2.3.4", h, '{"a": [1, 2]}', 204, 0.1235, None),
        ("c" * 36, ts, "POST", "/x", "1.2.3.4", None, long_text, 500, 1.0, rh),
        ("d" * 36, ts, "HEAD", "/x", None, [], "x", None, None, None),
        ("e" * 36, ts, "PUT", "/x", None, [], "", 404, 2.0004999, None),
    ]
    schema = (
        "request_id string, started_at timestamp, method string, url string, client string, "
        "headers array<struct<name:string,value:string>>, body string, status int, seconds double, "
        "response_headers array<struct<name:string,value:string>>"
    )
    got = {r.request_id[0]: r for r in sanitize(spark.createDataFrame(rows, schema)).collect()}
    a, b, c, d, e = (got[k] for k in "abcde")
    assert a.body is None and a.client == "Unknown" and a.status_class == "other" and a.seconds == 0.001
    assert [x.value for x in a.headers] == ["***", "***", "x", "***"] and [x.name for x in a.headers] == [n for n, _ in h]
    assert [x.value for x in a.response_headers] == ["***", "u"]
    assert b.body == '{"a": [1, 2]}' and b.status_class == "2xx" and b.seconds == 0.124 and b.response_headers is None
    assert c.body == "é" * 500 and c.status_class == "other" and c.headers is None
    assert d.body is None and d.status_class is None and d.seconds is None and d.short_id == "dddddddd"
    assert e.body is None and e.status_class == "4xx" and e.seconds == 2.0


def test_request_fields_rules_on_crafted_requests(spark):
    from tagwarden.operators.traffic import request_fields

    # Made-up captured requests for the test.
    raw = [
        (1, "POST /login HTTP/1.1\r\nHost: h\r\nReferer: http://a/x?y=1 extra\r\nCookie: a=1; b; c=x=y\r\n"
            "cookie: lower=1\r\n\r\nuser=FUZZ&pass=&user=2&flag\r\nnote=a:b"),
        (2, "GET /search?q=1&r=2 HTTP/1.1\nHost: h\n\n"),
        (3, "POST /p HTTP/1.1\nCookie: s=FUZZ\n\n\n  k=v  \n"),
    ]
    df = spark.createDataFrame(raw, "request_id long, raw string")
    got = sorted((r.request_id, r.kind, r.pos, r.name, r.value, r.is_marker) for r in request_fields(df).collect())
    assert got == sorted([
        (1, "referer", 0, None, "http://a/x?y=1", False),
        (1, "action", 0, None, "/login", False),
        (1, "cookie", 0, "a", "1", False),
        (1, "cookie", 1, "c", "x=y", False),
        (1, "form", 0, "user", "FUZZ", True),
        (1, "form", 1, "pass", "", False),
        (1, "form", 2, "user", "2", False),
        (1, "form", 3, "note", "a:b", False),
        (3, "action", 0, None, "/p", False),
        (3, "cookie", 0, "s", "FUZZ", True),
        (3, "form", 0, "k", "v", False),
    ])


def test_extra_copies_go_wherever_they_are(spark, tmp_path):
    rows = [(f"r{k % 70}", k % 70) for k in range(100)] + [(None, 1), (None, 2)] + [("hot", 0)] * 500
    for part in range(3):
        spark.createDataFrame(rows[part::3], "request_id string, seconds int").repartition(2).write.mode("append").parquet(str(tmp_path / "log"))
    found = plans.without_copies(spark.read.parquet(str(tmp_path / "log")), "request_id")
    assert found.columns == ["request_id", "seconds"]
    assert sorted(map(tuple, found.where("request_id IS NOT NULL").collect())) == sorted({r for r in rows if r[0]})
