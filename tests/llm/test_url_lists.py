from datetime import datetime

from pyspark.sql import functions as F

from tagwarden.llm import url_lists


def day(n):
    return datetime(2026, 1, n)


def test_keys(spark):
    urls = ["https://u@WWW.Example.com.:80/a/b%20c/?q=/x#y", "http://[::1]/", "no url", None, "http://a.b"]
    found = [r[0] for r in spark.createDataFrame([(u,) for u in urls], "u string").select(url_lists.url_keys(F.col("u"))).collect()]
    assert found == [
        ["host:www.example.com", "host:example.com", "host:com", "path:www.example.com/a", "path:www.example.com/a/b%20c"],
        ["host:[::1]"], None, None, ["host:a.b", "host:b"]]


def test_entries_hold_from_listing_to_removal(spark):
    changes = spark.createDataFrame([
        ("bad", "host:a.b", day(3), True), ("bad", "host:a.b", day(5), True), ("bad", "host:a.b", day(9), False), ("bad", "host:a.b", day(12), True),
        ("bad", "host:a.b", day(3), False), ("allow", "path:x.a.b/ok", day(4), True), ("bad", None, day(1), True), ("bad", "host:c", None, True),
    ], "list string, key string, changed_at timestamp, listed boolean")
    rows = [(k, "http://x.a.b/p", day(k)) for k in range(1, 15)] + [(20, "http://x.a.b/ok/1", day(6)), (21, None, day(6)), (22, "http://a.b", None)]
    captures = spark.createDataFrame(rows, "capture_id long, url string, fetched_at timestamp")
    found = {r.capture_id: r for r in url_lists.filter_captures(captures, changes).collect()}
    assert {k for k, r in found.items() if r.blocked} == {3, 4, 5, 6, 7, 8, 12, 13, 14}
    assert found[20].lists == ["allow", "bad"] and len(found) == len(rows)
    assert url_lists.filter_captures(captures, changes.limit(0)).where("blocked").count() == 0
