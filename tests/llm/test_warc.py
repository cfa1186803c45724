import hashlib
import io

from tagwarden.llm import warc


def test_round_trip_with_revisits(spark):
    big = "<p>é</p>" * 400
    rows = [(k, f"http://a.example/{k}", big + str(k // 3)) for k in range(300)]
    rows += [(1000, None, None), (1001, "bad\r\nurl", ""), (1002, "u", "small"), (1003, "u", "small"), (1004, "u", "x" * 3_000_000)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    found = {r.page_id: tuple(r)[1:] for r in warc.read_archives(*warc.archive_pages(pages)).collect()}
    for page, _, html in rows:
        raw, original = (html or "").encode(), page // 3 * 3 + 2 if page < 1000 else page
        kind = ("response", None) if page == original else ("revisit", original)
        assert found[page] == (len(raw), hashlib.sha1(raw).hexdigest(), *kind)
    assert len(found) == len(rows)
    assert warc.read_archives(*warc.archive_pages(pages.limit(0))).count() == 0


def test_archives_start_with_their_dictionary(spark):
    records = [warc.record(k, f"http://a.example/{k}", f"<html>{k} {k * k}</html>".encode() * 50, None, "2026-01-01T00:00:00Z") for k in range(200)]
    dictionary = warc.train_dictionary(records)
    assert dictionary and warc.train_dictionary(records[:1]) == b""
    pages = spark.createDataFrame([(1, "u", bytearray(b"payload"), None)], "page_id long, url string, payload binary, refers_to long")
    folder = warc.shared_folder(pages, "warc")
    archives = warc.write_archives(pages, folder, dictionary, "2026-01-01T00:00:00Z")
    store, root = warc.open_folder(folder)
    raw = store.open_input_stream(f"{root}/{archives.first().path}").read()
    assert raw[:4] == warc.DICTIONARY_MAGIC and raw[8 : 8 + len(dictionary)] == dictionary
    ((fields, block),) = warc.read_records(io.BytesIO(raw))
    assert fields["WARC-Type"] == "response" and block.endswith(b"\r\n\r\npayload")


def test_pages_that_share_an_id_keep_their_payloads(spark):
    """Page 1 comes twice: once equal to page 2, once with a text of its own."""
    shared, own = "s" * 2000, "o" * 2000
    rows = [(1, "http://a.test/", shared), (1, "http://a.test/", own), (2, "http://b.test/", shared), (None, None, own)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    found = sorted(map(str, warc.with_revisits(pages).collect()))
    payloads = [(p, u, (h or "").encode(), 2 if (p, h) == (1, shared) else None) for p, u, h in rows]
    expected = spark.createDataFrame(payloads, "page_id long, url string, payload binary, refers_to long")
    assert found == sorted(map(str, expected.collect()))
