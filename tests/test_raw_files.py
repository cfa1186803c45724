import pytest
from pyspark.sql import functions as F

from tagwarden.operators import detector as det
from tagwarden.plans import detector, raw_files
from tagwarden.sources.payloads import file_lines, payload_files, payload_lines

# Made-up list files: marks, comments and line ends that readers often get wrong.
FILES = {
    "lists/marked.txt": b"\xef\xbb\xbf# kept, as the mark comes first\n#dropped\n <script>alert(1)</script> \r\n",
    "lists/mac only.txt": b"one\rtwo\r\r# three\rfour",
    "lists/deep/urls.txt": b" #kept\n#dropped\nhttp://a.test/?q=%3Cscript%3E\n\xe3\x80\x80\n",
    "empty.txt": b"",
    "comments.txt": b"# a\n\n#b",
    "broken.txt": b"caf\xe9\n\xf0\x9f\x99\x82",
}
PAYLOADS = {
    "lists/marked.txt": [(1, "\ufeff# kept, as the mark comes first"), (3, "<script>alert(1)</script>")],
    "lists/mac only.txt": [(1, "one"), (2, "two"), (5, "four")],
    "lists/deep/urls.txt": [(1, "#kept"), (3, "http://a.test/?q=%3Cscript%3E")],
    "broken.txt": [(1, "caf\ufffd"), (2, "\U0001f642")],
}


@pytest.fixture
def folder(tmp_path):
    for name, content in FILES.items():
        (tmp_path / "in" / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / "in" / name).write_bytes(content)
    return str(tmp_path / "in")


def test_lines_of_list_files(spark, folder):
    found = {}
    for r in payload_lines(file_lines(payload_files(spark, folder)[1]), url_lists=False).collect():
        found.setdefault(r.file_name, []).append((r.line_id, r.value))
    assert {name: sorted(rows) for name, rows in found.items()} == PAYLOADS


def test_recall_counts_every_file(spark, sf001, folder, tmp_path):
    found = {r.file_name: r[1:] for r in raw_files.payload_file_recall(spark, sf001, folder, out_dir=str(tmp_path / "out")).collect()}
    texts = spark.createDataFrame([(name, value) for name, rows in PAYLOADS.items() for _, value in rows], "file_name string, text string")
    scores = {}
    for r in det.score_frame(detector.ensure_detector(spark, sf001), texts).collect():
        scores.setdefault(r.file_name, []).append(r.probability)
    missed = {name: sum(p < 0.35 for p in own) for name, own in scores.items()}
    assert found == {
        name: (len(scores[name]), missed[name], 1 - missed[name] / len(scores[name])) if name in scores else (0, 0, None) for name in FILES
    }
    written = spark.read.parquet(str(tmp_path / "out" / "missed"))
    assert written.groupBy("file_name").agg(F.sum("times")).count() == sum(n > 0 for n in missed.values())
    assert written.where("probability >= 0.35 OR value IS NULL").count() == 0


def test_detector_from_broken_exports(spark, sf001):
    before = detector.ensure_detector(spark, sf001).meta
    (r,) = raw_files.retrain_from_raw_files(spark, sf001).collect()
    lines = spark.read.parquet(f"{sf001}/ragged_lines.parquet").where("line_no <> 1")
    assert r.rejected_lines == lines.where("length(line) - length(replace(line, ',', '')) < 2").count() > 0
    assert r.tn + r.fp == r.fn + r.tp == r.test_rows / 2 > 0 and r.training_rows > 100
    assert r.auc > 0.9 and r.recall == r.tp / (r.fn + r.tp)
    assert det.load_detector(spark, detector.detector_path(spark, sf001)).meta == before
