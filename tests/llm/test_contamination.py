import re

from tagwarden.llm.contamination import contamination_report

WORD = re.compile("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")


def words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def slow_report(docs, items, size=10):
    windows = {}
    for item, text in items:
        w = words(text)
        for k in range(max(1, len(w) - size + 1) if w else 0):
            windows.setdefault(tuple(w[k : k + size]), set()).add(str(item))
    for doc, text in docs:
        w, hit, found = words(text), set(), set()
        for window, owners in windows.items():
            for k in range(len(w) - len(window) + 1):
                if tuple(w[k : k + len(window)]) == window:
                    hit |= set(range(k, k + len(window)))
                    found |= owners
        yield doc, len(w), len(hit), sorted(found)


def test_report_equals_brute_force(spark, texts):
    passage = "The quick brown fox jumps over the lazy dog while seven wizards watch from a hill"
    items = [(1, passage), (2, passage.upper()), (3, "Two words"), (4, "solo"), (5, None), (6, "..."), (10, "a a a a a a a a a a a a"), (7, "Élan vital É")]
    rows = [None, "", passage, f"x {passage} y {passage}", passage.replace(" ", ", "), passage[4:60], "two, WORDS two words", "solo",
            "a " * 30, "élan vital é", "Élan vital É.", "brown fox " + passage[30:], "filler " * 20_000 + passage]
    table = spark.createDataFrame(items, "item_id long, text string")
    found = sorted(tuple(r) for r in contamination_report(texts(rows), table).collect())
    assert found == sorted(slow_report(enumerate(rows), items))


def test_empty_tables(spark, texts):
    items = spark.createDataFrame([(1, "some words of an item")], "item_id long, text string")
    assert contamination_report(texts(["a"]).limit(0), items).count() == 0
    assert [tuple(r) for r in contamination_report(texts(["some words"]), items.limit(0)).collect()] == [(0, 2, 0, [])]
