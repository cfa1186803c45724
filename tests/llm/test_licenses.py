import random

from pyspark.sql import functions as F

from tagwarden.llm.license_texts import SHORT_TEXTS, license_texts
from tagwarden.llm.licenses import LicenseScanner, SuffixAutomaton, license_finds
from tagwarden.llm.text import alnum_words


def test_matching_statistics_equal_brute_force():
    rng = random.Random(1)
    for _ in range(200):
        sequences = [[bytes([97 + rng.randrange(3)]) for _ in range(rng.randrange(1, 9))] for _ in range(3)]
        text = [bytes([97 + rng.randrange(4)]) for _ in range(12)]
        automaton = SuffixAutomaton.of(sequences)
        found = {place: (length, automaton.ends[state]) for place, state, length in automaton.statistics(text)}
        for place in range(1, 13):
            best = None
            for size in range(1, place + 1):
                run = text[place - size : place]
                ends = {n: k + size for n, s in enumerate(sequences) for k in reversed(range(len(s) - size + 1)) if s[k : k + size] == run}
                best = (size, ends) if ends else best
            assert found.get(place) == best


def test_phrases_and_notices(texts):
    notice = SHORT_TEXTS[0][1]
    cut = notice.replace("free of charge", "at no cost").lower()
    rows = [None, "", "The MIT  license, Apache-License", "mit and license", f"filler {notice} more", cut, notice[:60], "word " * 50_000 + notice]
    found = [r[0] for r in texts(rows).select(license_finds(F.col("text"))).collect()]
    assert [[tuple(p) for p in r.phrases] for r in found][:4] == [[], [], [("mit", 1), ("apache", 3)], []]
    assert [[s.label for s in r.spans] for r in found] == [[], [], [], [], ["mit"], ["mit"], [], ["mit"]]
    assert (found[4].spans[0].start, found[4].spans[0].score) == (1, 1.0) and 0.9 < found[5].spans[0].score < 1


def test_the_middle_of_every_text_gets_its_label():
    scanner = LicenseScanner()
    for label, text in license_texts():
        words = alnum_words(text.encode())
        middle = words if len(words) < 60 else words[len(words) // 2 - 30 : len(words) // 2 + 30]
        _, spans = scanner.scan([b"filler"] * 50 + middle + [b"filler"] * 50)
        assert label in [span[0] for span in spans], (label, len(words), spans)


def test_headers_of_sister_licenses_are_told_apart():
    scanner = LicenseScanner()
    for label, text in SHORT_TEXTS:
        _, spans = scanner.scan(alnum_words(text.encode()))
        assert {span[0] for span in spans} == {label} and max(span[3] for span in spans) == 1, (label, spans)
