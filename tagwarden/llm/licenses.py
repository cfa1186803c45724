"""Licence notices in texts, found with a suffix automaton over the words of all notices.

The automaton holds every run of words of every notice.  A text streams through it word by word:
at each word it knows the longest run ending there that some notice has (the matching
statistics).  Long runs that keep a notice's order are chained into a span, whose score is the
share of the notice that it covers.  Where notices share their wording, the one that covers most counts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from tagwarden.llm.license_texts import PHRASES, license_texts
from tagwarden.llm.text import alnum_words, values

FOUND = "struct<n_words:bigint,phrases:array<struct<label:string,start:int>>,spans:array<struct<label:string,start:int,end:int,score:double>>>"


@dataclass
class SuffixAutomaton:
    """Generalised suffix automaton of word sequences.

    ``ends`` maps, for each state, a sequence to the place after its first occurrence there.
    """

    follow: list[dict[bytes, int]] = field(default_factory=lambda: [{}])
    link: list[int] = field(default_factory=lambda: [-1])
    length: list[int] = field(default_factory=lambda: [0])
    ends: list[dict[int, int]] = field(default_factory=lambda: [{}])

    @classmethod
    def of(cls, sequences: list[list[bytes]]) -> SuffixAutomaton:
        built = cls()
        for number, words in enumerate(sequences):
            state = 0
            for place, word in enumerate(words, 1):
                state = built._extend(state, word)
                built.ends[state].setdefault(number, place)
        for state in sorted(range(1, len(built.link)), key=lambda s: -built.length[s]):
            above = built.ends[built.link[state]]
            for number, place in built.ends[state].items():
                above[number] = min(place, above.get(number, place))
        return built

    def _state(self, length: int, follow: dict[bytes, int], link: int) -> int:
        self.length.append(length)
        self.follow.append(follow)
        self.link.append(link)
        self.ends.append({})
        return len(self.length) - 1

    def _target(self, state: int, word: bytes) -> int:
        """The state that ``word`` leads to, split off if it also holds longer runs."""
        target = self.follow[state][word]
        if self.length[target] == self.length[state] + 1:
            return target
        split = self._state(self.length[state] + 1, dict(self.follow[target]), self.link[target])
        self.link[target] = split
        while state >= 0 and self.follow[state].get(word) == target:
            self.follow[state][word] = split
            state = self.link[state]
        return split

    def _extend(self, last: int, word: bytes) -> int:
        if word in self.follow[last]:
            return self._target(last, word)
        new, state = self._state(self.length[last] + 1, {}, 0), last
        while state >= 0 and word not in self.follow[state]:
            self.follow[state][word] = new
            state = self.link[state]
        if state >= 0:
            self.link[new] = self._target(state, word)
        return new

    def statistics(self, words: list[bytes]) -> Iterator[tuple[int, int, int]]:
        """(place, state, length) of the longest known run that ends before ``place``, where it isn't empty."""
        follow, link, lengths, known = self.follow, self.link, self.length, self.follow[0]
        state = length = 0
        for place, word in enumerate(words, 1):
            if word not in known:
                state = length = 0
                continue
            while word not in follow[state]:
                state = link[state]
                length = lengths[state]
            state, length = follow[state][word], length + 1
            yield place, state, length


class LicenseScanner:
    """Finds phrases and notices (each: text, label) in lists of words.

    Runs of ``least_words`` count.  A run goes on with a chain if it lies at most ``gap`` words
    behind it and later in the notice; a chain that covers ``least_share`` of its notice, or
    ``least_covered`` of its words, is a span.
    """

    def __init__(self, phrases=PHRASES, notices=None, least_words: int = 4, gap: int = 20, least_share: float = 0.6, least_covered: int = 40):
        notices = notices or license_texts()
        self.labels = [label for label, _ in notices]
        self.least_words, self.gap, self.least_share, self.least_covered = least_words, gap, least_share, least_covered
        texts = [alnum_words(text.encode()) for _, text in notices]
        self.sizes = [len(words) for words in texts]
        named = [(alnum_words(text.encode()), label) for text, label in phrases]
        self.automaton = SuffixAutomaton.of([*texts, *(words for words, _ in named)])
        # A phrase ends wherever the current run ends in it: in its own state and all that link to it.
        own: dict[int, list[tuple[int, str]]] = {}
        for words, label in named:
            *_, (_, state, _) = self.automaton.statistics(words)
            own.setdefault(state, []).append((len(words), label))
        self.phrases: dict[int, list[tuple[int, str]]] = {}
        for state in sorted(range(1, len(self.automaton.link)), key=self.automaton.length.__getitem__):
            if found := own.get(state, []) + self.phrases.get(self.automaton.link[state], []):
                self.phrases[state] = found

    def scan(self, words: list[bytes]) -> tuple[list[tuple[str, int]], list[tuple[str, int, int, float]]]:
        """(label, start) of every phrase, and (label, start, end, score) of every notice."""
        phrases, runs, before = [], [], (0, 0, 0)
        named, least = self.phrases, self.least_words
        for now in self.automaton.statistics(words):
            place, state, length = now
            if state in named:
                phrases += [(label, place - size) for size, label in named[state] if size <= length]
            if before[2] >= least and (place != before[0] + 1 or length <= before[2]):
                runs.append(before)
            before = now
        if before[2] >= least:
            runs.append(before)
        return phrases, self.chained(runs)

    def chained(self, runs: list[tuple[int, int, int]]) -> list[tuple[str, int, int, float]]:
        open_chains: dict[int, list[int]] = {}  # notice: start and end in the text, end in the notice, words covered
        spans = []

        def close(notice: int) -> None:
            start, end, _, covered = open_chains.pop(notice)
            if covered >= min(self.least_covered, self.least_share * self.sizes[notice]):
                spans.append((covered, self.labels[notice], start, end, covered / self.sizes[notice]))

        for place, state, length in runs:
            for notice, end in self.automaton.ends[state].items():
                if notice >= len(self.sizes):
                    continue
                chain = open_chains.get(notice)
                if chain and (place - length - chain[1] > self.gap or end <= chain[2]):
                    close(notice)
                    chain = None
                if chain is None:
                    open_chains[notice] = [place - length, place, end, length]
                else:
                    chain[1:] = place, end, chain[3] + min(length, end - chain[2])
        for notice in list(open_chains):
            close(notice)
        return best_covering(spans)


def best_covering(spans: list[tuple[int, str, int, int, float]]) -> list[tuple[str, int, int, float]]:
    """Spans (words covered, label, start, end, score) without those that overlap one that covers more
    words, or one of their own label that covers as many; by start."""
    taken: dict[int, tuple[int, set[str]]] = {}  # word: how many words its best span covers, and labels of such spans
    kept = []
    for covered, label, start, end, score in sorted(spans, key=lambda s: (-s[0], -s[4], s[2], s[1])):
        if any(at in taken and (taken[at][0] > covered or label in taken[at][1]) for at in range(start, end)):
            continue
        kept.append((label, start, end, score))
        for at in range(start, end):
            taken.setdefault(at, (covered, set()))[1].add(label)
    return sorted(kept, key=lambda span: (span[1:], span[0]))


def license_finds(text: Column, scanner: LicenseScanner | None = None) -> Column:
    """Licence phrases and notices of a text (FOUND); places count words from 0, ends are exclusive.

    Words are runs of ASCII letters, digits and non-ASCII characters.  Null and empty texts have none.
    """
    scanner = scanner or LicenseScanner()
    kinds = pa.struct([
        ("n_words", pa.int64()),
        ("phrases", pa.list_(pa.struct([("label", pa.string()), ("start", pa.int32())]))),
        ("spans", pa.list_(pa.struct([("label", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("score", pa.float64())]))),
    ])

    @arrow_udf(FOUND)
    def find(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            rows = []
            for text in values(batch):
                words = alnum_words(text)
                phrases, spans = scanner.scan(words)
                rows.append({
                    "n_words": len(words),
                    "phrases": [{"label": label, "start": start} for label, start in phrases],
                    "spans": [dict(zip(("label", "start", "end", "score"), span, strict=True)) for span in spans],
                })
            yield pa.array(rows, kinds)

    return find(text.cast("binary"))
