"""Secrets in texts: fixed rules, and a character convolutional network for what the rules miss.

The rules find credentials by their form.  Every other long run that holds a digit is a
candidate: the network reads it with the text around it and decides.  It learns from labelled
findings; ``labelled_findings`` takes them from the rules, puts generated keys of many forms in real
texts, and adds runs known to be harmless.  The threshold is set on findings kept out of the fit, so
that it keeps a given share of true ones.
"""

from __future__ import annotations

import random
import re
import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from tagwarden.llm.store import saved
from tagwarden.llm.text import values

#: Kinds in the order in which spans with one start are listed; the last one is the network's.
KINDS = ("assign", "access", "hex", "token")
_ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE
)
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"[0-9a-f]{32,}")
_RUN = re.compile(r"[A-Za-z0-9+/_=-]{16,}")
_RAW_RUN = re.compile(rb"[A-Za-z0-9+/_=-]{16,}")
_PART = re.compile(r"[^/=]{16,}")
_DIGIT = re.compile(r"[0-9]")
_RAW_DIGIT = re.compile(rb"[0-9]")
_WORD = re.compile(r"[A-Za-z][a-z]{1,14}(?![A-Za-z0-9])")
#: Words, plain numbers, dates and paths of these.
_HARMLESS = re.compile(r"[-+/_=]*(?:(?:[A-Za-z][a-z]{0,14}|[A-Z]{2,15}|[0-9]+)(?:[-+/_=]+|$))+")

_ALNUM = string.ascii_letters + string.digits
#: Forms of access keys: what they begin with, the characters that follow, and how many.
KEY_FORMS = (
    ("ghp_", _ALNUM, 36),
    ("github_pat_", _ALNUM + "_", 59),
    ("glpat-", _ALNUM + "_-", 20),
    ("sk_live_", _ALNUM, 24),
    ("sk-", _ALNUM, 48),
    ("xoxb-", string.digits + "-" + _ALNUM, 50),
    ("AIza", _ALNUM + "_-", 35),
    ("npm_", _ALNUM, 36),
    ("SG.", _ALNUM + "_-", 22),
    ("eyJ", _ALNUM + "_-", 60),
    ("ASIA", string.ascii_uppercase + string.digits, 16),
    ("", string.ascii_uppercase + "234567", 26),
    ("", string.ascii_lowercase + string.digits, 32),
    ("", _ALNUM + "+/", 40),
    ("", _ALNUM, 20),
    ("", _ALNUM, 64),
)

#: Characters that the network sees: before a candidate, of the candidate, after it.
BEFORE, INSIDE, AFTER = 24, 48, 24
WIDTH = BEFORE + INSIDE + AFTER
SPANS = "array<struct<kind:string,start:int,end:int>>"


def rule_spans(text: str) -> list[tuple[int, int, int]]:
    """(start, place in KINDS, end) of what the rules find, in code points."""
    found = [(m.start(), 0, m.end()) for m in _ASSIGN.finditer(text) if len(m[2]) >= 8]
    found += [(m.start(), 1, m.end()) for m in _ACCESS.finditer(text) if len(m[0]) >= 16]
    return found + [(m.start(), 2, m.end()) for m in _HEX.finditer(text)]


def other_candidates(text: str, ruled: list[tuple[int, int, int]]) -> list[tuple[int, int, int]]:
    """Runs of 16 or more token characters with a digit that touch no ruled span."""
    taken = sorted((start, end) for start, _, end in ruled)
    found, k = [], 0
    for m in _RUN.finditer(text):
        while k < len(taken) and taken[k][1] <= m.start():
            k += 1
        if _DIGIT.search(m[0]) and not (k < len(taken) and taken[k][0] < m.end()):
            found.append((m.start(), 3, m.end()))
    return found


def may_hold_secrets(raw: bytes) -> bool:
    """A quick test on UTF-8 bytes that no text with a span or candidate fails."""
    lowered = raw.lower()
    return (
        any(word in lowered for word in (b"passw", b"secret", b"token", b"api", b"akia"))
        or any(len(m[0]) >= 32 or _RAW_DIGIT.search(m[0]) for m in _RAW_RUN.finditer(raw))
    )


def view(text: str, start: int, end: int) -> bytes:
    """What the network reads of a candidate: one byte for each character, 0 for none and 1 for non-ASCII."""
    parts = (
        text[max(0, start - BEFORE) : start].rjust(BEFORE, "\0"),
        text[start : min(end, start + INSIDE)].ljust(INSIDE, "\0"),
        text[end : end + AFTER].ljust(AFTER, "\0"),
    )
    return "".join(parts).encode("ascii", "replace").replace(b"?", b"\1")


def views_along(text: str, start: int, end: int) -> bytes:
    """Overlapping views of a whole candidate, and of its long parts between ``/`` and ``=``, one after the other.

    Any 24 characters lie inside one of them.
    """
    parts = [(start, end), *((start + m.start(), start + m.end()) for m in _PART.finditer(text[start:end]) if len(m[0]) < end - start)]
    return b"".join(view(text, at, b) for a, b in parts for at in range(a, max(a + 1, b - 15), INSIDE // 2))


@dataclass
class SecretNetwork:
    """Embedding, one convolution of five characters, maxima over the three parts of a view, one output."""

    weights: dict[str, np.ndarray]
    threshold: float = 1.0
    slope: float = 1.0
    offset: float = 0.0

    @classmethod
    def fresh(cls, seed: int = 7) -> SecretNetwork:
        rng = np.random.default_rng(seed)
        shapes = {"embed": (128, 8), "conv": (40, 24), "conv_bias": (24,), "out": (72,), "out_bias": (1,)}
        return cls({name: rng.normal(0, 0.25 if len(shape) > 1 else 0.05, shape) for name, shape in shapes.items()})

    def _forward(self, views: np.ndarray):
        w = self.weights
        letters = w["embed"][views]
        windows = np.concatenate([letters[:, k : k + views.shape[1] - 4] for k in range(5)], axis=2)
        active = np.maximum(windows @ w["conv"] + w["conv_bias"], 0)
        parts = np.split(active, [BEFORE, BEFORE + INSIDE - 4], axis=1)
        pooled = np.concatenate([part.max(axis=1) for part in parts], axis=1)
        return windows, parts, pooled, pooled @ w["out"] + w["out_bias"][0]

    def probabilities(self, views: np.ndarray) -> np.ndarray:
        """Calibrated probability that each view shows a secret."""
        parts = [self._forward(part)[3] for part in np.array_split(views, len(views) // 256 + 1)]
        return 1 / (1 + np.exp(-np.clip(self.slope * np.concatenate(parts) + self.offset, -35, 35)))

    def scores(self, candidates: list[bytes]) -> np.ndarray:
        """Highest probability among the views of each candidate."""
        sizes = np.array([len(candidate) // WIDTH for candidate in candidates])
        views = np.frombuffer(b"".join(candidates), np.uint8).reshape(-1, WIDTH)
        return np.maximum.reduceat(self.probabilities(views), np.cumsum(sizes) - sizes)

    def _gradients(self, views: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray]:
        w = self.weights
        windows, parts, pooled, logits = self._forward(views)
        error = (1 / (1 + np.exp(-np.clip(logits, -35, 35))) - labels) / len(labels)
        back = (error[:, None] * w["out"]).reshape(len(views), 3, -1)
        active = np.zeros((len(views), windows.shape[1], back.shape[2]))
        rows, filters, start = np.arange(len(views))[:, None], np.arange(back.shape[2])[None, :], 0
        for k, part in enumerate(parts):
            active[rows, start + part.argmax(axis=1), filters] = back[:, k] * (part.max(axis=1) > 0)
            start += part.shape[1]
        letters = np.zeros((*views.shape, 8))
        spread = (active @ w["conv"].T).reshape(*active.shape[:2], 5, 8)
        for k in range(5):
            letters[:, k : k + active.shape[1]] += spread[:, :, k]
        embed = np.zeros_like(w["embed"])
        np.add.at(embed, views, letters)
        return {
            "embed": embed, "conv": np.tensordot(windows, active, ([0, 1], [0, 1])), "conv_bias": active.sum(axis=(0, 1)),
            "out": pooled.T @ error, "out_bias": error.sum(keepdims=True),
        }

    def fit(self, views: np.ndarray, labels: np.ndarray, epochs: int = 12, batch: int = 64, rate: float = 0.01, seed: int = 7) -> None:
        """Adam on shuffled batches; in half of the views the text before the candidate is blanked,
        so that a secret is also known by its own look."""
        rng = np.random.default_rng(seed)
        first = {name: np.zeros_like(value) for name, value in self.weights.items()}
        second = {name: np.zeros_like(value) for name, value in self.weights.items()}
        step = 0
        for _ in range(epochs):
            for rows in np.array_split(rng.permutation(len(views)), max(1, len(views) // batch)):
                part, step = views[rows].copy(), step + 1
                part[rng.random(len(rows)) < 0.5, :BEFORE] = 0
                for name, g in self._gradients(part, labels[rows]).items():
                    first[name] = 0.9 * first[name] + 0.1 * g
                    second[name] = 0.999 * second[name] + 0.001 * g * g
                    self.weights[name] -= rate * (first[name] / (1 - 0.9**step)) / (np.sqrt(second[name] / (1 - 0.999**step)) + 1e-8)

    def calibrate(self, views: np.ndarray, labels: np.ndarray) -> None:
        """Scale scores to probabilities (Platt)."""
        logits = np.concatenate([self._forward(part)[3] for part in np.array_split(views, len(views) // 256 + 1)])
        goal = np.where(labels == 1, (labels.sum() + 1) / (labels.sum() + 2), 1 / ((1 - labels).sum() + 2))
        for _ in range(500):
            error = 1 / (1 + np.exp(-np.clip(self.slope * logits + self.offset, -35, 35))) - goal
            self.slope -= 0.05 * float((error * logits).mean())
            self.offset -= 0.05 * float(error.mean())


def made_key(rng: random.Random, forms: tuple[tuple[str, str, int], ...] = KEY_FORMS) -> str:
    """A random key of one of ``forms`` with a digit in it, as candidates have."""
    start, letters, size = rng.choice(forms)
    key = rng.choices(letters, k=size)
    key[rng.randrange(size)] = rng.choice("234567")
    return start + "".join(key)


def view_with(text: str, start: int, end: int, run: str) -> bytes:
    """The views of ``run`` in the place of ``text[start:end]``."""
    before = text[max(0, start - BEFORE) : start]
    return views_along(before + run + text[end : end + AFTER], len(before), len(before) + len(run))


def harmless_runs(rng: random.Random, words: list[str]) -> list[str]:
    """A word, a number, a dated path and two names of program code, made of a text's words."""
    year, month, n = rng.randrange(1990, 2040), rng.randrange(1, 13), rng.randrange(1000)
    return [
        words[0], "".join(rng.choices(string.digits, k=rng.randrange(12, 33))),
        rng.choice("-/_").join([*words, str(year), f"{month:02}"]),
        "".join([words[0].lower(), *(w.capitalize() for w in words[1:]), str(n)]), "_".join([*words, str(n)]).upper(),
    ]


def labelled_findings(docs: DataFrame, forms: tuple[tuple[str, str, int], ...] = KEY_FORMS, max_docs: int = 40_000) -> DataFrame:
    """(view binary, label int): secrets with label 1 and harmless runs with label 0, seen in the texts of ``docs``.

    Secrets are all that the rules find, viewed from where the secret itself begins, and for each of
    them a generated key of one of ``forms`` in its place, so that other keys are learned as well.
    About ``max_docs`` documents at most, drawn by the hash of the text, also show such a key and
    harmless runs in the place of a word.  Other candidates have no label: they may be secrets.
    """
    share = min(1.0, max_docs / max(docs.count(), 1))
    drawn = F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < int(share * 1_000_000)

    def findings(batches):
        for batch in batches:
            views, labels = [], []
            for raw, chosen in zip(values(batch.column(0)), values(batch.column(1)), strict=True):
                suspect = raw and may_hold_secrets(raw)
                if not suspect and not (raw and chosen):
                    continue
                text, rng = raw.decode("utf-8", "replace"), random.Random(xxhash.xxh64_intdigest(raw))
                ruled = rule_spans(text) if suspect else []
                true, harmless = [], []
                for start, kind, end in ruled:
                    start = start if kind else _ASSIGN.match(text, start).start(2)
                    true += [views_along(text, start, end), view_with(text, start, end, made_key(rng, forms))]
                if chosen:
                    harmless += [view(text, a, b) for a, _, b in other_candidates(text, ruled) if _HARMLESS.fullmatch(text[a:b])]
                    words = [m for _, m in zip(range(4), _WORD.finditer(text, len(text) // 2, len(text) // 2 + 200), strict=False)]
                    if words:
                        true.append(view_with(text, *words[0].span(), made_key(rng, forms)))
                        harmless += [view_with(text, *words[0].span(), run)[:WIDTH] for run in harmless_runs(rng, [m[0] for m in words])]
                views += true + harmless
                labels += [1] * len(true) + [0] * len(harmless)
            yield pa.RecordBatch.from_pydict({"view": pa.array(views, pa.binary()), "label": pa.array(labels, pa.int32())})

    found = docs.select(F.col("text").cast("binary"), drawn.alias("drawn")).mapInArrow(findings, "view binary, label int")
    return saved(found, "secret-findings")


def recall_threshold(findings: DataFrame, network: SecretNetwork, recall: float) -> float:
    """The highest threshold, in steps of 2**-16, at which ``network`` keeps the share ``recall`` of all ``findings`` (view)."""

    @arrow_udf("int")
    def step(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            scores = network.scores(batch.to_pylist()) if len(batch) else np.zeros(0)
            yield pa.array(np.floor(scores * 2**16).astype(np.int32))

    steps = findings.select(step("view").alias("step")).groupBy("step").count().orderBy(F.desc("step")).toArrow()
    kept = np.cumsum(steps["count"].to_numpy())
    return steps["step"].to_numpy()[np.searchsorted(kept, recall * kept[-1])] / 2**16


def train(findings: DataFrame, recall: float = 0.95, max_findings: int = 3_000) -> SecretNetwork | None:
    """Fit the network on at most ``max_findings`` distinct findings of each label (view binary, label int).

    A fifth of all findings, by hash, is kept out of the fit; the threshold keeps ``recall`` of the true ones there.
    None if either label has under ten findings: then only the rules speak.
    """
    drawn = findings.withColumn("draw", F.xxhash64("view"))
    counts = {r.label: r["count"] for r in findings.groupBy("label").count().collect()}
    rows = []
    for label in (0, 1):
        # The cutoff leaves few more rows than are wanted, however many there are.
        share = min(1.0, 4 * max_findings / max(counts.get(label, 0), 1))
        few = drawn.where((F.col("label") == label) & (F.pmod("draw", F.lit(1_000_000)) < int(share * 1_000_000)))
        rows.append(few.distinct().orderBy("draw").limit(max_findings).toArrow())
    if min(table.num_rows for table in rows) < 10:
        return None
    table = pa.concat_tables(rows)
    views = np.frombuffer(b"".join(view[:WIDTH] for view in table["view"].to_pylist()), np.uint8).reshape(table.num_rows, -1)
    labels, kept = table["label"].to_numpy(), table["draw"].to_numpy() % 5 == 0
    true = drawn.where("label = 1")
    if labels[kept].any():
        true = true.where("draw % 5 = 0")
    else:
        kept = np.ones(len(labels), bool)
    network = SecretNetwork.fresh()
    network.fit(views[~kept] if not kept.all() else views, labels[~kept] if not kept.all() else labels)
    network.calibrate(views[kept], labels[kept])
    network.threshold = recall_threshold(true, network, recall)
    return network


def found_spans(texts: pa.Array, network: SecretNetwork | None) -> Iterator[tuple[str, list[tuple[int, int, int]]]]:
    """(text, its sorted spans) for each UTF-8 text of a batch; a text that can't hold secrets is given as empty."""
    for start in range(0, len(texts), 200):
        rows, views, owners = [], [], []
        for raw in texts.slice(start, 200).to_pylist():
            text = raw.decode("utf-8", "replace") if raw and may_hold_secrets(raw) else ""
            spans = rule_spans(text)
            rows.append((text, spans))
            for span in other_candidates(text, spans) if network else ():
                views.append(views_along(text, span[0], span[2]))
                owners.append((spans, span))
        if views:
            for (spans, span), score in zip(owners, network.scores(views), strict=True):
                if score >= network.threshold:
                    spans.append(span)
        for text, spans in rows:
            yield text, sorted(spans)


def secret_spans(text: Column, network: SecretNetwork | None = None) -> Column:
    """Secrets of a text as an array of (kind, start, end), by start and kind; code points, end exclusive.

    The rules' spans are always there; ``network`` adds candidates of kind token that reach its
    threshold.  Null and empty texts have none.
    """
    kinds = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))

    @arrow_udf(SPANS)
    def find(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            rows = [[{"kind": KINDS[kind], "start": a, "end": b} for a, kind, b in spans] for _, spans in found_spans(batch, network)]
            yield pa.array(rows, kinds)

    return find(text.cast("binary"))


def masked_text(text: Column, network: SecretNetwork | None = None, mask: str = "[SECRET]") -> Column:
    """The text with each secret replaced by ``mask``, and one mask for secrets that overlap; null stays null."""

    def masked(text: str, spans: list[tuple[int, int, int]]) -> str | None:
        parts, at = [], 0
        for start, _, end in spans:
            if start >= at:
                parts += [text[at:start], mask]
            at = max(at, end)
        return "".join([*parts, text[at:]]) if spans else None

    @arrow_udf("string")
    def changed(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.array([masked(*found) for found in found_spans(batch, network)], pa.string())

    return F.coalesce(changed(text.cast("binary")), text)
