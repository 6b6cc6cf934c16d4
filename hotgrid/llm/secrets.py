"""Secret scans: fixed patterns, and a small character network for what they miss.

Three patterns find assigned passwords and tokens, access keys and long
hexadecimal strings. Every other string that looks like a key is a candidate:
a convolutional network reads it with the characters around it. The network is
trained on the corpus itself, with the candidates that the patterns found in any
document as positive examples. Where a corpus has few examples of a kind,
made-up ones are added. In every second example the characters before the candidate
are taken from an ordinary string, so that it learns what a secret looks like
and not only the word in front of it. Its scores are calibrated on examples
kept aside, and a candidate is reported if it is more likely a secret than not,
or from a lower score on where only that keeps the wanted share of known secrets.
Long candidates are read in overlapping windows to their end; the highest score
counts. A candidate that a pattern covers only in part is scored as a whole.

Spans count code points, the end excluded. A null text has no spans. Very long
texts are scanned whole, and repeated rows each get their own, equal result.
"""

from __future__ import annotations

import random
import re
import string
from bisect import bisect_left, bisect_right
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hotgrid.llm.text import drop_columns_named, hash_share, per_text
from hotgrid.sources import load_table

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{32,}")
#: Kinds in the order in which spans with the same start are listed.
KINDS = ("assign", "access", "hex", "network")
#: Strings that look like a key if they also hold a digit.
CANDIDATE = re.compile(r"[A-Za-z0-9+/_.=-]{16,}")
DIGIT = re.compile(r"[0-9]")

#: Documents searched for ordinary strings, at most about so many; known secrets are taken from all.
MAX_TRAINING_DOCS = 20_000
#: Examples of each kind. Made-up ones are added where the documents hold fewer.
EXAMPLES = 2_000
#: Share of known secrets that the reporting threshold keeps.
RECALL = 0.98

BEFORE, INSIDE = 24, 56
WIDTH, FILTERS = 5, 24
#: Candidates scored together; a long text can hold any number.
SCORED_AT_ONCE = 512
REDACTED = "[SECRET]"

Span = tuple[int, int, str, float]


def pattern_spans(text: str) -> list[Span]:
    """(start, end, kind, score) of every match of the fixed patterns, non-overlapping within a kind."""
    spans = [(m.start(), m.end(), "assign", 1.0) for m in ASSIGN.finditer(text) if len(m[2]) >= 8]
    spans += [(m.start(), m.end(), "access", 1.0) for m in ACCESS.finditer(text) if len(m[0]) >= 16]
    return spans + [(m.start(), m.end(), "hex", 1.0) for m in HEX.finditer(text)]


def _view(text: str, at: int) -> str:
    """What the network reads from a position on: the characters before it and those that follow."""
    return text[max(0, at - BEFORE) : at].rjust(BEFORE) + text[at : at + INSIDE].ljust(INSIDE)


def candidates(text: str) -> list[tuple[int, int]]:
    """Spans of the key-like strings of a text."""
    return [m.span() for m in CANDIDATE.finditer(text) if DIGIT.search(text, m.start(), m.end())]


def _merged(spans: list[Span]) -> tuple[list[int], list[int]]:
    """Starts and ends of the stretches that spans cover together."""
    starts, ends = [], []
    for start, end in sorted(s[:2] for s in spans):
        if ends and start <= ends[-1]:
            ends[-1] = max(ends[-1], end)
        else:
            starts.append(start)
            ends.append(end)
    return starts, ends


def touched(places: list[tuple[int, int]], spans: list[Span]) -> list[bool]:
    """Whether any span shares a character with each place."""
    starts, ends = _merged(spans)
    return [(i := bisect_left(starts, end)) > 0 and ends[i - 1] > start for start, end in places]


def uncovered(places: list[tuple[int, int]], spans: list[Span]) -> list[tuple[int, int]]:
    """The places that spans do not cover from end to end."""
    starts, ends = _merged(spans)
    return [(start, end) for start, end in places if (i := bisect_right(starts, start)) == 0 or ends[i - 1] < end]


def _codes(views: list[str]) -> np.ndarray:
    """Printable ASCII as 1 to 95, all else as 0."""
    codes = np.array([np.frombuffer(v.encode("utf-32-le"), np.uint32) for v in views]).reshape(len(views), BEFORE + INSIDE)
    return np.where((codes >= 32) & (codes < 127), codes - 31, 0).astype(np.intp)


@dataclass
class CharacterNetwork:
    """One convolution over characters, the largest response of each filter, and a logistic output."""

    filters: np.ndarray  # WIDTH x characters x FILTERS
    bias: np.ndarray
    output: np.ndarray  # FILTERS weights and a constant
    slope: float = 1.0
    shift: float = 0.0
    threshold: float = 0.5

    def responses(self, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Largest response of each filter, and where it is."""
        steps = codes.shape[1] - WIDTH + 1
        seen = sum(self.filters[k][codes[:, k : k + steps]] for k in range(WIDTH)) + self.bias
        return np.maximum(seen.max(1), 0), seen.argmax(1)

    def logits(self, codes: np.ndarray) -> np.ndarray:
        return self.responses(codes)[0] @ self.output[:-1] + self.output[-1]

    def score(self, views: list[str]) -> np.ndarray:
        """Calibrated probability that each candidate is a secret."""
        blocks = [self.logits(_codes(views[i : i + SCORED_AT_ONCE])) for i in range(0, len(views), SCORED_AT_ONCE)]
        return _logistic(self.slope * np.concatenate(blocks) + self.shift)


def _logistic(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def fit_network(views: list[str], known: np.ndarray, steps: int = 600, batch: int = 64) -> CharacterNetwork:
    """Train by Adam on four fifths of the examples; calibrate and set the threshold on the rest."""
    rng = np.random.default_rng(11)
    codes, y = _codes(views), np.asarray(known, float)
    kept = rng.permutation(len(y))
    aside, kept = kept[: len(y) // 5], kept[len(y) // 5 :]
    net = CharacterNetwork(rng.normal(0, 0.1, (WIDTH, 96, FILTERS)), np.zeros(FILTERS), rng.normal(0, 0.1, FILTERS + 1))
    weights = [net.filters, net.bias, net.output]
    first, second, step = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights], 0
    ordinary = codes[y == 0, :BEFORE]
    balance = np.where(y == 1, 0.5 / max(y.mean(), 1e-3), 0.5 / max(1 - y.mean(), 1e-3))
    while step < steps:
        for own in np.array_split(rng.permutation(kept), max(1, len(kept) // batch)):
            x = codes[own].copy()
            swapped = np.flatnonzero(rng.random(len(own)) < 0.5)
            x[swapped, :BEFORE] = rng.choice(ordinary, len(swapped))
            top, place = net.responses(x)
            error = (_logistic(top @ net.output[:-1] + net.output[-1]) - y[own]) * balance[own] / len(own)
            back = error[:, None] * net.output[:-1] * (top > 0)
            slopes = [np.zeros_like(net.filters), back.sum(0), np.append(top.T @ error, error.sum())]
            for k in range(WIDTH):
                np.add.at(slopes[0][k], (np.take_along_axis(x, place + k, 1), np.arange(FILTERS)), back)
            step += 1
            for w, g, m, v in zip(weights, slopes, first, second, strict=True):
                m += 0.1 * (g - m)
                v += 0.001 * (g * g - v)
                w -= 0.01 * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
    swapped = codes[aside].copy()
    swapped[:, :BEFORE] = rng.choice(ordinary, len(aside))
    _calibrate(net, np.concatenate([codes[aside], swapped]), np.tile(y[aside], 2))
    return net


def _calibrate(net: CharacterNetwork, codes: np.ndarray, y: np.ndarray) -> None:
    """Fit slope and shift of the logits, then the highest threshold up to even odds that keeps enough known secrets."""
    z = net.logits(codes)
    soft = np.where(y == 1, (y.sum() + 1) / (y.sum() + 2), 1 / (len(y) - y.sum() + 2))
    for _ in range(500):
        error = _logistic(net.slope * z + net.shift) - soft
        net.slope = max(0.05, net.slope - 0.05 * float((error * z).mean()))
        net.shift -= 0.05 * float(error.mean())
    secrets = np.sort(_logistic(net.slope * z + net.shift)[y == 1])
    if len(secrets):
        net.threshold = min(0.5, float(secrets[int((1 - RECALL) * len(secrets))]))


_LETTERS, _DIGITS = string.ascii_letters, string.digits
_KEY_CHARACTERS = (
    "abcdef" + _DIGITS, string.ascii_lowercase + _DIGITS, string.ascii_uppercase + _DIGITS, _LETTERS + _DIGITS,
    _LETTERS + _DIGITS + "+/", _LETTERS + _DIGITS + "_-")
_KEY_NAMES = ("", "", "password = ", "token: ", 'secret="', "api_key=", "key ")
_WORDS = (
    "about archive article blog book chapter city data document download example field file forum green history home house "
    "image index item journal letter library light main market message music news note number page paper photo picture "
    "product project question release report river road school section series server station story street summer system "
    "table test topic travel update user version video water week winter world www year").split()


def _made_up_key(rng: random.Random) -> str:
    return rng.choice(_KEY_NAMES) + "".join(rng.choices(rng.choice(_KEY_CHARACTERS), k=rng.randint(16, 64)))


def _made_up_name(rng: random.Random) -> str:
    """An address, path, file name, date range, number or compound with digits."""
    if rng.random() < 0.2:
        mark = rng.choice("-./")
        return mark.join(str(rng.randrange(10 ** rng.randint(1, 4))) for _ in range(rng.randint(4, 8)))
    words = [rng.choice((str.lower, str.lower, str.title, str.upper))(w) for w in rng.choices(_WORDS, k=rng.randint(2, 6))]
    words[rng.randrange(len(words))] += str(rng.randrange(10 ** rng.randint(1, 4)))
    marks = rng.choice(("-", "_", "/", ".", "./", "-/", "_/."))
    return rng.choice(("", "", "https://")) + "".join(w + rng.choice(marks) for w in words) + rng.choice(("html", "org", "txt", "list"))


def made_up_examples(known: bool, n: int) -> list[str]:
    """``n`` candidates in their surroundings: random keys if ``known``, else ordinary strings."""
    rng, views = random.Random(17), []
    while len(views) < n:
        own = (_made_up_key if known else _made_up_name)(rng)
        before, after = (" ".join(rng.choices(_WORDS, k=9)) for _ in range(2))
        text = f"{before} {own} {after}"
        views += [_view(text, start) for start, _ in candidates(text)]
    return views[:n]


def train_network(docs: DataFrame, max_training_docs: int = MAX_TRAINING_DOCS) -> CharacterNetwork:
    """Learn from the known secrets of all ``docs`` (``doc_id, text``) and the ordinary strings of a bounded sample."""

    def examples():
        def run(text: bytes) -> list[dict]:
            text = text.decode("utf-8", "replace")
            places = candidates(text)
            return [{"view": _view(text, p[0]), "known": k} for p, k in zip(places, touched(places, pattern_spans(text)), strict=True)]
        return run

    share = min(1.0, max_training_docs / max(1, docs.count()))
    found = docs.select(
        hash_share("doc_id", share).alias("sampled"),
        F.inline(per_text("text", examples, "array<struct<view: string, known: boolean>>")),
    ).where("known or sampled").select("view", "known").distinct().checkpoint()
    views, y = [], []
    for known in (True, False):
        best = found.where(F.col("known") == known).orderBy(F.xxhash64("view"), "view").limit(EXAMPLES).collect()
        own = [r["view"] for r in best]
        own += made_up_examples(known, EXAMPLES - len(own))
        views += own
        y += [known] * len(own)
    return fit_network(views, np.array(y))


def find_secrets(text: str, net: CharacterNetwork | None) -> list[Span]:
    """All spans of a text, by start and then kind."""
    spans = pattern_spans(text)
    if net is not None:
        places = uncovered(candidates(text), spans)
        # Windows overlap by half; the last one reaches the end.
        at = [range(start, max(start + 1, end - INSIDE // 2), INSIDE // 2) for start, end in places]
        if places:
            scores = np.maximum.reduceat(net.score([_view(text, i) for own in at for i in own]), np.cumsum([0, *map(len, at[:-1])]))
            spans += [(*p, "network", float(s)) for p, s in zip(places, scores, strict=True) if s >= net.threshold]
    return sorted(spans, key=lambda s: (s[0], KINDS.index(s[2])))


def _per_document(net: CharacterNetwork | None, use: Callable[[str, list[Span]], object]):
    def make():
        def run(text: bytes) -> object:
            text = text.decode("utf-8", "replace")
            return use(text, find_secrets(text, net))
        return run
    return make


def scan_secrets(docs: DataFrame, net: CharacterNetwork | None) -> DataFrame:
    """Append ``findings`` (start, end, kind, score) to every row of ``docs``."""
    def listed(_: str, spans: list[Span]) -> list[dict]:
        return [dict(zip(("start", "end", "kind", "score"), s, strict=True)) for s in spans]

    found = per_text("text", _per_document(net, listed), "array<struct<start: long, end: long, kind: string, score: double>>")
    return drop_columns_named(docs, ["findings"]).select("*", found.alias("findings"))


def redact(text: str, spans: list[Span]) -> str:
    """The text with every stretch covered by spans replaced by a mark."""
    out, at = [], 0
    for start, end, _, _ in spans:
        if start >= at:
            out += [text[at:start], REDACTED]
        at = max(at, end)
    return "".join([*out, text[at:]])


def redact_secrets(docs: DataFrame, net: CharacterNetwork | None) -> DataFrame:
    """Replace the secrets in ``text``; all rows and columns stay, and null texts stay null."""
    clean = F.when(F.col("text").isNotNull(), per_text("text", _per_document(net, redact), "string"))
    return docs.withColumn("text", clean)


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets of every document: doc_id, n_assign, n_access, n_hex, base_sha256, spans.

    ``spans`` lists kind:start:end of all findings; ``base_sha256`` digests the
    same list without the network's findings.
    """
    docs = load_table(spark, tables_dir, "documents").select("doc_id", "text")
    found = scan_secrets(docs, train_network(docs))

    def count(kind: str):
        return F.size(F.filter("findings", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    def joined(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    base = F.filter("findings", lambda s: s["kind"] != "network")
    return found.select(
        "doc_id", *map(count, KINDS[:3]), F.sha2(joined(base), 256).alias("base_sha256"), joined(F.col("findings")).alias("spans"))
