"""Find personal data in texts: fixed patterns first, then a character model for variants.

The patterns (email, ip, card, phone) label a bounded sample of the corpus itself.  From those
labels, some rewritten into forms that the patterns miss, a character-level bidirectional LSTM with
a CRF on top is trained in numpy.  Texts are read as overlapping windows; each window is decoded by
itself, and every character takes its tag from the window in whose middle it lies.  Characters tagged
in a row are one span, whose kind most of them decide within the rules for its digits.
"""

from __future__ import annotations

import hashlib
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parley.llm.arrays import slices

KINDS = ("email", "ip", "card", "phone")
WINDOW, STEP = 64, 32
HIDDEN = 16
SAMPLE_DOCS, SAMPLE_WINDOWS = 4000, 3200
# Training ends after so many steps, or once the loss on held-out windows has not fallen for PATIENCE looks at it.
STEPS, BATCH, RATE = 400, 64, 0.02
LOOK_EVERY, PATIENCE = 25, 5
VARIANTS = 8
MIN_DIGITS = 7
TAGS = 1 + 2 * len(KINDS)  # 0: outside; 1 + 2k: first character of kind k; 2 + 2k: a later one
CODES = 100
_LOCAL = re.compile(r"[A-Za-z0-9._%+-]")
_EMAIL = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
_PATTERNS = {
    "ip": re.compile(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)"),
    "card": re.compile(r"[0-9]([\x20-]?[0-9])+"),
    "phone": re.compile(r"\+[0-9][\x20().0-9-]+[0-9]"),
}
_SIGNAL = re.compile(r"[0-9@]")
Span = tuple[str, int, int]


def luhn(digits: str) -> bool:
    """Check digit rule of payment cards."""
    doubled = [int(d) * 2 for d in digits[-2::-2]]
    return (sum(map(int, digits[-1::-2])) + sum(d - 9 * (d > 9) for d in doubled)) % 10 == 0


def _valid(kind: str, found: str) -> bool:
    digits = re.sub(r"[^0-9]", "", found)
    if kind == "ip":
        return all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in found.split("."))
    return 13 <= len(digits) <= 19 and luhn(digits) if kind == "card" else 9 <= len(digits) <= 15


def pattern_spans(text: str) -> list[Span]:
    """Spans that the fixed patterns find, by kind and then start; end is exclusive."""
    out, done, at = [], 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and _LOCAL.match(text, start - 1):
            start -= 1
        found = _EMAIL.match(text, start) if start < at else None
        done = found.end() if found else at + 1
        if found:
            out.append(("email", start, done))
        at = text.find("@", done)
    if re.search("[0-9]", text):
        for kind, pattern in _PATTERNS.items():
            out += [(kind, m.start(), m.end()) for m in pattern.finditer(text) if _valid(kind, m[0])]
    return out


def codes(text: str) -> np.ndarray:
    """A small code for each character: kinds of letters, any digit, and each ASCII sign."""
    points = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
    table = np.arange(128) - 30
    table[:32], table[48:58], table[65:91], table[97:123] = 1, 2, 3, 4
    table[10] = 99
    return np.where(points < 128, table[np.minimum(points, 127)], 98).astype(np.int64)


def tags(length: int, spans: list[Span]) -> np.ndarray:
    out = np.zeros(length, np.int64)
    for kind, start, end in spans:
        k = KINDS.index(kind)
        out[start:end] = 2 + 2 * k
        out[start] = 1 + 2 * k
    return out


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


def _total(x: np.ndarray, axis: int) -> np.ndarray:
    """Logarithm of the sum of exponentials."""
    top = x.max(axis=axis, keepdims=True)
    return np.log(np.exp(x - top).sum(axis=axis)) + top.squeeze(axis)


class Tagger:
    """Bidirectional LSTM over character codes with CRF transitions between tags."""

    def __init__(self, seed: int = 7):
        rng, h = np.random.default_rng(seed), HIDDEN
        self.p = {"out": rng.normal(0, 0.2, (2 * h, TAGS)), "bias": np.zeros(TAGS), "move": np.zeros((TAGS, TAGS))}
        for side in "fb":
            self.p[f"in_{side}"] = rng.normal(0, 0.3, (CODES, 4 * h))
            self.p[f"own_{side}"] = rng.normal(0, 0.2, (h, 4 * h))
        self.p = {k: v.astype(np.float32) for k, v in self.p.items()}

    def _run(self, x: np.ndarray, side: str, keep: bool) -> tuple[np.ndarray, list]:
        """Hidden states by position; ``keep`` also returns what the backward pass needs."""
        n, length = x.shape
        h = c = np.zeros((n, HIDDEN), np.float32)
        out, trail = np.empty((length, n, HIDDEN), np.float32), []
        for t in range(length) if side == "f" else range(length - 1, -1, -1):
            z = self.p[f"in_{side}"][x[:, t]] + h @ self.p[f"own_{side}"]
            gates, new = _sigmoid(z[:, : 3 * HIDDEN]), np.tanh(z[:, 3 * HIDDEN :])
            i, f, o = np.split(gates, 3, axis=1)
            before, c = (h, c), f * c + i * new
            h = o * np.tanh(c)
            out[t] = h
            if keep:
                trail.append((t, *before, i, f, o, new, c))
        return out, trail

    def scores(self, x: np.ndarray) -> np.ndarray:
        """Score of every tag at every position: (position, window, tag)."""
        both = np.concatenate([self._run(x, side, False)[0] for side in "fb"], axis=2)
        return both @ self.p["out"] + self.p["bias"]

    def decode(self, x: np.ndarray) -> np.ndarray:
        """Best tag sequence of each window."""
        scores, move = self.scores(x), self.p["move"]
        best, back = scores[0], []
        for now in scores[1:]:
            paths = best[:, :, None] + move
            back.append(paths.argmax(axis=1))
            best = paths.max(axis=1) + now
        out = np.empty(x.shape, np.int64)
        out[:, -1] = at = best.argmax(axis=1)
        for t in range(x.shape[1] - 2, -1, -1):
            out[:, t] = at = back[t][np.arange(len(at)), at]
        return out

    def slopes(self, x: np.ndarray, y: np.ndarray) -> dict[str, np.ndarray]:
        """Gradient of the mean negative log-likelihood of tags ``y``."""
        n, length = x.shape
        runs = {side: self._run(x, side, True) for side in "fb"}
        both = np.concatenate([runs["f"][0], runs["b"][0]], axis=2)
        scores, move = both @ self.p["out"] + self.p["bias"], self.p["move"]
        ahead, behind = np.empty_like(scores), np.zeros_like(scores)
        ahead[0] = scores[0]
        for t in range(1, length):
            ahead[t] = _total(ahead[t - 1][:, :, None] + move, 1) + scores[t]
        for t in range(length - 2, -1, -1):
            behind[t] = _total(move + (scores[t + 1] + behind[t + 1])[:, None, :], 2)
        whole = _total(ahead[-1], 1)
        off = np.exp(ahead + behind - whole[:, None])
        pairs = np.exp(ahead[:-1, :, :, None] + move + (scores + behind)[1:, :, None, :] - whole[:, None, None]).sum(axis=(0, 1))
        np.subtract.at(pairs, (y[:, :-1], y[:, 1:]), 1)
        off[np.arange(length)[:, None], np.arange(n), y.T] -= 1
        off /= n
        out = {"move": pairs / n, "out": np.einsum("tnh,tnk->hk", both, off), "bias": off.sum(axis=(0, 1))}
        down = off @ self.p["out"].T
        for side, part in (("f", down[:, :, :HIDDEN]), ("b", down[:, :, HIDDEN:])):
            own, into = self.p[f"own_{side}"], np.zeros_like(self.p[f"in_{side}"])
            d_own, dh, dc = np.zeros_like(own), 0, 0
            for t, h0, c0, i, f, o, new, c in reversed(runs[side][1]):
                dh, squashed = dh + part[t], np.tanh(c)
                dc = dc + dh * o * (1 - squashed**2)
                dz = np.concatenate([dc * new * i * (1 - i), dc * c0 * f * (1 - f), dh * squashed * o * (1 - o), dc * i * (1 - new**2)], axis=1)
                np.add.at(into, x[:, t], dz)
                d_own += h0.T @ dz
                dh, dc = dz @ own.T, dc * f
            out[f"in_{side}"], out[f"own_{side}"] = into, d_own
        return out

    def loss(self, x: np.ndarray, y: np.ndarray) -> float:
        """Mean negative log-likelihood of tags ``y``."""
        scores, move = self.scores(x), self.p["move"]
        windows = np.arange(len(x))
        ahead, own = scores[0], scores[0][windows, y[:, 0]]
        for t in range(1, x.shape[1]):
            ahead = _total(ahead[:, :, None] + move, 1) + scores[t]
            own = own + move[y[:, t - 1], y[:, t]] + scores[t][windows, y[:, t]]
        return float((_total(ahead, 1) - own).mean())

    def train(self, x: np.ndarray, y: np.ndarray, seed: int = 7) -> Tagger:
        """Adam over batches in which every kind, and windows without any, come up equally often.

        A tenth of the windows is held out; the weights with the lowest loss on them are kept.
        """
        rng = np.random.default_rng(seed)
        order = rng.permutation(len(x))
        held, rest = order[: len(x) // 10], order[len(x) // 10 :]
        kind = (y.max(axis=1) + 1) // 2
        chance = 1 / np.bincount(kind[rest], minlength=1 + len(KINDS))[kind[rest]]
        mean, square = ({k: np.zeros_like(v) for k, v in self.p.items()} for _ in range(2))
        best, kept, since = np.inf, self.p, 0
        for step in range(1, STEPS + 1):
            rows = rng.choice(rest, BATCH, p=chance / chance.sum())
            rate = RATE * (1 - 0.9 * step / STEPS)
            for k, g in self.slopes(x[rows], y[rows]).items():
                g = np.clip(g, -1, 1)
                mean[k] = 0.9 * mean[k] + 0.1 * g
                square[k] = 0.99 * square[k] + 0.01 * g * g
                self.p[k] = self.p[k] - (rate * mean[k] / (1 - 0.9**step) / (np.sqrt(square[k] / (1 - 0.99**step)) + 1e-6)).astype(np.float32)
            if len(held) and step % LOOK_EVERY == 0:
                now = self.loss(x[held], y[held])
                best, kept, since = (now, dict(self.p), 0) if now < best else (best, kept, since + 1)
                if since == PATIENCE:
                    break
        if len(held):
            self.p = kept
        return self


def _windows(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Starts and codes of the windows that hold a digit or an at sign.

    The others cannot hold a span: each needs digits or an at sign.
    """
    marks = np.array([m.start() for m in _SIGNAL.finditer(text)], np.int64)
    if not len(marks):
        return marks, np.zeros((0, WINDOW), np.int64)
    own = marks // STEP
    starts = np.unique(np.concatenate([own, np.maximum(own - 1, 0)])) * STEP
    padded = np.append(codes(text), np.zeros(WINDOW, np.int64))
    return starts, padded[np.minimum(starts[:, None] + np.arange(WINDOW), len(padded) - 1)]


# How people also write them; the patterns find none of these forms.  A sign joins groups of so many digits.
_AT = (" @ ", "(@)", "[@]", " @", "@ ")
_SIGNS = {"ip": (" . ", ". ", ", ", ",", "-", " "), "card": (".", "/", "  ", " - ", "_"), "phone": (" ", ".", "-", "/", "")}
_GROUPS = {"card": ((4, 4, 4, 4), (4, 6, 5), (4, 4, 4, 4, 3)), "phone": ((3, 3, 4), (2, 2, 2, 2, 2), (4, 6), (3, 4, 4), (5, 3, 3))}


def _variant(text: str, span: Span, pick: int) -> tuple[str, list[Span]]:
    """The same personal data in a form that the patterns miss."""
    kind, start, end = span
    old = text[start:end]
    if kind == "email":
        new = old.replace("@", _AT[pick % len(_AT)])
    else:
        pick, choice = divmod(pick, len(_SIGNS[kind]))
        sign, groups = _SIGNS[kind][choice], old.split(".")
        if kind != "ip":
            digits, sizes = re.sub("[^0-9]", "", old) * 2, _GROUPS[kind][pick % len(_GROUPS[kind])]
            groups = [digits[sum(sizes[:k]) : sum(sizes[: k + 1])] for k in range(len(sizes))]
            if kind == "phone" and pick % 2:
                groups[0] = f"({groups[0]})" + " " * (sign != " ")
        new = sign.join(groups)
    return text[:start] + new + text[end:], [(kind, start, start + len(new))]


def _examples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Windows around found spans, as they are and in other forms, and some around other digits, with their tags."""
    for batch in batches:
        found = []
        for text in batch.column("text").to_pylist():
            spans = pattern_spans(text)
            places = [s for _, s, _ in spans] + [m.start() for m in list(re.finditer(r"[0-9]{4}", text))[:3]]
            for place in places:
                pick = int(hashlib.sha256(f"{place}{len(text)}".encode()).hexdigest(), 16)
                part = text[max(0, place - WINDOW) : place + 2 * WINDOW]
                inside = pattern_spans(part)
                forms = [(part, inside)]
                if len(inside) == 1:
                    forms += [_variant(part, inside[0], pick // WINDOW + k) for k in range(VARIANTS)]
                for k, (form, marked) in enumerate(forms):
                    # The place may lie anywhere in the window, also just before it, as when whole texts are read.
                    low = max(0, min(place, WINDOW) - (pick + 23 * k) % WINDOW + WINDOW // 8)
                    row = slice(low, low + WINDOW)
                    x = np.append(codes(form), np.zeros(2 * WINDOW, np.int64))[row]
                    found.append((x.tolist(), tags(len(form) + 2 * WINDOW, marked)[row].tolist()))
        yield pa.RecordBatch.from_arrays([pa.array([f[k] for f in found], pa.list_(pa.int64())) for k in (0, 1)], names=["x", "y"])


def learn(docs: DataFrame, key: str = "doc_id", text: str = "text") -> Tagger | None:
    """Train a tagger on spans that the patterns find in a sample of about 4,000 rows.

    At most 3,200 windows are used.  None if the sample has no span.
    """
    rows = docs.select(F.col(key).alias("key"), F.col(text).cast("string").alias("text"))
    every = max(1, docs.count() // SAMPLE_DOCS)
    some = rows.filter((F.pmod(F.xxhash64("key"), F.lit(every)) == 0) & F.col("text").rlike("[0-9@]")).select("text")
    found = some.mapInArrow(_examples, "x array<long>, y array<long>").orderBy(F.xxhash64("x"), "x").limit(SAMPLE_WINDOWS).collect()
    if not any(any(r.y) for r in found):
        return None
    return Tagger().train(np.array([r.x for r in found]), np.array([r.y for r in found]))


def model_spans(tagger: Tagger, texts: list[str]) -> list[list[Span]]:
    """Spans that the tagger finds in each text."""
    parts = [_windows(t) for t in texts]
    sizes = [len(starts) for starts, _ in parts]
    if not sum(sizes):
        return [[] for _ in texts]
    every = np.concatenate([x for _, x in parts])
    found = np.split(np.concatenate([tagger.decode(every[k : k + 4096]) for k in range(0, len(every), 4096)]), np.cumsum(sizes)[:-1])
    out = []
    edge = (WINDOW - STEP) // 2
    for text, (starts, _), tagged in zip(texts, parts, found, strict=True):
        line: dict[int, int] = {}
        for start, row in zip(starts.tolist(), tagged.tolist(), strict=True):
            for k in range(0 if start == 0 else edge, min(WINDOW - edge, len(text) - start)):
                if row[k]:
                    line[start + k] = row[k]
        runs: list[list[int]] = []
        for place in sorted(line):
            if not runs or place != runs[-1][-1] + 1:
                runs.append([])
            runs[-1].append(place)
        spans = []
        for run in runs:
            # Windows may cut a span and name its kind differently: most characters decide, if that kind's rules agree.
            start, end = _snapped(text, run[0], run[-1] + 1)
            votes = Counter((line[place] - 1) // 2 for place in run)
            kinds = sorted(range(len(KINDS)), key=lambda k: (-votes[k], k))
            spans += [(KINDS[k], start, end) for k in kinds if _plausible(KINDS[k], text[start:end])][:1]
        out.append(_apart(spans))
    return out


def _snapped(text: str, start: int, end: int) -> tuple[int, int]:
    """Grow a span to whole runs of letters and digits, then drop signs at its ends."""
    while start > 0 and text[start - 1].isalnum() and text[start].isalnum():
        start -= 1
    while end < len(text) and text[end].isalnum() and text[end - 1].isalnum():
        end += 1
    while start < end and not (text[start].isalnum() or text[start] in "+("):
        start += 1
    while end > start and not text[end - 1].isalnum():
        end -= 1
    return start, end


def _plausible(kind: str, found: str) -> bool:
    """The rules for digits that also hold for pattern spans; an email needs an at sign."""
    if kind == "email":
        return re.search(r"[^@]@.*[^@]", found, re.DOTALL) is not None
    digits = re.findall("[0-9]+", found)
    if kind == "ip":
        return len(digits) == 4 and _valid("ip", ".".join(digits))
    return sum(map(len, digits)) >= MIN_DIGITS and not re.search(r"[^\W\d_]", found) and _valid(kind, found)


def _apart(spans: list[Span]) -> list[Span]:
    """Of spans that overlap after growing, the first stays."""
    out: list[Span] = []
    for span in sorted(spans, key=lambda s: s[1:]):
        if not out or span[1] >= out[-1][2]:
            out.append(span)
    return out


def _joined(spans: list[Span]) -> str:
    return ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)


def find_personal_data(docs: DataFrame, tagger: Tagger | None, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Per row of ``docs``: pattern counts by kind, a digest of the pattern spans, and all spans.

    ``spans`` lists kind:start:end (code points, end exclusive) by kind and start.  The tagger adds
    spans that overlap no pattern span; a span it adds has an at sign or at least seven digits.  A
    null or empty text has no spans; repeated rows each get a row; an empty table gives an empty
    result; other columns are ignored.
    """
    rows = docs.select(F.col(key).cast("long").alias("key"), F.col(text).cast("string").alias("text"))
    shared = docs.sparkSession.sparkContext.broadcast(tagger)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                texts = [t or "" for t in part.column("text").to_pylist()]
                fixed = [pattern_spans(t) for t in texts]
                more = model_spans(shared.value, texts) if shared.value else [[] for _ in texts]
                every = [own + [m for m in new if all(m[2] <= s or e <= m[1] for _, s, e in own)] for own, new in zip(fixed, more, strict=True)]
                counts = [pa.array([sum(s[0] == kind for s in own) for own in fixed], pa.int64()) for kind in KINDS]
                yield pa.RecordBatch.from_arrays(
                    [part.column("key"), *counts, pa.array([_joined(own) for own in fixed]), pa.array([_joined(sorted(e, key=lambda s: (KINDS.index(s[0]), s[1]))) for e in every])],
                    names=["key", *(f"n_{kind}" for kind in KINDS), "base", "spans"],
                )

    found = rows.mapInArrow(run, "key long, n_email long, n_ip long, n_card long, n_phone long, base string, spans string")
    return found.select(F.col("key").alias(key), *(f"n_{kind}" for kind in KINDS), F.sha2("base", 256).alias("base_sha256"), "spans")
