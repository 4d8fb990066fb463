"""Token counts from a finite-state transducer compiled out of a BPE vocabulary.

The transducer reads a word symbol by symbol.  Each transition carries the change in the number of
tokens of the word so far, so a word's count is the sum along its path; no token is ever built.  A
state holds only what later symbols can depend on: the cuts from which a token may still grow, and
the last token before each.  States are compiled on first use and shared.

A text is cut into chunks at white space, where every path is back in the start state.  Each
chunk gives a state map (exit state and tokens emitted); maps compose associatively, and a prefix
scan over them gives the token count at every chunk end.
"""

from __future__ import annotations

import json
import re
import unicodedata
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parley.llm.arrays import slices

CHUNK_CHARS = 1 << 16
KNOWN_WORDS = 400_000
KNOWN_STATES = 300_000
TOKEN_LIMIT = 2048


def read_tokenizer(path: str) -> dict:
    """The JSON description of a tokenizer; its size does not depend on the corpus."""
    with open(path, encoding="utf-8") as file:
        return json.load(file)


def byte_symbols() -> dict[int, str]:
    """Printable character that stands for each byte in byte-level vocabularies."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in plain]
    return {b: chr(b) for b in plain} | {b: chr(256 + k) for k, b in enumerate(rest)}


class Transducer:
    """Counts the tokens of words by walking transitions that emit count changes."""

    def __init__(self, merges: list, word_end: str):
        pairs = [m.split(" ") if isinstance(m, str) else m for m in merges]
        self.ranks = {(a, b): k for k, (a, b) in enumerate(pairs)}
        self.end, self.symbols = word_end, byte_symbols()
        self.tokens = {a + b for a, b in pairs}
        # What may still grow: every proper prefix of a token, in whole symbols.
        self.growing = {t[:k] for t in self.tokens for k in range(1, len(t.removesuffix(word_end)) + 1)}
        self.reset()

    def reset(self) -> None:
        # A state: for every cut from which a token may still grow, the symbols since that cut,
        # the last token before it, and the count there relative to the count now.
        start = (("", None, 0),)
        self.states, self.known = [start], {start: 0}
        self.steps: list[dict[int, tuple[int, int]]] = [{}]
        self.last: list[dict[int, int]] = [{}]
        self.fits: dict[tuple[str | None, str], bool] = {}

    def merge(self, symbols: list[str]) -> list[str]:
        """Merge the lowest-ranked pair, leftmost first, until none is left."""
        while len(symbols) > 1:
            rank, i = min((self.ranks.get(p, 1 << 40), i) for i, p in enumerate(zip(symbols, symbols[1:])))
            if rank == 1 << 40:
                break
            symbols[i : i + 2] = [symbols[i] + symbols[i + 1]]
        return symbols

    def stable(self, left: str | None, right: str) -> bool:
        """Whether ``right`` can follow ``left`` (None: the word begins) as a token of the same word."""
        known = self.fits.get((left, right))
        if known is None:
            body = right.removesuffix(self.end)
            symbols = [*(left or ""), *body]
            symbols[-1] += right[len(body) :]
            known = self.fits[left, right] = self.merge(symbols) == ([left, right] if left else [right])
        return known

    def token(self, state: int, symbol: str) -> tuple[str, int]:
        """The last token once ``symbol`` is read, and the count change."""
        for since, before, count in self.states[state]:
            token = since + symbol
            if (not since or token in self.tokens) and self.stable(before, token):
                return token, count + 1
        raise ValueError(f"no encoding after {self.states[state]!r} for {symbol!r}")

    def compile(self, state: int, byte: int) -> tuple[int, int]:
        """Transition for a byte inside a word: the next state and the count change."""
        symbol = self.symbols[byte]
        token, emitted = self.token(state, symbol)
        cuts = [(since + symbol, before, count - emitted) for since, before, count in self.states[state]]
        new = (*(c for c in cuts if c[0] in self.growing), ("", token, 0))
        at = self.known.get(new)
        if at is None:
            at = self.known[new] = len(self.states)
            self.states.append(new)
            self.steps.append({})
            self.last.append({})
        self.steps[state][byte] = at, emitted
        return at, emitted

    def count(self, word: bytes) -> int:
        """Tokens of one word, given as its UTF-8 bytes."""
        if len(self.states) > KNOWN_STATES:
            self.reset()
        steps, state, total = self.steps, 0, 0
        for byte in word[:-1]:
            step = steps[state].get(byte) or self.compile(state, byte)
            state = step[0]
            total += step[1]
        byte = word[-1]
        emitted = self.last[state].get(byte)
        if emitted is None:
            emitted = self.last[state][byte] = self.token(state, self.symbols[byte] + self.end)[1]
        return total + emitted


def compose(maps: np.ndarray) -> np.ndarray:
    """Inclusive prefix scan of chunk maps.

    Chunks begin and end in the start state, so a map is the number of tokens it emits and
    composing two maps adds them; each pass joins maps twice as far apart as the last.
    """
    out, step = maps.copy(), 1
    while step < len(out):
        out[step:] = out[step:] + out[:-step]
        step *= 2
    return out


class Counter:
    """Token counts of whole texts, as the tokenizer's own library gives them."""

    def __init__(self, tokenizer: dict):
        model = tokenizer["model"]
        self.machine = Transducer(model["merges"], model["end_of_word_suffix"])
        pattern = next(p["pattern"]["Regex"] for p in tokenizer["pre_tokenizer"]["pretokenizers"] if p["type"] == "Split")
        self.words = regex.compile(pattern).findall
        special = [re.escape(t["content"]) for t in tokenizer["added_tokens"]]
        self.special = re.compile("|".join(special)) if special else None
        self.known: dict[str, int] = {}
        # str.split() also cuts at these four, which are no white space to the tokenizer.
        self.separators = re.compile("[\x1c-\x1f]").search
        self.runs = regex.compile(r"\S+").findall

    def chunks(self, text: str) -> Iterator[str]:
        at = 0
        while at < len(text):
            space = None
            if at + CHUNK_CHARS < len(text):
                space = regex.compile(r"\s").search(text, at + CHUNK_CHARS)
            end = space.start() if space else len(text)
            yield text[at:end]
            at = end

    def chunk_map(self, chunk: str) -> int:
        """Tokens that a chunk emits.  Words never cross white space, so runs between it are looked up."""
        chunk = unicodedata.normalize("NFC", chunk).replace("Σ", "σ").lower()
        runs = self.runs(chunk) if self.separators(chunk) else chunk.split()
        known = self.known
        try:
            return sum(map(known.__getitem__, runs))
        except KeyError:
            if len(known) > KNOWN_WORDS:
                known.clear()
            for run in runs:
                if run not in known:
                    known[run] = sum(self.machine.count(w.encode()) for w in self.words(run))
            return sum(map(known.__getitem__, runs))

    def scan(self, text: str) -> np.ndarray:
        """Tokens up to the end of each chunk; strings of special tokens count as one each."""
        maps = []
        for k, part in enumerate(self.special.split(text) if self.special else [text]):
            maps += [1] * (k > 0) + [self.chunk_map(c) for c in self.chunks(part)]
        return compose(np.array(maps, np.int64))


def count_tokens(docs: DataFrame, tokenizer: dict, key: str = "doc_id", text: str = "text", limit: int = TOKEN_LIMIT) -> DataFrame:
    """Per row of ``docs``: UTF-8 bytes, tokens, and whether there are more than ``limit`` tokens.

    Texts are counted whole, without begin or end tokens.  A null or empty text has 0 bytes and 0
    tokens; repeated rows each get a row; an empty table gives an empty result.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer)
    rows = docs.select(F.col(key).cast("long").alias("key"), F.col(text).cast("string").alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = Counter(shared.value)
        for batch in batches:
            for part in slices(batch, "text"):
                texts = part.column("text").to_pylist()
                sizes = [len(t.encode()) if t else 0 for t in texts]
                counts = [int(counter.scan(t)[-1]) if t else 0 for t in texts]
                yield pa.RecordBatch.from_arrays([part.column("key"), pa.array(sizes, pa.int64()), pa.array(counts, pa.int64())], names=["key", "n_bytes", "n_tokens"])

    found = rows.mapInArrow(run, "key long, n_bytes long, n_tokens long")
    return found.select(F.col("key").alias(key), "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit"))
