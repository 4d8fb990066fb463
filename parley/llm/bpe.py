"""Byte-level BPE encoding and decoding of a text column.

Encoding is a reduction over a tree.  A run of bytes is encoded by halves; two neighbours are
joined by re-encoding a window around their border and widening it until the tokens next to the
window are stable.  Two neighbouring tokens are stable when encoding their joined bytes gives the
same two tokens; a sequence whose neighbours are all stable is the encoding of its bytes, so the
tokens outside the window need no second look.  Decoding joins byte strings up the same tree.
"""

from __future__ import annotations

import base64
import heapq
import re
import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parley.llm.arrays import slices

# The pattern that splits a text before byte pairs are merged.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
LEAF_BYTES = 4
SHARED_BYTES = 16
QUEUE_BYTES = 96
CACHED_PIECES = 400_000


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and their ranks from a rank file (base64 token, space, rank on each line).

    A vocabulary is a fixed part of a tokenizer: its size does not depend on the corpus.
    """
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


class Encoder:
    """Encodes byte strings by the ranks of a vocabulary."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN):
        self.ranks = ranks
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.find = regex.compile(pattern).findall
        self._pairs: dict[tuple[int, int], list[int] | None] = {}
        self._parts: dict[bytes, list[int]] = {}
        self._pieces: dict[str, bytes] = {}
        self._spaced: dict[str, bytes] = {}
        self.loose_space = re.compile(r" \s").search

    def merge(self, piece: bytes) -> list[int]:
        """Merge the lowest-ranked pair, leftmost first, until none is left."""
        ranks = self.ranks
        if piece in ranks:
            return [ranks[piece]]
        if len(piece) > QUEUE_BYTES:
            return self._merge_long(piece)
        parts = [piece[i : i + 1] for i in range(len(piece))]
        pairs = [ranks.get(piece[i : i + 2], 1 << 40) for i in range(len(piece) - 1)]
        while pairs:
            low = min(pairs)
            if low == 1 << 40:
                break
            i = pairs.index(low)
            parts[i : i + 2] = [parts[i] + parts[i + 1]]
            del pairs[i]
            if i < len(pairs):
                pairs[i] = ranks.get(parts[i] + parts[i + 1], 1 << 40)
            if i:
                pairs[i - 1] = ranks.get(parts[i - 1] + parts[i], 1 << 40)
        return [ranks[p] for p in parts]

    def _merge_long(self, piece: bytes) -> list[int]:
        """The same merges in the same order, from a queue, for windows of many bytes."""
        ranks, n = self.ranks, len(piece)
        end, before = list(range(1, n + 1)), list(range(-1, n - 1))
        queue = [(r, i, i + 2) for i in range(n - 1) if (r := ranks.get(piece[i : i + 2])) is not None]
        heapq.heapify(queue)
        while queue:
            _, i, stop = heapq.heappop(queue)
            mid = end[i]
            if mid < 0 or mid >= n or end[mid] != stop:
                continue
            end[i], end[mid] = stop, -1
            if stop < n:
                before[stop] = i
                if (r := ranks.get(piece[i : end[stop]])) is not None:
                    heapq.heappush(queue, (r, i, end[stop]))
            if (left := before[i]) >= 0 and (r := ranks.get(piece[left:stop])) is not None:
                heapq.heappush(queue, (r, left, stop))
        out, i = [], 0
        while i < n:
            out.append(ranks[piece[i : end[i]]])
            i = end[i]
        return out

    def border(self, left: int, right: int) -> list[int] | None:
        """Encoding of two neighbouring tokens' bytes, or None if they stay as they are."""
        try:
            return self._pairs[left, right]
        except KeyError:
            if len(self._pairs) > CACHED_PIECES:
                self._pairs.clear()
            found = self.merge(self.tokens[left] + self.tokens[right])
            self._pairs[left, right] = found = None if found == [left, right] else found
            return found

    def join(self, left: list[int], right: list[int]) -> list[int]:
        """Encoding of two neighbours' bytes together, from their own encodings."""
        window = self.border(left[-1], right[0])
        if window is None:
            return left + right
        width = 1
        while True:
            i, j = max(0, len(left) - width), min(len(right), width)
            if width > 1:
                window = self.merge(b"".join(map(self.tokens.__getitem__, left[i:] + right[:j])))
            if (i == 0 or self.border(left[i - 1], window[0]) is None) and (
                j == len(right) or self.border(window[-1], right[j]) is None
            ):
                return left[:i] + window + right[j:]
            width *= 2

    def reduce(self, piece: bytes) -> list[int]:
        """Encode halves, then join them.  Short parts, which many words share, are remembered."""
        if len(piece) <= LEAF_BYTES:
            known = self._parts.get(piece)
            if known is None:
                known = self._parts[piece] = self.merge(piece)
            return known
        if len(piece) > SHARED_BYTES:
            middle = len(piece) // 2
            return self.join(self.reduce(piece[:middle]), self.reduce(piece[middle:]))
        known = self._parts.get(piece)
        if known is None:
            if len(self._parts) > CACHED_PIECES:
                self._parts.clear()
            middle = (len(piece) + 1) // 2
            known = self._parts[piece] = self.join(self.reduce(piece[:middle]), self.reduce(piece[middle:]))
        return known

    def encode_split(self, text: str) -> bytes:
        """Encode each match of the split pattern by itself."""
        out, known = [], self._pieces
        for piece in self.find(text):
            ids = known.get(piece)
            if ids is None:
                if len(known) > CACHED_PIECES:
                    known.clear()
                found = self.reduce(piece.encode())
                ids = known[piece] = struct.pack(f"<{len(found)}I", *found)
            out.append(ids)
        return b"".join(out)

    def encode(self, text: str) -> bytes:
        """Token ids of a text as little-endian unsigned 32-bit integers.

        A space before a visible character always begins a match of the split pattern, so a text
        without other uses of the space is cut there and each part is looked up.
        """
        if self.loose_space(text):
            return self.encode_split(text)
        first, *rest = text.split(" ")
        known = self._spaced
        try:
            return self.encode_split(first) + b"".join(map(known.__getitem__, rest))
        except KeyError:
            if len(known) > CACHED_PIECES:
                known.clear()
            for part in rest:
                if part not in known:
                    known[part] = self.encode_split(" " + part)
            return self.encode_split(first) + b"".join(map(known.__getitem__, rest))


def decode_ids(tokens: dict[int, bytes], ids: list[int]) -> bytes:
    """Bytes of a run of token ids: joined halves, so no byte is copied more than log(n) times."""
    if len(ids) <= 1 << 16:
        return b"".join(map(tokens.__getitem__, ids))
    middle = len(ids) // 2
    return decode_ids(tokens, ids[:middle]) + decode_ids(tokens, ids[middle:])


def encode(docs: DataFrame, ranks: dict[bytes, int], text: str = "text", into: str = "ids") -> DataFrame:
    """Replace the column ``text`` by ``into``: its token ids, as little-endian 32-bit integers.

    A null or empty text has no tokens (an empty binary).  Rows, order within a partition and all
    other columns stay as they are; an empty table gives an empty table.  Ids follow the ranks
    only: strings of special tokens are encoded like any other text.
    """
    shared = docs.sparkSession.sparkContext.broadcast(ranks)
    kept = [c for c in docs.columns if c not in (text, into)]
    rows = docs.select(*(F.col(f"`{c}`") for c in kept), F.col(text).cast("string").alias(into))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(shared.value)
        for batch in batches:
            for part in slices(batch, into):
                ids = [encoder.encode(t) if t else b"" for t in part.column(into).to_pylist()]
                yield pa.RecordBatch.from_arrays([*part.columns[:-1], pa.array(ids, pa.binary())], names=part.schema.names)

    schema = rows.select(*(F.col(f"`{c}`") for c in kept), F.lit(b"").alias(into)).schema
    return rows.mapInArrow(run, schema)


def with_counts(encoded: DataFrame, ids: str = "ids", into: str = "n_tokens") -> DataFrame:
    """Add the number of token ids in each row."""
    return encoded.withColumn(into, F.expr(f"cast(octet_length({ids}) div 4 as long)"))


def decode(encoded: DataFrame, ranks: dict[bytes, int], ids: str = "ids", into: str = "decoded") -> DataFrame:
    """Add the column ``into``: the bytes that the token ids in ``ids`` stand for (null ids: empty)."""
    shared = encoded.sparkSession.sparkContext.broadcast(ranks)
    kept = [c for c in encoded.columns if c != into]
    rows = encoded.select(*(F.col(f"`{c}`") for c in kept))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = {rank: token for token, rank in shared.value.items()}
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                found = [decode_ids(tokens, np.frombuffer(x or b"", "<u4").tolist()) for x in part.column(ids).to_pylist()]
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(found, pa.binary())], names=[*part.schema.names, into])

    return rows.mapInArrow(run, rows.withColumn(into, F.lit(b"")).schema)


def digests(docs: DataFrame, ranks: dict[bytes, int], key: str = "doc_id", text: str = "text") -> DataFrame:
    """Encode and decode every text; per row the token count and SHA-256 of ids and of decoded bytes."""
    rows = with_counts(decode(encode(docs.select(key, text), ranks, text), ranks))
    return rows.select(
        key,
        "n_tokens",
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
