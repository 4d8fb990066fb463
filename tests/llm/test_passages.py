"""Repeated passages against a count of all strings of the given length."""

import random
from collections import Counter

import pytest

from parley.llm.passages import cut_repeats


def expected(texts, length):
    texts = [(t or "").encode() for t in texts]
    counts = Counter(t[i : i + length] for t in texts for i in range(len(t) - length + 1))
    for t in texts:
        gone = bytearray(len(t))
        for i in range(len(t) - length + 1):
            if counts[t[i : i + length]] > 1:
                gone[i : i + length] = b"\1" * length
        kept = bytes(b for b, g in zip(t, gone) if not g)
        yield kept, sum(gone), sum(g and not gone[i - 1] if i else g for i, g in enumerate(gone))


@pytest.mark.parametrize(("length", "crowd", "part"), [(40, 10_000, 1 << 21), (64, 0, 1 << 21), (400, 10_000, 900)])
def test_removed_bytes_match_a_count_of_all_strings(spark, length, crowd, part):
    rng = random.Random(length)

    def noise(n):
        return "".join(rng.choice("abcdefé 日") for _ in range(n))

    # Made up: passages just under, at and over the length, in new surroundings, with changed letters and overlaps.
    shared = noise(3 * length)
    texts = [None, "", "x", noise(length), shared, shared, "a" * (3 * length), "ab" * length + noise(9)]
    for n in (length // 2, length - 12, length - 1, length, length + 1, 2 * length):
        for _ in range(4):
            at = rng.randrange(len(shared) - n // 2)
            texts.append(noise(rng.randrange(length)) + shared[at : at + n] + noise(rng.randrange(2 * length)))
    near = list(shared)
    for k in range(0, len(near), length + 7):
        near[k] = "#"
    texts += ["".join(near), noise(50) + shared[:length] + noise(30) + shared[length // 2 :], noise(4000)]
    rows = [(k if k % 9 else None, t, "x") for k, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, doc string").repartition(4)
    found = cut_repeats(docs, length=length, crowd=crowd, part_bytes=part)
    assert found.columns == ["doc_id", "text", "doc", "kept", "spans"]
    got = Counter((r.text, bytes(r.kept), sum(s.end - s.start for s in r.spans), len(r.spans)) for r in found.collect())
    assert got == Counter((t, *e) for t, e in zip(texts, expected(texts, length)))
    assert sum(n for _, _, n, _ in got) > 0


def test_odd_tables(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert cut_repeats(docs).count() == 0
    with pytest.raises(ValueError, match="kept"):
        cut_repeats(spark.createDataFrame([(1, "x", 2)], "doc_id long, text string, kept int"))
