"""Collocations against a plain count of all phrases."""

import random
import re
from collections import Counter

import numpy as np
import pytest

from parley.llm import phrases
from parley.llm.phrases import Summary, collocations

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def expected(rows, most, least, top):
    f, n = Counter(), Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        for piece in re.split("[.,;:!?\x0a-\x0d]", (text or "").translate(LOWER)):
            words = re.findall("[^\x20\x09]+", piece)
            n[lang] += len(words)
            f.update((lang, tuple(words[i : i + k])) for k in range(1, most + 1) for i in range(len(words) - k + 1))
    frequent = {k: a for k, a in f.items() if a >= least and len(k[1]) > 1}
    out = []
    for (lang, p), a in frequent.items():
        if any(b >= a and lg == lang and len(q) > len(p) and any(q[i : i + len(p)] == p for i in range(len(q))) for (lg, q), b in frequent.items()):
            continue
        cuts = [(1000 * a * n[lang] // (f[lang, p[:k]] * f[lang, p[k:]]), k) for k in range(1, len(p))]
        score, k = min(cuts)
        out.append((lang, -score, -a, " ".join(p).encode(), f[lang, p[:k]], f[lang, p[k:]], n[lang]))
    ranks, result = Counter(), []
    for lang, score, a, p, left, right, total in sorted(out):
        ranks[lang] += 1
        if ranks[lang] <= top:
            result.append((lang, ranks[lang], p.decode(), -a, left, right, total, -score))
    return result


@pytest.mark.parametrize(("most", "least", "top"), [(5, 6, 2000), (3, 2, 7)])
def test_collocations_match_a_plain_count(spark, monkeypatch, most, least, top):
    monkeypatch.setattr(phrases, "PARTITION_BYTES", 4000)
    rng = random.Random(most)
    words = ["new", "York", "the", "THE", "is", "é", "日本", "a", "it's", "b c", "x"] + [f"w{k}" for k in range(30)]
    gaps = [" "] * 12 + ["  ", "\t", ". ", ", ", "\n", "\r\n", " ! "]
    rows = [(None, None), ("en", ""), ("en", " .,\n"), ("", "lone words lone words")]
    rows += [(rng.choice(["en", "en", "de", None]), "".join(w + rng.choice(gaps) for w in rng.choices(words, [1 / (k + 1) for k in range(len(words))], k=60))) for _ in range(60)]
    rows += [("en", "only ever seen together as one")] * 9
    docs = spark.createDataFrame([(*r, 1) for r in rows], "lang string, text string, n int").repartition(5)
    found = [tuple(r) for r in collocations(docs, most=most, least=least, top=top).collect()]
    assert len(found) > 10
    assert sorted(found) == sorted(expected(rows, most, least, top))


def test_summary_keeps_every_frequent_key():
    rng = np.random.default_rng(1)
    keys = (rng.pareto(0.6, 40_000) * 3).clip(0, 1e6).astype(np.uint32)
    least = 50
    summary = Summary(len(keys) // least + 1)
    for part in np.array_split(keys, 37):
        summary.merge(*np.unique(part, return_counts=True))
    values, n = np.unique(keys, return_counts=True)
    assert len(summary.keys) <= summary.capacity
    assert summary.missed > 0
    assert set(values[n >= least]) <= set(summary.frequent(least))


def test_no_texts(spark):
    docs = spark.createDataFrame([], "lang string, text string")
    assert collocations(docs).count() == 0


def test_texts_are_stored_as_compressed_bytes(spark):
    texts = spark.createDataFrame([("en", "the same few words again and again " * 200)] * 50, "lang string, text string").coalesce(1)
    blocks = texts.mapInArrow(phrases._pack, "block long, bytes long, rows binary")
    stored, held = blocks.selectExpr("sum(length(rows))", "sum(bytes)").first()
    assert stored < held / 10
