"""Spelling variants against a comparison of all pairs of words."""

import random
import re
from collections import Counter

import pytest

from parley.llm.spelling import spelling_variants

WORD = re.compile("[a-zÀ-ÿ]+")


def one_edit(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:k] + b[k + 1 :] == a for k in range(len(b)))


def expected(texts, min_chars, min_count, times):
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    counts = Counter(w for t in texts for w in WORD.findall((t or "").translate(lower)) if len(w) >= min_chars)
    counts = {w: n for w, n in counts.items() if n >= min_count}
    near = {w: [v for v in counts if one_edit(w, v)] for w in counts}
    form = {}
    for w, others in near.items():
        best = min(others, key=lambda v: (-counts[v], v), default=None)
        form[w] = best if best and counts[best] >= times * counts[w] else None
    out = {}
    for w in counts:
        root = w
        while form[root]:
            root = form[root]
        out[w] = (form[w], root, counts[w], len(near[w]), counts.get(form[w]))
    return out


@pytest.mark.parametrize(("min_chars", "min_count", "times"), [(6, 5, 5), (1, 1, 2), (3, 2, 1.5)])
def test_variants_match_all_pairs(spark, min_chars, min_count, times):
    rng = random.Random(min_chars)
    # Made up: words over few letters, so that many are one edit apart and letters repeat in runs.
    words = ["".join(rng.choice("aabÉÿ") for _ in range(rng.randint(1, 9))) for _ in range(250)]
    words += ["letter" + "x" * 300, "letter" + "x" * 299, "Straße", "straßen", "naïvely", "naively"]
    texts = [None, "", "12 --", "łodzka 日本語"]
    texts += [" ".join(rng.choice(" .,1") + w for w in rng.choices(words, [1 / (k + 1) for k in range(len(words))], k=200)) for _ in range(40)]
    docs = spark.createDataFrame([(k, t, "x") for k, t in enumerate(texts)], "doc_id long, text string, word string")
    found = {r.word: (r.form, r.root, r.n, r.n_near, r.form_n) for r in spelling_variants(docs, "text", min_chars, min_count, times).collect()}
    assert len(found) > 20
    assert found == expected(texts, min_chars, min_count, times)


def test_forms_are_followed_to_the_last(spark):
    # Made up: a chain of words, each a letter longer and twice as frequent as the one before.
    chain = ["abcdef" + "ghijklmnopq"[:k] for k in range(12)]
    docs = spark.createDataFrame([(" ".join(w for k, w in enumerate(chain) for _ in range(2**k)),)], "text string")
    found = {r.word: r.root for r in spelling_variants(docs, min_count=1, times=2).collect()}
    assert found == dict.fromkeys(chain, chain[-1])


def test_no_texts(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert spelling_variants(docs).count() == 0
