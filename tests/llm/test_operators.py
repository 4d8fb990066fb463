"""Corpus operators against brute-force versions and the public tokenizer libraries, on small made-up rows."""

import base64
import hashlib
import math
import os
import random
import re
from collections import Counter

import pytest

from parley.llm import (
    bpe,
    decontamination,
    language_model,
    line_dedup,
    near_duplicates,
    personal_data,
    quality,
    token_counts,
    url_filter,
    warc,
)

WORD = re.compile(r"[^\x20\x09-\x0D]+")
rng = random.Random(3)
VOCABULARY = ["".join(rng.choice("abcdehinorstu") for _ in range(rng.randint(2, 9))) for _ in range(400)]


def prose(n):
    return " ".join(rng.choice(VOCABULARY) for _ in range(n))


@pytest.fixture(scope="module")
def texts():
    """Made up: plain texts, near copies, repeated lines and words, nulls, empty and odd ones."""
    base, long = prose(120), prose(3000)
    near = base.split()
    near[60] = "changed"
    out = [None, "", " \n\t ", "one", "two words", base, base, " ".join(near), base.upper(), long, long + " end"]
    out += [prose(60) + "\n" + base[:300] for _ in range(3)] + ["\n".join([prose(12)] * 9), "ab " * 500, "é ß 日本語 👍 " * 30]
    return out + [prose(rng.randint(1, 90)) for _ in range(30)]


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(k, t, "x", None) for k, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, id string, bucket string")


def by_key(df, key="doc_id"):
    return {r[key]: r for r in df.collect()}


def test_byte_pairs_match_the_library(docs, texts):
    tiktoken = pytest.importorskip("tiktoken")
    ranks = bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    library = tiktoken.Encoding("test", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    found = by_key(bpe.digests(docs, ranks))
    for k, text in enumerate(texts):
        ids = library.encode_ordinary(text or "")
        assert found[k].n_tokens == len(ids)
        assert found[k].decoded_sha256 == hashlib.sha256((text or "").encode()).hexdigest()
    encoder = bpe.Encoder(ranks)
    for text in ("a" * 700, "ab" * 300 + "a", "=-" * 200, " " * 90, "a  b \n\n c", "it's 'sound", "<|endoftext|>"):
        ids = library.encode_ordinary(text)
        assert encoder.encode(text) == b"".join(i.to_bytes(4, "little") for i in ids)


def test_token_counts_match_the_library(docs, texts):
    tokenizers = pytest.importorskip("tokenizers")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    library = tokenizers.Tokenizer.from_file(path)
    found = by_key(token_counts.count_tokens(docs, token_counts.read_tokenizer(path)))
    assert {k: r.n_tokens for k, r in found.items()} == {k: len(library.encode(t or "", add_special_tokens=False).ids) for k, t in enumerate(texts)}
    counter = token_counts.Counter(token_counts.read_tokenizer(path))
    for text in ("<|endoftext|> x<|startoftext|>", "ΑΣ ΑΣΑ İ", "x\x1cy", "aaaa" * 99, "it's'sound"):
        assert counter.scan(text)[-1] == len(library.encode(text, add_special_tokens=False).ids)


def test_quality_counts(docs, texts):
    found = by_key(quality.repetition_report(docs))
    for k, text in enumerate(texts):
        words, lines = WORD.findall(text or ""), [s for s in (text or "").split("\n") if WORD.search(s)]
        runs = Counter(tuple(words[i : i + 8]) for i in range(len(words) - 7))
        inside = {i + j for i in range(len(words) - 7) if runs[tuple(words[i : i + 8])] > 1 for j in range(8)}
        r = found[k]
        assert (r.n_words, r.word_chars, r.n_dup_lines, r.n_repeat_words) == (len(words), sum(map(len, words)), len(lines) - len(set(lines)), len(inside))
        assert not (r.kept and r.base_failed)
    assert quality.keep_good(docs).columns == docs.columns


@pytest.mark.parametrize(("size", "percent"), [(3, 90), (5, 80)])
def test_near_duplicates_match_all_pairs(docs, texts, size, percent):
    low = [WORD.findall((t or "").lower()) for t in texts]
    sets = [{tuple(w[i : i + size]) for i in range(len(w) - size + 1)} or ({tuple(w)} if w else set()) for w in low]
    group = list(range(len(sets)))
    for _ in sets:
        for a, x in enumerate(sets):
            for b, y in enumerate(sets):
                if x & y and 100 * len(x & y) >= percent * len(x | y):
                    group[a] = group[b] = min(group[a], group[b])
    found = by_key(near_duplicates.near_duplicate_groups(docs, size=size, percent=percent))
    assert {k: (r.n_shingles, r.component_id) for k, r in found.items()} == {k: (len(sets[k]), group[k]) for k in range(len(sets))}


def test_leaks(spark):
    item, other = prose(40), prose(30)
    words = item.split()
    words[39] = "changed"
    rows = [(1, prose(50) + " " + item + ". " + prose(50)), (2, prose(80)), (3, " ".join(words).upper()), (4, None), (5, prose(20) + " " + " ".join(item.split()[:15]))]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    items = spark.createDataFrame([(7, item), (8, other), (9, None), (10, "too short")], "item_id long, text string")
    found = decontamination.find_leaks(docs, items)
    assert {(r.doc_id, r.item_id) for r in found.collect()} == {(1, 7), (3, 7)}
    assert {r.doc_id for r in decontamination.remove_leaks(docs, items).collect()} == {2, 4, 5}
    assert decontamination.find_leaks(docs, items.limit(0)).count() == 0


def test_lines(spark):
    line = prose(40)
    near = " ".join([*line.split()[:-1], "a"])
    rows = [(1, f"{line}\nshort one\n\n--"), (2, f"other words stand here first\n{line.upper()}!\nShort one.\nshort ones\n\n--"), (3, near), (4, None), (5, "")]
    found = by_key(line_dedup.dedup_lines(spark.createDataFrame(rows, "doc_id long, text string"), removed="n"))
    assert found[1].text == rows[0][1]
    assert (found[2].text, found[2].n) == ("other words stand here first\nshort ones\n\n--", 2)
    assert found[4].text is None
    assert found[5].text == ""


def edits(a, b):
    """Edit distance of two texts; what they share at either end costs nothing."""
    start = len(os.path.commonprefix([a, b]))
    a, b = a[start:], b[start:]
    end = len(os.path.commonprefix([a[::-1], b[::-1]]))
    a, b = a[: len(a) - end], b[: len(b) - end]
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_lines_with_another_word(spark):
    # Made up: lines of 5 to 100 words, each followed by copies with a changed, an added and a missing word.
    rows, near = [], set()
    for n in range(5, 101):
        words = prose(n).split()
        at = rng.randrange(n)
        copies = [words[:at] + [rng.choice(VOCABULARY)] + words[at + 1 :], words[:at] + [rng.choice(VOCABULARY)] + words[at:], words[:at] + words[at + 1 :]]
        line = " ".join(words)
        rows.append((10 * n, line))
        for k, copy in enumerate(map(" ".join, copies), 1):
            if copy.count(" ") >= 4 and 10 * edits(line, copy) <= max(len(line), len(copy)):
                rows.append((10 * n + k, copy))
                near.add(10 * n + k)
    found = by_key(line_dedup.dedup_lines(spark.createDataFrame(rows, "doc_id long, text string"), removed="n"))
    assert len(near) > 200
    assert {k for k, r in found.items() if r.n} == near


def test_archives(spark):
    rows = [(1, "http://a/b\nc", "same"), (2, None, "same"), (3, "x", None), (4, "y", "é\r\n\r\nz"), (5, "z", "")]
    found = by_key(warc.archive_pages(spark, spark.createDataFrame(rows, "page_id long, url string, html string")), "page_id")
    for key, _, html in rows:
        data = (html or "").encode()
        assert found[key].payload_bytes == len(data)
        assert found[key].payload_digest == base64.b32encode(hashlib.sha1(data).digest()).decode()
    assert {k: (r.record_type, r.refers_to) for k, r in found.items()} == {1: ("revisit", 2), 2: ("response", None), 3: ("revisit", 5), 4: ("response", None), 5: ("response", None)}


def test_urls(spark):
    rules = {"net/": "block", "example.net/en/": "allow", "org/fr/": "allow"}
    rows = [(k, f"http://good{k % 7}.example.net/en/{k}") for k in range(60)] + [(100 + k, f"http://casino-win{k}.net/bet") for k in range(60)]
    rows += [(900, "http://casino-win.example.com/bet"), (901, None), (902, "no scheme"), (903, "HTTP://A.Org/fr/x?y")]
    found = by_key(url_filter.judge_urls(spark.createDataFrame(rows, "page_id long, url string"), rules), "page_id")
    assert (found[5].rule, found[5].verdict, found[105].rule, found[105].verdict) == ("example.net/en/", "allow", "net/", "block")
    assert found[900].verdict == "block"
    assert (found[901].host, found[902].verdict) == ("", "allow")
    assert (found[903].host, found[903].path, found[903].rule) == ("a.org", "/fr/x", "org/fr/")


def test_personal_data(spark):
    # Made-up contact details in the reserved example domain and test number ranges.
    text = "mail a.b@mail.example.com or +1 (202) 555-0143, host 192.0.2.7 card 4111 1111 1111 1111 not 4111 1111 1111 1112"
    assert [(k, text[a:b]) for k, a, b in personal_data.pattern_spans(text)] == [("email", "a.b@mail.example.com"), ("ip", "192.0.2.7"), ("card", "4111 1111 1111 1111"), ("phone", "+1 (202) 555-0143")]
    rows = [(k, f"{prose(6)} {name}{k}@mail{k}.example.com {prose(6)}") for k, name in enumerate(VOCABULARY[:200])] + [(900, None), (901, prose(50))]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = by_key(personal_data.find_personal_data(docs, personal_data.learn(docs)))
    assert sum(r.n_email for r in found.values()) == 200
    assert found[900].spans == "" and found[901].spans == ""


def test_language_model(docs, texts):
    from pyspark.sql import functions as F

    found = by_key(language_model.score_texts(docs, F.col("doc_id") % 5 == 2))
    tokens = [[*WORD.findall((t or "").lower()), "<end> "] for t in texts]
    counts = Counter(w for k, t in enumerate(tokens) if k % 5 != 2 for w in t)
    total = sum(counts.values())
    for k, t in enumerate(tokens):
        base = sum(math.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in t)
        assert (found[k].n_tokens, found[k].n_known, found[k].train_tokens) == (len(t), sum(counts[w] > 0 for w in t), total)
        assert found[k].base_score == pytest.approx(base)


def test_language_model_learns_word_order(spark):
    from pyspark.sql import functions as F

    # Made up: the words of a text follow a fixed order from a random start.
    order = VOCABULARY[:100] * 2
    starts = [rng.randrange(100) for _ in range(200)]
    docs = spark.createDataFrame([(k, " ".join(order[s : s + 30])) for k, s in enumerate(starts)], "doc_id long, text string")
    held = [r for r in language_model.score_texts(docs, F.col("doc_id") % 5 == 2).collect() if r.held_out]
    assert len(held) == 40
    assert sum(r.score for r in held) > 0.3 * sum(r.base_score for r in held)


def test_empty_tables(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert quality.repetition_report(docs).count() == 0
    assert near_duplicates.near_duplicate_groups(docs).count() == 0
    assert line_dedup.dedup_lines(docs).count() == 0
    assert personal_data.learn(docs) is None
    from pyspark.sql import functions as F

    assert language_model.score_texts(docs, F.lit(False)).count() == 0
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    assert url_filter.judge_urls(pages, {"net/": "block"}).count() == 0
    assert warc.archive_pages(spark, pages).count() == 0
