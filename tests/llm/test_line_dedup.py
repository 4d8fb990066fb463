"""Signatures of lines, on a few made-up texts."""

from parley.llm.line_dedup import _lines


def describe(spark, *texts):
    rows = _lines(spark.createDataFrame(list(enumerate(texts)), "doc long, text string"), "doc", "text")
    return {(r.doc, r.line): r for r in rows.collect()}


def test_lines_are_numbered_and_measured_by_their_words(spark):
    rows = describe(spark, "zoë, ann\n\n -- \nfive words make a line", None, "", "x\nzoë -- ann!")
    assert {k: r["chars"] for k, r in rows.items()} == {(0, 0): 7, (0, 3): 22, (3, 0): 1, (3, 1): 7}
    assert rows[0, 0]["id"] == rows[3, 1]["id"] != rows[3, 0]["id"]
    assert rows[0, 0]["signs"] == [] and rows[0, 3]["signs"]


def test_near_copies_share_a_signature(spark):
    words = [f"word{k}" for k in range(40)]
    pairs = [(words[:n], k) for n in (5, 12, 40) for k in range(n)]
    rows = describe(spark, *[" ".join(line) + "\n" + " ".join([*line[:k], "other", *line[k + 1 :]]) for line, k in pairs])
    for doc in range(len(pairs)):
        a, b = rows[doc, 0], rows[doc, 1]
        assert set(a["signs"]) & set(b["signs"])
        assert sum(((a["sketch"][s] ^ b["sketch"][s]) & (2**64 - 1)).bit_count() for s in ("s0", "s1", "s2", "s3")) <= 2
