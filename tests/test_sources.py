"""Raw export rows: one row per message whatever the copies and however skewed the files.

The rows are made up for the test: one file holds most messages, one message is repeated
many times, rows carry nulls, nested media and reactions, and one file is not in the list
of readable files.
"""

import random

from parley.schemas import EXPORT_MESSAGES
from parley.sources.exports import scan_messages


def _message(rng, path, seq):
    reactions = [{"reaction": "👍", "actor": f"P{rng.randint(1, 3)}"}] if rng.random() < 0.3 else None
    photos = [{"uri": f"{path}/p{seq}.jpg", "creation_timestamp": seq}] if rng.random() < 0.2 else None
    return (
        1, path, seq, rng.choice(["Ann", "Bo", None]), 1_600_000_000_000 + seq * 1000,
        rng.choice(["hi", None, "Ã©tÃ©", ""]), "Generic", False, reactions, photos, None, None, None, None,
        {"link": "https://example.org", "share_text": None} if seq % 7 == 0 else None, None,
        float(seq) if seq % 11 == 0 else None, None,
    )


def test_scan_keeps_one_row_per_message(spark):
    rng = random.Random(3)
    files = [f"/x/your_facebook_activity/messages/inbox/t{i}_1/message_1.json" for i in range(4)]
    unread = "/elsewhere/message_1.json"
    raw = []
    for seq in range(400):
        raw.append(_message(rng, files[0], seq))  # the hot file
    for path in files[1:] + [unread]:
        for seq in range(5):
            raw.append(_message(rng, path, seq))
    raw += [raw[17]] * 300  # a hot group of copies
    raw += [raw[i] for i in range(0, len(raw), 9)]  # a file read twice, in part
    rng.shuffle(raw)
    located = spark.createDataFrame(
        [(p, 1, "Facebook", "inbox", f"t{i}_1", 1) for i, p in enumerate(files)],
        "file_path string, owner_id bigint, source string, box string, folder string, part int",
    )
    df = spark.createDataFrame(raw, EXPORT_MESSAGES).repartition(5)
    got = scan_messages(df, located)

    want = {}
    for row in raw:
        if row[1] != unread:
            want[(row[1], row[2])] = row
    rows = got.collect()
    assert len(rows) == len(want)
    assert {(r["file_path"], r["msg_seq"]) for r in rows} == set(want)
    for r in rows:
        src = want[(r["file_path"], r["msg_seq"])]
        assert (r["sender_name"], r["timestamp_ms"], r["content"], r["call_duration"]) == (src[3], src[4], src[5], src[16])
        assert r["folder"] == f"t{files.index(r['file_path'])}_1"
