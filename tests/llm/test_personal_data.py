"""The personal-data tagger on forms that the fixed patterns miss, after training on a small corpus."""

import random

from parley.llm import personal_data
from tests.conftest import data_dir

rng = random.Random(11)
WORDS = "the report was sent before noon and nobody in this town had read any page of it since".split()


def digits(*sizes):
    return ["".join(rng.choice("0123456789") for _ in range(n)) for n in sizes]


def card():
    while True:
        number = "4" + digits(15)[0]
        if personal_data.luhn(number):
            return rng.choice("./").join(number[k : k + 4] for k in range(0, 16, 4))


# Made-up contact details, written as people write them to keep them from being collected.
FORMS = {
    "email": lambda: f"{rng.choice(['ann', 'bob.lee', 'x_y'])}{rng.choice([' @ ', '(@)', ' @'])}mail{rng.randrange(9)}.example.com",
    "ip": lambda: rng.choice([" . ", ", ", "-"]).join(str(rng.randint(10, 255)) for _ in range(4)),
    "card": card,
    "phone": lambda: rng.choice(["({}) {}-{}", "{}.{}.{}", "{} {} {}"]).format(*digits(3, 3, 4)),
}


def around(found):
    return " ".join(rng.choices(WORDS, k=9)) + " " + found + " " + " ".join(rng.choices(WORDS, k=9))


def test_other_forms_are_found_and_clean_texts_left_alone(spark):
    tagger = personal_data.learn(spark.read.parquet(data_dir("sf0.01") + "/documents.parquet"))
    for kind, form in FORMS.items():
        forms = [form() for _ in range(100)]
        texts = [around(f) for f in forms]
        assert not any(personal_data.pattern_spans(t) for t in texts)
        found = personal_data.model_spans(tagger, texts)
        places = [(t.index(f), t.index(f) + len(f)) for f, t in zip(forms, texts, strict=True)]
        hits = [any(k == kind and a < end and start < b for k, a, b in spans) for (start, end), spans in zip(places, found, strict=True)]
        assert sum(hits) >= 90, kind
    clean = [around(f) for f in ("in 1998", "12 of 340 rows", "at 10:45", "room 4021", "3.5 percent", "chapter 12, page 7")]
    assert not any(personal_data.model_spans(tagger, clean))
