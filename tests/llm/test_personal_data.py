"""Personal data spans. All addresses and numbers here are made up for the tests."""

import random
import re
import time

import numpy as np
import pytest
from pyspark.sql import functions as F

from mercato.llm import personal_data as pd

PATTERNS = (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            r"[0-9]([\x20-]?[0-9])+", r"\+[0-9][\x20().0-9-]+[0-9]")


def luhn(digits):
    return sum(sum(map(int, str(int(d) * (1 + k % 2)))) for k, d in enumerate(reversed(digits))) % 10 == 0


def searched(text):
    """The fixed formats by plain searches over the whole text."""
    out = []
    for kind, pattern in enumerate(PATTERNS):
        for m in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", m.group())
            if (kind == pd.EMAIL or kind == pd.IP and all(int(p) < 256 for p in m.group().split("."))
                    or kind == pd.CARD and 12 <= len(digits) <= 19 and luhn(digits) or kind == pd.PHONE and 9 <= len(digits) <= 15):
                out.append((m.start(), m.end(), kind))
    return sorted(out, key=lambda s: (s[0], s[2]))


@pytest.mark.parametrize("letters", ["a.@-é ", "12.05 a", "0123456789 -", "+12345( ).-a", "a1@.+ -("])
def test_plain_formats_equal_whole_text_searches(letters):
    rng = random.Random(letters)
    for _ in range(3000):
        text = "".join(rng.choices(letters, k=rng.randrange(60)))
        assert pd.plain_spans(text) == searched(text), text


@pytest.mark.parametrize("text", ["1" * 10**6, "a" * 10**6 + "@", "a@" * 10**5, "1." * 10**5, "+1" + "(" * 10**6, "at " * 10**5, "12 " * 10**5])
def test_long_texts_take_little_time(text):
    start = time.time()
    for span in pd.proposed_spans(text, pd.plain_spans(text)):
        pd.features(text, span)
    assert time.time() - start < 40


def card(rng):
    digits = "".join(str(rng.randrange(10)) for _ in range(15))
    return next(digits + c for c in "0123456789" if luhn(digits + c))


def person(rng):
    return (f"{rng.choice(['ana', 'jo', 'max', 'lea'])}.{rng.randrange(99)}", f"mail{rng.randrange(9)}.example.{rng.choice(['com', 'org'])}")


@pytest.fixture(scope="module")
def found(spark):
    """A corpus with plain finds, and texts (ids from 5000) that write the same kinds of data in other ways."""
    rng = random.Random(4)
    words = "the of and house river at stone with light over under. walked, slowly".split()
    talk = lambda n: " ".join(rng.choices(words, k=n))
    texts = []
    for k in range(800):
        name, host = person(rng)
        value = (f"{name}@{host}", ".".join(str(rng.randrange(256)) for _ in range(4)), card(rng),
                 f"+{rng.randrange(1, 99)} ({rng.randrange(100, 999)}) 555-{rng.randrange(1000, 9999)}", "", f"item {rng.randrange(10**6)}")[k % 6]
        texts.append((k, f"{talk(12)} {value} {talk(12)}"))
    for k in range(60):
        name, host = person(rng)
        value = (f"{name} at {host.replace('.', ' dot ')}", f"{card(rng)} {rng.randrange(10**5, 10**6)}", "")[k % 3]
        texts.append((5000 + k, f"{talk(12)} {value} {talk(12)}"))
    texts += [(1, None), (6000, None), (6001, ""), (None, "é jo@mail.example.com"), (7, texts[7][1])]
    df = spark.createDataFrame([(*t, "clash", 3) for t in texts], "doc_id long, text string, spans string, content int").repartition(4)
    return texts, [r.asDict(True) for r in pd.personal_data(df).collect()]


def test_every_row_has_its_plain_finds(found):
    texts, got = found
    want = [(i, [(pd.KINDS[k], s, e) for s, e, k in searched(t or "")]) for i, t in texts]
    named = lambda rows: sorted(rows, key=lambda r: (r[0] is None, r[0] or 0, r[1]))
    assert named((r["id"], [(s["kind"], s["start"], s["end"]) for s in r["plain"]]) for r in got) == named(want)
    assert all(s in r["spans"] for r in got for s in r["plain"])


def test_other_spellings_are_found_and_ordinary_text_is_left(found):
    added = {r["id"]: [s for s in r["spans"] if s not in r["plain"]] for r in found[1] if r["id"] is not None}
    respelled = [bool(added[5000 + k]) for k in range(60) if k % 3 < 2 and not found_plain(found, 5000 + k)]
    assert sum(respelled) >= 0.8 * len(respelled)
    clean = [k for k in range(800) if k % 6 >= 4] + [5000 + k for k in range(2, 60, 3)]
    assert sum(bool(added[k]) for k in clean) <= 0.02 * len(clean)


def found_plain(found, doc_id):
    return any(r["plain"] for r in found[1] if r["id"] == doc_id)


def test_corpora_without_finds_and_empty_tables(spark):
    df = spark.createDataFrame([(1, "4111 1111 1111 1112 at home. Then"), (2, None)], "doc_id long, text string")
    assert [(r["plain"], r["spans"]) for r in pd.personal_data(df).collect()] == [([], []), ([], [])]
    assert pd.personal_data(df.limit(0)).count() == 0


def test_trees_learn_from_every_find_and_proposal(spark, monkeypatch):
    kept, store = {}, pd.stored
    monkeypatch.setattr(pd, "stored", lambda df, name: kept.setdefault(name, store(df, name)))
    number, address = F.concat(F.lit("item "), F.col("id") + 1_000_000), F.concat(F.lit("ask jo"), "id", F.lit("@mail.example.com"))
    pd.personal_data(spark.range(26_000).select(F.col("id").alias("doc_id"), F.when(F.col("id") < 21_000, number).otherwise(address).alias("text")))
    counts = {tuple(r)[:2]: r["n"] for r in kept["proposal-examples"].groupBy("natural", "label").agg(F.sum("copies").alias("n")).collect()}
    assert counts[True, 0] == 21_000 and counts[False, 1] == 4 * 5_000  # an address has four other spellings


def test_threshold_counts_equal_examples():
    levels, rows, real = np.array([9000, 5000, 7000, 1000]), np.array([60, 2, 40, 50]), np.array([60, 0, 39, 0])
    assert pd.threshold_for(levels, rows, real, 0.98) == 0.7
    assert pd.threshold_for(levels, rows, real, 0.97) == 0.5
    assert pd.threshold_for(levels, rows, 0 * real, 0.98) > 1


def test_redaction_replaces_spans(spark):
    text = "é jo@mail.example.com, 10.0.0.1 and +1 (555) 555-0100."
    spans = [(pd.KINDS[k], s, e, 1.0) for s, e, k in pd.plain_spans(text)]
    df = spark.createDataFrame([(text, spans), ("none", []), (None, [])], "text string, spans array<struct<kind:string,start:int,end:int,score:double>>")
    assert [r[0] for r in df.select(pd.redacted(F.col("text"), F.col("spans"))).collect()] == ["é [email], [ip] and [phone].", "none", None]
