"""Vector codes and hard negatives against plain numpy on small rows, odd ones included."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from mercato.llm import hard_negatives, vector_codes

SCHEMA = "vec_id long, embedding array<double>, label int, id string, units int, part int"


def vectors(n, seed=5):
    rng = np.random.default_rng(seed)
    centres = rng.normal(size=(6, 8))
    return [(k, (centres[k % 6] + rng.normal(size=8) / 3).tolist(), k % 4, "clash", 1, 2) for k in range(n)]


@pytest.fixture(scope="module")
def rows():
    """Made-up vectors: unusable, short and very large ones, ties, a repeated row, a repeated id, null labels."""
    good = vectors(240)
    return [*good, good[7], (9, good[100][1], 1, None, None, None), (300, good[4][1], 0, None, None, None),
            (301, None, 1, None, None, None), (302, [1.0, None] * 4, 1, None, None, None), (303, [math.nan] * 8, 1, None, None, None),
            (304, [math.inf, *[0.0] * 7], 1, None, None, None), (305, [0.5, -0.5, 0.25], 2, None, None, None), (306, [], 3, None, None, None),
            (307, good[3][1], None, None, None, None), (308, good[5][1], None, None, None, None), (400, [1e9, *[-0.001] * 7], 0, None, None, None)]


def whole(rows):
    """``(id, label, components)`` of the usable rows; shorter vectors end in zeros."""
    usable = [r for r in rows if r[1] is not None and all(x is not None and math.isfinite(x) for x in r[1])]
    return [(r[0], r[2], [max(-2**20, min(2**20, math.floor(256 * x))) for x in r[1]] + [0] * (8 - len(r[1]))) for r in usable]


def plain_codes(rows, parts, entries, rounds=2):
    rows = sorted(whole(rows), key=lambda r: (r[0], -1 if r[1] is None else r[1]))
    x = np.array([r[2] for r in rows], dtype=np.int64).reshape(len(rows), parts, -1)
    books = x[:entries].transpose(1, 0, 2).copy()
    for last in [False] * rounds + [True]:
        apart = ((x[:, :, None] - books[None]) ** 2).sum(3)
        codes, error = apart.argmin(2), apart.min(2).sum(1)
        if last:
            return [(r[0], r[1], bytes(c.tolist()), int(e)) for r, c, e in zip(rows, codes, error, strict=True)], books
        for p in range(parts):
            for e in set(codes[:, p]):
                members = x[codes[:, p] == e, p]
                books[p, e] = members.sum(0) // len(members)


def in_order(rows):
    return sorted(rows, key=lambda r: (r[0], -1 if r[1] is None else r[1], *r[2:]))


@pytest.mark.parametrize("parts, entries", [(4, 10), (2, 256), (1, 1)])
def test_codes_equal_a_full_comparison(spark, rows, parts, entries):
    got, books = vector_codes.vector_codes(spark.createDataFrame(rows, SCHEMA).repartition(3), parts=parts, entries=entries)
    want, want_books = plain_codes(rows, parts, entries)
    assert in_order((r["id"], r["label"], bytes(r["codes"]), r["error"]) for r in got.collect()) == in_order(want)
    assert books.tolist() == want_books.tolist()


def test_label_errors_add_up_and_empty_tables_have_no_codes(spark, rows):
    df = spark.createDataFrame(rows, SCHEMA)
    got = vector_codes.with_label_error(vector_codes.vector_codes(df, parts=4, entries=10)[0]).collect()
    for r in got:
        assert r["label_error"] == sum(o["error"] for o in got if o["label"] == r["label"])
    for none in (df.limit(0), df.where("embedding is null")):
        codes, books = vector_codes.vector_codes(none)
        assert vector_codes.with_label_error(codes).count() == 0 and books.size == 0


def test_lengths_that_cannot_be_cut_equally_end_in_zeros(spark):
    df = spark.createDataFrame([(1, [1.0, 2.0, 3.0], 0), (2, [1.0, 2.0, 3.5], 0)], "vec_id long, embedding array<float>, label int")
    codes, books = vector_codes.vector_codes(df, parts=2)
    assert books.tolist() == [[[256, 512], [256, 512]], [[768, 0], [896, 0]]]
    assert [bytes(r["codes"]) for r in codes.orderBy("id").collect()] == [b"\0\0", b"\0\1"]


def plain_negatives(rows, anchors, percent=(80, 100)):
    rows = [r for r in whole(rows) if r[1] is not None]
    out = []
    for a in anchors:
        _, label, x = min(r for r in rows if r[0] == a)
        scored = sorted((-sum(p * q for p, q in zip(x, v, strict=True)), i, k) for i, k, v in rows if i != a)
        for score, positive, _ in [s for s in scored if s[2] == label][:5]:
            near = [s for s in scored if s[2] != label and percent[0] * -score <= 100 * -s[0] <= percent[1] * -score][:5]
            out += [(a, positive, rank, i, -score, -s) for rank, (s, i, _) in enumerate(near, 1)]
    return sorted(out)


@pytest.mark.parametrize("group_bytes", [64 << 20, 1000])
def test_negatives_equal_a_full_comparison(spark, rows, monkeypatch, group_bytes):
    monkeypatch.setattr(hard_negatives, "GROUP_BYTES", group_bytes)
    df = spark.createDataFrame(rows, SCHEMA).repartition(3)
    got = hard_negatives.hard_negatives(df, F.col("id") % 20 == 0)
    assert sorted(map(tuple, got.collect())) == plain_negatives(rows, [*range(0, 240, 20), 300, 400])


def test_no_anchors_no_labels_or_one_label_give_no_negatives(spark):
    df = spark.createDataFrame(vectors(30), SCHEMA)
    for some in (df.limit(0), df.where("vec_id % 20 > 0"), df.withColumn("label", F.lit(None).cast("int")), df.withColumn("label", F.lit(1))):
        assert hard_negatives.hard_negatives(some, F.col("id") % 20 == 0).count() == 0
