"""Corpus operators against plain Python on small rows, odd ones included."""

import hashlib
import io
import os
import zlib
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from mercato.llm import (exact_dedup, fingerprints, line_dedup, mixing, near_dedup, packing, token_counts, token_files,
                         toxicity, url_filter)
from mercato.llm.components import connected_components
from mercato.session import scratch_path

SCHEMA = "doc_id long, text string, source string, id string, content int, part int"
WORD = "ba ce di fo gu ha je ki lo mu na pe ri so tu va we xi yo zu".split()


def sentence(seed: int, n: int) -> str:
    rng = np.random.default_rng(seed)
    return " ".join(WORD[i] + WORD[j] for i, j in rng.integers(0, len(WORD), (n, 2)))


@pytest.fixture(scope="module")
def rows():
    """Made-up texts: copies, near copies, shared passages, null, empty and long texts, a repeated row."""
    base = [sentence(k, 60) for k in range(12)]
    texts = [*base, base[0].upper(), base[1], base[2] + " end", base[3][:-5] + "other",
             base[4] + "\n" + sentence(99, 8), sentence(98, 8) + "\n" + base[4] + "\n\n" + sentence(97, 8),
             None, "", "one two", "one two", "ÀÉ àé ü", "x" * 5000, sentence(50, 3000), " \n\t "]
    out = [(k, t, None if k % 7 == 0 else f"s{k % 3}", "clash", 1, 2) for k, t in enumerate(texts)]
    return [*out, out[5], (None, "nobody's", "s1", None, None, None)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(5)


def lower(text):
    return (text or "").encode().lower()


def test_exact_copies(spark, docs, rows):
    groups = defaultdict(list)
    for r in rows:
        groups[lower(r[1])].append(r[0])
    for keep, best in (("smallest", min), ("largest", max)):
        got = exact_dedup.exact_duplicates(docs, keep=keep, held_bytes=100).collect()
        assert len(got) == len(rows)
        by_text = {hashlib.sha256(t).hexdigest(): ids for t, ids in groups.items()}
        for r in got:
            ids = by_text[r["text_sha256"]]
            named = [i for i in ids if i is not None]
            assert (r["keep_id"], r["group_size"]) == (best(named) if named else None, len(ids))
        assert sum(r["kept"] for r in got) == len(groups)
    assert exact_dedup.exact_duplicates(docs.limit(0)).count() == 0


def test_trie_splits_edges():
    trie = exact_dedup.PatriciaTrie()
    texts = [b"", b"abc", b"abd", b"ab", b"abcd", b"b", b"abc"]
    leaves = [trie.owner(t, k).leaf for k, t in enumerate(texts)]
    assert leaves == [0, 1, 2, 3, 4, 5, 1]


def shingle_set(text):
    words = lower(text).split()
    return {tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))} if words else set()


def test_near_copies(spark, docs, rows):
    named = {r[0]: shingle_set(r[1]) for r in rows if r[0] is not None}
    above = {i: i for i in named}
    for _ in named:
        for a, x in named.items():
            for b, y in named.items():
                if x and y and 100 * len(x & y) >= 75 * len(x | y):
                    above[a] = above[b] = min(above[a], above[b])
    got = near_dedup.near_duplicates(docs).collect()
    assert len(got) == len(rows)
    for r in got:
        if r["doc_id"] is None:
            assert r["component_id"] is None and r["kept"]
        else:
            assert (r["n_shingles"], r["component_id"]) == (len(named[r["doc_id"]]), above[r["doc_id"]])
            assert r["kept"] == (r["doc_id"] == r["component_id"])
    assert near_dedup.near_duplicates(docs.limit(0)).count() == 0


def test_large_groups_are_compared_in_parts(spark, monkeypatch):
    monkeypatch.setattr(near_dedup, "BLOCK_TEXTS", 7)
    words = sentence(1, 120).split()
    texts = [(k, " ".join(words[:k] + [f"new{k}"] + words[k + 1:])) for k in range(40)]
    got = near_dedup.near_duplicates(spark.createDataFrame(texts, "doc_id long, text string"))
    assert {r["component_id"] for r in got.collect()} == {0}


def test_components_of_a_long_chain(spark):
    edges = [(k, k + 1) for k in range(40)] + [(100, 101), (7, 7), (None, 3)]
    got = dict(map(tuple, connected_components(spark.createDataFrame(edges, "a long, b long")).collect()))
    assert got == {k: 0 for k in range(41)} | {100: 100, 101: 100}


def test_repeated_passages(spark, docs, rows):
    got = line_dedup.remove_repeated_passages(docs).select("document.*", "removed").collect()
    assert len(got) == len(rows) and got[0].asDict().keys() == {*SCHEMA.replace(",", "").split()[::2], "removed"}
    kept = {r["doc_id"]: r["text"] for r in got}
    text = {r[0]: r[1] for r in rows}
    assert kept[12] == kept[13] == "" and kept[16] == sentence(99, 8)  # copies, and a passage above another line
    assert kept[17] == f"{sentence(98, 8)}\n\n{sentence(97, 8)}"
    assert {k for k in text if kept[k] != text[k]} == {12, 13, 16, 17}


def test_a_passage_repeated_within_a_document_stays_once(spark):
    passage = "\n".join(sentence(k, 20) for k in range(3))
    one = spark.createDataFrame([(1, f"{passage}\nmiddle\n{passage}\n{passage}")], "doc_id long, text string")
    assert line_dedup.remove_repeated_passages(one).first()["document"]["text"] == f"{passage}\nmiddle"


@pytest.mark.parametrize("sizes", [(100, 100, 30), (30, 100, 100), (20, 100, 20), (30, 15, 30), (10, 45, 45, 10)])
def test_a_repeated_passage_goes_as_a_whole(spark, sizes):
    passage = "\n".join(sentence(k, n) for k, n in enumerate(sizes))
    texts = [(1, passage), (2, passage), (3, f"above\n{passage}\nbelow")]
    got = line_dedup.remove_repeated_passages(spark.createDataFrame(texts, "doc_id long, text string")).collect()
    assert {r["document"]["doc_id"]: r["document"]["text"] for r in got} == {1: passage, 2: "", 3: "above\nbelow"}
    assert {r["document"]["doc_id"]: r["removed"] for r in got} == {1: None, 2: [(0, len(sizes))], 3: [(1, len(sizes) + 1)]}


def test_toxicity_learns_words_of_one_class(spark):
    rng = np.random.default_rng(3)
    texts = [(k, sentence(k, 40) + (f" {('vile', 'foul', 'rot')[k % 3]}{rng.integers(9)}!" * 3 if k % 4 == 0 else ""), k % 4 == 0)
             for k in range(1200)]
    df = spark.createDataFrame([(k, t) for k, t, _ in texts] + [(5000, None), (5001, ""), (None, "x")], "doc_id long, text string")
    labels = spark.createDataFrame([(k, int(y)) for k, _, y in texts if k % 5] + [(1, None), (None, 1)], "id long, toxic int")
    got = {r["id"]: r["score"] for r in toxicity.toxicity_scores(df, labels).collect()}
    assert len(got) == len(texts) + 3 and all(0 <= s <= 1 for s in got.values())
    held = [(got[k] >= 0.5) == y for k, _, y in texts if k % 5 == 0]
    assert np.mean(held) > 0.95
    alone = toxicity.toxicity_scores(df, labels.where("toxic = 0")).agg(F.max("score")).first()[0]
    assert alone == 0


def test_toxicity_without_usable_examples_is_the_share_of_toxic_labels(spark):
    docs = [(k, sentence(k, 20)) for k in range(40)]
    toxic = {k: int(k % 4 == 0) for k in range(40)}
    table = lambda rows: spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame(list(toxic.items()), "id long, toxic int")
    assert toxicity.toxicity_scores(table([]), labels).count() == 0
    for case in ([(k, None) for k, _ in docs], [(k + 100, t) for k, t in docs],
                 [(k, "" if toxic[k] else t) for k, t in docs], [(k, t if toxic[k] else None) for k, t in docs]):
        assert [r["score"] for r in toxicity.toxicity_scores(table(case), labels).collect()] == [0.25] * 40
    assert {r["score"] for r in toxicity.toxicity_scores(table(docs), labels.limit(0)).collect()} == {0.0}


def test_word_counts_equal_plain_counts(spark, monkeypatch, docs, rows):
    monkeypatch.setattr(toxicity, "SAMPLE_TEXTS", 3)
    before, count = defaultdict(set), defaultdict(int)
    for r in rows:
        words = [w for w in "".join(c if ord(c) > 127 or c.isalnum() else " " for c in (r[1] or "")).encode().lower().split()]
        for previous, word in zip([None, *words], words):
            before[word].add(previous)
            count[word] += r[0] == 3
    df = docs.select(F.col("text").cast("binary").alias("text"), F.when(F.col("doc_id") == 3, 1).alias("toxic"))
    got = sorted((r["shared"], r["ordinary"], r["toxic"]) for r in toxicity.word_counts(df).collect())
    assert got == sorted((len(before[w]), 0, count[w]) for w in before)


def test_word_counts_have_no_upper_bound(spark):
    texts = [(" ".join(f"w{k}x{i} common" for i in range(100)), k if k < 2 else None) for k in range(5)] + [("common", None), (None, 1)]
    df = spark.createDataFrame(texts, "text string, toxic int").select(F.col("text").cast("binary"), "toxic").repartition(3)
    got = sorted((r["shared"], r["ordinary"], r["toxic"]) for r in toxicity.word_counts(df).collect())
    assert len(got) == 501 and got[-1] == (501, 100, 100)  # 500 words and the beginning of a text come before it


def test_mix_meets_targets(spark, docs, rows):
    documents, _, _ = mixing.mix(docs)
    got = documents.toPandas()
    assert len(got) == len(rows) - 1  # the repeated row counts once
    assert (got.taken <= 3 * got["size"]).all()
    assert abs(got.taken.sum() - got["size"].sum()) < 0.05 * got["size"].sum()
    assert got.sort_values(["id", "content"]).taken.tolist() == mixing.mix(docs)[0].toPandas().sort_values(["id", "content"]).taken.tolist()
    texts = mixing.mixed_documents(docs).select("document.text").collect()
    assert sum(len(r["text"].encode().split()) for r in texts) == got.taken.sum()
    assert mixing.mix(docs.limit(0))[0].count() == 0


def test_full_sources_give_their_excess_to_others(spark):
    sizes = spark.createDataFrame([("a", 1000), ("b", 10), ("c", 500), (None, 0)], "source string, source_size long")
    got = {r["source"]: r["target"] for r in mixing.source_targets(sizes, mixing.repeating_weights(sizes)).collect()}
    assert got == {"a": 370.0, "b": 30.0, "c": 1110.0, None: 0.0}


def test_permutation_hits_every_index(spark):
    got = spark.range(100).select(mixing.permuted(F.col("id"), F.lit(100), F.lit(7)).alias("x")).collect()
    order = [r["x"] for r in got]
    assert sorted(order) == list(range(100)) and order != sorted(order)


def test_fingerprints(spark, docs, rows):
    leaves = fingerprints.merkle_leaves(F.col("text"))
    got = docs.select(F.coalesce("text", F.lit("")).alias("text"), fingerprints.merkle_fingerprint(leaves).alias("f")).collect()
    assert len({r["f"] for r in got}) == len({r["text"] for r in got})
    pair = spark.createDataFrame([("a b\nc d\n\ne f", "a b\nc x\n\ne f")], "a string, b string").select(*(
        fingerprints.merkle_fingerprint(fingerprints.merkle_leaves(F.col(c))).alias(c) for c in "ab"))
    assert pair.select(fingerprints.changed_paragraphs(F.col("a"), F.col("b"))).first()[0] == [1]
    assert pair.select(fingerprints.changed_paragraphs(F.col("a"), F.col("a"))).first()[0] == []
    linked = {r["id"]: r for r in fingerprints.with_next_text(docs).collect()}
    text = {r[0]: r[1] or "" for r in rows}
    assert linked[3]["next_start"] == text[2][:len(text[3]) // 3]
    assert linked[None]["next_start"] == text[25][:len(text[None]) // 3]


@pytest.fixture(scope="module")
def tokenizer_path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="module")
def plain(tokenizer_path):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(tokenizer_path)
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False)


def test_pieces_fill_sequences(spark, docs, rows, tokenizer_path, plain):
    placed = packing.place_pieces(packing.cut_documents(docs, tokenizer_path, 0, size=64), size=64)
    got = placed.toPandas()
    whole = {r[0]: [*plain(r[1]).ids, 0] for r in rows}
    for r in got.itertuples():
        ids = whole[None if np.isnan(r.doc_id) else int(r.doc_id)]
        assert np.frombuffer(r.ids, "<u4").tolist() == ids[r.start:r.start + r.length] and r.doc_tokens == len(ids)
    assert got.length.sum() == sum(len(whole[r[0]]) for r in rows)
    for _, s in got.sort_values("offset").groupby("sequence_id"):
        assert s.offset.tolist() == [0, *s.length.cumsum()[:-1]] and s.length.sum() <= 64
    sequences = packing.packed_sequences(placed).collect()
    assert all(len(r["ids"]) == 4 * r["length"] for r in sequences) and len(sequences) == got.sequence_id.nunique()
    assert packing.place_pieces(packing.cut_documents(docs.limit(0), tokenizer_path, 0)).count() == 0


def test_token_files_round_trip(spark, docs, rows, tokenizer_path, plain):
    target = scratch_path(spark, "ids")
    files = token_files.write_token_files(docs, target, tokenizer_path, end_id=1)
    got = token_files.read_token_digests(spark, files, target).orderBy("start").collect()
    want = [(r[0], [*plain(r[1]).ids, 1]) for r in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0))]
    assert [(r["doc_id"], r["n_tokens"], r["ids_crc32"]) for r in got] == [
        (i, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())) for i, ids in want]


def test_single_documents_are_read_and_damage_is_noticed():
    file = io.BytesIO()
    writer = token_files.TokenWriter(file, frame_tokens=10)
    for k in range(20):
        writer.add(k, np.arange(k))
    writer.close()
    reader = token_files.TokenReader(file)
    assert [(i, ids.tolist()) for i, ids in reader.documents([3, 17])] == [(3, [0, 1, 2]), (17, list(range(17)))]
    reader.entries = reader.entries.copy()
    reader.entries["checksum"][0] += 1
    with pytest.raises(ValueError):
        reader.frame(0)


def test_tokens_per_line(spark, docs, rows, tokenizer_path, plain):
    got = defaultdict(list)
    for r in token_counts.section_token_counts(docs.dropDuplicates(), tokenizer_path).orderBy("section").collect():
        got[r["doc_id"]].append((r["start"], r["end"], r["n_tokens"]))
    for doc_id, text, *_ in rows:
        text, want, at = text or "", [], 0
        for line in text.split("\n"):
            want.append([at, min(at + len(line) + 1, len(text)), 0])
            at += len(line) + 1
        for start, end in plain(text).offsets:
            middle = (start + max(end, start + 1) - 1) // 2
            next(w for w in reversed(want) if w[0] <= middle)[2] += 1
        assert got[doc_id] == [tuple(w) for w in want], doc_id


def test_captures_are_judged_by_the_list_of_their_day(spark):
    entries = spark.createDataFrame(
        [("ads", "bad.example", "2024-01-10", True), ("ads", "bad.example", "2024-02-10", False),
         ("ads", "bad.example", "2024-01-10", True), ("spam", "Evil.example", "2024-03-01", True),
         (None, "x", "2024-01-01", True)], "list string, host string, day string, listed boolean")
    captures = spark.createDataFrame(
        [("http://bad.example/a", "2024-01-09", "clash"), ("http://www.bad.example", "2024-01-10", None),
         ("http://bad.example/", "2024-02-10", None), ("https://evil.example:80/x", "2024-03-05", None),
         ("not a url", "2024-03-05", None), (None, None, None), ("http://notbad.example", "2024-01-11", None)],
        "url string, fetched_at string, host string")
    got = url_filter.listed_captures(captures, entries).select("capture.url", "capture.fetched_at", "lists").collect()
    listed = {(r[0], r[1]): r[2] for r in got if r[2]}
    assert len(got) == 7 and listed == {
        ("http://www.bad.example", "2024-01-10"): ["ads"], ("https://evil.example:80/x", "2024-03-05"): ["spam"]}


def test_hosts_of_urls(spark):
    urls = {"http://[2001:DB8::1]:8080/x": "[2001:db8::1]", "http://[::1]/": "[::1]", "https://user@Shop.example.:443/": "shop.example",
            "http://[::1": None, "http:///path": None, "": None}
    got = spark.createDataFrame([(u,) for u in urls], "url string").select("url", url_filter.host_of(F.col("url"))).collect()
    assert {r[0]: r[1] for r in got} == urls
