"""Importance resampling, shards and spelling variants against plain-Python versions and odd rows.

All texts here are made up for the tests.
"""

from __future__ import annotations

import hashlib
import math
import random
import re
from collections import Counter
from zlib import crc32

import numpy as np
import pytest
from pyspark.sql import functions as F

from sailleague.llm import ranges, resampling, sharding, spelling

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
WORDS = "harbour harbor Harbours anchor anchored anchors mainsail mainsails spinnaker spinaker żagiel regaty Überlauf überlauf 2024 jib mooring moorings".split()


@pytest.fixture(scope="module")
def docs(spark):
    """Copies, nulls, blank and long texts, repeated keys, and columns named like results."""
    draw = random.Random(4)
    texts = [draw.choice([" ", ", ", "-", "\n"]).join(draw.choices(WORDS, k=draw.randint(0, 70))) for _ in range(150)]
    texts += [None, "", " . ", "a", "a", "word" * 50 + " " + "x" * 63 + " " + "y" * 200, "mainsail " * 4000, *["the same words again and again"] * 60]
    rows = [(i, t, i, "kept", "x") for i, t in enumerate(texts)] + [(3, texts[3], -1, "kept", "x"), (None, texts[5], -2, "kept", "x")]
    return spark.createDataFrame(rows, "doc_id long, text string, score long, `a.b` string, shard string").repartition(3)


def gains_and_features(docs, target):
    def features(text):
        own = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(LOWER))
        return len(own), [crc32(" ".join(own[i : i + k]).encode()) % 10_000 for k in (1, 2, 3) for i in range(len(own) - k + 1)]

    own, aim = [features(t) for t in docs], [features(t) for t in target]
    s, t = (Counter(b for _, found in side for b in found) for side in (own, aim))
    gains = {b: math.floor(1000 * math.log((t[b] + 1) * (s.total() + 10_000) / ((s[b] + 1) * (t.total() + 10_000)))) for b in s}
    return own, gains


@pytest.mark.parametrize("piece", [resampling.PIECE, 40])
def test_weights_scores_and_ranks_match_plain_python(spark, docs, monkeypatch, piece):
    monkeypatch.setattr(resampling, "PIECE", piece)
    rows = [(r.doc_id, r.text) for r in docs.collect()]
    target = [rows[3][1], rows[4][1], None, "unseen words"]
    own, gains = gains_and_features([t for _, t in rows], target)
    want, fit = [], []
    for (key, _), (n_words, found) in zip(rows, own):
        h = int(hashlib.sha256(f"42:{'' if key is None else key}".encode()).hexdigest()[:8], 16)
        weight = sum(gains[b] for b in found)
        want.append((key, len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))))
        fit += [(-want[-1][3], -1 if key is None else key)] if n_words >= 20 else []
    found = resampling.draw_like(docs, spark.createDataFrame([(t,) for t in target], "text string"), percent=30).collect()
    assert Counter((r.doc_id, r.n_features, r.weight, r.score) for r in found) == Counter(want)
    drawn = sorted((r["rank"], -r.score, -1 if r.doc_id is None else r.doc_id) for r in found if r["rank"] is not None)
    assert [(s, k) for _, s, k in drawn] == sorted(fit)[: 30 * len(fit) // 100]
    assert [r for r, _, _ in drawn] == list(range(1, len(drawn) + 1))


def test_drawing_from_or_towards_nothing(docs):
    nothing = docs.filter("false")
    assert resampling.draw_like(nothing, docs).isEmpty()
    assert resampling.draw_like(docs, nothing).count() == docs.count()
    assert resampling.draw_like(docs.filter("text = 'a'"), docs).filter("rank IS NOT NULL").isEmpty()


def test_shifted_checksums_combine():
    draw = random.Random(1)
    pairs = [(draw.randbytes(draw.randint(0, 9)), draw.randbytes(draw.choice([0, 1, 63, 64, 65, 300]))) for _ in range(200)]
    left, sizes = np.array([crc32(a) for a, _ in pairs]), np.array([len(b) for _, b in pairs])
    assert (resampling.shifted(left, sizes) ^ np.array([crc32(b) for _, b in pairs])).tolist() == [crc32(a + b) for a, b in pairs]


def test_ranks_over_many_ranges(spark, monkeypatch):
    monkeypatch.setattr(ranges, "ROWS", 50)
    rows = spark.range(2000).select(F.col("id").alias("key"), F.lit(30).alias("n_words"), (F.col("id") * 7919 % 700).alias("score"))
    found = resampling.rank_draw(rows, percent=33).filter("rank IS NOT NULL").orderBy("rank").collect()
    want = sorted((-(i * 7919 % 700), i) for i in range(2000))[:660]
    assert [(-r.score, r.key, r["rank"]) for r in found] == [(s, k, i + 1) for i, (s, k) in enumerate(want)]


def test_overfull_ranges_are_cut_again(spark):
    values = [*range(500), *[77] * 900, *range(10_000, 10_400)]
    rows = spark.createDataFrame([(v, 1 + v % 3) for v in values], "value long, weight long")
    for samples in (1, 30):
        found = ranges.even_ranges(rows, 20, samples)
        share = sum(1 + v % 3 for v in values) / 20
        inside = np.searchsorted(found.edges, values, side="right")
        for i in range(len(found.edges) + 1):
            own = [v for v, at in zip(values, inside) if at == i]
            assert found.rows[i] == len(own) and found.weights[i] == sum(1 + v % 3 for v in own)
            assert found.weights[i] <= 2 * share or len(set(own)) == 1


def test_shards_are_even_and_whole(docs):
    rows = Counter((r.doc_id, r.text) for r in docs.collect())
    size = lambda t: len((t or "").encode()) + 8
    total, largest = sum(size(t) * n for (_, t), n in rows.items()), max(size(t) for _, t in rows)
    for shards, samples in ((1, 30), (6, 30), (6, 1)):
        found = sharding.assign_shards(docs, shards, samples=samples).collect()
        assert Counter((r.doc_id, r.size, r.text_crc32) for r in found) == Counter((k, size(t), crc32((t or "").encode())) for k, t in rows.elements())
        for shard in range(shards):
            own = [r for r in found if r.shard == shard]
            assert sorted(r.slot for r in own) == list(range(len(own)))
            assert abs(sum(r.size for r in own) - total / shards) <= largest + 0.01 * total / shards
    assert sharding.assign_shards(docs.filter("false")).isEmpty()


def test_copies_share_a_shard(spark):
    rows = spark.range(30_000).select(F.col("id").alias("doc_id"), F.concat(F.lit("text "), F.floor(F.col("id") / 3).cast("string")).alias("text"))
    found = sharding.assign_shards(rows, 8)
    assert found.groupBy("text_crc32").agg(F.countDistinct("shard").alias("n")).filter("n > 1").isEmpty()
    sizes = [r.size for r in found.groupBy("shard").agg(F.sum("size").alias("size")).collect()]
    assert len(sizes) == 8 and max(sizes) <= 1.01 * min(sizes)


def test_written_shards_hold_all_columns(spark, docs, tmp_dir):
    name = sharding.write_shards(docs, f"{tmp_dir}/shards", 4)
    back = spark.read.parquet(f"{tmp_dir}/shards")
    assert name == "_shard" and back.columns == [*docs.columns, name]
    assert Counter(map(tuple, back.drop(name).collect())) == Counter(map(tuple, docs.collect()))
    assert {r[0] for r in back.select(name).distinct().collect()} == {0, 1, 2, 3}


def one_edit(a, b):
    if abs(len(a) - len(b)) > 1 or a == b:
        return False
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


@pytest.mark.parametrize("piece", [spelling.PIECE, 30])
def test_word_counts_match_plain_python(docs, monkeypatch, piece):
    monkeypatch.setattr(spelling, "PIECE", piece)
    want = Counter()
    for r in docs.collect():
        for word in re.findall("[A-Za-zÀ-ÿ]+", r.text or ""):
            word = word.translate(LOWER)
            h = crc32(f"{r.doc_id}:{word}".encode())
            want[word if h % 3 else word[: h % len(word)] + word[h % len(word) + 1 :]] += 1
    found = {r.word: r.n for r in spelling.count_words(docs, typo_every=3).collect()}
    assert found == {w: n for w, n in want.items() if len(w) >= 6 and n >= 5}


def test_spellings_match_all_pairs(spark):
    draw = random.Random(6)
    words = {w.lower() for w in WORDS if len(w) > 4} | {"éèéèéè", "éèéèée", "aaaaaa", "aaaaaaa", "aaaaab"}
    for _ in range(400):
        own = list(draw.choice(sorted(words)))
        at = draw.randrange(len(own))
        own[at : at + draw.randint(0, 1)] = draw.choice(["", "a", "é", "s"])
        words.add("".join(own))
    counts = {w: draw.choice([5, 5, 6, 30, 150, 800, 5000]) for w in words if w}
    found = {r.word: r for r in spelling.group_spellings(spark.createDataFrame(list(counts.items()), "word string, n long")).collect()}
    forms, chains = {}, 0
    for word, n in counts.items():
        near = sorted((-m, w) for w, m in counts.items() if one_edit(word, w))
        forms[word] = near[0][1] if near and -near[0][0] >= 5 * n else None
        assert (found[word].form, found[word].n_near, found[word].n) == (forms[word], len(near), n)
        assert found[word].form_n == (counts[forms[word]] if forms[word] else None)
    for word in counts:
        root, steps = word, 0
        while forms[root]:
            root, steps = forms[root], steps + 1
        chains = max(chains, steps)
        assert found[word].root == root
    assert len(found) == len(counts) and chains > 2


def test_no_words_have_no_spellings(docs):
    assert spelling.group_spellings(spelling.count_words(docs.filter("false"))).isEmpty()
