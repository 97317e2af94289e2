"""Resharding, source divergence and hard negatives against plain Python.  All rows are made up for the tests."""

from __future__ import annotations

import itertools
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from changeflow.llm.divergence import divergence, sort_terms
from changeflow.llm.hard_negatives import bounds, hard_negatives, hilbert
from changeflow.llm.resharding import ShardedCorpus, transfers
from changeflow.session import run_folder

# ----- resharding ------------------------------------------------------------------------------


def _splits(total, parts):
    if parts == 1:
        yield (total,)
        return
    for first in range(total + 1):
        yield from ((first, *rest) for rest in _splits(total - first, parts - 1))


def test_transfers_cost_the_least():
    rng = random.Random(3)
    for _ in range(150):
        sizes = [rng.randint(0, 4) for _ in range(rng.randint(1, 3))]
        room = [rng.randint(0, 5) for _ in range(rng.randint(1, 3))]
        room[0] += max(0, sum(sizes) - sum(room))
        costs = np.array([[rng.randint(0, 6) for _ in room] for _ in sizes])
        flow = transfers(sizes, room, costs)
        assert (flow >= 0).all() and (flow.sum(axis=1) == sizes).all() and (flow.sum(axis=0) <= room).all()
        ways = (np.array(w) for w in itertools.product(*(list(_splits(s, len(room))) for s in sizes)))
        assert (flow * costs).sum() == min((w * costs).sum() for w in ways if (w.sum(axis=0) <= room).all())
    with pytest.raises(ValueError):
        transfers([5], [4])


def _texts(corpus):
    rows = corpus.read().select("doc.id", "doc.text", "doc.shard", "size", F.col("shard").alias("at"), "slot").collect()
    for shard in {r.at for r in rows}:
        slots = sorted(r.slot for r in rows if r.at == shard)
        assert slots == list(range(len(slots)))
    return rows


def test_resharding_keeps_rows_and_moves_only_what_it_must(spark):
    rng = random.Random(5)
    rows = [(i, None if i % 17 == 0 else "é" * rng.randint(0, 60), "x") for i in range(400)] + [(7, "again", "x")] * 2 + [(500, "long " * 300, "x")]
    docs = spark.createDataFrame(rows, "id long, text string, shard string").repartition(9)
    corpus = ShardedCorpus(spark, run_folder(spark, "shards")).write(docs, F.when(F.col("id") < 250, 0).otherwise(F.col("id") % 3 + 1))
    longest, before = 1501, corpus.sizes()
    assert sum(before.values()) == sum(len((t or "").encode()) + 1 for _, t, _ in rows)
    for shards in (4, 6, 3):
        old = {(r.id, r.text): r["at"] for r in _texts(corpus) if r.id != 7}
        flow = corpus.reshard(shards=shards)
        now = _texts(corpus)
        assert Counter((r.id, r.text, r.shard) for r in now) == Counter(rows)
        sizes = [corpus.sizes().get(k, 0) for k in range(shards)]
        assert max(sizes) - min(sizes) <= 2 * longest and len(corpus.sizes()) == shards
        moved = sum(r.size for r in now if r.id != 7 and old[r.id, r.text] != r["at"])
        assert moved <= flow.sum() - np.trace(flow) + shards * longest


def test_an_empty_corpus_and_an_unfinished_layout(spark):
    docs = spark.createDataFrame([(1, "a", "x")], "id long, text string, shard string")
    empty = ShardedCorpus(spark, run_folder(spark, "shards")).write(docs.limit(0), F.lit(0))
    empty.reshard(shards=3)
    assert empty.read().count() == 0 and empty.read().columns == ["doc", "size", "shard", "slot"]
    corpus = ShardedCorpus(spark, run_folder(spark, "shards")).write(docs, F.lit(1))
    docs.write.parquet(f"{corpus.folder}/data/generation=1/shard=0")  # a writing that stopped before its layout
    assert [r["at"] for r in _texts(corpus)] == [1]


# ----- terms of sources ------------------------------------------------------------------------


def test_terms_sort_by_all_their_bytes():
    rng = random.Random(1)
    terms = ["".join(rng.choice("aé") for _ in range(rng.randint(1, 24))).encode() for _ in range(3000)] + [b"a" * 40] * 3
    ends = np.cumsum([len(t) for t in terms])
    order, new = sort_terms(np.frombuffer(b"".join(terms), np.uint8), ends - [len(t) for t in terms], ends)
    ordered = sorted(range(len(terms)), key=terms.__getitem__)
    assert order.tolist() == ordered
    assert new.tolist() == [k == 0 or terms[ordered[k]] != terms[ordered[k - 1]] for k in range(len(terms))]


def _plain_divergence(rows, least, top):
    found, docs = defaultdict(Counter), defaultdict(Counter)
    for text, lang, source in rows:
        lower = "".join(c.lower() if c.isascii() else c for c in text or "")
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", lower)
        found[lang or "", source or ""].update(terms)
        docs[lang or ""].update(set(terms))
    out = []
    for lang, seen in docs.items():
        kept, sources = [t for t, n in seen.items() if n >= least], sorted(s for code, s in found if code == lang)

        def shares(counts, kept=kept):
            total = sum(counts[t] for t in kept) + 5 * len(kept)
            return {t: 1 + 10**9 * (counts[t] + 5) // total for t in kept}

        share = {s: shares(found[lang, s]) for s in sources}
        whole = shares(sum((found[lang, s] for s in sources), Counter()))
        for s in sources:
            pairs = sorted((-sum(abs(share[s][t] - share[o][t]) for t in kept), o) for o in sources if o != s)
            own = sorted((whole[t] - share[s][t], t) for t in kept if found[lang, s][t] and share[s][t] > whole[t])[:top]
            out += [(lang, s, part, item, -value, k + 1) for part, rows in (("pair", pairs), ("term", own)) for k, (value, item) in enumerate(rows)]
    return sorted(out)


def test_divergence_equals_plain_counts(spark):
    rng = random.Random(2)
    words = ["The", "the", "été", "ÉTÉ", "x1y", "internationalization", "internationalizing", "日本", "a-b"] + [f"w{chr(97 + k)}" for k in range(20)]
    rows = [
        (" ".join(rng.choices(words, k=rng.randint(0, 30))), rng.choice(["en", "fr", None]), rng.choice(["a", "b", "é", None, "c"]))
        for _ in range(300)
    ]
    rows += [(None, "en", "blank"), ("", "de", "a"), ("rare", "de", "b"), ("the " * 5000, "en", "a")] + [rows[0]] * 3
    docs = spark.createDataFrame([(*r, 1, 2) for r in rows], "text string, lang string, source string, term int, count int")
    for least in (5, 30):
        assert sorted(map(tuple, divergence(docs.repartition(5), least, top=4).collect())) == _plain_divergence(rows, least, 4)
    assert divergence(docs.limit(0)).count() == 0


# ----- hard negatives --------------------------------------------------------------------------


def test_neighbours_on_the_curve_are_neighbours_in_space():
    points = np.array(list(itertools.product(range(8), repeat=3))).T
    place = hilbert(points, 3)
    assert sorted(place.tolist()) == list(range(512))
    assert (np.abs(np.diff(points[:, np.argsort(place)], axis=1)).sum(axis=0) == 1).all()


def test_zone_maps_bound_every_score():
    rng = np.random.default_rng(4)
    rows, anchors = rng.integers(-50, 50, (200, 6)), rng.integers(-50, 50, (30, 6))
    least, greatest = bounds(anchors, rows.min(axis=0)[None], rows.max(axis=0)[None])
    scores = anchors @ rows.T
    assert (least[:, 0] <= scores.min(axis=1)).all() and (greatest[:, 0] >= scores.max(axis=1)).all()


def _plain_negatives(rows):
    out = []
    for a, label, vector in (r for r in rows if r[0] % 10 == 0):
        scored = sorted((-sum(x * y for x, y in zip(vector, v, strict=False)), i, other) for i, other, v in rows if i != a)
        for score, p, _ in [s for s in scored if s[2] == label][:5]:
            fits = [s for s in scored if s[2] != label and -30 * score <= -100 * s[0] <= -90 * score][:10]
            out += [(a, p, k + 1, n, -score, -s) for k, (s, n, _) in enumerate(fits)]
    return sorted(out)


def test_negatives_equal_plain_search(spark):
    rng = random.Random(6)
    rows = [(i, rng.randint(0, 3), [rng.randint(-9, 9) for _ in range(5)]) for i in range(600)]
    rows += [(i, rng.randint(0, 3), [5, 5, 5, 5, 5]) for i in range(600, 900)]  # one common vector, so many ties
    rows += [(900, 9, [1, 2, 3, 4, 5]), (901, 1, [7, 7]), (902, 1, [])]
    odd = [(903, None, [1] * 5), (910, 1, None), (None, 1, [1] * 5), (920, 1, [1, None, 3, 4, 5]), (930, 1, [1 << 40] * 5)]
    vectors = spark.createDataFrame([(*r, 1) for r in [*rows, *odd, rows[10]]], "vec_id long, label int, vector array<long>, score int")
    found = hard_negatives(vectors.repartition(7), anchors=F.col("vec_id") % 10 == 0)
    assert sorted(map(tuple, found.collect())) == _plain_negatives(rows)
    assert hard_negatives(vectors.limit(0), anchors=F.col("vec_id") % 10 == 0).count() == 0
