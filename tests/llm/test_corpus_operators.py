"""Corpus operators against plain Python on small rows, odd ones included.  All texts are made up for the tests."""

from __future__ import annotations

import io
import math
import os
import random
import re
from collections import Counter

import numpy as np
import pytest

from changeflow.llm.components import components
from changeflow.llm.contamination import build_index, contamination, matches, store_items
from changeflow.llm.encode import PieceCounter, WordEncoder
from changeflow.llm.near_duplicates import MISSED, RETAINED, _floor, near_duplicates
from changeflow.llm.packing import OpenBins, pack
from changeflow.llm.preference import preference_format
from changeflow.llm.repeats import crowded_anchors, repeats, stretches, without_repeats
from changeflow.llm.repetition import repetition
from changeflow.llm.reputation import host_reputation, judge_urls, with_domain
from changeflow.llm.token_counts import token_counts
from changeflow.llm.token_files import TokenFile, TokenFileWriter, read_token_files, write_token_files
from changeflow.llm.toxicity import _features, fit, learn, score

DOCS = "doc_id long, text string, root string, n int"
ODD = [None, "", " ", "\n\n", "one", "one two", "é ß 日本", "a" * 3000, "x y " * 2000, "tab\tand  two spaces \n end "]


def _tokenizer(name):
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR names the folder of tokenizer files")
    return os.path.join(folder, name)


def _docs(spark, texts):
    """Documents with extra columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, t, "r", 1) for i, t in enumerate(texts)], DOCS)


def _prose(seed, words=120, vocabulary=400):
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(words))


@pytest.fixture(scope="module")
def corpus():
    base = [_prose(i) for i in range(12)]
    near = [base[0].replace("w1", "v1", k) for k in range(1, 8)]
    return [*base, *near, base[3], base[3], f"{_prose(50)} {base[4][:400]} {_prose(51)}", f"{base[4][:400]}", *ODD]


def test_word_encoder_equals_the_tokenizer(corpus):
    from tokenizers import Tokenizer

    texts = [*corpus, "it's I'll. ,a", "<|endoftext|> a <|endoftext|>b", "a\n b", "a\n ", "x \n \n y", "a\u00a0b \u3000c", "ΑΣ ΣΑΣ. σ", "É. été, 12,3"]
    for name in ("byte_bpe_50k.json", "word_bpe_49k.json"):
        plain, encoder = Tokenizer.from_file(_tokenizer(name)), WordEncoder(_tokenizer(name))
        for _ in range(2):  # the second time from its store
            ids = [np.frombuffer(x, "<u4").tolist() for x in encoder.encode(texts)]
            assert ids == [plain.encode(t or "", add_special_tokens=False).ids for t in texts]


def test_piece_counter_equals_the_model(corpus):
    counter = PieceCounter(_tokenizer("piece_bpe_32k.model"))
    texts = [*corpus, "a ", " a", "  a  b ", "A▁b ▁ c", "</s> <s>"]
    assert counter.count(texts) == [len(counter.model.encode(t or "")) for t in texts]
    assert all(len(counter.model.encode(w)) == 1 for w in list(counter.whole)[:500])


def test_token_counts_of_odd_texts(spark):
    rows = token_counts(_docs(spark, ODD), _tokenizer("piece_bpe_32k.model"), limit=100).collect()
    assert [r.n_bytes for r in rows] == [len((t or "").encode()) for t in ODD]
    assert rows[0].n_tokens == 0 and rows[8].over_limit
    assert token_counts(_docs(spark, []), _tokenizer("piece_bpe_32k.model")).count() == 0


def test_open_bins_use_the_tightest_and_close_the_fullest():
    bins = OpenBins(10, 2)
    assert [bins.add(n) for n in (6, 7, 3, 5, 4)] == [(0, 0), (1, 0), (1, 7), (2, 0), (0, 6)]
    bins = OpenBins(10, 2)
    assert [bins.add(n)[0] for n in (6, 7, 8, 3, 4)] == [0, 1, 2, 3, 0] or bins.opened <= 2


def test_packing_keeps_every_token_once(spark, corpus):
    rows = pack(_docs(spark, corpus), _tokenizer("word_bpe_49k.json"), end_id=1, size=64, most_open=8, with_ids=True).collect()
    encoder = WordEncoder(_tokenizer("word_bpe_49k.json"))
    for doc_id, ids in enumerate(encoder.encode(corpus)):
        pieces = sorted((r.piece, r.start, bytes(r.ids)) for r in rows if r.doc_id == doc_id)
        assert b"".join(p[2] for p in pieces) == ids + b"\x01\0\0\0"
        assert all(len(p[2]) == 4 * 64 for p in pieces[:-1]) and [p[1] for p in pieces] == [64 * i for i in range(len(pieces))]
    ends = {}
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == ends.get(r.sequence_id, 0)
        ends[r.sequence_id] = r.offset + r.length
    assert max(ends.values()) <= 64


def test_token_files_round_trip(spark, corpus):
    path = _tokenizer("byte_bpe_50k.json")
    files = write_token_files(_docs(spark, corpus).orderBy("text"), path, end_id=0)
    rows = read_token_files(spark, files).orderBy("doc_id").collect()
    start = 0
    for row, ids in zip(rows, WordEncoder(path).encode(corpus), strict=True):
        assert bytes(row.ids) == ids + b"\0\0\0\0" and row.start == start
        start += len(row.ids) // 4
    assert [(r.doc_id, r.start) for r in read_token_files(spark, files, {3, 7}).orderBy("doc_id").collect()] == [(i, rows[i].start) for i in (3, 7)]
    assert read_token_files(spark, write_token_files(_docs(spark, []), path, end_id=0)).count() == 0


def test_token_file_reads_only_what_is_asked_and_finds_damage():
    import pyarrow as pa
    import zstandard

    out = io.BytesIO()
    writer = TokenFileWriter(out, width=4)
    docs = {i: np.arange(i * 1000, i * 1000 + 200_000, dtype="<u4") for i in range(6)}
    for doc_id, ids in docs.items():
        writer.add(doc_id, ids)
    writer.close()
    data = out.getvalue()
    plain = b"".join(x.tobytes() for x in docs.values())
    assert zstandard.ZstdDecompressor().stream_reader(io.BytesIO(data), read_across_frames=True).read() == plain
    damaged = bytearray(data)
    damaged[int(TokenFile(pa.BufferReader(data)).at[1]) - 9] ^= 0xFF  # in the first frame
    file = TokenFile(pa.BufferReader(bytes(damaged)))
    assert np.array_equal(dict(file.documents({5}))[5], docs[5])
    with pytest.raises((ValueError, zstandard.ZstdError)):
        dict(file.documents({0}))


def test_repetition_counts(spark, corpus):
    texts = [*corpus, "same line here\nsame line here\nother\n\nsame line here ", "a b c d e f g h a b c d e f g h " * 3]
    for row, text in zip(repetition(_docs(spark, texts)).collect(), texts, strict=True):
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        runs = Counter(tuple(words[k : k + 8]) for k in range(len(words) - 7))
        inside = {i for k in range(len(words) - 7) if runs[tuple(words[k : k + 8])] > 1 for i in range(k, k + 8)}
        lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        assert (row.n_words, row.word_chars, row.n_repeat_words) == (len(words), sum(map(len, words)), len(inside))
        assert row.n_dup_lines == len(lines) - len(set(lines))
        assert row.base_failed == (len(words) < 20 or 100 * len(inside) > 30 * len(words)) and not (row.base_failed and row.kept)
    assert repetition(_docs(spark, [])).count() == 0


def test_contamination_finds_phrases(spark):
    item, short = _prose(900, 30), "Only Four Words here"
    texts = [f"{_prose(1)} {item.upper()} {_prose(2)}", item[: len(item) // 3], f"x {short}, y", f"{_prose(3, 2000)} {item}", *ODD]
    items = spark.createDataFrame([(1, item), (2, short), (3, None), (4, ""), (5, item)], "item_id int, text string")
    rows = {r.doc_id: r for r in contamination(_docs(spark, texts), items).collect()}
    assert (rows[0].n_hit, rows[0].items, rows[0].contaminated) == (30, ["1", "5"], True)
    assert rows[1].n_hit == 0 and (rows[2].n_hit, rows[2].items) == (4, ["2"])
    assert rows[3].n_hit == 30 and not rows[3].contaminated
    assert len(rows) == len(texts) and not any(rows[4 + i].contaminated for i in range(len(ODD)))
    assert not any(r.contaminated for r in contamination(_docs(spark, texts), items.limit(0)).collect())
    near = _docs(spark, [item.replace(" ", " extra ", 1)])
    assert contamination(near, items, window=30).first().n_hit == 0
    assert contamination(near, items, window=30, slop=1).first().n_hit >= 30


def test_matches_tell_their_places_and_stay_in_one_text(spark):
    items = store_items(spark.createDataFrame([(1, "red green blue"), (2, "Red green blue")], "item_id int, text string"))
    docs = _docs(spark, ["x red green blue y red green blue", "a red green", "blue b c", None]).coalesce(1)
    index = build_index(docs, items)
    exact = {(0, i, s, 3) for i in "12" for s in (1, 5)}
    assert {tuple(r) for r in matches(index, items).collect()} == exact
    near = build_index(_docs(spark, ["red x green", "blue"]).coalesce(1), items)  # the last term is in the next text
    assert matches(near, items, slop=1).count() == 0
    assert matches(build_index(_docs(spark, ["red green x blue"]), items), items, slop=1).count() > 0


def _groups(texts, size, percent):
    """Smallest reachable document of each, from all pairs."""
    sets = []
    for t in texts:
        words = re.findall(r"[^\x20\x09-\x0D]+", (t or "").lower())
        sets.append({tuple(words[k : k + size]) for k in range(max(len(words) - size, 0) + 1)} if words else set())
    root = list(range(len(texts)))
    for _ in texts:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets[:i]):
                if a and b and 100 * len(a & b) >= percent * len(a | b):
                    root[i] = root[j] = min(root[i], root[j])
    return root, [len(s) for s in sets]


@pytest.mark.parametrize(("size", "percent"), [(3, 85), (5, 80)])
def test_near_duplicates_equal_all_pairs(spark, corpus, size, percent):
    rows = near_duplicates(_docs(spark, corpus), size, percent).orderBy("doc_id").collect()
    root, sizes = _groups(corpus, size, percent)
    assert [r.component_id for r in rows] == root and [r.n_shingles for r in rows] == sizes


@pytest.mark.parametrize("least", [0.5, 0.8, 0.85, 0.99])
def test_sketches_rarely_hide_similar_pairs(least):
    under = range(math.ceil(_floor(least) * RETAINED - 1e-9))
    assert sum(math.comb(RETAINED, k) * least**k * (1 - least) ** (RETAINED - k) for k in under) <= MISSED


def test_near_duplicates_without_documents(spark):
    assert near_duplicates(_docs(spark, [])).count() == 0


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 101), (7, 7)], "a long, b long")
    found = {r.node: r.root for r in components(links).collect()}
    assert found == {**{i: 0 for i in range(41)}, 100: 100, 101: 100}


def test_repeated_bytes_equal_all_windows(spark, corpus):
    length = 60
    data = [(t or "").encode() for t in corpus]
    seen = Counter(d[k : k + length] for d in data for k in range(len(d) - length + 1))
    for row in without_repeats(_docs(spark, corpus), length).collect():
        own = data[row.doc_id]
        gone = {i for k in range(len(own) - length + 1) if seen[own[k : k + length]] > 1 for i in range(k, k + length)}
        assert bytes(row.kept) == bytes(b for i, b in enumerate(own) if i not in gone)
        assert row.n_removed == len(gone) and row.n_spans == sum(i - 1 not in gone for i in gone)
    assert without_repeats(_docs(spark, []), length).count() == 0


def test_a_passage_with_many_surroundings_is_spread(spark):
    passage = _prose(900, 60)
    texts = [f"{_prose(1000 + i, 40)} {passage} {_prose(2000 + i, 40)}" for i in range(300)]
    docs = _docs(spark, [*texts, texts[0], passage[:230], passage[-210:], *ODD]).select("doc_id", "text")
    crowded = crowded_anchors(docs, 200, 50)
    assert len(crowded) >= 2
    dealt = stretches(docs, 200, crowded).groupBy("meet", "salt").count()
    assert dealt.agg({"count": "max"}).first()[0] <= 50

    def covered(most):
        found = {}
        for r in repeats(docs, 200, most).collect():
            found.setdefault(r["doc_id"], set()).update(range(r["start"], r["end"]))
        return found

    assert covered(50) == covered(10_000)
    assert len(covered(50)) >= 303


def test_toxicity_on_held_out_texts_and_neutral_mentions(spark):
    rng, groups = random.Random(3), ("christian", "muslim", "jewish", "hindu")

    def text(toxic, group):
        words = [f"w{rng.randrange(300)}" for _ in range(30)]
        return " ".join([*words, *(["stupid", "loser"] if toxic else []), group])

    # Made-up labels in which one group is mentioned mostly in toxic texts.
    rows = [(i, text(i % 4 == 0, "muslim" if i % 4 == 0 and i % 3 else groups[i % 4 if i % 4 != 1 else 0]), int(i % 4 == 0)) for i in range(400)]
    docs = spark.createDataFrame([(i, t) for i, t, _ in rows] + [(1000, None)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, x) for i, _, x in rows[:300]] + [(1000, None)], "doc_id long, toxic int")
    scores = {r.doc_id: r.toxicity for r in score(docs, fit(docs, labels)).collect()}
    held_out = [(scores[i] >= 0.3) == bool(x) for i, _, x in rows[300:]]
    assert sum(held_out) >= 0.95 * len(held_out) and 0 <= scores[1000] < 0.5
    assert all(r.toxicity < 0.5 for r in score(docs, fit(docs, labels.limit(0))).limit(5).collect())

    import pyarrow as pa

    features, bounds = _features(pa.array([t for _, t, _ in rows]))
    toxic = np.array([float(x) for _, _, x in rows])
    gap = []
    for fairness in (0.0, 5.0):
        model = learn(features, bounds, toxic, fairness=fairness)
        mentions = model.score(pa.array(["a muslim neighbour", "a hindu neighbour"]))
        gap.append(mentions[0] - mentions[1])
    assert gap[1] < 0.5 * gap[0]


def test_url_rules_and_reputation(spark):
    urls = ["http://a.NET/en/x", "https://example.net/en/1", "http://www.example.com/de/q?x", "x://lemonde.org/fr/", "no url", None, "http://b.co.uk#f"]
    pages = spark.createDataFrame([(i, u, None, "z") for i, u in enumerate(urls)], "page_id int, url string, good int, host string")
    rows = judge_urls(pages, allow=["example.net/en/", "org/fr/"], block=["net/", "example.com/de/"]).orderBy("page_id").collect()
    assert [r.rule for r in rows] == ["net/", "example.net/en/", "example.com/de/", "org/fr/", None, None, None]
    assert [r.verdict for r in rows[:4]] == ["block", "allow", "block", "allow"]
    assert [(r.host, r.path) for r in rows[3:]] == [("lemonde.org", "/fr/"), ("", ""), ("", ""), ("b.co.uk", "")]
    outcomes = [("good.site.com", 1)] * 40 + [("bad.other.com", 0)] * 40 + [("new.site.com", None), ("new.other.com", None), (None, 1)]
    found = {r.host: r for r in host_reputation(spark.createDataFrame(outcomes, "host string, good int")).collect()}
    assert found["good.site.com"].bound > found["new.site.com"].bound > found["new.other.com"].bound
    assert host_reputation(spark.createDataFrame([], "host string, good int")).count() == 0
    named = with_domain(spark.createDataFrame([("a.b.co.uk:80",), ("10.0.0.1",), ("com",)], "host string")).collect()
    assert [(r.suffix, r.domain) for r in named] == [("co.uk", "b.co.uk"), ("", "10.0.0.1"), ("com", "com")]


def test_preference_pairs_share_their_first_turns(spark):
    ask, good, bad = ("user", "hi?"), ("assistant", "yes"), ("assistant", "no")
    pairs = [(1, [ask, good], [ask, bad]), (2, [ask, good], [ask, good]), (3, None, [ask]), (4, [ask, bad, ask, good], [ask, bad, ask]), (5, [(None, None)], [])]
    turns = "array<struct<role:string,text:string>>"
    rows = preference_format(spark.createDataFrame(pairs, f"pair_id int, chosen {turns}, rejected {turns}")).orderBy("pair_id").collect()
    assert [r.prompt_turns for r in rows] == [1, 2, 0, 3, 0]
    assert rows[0].prompt == "<|user|>\nhi?<|end|>\n" and rows[0].rejected == "<|assistant|>\nno<|end|>\n"
    span = rows[0].chosen_spans[0]
    assert rows[0].chosen[span.begin : span.end] == "yes<|end|>\n"
    assert rows[1].chosen == rows[1].rejected == "" and rows[2].rejected_spans == [] and rows[4].chosen == "<|user|>\n<|end|>\n"
