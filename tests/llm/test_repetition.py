"""What documents and conversations share, against plain restatements. All texts are made up."""

import random
import re
from collections import Counter, defaultdict
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pytest

from lotline.llm import phrases, prefixes, repeats, sketch
from lotline.llm.tables import ship_package, small_batches


@pytest.fixture(scope="module", autouse=True)
def shipped(spark):
    ship_package(spark)


def ids(doc_id):
    return repeats.NO_ID if doc_id is None else doc_id


def plain_repeats(rows, size=13):
    split = [re.findall(r"[^\x20\x09-\x0D]+", text or "") for _, text in rows]
    first = {}
    for (doc_id, _), words in zip(rows, split):
        for k in range(len(words) - size + 1):
            window = tuple(words[k:k + size])
            first[window] = min(first.get(window, repeats.NO_ID), ids(doc_id))
    out = []
    for (doc_id, _), words in zip(rows, split):
        gone = {k + j for k in range(len(words) - size + 1) if first[tuple(words[k:k + size])] < ids(doc_id) for j in range(size)}
        out.append((doc_id, len(words), len(gone), " ".join(w for k, w in enumerate(words) if k not in gone)))
    return sorted(out, key=str)


def test_repeated_passages_stay_where_they_occur_first(spark):
    rng = random.Random(1)
    vocabulary = ["É", "日本", "x y", "a-very-long-word-of-more-than-sixteen-bytes"] + [f"w{k}" for k in range(300)]
    shared = [" ".join(rng.choices(vocabulary, k=k)) for k in (12, 13, 20, 50)]

    def text():
        parts = [rng.choice(shared) if rng.random() < 0.4 else " ".join(rng.choices(vocabulary, k=rng.randint(1, 30)))
                 for _ in range(rng.randint(0, 6))]
        return rng.choice([" ", "\n", " \t "]).join(parts)

    rows = [(k, text()) for k in range(150)]
    rows += [(None, shared[2]), (None, shared[2]), (201, None), (202, " "), (203, shared[1]), (203, shared[1]), (-5, f" {shared[3]} "),
             (204, "same " * 40), (205, "same " * 20), (206, " ".join(f"long{k}" for k in range(30_000)))]
    docs = spark.createDataFrame([(*r, "x", 1) for r in rows], "doc_id long, text string, batch string, digest int").repartition(3)
    found = repeats.without_repeats(docs)
    assert sorted(map(tuple, found.collect()), key=str) == plain_repeats(rows)
    assert repeats.without_repeats(docs.limit(0)).count() == 0


def plain_collocations(rows, least, most, cover=50):
    f, n, out = Counter(), Counter(), defaultdict(list)
    for lang, text in rows:
        lang = lang or "und"
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall(r"[^\x20\x09]+", piece)
            n[lang] += len(words)
            f.update((lang, tuple(words[k:k + size])) for size in (1, 2, 3) for k in range(len(words) - size + 1))
    around = defaultdict(int)
    for (lang, p), a in f.items():
        if len(p) == 3 and a >= least:
            for part in (p[:2], p[1:]):
                around[lang, part] = max(around[lang, part], a)
    for (lang, p), a in f.items():
        if len(p) > 1 and a >= least and not 100 * around[lang, p] >= cover * a:
            score, k = min((10**6 * a * a // (f[lang, p[:k]] * f[lang, p[k:]]), k) for k in range(1, len(p)))
            out[lang].append((-score, -a, " ".join(p).encode(), f[lang, p[:k]], f[lang, p[k:]]))
    return sorted((lang, rank + 1, phrase.decode(), -a, left, right, n[lang], -score)
                  for lang in out for rank, (score, a, phrase, left, right) in enumerate(sorted(out[lang])[:most]))


@pytest.mark.parametrize("most", [2000, 7])
def test_collocations_by_chunks_equal_those_of_whole_texts(spark, most):
    rng = random.Random(1)
    vocabulary = ["The", "of", "and", "É", "日本"] + [f"w{k}" for k in range(30)]
    joins = [" ", " ", " ", ". ", "\t", "\n", ", ", "  ", "\x0b"]

    def text():
        words = rng.choices(vocabulary, [9, 7, 5, 2, 2] + [1] * 30, k=rng.choice([0, 1, 2, 5, 60, 200]))
        return "".join(w + rng.choice(joins) for w in words)

    rows = [(rng.choice(["en", "de", None]), text()) for _ in range(150)]
    rows += [rows[5]] * 20 + [("en", None), ("en", ""), ("en", "..."), ("fr", "x"), ("fr", "a b " * 20_000)]
    docs = spark.createDataFrame([(*r, "x", 1) for r in rows], "lang string, text string, phrase string, n int").repartition(3)
    assert sorted(map(tuple, phrases.collocations(docs, most=most).collect())) == plain_collocations(rows, 10, most)


def test_collocations_of_nothing(spark):
    assert phrases.collocations(spark.createDataFrame([], "lang string, text string")).count() == 0


def test_marks_are_sent_compressed():
    marks = np.zeros((sketch.ROWS, 1 << 17), np.uint8)
    marks[:, ::1000] = 5
    sent = sketch.compressed(marks)
    assert len(sent) < marks.nbytes / 20
    assert np.array_equal(sketch.restored(sent, 20), marks)


def test_sketch_loses_no_frequent_key(spark):
    rng = np.random.default_rng(1)
    keys = rng.integers(0, 1 << 62, 3000, np.uint64)
    times = rng.integers(1, 6, 3000)
    drawn = np.repeat(keys, times)
    parts = [b for part in np.array_split(rng.permutation(drawn), 4) for b in sketch.pieces(part, None, 20)]
    weighted = list(sketch.pieces(keys, times, 20))
    for batches in (parts, weighted):
        rows = [tuple(c[0].as_py() for c in b.columns) for b in batches]
        marks = sketch.frequent(spark.createDataFrame(rows, sketch.PIECES), 20, 4)
        may = sketch.may_be_frequent(keys, marks, 20)
        assert may[times >= 4].all() and may[times < 4].mean() < 0.02


def plain_trie(conversations):
    members, children, leaves, tokens = defaultdict(list), Counter(), Counter(), Counter()
    for conv, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv)
    for node in sorted(members, key=len, reverse=True):
        leaves[node] += not children[node]
        if node:
            tokens[node] += (len(members[node]) - 1) * len(node[-1][1].encode())
            children[node[:-1]] += 1
            leaves[node[:-1]] += leaves[node]
            tokens[node[:-1]] += tokens[node]
    out = []
    for node, ids in members.items():
        ends = ",".join(str(c) for c in sorted(ids) if len(conversations[c]) == len(node))
        out.append((min(ids), len(node), min(members[node[:-1]]) if node else None, len(ids), children[node], leaves[node],
                    tokens[node], sha256(ends.encode()).hexdigest()))
    return sorted(out, key=str)


@pytest.mark.parametrize("shards", [1000, 5])
def test_prefix_trie(spark, shards):
    rng = random.Random(2)
    rows = [(c, t, rng.choice(["user", None, "é"]), rng.choice(["a", "b", "日本", None]))
            for c in range(60) for t in range(1, rng.randint(2, 12))]
    rows += [(7, None, "user", "first"), (7, 3, "user", "a"), (300, 0, "user", "q" * 50)]
    rows += [(400 + k, t, "user", "the same") for k in range(60) for t in range(4)] + [(500, t, "user", "long") for t in range(900)]
    bare = [(600, None, None, None), (601, None, None, None)]
    conversations = {c: [] for c, *_ in bare}
    for c, _, role, text in sorted(rows, key=lambda r: (r[0], r[1] is not None, r[1] or 0, r[2] or "", r[3] or "")):
        conversations.setdefault(c, []).append((role or "", text or ""))
    turns = spark.createDataFrame([(*r, "x") for r in rows + bare + [(None, 1, "user", "nowhere")]],
                                  "conv_id long, turn long, role string, text string, node string").repartition(3)
    assert sorted(map(tuple, prefixes.prefix_trie(turns, shards).drop("node").collect()), key=str) == plain_trie(conversations)
    assert prefixes.prefix_trie(turns.limit(0), shards).count() == 0


def test_spilled_messages_come_back_in_order():
    rng = random.Random(3)
    keys = [(rng.randint(0, 50),) for _ in range(500)]
    queue = prefixes.Messages(held=10)
    for key in keys:
        queue.push(key, (1, 2, 3))
    for k in range(51):
        n = keys.count((k,))
        assert queue.take((k,)) == [n, 2 * n, 3 * n]


def test_small_batches_hold_few_rows(spark):
    def sizes(batches):
        for b in batches:
            yield pa.record_batch({"n": pa.array([b.num_rows], pa.int64())})

    def largest():
        return max(r.n for r in spark.range(0, 3000, 1, 1).mapInArrow(sizes, "n long").collect())

    before = largest()
    with small_batches(spark):
        assert largest() == 1000
    assert largest() == before
