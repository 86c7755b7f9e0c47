"""Groups of near duplicates against a direct comparison of all pairs."""

import random
from collections import Counter

import numpy as np
import pyarrow as pa

from teamscore.llm import near_duplicates as nd
from teamscore.llm.flat import blocks


def made_up_texts():
    rng = random.Random(5)
    word = lambda: "".join(rng.choice("abcdefgh") for _ in range(5))
    base = [word() for _ in range(120)]
    texts = [" ".join(base)] * 3
    for edits in [1, 1, 2, 2, 3, 4, 6, 9, 12, 20] * 4:
        copy = list(base)
        for _ in range(edits):
            copy[rng.randrange(len(copy))] = word()
        texts.append(" ".join(copy))
    texts += [" ".join(word() for _ in range(80)) for _ in range(20)]
    return texts + ["", None, " \n", "one two", "One  TWO", "one two three", "x " * 3000, "x " * 2990]


def shingles(text):
    w = (text or "").lower().split()
    return Counter(tuple(w[i:i + 5]) for i in range(max(len(w) - 4, 1))) if w else Counter()


def expected(texts):
    sets = [shingles(t) for t in texts]
    parent = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j in range(i):
            b = sets[j]
            if a and b and sum((a & b).values()) >= 0.8 * sum((a | b).values()):
                low, high = sorted((parent[i], parent[j]))
                parent = [low if p == high else p for p in parent]
    return parent


def test_same_groups_as_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(nd, "inverse_frequencies", lambda docs: np.ones(1 << nd.SLOT_BITS, np.float32))
    monkeypatch.setattr(nd, "SLAB", 10)
    texts = made_up_texts()
    docs = spark.createDataFrame([(i, t, "a", 1) for i, t in enumerate(texts)], "doc_id long, text string, id string, band int").repartition(4)
    rows = sorted(nd.near_duplicates(docs).collect())
    assert [r.component_id for r in rows] == expected(texts)
    assert all(r.kept == (r.doc_id == r.component_id) for r in rows)


def test_near_copies_in_a_group_of_a_third_of_all_rows(spark):
    rng = random.Random(8)
    word = lambda: "".join(rng.choice("abcdefgh") for _ in range(6))
    base, texts = [word() for _ in range(200)], []
    for _ in range(200):
        copy = list(base)
        for at in (30, 100, 170):  # three changed words: 0.86 of the shingles stay
            copy[at + rng.randrange(-9, 10)] = word()
        texts.append(" ".join(copy))
    texts[0] = " ".join(base)
    texts += [" ".join(word() for _ in range(200)) for _ in range(400)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(4)
    rows = sorted(nd.near_duplicates(docs).collect())
    assert [r.component_id for r in rows] == [0] * 200 + list(range(200, 600))


def test_similarity_of_weighted_sets():
    data = pa.array(["a b c d e f g", "a b c d e f h a b c d e", "a b c d e a b c d e"])
    idf = np.linspace(1, 3, 1 << nd.SLOT_BITS).astype(np.float32)
    _, _, flat, offsets = next(blocks(data))
    document, shingle, count = nd.shingle_counts(flat, offsets)
    sets = [(shingle[document == i], count[document == i]) for i in range(3)]
    weights = [{s: c * float(idf[nd._slot(np.array([s]))[0]]) for s, c in zip(*x)} for x in sets]
    got = nd.similarities(sets, np.arange(3), np.arange(3), idf)
    for i, a in enumerate(weights):
        for j, b in enumerate(weights[:i]):
            keys = a.keys() | b.keys()
            want = sum(min(a.get(k, 0), b.get(k, 0)) for k in keys) / sum(max(a.get(k, 0), b.get(k, 0)) for k in keys)
            assert abs(got[i, j] - want) < 1e-9


def test_empty_table_and_null_ids(spark):
    docs = spark.createDataFrame([(None, "a b c d e f"), (1, "a b c d e f")], "doc_id long, text string")
    assert [tuple(r) for r in nd.near_duplicates(docs).collect()] == [(1, 1, 1, True)]
    assert nd.near_duplicates(docs.limit(0)).collect() == []
