"""Removal of repeated word windows against a direct search for them."""

import hashlib
import random
import re

import numpy as np
import pytest

from teamscore.llm import reference_factors as rf

COLUMNS = "doc_id long, text string, kept string, key long, start int"


def expected(texts, width):
    split = [re.findall(r"[^\x20\x09-\x0D]+", t or "") for t in texts]
    seen = {}
    for d, w in enumerate(split):
        for p in range(len(w) - width + 1):
            seen.setdefault(tuple(w[p:p + width]), []).append((d, p))
    gone = [set() for _ in texts]
    for places in seen.values():
        if len(places) > 1:
            for d, p in places:
                gone[d].update(range(p, p + width))
    return [(len(w), len(g), hashlib.sha256(" ".join(x for i, x in enumerate(w) if i not in g).encode()).hexdigest())
            for w, g in zip(split, gone)]


def made_up_texts():
    rng = random.Random(5)
    text = lambda n, gap=" ": gap.join("".join(rng.choice("abcdeéü") for _ in range(rng.randint(1, 4))) for _ in range(n))
    a, b = text(300), text(80)
    words = a.split()
    near = " ".join(words[:100] + ["XX"] + words[101:140] + ["Y"] + words[140:])
    return [a, a, near, text(50) + " " + b + "\n" + text(70), b.replace(" ", "\t\n") + "  " + text(3), text(9) + " " + " ".join(b.split()[5:45]),
            " ".join(b.split()[20:]) + " ", "x " * 90, "a b " * 40, text(34), "", None, "\n \t", "short", text(900, "\r\n"), "a b " * 30,
            " ".join(words[200:235]), " ".join(words[10:44]), near + " " + b]


@pytest.mark.parametrize("width,lead", [(35, 12), (35, 35), (6, 1)])
def test_same_as_direct_search(spark, width, lead):
    texts = made_up_texts()
    docs = spark.createDataFrame([(i, t, "x", 1, 2) for i, t in enumerate(texts)], COLUMNS).repartition(3)
    out = rf.remove_repeats(docs, width, lead)
    rows = sorted(rf.digest(out).collect())
    assert [tuple(r)[1:] for r in rows] == expected(texts, width)
    assert set(out.columns) == {"doc_id", "key", "start", "kept", "n_words", "removed"}


def test_spans_rebuild_the_kept_text(spark):
    texts = made_up_texts()
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").coalesce(1)
    for r in rf.remove_repeats(docs).collect():
        words = re.findall(r"[^\x20\x09-\x0D]+", texts[r.doc_id] or "")
        for a, b in reversed([tuple(x) for x in r.removed]):
            assert b - a >= rf.WIDTH and b <= len(words)
            del words[a:b]
        assert r.kept == " ".join(words)


def test_very_long_documents_are_read_in_overlapping_parts(monkeypatch):
    import pyarrow as pa

    texts = made_up_texts()
    batch = pa.record_batch([pa.array(range(len(texts))), pa.array(texts)], ["key", "text"])
    monkeypatch.setattr(rf, "PART", 61)
    monkeypatch.setattr(rf, "BLOCK_BYTES", 100)
    found = {}
    for out in rf._find_blocks(iter([batch]), 35, 12):
        for key, start, n in zip(*(out[x].to_pylist() for x in ("key", "start", "n"))):
            found.setdefault(key, []).extend(range(start, start + n))
    counts = [len(re.findall(r"[^\x20\x09-\x0D]+", t or "")) for t in texts]
    assert {k: sorted(v) for k, v in found.items()} == {i: list(range(c - 34)) for i, c in enumerate(counts) if c > 34}
    assert np.unique(rf.sequence_names(np.arange(100, dtype=np.uint64), 35)).size == 66


def test_repeated_rows_and_empty_tables(spark):
    text = " ".join(f"word{i}" for i in range(60))
    docs = spark.createDataFrame([(1, text), (1, text), (None, text + " more"), (2, None)], "doc_id long, text string")
    assert sorted(r.kept for r in rf.remove_repeats(docs).collect()) == ["", "", "", "more"]
    assert rf.remove_repeats(docs.limit(0)).collect() == []
