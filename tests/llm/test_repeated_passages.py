"""Removal of repeated passages against a direct search for repeated strings."""

import hashlib
import random

from teamscore.llm import repeated_passages as rp


def expected(texts, width):
    seen = {}
    for d, text in enumerate(texts):
        for p in range(len(text) - width + 1):
            seen.setdefault(text[p:p + width], []).append((d, p))
    gone = [bytearray(len(t)) for t in texts]
    for places in seen.values():
        if len(places) > 1:
            for d, p in places:
                gone[d][p:p + width] = b"\1" * width
    return [(len(t), sum(g), len([x for x in bytes(g).split(b"\0") if x]),
             hashlib.sha256(bytes(b for b, x in zip(t, g) if not x)).hexdigest()) for t, g in zip(texts, gone)]


def made_up_texts():
    rng = random.Random(3)
    word = lambda: "".join(rng.choice("abcdeéü") for _ in range(rng.randint(1, 8)))
    text = lambda n: " ".join(word() for _ in range(n))
    a, b, c = text(400), text(80), text(60)
    near = a[:500] + "XX" + a[502:1200] + "Y" + a[1200:]
    return [a, a, near, text(50) + b + text(70), b + text(3), text(90) + b[:250], text(20) + b[120:] + text(9), c + text(5) + c,
            "x" * 900, "ab" * 300, "x" * 199, "", None, "short", text(3000), a[100:310], a[300:499], near + b]


def test_same_as_direct_search(spark):
    texts = made_up_texts()
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in enumerate(texts)],
                                 "doc_id long, text string, key string, start int").repartition(3)
    rows = {r.doc_id: r for r in rp.digest(rp.remove_repeats(docs)).collect()}
    want = expected([(t or "").encode() for t in texts], 200)
    got = [(r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256) for _, r in sorted(rows.items())]
    assert got == want


def test_long_documents_are_read_in_overlapping_parts(spark, monkeypatch):
    texts = made_up_texts()
    monkeypatch.setattr(rp, "LONGEST", 700)
    import pyarrow as pa
    each = [pa.record_batch([pa.array([i], pa.int64()), pa.array([t], pa.string())], ["key", "text"]) for i, t in enumerate(texts)]
    count = [0] * len(texts)
    for out in rp._find_runs(iter(each), 200, 64):
        for key, n in zip(out["key"].to_pylist(), out["n"].to_pylist()):
            count[key] += n
    assert count == [max(0, len((t or "").encode()) - 199) for t in texts]


def test_repeated_and_null_rows(spark):
    text = " ".join(f"word{i}" for i in range(60))
    docs = spark.createDataFrame([(1, text), (1, text), (None, text + "!"), (2, None)], "doc_id long, text string")
    rows = rp.remove_repeats(docs).collect()
    assert sorted(len(r.kept) for r in rows) == [0, 0, 0, 1]
    assert rp.remove_repeats(docs.limit(0)).collect() == []


def test_columns_named_like_results_are_replaced(spark):
    text = " ".join(f"word{i}" for i in range(60))
    docs = spark.createDataFrame([(1, "x", text, 5, "en"), (2, "y", text + "!", 6, "de")], "doc_id long, kept string, text string, removed int, lang string")
    rows = {r.doc_id: r for r in rp.remove_repeats(docs).collect()}
    assert (rows[1].kept, rows[2].kept, rows[1].lang, len(rows[2].removed)) == (b"", b"!", "en", 1)
