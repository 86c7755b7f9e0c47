"""Text scores: counts and base against a plain calculation, and what context adds on held-out texts."""

import math
import os
import random
import re
import subprocess
import sys
import zlib
from collections import Counter

import numpy as np
import pytest

from teamscore.llm import text_likelihood
from teamscore.llm.attention_model import CLASSES, STEP, Attention, windows

RANKS = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
SCHEMA = "doc_id long, text string, score double, chunk string"


def plain_words(text):
    return [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in re.findall(r"[^\x20\x09-\x0D]+", text or "")]


@pytest.fixture(scope="module")
def texts():
    """Made up for the test: each word fixes the next one, so context helps."""
    rng, names = random.Random(3), "the river green house walks under seven bright stones today".split()
    rows = {}
    for i in range(300):
        at, words = rng.randrange(10), []
        for _ in range(60):
            words.append(names[at])
            at = (at + 1) % 10 if rng.random() < 0.9 else rng.randrange(10)
        rows[i] = " ".join(words)
    return rows | {300: None, 301: "", 302: " \n\t", 303: "Never-seen ÄÖ WORDS 😀", 304: "river " * 20_000, 305: rows[0]}


def test_counts_and_base_equal_a_plain_calculation(spark, texts):
    docs = spark.createDataFrame([(i, t, 0.0, "x") for i, t in texts.items()], SCHEMA).repartition(3)
    rows = {r.doc_id: r for r in text_likelihood.score_texts(docs, RANKS).collect()}
    held = {i: zlib.crc32(str(i).encode()) % 10 == 0 for i in texts}
    count = Counter()
    for i, text in texts.items():
        if not held[i]:
            count.update([*plain_words(text), None])  # None is the end
    total = sum(count.values())
    assert rows.keys() == texts.keys()
    for i, text in texts.items():
        tokens = [*plain_words(text), None]
        base = sum(math.log10((count[t] + 0.1) / (total + 0.1 * (len(count) + 1))) for t in tokens)
        r = rows[i]
        assert (r.held_out, r.n_tokens, r.n_known, r.train_tokens) == (held[i], len(tokens), sum(count[t] > 0 for t in tokens), total)
        assert r.base_score == pytest.approx(base) and math.isfinite(r.score)
    told = [i for i in range(300) if held[i]]
    assert sum(rows[i].score > rows[i].base_score for i in told) >= 0.95 * len(told)


def test_context_is_learned_from_documents_outside_the_first_sample(spark):
    """Made up for the test: a second language whose documents the first weights never see."""
    rng, names = random.Random(4), {"a": "the river green house walks under".split(), "b": "seven bright stones today sleep well".split()}
    rows = []
    for i in range(400):
        words, at = names["b" if i >= 20 else "a"], rng.randrange(6)
        rows.append((i, " ".join(words[(at + k) % 6] for k in range(60)), 0.0, "x"))
    docs = spark.createDataFrame(rows, SCHEMA)
    scored = text_likelihood.score_texts(docs, RANKS, sample=0).where("held_out and doc_id >= 20").collect()
    assert len(scored) > 20
    for r in scored:  # each of the 59 words after the first is one of 6 by itself, but certain after the one before it
        assert (r.score - r.base_score) * math.log(10) / 59 > 1.5


def test_the_first_id_of_each_word_does_not_depend_on_its_neighbours():
    words = ["river", "ÄÖ", "\xa0", "\xa0x", "x\xa0", "\u2028\x85", "'s", "12", "<|endoftext|>", "😀"]  # odd spaces are letters here
    encode = text_likelihood._subwords(RANKS)
    bounds = lambda parts: np.cumsum([0, *[len(p.encode()) for p in parts]])

    def of(parts):
        ids, counts = encode(np.frombuffer("".join(parts).encode(), np.uint8), bounds(parts)[:-1], bounds(parts)[1:])
        assert len(counts) == len(parts) and counts.min() > 0 and counts.sum() == len(ids)
        return [x.tolist() for x in np.split(ids, np.cumsum(counts)[:-1])]

    alone = {w: of([w])[0] for w in words}
    subword = {rank: part for part, rank in text_likelihood._ranks(RANKS).items()}
    assert all(b"".join(subword[i] for i in ids) == b" " + w.encode() for w, ids in alone.items())
    for parts in (words, words[::-1], words[::2] + words[1::2]):
        assert of(parts) == [alone[w] for w in parts]


def test_all_subwords_of_a_word_are_predicted(spark):
    """Made up for the test: words that begin alike, and of which only one way to go on was ever seen."""
    encode = text_likelihood._subwords(RANKS)
    ids = lambda word: encode(np.frombuffer(word.encode(), np.uint8), np.array([0]), np.array([len(word)]))[0].tolist()
    usual, odd = "thonshble", "thonshqqj"
    assert ids(usual)[0] == ids(odd)[0] and len(ids(usual)) > 2
    held = [i for i in range(400) if zlib.crc32(str(i).encode()) % 10 == 0][:2]
    rows = [(i, " ".join([odd if i == held[0] else usual + "ble" if i == held[1] else usual] * 40), 0.0, "x") for i in range(400)]
    scored = {r.doc_id: r for r in text_likelihood.score_texts(spark.createDataFrame(rows, SCHEMA), RANKS).where("held_out").collect()}
    a, b = (scored[i] for i in held)
    assert a.base_score == pytest.approx(b.base_score) and a.n_known == b.n_known == 1  # words alone do not tell them apart
    assert b.score > a.score + 40


def test_an_empty_table_gives_none(spark):
    assert text_likelihood.score_texts(spark.createDataFrame([], SCHEMA), RANKS).count() == 0


def test_each_token_is_predicted_once_and_chances_add_up_to_one():
    rng = np.random.default_rng(5)
    tokens, offsets = rng.integers(0, 50, 400), np.array([0, 1, 1, STEP, 400])
    model = Attention(500).fit(tokens, offsets, steps=30)
    last = np.zeros(CLASSES)
    for c in np.unique(model.of[:51]):
        changed = tokens.copy()
        changed[-1] = np.flatnonzero(model.of[:51] == c)[0]
        ratio = model.log_ratios(changed, offsets)
        assert len(ratio) == 400
        last[c] = np.exp(ratio[-1] + model.share[c])
    assert 0 < last.sum() <= 1.001
    whole, parts = model.log_ratios(tokens, offsets), model.log_ratios(tokens, offsets, batch=1)
    assert np.allclose(whole, parts, atol=1e-4)


def test_weights_follow_the_slope_of_the_loss():
    rng = np.random.default_rng(6)
    tokens, offsets = np.cumsum(rng.integers(1, 3, 700)) % 50, np.array([0, 1, 1, STEP, 700])
    model = Attention(500).fit(tokens, offsets, steps=30)
    inputs, ahead = windows(model.of[tokens], offsets, CLASSES)
    slope, low = model._slope(inputs, ahead.ravel(), model.group[model.of[tokens]]), 0
    start = model.weights.astype(np.float64)
    for name, part in model.w.items():
        way = np.zeros(len(slope))
        way[low:low + part.size] = slope[low:low + part.size]
        size, low = np.linalg.norm(way), low + part.size
        loss = []
        for step in (0.01, -0.01):
            model.weights = (start + step * way / size).astype(np.float32)
            loss.append(-model.log_ratios(tokens, offsets).astype(np.float64).mean())
        assert (loss[0] - loss[1]) / 0.02 == pytest.approx(size, rel=0.05, abs=1e-4), name


def test_fitting_and_scoring_take_one_thread():
    """Products split among threads that mostly wait would take more CPU time than has passed."""
    code = """
import time, numpy as np
from teamscore.llm.attention_model import Attention
tokens, offsets = np.random.default_rng(7).integers(0, 400, 200_000), np.arange(0, 200_001, 1000)
model = Attention(500).fit(tokens, offsets, steps=1)
model.go_on(tokens, offsets)  # until threads of the setup have come to rest
wall, cpu = time.perf_counter(), time.process_time()
model.go_on(tokens, offsets)
model.log_ratios(tokens, offsets)
print((time.process_time() - cpu) / (time.perf_counter() - wall))
"""
    several = os.environ | {"OMP_NUM_THREADS": "2", "OPENBLAS_NUM_THREADS": "2", "PYTHONPATH": os.pathsep.join(sys.path)}
    done = subprocess.run([sys.executable, "-c", code], env=several, capture_output=True, text=True, check=True)
    assert float(done.stdout) < 1.1
