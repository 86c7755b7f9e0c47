"""Text counts against a plain calculation, and the verdicts on outliers made up for the tests."""

import random
import re

import pytest
from pyspark.sql import functions as F

from teamscore.llm import quality_rules

COLUMNS = "doc_id long, text string, lang string, source string, m0 double, own string, row int, peers string, kept string"


def plain_counts(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    windows = {}
    for i in range(len(words) - 2):
        windows.setdefault(tuple(words[i:i + 3]), []).append(i)
    repeated = {j for places in windows.values() if len(places) > 1 for i in places for j in range(i, i + 3)}
    lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(repeated))


def made_up(rng, n):
    return " ".join("".join(rng.choice("abcdefgh") for _ in range(rng.randint(2, 8))) for _ in range(n))


def documents(spark):
    rng, rows = random.Random(6), []
    for lang, source, n in (("en", "large", 300), ("en", "small", 20), ("de", "a", 150), ("de", None, 120), ("fr", "few", 5), (None, None, 3)):
        rows += [(len(rows) + i, made_up(rng, rng.randint(80, 200)), lang, source) for i in range(n)]
    odd = [None, "", "see [1] and [2] #*", "a b c " * 40, "x\nx\n\n \ny\nx", "é😀 <b>\t$%&|>\r\nz"]
    rows += [(900 + i, text, "en", "large") for i, text in enumerate(odd)]
    rows += [(1000 + i, made_up(rng, 20) + " ##$$ <<>> %%&&" * 12 + made_up(rng, 60), lang, source)
             for i, (lang, source) in enumerate([("en", "large"), ("en", "small"), ("de", "a"), ("de", None), ("fr", "few"), (None, None)])]
    return rows, spark.createDataFrame([(*r, 0.5, "x", 1, "p", "k") for r in rows], COLUMNS).repartition(4)


def test_counts_and_verdicts(spark):
    rows, docs = documents(spark)
    out = quality_rules.judge(docs)
    assert {"m0", "own", "row", "peers", "lang", "source"} <= set(out.columns)
    found = {r.doc_id: r for r in out.collect()}
    assert found.keys() == {r[0] for r in rows}
    for doc_id, text, *_ in rows:
        r, (n, chars, symbols, lines, repeated) = found[doc_id], plain_counts(text)
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == (n, chars, symbols, lines, repeated)
        assert r.base_failed == (n < 50 or 100 * repeated > 50 * n)
        assert (r.distance is None) == r.base_failed and (r.m0, r.own, r.row) == (0.5, "x", 1)
    assert all(found[i].kept for i in range(598))
    assert all(found[1000 + i].distance > quality_rules.CUTOFF for i in range(6))  # also where language and source have few documents


def test_distances_use_the_core_of_a_group(spark):
    """The estimate of a group equals its mean and covariance over the documents nearest to it."""
    import numpy as np

    rng = np.random.default_rng(1)
    x = rng.normal(size=(500, 5)) * [2, 1, 1, 3, 1]
    rows = spark.createDataFrame([("g", *map(float, r)) for r in x], ["peers", *quality_rules.NAMES])
    r = quality_rules._with_distance(rows, quality_rules._estimates(rows)).select(*quality_rules.NAMES, "distance").collect()
    found, each = np.array([v[-1] for v in r]), np.array([v[:-1] for v in r])
    centred = each - x.mean(0)
    assert np.allclose(found, np.einsum("ij,jk,ik->i", centred, np.linalg.inv(np.cov(x.T, bias=True)), centred))


@pytest.mark.parametrize("text", [None, "word " * 3])
def test_tables_without_a_document_that_passes(spark, text):
    docs = spark.createDataFrame([(1, text, None, None)], "doc_id long, text string, lang string, source string")
    assert quality_rules.judge(docs).where(F.col("kept")).count() == 0
    assert quality_rules.judge(docs).count() == 1 and quality_rules.judge(docs.limit(0)).count() == 0
