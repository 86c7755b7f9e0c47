"""Distances between sources against SQL that compares every term of every pair."""

import random
from collections import Counter
from pathlib import Path

import duckdb
import pytest

from teamscore.llm import source_divergence as sd

SQL = Path(sd.__file__).with_suffix(".sql").read_text()
COLUMNS = "doc_id long, text string, lang string, source string, term string, items int"


def check(spark, docs):
    documents = docs.select("text", "lang", "source").toArrow()
    con = duckdb.connect()
    con.register("documents", documents)
    want = Counter(con.execute(SQL).fetchall())
    got = Counter(tuple(r) for r in sd.audit_sources(docs).select("lang", "source", "part", "item", "value", "rank").collect())
    assert got == want, (list((got - want))[:5], list((want - got))[:5])
    return got


def test_same_as_comparing_every_term(spark):
    rng = random.Random(2)
    terms = ["Ab", "ab", "é", "É", "straße", "x", "łódź", "don't", "a1b", *(f"t{chr(97 + i)}{chr(97 + i // 26)}" for i in range(90))]
    rows = [(i, " ".join(rng.choice(terms[:rng.randint(2, 99)]) for _ in range(rng.randint(0, 60))), rng.choice(["en", "de", None, ""]),
             rng.choice(["a", "b", "c", "C", None, "ü"]), "t", 1) for i in range(150)]
    rows += [(900, None, "fr", None, None, None), (901, "one two three", "fr", "z", None, None), (902, "\n", "pl", "only", None, None)]
    got = check(spark, spark.createDataFrame(rows + rows[:9], COLUMNS).repartition(3))
    assert ("fr", "", "pair", "z", 0, 1) in got


def test_archive(spark, data_dir):
    check(spark, spark.read.parquet(str(data_dir / "sf0.001" / "documents.parquet")))


def test_large_counts_stay_exact(spark):
    big = spark.createDataFrame([(10**15, 3 * 10**15 + 7)], "count long, total long")
    from pyspark.sql import functions as F
    assert big.select(sd._share(F.col("count"), F.col("total"))).first()[0] == 1 + (10**15 + 1) * 10**9 // (3 * 10**15 + 7)


@pytest.mark.parametrize("rows", [[], [(1, "a", None, None, None, None)]])
def test_nothing_to_compare(spark, rows):
    assert sd.audit_sources(spark.createDataFrame(rows, COLUMNS)).collect() == []
