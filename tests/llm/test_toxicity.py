"""Toxicity scores: accuracy on held-out rows, odd rows and labels that teach nothing."""

import random

import pytest

from teamscore.llm import toxicity

SCHEMA = "doc_id long, text string, label int, toxicity string"


@pytest.fixture(scope="module")
def rows():
    """Invented for the test: harmless stand-ins play the part of insults."""
    rng = random.Random(8)
    plain = [f"{a}{b}" for a in "mor lan tis vel gar pon".split() for b in "ado iren usta elbo".split()]
    insults = ["grumblefink", "snotterwort", "dribblenoz"]
    out = []
    for i in range(800):
        toxic = i % 4 == 0
        words = [rng.choice(plain) for _ in range(rng.randrange(20, 80))]
        if toxic:
            for _ in range(4):
                words.insert(rng.randrange(len(words)), "you " + rng.choice(insults) + "!")
        out.append((i, " ".join(words), int(toxic)))
    return out


@pytest.fixture(scope="module")
def docs(spark, rows):
    odd = [(900, None), (901, ""), (902, " \n"), (903, "you Grumblefink! " * 20_000), (904, rows[1][1]), (905, "😀 Ä")]
    return spark.createDataFrame([(i, t, 7, "x") for i, t, _ in rows] + [(i, t, 7, "x") for i, t in odd], SCHEMA).repartition(3)


def test_held_out_texts_are_told_apart(spark, rows, docs):
    labels = spark.createDataFrame([(i, toxic) for i, _, toxic in rows] + [(903, None), (None, 1)], "doc_id long, toxic int")
    scored = toxicity.score(docs, toxicity.train(docs, labels)).withColumn("held_out", toxicity.held_out())
    assert scored.columns == [*docs.columns, "held_out"]  # the clashing column is replaced
    found = {r.doc_id: r for r in scored.collect()}
    assert len(found) == 806 and all(0 <= r.toxicity <= 1 for r in found.values())
    told = [(found[i].toxicity >= 0.5) == bool(toxic) for i, _, toxic in rows if found[i].held_out]
    assert len(told) > 100 and sum(told) >= 0.97 * len(told)
    assert found[903].toxicity >= 0.5 and found[904].toxicity == found[1].toxicity
    assert max(found[i].toxicity for i in (900, 901, 902, 905)) < 0.5


def test_one_kind_of_label_teaches_nothing(spark, docs):
    labels = spark.createDataFrame([(i, 0) for i in range(50)], "doc_id long, toxic int")
    assert {r.toxicity for r in toxicity.score(docs, toxicity.train(docs, labels)).collect()} == {0.0}


def test_empty_tables(spark, docs):
    none = spark.createDataFrame([], "doc_id long, toxic int")
    assert toxicity.score(docs.limit(0), toxicity.train(docs.limit(0), none)).count() == 0
