"""Rejecting documents whose text statistics are unlike those of their peers.

Fixed rules reject very short and very repetitive texts. The rest is measured
against documents of the same language and source, or of the language or the whole
collection where these are few: the minimum covariance
determinant estimates centre and spread from the most concentrated part of a
group, so bad documents do not blur them. Documents at a large Mahalanobis distance go.
All of it is column expressions and aggregates.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, functions as F

from .scratch import save

SPACES = " \t\n\x0b\f\r"
SYMBOLS = "#*$%&|<>"
MIN_WORDS = 50
#: Groups smaller than this are judged against all documents of their language, or against all there are.
MIN_PEERS = 200
#: Share of a group that its estimate rests on.
CORE = 0.75
STEPS = 3
#: Squared distance beyond which a document is rejected. Normally distributed statistics would
#: pass it once in ten million; those of real texts have longer tails.
CUTOFF = 40.0
#: Least standard deviation of each statistic, for groups whose documents hardly differ in one.
LEAST_SPREAD = (0.3, 0.3, 0.1, 0.15, 0.15)


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with the value computed once."""
    return F.transform(F.array(value), body)[0]


def _repeated_words(words: Column) -> Column:
    """Words inside three-word windows that occur more than once in the text."""
    def windows(w: Column) -> Column:
        return F.transform(F.slice(w, 1, F.greatest(F.size(w) - 2, F.lit(0))), lambda x, i: F.struct(
            F.xxhash64(x, F.get(w, i + 1), F.get(w, i + 2)).alias("h"), i.alias("i")))

    def places(s: Column) -> Column:
        same = lambda x, i: (x["h"] == F.get(s, i + 1)["h"]) | ((i > 0) & (x["h"] == F.get(s, F.greatest(i - 1, F.lit(0)))["h"]))
        return F.sort_array(F.transform(F.filter(s, lambda x, i: F.coalesce(same(x, i), F.lit(False))), lambda x: x["i"]))

    def covered(p: Column) -> Column:
        step = F.transform(p, lambda x, i: F.least(F.lit(3), F.coalesce(F.get(p, i + 1) - x, F.lit(3))))
        return F.aggregate(step, F.lit(0).cast("long"), lambda n, x: n + x)

    return _let(_let(_let(words, lambda w: F.sort_array(windows(w))), places), covered)


def measure(docs: DataFrame) -> DataFrame:
    """``id`` columns of ``docs`` with counts over the whole text; a null text has none."""
    text = F.coalesce("text", F.lit(""))
    words = F.array_remove(F.split(F.translate(text, SPACES[1:], " " * 5), " "), "")
    lines = F.filter(F.split(text, "\n"), lambda x: F.translate(x, SPACES, "") != "")
    counted = _let(words, lambda w: F.struct(F.size(w).cast("long").alias("n"), _repeated_words(w).alias("repeated")))
    return (docs.withColumn("__words", counted)
            .withColumn("n_words", F.col("__words.n"))
            .withColumn("word_chars", F.length(F.translate(text, SPACES, "")).cast("long"))
            .withColumn("n_symbols", (F.length(text) - F.length(F.translate(text, SYMBOLS, ""))).cast("long"))
            .withColumn("n_dup_lines", _let(lines, lambda x: (F.size(x) - F.size(F.array_distinct(x))).cast("long")))
            .withColumn("n_repeat_words", F.col("__words.repeated"))
            .drop("__words", "text"))


def _statistics() -> list[Column]:
    """Statistics on scales where clean documents scatter evenly; logarithms and roots tame the rare large values."""
    n = F.greatest("n_words", F.lit(1))
    return [F.log(n), F.col("word_chars") / n, F.sqrt(F.col("n_symbols") / n), F.sqrt(F.col("n_repeat_words") / n),
            F.log1p("n_dup_lines") / F.log1p(n)]


NAMES = [f"x{i}" for i in range(len(LEAST_SPREAD))]


def _estimates(rows: DataFrame) -> DataFrame:
    """Centre and inverse Cholesky factor of each group's covariance, computed as columns."""
    size = range(len(NAMES))
    out = rows.groupBy("peers").agg(
        *[F.avg(NAMES[i]).alias(f"m{i}") for i in size],
        *[F.covar_pop(NAMES[i], NAMES[j]).alias(f"c{i}{j}") for i in size for j in range(i + 1)])
    for i in size:
        for j in range(i + 1):
            rest = F.greatest(f"c{i}{j}", F.lit(LEAST_SPREAD[i] ** 2)) if i == j else F.col(f"c{i}{j}")
            for k in range(j):
                rest = rest - F.col(f"l{i}{k}") * F.col(f"l{j}{k}")
            # The floor keeps a factor where rounding or a raised variance would leave none.
            factor = F.sqrt(F.greatest(rest, F.lit((LEAST_SPREAD[i] / 4) ** 2))) if i == j else rest / F.col(f"l{j}{j}")
            out = out.withColumn(f"l{i}{j}", factor)
    return out.drop(*[f"c{i}{j}" for i in size for j in range(i + 1)])


def _with_distance(rows: DataFrame, estimates: DataFrame) -> DataFrame:
    """Squared Mahalanobis distance of every row to its group."""
    out = rows.join(estimates, "peers", "left")
    total = F.lit(0.0)
    for i, name in enumerate(NAMES):
        value = F.col(name) - F.col(f"m{i}")
        for k in range(i):
            value = value - F.col(f"l{i}{k}") * F.col(f"z{k}")
        out = out.withColumn(f"z{i}", value / F.col(f"l{i}{i}"))
        total = total + F.col(f"z{i}") * F.col(f"z{i}")
    return out.withColumn("distance", total).select(*rows.columns, "distance")


def _peers(rows: DataFrame) -> DataFrame:
    """For each language and source, ``own``, the smallest group that is large enough to judge it by."""
    groups = rows.groupBy("own", "language").agg(F.count(F.when(~F.col("base_failed"), 1)).alias("n"))
    languages = groups.groupBy("language").agg(F.sum("n").alias("speakers"))
    peers = F.when(F.col("n") >= MIN_PEERS, F.col("own")).when(F.col("speakers") >= MIN_PEERS, F.col("language")).otherwise("")
    return groups.join(languages, "language").select("own", peers.alias("peers"))


RESULTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "distance", "kept"]


def judge(docs: DataFrame) -> DataFrame:
    """Counts, ``base_failed``, ``distance`` and ``kept`` for every document, without its text.

    ``docs`` has ``text``, ``lang`` and ``source``; its other columns stay, but for those named like a result.
    Null languages and sources are values of their own. Every document that passes the fixed rules has a distance.
    A null text has no words and fails; an empty table gives an empty one.
    """
    others = F.struct(*[F.col(f"`{c}`") for c in docs.columns if c not in ("text", *RESULTS)])
    name = lambda *columns: F.to_json(F.struct(*columns), {"ignoreNullFields": "false"})
    rows = measure(docs.select(others.alias("row"), "text", name("lang", "source").alias("own"), name("lang").alias("language")))
    rows = rows.withColumn("base_failed", (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words")))
    rows = save(rows.withColumns(dict(zip(NAMES, _statistics()))), "measures")

    # Estimates are only made of groups that judge someone; a document can belong to three of them.
    peers = save(_peers(rows), "peers")
    scored = rows.where("not base_failed").select(*NAMES, F.explode(F.array("own", "language", F.lit(""))).alias("peers"))
    scored = scored.join(save(peers.select("peers").distinct(), "judges"), "peers", "left_semi")
    centre = scored.groupBy("peers").agg(*[F.percentile_approx(x, 0.5).alias(f"m{i}") for i, x in enumerate(NAMES)])
    # The first core lies around the medians, each statistic on the scale of its least spread.
    for i in range(len(NAMES)):
        for j in range(i + 1):
            centre = centre.withColumn(f"l{i}{j}", F.lit(LEAST_SPREAD[i] if i == j else 0.0))
    estimates = save(centre, "estimates")
    for _ in range(STEPS):
        near = _with_distance(scored, estimates)
        limit = save(near.groupBy("peers").agg(F.percentile_approx("distance", CORE).alias("limit")), "limits")
        estimates = save(_estimates(near.join(limit, "peers").where("distance <= limit")), "estimates")
    out = _with_distance(rows.join(peers, "own"), estimates)
    distance = F.when(~F.col("base_failed"), F.col("distance"))
    return out.withColumns({"distance": distance, "kept": F.coalesce(distance <= CUTOFF, F.lit(False))}).select("row.*", *RESULTS)
