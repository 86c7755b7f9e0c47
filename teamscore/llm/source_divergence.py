"""How far the vocabulary of each source lies from that of the other sources of its language.

A group is a language and source. Its terms get smoothed probabilities per billion, kept as whole
numbers so that every sum is exact and does not depend on the order of rows. Two groups are compared
by a chi-square sum over all kept terms of the language. Nearly all terms are missing from most
groups, so the sum is taken as if every term were missing from both, and corrected:

* once per group and probability for terms that one of the two has;
* by a frequent-pattern tree for terms that both have. A term's row lists the sources that have it, in
  order, with their probabilities. Terms with equal rows are inserted once, with their number; rows that begin
  alike share a path. Each node is then compared with each of its ancestors once, for all terms below it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window, functions as F

from .flat import IS_SPACE, LOWER, Hashes, blocks, mix, words
from .scratch import save

#: ASCII characters that are no letters separate terms.
NO_LETTER = np.ones_like(IS_SPACE)
NO_LETTER[[*range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = False
MIN_DOCUMENTS = 3
TOP_TERMS = 200
BILLION = 1_000_000_000

COUNTS = pa.schema([("lang", pa.string()), ("source", pa.string()), ("term", pa.string()), ("count", pa.int64()), ("documents", pa.int64())])


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Terms of each group in a block of documents, with occurrences and documents."""
    for batch in batches:
        for first, end, data, offsets in blocks(batch["text"]):
            data = LOWER[data]
            starts, ends, document = words(data, offsets, NO_LETTER)
            if not len(starts):
                continue
            rows = batch.slice(first, end - first)
            pairs = pa.StructArray.from_arrays([pc.dictionary_encode(rows[x]).indices for x in ("lang", "source")], ["a", "b"])
            codes = np.stack([pairs.field(x).to_numpy() for x in ("a", "b")], 1)
            group = np.unique(codes, axis=0, return_inverse=True)[1].ravel()
            names = Hashes(data).of(starts, ends)
            # First by document, then by group.
            _, at, n = np.unique(names ^ mix(document.astype(np.uint64) + np.uint64(1)), return_index=True, return_counts=True)
            owner = group[document[at]]
            _, one, back = np.unique(names[at] ^ mix(owner.astype(np.uint64) + np.uint64(1)), return_index=True, return_inverse=True)
            count, documents = np.zeros(len(one), np.int64), np.bincount(back, minlength=len(one))
            np.add.at(count, back, n)
            at = at[one]
            text = data.tobytes()
            terms = pa.array([text[a:b] for a, b in zip(starts[at].tolist(), ends[at].tolist())], pa.binary()).cast(pa.string())
            place = pa.array(document[at])
            yield pa.record_batch([rows["lang"].take(place), rows["source"].take(place), terms, count, documents], schema=COUNTS)


def divergence(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) * (p - q) // q


def _distinct(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The first row of each distinct combination of whole numbers, and which combination every row has."""
    code = np.zeros(len(columns[0]), np.int64)
    for column in columns:
        values, place = np.unique(column, return_inverse=True)
        first, code = np.unique(code * len(values) + place, return_index=True, return_inverse=True)[1:]
    return first, code


def _sum_by_pair(found: np.ndarray) -> np.ndarray:
    """Columns of (language, source, item, value) with the values of equal pairs added up."""
    first, code = _distinct(*found[:3])
    total = np.zeros(len(first), np.int64)
    np.add.at(total, code, found[3])
    return np.vstack([found[:3, first], total])


def _tree_corrections(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """What terms that two sources share add to the sums of both, from one tree per batch."""
    for batch in batches:
        rows = batch["items"]
        size, items = rows.value_lengths().to_numpy(), rows.flatten()
        begin = np.cumsum(size) - size
        sources = pc.dictionary_encode(items.field("source"))
        item = np.stack([sources.indices.to_numpy(), *(items.field(x).to_numpy() for x in ("p", "missing"))], 1).astype(np.int64)
        langs = pc.dictionary_encode(batch["lang"])
        # The roots, one per language, come first; nodes are numbered in the order of their depth.
        lang = np.arange(len(langs.dictionary))
        parent, node = np.full(len(lang), -1), langs.indices.to_numpy().astype(np.int64)
        value = np.zeros((len(lang), 3), np.int64)
        terms = batch["terms"].to_numpy()
        sums = np.zeros((4, 0), np.int64)
        for depth in range(int(size.max(initial=0))):
            rest = np.flatnonzero(size > depth)
            key = np.column_stack([node[rest], item[begin[rest] + depth]])
            first, back = _distinct(*key[:, :3].T)
            new, times = key[first], np.zeros(len(first), np.int64)
            np.add.at(times, back, terms[rest])
            node[rest] = len(parent) + back
            parent, value, lang = np.append(parent, new[:, 0]), np.concatenate([value, new[:, 1:]]), np.append(lang, lang[new[:, 0]])
            source, p, p0 = new[:, 1:].T
            above, found = new[:, 0], [sums]
            for _ in range(depth):
                other, q, q0 = value[above].T
                for a, b, x, x0, y, y0 in ((source, other, p, p0, q, q0), (other, source, q, q0, p, p0)):
                    more = divergence(x, y) - divergence(x, y0) - divergence(x0, y) + divergence(x0, y0)
                    found.append(np.stack([lang[above], a, b, times * more]))
                above = parent[above]
            sums = _sum_by_pair(np.concatenate(found, 1))
        yield pa.record_batch([langs.dictionary.take(pa.array(sums[0])), *(sources.dictionary.take(pa.array(x)) for x in sums[1:3]), sums[3]],
                              ["lang", "source", "item", "more"])


def _share(count: Column, total: Column) -> Column:
    """Smoothed probability per billion, in whole numbers of any size."""
    return 1 + F.call_function("div", (count + 1).cast("decimal(28,0)") * BILLION, total.cast("decimal(38,0)"))


def _divergence(p: Column, q: Column) -> Column:
    return F.call_function("div", (p - q) * (p - q), q)


def _exact_sum(value: Column) -> Column:
    return F.sum(value.cast("decimal(38,0)"))


def audit_sources(docs: DataFrame, min_documents: int = MIN_DOCUMENTS, top: int = TOP_TERMS) -> DataFrame:
    """Distances between the sources of each language, and the terms that set a source apart.

    ``docs`` has ``text``, ``lang`` and ``source``; null counts as empty in each, and other columns are
    ignored. Terms are runs of letters, ASCII ones in lower case. A language keeps the terms that ``min_documents`` of its documents
    have. Rows of part ``pair`` give the distance of a source to every other one of its language; those of part ``term``
    the ``top`` terms that a source has more often than its language. Ranks begin at 1 in each group and part; ties go
    by the item's bytes. Repeated rows count as often as they occur. An empty table gives an empty one.
    """
    plain = docs.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("text", "lang", "source")])
    counts = save(plain.mapInArrow(_count_terms, "lang string, source string, term string, count long, documents long")
                  .groupBy("lang", "source", "term").agg(F.sum("count").alias("count"), F.sum("documents").alias("documents")), "term-counts")
    kept = counts.groupBy("lang", "term").agg(F.sum("documents").alias("documents"), F.sum("count").alias("everywhere"))
    kept = kept.where(F.col("documents") >= min_documents).drop("documents")
    terms = save(counts.drop("documents").join(kept, ["lang", "term"]), "kept-terms")

    langs = terms.select("lang", "term", "everywhere").distinct().groupBy("lang").agg(
        F.count("*").alias("terms"), F.sum("everywhere").alias("lang_count"))
    groups = (plain.select("lang", "source").distinct()
              .join(terms.groupBy("lang", "source").agg(F.sum("count").alias("group_count")), ["lang", "source"], "left")
              .join(langs, "lang", "left").fillna(0, ["terms", "lang_count", "group_count"])
              .withColumn("total", F.col("group_count") + F.col("terms"))
              .withColumn("missing", F.when(F.col("terms") > 0, _share(F.lit(0), F.col("total")))))
    groups = save(groups, "groups")
    scored = save(terms.join(groups, ["lang", "source"]).select(
        "lang", "source", "term", "missing", _share(F.col("count"), F.col("total")).alias("p"),
        _share(F.col("everywhere"), F.col("lang_count") + F.col("terms")).alias("q")), "shares")

    rows = scored.groupBy("lang", "term").agg(F.sort_array(F.collect_list(F.struct("source", "p", "missing"))).alias("items"))
    rows = rows.groupBy("lang", "items").agg(F.count("*").alias("terms"))
    both = rows.repartitionByRange("lang", "items").mapInArrow(_tree_corrections, "lang string, source string, item string, more long")

    other = groups.select("lang", F.col("source").alias("item"), F.col("missing").alias("other"))
    one = (scored.groupBy("lang", "source", "p", "missing").agg(F.count("*").alias("n"))
           .join(other, "lang").where("source != item"))
    none = lambda a, b: _divergence(F.col(a), F.col(b))
    own = one.groupBy("lang", "source", "item").agg(_exact_sum(F.col("n") * (none("p", "other") - none("missing", "other"))).alias("more"))
    theirs = one.groupBy("lang", F.col("item").alias("source"), F.col("source").alias("item")).agg(
        _exact_sum(F.col("n") * (none("other", "p") - none("other", "missing"))).alias("more"))
    more = both.select("lang", "source", "item", F.col("more").cast("decimal(38,0)")).unionByName(own).unionByName(theirs)
    more = more.groupBy("lang", "source", "item").agg(F.sum("more").alias("more"))
    pairs = (groups.join(other, "lang").where("source != item").join(more, ["lang", "source", "item"], "left")
             .select("lang", "source", F.lit("pair").alias("part"), "item", F.coalesce(
                 F.col("terms") * none("missing", "other") + F.coalesce("more", F.lit(0)), F.lit(0)).cast("long").alias("value")))

    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    apart = scored.where("p > q").select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), none("p", "q").alias("value"))
    return (pairs.withColumn("rank", F.row_number().over(order))
            .unionByName(apart.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)))
