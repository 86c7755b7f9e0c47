"""Near-duplicate documents by weighted Jaccard similarity of word shingles.

Shingles are five words long and weigh their count in the document times their
inverse document frequency. Improved consistent weighted sampling draws, from
each weighted set, samples that two sets share with a probability equal to their
weighted Jaccard similarity. Samples are joined into bands. Documents that share
a band are compared exactly.

In a large group of near copies the common shingles weigh little, and a small edit much. So two
documents are also linked when the plain counts of their shingles are similar enough, and further bands of
plain samples find such pairs. These bands are longer: plain samples are shared by mere boilerplate too.

Document frequencies come from all documents, counted in a table of hashed slots whose size is
fixed. It therefore also fits in the tasks of a large cluster. The error that
shared slots add is the same share of the documents at every size.

Documents that share bands, directly or through others, form a cluster of candidates.
Equal texts count once there. All of a cluster's documents are compared, so no link is
lost. Large clusters are dealt to tasks in pairs of slabs, and a task compares two slabs by matrix products
over the shingles that they share. It returns one link per document instead of all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from .components import components
from .flat import LOWER, Hashes, blocks, mix, words
from .scratch import save

SHINGLE = 5
SIMILARITY = 0.8
BANDS, ROWS = 12, 3
PLAIN_BANDS, PLAIN_ROWS = 12, 5
SLOT_BITS = 18
HASH_BITS = np.uint64(48)
#: Documents of a cluster that one task compares with as many others.
SLAB = 512
COLUMNS = 2048


def shingle_counts(data: np.ndarray, offsets: np.ndarray, size: int = SHINGLE):
    """Distinct shingles of each document of a block: document, 48-bit hash, count.

    A text of fewer words than ``size`` has one shingle, all its words.
    """
    data = LOWER[data]
    starts, ends, document = words(data, offsets)
    if not len(starts):
        return np.zeros(0, np.int64), np.zeros(0, np.uint64), np.zeros(0, np.int64)
    word = Hashes(data).of(starts, ends)
    n = np.bincount(document, minlength=len(offsets) - 1)
    first = np.cumsum(n) - n
    place = np.arange(len(word)) - first[document]
    whole = place <= np.maximum(n - size, 0)[document]
    at = np.flatnonzero(whole)
    value = np.zeros(len(at), np.uint64)
    for i in range(size):
        there = np.minimum(at + i, len(word) - 1)
        value = mix(value * np.uint64(31) + np.where(place[at] + i < n[document[at]], word[there], np.uint64(0)))
    # Sorted with the document in front; a block has far fewer than 2**16 of them per part.
    out = []
    for low in range(0, len(offsets) - 1, 1 << 16):
        part = (document[at] >= low) & (document[at] < low + (1 << 16))
        key = np.sort(((document[at][part] - low).astype(np.uint64) << HASH_BITS) | (value[part] >> np.uint64(16)))
        new = np.flatnonzero(np.concatenate([[True], key[1:] != key[:-1]])) if len(key) else np.zeros(0, np.int64)
        key = key[new], np.diff(np.append(new, len(key)))
        out.append(((key[0] >> HASH_BITS).astype(np.int64) + low, key[0] & np.uint64((1 << 48) - 1), key[1]))
    return tuple(np.concatenate(x) for x in zip(*out))


def _slot(shingle: np.ndarray) -> np.ndarray:
    return (shingle >> np.uint64(48 - SLOT_BITS)).astype(np.int64)


def _count_slots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = np.zeros(1 << SLOT_BITS, np.int64)
    for batch in batches:
        for _, _, data, offsets in blocks(batch["text"]):
            total += np.bincount(_slot(shingle_counts(data, offsets)[1]), minlength=len(total))
    slot = np.flatnonzero(total)
    yield pa.record_batch([slot, total[slot]], ["slot", "n"])


def inverse_frequencies(docs: DataFrame) -> np.ndarray:
    """log(1 + documents / documents with the slot's shingles), one value per slot."""
    counts = docs.select("text").mapInArrow(_count_slots, "slot long, n long").groupBy("slot").agg(F.sum("n").alias("n"))
    rows = docs.count()
    frequency = np.ones(1 << SLOT_BITS)
    table = counts.toArrow()  # at most one row per slot
    frequency[table["slot"].to_numpy()] = table["n"].to_numpy()
    return np.log1p(rows / frequency).astype(np.float32)


class Sampler:
    """Consistent weighted samples; the same for equal weights in every task."""

    def __init__(self, samples: int):
        u = (np.arange(1 << 16) + 0.5) / (1 << 16)
        # Quantiles of the gamma distribution with shape 2, by interpolating its distribution function.
        x = np.concatenate([np.geomspace(1e-4, 1, 20000), np.linspace(1, 20, 60000)[1:]])
        self.gamma = np.interp(u, 1 - (1 + x) * np.exp(-x), x).astype(np.float32)
        self.log_gamma = np.log(self.gamma)
        self.seeds = mix(np.arange(1, samples + 1, dtype=np.uint64)) | np.uint64(1)

    def draw(self, shingle: np.ndarray, weight: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """One row per sample, one column per set; sets begin at ``starts``."""
        log_weight = np.log(weight).astype(np.float32)
        out = np.empty((len(self.seeds), len(starts)), np.float32)
        low = np.uint64(0xFFFF)
        for i, seed in enumerate(self.seeds):
            h = (shingle + np.uint64(1)) * seed
            h ^= h >> np.uint64(29)
            h *= np.uint64(0xBF58476D1CE4E5B9)
            r = self.gamma[h >> np.uint64(48)]
            beta = ((h >> np.uint64(8)) & np.uint64(0xFFFFFF)).astype(np.float32) * np.float32(2.0 ** -24)
            level = np.floor(log_weight / r + beta)
            value = self.log_gamma[(h >> np.uint64(32)) & low] - r * (level - beta + np.float32(1))
            out[i] = np.minimum.reduceat(value, starts)
        return out


def draw_plain(shingle: np.ndarray, count: np.ndarray, starts: np.ndarray, seeds: np.ndarray) -> np.ndarray:
    """Samples that two sets share with a probability equal to the similarity of their counts."""
    # The n-th occurrence of a shingle is an element of its own.
    before = np.cumsum(count) - count
    nth = np.arange(count.sum()) - np.repeat(before, count)
    element = mix(np.repeat(shingle, count) + (nth.astype(np.uint64) << HASH_BITS))
    return np.stack([np.minimum.reduceat((element ^ (element >> np.uint64(31))) * seed, before[starts]) for seed in seeds])


SKETCH = pa.schema([("id", pa.int64()), ("content", pa.int64()), ("bands", pa.list_(pa.int64()))])


def _sketch(batches: Iterator[pa.RecordBatch], idf: np.ndarray, bands: int, rows: int) -> Iterator[pa.RecordBatch]:
    sampler = Sampler(bands * rows)
    seeds = mix(np.arange(1, PLAIN_BANDS * PLAIN_ROWS + 1, dtype=np.uint64) << np.uint64(20)) | np.uint64(1)
    for batch in batches:
        ids = batch["id"].to_numpy()
        for first, _, data, offsets in blocks(batch["text"]):
            document, shingle, count = shingle_counts(data, offsets)
            if not len(document):
                continue
            starts = np.flatnonzero(np.concatenate([[True], document[1:] != document[:-1]]))
            content = np.add.reduceat(mix(shingle * np.uint64(0x9E3779B97F4A7C15) + count.astype(np.uint64)), starts)
            drawn = sampler.draw(shingle, count * idf[_slot(shingle)], starts).view(np.uint32).astype(np.uint64)
            plain = draw_plain(shingle, count, starts, seeds)
            band = np.empty((len(starts), bands + PLAIN_BANDS), np.uint64)
            groups = [drawn[b * rows:(b + 1) * rows] for b in range(bands)] + np.split(plain, PLAIN_BANDS)
            for b, samples in enumerate(groups):
                name = np.full(len(starts), b + 1, np.uint64)
                for sample in samples:
                    name = mix(name * np.uint64(31) + sample)
                band[:, b] = name
            yield pa.record_batch([
                ids[first + document[starts]], content.view(np.int64),
                pa.ListArray.from_arrays(np.arange(0, band.size + 1, band.shape[1], dtype=np.int32), band.ravel().view(np.int64))], schema=SKETCH)


SET_COLUMNS = "id long, shingles binary, counts binary, component long, slab int, slabs int"


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, _, data, offsets in blocks(batch["text"]):
            document, shingle, count = shingle_counts(data, offsets)
            if len(document):
                at = np.flatnonzero(np.concatenate([[True], document[1:] != document[:-1]]))
                parts = list(zip(at, np.append(at[1:], len(document))))
                rest = batch.take(pa.array(first + document[at]))
                yield pa.record_batch([
                    rest["id"], pa.array([shingle[a:b].tobytes() for a, b in parts], pa.binary()),
                    pa.array([count[a:b].astype(np.int32).tobytes() for a, b in parts], pa.binary()),
                    rest["component"], rest["slab"], rest["slabs"]], ["id", "shingles", "counts", "component", "slab", "slabs"])


def similarities(sets: list[tuple[np.ndarray, np.ndarray]], a: np.ndarray, b: np.ndarray, idf: np.ndarray) -> np.ndarray:
    """Weighted Jaccard similarity of the sets ``a`` with the sets ``b``.

    The n-th occurrence of a shingle is an element of its own. Then the sum of the smaller weights of
    two sets is the weight of their common elements, an inner product.
    """
    shingle, count = (np.concatenate(x) for x in zip(*sets))
    document = np.repeat(np.repeat(np.arange(len(sets)), [len(x[0]) for x in sets]), count)
    nth = np.arange(len(document)) - np.repeat(np.cumsum(count) - count, count)
    element = np.repeat(shingle, count)
    weight = idf[_slot(element)].astype(np.float64)
    total = np.bincount(document, weight, len(sets))
    _, column, n = np.unique(element + (nth.astype(np.uint64) << HASH_BITS), return_inverse=True, return_counts=True)
    shared = n > 1
    keep = shared[column]
    document, column, weight = document[keep], (np.cumsum(shared) - 1)[column[keep]], np.sqrt(weight[keep])
    order = np.argsort(column, kind="stable")
    document, column, weight = document[order], column[order], weight[order]
    common = np.zeros((len(a), len(b)))
    for low in range(0, int(shared.sum()), COLUMNS):
        part = slice(*np.searchsorted(column, [low, low + COLUMNS]))
        dense = np.zeros((len(sets), min(COLUMNS, int(shared.sum()) - low)))
        dense[document[part], column[part] - low] = weight[part]
        common += dense[a] @ dense[b].T
    return common / (total[a][:, None] + total[b] - common)


def _compare(key: tuple, rows: pa.Table, idf: np.ndarray, least: float) -> pa.Table:
    """For each document of two slabs, the smallest one that it reaches through links between them."""
    low, high = key[1].as_py(), key[2].as_py()
    ids, slab = rows["id"].to_numpy(), rows["slab"].to_numpy()
    sets = [(np.frombuffer(x.as_buffer(), np.uint64), np.frombuffer(n.as_buffer(), np.int32)) for x, n in zip(rows["shingles"], rows["counts"])]
    a, b = np.flatnonzero(slab == low), np.flatnonzero(slab == high)
    reached = ids.copy()
    if len(a) and len(b):
        near = np.zeros((len(a), len(b)), bool)
        for weights in (np.ones_like(idf), idf):
            near |= similarities(sets, a, b, weights) >= least - 1e-12
            i, j = np.nonzero(near)
            i, j = a[i], b[j]
            before = None
            while before is None or (before != reached).any():
                before = reached.copy()
                np.minimum.at(reached, i, reached[j])
                np.minimum.at(reached, j, reached[i])
            if (reached == ids.min()).all():  # further links would join nothing new
                break
    at = np.flatnonzero(reached != ids)
    return pa.table({"a": ids[at], "b": reached[at]})


def near_duplicates(docs: DataFrame, least: float = SIMILARITY, bands: int = BANDS, rows: int = ROWS) -> DataFrame:
    """Group documents of similarity ``least`` or more, weighted or not, directly or through others.

    ``docs`` has ``doc_id`` and ``text``. Returns one row per document: ``doc_id``, ``content_id``
    (the smallest document with the same shingles), ``component_id`` (the smallest document
    of the group) and ``kept`` (true for that document alone). Case does not count. Texts without a word, null ones
    included, are in no group but their own. Rows without a ``doc_id`` are passed over; rows that repeat one
    come back once.
    """
    texts = docs.select(F.col("doc_id").alias("id"), "text").where("id is not null")
    idf = inverse_frequencies(texts)
    sketch = save(texts.mapInArrow(lambda x: _sketch(x, idf, bands, rows), "id long, content long, bands array<long>"), "sketches")
    classes = sketch.groupBy("content").agg(F.min("id").alias("class"))
    members = save(sketch.select("id", "content").join(classes, "content").select("id", "class"), "copies")

    # Equal sets have equal bands, so any copy's will do for the class.
    entries = (sketch.select("id", F.posexplode("bands").alias("band", "key"))
               .join(members.where("id = class").select("id"), "id", "left_semi").distinct())
    shared = entries.groupBy("band", "key").agg(F.count("*").alias("n"), F.min("id").alias("first")).where("n > 1")
    clusters = components(entries.join(shared, ["band", "key"]).select("id", "first"), "id", "first")
    clusters = save(clusters.union(clusters.select("component", "component").distinct()), "clusters")
    sizes = clusters.groupBy("component").agg(F.ceil(F.count("*") / SLAB).cast("int").alias("slabs"))
    dealt = clusters.join(sizes, "component").withColumn("slab", F.pmod(F.xxhash64("id"), F.col("slabs")).cast("int"))

    # Texts are joined by sorting at every size; the other side grows with them.
    sets = texts.join(dealt.hint("merge"), "id").select("id", "text", "component", "slab", "slabs").mapInArrow(_sets, SET_COLUMNS).dropDuplicates(["id"])
    pairs = sets.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("slabs") - 1))).select(
        "id", "shingles", "counts", "component", "slab", F.least("slab", "other").alias("low"), F.greatest("slab", "other").alias("high"))
    links = save(pairs.groupBy("component", "low", "high").applyInArrow(
        lambda key, rows: _compare(key, rows, idf, least), "a long, b long"), "near-links")
    groups = components(links)

    ids = texts.select("id").distinct()
    out = (ids.join(members.groupBy("id").agg(F.min("class").alias("class")), "id", "left").withColumn("class", F.coalesce("class", "id"))
           .join(groups.withColumnRenamed("id", "class"), "class", "left"))
    group = F.coalesce("component", "class")
    return out.select(F.col("id").alias("doc_id"), F.col("class").alias("content_id"), group.alias("component_id"), (F.col("id") == group).alias("kept"))
