"""Scoring texts for toxicity.

A lexicon of words and word beginnings is learned from labelled documents, for all
languages alike. Boosted trees then weigh a few dense features: how densely
lexicon entries occur, how close to words that address the reader, and how much
of the text is capitals, exclamation, other punctuation or disguised spelling.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from .boosted_trees import Classifier
from .flat import Hashes, blocks, words

#: Labelled rows that the lexicon and the trees learn from, at most.
SAMPLE = 50_000
#: Lengths in bytes of the word beginnings that can be entries, besides whole words.
BEGINNINGS = (4, 5, 6, 8)
#: Words that address the reader, in English, German, French and Spanish.
SECOND_PERSON = ("you your yours yourself u ur du dich dir dein deine deinen deiner ihr euch euer eure sie "
                 "tu toi te ton ta tes vous votre vos tú ti usted ustedes vosotros vuestro vuestra").split()
NEAR = 5

#: Digits and signs that stand for letters in disguised words.
DISGUISE = {"0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "@": "a", "$": "s"}
FOLD = np.arange(256, dtype=np.uint8)
FOLD[65:91] += 32
for _sign, _letter in DISGUISE.items():
    FOLD[ord(_sign)] = ord(_letter)
LETTER = np.zeros(256, bool)
LETTER[97:123] = LETTER[128:] = True
PUNCTUATION = np.zeros(256, bool)
PUNCTUATION[[*range(33, 48), *range(58, 65), *range(91, 97), *range(123, 127)]] = True


def _tokens(data: np.ndarray, offsets: np.ndarray):
    """Folded bytes, words made of letters, and the hashes that can be lexicon entries."""
    folded = FOLD[data]
    starts, ends, document = words(folded, offsets, ~LETTER)
    hashes = Hashes(folded)
    return starts, ends, document, hashes


def _entries(starts: np.ndarray, ends: np.ndarray, hashes: Hashes) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Positions of words and their hash as an entry, for every kind of entry."""
    yield np.arange(len(starts)), hashes.of(starts, ends) ^ np.uint64(1)
    for size in BEGINNINGS:
        at = np.flatnonzero(ends - starts >= size)
        yield at, hashes.of(starts[at], starts[at] + size)


def _count_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Entries of each block of texts, with the toxic and clean documents that have them."""
    for batch in batches:
        labels = batch["label"].to_numpy(zero_copy_only=False).astype(np.int64)
        for first, end, data, offsets in blocks(batch["text"]):
            starts, ends, document, hashes = _tokens(data, offsets)
            for at, entry in _entries(starts, ends, hashes):
                order = np.lexsort((entry, document[at]))
                d, e = document[at][order], entry[order]
                new = np.ones(len(e), bool)
                new[1:] = (e[1:] != e[:-1]) | (d[1:] != d[:-1])
                name, place = np.unique(e[new], return_inverse=True)
                toxic = np.bincount(place, labels[first + d[new]], len(name)).astype(np.int64)
                yield pa.record_batch([name.view(np.int64), toxic, np.bincount(place, minlength=len(name)) - toxic], ["entry", "toxic", "clean"])


class Lexicon:
    """Entries with the number of toxic and clean documents that have them."""

    def __init__(self, entries: np.ndarray, toxic: np.ndarray, clean: np.ndarray, documents: tuple[int, int]):
        order = np.argsort(entries)
        self.entries, self.toxic, self.clean = entries[order], toxic[order], clean[order]
        self.documents = documents
        self.maybe = np.zeros(1 << 20, bool)
        self.maybe[self.entries >> np.uint64(44)] = True

    def weights(self, entry: np.ndarray, label: np.ndarray) -> np.ndarray:
        """How much likelier toxic documents have each entry, as a logarithm.

        A document that was counted itself has its ``label``, others -1; its own count is left out.
        """
        out = np.zeros(len(entry), np.float32)
        at = np.flatnonzero(self.maybe[entry >> np.uint64(44)])
        if len(at) and len(self.entries):
            place = np.minimum(np.searchsorted(self.entries, entry[at]), len(self.entries) - 1)
            hit = self.entries[place] == entry[at]
            at, place = at[hit], place[hit]
            toxic, clean = self.toxic[place] - (label[at] == 1), self.clean[place] - (label[at] == 0)
            all_toxic, all_clean = self.documents
            weight = np.log((toxic + 0.5) / (all_toxic + 1)) - np.log((clean + 0.5) / (all_clean + 1))
            out[at] = np.where(toxic >= 2, np.maximum(weight, 0), 0)
        return out


def _rate(flags: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    sums = np.concatenate([[0], np.cumsum(flags)])
    return sums[offsets[1:]] - sums[offsets[:-1]]


def features(data: np.ndarray, offsets: np.ndarray, lexicon: Lexicon, label: np.ndarray) -> np.ndarray:
    """One row per document of a block."""
    rows = len(offsets) - 1
    starts, ends, document, hashes = _tokens(data, offsets)
    weight = np.zeros(len(starts), np.float32)
    for at, entry in _entries(starts, ends, hashes):
        weight[at] = np.maximum(weight[at], lexicon.weights(entry, label[document[at]]))
    count = np.bincount(document, minlength=rows)
    strong = weight >= 2
    per = lambda x: np.bincount(document, x, rows)
    address = np.isin(hashes.of(starts, ends), _addressing())
    reach = np.concatenate([[0], np.cumsum(address)])
    place = np.arange(len(starts))
    close = reach[np.minimum(place + NEAR + 1, len(starts))] > reach[np.maximum(place - NEAR, 0)]
    top = np.zeros(rows, np.float32)
    np.maximum.at(top, document[strong], weight[strong])
    raw = data[starts] if len(starts) else data
    mixed = np.concatenate([[0], np.cumsum(FOLD[data] != data)]) - np.concatenate([[0], np.cumsum((data >= 65) & (data < 91))])
    disguised = (mixed[ends] - mixed[starts] > 0) & (mixed[ends] - mixed[starts] < ends - starts)
    size = np.maximum(np.diff(offsets), 1)
    n = np.maximum(count, 1)
    capitals = (data >= 65) & (data < 91)
    return np.stack([
        per(strong), per(strong) / n, per(weight) / n, top, per(strong & close), per(address) / n, per(disguised) / n,
        _rate(capitals, offsets) / size, _rate(data == 33, offsets) / size, _rate(PUNCTUATION[data], offsets) / size, np.log1p(count)], 1)


def _addressing() -> np.ndarray:
    text = " ".join(SECOND_PERSON).encode()
    data = np.frombuffer(text, np.uint8)
    starts, ends, _ = words(data, np.array([0, len(data)]))
    return Hashes(data).of(starts, ends)


def _features(batches: Iterator[pa.RecordBatch], lexicon: Lexicon) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        labels = batch["label"].to_numpy(zero_copy_only=False).astype(np.int64)
        for first, end, data, offsets in blocks(batch["text"]):
            x = features(data, offsets, lexicon, labels[first:end])
            yield pa.record_batch([batch["order"][first:end], labels[first:end], pa.FixedSizeListArray.from_arrays(x.ravel(), x.shape[1]).cast(pa.list_(pa.float64()))],
                                  ["order", "label", "x"])


class Model:
    """Lexicon and classifier learned from ``labelled``: ``doc_id``, ``text`` and ``label`` 0 or 1."""

    def __init__(self, labelled: DataFrame):
        rows = labelled.select(F.xxhash64("doc_id").alias("order"), "text", F.col("label").cast("long").alias("label"))
        counts = rows.select("text", "label").mapInArrow(_count_entries, "entry long, toxic long, clean long")
        counts = counts.groupBy("entry").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
        sizes = {r["label"]: r["count"] for r in rows.groupBy("label").count().collect()}  # two rows
        sizes = sizes.get(1, 0), sizes.get(0, 0)
        # Only entries that toxic documents have several times as often.
        useful = (F.col("toxic") >= 2) & (F.col("toxic") * (sizes[1] + 1) > 4 * (F.col("clean") + 0.5) * (sizes[0] + 1))
        best = counts.where(useful).toArrow()  # fewer than the labelled rows have words
        entry, toxic, clean = (best[c].to_numpy() for c in ("entry", "toxic", "clean"))
        self.lexicon = Lexicon(entry.view(np.uint64), toxic, clean, sizes)
        table = rows.mapInArrow(lambda b, lexicon=self.lexicon: _features(b, lexicon), "order long, label long, x array<double>").orderBy("order").toArrow()
        y = table["label"].to_numpy().astype(float)
        x = table["x"].combine_chunks().flatten().to_numpy(zero_copy_only=False).reshape(len(y), -1) if len(y) else np.zeros((0, 11))
        #: Without both labels there is nothing to learn; every text then has the share of toxic rows.
        self.classifier = Classifier(x, y) if min(sizes) else None
        self.share = sizes[0] / max(sum(sizes), 1)

    def score(self, column: pa.Array) -> np.ndarray:
        out = np.full(len(column), self.share)
        if self.classifier:
            for first, end, data, offsets in blocks(column):
                out[first:end] = self.classifier.probability(features(data, offsets, self.lexicon, np.full(end - first, -1)))
        return out


def held_out() -> Column:
    """True for the fifth of the documents that nothing is learned from."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, F.lit(False))


def train(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> Model:
    """Learn from at most ``sample`` labelled documents outside the held-out part; of copies only one counts."""
    rows = labels.where("toxic in (0, 1) and doc_id is not null").where(~held_out()).select("doc_id", F.col("toxic").alias("label"))
    rows = rows.orderBy(F.xxhash64("doc_id")).limit(sample)
    texts = docs.select("doc_id", "text")
    one = texts.join(F.broadcast(rows), "doc_id").groupBy(F.xxhash64("text").alias("h")).agg(F.min(F.struct("doc_id", "label")).alias("r")).select("r.*")
    one = one.sparkSession.createDataFrame(one.toArrow(), one.schema)  # at most ``sample`` rows
    return Model(texts.join(F.broadcast(one), "doc_id"))


def score(docs: DataFrame, model: Model, name: str = "toxicity") -> DataFrame:
    """Add the probability that a text is toxic; null and empty texts have one too. Replaces a column of that name."""
    from pyspark.sql.pandas.types import to_arrow_schema

    docs = docs.drop(name)
    out = docs.withColumn(name, F.lit(0.0)).schema
    schema = to_arrow_schema(out)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch([*batch.columns, pa.array(model.score(batch["text"]), pa.float64())], schema=schema)

    return docs.mapInArrow(run, out)
