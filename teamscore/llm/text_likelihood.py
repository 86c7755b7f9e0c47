"""How probable each text is to a language model of the collection.

The base score knows only how often each word occurs in all training documents. The model
reads the subword ids of a text: a small causal self-attention model predicts every id from those before it, and the
end of the text, so a word that was never seen is as likely as its parts are here. How often ids occur and how
classes of them follow each other is counted over all training documents. The attention weights are
first fitted to a few documents; from there each task goes on with all of its own, and the mean of the tasks' weights counts.

Every text is read and encoded once. Word counts grow with the collection, so no task gets them whole: documents are
cut into chunks of some megabytes, each with a list of its own words, and each chunk meets the counts of these.
"""

from __future__ import annotations

import base64
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window, functions as F

from .attention_model import CLASSES, Attention, class_pairs
from .flat import LOWER, Hashes, blocks, words
from .scratch import save
from .word_ids import kept_encoder, per_document, ranges

#: Bytes of text in a chunk; a longer document is a chunk of its own.
CHUNK_BYTES = 1 << 23
#: Subwords of the documents that a task reads at a time; a longer document is read at once.
PART = 1 << 19
#: Training documents that the first attention weights are fitted to, at most; all documents then improve them.
SAMPLE = 1500


def held_out() -> Column:
    """True for the tenth of the documents that nothing is learned from."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 10 == 0, F.lit(False))


#: How the vocabulary cuts text into pieces before it joins bytes to subwords.
PIECES = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def _ranks(path: str) -> dict[bytes, int]:
    """The vocabulary of a rank file: a subword in base64 and its id in each line."""
    with open(path, "rb") as file:
        return {base64.b64decode(word): int(rank) for word, rank in map(bytes.split, file)}


def _subwords(path: str):
    """An encoder to all subword ids of each word, the first with the space before the word."""
    import tiktoken

    ranks = _ranks(path)
    vocabulary = tiktoken.Encoding("words", pat_str=PIECES, mergeable_ranks=ranks, special_tokens={})

    def encode(data, starts, ends):
        text = data.tobytes()
        # A line break before a space stays an id of its own, and words hold none: each marks the next word.
        lines = b"".join(b"\n " + text[a:b] for a, b in zip(starts.tolist(), ends.tolist())) + b"\n "
        ids = vocabulary.encode_to_numpy(lines.decode(), disallowed_special=())
        marks = np.flatnonzero(ids == ranks[b"\n"])
        return np.delete(ids[:marks[-1]], marks[:-1]).astype(np.int32), np.diff(marks) - 1

    return encode


def _parsed(batches: Iterator[pa.RecordBatch], ranks: str, end: int, schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """Chunks of documents: a row per document with the place of each of its words in the chunk's list and the
    subword ids of the text, both closed by an end; a row per word of the list and one per id with their counts in
    training documents."""
    encode, chunk = kept_encoder(_subwords, ranks), TaskContext.get().partitionId() << 32
    for batch in batches:
        learned = ~batch["held_out"].to_numpy(zero_copy_only=False)
        for first, last, data, offsets in blocks(batch["text"], CHUNK_BYTES):
            found = []
            for row, _, part, bounds in blocks(batch["text"][first:last]):  # smaller runs, as hashing takes 30 times their size
                part = LOWER[part]
                starts, ends, document = words(part, bounds)
                found.append((Hashes(part).of(starts, ends), starts + offsets[row], ends + offsets[row], document + row))
            hashes, starts, ends, document = map(np.concatenate, zip(*found))
            listed = pa.array(hashes).dictionary_encode()  # words in the order in which they first occur
            word, place = listed.dictionary.to_numpy(), listed.indices.to_numpy()
            at = np.flatnonzero(np.diff(np.maximum.accumulate(place), prepend=-1))
            ids, counts = encode(LOWER[data], starts[at], ends[at], word)
            del found, hashes, starts, ends, listed
            n = np.bincount(place, learned[first + document], len(word)).astype(np.int64)
            edges = per_document(np.ones(len(place), np.int64), document, last - first)
            begin = np.cumsum(counts) - counts
            symbols = np.concatenate([ids[ranges(begin[p], counts[p])] for p in np.array_split(place, 16)])  # as positions take 8 bytes each
            seen = np.bincount(ids, np.repeat(n, counts), end + 1).astype(np.int64)
            seen[end] = np.count_nonzero(learned[first:last])
            symbol = np.flatnonzero(seen)
            edges_of_ids = per_document(counts[place], document, last - first)
            del document
            rows = {"chunk": np.full(last - first, chunk), "doc_id": batch["doc_id"][first:last], "held_out": batch["held_out"][first:last],
                    "places": _packed(place, edges, len(word)), "symbols": _packed(symbols, edges_of_ids, end)}
            del place, symbols
            names = {"chunk": np.full(len(word), chunk), "place": np.arange(len(word)), "word": word.view(np.int64), "n": n}
            for part, size in ((rows, last - first), (names, len(word)), ({"symbol": symbol, "n": seen[symbol]}, len(symbol))):
                yield pa.record_batch([pa.array(part[f.name], f.type) if f.name in part else pa.nulls(size, f.type) for f in schema], schema=schema)
            chunk += 1


def _width(most: int) -> int:
    """Bytes for numbers up to ``most``."""
    return max(int(most).bit_length() + 7, 8) // 8


def _packed(values: np.ndarray, edges: np.ndarray, close: int) -> pa.Array:
    """The numbers of each document and ``close``, the largest, after its last, in as few bytes each as that needs."""
    width, values = _width(close), np.insert(values.astype("<u4"), edges[1:], close)
    data = values.view(np.uint8).reshape(-1, 4)[:, :width].tobytes()
    offsets = (edges + np.arange(len(edges))) * width
    return pa.Array.from_buffers(pa.large_binary(), len(edges) - 1, [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]).cast(pa.binary())


def _parts(column: pa.Array, close: int, limit: int = PART) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The numbers of runs of whole documents, about ``limit`` at a time, and where each document begins and ends."""
    if not len(column):
        return
    width, column = _width(close), column.cast(pa.large_binary())
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1] // width
    data, low = np.frombuffer(data, np.uint8), 0
    while low < len(column):
        high = max(int(np.searchsorted(offsets, offsets[low] + limit, "right")) - 1, low + 1)
        values = np.zeros((offsets[high] - offsets[low], 8), np.uint8)
        values[:, :width] = data[offsets[low] * width:offsets[high] * width].reshape(-1, width)
        yield values.view("<i8").ravel(), offsets[low:high + 1] - offsets[low]
        low = high


def _sums(encoded: DataFrame, end: int, of: Callable[[np.ndarray, np.ndarray], np.ndarray], size: int) -> np.ndarray:
    """Sum of the ``size`` values that ``of`` gives for symbols and offsets, over all documents."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size)
        for batch in batches:
            for part in _parts(batch["symbols"], end):
                total += of(*part)
        place = np.flatnonzero(total)
        yield pa.record_batch([place, total[place]], ["place", "value"])

    return _collected(encoded.select("symbols").mapInArrow(add, "place long, value double"), size)


def _collected(values: DataFrame, size: int) -> np.ndarray:
    table, out = values.groupBy("place").agg(F.sum("value").alias("value")).toArrow(), np.zeros(size)  # at most ``size`` rows
    out[table["place"].to_numpy()] = table["value"].to_numpy()
    return out


def _improved(batches: Iterator[pa.RecordBatch], model: Attention, end: int) -> Iterator[pa.RecordBatch]:
    """The weights fitted further to a task's documents, times the number of its windows, and that number."""
    seen = 0
    for batch in batches:
        for part in _parts(batch["symbols"], end):
            seen += model.go_on(*part)
    if seen:
        value = np.append(model.weights.astype(np.float64), 1) * seen
        yield pa.record_batch([np.arange(len(value)), value], ["place", "value"])


def _train(texts: DataFrame, ids: DataFrame, end: int, sample: int) -> Attention:
    """A model of all documents that are not held out."""
    model = Attention(end + 1)
    frequency = _collected(ids.select(F.col("symbol").alias("place"), F.col("n").cast("double").alias("value")), end + 1)
    encoded = texts.where("not held_out").select("doc_id", "symbols")
    model.learn_classes(frequency)
    of = model.of
    pairs = _sums(encoded, end, lambda symbols, offsets: class_pairs(of[symbols], offsets).ravel(), (CLASSES + 1) * CLASSES)
    model.learn_pairs(pairs.reshape(-1, CLASSES))
    order = F.xxhash64("doc_id")
    least = encoded.select(order.alias("order")).orderBy("order").limit(sample).agg(F.max("order")).first()[0]  # so that few texts are sorted
    first = encoded.where(order <= F.lit(least)).orderBy(order, "symbols").limit(sample).select("symbols").toArrow()["symbols"].combine_chunks()
    for part in _parts(first, end, limit=1 << 62):
        model.start(*part)

    weights = _collected(encoded.select("symbols").mapInArrow(lambda b: _improved(b, model, end), "place long, value double"), len(model.weights) + 1)
    if weights[-1]:
        model.weights = (weights[:-1] / weights[-1]).astype(np.float32)
    return model


def _predicted(batches: Iterator[pa.RecordBatch], model: Attention, end: int) -> Iterator[pa.RecordBatch]:
    """Documents with the log10 probability of all their subwords and the end in place of these."""
    for batch in batches:
        score = [np.add.reduceat(model.log_chances(symbols, offsets), offsets[:-1]) for symbols, offsets in _parts(batch["symbols"], end)]
        score = pa.array(np.concatenate([np.zeros(0), *score]) / np.log(10))
        yield batch.drop_columns(["symbols"]).append_column("score", score)


def _score(texts: pa.Table, names: pa.Table, total: int, distinct: int, trained: int, schema: pa.Schema) -> pa.Table:
    """Scores of one chunk's documents; ``names`` has the training count of each of its words."""
    if not len(texts):
        return schema.empty_table()
    place = names["place"].to_numpy()
    count = np.full(len(place) + 1, trained)  # the last place is the end
    count[place] = names["total"].to_numpy()
    known, base = (count > 0).astype(np.int64), np.log10((count + 0.1) / (total + 0.1 * (distinct + 1)))
    parts = [(np.diff(edges), *(np.add.reduceat(x[places], edges[:-1]) for x in (known, base)))
             for places, edges in _parts(texts["places"].combine_chunks(), len(place))]
    tokens, known, base = map(np.concatenate, zip(*parts))
    return pa.table([texts["doc_id"], texts["held_out"], tokens, known, np.full(len(texts), total), base, texts["score"]], schema=schema)


def score_texts(docs: DataFrame, ranks: str, sample: int = SAMPLE) -> DataFrame:
    """Base score and model score (log10 probabilities) of every text; null texts are empty.

    ``ranks`` is the rank file of a byte-level subword vocabulary. A text is its words and one end. ``n_known`` counts
    those seen in training, ``train_tokens`` all that training saw. Repeated rows are scored and learned from as often
    as they occur. An empty table gives no rows.
    """
    from pyspark.sql.pandas.types import to_arrow_schema

    spark, end = docs.sparkSession, max(_ranks(ranks).values()) + 1
    arrow = lambda columns: to_arrow_schema(spark.createDataFrame([], columns).schema)
    kind = docs.schema["doc_id"].dataType.simpleString()
    columns = f"chunk long, doc_id {kind}, held_out boolean, places binary, symbols binary, place int, word long, symbol int, n long"
    schema = arrow(columns)
    parsed = save(docs.select("doc_id", held_out().alias("held_out"), "text").mapInArrow(lambda b: _parsed(b, ranks, end, schema), columns), "parsed")
    texts, names, ids = (parsed.where(f"{column} is not null") for column in ("places", "word", "symbol"))
    same = Window.partitionBy("word")  # a row for each chunk with the word
    known = save(names.select(F.col("chunk").alias("of_chunk"), "place", F.sum("n").over(same).alias("total"),
                              (F.col("chunk") == F.min("chunk").over(same)).alias("first")), "chunk-counts")
    learned = texts.where("not held_out").count()
    row = known.where("first and total > 0").agg(F.coalesce(F.sum("total"), F.lit(0)), F.count("*")).first()
    total, distinct = int(row[0]) + learned, int(row[1]) + (learned > 0)
    model = _train(texts, ids, end, sample)

    columns = f"doc_id {kind}, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"
    schema = arrow(columns)
    scored = texts.select("chunk", "doc_id", "held_out", "places", "symbols").mapInArrow(
        lambda batches: _predicted(batches, model, end), f"chunk long, doc_id {kind}, held_out boolean, places binary, score double")
    return scored.groupBy("chunk").cogroup(known.drop("first").groupBy("of_chunk")).applyInArrow(
        lambda a, b: _score(a, b, total, distinct, learned, schema), columns)
