"""Removing passages that occur elsewhere, by relative Lempel-Ziv parsing over words.

The collection is its own reference. It is cut into blocks, and every document is parsed into
the longest factors that the blocks of other places give:

1. **Reference blocks.** Every window of ``width`` words is led by the word sequence of ``lead``
   words inside it that has the smallest hash. Neighbouring windows with the same leader form a
   block. As the text alone decides where a block begins and ends, copies have the same blocks.
2. **Factors.** The index counts the places of each distinct block. A document is parsed from left
   to right and takes each block whole that has a second place; neighbouring ones join to one
   factor, whatever its length.
3. **Factor boundaries.** A passage rarely begins where a block does, so the blocks at the ends of a
   factor differ as a whole although some of their windows are repeated. Where a leader has several
   distinct blocks, one copy of each is compared window by window.

Blocks and windows are counted with partial sums and never gathered, so a passage that a third of all
documents share costs one row for each task. They are known by 64-bit hashes, which are always compared
together with the hash of their leader.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from .flat import BLOCK_BYTES, Hashes, blocks, mix, words
from .scratch import drop, save
from .word_ids import ranges

WIDTH = 35
LEAD = 12
#: Words handled at once; a position within them takes 24 bits beside 40 bits of hash.
PART = 1 << 20
PLACE = np.uint64((1 << 24) - 1)


def word_names(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A hash of each word, with a bounded stretch of text in memory at a time."""
    names, at = np.empty(len(starts), np.uint64), 0
    while at < len(starts):
        low = starts[at]
        stop = max(at + 1, int(np.searchsorted(ends, low + BLOCK_BYTES)))
        names[at:stop] = Hashes(data[low:ends[stop - 1]]).of(starts[at:stop] - low, ends[at:stop] - low)
        at = stop
    return names


def sequence_names(names: np.ndarray, length: int) -> np.ndarray:
    """A hash of the ``length`` words from every position that has so many, from those of half the length."""
    size = 1
    while size < length:
        step = min(size, length - size)
        names = mix(names[:-step] * np.uint64(0x9E3779B97F4A7C15) + (names[step:] ^ np.uint64(size)))
        size += step
    return names


def _least(x: np.ndarray, width: int) -> np.ndarray:
    """The smallest of every ``width`` neighbours."""
    size = 1
    while size < width:
        step = min(size, width - size)
        x = np.minimum(x[:-step], x[step:])
        size += step
    return x


def _parts(names: np.ndarray, width: int) -> Iterator[tuple[int, np.ndarray]]:
    """Stretches of words that overlap so that each window lies whole in exactly one."""
    for low in range(0, len(names) - width + 1, PART - width + 1):
        yield low, names[low:low + PART]


def _windows(counts: np.ndarray, width: int) -> np.ndarray:
    """Positions, over all documents' words, at which a window of one document begins."""
    return ranges(np.cumsum(counts) - counts, np.maximum(counts - width + 1, 0))


BLOCKS = pa.schema([("key", pa.int64()), ("start", pa.int32()), ("n", pa.int32()), ("leader", pa.int64()), ("block", pa.int64())])


def _find_blocks(batches: Iterator[pa.RecordBatch], width: int, lead: int) -> Iterator[pa.RecordBatch]:
    """Every document's blocks: first window, number of windows, leader and hash of the whole."""
    for batch in batches:
        keys = batch["key"].to_numpy()
        for first, end, data, offsets in blocks(batch["text"]):
            starts, ends, document = words(data, offsets)
            counts = np.bincount(document, minlength=end - first)
            before = np.cumsum(counts) - counts
            every = _windows(counts, width)
            for low, names in _parts(word_names(data, starts, ends), width):
                leaders, whole = sequence_names(names, lead), sequence_names(names, width)
                place = np.arange(len(leaders), dtype=np.uint64)
                chosen = (_least((leaders & ~PLACE) | place, width - lead + 1) & PLACE).astype(np.int64)
                at = every[np.searchsorted(every, low):np.searchsorted(every, low + len(whole))] - low
                if not len(at):
                    continue
                owner, chosen = document[at + low], chosen[at]
                new = np.flatnonzero(np.append(True, (chosen[1:] != chosen[:-1]) | (owner[1:] != owner[:-1])))
                n = np.diff(np.append(new, len(at)))
                # A block has at most width - lead + 1 windows, so its first and last cover it.
                name = mix(whole[at[new]] * np.uint64(0x9E3779B97F4A7C15) + (whole[at[new] + n - 1] ^ n.astype(np.uint64)))
                owner = owner[new]
                yield pa.record_batch([
                    keys[first + owner], (at[new] + low - before[owner]).astype(np.int32), n.astype(np.int32),
                    leaders[chosen[new]].view(np.int64), name.view(np.int64)], schema=BLOCKS)


WINDOWS = pa.schema([("key", pa.int64()), ("start", pa.int32()), ("leader", pa.int64()), ("name", pa.int64())])


def _find_windows(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[pa.RecordBatch]:
    """The single windows of the blocks listed with each document."""
    for batch in batches:
        keys = batch["key"].to_numpy()
        for first, end, data, offsets in blocks(batch["text"]):
            starts, ends, document = words(data, offsets)
            counts = np.bincount(document, minlength=end - first)
            before = np.cumsum(counts) - counts
            listed = batch["blocks"].slice(first, end - first)
            owner = np.repeat(np.arange(end - first), listed.value_lengths().to_numpy())
            begin, n, leader = (listed.flatten().field(x).to_numpy() for x in ("start", "n", "leader"))
            at = ranges(before[owner] + begin, n)
            order = np.argsort(at, kind="stable")
            at, owner, leader = at[order], np.repeat(owner, n)[order], np.repeat(leader, n)[order]
            for low, names in _parts(word_names(data, starts, ends), width):
                whole = sequence_names(names, width)
                a, b = np.searchsorted(at, [low, low + len(whole)])
                yield pa.record_batch([
                    keys[first + owner[a:b]], (at[a:b] - before[owner[a:b]]).astype(np.int32), leader[a:b],
                    whole[at[a:b] - low].view(np.int64)], schema=WINDOWS)


def repeated_windows(docs: DataFrame, width: int = WIDTH, lead: int = LEAD) -> DataFrame:
    """Runs of windows that occur elsewhere too, ``(key, start, n)`` in words; docs has ``key`` and ``text``."""
    every = save(docs.mapInArrow(lambda x: _find_blocks(x, width, lead), "key long, start int, n int, leader long, block long"), "blocks")
    index = save(every.groupBy("leader", "block").agg(
        F.count("*").alias("places"), F.min(F.struct("key", "start", "n")).alias("one")), "index")
    factors = every.join(index.where("places > 1").select("leader", "block"), ["leader", "block"], "left_semi").select("key", "start", "n")

    several = index.groupBy("leader").count().where("count > 1").select("leader")
    ends = index.join(several, "leader", "left_semi").select("one.*", "leader").groupBy("key").agg(
        F.collect_list(F.struct("start", "n", "leader")).alias("blocks"))
    windows = save(docs.join(ends.hint("merge"), "key").select("key", "text", "blocks").mapInArrow(
        lambda x: _find_windows(x, width), "key long, start int, leader long, name long"), "windows")
    shared = windows.groupBy("leader", "name").count().where("count > 1").select("leader", "name")
    single = windows.join(shared, ["leader", "name"], "left_semi").select("key", "start", F.lit(1).alias("n"))
    found = save(factors.unionByName(single), "repeated")
    for table in (every, index, windows):
        drop(table)
    return found


def _removed(runs: pa.Array, counts: np.ndarray, width: int) -> np.ndarray:
    """Which words lie in a repeated window, over all documents' words."""
    before = np.cumsum(counts) - counts
    owner = np.repeat(np.arange(len(counts)), runs.value_lengths().fill_null(0).to_numpy())
    start, n = (runs.flatten().field(x).to_numpy() for x in ("start", "n"))
    step = np.zeros(int(counts.sum()) + 1, np.int64)
    np.add.at(step, before[owner] + start, 1)
    np.add.at(step, before[owner] + start + n - 1 + width, -1)
    return np.cumsum(step[:-1]) > 0


def _remove(batches: Iterator[pa.RecordBatch], width: int, others: list[str], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, end, data, offsets in blocks(batch["__text"]):
            rows = batch.slice(first, end - first)
            starts, ends, document = words(data, offsets)
            counts = np.bincount(document, minlength=len(rows))
            gone = _removed(rows["__runs"], counts, width)
            # Kept words stay in place; the byte after each but a document's last becomes a single space.
            stay = np.flatnonzero(~gone)
            spaced = stay[:-1][document[stay[:-1]] == document[stay[1:]]]
            text, keep = data.copy(), np.zeros(len(data) + 1, np.int64)
            np.add.at(keep, starts[stay], 1)
            np.add.at(keep, ends[stay], -1)
            keep = np.cumsum(keep[:-1]) > 0
            text[ends[spaced]], keep[ends[spaced]] = 0x20, True
            sizes = np.concatenate([[0], np.cumsum(keep)])[offsets]
            kept = pa.StringArray.from_buffers(len(rows), pa.py_buffer(sizes.astype(np.int32)), pa.py_buffer(text[keep]))

            border = document[1:] != document[:-1]
            low = np.flatnonzero(gone & np.append(True, ~gone[:-1] | border))
            high = np.flatnonzero(gone & np.append(~gone[1:] | border, True)) + 1
            owner, word = document[low], np.cumsum(counts) - counts
            lists = np.concatenate([[0], np.cumsum(np.bincount(owner, minlength=len(rows)))])
            spans = pa.ListArray.from_arrays(lists.astype(np.int32), pa.StructArray.from_arrays(
                [pa.array(x - word[owner], pa.int64()) for x in (low, high)], ["start", "stop"]))
            yield pa.record_batch([*[rows[x] for x in others], kept, pa.array(counts, pa.int64()), spans], schema=schema)


RESULTS = "kept string, n_words long, removed array<struct<start:long,stop:long>>"


def remove_repeats(docs: DataFrame, width: int = WIDTH, lead: int = LEAD) -> DataFrame:
    """Remove every word of a window of ``width`` words that starts anywhere else too.

    Words are runs of bytes other than space, tab and line ends. Returns the columns of ``docs`` but for ``text``, with
    ``kept`` (the remaining words, joined by single spaces), ``n_words`` (of the whole text) and
    ``removed`` (maximal runs, word positions); these replace columns of the same name. Windows lie in
    one document and are judged on the input. A null text counts as empty, texts of fewer than
    ``width`` words lose none, repeated rows are repeats of each other, and an empty table gives an empty one.
    """
    from pyspark.sql.pandas.types import to_arrow_schema
    from pyspark.sql.types import StructType

    keyed = docs.withColumn("__key", F.xxhash64("doc_id", "text"))
    runs = repeated_windows(keyed.select(F.col("__key").alias("key"), "text"), width, lead).groupBy("key").agg(
        F.collect_list(F.struct("start", "n")).alias("__runs")).withColumnRenamed("key", "__key")
    results = StructType.fromDDL(RESULTS)
    others = [c for c in docs.columns if c != "text" and c not in results.names]
    joined = keyed.join(runs.hint("merge"), "__key", "left").select(
        *[F.col(f"`{c}`") for c in others], F.col("text").alias("__text"), "__runs")
    out = StructType([*joined.select(*[F.col(f"`{c}`") for c in others]).schema, *results])
    schema = to_arrow_schema(out)
    return joined.mapInArrow(lambda x: _remove(x, width, others, schema), out)


def digest(docs: DataFrame) -> DataFrame:
    """Number of words, number removed and a checksum of what remains of each document."""
    gone = F.aggregate("removed", F.lit(0).cast("long"), lambda n, x: n + x["stop"] - x["start"])
    return docs.select("doc_id", "n_words", gone.alias("n_removed"), F.sha2("kept", 256).alias("kept_sha256"))
