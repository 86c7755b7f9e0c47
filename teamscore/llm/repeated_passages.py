"""Removing long passages that occur more than once in a collection.

A passage is a string of ``width`` bytes that starts at two places, in one document
or in two. Sorting every suffix of the collection would find them, but most
suffixes are unique and their order is never needed. So buckets are refined only
where they can still hold two equal strings:

1. Every window of ``width`` bytes is put in the bucket of one q-gram inside it, the
   one with the smallest hash. Equal windows choose the same q-gram at the same place. Neighbouring
   windows mostly share it, so a bucket entry stands for a run of windows.
2. Buckets with one entry are final: their windows are unique. The others are
   refined by the identifier of the whole text the run covers. Runs with the
   same identifier consist of repeated windows only.
3. Where a bucket still holds several identifiers, one run of each is refined once
   more, down to its windows. Each window's identifier is built from bucket identifiers: that
   of its first bytes with that of the bytes at a later offset, doubling the
   length each time and reusing the identifiers of the previous step.

No step gathers a bucket in one task: buckets are counted with partial sums.
Identifiers are 64-bit hashes, always compared together with the q-gram's.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from .flat import BLOCK_BYTES, CODES, Hashes, blocks, mix
from .scratch import drop, save

GRAM = 100
WIDTH = 200
#: Positions take 24 bits beside 40 bits of hash while the smallest is searched.
PLACE = np.uint64((1 << 24) - 1)
LONGEST = 1 << 22


def _sliding_min(x: np.ndarray, width: int) -> np.ndarray:
    """Minimum of each ``width`` neighbours."""
    size = 1
    while 2 * size <= width:
        x = np.minimum(x[:-size], x[size:])
        size *= 2
    rest = width - size
    return np.minimum(x[:len(x) - rest], x[rest:]) if rest else x


def _runs(data: np.ndarray, offsets: np.ndarray, width: int, gram: int):
    """Runs of neighbouring windows that share a q-gram: document, start, length, two hashes."""
    hashes = Hashes(data)
    grams = hashes.grams(gram)
    place = np.arange(len(grams), dtype=np.uint64)
    smallest = _sliding_min((grams & ~PLACE) | place, width - gram + 1) & PLACE
    lengths = np.maximum(np.diff(offsets) - width + 1, 0)
    document = np.repeat(np.arange(len(lengths)), lengths)
    first = np.cumsum(lengths) - lengths
    window = np.arange(len(document)) - first[document] + offsets[document]
    chosen = smallest[window].astype(np.int64)
    new = np.ones(len(window), bool)
    new[1:] = (chosen[1:] != chosen[:-1]) | (document[1:] != document[:-1])
    at = np.flatnonzero(new)
    count = np.diff(np.append(at, len(window)))
    start = window[at]
    return document[at], start, count, grams[chosen[at]], hashes.of(start, start + count - 1 + width)


def _pieces(data: np.ndarray, offsets: np.ndarray, width: int):
    """The block itself, or overlapping parts of a single very long document."""
    if len(offsets) > 2 or len(data) <= LONGEST:
        yield 0, data, offsets
        return
    for low in range(0, len(data) - width + 1, LONGEST - width + 1):
        part = data[low:low + LONGEST]
        yield low, part, np.array([0, len(part)])


RUNS = pa.schema([("key", pa.int64()), ("start", pa.int32()), ("n", pa.int32()),
                  ("gram", pa.int64()), ("extent", pa.int64())])


def _find_runs(batches: Iterator[pa.RecordBatch], width: int, gram: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        keys = batch["key"].to_numpy()
        for first, _, data, offsets in blocks(batch["text"]):
            for low, part, edges in _pieces(data, offsets, width):
                if len(part) < width:
                    continue
                document, start, count, name, extent = _runs(part, edges, width, gram)
                yield pa.record_batch([
                    keys[first + document], (start - edges[document] + low).astype(np.int32), count.astype(np.int32),
                    name.view(np.int64), extent.view(np.int64)], schema=RUNS)


def window_names(text: np.ndarray, width: int) -> np.ndarray:
    """Identifiers of all windows of a text, each step pairing those of the one before."""
    names, size = CODES[text], 1
    while size < width:
        step = min(size, width - size)
        names = mix(names[:-step] * np.uint64(0x9E3779B97F4A7C15) + (names[step:] ^ np.uint64(size)))
        size += step
    return names


WINDOWS = pa.schema([("key", pa.int64()), ("start", pa.int32()), ("gram", pa.int64()), ("name", pa.int64())])


def _find_windows(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        out, held = [], 0
        keys = batch["key"].to_numpy()
        texts = batch["text"]
        for row, runs in enumerate(batch["runs"]):
            text = np.frombuffer(texts[row].as_buffer(), np.uint8)
            runs = runs.values
            for start, n, gram in zip(*(runs.field(x).to_numpy() for x in ("start", "n", "gram"))):
                names = window_names(text[start:start + n - 1 + width], width)
                out.append((keys[row], np.arange(start, start + n, dtype=np.int32), gram, names))
                held += n
                if held > BLOCK_BYTES:
                    yield _window_batch(out)
                    out, held = [], 0
        if out:
            yield _window_batch(out)


def _window_batch(out: list) -> pa.RecordBatch:
    counts = [len(x[1]) for x in out]
    return pa.record_batch([
        np.repeat(np.array([x[0] for x in out], np.int64), counts), np.concatenate([x[1] for x in out]),
        np.repeat(np.array([x[2] for x in out], np.int64), counts),
        np.concatenate([x[3] for x in out]).view(np.int64)], schema=WINDOWS)


def repeated_spans(docs: DataFrame, width: int = WIDTH, gram: int = GRAM) -> DataFrame:
    """Runs of repeated windows, ``(key, start, n)``; docs has ``key`` and ``text``."""
    every = save(docs.where(F.octet_length("text") >= width).mapInArrow(
        lambda x: _find_runs(x, width, gram), "key long, start int, n int, gram long, extent long"), "runs")
    shared = every.groupBy("gram").count().where("count > 1").select("gram")
    runs = save(every.join(shared, "gram", "left_semi"), "shared-runs")
    drop(every)

    classes = runs.groupBy("gram", "extent").agg(
        F.count("*").alias("copies"), F.min(F.struct("key", "start", "n")).alias("one"))
    equal = runs.join(classes.where("copies > 1").select("gram", "extent"), ["gram", "extent"], "left_semi")

    mixed = classes.groupBy("gram").count().where("count > 1").select("gram")
    open_runs = (classes.join(mixed, "gram", "left_semi").select("one.*", "gram")
                 .groupBy("key").agg(F.collect_list(F.struct("start", "n", "gram")).alias("runs")))
    windows = save(docs.join(open_runs.hint("merge"), "key").select("key", "text", "runs").mapInArrow(
        lambda x: _find_windows(x, width), "key long, start int, gram long, name long"), "windows")
    found = save(windows.groupBy("gram", "name").count().where("count > 1").select("gram", "name"), "shared-windows")
    single = save(windows.join(found, ["gram", "name"], "left_semi").select("key", "start", F.lit(1).alias("n")), "single-windows")
    drop(windows)
    drop(found)
    spans = save(equal.select("key", "start", "n").unionByName(single), "spans")
    drop(runs)
    drop(single)
    return spans


def _cut(text: bytes, starts: np.ndarray, counts: np.ndarray, width: int) -> tuple[bytes, list[tuple[int, int]]]:
    """What stays of a text, and the maximal runs that go."""
    order = np.argsort(starts, kind="stable")
    low, high = starts[order], np.maximum.accumulate((starts + counts - 1 + width)[order])
    new = np.ones(len(low), bool)
    new[1:] = low[1:] > high[:-1]
    at = np.flatnonzero(new)
    low, high = low[at], high[np.append(at[1:], len(high)) - 1]
    kept = [text[a:b] for a, b in zip([0, *high], [*low, len(text)])]
    return b"".join(kept), list(zip(low.tolist(), high.tolist()))


CUT = "array<struct<start:long,stop:long>>"


def _remove(batches: Iterator[pa.RecordBatch], width: int, schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        kept, spans = [], []
        texts, runs = batch["__text"], batch["__runs"]
        for row in range(len(batch)):
            text = texts[row].as_py() or b""
            cut: list[tuple[int, int]] = []
            if runs[row].is_valid:
                found = runs[row].values
                text, cut = _cut(text, *(found.field(x).to_numpy().astype(np.int64) for x in ("start", "n")), width)
            kept.append(text)
            spans.append([{"start": a, "stop": b} for a, b in cut])
        rest = [batch[x.name] for x in schema if x.name not in ("kept", "removed")]
        yield pa.record_batch([*rest, pa.array(kept, pa.binary()), pa.array(spans, schema.field("removed").type)], schema=schema)


def remove_repeats(docs: DataFrame, width: int = WIDTH, gram: int = GRAM) -> DataFrame:
    """Cut every passage of ``width`` bytes that starts anywhere else too.

    Returns the columns of ``docs`` but for ``text`` and those named like a result, with ``kept`` (the remaining bytes,
    joined) and ``removed`` (maximal runs, byte positions). A null text counts as
    empty, texts shorter than ``width`` stay whole, repeated rows are repeats of each other,
    and an empty table gives an empty one. Passages never cross documents and are judged on the input.
    """
    from pyspark.sql.pandas.types import to_arrow_schema

    keyed = docs.withColumn("__key", F.xxhash64(*[F.col(f"`{c}`") for c in ("doc_id", "text")]))
    plain = keyed.select(F.col("__key").alias("key"), "text")
    spans = repeated_spans(plain, width, gram).groupBy("key").agg(
        F.collect_list(F.struct("start", "n")).alias("__runs")).withColumnRenamed("key", "__key")
    others = [c for c in docs.columns if c not in ("text", "kept", "removed")]
    joined = keyed.join(spans.hint("merge"), "__key", "left").select(
        *[F.col(f"`{c}`") for c in others], F.encode("text", "UTF-8").alias("__text"), "__runs")
    out = docs.select(*[F.col(f"`{c}`") for c in others]).withColumns(
        {"kept": F.lit(b""), "removed": F.array().cast(CUT)}).schema
    for field in out:
        field.nullable = True
    schema = to_arrow_schema(out)
    return joined.mapInArrow(lambda x: _remove(x, width, schema), out)


def digest(docs: DataFrame) -> DataFrame:
    """Sizes, number of cuts and a checksum of what remains of each document."""
    size = F.coalesce(F.octet_length("kept"), F.lit(0)).cast("long")
    gone = F.aggregate("removed", F.lit(0).cast("long"), lambda n, x: n + x["stop"] - x["start"])
    return docs.select("doc_id", (size + gone).alias("n_bytes"), gone.alias("n_removed"),
                       F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
