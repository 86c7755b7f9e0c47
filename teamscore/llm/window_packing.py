"""Packing documents into token windows of a fixed size.

Documents longer than a window are cut into full windows and a rest. Each rest goes
to the partly filled window whose level, after the addition, gives the smallest sum over all levels
of the squared number of windows at that level. That keeps windows of many
different levels open, so a gap of the right size is usually at hand. A task packs its own
documents; at its end it cuts what lies in its emptiest windows to fill the others, which
leaves at most one window with padding.
"""

from __future__ import annotations

import zlib
from collections import deque
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from .flat import blocks, words
from .word_ids import kept_encoder, library_encoder, per_document

WINDOW = 2048
END = 1
#: So many partly filled windows are open at once before they are filled up by cutting.
OPEN = 4096


class Packer:
    """Windows of one task. A piece is (document, start, ids, ids of the document)."""

    def __init__(self, first: int, window: int = WINDOW):
        self.window, self.next = window, first
        self.level = np.zeros(window + 1, np.int64)
        self.open: list[deque] = [deque() for _ in range(window + 1)]
        self.out: list[tuple] = []

    def _close(self, pieces: list[tuple]) -> None:
        offset = 0
        for doc, start, ids, total in pieces:
            self.out.append((doc, start, ids, total, self.next, offset))
            offset += len(ids)
        self.next += 1

    def add(self, doc, ids: np.ndarray) -> None:
        total, full = len(ids), len(ids) - len(ids) % self.window
        for start in range(0, full, self.window):
            self._close([(doc, start, ids[start:start + self.window], total)])
        size = total - full
        if not size:
            return
        # Change of the sum of squares, halved: leaving a level of n windows -n + 1/2, entering one n + 1/2.
        count = self.level[:self.window - size + 1]
        change = self.level[size:] - count + 1.0
        change[-1] = 0.5 - count[-1]  # a full window is at no level
        change[count == 0] = np.inf
        change[0] = self.level[size] + 0.5  # a new window leaves no level
        old = int(np.argmin(change))
        pieces = self.open[old].popleft() if old else []
        self.level[old] -= old > 0
        pieces.append((doc, full, ids[full:], total))
        if old + size == self.window:
            self._close(pieces)
        else:
            self.open[old + size].append(pieces)
            self.level[old + size] += 1
        if self.level.sum() > OPEN:
            self.fill_up()

    def fill_up(self) -> None:
        """Close all windows, moving cut pieces from the emptiest ones into the gaps of the fullest."""
        rest = deque((n, pieces) for n, row in enumerate(self.open) for pieces in row)
        self.level[:] = 0
        self.open = [deque() for _ in range(self.window + 1)]
        while rest:
            filled, pieces = rest.pop()
            while filled < self.window and rest:
                n, other = rest.popleft()
                doc, start, ids, total = other.pop()
                take = min(len(ids), self.window - filled)
                pieces.append((doc, start + len(ids) - take, ids[len(ids) - take:], total))
                if take < len(ids):
                    other.append((doc, start, ids[:-take], total))
                filled += take
                if n > take:
                    rest.appendleft((n - take, other))
            self._close(pieces)


def _batch(pieces: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    doc, start, ids, total, sequence, offset = zip(*pieces)
    lengths = np.fromiter(map(len, ids), np.int64, len(ids))
    lists = pa.ListArray.from_arrays(np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32), np.concatenate(ids).astype(np.int32))
    return pa.record_batch([pa.array(doc, schema.field("doc_id").type), pa.array(start, pa.int64()), lists,
                            pa.array(total, pa.int64()), pa.array(sequence, pa.int64()), pa.array(offset, pa.int64())], schema=schema)


def _pack(batches: Iterator[pa.RecordBatch], tokenizer: str, window: int, schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    encode = kept_encoder(library_encoder, tokenizer)
    packer = Packer(TaskContext.get().partitionId() << 32, window)
    for batch in batches:
        docs = batch["doc_id"].to_pylist()
        for first, end, data, offsets in blocks(batch["text"]):
            starts, ends, document = words(data, offsets)
            ids, counts = encode(data, starts, ends)
            edges = per_document(counts, document, end - first)
            for row in range(end - first):
                packer.add(docs[first + row], np.append(ids[edges[row]:edges[row + 1]], np.int32(END)))
            if packer.out:
                yield _batch(packer.out, schema)
                packer.out = []
    packer.fill_up()
    if packer.out:
        yield _batch(packer.out, schema)


def pack(docs: DataFrame, tokenizer: str, window: int = WINDOW) -> DataFrame:
    """One row per piece of a document: its ids and its place in a window.

    Each document is its token ids, then one end id; a null text is empty and has that id
    alone. ``start`` counts the document's ids before the piece, ``offset`` the window's. Repeated
    rows are packed as often as they occur.
    """
    from pyspark.sql.pandas.types import to_arrow_schema
    from pyspark.sql.types import ArrayType, IntegerType, LongType, StructField, StructType

    out = StructType([docs.schema["doc_id"], StructField("start", LongType()), StructField("ids", ArrayType(IntegerType())),
                      *(StructField(c, LongType()) for c in ("doc_tokens", "sequence_id", "offset"))])
    schema = to_arrow_schema(out)
    return docs.select("doc_id", "text").mapInArrow(lambda x: _pack(x, tokenizer, window, schema), out)


def _checksums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        lists = batch["ids"]
        data, at = lists.values.to_numpy().astype("<u4", copy=False), lists.offsets.to_numpy()
        crc = [zlib.crc32(data[a:b]) for a, b in zip(at[:-1], at[1:])]
        yield pa.record_batch([pa.array(crc, pa.int64()) if x == "ids_crc32" else pa.array(np.diff(at).astype(np.int64)) if x == "length" else batch[x]
                               for x in ("doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset")],
                              ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"])


def digest(pieces: DataFrame) -> DataFrame:
    """Lengths and checksums in place of the ids."""
    kind = pieces.schema["doc_id"].dataType.simpleString()
    return pieces.mapInArrow(_checksums, f"doc_id {kind}, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long")
