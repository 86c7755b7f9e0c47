"""Encoding and decoding with the byte-pair vocabulary of a sentencepiece model.

No piece spans the start of a word, so every distinct word is encoded by itself.
All words of a block lie in one flat array of symbols. In each round every word
merges its pair of the lowest rank, wherever it occurs, from the left. Words
without a mergeable pair leave the array.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, functions as F

from .flat import blocks
from .word_ids import id_lists, kept_encoder, per_document, ranges

SPACE = "▁"
NEVER = np.int32(2**31 - 1)


class Pieces:
    """Merge table and decoding table of one model file."""

    def __init__(self, path: str):
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=path)
        size = model.get_piece_size()
        text = [model.id_to_piece(i) for i in range(size)]
        plain = [i for i in range(size) if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i))]
        known = {text[i]: i for i in plain}
        # The rank orders pieces by falling score; equal scores share a rank, and then the left pair is first.
        _, rank = np.unique([-model.get_score(i) for i in plain], return_inverse=True)
        rank = dict(zip(plain, rank.tolist()))
        pairs = sorted((known[p[:k]] * size + known[p[k:]], rank[i], i) for p, i in known.items()
                       for k in range(1, len(p)) if p[:k] in known and p[k:] in known)
        self.size = size
        self.keys, ranks, self.merged = (np.array(x, np.int64) for x in zip(*pairs))
        self.ranks = ranks.astype(np.int32)
        #: Pieces that can take part in a better merge than the one that made them: merged one at a time.
        self.alone = np.zeros(size, bool)
        for key, new, _ in pairs:
            for part in divmod(key, size):
                self.alone[part] |= new <= rank[part]
        self.letter = np.full(0x110000, -1, np.int32)
        for p, i in known.items():
            if len(p) == 1:
                self.letter[ord(p)] = i
        self.byte = np.zeros(256, np.int32)
        surface = [b""] * size
        for i in range(size):
            if model.is_byte(i):
                value = int(text[i][3:5], 16)
                self.byte[value], surface[i] = i, bytes([value])
            elif i in rank:
                surface[i] = text[i].replace(SPACE, " ").encode()
        self.surface = np.frombuffer(b"".join(surface), np.uint8)
        self.lengths = np.array([len(x) for x in surface], np.int64)
        self.starts = np.cumsum(self.lengths) - self.lengths

    def _rank(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rank of each pair, and where its rule stands."""
        key = left.astype(np.int64) * self.size + right
        at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
        return np.where((self.keys[at] == key) & (left >= 0) & (right >= 0), self.ranks[at], NEVER), at

    def encode(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of each word; a space in ``data`` stands for the mark of a word's start."""
        code = np.frombuffer(data[ranges(starts, ends - starts)].tobytes().decode().encode("utf-32-le"), np.uint32)
        lead = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
        sizes = lead[ends] - lead[starts]
        symbol = self.letter[np.where(code == 0x20, np.uint32(ord(SPACE)), code)]
        word = np.repeat(np.arange(len(starts)), sizes)
        # Letters outside the vocabulary never merge; their code stays as a negative symbol.
        symbol = np.where(symbol < 0, -code.astype(np.int64) - 1, symbol).astype(np.int64)
        done: list[tuple[np.ndarray, np.ndarray]] = []
        rank = np.full(len(symbol), NEVER, np.int32)
        rule = np.zeros(len(symbol), np.int64)
        inner = np.flatnonzero(word[1:] == word[:-1])
        rank[inner], rule[inner] = self._rank(symbol[inner], symbol[inner + 1])
        while len(symbol):
            first = np.flatnonzero(np.concatenate([[True], word[1:] != word[:-1]]))
            sizes = np.diff(np.append(first, len(word)))
            best = np.minimum.reduceat(rank, first)
            open_words = best < NEVER
            if not open_words.all():
                stay = np.repeat(open_words, sizes)
                done.append((word[~stay], symbol[~stay]))
                word, symbol, rank, rule = word[stay], symbol[stay], rank[stay], rule[stay]
                best, sizes = best[open_words], sizes[open_words]
                if not len(symbol):
                    break
            first = np.cumsum(sizes) - sizes
            hit = np.flatnonzero(rank == np.repeat(best, sizes))
            leftmost = np.ones(len(hit), bool)
            leftmost[1:] = word[hit[1:]] != word[hit[:-1]]
            # Of pairs that overlap in a row, every second one merges.
            fresh = np.ones(len(hit), bool)
            fresh[1:] = hit[1:] != hit[:-1] + 1
            begin = np.flatnonzero(fresh)
            turn = np.arange(len(hit)) - np.repeat(begin, np.diff(np.append(begin, len(hit))))
            new = self.merged[rule[hit]]
            hit = hit[leftmost | ((turn % 2 == 0) & ~self.alone[new])]
            symbol[hit] = self.merged[rule[hit]]
            keep = np.ones(len(symbol), bool)
            keep[hit + 1] = False
            at = np.cumsum(keep)[hit] - 1
            word, symbol, rank, rule = word[keep], symbol[keep], rank[keep], rule[keep]
            touched = np.zeros(len(symbol), bool)
            touched[at] = touched[np.maximum(at - 1, 0)] = True
            changed = np.flatnonzero(touched)
            last = changed == len(symbol) - 1
            follows = np.minimum(changed + 1, len(symbol) - 1)
            value, place = self._rank(symbol[changed], symbol[follows])
            rank[changed] = np.where(last | (word[follows] != word[changed]), NEVER, value)
            rule[changed] = place
        word, symbol = (np.concatenate(x) for x in zip(*done)) if done else (word, symbol)
        order = np.argsort(word, kind="stable")
        word, symbol = word[order], symbol[order]
        unknown = np.flatnonzero(symbol < 0)
        if len(unknown):
            raw = [chr(-x - 1).encode() for x in symbol[unknown].tolist()]
            width = np.ones(len(symbol), np.int64)
            width[unknown] = [len(x) for x in raw]
            word, symbol, from_byte = np.repeat(word, width), np.repeat(symbol, width), np.repeat(symbol < 0, width)
            symbol[from_byte] = self.byte[np.frombuffer(b"".join(raw), np.uint8)]
        return symbol.astype(np.int32), np.bincount(word, minlength=len(starts))

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
        """Text of each list of ids; the first word's space goes, stray bytes become U+FFFD."""
        lengths = self.lengths[ids]
        data = self.surface[ranges(self.starts[ids], lengths)]
        edge = np.concatenate([[0], np.cumsum(lengths)])[offsets]
        text = data.tobytes()
        low = edge[:-1] + (edge[1:] > edge[:-1]) * (data[np.minimum(edge[:-1], max(len(data) - 1, 0))] == 0x20 if len(data) else 0)
        return pa.array([text[a:b].decode("utf-8", "replace") for a, b in zip(low.tolist(), edge[1:].tolist())], pa.string())


def _piece_encoder(path: str) -> Callable:
    return Pieces(path).encode


def _encode(batches: Iterator[pa.RecordBatch], path: str) -> Iterator[pa.RecordBatch]:
    encode = kept_encoder(_piece_encoder, path)
    for batch in batches:
        texts = pc.replace_substring(pc.fill_null(batch["text"], ""), SPACE, " ")
        texts = pc.if_else(pc.equal(texts, ""), "", pc.binary_join_element_wise(" ", texts, ""))
        for first, end, data, offsets in blocks(texts):
            space = data == 0x20
            start = space.copy()
            start[1:] &= ~space[:-1]
            start[offsets[:-1][offsets[:-1] < offsets[1:]]] = True
            starts = np.flatnonzero(start)
            ids, counts = encode(data, starts, np.append(starts[1:], len(data)))
            document = np.searchsorted(offsets, starts, "right") - 1
            lists = id_lists(ids, per_document(counts, document, end - first))
            yield pa.record_batch([batch["doc_id"][first:end], lists], ["doc_id", "ids"])


def encode(docs: DataFrame, model: str) -> DataFrame:
    """``doc_id`` and ``ids`` of every row, without begin or end ids; null texts are empty."""
    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(lambda x: _encode(x, model), f"doc_id {kind}, ids array<int>")


#: Ids of whole rows that are decoded at a time, about.
DECODED = 1 << 18


def _decode(batches: Iterator[pa.RecordBatch], path: str) -> Iterator[pa.RecordBatch]:
    pieces = Pieces(path)
    for batch in batches:
        lists = batch["ids"]
        offsets = np.concatenate([[0], np.cumsum(pc.fill_null(pc.list_value_length(lists), 0).to_numpy(zero_copy_only=False))]).astype(np.int64)
        ids, texts, first = lists.flatten().to_numpy(), [pa.array([], pa.string())], 0
        while first < len(batch):
            end = max(int(np.searchsorted(offsets, offsets[first] + DECODED, "right")) - 1, first + 1)
            texts.append(pieces.decode(ids[offsets[first]:offsets[end]], offsets[first:end + 1] - offsets[first]))
            first = end
        yield batch.append_column("text", pa.concat_arrays(texts))


def decode(encoded: DataFrame, model: str) -> DataFrame:
    """Add the ``text`` that the column ``ids`` stands for."""
    out = encoded.select("doc_id", "ids").withColumn("text", F.lit("")).schema
    out["text"].nullable = True
    return encoded.select("doc_id", "ids").mapInArrow(lambda x: _decode(x, model), out)
