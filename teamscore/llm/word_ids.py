"""Token ids of many words, each distinct word encoded once.

Text repeats its words, so a Python worker remembers the ids of those it has met, also from one
task to the next. The memory is bounded: it starts anew when it holds ``limit`` words.
"""

from __future__ import annotations

import os
from collections.abc import Callable

import numpy as np
import pyarrow as pa

from .flat import Hashes


def ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Positions starts[i] .. starts[i] + counts[i] - 1 for every i, joined."""
    ends = np.cumsum(counts)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - ends + counts, counts)


class WordIds:
    """``encode`` takes byte data with starts and ends of words; it returns all ids and each word's count."""

    def __init__(self, encode: Callable, limit: int = 1 << 20):
        self.encode, self.limit = encode, limit
        self._clear()

    def _clear(self) -> None:
        self.hashes = np.zeros(0, np.uint64)
        self.starts = self.counts = np.zeros(0, np.int64)
        self.ids = np.zeros(0, np.int32)

    def _learn(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray, hashes: np.ndarray) -> None:
        ids, counts = self.encode(data, starts, ends)
        new = np.cumsum(counts) - counts + len(self.ids)
        self.ids = np.concatenate([self.ids, ids.astype(np.int32)])
        at = np.searchsorted(self.hashes, hashes)  # both are in order
        self.hashes, self.starts, self.counts = (
            np.insert(old, at, more) for old, more in ((self.hashes, hashes), (self.starts, new), (self.counts, counts)))

    def __call__(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray, hashes: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all the words, joined, and how many each word has; ``hashes`` are the words' own if known."""
        if not len(starts):
            return np.zeros(0, np.int32), np.zeros(0, np.int64)
        named, first, back = np.unique(Hashes(data).of(starts, ends) if hashes is None else hashes, return_index=True, return_inverse=True)
        if len(self.hashes) > self.limit:
            self._clear()
        at = np.searchsorted(self.hashes, named)
        known = np.zeros(len(named), bool)
        inside = at < len(self.hashes)
        known[inside] = self.hashes[at[inside]] == named[inside]
        if not known.all():
            new = first[~known]
            self._learn(data, starts[new], ends[new], named[~known])
            at = np.searchsorted(self.hashes, named)
        at = at[back]
        counts = self.counts[at]
        return self.ids[ranges(self.starts[at], counts)], counts


def per_document(counts: np.ndarray, document: np.ndarray, documents: int) -> np.ndarray:
    """Offsets of each document's ids, from each word's count and document."""
    return np.concatenate([[0], np.cumsum(np.bincount(document, counts, documents).astype(np.int64))])


def library_encoder(path: str) -> Callable:
    """Encode words with a tokenizer file of the ``tokenizers`` library.

    Right for tokenizers that drop white space and never join ids across it.
    """
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)

    def encode(data, starts, ends):
        text = data.tobytes()
        found = [x.ids for x in tokenizer.encode_batch_fast(
            [text[a:b].decode() for a, b in zip(starts.tolist(), ends.tolist())], add_special_tokens=False)]
        counts = np.fromiter(map(len, found), np.int64, len(found))
        return np.fromiter((i for ids in found for i in ids), np.int32, int(counts.sum())), counts

    return encode


#: Encoders of this Python worker.
_kept: dict[tuple, WordIds] = {}


def kept_encoder(make: Callable[[str], Callable], path: str) -> WordIds:
    """The worker's encoder for ``make(path)``, with the words that earlier tasks have met."""
    if (make, path) not in _kept:
        _kept[make, path] = WordIds(make(path))
    return _kept[make, path]


def tokenizer_folder() -> str:
    """The folder of public tokenizer files named by the environment."""
    return os.environ["TOKENIZER_DIR"]


def id_lists(ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(offsets.astype(np.int32), ids.astype(np.int32, copy=False))
