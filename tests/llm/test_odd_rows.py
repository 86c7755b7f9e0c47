"""Odd rows: nulls, empty and long texts, repeated rows, clashing column names and empty tables."""

import os

import pytest
from tokenizers import Tokenizer

from teamscore.llm import balanced_shards, piece_encoding, quality_rules, similar_vectors, web_archives, window_packing
from teamscore.llm.scratch import new_folder

WORDS = " ".join(f"word{i % 700}" for i in range(6000))
TEXTS = [None, "", " \n ", "a", "a", WORDS, WORDS, "Ünï 😀 * <b>\nx\nx", "z" * 5000]


@pytest.fixture()
def docs(spark):
    return spark.createDataFrame([(i, t, None if i % 2 else "en", "s", 1, 2) for i, t in enumerate(TEXTS)],
                                 "doc_id long, text string, lang string, source string, shard int, n_words int").repartition(2)


def test_packing_loses_no_id(docs):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    rows = window_packing.pack(docs, path).collect()
    tokenizer = Tokenizer.from_file(path)
    for i, text in enumerate(TEXTS):
        pieces = sorted((r.start, r.ids) for r in rows if r.doc_id == i)
        assert sum((ids for _, ids in pieces), []) == tokenizer.encode(text or "", add_special_tokens=False).ids + [1]
    for sequence in {r.sequence_id for r in rows}:
        at = 0
        for r in sorted((r for r in rows if r.sequence_id == sequence), key=lambda r: r.offset):
            assert r.offset == at
            at += len(r.ids)
        assert at <= 2048
    assert window_packing.pack(docs.limit(0), path).count() == 0


def test_pieces_equal_the_library(docs):
    from sentencepiece import SentencePieceProcessor

    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    model = SentencePieceProcessor(model_file=path)
    for r in piece_encoding.decode(piece_encoding.encode(docs, path), path).collect():
        ids = model.encode(TEXTS[r.doc_id] or "")
        assert (r.ids, r.text) == (ids, model.decode(ids))


def test_shards_are_even_and_copies_together(docs):
    rows = balanced_shards.shard_documents(docs, 4).collect()
    sizes = [sorted(r.slot for r in rows if r.shard == s) for s in range(4)]
    assert all(x == list(range(len(x))) for x in sizes) and max(map(len, sizes)) - min(map(len, sizes)) <= 1
    shard = {r.doc_id: r.shard for r in rows}
    assert shard[3] == shard[4] and shard[5] == shard[6]
    assert balanced_shards.shard_documents(docs.limit(0)).count() == 0


def test_text_counts(docs):
    rows = {r.doc_id: r for r in quality_rules.judge(docs).collect()}
    assert [rows[i].n_words for i in range(9)] == [0, 0, 0, 1, 1, 6000, 6000, 6, 1]
    assert (rows[7].n_symbols, rows[7].n_dup_lines, rows[7].word_chars) == (3, 1, 10)
    assert rows[5].n_repeat_words == 6000 and rows[5].base_failed and not rows[5].kept


def test_vectors_without_a_direction_link_with_nothing(spark):
    vectors = [[1.0, 0.0], [2.0, 0.1], [1.0, 0.0], [0.0, 1.0], [0.0, 0.0], None, [1.0, None], [float("nan"), 1.0], [1.0]]
    rows = sorted(similar_vectors.link_vectors(spark.createDataFrame(list(enumerate(vectors)), "vec_id long, embedding array<float>")).collect())
    assert [r.n_links for r in rows] == [2, 2, 2, 0, 0, 0, 0, 0, 0]
    assert [r.component_id for r in rows] == [0, 0, 0, 3, 4, 5, 6, 7, 8]


def test_archives_give_every_page_back(spark):
    pages = spark.createDataFrame([(i, "http://a.example/x y", t) for i, t in enumerate(TEXTS)], "page_id long, url string, html string")
    folder = new_folder(spark, "archives")
    folder = folder if "://" in folder else f"file://{folder}"
    rows = {r.page_id: r for r in web_archives.read(web_archives.write(pages, folder), folder).collect()}
    for i, text in enumerate(TEXTS):
        first = [t or "" for t in TEXTS].index(text or "")
        assert rows[i].refers_to == (None if first == i else first)
        assert rows[first].payload == (text or "").encode() and rows[i].payload_bytes == len((text or "").encode())
