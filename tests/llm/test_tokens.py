"""SentencePiece encoding and packing: exact against the tokenizer libraries."""

from __future__ import annotations

import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from burstmatch.llm.byte_tokens import byte_tokenizer
from burstmatch.llm.packing import difference, divide, pack_documents
from burstmatch.llm.pieces import encode_documents, vocabulary
from burstmatch.llm.queries import tokenizer_path

# Made-up texts with all kinds of white space, scripts and marker strings.
PARTS = [*"abcdefgh ABC  \n\t\r.,!0123éßñ中文😀\x00▁\u200b\xa0'", "the ", " of", "</s>", "<0x0A>", "<|endoftext|>", "\n\n",
         "   ", "word ", "'s", " isn't "]


def texts(n: int, longest: int = 60) -> list[str | None]:
    rng = random.Random(3)
    return [None, "", " ", "\n", "▁", "word " * 3000] + [
        "".join(rng.choices(PARTS, k=rng.randint(0, longest))) for _ in range(n)]


def test_piece_ids_equal_the_library(spark):
    rows = [(i % 90, t, "x") for i, t in enumerate(texts(300))]  # repeated keys
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids string")
    path = tokenizer_path("piece_bpe_32k.model")
    library = vocabulary(path).library
    expected = []
    for key, text, _ in rows:
        ids = library.encode(text or "") + [library.eos_id()]
        expected.append((key, len(ids), " ".join(map(str, ids)), library.decode(ids)))
    assert sorted(map(tuple, encode_documents(docs, path).collect())) == sorted(expected)
    assert encode_documents(docs.limit(0), path).collect() == []


def test_byte_ids_equal_the_library():
    path = tokenizer_path("byte_bpe_50k.json")
    tokens, library = byte_tokenizer(path), Tokenizer.from_file(path)
    for special in (True, False):
        library.encode_special_tokens = not special
        for text in [*texts(3000), "a" * 100_000, "x" + " \n" * 60_000 + "y<|endoftext|>"]:
            expected = library.encode(text or "", add_special_tokens=False).ids
            assert tokens.ids(text, special).tolist() == expected, repr(text)[:200]


@pytest.mark.parametrize("capacity", [16, 1024])
def test_packing_loses_no_token(spark, capacity):
    rows = list(enumerate(texts(200, 400)))
    docs = spark.createDataFrame(rows, "doc_id long, text string").coalesce(2)
    path = tokenizer_path("byte_bpe_50k.json")
    pieces = pack_documents(docs, path, capacity=capacity, group=8).collect()
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for p in pieces:
        assert len(p.ids) == 4 * p.length > 0 and zlib.crc32(p.ids) == p.ids_crc32
        by_doc[p.doc_id].append((p.start, p.length, bytes(p.ids), p.doc_tokens))
        by_sequence[p.sequence_id].append((p.offset, p.length))
    for key, text in rows:
        own = sorted(by_doc[key])
        whole = byte_tokenizer(path).ids(text).astype("<u4").tobytes() + bytes(4)
        assert b"".join(x[2] for x in own) == whole and {x[3] for x in own} == {len(whole) // 4}
    for own in by_sequence.values():
        at = 0
        for offset, length in sorted(own):
            assert offset == at
            at += length
        assert at <= capacity
    assert pack_documents(docs.limit(0), path).collect() == []


def test_differencing_gives_near_equal_windows():
    sizes = np.random.default_rng(1).integers(1, 257, 1200)
    window, sums = difference(sizes, 150)
    assert sorted(np.bincount(window, sizes).astype(int)) == sorted(sums) and sums.max() - sums.min() < 40
    assert np.bincount(divide([700, 700, 700], 1000)).tolist() == [1, 1, 1]  # two windows could not hold them
