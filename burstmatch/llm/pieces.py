"""Encoding and decoding with merge-type SentencePiece vocabularies.

A text becomes a row of symbols (its characters, spaces written as ``▁``). An
agenda holds every adjacent pair that forms a vocabulary piece, best score
first, leftmost first among equals; the best pair is merged and its new
neighbours join the agenda, until no pair is left. Pieces never reach across a
space or a line break, so the merging is done once for each distinct word and
remembered. Every newly merged word of an Arrow batch is checked against the
sentencepiece library before the batch is returned.
"""

from __future__ import annotations

import functools
import re
from collections.abc import Iterable, Iterator
from heapq import heapify, heappop, heappush

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SPACE = "▁"
# Distinct words remembered by a worker, about 250 bytes each.
REMEMBERED_WORDS = 1_000_000
_SEGMENT = re.compile(f"{SPACE}+[^{SPACE}\n]*|\n[^{SPACE}\n]*|[^{SPACE}\n]+")


class _Words(dict):
    """Ids of each word as text; a word that is missing is merged on access."""

    def __init__(self, vocabulary: PieceVocabulary):
        self.vocabulary = vocabulary
        self.unchecked: list[str] = []

    def __missing__(self, word: str) -> str:
        self.unchecked.append(word)
        return self.vocabulary.remember(word, self.vocabulary.merge(self.vocabulary.symbols(word)))


class PieceVocabulary:
    """Encoder and decoder for one merge-type model file with byte fallback.

    Words are keyed as they are cut from a text: ``\\n...`` after a line break,
    ``▁▁...`` after several spaces, otherwise the bare word that follows one
    space (or starts the text, which the model treats alike).
    """

    def __init__(self, model_file: str):
        from sentencepiece import SentencePieceProcessor

        self.library = lib = SentencePieceProcessor(model_file=model_file)
        size = range(lib.get_piece_size())
        pieces = [lib.id_to_piece(i) for i in size]
        self.ids = {pieces[i]: i for i in size if not (lib.is_control(i) or lib.is_unknown(i) or lib.is_byte(i))}
        # Pieces by falling score; equal scores share a rank.
        scores = {s: rank for rank, s in enumerate(sorted({lib.get_score(i) for i in self.ids.values()}, reverse=True))}
        self.ranks = {piece: scores[lib.get_score(i)] for piece, i in self.ids.items()}
        self.byte_ids = [lib.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        self.plain = [p.replace(SPACE, " ").encode() if p in self.ids else b"" for p in pieces]
        for byte, i in enumerate(self.byte_ids):
            self.plain[i] = bytes([byte])
        self.end_id = lib.eos_id()
        if any(SPACE in p.lstrip(SPACE) or "\n" in p for p in self.ids):
            raise ValueError(f"{model_file}: pieces reach across spaces or line breaks")
        if not all(map(lib.is_byte, self.byte_ids)):
            raise ValueError(f"{model_file}: the vocabulary has no byte fallback")
        self.words = _Words(self)
        self.decoded: dict[str, str] = {}

    @staticmethod
    def symbols(word: str) -> str:
        return word if word[0] in ("\n", SPACE) else SPACE + word

    def merge(self, text: str) -> list[int]:
        """The ids of one segment, by the agenda of adjacent pairs."""
        ranks, parts, end = self.ranks, list(text), len(text)
        after = list(range(1, end + 1))
        before = list(range(-1, end - 1))
        # An entry is the rank of the merged piece, then the position of its left part.
        agenda = [ranks[pair] << 32 | i for i, pair in enumerate(map(str.__add__, parts, parts[1:])) if pair in ranks]
        heapify(agenda)
        while agenda:
            entry = heappop(agenda)
            left = entry & 0xFFFFFFFF
            right = after[left]
            if right == end or not parts[left]:
                continue
            pair = parts[left] + parts[right]
            if ranks.get(pair) != entry >> 32:  # a part has been merged elsewhere since
                continue
            parts[left], parts[right] = pair, ""
            after[left] = right = after[right]
            if right < end:
                before[right] = left
                if (rank := ranks.get(pair + parts[right])) is not None:
                    heappush(agenda, rank << 32 | left)
            if (earlier := before[left]) >= 0 and (rank := ranks.get(parts[earlier] + pair)) is not None:
                heappush(agenda, rank << 32 | earlier)
        out: list[int] = []
        for part in filter(None, parts):
            known = self.ids.get(part)
            out.extend([known] if known is not None else [self.byte_ids[b] for b in part.encode()])
        return out

    def decode(self, ids: Iterable[int]) -> str:
        """The text of ``ids``, with the leading space of the first word."""
        return b"".join(map(self.plain.__getitem__, ids)).decode(errors="replace")

    def remember(self, word: str, ids: list[int]) -> str:
        self.decoded[word] = self.decode(ids)
        known = self.words[word] = " ".join(map(str, ids))
        return known

    def cut(self, text: str) -> list[str]:
        """The keys of the words of ``text``, none for an empty text."""
        if not text:
            return []
        text = text.replace(SPACE, " ")
        words = text.replace("\n", " \n").split(" ")
        if "" in words:  # several spaces together, or at either end
            return [w[1:] if w[0] == SPACE and w[1:2] not in ("", SPACE) else w
                    for w in _SEGMENT.findall(SPACE + text.replace(" ", SPACE))]
        return words

    def check_new_words(self) -> int:
        """Compares words merged since the last call with the library; the
        library's ids win. Returns how many differed."""
        new, self.words.unchecked = self.words.unchecked, []
        # The library puts a space in front of a text. A line break in front of
        # each word keeps it apart; the ids of both are left out again.
        texts = ["\n" + self.symbols(w).replace(SPACE, " ") for w in new]
        differing = 0
        for word, ids in zip(new, self.library.encode(texts, num_threads=1)):
            if " ".join(map(str, ids[2:])) != self.words[word]:
                self.remember(word, ids[2:])
                differing += 1
        return differing

    def encode_batch(self, texts: list[str | None]) -> tuple[list[int], list[str], list[str]]:
        """Counts, ids (decimal, joined by spaces, end id last) and decoded
        texts of a batch."""
        if len(self.words) > REMEMBERED_WORDS:
            self.words.clear()
            self.decoded.clear()
        cuts = [self.cut(t or "") for t in texts]
        end = str(self.end_id)
        while True:
            ids = [" ".join([*map(self.words.__getitem__, c), end]) for c in cuts]
            if not self.check_new_words():
                break
        decoded = ["".join(map(self.decoded.__getitem__, c))[1:] for c in cuts]
        return [i.count(" ") + 1 for i in ids], ids, decoded


@functools.lru_cache(maxsize=2)
def vocabulary(model_file: str) -> PieceVocabulary:
    """The vocabulary of a file, loaded once in each worker."""
    return PieceVocabulary(model_file)


def encode_documents(docs: DataFrame, model_file: str, text: str = "text",
                     key: str = "doc_id") -> DataFrame:
    """``key, n_tokens, ids, decoded`` for every row of ``docs``.

    ``ids`` are the decimal ids of the whole text joined by one space, with
    the end id last; ``decoded`` is the text they decode to. A null text counts
    as empty: its only id is the end id. Rows with equal keys are encoded each
    on its own; other columns are ignored. ``model_file`` must be readable on
    every executor. One pass without a shuffle.
    """
    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = vocabulary(model_file)
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                n, ids, decoded = encoder.encode_batch(part.column(1).to_pylist())
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array(n, pa.int64()), pa.array(ids, pa.string()),
                     pa.array(decoded, pa.string())], ["key", "n_tokens", "ids", "decoded"])

    kind = rows.schema["key"].dataType.simpleString()
    out = rows.mapInArrow(run, f"key {kind}, n_tokens long, ids string, decoded string")
    return out.withColumnRenamed("key", key)
