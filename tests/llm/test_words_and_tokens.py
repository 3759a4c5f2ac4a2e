"""Repeating word sequences, token correspondence and the byte network, on
texts made up for the tests."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter

from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from burstmatch.llm.byte_network import score_quality, train_byte_network
from burstmatch.llm.queries import quality_scores, token_alignment, tokenizer_path, word_run_report
from burstmatch.llm.token_links import common_ends, link_tokens
from burstmatch.llm.word_runs import collapse, find_word_runs, word_runs


def plain_runs(words: list) -> list[tuple[int, int, int]]:
    """All runs, by trying every period from every word."""
    found: dict[tuple[int, int], int] = {}
    for q in range(1, len(words) // 2 + 1):
        i = 0
        while i + q < len(words):
            j = i
            while j + q < len(words) and words[j] == words[j + q]:
                j += 1
            if j > i and j + q - i >= max(12, 2 * q):
                found.setdefault((i, j + q), q)
            i = j + 1
    return sorted(((i, j - i, q) for (i, j), q in found.items()), key=lambda r: (r[0], r[2]))


def repetitive_words(rng: random.Random) -> list[bytes]:
    words: list[bytes] = []
    letters = rng.choice([1, 2, 3, 5, 30])
    for _ in range(rng.randint(0, 6)):
        unit = [b"%d" % rng.randrange(letters) for _ in range(rng.randint(1, 15))]
        part = unit * rng.choice([1, 1, 2, 3, 7])
        words += part[:len(part) - rng.randrange(len(unit))]
    return words


def test_runs_equal_a_plain_search():
    rng = random.Random(4)
    for _ in range(150):
        documents = [repetitive_words(rng) for _ in range(rng.randint(0, 8))]
        assert word_runs(documents) == [plain_runs(d) for d in documents]
    long = [b"a"] * 100_000 + [b"%d" % (i % 30_000) for i in range(70_000)]
    assert word_runs([long]) == [[(0, 100_000, 1), (100_000, 70_000, 30_000)]]


def test_runs_of_odd_documents(spark):
    words = "x a b a b a b a b a b a b a y"
    texts = [None, "", " \n", words, words.replace(" ", "\n\t "), "é " * 12, "w\xa0w " * 12, "once more"]
    docs = spark.createDataFrame([(i % 6, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, runs string")
    rows = find_word_runs(docs).collect()
    expected = []
    for i, text in enumerate(texts):
        own = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        runs = plain_runs(own)
        dropped = {k for start, length, period in runs for k in range(start + period, start + length)}
        left = " ".join(w for k, w in enumerate(own) if k not in dropped)
        expected.append((i % 6, len(own), runs, left))
        assert b" ".join(collapse([w.encode() for w in own], runs)).decode() == left
    assert sorted((r.doc_id, r.n_words, [tuple(x) for x in r.runs], r.collapsed) for r in rows) == sorted(expected)
    assert find_word_runs(docs.limit(0)).collect() == []


def test_run_report(spark):
    docs = spark.createDataFrame([(1, "s " + "a b " * 6 + "c " * 13 + "d"), (2, "nothing repeats")], "doc_id long, text string")
    got = {r.doc_id: tuple(r)[1:] for r in word_run_report(docs).collect()}

    def checksum(text: str) -> str:
        return hashlib.sha256(text.encode()).hexdigest()

    assert got == {1: (2, 13, 13, 1, 13000, checksum("1,12,2\n13,13,1\n"), checksum("s a b c d")),
                   2: (0, None, None, None, None, checksum(""), checksum("nothing repeats"))}


def test_common_ends():
    rng = random.Random(6)
    for _ in range(500):
        a, b = (sorted(rng.sample(range(1, 400), rng.randint(0, k))) for k in (30, 300))
        here, there = common_ends(a, b)
        assert [a[i] for i in here] == [b[i] for i in there] == sorted(set(a) & set(b))


def token_bytes(library: SentencePieceProcessor, i: int) -> bytes:
    piece = library.id_to_piece(i)
    return bytes([int(piece[3:5], 16)]) if library.is_byte(i) else piece.replace("▁", " ").encode()


def test_token_links_equal_a_plain_count(spark, workdir):
    rng = random.Random(8)
    parts = ["the ", "walking ", " of", "é", "中文", "😀", "\n", "  ", "isn't ", "<|endoftext|>", "</s>", "0x1F ", "Straße "]
    texts = [None, "", " ", "a ▁ b", "word " * 2000] + ["".join(rng.choices(parts, k=rng.randint(1, 60))) for _ in range(150)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    docs.write.parquet(f"{workdir}/documents.parquet")
    a_library = Tokenizer.from_file(tokenizer_path("byte_bpe_50k.json"))
    a_library.encode_special_tokens = True
    b_library = SentencePieceProcessor(model_file=tokenizer_path("piece_bpe_32k.model"))
    links, expected = {}, {}
    for key, text in enumerate(texts):
        b = b_library.encode(text or "")
        spelt = b"".join(token_bytes(b_library, i) for i in b)
        if not text or spelt != b" " + text.encode():
            links[key], expected[key] = [], (0, 0, "")
            continue
        encoded = a_library.encode(" " + text, add_special_tokens=False)
        # The library gives places in characters, the last byte's for a character in parts.
        a_ends, end = [], 0
        for token in encoded.tokens:
            end += len(token)  # one character for each byte
            a_ends.append(end)
        b_ends, end = [], 0
        for i in b:
            end += len(token_bytes(b_library, i))
            b_ends.append(end)
        groups, a_from, b_from = [], 0, 0
        links[key] = []
        for end in sorted(set(a_ends) & set(b_ends)):
            a_to, b_to = a_ends.index(end) + 1, b_ends.index(end) + 1
            groups.append(",".join(map(str, encoded.ids[a_from:a_to])) + "|" + ",".join(map(str, b[b_from:b_to])))
            links[key].append((encoded.ids[a_to - 1], b[b_to - 1]))
            a_from, b_from = a_to, b_to
        expected[key] = (len(encoded.ids), len(b), ";".join(groups))
    count = Counter(pair for own in links.values() for pair in own)
    best = {b: max(n for (_, other), n in count.items() if other == b) for _, b in count}
    for r in token_alignment(spark, workdir).collect():
        n_a, n_b, groups = expected[r.doc_id]
        own = links[r.doc_id]
        digest = hashlib.sha256(groups.encode()).hexdigest() if groups else ""
        assert tuple(r)[1:] == (n_a, n_b, len(own), len(own), sum(count[p] == best[p[1]] for p in own),
                                sum(count[p] for p in own), digest)
    files = tokenizer_path("byte_bpe_50k.json"), tokenizer_path("piece_bpe_32k.model")
    assert {r.doc_id: r.groups for r in link_tokens(docs, *files).collect()} == {k: e[2] for k, e in expected.items()}
    assert link_tokens(docs.limit(0), *files).collect() == []


def test_byte_network_on_held_out_texts(spark, workdir):
    rng = random.Random(9)
    rows = []
    for i in range(500):
        words = ["".join(rng.choices("aeioulnrst", k=rng.randint(2, 8))) for _ in range(rng.randint(20, 200))]
        rows.append((i, " ".join(w + "#%" * (i % 3 == 0) for w in words), int(i % 3 > 0)))
    rows += [(1000, None, None), (1001, "", None), (1002, "x" * 300_000, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    docs.write.parquet(f"{workdir}/documents.parquet")
    docs.select("doc_id", "quality").write.parquet(f"{workdir}/labels.parquet")
    got = quality_scores(spark, workdir).collect()
    held_out = [r for r in got if r.held_out and r.doc_id < 1000]
    assert len(got) == len(rows) and len(held_out) > 70 and all(0 <= r.score <= 1 for r in got)
    assert sum(r.predicted == (r.doc_id % 3 > 0) for r in held_out) >= 0.97 * len(held_out)
    scores = {r.doc_id: r.score for r in got}
    assert scores[1000] == scores[1001]
    assert train_byte_network(docs, docs.limit(0)) is None
    assert {r.quality_score for r in score_quality(docs, None).collect()} == {0.5}
