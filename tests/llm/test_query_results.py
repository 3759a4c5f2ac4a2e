"""Every column of the queries on documents and pages, against plain Python and the
tokenizers' own libraries, on tables made up for the test: null, empty and repeated
texts, odd white space, and a column whose name the operators might use themselves."""

from __future__ import annotations

import hashlib
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
import sentencepiece
import tokenizers

import corpus_pipeline
from burstmatch.llm import queries

rng = random.Random(29)
WORDS = [f"word{i}" for i in range(400)] + ["#", "<b>", "Grüße", "日本語"]


def prose(n: int) -> str:
    return "".join(rng.choice(WORDS) + rng.choice([" ", " ", " ", "  ", "\n", "\t"]) for _ in range(n))


PASSAGE, LONG = prose(70), prose(3000)
TEXTS = [None, "", " \n ", "one two three", "one two three", prose(60), PASSAGE + prose(90), prose(40) + PASSAGE + prose(30),
         LONG, LONG + " end", "again and again " * 40, "a line\n" * 3 + prose(80), "no break \x0b here", PASSAGE]
DOCS = {10 * i + 1: text for i, text in enumerate(TEXTS)}


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> str:
    path = str(tmp_path_factory.mktemp("documents"))
    rows = [(key, text, "en", f"site{key % 3}.example.org", len(text or ""), "x") for key, text in DOCS.items()]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, words string")
    docs.write.parquet(f"{path}/documents.parquet")
    return path


def by_id(rows) -> dict:
    rows = rows.collect()
    found = {r.doc_id: r for r in rows}
    assert len(rows) == len(found) and found.keys() == DOCS.keys()
    return found


def test_piece_ids(spark, folder):
    model = sentencepiece.SentencePieceProcessor(model_file=queries.tokenizer_path("piece_bpe_32k.model"))
    for key, r in by_id(queries.piece_ids(spark, folder)).items():
        ids = model.encode(DOCS[key] or "", add_eos=True)
        assert (r.n_tokens, r.ids_sha256) == (len(ids), sha(" ".join(map(str, ids))))
        assert r.decoded_sha256 == sha(model.decode(ids))


def test_packed_documents(spark, folder):
    model = tokenizers.Tokenizer.from_file(queries.tokenizer_path("byte_bpe_50k.json"))
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in queries.packed_documents(spark, folder).collect():
        pieces[r.doc_id].append(r)
        sequences[r.sequence_id].append((r.offset, r.length))
    assert pieces.keys() == DOCS.keys()
    for key, own in pieces.items():
        ids = np.array([*model.encode(DOCS[key] or "", add_special_tokens=False).ids, 0], "<u4")
        at = 0
        for r in sorted(own, key=lambda r: r.start):
            assert (r.start, r.doc_tokens) == (at, len(ids))
            at += r.length
            assert r.ids_crc32 == zlib.crc32(ids[r.start:at].tobytes())
        assert at == len(ids)
    for own in sequences.values():
        at = 0
        for offset, length in sorted(own):
            assert offset == at
            at += length
        assert at <= 1024


def test_document_quality(spark, folder):
    for key, r in by_id(queries.document_quality(spark, folder)).items():
        text, own = DOCS[key] or "", words(DOCS[key])
        windows = [tuple(own[i:i + 3]) for i in range(len(own) - 2)]
        often = Counter(windows)
        repeated = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(3)}
        lines = [line for line in text.split("\n") if words(line)]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == (
            len(own), sum(map(len, own)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated))
        assert r.base_failed == (len(own) < 50 or 100 * len(repeated) > 50 * len(own))
        assert not (r.base_failed and r.kept)


def test_near_copies(spark, folder):
    sets = {}
    for key, text in DOCS.items():
        own = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[key] = {tuple(own[i:i + 5]) for i in range(max(len(own) - 4, min(len(own), 1)))}
    component = {key: key for key in DOCS}
    for _ in DOCS:
        for a, x in sets.items():
            for b, y in sets.items():
                if x and y and 100 * len(x & y) >= 80 * len(x | y):
                    component[a] = component[b] = min(component[a], component[b])
    got = by_id(queries.near_copies(spark, folder))
    assert {key: (r.n_shingles, r.component_id) for key, r in got.items()} == {
        key: (len(sets[key]), component[key]) for key in DOCS}
    assert len(set(component.values())) < len(DOCS) - 1


def test_unrepeated_text(spark, folder):
    seen, got = set(), by_id(queries.unrepeated_text(spark, folder))
    for key in sorted(DOCS):
        own = words(DOCS[key])
        windows = [tuple(own[i:i + 50]) for i in range(len(own) - 49)]
        gone = {i + k for i, w in enumerate(windows) if w in seen for k in range(50)}
        seen.update(windows)
        kept = " ".join(w for i, w in enumerate(own) if i not in gone)
        assert (got[key].n_words, got[key].n_removed, got[key].kept_sha256) == (len(own), len(gone), sha(kept))


def test_toxicity_is_learnt_without_the_held_out_fifth(spark, sf_small):
    rows = queries.toxicity_scores(spark, sf_small).collect()
    assert len(rows) == queries.read_table(spark, sf_small, "documents").count()
    for r in rows:
        assert r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 5 == 0)
        assert 0 <= r.score <= 1 and r.predicted == (r.score >= 0.5)


def test_page_texts(spark, tmp_path):
    pages = [(1, "https://a.example.org/1", "<body><nav>Menu</nav><article><h1>A &amp; B</h1><p>First \n  line</p></article></body>"),
             (2, None, None), (3, "", ""), (4, "https://a.example.org/4", "<p>Ünder <b>way</b></p><script>x()</script>")]
    spark.createDataFrame(pages, "page_id long, url string, html string").write.parquet(f"{tmp_path}/pages.parquet")
    got = {r.page_id: (r.url, r.text, r.n_chars) for r in queries.page_texts(spark, str(tmp_path)).collect()}
    assert got == {1: (pages[0][1], "A & B\n\nFirst line", 17), 2: (None, "", 0), 3: ("", "", 0), 4: (pages[3][1], "Ünder way", 9)}


def test_pipeline_on_odd_and_empty_tables(spark, folder, sf_small, tmp_path):
    """Of texts that equal each other one stays; texts without words all do. The last
    document goes too: it is one passage, which earlier documents have."""
    docs = queries.read_table(spark, folder, "documents").drop("words")
    for name, rows in (("odd", docs), ("none", docs.limit(0))):
        rows.write.parquet(f"{tmp_path}/{name}/documents.parquet")
        queries.read_table(spark, sf_small, "labels").write.parquet(f"{tmp_path}/{name}/labels.parquet")
    kept = {r.doc_id for r in corpus_pipeline.run(spark, f"{tmp_path}/odd").collect()}
    assert kept == DOCS.keys() - {41, 91, 131}
    assert corpus_pipeline.run(spark, f"{tmp_path}/none").collect() == []
