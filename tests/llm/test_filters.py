"""Toxicity, URL, quality and line filters on rows made up for the tests."""

from __future__ import annotations

import random
import re
import time
from collections import Counter

from burstmatch.llm.host_rules import judge_documents, measure_documents
from burstmatch.llm.line_spread import remove_spread_lines
from burstmatch.llm.toxicity import HARMLESS, fold, score_toxicity, train_toxicity, weigh
from burstmatch.llm.urls import judge_urls, train_url_model

WORDS = [a + b for a in ("lo", "mer", "ta", "si", "un") for b in ("ren", "dal", "vi", "no", "kest", "mu")]


def test_toxicity_is_learned_and_held_out(spark):
    rng = random.Random(5)
    rows = []
    for i in range(600):
        words = rng.choices(WORDS, k=rng.randint(5, 80))
        if toxic := i % 5 == 0:
            for _ in range(3):
                words.insert(rng.randrange(len(words)), rng.choice(["blorgo", "Zwackel", "GRUMPFig", "grumpfen"]))
        rows.append((i, " ".join(words), int(toxic), "x"))
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int, toxicity string")
    labels = docs.where("doc_id < 400").select("doc_id", "toxic")
    model = train_toxicity(docs, labels)
    scored = score_toxicity(docs, model).where("doc_id >= 400").collect()
    assert sum((r.toxicity >= 0.5) == bool(r.toxic) for r in scored) >= 0.97 * len(scored)
    odd = spark.createDataFrame([(1, None), (2, ""), (3, "bl0rg0 zwаckel " * 500)], "doc_id long, text string")
    scores = {r.doc_id: r.toxicity for r in score_toxicity(odd, model).collect()}
    assert scores[1] == scores[2] < 0.5 < scores[3] <= 1
    assert score_toxicity(odd.limit(0), model).collect() == []
    assert score_toxicity(odd, train_toxicity(docs, labels.limit(0))).where("toxicity > 0.5").count() == 0


def test_harmless_phrases_and_folding():
    entries = (("clown", 2.0), ("trash", 3.0))
    assert fold("Tr4sh, СLÓWN!") == " trash clown "
    assert weigh("a clown fish in the trash can", entries)[0] == 0
    assert weigh("a clown, a fish", entries)[0] == 2
    assert weigh("clowns and uptrash", entries)[0] == 2
    rng = random.Random(3)
    for _ in range(200):
        words = rng.choices(["clown", "fish", "class", "trash", "can", "bin", "a"], k=rng.randint(0, 30))
        phrases = [p.split() for p in HARMLESS]
        excepted = {i + k for i in range(len(words)) for p in phrases if words[i:i + len(p)] == p for k in range(len(p))}
        assert weigh(" ".join(words), entries)[0] == sum(
            dict(entries).get(w, 0) for i, w in enumerate(words) if i not in excepted)


def test_search_time_grows_with_the_text():
    def seconds(phrases: int) -> float:
        started = time.process_time()
        weigh("class clown " * phrases, (("clown", 2.0),))
        return time.process_time() - started

    seconds(1000)
    assert seconds(80_000) < 40 * max(seconds(8000), 0.005)  # squared, it would be 100 times


def test_urls(spark):
    labelled = spark.createDataFrame(
        [(f"http://{h}.org/en/{i}", b) for b, hosts in enumerate((("garden", "river", "museum"), (
            "cheap-pills", "cheap-bets", "pills-now"))) for i, h in enumerate(hosts)] + [(None, 0), ("x", None)],
        "url string, blocked int")
    urls = [("HTTP://Www.A.Example.Com/en/x?q#f", "www.a.example.com", "/en/x", "example.com/en/", "block"),
            ("http://notexample.com/en/", "notexample.com", "/en/", "com/", "allow"),
            ("http://b.com", "b.com", "", None, "allow"), ("http://a://b", "a:", "//b", None, "allow"),
            ("no scheme", "", "", None, "allow"), (None, "", "", None, "allow"), ("", "", "", None, "allow"),
            ("http://my-cheap-pills.org/en/9", "my-cheap-pills.org", "/en/9", None, "block"),
            ("http://r.org/" + "é/" * 20000, "r.org", "/" + "é/" * 20000, None, None)]
    pages = spark.createDataFrame([(i, u[0], "x") for i, u in enumerate(urls)], "page_id long, url string, host string")
    rules = [("com", "/", "allow"), ("example.com", "/en/", "block")]
    got = {r.page_id: r for r in judge_urls(pages, rules, train_url_model(labelled)).collect()}
    for i, (_, host, path, rule, verdict) in enumerate(urls):
        assert (got[i].host, got[i].path, got[i].rule) == (host, path, rule)
        assert verdict in (None, got[i].verdict) or not host


def _measures(text: str | None) -> tuple:
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    n = Counter(windows)
    covered = {i + k for i, w in enumerate(windows) if n[w] > 1 for k in range(3)}
    lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")),
            len(lines) - len(set(lines)), len(covered))


def test_quality_measures_equal_a_plain_count(spark):
    rng = random.Random(2)
    texts = [None, "", " \n\t", "a b a b a b a", "x y z\nx y z\n\n x y z", "é中 #*\xa0x\r\ny", "w " * 30000] + [
        "".join(rng.choice(["a", "b", "c&", "d", "éé"]) + rng.choice([" ", "\n", "  ", "\t"])
                for _ in range(rng.randint(0, 60))) for _ in range(200)]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, words string")
    got = {r[0]: tuple(r[1:]) for r in measure_documents(docs).collect()}
    assert got == {i: _measures(t) for i, t in enumerate(texts)}


def test_domains_that_mostly_fail_are_given_up(spark):
    good = " ".join(f"w{i}" for i in range(60))
    rows = [(i, good if i % 10 else "short", "good") for i in range(300)] + [
        (1000 + i, "short" if i % 10 else good, "bad") for i in range(200)] + [(2000, good, "new"), (2001, good, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    got = judge_documents(docs).collect()
    kept = {r.doc_id for r in got if r.kept}
    assert kept == {i for i, t, s in rows if t == good and s != "bad"} and len(got) == len(rows)
    assert judge_documents(docs.limit(0)).collect() == []


def test_lines_on_many_sites_are_cut(spark):
    own = "this line belongs to document {} and to nothing else at all"
    rows = []
    for site in range(30):
        lines = [own.format(site), "", own.format(-site)]
        lines += ["All made-up rights reserved."] * (site < 8) + ["On seven sites only."] * (site < 7)
        rows.append((site, "\n".join(lines), f"s{site}", "x"))
    copy = "a whole page\nthat many sites carry"
    rows += [(100 + i, copy, f"s{i}", "x") for i in range(20)] + [(200, None, "s1", "x"), (201, "", None, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, line string")
    got = {r.doc_id: r for r in remove_spread_lines(docs, min_sites=8).collect()}
    assert len(got) == len(rows)
    for key, text, _, _ in rows:
        cut = text and text.replace("\nAll made-up rights reserved.", "")
        assert got[key].text == cut and got[key].n_lines_removed == (cut != text) and got[key].line == "x"
    assert remove_spread_lines(docs.limit(0)).collect() == []


def test_short_documents_lose_boilerplate_and_copies_stay(spark):
    notice, footer = "A made-up notice that is longer than the text", "Contact\nImprint\nPrivacy"
    copy = "\n".join(f"Paragraph {i} of a page that many sites carry" for i in range(5))
    rows = [(i, f"Text {i}\n{notice}", f"s{i}") for i in range(12)]
    rows += [(100 + i, f"Site {i}\n{copy}\nEnd {i}", f"s{i}") for i in range(12)]
    rows += [(200 + i, f"A long text of document {i} and its site\n{footer}", f"s{i}") for i in range(12)]
    rows += [(300, f"Brief\n{footer}", "s1"), (301, notice, "s1")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    got = {r.doc_id: (r.text, r.n_lines_removed) for r in remove_spread_lines(docs).collect()}
    assert got == {i: (f"Text {i}", 1) for i in range(12)} | {100 + i: (rows[12 + i][1], 0) for i in range(12)} | {
        200 + i: (f"A long text of document {i} and its site", 3) for i in range(12)} | {
        300: ("Brief", 3), 301: ("", 1)}
