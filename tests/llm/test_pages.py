"""Main text of made-up pages."""

from __future__ import annotations

from burstmatch.llm.page_text import extract_main_text, read_page

PAGE = """<!DOCTYPE html><html><head><title>T</title><style>p{}</style></head><body>
<header>Site name</header><nav><ul><li><a href="/">Home</a></ul></nav><div class="cookie-notice">Cookies!</div>
<article><h1>Fish &amp; chips</h1><p>One <b>two</b>
 three<br>four<p>Five<!-- x --> six<script>var a = "</p>";</script><aside>Aside</aside>
<section class="comments"><p>First!</p></section><table><tr><td>a<td>b</table></article>
<div id="sidebar">Links</div><form>Search</form><footer>&copy; me</footer></body></html>"""


def test_only_the_article_is_read():
    assert read_page(PAGE) == ["Fish & chips", "One two three four", "Five six", "a", "b"]
    assert read_page("plain &lt;text&gt;") == ["plain <text>"]
    assert read_page("<p>open <a title='x>y'>link</a> <unknown") == ["open link <unknown"]
    assert read_page("<div>" * 3000 + "deep" + "<!-- never closed") == ["deep"]


def test_names_and_forms_never_drop_the_text():
    side = '<div class="sidebar">Links</div><form>Search</form>'
    for start, end in (('<body class="has-sidebar">', "</body>"), ('<div class="content-with-sidebar">', "</div>"),
                       ('<article class="post social">', "</article>"), ('<main id="search">', "</main>"),
                       ('<form id="page">', "</form>"), ('<form><article>', "</article></form>"),
                       ('<div class="widget"><article>', "</article></div>"), ('<div id="menu"><main>', "</main></div>")):
        assert read_page(f"{side}{start}<p>The text of the page</p>{side}{end}{side}") == ["The text of the page"], start
    related = '<div class="related"><article>Another page</article></div>'
    assert read_page(f"<article>This page{related}</article>{related}") == ["This page"]


def test_compound_names_drop_an_element():
    for name in ("cookie-notice", "site_footer", "Nav-Menu", "box related-posts", "comments-area", "share-buttons",
                 "reader-comments", "user-comments", "comment-thread", "respond", "notice-box", "alert", "ad-wrap"):
        assert read_page(f'<div class="{name}">Other</div><p>Text</p>') == ["Text"], name


def test_comments_never_replace_the_text():
    comments = '<div id="comments"><article><p>First!</p></article><article>Second</article></div>'
    assert read_page(f'<div class="entry"><p>The story</p></div>{comments}') == ["The story"]
    assert read_page(f"<article>The story{comments}</article>{comments}") == ["The story"]
    assert read_page(f"<nav>Menu</nav>{comments}") == ["First!", "Second"]


def test_what_recurs_inside_articles_stays(spark):
    hours = "<ul><li>Monday<li>Tuesday</ul><section>Closed in May</section>"
    pages = spark.createDataFrame([(i, "http://a.example.org/", f"<article><p>Text {i}</p>{hours}</article>")
                                   for i in range(30)], "page_id long, url string, html string")
    assert {r.page_id: r.text for r in extract_main_text(pages).collect()} == {
        i: f"Text {i}\n\nMonday\n\nTuesday\n\nClosed in May" for i in range(30)}


def test_subtrees_that_recur_on_a_host_are_deleted(spark):
    rows = []
    for i in range(12):
        host = "a.example.org" if i < 8 else "b.example.org"
        rows.append((i, f"http://{host}/{i}", f"<div><span>Follow us</span></div><div><p>Text {i}</p></div>", "x"))
    rows += [(20, None, None, "x"), (21, "u", "", "x"), (0, "http://a.example.org/0", rows[0][2], "x"),
             (None, "http://a.example.org/n", rows[3][2].replace("3", "n"), "x")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, host string")
    found = [(r.page_id, r.text, r.n_chars) for r in extract_main_text(pages, min_pages=5).collect()]
    assert [r for r in found if r[0] is None] == [(None, "Text n", 6)]
    got = sorted(r for r in found if r[0] is not None)
    expected = [(i, t := f"Text {i}" if i < 8 else f"Follow us\n\nText {i}", len(t)) for i in range(12)]
    assert got == sorted([*expected, (0, "Text 0", 6), (20, "", 0), (21, "", 0)])
    assert extract_main_text(pages.limit(0)).collect() == []


def test_copied_pages_and_rare_lists_are_no_template(spark):
    menu, table = "<div><span>Follow us</span></div>", "<ul><li>Monday<li>Tuesday</ul>"
    copy = f"<nav>%d</nav>{menu}<div><p>One text</p><p>under many addresses</p></div>"
    rows = [(i, f"http://a.example.org/{i}", copy % i) for i in range(20)]
    rows += [(100 + i, f"http://a.example.org/{100 + i}", f"{menu}<div><p>Text {i}</p></div>" + table * (i < 12))
             for i in range(300)]
    got = {r.page_id: r.text for r in extract_main_text(
        spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got == {i: "One text\n\nunder many addresses" for i in range(20)} | {
        100 + i: f"Text {i}" + "\n\nMonday\n\nTuesday" * (i < 12) for i in range(300)}
