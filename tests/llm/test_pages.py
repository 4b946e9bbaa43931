"""Article text of made-up pages in several layouts."""

import pytest

from lakezones.llm.pages import PageBlocks, page_text

PAGES = {
    "unclosed tags": (
        "<!DOCTYPE html><title>No</title><script>var t='</p>';</script><nav><ul><li><a href=x>Menu</a></ul></nav>"
        "<div class=ad>Buy</div><article><h1>Title &amp; more</h1><p><b>One<br>two <i>th</i>ree<p>Four</p></article><footer>&copy; us",
        "Title & more One two three Four",
    ),
    "furniture by class": (
        "<body><header><h1>Site</h1></header><div id='cookie-notice'>We use cookies</div><div class='post'>"
        "<h1>A</h1><p>First   paragraph\n of text.</p><form><label>Mail</label><input></form><p>Second&nbsp;one.</p>"
        "<section class='comments'><p>Nice post, I liked it very much indeed.</p></section></div>"
        "<aside>Side</aside></body>",
        "A First paragraph of text. Second one.",
    ),
    "table and list": (
        "<main><p>Intro</p><ul><li>a<li>b</ul><table><tr><td>1<td>2</table><pre>x\n  y</pre></main><nav>n</nav>",
        "Intro a b 1 2 x y",
    ),
    "no article": ("<nav>Menu</nav>", ""),
    "plain text": ("just &lt;text&gt;", "just <text>"),
    "empty": ("", ""),
    "null": (None, ""),
    "article beside the sidebar its wrapper names": (
        "<div class='content with-sidebar'><article><h1>T</h1><p>Short.</p></article>"
        "<div class='sidebar'><p>Archive of all the posts that were written here.</p></div></div>",
        "T Short.",
    ),
    "text in widgets": (
        "<div class='widget-wrap'><div class='widget text'><p>First part of the text.</p></div>"
        "<div class='widget text'><p>Second part of it.</p></div></div><div class='newsletter'><p>Join us</p></div>",
        "First part of the text. Second part of it.",
    ),
    "named element in an article": (
        "<article><h1>Title</h1><div class='entry widget'><p>All of the text.</p><p>To its end.</p></div></article>",
        "Title All of the text. To its end.",
    ),
    "form around the page": (
        "<body><form action='/'><div class='page'><h1>T</h1><p>The text of the page.</p>"
        "<form><label>Mail</label></form></div></form></body>",
        "T The text of the page.",
    ),
    "more comments than text": (
        "<div class='post'><h1>T</h1><p>Short text.</p><div id='comments'><p>"
        + "A long comment, made up for this test. " * 9
        + "</p></div></div>",
        "T Short text.",
    ),
    "cut off": ("<body><article><h1>T</h1><p>text goes o", "T text goes o"),
}


@pytest.mark.parametrize("name", PAGES)
def test_single_pages(spark, name):
    html, text = PAGES[name]
    rows = page_text(spark.createDataFrame([(1, "http://a/b", html)], "page_id long, url string, html string")).collect()
    assert [tuple(r) for r in rows] == [(1, "http://a/b", text, len(text))]


def test_optional_tags_may_be_left_out():
    """Each tag that HTML lets a page leave out, alone and with all others."""
    page = (
        "<html><head><title>Not text</title><meta charset=utf-8></head><body><nav><ul><li>Menu</li></ul></nav>"
        "<article><h1>T</h1><p>One</p><ul><li>a</li><li>b</li></ul><dl><dt>c</dt><dd>d</dd></dl><table><thead><tr><th>e</th></tr>"
        "</thead><tbody><tr><td>f</td><td>g</td></tr></tbody></table><p>End</p></article></body></html>"
    )
    whole = PageBlocks(page).sections()
    assert " ".join(s["text"] for s in whole if "article" in s["path"]) == "T One a b c d e f g End"
    optional = "<html> <head> <body> </head> </body> </html> </p> </li> </dt> </dd> </tr> </th> </td> </thead> </tbody>".split()
    texts = [s["text"] for s in whole]
    for tag in optional:
        assert [s["text"] for s in PageBlocks(page.replace(tag, "")).sections()] == texts, tag
    bare = page
    for tag in optional:
        bare = bare.replace(tag, "")
    assert [s["text"] for s in PageBlocks(bare).sections()] == texts
    assert PageBlocks("<head><title>x</title>\n words").sections()[0]["text"] == "words"


def test_pages_of_a_host_decide_for_one_with_little_text(spark):
    page = "<body><div class='content7'><p>{}</p></div><div class='about'><p>{}</p></div></body>"
    rows = [(i, f"https://Host.example:1/{i}?q", page.format("main text " * 20, "About this site, the same each time.")) for i in range(5)]
    rows += [(9, "https://host.example:1/9", page.format("Short.", "About this site, the same each time."))] * 2
    rows += [(10, None, page.format("Other host, its own best container.", "x"))]
    found = page_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert sorted(r.text for r in found if r.page_id > 8) == ["Other host, its own best container.", "Short.", "Short."]


def test_wrapper_named_like_furniture_is_known_from_other_pages(spark):
    page = "<div class='main with-sidebar'><p>{}</p><div class='sidebar'><p>Links</p></div></div><div class='about'><p>{}</p></div>"
    about = "About this site, the same each time."
    rows = [(i, "http://a/", page.format("main text " * 20, about)) for i in range(3)] + [(9, "http://a/", page.format("Short.", about))]
    found = page_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert {r.text for r in found} == {("main text " * 20).strip(), "Short."}


def test_every_layout_of_a_host_counts(spark):
    page = "<div class='theme{0}'><p>{1}</p></div><div class='about{0}'><p>About this site, the same each time.</p></div>"
    themes = "abcdefghijkl"
    rows = [(0, "http://a/", page.format(f"-{t}", "main text " * 20)) for t in themes for _ in range(3)]
    rows += [(9, "http://a/", page.format(f"-{t}", "Short.")) for t in themes]
    found = page_text(spark.createDataFrame(rows, "page_id long, url string, html string")).where("page_id = 9").collect()
    assert [r.text for r in found] == ["Short."] * len(themes)


def test_long_page_is_read_whole():
    html = "<article>" + "<p>word</p>" * 50000 + "</article>"
    assert PageBlocks(html).sections() == [{"path": "article", "named": None, "text": " ".join(["word"] * 50000)}]


def test_empty_table(spark):
    assert page_text(spark.createDataFrame([], "page_id long, url string, html string")).count() == 0
