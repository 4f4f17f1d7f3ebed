"""Page text against layouts written by hand and against a plain parse of the same pages."""

import os
import random
from html.parser import HTMLParser

import pytest

from rentlens.llm.html_text import HIDDEN, VOID, extract_text, visible_text

LAYOUTS = [
    ("<title>T</title><p>One<b>two</b> &amp; three<p>Four", "Onetwo & three\n\nFour"),
    ("<ul><li>a<li>b<ol><li>x<li>y</ol></ul>end", "- a\n- b\n  1. x\n  2. y\n\nend"),
    ("<table><tr><th>Name<th>N<tr><td>Long name<td>1<tr><td colspan=2>wide<tr><td>a<br>b<td>2</table>",
     "Name       N\nLong name  1\nwide\na          2\nb"),
    ("<pre>\n keep   this\n  too</pre>next  line", " keep   this\n  too\n\nnext line"),
    ("a<div hidden>no</div><p style='display: none'>no</p><i class='a hidden b' title='x>display:none'>yes</i>", "a\n\nyes"),
    ("a<div>b</div>c < d <script>if (a</b>) '<p>'</script>e<!-- no > no -->f", "a\nb\nc < d ef"),
    ("<b><div>x</b>y</div>z", "xy\nz"),
    ("<table><tr><td>out<table><tr><td>in<td>ner</table><td>side</table>", "out      side\n\nin  ner"),
    ('<p class="x"">Hello "world"</p><p>next</p>', 'Hello "world"\n\nnext'),
    ("<a title='it's here'>Don't go</a> end", "Don't go end"), ("<a title = 'a > b' b=c\"d>x", "x"),
    ("<table><tr><td rowspan=2>a<td>b<tr><td>c<tr><td>d<td>e</table>", "a  b\n   c\nd  e"),
    ("<table><tr><td>a<td rowspan=0 colspan=2>b<td>c<tr><td>d<td>e</table>", "a  b    c\nd       e"),
    ("<p>Pick <select><option>one<option>two</select> now", "Pick\none\ntwo\nnow"),
    ("<div style='visibility:hidden'>no<b style='visibility: visible'>yes</b>no</div>end", "yes\nend"),
    ("", ""), ("<p></p><br><td>", ""), ("just text", "just text"),
]


@pytest.mark.parametrize("html, text", LAYOUTS)
def test_layout(html, text):
    assert visible_text(html) == text


def test_depth_changes_nothing():
    page = "<p>Shown</p><script>no()</script><style>p {}</style><div hidden>no<p>no</div><ul><li>item</ul>"
    shallow, deep = (visible_text("<div>" * depth + page + "</div>" * depth + "end") for depth in (6, 600))
    assert shallow == deep == "Shown\n\n- item\n\nend"


class PlainText(HTMLParser):
    """All words outside hidden elements, for well-formed pages."""

    def __init__(self):
        super().__init__()
        self.words, self.hidden = [], []

    def handle_starttag(self, tag, attrs):
        if tag in HIDDEN - VOID - {"head"}:
            self.hidden.append(tag)

    def handle_endtag(self, tag):
        if self.hidden and self.hidden[-1] == tag:
            self.hidden.pop()

    def handle_data(self, data):
        if not self.hidden:
            self.words.append(data)


def test_no_word_of_a_page_is_lost(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    pages = spark.read.parquet(f"{folder}/pages.parquet")
    found = {r.page_id: r.text for r in extract_text(pages).collect()}
    for page in pages.collect():
        plain = PlainText()
        plain.feed(page.html or "")
        plain.close()
        # List markers are the only characters added.
        shown, written = "".join(plain.words), found[page.page_id]
        assert "".join(written.split()).replace("-", "") == "".join(shown.split()).replace("-", "")


def test_any_order_of_tags_is_read():
    rng = random.Random(1)
    tags = ["p", "td", "tr", "table", "li", "ul", "ol", "b", "div", "head", "body", "pre", "caption", "tbody", "dt"]
    parts = [f"<{t}>" for t in tags] + [f"</{t}>" for t in tags] + ["<br>", "\n", "<th colspan=3>", "<a href='"]
    for _ in range(5000):
        html = "".join(rng.choice(parts) + rng.choice(["", "", "word "]) for _ in range(rng.randint(1, 14)))
        if "href" not in html and "head" not in html:
            assert visible_text(html).split().count("word") == html.count("word"), html
        visible_text(html)
    for html in ("<div>" * 50000 + "x", "<b>" * 50000 + "x" + "</i>" * 50000, "<a href='" * 9000, "<!--" * 50000):
        assert visible_text(html) in ("x", "")


def test_odd_rows(spark):
    pages = spark.createDataFrame([(1, None, "t"), (None, "<p>a", "t"), (1, None, None)], "page_id long, html string, text string")
    assert sorted((r.page_id or 0, r.text) for r in extract_text(pages).collect()) == [(0, "a"), (1, ""), (1, "")]
    assert extract_text(pages.limit(0)).count() == 0
