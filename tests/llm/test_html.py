"""Rendered pages against hand-written layouts."""

from __future__ import annotations

import time

import pytest

from studyscope.llm import html

CASES = {
    "": "",
    "plain  text\n": "plain text",
    "<p>One <b>bold</b>word.<br>next<p>Two": "One boldword.\nnext\n\nTwo",
    "<div>a</div><div>b</div>c<span> d</span>": "a\nb\nc d",
    "<ul><li>a<li>b<ol start=3><li>x<li>y</ol></ul>after": "- a\n- b\n  3. x\n  4. y\n\nafter",
    "<table><tr><th>Name<th>Qty<tr><td>Apple<td>3<tr><td>Long name<td>12</table>": "Name       Qty\nApple      3\nLong name  12",
    "<table><tbody><tr><td>a<br>b</td><td>c</td></tr></tbody></table>": "a  c\nb",
    "x<pre> a\n   b</pre>y": "x\n\n a\n   b\n\ny",
    "<head><title>t</title></head><body>a<script>if(a<b)'</p>'</script><style>p{}</style>b": "ab",
    "<p hidden>no</p><div style='color:red; display: none'><p>no</p></div><p>yes": "yes",
    "a < b &lt;c&gt; &amp;amp; <!-- <p>no --> d": "a < b <c> &amp; d",
    "</div></p>stray<td>cell": "stray\ncell",
    "<p title='a>b'>x</p><!-- open": "x",
    "<script>for(i=0;i<n;i++){f(i)}</script><p>Text</p><SCRIPT>a<b</SCRIPT >more<script>open": "Text\n\nmore",
    "<p title='A hidden gem'>a</p><div class='nav hidden md:block'>b</div><p data-x='style=\"display:none\"'>c": "a\n\nb\n\nc",
    "<p HIDDEN=''>no</p><p style=visibility:hidden>no</p><b hidden/>no</b><p style='--display: none'>yes": "yes",
    "a <textarea>b &lt;\n <i></textarea> c<textarea hidden>no</textarea>": "a b <\n <i> c",
    "<math><mi>x</mi><mo>=</mo><mn>1</mn><mspace/><annotation>no</annotation></math>": "x=1",
    "<svg><title>no</title><defs/><desc>no</desc><path d='M0'/><g><text>one</text><text>two</text></g></svg>after": "one\ntwo\nafter",
    "<object><object>no</object>no</object><canvas>no</canvas><text>yes</text>": "yes",
    "<p title=it's>Hello</p><p>It's fine</p><p>End</p>": "Hello\n\nIt's fine\n\nEnd",
    "<a href=/?q=\"x>one</a> <a title = 'a>b' href=b'>two</a>": "one two",
    "<script src=a.js />var x=1;</script>text<svg><style/><text>drawn</text></svg>": "text\ndrawn",
    "1 <2 and a <b": "1 <2 and a <b",
    "<style>a{content:'<b'}</style>x<script>s='</scripts>'</script>y": "xy",
}


@pytest.mark.parametrize("page", CASES)
def test_layout(page):
    assert html.render(page) == CASES[page]


def test_very_deep_and_long_pages():
    assert html.render("<div>" * 100_000 + "deep") == "deep"
    assert html.render("<p>word " * 100_000).count("word") == 100_000


@pytest.mark.parametrize("part", ["a<b ", "<", "</", "a<b ='", "<p title='", "<!-- ", "</script ", "<script>", "<b =\"x' "])
def test_time_grows_with_the_page_and_not_with_its_square(part):
    start = time.process_time()
    html.render("x " + part * (1_000_000 // len(part)))
    assert time.process_time() - start < 10


def test_wide_cells_dont_widen_every_row():
    page = "<table><tr><td>" + "x" * 100_000 + "<td>b" + "<tr><td>a<td>b" * 5000 + "</table>"
    assert len(html.render(page)) < 1_000_000


def test_rows_keep_their_columns(spark):
    rows = [(1, "<p>a", "x"), (1, "<p>a", "x"), (2, None, None)]
    pages = spark.createDataFrame(rows, "page_id long, html string, text string")
    assert sorted(map(tuple, html.extract_text(pages).collect())) == [(1, "a", "x"), (1, "a", "x"), (2, None, None)]
    assert html.extract_text(pages.limit(0)).count() == 0
