"""Main-text extraction on small pages made up for the test, and the tree on its own pages."""

from __future__ import annotations

import pytest

from pitwall.llm.main_text import extract_pages, main_text, read_blocks

PAGE = """<!DOCTYPE html><html><head><title>Not this</title><style>p{color:red}</style>
<script>var t = "</p><p>nor this";</script></head><body>
<header><a href="/">Home</a> The daily paper</header><nav><ul><li><a href="/a">News</a></li></ul></nav>
<div class="cookie-notice">We would like to store a small file on your machine if you agree to that.</div>
<article><h1>A &amp; B</h1><p>First   line<br>goes
 on &lt;here&gt; with <a href="#">a link</a> and more words, <b>bold<p>Short.</p>
<div class="ad">Buy this fine kettle now while it is cheap, dear reader!</div><p>Caf&eacute; &#8364;5&nbsp;each</p>
<form><input name="q"><button>Send</button></form></article>
<aside><p>A longer text beside the article that tells of quite other things than it does.</p></aside>
<section id="comments"><p>I read this article and I must say that I do not agree with a word of it.</p></section>
<footer>&copy; the paper</footer></body></html>"""


def test_only_the_article_is_left():
    assert main_text(PAGE) == ("A & B\nFirst line goes on <here> with a link and more words, bold\nShort.\n"
                               "Café €5 each")


@pytest.mark.parametrize("name", ["has-sidebar", "no-sidebar", "page with-nav", "content-sidebar-wrap"])
@pytest.mark.parametrize("element", ["article", "main"])
def test_a_wrapper_named_after_its_layout_keeps_its_article(name, element):
    page = PAGE.replace("<article>", f'<div class="{name}"><{element}>').replace("</article>", f"</{element}></div>")
    assert main_text(page) == main_text(PAGE)


def test_articles_inside_real_furniture_go():
    comment = "<article><p>I read all of this and I must say that I do not agree with a word of it.</p></article>"
    page = PAGE.replace("<footer>", f'<div class="comments-area">{comment}</div><div class="sidebar">{comment}</div>'
                        f'<div style="display:none"><main>{comment}</main></div><footer>')
    assert main_text(page) == main_text(PAGE)


def test_menus_go_even_if_no_tag_or_name_tells_them():
    links = "".join(f"<li><a href='/{i}'>Topic {i}</a></li>" for i in range(9))
    page = f"<div><ul>{links}</ul></div><div><p>{'many words in a row '*12}</p><p>{'and then some more '*9}</p></div>"
    assert main_text(page).count("\n") == 1 and "Topic" not in main_text(page)


def test_paragraphs_with_links_stay():
    words = " ".join(f"<a href='#'>word{i}</a>" if i % 4 == 0 else f"word{i}" for i in range(60))
    assert main_text(f"<article><p>{words}</p></article>").startswith("word0 word1")


@pytest.mark.parametrize("page", [None, "", "   ", "<p>", "<script>alert(1)", "<!-- open", "<"])
def test_pages_without_text(page):
    assert main_text(page) in ("", "<")


def test_unclosed_quotes_and_deep_nesting_end_soon():
    assert isinstance(main_text("<a href=\"x'" * 2000 + "text"), str)
    assert len(read_blocks("<div>" * 3000 + "text" + "</div>" * 3000)) == 1


def test_query_columns_and_odd_rows(spark):
    rows = [(1, "u", PAGE, "a"), (1, "u", PAGE, "a"), (2, None, None, None), (None, "v", "<p>" + "x " * 200_000, "b")]
    found = extract_pages(spark.createDataFrame(rows, "page_id long, url string, html string, text string"))
    assert found.columns == ["page_id", "url", "text", "n_chars"]
    assert sorted(r.n_chars for r in found.collect()) == sorted([0, 399_999, *[len(main_text(PAGE))] * 2])
