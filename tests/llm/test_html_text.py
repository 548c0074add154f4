import re
import time

import pytest
from pyspark.sql import functions as F

from tollgate.llm.html_text import main_text, page_texts, extract_text
from tollgate.sources.tables import read_table

#: Made-up page with everything that is not the article.
PAGE = """<!DOCTYPE html><html><head><title>No</title><style>p{}</style></head><body>
<header><h1>Site name, long enough to look like text. Really.</h1></header>
<nav><ul><li><a href="/a">Home page</a><li><a href="/b">Other, longer page title here.</a></ul></nav>
<div class="cookie-notice"><p>We use cookies, and we would like you to agree. Please do so.</p></div>
<div class="content"><h2>Head &amp; line</h2><p>First  <b>paragraph</b>,<br>with a break.<p>Second one &lt;here&gt;: it&#39;s fine.
<script>var p = "<p>no</p>";</script><form><label>Your name, please.</label><input name="a>b"></form>
<table><tr><td>Cell one.<td>Cell two.</table><ul><li>Point, short.</ul></div>
<aside><p>Read this as well, it is a very good text about other things.</p></aside>
<div id="comments"><p>I think this is a wonderful article, thank you. Truly.</p></div>
<footer><p>&copy; Site, all rights reserved. Contact us.</p></footer></body></html>"""


def test_article_only():
    assert main_text(PAGE).split("\n") == [
        "Head & line", "First paragraph, with a break.", "Second one <here>: it's fine.", "Cell one.", "Cell two.", "Point, short.",
    ]


@pytest.mark.parametrize("page, text", [("", ""), ("plain  words", "plain words"), ("<p>a<p>b", "a\nb"), ("<!-- x", ""), ("<p>cut &am", "cut &am"), ("a < b", "a < b"), ("<nav>menu</nav>", ""), ("<script>x", "")])
def test_broken_pages(page, text):
    assert main_text(page) == text


@pytest.mark.parametrize("before", ['<svg class="icon"/>', "<button>", "<object data=x>", "<div><button></div>", "<svg><svg></svg><p>no</p></svg>", "<button><div>no</div></button>", "<select><option>no</select>"])
def test_silent_elements_end(before):
    """Made-up pages with an icon or a control before the article, some without an end tag."""
    assert main_text(f"<body>{before}<article><p>The text, whole.</p><button>no</button></article></body>") == "The text, whole."


@pytest.mark.parametrize("start, end", [
    ('<body class="single no-sidebar">', ""), ('<body><div class="content with-sidebar">', "</div>"), ("<body><form action=x>", "</form>"),
    ('<body><div class="sidebar-layout"><form><div>', "</div></form></div>"), ('<body><div class="widget"><main>', "</main></div>"),
])
def test_marked_block_around_the_page(start, end):
    """Made-up pages whose outer blocks carry marks that usually stand for menus and the like."""
    article = ["A headline", "The first paragraph, which is long enough. It has two sentences.", "The second one, also long enough to be read."]
    body = f"<nav><a>Home</a></nav><h1>{article[0]}</h1><p>{article[1]}</p><p>{article[2]}</p><div class='related'><p>Other text, not of this article. Really.</p></div>"
    assert main_text(f"<html class='has-menu'>{start}{body}{end}<footer>Contact us, please.</footer></body></html>").split("\n") == article


def test_long_comments_stay_out():
    comments = "<p>I think this is a wonderful article, thank you. Truly, it is.</p>" * 50
    assert main_text(f"<body><div><p>A short article, all of it.</p></div><div id='comments'>{comments}</div></body>") == "A short article, all of it."


@pytest.mark.parametrize("start, end", [("<article>", "</article>"), ("<div class=story>", "</div>"), ("<div>", "</div>"), ("", "")])
@pytest.mark.parametrize("section", ["", "section"])
def test_short_blocks_beside_long_paragraphs(start, end, section):
    """Made-up article with a list, a table and a quote beside paragraphs of 400 characters."""
    long = " ".join(["Words of a long paragraph that goes on and on, as they do in some essays here."] * 5)
    opened, closed = (f"<{section}>", f"</{section}>") if section and start else ("", "")
    parts = [f"{opened}<p>{long}</p><p>{long}</p>{closed}", "<ul><li>Milk<li>Eggs and flour</ul>", "<table><tr><td>1<td>Two</table>", "<blockquote>So it goes</blockquote>"]
    page = f"<html><body><nav><a>Home</a></nav>{start}{''.join(parts)}<div class=share>Share this</div>{end}<footer>Contact</footer></body></html>"
    assert main_text(page).split("\n") == [long, long, "Milk", "Eggs and flour", "1", "Two", "So it goes"]


def test_whole_articles_of_the_pages_table(spark, data_root):
    from html import unescape

    tables = f"{data_root}/sf0.1"
    pages = {r["page_id"]: r["html"] for r in read_table(spark, tables, "pages").collect()}
    rows = page_texts(spark, tables).collect()
    assert len(rows) == len(pages)
    for r in rows:
        article = re.search(r"<article>(.*)(</article>|$)", pages[r["page_id"]], re.DOTALL)[1].partition("</article>")[0]
        blocks = re.split(r"</?(?:p|h1)>", article)
        expected = [" ".join(unescape(re.sub("<[^>]*>", " ", b)).split()) for b in blocks]
        assert r["text"] == "\n".join(filter(None, expected)) and r["n_chars"] == len(r["text"])


def test_odd_rows(spark):
    rows = spark.createDataFrame([(1, None, None), (1, "u", ""), (None, "u", "<p>" * 3000 + "deep. " * 9000)], "page_id long, url string, html string")
    pages = rows.withColumn("text", F.lit("made up")).withColumn("n_chars", F.lit(1))
    assert [len(r["text"]) for r in extract_text(pages).collect()] == [0, 0, 9000 * 6 - 1]
    assert extract_text(pages.where(F.lit(False))).count() == 0


# Made-up pages, each with a long paragraph and a part that is easily taken for something else.
LONG = "The council met on Tuesday, and after a long debate, it agreed to repair the old bridge; work begins in spring. " * 4


@pytest.mark.parametrize("part, text", [
    ("<header><h1>Bridge to be repaired</h1></header>", "Bridge to be repaired"),
    ('<p class="market-share">Its share of trade grew.</p>', "Its share of trade grew."),
    ('<div class="naval-history">Ships were built here.</div>', "Ships were built here."),
    ("<p title=it's>A quote in a title.</p>", "A quote in a title."),
    ('<p title="a > b">An arrow in a title.</p>', "An arrow in a title."),
])
def test_no_article_text_is_taken_for_something_else(part, text):
    page = f"<html><body><nav><a>Home</a></nav><article>{part}<p>{LONG}</p><p class='advert'>Buy now!</p></article></body></html>"
    assert main_text(page) == f"{text}\n{LONG.strip()}"


def test_broken_tags_take_linear_time():
    for page in ("<a " * 300_000, "<script " * 100_000, "<!x " * 200_000, "<p a='" * 150_000, '<p a= "' * 150_000):
        begin = time.process_time()
        main_text(page)
        assert time.process_time() - begin < 3
