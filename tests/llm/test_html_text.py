import os
import re
from html import unescape

from stridekit.llm.html_text import extract_text, main_text, page_texts

PAGE = """<!DOCTYPE html><html><head><title>Site</title><style>p{margin:0}</style></head><body>
<div class="menu-bar"><a href="/">Home</a> <a href="/b">News</a></div><header>My site</header>
<article><header><h1>A   headline</h1></header><script>var t="</p>";</script>
<p>First &amp; longest paragraph of the text,<br>with <b>bold</b>&nbsp;words.
<div class="ad"><div>Buy</div> now</div><p>Short.</p><ul><li>One<li>Two &lt;b&gt;</ul>
</article><section id="comments"><p>I liked it very much, thank you for it!</p></section>
<form><p>Sign up</p></form><footer>&copy; Us</footer></body></html>"""


def test_article_without_its_surroundings():
    assert main_text(PAGE) == ("A headline\nFirst & longest paragraph of the text, with bold words.\n"
                               "Short.\nOne\nTwo <b>")


def test_pages_without_article_element():
    text = "\n".join(f"<p>Paragraph {n} has quite some words in it.</p>" for n in range(5))
    page = "<div><a>Home</a></div><div><a>More</a></div>" + "<nav>x</nav>" + text + "<footer>end"
    assert main_text(page) == "\n".join(
        f"Paragraph {n} has quite some words in it." for n in range(5))
    assert main_text("just words") == "just words"
    assert main_text(None) == main_text("") == main_text("<p>") == main_text("<!-- open") == ""
    assert main_text("<div class='ad'>never closed<article>Text</article>") == "Text"


LONG = [f"Paragraph {n} has quite some words in it, and then it goes on for a while. " * 4 for n in range(4)]


def paragraphs(texts):
    return "".join(f"<p>{text}</p>" for text in texts)


def lines(*texts):
    return "\n".join(text.strip() for text in texts)


def test_elements_around_the_whole_page_are_not_left_out():
    for start, end in (('<div class="layout has-sidebar">', "</div>"), ('<form id="page">', "</form>"),
                       ('<div class="search">', "</div>"), ('<form><div class="widget">', "</div></form>")):
        page = f'<body>{start}<ul class="menu"><li>Home</ul>{paragraphs(LONG)}<div class="ad">Buy</div>{end}'
        assert main_text(page) == lines(*LONG), start
    comments = '<div class="comments">' + paragraphs(LONG * 3) + "</div>"
    assert main_text(paragraphs(LONG) + comments) == lines(*LONG)


def test_open_paragraphs_and_items_end_as_in_browsers():
    page = f'<p class="share">Share this{paragraphs(LONG)}<ul><li class="ad">Buy<li>One<li>Two</ul><p>End.'
    assert main_text(page) == lines(*LONG, "One", "Two", "End.")
    assert main_text(f'<p>Start <span class="ad">Buy <span>now</span> or</span> later{paragraphs(LONG)}'
                     ) == lines("Start", "later", *LONG)


def test_short_text_beside_adverts_stays():
    advert = '<div class="ad">Buy now</div>'
    assert main_text(f"<h1>News</h1>{advert}{paragraphs(LONG)}{advert * 3}<p>Bye.</p>") == lines("News", *LONG, "Bye.")
    assert main_text(f'<article><h2 class="search-results">Found</h2>{paragraphs(LONG)}{advert * 3}<p>Bye.</p></article>'
                     ) == lines("Found", *LONG, "Bye.")


def test_links_and_teasers_are_no_text():
    links = "".join(f'<div><a href="/{n}">Another page of this site with a long name {n}</a></div>' for n in range(9))
    assert main_text(links + paragraphs(LONG) + links) == lines(*LONG)
    teaser = "<aside><article><p>Read about something else</p></article></aside>"
    assert main_text(f"<article>{paragraphs(LONG)}</article>{teaser}") == lines(*LONG)


def test_columns_and_repeated_rows(spark):
    pages = spark.createDataFrame([(1, "<p>a</p>", "theirs"), (1, "<p>a</p>", "theirs"),
                                   (None, None, None)], "page_id long, html string, text string")
    rows = extract_text(pages).collect()
    assert sorted(r.text for r in rows) == ["", "a", "a"]
    assert extract_text(pages.limit(0)).count() == 0


def test_article_of_every_page(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    html = {r.page_id: r.html for r in spark.read.parquet(f"{folder}/pages.parquet").collect()}
    for r in page_texts(spark, folder).collect():
        article = re.search("<article>(.*)</article>", html[r.page_id], re.DOTALL)[1]
        words = unescape(re.sub("<[^>]*>", " ", article)).split()
        assert r.text.split() == words and r.n_chars == len(r.text)
