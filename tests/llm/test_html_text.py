"""Which elements of a page count as its article."""

import time

import pytest

from roomcast.llm.html_text import DEFAULT_WEIGHTS, main_text, with_main_text

TEXT = "The river rose over night and the lower bridge was closed to all traffic until the next morning."
MENU = "<nav><a href='/'>Home</a></nav>"


@pytest.mark.parametrize("attributes", [
    'class="overflow-hidden"', 'style="overflow:hidden"', 'title="hidden gems"', 'class="content-sidebar-wrap"',
    'class="has-sidebar"', 'hidden="until-found"', 'class="sidebar"', 'data-nav="menu"'])
def test_an_element_around_the_article_is_no_aside(attributes):
    page = f"<body>{MENU}<div {attributes}><article><p>{TEXT}</p></article></div><p>Imprint</p></body>"
    assert main_text(page, DEFAULT_WEIGHTS) == TEXT


@pytest.mark.parametrize("heading", [
    '<h2 id="Related_work">Name</h2>', '<h2 id="Navigation">Name</h2>', '<h2><span id="Search">Name</span></h2>'])
def test_headings_stay_whatever_their_ids(heading):
    page = f"<body>{MENU}<article><p>{TEXT}</p>{heading}<p>{TEXT}</p></article></body>"
    assert main_text(page, DEFAULT_WEIGHTS) == f"{TEXT}\nName\n{TEXT}"


@pytest.mark.parametrize("attributes", [
    "hidden", 'aria-hidden="true"', 'style="color:red; display: none"', 'class="box ad"', 'class="related-posts"',
    'id="comments"', 'role="navigation"', 'class="site-footer"'])
def test_asides_are_left_out(attributes):
    page = f"<body><article><p>{TEXT}</p><div {attributes}><article>Something else</article></div></article></body>"
    assert main_text(page, DEFAULT_WEIGHTS) == TEXT


@pytest.mark.parametrize("around", ["{}", "<div>{}</div>", "<div><div>{}</div></div>"])
def test_a_page_that_marks_no_article(around):
    story = around.format(f"<h1>High water</h1><p>{TEXT}</p><h2>Bridge</h2><p>{TEXT}</p><p>The end.</p>")
    links = "<ul><li><a href='/1'>One more</a></li><li><a href='/2'>Another one</a></li></ul>"
    page = f"<body><div><a href='/'>Home</a> <a href='/n'>News</a></div>{story}<h2>More stories</h2>{links}</body>"
    assert main_text(page, DEFAULT_WEIGHTS) == f"High water\n{TEXT}\nBridge\n{TEXT}\nThe end."


def test_a_single_paragraph_keeps_its_heading():
    page = f"<body><div><a href='/'>Home</a></div><div><h1>High water</h1><p>{TEXT}</p></div></body>"
    assert main_text(page, DEFAULT_WEIGHTS) == f"High water\n{TEXT}"


@pytest.mark.parametrize("page", [
    "<a " * 300_000, "<! " * 300_000, '<a ">"' * 170_000, "<div>x" * 170_000, "<h1>x" * 200_000,
    "<b>" * 150_000 + "</i>" * 130_000, "<ul>" + "<x>" * 150_000 + "<li></li>" * 60_000, "<!--" * 250_000,
    "<p>" * 150_000 + "</p>" * 130_000, "<script>" * 120_000, "<a '" * 250_000])
def test_long_odd_pages_take_seconds(page):
    before = time.monotonic()
    main_text(page, DEFAULT_WEIGHTS)
    assert time.monotonic() - before < 15


def test_null_empty_and_repeated_pages(spark):
    page = f"<body><nav>Home</nav><article><p>{TEXT}</p></article></body>"
    rows = [(1, page), (1, page), (2, None), (3, ""), (None, "<p>"), (4, "no markup at all, but enough words to be a text")]
    found = with_main_text(spark.createDataFrame(rows, "page_id long, html string")).collect()
    assert sorted((r.page_id or 0, r.main_text) for r in found) == [
        (0, ""), (1, TEXT), (1, TEXT), (2, ""), (3, ""), (4, rows[-1][1])]
    assert with_main_text(spark.createDataFrame([], "page_id long, html string")).count() == 0
