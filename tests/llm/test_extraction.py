"""Tests for the minimum cut against brute force, and for text extraction on synthetic pages."""

import html
import random
import re
from itertools import combinations

import pytest
from hypothesis import given as for_all
from hypothesis import settings, strategies

from snapwake.llm import jobs
from snapwake.llm.extraction import Extractor, extract_main_text
from snapwake.llm.min_cut import find_min_cut_source_side
from tests.llm.corpus import LONG_TEXT, generate_text
from tests.support import bag

PAGES_SCHEMA = "page_id long, url string, html string"

FIRST, SECOND, NOISE = (
    generate_text(seed, 40) + "." for seed in ("first", "second", "noise")
)
ARTICLE_HTML = f"<h1>Title</h1><p>{FIRST}</p><h2>More</h2><p>Ok.</p><p>{SECOND}</p>"
ARTICLE_TEXT = f"Title\n{FIRST}\nMore\nOk.\n{SECOND}"
NAV_LINKS_HTML = "<ul>" + "<li><a href='/x'>Another page of ours</a>" * 6 + "</ul>"

LAYOUTS = {
    "semantic tags": f"<header><h1>Site</h1>{NAV_LINKS_HTML}</header><main><article>{ARTICLE_HTML}</article>"
    f"<aside><p>{NOISE}</p></aside></main><footer>{NOISE}</footer>",
    "class names": f"<div class='page has-sidebar'><div id=topNav>{NAV_LINKS_HTML}</div><div>{ARTICLE_HTML}</div>"
    f"<div class='cookie-notice'><p>{NOISE}</p></div></div>",
    "no hints": f"<div class=a>{NAV_LINKS_HTML}</div><div class=b><p>We use cookies.</p></div>"
    f"<div class=c>{ARTICLE_HTML}</div><div class=d><div><p>{NOISE}</p></div></div><div>© Us</div>",
    "flat": f"<div>Welcome to our site</div>{NAV_LINKS_HTML}{ARTICLE_HTML}<div>All rights reserved</div>",
    "in two parts": f"<div><div class=k>{ARTICLE_HTML.replace('<h2>', '</div><div class=k><h2>')}</div>"
    f"<div class=z><p>{NOISE}</p></div></div>",
    "title apart": f"<div class=post-header>{ARTICLE_HTML.replace('</h1>', '</h1></div><div>')}</div>"
    f"<div><p>{NOISE}</p></div>",
    "misnamed wrapper": f"<div class=sidebar-left><div>{NAV_LINKS_HTML}</div><div>{ARTICLE_HTML}</div></div>",
    "unnamed advert": f"<article>{ARTICLE_HTML.replace('<h2>', '<div class=x7>Buy one now!</div><h2>')}",
    "long unnamed comments": f"<div>{ARTICLE_HTML}</div><div>"
    + f"<div><b>Al</b><p>{NOISE}</div>" * 12,
    "wrapped paragraphs": "<div>"
    + ARTICLE_HTML.replace("<p>", "<div><p>").replace("</p>", "</p></div>")
    + f"</div><div><p>{NOISE}</p></div>",
    "table": f"<table><tr><td>{NAV_LINKS_HTML}<td>{ARTICLE_HTML}<td>Buy now<tr><td>All rights reserved.</table>",
    "longer comments": f"<div>{ARTICLE_HTML}</div><section id=comments>"
    + f"<article><p>{NOISE}</p></article>" * 9,
    "unmarked comments": f"<article>{ARTICLE_HTML}</article><div>"
    + f"<div><p>{NOISE}</div>" * 9,
    "junk within": "<article>"
    + ARTICLE_HTML.replace(
        "<h2>", f"<div class=ad-slot>{NOISE}</div><form>Mail<input></form><h2>"
    )
    + f"{NAV_LINKS_HTML}<footer>Filed under things</footer></article>",
    "page in a form": f"<form><div class=menu>{NAV_LINKS_HTML}</div><div>{ARTICLE_HTML}</div></form>",
    "unclosed menu": f"<nav>{NAV_LINKS_HTML}<main>{ARTICLE_HTML}</main>",
    "invisible parts": f"<script>a = '<p>{NOISE}</p>'</script><style>p {{}}</style><article>"
    f"<!-- <p>{NOISE} -->{ARTICLE_HTML}<p hidden>{NOISE}<div style='display: none'><p>{NOISE}</div>",
    "line breaks": f"{NAV_LINKS_HTML}<div><h1>Title</h1>{FIRST}<h2>More</h2>Ok.<br> <br>{SECOND}</div>",
    "divs for paragraphs": f"{NAV_LINKS_HTML}<div>{ARTICLE_HTML.replace('p>', 'div>')}</div><div>Imprint</div>",
    "sections": f"<article><header><h1>Title</h1></header><section><p>{FIRST}</section>"
    f"<section><h2>More</h2><ul><li>Ok.</ul><blockquote>{SECOND}</blockquote></section></article>",
}


@pytest.fixture(scope="module", params=["prior", "trained"])
def extractor(request, given):
    return Extractor() if request.param == "prior" else Extractor.train(given("pages"))


def test_min_cut_matches_brute_force():
    rng = random.Random(0)
    for _ in range(300):
        nodes = range(rng.randrange(1, 9))
        preferences = [rng.randint(-9, 9) for _ in nodes]
        edges = [
            (*rng.choices(nodes, k=2), rng.randrange(8)) for _ in range(2 * len(nodes))
        ]
        subsets = [
            set(members)
            for n in range(len(nodes) + 1)
            for members in combinations(nodes, n)
        ]
        costs = [
            sum(cost for a, b, cost in edges if (a in subset) != (b in subset))
            - sum(preferences[node] for node in subset)
            for subset in subsets
        ]
        assert (
            find_min_cut_source_side(preferences, edges)
            == subsets[costs.index(min(costs))]
        )


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_each_layout(extractor, layout):
    page = f"<html><head><title>Title | Site</title></head><body>{LAYOUTS[layout]}"
    assert extractor.main_text(page) == ARTICLE_TEXT


def test_keeps_borderline_block_between_content_blocks():
    page = f"<div><p>{FIRST}<p><a href=/>The study itself</a> is here<p>{SECOND}</div>"
    assert Extractor(adjacency=0, kinship=0).main_text(page) == f"{FIRST}\n{SECOND}"
    assert Extractor().main_text(page) == f"{FIRST}\nThe study itself is here\n{SECOND}"


def test_decodes_html_entities_once_and_collapses_whitespace(extractor):
    page = "<article><p> a&amp;lt;b &eacute;&#x1F600;\n\t<b>bo</b>ld<br>1 < 2 &lt;i&gt; </article>"
    assert extractor.main_text(page) == "a&lt;b é😀 bold 1 < 2 <i>"


FRAGMENTS = "< > </ <! <![ <!-- --> <? &# ; = ' \x00 a p li td br div article script svg title h1"


@settings(max_examples=300, deadline=None, database=None)
@for_all(
    strategies.lists(
        strategies.sampled_from([*FRAGMENTS.split(), " ", "<p>", "</div>"])
    )
)
def test_malformed_html_yields_trimmed_lines(fragments):
    text = Extractor().main_text("".join(fragments))
    assert all(line == line.strip() for line in text.split("\n"))


def test_job_returns_exact_article_text(spark, data_dir, given):
    def extract_article(page):
        inner_html = re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        blocks = (re.sub("<[^>]*>", "", block) for block in re.split("<p>", inner_html))
        return "\n".join(
            filter(None, (" ".join(html.unescape(b).split()) for b in blocks))
        )

    expected = [
        (row.page_id, row.url, extract_article(row.html))
        for row in given("pages").collect()
    ]
    assert bag(jobs.page_texts(spark, data_dir)) == bag(
        [(*row, len(row[2])) for row in expected]
    )


def test_handles_edge_case_rows(table, with_clashes):
    cases = [
        (None, ""),
        ("", ""),
        (f"<nav>{NAV_LINKS_HTML}</nav>", ""),
        (FIRST, FIRST),
        (FIRST, FIRST),
    ]
    cases += [(f"<article>{LONG_TEXT}", LONG_TEXT), ("<div>" * 20_000 + FIRST, FIRST)]
    cases += [("<article>" + "<p>A line." * 20_000, "\n".join(["A line."] * 20_000))]
    pages = with_clashes(table(PAGES_SCHEMA, [(None, None, page) for page, _ in cases]))
    actual = extract_main_text(pages).select("html", "text", "n_chars")
    assert bag(actual) == bag([(page, text, len(text)) for page, text in cases])


def test_handles_empty_input(table):
    assert extract_main_text(table(PAGES_SCHEMA, [])).collect() == []
