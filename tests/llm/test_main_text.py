"""Tests for main text extraction. The pages, including the malformed ones, are synthetic."""

import html
import re
from itertools import combinations

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from faultline.llm.corpus import Corpus
from faultline.llm.main_text import (
    BlockClassifier,
    extract_main_text,
    fit_block_classifier,
    main_text,
    min_cut_source_side,
)
from faultline.llm.queries import page_main_text
from tests.comparison import assert_rows, collect_rows
from tests.helpers import make_df
from tests.llm.corpora import generate_prose

FIRST, SECOND, THIRD, ASIDE, COMMENT = (
    " ".join(generate_prose(n, n).split()) for n in (70, 60, 50, 30, 45)
)
NAV_LINKS_HTML = (
    "<ul>" + "".join(f"<li><a href='/{n}'>Section {n}</a>" for n in range(6)) + "</ul>"
)
BODY_HTML = f"<h1>Title</h1><p>{FIRST}</p><p>Short.</p><p>{SECOND}</p>"
ARTICLE_TEXT = f"Title {FIRST} Short. {SECOND}"

HTML_FRAGMENTS = "<p>|</p>|<a href=x>|</a>|<li>|<td>|<nav>|</b>|<b hidden>|<![x|<!--|<svg>|</div>|<|&|word|</>".split(
    "|"
)

PAGE_LAYOUTS = {
    "semantic tags": f"<header><h1>Site</h1></header><nav>{NAV_LINKS_HTML}</nav><main><article>{BODY_HTML}</article>"
    f"<section id=comments><article><p>{COMMENT * 9}</p></article></section></main><aside>{ASIDE}</aside>",
    "class names": f"<body class='has-sidebar'><div class=cookieBar>{ASIDE}</div><div class=post>{BODY_HTML}</div>"
    f"<div class='comment-list'><p>{COMMENT * 9}</p></div><div id=footer>{ASIDE}</div>",
    "bare containers": f"<div>{NAV_LINKS_HTML}</div><div><div>{BODY_HTML}</div><div><h3>About</h3><p>{ASIDE}</p></div></div>"
    f"<div><div><p>Reader</p><p>{COMMENT}</p></div><div><p>Reader</p><p>{COMMENT}</p></div></div><p>© 2020 Site</p>",
    "table": f"<table><tr><td>{NAV_LINKS_HTML}<td>{BODY_HTML}<td><p>{ASIDE}<p>More<tr><td>All rights reserved.</table>",
    "one form around all": f"<form><nav>{NAV_LINKS_HTML}</nav><div>{BODY_HTML}</div><input><button>Go</button></form>",
    "furniture within": f"<article><header><h1>Title</h1><p>By us</p></header><p>{FIRST}<div class=ad>{ASIDE}</div>"
    f"<p>Short.<form><label>Mail</label></form><p>{SECOND}</p>{NAV_LINKS_HTML}<p hidden>{ASIDE}</article>",
    "sections": f"<div><h1>Title</h1><div class=x1><p>{FIRST}<p>Short.</div><div class=x1><p>{SECOND}</div></div>"
    f"<div class=x2><p>{ASIDE}</div>",
    "no paragraph tags": f"<div class=q>{ASIDE}</div><div class=r>Title<br>{FIRST}<br><br>Short.<br>{SECOND}</div>",
    "headers by name": f"<div class=post><div class=post-header><h1>Title</h1></div><p>{FIRST}"
    f"<h3 class=sub-header>Short.</h3><p>{SECOND}</div>",
    "headline apart": f"<h1>Title</h1><div><div>{FIRST}</div><div>Short.</div><div>{SECOND}</div></div>{NAV_LINKS_HTML}",
    "nested comments": f"<article>{BODY_HTML}<article><p>{COMMENT * 9}</article><article><p>{COMMENT}</article></article>",
    "article in an article": f"<article><article>{BODY_HTML}</article></article>",
    "microdata": f"<article>{BODY_HTML}<div itemprop=comment><p>{COMMENT}</div></article>",
    "titled box": f"<main>{BODY_HTML}<section><h2>Comments</h2><h3>Reader</h3><p>{COMMENT * 9}</section></main>",
    "counted comments": f"<div>{BODY_HTML}<h3>2 Kommentare</h3><p>{COMMENT}<p>{COMMENT}<h3>Leave a reply</h3><p>{ASIDE}",
    "labelled advert": f"<article><h1>Title</h1><p>{FIRST}<div><small>Sponsored</small><p>{ASIDE}</div>"
    f"<p>Short.<p>{SECOND}</article>",
}


@pytest.fixture(scope="module", params=["prior", "fitted"])
def classifier(request, spark, data_root):
    pages_df = Corpus(spark, str(data_root / "sf0.01")).pages
    return (
        BlockClassifier()
        if request.param == "prior"
        else fit_block_classifier(pages_df)
    )


@pytest.mark.parametrize("layout", PAGE_LAYOUTS)
def test_extracts_article_from_unseen_layouts(classifier, layout):
    assert main_text(PAGE_LAYOUTS[layout], classifier)[0] == ARTICLE_TEXT


@pytest.mark.parametrize(
    "page",
    [
        f"<article><h1>3 comments</h1><p>{FIRST}</article>",
        f"<article><p>{FIRST}<h2>Comments</h2><p>{SECOND}</article>",
        f"<article><p>{FIRST}<table><tr><th>Comments<td>{ASIDE}</table><p>{SECOND}</article>",
        f"<article><div><p>Response<p>{FIRST}<p>{SECOND}</div></article>",
        f"<article><article><p>{FIRST}</article><p>{SECOND} {THIRD}</p><article><p>{ASIDE}</article></article>",
    ],
    ids=["headline", "subheading", "table head", "first line", "parts"],
)
def test_preserves_article_content_resembling_comments(page):
    assert main_text(page)[0] == " ".join(re.sub("<[^>]*>", " ", page).split())


def test_extraction_resumes_after_titled_boilerplate_section():
    page = f"<article><p>{FIRST}<h3>Related posts</h3><p>{ASIDE}<h2>Next</h2><p>{SECOND}</article>"
    assert main_text(page)[0] == f"{FIRST} Next {SECOND}"


def test_link_block_is_dropped_alone_but_kept_between_content_blocks():
    link = "<p><a href=x>Source</a></p>"
    assert main_text(f"<article>{link}</article>")[0] == ""
    assert (
        main_text(f"<article><p>{FIRST}</p>{link}<p>{SECOND}</p></article>")[0]
        == f"{FIRST} Source {SECOND}"
    )


@pytest.mark.parametrize(
    "ending", ['<div class="cut', "<!-- never closed <p>text", "<a " * 100_000], ids=len
)
def test_drops_unterminated_markup_from_truncated_page(ending):
    assert main_text(f"<article><p>{FIRST}{ending}")[0] == FIRST


def test_keeps_trailing_text_and_replaces_overlong_character_references():
    assert (
        main_text(f"<article><p>&#{'9' * 5000}; 1 < 2 &amp")[0]
        == "\N{REPLACEMENT CHARACTER} 1 < 2 &"
    )


def test_html_entities_are_decoded_and_inline_markup_adds_no_space():
    page = "<title>T</title><article><p> R&amp;D\n\t<b>un</b>done&nbsp;&#8364;5 <!--c--><script></p></script>&lt;b&gt;"
    assert main_text(page)[0] == "R&D undone €5 <b>"


@settings(max_examples=300, deadline=None)
@given(st.lists(st.sampled_from(HTML_FRAGMENTS)))
def test_arbitrary_markup_yields_whitespace_normalized_text(fragments):
    text = main_text(" ".join(fragments))[0]
    assert text == " ".join(text.split())


@settings(max_examples=300, deadline=None)
@given(
    st.lists(st.integers(-6, 6), min_size=7, max_size=7),
    st.lists(
        st.tuples(st.sampled_from(list(combinations(range(7), 2))), st.integers(0, 5)),
        max_size=14,
    ),
)
def test_min_cut_matches_brute_force(terminal_weights, weighted_pairs):
    edges = [(a, b, capacity) for (a, b), capacity in weighted_pairs]

    def compute_cut_cost(side):
        return sum(
            capacity for a, b, capacity in edges if (a in side) != (b in side)
        ) - sum(terminal_weights[n] for n in side)

    subsets_by_size = (
        set(side) for size in range(8) for side in combinations(range(7), size)
    )
    assert min_cut_source_side(terminal_weights, edges) == min(
        subsets_by_size, key=compute_cut_cost
    )


def test_extracts_exact_article_text_from_sample_pages(spark, data_root):
    data_dir, expected = str(data_root / "sf0.01"), []
    for page_id, url, page in collect_rows(Corpus(spark, data_dir).pages):
        article = re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        text = " ".join(html.unescape(re.sub("<[^>]*>", " ", article)).split())
        expected.append((page_id, url, text, len(text)))
    assert_rows(page_main_text(spark, data_dir), expected)


def test_handles_edge_case_pages(spark):
    cases = [
        (None, ""),
        ("", ""),
        (f"<nav>{NAV_LINKS_HTML}</nav><footer>{FIRST}</footer>", ""),
        *[(THIRD, THIRD)] * 2,
        ("<div>" * 5000 + FIRST, FIRST),
        ("<article>" + f"<p>{THIRD}" * 5000, " ".join([THIRD] * 5000)),
    ]
    pages_df = make_df(
        spark,
        "page_id bigint, html string, text string",
        [(None, page, "stale") for page, _ in cases],
    )
    assert_rows(extract_main_text(pages_df).select("html", "text"), cases)
    assert extract_main_text(pages_df.limit(0)).isEmpty()
