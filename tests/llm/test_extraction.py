import html
import re
from itertools import pairwise, product
from random import Random

import pytest

from starlens.llm import queries
from starlens.llm.extraction import fit_extractor, extract_main_text
from starlens.llm.linear_chain import Item, LinearChainCRF
from starlens.llm.page_blocks import parse_leaf_blocks
from starlens.llm.page_layouts import SyntheticPage
from tests.comparison import get_physical_plan, collect_rows
from tests.llm.corpus import (
    make_corpus_df,
    generate_prose,
    stored_rows,
    with_conflicting_columns,
)

FIRST, SECOND, OTHER = (generate_prose(Random(seed), 45) for seed in range(3))
NAV_LINKS_HTML = '<ul><li><a href="/">Home</a><li><a href="/news">News</a><li><a href="/us">About</a></ul>'
ARTICLE_HTML = f"<h1>Title</h1><p>{FIRST}</p><p>{SECOND}</p>"
MENU = f"<nav>{NAV_LINKS_HTML}</nav>"
FOOTER = "<footer>&copy; The Site</footer>"

# Synthetic pages. The main text of each is "Title", FIRST and SECOND.
PAGES = {
    "semantic": f"""<header><h1>The Site</h1><nav>{NAV_LINKS_HTML}</nav></header>
        <div id="cookie-banner"><p>We use cookies. {OTHER}</p><button>OK</button></div>
        <main><article><header><h1>Title</h1></header><p>{FIRST}<div class="ad-slot">Buy now.</div>
        <p>{SECOND}</p><div class="share-buttons">{NAV_LINKS_HTML}</div></article>
        <section id="comments"><h2>Comments</h2><article><p>{OTHER} {OTHER}</p></article></section>
        </main><aside><p>{OTHER}</p></aside><form><label>Mail</label><input></form>
        <footer><p>{OTHER}</p></footer>""",
    "named": f"""<body class="has-sidebar"><div class="page with-sidebar">
        <div class="topNav">{NAV_LINKS_HTML}</div><div class="post"><h2>Title</h2><div class="entry-content">
        <p>{FIRST}</p><p>{SECOND}</p></div></div><div class="comment-list"><div class="content">
        {OTHER}</div></div><div id="sidebar"><p>{OTHER}</p></div></div>""",
    "bare": f"""<div>{NAV_LINKS_HTML}</div><div><h1>Title</h1><p>{FIRST}</p><p>{SECOND}</p></div>
        <div>&copy; 2020 The Site</div>""",
    "with unnamed text around": f"""<div><p>{OTHER} {OTHER}</p></div><article><h1>Title</h1>
        <p>{FIRST}</p><p>{SECOND}</p></article><div class="x1">{OTHER}</div>""",
    "with a named title only": f"""<h1 class="post-title">Title</h1><p>{FIRST}</p><p>{SECOND}</p>
        <footer><div class="content">{OTHER}</div></footer>""",
    "table": f"""<table><tr><td>{NAV_LINKS_HTML}<td><h1>Title</h1><p>{FIRST}<p>{SECOND}</table>""",
    "in a form": f"""<form><nav>{NAV_LINKS_HTML}</nav><article><h1>Title</h1><p>{FIRST}<p>{SECOND}""",
    "with unseen text": f"""<title>Tab</title><script>let p = "</p><p>{OTHER}";</script></div>
        <article><h1>Title</h1><!-- <p>{OTHER}</p> --><p>{FIRST}<style>p {{}}</style></p>
        <p hidden>{OTHER}</p><p style="display: none">{OTHER}<p>{SECOND}</article>""",
    "open to comments": f'{MENU}<article class="post comments-open">{ARTICLE_HTML}</article>{FOOTER}',
    "in a wrapper with a sidebar": f"""{MENU}<div class="content-sidebar-wrap"><main>{ARTICLE_HTML}</main>
        <aside><p>{OTHER}</p></aside></div>{FOOTER}""",
    "in a form between furniture": f'{MENU}<form><div class="content">{ARTICLE_HTML}</div></form>{FOOTER}',
    "with a long teaser": f"""<article>{ARTICLE_HTML}</article>
        <aside><article><h1>Other</h1><p>{OTHER} {OTHER} {OTHER}</p></article></aside>""",
    "with unnamed replies": f"""<main><article>{ARTICLE_HTML}</article>
        <section><h2>Two responses</h2><div>Ann<p>{OTHER}</p></div>{NAV_LINKS_HTML}</section></main>""",
    "with names run together": f"""<div id="cookiebanner">{OTHER}</div>
        <div id="maincontent">{ARTICLE_HTML}<ol class="commentlist"><li>{OTHER}</ol></div>""",
    "with an advert in a line": f"""<article><h1>Title</h1>
        <p>{FIRST[:20]}<span class="ad">Buy now.</span>{FIRST[20:]}<p>{SECOND}</article>""",
    "with misleading names": f"""<article><h1 id="related-work">Title</h1><p>{FIRST}</p>
        <pre><span class="token comment">{SECOND}</span></pre></article>""",
    "flat": f"<body>{NAV_LINKS_HTML}{ARTICLE_HTML}<div>&copy; The Site</div>",
}


@pytest.fixture(scope="module")
def extract(spark):
    model = fit_extractor(make_corpus_df(spark, "pages", []))

    def extract_texts(pages):
        pages_df = with_conflicting_columns(
            make_corpus_df(spark, "pages", ((1, None, page) for page in pages))
        )
        extracted = pages_df.select(extract_main_text("html", model))
        assert "Exchange" not in get_physical_plan(extracted)
        return [text for (text,) in collect_rows(extracted)]

    return extract_texts


def test_extracts_article_from_every_corpus_page(spark, medium_dir):
    expected = []
    for page_id, url, page in stored_rows(
        medium_dir, "pages", "page_id", "url", "html"
    ):
        parts = re.split(
            "</?(?:p|h1)>", page[page.index("<article>") : page.index("</article>")]
        )
        lines = (
            " ".join(html.unescape(re.sub("<.*?>", "", part)).split()) for part in parts
        )
        text = "\n".join(filter(None, lines))
        expected.append((page_id, url, text, len(text)))
    assert sorted(collect_rows(queries.page_texts(spark, medium_dir))) == sorted(
        expected
    )


@pytest.mark.parametrize("name", PAGES)
def test_removes_boilerplate_from_unseen_layouts(extract, name):
    assert extract([PAGES[name]]) == [f"Title\n{FIRST}\n{SECOND}"]


def test_most_held_out_pages_are_extracted_exactly(extract):
    pages = [SyntheticPage(seed).page() for seed in range(10_000, 10_200)]
    expected = [
        "\n".join(b.text for b in parse_leaf_blocks(page) if b.element.label)
        for page in pages
    ]
    assert sum(map(str.__eq__, extract(pages), expected)) >= 0.93 * len(pages)


def test_handles_edge_case_and_malformed_html(extract):
    cases = {
        None: "",
        "": "",
        f"<nav>{NAV_LINKS_HTML}</nav>": "",
        FIRST: FIRST,
        "<p>Hello world</p>": "Hello world",
        "<header><h1>The Site</h1></header><article><p>text</p></article>": "text",
        "<article><p>a&amp;b &lt;p&gt;\n\t&#x1F642;<b>c</b>d<br>e&nbsp; ": "a&b <p> 🙂cd e",
        "<article>one</p>two</br>three</article>": "one\ntwo three",
        "<article><![if x]><![broken <p>text</p></article>": "text",
        f"<article><p>&#{'9' * 5000}; &#{'0' * 5000}65; b&amp": "\ufffd A b&",
        "<article><p>cut off" + "<a " * 50_000: "cut off",
        "<article>" + "<div>" * 20_000 + "deep" + "</span>" * 20_000: "deep",
        "<article>" + "<p>line" * 20_000: "\n".join(["line"] * 20_000),
    }
    assert extract(cases) == list(cases.values())


def test_extractor_learns_new_patterns_from_labelled_pages(spark):
    page = f"""<article data-main-text="1"><p>{FIRST}</p>
        <address data-main-text="0">{OTHER}</address><p>{SECOND}</p></article>"""
    pages = make_corpus_df(spark, "pages", ((n, None, page) for n in range(30)))
    assert (
        pages.select(extract_main_text("html", fit_extractor(pages))).first()[0]
        == f"{FIRST}\n{SECOND}"
    )


def test_viterbi_matches_brute_force_search():
    rng = Random(0)
    for _ in range(20):
        weights = {name: rng.gauss(0, 1) for name in "abcdefg"}
        transitions = [[[rng.gauss(0, 1) for _ in "01"] for _ in "01"] for _ in "01"]
        chain = [Item([name], rng.random() < 0.5) for name in weights]

        def score(labels):
            emission_score = sum(
                label * weight for label, weight in zip(labels, weights.values())
            )
            pairs = zip(chain[1:], pairwise(labels))
            return emission_score + sum(
                transitions[item.tied][prev][label] for item, (prev, label) in pairs
            )

        best_labels = max(product((0, 1), repeat=len(weights)), key=score)
        assert LinearChainCRF(weights, transitions).decode(chain) == list(best_labels)
