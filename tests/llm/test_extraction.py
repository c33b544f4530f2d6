"""Tests for main text extraction and exact sum-product inference, using synthetic pages."""

from itertools import product
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from ratecraft.llm import queries
from ratecraft.llm.extraction import MainTextExtractor, label_by_markup
from ratecraft.llm.page_layouts import generate_synthetic_pages
from ratecraft.llm.tree_model import FRAME, Forest, sum_product
from tests.llm.made_up import with_conflicting_columns

LABELLED_PAGES_SCHEMA = "html string, text string"
FIRST_PARAGRAPH = (
    "The ferry left at dawn and crossed the bay in under an hour, as it has for years."
)
SECOND_PARAGRAPH = (
    "Passengers said that the new timetable suits them, although weekends stay crowded."
)
MENU = '<ul><li><a href="/">Home</a><li><a href="/news">News</a><li><a href="/a">About</a></ul>'
ARTICLE = f"<h1>Ferry news</h1><p>{FIRST_PARAGRAPH}</p><p>{SECOND_PARAGRAPH}</p>"
MAIN_TEXT = f"Ferry news\n\n{FIRST_PARAGRAPH}\n\n{SECOND_PARAGRAPH}"
COMMENTS = (
    f'<article class="comment"><p>I disagree. {FIRST_PARAGRAPH * 3}</p></article>' * 200
)

PAGES = {
    "semantic tags": (
        f"<header><h1>The Daily</h1><nav>{MENU}</nav></header><main><article>{ARTICLE}</article>"
        f"<aside><p>Elsewhere: {SECOND_PARAGRAPH}</p></aside></main><footer>All rights reserved.</footer>",
        MAIN_TEXT,
    ),
    "class names": (
        f'<div id="topNav">{MENU}</div><div class="cookie-banner">We use cookies.</div>'
        f'<div class="story">{ARTICLE}</div><div class="site-footer"><p>Imprint</p></div>',
        MAIN_TEXT,
    ),
    "no hints": (
        f"<div>{MENU}</div><div>{ARTICLE}</div><div><a>Imprint</a></div>",
        MAIN_TEXT,
    ),
    "a layout table": (
        f"<table><tr><td>{MENU}<td>{ARTICLE}<tr><td><a>Top</a></table>",
        MAIN_TEXT,
    ),
    "many comments inside": (
        f'<article>{ARTICLE}<section id="comments"><h2>Comments</h2>{COMMENTS}</section></article>',
        MAIN_TEXT,
    ),
    "furniture inside": (
        f'<article><h1>Ferry news</h1><p>{FIRST_PARAGRAPH}</p><div class="advert">Buy boats now.</div>'
        f'<p style="display: none">Unseen.</p><p>{SECOND_PARAGRAPH}</p><script>var p = "<p>no</p>";</script>'
        "<form><label>Your address</label><input><button>Send</button></form></article>",
        MAIN_TEXT,
    ),
    "blocks and references": (
        "<article><h1>Fish &amp; chips</h1><p> A\n <b>bold</b>ly <a href='x'>linked</a>\t&#x41;"
        f"&eacute;<br>line<p>{FIRST_PARAGRAPH}<h2>Prices</h2><ul><li>Cod<li>Hake</ul><!-- <p>note</p> -->"
        "<blockquote>Good.</blockquote><table><tr><td>1<td>2</table></article>",
        f"Fish & chips\n\nA boldly linked Aé line\n\n{FIRST_PARAGRAPH}\n\nPrices\n\nCod\n\nHake\n\nGood.\n\n"
        "1\n\n2",
    ),
    "very long": (
        f"<nav>{MENU}</nav><article>{ARTICLE}{'<p>Again.' * 20_000}</article>",
        MAIN_TEXT + "\n\nAgain." * 20_000,
    ),
    "broken markup": (f"</b></div><![if x]><article>{ARTICLE}</span></p><p", MAIN_TEXT),
    "an endless reference": (
        f"<nav>&#{'1' * 5000};</nav><article>{ARTICLE}",
        MAIN_TEXT,
    ),
    "only furniture": (f"<nav>{MENU}</nav><footer>All rights reserved.</footer>", ""),
    "empty": ("", ""),
    "null": (None, ""),
}

READER_COMMENTS = "".join(
    f'<div class="comment"><p>Reader {n}: {SECOND_PARAGRAPH * 2}</p></div>'
    for n in range(5)
)
# Page bodies (between the menu and footer) whose tags, classes or IDs wrongly suggest boilerplate.
MISLEADING_PAGES = [
    f'<article class="post category-social">{ARTICLE}</article>{READER_COMMENTS}',
    f'<div class="has-sidebar"><article>{ARTICLE}</article></div><div id=comments>{READER_COMMENTS}</div>',
    f'<div class="content has-sidebar">{ARTICLE}</div>',
    f'<div class="with-sidebar"><article>{ARTICLE.replace("h1", "h2")}</article></div>',
    f"<form>{MENU}<div>{ARTICLE}</div></form>",
    f'<article><h1>Ferry news</h1><p>{FIRST_PARAGRAPH}<section id="social-impact"><p>{SECOND_PARAGRAPH}</article>',
    f'<article>{ARTICLE}</article><div id="disqus_thread"><p>First! {FIRST_PARAGRAPH}</p></div>',
    f'<article>{ARTICLE}<div id="disqus_thread"><p>First! {FIRST_PARAGRAPH}</p></div></article>',
    f'<div class="theme-footer-sticky"><div class="topic-cookie-recipes">{ARTICLE}</div></div>',
    f'<main class="ads-enabled"><article class="comments-open">{ARTICLE}</article>{READER_COMMENTS}</main>',
    f"<article><h1>Ferry news</h1><section id=legal-history><p>{FIRST_PARAGRAPH}</section>"
    f"<p>{SECOND_PARAGRAPH}</article>",
    f'<div class="sidebar">{ARTICLE}</div>',
]


@pytest.fixture(scope="module")
def extractor(frame):
    return MainTextExtractor.fit(
        frame(LABELLED_PAGES_SCHEMA, [(None, "x"), ("<p>y</p>", None)])
    )


@pytest.fixture(scope="module")
def extracted(frame, extractor):
    rows = [(name, html, "old") for name, (html, _) in PAGES.items()] * 2
    pages_df = with_conflicting_columns(
        frame(f"name string, {LABELLED_PAGES_SCHEMA}", rows)
    )
    return extractor.extract(pages_df).collect()


@pytest.mark.parametrize("name", PAGES)
def test_extracts_main_text_from_handwritten_pages(extracted, name):
    expected = PAGES[name][1]
    actual = [(row.text, row.n_chars) for row in extracted if row.name == name]
    assert actual == [(expected, len(expected))] * 2


def test_extracts_article_despite_misleading_markup(spark, tmp_path):
    html = [
        f"<nav>{MENU}</nav>{body}<footer>All rights reserved.</footer>"
        for body in MISLEADING_PAGES
    ]
    pages = pa.table(
        {"page_id": range(len(html)), "url": MISLEADING_PAGES, "html": html}
    )
    pq.write_table(pages, tmp_path / "pages.parquet")
    actual_df = queries.page_texts(spark, str(tmp_path)).select("url", "text")
    assert dict(actual_df.collect()) == dict.fromkeys(MISLEADING_PAGES, MAIN_TEXT)


def test_generalizes_to_held_out_layouts(frame, extractor):
    pages_df = frame(
        "html string, wanted string", generate_synthetic_pages(300, seed=1)
    )
    assert extractor.extract(pages_df).filter("text = wanted").count() >= 0.93 * 300


def test_handles_deep_nesting_and_empty_input(frame, extractor):
    pages_df = frame("html string", [("<div>" * 5000 + f"<article>{ARTICLE}",)])
    assert extractor.extract(pages_df).first().text == MAIN_TEXT
    assert extractor.extract(pages_df.limit(0)).collect() == []


def test_learns_from_custom_labels(frame):
    """The custom labels mark list items, rather than paragraphs, as main text."""
    pages = [
        (
            f"<div><p>{FIRST_PARAGRAPH} {n}</p></div><ul><li>Item {n}<li>Last</ul>",
            f"Item {n}\n\nLast",
        )
        for n in range(40)
    ]
    extractor = MainTextExtractor.fit(
        frame(LABELLED_PAGES_SCHEMA, pages[:30]), max_pages=20, n_starter_pages=0
    )
    held_out_df = frame("html string, wanted string", pages[30:])
    assert extractor.extract(held_out_df).filter("text = wanted").count() == 10


def test_label_by_markup_labels_only_single_article_pages(frame):
    pages = [
        PAGES[name][0] for name in ("many comments inside", "semantic tags", "no hints")
    ]
    pages += ["<article>One</article><article>Two</article>", None]
    labelled_df = label_by_markup(frame("html string", [(html,) for html in pages]))
    assert dict(labelled_df.collect()) == dict(
        zip(pages, [MAIN_TEXT, MAIN_TEXT, None, None, None])
    )


@pytest.mark.parametrize(("n_declaring", "n_used"), [(150, 100), (7, 7)])
def test_rare_labelled_pages_are_used_for_training(
    spark, tmp_path, monkeypatch, n_declaring, n_used
):
    # Synthetic crawl in which most pages have either zero or two article elements.
    html = [f"<MAIN><p>Story {n}</p></MAIN>" for n in range(n_declaring)]
    html += ["<p>Plain</p>", "<article>One</article><article>Two</article>"] * 1500
    pages = pa.table(
        {"page_id": range(len(html)), "url": ["/"] * len(html), "html": html}
    )
    pq.write_table(pages, tmp_path / "pages.parquet")
    original_fit, counts = MainTextExtractor.fit, []

    def spy_fit(labelled_df):
        assert labelled_df.filter("text IS NOT NULL").count() == n_used
        counts.append(
            (fitted := original_fit(labelled_df, n_starter_pages=0)).n_labelled_pages
        )
        return fitted

    monkeypatch.setattr(queries, "MainTextExtractor", SimpleNamespace(fit=spy_fit))
    queries.page_texts(spark, str(tmp_path))
    assert counts == [n_used]


def test_sum_product_marginals_match_brute_force():
    parents = np.array([0, 0, 1, 1, 0, 5, 5])
    depths = np.array([0, 1, 2, 2, 1, 0, 1])
    potentials = np.random.default_rng(0).normal(size=(3, 3, 7))
    weights = np.zeros_like(potentials)
    for states in map(np.array, product(range(3), repeat=7)):
        edges = np.where(depths > 0, states[parents], FRAME), states, np.arange(7)
        weights[edges] += np.exp(potentials[edges].sum())
    log_partition, marginals = sum_product(
        Forest(parents, depths, None, None), potentials
    )
    assert log_partition == pytest.approx(np.log(weights[:, :, 0].sum()))
    np.testing.assert_allclose(marginals, weights / weights.sum(axis=(0, 1)))
