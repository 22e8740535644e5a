"""Test HTML parsing, decoding, and extraction from layouts unseen in training. All pages are synthetic."""

from itertools import product
from random import Random
from statistics import mean

import numpy as np
import pytest

from clickledger.llm.html.boosting import fit_trees, log_odds
from clickledger.llm.html.dom import parse
from clickledger.llm.html.extraction import decode, label_by_markup
from clickledger.llm.html.layouts import composed_page
from clickledger.llm.queries import page_main_texts
from tests.llm.corpus import prose, table

PAGE_SCHEMA = "page_id long, url string, html string"


def handwritten_pages() -> list[tuple[str, str]]:
    """Return (HTML, expected text) pairs for the same article in several layouts."""
    rng = Random(0)
    title, *paragraphs = (
        f"{prose(rng, num_words)}." for num_words in (6, 60, 2, 45, 90)
    )
    article = f"<h1>{title}</h1>" + "".join(
        f"<p>{paragraph}</p>" for paragraph in paragraphs
    )
    links = "".join(f'<li><a href="/{i}">{prose(rng, 2)}</a></li>' for i in range(6))
    boilerplate = f"{prose(rng, 25)}."
    comments = [f"{prose(rng, num_words)}." for num_words in (80, 120, 30, 70)]

    def render_comments(opening_tag: str) -> str:
        return "".join(
            f"{opening_tag}<span>{prose(rng, 2)}</span><p>{comment}</p></div>"
            for comment in comments
        )

    article_with_ad = article.replace(
        "</p>", f'</p><div class="ad-slot">{boilerplate}</div>', 1
    )
    layouts = [
        f"""<!DOCTYPE html><title>{title}</title><script>var end = "</p>";</script><header><a href="/">Site</a></header>
        <nav><ul>{links}</ul></nav><main><article>{article_with_ad}</article><section id="comments"><h2>Comments</h2>
        {render_comments('<div class="comment">')}</section></main><aside><p>{boilerplate}</p></aside><footer>{boilerplate}</footer>""",
        f"""<div id="cookieBar">{boilerplate}<button>Accept</button></div><div class="page has-sidebar"><ul class="top-menu">
        {links}</ul><div class="post-body">{article}</div><div class="sidebar"><p>{boilerplate}</p></div></div>
        <div class="site-footer"><p>{boilerplate}</p></div>""",
        f"""<div class="a1"><ul>{links}</ul></div><div class="b2"><div class="c3">{article}</div><div class="d4">
        {render_comments('<div class="e5">')}</div></div><div class="f6">{boilerplate} <a href="/terms">Terms</a></div>""",
        f"""<form id="aspnetForm"><table><tr><td><ul>{links}</ul><td>{article.replace("</p>", "")}<tr><td colspan=2>
        &copy; 2025 <a href="/">Site</a></table></form>""",
    ]
    return [(html, "\n".join([title, *paragraphs])) for html in layouts]


@pytest.mark.parametrize(
    ("html", "blocks"),
    [
        (
            "<p>a &amp;lt; b&nbsp;\n c&#233;<b>d</b></p>e<br>f",
            ["a &lt; b céd", "e", "f"],
        ),
        (
            "<head><title>t</title><style>p{}</style><p>a<script>'</p>x'</script>b<!-- c -->",
            ["ab"],
        ),
        ("<ul><li>a<li><p>b</ul></div></p>c<![if x]>d<![endif]>", ["a", "b", "cd"]),
        ("<div hidden><div>a</div>b</div>c<p style='display: none'>d<p>e", ["c", "e"]),
        ("<div><select><option>a</div>b<svg/>c<p hidden>d<div>e", ["bc", "e"]),
        ("1 < 2 &bogus; <", ["1 < 2 &bogus; <"]),
        ("a &#" + "9" * 5000 + "; b", ["a � b"]),
        (None, []),
    ],
)
def test_parsed_blocks_match_browser_rendering(html, blocks):
    assert [node.text for node in parse(html) if node.text] == blocks


def test_decode_finds_best_consistent_selection():
    rng = Random(0)
    nodes = parse("<div><p>a</p><p>b</p><div></div></div><div>c<p>d</p></div>")

    def is_consistent(mask: tuple) -> bool:
        parents = {
            node.parent for node, is_selected in zip(nodes[1:], mask[1:]) if is_selected
        }
        return all(
            mask[i] == (i in parents) for i, node in enumerate(nodes) if node.tag
        )

    valid_masks = list(filter(is_consistent, product([False, True], repeat=len(nodes))))
    for _ in range(300):
        logits = [rng.gauss(0, 1) for _ in nodes]
        best_mask = max(valid_masks, key=lambda mask: np.dot(mask, logits))
        assert decode(nodes, logits) == [
            node for node, is_selected in zip(nodes, best_mask) if is_selected
        ]


def test_trees_learn_feature_interaction():
    features = np.random.default_rng(0).random((3000, 4))
    labels = (features[:, 0] > 0.3) ^ (features[:, 1] > 0.6)
    trees = fit_trees(features[:2000], labels[:2000], count=30, depth=3)
    assert np.mean((log_odds(trees, features[2000:]) > 0) == labels[2000:]) > 0.95


def test_labels_only_unambiguous_markup(spark):
    unambiguous = "<nav>x</nav><article><h1>Title</h1><p>Some text<div class=ad>Buy</div></article>"
    ambiguous = [
        None,
        "<p>No article",
        unambiguous * 2,
        "<article><h1>Title</h1><div>What is this?</div></article>",
    ]
    pages_df = table(
        spark, [(1, None, html) for html in (unambiguous, *ambiguous)], PAGE_SCHEMA
    )
    assert label_by_markup(pages_df).collect() == [(unambiguous, "Title\nSome text")]


def test_extracts_articles_from_unseen_and_edge_case_pages(spark, tmp_path):
    rng = Random(1)
    paragraphs = [f"{prose(rng, 20)}." for _ in range(5000)]
    exact_cases = [
        *handwritten_pages(),
        (None, ""),
        ("", ""),
        ("<script>only()</script>", ""),
        (
            "<article><h1>Long</h1><p>" + "<p>".join(paragraphs),
            "\n".join(["Long", *paragraphs]),
        ),
        (
            "<div>" * 5000 + f"<article><h1>Deep</h1><p>{paragraphs[0]}",
            f"Deep\n{paragraphs[0]}",
        ),
    ]
    pages = exact_cases + [composed_page(seed) for seed in range(10**6, 10**6 + 200)]
    rows = [(page_id, None, html) for page_id, (html, _) in enumerate(pages)]
    table(spark, [*rows, rows[0], (None, "url", "")], PAGE_SCHEMA).write.parquet(
        str(tmp_path / "pages.parquet")
    )

    results = page_main_texts(spark, tmp_path, own_pages=0).collect()
    assert len(results) == len(rows) + 2 and all(
        row.n_chars == len(row.text) for row in results
    )
    texts = {row.page_id: row.text for row in results}
    is_correct = [
        texts[page_id] == expected for page_id, (_, expected) in enumerate(pages)
    ]
    assert is_correct[: len(exact_cases)] == [True] * len(exact_cases)
    assert mean(is_correct[len(exact_cases) :]) >= 0.9


def test_empty_table_returns_no_rows(spark, tmp_path):
    table(spark, [], PAGE_SCHEMA).write.parquet(str(tmp_path / "pages.parquet"))
    assert page_main_texts(spark, tmp_path, layouts=10).collect() == []
