"""Tests for main text extraction across page layouts. All pages are synthetic."""

import html
import re

import numpy as np
import pytest

from chartlake.llm import queries
from chartlake.llm.extraction import (
    extract_main_text,
    gaussian_smooth,
    two_means_threshold,
)
from tests.llm.samples import (
    create_df,
    generate_text,
    table_rows,
    with_conflicting_columns,
)

ONE = generate_text(1, 60)
TWO = generate_text(2, 45)
OTHER = generate_text(3, 25)
LINKS = (
    "<ul>"
    + "".join(f'<li><a href="/{n}">Section {n}</a></li>' for n in range(8))
    + "</ul>"
)
BODY = f"<h1>Title</h1><p>{ONE}</p><h2>Part</h2><p>Yes.</p><p>{TWO}</p>"
EXPECTED_ARTICLE_BLOCKS = ["Title", ONE, "Part", "Yes.", TWO]

CASES = {
    "semantic": (
        f"<head><title>Site</title><style>p{{}}</style><script>t='</p>'</script></head><header>"
        f"<h1>Site</h1><nav>{LINKS}</nav></header><main><article>{BODY}<aside>{OTHER}</aside>"
        f"<footer>Share</footer></article><section id=comments><article><p>{ONE} {ONE} {TWO}</p>"
        f"</article></section></main><form><label>{OTHER}</label></form><footer>{OTHER}</footer>",
        EXPECTED_ARTICLE_BLOCKS,
    ),
    "named divisions": (
        f'<body class="has-sidebar"><div class="cookieNotice">{OTHER}</div><div class="post">'
        f'{BODY}<div class="ad-slot">{OTHER}</div></div><div id="sidebar"><p>{ONE}</p></div>',
        EXPECTED_ARTICLE_BLOCKS,
    ),
    "nameless divisions": (
        f"<div>{LINKS}</div><div><p>{OTHER}</p></div><div>{BODY}</div><div>{LINKS}</div>"
        f"<div><div><b>A reader</b><p>{OTHER}</p></div><div><b>Another</b><p>{TWO}</p></div></div>",
        EXPECTED_ARTICLE_BLOCKS,
    ),
    "paragraphs as divisions": (
        f"<div>{OTHER}</div>{LINKS}<div><div class=post-header><h1>Title</h1></div><div>{ONE}</div>"
        f"<div>Yes.</div><div><p>{TWO}</p></div></div><div>{OTHER}</div>",
        ["Title", ONE, "Yes.", TWO],
    ),
    "short text with many nameless comments": (
        f"{LINKS}<main><div class=a><h1>Title</h1><p>{OTHER}</p></div>"
        f"<div class=b>{f'<div class=c><p>A reader</p><p>{TWO}</p></div>' * 6}</div></main>",
        ["Title", OTHER],
    ),
    "comments known only by their heading": (
        f"<article>{BODY}<div><h3>Related</h3><p>{OTHER}</div><p>End."
        f"<h2>3 Comments</h2><p>{ONE}</article>",
        [*EXPECTED_ARTICLE_BLOCKS, "End."],
    ),
    "nested parts": (
        f"<div><p>{OTHER}</p><div><p>{ONE}</p><p>{TWO}</p></div></div>",
        [OTHER, ONE, TWO],
    ),
    "no divisions": (
        f"<p>Menu</p>{LINKS}{BODY}{LINKS}<p><i>Imprint</i></p>{LINKS}",
        EXPECTED_ARTICLE_BLOCKS,
    ),
    "table layout": (
        f"<table><tr><td>{LINKS}<td>{BODY}<tr><td>Imprint</table>",
        EXPECTED_ARTICLE_BLOCKS,
    ),
    "wrapped in a form": (
        f"<form><div>{LINKS}</div><div>{BODY}</div></form>",
        EXPECTED_ARTICLE_BLOCKS,
    ),
    "sections under a headline": (
        f"{LINKS}<div><h1>Title</h1><div class=t><p>{ONE}</div><div class=t><p>{TWO}</div></div>",
        ["Title", ONE, TWO],
    ),
    "lists, quotes and inline marks": (
        "<article><header><h1>A &amp; B</h1></header><p>un<b>broken</b>,\n <a href=x>a link</a>"
        "<br>and&#32;more&nbsp;text <span hidden>no</span>&#x1F600;<ul><li>one<li>two</ul>"
        "<blockquote>said</blockquote></article>",
        ["A & B", "unbroken, a link and more text 😀", "one", "two", "said"],
    ),
    "broken": (
        f"</p><![odd]><article><p><b>{ONE}<br><p>&#{'9' * 5000}; end",
        [ONE, "� end"],
    ),
    "deep": ("<div>" * 20_000 + ONE, [ONE]),
    "long": (f"<article>{f'<p>{ONE}</p>' * 5000}</article>", [ONE] * 5000),
    "plain text": ("just words", ["just words"]),
    "no article": (f"<nav>{LINKS}</nav><footer>{OTHER}</footer>", []),
    "empty": ("", []),
    "null": (None, []),
}


@pytest.fixture(scope="module")
def extracted(spark):
    rows = [(name, page, "old") for name, (page, _) in CASES.items()] * 2
    pages = with_conflicting_columns(
        create_df(spark, rows, "url string, html string, text string")
    )
    return extract_main_text(pages).select("url", "text", "block").collect()


@pytest.mark.parametrize("name", CASES)
def test_extracts_main_text(extracted, name):
    actual = [(row.text, row.block) for row in extracted if row.url == name]
    assert actual == [("\n\n".join(CASES[name][1]), "mine")] * 2


def test_empty_input_returns_no_rows(spark):
    assert extract_main_text(create_df(spark, [], "html string")).collect() == []


def test_smoothing_raises_short_line_between_long_lines_above_threshold():
    density = gaussian_smooth(np.array([0, 1, 0, 0, 0, 5, 5, 1, 5, 5, 0, 0.0]), sigma=1)
    assert np.flatnonzero(density >= two_means_threshold(density)).tolist() == [
        5,
        6,
        7,
        8,
        9,
    ]


def test_query_returns_article_text_for_every_page(spark, large_dir):
    def extract_article_text(page: str) -> str:
        blocks = re.split(
            "</?(?:p|h1)>", re.search("<article>(.*)</article>", page, re.S)[1]
        )
        texts = (
            " ".join(html.unescape(re.sub("<.*?>", "", block)).split())
            for block in blocks
        )
        return "\n\n".join(filter(None, texts))

    pages = table_rows(large_dir, "pages", "page_id", "url", "html")
    expected = {
        (page_id, url, text := extract_article_text(page), len(text))
        for page_id, url, page in pages
    }
    assert set(queries.page_main_text(spark, large_dir).collect()) == expected
