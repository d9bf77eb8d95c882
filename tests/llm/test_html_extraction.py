import random
from collections import defaultdict

import pytest

from tastebridge.llm import queries
from tastebridge.llm.html_extraction import PathRatios, extract_main_text
from tests.llm.corpora import (
    PAGES,
    sorted_rows,
    prose,
    with_conflicting_columns,
    write_corpus,
)
from tests.support import make_df

ONE = prose(1, 60)
TWO = prose(2, 45)
NOISE = prose(3, 150)
LINKS = "".join(f'<li><a href="/{number}">Section {number}</a>' for number in range(8))
ARTICLE_HTML = f"<h1>Title</h1><p>{ONE}</p><h2>Part</h2><ul><li>first<li>second</ul><blockquote><p>Yes</blockquote><p>{TWO}"
ARTICLE_TEXT = f"Title {ONE} Part first second Yes {TWO}"

LAYOUTS = {
    "semantic tags": f"""<header><h1>Site</h1><p>{NOISE}</p></header><nav><ul>{LINKS}</ul></nav>
        <main><article>{ARTICLE_HTML}</article><aside><p>{NOISE}</p></aside></main><footer>{NOISE}</footer>""",
    "telling classes": f"""<div id="cookieNotice">{NOISE}</div><div class="wrap has-sidebar"><div class="post">{ARTICLE_HTML}
        <div class="ad-slot">{NOISE}</div></div><div class="sidebar"><p>{NOISE}</p></div>
        <section id="comments"><h2>Replies</h2><article><p>{NOISE}</p></article></section></div>""",
    "no hints at all": f"""<div class="a"><div>Welcome to our site</div><ul>{LINKS}</ul></div>
        <div class="b"><div class="c">{ARTICLE_HTML}<ul class="d">{LINKS}</ul></div>
        <div class="e"><div><p>Nice post!</p></div><div><p>I do not agree, sorry.</p></div></div></div>
        <div class="f">(c) 2020 Example, Inc.</div>""",
    "long unmarked comments": f"<main><article>{ARTICLE_HTML}</article><div><p>{NOISE}<p>{NOISE}</div></main><p>{NOISE}",
    "tables": f"<table><tr><td><ul>{LINKS}</ul><td class=x>{ARTICLE_HTML}<tr><td>Imprint</table>",
    "a form around the page": f"<form><div>{ARTICLE_HTML}</div></form><form><p>{prose(4, 40)}</p><input></form>",
    "a suggestive wrapper": f'<div class="sidebar-layout"><main>{ARTICLE_HTML}</main><div class="widget">{NOISE}</div></div>',
    "title in the header of the article": f"""<article><header><h1>Title</h1></header>
        <div><div>{ARTICLE_HTML.removeprefix("<h1>Title</h1>")}</div></div><footer>Tags</footer></article>""",
    "hidden parts": f'<div hidden>{NOISE}</div><div>{ARTICLE_HTML}<p style="display: none">{NOISE}</div>',
    "comments as nested articles": f"<article>{ARTICLE_HTML}</p><section><article><p>{NOISE}</article></section></article>",
    "microdata and labels": f"""<article>{ARTICLE_HTML}</p><div itemprop="comment"><p>{NOISE}</div>
        <section aria-label="Advertisement"><p>{NOISE}</section></article>""",
    "a class that names a state": f'<div class="post comments-open">{ARTICLE_HTML}</div><footer>{NOISE}</footer>',
    "a named header outside any article": f"""<div><header class="entry-header"><h1>Title</h1></header>
        <div class="entry-content">{ARTICLE_HTML.removeprefix("<h1>Title</h1>")}</div></div>""",
    "prose in unmarked columns": f"""<div class="a">{ARTICLE_HTML}</div><div class="b"><h3>About</h3><p>{prose(5, 40)}</div>
        <div class="c"><div><p>{prose(6, 50)}</div><div><p>{prose(7, 50)}</div><div><p>{prose(8, 50)}</div></div>""",
    "nameless containers": f"<div><p>{prose(5, 20)}</div><div>{ARTICLE_HTML}</div><div><p>{prose(6, 20)}</div>",
    "a suggestive wrapper beside long comments": f"""<div class="sidebar-right"><article>{ARTICLE_HTML}</article></div>
        <div class="comments">{NOISE}</div>""",
    "a menu beside a list of the article": f"<article>{ARTICLE_HTML}<ul>{LINKS}</ul></article>",
    "sections without an article": f"<div><section>{ARTICLE_HTML.replace('<h2>', '</section><section><h2>')}</section></div>",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_full_article_without_boilerplate(layout):
    head = '<!DOCTYPE html><html><head><title>Other</title><script>var a = "</p><p>no";</script><style>p{}</style>'
    assert (
        PathRatios().main_text(f"{head}<body>{LAYOUTS[layout]}</body></html>")
        == ARTICLE_TEXT
    )


@pytest.mark.parametrize(
    "markup, text",
    [
        ("<p>a &amp;lt; b&#233;&#x1F600; &copy; &bogus;", "a &lt; bé😀 © &bogus;"),
        (
            "<P> un<B>bro</B>ken\n\t word<br>next <!-- <p>no --> 1 < 2 </P>",
            "unbroken word next 1 < 2",
        ),
        (
            "<p title='a>b'>see <a href=\"x?a=>\">this</a> page for more.</i></div>",
            "see this page for more.",
        ),
        ("<p><b>open<br><p>next</p>", "open next"),
        ("plain&nbsp;\vtext", "plain text"),
        ("<p>&#" + "0" * 5000 + "65;&#" + "9" * 5000 + ";", "A�"),
        (f"<nav>{ONE}</nav><article></article><footer>{TWO}</footer>", ""),
        (f"<ul>{LINKS}</ul>", ""),
        ("<p>cut off<script>never ends", "cut off"),
    ],
    ids=lambda value: value[:20],
)
def test_markup_parsing_matches_browser_behavior(markup, text):
    assert PathRatios().main_text(markup) == text


@pytest.mark.parametrize(
    "markup, text",
    [
        (
            '<pre><code>x <span class="hljs-comment"># note</span></code></pre>',
            "x # note",
        ),
        ('<h2 id="related-work">Related work</h2>', "Related work"),
        (
            '<section id="side-effects"> <h2>Side effects</h2><p>None.</section>',
            "Side effects None.",
        ),
        (
            '<h3><a href="#more">More</a></h3><div id="reader-comments"><h2>Reader comments</h2></div>',
            "More",
        ),
        ('<table><tr class="header"><th>Dose<tr><td>2</table>', "Dose 2"),
    ],
)
def test_preserves_article_elements_with_boilerplate_like_attributes(markup, text):
    assert (
        PathRatios().main_text(f"<article>{ARTICLE_HTML}{markup}</article>")
        == f"{ARTICLE_TEXT} {text}"
    )


BODY = f"<p>{ONE}</p><p>{TWO}</p>"
POST = f"<h2>Title</h2>{BODY}"
COMMENT_TEXT = "Thanks, that was useful. I will try it."
MISLEADING_LAYOUTS = {
    "a hint on the article": f'<article class="post legal">{POST}</article><div>(c) Example, Inc.</div>',
    "another hint on the article": f'<article class="story popular">{POST}</article><div id="comments">{NOISE}</div>',
    "a hint on its wrapper": f"""<div class="content-sidebar-wrap"><article>{POST}</article>
        <div class="sidebar"><p>{NOISE}</div></div>""",
    "the same without an article": f"""<div class="content-sidebar-wrap"><div>{POST}</div>
        <div class="sidebar"><p>{prose(4, 40)}</div></div>""",
    "a post inside a widget": f'<div class="widget Blog"><div class="post"><h3>Title</h3>{BODY}</div></div>',
    "the same beside a teaser": f'<div class="widget">{POST}</div><aside><article><p>{NOISE}</article></aside>',
    "a form around a page without a top heading": f"<form><ul>{LINKS}</ul><div>{POST}</div></form>",
    "a body inside a widget": f'<main><h1>Title</h1><div class="builder-widget-container">{BODY}</div></main>',
    "a section with a hint as its id": f"""<article><h1>Title</h1><section id="methods"><p>{ONE}</section>
        <section id="discussion"><p>{TWO}</section></article>""",
    "a header with a lead": f"<article><header><h2>Title</h2><p>{ONE}</header><p>{TWO}</article>",
    "a header in a section": f"<article><section><header><h2>Title</h2></header>{BODY}</section></article>",
    "a linked title": f'<article><h2><a href="/post">Title</a></h2>{BODY}</article>',
    "a compound class name": f'<div>{POST}<ol class="commentlist"><li><p>{NOISE}</ol></div>',
    "unmarked comments in its container": f"<div>{POST}<div><div><p>Nice post</div><div><p>{COMMENT_TEXT}</div></div></div>",
    "unmarked comments in the article": f"<article>{POST}<section><div><p>{COMMENT_TEXT}</div></section></article>",
    "an unmarked advert": f'<article><h1>Title</h1><p>{ONE}<div class="x1">Buy now, save!</div><p>{TWO}</article>',
}


@pytest.mark.parametrize("layout", MISLEADING_LAYOUTS)
def test_boilerplate_penalties_do_not_remove_article(layout):
    assert (
        PathRatios().main_text(
            f"<html><body>{MISLEADING_LAYOUTS[layout]}</body></html>"
        )
        == f"Title {ONE} {TWO}"
    )


def test_empty_article_does_not_fall_back_to_ad_text():
    assert (
        PathRatios().main_text(
            f'<div class="ad">{NOISE}</div><article><h1></h1></article>'
        )
        == ""
    )


def test_path_ratios_select_content_without_semantic_hints():
    """The page columns are too far apart for scores to propagate between them."""
    dropped_counts = set()
    for rng in map(random.Random, range(100)):
        columns = [
            (
                rng.choice("abc"),
                [prose(rng.random(), size) for _ in range(rng.randint(1, 4))],
            )
            for size in rng.choices([2, 10, 30, 60], k=5)
        ]
        by_path, scores = defaultdict(list), {}
        for name, texts in columns:
            by_path[name].append(texts)
        for name, containers in by_path.items():
            n_blocks = sum(map(len, containers))
            text = "".join(sum(containers, []))
            ratio_product = (
                len(text)
                / len(containers)
                * len(text)
                / n_blocks
                * (0.5 + text.count(".") / n_blocks)
            )
            scores[name] = ratio_product ** (1 / 3)
        selected = {
            name
            for name, score in scores.items()
            if score >= 0.4 * max(scores.values())
        }
        page = "".join(
            f'<div class="{name}"><div><p>{"<p>".join(texts)}</div></div>'
            for name, texts in columns
        )
        assert PathRatios().main_text(page) == " ".join(
            " ".join(texts) for name, texts in columns if name in selected
        )
        dropped_counts.add(len(scores) - len(selected))
    assert dropped_counts == {0, 1, 2}


def test_preserves_body_after_long_introduction():
    paragraphs = [prose(seed, 20) for seed in range(10, 16)]
    page = f'<div class="a"><h1>Title</h1><p>{ONE}</div><div class="b"><p>{"<p>".join(paragraphs)}</div>'
    assert PathRatios().main_text(page) == " ".join(["Title", ONE, *paragraphs])


def test_parses_deeply_nested_malformed_html_in_linear_time():
    assert (
        PathRatios().main_text(
            "<div><b>" * 20_000 + "deep" + "</i></p>" * 20_000 + "<a " * 20_000
        )
        == "deep"
    )


def test_query_returns_one_row_per_edge_case_input(spark, tmp_path):
    long_page = f"<p>{ONE}</p>" * 4000
    long_text = " ".join([ONE] * 4000)
    pages = [
        (1, None, None),
        (2, "u", ""),
        (None, "u", "<p>😀é"),
        (3, "v", long_page),
        (2, "u", ""),
    ]
    expected = [
        (1, None, "", 0),
        (2, "u", "", 0),
        (None, "u", "😀é", 2),
        (3, "v", long_text, len(long_text)),
    ]
    assert sorted_rows(
        queries.main_text(spark, write_corpus(tmp_path, pages=pages))
    ) == sorted_rows([*expected, expected[1]])


def test_overwrites_existing_text_column_and_handles_empty_input():
    assert (
        extract_main_text(
            with_conflicting_columns(make_df([(1, "u", "<p>a")], PAGES), "text")
        )
        .first()
        .text
        == "a"
    )
    assert extract_main_text(make_df([], PAGES)).collect() == []
