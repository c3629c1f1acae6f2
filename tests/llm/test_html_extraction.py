"""Tests for article extraction across HTML layouts. The pages, user comments and malformed markup are synthetic."""

import html
import re

import pytest
from hypothesis import given, settings, strategies

from tests.helpers import row_multiset, collect_rows
from tests.llm.texts import make_pages_df, prose, with_conflicting_columns
from tillbeat.llm.corpus import read_corpus
from tillbeat.llm.html_extraction import (
    Page,
    composite_density,
    extract_main_text,
    main_texts,
)

BOILERPLATE = {
    "links": "".join(
        f'<li><a href="/{word}">{word}</a></li>' for word in prose(1, 8).split()
    ),
    "notice": prose(2, 30),
    "advert": prose(3, 14),
    "comments": "".join(
        f'<div><a href="/u">{prose(n, 1)}</a><p>{prose(n, 35)}</p></div>'
        for n in range(10, 16)
    ),
    "legal": prose(4, 12),
}

LAYOUTS = {
    "semantic": """<html><head><title>T</title><style>p{{}}</style></head><body><header><h1>Site</h1></header>
        <nav><ul>{links}</ul></nav><main><article><header><h1>{title}</h1><span>byline</span></header>{body}
        <form><label>mail</label></form><footer>{legal}</footer></article><section>{comments}</section></main>
        <aside><article>{notice}</article></aside><script>var p = "<p>no</p>"</script><footer>{legal}</footer>""",
    "named": """<div class="page has-sidebar"><div id="topNav"><ul>{links}</ul></div>
        <div class="cookie-bar">{notice}</div>
        <div class="post"><div class="post-header"><h1>{title}</h1></div><div class="post-body">{first}
        <div class="ad_slot">{advert}</div>{rest}</div></div><div id="comments">{comments}</div></div>
        <div class="footer">{legal}</div>""",
    "anonymous": """<div><ul>{links}</ul></div><div>{notice} <a href="/ok">ok</a></div><div><div><h1>{title}</h1>{body}
        <ul>{links}</ul></div><div>{comments}</div></div><div>{advert}</div><div>{legal} <a href="/">home</a></div>""",
    "table": """<table><tr><td colspan=2><a href="/">home</a> {advert}<tr><td><ul>{links}</ul><td><h2>{title}</h2>{body}
        <tr><td>{legal}</table>""",
    "split": """<ul>{links}</ul><div><h1>{title}</h1><div class="x1">{first}</div>
        <div class="y">{advert} <a href="/buy">buy</a></div>
        <div class="x1">{rest}</div></div><div>{legal}</div>""",
    "all in a form": """<form><ul>{links}</ul><div><h1>{title}</h1>{body}</div><p hidden>{notice}</p></form>""",
    "sections": """<div class="ad">{notice}</div><article><h1>{title}</h1><section>{first}</section>
        <section>{rest}</section><section class="comments"><article>{notice}</article></section></article>""",
    "captioned": """<ul>{links}</ul><div><h1>{title}</h1><div class="c7ad91">{first}<div><b>Advertisement</b>{advert}
        </div>{rest}<div><h3>6 Comments</h3>{comments}</div></div></div>""",
    "titled": """<title>{title} | Site</title><div><h1>Site</h1><p>{notice}</p></div><ul>{links}</ul>
        <div><h3>{title}</h3><div>{body}</div></div><div>{comments}</div>""",
    "flat": "<ul>{links}</ul><h1>{title}</h1>{body}",
}


@pytest.mark.parametrize(
    "lengths",
    [(40, 25), (3, 70, 1, 20, 55), (30,) * 20],
    ids=["short", "uneven", "long"],
)
@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_exact_article_text_from_each_layout(layout, lengths):
    title = prose(5, 6)
    paragraphs = [
        prose(20 + index, word_count) for index, word_count in enumerate(lengths)
    ]
    html_paragraphs = [f"<p>{text}</p>" for text in paragraphs]
    html_paragraphs[1] = re.sub(
        r" (\w+) (\w+) ",
        r' <a href="/more">\1</a>\n <em>\2</em> ',
        html_paragraphs[1],
        count=1,
    )
    parts = {
        "title": title,
        "body": "".join(html_paragraphs),
        "first": html_paragraphs[0],
        "rest": "".join(html_paragraphs[1:]),
    }
    assert Page(
        LAYOUTS[layout].format(**BOILERPLATE, **parts)
    ).main_text() == "\n".join([title, *paragraphs])


@pytest.mark.parametrize(
    ("markup", "text"),
    [
        ("just text", "just text"),
        ("<p> a \n\t b </p><p> </p><p>c<b>d</b> e", "a b\ncd e"),
        (
            "<p>&lt;b&gt; &amp;amp; &eacute;&#x1F642;&#65; &am a&nbsp;b",
            "<b> &amp; é🙂A &am a\xa0b",
        ),
        ("<p><b>one<br><p>two<br>three</i></p></div>", "one\ntwo\nthree"),
        ("<h1>a</h2><ul><li>b<li>c</ul><table><tr><td>d<td>e</table>", "a\nb\nc\nd\ne"),
        ("<p>a<!-- <p>b --><![if x]>c<p style='display: none'>d", "ac"),
        ("<pre><span class='comment'># kept</span></pre>", "# kept"),
        ("<nav><a href='/'>only a menu</a></nav><footer>and a footer</footer>", ""),
        ("<div class='ad'>buy</div><article><h1></h1></article>", ""),
        ("<div>" * 20_000 + "deep" + "</span>" * 20_000, "deep"),
        ("a &#" + "9" * 5000 + "; b", "a \ufffd b"),
    ],
    ids=range(11),
)
def test_converts_markup_to_plain_text_blocks(markup, text):
    assert Page(markup).main_text() == text


TAGS = "a href=x|p|div|h1|li|td|table|article|header|form|br|script|div class=ad|main".split(
    "|"
)
FRAGMENTS = [
    *(f"<{slash}{tag}>" for tag in TAGS for slash in ("", "/")),
    "w",
    " \n",
    "<!",
    "&#",
]


@settings(max_examples=500, deadline=None, derandomize=True, database=None)
@given(strategies.lists(strategies.sampled_from(FRAGMENTS)))
def test_normalizes_whitespace_for_arbitrary_markup(fragments):
    text = Page("".join(fragments)).main_text()
    assert not text or all(
        line and line == " ".join(line.split()) for line in text.split("\n")
    )


def test_links_and_tags_lower_composite_density():
    baseline_density = composite_density(400, 0, 4, 0, 0.2)
    assert baseline_density > composite_density(400, 0, 16, 0, 0.2)
    assert (
        baseline_density
        > composite_density(400, 40, 4, 2, 0.2)
        > composite_density(400, 400, 4, 4, 0.2)
        == 0
    )


def test_extracts_exact_article_text_from_sample_pages(spark, sample_dir):
    def extract_article(markup):
        article_html = re.search("<article>(.*)</article>", markup, re.DOTALL)[1]
        blocks = (
            " ".join(html.unescape(block).split())
            for block in re.split("<[^>]*>", article_html)
        )
        return "\n".join(filter(None, blocks))

    rows = collect_rows(read_corpus(spark, sample_dir, "pages"))
    expected = [
        (page_id, url, extract_article(markup), len(extract_article(markup)))
        for page_id, url, markup in rows
    ]
    assert row_multiset(main_texts(spark, sample_dir)) == row_multiset(expected)


def test_handles_edge_case_rows(spark):
    paragraphs = [prose(n, 20) for n in range(20_000)]
    rows = [
        (None, None, None),
        (1, "u", ""),
        *[(2, "u", "<p>🙂")] * 2,
        (3, None, "<p>".join(paragraphs)),
    ]
    expected = [
        (None, None, ""),
        (1, "u", ""),
        *[(2, "u", "🙂")] * 2,
        (3, None, "\n".join(paragraphs)),
    ]
    pages_df = with_conflicting_columns(make_pages_df(spark, rows)).selectExpr(
        "*", "'clash' AS text"
    )
    assert row_multiset(extract_main_text(pages_df)) == row_multiset(
        [(*row, len(row[2])) for row in expected]
    )
    assert collect_rows(extract_main_text(make_pages_df(spark, []))) == []
