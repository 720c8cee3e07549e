"""Tests for wrapper inference and article extraction. Pages embed known articles that must be extracted exactly."""

import re
from functools import reduce
from html import unescape

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from daytally.llm.article_slots import extract_article_text
from daytally.llm.html_tokens import EndTag, StartTag, Text, tokenize
from daytally.llm.main_text import MAX_PARTS, extract_main_text, infer_wrappers
from daytally.llm.queries import page_articles
from daytally.llm.wrappers import Part, prune_rare_parts, generalise, build_page_wrapper
from daytally.session import using_settings
from daytally.sources.literals import create_literal_df
from tests.llm.prose import TextGenerator, with_conflicting_columns
from tests.support import NO_BROADCAST, assert_rows, connect_duckdb

LAYOUTS = {
    "semantic": """<header><h1>Site</h1></header><nav>{menu}</nav><main><article><header><h1>{title}</h1></header>
        {paragraphs}<div class="share-bar">{short}</div><section id="comments">{comments}</section></article>
        <aside><p>{long}</p></aside></main><form><label>{short}</label></form><footer>{short}</footer>""",
    "named": """<div class="page has-sidebar"><div id="topMenu">{menu}</div><div class="cookie-notice">{long}</div>
        <div class="post post-{number}"><h1>{title}</h1><div class="ad">{short}</div>{paragraphs}</div>
        <div class="sidebar"><p>{long}</p></div><div class="comments">{comments}</div></div>""",
    "unnamed": """<div class="x1">{menu}</div>{maybe_banner}<div class="x2"><div class="x3"><h1>{title}</h1>{paragraphs}
        <div class="x4">Please subscribe to our letter.</div></div><div class="x5"><p>{long}</p></div>
        <div class="x6">{comments}</div></div><div class="x7">{legal}</div>""",
    "talkative": """<div class="y1"><div class="y2"><h1>{title}</h1>{paragraphs}</div>
        <ol class="y3">{thread}</ol></div>""",
    "bare": """<div>{menu}</div><div>{short}</div><div><h2>{title}</h2>{paragraphs}</div><div><p>{legal}</p></div>""",
    "table": """<form><table><tr><td>{menu}<td><h1>{title}</h1>{lines}<td>{short}
        <tr><td class="end">{legal}</table></form>""",
    "split": """<div class="a"><h1>Site</h1></div><div class="b"><h1>{title}</h1></div><div class="c">{short}</div>
        <div class="d">{divisions}</div><div class="e"><article><h3><a href="/">{short}</a></h3></article></div>""",
}
LEGAL_TEXT = TextGenerator(9).text(400)


def page(prose: TextGenerator, layout: str, max_words: int = 60) -> tuple[str, str]:
    """Generate a page and return its HTML and expected article text."""
    title = prose.text(5)
    blocks = [
        prose.text(prose.randint(1, max_words)) for _ in range(prose.randint(1, 6))
    ]
    comments = (
        f"<div><b>{prose.text(1)}</b><p>{prose.text(25)}</p></div>"
        for _ in range(prose.randint(0, 6))
    )
    body = LAYOUTS[layout].format(
        title=title,
        paragraphs="".join(
            f"<p>{block}" + prose.choice(["</p>", "\n"]) for block in blocks
        ),
        lines="<br>".join(blocks),
        divisions="".join(f"<div>{block}</div>" for block in blocks),
        menu="<ul>"
        + "".join(
            f"<li><a href='/'>{word}</a>" for word in prose.words(prose.randint(3, 9))
        )
        + "</ul>",
        comments="".join(comments),
        thread="".join(
            f"<li><div>{prose.text(1)}</div><p>{prose.text(60)}" for _ in range(20)
        ),
        maybe_banner=prose.choice(["", f"<div class='x0'>{prose.text(10)}</div>"]),
        short=prose.text(8),
        long=prose.text(40),
        legal=LEGAL_TEXT,
        number=prose.randrange(10**6),
    )
    head = f"<head><title>{title}</title><script>document.write('<p>no</p>')</script></head>"
    return f"<!DOCTYPE html><html>{head}<body>{body}</body></html>", "\n".join(
        [title, *blocks]
    )


def pages(spark, rows):
    return create_literal_df(spark, rows, "url string, html string, article string")


def induce_wrapper(*html_pages: str) -> Part:
    return reduce(
        generalise, (build_page_wrapper(tokenize(html)) for html in html_pages)
    )


def test_mismatches_become_slots_optionals_and_repeated_groups():
    first = "<h1>One</h1><p>a</p><dl><dt>k<dd>v</dl><div class=end>Bye</div>"
    second = "<h1>Two</h1><div class=new>New!</div><p>b<p>c<dl><dt>k<dd>v<dt>l<dd>w</dl><div class=end>Bye</div>"
    assert Part.from_json(induce_wrapper(first, second).to_json()).pattern() == (
        "<h1>#slot</h1>(<div.new>#literal</div>)?(<p>#slot</p>)+"
        "<dl>((<dt>#slot</dt>)?(<dd>#slot</dd>)?)+</dl><div.end>#literal</div>"
    )


tag_soup = st.lists(
    st.sampled_from(
        "<div> </div> <p> </p> <ul> </ul> <li> <h2> </h2> <br> a b".split()
    ),
    max_size=10,
)


@settings(max_examples=500, deadline=None, database=None, derandomize=True)
@given(st.lists(tag_soup.map("".join), min_size=1, max_size=4))
def test_wrapper_matches_all_source_pages(html_pages):
    pattern = re.sub("#slot|#literal", "#", induce_wrapper(*html_pages).pattern())
    for html in html_pages:
        formats = {StartTag: "<{0.tag}>", EndTag: "</{0.tag}>", Text: "#"}
        assert re.fullmatch(
            pattern,
            "".join(formats[type(token)].format(token) for token in tokenize(html)),
        )


@pytest.mark.parametrize(
    ("html", "text"),
    [
        (
            "<P title='a > b'>x &amp;amp; <b>y</b>z&nbsp;\n&#x1F33F; 1 < 2</P>",
            "x &amp; yz \U0001f33f 1 < 2",
        ),
        (
            "<p>a<!-- <p>no --><STYLE>p{}</style ><button>no</button><svg><text>no</text></svg>b<br>c",
            "ab\nc",
        ),
        (
            "<p>a<span hidden>no<span>no</span>no</span>b</p><div style='display: none'><p>no</div><p>c",
            "ab\nc",
        ),
        (
            "<article><ul><li>a<li>b</ul><table><tr><td>c<td>d</table><p><a href=x>e</a></article>no",
            "a\nb\nc\nd\ne",
        ),
        ("</div><p>cut <a href='off", "cut"),
        ("<p>cut<script>never closed <p>no", "cut"),
        ("no markup", "no markup"),
        ("<nav>only a menu</nav>", ""),
        (f"&#{'9' * 5000};", "\ufffd"),
        ("<div>" * 5000 + "a<p>b", "a\nb"),
        ('<a x="' * 50_000, ""),
    ],
    ids=range(11),
)
def test_handles_malformed_and_unusual_markup(html, text):
    assert extract_article_text(html, None) == text


@pytest.mark.parametrize("settings", [{}, NO_BROADCAST], ids=["broadcast", "shuffled"])
def test_extracts_long_and_short_articles_from_every_layout(spark, prose, settings):
    sizes = [60] * 20 + [2] * 3
    rows = [
        (f"https://{layout}.example.com/", *page(prose, layout, words))
        for layout in LAYOUTS
        for words in sizes
    ]
    rows += [
        ("https://mixed.example.com/", *page(prose, layout))
        for layout in ("named", "unnamed")
        for _ in range(9)
    ]
    with using_settings(spark, settings):
        actual = extract_main_text(pages(spark, rows)).collect()
    assert len(actual) == len(rows)
    assert [(row.url, row.text) for row in actual] == [
        (row.url, row.article) for row in actual
    ]


def test_removing_long_boilerplate_requires_site_wrapper(prose):
    html, article = page(prose, "unnamed")
    site_wrapper = induce_wrapper(*(page(prose, "unnamed")[0] for _ in range(10)))
    assert (
        LEGAL_TEXT in extract_article_text(html, None)
        and extract_article_text(html, site_wrapper) == article
    )


def test_wrappers_are_bounded_and_do_not_depend_on_partitioning(spark, prose):
    html_pages = (
        f"<div class='own{i}'>x</div>{page(prose, 'unnamed')[0]}" for i in range(1100)
    )
    rows = [("http://a.test/", html, "") for html in html_pages]
    first, second = (
        infer_wrappers(pages(spark, rows).repartition(partitions)).collect()
        for partitions in (1, 7)
    )
    wrapper = Part.from_json(first[0].wrapper)
    assert first == second and wrapper.pages == 1100
    assert len(list(wrapper.walk())) <= MAX_PARTS and "<div.x3>" in wrapper.pattern()


@pytest.mark.parametrize(
    "name", ["cell{cell}", "cell{cell}of{number}"], ids=["shared parts", "own parts"]
)
def test_removes_boilerplate_when_every_page_exceeds_max_parts(spark, prose, name):
    rows = []
    for number in range(10):
        html, article = page(prose, "unnamed")
        cells = "".join(
            f"<div class='{name.format(cell=cell, number=number)}'>x</div>"
            for cell in range(MAX_PARTS)
        )
        rows.append(
            (
                "http://a.test/",
                html.replace("<body>", f"<body><nav>{cells}</nav>"),
                article,
            )
        )
    assert all(
        len(list(induce_wrapper(html).walk())) > MAX_PARTS for _, html, _ in rows
    )
    actual = extract_main_text(pages(spark, rows)).collect()
    assert [row.text for row in actual] == [row.article for row in actual]


def test_pruning_drops_only_excess_rare_parts_and_keeps_parts_common_to_all_pages():
    rare = induce_wrapper(
        *(f"<div class='own{i}'>{'x' * i}</div>" for i in range(1, 11))
    )
    assert {part.names for part in prune_rare_parts(rare, 7).parts} == {
        "own8",
        "own9",
        "own10",
    }
    common = induce_wrapper(
        *["".join(f"<div class='own{i}'>x</div>" for i in range(10))] * 3
    )
    assert len(list(prune_rare_parts(common, 7).walk())) == 21


def test_handles_edge_case_pages_and_empty_input(spark, prose):
    paragraphs = [prose.text(30) for _ in range(5000)]
    rows = [
        (None, None, ""),
        (None, "<p>hostless", "hostless"),
        ("http://a.test/", "", ""),
    ]
    rows += [("http://a.test/", "<p>".join(["", *paragraphs]), "\n".join(paragraphs))]
    rows += [("http://b.test", "<div>" * 900 + "deep", "deep")]
    rows += [("http://copies.test/", *page(prose, "semantic"))] * 5
    result = extract_main_text(
        with_conflicting_columns(pages(spark, rows), "text", "host", "wrapper")
    )
    assert_rows(
        result.select("url", "html", "text", "host"), [(*row, "own") for row in rows]
    )
    assert extract_main_text(pages(spark, [])).collect() == []


def test_query_extracts_article_text_from_sample_pages(spark, sample_inputs):
    expected = []
    for page_id, url, html in (
        connect_duckdb(sample_inputs)
        .sql("SELECT page_id, url, html FROM pages")
        .fetchall()
    ):
        blocks = re.split(
            "<[^>]*>", re.search("<article>(.*)</article>", html, re.DOTALL)[1]
        )
        text = "\n".join(
            " ".join(unescape(block).split()) for block in blocks if block.strip()
        )
        expected.append((page_id, url, text, len(text)))
    assert_rows(page_articles(spark, sample_inputs), expected)
