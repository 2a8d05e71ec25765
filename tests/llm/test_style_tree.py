"""Test HTML parsing and template removal using synthetic sites and pages."""

import html
import math
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from erario.llm import queries, style_tree
from erario.llm.html_blocks import Page
from tests.llm.corpus import generate_text
from tests.support import assert_rows_equal

PAGE_SCHEMA = "page_id long, url string, html string"
HTML_FRAGMENTS = "< > </ <p> </p> <div </div> <li> <h1> <svg> <a =\" ' <!-- <script> &# x <nav>".split()


def article(markup):
    return " ".join(block.text for block in Page(markup).article_blocks())


def make_unlabelled_page(n):
    """Build a page with no semantic markup to distinguish the template from the article."""
    return f"""<div><div>Welcome to our site</div><div>Visitor number {1000 + n}</div></div>
        <div><h2>{generate_text(n, 5)}</h2><p>{generate_text(n + 100, 80)}<p>Thanks.<div>Tell a friend</div></div>
        <div><p>{generate_text(900, 60)}</p><div>Word of the day: {generate_text(n + 200, 2)}</div></div>"""


@pytest.mark.parametrize(
    ("markup", "text"),
    [
        ("", ""),
        (" plain\n text ", "plain text"),
        ("<p>un<b>bro</b>ken<br>line<p>next</P><hr>last", "unbroken line next last"),
        (
            "<p>a &amp;lt; &#233;&#xE9; &copy &nope; 1 < 2</p>",
            "a &lt; éé © &nope; 1 < 2",
        ),
        (
            '<title>t</title><script>x = "</p>"</script><style>p{}</style><!-- <p>c -->a',
            "a",
        ),
        ("<p title='a > b'>a</p><p>cut off <a href=", "a cut off"),
        (
            "<header>h</header><nav>n</nav><p>a long</p><aside>s</aside><footer>f</footer>",
            "a long",
        ),
        (
            '<p>a<div class="top-ad">b</div><form>c</form><div id=comments><article>d',
            "a",
        ),
        ("<p>a <button>b</button>c<p hidden>d<p style='display: none'>e", "a c"),
        (
            "x<article><header><h1>t</h1></header><p><a>a</a><footer>f</footer></article>y",
            "t a",
        ),
        (
            '<form class="has-sidebar"><h1>t</h1><p>the whole page</form>',
            "t the whole page",
        ),
        (
            "<ul><li><a href=/a>Home</a><li><a>News</a></ul><p>see <a>it</a> now",
            "see it now",
        ),
        ("x<main><p>a</p><article><a>teaser</a></article></main>", "a"),
    ],
)
def test_extracts_article_from_markup_alone(markup, text):
    assert article(markup) == text


@settings(deadline=None, derandomize=True, max_examples=300)
@given(st.lists(st.sampled_from([*HTML_FRAGMENTS, " "])).map("".join))
def test_normalizes_whitespace_in_malformed_html(markup):
    assert article(markup) == " ".join(article(markup).split())


def test_style_tree_removes_unlabelled_template(frame, any_size):
    rows = [
        (n, f"https://{'aA'[n % 2]}.example:{n}/{n}", make_unlabelled_page(n))
        for n in range(12)
    ]
    standalone_rows = [(20, "http://b.example/", make_unlabelled_page(20))]
    standalone_rows += [
        (30 + n, [None, "no host"][n % 2], make_unlabelled_page(n)) for n in range(10)
    ]
    result = style_tree.extract_text(frame(PAGE_SCHEMA, rows + standalone_rows)).select(
        "page_id", "text"
    )
    expected = [
        (n, f"{generate_text(n, 5)} {generate_text(n + 100, 80)} Thanks.")
        for n in range(12)
    ]
    assert_rows_equal(
        result, expected + [(n, article(markup)) for n, _, markup in standalone_rows]
    )


def test_removes_template_from_small_section_of_large_host(frame):
    menu = "<section>" + "<div>" * 9 + "Welcome to the archive"
    rows = [
        (n, "//a.example", f"<p>{generate_text(n, 20)}</p>" + menu * (n < 4))
        for n in range(500)
    ]
    result = style_tree.extract_text(frame(PAGE_SCHEMA, rows)).select(
        "text", "n_template_blocks"
    )
    assert_rows_equal(result, [(generate_text(n, 20), int(n < 4)) for n in range(500)])


def test_node_importance_equals_entropy(frame):
    pages = [
        f"<h1>a</h1><h2>{'xy'[n % 2]}</h2>" + f"<p>{'z' * n}" * (n > 4)
        for n in range(1, 9)
    ]
    rows = [(0, "//a", f"{page}<h3>{'w' * n}</h3>") for n, page in enumerate(pages, 1)]
    nodes = style_tree.build_style_trees(frame(PAGE_SCHEMA, rows))
    assert_rows_equal(
        nodes.filter("is_content or n_layouts > 1").select(
            "is_content", "n_pages", "importance"
        ),
        [(False, 8, math.log(2, 8)), (True, 8, math.log(2, 8))]
        + [(True, 8, 0.0), (True, 8, 1.0), (True, 4, 1.0)],
    )


def test_extracts_text_from_edge_case_pages(frame):
    long_text = generate_text(0, 150_000)
    duplicate_text = generate_text(1, 50)
    cases = [(None, ""), ("", ""), (f"<p>{long_text}", long_text)]
    cases += [("<div>" * 5000 + "deep", "deep")]
    cases += [(f"&#{'0' * 5000}65;&#{'9' * 5000};", "A\N{REPLACEMENT CHARACTER}")]
    rows = [(None, "http://a.example", markup, text) for markup, text in cases]
    for n in range(9):
        rows += [
            (
                1,
                "http://b.example",
                f"<div class=ad>{generate_text(n, 9)}</div><p>{duplicate_text}",
                duplicate_text,
            )
        ] * 2
        titled_page = f"<article><h1>Daily notes</h1><p>{generate_text(n, 30)}"
        rows += [
            (n, "http://c.example", titled_page, f"Daily notes {generate_text(n, 30)}")
        ]
    result = style_tree.extract_text(
        frame(f"{PAGE_SCHEMA}, expected string", rows)
    ).collect()
    assert len(result) == len(rows)
    assert all(
        (row.text, row.n_chars) == (row.expected, len(row.expected)) for row in result
    )


def test_query_extracts_articles_from_sample_pages(spark, medium_tables):
    expected = []
    for page in queries.read(spark, medium_tables, "pages").collect():
        article_html = re.search("<article>(.*)</article>", page.html, re.DOTALL)[1]
        text = " ".join(html.unescape(re.sub("<[^>]*>", " ", article_html)).split())
        expected.append((page.page_id, page.url, text, len(text)))
    result = queries.page_texts(spark, medium_tables)
    assert_rows_equal(result.select("page_id", "url", "text", "n_chars"), expected)
