import html
import random
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from searchtrail.llm import queries
from searchtrail.llm.html_lines import page_lines
from searchtrail.llm.page_diff import longest_common_subsequence, extract_main_text
from tests.llm.corpus import generate_text, read_records, table
from tests.support import session_settings, tuples

PAGES_SCHEMA = "page_id long, url string, html string"


def make_plain_page(*paragraphs, section="News"):
    """Build a page whose markup does not distinguish boilerplate from content."""
    lines = [
        "The Daily Sample",
        f"{section} desk",
        *paragraphs[:1],
        "Buy our mugs",
        *paragraphs[1:],
        "Imprint",
    ]
    return "".join(f"<div>{line}</div>" for line in lines)


def lcs_length(left, right):
    row = [0] * (len(left) + 1)
    for right_line in right:
        prev_row, row = row, [0]
        for i, left_line in enumerate(left):
            row.append(
                prev_row[i] + 1
                if left_line == right_line
                else max(row[-1], prev_row[i + 1])
            )
    return row[-1]


def assert_longest_common(left, right):
    positions = longest_common_subsequence(left, right)
    right_iter = iter(right)
    assert positions == sorted(set(positions))
    assert all(left[position] in right_iter for position in positions)
    assert len(positions) == lcs_length(left, right)


@settings(deadline=None, max_examples=300)
@given(st.lists(st.integers(0, 5)), st.lists(st.integers(0, 5)))
def test_alignment_is_longest_common_subsequence(left, right):
    assert_longest_common(left, right)


def test_aligns_long_pages_from_checkpoints():
    rng = random.Random(1)
    assert_longest_common(rng.choices(range(30), k=600), rng.choices(range(30), k=900))


@pytest.mark.parametrize(
    "page, expected",
    [
        ("<p>a  <b>b</b>c\n d<p>e<br>f", ["a bc d", "e", "f"]),
        (
            "<p>&lt;p&gt; &amp;amp; &#233;&#xE9; a&nbsp;b</p><p>&nbsp;</p>",
            ["<p> &amp; éé a\xa0b"],
        ),
        (
            "<title>t</title><script>a='</p><p>'</script><STYLE>p{}</STYLE><!-- <p>c --><p title='>'>1 < 2",
            ["1 < 2"],
        ),
        (
            "<header>h</header><nav>n</nav><p>text</p><aside>a</aside><form>f</form><footer>f</footer>",
            ["text"],
        ),
        (
            "<p>out<article><header><h1>t</h1></header><p>in<div class='x ad-slot'>ad</div></article>out",
            ["t", "in"],
        ),
        (
            "<article><p>in</article><div id=comments><article><p>first!</article></div>",
            ["in"],
        ),
        ("<main><h1>t</h1><p>teaser<article><p>in</article></main>", ["t", "in"]),
        (
            "<div class=sidebar-layout><article><h1>t</h1><p>in<aside>a</aside></article>side</div>",
            ["t", "in"],
        ),
        (
            "<div class=post-header><h1>t</h1></div><div class=postBody><p>in</div>out",
            ["t", "in"],
        ),
        (
            "<h1>t</h1><p>text<div class=cookieBanner>c</div><article class=comment>first!</article>",
            ["t", "text"],
        ),
        (
            "<main class=sidebar-left><h1>t</h1><p>in<div id=comments><article>first!</article></div>",
            ["t", "in"],
        ),
        (
            "<p>the text of the page</p><article><a href=/b>next</a></article>",
            ["the text of the page"],
        ),
        (
            "<p>text<div><h3>2 Comments</h3><div><p>first!</div>second</div><p>end",
            ["text", "end"],
        ),
        ("<body class=sidebar><div class=has-sidebar><h2 id=social-life>t</h2>", ["t"]),
        (
            "<p>a <button>Like</button>b<span hidden>c</span><p style='display: none'>d",
            ["a b"],
        ),
        (
            "<div><a href=/>Home</a> | <a href=/b>Blog</a></div><p>See <a href=/c>this</a>",
            ["See this"],
        ),
        ("<ul><li class=menu>m<li>item</ul><p class=notice>n<p>text", ["item", "text"]),
        ("<form><div><p>the whole page</div></form>", ["the whole page"]),
        ("</div>stray<!-- never closed <p>x", ["stray"]),
        (f"<p>&#{'9' * 5_000};", ["\ufffd"]),
    ],
    ids=lambda value: str(value)[:30],
)
def test_extracts_content_lines_from_markup(page, expected):
    assert [line.text for line in page_lines(page) if not line.is_furniture] == expected


@pytest.mark.parametrize(
    "broken", ["<", "<a ", "<a b='", "<b>", "<!--", "</i>", "<p><i>"]
)
def test_parses_malformed_html_in_linear_time(broken):
    assert page_lines("<p>kept</p>" + broken * 100_000)[0].text == "kept"


def test_removes_shared_lines_across_range_partitions_of_large_host(spark):
    articles = {
        page_id: [generate_text(20, page_id), generate_text(20, 100 + page_id)]
        for page_id in range(1, 61)
    }
    rows = [
        (
            page_id,
            f"https://a.test/{page_id % 3}/{page_id}",
            make_plain_page(*lines, section=f"Section {page_id % 3}"),
        )
        for page_id, lines in articles.items()
    ]
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        actual = extract_main_text(table(spark, rows, PAGES_SCHEMA)).select(
            "page_id", "text", "n_shared_lines"
        )
        assert tuples(actual) == [
            (page_id, "\n".join(lines), 4) for page_id, lines in articles.items()
        ]


def test_edge_case_pages(spark):
    long_lines = [f"line {i}" for i in range(50_000)]
    article_text = generate_text(30, 1)
    shared_quote_template = (
        "<article><p>A common saying.<p>{}</p><div>Print this page</div></article>"
    )
    cases = [
        ((1, "http://a.test/1", make_plain_page("One")), "One"),
        ((1, "http://a.test/1", make_plain_page("One")), "One"),
        (
            (None, "http://A.test/2", make_plain_page(*long_lines)),
            "\n".join(long_lines),
        ),
        ((3, "http://b.test/1", None), ""),
        ((4, "http://b.test/2", ""), ""),
        ((5, None, "<p>No host<p>five"), "No host\nfive"),
        ((6, "no scheme", "<p>No host<p>six"), "No host\nsix"),
        ((7, "http://alone.test/", "<p>Imprint<p>Seven"), "Imprint\nSeven"),
        ((8, "http://copy.test/x", "<p>Twice"), "Twice"),
        ((9, "http://copy.test/x?print", "<p>Twice"), "Twice"),
        ((20, "http://near.test/a", make_plain_page("Twenty")), "Twenty"),
        (
            (21, "http://near.test/b1", make_plain_page(article_text, "Monday")),
            f"{article_text}\nMonday",
        ),
        (
            (22, "http://near.test/b2", make_plain_page(article_text, "Friday")),
            f"{article_text}\nFriday",
        ),
        ((23, "http://near.test/c", make_plain_page("More")), "More"),
        (
            (10, "http://c.test/1", shared_quote_template.format("Ten")),
            "A common saying.\nTen",
        ),
        (
            (11, "http://c.test/2", shared_quote_template.format("😀")),
            "A common saying.\n😀",
        ),
    ]
    pages = table(
        spark,
        [page for page, _ in cases],
        PAGES_SCHEMA,
        clashing=["text", "host", "version", "deleted"],
    )
    actual = extract_main_text(pages).select("page_id", "url", "text", "n_chars")
    assert sorted(tuples(actual), key=str) == sorted(
        ((*page[:2], text, len(text)) for page, text in cases), key=str
    )


def test_empty_input(spark):
    assert extract_main_text(table(spark, [], PAGES_SCHEMA)).collect() == []


def test_extracts_article_text_from_sample_pages(spark, medium_dir):
    def extract_article(page_html):
        blocks = re.split(
            "<[^>]*>", re.search("(?s)<article>(.*)</article>", page_html)[1]
        )
        return "\n".join(
            filter(None, (" ".join(html.unescape(block).split()) for block in blocks))
        )

    expected = sorted(
        (page["page_id"], extract_article(page["html"]))
        for page in read_records(medium_dir, "pages")
    )
    assert (
        tuples(queries.page_main_text(spark, medium_dir).select("page_id", "text"))
        == expected
    )
