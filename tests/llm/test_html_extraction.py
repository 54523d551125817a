"""Tests for main-text extraction on synthetic pages and sites, and on the sample crawl."""

from __future__ import annotations

import re
from html import unescape

import pytest

from shelfworth.llm import frames, queries
from shelfworth.llm.html_blocks import page_blocks
from shelfworth.llm.html_extraction import extract_main_text
from tests.llm.corpus import collect_by_id, prose, table, with_conflicting_columns
from tests.tables import to_multiset

HTML_CASES = {
    "<p>a &amp;&#x41;&eacute;\n\t b<br>c<P>d<b>e</b> </p>f": ["a &Aé b c", "de", "f"],
    "<title>t</title><script>x='</p><p>y'</script><style>p{}</style><!-- <p>z --><p>a": [
        "a"
    ],
    '<p title="1 > 0">a < b</p></div></span><p>c <!-- open': ["a < b", "c"],
    "<header>h</header><nav>n</nav><p>a</p><aside>s</aside><form>f</form><footer>f</footer>": [
        "a"
    ],
    '<div class="cookie-notice">c</div><div id=ad>x</div><div class="has-sidebar shadow">a</div>': [
        "a"
    ],
    '<p>a<span class="ad"><span>x</span>y</span>b<button>z</button></p><p hidden>h<p style="display: none">i': [
        "ab"
    ],
    "<p>x</p><article><header><h1>t</h1></header><p>a</p><article>comment</article></article>": [
        "t",
        "a",
    ],
    '<main><p>a</p><section class="comments"><article>a longer comment</article></section></main>': [
        "a"
    ],
    "<form><p>search</p><main><p>a</main></form>": ["a"],
    "<form><p>search</p><article><h1>t</h1><p>a<div class=ad>x</div></article></form>": [
        "t",
        "a",
    ],
    '<p>top</p><div class="sidebar-left"><article class="comments-open"><h1>t</h1><p>story</div>': [
        "t",
        "story",
    ],
    '<p>the story itself</p><div class="related"><article><h1>teaser</h1></article></div>': [
        "the story itself"
    ],
    '<aside><article><h1>teaser</h1></article></aside><div class="comments"><article>comment</article></div>': [],
    "<article>teaser</article><article><p>the story itself</article>": [
        "the story itself"
    ],
    "<main><h1>t</h1><p>the story itself</p><article>teaser</article></main>": [
        "t",
        "the story itself",
        "teaser",
    ],
    "<div><h1>the site's long name</h1></div><article><h2>t</h2><p>a</article>": [
        "t",
        "a",
    ],
    "<div><h1>site</h1><p>its long motto</div><article><h1>t</h1><p>a</article>": [
        "t",
        "a",
    ],
    "<form><nav>n</nav><div><h1>t</h1><p>story</div><footer>f</footer></form>": [
        "t",
        "story",
    ],
    '<div class="sidebar-left"><div><h1>t</h1><p>story</div><div class=sidebar>s</div></div>': [
        "t",
        "story",
    ],
    "<form><h1>Sign up</h1><p>name <button>send</button></form>": [],
    "<h1>t</h1><p>a<div id=comments><h1>Replies</h1><p>a long reply<div class=comment>c</div></div>": [
        "t",
        "a",
    ],
    "<ul><li>a<li class=ad>x<li>b</ul><table><tr><td>c<td>d<tr><td>e</table>": [
        "a",
        "b",
        "c",
        "d",
        "e",
    ],
    "<p>&#" + "9" * 5000 + ";": ["�"],
    "<div>" * 50_000 + "deep": ["deep"],
    "<a " * 50_000: [],
}


def make_pages_df(spark, rows):
    return spark.createDataFrame(list(rows), "page_id long, url string, html string")


def make_unmarked_page(site: str, page_id: int, paragraphs: list[str]) -> str:
    """Build a page with no semantic markup, one of four ads and a closing line shared by every article."""
    article = "".join(
        f"<p>{paragraph}</p>" for paragraph in [*paragraphs, f"Follow {site}"]
    )
    parts = (
        f"<a>{site}</a> <a>Home</a>",
        f"Buy item {page_id % 4}",
        article,
        f"(c) {site}",
    )
    return "".join(f"<div>{part}</div>" for part in parts)


@pytest.mark.parametrize("html", HTML_CASES, ids=range(len(HTML_CASES)))
def test_extracts_blocks_from_single_page(html):
    assert [text for text, _, _ in page_blocks(html) if text] == HTML_CASES[html]


def test_subtree_hash_includes_children_and_ignores_attributes():
    base_hash, changed_class_hash, changed_child_hash = (
        page_blocks(html)[0][1]
        for html in ("<div>a<p>b</div>", "<div class=x>a<p>b</div>", "<div>a<p>c</div>")
    )
    assert base_hash == changed_class_hash != changed_child_hash


@pytest.mark.parametrize("broadcast_values", [10**6, 0])
def test_removes_template_by_frequency_and_keeps_quotes_and_duplicates(
    spark, monkeypatch, broadcast_values
):
    monkeypatch.setattr(frames, "BROADCAST_VALUES", broadcast_values)
    articles = [
        [prose(i, 30), *["A much quoted line."] * (i % 3 == 0)] for i in range(30)
    ]
    articles += [articles[1]] * 200
    rows = [
        (i, f"https://Me@Site.example:80/{i}", make_unmarked_page("site", i, article))
        for i, article in enumerate(articles)
    ]
    rows.append((-1, "http://other.example/", make_unmarked_page("site", 0, ["alone"])))
    extracted = collect_by_id(extract_main_text(make_pages_df(spark, rows)))
    assert [extracted[i].text for i in range(len(articles))] == [
        "\n\n".join(article) for article in articles
    ]
    assert (extracted[0].n_template_blocks, extracted[-1].n_template_blocks) == (4, 0)


def test_handles_edge_case_rows_and_empty_input(spark):
    long_text = prose(1, 200_000)
    rows = [
        (1, "http://a.example", None),
        (2, "::", ""),
        (None, None, f"<p>{long_text}"),
        *[(3, None, "twice")] * 2,
    ]
    extracted = extract_main_text(
        with_conflicting_columns(make_pages_df(spark, rows))
    ).select("page_id", "text")
    assert to_multiset(extracted) == {
        (1, ""): 1,
        (2, ""): 1,
        (None, long_text): 1,
        (3, "twice"): 2,
    }
    assert extract_main_text(make_pages_df(spark, [])).collect() == []


def test_query_extracts_article_from_each_sample_page(spark, training_dir):
    expected = {}
    for page in table(training_dir, "pages"):
        parts = re.split(
            "</?(?:p|h1)>",
            re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1],
        )
        blocks = (
            " ".join(unescape(re.sub("<[^>]*>", "", part)).split()) for part in parts
        )
        text = "\n\n".join(filter(None, blocks))
        expected[page["page_id"]] = (page["url"], text, len(text))
    assert {
        page_id: row[1:4]
        for page_id, row in collect_by_id(
            queries.main_text(spark, training_dir)
        ).items()
    } == expected
