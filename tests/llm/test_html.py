"""Tests for HTML parsing and for template inference on synthetic sites."""

import html
import re
from collections import Counter

import pytest

from tests.llm.corpus import (
    LONG_TEXT,
    collect_row_counts,
    create_documents_df,
    generate_text,
)
from waitline.llm import html_templates, queries
from waitline.llm.html_pages import parse_page
from waitline.llm.html_templates import extract_main_text
from waitline.llm.page_layout import PageLayout, ClassMembership


def create_pages_df(spark, rows):
    docs = create_documents_df(spark, rows, with_clashing_columns=True)
    return docs.withColumnsRenamed(
        {"doc_id": "page_id", "text": "html", "source": "url"}
    )


def generate_article(page_id):
    return [
        generate_text(f"title {page_id}", 5),
        *(generate_text(f"{page_id} {k}", 30) for k in range(1 + page_id % 3)),
    ]


def make_non_semantic_page(page_id, attr_template):
    """Build a page without semantic markup, so the article can only be identified from the site's other pages."""
    title, *paragraphs = generate_article(page_id)
    comments = "".join(
        f"<div><p>reader {k}</p><p>{generate_text(f'remark {page_id} {k}', 40)}</p></div>"
        for k in range(page_id % 4)
    )
    sections = [
        "<a href=/>Home</a> <a href=/news>News</a>",
        f"<p>{generate_text('notice', 200)}</p>",
        f"<h1>{title}</h1><div>{generate_text(f'advert {page_id % 2}', 20)}</div><p>{'<p>'.join(paragraphs)}<p>Subscribe today.</p>",
        comments,
        f"<p>{generate_text(f'teaser {page_id}', 15)}</p>",
    ]
    return "<body>" + "".join(
        f"<div{attr_template.format('vwxyz'[i])}>{section}</div>"
        for i, section in enumerate(sections)
    )


@pytest.mark.parametrize(
    ("source", "expected"),
    [
        ("<P>a <b>b</b>c\n\t d<p>e<br>f", ["a bc d", "e", "f"]),
        ("&lt;p&gt; &amp;amp; &#x41;&eacute; 1 < 2", ["<p> &amp; Aé 1 < 2"]),
        (
            "<script>x='</p><p>no'</SCRIPT><style>p{}</style><!-- <p>no -->yes<!-- open",
            ["yes"],
        ),
        ("<div title='a>b'>x</span></p></div></div>y<div class=", ["x", "y"]),
        ("<select><option>no</select><svg/><ul><li>a<li>b</ul>", ["a", "b"]),
        ("<div>" * 20_000 + "deep &#" + "9" * 5000, ["deep �"]),
    ],
    ids=["inline", "references", "hidden", "broken", "controls", "hostile"],
)
def test_parse_page_extracts_text_blocks(source, expected):
    assert [block.text for block in parse_page(source).blocks] == expected


def test_unclosed_tags_are_parsed_as_siblings():
    page = parse_page("<table><tr><td><ul><li>a<li>b</ul><td>c<tr><td>d</table>")
    assert [
        element.parent.tag for element in page.elements[1:]
    ] == "html table tr td ul ul tr table tr".split()


def test_page_without_template_falls_back_to_semantic_markup():
    source = """<header><h1>Site</h1></header><div class="cookie-bar">We use cookies</div>
        <div class="has-sidebar"><article><header><h1>Title</h1></header><p>First <a href=x>link</a>.
        <div id="adSlot">Buy</div><section><h2 id="side-effects">More</h2><ul><li>One<li>Two</ul></section>
        <ul><li><a href=y>Other story</a></ul><p hidden>Unseen<form>Sign up</form>
        <div class="comments"><p>A very long remark by a reader</div><article>Another remark</article></article>
        <aside>Elsewhere</aside></div><footer>Imprint</footer>"""
    assert PageLayout(source).main_text({}, {}) == (
        "Title\nFirst link.\nMore\nOne\nTwo",
        False,
    )


def test_keeps_headline_in_header_and_content_wrapped_in_form():
    source = """<title>Story - Site</title><form><header><h1>Site</h1></header>
        <div class=post-header><h1>Story</h1><p>Share this</div><div class=body><p>One<p>Two</div></form>"""
    assert PageLayout(source).main_text({}, {})[0] == "Story\nOne\nTwo"
    assert PageLayout("<form><p>Only text").main_text({}, {})[0] == "Only text"


def test_interleaved_or_reordered_classes_are_invalid():
    def get_class_orders(texts, class_ids, fixed=True):
        layout = PageLayout("<br>".join(texts))
        return layout.class_orders(
            {
                token: ClassMembership(int(class_id), fixed)
                for token, class_id in zip(layout.tokens[1:], class_ids)
            }
        )

    assert None not in get_class_orders("abcde", "12211").values()
    interleaved = get_class_orders("abcde", "12121")
    assert interleaved[1] is not None and interleaved[2] is None
    assert get_class_orders("ab", "11") != get_class_orders("ba", "11")
    assert get_class_orders("abab", "1111", fixed=False) == get_class_orders(
        "ab", "11", fixed=False
    )
    assert get_class_orders("abba", "1111", fixed=False) == {1: None}


@pytest.mark.parametrize("broadcast_chars", [10**6, 0])
def test_templates_separate_articles_from_unmarked_boilerplate(
    spark, monkeypatch, broadcast_chars
):
    monkeypatch.setattr(html_templates, "_MAX_BROADCAST_CHARS", broadcast_chars)
    rows = [
        (n, make_non_semantic_page(n, " class={}"), f"https://Classes.example:80/{n}")
        for n in range(12)
    ]
    rows += [
        (n, make_non_semantic_page(n, ""), f"http://bare.example/{n}")
        for n in range(12, 24)
    ]
    result = extract_main_text(create_pages_df(spark, rows))
    assert collect_row_counts(result, "page_id", "text", "by_template") == Counter(
        (n, "\n".join(generate_article(n)), True) for n in range(24)
    )


def test_handles_edge_case_rows_and_host_with_duplicate_pages(spark):
    duplicate_html = "<nav>Menu</nav><article><h1>Same</h1><p>Story 🙂</p></article>"
    rows = [(1, duplicate_html, "http://copies.example/")] * 5 + [
        (2, None, "http://copies.example/"),
        (3, "", None),
    ]
    rows += [
        (None, "bare text", "no address"),
        (4, "<p>" + LONG_TEXT.replace("\n", "<p>"), None),
    ]
    expected = [(1, "Same\nStory 🙂", 12)] * 5 + [
        (2, "", 0),
        (3, "", 0),
        (None, "bare text", 9),
    ]
    result = collect_row_counts(
        extract_main_text(create_pages_df(spark, rows)), "page_id", "text", "n_chars"
    )
    assert result == Counter([*expected, (4, LONG_TEXT, len(LONG_TEXT))])
    assert extract_main_text(create_pages_df(spark, [])).count() == 0


def test_query_extracts_article_element_text(spark, medium_dir):
    result = {
        row.page_id: row for row in queries.page_main_text(spark, medium_dir).collect()
    }
    for page in queries.read_table(spark, medium_dir, "pages").collect():
        parts = re.split(
            "<[^>]*>", re.search("<article>(.*)</article>", page.html, re.DOTALL)[1]
        )
        blocks = (" ".join(html.unescape(part).split()) for part in parts)
        assert result[page.page_id].text == "\n".join(filter(None, blocks))
    assert sum(row.by_template for row in result.values()) > len(result) / 2
