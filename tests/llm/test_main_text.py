import html
import re
import time

import pytest

from featurequery.llm import jobs
from featurequery.llm.main_text import BlockRules, extract_main_text, html_to_main_text
from tests.llm.texts import with_conflicting_columns

# Synthetic page content for these tests.
PROSE = (
    "This is a paragraph of the story, and it is long enough to be judged by the words that are in it. "
    * 2
)
FIRST, SECOND, OTHER = (
    f"{word}. {PROSE.strip()}" for word in ("First", "Second", "Other")
)
MENU = "".join(
    f'<li><a href="/{name}">{name}</a>' for name in ("Home", "News", "About")
)
MALFORMED_HTML = [
    "<a ",
    "<!--",
    "<div>",
    "</div>",
    '<p class="',
    "<script>",
    "&#1",
    "9",
    "<![",
    "<a b= ",
]


def extract_blocks(page):
    return html_to_main_text(page, BlockRules()).split("\n\n")


def test_removes_boilerplate_anywhere_in_page():
    page = f"""<!DOCTYPE html><HTML><head><title>Site</title><script>if (a<b) x = "</p>{OTHER}"</script></head>
        <body class="has-sidebar nav-open"><header><h1>Site</h1></header><nav><ul>{MENU}</ul></nav>
        <div id='cookie-notice'>{OTHER}</div><p>{OTHER}</p>
        <main><article class="tag-social"><header><h1><a href="/self">Title</a></h1><p>By someone</p></header>
        <p>{FIRST}<div class="ad">{OTHER}</div><p>Short.<button>Share</button></p><!-- <p>{OTHER}</p> -->
        <p><a href="/1">Read more</a> | <a href="/2">And more</a></p><p hidden>{OTHER}</p>
        <p title="a > b">{SECOND}</p><form><p>{OTHER}</p></form><ul><li>One<li>Two</ul></article>
        <section class="comments"><article><p>{OTHER}</p></article></section></main>
        <aside><p>{OTHER}</p></aside><footer>{OTHER}</footer>"""
    assert extract_blocks(page) == ["Title", FIRST, "Short.", SECOND, "One", "Two"]


def test_short_blocks_are_classified_by_neighbours_without_semantic_markup():
    page = f"""<div><ul>{MENU}</ul><div><span>Sign in</span></div><ul>{MENU}</ul></div><div><h2>Heading</h2></div>
        <div><p>{FIRST}</p><div><div>Between</div></div><p>{SECOND}</p><p>Sibling</p></div>
        <div><div>Stray</div><ul>{MENU}</ul><div>© 2024 Nobody</div></div>"""
    assert extract_blocks(page) == ["Heading", FIRST, "Between", SECOND, "Sibling"]


def test_uses_preceding_heading_only_when_article_has_no_title():
    assert extract_blocks(f"<h1>Title</h1><article><p>{FIRST}</article>") == [
        "Title",
        FIRST,
    ]
    assert extract_blocks(
        f"<h1>Site</h1><article><h1>Title</h1><p>{FIRST}</article>"
    ) == ["Title", FIRST]


def test_extracts_article_from_page_wrapped_in_form():
    page = f"""<form><p>{OTHER}</p><article><p>{FIRST}</p><form><p>{OTHER}</p></form><p>{SECOND}</p></article>
        <aside><article><p>{OTHER}</p></article></aside></form>"""
    assert extract_blocks(page) == [FIRST, SECOND]


def test_teasers_in_article_tags_do_not_replace_main_content():
    teasers = (
        '<article><h2><a href="/next">Next story</a></h2><p>A few words.</p></article>'
        * 3
    )
    assert extract_blocks(
        f"<main><h1>Title</h1><p>{FIRST}</p></main><div>{teasers}</div>"
    ) == ["Title", FIRST]
    assert extract_blocks(
        f"<main><article><p>Only this.</p></article><div><p>{OTHER}</p></div></main>"
    ) == ["Only this."]


def test_drops_long_block_without_stop_words():
    keywords = "cheap shoes boots sandals discount sale outlet " * 6
    assert extract_blocks(
        f"<div><p>{FIRST}</p></div><ul>{MENU}</ul><div><p>{keywords}</p></div>"
    ) == [FIRST]


def test_decodes_html_entities_and_collapses_whitespace():
    page = "<article><p>\n a&amp;b&nbsp;&lt;p&gt; <b>bo</b>ld<br>caf&eacute; &#x1F600; 1 < 2 </article>"
    assert extract_blocks(page) == ["a&b <p> bold café 😀 1 < 2"]


@pytest.mark.parametrize("junk", MALFORMED_HTML)
def test_parses_malformed_html_in_linear_time(junk):
    start_time = time.process_time()
    assert extract_blocks(f"<p>{FIRST}</p>&#{junk * 50_000}")[0] == FIRST
    assert time.process_time() - start_time < 5


def test_edge_case_rows(spark):
    long_page = f"<p>{FIRST}</p>" * 5000 + "<p>The end 😀</p>"
    rows = [
        (1, None),
        (2, ""),
        (3, f"<ul>{MENU}</ul>"),
        (None, FIRST),
        (None, FIRST),
        (4, long_page),
    ]
    pages_df = with_conflicting_columns(
        spark.createDataFrame(rows, "page_id BIGINT, html STRING"), "text", "n_chars"
    )
    actual = extract_main_text(pages_df).collect()
    assert [row.text for row in actual] == [
        "",
        "",
        "",
        FIRST,
        FIRST,
        "\n\n".join([FIRST] * 5000 + ["The end 😀"]),
    ]
    assert all(row.n_chars == len(row.text) for row in actual)
    assert extract_main_text(pages_df.limit(0)).collect() == []


def test_all_pages_match_reference(run, duck):
    def extract_article_text(page):
        parts = re.split(
            "</?(?:p|h1)>", page.partition("<article>")[2].partition("</article>")[0]
        )
        texts = (
            " ".join(html.unescape(re.sub("<[^>]*>", " ", part)).split())
            for part in parts
        )
        return "\n\n".join(filter(None, texts))

    pages = duck.sql("SELECT page_id, url, coalesce(html, '') FROM pages").fetchall()
    assert {row[:3] for row in run(jobs.extract_main_texts)} == {
        (*key, extract_article_text(page)) for *key, page in pages
    }
