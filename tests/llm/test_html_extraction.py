import html
import re

import numpy as np
import pyarrow.parquet as pq
import pytest

from playtide.llm.decision_tree import Split, fit_tree
from playtide.llm.html_blocks import extract_text_blocks
from playtide.llm.html_examples import generate_labelled_pages
from playtide.llm.html_extraction import extract_main_text, fit_block_classifier
from playtide.llm.queries import main_texts
from tests.comparing import rows
from tests.llm.corpora import with_clashing_columns

# All pages here are synthetic, and the malformed markup is intentional.
LONG_SENTENCE = "The council met again on Monday to hear how the bridge had fared in the flood, and what a new one would cost."
MENU = '<ul><li><a href="/">Home</a><li><a href="/a">News</a><li><a href="/b">Contact us</a></ul>'
BODY = f'<p>{LONG_SENTENCE}<p>Short one.</p><h2>Next</h2><p>See <a href="/x">the plan</a> for more of {LONG_SENTENCE}</p>'
TEXT = f"Title\n{LONG_SENTENCE}\nShort one.\nNext\nSee the plan for more of {LONG_SENTENCE}"
LAYOUTS = [
    f"<header><h1>Site</h1></header><nav>{MENU}</nav><article><h1>Title</h1>{BODY}</article><footer>{LONG_SENTENCE}</footer>",
    f'<div id="page" class="sidebar-left"><div class="post"><h1>Title</h1>{BODY}</div>'
    f'<div id="sideBar">{LONG_SENTENCE}</div></div>',
    f'<main><article><header><h1>Title</h1></header><div class="ad">{LONG_SENTENCE}</div>{BODY}<form><p>{LONG_SENTENCE}</form></article>'
    f'<section id="comments"><article><div class="content"><p>{LONG_SENTENCE * 9}</div></article></section></main>',
    f"<div>{MENU}</div><div>We use cookies.</div><div><h1>Title</h1>{BODY}</div><div><div><p>{LONG_SENTENCE}</div></div>",
    f"<form><table><tr><td>{MENU}<td><h1>Title</h1>{BODY}<td><p>Buy now<tr><td>Made by us</table></form>",
]


@pytest.fixture(scope="module")
def classifier(spark):
    return fit_block_classifier(generate_labelled_pages(spark))


@pytest.mark.parametrize(
    ("page", "expected"),
    [
        ("<p>a<b>b</b> \n c&nbsp;&amp;&#x64;&lt;p&gt;</p>", ["ab c &d<p>"]),
        (
            '<script>x = "</p>"</script><STYLE>p {}</STYLE><!-- <p>no</p> -->a<br>b',
            ["a", "b"],
        ),
        (
            '<p title="a > b">1 < 2<p hidden>no<p style="display: none">no</p>end<',
            ["1 < 2", "end<"],
        ),
        (
            "</div></p>a<svg><text>no</text></svg><![if x]>b<!-- never closed <p>no",
            ["ab"],
        ),
        (f"&#{'9' * 5000};&#00000000065;", ["\ufffdA"]),
    ],
)
def test_blocks_contain_only_visible_text(page, expected):
    assert [block.text for block in extract_text_blocks(page)] == expected


def test_decision_tree_learns_known_rule():
    first, second = (values.ravel() for values in np.mgrid[:10, :10])
    tree = fit_tree(
        {"first": first, "second": second},
        (first > 6) & (second <= 4),
        max_depth=5,
        min_leaf=1,
    )
    assert tree == Split("first", 6.5, False, Split("second", 4.5, True, False))


def test_extracts_main_text_from_held_out_pages(spark, classifier):
    results = rows(
        extract_main_text(
            generate_labelled_pages(spark, 160, first_seed=1000), classifier
        ),
        "text",
        "main_text",
    )
    pairs = [
        (set(text.split("\n")), set(expected.split("\n"))) for text, expected in results
    ]
    assert sum(len(actual & expected) for actual, expected in pairs) > 0.95 * sum(
        len(actual | expected) for actual, expected in pairs
    )


def test_handles_layout_variants_and_edge_cases(frame, classifier):
    deeply_nested_page = (
        "<article><h1>Title</h1>" + "<div><b>" * 5000 + f"<p>{LONG_SENTENCE}" * 5000
    )
    pages = [*LAYOUTS, LAYOUTS[0], None, "", f"<nav>{MENU}</nav>", deeply_nested_page]
    input_df = with_clashing_columns(
        frame("page_id bigint, html string", enumerate(pages))
    )
    actual = rows(
        extract_main_text(input_df.withColumnRenamed("line", "text"), classifier),
        "page_id",
        "text",
        "words",
    )
    expected = [TEXT] * (len(LAYOUTS) + 1) + [
        "",
        "",
        "",
        "\n".join(["Title", *[LONG_SENTENCE] * 5000]),
    ]
    assert actual == [
        (page_id, text, "own words") for page_id, text in enumerate(expected)
    ]


def test_main_texts_query_extracts_each_sample_article(spark, data_root):
    expected = []
    for page_id, url, page in rows(pq.read_table(data_root / "sf0.01/pages.parquet")):
        parts = re.split(
            "<[^>]+>", page[page.index("<article>") : page.index("</article>")]
        )
        text = "\n".join(
            filter(None, (" ".join(html.unescape(part).split()) for part in parts))
        )
        expected.append((page_id, url, text, len(text)))
    assert rows(main_texts(spark, str(data_root / "sf0.01"))) == expected
