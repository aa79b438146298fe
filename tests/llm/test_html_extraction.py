"""Tests for main text extraction from HTML. All pages are synthetic."""

import html
import re

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from fleetframe.errors import FleetError
from fleetframe.llm.decision_tree import Split, fit_tree
from fleetframe.llm.html_blocks import extract_text_blocks
from fleetframe.llm.html_examples import NAMED, SEMANTIC, generate_labelled_pages
from fleetframe.llm.html_extraction import extract_main_text, train_block_tree
from fleetframe.llm.html_features import MARKUP_FEATURES, TEXT_FEATURES
from fleetframe.llm.queries import page_texts
from fleetframe.sources.tables import read_table
from tests.comparison import get_physical_plan, rows
from tests.llm.samples import generate_text, with_conflicting_columns

PAGES_SCHEMA = "page_id long, url string, html string"
FIRST, SECOND, OTHER = (generate_text(40, seed) for seed in range(3))
ARTICLE_HTML = f"<h1>A title</h1><p>{FIRST}<h2>Part two</h2><p>{SECOND}</p>"
NAV_LINKS_HTML = '<ul><li><a href="/a">Home</a><li><a href="/b">World news</a></ul>'


@pytest.fixture(scope="module")
def extract(spark, table):
    tree = train_block_tree(generate_labelled_pages(spark))

    def extract_texts(*pages):
        input_df = table(
            PAGES_SCHEMA, *((n, None, page) for n, page in enumerate(pages))
        )
        return [
            text
            for _, _, text in rows(
                extract_main_text(with_conflicting_columns(input_df), tree)
            )
        ]

    return extract_texts


@pytest.mark.parametrize(
    "page, blocks",
    [
        ("<p>a<b>b</b> \n c<br>d<br> <br>e<div>f</div>g", ["ab c d", "e", "f", "g"]),
        (
            "&lt;p&gt; &amp;amp; &#233;&#x1F600;&nbsp;&copy &bogus;",
            ["<p> &amp; é😀 © &bogus;"],
        ),
        (
            '<script>x="</p><p>"</script>a<!-- <p>b -->c<style>p{}</STYLE ><title>t</title>',
            ["ac"],
        ),
        (
            '<p title="a > b">1 < 2 <3<![if x]></p><p hidden>no</p><svg><text>no</svg>',
            ["1 < 2 <3"],
        ),
        (
            '<p>a <i class="ad">buy</i> b <button>ok</button></p><svg/>c',
            ["a b", "buy", "c"],
        ),
        ("a</b></div>b<!-- never closed <p>c", ["a", "b"]),
        ("&#" + "9" * 5000 + "; <a href='" + "<a " * 50_000, ["\ufffd"]),
    ],
    ids=range(7),
)
def test_splits_html_into_text_blocks(page, blocks):
    assert [block.text for block in extract_text_blocks(page)] == blocks


@given(
    st.lists(
        st.sampled_from([*"<>/!-=\"' &#;x", "<p", "<a href", "</a>", "<li>", "script"])
    )
)
def test_parser_handles_arbitrary_markup(fragments):
    for block in extract_text_blocks("".join(fragments)):
        assert block.text and 0 <= block.link_density <= 1


def test_extracts_article_from_different_layouts(extract):
    layouts = [
        f"""<header><h1>Site</h1><nav>{NAV_LINKS_HTML}</nav></header><main><article>{ARTICLE_HTML}
            <aside><p>{OTHER}</aside><footer>Filed under</footer></article><p>{OTHER}
            <section id="comments"><article><p>{OTHER}</article></section></main>""",
        f"""<body class="sidebar-left"><div class="cookieBanner"><p>{OTHER}</div><form>
            <div class="post-body has-sidebar">{ARTICLE_HTML}<div class="ad-slot">{OTHER}</div></div>
            </form><form><p>{OTHER}<input></form><div id="footer">{OTHER}</div>""",
        f"<div>{NAV_LINKS_HTML}</div><div>{ARTICLE_HTML}</div><div>{NAV_LINKS_HTML}</div><div>© Nobody</div>",
        f"<table><tr><td>{NAV_LINKS_HTML}<td>{ARTICLE_HTML}<tr><td>{NAV_LINKS_HTML}© Nobody</table>",
        f"""{NAV_LINKS_HTML}<h1>A title</h1><div><div><p>{FIRST}</div><h2>Part two</h2>
            <div><p>{SECOND}</div></div><div><div>Ann</div><p>{OTHER[:100]}</div>""",
    ]
    assert extract(*layouts) == [f"A title\n{FIRST}\nPart two\n{SECOND}"] * len(layouts)


def test_misleading_markup_does_not_drop_text(extract):
    paragraphs_html = f"<p>{FIRST}<p>{SECOND}"
    article_text = f"A title\n{FIRST}\nPart two\n{SECOND}"
    teaser_html = f'<article><h3><a href="/">Next up</a></h3><p>{OTHER[:70]}</article>'
    intro_html = f"<article><h1>A title</h1><p>{FIRST}"
    cases = {
        f'<article class="post comments-open">{paragraphs_html}</article>': f"{FIRST}\n{SECOND}",
        f'<div class="content-sidebar-wrap"><article>{paragraphs_html}</article></div>': f"{FIRST}\n{SECOND}",
        f'{intro_html}<section id="side-effects"><h2>Part two</h2><p>{SECOND}</article>': article_text,
        f'{intro_html}<section id="related-work"><h2>Part two</h2><p>{SECOND}</article>': article_text,
        f'{intro_html}<h2 id="binary-search">Part two</h2><p>{SECOND}</article>': article_text,
        f'{intro_html}<h2>Part <span class="search-hit">two</span></h2><p>{SECOND}</article>': article_text,
        f'{intro_html} <span class="ad">Buy now</span><h2>Part two</h2><p>{SECOND}</article>': article_text,
        f"{intro_html}<p><x-term>Part</x-term> <math><mi>two</mi></math><p>{SECOND}</article>": article_text,
        f'{intro_html}<h2>Part two</h2><p><a href="/">{SECOND}</a></article>': article_text,
        f"<article>{ARTICLE_HTML}</article>".replace(
            "A title", '<a href="/">A title</a>'
        ): article_text,
        f"<main>{ARTICLE_HTML}</main>{teaser_html}": article_text,
    }
    with_boilerplate = [
        f"<nav>{NAV_LINKS_HTML}</nav>{page}<footer>© Nobody at all</footer>"
        for page in cases
    ]
    assert extract(*cases, *with_boilerplate) == [*cases.values()] * 2


@pytest.mark.parametrize(
    "features", [MARKUP_FEATURES, TEXT_FEATURES], ids=["markup", "text"]
)
def test_single_feature_group_underperforms_full_model(spark, extract, features):
    pages_df = generate_labelled_pages(spark, 300, seed=2)
    ablated_tree = train_block_tree(generate_labelled_pages(spark), features=features)
    input_df = pages_df.selectExpr("0 AS page_id", "text AS url", "html")
    ablated_error_count = (
        extract_main_text(input_df, ablated_tree).where("text <> url").count()
    )
    html_pages, expected_texts = zip(*rows(pages_df, "html", "text"))
    assert ablated_error_count > 3 * max(
        sum(map(str.__ne__, extract(*html_pages), expected_texts)), 5
    )


def test_handles_edge_case_pages(extract):
    paragraphs = [generate_text(20, seed) for seed in range(5000)]
    long_page = "<div>" * 5000 + "<article><p>" + "<p>".join(paragraphs)
    short_page = "<article><header><h1>Hi</h1></header><p>Yes.</article>"
    assert extract(
        None,
        "",
        f"<nav>{NAV_LINKS_HTML}</nav>",
        FIRST,
        short_page,
        short_page,
        long_page,
    ) == [
        *["", "", "", FIRST, "Hi\nYes.", "Hi\nYes."],
        "\n".join(paragraphs),
    ]
    assert extract() == []


def test_accuracy_on_held_out_pages(spark, extract):
    pages = generate_labelled_pages(spark, seed=1).collect()
    extracted = extract(*(page.html for page in pages))
    block_sets = [
        (set(t.split("\n")), set(page.text.split("\n")))
        for t, page in zip(extracted, pages)
    ]
    assert sum(len(a & b) for a, b in block_sets) >= 0.97 * sum(
        len(a | b) for a, b in block_sets
    )
    exact_matches = [
        t == page.text
        for t, page in zip(extracted, pages)
        if page.layout in (SEMANTIC, NAMED)
    ]
    assert all(exact_matches)


def test_query_extracts_articles_without_shuffle(spark, data_root):
    def reference_article_text(page):
        inner_html = re.search("(?s)<article>(.*)</article>", page)[1]
        blocks = (
            re.sub("<[^>]*>", "", block)
            for block in re.split("</?(?:p|h1)>", inner_html)
        )
        return "\n".join(
            filter(None, (" ".join(html.unescape(b).split()) for b in blocks))
        )

    data_dir = str(data_root / "sf0.01")
    result_df = page_texts(spark, data_dir)
    assert rows(result_df) == [
        (page_id, url, reference_article_text(page), len(reference_article_text(page)))
        for page_id, url, page in rows(read_table(spark, data_dir, "pages"))
    ]
    assert "Exchange" not in get_physical_plan(result_df)


def test_decision_tree_learns_split_thresholds():
    x, y = np.indices((6, 6)).reshape(2, -1)
    tree = fit_tree({"x": x, "y": y}, (x > 3) & (y > 1), max_depth=3, min_leaf=1)
    assert tree == Split("x", 3.5, False, Split("y", 1.5, False, True))


def test_training_without_text_blocks_raises(table):
    with pytest.raises(FleetError, match="TOO_FEW_LABELS"):
        train_block_tree(table("html string, text string", (None, "a"), ("", "")))
