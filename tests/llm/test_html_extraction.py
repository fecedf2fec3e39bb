import random

import pytest
from hypothesis import given
from hypothesis import strategies as st

from tagflow.llm.html_extraction import extract_main_text, extract_article_text
from tests.helpers import assert_rows_equal, get_query_plan, table
from tests.llm.corpus import generate_sentence

ONE, TWO, THREE, OTHER = (
    generate_sentence(random.Random(seed), 60) for seed in range(4)
)
BODY_HTML = f"<p>{ONE}</p><p>{TWO}<p>{THREE}</p>"
LINKS_HTML = "<ul>" + "<li><a href='/x'>Another page</a>" * 6 + "</ul>"

LONG_NUMERIC_ENTITY_HTML = "<p>&#" + "9" * 5000 + ";</p>"

LAYOUTS = {
    "semantic": f"""<header><h1>Site</h1></header><nav>{LINKS_HTML}</nav><main><article>{BODY_HTML}</article>
        </main><aside><p>{OTHER}</p></aside><footer>{OTHER}</footer>""",
    "named by class": f"""<div class="cookie-notice">{OTHER}</div><div id="mainContent">{BODY_HTML}</div>
        <div class=sidebar>{OTHER}</div>""",
    "unnamed": f"<div>{LINKS_HTML}</div><div><div>{BODY_HTML}</div></div><div>All rights, reserved</div>",
    "long comments": f"""<div class="post">{BODY_HTML}</div>
        <section id="comments">{f"<article><p>{OTHER}</p></article>" * 9}</section>""",
    "furniture inside": f"""<article><p>{ONE}</p><div class="ad">{OTHER}</div><p>{TWO}</p>{LINKS_HTML}
        <form><p>Sign up</p><input></form><p hidden>{OTHER}</p><p>{THREE}<button>Like</button>
        <script>document.write("<p>{OTHER}</p>")</script><!-- <p>{OTHER}</p> --></article>""",
    "split over siblings": f"""<div class="part"><p>{ONE}</p><p>{TWO}</p></div><div>Buy now</div>
        <div class="part"><p>{THREE}</p></div><div>{LINKS_HTML}</div>""",
    "sections": f"""<article><section><p>{ONE}</p></section><div><section><p>{TWO}</p><p>{THREE}</p>
        </section></div></article><div><p>{OTHER}</p></div>""",
    "table": f"<table><tr><td>{LINKS_HTML}<td>{ONE}<br><br>{TWO}<br>{THREE}<tr><td>Imprint</table>",
    "wrapped in a form": f"<form id=page><div class=menu>Home</div><div>{BODY_HTML}</div></form>",
    "named after its sidebar": f"<div class='sidebar-layout'><main>{BODY_HTML}</main></div>",
    "teasers": f"<div>{f'<p><a href=/t>{OTHER}</a></p>' * 9}</div><div>{BODY_HTML}</div>",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_without_boilerplate(layout):
    head = "<!DOCTYPE html><html><head><title>Title</title><style>p{}</style></head>"
    page = f"{head}<body class='has-sidebar'>{LAYOUTS[layout]}</body></html>"
    assert extract_article_text(page) == f"{ONE}\n{TWO}\n{THREE}"


def test_keeps_short_siblings_of_main_content_block():
    page = f"<main><p>Lead.</p><div>{BODY_HTML}</div><div><p>End.</p></div></main><p>Imprint</p>"
    assert extract_article_text(page) == f"Lead.\n{ONE}\n{TWO}\n{THREE}\nEnd."


def test_preserves_and_normalizes_all_article_text():
    page = """<ARTICLE><header><h1 id=menu>Fish &amp; chips</h2></header><P title="a > b">  One
        <b>two</b><i>3</i>&nbsp;&#x1F642; &lt;p&gt; 1 < 2<p><a href=x>A link</a><p>.
        <ul><li>Salt<li>Oil</ul><blockquote>Said</blockquote><pre>a\n  b</pre></ARTICLE>"""
    assert (
        extract_article_text(page)
        == "Fish & chips\nOne two3 🙂 <p> 1 < 2\nA link\n.\nSalt\nOil\nSaid\na b"
    )


@given(
    st.lists(st.sampled_from([*"<>/=\"'&#;9 a!-", "<p>", "</p>", "<a ", "<td>", "<!["]))
)
def test_arbitrary_markup_yields_non_empty_trimmed_blocks(fragments):
    blocks = extract_article_text("".join(fragments)).splitlines()
    assert all(block and block == " ".join(block.split()) for block in blocks)


@pytest.mark.parametrize(
    "opening", ["<div>", "<b>", "<ul><li>", "</p>", LONG_NUMERIC_ENTITY_HTML], ids=len
)
def test_parses_deeply_nested_and_malformed_html(opening):
    assert extract_article_text(opening * (100_000 // len(opening)) + ONE).endswith(ONE)


def test_handles_edge_case_rows_without_shuffle(spark):
    long_html = "<article>" + f"<p>{ONE}</p>" * 3000
    rows = [
        (1, None),
        (2, ""),
        (3, f"<nav>{ONE}</nav>"),
        (None, "🙂 é"),
        (None, "🙂 é"),
        (4, long_html),
    ]
    pages_df = table(spark, "page_id long, html string", rows).selectExpr(
        "*", "1 AS text", "2 AS url"
    )
    extracted_df = extract_main_text(pages_df).select(
        "page_id", "url", "text", "n_chars"
    )
    expected_texts = ["", "", "", "🙂 é", "🙂 é", "\n".join([ONE] * 3000)]
    assert_rows_equal(
        extracted_df,
        [(row[0], 2, text, len(text)) for row, text in zip(rows, expected_texts)],
    )
    assert "Exchange" not in get_query_plan(extracted_df)
