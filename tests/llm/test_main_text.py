"""All pages in this module are synthetic test data."""

import html
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from stopwise.llm.html_tokens import tokenize_html
from stopwise.llm.main_text import (
    TokenWeights,
    find_max_subarray,
    extract_main_text,
    fit_token_weights,
    extract_page_text,
)
from stopwise.llm.queries import page_texts
from tests.llm.samples import random_text, read_parquet_rows

PAGES_SCHEMA = "page_id long, html string"
ONE, TWO = random_text(60, 1), random_text(50, 2)
MENU = (
    "<ul>"
    + "".join(
        f'<li><a href="/{name}">{name}</a></li>'
        for name in ("Home", "World news", "Sport")
    )
    + "</ul>"
)


def extract_article_text(page):
    blocks = re.split(
        "</?(?:p|h1|br)>",
        re.search("<article>(.*)</article>", page, re.S)[1].replace("<b>", ""),
    )
    lines = (
        re.sub(r"[ \t-\r]+", " ", html.unescape(block)).strip(" ") for block in blocks
    )
    return "\n".join(filter(None, lines))


@pytest.fixture(scope="module")
def weights(spark, medium_dir):
    return fit_token_weights(
        spark.read.parquet(f"{medium_dir}/pages.parquet").filter("page_id % 2 = 0")
    )


@given(st.lists(st.integers(-4, 4), max_size=12))
@settings(database=None, deadline=None)
def test_max_subarray_matches_brute_force(scores):
    sums = [
        sum(scores[start:end])
        for end in range(len(scores) + 1)
        for start in range(end + 1)
    ]
    assert sum(scores[i] for i in find_max_subarray(scores)) == max(sums)


def test_max_subarray_returns_first_on_tie():
    assert find_max_subarray([-1, 2, 1, -3, 3, 0]) == range(1, 3)


def test_words_score_positive_and_tags_negative(weights, medium_dir):
    tokens = tokenize_html(
        read_parquet_rows(medium_dir, "pages")[0]["html"] + "<video>new</video>"
    )
    for token, score in zip(tokens, weights.scores(tokens), strict=True):
        assert score < 0 if token.tag else score > 0


def test_extracts_held_out_pages_without_semantic_markup(weights, medium_dir):
    n_matched = n_extracted = n_expected = 0
    for page in (
        row["html"]
        for row in read_parquet_rows(medium_dir, "pages")
        if row["page_id"] % 2
    ):
        generic_html = re.sub("<(/?)(article|nav|footer)>", r"<\1div>", page).replace(
            ' class="ad"', ""
        )
        lines = set(extract_page_text(generic_html, weights).split("\n"))
        expected = set(extract_article_text(page).split("\n"))
        n_matched = n_matched + len(lines & expected)
        n_extracted = n_extracted + len(lines)
        n_expected = n_expected + len(expected)
    assert n_matched >= 0.98 * max(n_extracted, n_expected)


def test_training_labels_determine_extracted_region(table):
    page = f"<table><tr><td>{ONE}</td></tr></table><div><div><p>{TWO}</p></div></div>"
    for label in (ONE, TWO):
        labelled = table(
            "html string, wanted string",
            [(page, label)] * 20 + [(page, None), (None, label)],
        )
        assert extract_page_text(page, fit_token_weights(labelled, "wanted")) == label


@pytest.mark.parametrize("wrapper", ["article", "main", "div"])
def test_removes_boilerplate_around_and_inside_article(weights, wrapper):
    page = f"""<body class="has-sidebar"><header><h1>Site</h1></header><div>{MENU}</div>
        <div id="cookie-notice"><p>{random_text(40, 3)}</div>
        <{wrapper}><h1>Short title</h1><p>{ONE} <a href="x?a>b">a link</a>.
        <div class='ad slot'><p>Buy now</div><script>if (a<b) write("</p><p>no")</script><!-- <p>no</p> -->
        <P>{TWO}<form><label>Mail <input></label></form></{wrapper}>
        <aside><article><p>{random_text(90, 4)}</article></aside>
        <section class="comments"><p>{random_text(900, 5)}</section><footer>Imprint</footer>"""
    assert extract_page_text(page, weights) == f"Short title\n{ONE} a link.\n{TWO}"


def test_handles_html_entities_whitespace_and_block_elements(weights):
    page = "<article><h2> A &amp;amp;\n\tB</h2><p>un<b>bro</b>ken <i> 1 < 2&#33;&nbsp;x</i><br>&lt;p&gt;<p>&nbsp;<li>z"
    assert extract_page_text(page, weights) == "A &amp; B\nunbroken 1 < 2! x\n<p>\nz"


@pytest.mark.parametrize(
    "junk",
    ["<a ", "<div>", "</x>", "<!--", '<a b="', "<script>", "<", "&#", "9", "<b>", " "],
)
def test_malformed_html_is_parsed_in_linear_time(junk):
    assert (
        extract_page_text(
            f"<p>{ONE}</p><div class='ad'>&#" + junk * 100_000, TokenWeights({})
        )
        == ONE
    )


def test_handles_edge_case_rows(table):
    long_text = random_text(300_000, 6)
    rows = [
        (1, None),
        (2, ""),
        (3, f"<nav>{MENU}</nav>"),
        *[(4, "bare \U0001f600")] * 2,
        (None, f"<p>{long_text}<p>{ONE}"),
    ]
    pages = table(PAGES_SCHEMA, rows).selectExpr(
        "*", "'old' AS text", "1 AS label", "2 AS n_chars"
    )
    actual = extract_main_text(pages, fit_token_weights(pages)).collect()
    assert [row.text for row in actual] == [
        "",
        "",
        "",
        "bare \U0001f600",
        "bare \U0001f600",
        f"{long_text}\n{ONE}",
    ]
    assert all(row.n_chars == len(row.text) for row in actual)
    assert (
        extract_main_text(
            table(PAGES_SCHEMA, []), fit_token_weights(table(PAGES_SCHEMA, []))
        ).count()
        == 0
    )


def test_query_extracts_exact_article_text(spark, medium_dir):
    expected = {
        row["page_id"]: extract_article_text(row["html"])
        for row in read_parquet_rows(medium_dir, "pages")
    }
    assert {
        row.page_id: row.text for row in page_texts(spark, medium_dir).collect()
    } == expected
