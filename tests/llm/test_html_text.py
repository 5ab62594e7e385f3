"""Test main text extraction on synthetic HTML pages with different layouts."""

import html
import re
from random import Random

import pytest

from tests.llm.corpus import generate_text, table
from tests.tables import assert_same_rows, read_rows, sample_dir
from tideline.llm import reports
from tideline.llm.html_text import TagPath, extract_main_text, with_main_text

ONE = generate_text(1, 60)
TWO = generate_text(2, 45)
OTHER = generate_text(3, 25)
BODY = f"<p>{ONE}</p><h2>More</h2><p>Yes.</p><ul><li>one<li>two</ul><blockquote><p>{TWO}</blockquote>"
EXPECTED_LINES = ["Title", ONE, "More", "Yes.", "one", "two", TWO]
MENU = (
    "<ul>"
    + "<li><a href='/'>Some other page, with a long name.</a></li>" * 12
    + "</ul>"
)
COMMENTS = f"<div><p>{generate_text(4, 200)}</p></div>" * 5

LAYOUTS = {
    "semantic": f"""<header><h1>Site</h1>{MENU}</header><main><article><header><h1>Title</h1></header>{BODY}
        <div class='adSlot'>{OTHER}</div><footer>{OTHER}</footer></article><section>{COMMENTS}</section></main>
        <aside><p>{OTHER}</p></aside><form><p>{OTHER}</p><button>Send</button></form>""",
    "named divisions": f"""<div id='page' class='with-sidebar'><div class='cookie-notice'>{OTHER}</div>
        <div class='post'><h1>Title</h1><div class='entry'>{BODY}</div></div>
        <div id='comments'>{COMMENTS}</div></div>""",
    "meaningless names": f"""<div class='x'>{MENU}</div><div class='y'><h1>Title</h1>{BODY}</div>
        <div class='z'><h3>Also</h3><p>{OTHER}</p></div><div class='w'>All rights reserved.</div>""",
    "headline apart": f"<main><h1>Title</h1><article>{BODY}</article><section><p>{OTHER}<p>{OTHER}</section></main>",
    "table": f"<table><tr><td>{MENU}<td class='b'><h1>Title</h1>{BODY}<tr><td>All rights reserved.</table>",
    "wrapped in a form": f"<form><nav>{MENU}</nav><div><h1>Title</h1>{BODY}</div></form>",
    "no headline": f"<div class='x'>{MENU}</div><div class='y'><h2>Title</h2>{BODY}</div><div class='z'>Call us.</div>",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_only_article_text(layout):
    page = f"<html><head><title>Site</title><style>p{{}}</style></head><body>{LAYOUTS[layout]}</body></html>"
    assert extract_main_text(page, 0.4).split("\n") == EXPECTED_LINES


@pytest.mark.parametrize(
    ("page", "lines"),
    [
        (
            f"<article><h1>T</h1><p>He met <a class='related-link'>her</a>. {ONE}",
            ["T", f"He met her. {ONE}"],
        ),
        (
            "<p>The <span class='share-price'>share price</span> fell",
            ["The share price fell"],
        ),
        (
            f"<article><h1>T</h1><p>{ONE}<section id='social-impact'><h2 id='related-work'>W</h2><p>Yes.</section>",
            ["T", ONE, "W", "Yes."],
        ),
        (
            f"<article class='post category-social'><h2>T</h2><p>{ONE}</article><div>{OTHER}</div>",
            ["T", ONE],
        ),
        (
            f"<h1>T</h1><div class='content has-sidebar'><p>{ONE}<p>{TWO}</div>",
            ["T", ONE, TWO],
        ),
        (
            f"<article><h1>T</h1><p>{ONE}<p>{TWO}<div class='code'><pre>x = 1</pre></div>",
            ["T", ONE, TWO, "x = 1"],
        ),
    ],
    ids=["link", "span", "section", "article", "wrapper", "listing"],
)
def test_keeps_content_with_boilerplate_like_class_or_id(page, lines):
    assert extract_main_text(page, 0.4).split("\n") == lines


@pytest.mark.parametrize(
    "comments",
    [COMMENTS, f"<h3>Kommentare</h3><p>{OTHER}<p>{OTHER}"],
    ids=["long", "short"],
)
def test_tag_path_ratios_remove_boilerplate_with_unrecognized_class_names(
    monkeypatch, comments
):
    page = f"""<article><h1>Title</h1><div class='werbung'>{generate_text(5, 12)}</div>{BODY}
        <div class='reklame'>{OTHER}</div><div class='kommentare'>{comments}</div></article>"""
    assert extract_main_text(page, 0.4).split("\n") == EXPECTED_LINES
    monkeypatch.setattr(TagPath, "fused", lambda path: 1.0)
    assert extract_main_text(
        LAYOUTS["no headline"].replace(BODY, f"<p>{ONE}"), 0.4
    ).endswith("Call us.")


def test_pages_without_markup_hints_match_reference_scoring():
    def score(texts: list[str]) -> float:
        length = sum(map(len, texts))
        punctuation_count = sum(text.count(".") for text in texts)
        return (
            length**2
            / len(texts)
            * (1 + punctuation_count)
            * (1 + punctuation_count / len(texts))
        ) ** 0.25

    for seed in range(50):
        rng = Random(seed)
        sizes = rng.sample(range(1, 7), 4)
        sections = [
            [generate_text(seed, rng.randint(1, 20 * size)) for _ in range(size)]
            for size in sizes
        ]
        page = "".join(
            f"<div class='{name}'><p>{'<p>'.join(texts)}</div>"
            for name, texts in zip("wxyz", sections)
        )
        for threshold in (0, 0.4, 0.999):
            expected = [
                text
                for texts in sections
                if score(texts) >= threshold * max(map(score, sections))
                for text in texts
            ]
            assert extract_main_text(page, threshold).split("\n") == expected


def test_extracts_sample_articles_with_and_without_semantic_markup(spark):
    input_dir, expected = sample_dir("sf0.01"), []
    for row in read_rows(input_dir, "pages"):
        blocks = re.split(
            "</?(?:p|h1)>",
            re.search("<article>(.*)</article>", row["html"], re.DOTALL)[1],
        )
        block_words = (
            html.unescape(re.sub("</?b>", "", block.replace("<br>", " "))).split()
            for block in blocks
        )
        text = "\n".join(" ".join(words) for words in block_words if words)
        expected.append((row["page_id"], row["url"], text, len(text)))
        assert (
            extract_main_text(
                row["html"].replace("article>", "div>").replace(' class="ad"', ""), 0.4
            )
            == text
        )
    assert_same_rows(reports.page_texts(spark, input_dir), expected)


def test_handles_entities_whitespace_and_malformed_html():
    page = """<article><h1>A &amp; B</h1><script>var end = "</p>";</script><!-- <p>no</p> --><![odd]>
        <p><b>caf&eacute;\n  au<br>lait&#33;<p>un<i>broken</i> <a href=x>link</a> &lt;b&gt;</div>
        <p hidden>no</p><p>cut"""
    assert (
        extract_main_text(page, 0.4) == "A & B\ncafé au lait!\nunbroken link <b>\ncut"
    )


def test_handles_edge_case_pages(spark):
    pages = [None, "", f"<nav>{MENU}</nav><footer>{OTHER}</footer>", "plain", "plain"]
    pages += ["<div>" * 20_000 + "deep", f"<p>{ONE}" * 3000]
    pages_df = table(
        spark,
        [(None, page, "old") for page in pages],
        "page_id long, html string, text string",
    )
    texts = [row.text for row in with_main_text(pages_df).collect()]
    assert texts == ["", "", "", "plain", "plain", "deep", "\n".join([ONE] * 3000)]
    assert with_main_text(pages_df.limit(0)).collect() == []
