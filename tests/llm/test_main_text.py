"""Tests for main-text extraction on synthetic HTML pages."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.helpers import texts
from tests.llm.inputs import table
from tillhouse.llm.main_text import extract_main_text, main_text

PARAGRAPHS = [
    f"Paragraph {number} goes on" + " and on" * 30 + "." for number in range(3)
]
ARTICLE_HTML = "".join(f"<p>{paragraph}</p>" for paragraph in PARAGRAPHS)
LINKS = "".join(
    f"<li><a href='/{number}'>Section number {number}</a>" for number in range(12)
)


def test_text_density_finds_main_content_without_semantic_markup():
    page = f"<div><ul>{LINKS}</ul></div><div><div><h2>Title</h2>{ARTICLE_HTML}<p>End.</div>"
    page += f"<div>See <ul>{LINKS}</ul></div></div>"
    assert main_text(page + "<div>© <a>Imprint</a> <a>Terms</a></div>").split("\n") == [
        "Title",
        *PARAGRAPHS,
        "End.",
    ]


def test_keeps_second_block_that_meets_density_threshold():
    page = f"<h1>Title</h1><div>{ARTICLE_HTML}</div><div><ul>{LINKS}</ul></div><div><p>{PARAGRAPHS[0]}</p></div>"
    assert main_text(page).split("\n") == ["Title", *PARAGRAPHS, PARAGRAPHS[0]]


def test_removes_boilerplate_even_when_longer_than_or_nested_in_article():
    page = f"""<html><head><title>T</title><style>p {{}}</style><script>s = "</p><p>no";</script></head>
    <body class="has-sidebar"><header><h1>Site</h1></header><div id="cookie-notice">{ARTICLE_HTML}</div>
    <div class="with-sidebar"><article><header><h1>Title</h1></header><section><p>Short.</section>
    <div class="ad">Buy</div><form><label>Mail</label></form><p hidden>No</p><ul>{LINKS}</ul><!-- no -->
    <section>{ARTICLE_HTML}</section><section class="comments">{ARTICLE_HTML}{ARTICLE_HTML}</section></article>
    <aside>{ARTICLE_HTML}</aside></div><footer>{ARTICLE_HTML}</footer>"""
    assert main_text(page).split("\n") == ["Title", "Short.", *PARAGRAPHS]


@pytest.mark.parametrize(
    ("html", "expected"),
    [
        (
            "<h1> A\n\t&amp;amp;  B </h1><p><b>un<i>closed<br><p>caf&#233; &lt;b&gt;",
            "A &amp; B\nunclosed\ncafé <b>",
        ),
        (
            "<p>A <a href=x>link</a>, </i></div>stray<![if x]> tags</p>",
            "A link, stray tags",
        ),
        (
            "<div>Tagline of the site</div><article><p>A short note.</p></article>",
            "A short note.",
        ),
        ("<div><p>Tie one</p></div><div><p>Tie two</p></div>", "Tie one\nTie two"),
        (
            "<form><nav>No</nav><article><h1>Yes</h1></article><article class=comment>No</article></form>",
            "Yes",
        ),
        ("no markup", "no markup"),
        ("<p>x</p>", "x"),
        ("<div>" * 5_000 + "deep", "deep"),
        (f"<nav>{LINKS}</nav>", ""),
    ],
    ids=range(9),
)
def test_handles_markup_edge_cases(html, expected):
    assert main_text(html) == expected


@pytest.mark.parametrize(
    "control",
    ["<button>Menu", "<svg><path>", "<select><option>One", "<video><div>No</div>Play"],
)
def test_unclosed_control_ends_with_parent_block(control):
    assert (
        main_text(f"<div>{control}</div><div>{ARTICLE_HTML}</div>").split("\n")
        == PARAGRAPHS
    )


@pytest.mark.parametrize("tag", ["template", "textarea", "noscript"])
def test_unmatched_end_tag_does_not_expose_ignored_content(tag):
    assert (
        main_text(f"<article><div>Yes<{tag}></div>No</{tag}></div></article>") == "Yes"
    )


def test_ids_and_classes_describing_content_do_not_flag_boilerplate():
    page = """<article><h2 id="related-work">Related work</h2><h2><span id="Social_life">Social life</span></h2>
    <pre>x = 1 <span class="token comment"># why</span></pre><h2 id="comments">Comments</h2></article>"""
    assert main_text(page).split("\n") == ["Related work", "Social life", "x = 1 # why"]


def test_named_anchors_are_not_counted_as_links():
    page = "<article><h1><a name=top>Title</a></h1><p><a id=one>First.</a> <a id=two>Second.</a></p></article>"
    assert main_text(page) == "Title\nFirst. Second."


def test_decodes_numeric_character_references_of_any_length():
    assert (
        main_text(f"<p>a&#{'9' * 5_000};b&#{'0' * 5_000}65;&#{'0' * 9};")
        == "a\ufffdbA\ufffd"
    )


TAGS = (
    "a article br button div h1 li main nav p pre script svg table td template".split()
)
HTML_FRAGMENTS = [
    *(f"<{prefix}{tag}>" for tag in TAGS for prefix in ("", "/")),
    *"< > <! <![ <!-- <? & &#xD800; word".split(),
]


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.sampled_from(
            [*HTML_FRAGMENTS, " \n", "<span class=ad>", "<div id=comments>"]
        ),
        max_size=40,
    )
)
def test_malformed_html_yields_non_empty_lines_with_normalised_whitespace(fragments):
    lines = main_text("".join(fragments)).encode().decode().splitlines()
    assert all(line and line == " ".join(line.split()) for line in lines)


def test_extracts_text_for_every_row(spark):
    rows = [
        (1, None, None),
        (2, "u", ""),
        (None, "u", "<p>\U0001f375é"),
        *[(3, "u", "<p>twin")] * 2,
    ]
    rows.append((4, "u", ARTICLE_HTML * 2_000))
    pages_df = table(spark, "page_id long, url string, html string", rows)
    long_text = "\n".join(PARAGRAPHS * 2_000)
    assert texts(extract_main_text(pages_df.withColumn("text", pages_df.url))) == [
        (1, None, "", 0),
        (2, "u", "", 0),
        (3, "u", "twin", 4),
        (3, "u", "twin", 4),
        (4, "u", long_text, len(long_text)),
        (None, "u", "\U0001f375é", 2),
    ]
    assert extract_main_text(pages_df.limit(0)).collect() == []
