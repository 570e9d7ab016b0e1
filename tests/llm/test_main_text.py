"""Test main-text extraction from HTML. All pages are synthetic."""

import random

import pytest

from tallyhouse.llm.main_text import extract_main_text, extract_page_text
from tallyhouse.session import create_small_dataframe
from tests.helpers import assert_rows
from tests.llm.made_up import generate_prose

ONE, TWO, OTHER = (generate_prose(random.Random(seed), 80) for seed in range(3))
LINKS = '<ul><li><a href="/">Home</a><li><a href="/a">About us</a></ul>'


@pytest.mark.parametrize(
    "furniture",
    [
        *(
            f"<{tag}><p>{OTHER}</p></{tag}>"
            for tag in ("nav", "aside", "footer", "header", "form")
        ),
        *(
            f'<div class="{name}"><p>{OTHER}</div>'
            for name in ("ad", "cookie-notice", "sideBar menu")
        ),
        f'<section id="comments"><article>{OTHER}</article></section>',
        f'<div role="banner">{OTHER}</div><p hidden>{OTHER}<p style="display: none">{OTHER}</p>',
        f'<script>var end = "</p>{OTHER}"</script><style>p {{}}</style><!-- <p>{OTHER} -->',
        LINKS,
    ],
    ids=lambda html: html[:24],
)
@pytest.mark.parametrize("container", ["article", "div"])
def test_removes_boilerplate_at_any_position(furniture, container):
    body = f"<{container}><p>{ONE}</p>{furniture}<p>{TWO}</p></{container}>"
    assert (
        extract_page_text(f"<title>T</title>{furniture}{body}{furniture}")
        == f"{ONE}\n{TWO}"
    )


def test_classifies_short_blocks_by_neighbors_without_semantic_markup():
    keywords = "shoes boots sandals slippers " * 5
    blocks = [
        "Welcome",
        LINKS,
        "Share",
        LINKS,
        "<h1>Title</h1>",
        ONE,
        "So.",
        TWO,
        "Top",
        LINKS,
        keywords,
    ]
    page = "".join(f"<div>{block}</div>" for block in blocks)
    assert extract_page_text(page).split("\n") == ["Title", ONE, "So.", TWO]


def test_classifies_short_leading_and_trailing_paragraphs_by_container():
    page = f"{LINKS}<div><p>So.<p>{ONE}{LINKS}<p>End.</div><div><p>Imprint</div>"
    assert extract_page_text(page).split("\n") == ["So.", ONE, "End."]


def test_keeps_prose_around_content_region_and_removes_comments():
    page = f"""<div id="content"><p>{OTHER}<h1>Title</h1><div class="post-body"><p>{ONE}
        <h2>3 Comments</h2><p>{OTHER}</div><p>{OTHER}</div>"""
    assert extract_page_text(page).split("\n") == [OTHER, "Title", ONE, OTHER]


@pytest.mark.parametrize("container", ["main", "div"])
def test_keeps_main_content_next_to_short_article_teaser(container):
    story = f"<{container}><p>{ONE}<p>{TWO}</{container}>"
    teaser = "<article><h2>Next</h2><p>Read on.</article>"
    assert (
        extract_page_text(story + LINKS + teaser)
        == extract_page_text(teaser + LINKS + story)
        == f"{ONE}\n{TWO}"
    )
    assert extract_page_text(story + teaser).startswith(f"{ONE}\n{TWO}")


def test_classifies_article_blocks_by_length_stop_words_and_neighbors():
    keywords = "shoes boots sandals slippers " * 20
    blocks = [ONE, "So.", TWO, LINKS, "Share", LINKS, keywords, LINKS, OTHER, LINKS]
    page = "<article>" + "".join(f"<div>{block}</div>" for block in blocks)
    assert extract_page_text(page).split("\n") == [ONE, "So.", TWO, OTHER]


def test_keeps_article_without_known_stop_words_next_to_other_prose():
    foreign_text = "bake lomi nupra sentor " * 10
    page = f"<div>{ONE}</div>{LINKS}<article><p>{foreign_text}<ul><li>ulve<li>zawé</ul></article>{LINKS}"
    assert extract_page_text(page).split("\n") == [
        ONE,
        foreign_text.strip(),
        "ulve",
        "zawé",
    ]


def test_keeps_article_title_tables_and_preformatted_text():
    page = f"""<body class="has-sidebar"><form><div>{OTHER}</div><article><header><h1>Title</h1>
        <p>By Anon</header><table><tr><td>1<td>2</table><pre>{"x | " * 30}x</pre></article></form>"""
    assert extract_page_text(page).split("\n") == ["Title", "1", "2", "x | " * 30 + "x"]


@pytest.mark.parametrize(
    ("html", "text"),
    [
        ("<p> a &amp;lt; &#233;&#x41;&nbsp;\n\tb&copy; </p>", "a &lt; éA b©"),
        (
            '<p>un<b>bro</b>ken <a href="/">link</a><br>line<br> <br>next',
            "unbroken link line\nnext",
        ),
        ("<p><b>open<p>1 < 2</i></div> <![if x]>end", "open\n1 < 2 end"),
        ('<p class="ad">buy<p>kept', "kept"),
        (f"&#{'0' * 5000}65;&#{'9' * 5000};", "A\ufffd"),
        ('<p>cut <a href="/sho', "cut"),
        ("<div>" * 20_000 + "deep", "deep"),
    ],
    ids=lambda text: text[:12],
)
def test_decodes_entities_and_tolerates_malformed_html(html, text):
    assert extract_page_text(f"<article>{html}") == text


def test_returns_non_null_text_for_every_row(spark):
    cases = [(None, ""), ("", ""), (LINKS, ""), (ONE, ONE), (ONE, ONE)]
    cases.append((f"<p>{ONE}" * 6000, "\n".join([ONE] * 6000)))
    rows = [("mine", html, None) for html, _ in cases]
    pages_df = create_small_dataframe(spark, rows, "text string, html string, id long")
    assert_rows(extract_main_text(pages_df), [(None, text) for _, text in cases])
