"""Tests for main text extraction on synthetic pages held out from the default decision tree's training data."""

from collections import Counter

import pytest
from hypothesis import given
from hypothesis import strategies as st

from tabknn.llm.html_text import TextExtractor, extract_main_text
from tabknn.llm.labelled_pages import generate_labelled_pages
from tabknn.runtime import create_local_dataframe
from tests.llm.corpora import generate_text

TREE = TextExtractor.default().tree
FIRST = generate_text(1, 45)
SECOND = generate_text(2, 80)
CHATTER = generate_text(3, 70)
ARTICLE_HTML = f"<h1>A day at the sea</h1><p>{FIRST}<p>Yes.</p><p>{SECOND}</p>"
ARTICLE_TEXT = f"A day at the sea {FIRST} Yes. {SECOND}"
NAV_LINKS_HTML = (
    "<ul><li><a href='/'>Home</a></li><li><a href='/a'>About us</a></li></ul>"
)

PAGES = {
    f"<head><title>Site</title><style>p{{}}</style><script>x='</p>{CHATTER}'</script></head>"
    f"<header>Site {NAV_LINKS_HTML}</header>"
    f"<div class='cookieNotice'>{CHATTER}</div><main><article>{ARTICLE_HTML}<div class='ad-slot'>Buy this now</div></article>"
    f"<section><article class='comment'><p>{CHATTER}</p></article></section></main><footer>© Site</footer>": ARTICLE_TEXT,
    f"<body class='sidebar'><div role='navigation'>{NAV_LINKS_HTML}</div><div class='post has-comments'>{ARTICLE_HTML}</div>"
    f"<div><p>{CHATTER}</p></div><form><label>Your name</label><button>Send</button></form>": ARTICLE_TEXT,
    f"<form><nav>{NAV_LINKS_HTML}</nav><main>{ARTICLE_HTML}</main></form>": ARTICLE_TEXT,
    f"<div>{NAV_LINKS_HTML}</div><div>{ARTICLE_HTML}</div><div>{NAV_LINKS_HTML}</div><div>© Site</div>": ARTICLE_TEXT,
    f"<div class='nav'>{NAV_LINKS_HTML}</div>{ARTICLE_HTML}<p>The end.</p>"
    f"<div id='comments'><p>{CHATTER}</p></div>": f"{ARTICLE_TEXT} The end.",
    "<article><p>Fish &amp; chips&#33; &lt;b&gt;\n\t caf&eacute; &#x1F600; un<b>bro</b>ken<br>next<!-- no --></p>"
    "<p hidden>no</p><p style='display: none'>no</p><p><i>open": "Fish & chips! <b> café \U0001f600 unbroken next open",
    "<article><p>See <a href='/'>the whole report</a> for more.</p></article>": "See the whole report for more.",
    f"<article>{'<div>' * 20_000}{FIRST}{f'<p>{SECOND}' * 3000}": " ".join(
        [FIRST, *[SECOND] * 3000]
    ),
    f"<article><p class='ad'><b>Buy now<p><b>{FIRST}<div class='ad'><p>Buy</p> now</div></article>": FIRST,
    f"<div>This site uses cookies. {generate_text(4, 30)}</div>{NAV_LINKS_HTML}<div>{ARTICLE_HTML}</div><h3><span>2 comments</span></h3>"
    f"<h4>A reader</h4><p>{CHATTER}</p><p>{generate_text(5, 40)}</p>": ARTICLE_TEXT,
    f"<p>{CHATTER}</p>{ARTICLE_HTML}<div>Sponsored: {generate_text(6, 25)}</div><p>{generate_text(7, 30)} All rights reserved.": ARTICLE_TEXT,
    f"<article>{ARTICLE_HTML}<h2>Related posts</h2><p>{CHATTER}</p><h2>Terms</h2><p>© Site. All rights reserved.</p>"
    "</article>": f"{ARTICLE_TEXT} Terms © Site. All rights reserved.",
    f"<h2>Comments</h2>{NAV_LINKS_HTML}<article><p>{FIRST}</p></article>": FIRST,
    f"<nav>{NAV_LINKS_HTML}</nav>": "",
    "": "",
}


@pytest.mark.parametrize(("html", "text"), PAGES.items(), ids=range(len(PAGES)))
def test_extracts_only_article_text(html, text):
    assert extract_main_text(html, TREE) == text


def test_default_tree_fits_training_labels():
    assert all(
        extract_main_text(html, TREE) == text
        for html, text in generate_labelled_pages()
    )


FRAGMENTS = [
    "<",
    ">",
    "</",
    "<!",
    "<![",
    "<!--",
    "&#",
    "9" * 5000,
    "<a ",
    "<p",
    "'",
    "=",
    "<svg/>",
    "x ",
]


@given(st.lists(st.sampled_from(FRAGMENTS)))
def test_malformed_html_does_not_raise(fragments):
    extract_main_text("".join(fragments), TREE)


def test_extracts_text_for_every_row(spark):
    rows = [(1, html, "replaced") for html in PAGES] + [(None, None, None)] * 2
    result_df = TextExtractor.default().extract(
        create_local_dataframe(spark, rows, "page_id long, html string, text string")
    )
    expected = [(1, html, text) for html, text in PAGES.items()] + [
        (None, None, "")
    ] * 2
    assert Counter(map(tuple, result_df.collect())) == Counter(expected)
    assert TextExtractor.default().extract(result_df.limit(0)).collect() == []


def test_fit_learns_custom_rules_from_labelled_data(spark):
    pages = [
        (
            f"<p>{generate_text(n, 3)}</p><p>{generate_text(n + 50, 30 + n)}</p>",
            generate_text(n, 3),
        )
        for n in range(20)
    ]
    labelled_df = create_local_dataframe(
        spark, [*pages, (None, None)], "html string, text string"
    )
    assert (
        extract_main_text(
            f"<p>Short one</p><p>{FIRST}</p>",
            TextExtractor.fit(labelled_df, sample_rows=10).tree,
        )
        == "Short one"
    )
    assert (
        extract_main_text(ARTICLE_HTML, TextExtractor.fit(labelled_df.limit(0)).tree)
        == ARTICLE_TEXT
    )
