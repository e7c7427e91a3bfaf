"""Tests for main text extraction from synthetic pages with and without semantic markup."""

import html
import random
import re

import pytest

from repeatscan.llm.html_text import extract_main_text, extract_article_text
from repeatscan.llm.queries import page_texts
from tests.llm.corpus import (
    documents,
    collect_in_id_order,
    generate_random_sequences,
    generate_prose,
    read_rows,
)
from tests.support import collect_tuples

_RNG = random.Random(1)
FIRST, SECOND, OTHER = (generate_prose(_RNG, 70) for _ in range(3))
LINKS = "".join(
    f'<li><a href="/{word}">{word}</a>' for word in ("Home", "News", "About us")
)
BODY = (
    f"<h1>Title</h1><p>{FIRST}</p><h2>Part</h2><p>Short.</p><p>{SECOND}</p><p>End.</p>"
)
ARTICLE = "\n\n".join(["Title", FIRST, "Part", "Short.", SECOND, "End."])


def test_extracts_exact_article_text_from_sample_pages(spark, sample_dir):
    expected = []
    for page in read_rows(sample_dir, "pages"):
        parts = re.split(
            "<[^>]*>", re.search("<article>(.*)</article>", page["html"], re.S)[1]
        )
        text = "\n\n".join(
            filter(None, (" ".join(html.unescape(p).split()) for p in parts))
        )
        expected.append((page["page_id"], page["url"], text, len(text)))
    assert sorted(collect_tuples(page_texts(spark, sample_dir))) == expected


def test_extracts_sample_pages_without_semantic_tags_or_classes(sample_dir):
    pages = [page["html"] for page in read_rows(sample_dir, "pages")]
    plain_pages = [
        re.sub(r"(?<=[</])(nav|article|footer|div [^>]*)>", "div>", page)
        for page in pages
    ]
    matches = [
        extract_article_text(page) == extract_article_text(plain)
        for page, plain in zip(pages, plain_pages)
    ]
    assert sum(matches) >= 0.98 * len(pages)


def test_keeps_introduction_before_long_list():
    page = f"<ul>{LINKS}</ul><div><p>Two things:<ul><li>{FIRST}<li>{SECOND}</ul></div>"
    assert extract_article_text(page).split("\n\n") == ["Two things:", FIRST, SECOND]


@pytest.mark.parametrize(
    "page",
    [
        f"<header><h1>Site</h1></header><nav>{LINKS}</nav><main>{BODY}</main><footer>{OTHER}",
        f"<div>{OTHER}</div><article>{BODY}<article><p>{OTHER}</article></article><aside>{OTHER}",
        f'<div id="cookieNotice"><p>{OTHER}</div><div>{BODY}</div><div class="comments">{OTHER}',
        f"<div><ul>{LINKS}</ul></div><div>Buy now</div><div>{BODY}</div><div>© 2024 Site</div>",
        f"<table><tr><td><ul>{LINKS}</ul><td>{BODY}<tr><td>All rights reserved</table>",
        f'<body class="sidebar"><form><div class="menu-open"><article>{BODY}</article></form>',
        f'<div class="has-sidebar">{BODY}</div><article><h3>Teaser</h3><p>Read on.</article>',
        f"<article>{BODY}<ul>{LINKS}</ul><form><label>Mail</label><button>Go</button></form>",
        f'<article>{BODY}<p hidden>{OTHER}<p style="display: none">{OTHER}</article>',
        f'<article>{BODY}<script>a="<p>x"</script><!-- <p>y --><noscript>On</noscript></article>',
        "<article>"
        + BODY.replace("<p>Short", '<div class="ad">Buy</div><p>Short')
        + "</article>",
        "<article><header>"
        + BODY.replace("</h1>", "</h1><p>By A. Writer</header>")
        + "</article>",
        f"<div><p>{OTHER}</div><div>{BODY}</div><div><h3>More</h3>{f'<div><p>{OTHER}</div>' * 9}",
        f"<div>{BODY.replace('p>', 'div>')}</div><div><div><b>Ann</b><p>{OTHER}</div></div>",
        f"<div>{BODY.replace('<p>', '').replace('</p>', '<br><br>')}</div><div>{OTHER}</div>",
        f"<section>{BODY.replace('<h2>', '</section><section><h2>')}</section><div>{OTHER}</div>",
        f"<main><div>{BODY}</div><div><div><p>{OTHER}</div></div></main>",
        f'<div class="sidebar-right"><div>{BODY}</div><div class="sidebar">{OTHER}</div></div>',
        f'<article class="comments-open">{BODY}</article><aside><article><h1>Teaser</h1></aside>',
        f"<ul>{LINKS}</ul><div>Buy now</div>{BODY}<div>© 2024 Site</div>",
        BODY.replace("</h1>", "</h1><article>") + f"</article><div>{OTHER}</div>",
    ],
    ids=lambda page: re.sub("[^<>]{20,}", "", page)[:40],
)
def test_removes_boilerplate(page):
    assert extract_article_text(page) == ARTICLE


def test_short_blocks_inherit_label_from_nearest_classified_neighbours():
    link = '<a href="/">More</a>'
    blocks = ["Before", link, FIRST, "Between", "Again", SECOND, link, "After", link]
    page = "".join(f"<div>{block}</div>" for block in blocks)
    assert extract_article_text(page).split("\n\n") == [
        FIRST,
        "Between",
        "Again",
        SECOND,
    ]


def test_drops_long_block_without_stop_words():
    keywords = " ".join(f"keyword{i}" for i in range(60))
    assert (
        extract_article_text(f"<div>{keywords}</div><ul>{LINKS}</ul><div>{FIRST}</div>")
        == FIRST
    )


def test_keeps_long_blocks_in_language_without_stop_word_list():
    assert (
        extract_article_text(f"<ul>{LINKS}</ul><div>{'漢字の文章。' * 50}</div>")
        == "漢字の文章。" * 50
    )


def test_handles_entities_whitespace_and_inline_markup():
    page = '<article><p> A&amp;B&#x21;\n&lt;p&gt; <i title="a>b">it</i>al<br>ic 1 < 2<br> <br>Next'
    assert extract_article_text(page) == "A&B! <p> ital ic 1 < 2\n\nNext"


def test_handles_edge_case_pages(spark):
    malformed_pages = [
        markup * 50_000
        for markup in ("<div>", "<a ", "<!--", "</b>", "<![x", "<script>")
    ]
    long_page = f"<article>{f'<p>{FIRST}' * 3000}"
    pages = [None, "", *malformed_pages, "&#" + "9" * 5000, "plain", "plain", long_page]
    extracted_df = extract_main_text(documents(spark, pages), html="text")
    expected = [""] * 8 + ["�", "plain", "plain", "\n\n".join([FIRST] * 3000)]
    assert collect_in_id_order(extracted_df, "text") == expected
    assert collect_in_id_order(extracted_df, "n_chars") == [
        len(text) for text in expected
    ]


def test_normalizes_whitespace_for_random_markup():
    tags = "article main div p li ul td table h1 header a b br aside span".split()
    parts = [f"<{slash}{tag}>" for tag in tags for slash in ("", "/")]
    parts += [
        FIRST,
        " word ",
        "<",
        ">",
        "&",
        '="',
        "<!--",
        "-->",
        '<div class="ad">',
        "<a href=x>",
    ]
    for page in generate_random_sequences(parts, 5000, 25):
        assert all(
            block == " ".join(block.split())
            for block in extract_article_text(page).split("\n\n")
        )
