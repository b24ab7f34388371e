"""Main text of pages whose article is known. All pages are made up for the tests."""

import pytest
from tillroll.llm.main_text import extract_main_text, main_text

PROSE = "A first paragraph, long enough to count, with commas, as usual in articles."
AROUND = ["related-content", "sponsored-content", "newsletter-body", "cookie-text", "modal-content", "share-text",
          "footer-content", "reply", "replies", "commentBody", "ad story"]


@pytest.mark.parametrize("tag", ["article", "div", "main", 'div class="post-content has-sidebar"'])
@pytest.mark.parametrize("unwanted", AROUND)
def test_leaves_out_what_is_no_article(tag, unwanted):
    block = f'<div class="{unwanted}"><p>Other text, with commas, and many, many words, to be sure.</p></div>'
    page = f"<body><{tag}><h1>Title</h1><p>{PROSE}</p>{block}<p>End.</p></{tag.split()[0]}>{block}</body>"
    assert main_text(page) == f"Title\n{PROSE}\nEnd."


def test_keeps_everything_else_beside_the_container():
    links = '<div><a href="/a">One</a> <a href="/b">Two</a></div>'
    page = f"""<body>{links}<div class=row><div><p>{PROSE}</p><p>{PROSE}</p></div></div><div><p>End.</p></div>
        <ul><li>First item<li>Second</ul>{links}</body>"""
    assert main_text(page) == f"{PROSE}\n{PROSE}\nEnd.\nFirst item\nSecond"
    assert main_text(f'<article><div class="article-header"><h1>T</h1></div><div>{PROSE}</div><div><p>x</p></div></article>'
                     "<div>Elsewhere</div>") == f"T\n{PROSE}\nx"


def test_whole_tables(spark):
    long = " ".join(["word"] * 200_000)
    rows = [(1, f"<article><p>{long}</p></article>", "old"), (1, "<p>a&nbsp;&lt;b", None), (None, None, "old"), (2, "", "")]
    pages = spark.createDataFrame(rows, "page_id long, html string, text string")
    got = sorted(map(tuple, extract_main_text(pages).collect()), key=repr)
    assert got == sorted([(1, long), (1, "a <b"), (None, ""), (2, "")], key=repr)
    assert extract_main_text(pages.limit(0)).collect() == []
