import html
import re

import pytest

from coverlake.llm import queries
from coverlake.llm.html_extraction import extract_main_text, parse_main_text
from tests.llm.samples import (
    assert_columns_preserved,
    generate_prose,
    with_conflicting_columns,
)
from tests.support import row_multiset, get_initial_plan, make_df

FIRST, SECOND, OTHER = (generate_prose(70, seed) for seed in range(3))
LINKS = (
    "<ul>" + "".join(f'<li><a href="/{n}">Section {n}</a>' for n in range(5)) + "</ul>"
)
BODY = f"<h1>Title</h1><p>{FIRST}</p><p>Short.</p><h2>Part</h2><ul><li>one<li>two</ul><p>{SECOND}<p>End."
TEXT = "\n".join(["Title", FIRST, "Short.", "Part", "one", "two", SECOND, "End."])

LAYOUTS = {
    "landmarks": f"<header><h1>Site</h1>{OTHER}</header><nav>{LINKS}</nav><main><article>{BODY}</article>"
    f"<aside>{OTHER}</aside><div>{OTHER}</div></main><footer>{OTHER}</footer>",
    "class names": f'<body class="has-sidebar"><div class="cookieBar">{OTHER}</div><div id=menu>{LINKS}</div>'
    f'<div class="post tag-social">{BODY}</div><div id="comments"><p>{OTHER}<p>{OTHER}<p>{OTHER}</div>',
    "no hints": f"<div>Welcome</div>{LINKS}<div>{BODY}</div><div>More</div>{LINKS}<div>© Site. {OTHER[:90]}</div>",
    "table": f"<table><tr><td>{LINKS}<td>{BODY}<tr><td>Contact | Terms</table>",
    "furniture in the article": "<article>"
    + BODY.replace(
        "<p>Short.</p>",
        f'<div class="ad-slot">{OTHER}</div><p>Short.</p><form>Mail <input></form>',
    )
    + f'<h3>See also</h3>{LINKS}<section class="comments"><article>{OTHER * 5}</article></section></article>',
    "title in a header": "<article>"
    + BODY.replace("<h1>Title</h1>", "<header><h1>Title</h1>By us</header>"),
    "teasers": f"<article><p>{OTHER[:60]}</article>{LINKS}<div>{BODY}</div>",
    "wrapped in a form": f"<form><nav>{LINKS}</nav><div>{BODY}</div></form>",
    "nameless comments": f'<div class="c1">{OTHER}</div>{LINKS}<div class="c2">{BODY}</div><div class="c3">'
    + f'<div class="c4">{OTHER}</div>' * 4,
    "title above the text": f"<title>Title - Site</title><div><h1>Site</h1>{LINKS}</div><div>{OTHER}</div><div>"
    + BODY.replace(
        "<h1>Title</h1>", '<div class="post-header"><h2>Title</h2></div><div>'
    ),
    "straight in the body": f"<body><div><p>Log in</div>{BODY}<div><p>Contact us<p>All rights reserved</div>",
    "sections": LINKS
    + "<div>"
    + BODY.replace("</h1>", "</h1><section>").replace(
        "<h2>", "</section><section><h2>"
    ),
    "unclosed menu": f"<nav>{LINKS}<article>{BODY}</article>",
    "comments under a caption": f"<article>{BODY}<h3>2 Comments</h3><div><h4>Jo</h4>{OTHER}</div><p>{OTHER}</article>",
    "comments under a boxed caption": f"{LINKS}<div>{BODY}<div><h2>Kommentare (9)</h2></div>"
    + f"<p>{OTHER}" * 9,
    "comments between sections": "<article>"
    + BODY.replace("<h2>", f"<h2>Comments</h2><p>{OTHER}<h2>"),
    "comments as inner articles": f"<article>{BODY}<section><article>{OTHER}</article><article>{OTHER}</article>",
    "comments in microdata": f'<article>{BODY}<div itemprop="comment">{OTHER}</div>',
    "glued and foreign names": f"<article>{BODY}"
    + "".join(
        f'<div class="{name}">{OTHER}</div>'
        for name in ("commentlist", "cookiebanner", "werbung")
    ),
    "labelled adverts": "<article>"
    + BODY.replace(
        "<h2>", f'<div>Advertisement</div><div aria-label="Sponsored">{OTHER}</div><h2>'
    ),
    "a section with a header": "<article>"
    + BODY.replace("<h2>Part</h2>", "<section><header><h2>Part</h2></header>"),
    "a heading that links to itself": "<article>"
    + BODY.replace("Part", '<a href="#part">Part</a>'),
    "entries of a live report": "<article>"
    + BODY.replace("</h1>", "</h1><article>").replace(
        "<h2>", "</article><article><h2>"
    ),
}


def test_extracts_articles_from_sample_pages(spark, sample_folder):
    result = queries.extract_articles(spark, sample_folder)
    assert "Exchange" not in get_initial_plan(result)
    expected = {}
    for page in queries.read_table(spark, sample_folder, "pages").collect():
        blocks = re.split(
            r"<[^>]*>", re.search(r"(?s)<article>(.*)</article>", page.html)[1]
        )
        text = "\n".join(
            " ".join(html.unescape(block).split()) for block in blocks if block.strip()
        )
        expected[page.page_id, page.url, text, len(text)] = 1
    assert row_multiset(result) == expected


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_main_text_across_layouts(layout):
    assert parse_main_text(LAYOUTS[layout]) == TEXT


def test_short_blocks_are_classified_by_neighbouring_blocks():
    keywords = "cheap flights hotels insurance loans casino " * 3
    parts = [
        LINKS,
        "Before",
        f"<p>{FIRST}</p>",
        "Between",
        f"<p>{SECOND}</p>",
        "After",
        f"<div>{keywords}</div>",
    ]
    assert parse_main_text("".join(parts)) == f"{FIRST}\nBetween\n{SECOND}"


@pytest.mark.parametrize(
    "mark", ['role="main"', 'role="article"', 'itemprop="articleBody"']
)
def test_detects_article_from_semantic_attributes(mark):
    assert (
        parse_main_text(
            f"<div><p>{OTHER}<p>{OTHER}</div><div {mark}><p>{FIRST}<p>End.</div>"
        )
        == f"{FIRST}\nEnd."
    )


@pytest.mark.parametrize(
    ("source", "lines"),
    [
        ('<h2 id="search-engines">Search engines</h2>', ["Search engines"]),
        (
            '<h2><span id="Social_history">Social history</span></h2>',
            ["Social history"],
        ),
        (
            '<section id="social-history"><h2>Social history</h2><p>Told.</section>',
            ["Social history", "Told."],
        ),
        ('<section id="newsletter"><h2>Newsletter</h2><p>Sign up.</section>', []),
        (
            '<pre><code>x = 1 <span class="comment"># one</span></code></pre>',
            ["x = 1 # one"],
        ),
        (
            '<p>See <a href="/report">the whole long report on it</a>.',
            ["See the whole long report on it."],
        ),
        ('<p>More: <a href="/other">another article of the same site</a>', []),
        ('<div class="commentary">An opinion.</div>', ["An opinion."]),
        ('<h4><a href="#comments">3 Comments</a></h4>', []),
        ("<aside><h3>Comments</h3></aside>", []),
    ],
    ids=range(10),
)
def test_removes_only_boilerplate_from_article(source, lines):
    page = f"<article><h1>Title</h1><p>{FIRST}</p>{source}<p>{SECOND}</article>"
    assert parse_main_text(page).split("\n") == ["Title", FIRST, *lines, SECOND]


def test_keeps_body_after_leading_comment_count():
    assert FIRST in parse_main_text(
        f"<div>{OTHER}</div><article><h1>Title</h1><h5>3 comments</h5><p>{FIRST}</article>"
    )


def test_site_name_is_not_used_as_headline():
    for banner in (
        "<header><h1>Site</h1></header>",
        f'<div><div id="header"><h1>Site</h1>{LINKS}</div>',
    ):
        for tag in ("article", "div"):
            assert (
                parse_main_text(f"{banner}<{tag}><p>{FIRST}<p>End.</{tag}>")
                == f"{FIRST}\nEnd."
            )


def test_handles_language_without_stop_word_list():
    russian = generate_prose(60, 1, "ru")
    assert (
        parse_main_text(f"{LINKS}<div><p>{russian}</div><div><p>{russian}</div>{LINKS}")
        == f"{russian}\n{russian}"
    )


@pytest.mark.parametrize(
    ("source", "text"),
    [
        ("<p>a &amp;lt; b&#33; &euro;&#x41;\n\t c&nbsp;d </p>", "a &lt; b! €A c d"),
        (
            '<P title="a>b">in<b>li</b>ne <a href=x>link</a> stays, 1 < 2',
            "inline link stays, 1 < 2",
        ),
        (
            "<title>no</title><script>x='</p>'</script><style>p{}</style><!-- <p>no --><p>yes<![if x]>",
            "yes",
        ),
        ("<p>one<br>line<br> <br>two", "one line\ntwo"),
        (
            '<p>seen<span hidden>no</span><button>no</button><p style="display: none">no',
            "seen",
        ),
        ("<p>cut off<a href='x", "cut off"),
        ("<p>huge &#" + "9" * 5000 + ";", "huge \N{REPLACEMENT CHARACTER}"),
        (f"<nav>{LINKS}</nav><footer>{OTHER}</footer>", ""),
        ("<div>" * 20_000 + "deep" + "</b>" * 20_000, "deep"),
    ],
    ids=range(9),
)
def test_parses_markup_edge_cases(source, text):
    assert parse_main_text(source) == text


def test_handles_edge_cases_conflicting_columns_and_empty_input():
    long_page = "<article>" + f"<p>{FIRST}" * 8000
    rows = [(0, None), (1, ""), (None, "<p>twice"), (None, "<p>twice"), (2, long_page)]
    result = extract_main_text(
        with_conflicting_columns(make_df("page_id BIGINT, html STRING", rows))
    )
    expected = {
        (0, ""): 1,
        (1, ""): 1,
        (None, "twice"): 2,
        (2, "\n".join([FIRST] * 8000)): 1,
    }
    assert row_multiset(result, "page_id", "text") == expected
    assert_columns_preserved(result)
    assert extract_main_text(make_df("html STRING", [])).isEmpty()
