from __future__ import annotations

import pytest

from mise.llm import site_text

FRAMES = [
    "<nav><a>Menu</a></nav>", "<div class='cookie-notice'>We use cookies</div>", "<aside>Side</aside>", "<form>Name <input></form>", "<footer>End</footer>",
    "<div id=comments><article class=comment>Nice!</article></div>", "<script>if (a<b) x('</p>')</script>", "<style>p{}</style>", "<!-- <p>hidden</p> -->", "<div class='ad'>Buy</div>",
]


@pytest.fixture(scope="module")
def texts(spark):
    def of(pages):
        rows = [(i, *(p if isinstance(p, tuple) else ("https://a.example/x", p))) for i, p in enumerate(pages)]
        table = spark.createDataFrame(rows, "page_id long, url string, html string")
        return {r.page_id: r.text for r in site_text.main_texts(table).collect()}

    return of


def test_blocks_keep_their_order_and_frames_go(texts):
    body = "<article><header><h1>Title</h1></header><p>One &amp;\n two<br>three<p><b>bold</b>ly<ul><li>x<li>y</ul></article>"
    found = texts([f"<body class='has-sidebar'>{frame}{body}{frame}" for frame in FRAMES])
    assert set(found.values()) == {"Title\n\nOne & two three\n\nboldly\n\nx\n\ny"}


def test_names_do_not_take_the_article_away(texts):
    body = "<article><h1>Title</h1><section class='related-work'><p>Others did</p></section><p>One</p></article>"
    whole = "<div><h1>Title</h1><p>Others did</p><p>One and all the other things there are to say</p></div>"
    found = texts([
        f"<form id=aspnetForm><nav>Menu</nav>{body}<input></form>", f"<div class='theme-widget'>{body}</div>", f"<form>{whole}</form><form>Search <input></form>",
        f"<div class='elementor-widget-theme-post-content'>{body}</div><div class='widget'>Ten others</div>", f"{body}<form class=comment-form>Say something</form>",
    ])
    text = "Title\n\nOthers did\n\nOne"
    assert found == {0: text, 1: text, 2: text + " and all the other things there are to say", 3: text, 4: text}


def test_very_deep_nesting(texts):
    assert texts([("http://q", "<div>" * 50_000 + "deep" + "</div>" * 50_000 + "<p>end")]) == {0: "deep\n\nend"}


def test_repeated_branches_without_telling_names_go(texts):
    pages = [f"<div class=u1>Join us today</div><div class=u2><h2>T{i}</h2>Text {i}<p>More {i}</div><div class=u3>All rights</div>" for i in range(12)]
    assert texts(pages) == {i: f"T{i}\n\nText {i}\n\nMore {i}" for i in range(12)}


def test_a_site_of_copies_keeps_its_text(texts):
    assert set(texts(["<article><p>same text</p></article>"] * 9).values()) == {"same text"}


def test_pages_stored_several_times_keep_their_text(texts):
    for n in (3, 10):
        pages = [f"<div class=u1><p>Story {i}</p><p>More of {i}</p></div>" for i in range(n)] * n
        found = texts([*pages, "<div class=u1><p>Last</p></div><div class=u2>Seen at noon</div>"])
        assert found == {i: f"Story {i % n}\n\nMore of {i % n}" for i in range(n * n)} | {n * n: "Last\n\nSeen at noon"}


def test_odd_pages(texts):
    found = texts([(None, None), ("x", ""), ("http://q", "a > b < c"), ("http://q", "<p>" * 20_000 + "deep"), ("http://q", "<div>" * 3000 + "deep"), ("http://q", '<a title="' * 5000), ("http://q", "<nav>only")])
    assert found == {0: "", 1: "", 2: "a > b < c", 3: "deep", 4: "deep", 5: found[5], 6: ""}
    assert texts([(None, None)]) == {0: ""}


def test_empty_table(spark):
    assert site_text.main_texts(spark.createDataFrame([], "page_id long, url string, html string")).count() == 0
