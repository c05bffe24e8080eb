"""Main text of small pages that the tests write."""

from __future__ import annotations

from linkrank.llm.html_extract import Page, extract_text


def test_article_without_its_surroundings():
    page = ('<!DOCTYPE html><html><head><title>T</title><script>var t="</p>";</script></head><body class="nav-open">'
            '<header>Site</header><nav><ul><li><a href="/x">Menu</a></ul></nav><!-- <p>no</p> --><div class="ad">Buy</div>'
            '<article><header><h1>A &amp; B</h1></header><p><b>One\n  two<br>three<br><p>Four&nbsp;five &lt;i&gt;</p>'
            '<ul><li>x<li>y</ul><form>Mail <input></form><div id="comments"><p>First!</p></div></article>'
            '<footer>&copy; 2026</footer></body></html>')
    assert Page(page).main_text(set()) == "A & B\n\nOne two three\n\nFour five <i>\n\nx\n\ny"


def test_wrappers_named_after_other_parts_keep_the_article():
    article, comments = "<article><p>Text</p></article>", '<div id="comments"><article>First!</article></div>'
    for name in ("content has-sidebar", "no-ads", "sidebar left", "nav-page", "has-comments"):
        assert Page(f'<h1>Site</h1><div class="{name}"><div class="menu-open">{article}</div>{comments}</div>').main_text(set()) == "Text"
    assert Page(f'<div class="comments-open"><main>Text{comments}</main></div>').main_text(set()) == "Text"
    assert Page('<div class="no-ads"><p>Text</p><div class="ads">Buy</div></div>').main_text(set()) == "Text"
    assert Page(f"<div>Text</div>{comments}").main_text(set()) == "Text"
    assert Page(f"<aside>{article}</aside><p>Own").main_text(set()) == "Own"


def test_names_inside_an_article_are_its_own():
    page = ('<article><h2 id="login">Login</h2><section id="related-work"><p class="notice-text">Earlier work</p></section>'
            '<h3><span id="Social">Social</span> life</h3><div class="comment-list">First!</div><p class="ad">Buy</p></article>')
    assert Page(page).main_text(set()) == "Login\n\nEarlier work\n\nSocial life"


def test_pages_that_share_an_article_keep_it(spark):
    body = "<body><nav>Menu</nav>{}</body>"
    rows = [(i, f"https://a.example/{i}", f'<head><meta name="token" content="{i}"></head>' + body.format("<article><p>Shared</p></article>"))
            for i in range(20)]
    rows += [(100 + i, f"https://b.example/{i}", f'<head><meta name="token" content="{i}"></head>' + body.format("<div><p>Shared</p></div>"))
             for i in range(20)]
    found = extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert len(found) == 40 and {r.text for r in found} == {"Shared"}


def test_odd_markup():
    assert Page("").main_text(set()) == ""
    assert Page("plain < text & more").main_text(set()) == "plain < text & more"
    assert Page("<p>a<p title='>'>b</div></p>c").main_text(set()) == "a\n\nb\n\nc"
    assert Page("<p>a<script>never ended").main_text(set()) == "a"
    assert Page("<div>" * 3000 + "deep").main_text(set()) == "deep"
    assert Page("<p 'x>" * 3000 + "t").main_text(set()) in ("t", "")


def test_branches_that_a_site_repeats_are_removed(spark):
    rows = [(i, f"https://a.example/{i}", f"<body><div><p>All rights reserved</p></div><div><p>Text {i} of its own</p></div>")
            for i in range(20)]
    rows += [(90, "https://b.example/", rows[0][2]), (91, None, None), (91, "::", ""), (92, "https://A.example/z", None)]
    found = {r.page_id: r.text for r in extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert all(found[i] == f"Text {i} of its own" for i in range(20))
    assert found[90] == "All rights reserved\n\nText 0 of its own" and found[91] == found[92] == ""
    assert extract_text(spark.createDataFrame([], "page_id long, url string, html string")).count() == 0


def test_copies_of_a_page_keep_their_text(spark):
    page = "<html><body><article><p>The only article here</p></article></body></html>"
    rows = [(i, f"https://a.example/{i}", page) for i in range(20)]
    rows += [(100 + i, f"https://b.example/{i}", f"<body><div>Footer</div><p>Text {i // 3}</p></body>") for i in range(60)]
    found = {r.page_id: r.text for r in extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert all(found[i] == "The only article here" for i in range(20))
    assert all(found[100 + i] == f"Text {i // 3}" for i in range(60))
