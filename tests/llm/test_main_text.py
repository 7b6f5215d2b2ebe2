"""Main text of small pages built for the tests."""

import time
from itertools import combinations

from panelatlas.llm.main_text import common_lines, extract_main_text, page_lines

PAGE = """<!DOCTYPE html><html><head><title>T</title><style>p{{}}</style><script>var t="</p>";</script></head><body class="no-sidebar">
<nav><ul><li><a href="/a">Menu</a></li></ul></nav><div class="cookie-notice">We use cookies</div><div id="adBox"><p>Buy</p></div>
<article class="post"><header class="entry-header"><h1>Title &amp; more</h1><span>by me</span></header><p>One <b>bold</b>
 word<br>next&nbsp;line<p>Tom &lt; Ann{extra}</p><ul><li>a<li>b</ul><!-- <p>no</p> --><form><label>Mail</label><input></form></article>
<section class="comments"><p>First!</p></section><aside>More</aside><footer>&copy; site</footer>"""


def test_pages(spark):
    plain = "<html><body><div>Site name</div><div>{}</div><p>{}</p><div>All rights reserved</div></body></html>"
    rows = [(1, "http://x.org/1", PAGE.format(extra="")), (2, "http://x.org/2", PAGE.format(extra=" &am")), (3, None, None), (4, "http://x.org/4", ""),
            (5, "http://y.org/a/1?x=1", plain.format("A long first line of text", "with another one below")),
            (6, "https://y.org/a/2#top", plain.format("Something entirely different", "and its own second line")),
            (7, None, "just <i>text</i>"), (8, "bad url", "<p title='>'>a</p"), (9, "http://z.org/", '<p class="x>unclosed</p><p>b</p>')]
    got = {r.page_id: r.text for r in extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    article = "Title & more\nOne bold word next line\nTom < Ann{}\na\nb"
    assert got[1] == article.format("") and got[2] == article.format(" &am")
    assert got[3] == got[4] == ""
    assert got[5] == "A long first line of text\nwith another one below" and got[6] == "Something entirely different\nand its own second line"
    assert got[7] == "just text" and got[8] == "a" and got[9].endswith("b")
    assert extract_main_text(spark.createDataFrame([], "page_id long, url string, html string")).count() == 0


def test_templates_go_whatever_the_partitions(spark):
    """Pages without any marks: short articles in long templates, one of them copied."""
    template = "<div>Site name and a long line that stands on every page</div><div>{}</div><div>{}</div><div>All rights reserved, says a long footer line</div>"
    articles = {i: (f"Report {i}", f"Its text {i * i}") for i in range(40)}
    articles[7] = articles[8]
    rows = [(i, f"http://x.org/{i:03}", template.format(*a)) for i, a in articles.items()]
    df = spark.createDataFrame(rows, "page_id long, url string, html string")
    for partitions in (1, 12):
        got = {r.page_id: r.text for r in extract_main_text(df.repartition(partitions)).collect()}
        assert got == {i: "\n".join(a) for i, a in articles.items()}


def test_pages_that_mark_an_article_are_compared(spark):
    """Only a part of each article is marked, and all articles have one marked line in common."""
    page = "<div>A site's name and slogan</div><div>{0}</div><article><p>In short</p><p>{1}</p></article><div>All rights reserved</div>"
    rows = [(i, f"http://x.org/{i:02}", page.format(f"Report {i}", f"Its text {i * i}")) for i in range(9)]
    rows += [(1, *rows[1][1:]), (50, "http://alone.org/", page.format("Title", "Text"))]
    df = spark.createDataFrame(rows, "page_id long, url string, html string")
    want = [(i, f"Report {i}\nIn short\nIts text {i * i}") for i in (0, 1, 1, *range(2, 9))] + [(50, "In short\nText")]
    for partitions in (1, 5):
        assert sorted((r.page_id, r.text) for r in extract_main_text(df.repartition(partitions)).collect()) == want


def test_stray_tags_take_little_time():
    start = time.process_time()
    assert [x.text for x in page_lines("<div>" * 40_000 + "a" + "</p>" * 40_000 + "b")] == ["a", "b"]
    assert time.process_time() - start < 5


def test_longest_common_lines():
    a, b = list("abcbdab"), list("bdcaba")
    found = common_lines(a, b)
    most = max(n for n in range(7) for x in combinations(a, n) for y in [iter(b)] if all(c in y for c in x))
    rest = iter(b)
    assert len(found) == most and all(a[i] in rest for i in found)
