"""Page texts, url rules and web archives, on pages made up here."""

import random
from urllib.parse import urlsplit

from ledgerlake.llm import url_rules, warc
from ledgerlake.llm.html_text import page_text

PAGES = "id long, url string, payload string"


def test_page_layout():
    html = """<head><title>x</title></head><h1>Hi  <b>there</b></h1><p>One<p>Two <span hidden>no</span>three<br>four
        <ul><li>a<li>b</ul><table><tr><th>Name<th>Sum<tr><td>long name<td>5</table><div style="display: none">gone</div><pre>a  b
  c</pre>&copy; end"""
    assert page_text(html) == "Hi there\n\nOne\n\nTwo three\nfour\n\n* a\n* b\n\nName       Sum\nlong name  5\n\na  b\n  c\n\n© end"
    assert page_text(None) == page_text("") == page_text("<script>x</script>") == ""
    assert page_text("<div>" * 5000 + "deep") == "deep"


def test_text_survives_left_out_and_misplaced_tags():
    assert page_text("<table><tr><form><td>A</td><td>B</td></form></tr></table>") == "A  B"
    assert page_text("<table><form><tr><td>A</td><td>B</td></tr></form><tr><td>C<td>D</table>") == "A  B\nC  D"
    assert page_text("<table><tr>loose <b>text</b><td>A</td><div>more</div><td>B</table>") == "loose text\nmore\nA  B"
    assert page_text("<table><td>A<td>B<tr><td>C</table>") == "A  B\nC"
    assert page_text("<table><tr><td>A<template><tr><td>no</td></tr></template><td>B</table>") == "A  B"
    assert page_text("<table><tr><td>A<table><tr><td>x<td>y</table><td>B</table>") == "A     B\n\nx  y"
    assert page_text("<head><title>T</title><p>Text") == page_text("<head><title>T</title>Text") == "Text"
    assert page_text("<head>\n<meta charset=utf-8><style>x</style>\n</head>Text") == "Text"


def test_elements_count_at_any_depth():
    inner = "<p>a<script>no</script><style>no</style><i style='display:none'>no</i><table><tr><td>b<td>c</table>"
    for opening in ("<div>", "<font>", "<b><span>"):
        assert page_text(opening * 20_000 + inner) == "a\n\nb  c"
    assert page_text("<ul><li>" * 300 + "x").endswith("* x")
    assert page_text("<table><tr><td>" * 3000 + "x") == "x"


def test_all_that_shows_is_kept():
    assert page_text("a<i aria-hidden=true>b</i>") == "ab"
    assert page_text("a</br>b") == page_text("a</p>b").replace("\n\n", "\n") == "a\nb"
    assert page_text("Size <select><option>S<option selected>M</select> now") == "Size M now"
    assert page_text("<select><optgroup label=x><option>S</option></optgroup><option>M</select>") == "S"
    assert page_text("<select multiple><option>S<option>M</select>") == "S M"
    assert page_text("<svg><title>no</title><defs/><g><text>one</text><rect/><text>two</text></g></svg>!") == "one two !"


def test_cells_that_span_keep_columns_aligned():
    rows = "<tr><th colspan=2>Name<th>Age<tr><td rowspan=2>Ann<td>Lee<td>41<tr><td>Moe<td>7<tr><td>Bo<td>Ray<td>9"
    assert page_text(f"<table>{rows}</table>") == "Name      Age\nAnn  Lee  41\n     Moe  7\nBo   Ray  9"
    wide = "w" * 150
    assert page_text(f"<table><tr><td>{wide}<td>1<tr><td>x<td>2</table>") == f"{wide}  1\nx{' ' * 151}2"
    assert page_text("<table><tr><td colspan=x rowspan=-1>A<td colspan=0>B</table>") == "A  B"


def test_unclosed_tags_take_no_time():
    assert page_text("a" + "<a " * 300_000) == "a"
    assert page_text("a" + "<a x='" * 100_001) == "a"
    assert page_text("a<!-- b") == "a" and page_text("a < b &amp") == "a < b &"
    assert page_text("<script>" + "<b " * 300_000) == ""


def test_rules_and_aliases(spark):
    rules = spark.createDataFrame([("com", "/", "allow"), ("bad.com", "/x/", "block")], "host string, path string, verdict string")
    urls = ["http://a.bad.com/x/1", "http://BAD.com/y", "http://notbad.com/x/1", "http://alias.org/", "http://far.org/", "http://both.org/", "nothing", None]
    links = [("http://alias.org/", "http://a.bad.com/x/1"), ("http://far.org/", "http://alias.org/"), ("http://both.org/", "http://ok.com/")]
    judged = url_rules.judged_urls(
        spark.createDataFrame([(u,) for u in urls], "url string"), spark.createDataFrame(links, "url string, alias string"), rules
    )
    got = {r.url: (r.rule, r.verdict) for r in judged.collect()}
    assert [got.get(u) for u in urls] == [
        ("bad.com/x/", "block"), ("com/", "allow"), ("com/", "allow"), (None, "block"), (None, "block"), (None, "allow"), None, None,
    ]


def test_page_links():
    assert url_rules.linked_urls("http://a.org/b/c", "<LINK href='../d?x=1&amp;y' rel=canonical>") == ["http://a.org/d?x=1&y"]
    assert url_rules.linked_urls("http://a.org/", '<meta http-equiv="refresh" content="0; url=http://b.org/">') == ["http://b.org/"]
    assert url_rules.linked_urls("http://a.org/", '<link rel="icon" href="i.png">') == []


def test_every_link_of_a_page_counts(spark):
    html = """<meta http-equiv=refresh content='300; url=http://a.org/'><link rel=canonical href="http://[bad/">
        <link rel=canonical href="http://bad.com/x/1"><meta http-equiv=refresh content="0; url=/b"><link rel=canonical href="/b">"""
    pages = spark.createDataFrame([("http://a.org/", html), ("http://c.org/", "canonical")], "url string, html string")
    links = url_rules.page_links(pages)
    assert sorted(map(tuple, links.collect())) == [("http://a.org/", to) for to in ("http://a.org/", "http://a.org/b", "http://bad.com/x/1")]
    rules = spark.createDataFrame([("bad.com", "/x/", "block")], "host string, path string, verdict string")
    assert {r.url: r.verdict for r in url_rules.judged_urls(pages, links, rules).collect()}["http://a.org/"] == "block"


def test_links_in_comments_and_scripts_do_not_count():
    link = "<link rel=canonical href=http://b.org/>"
    for inert in (f"<!-- {link} -->", f"<script>'{link}'</script>", f"<template>{link}</template>", f"<!-- {link}"):
        assert url_rules.linked_urls("http://a.org/", f"<p>{inert}") == []
    assert url_rules.linked_urls("http://a.org/", f"<!-->{link}<!-- x -->") == ["http://b.org/"]
    assert url_rules.linked_urls("http://a.org/", "<link " * 200_000) == []


def test_verdicts_match_a_search_from_every_url(spark):
    random.seed(11)
    rules = [("good.org", "/", "allow"), ("bad.org", "/", "block"), ("bad.org", "/ok/", "allow"), ("org", "/x", "block")]
    hosts = ["good.org", "a.bad.org", "bad.org", *(f"h{k}.net" for k in range(60))]

    def spelled():
        host = random.choice(hosts)
        return f"{random.choice(['http', 'https'])}://{random.choice([host, host.upper()])}/{random.choice(['', 'ok/', '?q'])}{random.choice(['', '#top'])}"

    def address(url):
        parts = urlsplit(url)
        return parts.netloc.lower(), parts.path, parts.query

    def own(url):
        host, path, _ = address(url)
        fit = [(len(h + p), v) for h, p, v in rules if (host == h or host.endswith("." + h)) and path.startswith(p)]
        return max(fit)[1] if fit else None

    links = [(spelled(), spelled()) for _ in range(60)]
    urls = [spelled() for _ in range(150)]
    expected = {}
    for url in urls:
        reached, before = {address(url)}, 0
        while len(reached) > before:
            before = len(reached)
            reached |= {address(y) for link in links for x, y in (link, link[::-1]) if address(x) in reached}
        verdicts = {own(other) for link in links for other in link if address(other) in reached} - {None}
        expected[url] = own(url) or min(verdicts, default=None)
    judged = url_rules.judged_urls(
        spark.createDataFrame([(u,) for u in urls], "url string"), spark.createDataFrame(links, "url string, alias string"),
        spark.createDataFrame(rules, "host string, path string, verdict string"),
    )
    got = {r.url: r.verdict for r in judged.collect()}
    assert {url: got.get(url) for url in urls} == expected
    assert len(set(expected.values())) == 3


def test_urls_of_empty_tables(spark):
    pages = spark.createDataFrame([], "url string, html string")
    rules = spark.createDataFrame([("org", "/", "block")], "host string, path string, verdict string")
    assert url_rules.judged_urls(pages, url_rules.page_links(pages), rules).count() == 0


def test_archives_give_back_their_pages(spark, tmp_path):
    long = "é\r\n\r\nWARC/1.1\r\n" * 20
    rows = [(5, "http://a/ b\r\n", long), (2, None, long), (9, "http://c", long), (3, "http://d", "x"), (4, "http://e", "x"), (6, "u", None), (None, "u", "y")]
    warc.write_archives(warc.with_originals(spark.createDataFrame(rows, PAGES)), str(tmp_path / "w"), "2024-01-01T00:00:00Z")
    got = {r.id: (r.type, r.payload and r.payload.decode(), r.original) for r in warc.read_archives(spark, str(tmp_path / "w")).collect()}
    assert got == {
        2: ("response", long, None), 5: ("revisit", None, 2), 9: ("revisit", None, 2),
        3: ("response", "x", None), 4: ("response", "x", None), 6: ("response", b"", None),
    }
