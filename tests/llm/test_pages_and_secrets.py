"""Page texts, URL filters and secret scans; all pages and credentials here are
made up for the test."""

import itertools
import random

from molarflow.llm import html_text, secrets, url_filter

PAGE = """<!DOCTYPE html><html><head><title>T</title><script>var a="</p>";</script></head><body>
<header class="site-header"><h2>Site name</h2></header><nav><ul><li><a href="/">Home</a></ul></nav>
<div class="cookie-notice">We use cookies on this site to make it better for you.</div>
<article><header><h1>The &amp;   title</h1></header><p>First <b>bold</b>
paragraph of the article, with a <a href="x">link</a>.<p>Second paragraph&nbsp;here.
<div class="ad">Buy this thing now, it is cheap and good.</div><p>Short.</p></article>
<section id="comments"><p>I do not agree with what the article says at all, said a reader.</p></section>
<aside><p>More stories that you may want to read on another day.</p></aside>
<form><label>Your name</label><button>Send</button></form><footer>&copy; Site</footer>"""


def test_main_text():
    assert html_text.main_text(PAGE) == (
        "The & title\nFirst bold paragraph of the article, with a link.\nSecond paragraph here.\nShort.")
    assert html_text.main_text(None) == html_text.main_text("") == html_text.main_text("<nav>x</nav>") == ""


def test_names_and_forms_do_not_cost_an_article_its_text():
    long = "This part of the article explains at length what was found and why it matters. " * 5
    for name in ('id="discussion"', 'id="related-work"', 'id="http-cookies"'):
        part = f"<section {name}><h2>A heading</h2><p>{long}</p></section>"
        assert html_text.main_text(f"<article><p>{long}</p>{part}</article>").split("\n") == [
            long.strip(), "A heading", long.strip()]
        # Without an article the names weigh more, until a section has several paragraphs.
        part = f"<section {name}>" + f"<p>{long}</p>" * 5 + "</section>"
        assert html_text.main_text(f"<p>{long}</p>{part}").count("explains") == 30
    assert "By A. Writer" in html_text.main_text(
        f'<article><h1>Title</h1><p class="byline">By A. Writer</p><p>{long}</p></article>')
    whole = html_text.main_text(PAGE)
    for start, end in (('<div class="layout with-sidebar">', "</div>"), ("<form>", "</form>"),
                       ('<div class="comments-open">', "</div>")):
        assert html_text.main_text(PAGE.replace("<article>", start + "<article>").replace(
            "</article>", "</article>" + end)) == whole
    # Long reader comments, teasers and notices beside the article stay out.
    for extra in (f'<section id="comments"><article><p>{long * 9}</p></article></section>',
                  f'<div class="related"><article><p>{long[:90]}</p></article></div>',
                  f'<div class="cookie-consent"><p>{long * 9}</p></div>'):
        assert html_text.main_text(PAGE + extra) == whole


def test_minimum_cut_is_the_cheapest_labelling():
    rnd = random.Random(4)
    for _ in range(60):
        n = rnd.randint(1, 8)
        scores = [rnd.uniform(-1, 1) for _ in range(n)]
        edges = [(a, b, rnd.random()) for a in range(n) for b in range(a + 1, n) if rnd.random() < 0.4]
        cost = lambda x: (sum(abs(s) for s, y in zip(scores, x) if (s > 0) != y)
                          + sum(w for a, b, w in edges if x[a] != x[b]))
        best = min(map(cost, itertools.product((False, True), repeat=n)))
        assert abs(cost(html_text.minimum_cut(scores, edges)) - best) < 1e-6


def test_page_rows(spark):
    df = spark.createDataFrame([(1, "u", PAGE, "x"), (2, None, None, "x"), (2, None, None, "x")],
                               "page_id long, url string, html string, text string")
    assert [r.n_chars > 0 for r in html_text.extract_main_text(df).orderBy("page_id").collect()] == [
        True, False, False]
    assert html_text.extract_main_text(df.limit(0)).count() == 0


def test_url_rules_and_learned_verdicts(spark):
    rules = {"com/": "allow", "a.com/x/": "block", "b.org/": "block"}
    urls = ["http://A.com/x/1?q", "https://w.a.com/x/", "http://a.com/xy", "http://a.com", None, "a.com/x/",
            "http://b.org/1", "http://xb.org/#f", "http://c.net/9"] + [f"http://b.org/{i}" for i in range(50)]
    df = spark.createDataFrame([(i, u, "x") for i, u in enumerate(urls)], "page_id long, url string, host string")
    rows = url_filter.filter_urls(df, rules).orderBy("page_id").collect()
    assert [r.rule for r in rows[:9]] == ["a.com/x/", "a.com/x/", "com/", None, None, None, "b.org/", None, None]
    assert (rows[0].host, rows[0].path, rows[0].verdict) == ("a.com", "/x/1", "block")
    assert (rows[4].host, rows[5].path) == ("", "") and {r.verdict for r in rows} == {"allow", "block"}
    assert url_filter.filter_urls(df.limit(0), rules).count() == 0
    assert {r.verdict for r in url_filter.filter_urls(df, {}).collect()} == {"allow"}


def test_trees_learn_from_labels(spark):
    url = "concat('http://h', id % 7, '.net/', if(id % 2 = 0, repeat('9', 12), 'story'), '/', id)"
    df = spark.range(2000).selectExpr(f"{url} as url", "if(id % 2 = 0, 'block', 'allow') as verdict", "id")
    found = url_filter.filter_urls(df.where("id >= 1000"), {}, df.where("id < 1000").select("url", "verdict"))
    right = found.where("(verdict = 'block') = (id % 2 = 0)").count()
    assert right >= 950


def test_secrets_and_linked_parts(spark):
    weak = "Zx9" * 8
    texts = ["é password: 'hunter2hunter2' and token=short", "AKIA" + "A1" * 8 + " then " + weak, weak, None, "",
             "0123456789abcdef" * 2, "user: bob1 password = longenough1 https://db.example/x",
             "user: bob1 " + "x " * 300 + "password = longenough1", "token=secret: abcdefghij"]
    df = spark.createDataFrame([(i, t, "x") for i, t in enumerate([*texts, texts[0]])],
                               "doc_id long, text string, spans string")
    rows = secrets.find_secrets(df).orderBy("doc_id").collect()
    assert [r.spans for r in rows] == [
        "assign:2:27", "access:0:20,random:26:50", "", "", "", "hex:0:32",
        "user:0:10,assign:11:33,endpoint:34:54", "assign:611:633", "", "assign:2:27"]
    assert [r.n_assign for r in rows] == [1, 0, 0, 0, 0, 0, 1, 1, 0, 1]
    assert secrets.find_secrets(df.limit(0)).count() == 0
