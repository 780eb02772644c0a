"""Page text, URL verdicts and chat formatting on small invented rows."""

import time

from pyspark.sql import functions as F

from audiencekit.llm import chat_format, html_text, url_filter

# a page layout made up for the test
PAGE = """<html><head><title>t</title></head><body><header>Site</header><div class="c1"><a href="/">all links here</a></div>
<div class="box">Same words on every page</div><div class="post"><h1>Head {n}</h1><p>A &amp; B {n}<br>two
  lines<p>end {n}</div><div id="comments"><p>no {n}</p></div><script>var x = "</p>"</script><footer>f</footer></body></html>"""


def test_template_leaves_only_the_article(spark):
    rows = [(i, f"http://h.example.org/{i}", PAGE.format(n=i)) for i in range(8)]
    rows += [(100, None, None), (101, "http://x.example.org/", ""), (102, None, "<p>cut off &lt;tag<p"), (0, rows[0][1], rows[0][2])]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").withColumn("host", F.lit("clash"))
    found = sorted((r.page_id, r.text) for r in html_text.extracted(pages).collect())
    text = lambda i: f"Head {i}\nA & B {i}\ntwo lines\nend {i}"
    assert found == [(0, text(0)), *((i, text(i)) for i in range(8)), (100, ""), (101, ""), (102, "cut off <tag")]


def test_copies_of_one_page_keep_their_text(spark):
    rows = [(i, f"http://h.example.org/{i}", PAGE.format(n=max(i, 60))) for i in range(66)]
    rows += [(100 + i, f"http://copies.example.org/{i}", PAGE.format(n=7)) for i in range(20)]
    found = html_text.extracted(spark.createDataFrame(rows, "page_id long, url string, html string"))
    texts = {r.page_id: r.text for r in found.collect()}
    assert all(texts[i] == f"Head {n}\nA & B {n}\ntwo lines\nend {n}" for i in range(66) for n in [max(i, 60)])
    assert all("Head 7\nA & B 7\ntwo lines\nend 7" in texts[100 + i] for i in range(20))


def test_names_around_the_text_do_not_drop_it():
    # page layouts made up for the test
    rest = '<div class="comments"><article class="comment">well said</article></div><div class="sidebar">more</div>'
    text = "<p>The text of the page, longer than what is around it.</p>"
    for page in (
        f'<html class="no-ads"><body class="has-sidebar"><div>{text}</div>{rest}</body></html>',
        f'<body><div class="content no-comments"><article class="comment-open">{text}</article>{rest}</div></body>',
        f'<body><div class="no-sidebar"><main class="search">{text}</main></div>{rest}</body>',
        f'<body><div class="content no-comments">{text}{rest}</div></body>',
        f'<body><article class="post">{text}<article class="comment">{"me too " * 50}</article></article>{rest}</body>',
    ):
        assert html_text.main_text(page, set(), set()) == text[3:-4]


def test_longest_rule_wins_and_the_model_judges_the_rest(spark):
    rules = {"net/": "block", "example.net/en/": "allow"}
    urls = ["http://A.Example.net/en/1?q", "http://example.net/de", "http://notexample.net/en/", "http://lucky-casino.example.org/x",
            "http://city-museum.example.org/en/5", "no scheme", None]
    rows = url_filter.judged(spark.createDataFrame(list(enumerate(urls)), "page_id long, url string"), rules)
    found = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in rows.collect()}
    assert found[0] == ("a.example.net", "/en/1", "example.net/en/", "allow")
    assert found[1][2:] == ("net/", "block") and found[2][2:] == ("net/", "block")
    assert found[3][2:] == (None, "block") and found[4][2:] == (None, "allow")
    assert found[5] == found[6] == ("", "", None, "allow")


def test_chats_read_back_and_each_answer_is_learned_once(spark):
    # turns made up for the test, some with the format's own marks
    turns = [(1, 0, "system", "be kind"), *((1, i, ("user", "assistant")[i % 2 == 0], f"turn {i} \\<|end|> " + "word " * 30) for i in range(1, 13)),
             (2, 0, "assistant", "\\"), (2, 0, "assistant", "\\"), (2, None, None, None), (3, 1, "user", "x<\\|turn|>" * 50)]
    rows = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    windows = chat_format.formatted(rows, budget=200, history=50)
    parsed = windows.select(
        "conv_id", "window", "repeated", "content",
        chat_format.read_turns(F.col("content"), F.col("repeated")).alias("turns"),
        chat_format.read_loss(F.col("content"), F.col("loss")).alias("learned"),
    ).orderBy("conv_id", "window").collect()
    for conv in (1, 2, 3):
        mine = sorted((t for t in turns if t[0] == conv), key=lambda t: (t[1] is not None, t[1] or 0))
        got = [(t.role, t.text) for r in parsed if r.conv_id == conv for t in r.turns]
        assert got == [(t[2] or "", t[3] or "") for t in mine]
        assert [x for r in parsed if r.conv_id == conv for x in r.learned] == [t[3] for t in mine if t[2] == "assistant"]
    later = [r for r in parsed if r.conv_id == 1 and r.window > 1]
    assert later and all("be kind" in r.content and r.repeated >= 1 for r in later)


def test_classes_of_the_template_decide_what_is_text(spark):
    # a page layout made up for the test: no name or element tells the text from the rest
    page = """<body><div class="a"><p>Weather and roads</p><p>{n} readers today</p><div class="b"><p>Story {n}</p><p>All rights kept</p></div></div></body>"""
    pages = [(i, f"http://plain.example.org/{i}", page.format(n=i)) for i in range(12)]
    found = html_text.extracted(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()
    assert {r.page_id: r.text for r in found} == {i: f"{i} readers today\nStory {i}" for i in range(12)}


def test_headline_and_results_of_an_article_stay():
    page = """<body><header>Site</header><article><header><h1>Head</h1></header><p title=it's>One</p>
    <div class="search-results"><p>Two</p></div><div class="ad">Buy</div></article></body>"""  # made up for the test
    assert html_text.main_text(page, set(), set()) == "Head\nOne\nTwo"


def test_time_grows_with_the_length_of_a_malformed_page():
    for unit in ("<div ", "<div>", '<a b="', "<a b='c>", "</p", "<!", "<p>x</div>", "<ul><li>x</ol>", "&lt", "= \t"):
        start = time.perf_counter()
        html_text.main_text("text" + unit * (1_000_000 // len(unit)), set(), set())
        assert time.perf_counter() - start < 5, unit  # a second or so; minutes if any of it were scanned again and again
