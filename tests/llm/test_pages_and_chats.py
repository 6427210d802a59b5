"""Page text, URL verdicts and chat formatting."""

import hashlib
import os
import random

import pytest

from twinledger.llm import main_text, url_filter
from twinledger.llm.byte_bpe import read_ranks
from twinledger.llm.chat_format import escape, format_conversations, read_back, unescape
from twinledger.sources.tables import read_table

PAGE = """<!DOCTYPE html><html><head><title>T</title><style>p{}</style><script>var t="</p>";</script></head><body class="has-sidebar">
<nav><ul><li><a href="/">Home</a></li></ul></nav><div class="cookie-notice">We use cookies</div><!-- <p>no</p> -->
<article><h1>A &amp; B</h1><p>First
  part<br>goes on <b>here</b>.<p>Second, 3 < 4.<div class="ad">Buy</div><ul><li>One<li>Two</ul>
<section id="comments"><p>Nice post</p></section></article>
<aside>More</aside><form><label>Mail</label></form><footer>&copy; 2024</footer></body></html>"""


def test_article_without_everything_around_it():
    assert main_text.extract_together([PAGE]) == ["A & B\nFirst part goes on here.\nSecond, 3 < 4.\nOne\nTwo"]


def test_texts_that_all_pages_share_are_template():
    pages = [f"<body><div><p>Welcome to our site</p></div><div><h2>Story {i}</h2><p>Text {i * i}</p></div></body>" for i in range(12)]
    assert main_text.extract_together(pages) == [f"Story {i}\nText {i * i}" for i in range(12)]
    # Copies of one page say nothing about the template.
    assert main_text.extract_together(pages[:1] * 12) == ["Welcome to our site\nStory 0\nText 0"] * 12


def test_rare_template_texts_of_a_large_host(spark):
    # Every 30th page has a notice that the others lack; one story stands on ten pages.
    notice = "<section><p>Our offices are closed</p></section>"
    story = lambda i: f"<h2>Story {i}</h2><p>Text {7 if i % 60 == 7 else i * i}</p>"
    rows = [(i, "http://a.b/", f"<body>{notice if i % 30 == 0 else ''}<div>{story(i)}</div></body>") for i in range(600)]
    pages = spark.createDataFrame(rows, "page_id bigint, url string, html string").repartition(7)
    got = {r["page_id"]: r["text"] for r in main_text.extract_main_text(pages).collect()}
    assert got == {i: f"Story {i}\nText {7 if i % 60 == 7 else i * i}" for i in range(600)}


def test_odd_pages(spark):
    rows = [(1, None, None), (2, "x", ""), (3, "http://a.b/", "<p>one<p>two"), (3, "http://a.b/", "<p>one<p>two"), (4, "http://a.b/", "<a <b <script>x")]
    pages = spark.createDataFrame(rows, "page_id bigint, url string, html string").selectExpr("*", "1 as host", "2 as spread")
    got = sorted((r["page_id"], r["text"]) for r in main_text.extract_main_text(pages).collect())
    assert [text for _, text in got][:4] == ["", "", "one\ntwo", "one\ntwo"]
    assert len(got) == 5
    assert main_text.extract_main_text(pages.limit(0)).count() == 0


def test_url_rules_and_verdicts(spark, odd_dir):
    pages = read_table(spark, odd_dir, "pages")
    got = url_filter.with_url_verdict(pages).collect()
    assert len(got) == pages.count()
    assert {r["verdict"] for r in got} == {"allow", "block"}
    cases = {
        "https://WWW.Example.NET/en/1?x#y": ("www.example.net", "/en/1", "example.net/en/", "allow"),
        "http://a.example.net/de/": ("a.example.net", "/de/", "net/", "block"),
        "http://notexample.com/de/": ("notexample.com", "/de/", None, None),
        "http://a.org/fr/x": ("a.org", "/fr/x", "org/fr/", "allow"),
        "http://a.net": ("a.net", "", None, None),
        "no address": ("", "", None, None),
        None: ("", "", None, None),
    }
    urls = spark.createDataFrame(list(enumerate(cases)), "page_id bigint, url string")
    for row in url_filter.with_url_verdict(urls).collect():
        host, path, rule, verdict = list(cases.values())[row["page_id"]]
        assert (row["host"], row["path"], row["rule"]) == (host, path, rule)
        assert row["verdict"] in ({verdict} if verdict else {"allow", "block"})


def test_models_tell_addresses_apart(spark):
    # Invented hosts; only the words in them differ.
    good = [(f"library{i}.example/read/{i}", True) for i in range(200)]
    bad = [(f"casino{i}.example/win/{i}", False) for i in range(200)]
    judged = spark.createDataFrame(good + bad, "address string, accepted boolean")
    urls = spark.createDataFrame([("library-x.example/read/a",), ("casino-x.example/win/a",), ("",)], "address string")
    scores = {r["address"]: r["score"] for r in url_filter.score_urls(urls, judged).collect()}
    assert scores["library-x.example/read/a"] > 0.2 and scores["casino-x.example/win/a"] < -0.2 and scores[""] == 0


def test_escaping_is_reversible():
    for text in ("", "\\", "<turn>", "\\</turn>\\\\<says>", "a < b \\n"):
        assert unescape(escape(text)) == text
    assert "<turn>" not in escape("<turn>").replace("\\<", "")


def test_conversations_read_back_as_they_were(spark, odd_dir):
    ranks = read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    # Made-up turns that quote the template's own marks.
    quoted = r"\### Assistant: </turn> ok <turn>assistant<says>"
    table = read_table(spark, odd_dir, "conversations").select("conv_id", "turn", "role", "text")
    turns = table.unionByName(spark.createDataFrame([(-1, 0, "user", quoted), (-1, 1, "assistant", quoted)], table.schema))
    want = {}
    rows = [(r["conv_id"], r["turn"] is not None, r["turn"] or 0, r["role"] or "", r["text"] or "") for r in turns.collect()]
    for conv, _, _, role, text in sorted(rows, key=lambda r: (*r[:3], r[3].encode(), r[4].encode())):
        want.setdefault(conv, []).append((role, text))
    got = read_back(format_conversations(turns, ranks), ranks).collect()
    assert len(got) == len(want)
    for row in got:
        said = want[row["conv_id"]]
        learned = "".join(text for role, text in said if role == "assistant")
        assert row["n_turns"] == len(said)
        assert row["turns_sha256"] == hashlib.sha256("".join(f"{r}\n{t}\n" for r, t in said).encode()).hexdigest()
        assert (row["loss_chars"], row["loss_sha256"]) == (len(learned), hashlib.sha256(learned.encode()).hexdigest())


ARTICLE = "<article><h1>Title</h1><p>What the page is about.</p></article>"


@pytest.mark.parametrize("html", [
    f"<script>for(var i=0;i<n;i++){{f(i)}}</script>{ARTICLE}",
    f"<script>var a='<!--';</script>{ARTICLE}",
    f"<style>a > b {{}} /* <x */</style >{ARTICLE}",
    f"<div class='content has-sidebar'>{ARTICLE}<div class='sidebar'>Links</div></div>",
    ARTICLE.replace("<article>", "<article class='post comments-open'>"),
    f"<main><div id='login-wall'>{ARTICLE}</div></main><p>Imprint</p>",
    f"{ARTICLE}<section class='comments'><article>First!</article></section>",
    f"<div class='related'><article>Another page</article></div>{ARTICLE}",
    "<div><p>" * 900 + ARTICLE + "</p></div>" * 900 + "<nav>Menu</nav>",
])
def test_articles_are_found_whatever_stands_around_them(html):
    assert main_text.extract_together([html]) == ["Title\nWhat the page is about."]


def test_templates_without_telling_names_are_left_out(spark):
    """Plain elements only: just the comparison with other pages of the host tells text from template."""
    chance = random.Random(4)
    story = lambda: " ".join(chance.choices(["river", "stone", "early", "light", "road", "seven", "of", "the"], k=12))
    rows, expected = [], {}
    for host in range(4):
        for page in range(15):
            blocks = [story() for _ in range(chance.randrange(1, 5))]
            body = "".join(f"<p>{block}</p>" for block in blocks)
            html = f"<div><div>Host {host} daily</div><div>Start | Sport | Local</div></div><div>{body}</div><table><tr><td>Call us on {host}</td></tr></table>"
            rows.append((len(rows), f"http://host{host}.example/{page}", html))
            expected[len(expected)] = "\n".join(blocks)
    found = main_text.extract_main_text(spark.createDataFrame(rows, "page_id bigint, url string, html string").repartition(7))
    assert {r.page_id: r.text for r in found.collect()} == expected


def test_conversations_without_an_id_are_one(spark):
    """Turns made up for the test, with ids that pandas can't hold beside a null."""
    big = 2**60 + 1
    rows = [(None, 1, "user", "a"), (None, 2, "assistant", "b"), (big, None, "user", "c"), (big, 2**60 + 3, "assistant", "d"), (big, 2**60 + 2, "user", "e")]
    ranks = read_ranks()
    turns = spark.createDataFrame(rows, "conv_id bigint, turn bigint, role string, text string").coalesce(1)
    found = {r["conv_id"]: r for r in read_back(format_conversations(turns, ranks), ranks).collect()}
    assert {conv_id: r["n_turns"] for conv_id, r in found.items()} == {None: 2, big: 3}
    assert found[big]["turns_sha256"] == hashlib.sha256(b"user\nc\nuser\ne\nassistant\nd\n").hexdigest()
