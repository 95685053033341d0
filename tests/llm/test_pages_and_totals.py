"""Main text, page languages and token totals on small invented rows."""

import math
import random
import time

import pytest

from starloom.llm import html_extract, language_id, token_rollup


def page(body, lang="en"):
    return f'<html lang="{lang}"><head><title>t</title><script>"</p>"</script></head><body>{body}</body></html>'


def test_main_text(spark):
    article = '<nav><a>Menu</a></nav><article><h1>A &amp; B</h1><p>One\n <b>two</b><br>three<p>four</article><footer>&copy;</footer>'
    # pages without an <article>: one block is the same on all of them
    plain = [page(f'<div class="x"><p>Story number {i} tells of {i * 7} things.</p></div><div class="y">Call us today</div>')
             for i in range(6)]
    rows = [(0, "http://a.example/x", page(article)), (1, "http://a.example/x", None), (2, None, ""), (0, "http://a.example/x", page(article))]
    rows += [(10 + i, f"http://b.example/{i}", html) for i, html in enumerate(plain)]
    df = spark.createDataFrame([(*r, "z") for r in rows], "page_id long, url string, html string, text string")
    got = sorted((r.page_id, r.text, r.n_chars) for r in html_extract.main_text(df).collect())
    first = "A & B\nOne two three\nfour"
    assert got[:4] == [(0, first, len(first))] * 2 + [(1, "", 0), (2, "", 0)]
    assert [t for _, t, _ in got[4:]] == [f"Story number {i} tells of {i * 7} things." for i in range(6)]
    assert html_extract.main_text(df.limit(0)).count() == 0


def test_names_cut_only_as_a_whole(spark):
    body = '<div class="content has-comments"><div class="post-header"><h1>Title</h1></div><p>Text</p></div><div class="comments">Me too</div>'
    html = f'<html class="no-menu"><body class="no-sidebar search">{body}</body></html>'
    assert [text for _, text in html_extract.blocks(html)] == ["Title", "Text"]
    article = '<article class="related"><div class="header"><h1>Title</h1></div><p>Text</p><div class="ad-2">Buy</div></article>'
    assert [text for _, text in html_extract.blocks(page(article))] == ["Title", "Text"]


def test_repeated_notice_within_articles_goes(spark):
    rows = [(i, f"http://c.example/{i}", page(f'<article><p>Story {i} tells of {i * 7} things.</p><div class="hint">Call us today</div></article>'))
            for i in range(6)]
    got = html_extract.main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert {r.page_id: r.text for r in got} == {i: f"Story {i} tells of {i * 7} things." for i in range(6)}


@pytest.mark.parametrize("body, expected", [
    ('<p>Great story <span class="ad">Buy</span> continues</p>', ["Great story continues"]),
    ('<p>See <a class="comments" href="#c">12 comments</a> below</p>', ["See below"]),
    ('<p>x<span class="ad"><span>a</span> b</span>y</p>', ["xy"]),
    ('<p>one <span class="ad">never closed</p><p>two</p>', ["one", "two"]),
    ('<p>one <span class="ad">a<div>b</div>c</span> two</p>', ["one", "two"]),
    ('<li>one <span class="ad">a<li>two', ["one", "two"]),
    ('<div class="search"><input name="q">Find <article>Text</article></div>', ["Text"]),
    ('<form action="/"><div class="modal">Hi<main><h1>T</h1>Text</main></div></form>', ["T", "Text"]),
    ('<p>Story</p><div class="comments"><article>Me too</article></div>', ["Story"]),
    ('<main>Story<div class="search">Find</div><footer><article>Other</article></footer></main>', ["Story"]),
])
def test_cuts_take_nothing_else_along(body, expected):
    assert [text for _, text in html_extract.blocks(page(body))] == expected


def test_repeated_headings_stay_with_their_text(spark):
    def body(i):
        return page(f'<article><h2>Summary</h2><p>Story {i} tells of {i * 7} things.</p><h2 class="more">Read on</h2><p class="hint">Call us</p></article>')

    rows = [(i, f"http://e.example/{i}", body(i)) for i in range(6)]
    got = html_extract.main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert {r.page_id: r.text for r in got} == {i: f"Summary\nStory {i} tells of {i * 7} things." for i in range(6)}


def test_importance_equals_plain_entropy(spark):
    chance = random.Random(2)
    rows = {(site, page, node, chance.randrange(1, 3), chance.randrange(3)) for site in "ab" for page in range(9) for node in "xyz" if chance.random() < 0.7}
    table = spark.createDataFrame(sorted(rows) * 2, "site string, page long, node string, presentation long, content long")
    found = {(r.site, r.node): r.importance for r in html_extract.node_importance(table).collect()}

    def spread(values):
        shares = [values.count(v) / len(values) for v in set(values)]
        return -sum(share * math.log(share) for share in shares) / math.log(len(values))

    for key in {(row[0], row[2]) for row in rows}:
        seen = [row for row in rows if (row[0], row[2]) == key]
        plain = 1.0 if len(seen) < 3 else 0.1 * spread([r[3] for r in seen]) + 0.9 * spread([r[4] for r in seen])
        assert found.pop(key) == pytest.approx(plain)
    assert not found


def test_long_pages(spark):
    rows = [(i, "http://f.example/", page(f"<p>{i} &lt;" + "word <b>more</b> " * 300_000 + "<div>" * 20_000)) for i in range(2)]
    got = html_extract.main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert {r.n_chars for r in got} == {2 + 300_000 * 10}


def test_rare_language_is_known(spark):
    """One labelled document among thousands is enough for a page that names its language."""
    docs = spark.range(6000).selectExpr("id AS doc_id", "concat('the story of number ', id) AS text", "if(id = 77, 'fi', 'en') AS lang")
    pages = spark.createDataFrame([(1, "http://d.example/fi/x", '<html lang="fi"><p>77</p></html>')], "page_id long, url string, html string")
    assert language_id.train(docs, 10)[0] == ["en", "fi"]
    assert language_id.page_languages(pages, docs, 10).first().lang == "fi"


def test_languages_of_held_out_documents_and_pages(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text", "lang", "n_chars")
    known, held_out = docs.filter("doc_id % 5 != 0"), docs.filter("doc_id % 5 = 0 AND n_chars > 100")
    pages = held_out.selectExpr("doc_id AS page_id", "concat('http://h', doc_id % 9, '.example/') AS url", "text AS html")
    found = language_id.page_languages(pages.unionByName(spark.createDataFrame([(-1, None, None)], pages.schema)), known)
    right = found.join(held_out, found.page_id == held_out.doc_id).select((found.lang == held_out.lang).alias("ok")).collect()
    assert sum(r.ok for r in right) >= 0.95 * len(right)
    assert found.count() == held_out.count() + 1
    assert language_id.page_languages(pages, known.limit(0)).filter("lang IS NULL").count() == held_out.count()


def test_fusion_equals_plain_bayes(spark):
    """Every page against a plain computation, with priors from all other pages."""
    docs = spark.createDataFrame([(i, text, lang) for i, (text, lang) in enumerate(
        [("the cat and the dog", "en"), ("der hund und die katze", "de"), ("le chien et le chat", "fr")] * 3)], "doc_id long, text string, lang string")
    rows = [(1, "http://a.x.de/", "der hund"), (2, "http://a.x.de/", None), (3, "http://b.x.de/en/", '<html lang="fr">chat'), (4, None, "the"),
            (5, "http://a.x.de/", "zzz"), (5, "http://a.x.de/", "zzz"), (6, "http://c.org/", '<html lang="xx">')]
    languages, model = language_id.train(docs)
    found = language_id.page_languages(spark.createDataFrame(rows, "page_id long, url string, html string"), docs).collect()

    def normal(scores):
        weights = [math.exp(s) for s in scores]
        return [w / sum(weights) for w in weights]

    def said(lang, right):
        return [0.0 if lang not in languages else math.log(right if lang == other else (1 - right) / 2) for other in languages]

    hints = {1: (None, "de"), 2: (None, "de"), 3: ("fr", "en"), 4: (None, None), 5: (None, "de"), 6: (None, None)}
    places = {1: ("a", "x"), 2: ("a", "x"), 3: ("b", "x"), 4: ("", ""), 5: ("a", "x"), 6: ("c", "c")}
    scores = [[sum(parts) for parts in zip(language_id.text_scores(html, model), said(hints[i][0], 0.9), said(hints[i][1], 0.8))] for i, _, html in rows]
    for at, (page_id, _, _) in enumerate(rows):
        prior = [1 / 3] * 3
        for level in (lambda place: "", lambda place: place[1], lambda place: place):
            others = [normal(scores[k]) for k, row in enumerate(rows) if k != at and level(places[row[0]]) == level(places[page_id])]
            prior = [(sum(o[i] for o in others) + 5 * prior[i]) / (len(others) + 5) for i in range(3)]
        posterior = normal([s + math.log(p) for s, p in zip(scores[at], prior)])
        best = max(range(3), key=lambda i: (posterior[i], -i))
        assert any(r.page_id == page_id and r.lang == languages[best] and r.probability == pytest.approx(max(posterior)) for r in found), page_id
    assert len(found) == len(rows)


def test_many_languages_plan_at_once(spark):
    docs = spark.range(400).selectExpr("id AS doc_id", "concat('word', id % 200) AS text", "concat('l', id % 200) AS lang")
    pages = spark.createDataFrame([(1, "http://a.example/", "word7 word7")], "page_id long, url string, html string")
    began = time.time()
    assert language_id.page_languages(pages, docs).first()["lang"] == "l7"
    assert language_id.page_languages(pages.limit(0), docs).collect() == []
    assert time.time() - began < 60


def test_totals_follow_signed_batches(spark, tmp_path):
    ledger = str(tmp_path / "ledger")
    schema = "doc_id long, source string, lang string, tokenizer string, n_tokens long"
    old = spark.createDataFrame([(1, "a", "en", "v1", 10), (2, "a", None, "v1", 5), (3, "b", "en", "v1", 7)], schema)
    new = spark.createDataFrame([(1, "a", "en", "v2", 12)], schema)
    token_rollup.commit_batch(token_rollup.signed(old, 1), ledger, "one")
    for _ in range(2):  # a batch that is sent again counts once
        token_rollup.commit_batch(token_rollup.revised(old.filter("doc_id = 1"), new), ledger, "two")
    token_rollup.commit_batch(token_rollup.signed(old.filter("doc_id = 3"), -1), ledger, "three")
    assert {tuple(r) for r in token_rollup.totals(spark, ledger).collect()} == {("a", "en", "v2", 1, 12), ("a", None, "v1", 1, 5)}
