"""Language, article and license detection on texts with known answers."""

import itertools
import time

import numpy as np
import pytest
from pyspark.sql import functions as F

from tillroll.llm import html_text, language_id, license_scan
from tillroll.sources.tables import read_table


def test_held_out_accuracy(spark, odd):
    docs = read_table(spark, odd, "documents")
    found = language_id.identify_languages_job(spark, odd).join(docs.select("doc_id", "text", "lang"), "doc_id").collect()
    for r in found:
        if r.text is None or not any(c.isalpha() for c in r.text):
            assert (r.lang_pred, r.score) == ("und", 0.0)
    scored = [r.lang_pred == r.lang for r in found if r.held_out and r.lang and r.lang_pred != "und"]
    assert len(scored) > 150 and np.mean(scored) > 0.97


def test_marginals_equal_the_sum_over_all_paths(monkeypatch):
    monkeypatch.setattr(language_id, "BLOCK", 2)
    draw = np.random.default_rng(1)
    model = language_id.LanguageModel(["a", "b", "c"], np.empty((0, 3)), draw.normal(size=(3, 3)), np.empty(0))
    lengths = np.array([5, 1, 2, 3])
    scores = draw.normal(size=(lengths.sum(), 3))
    found, _ = model.marginals(scores, lengths)
    for start, n in zip(np.cumsum(lengths) - lengths, lengths):
        expected = np.zeros((n, 3))
        for path in itertools.product(range(3), repeat=int(n)):
            before = np.log(np.exp(model.transitions).sum(axis=0))[path[0]]
            steps = sum(model.transitions[a, b] for a, b in zip(path, path[1:]))
            weight = np.exp(before + steps + sum(scores[start + i, k] for i, k in enumerate(path)))
            expected[np.arange(n), path] += weight
        np.testing.assert_allclose(found[start:start + n], expected / expected.sum(axis=1, keepdims=True), atol=1e-9)


def test_code_switched_text_shares(spark):
    """A text that changes language midway gives both languages their part."""
    english = "the weather was fine and they walked to the old harbour with their friends before the evening".split()
    german = "das wetter war sehr schön und wir gingen mit unseren freunden zum alten hafen bevor der abend kam".split()
    draw = np.random.default_rng(2)
    texts = [" ".join(draw.choice(words, 40)) for words in (english, german) for _ in range(30)]
    model = language_id.train(texts, ["en"] * 30 + ["de"] * 30)
    (_, _, shares), = language_id.languages_of(model, [" ".join(english + german)])
    assert 0.35 < shares["en"] < 0.65
    text = "İ " + " ".join(english) + ". " + " ".join(german) + "!"
    docs = spark.createDataFrame([(1, text), (2, None)], "doc_id long, text string")
    rows = {r.doc_id: r.spans for r in language_id.identify_languages(docs, model, with_spans=True).collect()}
    assert rows[2] == [] and [x.language for x in rows[1]][-2:] == ["en", "de"]
    assert text[rows[1][-1].start:rows[1][-1].end].endswith("der abend kam")


# Web page made up for this test.
PAGE = """<!DOCTYPE html><html><head><title>Site - Title</title><style>p{color:red}</style></head><body>
<header><a href="/">My site</a></header><nav><ul><li>Home</li></ul></nav>
<div class="cookie-notice">We use cookies</div>
<div class="page12"><div class="content"><article><header><h1>Big &amp; bold</h1></header>
<p>First  <b>para</b>graph<br>goes&nbsp;on.</p><script>var a = "</p><p>no";</script>
<div class="ad-slot">Buy now</div><!-- <p>hidden</p> --><ul><li>one<li>two</ul>
<form><p>Your mail</p><input name="a>b"></form><p>Last &lt;one&gt;.</article></div>
<aside>Other stories</aside><section id="comments"><p>Nice article, thank you all for it!</p></section></div>
<footer><p>&copy; us</p></footer></body></html>"""


def test_article_text(spark):
    pages = spark.createDataFrame([(1, "http://a.org/1", PAGE)], "page_id long, url string, html string")
    row = html_text.extract_text(pages).first()
    assert row.text == "Big & bold\nFirst paragraph goes on.\none\ntwo\nLast <one>."
    assert row.n_chars == len(row.text)


def test_wrappers_named_like_surroundings_keep_the_article():
    """Wrappers made up after common page builders."""
    story = "<p>" + "A long story. " * 20 + "</p>"
    page = "<body><div class='{}'>{}<div class='sidebar'><p>Other stories</p></div></div><p>The end</p></body>"
    for name in ("content has-sidebar", "post comments-open", "elementor-widget-container"):
        for inner in (story, f"<article>{story}</article>", "<article><p>Short.</p></article>"):
            found = html_text.text_at(*html_text.blocks_of(page.format(name, inner)), None)
            assert ("A long story." in found or "Short." in found) and "Other" not in found, (name, inner)


def test_host_consensus_corrects_a_page(spark):
    """On one page a list of links outweighs the story; the host's other pages know better. Made up."""
    page = "<body><div class='story'><p>{}</p></div><div class='links{}'><p>{}</p></div></body>"
    rows = [(i, "http://a.org/", page.format("long story " * 50, i, "link")) for i in range(5)]
    rows += [(9, "http://a.org/9", page.format("short story", 9, "link " * 400))]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    found = {r.page_id: r.text for r in html_text.extract_text(pages).collect()}
    assert found[9] == "short story" and found[0] == ("long story " * 50).strip()


def test_every_article_of_the_pages_table(spark, sf001):
    pages = read_table(spark, sf001, "pages")
    bare = pages.select("page_id", F.regexp_extract("html", r"(?s)<article>(.*)</article>", 1).alias("inner")).collect()
    found = {r.page_id: r.text for r in html_text.extract_text_job(spark, sf001).collect()}
    for r in bare:
        assert "".join(found[r.page_id].split()) == "".join(
            html_text.html.unescape(html_text.re.sub(r"<[^>]*>", "", r.inner)).split())


def test_patience_alignment():
    pairs = license_scan.patience("x a b q c d x".split(), "a b c z d".split())
    assert pairs == [(1, 0), (2, 1), (4, 2), (5, 4)]
    assert license_scan.patience(list("abab"), list("cdcd")) == []


def test_licenses_are_found_whole_or_worn(spark):
    """Texts made up around public license notices."""
    mit = license_scan.TEMPLATES["MIT"][1]
    worn = " ".join(w for i, w in enumerate(mit.split()) if i % 10 != 3)
    texts = ["Some words. Released under the MIT License.\nMore.", "intro " * 300 + mit.upper() + " outro" * 300,
             mit + "\n" + mit, worn, "the license of the software is the software", "Licensed under CC BY-NC 4.0.",
             "licensed under the apache license version 2 0 and released under the mit license", "a mit b released"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: r.licenses for r in license_scan.scan_licenses(docs).collect()}
    names = {i: [x.license for x in own] for i, own in found.items()}
    assert names == {0: ["MIT"], 1: ["MIT"], 2: ["MIT"], 3: ["MIT"], 4: [], 5: ["CC-BY-NC-4.0"],
                     6: ["Apache-2.0", "MIT"], 7: []}
    assert texts[0][found[0][0].start:found[0][0].end] == "Released under the MIT License"
    assert found[1][0].coverage == 1.0 and 0.8 <= found[3][0].coverage < 1.0


def test_sister_licenses_are_told_apart(spark):
    """Texts made up around public license notices, and whole public licenses."""
    whole, texts = license_scan.long_texts(), license_scan.TEXTS
    cases = [("Released under the BSD License", []),
             ("This work is licensed under the GNU General Public License, version 2.", ["GPL-2.0"]),
             ("This work is licensed under the GNU Lesser General Public License, version 3.", ["LGPL-3.0"]),
             ("Licensed under CC BY-SA 4.0", ["CC-BY-SA-4.0"]),
             ("Licensed under CC BY-NC 4.0. " + "Words between. " * 30 + "Licensed under CC BY 4.0.", ["CC-BY-4.0", "CC-BY-NC-4.0"]),
             (texts["BSD-2-Clause"], ["BSD-2-Clause"]), (texts["BSD-3-Clause"], ["BSD-3-Clause"])]
    cases += [("Some words before. " * 50 + text + " and after" * 50, [name]) for name, text in whole.items()]
    docs = spark.createDataFrame([(i, text) for i, (text, _) in enumerate(cases)], "doc_id long, text string")
    found = {r.doc_id: [x.license for x in r.licenses] for r in license_scan.scan_licenses(docs).collect()}
    assert found == {i: names for i, (_, names) in enumerate(cases)}


def test_a_license_after_its_sister_is_found():
    """The two-clause text also lies inside the three-clause one, where it does not count."""
    three, two = license_scan.TEXTS["BSD-3-Clause"], license_scan.TEXTS["BSD-2-Clause"]
    text = three + " Other files: " * 100 + two
    found = {x["license"]: x["start"] for x in license_scan.LicenseScanner(license_scan.TEMPLATES, 0.8).scan(text)}
    assert found == {"BSD-3-Clause": 0, "BSD-2-Clause": text.rindex("Redistribution and use")}


# Pages made up for these tests.
ARTICLE = "<p>The first paragraph of the article, long enough.</p><p>And the second one, just as long.</p>"
WHOLE = "The first paragraph of the article, long enough.\nAnd the second one, just as long."


def main_text(page, path=None):
    return html_text.text_at(*html_text.blocks_of(page), path)


def test_page_in_one_form():
    page = f"<body><form id='aspnet'><div class='x'>{ARTICLE}</div></form></body>"
    assert main_text(page) == WHOLE
    assert main_text(f"<article>{ARTICLE}<form><label>Your mail</label></form></article>") == WHOLE


@pytest.mark.parametrize("elsewhere", ["", "two words"])
def test_path_of_the_host_that_holds_next_to_nothing(elsewhere):
    page = f"<body><div class='story'>{elsewhere}</div><div class='other'>{ARTICLE}</div></body>"
    assert main_text(page, "body/div.story") == WHOLE
    assert main_text(page, "body/div.other") == WHOLE


def test_article_keeps_its_own_parts():
    inside = ("<pre><code>x = 1 <span class='hljs-comment'># one</span></code></pre><p>So <math><mi>a</mi></math> is.</p>"
              "<p class='share-price'>Shares rose.</p><p class='share-buttons'>Tweet</p><div class='related-posts'>More</div>")
    assert main_text(f"<article>{ARTICLE}{inside}</article>") == f"{WHOLE}\nx = 1 # one\nSo a is.\nShares rose."


def test_odd_quotes_leave_no_markup():
    assert main_text("""<p>A <a title="5" tall">link</a> and <a href='x>y' it's>more</a> > <b a=">text</p>""") == "A link and more > text"


@pytest.mark.parametrize("scrap", ["<a ", "<a x=\"", "<a x='>", "<div>", "<div class=a>", "</div>", "<!", "<!--", "<title>", "<p", "<div></p>", "&", "<"])
def test_malformed_pages_take_linear_time(scrap):
    start = time.process_time()
    html_text.text_at(*html_text.blocks_of(scrap * (1_000_000 // len(scrap))), "body")
    assert time.process_time() - start < 30


def test_numerals_are_no_letters(spark):
    """Made-up texts without a letter have no language; ones with any have."""
    docs = spark.createDataFrame(enumerate(["½", "②³ ¼", "Ⅻ 12", "x²", "三"]), "doc_id long, text string")
    model = language_id.train(["the cat and the dog"] * 5 + ["der hund und die katze"] * 5, ["en"] * 5 + ["de"] * 5)
    found = {r.doc_id: r.lang_pred for r in language_id.identify_languages(docs, model).collect()}
    assert [found[i] == "und" for i in range(5)] == [True, True, True, False, False]


def test_words_are_found_without_a_search_per_character():
    """Numerals part words, but only texts that have some need the search for them. Made up."""
    for text in ("plain words, día 12 & x_y", "a½b ²c ⅷ 三月 x²", "", "12 ½"):
        assert language_id.words_of(text) == language_id.WORDS.findall(text)
    text, times = "some quite usual words " * 20_000, []
    for find in (language_id.words_of, language_id.WORDS.findall):
        start = time.process_time()
        find(text)
        times.append(time.process_time() - start)
    assert times[0] < times[1] / 2
