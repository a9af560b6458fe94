"""The fitted text operators: held-out accuracy on made-up rows, and odd rows."""

import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from headway.llm import html_extraction, language_id, toxicity, url_filter
from headway.llm.html_blocks import leaf_blocks
from headway.llm.page_layouts import training_page

#: Made-up syllables of three invented languages.
SYLLABLES = {"aa": ["ta", "ko", "mi", "ru"], "bb": ["sch", "ein", "ung", "ver"], "cc": ["ção", "lh", "ei", "ño"]}


def sentence(lang, seed, n=30):
    rng = np.random.default_rng(seed)
    return " ".join("".join(rng.choice(SYLLABLES[lang], rng.integers(1, 4))) for _ in range(n))


def test_languages(spark):
    known = [(i, sentence(lang, i), lang) for i, lang in enumerate(list(SYLLABLES) * 40)]
    train = spark.createDataFrame([*known, (None, "x", "aa"), (999, None, "bb"), (998, "y", None)], "doc_id long, text string, lang string")
    trees = language_id.fit_trees(train)
    odd = [(-1, None, "und"), (-2, "", "und"), (-3, "123 !?", "und")]
    new = [(5000 + i, sentence(lang, 5000 + i, 12), lang) for i, lang in enumerate(list(SYLLABLES) * 20)]
    frame = spark.createDataFrame([*odd, *new], "doc_id long, text string, score string")
    out = {r.doc_id: r for r in language_id.predict_language(frame, trees).collect()}
    assert all(out[i].lang_pred == lang and 0 <= out[i].score <= 1 for i, _, lang in (*odd, *new))
    assert language_id.fit_trees(train.limit(0)) is None
    assert language_id.predict_language(frame, None).where("lang_pred <> 'und'").count() == 0


def test_code_lengths_are_those_of_the_trees(spark):
    """Every context's chances add up to 1 in each language, so lengths are those of a real code."""
    train = spark.createDataFrame([(i, sentence(lang, i), lang) for i, lang in enumerate(list(SYLLABLES) * 40)], "doc_id long, text string, lang string")
    sums = np.exp2(-language_id.fit_trees(train).bits.astype(float)).sum(1)
    # Escapes spread over all symbols, also those a context has seen, so a little is left unused.
    assert (sums <= 1 + 1e-5).all() and sums.min() > 0.3


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, last = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(last[j] + 1, row[-1] + 1, last[j - 1] + (x != y)))
    return row[-1]


def test_automaton_equals_edit_distance():
    terms = ["moron", "idiot", "scum", "worthless"]
    automaton = toxicity.TermAutomaton(terms, ["blorg"])
    rng = np.random.default_rng(4)
    words = {*terms, "moro", "mron", "xidiot", "idiots", "scun", "scum1", "blorgish", "xblorg", "a", "worthles", "worhtless", "idit", "mooron"}
    for term in terms:
        for _ in range(150):
            letters = list(term)
            for _ in range(rng.integers(1, 3)):
                at = rng.integers(0, len(letters))
                letters[at : at + rng.integers(0, 2)] = rng.choice(list("abimorst"), rng.integers(0, 2))
            words.add("".join(letters) or "z")
    words = sorted(words)
    starts, lengths, found = automaton.find(" ".join(words))
    got = {" ".join(words)[s : s + n] if s + n <= len(" ".join(words)) else "": int(e) for s, n, e in zip(starts, lengths, found, strict=True)}
    expected = {}
    for w in words:
        near = [d for t in terms if (d := edits(w, t)) == 0 or d == 1 and len(t) >= toxicity.MISSPELLED_FROM]
        if w.startswith("blorg") or near:
            expected[w] = 0 if w.startswith("blorg") else min(near)
    assert got == expected
    assert all(len(x) == 0 for x in automaton.find(""))


def test_automaton_knows_every_letter():
    """Terms may have letters above U+FFFF, and more different letters than a byte counts."""
    bold = "".join(chr(0x1D41A + i) for i in (8, 3, 8, 14, 19))
    terms = [bold, *("".join(map(chr, range(a, a + 6))) for a in range(0x4E00, 0x4E00 + 360, 6))]
    starts, lengths, edits_ = toxicity.TermAutomaton(terms).find(f"no {bold} here 𠀀𠀁 {terms[50]}")
    assert list(zip(starts.tolist(), lengths.tolist(), edits_.tolist(), strict=True)) == [(3, 5, 0), (17, 6, 0)]


def test_toxicity(spark):
    """Made-up insults stand in for real ones."""
    rng = np.random.default_rng(8)

    def text(i, toxic):
        words = sentence("aa", i, 60).split()
        for at in rng.choice(60, 6, replace=False) if toxic else ():
            words[at] = rng.choice(["blorgish", "blorgan", "moron", "zwackel"])
        return " ".join(words)

    data = [(i, text(i, i % 4 == 0), int(i % 4 == 0)) for i in range(400)]
    frame = spark.createDataFrame(data, "doc_id long, text string, toxic int")
    labels = frame.select("doc_id", "toxic", F.lit(1).alias("quality"))
    model = toxicity.fit_toxicity(frame.drop("toxic").where("doc_id < 300"), labels)
    odd = spark.createDataFrame([(-1, None, 0), (-2, "", 0), (-3, "You m0ron, you stupld idiot", 1)], frame.schema)
    scored = toxicity.score_toxicity(frame.where("doc_id >= 300").union(odd), model)
    assert [r.doc_id for r in scored.collect() if (r.toxicity >= 0.5) != bool(r.toxic)] == []
    pair = spark.createDataFrame([(1, 'She wrote: "moron" is a rude word'), (2, "go away moron and stay there")], "doc_id long, text string")
    quoted, used = (r.toxicity for r in toxicity.score_toxicity(pair, model).orderBy("doc_id").collect())
    assert quoted < used
    assert toxicity.fit_toxicity(frame.limit(0), labels.limit(0)).weights[0] > 0


@pytest.fixture(scope="module")
def labeller():
    return html_extraction.fit_labeller(n_pages=600, epochs=5)


def test_labeller_on_new_layouts(labeller):
    rng, right, total = np.random.default_rng(77), 0, 0
    for _ in range(100):
        texts, paths, links, labels = zip(*training_page(rng), strict=True)
        x, real = html_extraction._padded([html_extraction.block_features(list(texts), list(paths), list(links))])
        right += int(((labeller.scores(x, real)[:, 0] >= 0.5) == np.array(labels)).sum())
        total += len(labels)
    assert right / total > 0.96


def test_gradients_match_differences():
    rng = np.random.default_rng(2)
    model = html_extraction.BlockLabeller(rng)
    x, real = html_extraction._padded([rng.standard_normal((n, html_extraction.INPUTS)).astype(np.float32) for n in (3, 5)])
    y = (rng.random(real.shape) < 0.5) * 1.0
    loss = lambda: -(np.log(np.where(y == 1, s := model.scores(x, real).astype(float), 1 - s)) * real).sum() / real.sum()
    for name, grad in model.gradients(x, real, y).items():
        at = np.unravel_index(np.abs(grad).argmax(), grad.shape)
        before = model.weights[name][at]
        model.weights[name][at] = before + 1e-2
        high = loss()
        model.weights[name][at] = before - 1e-2
        low = loss()
        model.weights[name][at] = before
        assert abs((high - low) / 2e-2 - grad[at]) < 0.02 * abs(grad[at]) + 1e-4, name


def test_pages(spark, labeller):
    page = """<html><head><title>T</title><script>"</p>"</script></head><body><nav><a href=x>Home</a></nav><article><h1>A title</h1>
      <p>First &amp; foremost,<br>a  paragraph of some length that tells a story.<p>Second one, also long enough to be read here.</article>
      <div class="comments"><div class="comment"><p>Nice story, thanks for posting it here.</div></div><footer>&copy; 2020"""
    text = "A title\n\nFirst & foremost, a paragraph of some length that tells a story.\n\nSecond one, also long enough to be read here."
    frame = spark.createDataFrame([(1, page), (2, None), (3, ""), (4, "<p"), (1, page)], "page_id long, html string").withColumn("text", F.lit(5))
    out = [(r.page_id, r.text, r.n_chars) for r in html_extraction.extract_text(frame, labeller).where("page_id < 4").collect()]
    assert sorted(out) == [(1, text, len(text))] * 2 + [(2, "", 0), (3, "", 0)]
    assert [b.text for b in leaf_blocks("a<b>b</b>c<div>d</span></div>e&nbsp;<!-- x -->f")] == ["abc", "d", "e f"]


def test_parts_are_kept_whole():
    """Short lines of an article stay whatever their own score; other parts and the bare body are judged block by block."""
    page = """<body><p>Loose<article><h1>Title</h1><p class=x>A long line of text that tells a story.<ul><li>Item</ul>
      <div class=ad>Buy now</div><ul class=share><li>Share</ul></article><p>End of the page, with some more words"""
    blocks = leaf_blocks(page)
    scores = {"Loose": 0.1, "Title": 0.4, "Item": 0.2, "Buy now": 0.3, "Share": 0.1}
    kept = html_extraction.article_blocks(blocks, np.array([scores.get(b.text, 0.9) for b in blocks]))
    assert [b.text for b in kept] == ["Title", "A long line of text that tells a story.", "Item", "End of the page, with some more words"]


def test_stored_pages_keep_every_article_block(spark, sf001):
    """The whole job on the stored pages, whose articles stand in one element each."""
    pages = spark.read.parquet(f"{sf001}/pages.parquet").select("page_id", "html").collect()
    expected = {r.page_id: "\n\n".join(b.text for b in leaf_blocks(r.html or "") if "<article>" in b.path) for r in pages}
    rows = html_extraction.extract_pages(spark, sf001).collect()
    assert len(rows) == len(pages) and all(r.n_chars == len(r.text) for r in rows)
    assert [r.page_id for r in rows if r.text != expected[r.page_id]] == []


def test_urls(spark):
    urls = ["http://A.example.COM/en/1", "https://www.example.com/en/2?x=1", "http://m.net/es/", "http://net/fr/x", "ftp://example.org", None, "no scheme", "", "http://net"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string").withColumn("suffix", F.lit(1))
    model = url_filter.UrlModel(None, {})
    out = [(r.host, r.path, r.rule, r.verdict) for r in url_filter.judge_urls(pages, model).orderBy("page_id").collect()]
    assert out == [
        ("a.example.com", "/en/1", "example.com/en/", "block"), ("www.example.com", "/en/2", "www.example.com/en/", "allow"),
        ("m.net", "/es/", "net/es/", "block"), ("net", "/fr/x", "net/fr/", "block"), ("example.org", "", None, "allow"),
        *[("", "", None, "allow")] * 3, ("net", "", None, "allow"),
    ]


def test_trees_judge_new_hosts_with_and_without_hyphens(spark):
    """Made-up hosts, none of them among the examples, where every blocked example in the table has a hyphen."""
    host = "concat(if(id % 20 = 0, concat('casino-win-', id % 40), concat('site', char(97 + id % 20), char(97 + id % 7))), '.example.org')"
    urls = spark.range(3000).selectExpr("id as page_id", f"concat('http://', {host}, '/en/', id) as url")
    model = url_filter.fit_urls(url_filter.example_urls(urls))
    expected = {
        "casino.example.net": "block", "my-casino.example.com": "block", "betting.example.org": "block", "cheap-pills.example.org": "block",
        "new-york-times.example.org": "allow", "up-to-date.example.net": "allow", "gardening.example.org": "allow", "weather.example.com": "allow",
    }
    new = spark.createDataFrame([(h, f"http://{h}/en/7", 1, "x") for h in expected], "name string, url string, depth int, prediction string")
    out = url_filter.judge_urls(new, model, rules=())
    assert out.columns == ["name", "url", "depth", "prediction", "host", "path", "rule", "verdict"]
    assert {r.name: r.verdict for r in out.where("depth = 1 and prediction = 'x'").collect()} == expected
    assert url_filter.judge_urls(new.limit(0), model).count() == 0
    assert url_filter.fit_urls(url_filter.example_urls(urls.limit(0))).trees is None


def test_judged_pages(spark, sf001):
    """The registered job on the stored pages: one verdict each, and no example word is let through."""
    rows = url_filter.judge_pages(spark, sf001).collect()
    assert len({r.page_id for r in rows}) == len(rows) == spark.read.parquet(f"{sf001}/pages.parquet").count()
    free = [r for r in rows if r.rule is None]
    assert free and all((r.verdict == "block") == any(w in url_filter.BLOCKED_WORDS for w in re.split("[.-]", r.host)) for r in free)
