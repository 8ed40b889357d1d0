import numpy as np
from pyspark.sql import functions as F

from riskspark.llm import chat, fingerprints, line_dedup, page_text, toxicity, url_filter
from riskspark.llm.components import local_roots


def test_turns_survive_formatting(spark):
    # Made-up turns: control strings in texts and roles, nulls, repeated turn numbers and neighbours of one role.
    rows = [(1, 0, "user", "<turn>x</turn>\n<\\turn <\\\\/turn"), (1, 1, "assistant", "a"), (1, 2, "assistant", "b<turn/>\U0001f642"),
            (1, 3, None, None), (1, 3, "assistant", ""), (2, 0, "<turn:>", "\\"), (None, 0, "assistant", "</turn"), (2, None, "user", "first")]
    turns = spark.createDataFrame([(*r, 0) for r in rows], "conv_id long, turn long, role string, text string, items int")
    found = chat.format_conversations(turns).select(
        "conv_id", "formatted", chat.read_turns(F.col("formatted")).alias("turns"),
        chat.read_loss_texts(F.col("formatted"), F.col("loss_spans")).alias("loss")).collect()
    assert {r.conv_id: [tuple(t) for t in r.turns] for r in found} == {
        1: [("user", rows[0][3]), ("assistant", "a"), ("assistant", rows[2][3]), ("", ""), ("assistant", "")],
        2: [("user", "first"), ("<turn:>", "\\")], None: [("assistant", "</turn")]}
    assert {r.conv_id: r.loss for r in found} == {1: ["a", rows[2][3], ""], 2: [], None: ["</turn"]}
    assert next(r for r in found if r.conv_id == 1).formatted.count("<turn>assistant") == 2
    assert chat.format_conversations(turns.limit(0)).count() == 0


def test_repeated_lines_of_a_site_go(spark):
    # Made-up pages: a menu on every page of one site, and a text copied many times on another.
    rows = [(i, "a", f"menu \nstory {i} told at some length\n\nmenu", 1) for i in range(20)]
    rows += [(100 + i, "b", "copied line\nanother copied line", 1) for i in range(20)]
    rows += [(200 + i, "b", f"own line {i}", 1) for i in range(20)] + [(300, None, None, 1), (301, None, "", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string, site int")
    found = {r.doc_id: r for r in line_dedup.drop_boilerplate(docs).collect()}
    assert found[3].text == "story 3 told at some length\n" and found[3].lines_dropped == 2 and found[3].site == 1
    assert all(found[i].text == t for i, _, t, _ in rows if i >= 100)
    assert line_dedup.drop_boilerplate(docs.limit(0)).count() == 0


def test_notice_goes_from_all_sites_though_its_share_varies(spark):
    # Made-up pages: a notice on 8.5 to 13 % of each site's pages, an ordinary sentence on 2 to 4.5 %.
    rows = [(f"site{site}", f"story {site} {i}" + "\nnotice" * (i < 17 + site) + "\nas they say" * (i >= 196 - site // 2))
            for site in range(10) for i in range(200)]
    clean = line_dedup.drop_boilerplate(spark.createDataFrame(rows, "source string, text string"))
    left = clean.agg(F.sum(F.col("text").contains("notice").cast("int")), F.sum(F.col("text").contains("as they say").cast("int"))).first()
    assert tuple(left) == (0, sum("as they say" in text for _, text in rows))


def test_long_menus_go_from_short_pages_and_near_copies_stay_whole(spark):
    # Made-up pages: one site's menu is longer than its stories, the other holds a text in 30 versions and pages of its own.
    menu = "home and news from all over the world\nweather for today and the coming week\nsports results of every league\n"
    rows = [(i, "a", f"{menu}story {i} is short") for i in range(20)]
    text = [[f"word{line}{n}" for n in range(12)] for line in range(5)]
    for i in range(30):
        copy = [list(line) for line in text]
        copy[i % 5][1 + i % 10] = f"changed{i}"
        rows.append((100 + i, "b", "\n".join(map(" ".join, copy))))
    rows += [(200 + i, "b", f"own line {i}") for i in range(30)]
    found = {r.doc_id: r.text for r in line_dedup.drop_boilerplate(spark.createDataFrame(rows, "doc_id long, source string, text string")).collect()}
    assert found == {i: f"story {i} is short" if site == "a" else text for i, site, text in rows}


def test_url_parts_and_rules(spark):
    # Made-up urls.
    urls = ["HTTP://WWW.Example.COM/en/1?q#f", "http://example.com/en/", "x://notexample.com/en/", "http://a.net", "http://a.net/es/?x",
            "none", None, "a://b://c/d"]
    rules = {"com/": "allow", "example.com/en/": "block", "www.example.com/en/": "allow", "net/es/": "block"}
    df = spark.createDataFrame([(i, u) for i, u in enumerate(urls)], "page_id long, url string")
    host, path = url_filter.url_host(df.url), url_filter.url_path(df.url)
    found = df.select("page_id", host, path, url_filter.matching_rule(host, path, rules)["rule"]).orderBy("page_id").collect()
    assert [tuple(r)[1:] for r in found] == [
        ("www.example.com", "/en/1", "www.example.com/en/"), ("example.com", "/en/", "example.com/en/"),
        ("notexample.com", "/en/", "com/"), ("a.net", "", None), ("a.net", "/es/", "net/es/"), ("", "", None), ("", "", None), ("b:", "//c/d", None)]


def test_url_model_learns_from_names(spark):
    # Made-up urls of two kinds of sites.
    rows = [(f"http://{sub}{name}{n}.org/p/{n}", label) for n in range(12) for sub in ("", "www.")
            for name, label in (("casino", 1), ("library", 0))]
    model = url_filter.fit_url_model(spark.createDataFrame(rows, "url string, blocked int"), features=4096)
    pages = spark.createDataFrame([(1, "http://bigcasino.net/"), (2, "http://citylibrary.net/"), (3, None)], "page_id long, url string")
    found = {r.page_id: r.verdict for r in url_filter.judge_urls(pages, {}, model).collect()}
    assert found[1] == "block" and found[2] == "allow" and found[3] in ("allow", "block")


def test_toxicity_on_held_out_texts(spark):
    # Made-up texts: some hold one of two insulting stems.
    random = np.random.default_rng(2)
    filler = [f"word{n}" for n in range(300)]
    rows = []
    for i in range(1200):
        words, toxic = list(random.choice(filler, 40)), int(i % 5 == 0)
        if toxic:
            words[random.integers(40)] = random.choice(["jerkface", "jerks", "dolt"])
        rows.append((i, " ".join(words), toxic))
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.fit_toxicity(table.select("doc_id", "text"), table.filter(~toxicity.held_out(table.doc_id)))
    scored = toxicity.toxicity_scores(table, model).filter(toxicity.held_out(table.doc_id)).toPandas()
    assert ((scored.score >= 0.5) == (scored.toxic == 1)).mean() > 0.97
    odd = spark.createDataFrame([(None, 1), ("", 2), ("x " * 300_000, 3)], "text string, score int")
    assert all(0 <= r.score < 0.5 for r in toxicity.toxicity_scores(odd, model).collect())
    assert toxicity.toxicity_scores(odd.limit(0), model).count() == 0


def test_fingerprints_follow_edits():
    random = np.random.default_rng(3)
    texts = ["".join(random.choice(list("abcdefgh nopq"), n)) for n in (400, 3000, 3000, 50_000)]
    prints = fingerprints.fingerprints([*texts, "", "x"])
    half = [t[:len(t) // 2] + "".join(random.choice(list("rstuvw"), len(t) - len(t) // 2)) for t in texts]
    near = fingerprints.likeness(prints[:4], fingerprints.fingerprints(half))
    assert (abs(near - 0.5) < 0.2).all()
    assert fingerprints.likeness(prints[1], prints[2]) < 0.1
    one_edit = fingerprints.fingerprints([t[:-40] + "Z" + t[-39:] for t in texts])
    assert (fingerprints.likeness(prints[:4], one_edit) > 0.8).all()
    # A text's fingerprint doesn't depend on its neighbours in a batch.
    many = fingerprints.fingerprints(texts * 30)
    assert (many == np.tile(prints[:4], (30, 1))).all()


def test_similar_documents_are_linked(spark):
    random = np.random.default_rng(5)
    text = "".join(random.choice(list("abcdefgh "), 2000))
    docs = spark.createDataFrame([(1, text), (2, text), (3, text[:-9] + "changed"), (4, text[::-1]), (5, None)], "doc_id long, text string")
    found = fingerprints.similar_documents(fingerprints.fingerprint_documents(docs)).collect()
    assert {(r.a, r.b) for r in found} == {(2, 1), (3, 1)}


def test_groups_of_texts_with_recurring_sections_equal_brute_force(spark, monkeypatch):
    # Made-up texts of ten sections with three variants each; the later ones come in pairs that differ in one section.
    random = np.random.default_rng(8)
    variants = [["".join(random.choice(list("abcdefgh "), 150)) for _ in range(3)] for _ in range(10)]
    chosen = random.integers(0, 3, (600, 10))
    pairs = np.repeat(random.integers(0, 3, (60, 10)), 2, axis=0)
    pairs[1::2, 4] = (pairs[1::2, 4] + 1) % 3
    texts = ["".join(variants[i][v] for i, v in enumerate(row)) for row in np.concatenate([chosen, pairs])]
    prints = fingerprints.fingerprints(texts)
    like = fingerprints.likeness(prints[:, None], prints[None])
    expected = local_roots(*np.nonzero(like >= 0.8), len(texts))
    table = spark.createDataFrame([(i, bytearray(p.tobytes())) for i, p in enumerate(prints)], "doc_id long, fingerprint binary")
    for block in (fingerprints.BLOCK, 16):  # The small one compares the larger bands block by block.
        monkeypatch.setattr(fingerprints, "BLOCK", block)
        found = fingerprints.similar_documents(table).toPandas()
        assert (found.a > found.b).all() and np.allclose(found.likeness, like[found.a, found.b])
        assert (local_roots(found.a.to_numpy(), found.b.to_numpy(), len(texts)) == expected).all()


# Made-up pages of one site: no element names the article, and the notice is the same everywhere.
PAGE = """<html><head><title>t</title></head><body><div class="top-menu"><a href=/>Home {n}</a></div>
<div>Read our terms before you go on.</div><div class=story><h2>Title {n}</h2><p>First&nbsp;part {n}<br>goes &lt;on&gt;<p>Second <b>par</b>t
<script>var x = "</p>";</script></div><div><a href=1>more {n}</a> <a href=2>links</a></div><section id=comments><p>Nice {n}!</section></body>"""


def test_wrapper_tells_template_from_article(spark):
    rows = [(n, "http://a.org/x", PAGE.format(n=n)) for n in range(15)]
    rows += [(100, "http://b.org/", "<article><header><h1>A</h1></header><p>x &amp y</p><aside>no</aside></article><p>out"), (101, None, None),
             (102, "http://b.org/", "plain <b text"), (103, "http://b.org/", "<div>" * 5000 + "deep")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    found = {r.page_id: r.text for r in page_text.extract_pages(pages).collect()}
    assert found[4] == "Title 4\n\nFirst part 4 goes <on>\n\nSecond part"
    assert found[100] == "A\n\nx & y" and found[101] == "" and found[102] == "plain" and found[103] == "deep"
    assert page_text.extract_pages(pages.limit(0)).count() == 0
