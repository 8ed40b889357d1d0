from riskspark.llm import page_text


def test_article_element_keeps_what_all_pages_share(spark):
    # Made-up pages: on one host all have the same article, on the other a table heading and a title recur in it.
    same = "<nav>Menu {n}</nav><div class=ad>Buy {n}</div><article><h1>Terms</h1><p>One text for all.</p></article>"
    table = "<p>Welcome</p><article><h4>Facts</h4><table><tr><th>Height</th></tr><tr><td>{n} m</td></tr></table></article>"
    rows = [(n + 100 * k, f"http://{host}.org/{n}", html.format(n=n)) for k, (host, html) in enumerate((("a", same), ("b", table)))
            for n in range(12)]
    found = page_text.extract_pages(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert {r.page_id: r.text for r in found} == {n: "Terms\n\nOne text for all." for n in range(12)} | {
        100 + n: f"Facts\n\nHeight\n\n{n} m" for n in range(12)}


def test_names_that_only_mention_a_part_keep_the_article(spark):
    # Made-up pages: classes and ids that mention sidebars or comments, a formula, and real side parts.
    pages = {
        '<body class="has-sidebar"><p>One</p></body>': "One", '<body class="no-sidebar comments"><p>Two</p></body>': "Two",
        '<article class="post comments-open"><p>Three</p></article>': "Three",
        '<article><section id="search-algorithms"><p>Four</p></section></article>': "Four",
        "<article><p>So <math><mi>x</mi><mo>=</mo><mn>5</mn></math> holds</p></article>": "So x=5 holds",
        '<article><p>Six</p><div class="ad-slot">Buy</div><div class="post-comments">Me too</div></article><div class="site-footer">End</div>': "Six"}
    rows = [(i, f"http://h{i}.org/", html) for i, html in enumerate(pages)]
    found = page_text.extract_pages(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert {r.page_id: r.text for r in found} == dict(enumerate(pages.values()))


def test_few_pages_of_a_host_show_its_template(spark):
    # Made-up pages without an element that names the article; one has a shape of its own.
    rows = [(i, f"http://a.org/{i}", f"<body><h1>Our site</h1><div><p>Story {i}</p></div><div class=x>Call us</div></body>") for i in range(3)]
    rows.append((9, "http://a.org/9", "<body><table><tr><td>Not found</td></tr></table></body>"))
    found = page_text.extract_pages(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert {r.page_id: r.text for r in found} == {0: "Story 0", 1: "Story 1", 2: "Story 2", 9: "Not found"}


def test_long_pages_align_in_little_time():
    html = "".join(f"<div class=a>{i}</div><blockquote>{i}</blockquote>" for i in range(30_000))
    other = page_text.skeleton(page_text.parse("<h1>x</h1>" + html))
    shape, _, texts = page_text.skeleton(page_text.parse(html))
    assert len(texts) < 100 and max(page_text.align(shape, other[0])) > 0
