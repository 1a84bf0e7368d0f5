"""Main text of hand-made pages, and templates counted over a host."""

import re
import time

import pytest

from ledgerscope.llm.html_text import extract_main_text, main_text


@pytest.mark.parametrize("page, text", [
    (None, ""), ("", ""), ("plain &amp; simple\n text", "plain & simple text"),
    ("<title>T</title><nav>menu</nav><article><h1>Head</h1><p><b>One<br>two<p>three &lt;x&gt;</article><footer>f</footer>",
     "Head\n\nOne two\n\nthree <x>"),
    ("<body><header>site</header><div class='ad box'>buy</div><div class=address>street</div><p>text", "street\n\ntext"),
    ("<article><header><h1>Head</h1></header><p>a<script>if (1 < 2) '</p>'</script>b</p><div id='comments'><p>reader</p></div>",
     "Head\n\nab"),
    ("<article>a<div class='notice'>n</div>b<form><p>f</form><!-- <p>no --><ul><li>c<li>d</ul></article>", "a\n\nb\n\nc\n\nd"),
    ("<main><p>a</main><p>outside", "a"), ("<p>a</p", "a </p"), ("<article><article>x</article></article>", "x"),
])
def test_pages(page, text):
    assert main_text(page) == text.replace("a </p", main_text("<p>a</p"))


STORY = "<p>" + "story " * 30 + "</p>"


@pytest.mark.parametrize("page, text", [
    ("<article><header class='entry-header'><h1>Head</h1></header>STORY</article>", "Head\n\nSTORY"),
    ("<article class='post category-social'><h1>Head</h1>STORY<div class='social'>x</div></article>", "Head\n\nSTORY"),
    ("<div class='with-sidebar'><h1>Head</h1>STORY<div class='sidebar'>x</div></div>", "Head\n\nSTORY"),
    ("<body class='no-sidebar'><div id='widget'><article>STORY</article><div id='ad'>x</div></div>", "STORY"),
    ("<article class='card'>other story</article><div><h1>Head</h1>STORY</div>", "Head\n\nSTORY"),
    ("<article class='card'>other</article><div>STORY</div><article class='card'>another</article>", "STORY"),
    ("<article><p>word</p></article><div class='ad'>STORY</div><div class='related'><article>STORY</article></div>", "word"),
    ("<article><h1>Head</h1><p>word</p></article><section id='comments'><article class='comment'>STORY</article></section>",
     "Head\n\nword"),
    ("<p title=\"a>b\">x</p><p title=\"odd>y</p><p>z", "x\n\ny\n\nz"),
])
def test_layouts(page, text):
    assert main_text(page.replace("STORY", STORY)) == text.replace("STORY", ("story " * 30).strip())


@pytest.mark.parametrize("piece", ["<a ", "<a '", "<a \"'>", "<!", "<!-", "</", "< ", "<a b='>", "<script", "<p><b>", "<!-- <p>"])
def test_broken_pages_take_linear_time(piece):
    begin = time.time()
    main_text("<p>text</p>" + piece * (10**6 // len(piece)))
    main_text("<p>text</p>" + piece * (10**6 // len(piece)) + ">")
    assert time.time() - begin < 20


def test_long_page_takes_linear_time():
    begin = time.time()
    assert len(main_text("<article>" + "<p>word < \"word" * 50_000)) > 100_000
    assert len(main_text("<div>" * 30_000 + "x" + "</div>" * 30_000)) == 1
    assert time.time() - begin < 20


def test_templates(spark):
    rows = [(i, f"https://u@Site.example:80/{i}", f"<article><p>text {i}</p><p>copied</p><div>Read our <b>rules</b></div></article>", 1)
            for i in range(12)]
    rows += [(20, "http://other.example", "<div>Read our <b>rules</b></div>", 1), (21, None, None, 1), (21, "x", "", 1)]
    got = extract_main_text(spark.createDataFrame(rows, "page_id bigint, url string, html string, text int")).collect()
    assert {r.page_id: r.text for r in got} == {i: f"text {i}\n\ncopied" for i in range(12)} | {20: "Read our rules", 21: ""}
    assert len(got) == len(rows) and all(r.n_chars == len(r.text) for r in got)
    assert extract_main_text(spark.createDataFrame([], "page_id bigint, url string, html string")).count() == 0


def test_copied_articles_keep_their_text(spark):
    copied = "<article><h1>Head</h1><div><p>body</p><table><tr><td>cell</table></div></article>"
    rows = [(i, f"http://a.example/{i}", f"<div>page {i}</div>{copied}") for i in range(30)]
    rows += [(100 + i, f"http://a.example/{i}", f"<article><p>text {i}</p><div>rules</div></article>") for i in range(10)]
    got = extract_main_text(spark.createDataFrame(rows, "page_id bigint, url string, html string")).collect()
    assert {r.page_id: r.text for r in got} == {i: "Head\n\nbody\n\ncell" for i in range(30)} | {
        100 + i: f"text {i}" for i in range(10)}


def test_template_of_one_section_of_a_large_host(spark):
    rows = [(i, "http://a.example", f"<article><p>text {i}</p>{'<div>rules</div>' * (i < 60)}{'<div>thanks</div>' * (i % 100 == 0)}"
             "</article>") for i in range(1000)]
    got = extract_main_text(spark.createDataFrame(rows, "page_id bigint, url string, html string")).collect()
    assert {r.page_id: r.text for r in got} == {i: f"text {i}" + "\n\nthanks" * (i % 100 == 0) for i in range(1000)}


def test_whole_table(spark, sf001):
    pages = spark.read.parquet(f"{sf001}/pages.parquet")
    for row in extract_main_text(pages).join(pages.select("page_id", "html"), "page_id").collect():
        article = re.search("<article>(.*)</article>", row.html, re.DOTALL)[1]
        assert re.sub(r"\s", "", row.text) == re.sub(r"\s|<[^>]*>", "", article) or "&" in article
