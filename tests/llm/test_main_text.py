"""Main text of pages with a known article. The pages are made up for the tests."""

import html
import re

from tabgate.llm import main_text, queries


def site_page(i, body, container="<div id='content'>"):
    close = "</article>" if "article" in container else "</div>"
    return (
        f"<!doctype html><html><head><title>T{i}</title><style>p{{}}</style></head><body class='has-sidebar'>"
        f"<header><h2>My site</h2></header><nav><ul><li><a href=/{i}>Menu {i}</a></ul></nav>"
        f"<div class='cookie-notice'>We use cookies {i}</div>{container}{body}"
        f"<div>Written with care by our team</div><section class=comments><p>Reader {i} says hi</p></section>{close}"
        f"<aside>Other {i}</aside><form><input value=x>Search {i}</form><script>if (a<b) '</p>';</script>"
        f"<footer>&copy; {i}</footer></body></html>"
    )


def article(i):
    return f"<h1>Title {i}</h1><p>First &amp; {i} <b>bold</b>\n text<br>goes on<p>Second {i}<ul><li>item {i}<li>last&nbsp;{i}</ul>"


def expected(i):
    return f"Title {i}\nFirst & {i} bold text goes on\nSecond {i}\nitem {i}\nlast {i}"


def test_wrapper_finds_content_and_drops_the_template(spark):
    for container in ("<div id='content'>", "<article>"):
        rows = [(i, f"http://Site.example/{i}", site_page(i, article(i), container), "x") for i in range(60)]
        got = main_text.with_main_text(spark.createDataFrame(rows, "page_id long, url string, html string, text string"))
        assert got.columns == ["page_id", "url", "html", "text"]
        closing = "\nWritten with care by our team" if "article" in container else ""
        assert {r.page_id: r.text for r in got.collect()} == {i: expected(i) + closing for i in range(60)}


def test_constant_text_inside_the_article_stays(spark):
    rows = [
        (100 * n + i, f"http://h{n}.example/{i}", f"<body><article><h1>Title {i}</h1><div>Story: <p>Body {i}</p></div></article></body>")
        for n in (3, 40)
        for i in range(n)
    ]
    got = main_text.with_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert {r.text for r in got if r.page_id < 4000} == {f"Title {i}\nStory:\nBody {i}" for i in range(3)}
    assert {r.text for r in got if r.page_id >= 4000} == {f"Title {i}\nStory:\nBody {i}" for i in range(40)}


def test_each_layout_of_a_host_has_its_own_wrapper(spark):
    kinds = ["<div><h1>Note {0}</h1><p>Short {0}</p></div>", "<div>Caption {0}</div><article><h1>Title {0}</h1><p>Long text {0}</p></article>"]
    rows = [(i, f"http://h.example/{i}", f"<html><body>{kinds[i % 2].format(i)}</body></html>") for i in range(40)]
    got = main_text.with_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert all((f"Long text {r.page_id}" if r.page_id % 2 else f"Short {r.page_id}") in r.text for r in got)


def texts_of(body):
    """What a wrapper of twelve pages takes from one of them, and what is taken from the page by itself."""
    pages = [f"<html><body><header><h2>My site</h2></header>{body.replace('#', str(i))}</body></html>" for i in range(12)]
    return {main_text.extract(pages[7], *main_text.induce(pages)), main_text.extract(pages[7])}


def test_scripts_with_comparisons_end_at_their_closing_tag():
    body = "<script>for (i=0;i<n;i++) a<b;</script><article><h1>T#</h1><p>one #</p><script>i<n;</script><p>two #</p></article>"
    assert texts_of(body) == {"T7\none 7\ntwo 7"}


def test_class_names_do_not_discard_the_article():
    aside = "<div class='sidebar'>Other #</div>"
    assert texts_of(f"<div class='content right-sidebar'><h1>T#</h1><p>long text #</p></div>{aside}") == {"T7\nlong text 7"}
    widgets = "<div class='elementor-widget-heading'><h1>T#</h1></div><div class='elementor-widget-text'><p>long text #</p></div>"
    assert texts_of(widgets + aside) == {"T7\nlong text 7"}
    links = "<p>see <a class='share' href='/'>page #</a> now</p><div><a class='share'>Share #</a></div>"
    assert texts_of(f"<article><h1>T#</h1>{links}</article>") == {"T7\nsee page 7 now"}


def test_constant_blocks_between_varying_ones_stay():
    for tag in ("article", "div"):
        assert texts_of(f"<{tag}><h1>T#</h1><div>All prices in euros</div><p>text #</p></{tag}>") == {"T7\nAll prices in euros\ntext 7"}


def test_comments_go_even_if_they_are_articles_or_longer():
    comments = "<ol class='commentlist'><li><article id='comment-#'>a long answer of reader #</article></li></ol>"
    assert texts_of(f"<article><h1>T#</h1><p>text #</p>{comments}</article>") == {"T7\ntext 7"}
    assert texts_of(f"<div><h1>T#</h1><p>text #</p>{comments}</div>") == {"T7\ntext 7"}


def test_deep_and_long_pages():
    assert texts_of("<b>" * 10_000 + "text #") == {"text 7"}
    assert texts_of("<div>" * 3_000 + "text #") == {"text 7"}
    mixed = "".join(f"<h2>head {k} #</h2><p>text {k}</p><div class='part-{k}'>note {k} #</div>" for k in range(1_700))
    wanted = "\n".join(f"head {k} 7\ntext {k}\nnote {k} 7" for k in range(1_700))
    assert texts_of(f"<div>{mixed}</div>") == {wanted}


def test_odd_pages(spark):
    pages = [None, "", "plain text", "<article><p>a &lt; b<p>cut off <b>here</b> and</arti", "<p>x<!-- <p>no -->y</p>", "<div hidden>z</div>",
             "<article>" + "<p>long text</p>" * 20_000]
    texts = ["", "", "plain text", "a < b\ncut off here and", "xy", "", "\n".join(["long text"] * 20_000)]
    rows = [(i, url, page) for i, page in enumerate(pages) for url in (None, f"http://h{i}.example/")]
    got = main_text.with_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert len(got) == len(rows)
    assert all(r.text == texts[r.page_id] for r in got)


def test_whole_table(spark, sf01):
    rows = queries.page_texts(spark, sf01).collect()
    pages = {r.page_id: r.html for r in spark.read.parquet(f"{sf01}/pages.parquet").collect()}
    assert len(rows) == len(pages)
    for r in rows:
        inner = re.search(r"<article>(.*?)(?:</article>|<footer>|\Z)", pages[r.page_id], re.S)[1]
        blocks = (" ".join(html.unescape(re.sub("<[^>]*>", " ", b)).split()) for b in re.split(r"</?(?:p|h1)>", inner))
        assert r.text == "\n".join(b for b in blocks if b) and r.n_chars == len(r.text)


def test_empty_table(spark):
    assert main_text.with_main_text(spark.createDataFrame([], "page_id long, url string, html string")).count() == 0
