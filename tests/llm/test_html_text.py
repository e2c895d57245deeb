import time

import pytest

from pitwall.llm.html_text import blocks, main_text

PAGE = """<!DOCTYPE html><html><head><title>No</title><style>p{{}}</style><script>var t="</p>";</script></head>
<body><header>Site</header><nav><ul><li><a href="/">Home</a></ul></nav><!-- <p>no</p> -->
<div class="cookie-notice">We use cookies</div>
<{box}><h1>Title {n} &amp; more</h1><p><b>First&nbsp;{n} <i>li</i>ne<br>goes
 on.<p>Second &lt;{n}&gt;   here<div class="ad">Buy</div><script>x<y</script><ul><li>one {n}<li>two {n}</ul>
<form><p>Email</p></form><section id="comments"><p>Reader {n}</p></section></{end}>
<aside>Side {n}</aside>{more}<footer>&copy; Site</footer></body></html>"""


def article(n):
    return "\n\n".join([f"Title {n} & more", f"First {n} line goes on.", f"Second <{n}> here", f"one {n}", f"two {n}"])


@pytest.mark.parametrize("box", ["article", 'main class="x"', 'div class="story"'])
def test_article_only(spark, box):
    html = [PAGE.format(box=box, end=box.split()[0], n=n, more="") for n in range(12)]
    rows = [(n, f"http://a.example/{n}", text, "clash") for n, text in enumerate(html)]
    rows += [(50, None, None, ""), (51, "x", "", ""), (52, "http://b.example", "<p>lone &eacute;</p>", ""),
             (3, "http://a.example/3", html[3], "")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, host string")
    found = main_text(pages).collect()
    assert len(found) == len(rows)
    for r in found:
        n = r["page_id"]
        assert r["text"] == (article(n) if n < 50 else {50: "", 51: "", 52: "lone é"}[n])
        assert r["n_chars"] == len(r["text"])
    assert main_text(pages.where("false")).count() == 0


@pytest.mark.parametrize("count", [3, 8])
def test_unnamed_layout_drops_fixed_text(spark, count):
    """Without telling names, text that all pages of a host share is the template's."""
    rows = [(n, f"http://c.example/{n}", f"<div><p>Welcome to us</p></div><div><p>Story {n} goes on and on</p></div>")
            for n in range(count)]
    found = main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert {r["text"] for r in found} == {f"Story {n} goes on and on" for n in range(count)}


def test_broken_markup():
    assert blocks("a < b <p") and blocks("<" * 50) and blocks("<script>never closed") == []
    assert [text for _, text, _ in blocks("x<!-- open")] == ["x"]


@pytest.mark.parametrize("name", ["content with-sidebar", "search-results", "no-comments", "page-header"])
def test_names_around_an_article_do_not_discard_it(name):
    page = (f'<main><div class="{name}"><article><h1>Title</h1><p>Story</p></article><div class="sidebar">Side</div></div>'
            '<div id="comments"><article>Reader</article></div></main>')
    assert [text for _, text, fits in blocks(page) if fits] == ["Title", "Story"]


def test_long_class_lists_keep_the_article_apart(spark):
    wrap = '<div class="' + " ".join(f"made-up-utility-{c}" for c in "abcdefghij") + ' w-1/2">'
    rows = [(n, f"http://d.example/{n}", wrap * 4 + f"<article><header><h1>Title {n}</h1></header><p>Story {n} goes on"
             f"</p></article><section><p>Side {n}</p></section>" + "</div>" * 4) for n in range(8)]
    found = main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert {r["text"] for r in found} == {f"Title {n}\n\nStory {n} goes on" for n in range(8)}


def test_headings_that_every_article_has_are_kept(spark):
    rows = [(n, f"http://e.example/{n}", f"<nav>Home</nav><article><h1>Dish {n}</h1><h2>Ingredients</h2><p>Item {n}</p>"
             f"<h2>Method</h2><p>Stir {n} times</p></article><p>Our site</p>") for n in range(10)]
    found = main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert {r["text"] for r in found} == {
        f"Dish {n}\n\nIngredients\n\nItem {n}\n\nMethod\n\nStir {n} times" for n in range(10)}


def test_a_wrapper_with_a_telling_name_keeps_its_text():
    page = ('<nav>Home</nav><div class="content with-sidebar"><h1>Title</h1><p>Story</p>'
            '<div class="sidebar">Side</div></div><div class="comments">Reader</div><footer>End</footer>')
    assert [text for _, text, fits in blocks(page) if fits] == ["Title", "Story"]


@pytest.mark.parametrize("part", ["<a ", "<!x", '<a "', '<p class="x" ', "<div>x", "</p>"])
def test_a_megabyte_of_broken_tags_takes_seconds(part):
    begun = time.process_time()
    blocks(part * (1_000_000 // len(part)))
    assert time.process_time() - begun < 15
