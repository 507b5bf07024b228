import tracemalloc

from pyspark.sql import functions as F

from obsroll.llm.site_style import Page, main_text


def texts(spark, pages, **how):
    frame = spark.createDataFrame([(i, h, t, "old") for i, (h, t) in enumerate(pages)], "page_id int, host string, html string, main_text string")
    return [r.main_text for r in main_text(frame, F.col("host"), **how).orderBy("page_id").collect()]


def test_marked_frames_and_odd_pages(spark):
    page = """<html><head><title>No</title><style>p{}</style></head><body><header>Site</header><nav><a>Menu</a></nav>
      <div class="cookie-notice">Notice</div><script>var t="</p>";</script><!-- <p>gone</p> -->
      <article><header><h1>Title</h1></header><p>One &amp; <b>t</b>wo<br>three<p>Fo&uuml;r &lt;x&gt;<ul><li>a<li>b</ul></article>
      <aside>Side</aside><section id="comments"><p>Reader</p></section><form>Send</form><footer>&copy;</footer></body></html>"""
    found = texts(spark, [("a", page), (None, page), ("a", None), ("a", ""), ("a", "plain  text"), ("a", "<p>open <b>tags <a href='x"), ("a", "<div " * 20_000)])
    assert found[0] == found[1] == "Title One & two three Foür <x> a b"
    assert found[2:5] == ["", "", "plain text"] and found[5].startswith("open tags")


def test_unmarked_frame_is_found_by_comparing_pages(spark):
    page = lambda i: f"<body><div><a>Home</a><a>About us</a></div><div><p>Own text {i}</p><p>More of {i * 7}</p></div><section>All rights</section></body>"
    site = [("site", page(i)) for i in range(40)]
    few = [("few", page(i)) for i in range(3)]
    marked = [(h, p.replace("<div><p>", "<div class='text'><p>")) for h, p in site + few]
    found = texts(spark, marked)
    assert found[:40] == [f"Own text {i} More of {i * 7}" for i in range(40)]
    assert found[40] == "HomeAbout us Own text 0 More of 0 All rights"  # too few pages to compare


def test_copies_of_a_page_are_no_frame(spark):
    page = lambda i: f"<body><div>Home</div><article><h1>Title {i}</h1><p>Own text {i}</p></article><section>All rights</section></body>"
    own = [f"Title {i} Own text {i}" for i in range(10)]
    found = texts(spark, [("copied", page(0))] * 6 + [("again", page(i)) for i in range(10)] * 5)
    assert found[:6] == [f"Home {own[0]} All rights"] * 6  # one page has nothing to compare with
    assert found[6:] == own * 5


def test_blocks_know_their_place():
    page = Page("<ul><li>a<li>b<li><p>c</ul>d")
    assert [text for _, text in page.blocks] == ["a", "b", "c", "d"]
    a, b, c, d = (node for node, _ in page.blocks)
    assert a == b
    assert page.above[c] == (*page.above[a], c) and page.above[d] == ()


def test_words_in_class_names_delete_no_text():
    kept = [
        '<div class="content has-sidebar"><p>Text</p></div>', '<div class="post no-comments">Text</div>', '<h2 id="related-work">Text</h2>',
        '<div class="social-history">Text</div>', '<p><math><mi>Te</mi><mo>xt</mo><annotation>TeX</annotation></math></p>',
        '<pre><span class="token comment">Text</span></pre>', '<p>Te<a class="share">xt</a></p>', "<p>Te<wbr>xt</p>",
    ]
    assert [[t for _, t in Page(h).blocks] for h in kept] == [["Text"]] * len(kept)
    gone = [
        '<div class="cookie-notice">No</div>', '<div class="site-footer">No</div>', '<section id="comments" class="dark"><p>No</p></section>',
        '<p><span class="advert">No <span>more</span> of it</span></p>', "<p><span hidden>No</span></p>", '<span class="ad">No<p>not here</p></span>',
    ]
    assert [Page(f"<div>{h}</div><p>Text").blocks[0][1] for h in gone] == ["Text"] * len(gone)
    assert Page('<p>One <b class="ad">two</p><p>three</b> four').blocks[1][1] == "three four"


def test_deep_nesting_takes_little_memory():
    tracemalloc.start()
    page = Page("<div>x" * 100_000 + "</p>" * 100_000 + "</div>" * 99_999 + "<p>end")
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert len(page.blocks) == 100_001 and len(page.above) < 100 and peak < 100 << 20
