"""Main text extraction on small pages made up for the test."""

from casewatch.llm.html_text import Weights, best_stretch, extract, learn_weights, main_text, page_texts

PAGE = """<!DOCTYPE html><html><head><title>A title of some words</title><script>var t="</p>";</script></head><body class="has-sidebar">
<nav><ul><li><a href="/a">one</a></li><li><a href="/b">two</a></li></ul></nav><div class="ad">Buy this now or tomorrow &amp; smile</div>
<{0}><h1>Big   news</h1><p><b>First &amp; best&nbsp;words are here<br><p>Second <i>par</i>agraph, with more to read for all.</p>
<aside>See also our other news of today</aside><form><p>Your name</p></form><p>Third &lt;one&gt; here.</p>
<div class="comments"><p>Great article, I like it a lot</p></div></{0}><footer>&copy; us &middot; some closing words</footer></body></html>"""
TEXT = "Big news\nFirst & best words are here\nSecond paragraph, with more to read for all.\nThird <one> here."


def brute(scores):
    return max((sum(scores[i:j]), -i) for i in range(len(scores)) for j in range(i + 1, len(scores) + 1))[0]


def test_best_stretch_has_the_largest_sum():
    for scores in ([1, -2, 3, 4, -1, 2, -9, 5], [-1, -2], [2], [1, -1, 1]):
        a, b = best_stretch(scores)
        assert sum(scores[a:b]) == max(0, brute(scores))


def test_weights_from_marked_pages_work_on_others():
    weights = learn_weights([PAGE.format("article")] * 20)
    assert main_text(PAGE.format("article"), weights) == TEXT
    assert main_text(PAGE.format("div"), weights) == TEXT
    assert weights.word > 0 > max(weights.tags.values())


def test_wrappers_named_like_asides_keep_their_text():
    weights = learn_weights([PAGE.format("article")] * 20)
    for wrapper in ("form", 'div class="layout has-sidebar"', 'div class="post comments-open"', 'div id="share"'):
        for name in ("article", "main", "div"):
            page, end = PAGE.format(name), wrapper.split()[0]
            whole = page.replace('class="has-sidebar">', f"><{wrapper}>").replace("</body>", f"</{end}></body>")
            inner = page.replace(f"<{name}><h1>", f"<{wrapper}><{name}><h1>").replace(f"</{name}><footer>", f"</{name}></{end}><footer>")
            both = inner.replace('class="has-sidebar">', "><form>").replace("</body>", "</form></body>")
            assert [main_text(x, weights) for x in (whole, inner, both)] == [TEXT] * 3, (wrapper, name)


def test_names_that_speak_of_the_subject_stay():
    weights = learn_weights([PAGE.format("article")] * 20)
    parts = {'section id="related-work"': "Others saw the same thing long before us and wrote it down. " * 3, 'p class="share-price"': "It rose by ten in a day, which nobody had thought likely. " * 3,
             'h2 id="social-history"': "Early days", 'p id="cookie-recipe"': "Mix it well and wait until the dough has doubled in size. " * 3}
    inside = "".join(f"<{tag}>{text}</{tag.split()[0]}>" for tag, text in parts.items())
    asides = '<div class="share-buttons">Tell your friends</div><div id="commentList"><p>I like it a lot</p></div><ul class="x related-posts"><li>More news</li></ul>'
    for name in ("article", "div"):
        page = PAGE.format(name).replace("<p>Second", inside + asides + "<p>Second")
        assert main_text(page, weights) == TEXT.replace("\nSecond", "\n" + "\n".join(t.strip() for t in parts.values()) + "\nSecond")


def test_long_asides_stay_out():
    weights = learn_weights([PAGE.format("article")] * 20)
    for name in ("article", "div"):
        for aside in ('<div class="cookie-consent"><p>{}</p></div>', '<div class="comments"><article><p>{}</p></article></div>', "<footer><p>{}</p></footer>"):
            page = PAGE.format(name).replace("<footer>", aside.format("We store small files on your device. " * 6) + "<footer>")
            assert main_text(page, weights) == TEXT, (name, aside)


def test_odd_pages(spark):
    weights = Weights()
    assert [main_text(x, weights) for x in (None, "", "<p></p>", "plain words", "a < b", "<p>cut off here <a href='x", "<!-- open <p>x")] == [
        "", "", "", "plain words", "a < b", "cut off here", ""]
    assert main_text("<div>" * 50_000 + "deep words", weights) == "deep words"
    rows = [(1, "u", PAGE.format("article"), "t"), (1, "u", PAGE.format("article"), "t"), (None, None, None, None)]
    got = extract(spark.createDataFrame(rows, "page_id long, url string, html string, text string"), learn_weights([rows[0][2]])).collect()
    assert [(r.page_id, r.text, r.n_chars) for r in got] == [(1, TEXT, len(TEXT))] * 2 + [(None, "", 0)]


def test_marked_text_is_recovered_on_every_page(spark, sf0001):
    for r in spark.read.parquet(f"{sf0001}/pages.parquet").join(page_texts(spark, sf0001), ["page_id", "url"]).collect():
        body = r.html.partition("<article>")[2].partition("</article>")[0]
        assert r.text.replace("\n", " ") == main_text(body, Weights(1.0, {}, 0.0)).replace("\n", " ")
