import numpy as np

from quantlake.llm import html_text
from tests.llm.rows import prose

PAGE = """<!DOCTYPE html><html><head><title>T</title><style>p{{}}</style></head><body class="has-sidebar">
<nav><ul><li><a href="/">Home</a></li></ul></nav><div class="ad">Buy &amp; save</div>{}
<div id="comments"><p>First!</p></div><footer>&copy; us</footer>"""


def test_article_without_the_rest():
    body = ("<article><header><h1>A &lt;b&gt;  &eacute;</h1></header><p><b>one\n two<br>three<p>four <i>five</i></p>"
            "<script>x</script><form>mail</form><div class='newsletter'>join</div><p> \xa0 </p><li>six</article>")
    assert html_text.main_texts([PAGE.format(body), None, "", "plain\ntext"]) == [
        "A <b> é\none two three\nfour five\nsix", "", "", "plain text"]


def test_repeated_blocks_go_only_outside_articles():
    line, same = "This site is run by a team of nine who like good words", prose(30, 1)
    pages = [f"<body><div>{line}</div><div>{prose(30, i)}</div></body>" for i in range(2, 5)]
    pages += [f"<div>{line}</div><article><p>{same}</p></article>"] * 2
    assert html_text.main_texts(pages) == [*[prose(30, i) for i in range(2, 5)], same, same]


def test_runs_match_comparison_of_all_runs():
    rng = np.random.default_rng(1)
    for run in (1, 3, 5, 8):
        tokens, page = rng.integers(0, 3, 300), np.sort(rng.integers(0, 9, 300))
        want = np.zeros(300, bool)
        at = {}
        for i in range(300 - run + 1):
            if page[i] == page[i + run - 1]:
                at.setdefault(tuple(tokens[i:i + run]), []).append(i)
        for places in at.values():
            if len({page[i] for i in places}) > 1:
                for i in places:
                    want[i:i + run] = True
        assert (html_text.repeated_runs(tokens, page, run) == want).all()


def test_every_page_comes_back(spark, monkeypatch):
    monkeypatch.setattr(html_text, "GROUP_PAGES", 4)
    rows = [(i, u, PAGE.format(f"<article>{i}</article>"), "x") for i, u in enumerate(
        ["http://a.example/1", "//A.example/2", None, "", "nonsense", *["https://hot.example/?q"] * 15])] + [(None, None, None, "x")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, host string")
    got = {r.page_id: r.text for r in html_text.extract_text(pages).collect()}
    assert got == {**{i: str(i) for i in range(20)}, None: ""}
    assert html_text.extract_text(pages.limit(0)).count() == 0


def test_marked_elements_around_the_article_do_not_drop_it():
    article, more = f"<article><p>{prose(20, 1)}</p><div class='comments'><article>no</article></div></article>", f"<p>{prose(30, 2)}</p>"
    for name in ("page has-sidebar", "nav-open", "sidebar", "social widget"):
        for inner in (article, f"<main>{prose(20, 1)}</main>"):
            assert html_text.main_texts([f"<body><div class='{name}'><i>x</i>{inner}</div></body>"]) == [prose(20, 1)]
    assert html_text.main_texts([f"<div class='page has-sidebar nav-open'>{more}</div>"]) == [prose(30, 2)]
    teaser = "<div class='related-posts'><article>Read this too</article></div>"
    for page, text in {teaser + article: prose(20, 1), teaser + more: prose(30, 2), f"<main>{teaser}{more}</main>": prose(30, 2)}.items():
        assert html_text.main_texts([page]) == [text]
    for name in ("site-footer", "ad-banner", "x cookie_notice", "share-buttons"):
        assert html_text.main_texts([f"<div class='{name}'>no</div>{more}"]) == [prose(30, 2)]


def test_copies_and_quotes_are_not_boilerplate():
    def page(*seeds):
        return "".join(f"<div>{prose(20, i)}</div>" for i in seeds)

    def text(*seeds):
        return "\n".join(prose(20, i) for i in seeds)

    assert html_text.main_texts([page(1)] * 4) == [text(1)] * 4
    assert html_text.main_texts([page(1, 2), page(2, 3), page(4)]) == [text(1, 2), text(2, 3), text(4)]
    # Passage 0 is on 3 of 40 pages, passage 99 on 4 of them.
    site = [(i, *[0] * (i <= 3), *[99] * (i <= 4)) for i in range(1, 41)]
    assert html_text.main_texts([page(*x) for x in site]) == [text(*[i for i in x if i != 99]) for x in site]


def test_texts_do_not_change_with_the_groups_of_a_site(spark, monkeypatch):
    # Passage 0 is on every fifth page, passage 99 on two.
    seeds = [(i, *[0] * (i % 5 == 0), *[99] * (i in (7, 8))) for i in range(1, 41)] + [(3,)] * 5
    html = ["".join(f"<div>{prose(20, i)}</div>" for i in x) for x in seeds] + [None, f"<article>a</article>{prose(20, 0)}"]
    want = ["\n".join(prose(20, i) for i in x if i) for x in seeds] + ["", "a"]
    assert html_text.main_texts(html) == want
    pages = spark.createDataFrame([(i, f"http://a.example/{i}", h) for i, h in enumerate(html)], "page_id long, url string, html string")
    for size in (4, 500):
        monkeypatch.setattr(html_text, "GROUP_PAGES", size)
        got = {r.page_id: r.text for r in html_text.extract_text(pages).collect()}
        assert got == dict(enumerate(want))


def test_end_tags_may_be_left_out():
    for html, text in {
        "<ul><li class=ad>Buy<li>first point<li>second <b>point</ul>": "first point\nsecond point",
        "<table><tr><td class=ad>x<td>cell<tr><td>next<td><p>last</table>": "cell\nnext\nlast",
        "<p class=notice><i>N<h2>Title</h2>text": "Title\ntext",
        "<dl><dt class=ad>x<dd>meaning<dt>word</dl>": "meaning\nword",
        "<ul><li class=menu>a<ul><li>b</ul>c<li>kept</ul>": "kept",
        "<table class=ad><tr><td>a<table><tr><td>b</table>c</table>kept": "kept",
    }.items():
        for page in (html, f"<article>{html}</article>"):
            assert html_text.main_texts([page]) == [text], page


def test_pages_inside_a_form():
    fields = "<label>Name</label><input><select><option>a<option>b</select><button>Go</button>"
    for page, text in {
        f"<body><form><nav>Home</nav><h1>Title</h1><p>{prose(20, 1)}</p>{fields}<footer>us</footer></form></body>": f"Title\n{prose(20, 1)}",
        f"<form><p>menu</p><article>{prose(20, 1)}{'<form>mail</form>'}</article></form>": prose(20, 1),
        f"<form>Search {fields}</form><p>{prose(20, 1)}</p>": prose(20, 1),
        f"<article></article><form>join us {fields}</form>": "",
    }.items():
        assert html_text.main_texts([page]) == [text]


def test_notices_of_a_site_go_from_its_articles(spark, monkeypatch):
    """All pages are made up for the test."""
    notice, shared, headline = prose(12, 100), prose(12, 101), prose(12, 102)
    html, want = [], []
    for i in range(40):
        # The notice is in every footer and in every fifth article; a line is in articles alone.
        own = [prose(20, i), *[shared] * (i % 2), *[headline] * (i == 3), "short"]
        text = [own[0], *[notice] * (i % 5 == 0), *own[1:]]
        html.append(f"<nav>{headline}</nav><article>{''.join(f'<p>{x}</p>' for x in text)}</article><footer>{notice} <i>{i}</i></footer>")
        want.append("\n".join(own))
    # A notice within a longer block stays, and so does all text of a site with few pages.
    html.append(f"<article><p>{notice} {prose(20, 50)}</p></article>")
    want.append(f"{notice} {prose(20, 50)}")
    assert html_text.main_texts(html) == want
    few = [html[0], html[5]]
    rows = [(i, f"http://a.example/{i}", h) for i, h in enumerate(html)] + [(None, f"http://b.example/{i}", h) for i, h in enumerate(few)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    for size in (7, 500):
        monkeypatch.setattr(html_text, "GROUP_PAGES", size)
        got = {r.url: r.text for r in html_text.extract_text(pages).collect()}
        assert [got[f"http://a.example/{i}"] for i in range(41)] == want
        assert [got[f"http://b.example/{i}"].count(notice) for i in range(2)] == [1, 1]
