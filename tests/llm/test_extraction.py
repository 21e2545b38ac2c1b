import numpy as np
import pytest

from chainpulse.llm import extraction
from chainpulse.llm.extraction import extract_main_text, pack_blocks, page_blocks, page_runs, shared_words, unpack_blocks
from tests.llm.rows import prose

# A made-up page.
PAGE = """<!DOCTYPE html><html><head><title>T</title><style>p{{}}</style></head><body class="page">
<header><h2>Site</h2></header><nav><ul><li><a href="/">Home</a></li></ul></nav><div class="ad-box">Buy!</div>
<article><h1>Ti&amp;tle</h1><script>var t="</p>";</script><p><b>First&nbsp;part<br>goes
 on<i>!</i><p>Second &lt;b&gt; 3 < 4</p><aside>Also read</aside><form>Name <input></form><div class='comments'><p>Nice!</p></div>{}</article>
<footer>&copy; Us</footer>"""


def pages(spark, rows):
    return spark.createDataFrame([(i, url, html, "x") for i, (url, html) in enumerate(rows)], "page_id long, url string, html string, host string")


def test_marked_article(spark):
    quoted = " ".join(f"w{i}" for i in range(40))
    texts = ["", f"<p>{quoted}</p>", f"<p>{quoted}</p>"]
    rows = [("http://a.example/1", PAGE.format(t)) for t in texts] + [(None, None), ("http://a.example/2", ""), ("", "<p>alone")]
    found = extract_main_text(pages(spark, rows)).orderBy("page_id").collect()
    body = "Ti&tle First part goes on! Second <b> 3 < 4"
    assert [r["text"] for r in found] == [body, f"{body} {quoted}", f"{body} {quoted}", "", "", "alone"]
    assert all(r["n_chars"] == len(r["text"]) for r in found) and found[1]["n_shared_words"] >= 40


def test_unmarked_pages_lose_what_they_share(spark):
    shared = prose(900, 30)
    rows = [(f"https://b.example/{i}", f"<div>{shared}</div><div><p>{prose(i, 60)}</p></div>") for i in range(6)]
    rows.append(("https://c.example/", f"<div>{shared}</div>"))
    found = extract_main_text(pages(spark, rows)).orderBy("page_id").collect()
    assert [r["text"] for r in found] == [" ".join(prose(i, 60).split()) for i in range(6)] + [" ".join(shared.split())]
    assert extract_main_text(pages(spark, rows).limit(0)).count() == 0


def test_odd_markup():
    assert page_blocks("a<b>b</b>c<p>d<!-- x > y --> e<unclosed") == [("abc", 1), ("d e<unclosed", 1)]
    assert page_blocks("<script>never closed <p>x") == []
    assert page_blocks("</p></div>x" + "<div>" * 2000 + "y") == [("x", 1), ("y", 1)]
    assert page_blocks("<p hidden>x</p><p style='display:none'>y</p><main>z</main>") == [("x", 0), ("y", 0), ("z", 2)]


def test_blocks_are_packed_for_the_shuffle():
    blocks = page_blocks(f"<nav>1 menu</nav><article><p>{prose(1, 400)}</p>é 漢</article>")
    packed = pack_blocks(blocks)
    assert unpack_blocks(packed) == blocks and unpack_blocks(pack_blocks([])) == []
    assert len(packed) < sum(len(text.encode()) for text, _ in blocks) * 0.7


def test_shared_words_equal_brute_force():
    rng = np.random.default_rng(3)
    for _ in range(30):
        pages = [[str(x) for x in rng.integers(0, 3, rng.integers(0, 25))] for _ in range(4)]
        runs = [{tuple(p[i : i + 4]) for i in range(len(p) - 3)} for p in pages]
        for number, (page, found) in enumerate(zip(pages, shared_words(pages, 4))):
            expected = np.zeros(len(page), bool)
            for i in range(len(page) - 3):
                if any(tuple(page[i : i + 4]) in runs[other] for other in range(4) if other != number):
                    expected[i : i + 4] = True
            assert found.tolist() == expected.tolist()


@pytest.mark.parametrize("html", [
    '<body class="has-sidebar"><article>{}</article></body>', '<div class="content no-ads"><article>{}</article></div>',
    '<article class="post form-factor">{}</article>', '<div class="sidebar-layout"><article>{}</article></div>',
    '<article><header><h1>{}</h1><p class="share">Share!</p></header></article>', '<body class="with-menu widget"><p>{}',
    '<article>{}</article><div class="comments"><article>Nice!</article></div>', '<main>{}</main><article class="comment">Nice!</article>',
    '<article>{}<section class="comments"><article>Nice!</article></section></article>'])
def test_names_do_not_silence_the_article(spark, html):
    found = extract_main_text(pages(spark, [("http://a.example/1", html.format("The text"))])).collect()
    assert [r["text"] for r in found] == ["The text"]


def test_notices_on_two_pages_of_a_large_host_are_removed(spark, monkeypatch):
    monkeypatch.setattr(extraction, "PAGES_PER_PART", 5)
    notices = [" ".join(prose(900 + i, 20).split()) for i in range(20)]
    own = [" ".join(prose(i, 25).split()) for i in range(40)]
    rows = [(f"http://a.example/{i}", f"<p>{own[i]}</p><p>{notices[i % 20]}</p>") for i in range(40)]
    rows += [("http://a.example/marked", f"<article>{notices[0]}</article>"), ("http://b.example/", f"<p>{notices[0]}</p>")]
    found = extract_main_text(pages(spark, rows)).orderBy("page_id").collect()
    assert [r["text"] for r in found] == [*own, notices[0], notices[0]]


def test_the_size_of_a_host_changes_nothing(spark, monkeypatch):
    notices = [" ".join(prose(900 + i, 20).split()) for i in range(10)]
    rows = [(f"http://a.example/{i}", f"<{tag}><p>{prose(i, 25)}</p><p>{notices[i % 10]}</p></{tag}>")
            for i in range(40) for tag in ("article" if i % 3 else "div",)] + [(None, None), ("http://a.example/", "")]
    docs = pages(spark, rows).union(pages(spark, rows[:1]))
    whole = sorted(map(tuple, extract_main_text(docs).collect()), key=repr)
    assert sum(row[-1] for row in whole) >= 26 * 20
    monkeypatch.setattr(extraction, "PAGES_PER_PART", 3)
    assert sorted(map(tuple, extract_main_text(docs).collect()), key=repr) == whole
    monkeypatch.setattr(extraction, "PARTS_PER_BUCKET", 2)
    assert sorted(map(tuple, extract_main_text(docs).collect()), key=repr) == whole


def test_pages_of_a_large_host_are_parsed_and_moved_once(spark, monkeypatch):
    monkeypatch.setattr(extraction, "PAGES_PER_PART", 3)
    found = extract_main_text(pages(spark, [(f"http://a.example/{i}", f"<p>{prose(i % 8, 25)}</p>") for i in range(12)]))
    assert found.count() == 12 and len(found.collect()) == 12
    plan = found._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    assert plan.count("MapInArrow parse(") == 1 and plan.count("ReusedExchange") == 2


def test_runs_and_anchors_stay_inside_their_page():
    words = [str(i) for i in range(40)]
    first, runs, by = page_runs([words, words[:15], [], words[5:30]])
    assert first.tolist() == [*range(25), *range(55, 65)]
    assert runs[5:15].tolist() == runs[25:].tolist() and by[5:15].tolist() == by[25:].tolist()
    assert len(set(runs.tolist())) == 25 and all(len(x) == 0 for x in page_runs([]) + page_runs([["a"]]))
