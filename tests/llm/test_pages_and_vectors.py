"""Pages, URLs and vectors. All pages, addresses and vectors are made up."""

import math
import random
import time

import pytest

from lotline.llm import jobs, nearest, pages, urls
from lotline.llm.tables import ship_package

LONG = "The river runs to the sea and the people of the town walk along it in the evening, when it is quiet and the air is mild."


def test_article_keeps_all_its_blocks():
    page = f"""<!DOCTYPE html><html><head><title>T</title><style>p{{}}</style><script>var t="</p>";</script></head><body>
    <nav><ul><li><a href="/a">Menu</a></li></ul></nav><div class="ad">Buy   the best of the best</div><!-- <p>no</p> -->
    <article><header><h1>A &amp; B</h1></header><p><b>First  &lt;b&gt;<br><p>{LONG}</p><p>Short.</p>
    <aside>also read</aside><form><p>mail</p></form><p>x <span class="ad-slot">spam</span> y</p>
    <section id="comments"><article><p>{LONG} nice</p></article></section></article><footer>&copy; the end</footer></body>"""
    assert pages.main_text(page) == f"A & B\nFirst <b>\n{LONG}\nShort.\nx y"


def test_blocks_without_an_article_go_by_their_words():
    page = f"""<body class="has-sidebar"><div id="top-nav"><p>{LONG}</p></div><p><a href=/x>Home page of this site</a></p>
    <h2>Title</h2><p>{LONG}</p><p>Yes.</p><p>{LONG}</p><div><a href="/1">one</a> <a href="/2">two</a></div>
    <p>Quarz Qwertz 11 22 33 Quarz Qwertz 11 22 33 Quarz Qwertz 11 22 33 Quarz Qwertz 11 22 33</p><div class=footer>bye"""
    assert pages.main_text(page) == f"Title\n{LONG}\nYes.\n{LONG}"


def test_body_beside_article_cards_is_kept():
    card = '<article><h3><a href="/n">Another story of the town</a></h3><p>Read on.</p></article>'
    assert pages.main_text(f"<body><div><h2>Title</h2><p>{LONG}</p><p>{LONG}</p></div>{card}{card}</body>") == f"Title\n{LONG}\n{LONG}"


def test_link_lists_in_main_are_dropped():
    page = f'<main><h1><a href="/">Title</a></h1><p>{LONG}</p><p>Short.</p><ul><li><a href="/1">One</a></li><li><a href="/2">Two</a></li></ul></main><p>Tagline'
    assert pages.main_text(page) == f"Title\n{LONG}\nShort."


@pytest.mark.parametrize("lang", ["", ' lang="ru"'])
def test_languages_without_stop_words_go_by_length_and_links(lang):
    text = "Река течёт к морю, и жители города гуляют вдоль неё по вечерам, когда тихо и воздух мягок."
    page = f'<html{lang}><body><h2>Река</h2><p>{text}</p><p>Да.</p><p>{text}</p><p><a href="/x">{text}</a></p></body></html>'
    assert pages.main_text(page) == f"Река\n{text}\nДа.\n{text}"


def test_code_between_prose_is_kept():
    code = "for k in range(10): total[k] += values[k] * weights[k]; print(total[k], values[k])"
    assert pages.main_text(f"<p>{LONG}</p><pre>{code}</pre><p>{LONG}</p>") == f"{LONG}\n{code}\n{LONG}"


@pytest.mark.parametrize("page, text", [
    (f'<body><form id="aspnet"><nav>Menu</nav><article><h1>Title</h1><p>{LONG}</p><form><p>mail</p></form></article></form>', f"Title\n{LONG}"),
    (f"<body><form><div><h2>Title</h2><p>{LONG}</p></div></form></body>", f"Title\n{LONG}"),
    ("<body><form><p>Your name</p><input></form></body>", ""),
    (f'<article><div class="post-header"><h1>Title</h1></div><p>{LONG}</p></article>', f"Title\n{LONG}"),
    (f'<div class="page-header">The Site</div><div><p>{LONG}</p></div>', LONG),
    (f'<article><section id="related-work"><p>{LONG}</p></section><p class="share-price">Up 3 %.</p></article>', f"{LONG}\nUp 3 %."),
    (f'<article><p>{LONG}</p><div class="related-posts"><p>{LONG}</p></div><div class="share">Send</div></article>', LONG),
    (f'<article><p>{LONG}</p><p>See <a href="/r">the full report of the town</a>.</p><p><a href="/n">Next story.</a></p></article>',
     f"{LONG}\nSee the full report of the town."),
])
def test_text_is_kept_whatever_holds_it(page, text):
    assert pages.main_text(page) == text


def test_deep_nesting_takes_linear_time():
    begun = time.process_time()
    assert pages.main_text("<div><p>a</p>" * 50_000 + "</b></i>" * 50_000 + f"<p>{LONG}").endswith(LONG)
    assert time.process_time() - begun < 20


@pytest.mark.parametrize("page, text", [("", ""), ("plain text", "plain text"), ("<p>a < b</p>", "a < b"), ("<p>cut<a hre", "cut"),
                                        ("<main><p>one</div></p><p>two</main>", "one\ntwo"), ("<article></article>", "")])
def test_odd_pages(page, text):
    assert pages.main_text(page) == text


def plain_verdict(url, rules):
    host, path = "", ""
    if url and "://" in url:
        rest = url.split("://", 1)[1]
        cut = min([rest.find(c) for c in "/?#" if c in rest] or [len(rest)])
        host, path = rest[:cut].lower(), rest[cut:]
        path = path[:min([path.find(c) for c in "?#" if c in path] or [len(path)])]
    fits = [r for r in rules if (host == r[0] or host.endswith("." + r[0])) and path.startswith(r[1])]
    best = max(fits, key=lambda r: (len(r[0] + r[1]), len(r[0]), r[2]), default=None)
    return host, path, best and best[0] + best[1], best[2] if best else "allow"


def test_url_rules_equal_a_plain_scan(spark):
    rules = [*jobs.URL_RULES, ("b.org", "/x/y", "block"), ("org", "", "block"), ("b.org", "/x/y", "allow"), ("a.b.org", "/", "allow")]
    addresses = [None, "", "no scheme", "://", "http://", "http://com", "http://com/", "HTTP://WWW.Example.COM/en/1?x=/#", "http://example.com/en",
                 "http://notexample.com/en/", "https://a.net/es/1#/fr/", "https://net/fr/", "http://b.org/x/yz", "http://a.b.org/x/yz",
                 "http://a..org//", "ftp://x://y.com/z", "http://b.org?u=http://com/", "http://b.org/x/y", "http://com/\nx/"] * 2
    d = spark.createDataFrame([(k, u, "z") for k, u in enumerate(addresses)], "page_id long, url string, rule string")
    got = urls.judge(d, spark.createDataFrame(rules + rules[:1], "host string, path string, verdict string")).collect()
    assert len(got) == len(addresses)
    for r in got:
        assert (r.host, r.path, r.rule, r.verdict) == plain_verdict(r.url, rules), r.url


def test_top_k_equals_brute_force(spark, monkeypatch):
    ship_package(spark)
    monkeypatch.setattr(nearest, "SHARD", 200)
    monkeypatch.setattr(nearest, "BLOCK", 5)
    rng = random.Random(4)
    rows = [(k, [rng.gauss(0, 0.3) for _ in range(6)]) for k in range(900)]
    rows[50] = (50, rows[49][1])
    rows[100:104] = [(100, None), (101, [1.0, None, 0.0, 0.0, 0.0, 0.0]), (102, [math.nan] * 6), (103, [math.inf] * 6)]
    rows += [(None, [1.0] * 6), (950, [0.5, 0.5]), (951, [0.5, 1.0]), (1000, []), rows[0]]
    rows[200:220] = [(k, [0.1] * 6) for k in range(200, 220)]  # ties
    got = nearest.top_k(spark.createDataFrame(rows, "vec_id long, embedding array<float>")).collect()
    import numpy as np
    good = {k: [math.floor(256 * float(np.float32(x))) for x in v] for k, v in rows
            if k is not None and v and all(x is not None and math.isfinite(x) for x in v)}
    want = set()
    for q in good:
        if q % 50 == 0:
            best = sorted((-sum(a * b for a, b in zip(good[q], v)), k) for k, v in good.items() if k != q and len(v) == len(good[q]))[:5]
            want |= {(q, n + 1, k, -s) for n, (s, k) in enumerate(best)}
    assert {tuple(r) for r in got} == want and len(got) == len(want)


@pytest.mark.parametrize("job, table", [("url_filters", "pages"), ("html_extraction", "pages"), ("nearest_vectors", "embeddings")])
def test_jobs_take_odd_and_empty_tables(spark, odd_dir, tmp_path, job, table):
    n = jobs.table(spark, odd_dir, table).count()
    assert getattr(jobs, job)(spark, odd_dir).count() == n if table == "pages" else getattr(jobs, job)(spark, odd_dir).count() > 0
    jobs.table(spark, odd_dir, table).limit(0).write.parquet(f"{tmp_path}/{table}.parquet")
    assert getattr(jobs, job)(spark, str(tmp_path)).count() == 0
