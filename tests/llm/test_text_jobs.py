"""Corpus jobs on small tables made up here, with odd rows, against plain versions of the same rules."""

import itertools
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from scoreboard.llm import (cap_filters, contamination, importance, line_dedup, personal_data, shingle_join, source_mix,
                            toxicity, url_model)
from scoreboard.llm.html_text import extract_text, main_text

WORDS = "alpha beta gamma delta epsilon zeta eta theta iota kappa lambda mu nu xi omicron pi rho sigma tau upsilon".split()


def prose(seed: int, n: int) -> str:
    return " ".join(np.random.default_rng(seed).choice(WORDS, n))


DOCS = "doc_id long, text string, source string, score double"


@pytest.fixture(scope="module")
def docs(spark):
    texts = [prose(1, 60), prose(1, 60), prose(1, 59) + " changed", prose(2, 80), None, "", "one two", "one two",
             prose(3, 30_000), prose(2, 80) + " " + prose(4, 40)]
    rows = [(i, t, [None, "a", "b"][i % 3], 0.5) for i, t in enumerate(texts)] + [(None, prose(5, 20), "a", None), (3, texts[3], "a", 0.5)]
    return spark.createDataFrame(rows, DOCS).repartition(3)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], DOCS)


def test_main_text_leaves_out_what_is_no_article():
    page = """<body class="has-sidebar"><header>Top</header><nav><a href=x>Menu</a></nav><div class="cookie-notice">We use cookies</div>
        <main><h1>Title &amp; more</h1><p>First   line<br>goes on.<p>Second <b>bold</b> line.<section id="comments"><p>Nice!</p></section>
        </main><aside>Side</aside><script>var t = "</p>";</script><form><label>Mail</label></form><footer>End</footer>"""
    assert main_text(page) == "Title & more\nFirst line goes on.\nSecond bold line."
    assert [main_text(x) for x in (None, "", "<nav>x</nav>", "plain")] == ["", "", "", "plain"]


def test_labels_do_not_remove_the_article():
    first, second, aside = prose(21, 40), prose(22, 40), prose(23, 8)
    text = f"<p>{first}</p><p>{second}</p>"
    beside = f'<div class="sidebar"><p>{aside}</p></div>'
    comments = f'<section class="comments"><article class="comment"><p>{aside}</p></article></section>'
    replies = f"<div class=replies><article><p>{aside}</p></article></div>"
    pages = [f'<article class="post comments-open">{text}</article>{beside}',
             f'<main><article class="post comments-open">{text}{comments}{replies}</article></main>',
             f'<div class="layout with-sidebar"><div>{text}</div>{beside}</div>',
             f'<body><div id="post-with-comments">{text}{comments}</div>{beside}</body>',
             f'<div class="comments-open"><article>{text}</article></div><div><p>{prose(24, 30)}</p></div>',
             f'<main><div class="entry share">{text}</div>{comments}</main>',
             f'<main>{text}<div id="comments"><p>{prose(25, 100)}</p></div></main>']
    assert [main_text(page) for page in pages] == [f"{first}\n{second}"] * len(pages)


def test_no_amount_of_comments_or_notices_is_taken_for_the_article():
    first, second, long = prose(26, 25), prose(27, 15), prose(28, 400)
    text = f"<p>{first}</p><p>{second}</p>"
    comments = "".join(f'<div class="comment"><p>{prose(i, 80)}</p></div>' for i in range(5))
    pages = [f'<div>{text}</div><div id="comments">{comments}</div>',
             f'<article>{text}</article><section class="comments">{comments}</section>',
             f'<div>{text}</div><div class="cookie-notice"><p>{long}</p></div>',
             f'<div>{text}</div><div class="comments"><article><p>{long}</p></article></div>',
             f'<div class="sidebar-layout"><div>{text}</div><div class="sidebar"><p>{prose(29, 9)}</p></div></div><div id="comments">{comments}</div>',
             f'<div id="respond"><main>{text}</main></div>']
    assert [main_text(page) for page in pages] == [f"{first}\n{second}"] * len(pages)
    assert main_text(f'<div id="comments">{comments}</div>') == ""


def test_density_finds_the_article_among_plain_parts():
    links = "".join(f"<li><a href=x>{w} page</a> new</li>" for w in WORDS)
    text = "".join(f"<p>{prose(i, 40)}</p>" for i in range(4))
    page = f"<div><ul>{links}</ul></div><div><div><h1>Title</h1>{text}</div></div><div><ul>{links}</ul></div>"
    assert main_text(page) == "\n".join(["Title", *(prose(i, 40) for i in range(4))])


def test_extracting_replaces_the_page(spark):
    pages = spark.createDataFrame([(1, "<p>x</p>", "old"), (2, None, None)], "page_id long, html string, text string")
    assert sorted(map(tuple, extract_text(pages).collect())) == [(1, "x"), (2, "")]


def test_contamination_equals_a_search_for_every_window(spark, docs, nothing):
    items = [(1, prose(2, 80)), (2, "One TWO"), (3, None), (4, ""), (None, prose(4, 15))]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    windows: dict = {}
    for item, text in items:
        words = (text or "").lower().split()
        size = min(13, len(words))
        for at in range(len(words) - size + 1 if size else 0):
            windows.setdefault(tuple(words[at:at + size]), set()).add(item)
    for block in (10, 1000):
        for row in contamination.find_benchmark_text(docs, benchmark, block_words=block).collect():
            words, hit, found = (row.text or "").split(), set(), set()
            for (window, ids), at in itertools.product(windows.items(), range(len(words))):
                if tuple(words[at:at + len(window)]) == window:
                    hit |= set(range(at, at + len(window)))
                    found |= ids
            spans = [i for a, b in zip(row.spans[0::2], row.spans[1::2]) for i in range(a, b)]
            assert (row.n_words, spans, row.item_ids) == (len(words), sorted(hit), sorted(str(i) for i in found if i is not None))
    clean = contamination.remove_benchmark_text(docs, benchmark)
    assert clean.columns == docs.columns
    assert {r.doc_id for r in clean.collect()} == {0, 1, 2, 4, 5, 8, None}
    assert contamination.find_benchmark_text(nothing, benchmark).count() == 0
    assert contamination.find_benchmark_text(docs, benchmark.limit(0)).filter("size(spans) > 0").count() == 0


def test_repeated_lines_go(spark, nothing):
    line = prose(7, 12)
    texts = [f"{line}\nshort one", f"short one\n{line}", line.replace(" ", " new ", 1) + "\nkept", line.rsplit(" ", 1)[0] + " other", None, ""]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    out = {r.doc_id: (r.text, r.lines_cut) for r in line_dedup.remove_repeated_lines(docs).collect()}
    assert out == {0: (texts[0], 0), 1: ("short one", 1), 2: ("kept", 1), 3: ("", 1), 4: (None, 0), 5: ("", 0)}
    assert line_dedup.remove_repeated_lines(nothing).count() == 0


def test_nothing_is_left_of_a_copied_document(spark):
    a, b, c, new = (prose(seed, 12) for seed in (11, 12, 13, 14))
    page = f"Heading\n\n{a}\nPart two\nby me\n{b}\n\n{c}\nThe end\n"
    texts = [page, page, page.replace(a, a + " more"), f"Heading\n{a}\n\n{new}\nThe end", f"{a}\nonly here\nThe end", "Heading\nby me", f"\t\n{a}"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    out = {r.doc_id: (r.text, r.lines_cut) for r in line_dedup.remove_repeated_lines(docs, short_lines=True).collect()}
    assert out == {0: (page, 0), 1: ("", 10), 2: ("", 10), 3: (f"\n{new}\nThe end", 2), 4: ("only here\nThe end", 1),
                   5: (texts[5], 0), 6: ("\t", 1)}
    assert {r.doc_id for r in corpus_pipeline.remove_repeated_lines(spark, docs, "").collect()} == {0, 3, 4, 5}


def test_similar_documents_equal_all_pairs(docs, nothing):
    rows = docs.select("doc_id", "text").collect()
    sets = [{tuple(w[i:i + 3]) for i in range(max(1, len(w) - 2))} if (w := (r.text or "").split()) else set() for r in rows]
    group = list(range(len(rows)))
    for i, j in itertools.combinations(range(len(rows)), 2):
        if sets[i] and 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j]):
            group = [group[i] if g == group[j] else g for g in group]
    names = [min((r.doc_id for r, g in zip(rows, group) if g == own and r.doc_id is not None), default=None) for own in group]
    got = shingle_join.group_similar(docs, 3, 80).select("doc_id", "n_shingles", "component_id").collect()
    key = lambda x: tuple((v is None, v) for v in x)
    assert sorted(map(tuple, got), key=key) == sorted(((r.doc_id, len(s), n) for r, s, n in zip(rows, sets, names)), key=key)
    assert shingle_join.group_similar(nothing, 3, 80).count() == 0


def test_vectors_link_as_by_all_cosines(spark):
    rng = np.random.default_rng(1)
    base = rng.standard_normal((40, 16))
    vectors = np.concatenate([base, base + 0.1 * rng.standard_normal((40, 16)), base[:5]]).astype(np.float32)
    rows = [(i, v.tolist(), i % 2 if i < 80 else None) for i, v in enumerate(vectors)]
    odd = [None, [], [0.0] * 16, [float("nan")] * 16, [None] * 16]
    rows += [(100 + i, v, 0) for i, v in enumerate(odd)] + [(200, rows[0][1], 0), (201, rows[0][1], 0)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")
    sound = [(i, np.array(v, np.float64), n) for i, v, n in rows if n is not None and not 100 <= i < 200]
    links = {i: [j for j, y, m in sound if j != i and m == n and x @ y >= 0.93 * np.linalg.norm(x) * np.linalg.norm(y)] for i, x, n in sound}
    got = {r.vec_id: r for r in cap_filters.link_vectors(table).collect()}
    assert {i: r.n_links for i, r in got.items()} == {i: len(links.get(i, [])) for i, *_ in rows}
    assert got[201].component_id == got[0].component_id == 0 and not got[201].kept and got[100].kept
    assert cap_filters.link_vectors(table.limit(0)).count() == 0


def test_vectors_of_each_length_link(spark):
    vectors = [[1.0, 2.0, 3.0]] * 2 + [[1.0, 2.0, 3.1], [1.0, 2.0, 3.0, 0.0], [1.0, 2.0, 3.1, 0.0], [5.0], [1.0, 0.0], [0.0, 1.0]]
    table = spark.createDataFrame([(i, v, 0) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>, label int")
    got = {r.vec_id: (r.n_links, r.component_id) for r in cap_filters.link_vectors(table).collect()}
    assert got == {0: (2, 0), 1: (2, 0), 2: (2, 0), 3: (1, 3), 4: (1, 3), 5: (0, 5), 6: (0, 6), 7: (0, 7)}


@pytest.mark.parametrize("size, vectors", [(64, 3_000), (64, 1_000_000), (64, 5_000_000), (3, 1_000_000), (16, 1_000_000), (384, 1_000_000)])
def test_near_vectors_share_filters_in_tables_of_any_size(size, vectors):
    rng = np.random.default_rng(2)
    a, b = (x / np.linalg.norm(x, axis=1, keepdims=True) for x in rng.standard_normal((2, 1_000, size)))
    b -= (a * b).sum(axis=1, keepdims=True) * a
    b = 0.93 * a + np.sqrt(1 - 0.93 ** 2) * b / np.linalg.norm(b, axis=1, keepdims=True)
    filters = cap_filters.Filters(size, vectors)
    shared = [len(np.intersect1d(x, y)) for x, y in zip(filters.passed(a), filters.passed(b))]
    assert min(shared) > 0 and np.mean(shared) == pytest.approx(cap_filters.SHARED, rel=0.1)


def test_personal_data_in_standard_forms_and_by_context(spark):
    # All addresses and numbers are made up for the test.
    known = [(i, f"please ring +1 (555) 010-{1000 + i} today {w}") for i, w in enumerate(WORDS[:12])]
    texts = [(100, "please ring 555-0199-77 today"), (101, "é a@b.org 1.2.3.256 10.0.0.1, 4111 1111 1111 1111"), (102, None), (103, "")]
    found = {r.doc_id: [(s.kind, s.start, s.end) for s in r.spans]
             for r in personal_data.find_personal_data(spark.createDataFrame(known + texts, "doc_id long, text string")).collect()}
    assert found[0] == [("phone", 12, 29)]
    assert found[100] == [("phone", 12, 23)]
    assert found[101] == [("email", 2, 9), ("ip", 20, 28), ("card", 30, 49)] and found[102] == found[103] == []


def test_found_identifiers_bring_in_new_patterns(spark):
    # All numbers and addresses are made up for the test.
    texts = [f"ring +1 (555) 010-{1000 + i} today" for i in range(8)]
    texts += [f"ring 555-01-{100 + i} today" for i in range(9)] + [f"Fax 555-01-{100 + i} only" for i in range(9)]
    texts += ["fax 555-0177-99 only", "room 555-0177-98 only", "fax 12 only"] + [f"build 2025-01-{100 + i} done" for i in range(9)]
    texts += [f"mail ann{i}@b.example soon" for i in range(6)] + ["mail Ann (at) b [dot] example soon", "look at it dot it ends"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {texts[r.doc_id]: [(s.kind, s.value) for s in r.spans] for r in personal_data.find_personal_data(docs).collect()}
    # No standard number stands beside "fax"; only those found beside "ring" lead to it.
    assert found["fax 555-0177-99 only"] == [("phone", "555-0177-99")]
    assert found["mail Ann (at) b [dot] example soon"] == [("email", "Ann (at) b [dot] example")]
    assert all(not found[t] for t in texts if t.startswith(("build", "look", "fax 12")))


def test_mix_meets_its_targets(docs, nothing):
    rows = source_mix.plan_mix(docs, weights=(1, 1, 1)).collect()
    assert len(rows) == docs.count() and all(0 <= r.copies <= 3 for r in rows)
    assert sum({r.source: r.target for r in rows}.values()) == pytest.approx(sum(r.size for r in rows))
    assert all(r.target <= 3 * r.source_size for r in rows)
    assert sorted(map(str, source_mix.plan_mix(docs, weights=(1, 1, 1)).collect())) == sorted(map(str, rows))
    assert source_mix.plan_mix(nothing).count() == source_mix.mix_sources(nothing).count() == 0


def test_resampling_drops_what_good_documents_never_hold(spark, docs):
    texts = [(i, prose(i, 50)) for i in range(80)] + [(i, "buy!! now!! " * 25) for i in range(80, 100)] + [(100, None), (101, "")]
    labels = spark.createDataFrame([(i, int(i < 80)) for i in range(0, 100, 2)], "doc_id long, quality int")
    kept = {r.doc_id for r in importance.resample(spark.createDataFrame(texts, "doc_id long, text string"), labels).collect()}
    assert kept >= set(range(80)) and len(kept & set(range(80, 100))) < 20
    assert importance.resample(docs, labels.limit(0)).count() == docs.count()


def test_urls_follow_rules_and_then_the_model(spark):
    urls = [f"https://{w}.example.{t}/{p}/{i}" for t, p in (("com", "fr"), ("com", "de"), ("net", "fr"), ("net", "de")) for i, w in enumerate(WORDS * 10)]
    odd = [None, "", "no scheme", "http://EXAMPLE.org/en/12?x", "http://a.org", "http://notexample.org/es/1"]
    pages = spark.createDataFrame(list(enumerate(urls + odd)), "page_id long, url string")
    got = {r.page_id: r for r in url_model.judge(pages).collect()}
    verdicts = [got[i].verdict for i in range(len(urls))]
    assert verdicts[:400] == ["allow"] * 200 + ["block"] * 200
    assert verdicts[400:600].count("allow") >= 180 and verdicts[600:].count("block") >= 180
    assert [(got[i].host, got[i].path, got[i].rule) for i in range(len(urls), len(got))] == [
        ("", "", None), ("", "", None), ("", "", None), ("example.org", "/en/12", "example.org/en/1"), ("a.org", "", None), ("notexample.org", "/es/1", "org/")]


def test_toxicity_on_held_out_rows(spark):
    rng = np.random.default_rng(3)
    # "grunk" and "blarf" stand in for insults.
    rows = [(i, prose(i, 40) + (" " + rng.choice(["grunk", "blarf"]) + " " + prose(i + 999, 5) if i % 3 == 0 else "")) for i in range(300)]
    docs = spark.createDataFrame(rows + [(300, None), (301, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 3 == 0)) for i in range(300)], "doc_id long, toxic int")
    scored = toxicity.with_toxicity(docs, toxicity.train(docs, labels)).withColumn("held_out", toxicity.held_out()).collect()
    unseen = [r for r in scored if r.held_out and r.doc_id < 300]
    assert np.mean([(r.score >= 0.5) == (r.doc_id % 3 == 0) for r in unseen]) > 0.9
    assert all(0 <= r.score <= 1 for r in scored)
    assert {r.score for r in scored if r.doc_id >= 300} == {0}
    assert 0 <= toxicity.Scorer(["grunk"], [1]).score([b"grunk"])[0] <= 1


def test_network_gradient_equals_differences():
    rng = np.random.default_rng(4)
    network = toxicity.Network(units=3)
    network.p = {k: v.astype(np.float64) for k, v in network.p.items()}
    x, inside, toxic = rng.standard_normal((5, 4, 3)), np.arange(5)[:, None] < np.array([5, 3, 1, 4]), np.array([1, 0, 1, 0])

    def loss() -> float:
        p = toxicity._sigmoid(network.score(x, inside))
        return float(-np.mean(toxic * np.log(p) + (1 - toxic) * np.log(1 - p)))

    for name, gradient in network.gradient(x, inside, toxic).items():
        at = (0,) * network.p[name].ndim
        before = network.p[name][at]
        network.p[name][at] = before + 1e-3
        up = loss()
        network.p[name][at] = before - 1e-3
        assert gradient[at] == pytest.approx((up - loss()) / 2e-3, abs=1e-4), name
        network.p[name][at] = before
