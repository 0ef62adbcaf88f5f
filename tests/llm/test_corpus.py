"""Corpus operators against brute force, on small rows made up here."""

from __future__ import annotations

import hashlib
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from kestrel.llm import fingerprints, html_text, neighbours, packing
from kestrel.llm.language_id import identify_languages
from kestrel.llm.mixing import mixing_rates
from kestrel.llm.near_dedup import near_duplicate_classes
from kestrel.llm.quality import score_quality
from kestrel.llm.suffix_dedup import merge_runs, remove_repeats
from kestrel.llm.url_rules import apply_url_rules

DOCS = "doc_id long, text string, lang string, key long, component string"


def words(rng, n, stock=400):
    return [f"w{rng.randrange(stock)}" for _ in range(n)]


@pytest.fixture(scope="module")
def texts():
    """Made-up texts: copies, near copies, shared passages and odd rows."""
    rng = random.Random(4)
    base = words(rng, 120)
    out = {i: " ".join(words(rng, rng.randrange(3, 150))) for i in range(40)}
    out |= {40 + i: " ".join(base) for i in range(6)}
    for i in range(12):
        near = list(base)
        for _ in range(i):
            near[rng.randrange(120)] = "new"
        out[50 + i] = " ".join(near)
    passage = "é" + " ".join(words(rng, 20))
    out |= {70 + i: f"{words(rng, 30)} {passage} {words(rng, 5 * i)}" for i in range(5)}
    out |= {80: None, 81: "", 82: " \t\n", 83: "One", 84: "one", 85: "x" * 300, 86: "x" * 70, 87: "a\x00b " * 40, 88: " ".join(words(rng, 9000))}
    return out


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, None, 7, "c") for i, t in texts.items()]
    return spark.createDataFrame(rows, DOCS).repartition(5)


def test_near_duplicates_equal_brute_force(docs, texts):
    sets = {}
    for i, t in texts.items():
        w = re.findall(r"[^\x20\x09-\x0D]+", (t or "").lower())
        sets[i] = set(zip(w, w[1:])) if len(w) > 1 else set(w)
    group = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if a != b and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
    got = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_duplicate_classes(docs, words=2).collect()}
    assert got == {i: (len(sets[i]), group[i], group[i] == i) for i in sets}


def test_repeats_equal_brute_force(docs, texts):
    seen, want = {}, {}
    for i in sorted(texts):
        t = (texts[i] or "").encode()
        gone = np.zeros(len(t), bool)
        for p in range(len(t) - 49):
            if seen.setdefault(t[p:p + 50], i) < i:
                gone[p:p + 50] = True
        want[i] = (len(t), int(gone.sum()), bytes(np.frombuffer(t, np.uint8)[~gone]))
    got = {r.doc_id: (r.n_bytes, r.n_removed, bytes(r.kept)) for r in remove_repeats(docs).collect()}
    assert got == want
    for r in remove_repeats(docs, whole_characters=True).collect():
        bytes(r.kept).decode()


def test_repeats_in_other_batches_with_negative_and_missing_ids(spark):
    # made-up texts, two rows a batch, so that most repeats lie in several batches
    rng = random.Random(12)
    shared = [" ".join(words(rng, 20, 9000)) for _ in range(6)]
    own = [" ".join(words(rng, 30, 9000)) for _ in range(24)]
    rows = [(i * (-1) ** i * 10**17 if i < 16 else None, f"{own[i]} {shared[i % 6]} {own[i][::-1]}") for i in range(24)]
    # these two have no doc_id: a passage of one must not be cut at the same place of the other
    rows += [(None, shared[0] + own[1][::-1] * 2), (None, " ".join(words(rng, 90, 9000)))]
    seen, want = {}, {}
    for i, text in sorted(rows, key=lambda r: (r[0] is None, r[0] or 0)):
        t, rank = text.encode(), (i is None, i or 0)
        gone = np.zeros(len(t), bool)
        for p in range(len(t) - 49):
            if seen.setdefault(t[p:p + 50], rank) < rank:
                gone[p:p + 50] = True
        want.setdefault(i, []).append(bytes(np.frombuffer(t, np.uint8)[~gone]))
    before = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "2")
    try:
        got = {}
        for r in remove_repeats(spark.createDataFrame(rows, "doc_id long, text string").repartition(3)).collect():
            got.setdefault(r.doc_id, []).append(bytes(r.kept))
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", before)
    assert {i: sorted(t) for i, t in got.items()} == {i: sorted(t) for i, t in want.items()}


def test_merge_runs_sorts_and_reports_common_prefixes():
    rng = random.Random(1)
    runs = [sorted("".join(rng.choices("ab", k=rng.randrange(0, 12))).encode() for _ in range(rng.randrange(1, 40))) for _ in range(5)]

    def common(a, b):
        return next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))
    order, shared = merge_runs([(r, [0] + [common(a, b) for a, b in zip(r, r[1:])]) for r in runs])
    merged = [runs[r][i] for r, i in order]
    assert merged == sorted(x for r in runs for x in r)
    assert shared[1:] == [common(a, b) for a, b in zip(merged, merged[1:])]


def test_fingerprints_find_the_differing_paragraphs(spark):
    # made-up paragraphs; the last document is followed by the first
    rng = random.Random(2)
    texts = {i: "\n".join(" ".join(words(rng, 20)) for _ in range(n)) for i, n in ((1, 30), (3, 1), (9, 200))} | {10: None, 12: "", 14: "ab"}
    got = {r.doc_id: r for r in fingerprints.compare_with_edits(spark.createDataFrame(list(texts.items()), "doc_id long, text string")).collect()}
    order = sorted(texts)

    def parts(t):
        return set(re.findall(fingerprints.PIECE, t))
    for i, following in zip(order, order[1:] + order[:1]):
        t, n = texts[i] or "", texts[following] or ""
        cut = len(t) // 4
        edited = t[:len(t) - cut] + n[:cut]
        assert got[i].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        for near, other in ((got[i].near_edited, edited), (got[i].near_next, n)):
            both = parts(t) | parts(other)
            assert near == pytest.approx(len(parts(t) & parts(other)) / len(both) if both else 1)


def test_a_word_put_into_one_long_paragraph_changes_little(spark):
    # made-up texts of one paragraph: with sentences, without any, and a short one
    rng = random.Random(3)
    plain = " ".join(words(rng, 2000))
    sentences = ". ".join(" ".join(words(rng, 12)) for _ in range(150))
    rows = [(1, plain), (2, "new " + plain), (3, sentences), (4, "new " + sentences), (5, "One two three. Four five six. Seven eight nine. Ten.")]
    got = {r.doc_id: r for r in fingerprints.compare_with_edits(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got[1].near_next > 0.8 and got[3].near_next > 0.9 and got[5].near_edited > 0.3


def test_pieces_are_the_same_with_the_faster_pattern(spark):
    # made-up texts; some have the wide punctuation that needs the full pattern
    rng = random.Random(5)
    texts = ["".join(rng.choice("ab kp.,!?;\n" + wide) for _ in range(600)) for wide in ("", "é", "语", "。", "，", "！？、") for _ in range(5)]
    for t in texts:
        plain = not set(t) & set(fingerprints.WIDE)
        assert not plain or re.findall(fingerprints.NARROW_PIECE, t) == re.findall(fingerprints.PIECE, t)
    got = spark.createDataFrame(list(enumerate(texts)), "i long, text string").select("i", F.size(fingerprints.digests(F.col("text")))).collect()
    assert dict(got) == {i: len(set(re.findall(fingerprints.PIECE, t))) for i, t in enumerate(texts)}


def test_url_rules(spark):
    rules = spark.createDataFrame([("allow", "com", "/"), ("block", "ex.com", "/en/"), ("allow", "www.ex.com", "/en/")], "verdict string, host string, path string")
    urls = {"http://ex.com/en/1": ("ex.com/en/", "block"), "http://a.WWW.ex.com/en/?q": ("www.ex.com/en/", "allow"), "http://myex.com/en/": ("com/", "allow"),
            "http://ex.com": (None, "allow"), "http://ex.com/EN/": ("com/", "allow"), "ex.com/en/": (None, "allow"), None: (None, "allow"), "": (None, "allow")}
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    got = {r.page_id: (r.rule, r.verdict) for r in apply_url_rules(pages, rules).collect()}
    assert got == dict(enumerate(urls.values()))
    assert apply_url_rules(pages.limit(0), rules).count() == 0


def test_main_text_of_a_rich_page(spark):
    # a made-up page with everything that is not the article
    page = ("<html><head><title>T</title><script>if (a<b) x('</p>')</script></head><body class='has-sidebar'><header><h2>Site</h2></header><nav><ul><li>Menu</li></ul></nav>"
            "<div class='cookie-notice'>We use cookies</div><div class='post-17'><h1>Head &amp; line</h1><p>First <b>bo</b>ld\n text.<p>Second &lt;one&gt;.</p>"
            "<div class=ad>Buy</div><form>Mail</form><p>Third.</p></div><aside>Side</aside><div id='comments'><p>Reader words that run on and on and on.</p></div>"
            "<footer>Foot</footer></body></html>")
    rows = [(1, "http://a/1", page), (2, "http://a/2", None), (3, None, ""), (4, "http://a/3", "plain words")]
    from kestrel.llm.html_text import extract_main_text
    got = {r.page_id: r.text for r in extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got == {1: "Head & line First bold text. Second <one>. Third.", 2: "", 3: "", 4: "plain words"}
    assert html_text.main_text("<p>a<!-- b -->c", None) == "ac"


@pytest.mark.parametrize("page, text", [
    ("<article>One<script>for(i=0;i<n;i++){f()}</script> two</article>", "One two"),
    ("<article>One<script>document.write(\"<script src='x'><\\/script>\")</script> two</article>", "One two"),
    ("<article><p class='ad'>Buy<p>One<p>two</article>", "One two"),
    ("<article><ul><li class='ad'>Buy<li>One</ul><p>two</article>", "One two"),
    ("<body><div><nav>Menu</div><div>One two</div>", "One two"),
    ("<article>One <svg/>two<p><svg><text>Chart</svg></article>", "One two"),
    ("<article>One <a href='x''>two</a></article>", "One two"),
    ("<article>See <a>this page</a>, or (<a>that</a>).<p>o<a>n</a>e<a> two</a>three</article>", "See this page, or (that). one twothree"),
    ("<article>One<script>x</script>two<a>\n</a>three<br>four<a>&nbsp;five</a></article>", "Onetwo three four five"),
])
def test_left_out_parts_end(page, text):
    # made-up pages
    assert html_text.main_text(page, None) == text


@pytest.mark.parametrize("page, text", [
    ("<body><div class='content has-sidebar'><article>One two</article></div>", "One two"),
    ("<article>One<section id='social-history'>two</section><h2 id='related'>three</h2> <span class='share'>four</span></article>", "One two three four"),
    ("<body><form class='modal'><div>One two three</div></form><footer>Foot</footer>", "One two three"),
    ("<body><form><article>One two</article></form><footer>A foot longer than the article</footer>", "One two"),
    ("<article>One<div class='related-posts'>Other</div><div class='ad-slot'>Buy</div> two</article>", "One two"),
    ("<body><article>One two</article><div id='comments'><article class='comment-body'>Longer than the article</article></div>", "One two"),
    ("<body><div><p>One two</p></div><div id='comments'><article>Longer than the article</article></div>", "One two"),
])
def test_only_whole_names_mark_parts_around_the_article(page, text):
    # made-up pages
    assert html_text.main_text(page, None) == text


def test_title_and_lead_beside_a_long_part_are_kept(spark):
    # made-up pages of one host; most have nothing beside the long part
    long = "<div class='more'>" + "long part " * 20 + "</div>"
    full = f"<body><nav>Menu</nav><div class='page'><h1>Title</h1><p>lead</p>{long}<div class='end'>The end</div></div></body>"
    bare = f"<body><div class='page'>{long}</div></body>"
    assert html_text.main_text(full, None) == "Title lead " + "long part " * 20 + "The end"
    pages = spark.createDataFrame([(i, f"http://a/{i}", bare if i else full) for i in range(5)], "page_id long, url string, html string")
    got = {r.page_id: r.text for r in html_text.extract_main_text(pages).collect()}
    assert got == {i: ("long part " * 20).strip() if i else html_text.main_text(full, None) for i in range(5)}


def test_neighbours_recall(spark):
    rng = np.random.default_rng(3)
    vectors = rng.normal(size=(600, 16)).astype(np.float32)
    vectors[5] = vectors[6]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(900, None), (901, [0.0] * 16), (902, [float("nan")] * 16), (903, [1.0])]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    got = neighbours.nearest_neighbours(df, df.where("vec_id % 20 = 0"), 5).toPandas()
    unit = vectors.astype(float) / np.linalg.norm(vectors.astype(float), axis=1)[:, None]
    hits = 0
    for q, found in got.groupby("query_id"):
        near = unit @ unit[q]
        near[q] = -9
        hits += len(set(np.argsort(-near)[:5]) & set(found.vec_id))
        assert sorted(found["rank"]) == [1, 2, 3, 4, 5]
    assert hits / len(got) >= 0.9


def test_packing_places_every_token_once(spark, docs, texts):
    got = packing.pack_sequences(docs, capacities=(64, 256, 1024)).toPandas()
    for i, t in texts.items():
        mine = got[got.doc_id == i].sort_values("start")
        assert mine.n_tokens.sum() == len(re.findall(r"\S+", t or "", re.ASCII))
        assert list(mine.start) == list(np.cumsum(mine.n_tokens) - mine.n_tokens)
    for _, s in got.groupby("sequence_id"):
        s = s.sort_values("offset")
        assert list(s.offset) == list(np.cumsum(s.n_tokens) - s.n_tokens)
        assert s.sequence_length.iloc[0] == min(c for c in (64, 256, 1024) if c >= s.n_tokens.sum())


def test_packing_keeps_large_and_missing_ids_and_opens_several_lengths(spark):
    ids = [2 ** 60 + 1, 2 ** 60 + 3, None]
    rows = [(i, "w " * n) for i in ids for n in (3, 900, 1500, 3000)]
    got = packing.pack_sequences(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((str(r.doc_id), r.n_tokens) for r in got) == sorted((str(i), len(t.split())) for i, t in rows)
    length = {r.sequence_id: r.sequence_length for r in got}
    assert len(set(length.values())) > 1


def test_repeated_and_extreme_vectors_are_found_once(spark):
    rows = [(0, [1.0, 0.0]), (0, [1.0, 0.0]), (1, [1e200, 1e199]), (2, [1e-200, 1e-200]), (3, [0.0, -5.0]), (3, [0.0, -5.0])]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = neighbours.nearest_neighbours(df, df.where("vec_id = 0"), 5).collect()
    assert sorted((r["rank"], r.vec_id, round(r.score, 4)) for r in got) == [(1, 1, 0.995), (2, 2, 0.7071), (3, 3, 0.0)]


def test_models_on_made_up_languages(spark):
    rng = random.Random(6)
    stock = {"aa": "kamo tiru sena".split(), "bb": "strolk gnapf wurt".split()}
    rows = [(i, " ".join(rng.choices(stock[k], k=60)), k) for i in range(200) for k in [("aa", "bb")[i % 2]]] + [(900, None, None), (901, "", "aa"), (902, "12 !", None)]
    df = spark.createDataFrame(rows, "doc_id long, text string, label string")
    train, known = df.where("doc_id % 5 != 0"), {i: k for i, _, k in rows[:200]}
    found = {r.doc_id: r.lang_pred for r in identify_languages(df, train).collect()}
    assert all(found[i] == k for i, k in known.items()) and found[900] == found[901] == found[902] == "und"
    marked = train.selectExpr("doc_id", "text", "cast(label = 'aa' as int) as label")
    good = {r.doc_id: r.predicted for r in score_quality(df, marked).collect()}
    assert all(good[i] == (k == "aa") for i, k in known.items()) and len(good) == 203
    rates = mixing_rates(df, train, {"aa": 0.8, "bb": 0.2}).toPandas()
    tokens = np.stack(rates.domains).T @ (rates.rate * rates.n_tokens)
    assert tokens[0] / tokens.sum() == pytest.approx(0.8, abs=0.01) and (rates.rate >= 0).all()


def test_empty_tables(spark, docs):
    none = docs.limit(0)
    assert near_duplicate_classes(none).count() == remove_repeats(none).count() == packing.pack_sequences(none).count() == 0
    assert fingerprints.compare_with_edits(none).count() == 0
    labelled = none.selectExpr("doc_id", "text", "lang as label")
    assert score_quality(docs, labelled).select("score").distinct().count() == 1
    assert identify_languages(docs, labelled).where("lang_pred != 'und'").count() == 0
