"""The text operators against brute force, on small tables with odd rows made up for the tests."""

from __future__ import annotations

import random
import re
import time

import numpy as np
import pytest
from pyspark.sql import functions as F

from pluvio.llm import curve_search, divergence, jaccard_join, mixing, page_text, quality, secret_scan, url_lists

DOCS = "doc_id long, text string, lang string, source string, n_chars long, score string"


def documents(spark, texts, sources=None):
    rows = [(i, t, "en", sources[i] if sources else "a", len(t or ""), "x") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOCS)


def words(rng, n, vocabulary=400):
    return [f"w{rng.randrange(vocabulary)}" for _ in range(n)]


def test_similarity_join_finds_every_link(spark):
    rng = random.Random(1)
    texts = [None, "", " \n", "one two", "one two", "one  two"]
    for _ in range(12):
        base = words(rng, rng.randrange(30, 200))
        for edits in (0, 0, 1, 2, 4, 9):
            copy = list(base)
            for _ in range(edits):
                copy[rng.randrange(len(copy))] = "edit"
            texts.append(" ".join(copy))
    sets = [{tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if (w := (t or "").split()) else set() for t in texts]
    links = [[j for j, b in enumerate(sets) if j != i and a and len(a & b) >= 0.8 * len(a | b)]
             for i, a in enumerate(sets)]
    got = {r.doc_id: r for r in jaccard_join.similar_documents(documents(spark, texts), bucket=5, tile=7).collect()}
    assert [got[i].n_links for i in range(len(texts))] == [len(x) for x in links]
    assert all(got[i].class_id == got[j].class_id for i, x in enumerate(links) for j in x)
    assert [got[i].class_id for i in range(4)] == [0, 1, 2, 3]
    kept = jaccard_join.one_of_each(documents(spark, texts))
    assert kept.count() == len({r.class_id for r in got.values()}) and kept.columns == DOCS.replace(
        " long", "").replace(" string", "").split(", ")


def test_repeated_rows_are_one_document(spark):
    text = " ".join(f"w{i}" for i in range(50))
    docs = documents(spark, [text, text + " more", "something else"])
    twice = docs.union(docs)
    assert {(r.doc_id, r.class_id, r.n_links) for r in jaccard_join.similar_documents(twice).collect()} == {
        (0, 0, 1), (1, 0, 1), (2, 2, 0)}
    assert sorted(r.doc_id for r in jaccard_join.one_of_each(twice).collect()) == [0, 2]


def test_an_id_with_two_texts_counts_once(spark):
    text = [f"w{i}" for i in range(60)]
    docs = documents(spark, [" ".join(text), "quite another text than the first one", " ".join(text[1:])])
    both = docs.union(docs.filter("doc_id = 0").withColumn("text", F.lit("a second text under the same id")))
    got = {r.doc_id: r for r in jaccard_join.similar_documents(both).collect()}
    kept = {r.doc_id: r.text for r in jaccard_join.one_of_each(both).collect()}
    assert jaccard_join.similar_documents(both).count() == 3 and got[0].n_links == got[2].n_links
    assert (2 in kept) == (got[2].n_links == 0) and kept[0] == (" ".join(text) if got[2].n_links else "a second text under the same id")


def test_one_of_each_keeps_no_linked_text(spark):
    # Chains whose ends are unlike, and a large group around one text, cut into many tiles.
    rng = random.Random(12)
    texts, base = [], words(rng, 120, 10**6)
    for _ in range(60):
        texts.append(" ".join("edit" if i == rng.randrange(120) else w for i, w in enumerate(base)))
    for _ in range(3):
        chain = words(rng, 150, 10**6)
        texts += [" ".join(chain[i * 8:i * 8 + 90]) for i in range(7)]
    docs = documents(spark, texts)
    classes = {r.class_id for r in jaccard_join.similar_documents(docs).collect()}
    for tile in (5, 256):
        assert {r.doc_id for r in jaccard_join.one_of_each(docs, tile=tile).collect()} == classes


def test_repeated_rows_stay_within_the_mix(spark):
    docs = documents(spark, [" ".join(f"w{i}" for i in range(64))] * 3)
    twice = docs.union(docs)
    taken = mixing.mix(twice).agg(F.sum("taken")).first()[0]
    rows = mixing.mixed_documents(twice)
    assert taken == 6 * 64 and rows.select(F.sum(F.size(F.split("text", " ")))).first()[0] == taken
    assert rows.columns == docs.columns


def test_nearest_vectors_are_exact(spark):
    rng = np.random.default_rng(1)
    rows = [(i, v.tolist()) for i, v in enumerate(rng.normal(size=(300, 12)))]
    rows += [(300 + i, rows[0][1]) for i in range(40)]  # ties
    usable = dict(rows)
    odd = [(900, None), (1000, [0.0] * 12), (1100, [float("nan")] * 12), (1200, [None] * 12), (1300, [1.0])]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    got = curve_search.nearest(table, F.col("vec_id") % 100 == 0, block=32, part=2).collect()
    for q in (0, 100, 200, 300):
        far = sorted((float(np.sqrt(((np.array(v) - usable[q]) ** 2).sum())), i) for i, v in usable.items() if i != q)
        mine = sorted((r.rank, r.vec_id) for r in got if r.query_id == q)
        assert [v for _, v in mine] == [i for _, i in far[:10]]
    assert {r.query_id for r in got} == {0, 100, 200, 300}


def test_repeated_vectors_count_once(spark):
    rows = [(i, [float(i), 1.0]) for i in range(1, 31)]
    table = spark.createDataFrame(rows * 2 + rows[:1] * 12, "vec_id long, embedding array<double>")
    got = curve_search.nearest(table, F.col("vec_id") == 1).collect()
    assert sorted((r.rank, r.vec_id) for r in got) == [(i, i + 1) for i in range(1, 11)]


def test_counts_of_the_base_rules(spark):
    rng = random.Random(4)
    texts = [None, "", "a", "a b", "a b c a b c", "x x x x x", "l\nl\n \nl", "#a |b| $%\tq\x0bz"]
    texts += [" ".join(words(rng, rng.randrange(300), 12)) for _ in range(40)]
    got = {r.doc_id: r for r in divergence.judge(documents(spark, texts)).collect()}
    for i, text in enumerate(texts):
        found = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        windows = [tuple(found[k:k + 3]) for k in range(len(found) - 2)]
        repeated = {k + d for k, w in enumerate(windows) if windows.count(w) > 1 for d in range(3)}
        lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        r = got[i]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == (
            len(found), sum(map(len, found)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)),
            len(repeated)), repr(text)
        assert r.base_failed == (len(found) < 50 or 2 * len(repeated) > len(found))


def test_long_texts_are_judged_by_their_words(spark):
    rng = random.Random(10)
    new = lambda: "".join(rng.choices("abcdefghijklmnop", k=5))  # made up for the test
    texts = [" ".join(rng.choice(["the", "of", "and", "to", "in"]) if rng.random() < 0.35 else new() for _ in range(200))
             for _ in range(30)]
    texts += [" ".join(new() for _ in range(200)), " ".join(new() for _ in range(60)), " ".join(new() for _ in range(60)).upper()]
    docs = documents(spark, texts).withColumn("lang", F.when(F.col("doc_id") < 31, "en").otherwise("none is typical"))
    got = {r.doc_id: r for r in divergence.judge(docs).collect()}
    assert len(got) == 33 and all(got[i].kept == (i < 30) for i in got)
    assert all(r.class_distance is not None and r.common_distance is not None for r in got.values())


def test_quality_learns_only_from_labels_that_are_not_held_out(spark):
    rng = random.Random(5)
    texts = [" ".join(words(rng, 80)) if i % 2 else " ".join(w.upper() + "!!" for w in words(rng, 80)) for i in range(300)]
    docs = documents(spark, [*texts, None, ""])
    labels = docs.selectExpr("doc_id", "CAST(doc_id % 2 AS int) AS quality").filter("doc_id < 300")
    wrong = labels.withColumn("quality", F.when(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, 1 - F.col("quality"))
                              .otherwise(F.col("quality")))
    got = quality.score_quality(docs, wrong).collect()
    assert len(got) == 302 and all(0 <= r.score <= 1 for r in got)
    assert all(r.predicted == r.doc_id % 2 for r in got if r.doc_id < 300)
    assert {r.score for r in quality.score_quality(docs, labels.limit(0)).collect()} == {0.5}


def test_mix_meets_its_targets(spark):
    rng = random.Random(6)
    sources = [rng.choice(["a", "a", "a", "b", "c", "d", None]) for _ in range(400)]
    texts = [" ".join(words(rng, rng.randrange(0, 300))) if rng.random() > 0.05 else None for _ in range(400)]
    docs = documents(spark, texts, sources)
    got = mixing.mix(docs, shard_words=5000).collect()
    assert all(r.taken <= 3 * r.size and r.size == len((texts[r.doc_id] or "").split()) for r in got)
    size = {s: sum(r.size for r in got if sources[r.doc_id] == s) for s in set(sources)}
    weight = dict(zip(["a", "b", "c", "d", None], [5, 2, 1, 5, 2]))
    full: set = set()
    while True:  # share by weight, and again without the sources that are full
        level = (sum(size.values()) - sum(3 * size[s] for s in full)) / sum(weight[s] for s in size if s not in full)
        more = {s for s in size if s not in full and weight[s] * level > 3 * size[s]}
        if not more:
            break
        full |= more
    for s in size:
        target = 3 * size[s] if s in full else weight[s] * level
        assert {round(r.target, 6) for r in got if sources[r.doc_id] == s} == {round(target, 6)}
        assert sum(r.taken for r in got if sources[r.doc_id] == s) == pytest.approx(target, rel=0.05)
    rows = mixing.mixed_documents(docs, shard_words=5000)
    assert rows.select(F.sum(F.size(F.split(F.trim("text"), r"\s+")))).first()[0] == sum(r.taken for r in got)


def test_pages_lose_what_their_neighbours_share(spark):
    page = "<html><body><div>Home</div><p>{}</p><div>Contact &amp; more</div></body></html>"
    rows = [(i, f"http://h.example/{i}", page.format(f"Text <b>no.</b>  {i}"), "x") for i in range(4)]
    rows += [(7, "http://g.example/a", '<nav>Menu</nav><article><h1>T&eacute;</h1>one<br>two</article><footer>F</footer>', "x"),
             (8, None, None, "x"), (9, "http://h.example/9", "", "x")]
    got = {r.page_id: r for r in page_text.extract(spark.createDataFrame(
        rows, "page_id long, url string, html string, text string").coalesce(1)).collect()}
    assert [got[i].text for i in (7, 8, 9)] == ["Té\none\ntwo", "", ""] and got[7].n_chars == 10
    lines = [("Home", False, False), ("Own", False, False), ("Contact", False, False), ("Ad", False, True)]
    assert page_text.main_text(lines, [["Home", "Other", "Contact"]]) == "Own"


def test_copies_of_a_page_keep_their_text(spark):
    page = "<div>Home</div><p>{}</p><div>Contact</div>"
    rows = [(1, "http://h.example/a", page.format("One")), (2, "http://h.example/b?x=1", page.format("Two")),
            (3, "http://h.example/b?x=2", page.format("Two")), (4, "http://h.example/b", ""),
            (5, "http://h.example/b", page.format("Two")), (6, "http://g.example/", page.format("Two"))]
    got = page_text.extract(spark.createDataFrame(rows, "page_id long, url string, html string").coalesce(1)).collect()
    assert {r.page_id: r.text for r in got} == {1: "One", 2: "Two", 3: "Two", 4: "", 5: "Two", 6: "Home\nTwo\nContact"}


def test_a_passage_that_some_pages_share_stays(spark):
    page = "<div>Home</div><p>Text {}</p>{}<div>Contact</div>"
    rows = [(i, f"http://h.example/{i}", page.format(i, "" if i % 3 == 2 else "<p>A passage</p>")) for i in range(9)]
    got = page_text.extract(spark.createDataFrame(rows, "page_id long, url string, html string").coalesce(1)).collect()
    assert {r.page_id: r.text for r in got} == {i: f"Text {i}" if i % 3 == 2 else f"Text {i}\nA passage" for i in range(9)}


def test_an_article_keeps_what_its_neighbours_quote():
    page = "<div>Home</div><div>{}</div><article><p>Own</p><p>Quoted</p></article><div>Contact</div>"
    lines, others = page_text.Lines(page.format("Lead")).lines, [["Home", "Quoted", "Contact"]] * 2
    assert page_text.main_text(lines, others) == "Lead\nOwn\nQuoted"
    assert page_text.main_text(lines, []) == "Own\nQuoted"


def test_unclosed_elements_cost_no_more_than_others():
    page = '<div class="nav">x' * 50_000 + "</p></b>" * 50_000
    begun = time.process_time()
    assert len(page_text.Lines(page).lines) == 50_000
    assert time.process_time() - begun < 30  # some two seconds; minutes if each element looked at all lines


def test_lines_align_by_a_longest_common_subsequence():
    page, other = "Menu A1 Search A2 Login A3 Q1 Q2".split(), "Q1 Q2 Menu B1 Search B2 Login".split()
    assert page_text.shared_lines(page, other) == {0, 2, 4}
    rng = random.Random(9)
    for _ in range(300):
        a, b = ([rng.choice("abcdef") for _ in range(rng.randrange(20))] for _ in range(2))
        longest = [[0] * (len(b) + 1) for _ in range(len(a) + 1)]
        for i, x in enumerate(a):
            for j, y in enumerate(b):
                longest[i + 1][j + 1] = longest[i][j] + 1 if x == y else max(longest[i][j + 1], longest[i + 1][j])
        got, rest = sorted(page_text.shared_lines(a, b)), iter(b)
        assert len(got) == longest[-1][-1] and all(a[i] in rest for i in got)


def test_wrappers_of_a_page_are_no_frames():
    page = ('<form><div class="has-sidebar"><nav>Menu</nav>{}<div class="sidebar">Side</div><div class="comments">'
            '<article>A reply that is longer than the text itself</article></div></div></form>')
    for text in ("<article>The text</article>", "<main><div class='nav-open'><article>The text</article></div></main>",
                 "<p>The text of a page that doesn't name its article, and is long enough to be most of it</p>"):
        lines = page_text.Lines(page.format(text)).lines
        assert page_text.main_text(lines, []) == re.sub("<[^>]*>", "", text)
    beside = '<p>The text of the page</p><div class="widget"><article>Teaser</article></div>'
    assert page_text.main_text(page_text.Lines(beside).lines, []) == "The text of the page"


def test_secrets_go_and_look_alikes_stay(spark):
    rng = random.Random(8)
    fake = "".join(rng.choices("0123456789abcdef", k=40))  # made up for the test
    corpus = documents(spark, [" ".join(rng.choices(["harbour", "lantern", "quietly", "mountain", "bread"], k=60)) for _ in range(60)])
    forest = secret_scan.train(secret_scan.made_up_findings(corpus))
    docs = documents(spark, [f'so token = "{fake}" is', "a verylongcompoundwordofletters here", None, "", f"commit {fake} landed"])
    found = {(r.doc_id, r.secret) for r in secret_scan.scan(docs, forest).collect()}
    assert found == {(0, True), (1, False), (4, False)}
    clean = {r.doc_id: r.text for r in secret_scan.without_secrets(docs, secret_scan.scan(docs, forest)).collect()}
    assert clean[0] == 'so token = "[secret]" is' and clean[4].endswith("landed") and clean[2] is None and len(clean) == 5


def test_short_secrets_are_found(spark):
    # Made-up credentials and harmless assignments.
    rng = random.Random(9)
    corpus = documents(spark, [" ".join(rng.choices(["harbour", "lantern", "quietly", "mountain", "bread"], k=60)) for _ in range(300)])
    forest = secret_scan.train(secret_scan.made_up_findings(corpus))
    secrets = [('set password = "Summer2024!" now', "Summer2024!"), ("use postgres://user:hunter22@host/db here", "hunter22"),
               ("db_password=Autumn_1987# and", "Autumn_1987#")]
    harmless = ["the password: required here", "token = null in the end", "a note: bread and lantern", "at 12:30 = noon",
                "see https://example.com/a:b for more", "the secret: bread"]
    docs = documents(spark, [t for t, _ in secrets] + harmless).withColumns({"_values": F.lit(1), "piece": F.lit(2), "row": F.lit(3)})
    found = secret_scan.scan(docs, forest)
    assert {(r.doc_id, r.value) for r in found.filter("secret").collect()} == {(i, v) for i, (_, v) in enumerate(secrets)}
    clean = secret_scan.without_secrets(docs, found)
    assert clean.columns == docs.columns
    assert [r.text for r in clean.orderBy("doc_id").collect()] == [t.replace(v, "[secret]") for t, v in secrets] + harmless
    assert mixing.mixed_documents(docs).columns == docs.columns


def test_captures_meet_the_list_of_their_time(spark):
    history = spark.sql("""SELECT * FROM VALUES ('bad.example', 'l', true, timestamp '2024-01-10'),
        ('bad.example', 'l', false, timestamp '2024-02-10'), ('bad.example', 'l', true, timestamp '2024-03-10'),
        (NULL, 'l', true, timestamp '2024-03-10') AS t(domain, list, added, changed_at)""")
    captures = spark.sql("""SELECT * FROM VALUES (1, 'http://www.bad.example/x', timestamp '2024-01-10'),
        (2, 'http://bad.example:80/', timestamp '2024-02-10'), (3, 'https://BAD.example', timestamp '2024-05-01'),
        (4, 'http://notbad.example/', timestamp '2024-05-01'), (5, NULL, timestamp '2024-05-01'),
        (6, 'http://bad.example/', NULL) AS t(page_id, url, fetched_at)""")
    got = {r.page_id: r.blocked for r in url_lists.filter_captures(captures, history).collect()}
    assert got == {1: True, 2: False, 3: True, 4: False, 5: False, 6: False}
