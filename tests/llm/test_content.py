"""Toxicity, licenses, URLs, page text and the corpus pipeline on made-up rows."""

import math
import random

from pyspark.sql import functions as F

import corpus_pipeline
from logmeter.llm import extract, licenses, toxicity, trees, urlfilter
from logmeter.llm.queries import URL_RULES
from logmeter.session import shared_root


def test_unseen_toxic_texts_score_high(spark):
    shared_root(spark)
    rng = random.Random(1)
    plain, rude = [f"word{chr(97 + i)}" for i in range(26)], ["grumpo", "snarlify", "blechest", "snarlified"]  # invented insults
    rows = [(i, " ".join(rng.choices(plain, k=40) + rng.choices(rude, k=3) * (i % 4 == 0)), int(i % 4 == 0)) for i in range(400)]
    rows += [(1000, None, None), (1001, "", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    index = toxicity.fit(docs, docs.select("doc_id", "toxic").where("doc_id < 200"), "toxic")
    # Rare is what few of all documents hold, labelled or not.
    holding = sum("grumpo" in (text or "") for _, text, _ in rows)
    assert abs(index.idf[index.terms["grumpo"]] - math.log((1 + len(rows)) / (1 + holding)) - 1) < 1e-9
    scores = {r[0]: r[1] for r in docs.select("doc_id", toxicity.score(docs, index)["score"]).collect()}
    assert all((scores[i] >= 0.5) == (y == 1) for i, _, y in rows if i < 1000)
    assert max(scores[1000], scores[1001]) < 0.5
    empty = toxicity.fit(docs, docs.select("doc_id", "toxic").limit(0), "toxic")
    assert docs.where(toxicity.score(docs, empty)["score"] > 0).count() == 0


def test_license_notices_with_small_changes(spark):
    texts = ["x Released under the MIT License. y. Released under the MIT license", None, "", "a license to sing",
             licenses.TEMPLATES["ISC"][0].replace("hereby ", ""), "Licensed under CC BY-NC 4.0.",
             "(c) ALL RIGHTS\nreserved", "all seats reserved"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    found = dict(docs.select("doc_id", licenses.scan_licenses("text")).collect())
    assert [[n.license for n in found[i]] for i in range(8)] == [
        ["MIT", "MIT"], [], [], [], ["ISC"], ["CC-BY-NC-4.0"], ["LicenseRef-all-rights-reserved"], []]
    assert texts[0][found[0][0].start:found[0][0].end] == "Released under the MIT License"


def licenses_in(text):
    return sorted({n["license"] for n in licenses.LicenseScanner(licenses.TEMPLATES, licenses.MIN_COVERAGE).scan(text)})


def test_usual_headers_and_whole_texts():
    gpl = ("This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
           "Public License as published by the Free Software Foundation, either version 3 of the License, or (at your "
           "option) any later version.")
    assert licenses_in(gpl) == ["GPL-3.0-or-later"]
    assert licenses_in("Distributed under a Creative Commons Attribution 4.0 International licence") == ["CC-BY-4.0"]
    assert licenses_in("subject to the terms of the Mozilla Public License, v. 2.0.") == ["MPL-2.0"]
    assert licenses_in("covered by the LGPL v2.1+, or GNU AGPLv3") == ["AGPL-3.0-only", "LGPL-2.1-or-later"]
    for name in ("GPL-2.0-only", "GPL-3.0-only", "AGPL-3.0-only", "LGPL-2.1-only", "MPL-2.0", "Apache-2.0", "MIT",
                 "BSD-2-Clause", "BSD-3-Clause", "BSD-4-Clause", "ISC", "0BSD", "CC-BY-SA-4.0"):
        words = max(licenses.TEMPLATES[name], key=len).replace("{{", "").replace("}}", "").split()
        changed = [w for i, w in enumerate(words) if i % 50 != 49]
        assert licenses_in(f"before it {' '.join(changed)} behind it") == [name]


def test_one_differing_word_makes_another_license():
    assert licenses_in("Released under the BSD License") == ["LicenseRef-BSD"]
    assert licenses_in("This work is licensed under the GNU General Public License, version 2") == ["GPL-2.0-only"]
    assert licenses_in("Licensed under CC BY-ND 4.0") == ["CC-BY-ND-4.0"]


def test_alignment_keeps_order():
    assert licenses.align("a b c d a".split(), "x a b d c a".split()) in (
        [(0, 1), (1, 2), (2, 4), (4, 5)], [(0, 1), (1, 2), (3, 3), (4, 5)])


def test_url_rules_go_first(spark):
    shared_root(spark)
    urls = ["http://A.example.net/en/1?q", "https://x.net/", "http://example.com/de/", "http://b.org/fr/x#y", None, "no url",
            "http://example.net", "http://c.example.com/en/"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id int, url string")
    found = {r.page_id: r for r in urlfilter.judge(pages, URL_RULES).collect()}
    assert [found[i].rule for i in range(8)] == ["example.net/en/", "net/", "example.com/de/", "org/fr/", None, None, None, None]
    assert [found[i].verdict for i in range(4)] == ["allow", "block", "block", "allow"]
    assert (found[0].host, found[0].path, found[5].host) == ("a.example.net", "/en/1", "")
    assert urlfilter.judge(pages.limit(0), URL_RULES).count() == 0


def test_page_text_leaves_out_template_and_asides(spark):
    page = ("<html><title>{0}</title><body><div id=menu>M</div><div><h1>T &amp; {0}</h1><p>text\n <b>{0}<br>more<p>Share it</p>"
            "<div class='comments'>me too</div></div><script>'</p>'</script><footer>f")
    rows = [(i, "http://a.b/", page.format(i), "kept") for i in range(12)] + [(20, None, None, "kept"), (21, "x", "<div " * 3000, "kept")]
    pages = spark.createDataFrame(rows, "page_id int, url string, html string, text string")
    found = extract.extract(pages.selectExpr("*", "1 AS Host", "2 AS template")).collect()
    assert {(r.Host, r.template) for r in found} == {(1, 2)}
    texts = {r.page_id: r.text for r in found}
    assert len(found) == len(rows) and texts[20] == ""
    assert texts[3] == "T & 3\n\ntext 3 more"


def test_template_of_pages_with_one_title(spark):
    menu = "<div><b>Home</b> Shop</div>"
    rows = [("http://a.b/", f"<title>Same</title><body>{menu if i else ''}<p>story {i}</p>") for i in range(30)]
    rows += [("http://copies.b/", "<body><p>one page</p>")] * 9
    texts = [r.text for r in extract.extract(spark.createDataFrame(rows, "url string, html string")).collect()]
    assert sorted(texts) == sorted([f"story {i}" for i in range(30)] + ["one page"] * 9)


def test_names_of_wrappers_and_titles_drop_no_text():
    def text(page):
        return extract.main_text(page)

    story = "<p>A long story about many things.</p>"
    told = "A long story about many things."
    assert text(f"<body class='has-sidebar'>{story}<div class='sidebar'>links</div>") == told
    assert text(f"<body class='sidebar'><div id='content-sidebar-wrap'><article>{story}</article></div>") == told
    assert text(f"<div class='header'><div>menu</div><article>{story}</article></div>") == told
    assert text(f"<form id='page'><div class='social'>Share</div><div>{story}</div></form>") == told
    assert text(f"<article>{story}<h2 id='related-work'>Related work</h2><section id='comments'><p>On it.</p></section>"
                "<div id='comments'>me too</div></article>") == f"{told}\n\nRelated work\n\nOn it."
    assert text(f"<head><title>T</title><body><div>{story}</div>") == told
    assert text(f"<div>{story}</div><aside><article>Teaser</article></aside><nav>{'Menu ' * 50}</nav>") == told


def test_sides_stay_out_whatever_their_size():
    links = "".join(f"<li><a>A link to page {i}</a></li>" for i in range(10))
    for page in (f"<body><main><p>One sentence.</p></main><div class='sidebar'><ul>{links}</ul></div>",
                 f"<body><main><p>One sentence.</p><div class='sidebar'><ul>{links}</ul></div></main>",
                 f"<body><div><p>One sentence.</p></div><div class='sidebar'><ul>{links}</ul></div>"):
        assert extract.main_text(page) == "One sentence."


def test_text_after_deep_nesting_stays():
    deep = "<div>" * 260 + "deep" + "</div>" * 260
    assert extract.main_text(f"<body><article><p>before</p>{deep}<p>after</p></article><nav>menu</nav>") == "before\n\ndeep\n\nafter"


def test_shared_text_of_articles_stays(spark):
    story = "<p>The same long story of a river.</p><p>It ends in the sea.</p>"
    rows = [("http://a.b/", f"<body><div>Our shop</div><article><h1>Version {i}</h1>{story}</article>") for i in range(6)]
    rows += [("http://c.d/", f"<body><div><h1>Version {i}</h1><div>{story}</div></div>") for i in range(6)]
    rows += [("http://e.f/", f"<body><div id='m{i}'>Menu</div><div><h1>Chapter {i}</h1><p>It tells of {i}.</p>"
              f"<h2>Summary</h2><p>{i} again.</p></div>") for i in range(8)]
    found = extract.extract(spark.createDataFrame(rows, "url string, html string")).collect()
    told = "The same long story of a river.\n\nIt ends in the sea."
    assert sorted(r.text for r in found) == sorted(
        2 * [f"Version {i}\n\n{told}" for i in range(6)]
        + [f"Chapter {i}\n\nIt tells of {i}.\n\nSummary\n\n{i} again." for i in range(8)])


def test_trees_match_as_by_trying_all_ways():
    def best(a, b):  # the largest matching of two nodes (tag, children) with equal tags
        def of(xs, ys):
            if not xs or not ys:
                return 0
            with_first = best(xs[0], ys[0]) + of(xs[1:], ys[1:]) if xs[0][0] == ys[0][0] else 0
            return max(with_first, of(xs[1:], ys), of(xs, ys[1:]))
        return 1 + of(a[1], b[1])

    def lines(node, depth=0):
        return [f"{depth}{node[0]}", *(line for n in node[1] for line in lines(n, depth + 1))]

    rng = random.Random(3)

    def grow(depth):
        return rng.choice("ab"), [grow(depth - 1) for _ in range(rng.randint(0, 3))] if depth else []

    for _ in range(200):
        a, b = ("", [grow(2), grow(2)]), ("", [grow(2), grow(2), grow(1)])
        partners = [s for s in trees.slots(" ".join(lines(a)), " ".join(lines(b))) if s.isdigit()]
        assert len(partners) == len(set(partners)) == best(a, b)


def test_pipeline_on_odd_rows(spark, odd_dir):
    docs = spark.read.parquet(f"{odd_dir}/documents.parquet")
    kept = corpus_pipeline.run(spark, odd_dir)
    assert 0 < kept.count() < docs.count()
    assert kept.join(docs, "doc_id").where(
        F.col("decoded_sha256") != F.sha2(F.coalesce("text", F.lit("")).cast("binary"), 256)).count() == 0


def test_one_row_of_each_class_stays(spark):
    shared_root(spark)
    a, b = "one two three four five", "six seven eight nine ten"
    rows = [(1, a), (1, a), (2, a), (3, b), (3, b), (4, b), (5, "eleven"), (2, "twelve"), (None, b)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 AS id", "2 AS component_id")
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, "")
    assert kept.columns == docs.columns
    # The second document 2 has a text of its own, so both rows of that id stay.
    assert sorted((r.doc_id or 0, r.text) for r in kept.collect()) == [
        (0, b), (1, a), (2, a), (2, "twelve"), (3, b), (5, "eleven")]
    assert corpus_pipeline.drop_near_duplicates(spark, docs.limit(0), "").count() == 0


def test_contaminated_documents_go_and_columns_stay(spark, tmp_path):
    passage = " ".join(f"word{i}" for i in range(20))
    spark.createDataFrame([("i1", passage)], "item_id string, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    docs = spark.createDataFrame([(1, passage), (2, "clean"), (3, None)], "doc_id long, text string").selectExpr("*", "7 AS matches")
    kept = corpus_pipeline.drop_contaminated(spark, docs, str(tmp_path)).collect()
    assert sorted((r.doc_id, r.matches) for r in kept) == [(2, 7), (3, 7)]
