"""Toxic passages, page text and nearest neighbours on small made-up tables."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

import corpus_pipeline
from lendscope.llm import neighbours, queries, templates, toxicity

PAGE = """<html><head><title>t</title></head><body><nav><a href=/>Home</a></nav><div class="cookie-notice">OK?</div>
<article><h1>Head &amp; {0}</h1><p>First <b>bold<br>text {0}<p>Second&nbsp;one<script>x("</p>")</script></article>
<div id="comments"><p>Nice!</p></div><footer>c</footer></body></html>"""


def test_maximal_segments():
    scores = np.array([4, -5, 3, -3, 1, 2, -2, 2, -2, 1, 5], float)
    assert toxicity.maximal_segments(scores) == [(0, 1, 4.0), (2, 3, 3.0), (4, 11, 7.0)]
    assert toxicity.maximal_segments(np.zeros(0)) == []


def test_toxic_documents_are_told_from_held_out_clean_ones(spark):
    # "blarg" and "snork" stand for insults.
    draw = np.random.default_rng(1)
    words = [f"word{k}" for k in range(200)]
    rows = []
    for i in range(400):
        text = list(draw.choice(words, 60))
        if i % 4 == 0:
            text[10:13] = ["Blarg,", "snork", "blarg!"]
        rows.append((i, " ".join(text), int(i % 4 == 0)))
    docs = spark.createDataFrame([*rows, (900, None, None), (901, "", None)], "doc_id long, text string, toxic int")
    model = toxicity.learn_toxicity(docs.select("doc_id", "text"), docs.select("doc_id", "toxic").where("doc_id < 300"))
    scored = {r["doc_id"]: r for r in toxicity.score_toxicity(docs, model).collect()}
    assert all((scored[i]["score"] >= 0.5) == bool(y) for i, _, y in rows[300:])
    assert scored[900]["score"] == scored[901]["score"] < 0.3
    first = scored[300]["passages"][0]
    assert rows[300][1].encode()[first["first_byte"] : first["end_byte"]].lower().count(b"blarg") == 2


def test_labelled_texts_are_counted_batch_by_batch():
    # "blarg" stands for an insult.
    texts, labels = ["Blarg word", None, "word", "other word", "blarg blarg"], [1, 0, 0, 0, 1]
    whole = pa.record_batch({"body": pa.array(texts), "label": pa.array(labels, pa.int32())})
    at_once, in_parts = (list(toxicity.count_prefixes(iter(b))) for b in ([whole], [whole.slice(i, 1) for i in range(5)]))
    assert at_once == in_parts and len(at_once) == 1
    for row in at_once[0].to_pylist():
        assert sorted(zip(*(np.frombuffer(row[c], np.float32) for c in ("clean", "toxic")))) == [(0, 2), (1, 0), (2, 1)]


def test_documents_called_toxic_do_not_reach_training(spark, monkeypatch):
    # Made-up scores around the threshold.
    scores = spark.createDataFrame([(1, 0.1), (2, 0.29), (3, 0.3), (4, 0.45), (5, 0.9)], "doc_id long, score double")
    for module in (corpus_pipeline, queries):
        monkeypatch.setattr(module, "read_table", lambda *_: scores)
    monkeypatch.setattr(toxicity, "learn_toxicity", lambda *_: None)
    monkeypatch.setattr(toxicity, "score_toxicity", lambda *_: scores.selectExpr("*", "null AS passages"))
    toxic = {r["doc_id"] for r in queries.toxic_documents(spark, "").where("predicted = 1").collect()}
    left = {r["doc_id"] for r in corpus_pipeline.drop_toxic(spark, scores, "").collect()}
    assert (toxic, left) == ({3, 4, 5}, {1, 2})


def test_page_text(spark):
    pages = spark.createDataFrame([(i, f"http://h{i % 2}.example/{i}", PAGE.format(i)) for i in range(6)] + [(7, None, None), (8, "x", ""), (9, "x", "plain <b>text")], "page_id long, url string, html string")
    found = {r["page_id"]: (r["text"], r["n_chars"]) for r in templates.page_text(pages).collect()}
    for i in range(6):
        text = f"Head & {i}\nFirst bold text {i}\nSecond one"
        assert found[i] == (text, len(text))
    assert (found[7], found[8], found[9]) == (("", 0), ("", 0), ("plain text", 10))


def one_page(spark, page):
    """The text of a page that is alone on its host."""
    return templates.page_text(spark.createDataFrame([(1, "http://h.example/", page)], "page_id long, url string, html string")).first()["text"]


def test_page_with_an_open_head_keeps_its_text(spark):
    assert one_page(spark, "<html><head><title>t</title><meta charset=utf-8><body><p>Story") == "Story"


def test_names_of_containers_around_the_story_do_not_drop_it(spark):
    story = "<p>The story of the day.</p>"
    for page in (
        f'<body class="has-sidebar"><article>{story}</article></body>',
        f'<body class="has-sidebar">{story}</body>',
        f'<body><main class="with-sidebar">{story}</main></body>',
        f'<body><article class="share-me">{story}</article><div class="sidebar">Side</div></body>',
        f'<body><div class="content-sidebar-wrap"><article>{story}</article><div class="sidebar">Side</div></div></body>',
        f'<body><div class="content-sidebar-wrap">{story}<div class="sidebar">Side</div></div></body>',
    ):
        assert one_page(spark, page) == "The story of the day."


def test_teasers_in_articles_do_not_replace_the_story(spark):
    page = '<body><div class="x1"><p>A story that is longer than its teasers.</p></div><article class="card">Teaser</article></body>'
    assert one_page(spark, page) == "A story that is longer than its teasers.\nTeaser"


def test_text_that_repeats_on_a_host_is_its_template(spark):
    page = '<body><div class="k3">Hinweis: alles ohne Gewähr</div><div class="k7"><p>Story {0}</p><p>The end</p><div class="k9">Read on</div></div></body>'
    rows = [(i, f"http://h.example/{i}", page.format(i)) for i in range(4)]
    # Copies of one page don't make its story a template.
    rows += [(i, f"http://copies.example/{i}", page.format("again")) for i in range(10, 15)]
    found = {r["page_id"]: r["text"] for r in templates.page_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert [found[i] for i in range(4)] == [f"Story {i}\nThe end" for i in range(4)]
    assert all("Story again" in found[i] for i in range(10, 15))


def test_a_story_at_several_addresses_is_kept(spark):
    story = "<p>" + "A long story that several addresses of this host show. " * 6 + "</p>"
    menu, note = "<div class='x1'>Home News Sport</div>", "<div class='x2'>We use cookies, as all do.</div>"
    pages = [f"{menu}{story}<p>Updated {i} hours ago.</p>{note}" for i in range(3)] + [f"{menu}<p>{'Another story, told only once here. ' * 9}</p>{note}"]
    rows = spark.createDataFrame([(i, "http://h.example/" + str(i), page) for i, page in enumerate(pages)], "page_id long, url string, html string")
    found = {r["page_id"]: r["text"] for r in templates.page_text(rows).collect()}
    assert all("A long story" in found[i] and "Home News" not in found[i] and "cookies" not in found[i] for i in range(3))
    assert found[3].startswith("Another story") and "cookies" not in found[3]
    two = {r["page_id"]: r["text"] for r in templates.page_text(rows.where("page_id > 1")).collect()}
    assert two == {2: found[2], 3: found[3]}


def test_prose_of_a_story_is_kept_whatever_its_container(spark):
    prose = lambda word: f"{word} " + "and what else belongs to the story itself. " * 8
    page = f"<main><p>{prose('First')}</p><div class='related-work'><p>{prose('Earlier')}</p></div><div class='related'><a href='/x'>Read this too</a></div><div class='comments'><p>{prose('Reader')}</p></div></main><p>{prose('Last')}</p><div>Short remark</div>"
    text = templates.page_text(spark.createDataFrame([(1, None, page)], "page_id long, url string, html string")).first()["text"]
    assert [line.split()[0] for line in text.split("\n")] == ["First", "Earlier", "Last"]


def test_no_pages(spark):
    assert templates.page_text(spark.createDataFrame([], "page_id long, url string, html string")).collect() == []


def test_neighbours_match_brute_force(spark):
    points = np.random.default_rng(2).normal(size=(500, 6)).astype(np.float32)
    points[100:160] = points[100]  # ties go to the smaller id
    rows = [(i, p.tolist()) for i, p in enumerate(points)] + [(900, None), (901, [0.0] * 6), (902, [float("nan")] * 6), (903, [None] * 6)]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    found = neighbours.nearest_neighbours(vectors, vectors.where("vec_id % 50 = 0"), k=5, shard_rows=200, query_rows=4).collect()
    got = {(r["query_id"], r["rank"]): r["vec_id"] for r in found}
    for q in range(0, 500, 50):
        d = np.sqrt(((points.astype(float) - points[q].astype(float)) ** 2).sum(1))
        d[q] = np.inf
        assert [got[q, k + 1] for k in range(5)] == np.lexsort((np.arange(500), d))[:5].tolist()
    assert len(got) == 50
