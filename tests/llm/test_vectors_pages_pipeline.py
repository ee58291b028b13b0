"""Vectors, components, pages and the pipeline over small invented tables."""

import numpy as np
import pytest

import corpus_pipeline
from gridpulse.llm import pages, vectors
from gridpulse.llm.components import connected_components


def test_components_of_chains_and_stars(spark):
    draw = np.random.default_rng(1)
    links = [(i, i + 1) for i in range(100, 160)] + [(7, i) for i in range(8, 40)] + [(3, 3), (50, 7), (7, 50)]
    names = draw.permutation(200).tolist()
    links = [(names[a], names[b]) for a, b in links]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    groups = [range(100, 161), [7, *range(8, 40), 50]]
    assert found == {names[i]: min(names[j] for j in group) for group in groups for i in group}
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


@pytest.mark.parametrize("block", [7, 2000])
def test_vector_links_match_brute_force(spark, monkeypatch, block):
    monkeypatch.setattr(vectors, "BLOCK", block)
    draw = np.random.default_rng(2)
    centres = draw.normal(size=(40, 32))
    rows = [(i, (centres[i % 40 if i < 80 else 0] + draw.normal(size=32) * 0.12).tolist()) for i in range(130)]
    rows += [(200, None), (201, [0.0] * 32), (202, [float("nan")] * 32), (203, [None] * 32), (204, rows[0][1][:16]), (205, [])]
    found = vectors.link_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()
    x = np.stack([vectors.unit(v) for _, v in rows[:130]])
    near = x @ x.T >= vectors.COSINE
    links = {i: int(n) - 1 for i, n in enumerate(near.sum(axis=1)) if n > 1}
    assert {r.vec_id: r.n_links for r in found} == links
    component = {i: int(np.flatnonzero(near[i])[0]) for i in links}
    for _ in range(5):
        component = {i: min(component[j] for j in np.flatnonzero(near[i])) for i in links}
    assert {r.vec_id: r.component for r in found} == component


# Made-up pages: markup that names its parts, broken markup, and pages that only their host explains.
MARKED = (
    "<html><head><title>t</title></head><body class='post'><header>Site</header><nav>Home</nav><main><header><h1>A &amp; B</h1>"
    "</header><p>one<br>two <b>th</b>ree<p>four &lt;5&gt;<div class='ad-box'>buy</div><aside>more</aside><form>name</form>"
    "<script>if (a < b) '</p>'</script><!-- <p>no</p> --><section id=comments>first!</section><p hidden>x</p></main>"
    "<footer>&copy;</footer></body></html>"
)


def test_markup_decides_where_it_speaks():
    kept = " ".join(text for zone, text in pages.blocks(MARKED) if zone == pages.KEPT)
    assert kept == "A & B one two three four <5>"
    assert pages.blocks("<article><p>a < b &am</p><p>cut <a href='x") == [(pages.KEPT, "a < b &am"), (pages.KEPT, "cut")]
    teaser = "<div class='page-content'>own<article class='related'>other</article></div><div>rest</div>"
    assert pages.blocks(teaser) == [(pages.KEPT, "own"), (pages.OPEN, "rest")]
    assert pages.blocks("") == [] and pages.blocks("plain") == [(pages.OPEN, "plain")]


def test_hosts_show_what_is_boilerplate(spark):
    top, end = "home news sport weather travel mail help about us", "all rights are reserved by the owner of this site"
    own = [" ".join(f"w{i}x{j}" for j in range(20)) for i in range(6)]
    rows = [(i, f"http://A.example/{i}", f"<div>{top}</div><div>{text}</div><div>{end}</div>") for i, text in enumerate(own)]
    rows += [(6, "http://b.example/", f"<div>{top}</div>"), (7, None, None), (8, "", ""), (8, "", "")]
    found = pages.extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert sorted((r.page_id, r.text) for r in found) == [*enumerate(own), (6, top), (7, ""), (8, ""), (8, "")]


def test_class_names_that_only_set_up_a_page_keep_its_article(spark):
    bodies = [
        "<div class='content no-sidebar'>{}</div>", "<div class='site has-sidebar'><article>{}</article></div>",
        "<article class='post comments-open'>{}</article>", "<div class='entry-content share-enabled'>{}</div>",
        "<div class='widget-area'><div><article>{}</article></div></div>",
        "<article>{}</article><div class='sidebar'><article>teaser</article></div>",
        "<div class='sidebar'><article class='related'>no</article><article>{}<div class='share'>no</div></article></div>",
    ]
    rows = [(i, "http://h/", f"<nav>menu</nav>{body.format(f'<p>text {i}</p>')}<div class='comments'>no</div>") for i, body in enumerate(bodies)]
    found = pages.extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert {r.page_id: r.text for r in found} == {i: f"text {i}" for i in range(len(bodies))}


def test_a_menu_on_few_pages_of_a_large_host_is_boilerplate(spark):
    menu = "football tennis rowing cycling chess golf sailing boxing running"
    rows = [(i, f"http://a.example/{i}", f"<div>{' '.join(f'w{i}x{j}' for j in range(12))}</div>") for i in range(4000)]
    rows = [(i, url, f"<div>{menu}</div>{page}" if i % 1000 == 0 else page) for i, url, page in rows]
    found = pages.extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert len(found) == 4000 and not any("football" in r.text for r in found)


def test_copies_neither_erase_an_article_nor_keep_its_menu(spark):
    menu = "<div>home news sport weather travel mail help about us</div>"
    own = [[" ".join(f"w{i}x{k}y{j}" for j in range(30)) for k in range(4)] for i in range(6)]
    near = [[*own[0][:3], f"{view} view of this page"] for view in ("print", "mobile", "full")]  # made-up near copies
    texts = [*near, *[own[1]] * 4, *own[2:]]
    rows = [(i, f"http://a.example/{i}", menu + "".join(f"<div>{x}</div>" for x in text)) for i, text in enumerate(texts)]
    found = pages.extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert {r.page_id: r.text for r in found} == {i: " ".join(text) for i, text in enumerate(texts)}


def test_pipeline_stages_keep_the_table(spark, tiny_dir):
    docs = spark.read.parquet(f"{tiny_dir}/documents.parquet")
    odd = docs.limit(1).selectExpr("cast(null as bigint) doc_id", "cast(null as string) text", "lang", "source", "n_chars")
    docs = docs.unionByName(odd).selectExpr("*", "1 row", "2 toxicity", "3 component_id")
    sizes = [docs.count()]
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.stored(stage(spark, docs, tiny_dir))
        assert docs.columns[-3:] == ["row", "toxicity", "component_id"]
        sizes.append(docs.count())
        assert docs.where("text is null").count() == 1
    assert sizes[0] > sizes[1] > sizes[2] >= sizes[3] == sizes[4] > sizes[0] / 2
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, tiny_dir)
    assert packed.select("doc_id").distinct().count() == sizes[4]
