"""Operators on vectors, URLs and chats, and the whole pipeline, against brute force on small made-up rows."""

from __future__ import annotations

from itertools import product

import numpy as np
import pytest

import corpus_pipeline
from chatlens.llm import chat, embedding_links, neighbours, urls
from chatlens.llm.secrets import KINDS, find_secrets

VECTORS = "vec_id long, embedding array<float>, label int"


@pytest.fixture(scope="module")
def vectors(spark):
    rng = np.random.default_rng(4)
    points = rng.normal(size=(400, 16))
    points[100:200] = points[0] + rng.normal(scale=0.08, size=(100, 16))  # near copies
    points[200:230] = points[1]  # exact copies
    rows = [(i, p.astype("f4").tolist(), int(i % 7 == 0)) for i, p in enumerate(points)]
    odd = [None, [], [0.0] * 16, [float("nan")] * 16, [None] * 16, [float("inf")] + [1.0] * 15, [1.0, 2.0]]
    rows += [(1000 + i, v, 0) for i, v in enumerate(odd)] + [(2000, rows[0][1], None)]
    return spark.createDataFrame(rows, VECTORS)


def test_embedding_links_match_all_pairs(vectors):
    got = {r.vec_id: r for r in embedding_links.link_embeddings(vectors).collect()}
    rows = [r for r in vectors.collect() if r.vec_id < 400]
    points = np.array([r.embedding for r in rows])
    points /= np.linalg.norm(points, axis=1, keepdims=True)
    labels = np.array([r.label for r in rows])
    near = (points @ points.T >= 0.93) & (labels[:, None] == labels)
    component = np.arange(400)
    for _ in range(400):
        component = np.where(near, component, 400).min(axis=1)
    for i in range(400):
        assert (got[i].n_links, got[i].component_id, got[i].kept) == (near[i].sum() - 1, component[i], component[i] == i)
    assert all(got[i].n_links == 0 and got[i].kept for i in got if i >= 1000) and len(got) == vectors.count()
    assert embedding_links.link_embeddings(vectors.where("false")).count() == 0


def test_neighbours_match_brute_force_where_all_is_in_reach(vectors):
    queries = vectors.where("vec_id % 50 = 0")
    got = neighbours.nearest_neighbours(vectors, queries).toPandas().sort_values(["query_id", "rank"])
    rows = {r.vec_id: np.array(r.embedding, "f8") for r in vectors.collect() if r.vec_id < 400 or r.vec_id == 2000}
    hits = 0
    for q, own in got.groupby("query_id"):
        exact = sorted((float(np.sqrt(((v - rows[q]) ** 2).sum())), i) for i, v in rows.items() if i != q)[:10]
        assert own["rank"].tolist() == list(range(1, 11)) and own["score"].is_monotonic_increasing
        hits += len({i for _, i in exact} & set(own["vec_id"]))
    assert set(got["query_id"]) == {*range(0, 400, 50), 2000} and hits >= 0.9 * len(got)
    few = neighbours.nearest_neighbours(vectors.where("vec_id < 4"), vectors.where("vec_id = 0"))
    assert few.count() == 3
    assert neighbours.nearest_neighbours(vectors.where("false"), queries).count() == 0


def test_url_rules(spark):
    listed = spark.createDataFrame([("org/", "allow"), ("a.org/x/", "block"), ("a.org/x/", "block"), ("b.a.org/", "allow"),
                                    ("net/p", "block")], "entry string, verdict string")
    cases = [("http://Q.A.org/x/1?u=/", "a.org/x/", "block"), ("https://a.org/y", "org/", "allow"), ("x://a.org", None, "keep"),
             ("http://b.a.org/x/", "b.a.org/", "allow"), ("http://na.org/x/", "org/", "allow"), ("http://k.net/pq#z", "net/p", "block"),
             ("http://k.net/q", None, "keep"), (None, None, "keep"), ("no scheme/net/p", None, "keep"), ("", None, "keep")]
    pages = spark.createDataFrame([(u, r, v) for u, r, v in cases * 2], "url string, wanted string, host string")
    got = urls.filter_urls(pages, listed, default="keep").collect()
    verdicts = {u: v for u, _, v in cases}
    assert len(got) == 20 and all((r.rule, r.verdict) == (r.wanted, verdicts[r.url]) for r in got)
    assert urls.filter_urls(pages.where("false"), listed).count() == 0
    assert {r.verdict for r in urls.filter_urls(pages, listed.where("false")).collect()} == {"allow"}


def _least_cost(roles: tuple[str, ...]) -> float:
    """Cheapest repair by trying every choice for every turn."""
    best = np.inf
    for path in product(*(chat.CHOICES[r].items() for r in roles)):
        state, cost = 0, 0.0
        for (before, after), (price, _, _) in path:
            cost = cost + price if before == state else np.inf
            state = after
        best = min(best, cost)
    return best


def test_repairs_cost_the_least():
    for roles in [*product(chat.CHOICES, repeat=2), ("assistant", "user", "user"), ("user", "system", "assistant")]:
        assert sum(step[1] for step in chat.repair(list(roles))) == _least_cost(roles)


def test_blocks_do_not_change_repairs(spark, monkeypatch):
    # Made-up chat turns with wrong, missing and repeated roles.
    rng = np.random.default_rng(6)
    roles = ["user", "assistant", "assistant", "User ", "system", None, "tool"]
    turns = [(c, t, roles[rng.integers(7)], f"{c}.{t}" if t % 9 else None) for c in (1, 2, None) for t in range(60)]
    table = spark.createDataFrame([*turns, turns[3]], "conv_id long, turn long, role string, text string")

    def repaired(size: int) -> list:
        monkeypatch.setattr(chat, "BLOCK_TURNS", size)
        return chat.repair_conversations(table).toPandas().sort_values(["conv_id", "turn"]).reset_index(drop=True)

    whole, cut = repaired(10_000), repaired(7)
    for got in (whole, cut):
        for _, own in got.groupby("conv_id", dropna=False):
            parts = "".join(own["rendered"]).split("<|end|>\n")[:-1]
            order = [p.strip("\n").split("|>")[0][2:] for p in parts]
            order = order[1:] if order[0] == "system" else order
            assert order == ["user", "assistant"] * (len(order) // 2) + ["user"] * (len(order) % 2)
            assert len(own) == 60
    costs = [g.groupby("conv_id", dropna=False)["cost"].sum().tolist() for g in (whole, cut)]
    assert costs[0] == costs[1]
    assert chat.repair_conversations(table.where("false")).count() == 0


def test_one_row_of_each_group_stays_whatever_the_ids(spark, small_dir):
    # Made-up documents: missing, shared and fully repeated ids.
    words = [" ".join(f"w{k}x{i}" for i in range(40)) for k in range(6)]
    rows = [(None, words[0]), (None, words[1]), (None, words[1]), (7, words[2]), (7, words[3]), (7, words[3]),
            (8, words[3]), (None, words[4]), (9, words[4]), (3, words[5]), (2, words[5]), (None, None)]
    docs = spark.createDataFrame([(i, t, "en", None, 1) for i, t in rows],
                                 "doc_id long, text string, lang string, source string, n_chars long")
    got = corpus_pipeline.drop_near_copies(spark, docs, small_dir).collect()
    wanted = {(None, words[0]), (None, words[1]), (7, words[2]), (7, words[3]), (9, words[4]), (2, words[5]), (None, None)}
    assert len(got) == len(wanted) and {(r.doc_id, r.text) for r in got} == wanted


def test_pipeline_stages(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    seen = {}
    for name, stage in corpus_pipeline.STAGES:
        docs = corpus_pipeline.saved(stage(spark, docs, small_dir), "stage")
        seen[name] = docs
        if name != "packing":
            assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
    assert seen["near copies"].count() == seen["near copies"].select("doc_id").distinct().count()
    left = find_secrets(seen["secrets"]).selectExpr("explode(secrets) s").where(f"s.kind <> {KINDS.index('endpoint')}")
    assert left.count() == 0 and seen["secrets"].count() == seen["near copies"].count()
    assert seen["packing"].select("ids").first()["ids"]


def test_stages_keep_columns_named_like_their_own(spark, small_dir):
    # Made-up documents and one made-up password that was never valid.
    texts = ["password: hunter22 " + "word " * 30, None, "", " ", *(" ".join(f"w{k}x{i}" for i in range(40)) for k in range(20))]
    own = ["score", "size", "secrets", "row_key", "predicted", "copies", "whole", "strong", "target"]
    rows = [(i if i != 3 else None, t, "en", f"s{i % 2}" if i % 5 else None, None, *(f"{c} {i}" for c in own)) for i, t in enumerate(texts)]
    schema = "doc_id long, text string, lang string, source string, n_chars long, " + ", ".join(f"{c} string" for c in own)
    docs = spark.createDataFrame([*rows, rows[5]], schema)
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.saved(stage(spark, docs, small_dir), "stage")
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars", *own], name
        kept = docs.collect()
        assert kept and all(r[c] == f"{c} {r.score.split()[1]}" for r in kept for c in own)
        assert name != "near copies" or len({r.score for r in kept}) == len(kept) == 22  # three texts have no word
    assert not any("hunter22" in (r.text or "") for r in kept)


def test_stages_take_empty_tables(spark, small_dir):
    nothing = spark.read.parquet(f"{small_dir}/documents.parquet").where("false")
    for name, stage in corpus_pipeline.STAGES:
        assert stage(spark, nothing, small_dir).count() == 0, name


def test_indexes_skip_most_of_clustered_vectors():
    rng = np.random.default_rng(1)
    centers = rng.normal(size=(50, 64))
    points = np.repeat(centers, 100, axis=0) + rng.normal(scale=0.08, size=(5000, 64))
    rng.shuffle(points)
    unit = points / np.linalg.norm(points, axis=1, keepdims=True)
    reach = float(np.sqrt(2 - 2 * embedding_links.THRESHOLD))
    tree = embedding_links.build_tree(unit, iter(range(10_000)), reach / 4)
    sizes = np.bincount(embedding_links.descend(tree, unit), minlength=10_000)
    compare, _ = embedding_links.traverse(tree, reach)
    assert sum(sizes[a] * sizes[b] for a, b in compare) < 0.05 * len(unit) ** 2

    model = neighbours.CodeModel(points, 10)
    codes = model.codes(points)
    index = neighbours.CodeIndex(codes)
    found = [index.within(code, model.radius) for code in codes[:100]]
    assert np.mean([len(rows) for rows in found]) < 0.05 * len(points)
    near = [np.argsort(((points - point) ** 2).sum(axis=1))[:11] for point in points[:100]]
    assert np.mean([np.isin(wanted, rows).mean() for wanted, rows in zip(near, found, strict=True)]) > 0.95
