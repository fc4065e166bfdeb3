"""The reports over whole tables, column by column, against plain versions on the smallest tables."""

from __future__ import annotations

import re
import zlib
from collections import defaultdict
from hashlib import sha256

import numpy as np
import pandas as pd
import pytest

from chatlens.llm import embedding_links, language, mixing, neighbours, packing, search, secrets, simhash, toxicity, urls

WORD = re.compile("[^\x20\x09-\x0D]+")


@pytest.fixture(scope="module")
def docs(spark, small_dir) -> pd.DataFrame:
    return spark.read.parquet(f"{small_dir}/documents.parquet").toPandas().set_index("doc_id", drop=False)


def held_out(doc_id: int) -> bool:
    return zlib.crc32(str(doc_id).encode()) % 5 == 0


def test_packed_documents(spark, small_dir, docs):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(packing.default_tokenizer())
    got = packing.packed_documents(spark, small_dir).toPandas()
    for doc_id, own in got.sort_values("start").groupby("doc_id"):
        ids = [*tokenizer.encode(docs["text"][doc_id] or "", add_special_tokens=False).ids, 0]
        assert (own["doc_tokens"] == len(ids)).all() and own["length"].sum() == len(ids)
        for r in own.itertuples():
            assert r.ids_crc32 == zlib.crc32(np.array(ids[r.start:r.start + r.length], "<u4").tobytes())
    filled = got.groupby("sequence_id")["length"].sum()
    assert set(got["doc_id"]) == set(docs["doc_id"]) and filled.max() <= 1024 and filled.mean() > 0.95 * 1024
    ordered = got.sort_values(["sequence_id", "offset"])
    assert (ordered.groupby("sequence_id")["length"].cumsum() - ordered["length"] == ordered["offset"]).all()


def test_models_judge_held_out_documents(spark, small_dir, docs):
    languages = language.document_languages(spark, small_dir).toPandas()
    scores = toxicity.toxicity_scores(spark, small_dir).toPandas()
    for got in (languages, scores):
        assert sorted(got["doc_id"]) == sorted(docs["doc_id"]) and got["score"].between(0, 1).all()
        assert got["held_out"].tolist() == [held_out(i) for i in got["doc_id"]]
    own = languages[languages["held_out"]].set_index("doc_id")
    known = docs["lang"].reindex(own.index).dropna()
    assert (own["lang_pred"].reindex(known.index) == known).mean() > 0.95
    assert (scores["predicted"] == (scores["score"] >= 0.5)).all()


def test_near_duplicate_groups(spark, small_dir, docs):
    got = simhash.simhash_components(spark, small_dir).toPandas().set_index("doc_id")
    prints = {i: simhash.fingerprint(t) & (1 << 64) - 1 for i, t in docs["text"].items()}
    assert all(got["fingerprint"][i] == f"{p:016x}" for i, p in prints.items())
    group = {i: i for i in prints}
    while True:
        new = {i: min(group[j] for j in prints if (prints[i] ^ prints[j]).bit_count() <= 2) for i in prints}
        if new == group:
            break
        group = new
    assert got["component_id"].to_dict() == group


def test_source_shares(spark, small_dir, docs):
    got = mixing.source_mix(spark, small_dir).toPandas().set_index("doc_id")
    size = docs["text"].map(lambda t: len(WORD.findall(t or "")))
    assert got["size"].to_dict() == size.to_dict()
    by_source = size.groupby(docs["source"]).sum()
    weights = {s: 1 + i % 3 for i, s in enumerate(sorted(by_source.index))}
    target, open_sources = {}, set(weights)
    while True:  # sources above three times their size stop there, and the others share the rest
        rest = size.sum() - sum(target.values())
        share = {s: rest * weights[s] / sum(weights[o] for o in open_sources) for s in open_sources}
        full = {s for s in open_sources if share[s] > 3 * by_source[s]}
        if not full:
            break
        target |= {s: 3 * by_source[s] for s in full}
        open_sources -= full
    target |= share
    for source, own in got.groupby(docs["source"]):
        assert own["target"].iloc[0] == pytest.approx(target[source]) and (own["source_size"] == by_source[source]).all()
        assert (own["taken"] <= 3 * own["size"]).all() and abs(own["taken"].sum() - target[source]) <= own["size"].max()


def test_secret_spans(spark, small_dir, docs):
    patterns = [("assign", re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I), 2, 6),
                ("access", re.compile("AKIA[A-Z0-9]+"), 0, 20), ("hex", re.compile("[0-9a-f]+"), 0, 24)]
    for row in secrets.secret_report(spark, small_dir).collect():
        spans = sorted((m.start(), k, m.end()) for k, (_, p, group, least) in enumerate(patterns)
                       for m in p.finditer(docs["text"][row.doc_id] or "") if len(m[group]) >= least)
        listed = [f"{patterns[k][0]}:{start}:{end}" for start, k, end in spans]
        assert row.base_sha256 == sha256(",".join(listed).encode()).hexdigest()
        assert [row.n_assign, row.n_access, row.n_hex] == [sum(k == i for _, k, _ in spans) for i in range(3)]
        assert set(listed) <= {*row.spans.split(",")}


def test_vector_reports(spark, small_dir):
    vectors = spark.read.parquet(f"{small_dir}/embeddings.parquet").toPandas().sort_values("vec_id")
    points, ids = np.array(vectors["embedding"].tolist(), "f8"), vectors["vec_id"].to_numpy()
    unit = points / np.linalg.norm(points, axis=1, keepdims=True)
    near = (unit @ unit.T >= 0.93) & (vectors["label"].to_numpy()[:, None] == vectors["label"].to_numpy())
    got = embedding_links.embedding_duplicates(spark, small_dir).toPandas().sort_values("vec_id")
    assert got["n_links"].tolist() == (near.sum(axis=1) - 1).tolist() and (got["kept"] == (got["vec_id"] == got["component_id"])).all()
    hits = total = 0
    for query, own in neighbours.embedding_neighbours(spark, small_dir).toPandas().sort_values("rank").groupby("query_id"):
        gaps = np.linalg.norm(points - points[ids == query], axis=1)
        exact = [i for _, i in sorted(zip(gaps, ids)) if i != query][:10]
        assert own["rank"].tolist() == list(range(1, len(exact) + 1)) and own["score"].is_monotonic_increasing
        assert own["score"].tolist() == pytest.approx([gaps[ids == i][0] for i in own["vec_id"]])
        hits, total = hits + len({*exact} & {*own["vec_id"]}), total + len(exact)
    assert hits >= 0.9 * total > 0


def test_page_verdicts(spark, small_dir):
    rules = {("com", "/"): "allow", ("example.com", "/en/"): "block", ("www.example.com", "/en/"): "allow", ("net", "/es/"): "block", ("net", "/fr/"): "block"}
    pages = spark.read.parquet(f"{small_dir}/pages.parquet").toPandas().set_index("page_id")["url"]
    seen = defaultdict(int)
    for row in urls.page_verdicts(spark, small_dir).collect():
        parts = re.fullmatch("(?s).*?://([^/?#]*)([^?#]*).*", pages[row.page_id] or "")
        host, path = (re.sub("[A-Z]", lambda c: c[0].lower(), parts[1]), parts[2]) if parts else ("", "")
        fits = [(len(h + p), h + p, v) for (h, p), v in rules.items() if (host == h or host.endswith("." + h)) and path.startswith(p)]
        assert (row.host, row.path, row.rule) == (host, path, max(fits)[1] if fits else None)
        assert not fits or row.verdict == max(fits)[2]
        seen[row.rule] += 1
    assert len(seen) > 2 and sum(seen.values()) == len(pages)


def test_benchmark_matches_hold_the_passages(spark, small_dir, docs):
    items = spark.read.parquet(f"{small_dir}/benchmark.parquet").toPandas().set_index("item_id")["text"]
    got = search.benchmark_matches(spark, small_dir).toPandas()
    assert set(got["item_id"]) == set(items.index) and got.groupby("item_id")["rank"].max().max() == 10
    for item_id, passage in items.items():
        holders = {i for i, t in docs["text"].items() if passage in (t or "")}
        assert not holders or holders & {*got.loc[got["item_id"] == item_id, "doc_id"]}
