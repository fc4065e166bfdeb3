"""Plain-Python versions of the keyword and word-cloud rules, for checking the Spark jobs.

They run on pandas frames pulled from small test tables and follow the rules
row by row, with no shared code beyond the dictionary split function (which
has its own exhaustive test).
"""

from __future__ import annotations

import datetime as dt
import math
import re
from collections import Counter, defaultdict

import pandas as pd
import regex

from chatlens.operators.segment import make_splitter

STRICT = re.compile(r"^\d{4}-\d{2}-\d{2} ([01]\d|2[0-3]):[0-5]\d:[0-5]\d$")
HAN = regex.compile(r"\p{Han}+")
ASCII_ALNUM = re.compile(r"[0-9a-zA-Z]")
CLOUD_TOKEN = regex.compile(r"[\p{L}\p{Nd}_][\p{L}\p{Nd}_']*")


def parse_time(s):
    if not isinstance(s, str) or not STRICT.match(s):
        return None
    try:
        return dt.datetime.strptime(s, "%Y-%m-%d %H:%M:%S")
    except ValueError:
        return None


def unique_messages(raw: pd.DataFrame) -> pd.DataFrame:
    df = raw.copy()
    df["ts"] = df["str_time"].map(parse_time)
    df["_no_ts"] = df["ts"].isna()
    df["_no_name"] = df["remark"].isna() | (df["remark"] == "")
    df["_no_content"] = df["content"].isna()
    df["_no_type"] = df["msg_type"].isna()
    df = df.sort_values(["local_id", "_no_ts", "_no_name", "_no_content", "_no_type", "export_id"],
                        kind="stable")
    return df.drop_duplicates("local_id").drop(columns=["_no_ts", "_no_name", "_no_content", "_no_type"])


def text_messages(raw: pd.DataFrame) -> pd.DataFrame:
    """Timed texts with content, each from its copy with the smallest export_id."""
    df = raw.assign(ts=raw["str_time"].map(parse_time))
    df = df[df["ts"].notna() & (df["msg_type"] == 1) & df["content"].notna()]
    return df.sort_values(["local_id", "export_id"], kind="stable").drop_duplicates("local_id")


def topic_messages(raw: pd.DataFrame, msgs: pd.DataFrame | None = None) -> pd.DataFrame:
    names = defaultdict(set)
    for t, r in zip(raw["talker_id"], raw["remark"]):
        if isinstance(r, str) and r != "":
            names[t].add(r)
    if msgs is None:
        msgs = unique_messages(raw)
    msgs = msgs[(msgs["msg_type"] == 1) & msgs["ts"].notna()]
    keep = []
    for t, c in zip(msgs["talker_id"], msgs["content"]):
        if not isinstance(c, str):
            keep.append(True)
        else:
            keep.append(not any(n in c for n in names[t]))
    return msgs[keep]


def keyword_rows(raw: pd.DataFrame, dict_df: pd.DataFrame, stop_df: pd.DataFrame):
    """(talker_id, ts, remark, local_id, word) for every keyword occurrence."""
    freqs = dict(zip(dict_df["word"], dict_df["freq"]))
    split = make_splitter(freqs, sum(freqs.values()), max(len(w) for w in freqs))
    stops = set(stop_df.loc[stop_df["list_name"] == "base", "word"])
    out = []
    msgs = topic_messages(raw, text_messages(raw))
    for row in msgs.itertuples():
        if not isinstance(row.content, str):
            continue
        text = ASCII_ALNUM.sub("", row.content)
        for run in HAN.findall(text):
            for w in split(run):
                if 3 <= len(w) <= 7 and w not in stops:
                    out.append((row.talker_id, row.ts, row.remark, row.local_id, w))
    return out


def top_k(counter: dict, k: int):
    items = sorted(counter.items(), key=lambda kv: (-kv[1], kv[0].encode("utf-8")))
    return items[:k]


def hot_topics_monthly(raw, dict_df, stop_df, k=15):
    groups = defaultdict(Counter)
    for t, ts, _, _, w in keyword_rows(raw, dict_df, stop_df):
        groups[(t, ts.strftime("%Y-%m"))][w] += 1
    rows = []
    for (t, p), cnt in groups.items():
        for rank, (w, f) in enumerate(top_k(cnt, k), start=1):
            rows.append((t, p, rank, w, f))
    return sorted(rows)


# Word cloud rules.

def cloud_tokens(text):
    text = text if isinstance(text, str) else ""
    toks = []
    for t in CLOUD_TOKEN.findall(text):
        if t.lower().endswith("'s"):
            t = t[:-2]
        if t and not t.isdigit():
            toks.append(t)
    return toks


def fold(words):
    """Case and plural folding of a list of strings: (fused counts, standard form per key)."""
    d = defaultdict(dict)
    for w in words:
        d[w.lower()][w] = d[w.lower()].get(w, 0) + 1
    merged = {}
    for key in list(d.keys()):
        if key.endswith("s") and not key.endswith("ss") and key[:-1] in d:
            single = d[key[:-1]]
            for w, c in d[key].items():
                single[w[:-1]] = single.get(w[:-1], 0) + c
            merged[key] = key[:-1]
            del d[key]
    fused, standard = {}, {}
    for key, cases in d.items():
        best = min(cases.items(), key=lambda kv: (-kv[1], kv[0].encode("utf-8")))[0]
        fused[best] = sum(cases.values())
        standard[key] = best
    for plural, single in merged.items():
        standard[plural] = standard[single]
    return fused, standard


def llr(c12, c1, c2, n):
    if n <= c1 or n <= c2:
        return 0.0

    def lg(k, m, x):
        return k * math.log(max(x, 1e-10)) + (m - k) * math.log(max(1 - x, 1e-10))
    p, p1, p2 = c2 / n, c12 / c1, (c2 - c12) / (n - c1)
    return -2 * (lg(c12, c1, p) + lg(c2 - c12, n - c1, p) - lg(c12, c1, p1)
                 - lg(c2 - c12, n - c1, p2))


def cloud_terms(texts, stop_words, k=250, threshold=30.0):
    """Weighted terms of one conversation's texts."""
    stops = {w.lower() for w in stop_words}
    unis, pairs = [], []
    for text in texts:
        toks = cloud_tokens(text)
        pairs += [f"{a} {b}" for a, b in zip(toks, toks[1:])
                  if a.lower() not in stops and b.lower() not in stops]
        unis += [t for t in toks if t.lower() not in stops]
    counts, standard = fold(unis)
    pair_counts, _ = fold(pairs)
    orig = dict(counts)
    colloc = {}
    for pair, c in pair_counts.items():
        a, b = pair.split(" ")
        w1, w2 = standard[a.lower()], standard[b.lower()]
        score = llr(c, orig[w1], orig[w2], len(unis))
        if score > threshold:
            counts[w1] -= c
            counts[w2] -= c
            counts[pair] = c
            colloc[pair] = (c, score)
    kept = {t: f for t, f in counts.items() if f > 0}
    top = top_k(kept, k)
    if not top:
        return [], colloc, orig
    mx = top[0][1]
    return [(r, t, f, f / mx) for r, (t, f) in enumerate(top, start=1)], colloc, orig
