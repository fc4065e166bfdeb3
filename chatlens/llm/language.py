"""Identify languages as a mixture: how much of each document is in which language.

Every language has a model of letter trigrams, learned from labelled texts.  A
document is a mixture of languages, word by word: expectation-maximisation
estimates the proportions from the likelihood of each word under each language.
The set of languages is then chosen by penalised likelihood: the weakest language
is dropped as long as the text is explained nearly as well without it.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chatlens.llm.common import held_out, in_small_batches, read, saved, unit_draw, without

FIT_ROWS = 4000  # labelled texts read per language, at most about
BUCKETS = 1 << 16
UNKNOWN = "und"
EM_ROUNDS = 25
# Texts are worked on together, but no more than about this many letters at once.
CHUNK_LETTERS = 2_000_000


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """For every code point, whether it is a letter."""
    return np.array([chr(c).isalpha() for c in range(0x110000)])


def _words(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Trigram buckets of all letters, where each word starts among them, and each word's text number."""
    joined = "\n".join(["", *(t.lower() for t in texts), ""])
    codes = np.frombuffer(joined.encode("utf-32-le", "replace"), "<u4")
    letter = _letters()[codes]
    ends = np.cumsum([len(t.lower()) + 1 for t in texts])
    codes = np.where(letter, codes, 0).astype("u8")
    at = np.flatnonzero(letter)
    mixed = codes[at - 1] * np.uint64(0x9E3779B1) + codes[at] * np.uint64(0x85EBCA77) + codes[at + 1] * np.uint64(0xC2B2AE3D)
    starts = np.flatnonzero(~letter[at - 1])
    return (mixed * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(48)).astype("i8"), starts, \
        np.searchsorted(ends, at[starts] - 1, side="right")


def trigram_model(texts: DataFrame) -> tuple[list[str], np.ndarray]:
    """Languages and their log-probability per trigram bucket, from columns ``lang`` and ``text``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            frame = batch.to_pandas()
            for lang, own in frame.groupby("lang")["text"]:
                grams, _, _ = _words(list(own))
                totals[lang] = totals.get(lang, 0) + np.bincount(grams, minlength=BUCKETS)
        for lang, n in totals.items():
            used = np.flatnonzero(n)
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(used), pa.string()), pa.array(used),
                                              pa.array(n[used])], ["lang", "bucket", "n"])

    rows = (in_small_batches(texts).select("lang", "text").mapInArrow(count, "lang string, bucket long, n long")
            .groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toPandas())
    langs = sorted(rows["lang"].unique())
    counts = np.zeros((BUCKETS, len(langs)))
    counts[rows["bucket"], rows["lang"].map({k: i for i, k in enumerate(langs)}).astype("i8")] = rows["n"]
    return langs, np.log((counts + 0.1) / (counts.sum(axis=0) + 0.1 * BUCKETS))


def _proportions(p: np.ndarray, first: np.ndarray, share: np.ndarray, rounds: int) -> tuple[np.ndarray, np.ndarray]:
    """Expectation-maximisation for many texts at once: proportions, and log-likelihoods up to a constant.

    p: words x languages; first: each text's first word; share: texts x languages to start from.
    """
    n = np.diff(np.append(first, len(p)))
    text = np.repeat(np.arange(len(first)), n)
    for k in range(rounds + 1):
        joint = p * share[text]
        total = joint.sum(axis=1)
        if k == rounds:
            break
        new = np.add.reduceat(joint / total[:, None], first, axis=0) / n[:, None]
        moved, share = np.abs(new - share).max(), new
        if moved < 1e-3:
            rounds = k + 1
    return share, np.add.reduceat(np.log(total), first)


def mixtures(texts: list[str], model: np.ndarray) -> np.ndarray:
    """Proportion of each language in each text (texts x languages); all zero where there are no letters."""
    out = np.zeros((len(texts), model.shape[1]))
    grams, starts, owner = _words(texts)
    if not len(starts) or not model.shape[1]:
        return out
    logs = np.add.reduceat(model[grams], starts, axis=0)
    p = np.maximum(np.exp(logs - logs.max(axis=1, keepdims=True)), 1e-6)
    found, first, n = np.unique(owner, return_index=True, return_counts=True)
    share, fit = _proportions(p, first, np.full((len(found), model.shape[1]), 1 / model.shape[1]), EM_ROUNDS)
    # Each further language must gain half the log of the number of words, as in the Bayesian criterion.
    penalty = np.log(n + 1) / 2
    share[share < 1e-4] = 0
    share /= share.sum(axis=1, keepdims=True)
    open_texts = np.flatnonzero((share > 0).sum(axis=1) > 1)
    while len(open_texts):
        own = share[open_texts]
        weakest = np.where(own > 0, own, 2).argmin(axis=1)
        fewer = own.copy()
        fewer[np.arange(len(own)), weakest] = 0
        fewer /= fewer.sum(axis=1, keepdims=True)
        words = np.concatenate([np.arange(first[t], first[t] + n[t]) for t in open_texts])
        at = np.cumsum(n[open_texts]) - n[open_texts]
        new, new_fit = _proportions(p[words], at, fewer, EM_ROUNDS)
        better = new_fit + penalty[open_texts] >= fit[open_texts]
        share[open_texts[better]], fit[open_texts[better]] = new[better], new_fit[better]
        open_texts = open_texts[better & ((new > 0).sum(axis=1) > 1)]
    out[found] = share
    return out


def learn_languages(docs: DataFrame, rows: int = FIT_ROWS) -> tuple[list[str], np.ndarray]:
    """Trigram models from the ``text`` and non-null ``lang`` of ``docs``, about ``rows`` texts a language."""
    labelled = docs.where("lang is not null and text is not null").select("doc_id", "lang", "text")
    shares = saved(labelled.groupBy("lang").agg((F.lit(float(rows)) / F.count("*")).alias("_share")), "languages")
    chosen = labelled.join(shares, "lang").where(unit_draw(F.col("doc_id"), seed=11) <= F.col("_share"))
    return trigram_model(chosen)


def identify_languages(docs: DataFrame, langs: list[str], model: np.ndarray) -> DataFrame:
    """Add ``lang_pred``, its proportion ``score``, and ``mixture`` (language to proportion) to every document.

    Whole texts count.  A null text, or one without any letter, is ``und`` with
    score 0 and an empty mixture.  Columns of these names are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("lang_pred string, score double, mixture map<string, double>")
    def identify(texts: pd.Series) -> pd.DataFrame:
        rows, part, letters = [], [], 0
        for text in [*texts, None]:
            if text is None or letters > CHUNK_LETTERS:
                rows.append(mixtures(part, shared.value))
                part, letters = [], 0
            if text is not None:
                part.append(text)
                letters += len(text)
        share = np.concatenate(rows)
        best, known = share.argmax(axis=1) if langs else np.zeros(len(share), int), share.sum(axis=1) > 0
        return pd.DataFrame({
            "lang_pred": [langs[b] if k else UNKNOWN for b, k in zip(best, known, strict=True)],
            "score": np.minimum(share.max(axis=1, initial=0.0), 1.0),
            "mixture": [{langs[i]: float(row[i]) for i in np.flatnonzero(row)} for row in share]})

    names = ["lang_pred", "score", "mixture"]
    found = without(in_small_batches(docs), names).withColumn("_found", identify(F.coalesce("text", F.lit(""))))
    return found.select("*", "_found.*").drop("_found")


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """The language of every document, learned outside the held-out fifth."""
    docs = read(spark, base_dir, "documents").select("doc_id", "text", "lang")
    langs, model = learn_languages(docs.where(~held_out(F.col("doc_id"))))
    found = identify_languages(docs.select("doc_id", "text"), langs, model)
    return found.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score")
