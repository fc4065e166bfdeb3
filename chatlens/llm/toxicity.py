"""Score texts for toxicity with weak supervision.

1. Voters.  Word stems that occur mostly in toxic training texts become lexicon
   voters, next to a few fixed pattern voters (shouting, masked words, and so on).
   Stems, not words, so that inflected forms not seen in training count too.
2. Label model.  A generative model takes the voters and the given label as noisy
   votes on the true label.  Expectation-maximisation estimates each one's
   accuracy; voters that tend to vote together within a class are discounted by
   that correlation, so twenty stems of one copied text count about as one.
3. Classifier.  A linear classifier is fitted to the posterior labels and scores
   every text.

The fit reads at most about ``FIT_ROWS`` labelled texts, whatever the size of the
corpus; scoring is one pass without a shuffle.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from heapq import nsmallest

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chatlens.llm.common import held_out, in_small_batches, read, saved, unit_draw, without

FIT_ROWS = 10_000
MAX_STEMS = 300
STEM_LENGTHS = range(3, 11)
# Log-likelihood gain over the base rate that a stem needs; chance reaches it about once in 160,000.
MIN_GAIN = 12.0
PATTERNS = {
    "shouting": r"[A-Z]{4,}[^a-z\n]{1,3}[A-Z]{4,}",
    "outcry": r"[!?]{3,}",
    "masked word": r"[A-Za-z][*#@$]{2,}[A-Za-z]",
    "second person": r"\b[Yy]ou(?:'re| are) (?:an?|so|such)\b",
}
PENALTY = 0.1
# Texts with one label are copies if this many of their smallest three-word hashes agree.
MARK_HASHES = 3


@dataclass(frozen=True)
class ToxicityModel:
    """Stems and pattern names with a weight each, and the bias of the linear classifier."""

    stems: tuple[str, ...]
    weights: tuple[float, ...]
    bias: float


@lru_cache(maxsize=2)
def _automaton(stems: tuple[str, ...]):
    import ahocorasick

    found = ahocorasick.Automaton()
    for k, stem in enumerate(stems):
        found.add_word(stem, (k, len(stem)))
    if stems:
        found.make_automaton()
    return found


def votes(text: str | None, stems: tuple[str, ...]) -> list[int]:
    """Voters that fire on a whole text: stems at the start of a word, then patterns."""
    text = text or ""
    low, fired = text.lower(), set()
    if stems:
        for end, (k, length) in _automaton(stems).iter(low):
            if k not in fired and (end < length or not low[end - length].isalnum()):
                fired.add(k)
    fired.update(len(stems) + k for k, p in enumerate(PATTERNS.values()) if re.search(p, text))
    return sorted(fired)


def _mark(words: list[str]) -> list[int]:
    """The smallest hashes of a text's word triples, or the hash of all its words if it has under three."""
    import xxhash

    triples = {" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))}
    return [h >> 1 for h in nsmallest(MARK_HASHES, map(xxhash.xxh64_intdigest, triples))]


def _stems_of(texts: DataFrame) -> DataFrame:
    """``toxic``, ``mark`` and the distinct word starts of each text; copies mostly share their mark."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            marks, stems = [], []
            for text in batch.column(1).to_pylist():
                words = re.findall(r"\w+", (text or "").lower())
                marks.append(_mark(words))
                distinct = set(words)
                stems.append(list({w[:n] for n in STEM_LENGTHS for w in distinct if len(w) >= n}))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(marks, pa.list_(pa.int64())), pa.array(stems, pa.list_(pa.string()))],
                ["toxic", "mark", "stems"])

    return in_small_batches(texts).select("toxic", "text").mapInArrow(scan, "toxic double, mark array<long>, stems array<string>")


def lexicon(texts: DataFrame) -> tuple[str, ...]:
    """At most ``MAX_STEMS`` word starts that mark toxic texts, best first.

    Near copies with the same label count once.  Of starts found in exactly the same texts only the
    longest stays.
    """
    rows = saved(_stems_of(texts).dropDuplicates(["toxic", "mark"]), "stems")
    total, toxic = rows.agg(F.count("*"), F.sum("toxic")).first()
    if not toxic or toxic == total:
        return ()
    base = toxic / total
    counts = rows.select("toxic", F.explode("stems").alias("stem")).groupBy("stem").agg(
        F.sum("toxic").alias("t"), F.count("*").alias("n"))
    clean = F.col("n") - F.col("t")
    gain = (F.col("t") * F.log(F.col("t") / F.col("n") / base)
            + F.when(clean > 0, clean * F.log(clean / F.col("n") / (1 - base))).otherwise(0.0))
    best = (counts.where(F.col("t") > F.col("n") * base).withColumn("gain", gain).where(F.col("gain") >= MIN_GAIN)
            .orderBy(F.desc("gain"), F.desc(F.length("stem")), "stem").limit(MAX_STEMS * len(STEM_LENGTHS)).collect())
    kept: dict[str, tuple] = {}
    for r in best:
        if not any(s.startswith(r["stem"]) and c == (r["t"], r["n"]) for s, c in kept.items()):
            kept[r["stem"]] = (r["t"], r["n"])
    return tuple(kept)[:MAX_STEMS]


def posterior_labels(fired: np.ndarray, labels: np.ndarray, rounds: int = 20) -> np.ndarray:
    """Probability of the true label for each row of votes (rows x voters of 0 and 1).

    The given label is one more voter.  Accuracies start from the labels and are
    estimated anew from the posteriors; each voter's evidence is divided by one
    plus its correlations with the others within the classes.
    """
    x = np.column_stack([fired, labels])
    post = np.where(labels > 0, 0.95, 0.02)
    for _ in range(rounds):
        weights = np.stack([1 - post, post])
        size = weights.sum(axis=1, keepdims=True)
        rates = (weights @ x + 0.05) / (size + 1.0)  # rows: clean, toxic
        inside = x - weights.T @ rates
        spread = inside.T @ inside / len(x) + 1e-9 * np.eye(x.shape[1])
        scale = np.sqrt(np.diag(spread))
        together = np.abs(spread / np.outer(scale, scale))
        np.fill_diagonal(together, 0.0)
        together[together < 3 / np.sqrt(len(x))] = 0.0  # no more than chance
        discount = 1 / (1 + together.sum(axis=1))
        discount[-1] = 1.0
        yes, no = np.log(rates[1] / rates[0]), np.log((1 - rates[1]) / (1 - rates[0]))
        logit = np.log(size[1, 0] / size[0, 0]) + (x * yes + (1 - x) * no) @ discount
        new = 1 / (1 + np.exp(-np.clip(logit, -30, 30)))
        if np.abs(new - post).max() < 1e-4:
            return new
        post = new
    return post


def linear_fit(x: np.ndarray, target: np.ndarray, penalty: float = PENALTY) -> tuple[np.ndarray, float]:
    """Logistic regression on soft labels by Newton steps, with an L2 penalty on the weights."""
    x = np.column_stack([x, np.ones(len(x))])
    ridge = np.diag([penalty] * (x.shape[1] - 1) + [1e-3])
    w = np.zeros(x.shape[1])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + ridge, x.T @ (target - p) - ridge @ w)
        w += step * min(1.0, 5 / max(np.abs(step).max(), 1e-9))
        if np.abs(step).max() < 1e-6:
            break
    return w[:-1], float(w[-1])


def fit_toxicity(docs: DataFrame, labels: DataFrame, rows: int = FIT_ROWS) -> ToxicityModel:
    """Fit on the documents that ``labels`` (doc_id, toxic 0/1) marks, at most about ``rows`` of them.

    Where a document has several labels their mean counts, rounded.  Rows with a
    null id or label teach nothing.  Without any usable label every text scores
    the same low value.
    """
    marks = saved(labels.where("doc_id is not null and toxic is not null").groupBy("doc_id")
                  .agg(F.round(F.avg("toxic")).cast("double").alias("toxic")), "toxic-labels")
    share = min(1.0, rows / max(1, marks.count()))
    chosen = marks.where(unit_draw(F.col("doc_id"), seed=5) <= share)
    # The sample holds about ``rows`` ids at most, so it can go to every executor.
    texts = saved(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("toxic", "text"),
                  "toxic-sample")
    stems = lexicon(texts)

    def vote(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            fired = [votes(t.as_py(), stems) for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(fired, pa.list_(pa.int32()))],
                                             ["toxic", "fired"])

    sample = texts.mapInArrow(vote, "toxic double, fired array<int>").collect()
    width = len(stems) + len(PATTERNS)
    given = np.array([r["toxic"] for r in sample])
    if not len(given) or not 0 < given.sum() < len(given):
        return ToxicityModel(stems, (0.0,) * width, 3.0 if len(given) and given.all() else -3.0)
    fired = np.zeros((len(sample), width))
    for k, r in enumerate(sample):
        fired[k, r["fired"]] = 1.0
    weights, bias = linear_fit(fired, posterior_labels(fired, given))
    return ToxicityModel(stems, tuple(weights.tolist()), bias)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``score`` (0 to 1) and ``predicted`` (1 if the score is at least 0.5) to every document.

    Null and empty texts get the score of a text on which no voter fires.
    Columns of these names are replaced.
    """

    @F.pandas_udf("double")
    def score(texts):
        weights = np.array(model.weights)
        logits = np.array([weights[votes(t, model.stems)].sum() for t in texts]) + model.bias
        return type(texts)(1 / (1 + np.exp(-logits)))

    return (without(in_small_batches(docs), ["score", "predicted"]).withColumn("score", score(F.coalesce("text", F.lit(""))))
            .withColumn("predicted", (F.col("score") >= 0.5).cast("int")))


def training_labels(labels: DataFrame) -> DataFrame:
    """The labels that a model may learn from."""
    return labels.where(~held_out(F.col("doc_id"))).select("doc_id", "toxic")


def toxicity_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Toxicity of every document, from labels outside the held-out fifth."""
    docs = read(spark, base_dir, "documents").select("doc_id", "text")
    model = fit_toxicity(docs, training_labels(read(spark, base_dir, "labels")))
    return score_toxicity(docs, model).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", "predicted")
