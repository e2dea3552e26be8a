"""Document quality by a text classifier combined with what is known of the site.

A logistic model judges each text alone.  Its probabilities, averaged by site
and by section of a site, show how good a site usually is.  Sites with few
documents say little, so their average is shrunk towards that of all documents,
and a section's towards its site's (hierarchical empirical Bayes).  The share
that is shrunk follows from the spread between sites.  The site's rate then
replaces the global rate as the prior of each of its documents.  A document's own
probability is left out of the rate that it is judged by.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from operator import eq

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.session import bound_batches, read_table, stage

LABELLED_TEXTS = 12_000
TELLING_WORDS = 200
LEAST_TEXTS = 5
THRESHOLD = 0.5
_NOT_WORD = bytes(c if chr(c).isalnum() and c < 128 or c >= 128 else 32 for c in range(256))
_KINDS = [re.compile(p) for p in (rb"[A-Z]", rb"[0-9]", rb"[!?]", rb"\|", rb"[#$%&*@<>={}\\^~]", rb"[.,;:]", rb"\s")]
_KIND_OF_BYTE = np.array([[bool(p.match(bytes([b]))) for b in range(256)] for p in _KINDS], dtype=np.float64)


@dataclass(frozen=True)
class TextModel:
    """Words that tell good from bad texts, and weights of the scaled features."""

    words: dict[bytes, int]
    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray


def _words(raw: bytes) -> list[bytes]:
    return raw.lower().translate(_NOT_WORD).split()


def features(text: str | None, words: dict[bytes, int]) -> np.ndarray:
    """Shares of character kinds, repetition, and which of ``words`` occur, over the whole text."""
    raw = (text or "").encode("utf-8", "replace")
    found = _words(raw)
    shares = _KIND_OF_BYTE @ np.bincount(np.frombuffer(raw, dtype=np.uint8), minlength=256) / max(1, len(raw))
    distinct = set(found)
    out = np.zeros(len(_KINDS) + 4 + len(words))
    out[: len(_KINDS)] = np.sqrt(shares)
    out[len(_KINDS) : len(_KINDS) + 4] = (
        sum(map(eq, found, found[1:])) / max(1, len(found)), len(distinct) / max(1, len(found)) ** 0.8,
        np.log1p(len(found)), len(raw) / max(1, len(found)) / 10,
    )
    for word in distinct & words.keys():
        out[len(_KINDS) + 4 + words[word]] = 1
    return out


def _telling_words(sample: DataFrame) -> dict[bytes, int]:
    """Words whose share of good texts departs most from that of all texts."""

    def counted(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            sets = [set(_words((t or "").encode("utf-8", "replace"))) for t in frame["text"]]
            yield pd.DataFrame({"word": [w for s in sets for w in s],
                                "good": np.repeat(frame["good"].to_numpy(float), [len(s) for s in sets])}
                               ).groupby("word", as_index=False)["good"].agg(["sum", "count"]).set_axis(
                                   ["word", "good", "n"], axis=1)

    share = F.lit(sample.agg(F.avg("good")).first()[0] or 0.0)
    spread = F.sqrt(F.col("n") * share * (1 - share)) + 1
    found = (
        sample.select("text", "good").mapInPandas(counted, "word binary, good double, n long")
        .groupBy("word").agg(F.sum("good").alias("good"), F.sum("n").alias("n")).where(F.col("n") >= LEAST_TEXTS)
        .orderBy(F.desc(F.abs(F.col("good") - F.col("n") * share) / spread), "word").limit(TELLING_WORDS).collect()
    )
    return {bytes(r.word): i for i, r in enumerate(found)}


def _fit(x: np.ndarray, y: np.ndarray, penalty: float = 3.0) -> np.ndarray:
    """Logistic regression weights (the last is the constant) by Newton steps with an L2 penalty."""
    x = np.column_stack([x, np.ones(len(x))])
    ridge = np.diag([penalty] * (x.shape[1] - 1) + [1e-6])
    w = np.zeros(x.shape[1])
    for _ in range(25):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p) + 1e-9)[:, None]).T @ x + ridge, x.T @ (y - p) - ridge @ w)
        w += step
        if np.abs(step).max() < 1e-6:
            break
    return w


def train(docs: DataFrame, labels: DataFrame, good: Column, limit: int = LABELLED_TEXTS) -> TextModel:
    """Fit the text model on at most ``limit`` labelled documents, chosen by a hash of their id.

    ``good`` is a condition on the columns of ``labels``; labels for which it is
    NULL, without a document, or without an id are ignored.  If no labelled
    document is left, the model gives every text a probability of one half.
    """
    chosen = (
        labels.select("doc_id", good.cast("int").alias("good")).where("doc_id is not null and good is not null")
        .orderBy(F.xxhash64("doc_id"), "doc_id", "good").limit(limit)
    )
    sample = stage(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").repartition(24), "labelled")
    words = _telling_words(sample)

    def measured(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            yield pd.DataFrame({"good": frame["good"], "x": [features(t, words).astype(np.float32) for t in frame["text"]]})

    rows = sample.select("good", "text").mapInPandas(measured, "good int, x array<float>").toPandas()
    if not len(rows):
        size = len(features(None, {}))
        return TextModel({}, np.zeros(size), np.ones(size), np.zeros(size + 1))
    x, y = np.stack(rows["x"].to_numpy()).astype(float), rows["good"].to_numpy(float)
    mean, scale = x.mean(axis=0), np.maximum(x.std(axis=0), 0.02)
    return TextModel(words, mean, scale, _fit((x - mean) / scale, y))


def _probabilities(texts: pd.Series, m: TextModel) -> np.ndarray:
    x = np.array([features(t, m.words) for t in texts]).reshape(len(texts), len(m.mean))
    z = np.clip((x - m.mean) / m.scale @ m.weights[:-1] + m.weights[-1], -30, 30)
    return 1 / (1 + np.exp(-z))


def text_score(spark: SparkSession, model: TextModel) -> Callable[[str], Column]:
    """The probability that a text alone is good, as a function of a column."""
    shared = spark.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(_probabilities(texts, shared.value))

    return score


def _logit(p: Column) -> Column:
    bounded = F.greatest(F.least(p, F.lit(1 - 1e-6)), F.lit(1e-6))
    return F.log(bounded / (1 - bounded))


def _prior_size(groups: DataFrame, within: float) -> float:
    """How many documents the parent's rate is worth, from the spread between groups (by moments)."""
    n, squares, between, count = groups.agg(
        F.sum("n"), F.sum(F.col("n") * F.col("n")), F.sum(F.col("n") * F.pow(F.col("total") / F.col("n") - F.col("parent"), 2)),
        F.count("*")).first()
    freedom = (n or 0) - (squares or 0) / max(1, n or 0)
    spread = max(0.0, (between or 0) - (count - 1) * within) / freedom if freedom > 0 else 0.0
    return min(1e6, max(1.0, within / spread)) if spread else 1e6


def site_priors(scored: DataFrame, site: str = "site", section: str = "section") -> Callable[[DataFrame], DataFrame]:
    """Adds p_site (the shrunk rate of the section's other documents) and p_good, p_text with that rate as the prior.

    The result takes the rows of ``scored``, which may have other columns besides.
    Sums per section are made before the shuffle and rates are joined back on
    (site, section); a NULL site or section is a group like any other.
    """
    sections = stage(scored.groupBy(site, section).agg(F.count("*").alias("n"), F.sum("p_text").alias("total"),
                                                       F.sum(F.col("p_text") * F.col("p_text")).alias("squares")), "sections")
    n, total, squares = sections.agg(F.sum("n"), F.sum("total"), F.sum("squares")).first()
    if not n:
        return lambda rows: rows.withColumns({"p_site": F.lit(None).cast("double"), "p_good": F.col("p_text")})
    rate = total / n
    within = max(1e-6, squares / n - rate * rate)
    sites = sections.groupBy(site).agg(F.sum("n").alias("n"), F.sum("total").alias("total")).withColumn("parent", F.lit(rate))
    size = _prior_size(sites, within)
    rates = sites.select(F.col(site).alias("_site"), ((F.col("total") + size * rate) / (F.col("n") + size)).alias("parent"))
    below = sections.join(rates, F.col(site).eqNullSafe(F.col("_site"))).drop("_site")
    size = _prior_size(below, within)
    priors = below.select(F.col(site).alias("_site"), F.col(section).alias("_section"),
                          (F.col("total") + size * F.col("parent")).alias("_total"), (F.col("n") + size).alias("_n"))
    priors = stage(priors, "priors")  # now known to be small, so that the rows are not shuffled for it
    others = F.greatest(F.col("_total") - F.col("p_text"), F.lit(0.0)) / (F.col("_n") - 1)
    odds = _logit(F.col("p_text")) - _logit(F.lit(rate)) + _logit(F.col("p_site"))
    return lambda rows: (
        rows.join(priors, F.col(site).eqNullSafe(F.col("_site")) & F.col(section).eqNullSafe(F.col("_section")))
        .withColumn("p_site", others).drop("_site", "_section", "_total", "_n").withColumn("p_good", 1 / (1 + F.exp(-odds)))
    )


def _scored(docs: DataFrame, labels: DataFrame) -> tuple[DataFrame, Callable[[str], Column]]:
    """Columns doc_id, site, section and p_text of ``docs``, and the function that gave p_text."""
    bound_batches(docs.sparkSession)
    score = text_score(docs.sparkSession, train(docs, labels, (F.col("quality") == 1) & (F.col("toxic") == 0)))
    return stage(docs.select("doc_id", F.col("source").alias("site"), F.col("lang").alias("section"), score("text").alias("p_text")), "scored"), score


def classify(docs: DataFrame, labels: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """Columns doc_id, p_text, p_site, p_good and keep, one row for each row of ``docs``.

    Good documents are labelled as of quality and not toxic.  The site is
    ``source``, its sections are its languages.  NULL and empty texts are judged
    like any other text.  Without any labelled document all are kept.
    """
    scored, _ = _scored(docs, labels)
    return site_priors(scored)(scored).select(
        "doc_id", "p_text", "p_site", "p_good", (F.col("p_good") >= threshold).alias("keep"))


def keep_good(docs: DataFrame, labels: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """The rows of ``docs`` that the classifier keeps; rows that share a rejected doc_id go together.

    Rows without a doc_id stay.  Texts are judged again in the scan that returns
    them: joining them with the decisions of the first scan would shuffle them all.
    """
    scored, score = _scored(docs, labels)
    judged, good = site_priors(scored), F.col("p_good") >= threshold
    split = judged(scored).where("doc_id is not null").groupBy("doc_id").agg(
        F.min(good).alias("all"), F.max(good).alias("any")).where("any and not all").select("doc_id")
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), F.col("source").alias("site"),
                       F.col("lang").alias("section"), score("text").alias("p_text"))
    kept = judged(rows).where(good | F.col("row.doc_id").isNull()).select("row.*")
    return kept.join(stage(split, "split-decisions"), "doc_id", "left_anti").select(*[F.col(f"`{c}`") for c in docs.columns])


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality of every document stored under ``root``."""
    return classify(read_table(spark, root, "documents"), read_table(spark, root, "labels"))
