"""Language identification by the nearest of several centroids per language.

A text becomes a vector of hashed letter trigrams, weighted by TF-IDF and scaled
to length one.  Labelled texts of each language are clustered, since one language
holds several kinds of text.  A text gets the language of the centroid with the
largest cosine, and counts as rejected if it lies further from that centroid
than nearly all texts of the language do from centroids made without them.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidepool.session import read_table, stage

DIMENSIONS = 4096
TEXTS_PER_LANGUAGE = 400
CENTROIDS = 3
FOLDS = 5
# At a few hundred texts a language, a much smaller share would be set by its one or two oddest texts.
REJECTED_SHARE = 0.01
UNDETERMINED = "und"
SLICE = 1 << 20


@dataclass(frozen=True)
class LanguageModel:
    """Centroids (unit rows), the language and the least accepted cosine of each, and the IDF weights."""

    languages: list[str]
    centroids: np.ndarray
    least: np.ndarray
    idf: np.ndarray


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """Lower-case code point of each letter, and a blank for all other code points."""
    table = np.full(0x110000, 32, dtype=np.uint32)
    for i in range(0x110000):
        c = chr(i)
        if c.isalpha():
            low = c.lower()
            table[i] = ord(low) if len(low) == 1 else i
    return table


def trigram_counts(text: str | None) -> np.ndarray:
    """Counts of hashed letter trigrams over the whole text; runs of other characters count as one blank."""
    counts = np.zeros(DIMENSIONS, dtype=np.float64)
    for start in range(0, len(text or ""), SLICE):
        part = " " + text[max(0, start - 2) : start + SLICE] + " "
        codes = _letters()[np.frombuffer(part.encode("utf-32-le", "surrogatepass"), dtype=np.uint32)]
        codes = codes[(codes != 32) | (np.append(codes[1:], 0) != 32)].astype(np.uint64)
        mixed = codes[:-2] * np.uint64(0x9E3779B1) ^ codes[1:-1] * np.uint64(0x85EBCA6B) ^ codes[2:] * np.uint64(0xC2B2AE35)
        bucket = ((mixed * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(52)).astype(np.int64)
        counts += np.bincount(bucket, minlength=DIMENSIONS)
    return counts


def _unit(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(np.linalg.norm(rows, axis=-1, keepdims=True), 1e-12)


def _weighted(counts: np.ndarray, idf: np.ndarray) -> np.ndarray:
    return _unit(np.log1p(counts) * idf)


def _clusters(rows: np.ndarray, count: int) -> np.ndarray:
    """Centroids of unit rows by spherical k-means."""
    chosen = [0]
    for _ in range(min(count, len(rows)) - 1):
        chosen.append(int((rows @ rows[chosen].T).max(axis=1).argmin()))
    centroids = rows[chosen]
    for _ in range(20):
        at = (rows @ centroids.T).argmax(axis=1)
        centroids = _unit(np.stack([rows[at == i].sum(axis=0) if (at == i).any() else centroids[i]
                                    for i in range(len(centroids))]))
    return centroids


def _least_cosine(rows: np.ndarray, count: int) -> float:
    """The cosine that all but ``REJECTED_SHARE`` of the unit rows reach to centroids made without them.

    A single row says nothing about other texts, so its limit is 0.
    """
    if len(rows) < 2:
        return 0.0
    part, near = np.arange(len(rows)) % FOLDS, np.empty(len(rows))
    for held_out in (part == i for i in range(min(FOLDS, len(rows)))):
        near[held_out] = (rows[held_out] @ _clusters(rows[~held_out], count).T).max(axis=1)
    return float(np.quantile(near, REJECTED_SHARE))


def train(labelled: DataFrame, text: str = "text", lang: str = "lang",
          per_language: int = TEXTS_PER_LANGUAGE, centroids: int = CENTROIDS) -> LanguageModel:
    """Learn centroids from rows with a text and a language.

    The model is fitted on at most ``per_language`` different texts of each
    language, chosen by a hash of the text; copies of a text count once, and rows
    without text or language are ignored.  If no row is left, the model knows no language.
    """
    known = (
        labelled.select(F.col(text).alias("text"), F.col(lang).alias("lang"))
        .where("text is not null and lang is not null").withColumn("hash", F.xxhash64("text"))
    )
    # Only hashes are shuffled to find different texts; the texts of the chosen ones are joined back.
    place = F.row_number().over(Window.partitionBy("lang").orderBy("hash"))
    chosen = known.select("lang", "hash").distinct().withColumn("place", place).where(F.col("place") <= per_language)
    sample = known.join(F.broadcast(chosen.drop("place")), ["lang", "hash"]).groupBy("lang", "hash").agg(F.min("text").alias("text"))

    def counted(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            yield pd.DataFrame({"lang": frame["lang"], "hash": frame["hash"], "counts": [trigram_counts(t) for t in frame["text"]]})

    vectors = stage(sample.mapInPandas(counted, "lang string, hash long, counts array<double>"), "trigrams")
    texts = vectors.count()
    if not texts:
        return LanguageModel([], np.zeros((0, DIMENSIONS)), np.zeros(0), np.ones(DIMENSIONS))
    seen = np.zeros(DIMENSIONS)
    for at, n in vectors.select(F.posexplode("counts").alias("at", "n")).where("n > 0").groupBy("at").count().collect():
        seen[at] = n
    idf = np.log((1 + texts) / (1 + seen)) + 0.1

    def clustered(key: tuple, frame: pd.DataFrame) -> pd.DataFrame:
        rows = _weighted(np.stack(frame.sort_values("hash")["counts"].to_numpy()), idf)
        return pd.DataFrame({"lang": key[0], "centroid": list(_clusters(rows, centroids)), "least": _least_cosine(rows, centroids)})

    model = vectors.groupBy("lang").applyInPandas(
        clustered, "lang string, centroid array<double>, least double").toPandas().sort_values("lang", kind="stable")
    return LanguageModel(model["lang"].tolist(), np.stack(model["centroid"].to_numpy()), model["least"].to_numpy(), idf)


def identify(docs: DataFrame, model: LanguageModel, text: str = "text", keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """Columns ``keep``, lang_pred, score and rejected, one row for each row of ``docs``.

    score is the cosine to the nearest centroid (0 to 1).  A NULL text and one
    without letters get language ``und`` and score 0 and are rejected, as do all
    texts if the model knows no language.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    schema = ", ".join(f"`{c}` {docs.schema[c].dataType.simpleString()}" for c in keep)

    def batches(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known = shared.value
        for frame in frames:
            rows = []
            for t in frame["_text"]:
                counts = trigram_counts(t)
                if not known.languages or not t or not any(map(str.isalpha, t)):
                    rows.append((UNDETERMINED, 0.0, True))
                    continue
                cosines = known.centroids @ _weighted(counts, known.idf)
                best = int(cosines.argmax())
                rows.append((known.languages[best], float(np.clip(cosines[best], 0, 1)), bool(cosines[best] < known.least[best])))
            found = pd.DataFrame(rows, columns=["lang_pred", "score", "rejected"], index=frame.index)
            yield pd.concat([frame[list(keep)], found], axis=1)

    return docs.select(*keep, F.col(text).alias("_text")).mapInPandas(
        batches, f"{schema}, lang_pred string, score double, rejected boolean")


def fold(doc_id: str = "doc_id", folds: int = 3) -> Column:
    """A stable fold number of each document, from the checksum of its id as text."""
    return F.pmod(F.crc32(F.col(doc_id).cast("string").cast("binary")), F.lit(folds))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Languages of all documents under ``root``, learned from two of three folds; the third is held out."""
    docs = read_table(spark, root, "documents").withColumn("held_out", F.coalesce(fold() == 1, F.lit(False)))
    model = train(docs.where(~F.col("held_out")))
    return identify(docs, model, keep=("doc_id", "held_out"))
