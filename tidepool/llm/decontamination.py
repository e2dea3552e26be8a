"""Benchmark passages in training documents, found by winnowing.

Every run of ``GRAM`` words is hashed, and of each ``WINDOW`` neighbouring
hashes the smallest is kept as a fingerprint.  A document and a benchmark item
that share a span of ``GRAM + WINDOW - 1`` words also share the smallest hash in
it, so joining fingerprints misses no such span.  Each hit is then extended
word by word to both sides, which also removes chance matches of hashes.

Fingerprints are looked up in the task that reads the document; only hits leave
it.  Texts with hits are read again to extend these.  Fingerprints of the
benchmark are a few numbers each and broadcast in blocks of a fixed number of rows.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.llm.sieve import sieve
from tidepool.session import read_table, stage

SPAN = 10
GRAM = 4
WINDOW = SPAN - GRAM + 1
BLOCK_ROWS = 400_000
_BETWEEN = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_PLACE_BITS = 30  # of a fingerprint; the others are hash
_EVERY_TEXT = 0


def words(text: str) -> Column:
    """Words of a text: runs of digits, letters and non-ASCII characters, A to Z lower-cased."""
    plain = F.coalesce(F.col(text), F.lit(""))
    # lower() also changes other letters, which only texts beyond ASCII have.
    low = F.when(F.length(plain) == F.octet_length(plain), F.lower(plain)).otherwise(F.translate(plain, _UPPER, _LOWER))
    return F.array_remove(F.split(low, _BETWEEN), "")


def _beside(step: int, join) -> Column:
    """Combine each element of ``_h`` with the one ``step`` places further (NULL beyond the end)."""
    return F.zip_with("_h", F.slice("_h", step + 1, F.greatest(F.size("_h") - step, F.lit(0))), join)


def _marks(texts: DataFrame, *columns: str) -> DataFrame:
    """A row for each kept hash of column ``words``: ``columns``, key (the hash) and at (its word position)."""
    mixed = lambda by: lambda a, b: F.shiftleft(a, by).bitwiseXOR(b)
    least = lambda a, b: F.least(a, b)
    placed = lambda x, i: F.shiftleft(x, _PLACE_BITS).bitwiseOR(i.cast("long"))
    hashed = texts.select(*columns, F.transform("words", lambda w: F.xxhash64(w)).alias("_h"))
    for step in (_beside(1, mixed(1)), _beside(2, mixed(2)), F.transform("_h", placed),
                 _beside(1, least), _beside(2, least), _beside(WINDOW - 4, least)):
        hashed = hashed.withColumn("_h", step)
    every = F.array(F.lit(_EVERY_TEXT).cast("long"))
    return hashed.select(*columns, F.explode(F.concat(every, F.array_distinct("_h"))).alias("mark")).select(
        *columns, F.shiftright("mark", _PLACE_BITS).alias("key"),
        F.col("mark").bitwiseAND(F.lit((1 << _PLACE_BITS) - 1)).cast("int").alias("at"))


def _agreeing(hit: Column, item: Column, start: int, step: int, most: int) -> Column:
    """How many words of text and item agree, one after another, from the hit (plus ``start``) on."""
    def same(d: Column) -> Column:
        by = start + d * step
        return F.coalesce((d < most) & (hit["at"] + by >= 0) & (hit["item_at"] + by >= 0)
                          & (F.get("words", hit["at"] + by) == F.get(item["item_words"], hit["item_at"] + by)), F.lit(False))

    return (F.array_position(F.transform(F.sequence(F.lit(0), F.lit(most)), same), False) - 1).cast("int")


def _span(hit: Column, item: Column) -> Column:
    """The words around a hit that text and item share; a short item must be there as a whole."""
    size = F.size(item["item_words"])
    back = _agreeing(hit, item, -1, -1, SPAN)
    on = _agreeing(hit, item, 0, 1, SPAN)
    return F.when(back + on >= F.least(size, F.lit(SPAN)), F.struct(
        item["item_id"].alias("item_id"), (hit["at"] - back).alias("first"), (hit["at"] + on - 1).alias("last")))


def _candidates(texts: DataFrame, items: DataFrame) -> DataFrame:
    """Columns doc_id, n_words and hits: where a fingerprint of an item stands in each document."""
    marks = stage(_marks(items.where(F.size("words") >= SPAN), "item").where(F.col("key") != _EVERY_TEXT)
                  .withColumnRenamed("at", "item_at").distinct(), "benchmark-marks")
    blocks = max(1, -(-marks.count() // BLOCK_ROWS))
    every = texts.sparkSession.range(1).select(
        F.lit(None).cast("long").alias("item"), F.lit(_EVERY_TEXT).cast("long").alias("key"), F.lit(None).cast("int").alias("item_at"))
    found = []
    own = _marks(texts.withColumn("n_words", F.size("words")), "doc_id", "n_words")
    for block in range(blocks):
        here = marks.where(F.pmod(F.xxhash64("key"), F.lit(blocks)) == block).select(every.columns)
        found.append(own.join(F.broadcast(here if block else here.unionByName(every)), "key").drop("key"))
    short = items.where(F.size("words") < SPAN)
    if not short.isEmpty():
        longest = F.array_max(F.transform("words", lambda w, i: F.struct(F.length(w), w.alias("word"), i.alias("item_at"))))
        anchors = short.select("item", longest.alias("a")).select("item", "a.word", "a.item_at")
        found.append(texts.select("doc_id", F.size("words").alias("n_words"), F.posexplode("words").alias("at", "word"))
                     .join(F.broadcast(anchors), "word").drop("word"))
    hit = F.struct("at", "item_at", "item")
    return reduce(DataFrame.unionByName, found).groupBy("doc_id").agg(
        F.max("n_words").cast("long").alias("n_words"),
        F.collect_list(F.when(F.col("item").isNotNull(), hit)).alias("hits"))


def find_benchmark(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Columns doc_id, n_words, n_hit, items and contaminated, one row for each doc_id.

    A word is hit if it lies in a span of SPAN words that also stands in a
    benchmark item, or in a whole item of fewer words.  ``items`` has the ids of
    those items as sorted strings.  NULL and empty texts have no words.  Rows
    that share a doc_id (or have none) count as one document: the longest gives
    n_words, and positions hit in any of them are united.
    """
    texts = docs.select("doc_id", words("text").alias("words"))
    items = stage(benchmark.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item_id"),
                                   words("text").alias("words")).where(F.size("words") > 0)
                  .withColumn("item", F.xxhash64("item_id", "words")).dropDuplicates(["item"]), "benchmark-words")
    candidates = stage(_candidates(texts, items), "benchmark-hits")
    # Only texts with hits are read again, to extend these.
    hits = candidates.select(F.col("doc_id").alias("_id"), F.explode("hits").alias("hit"))
    of_item = hits.groupBy("_id", "hit.item").agg(F.collect_set("hit").alias("hits")).join(
        items.select("item", "item_id", F.col("words").alias("item_words")), "item")
    near = stage(of_item.groupBy("_id").agg(F.collect_list(F.struct("item_id", "item_words", "hits")).alias("found")), "benchmark-items")
    texts = docs.where(sieve(near.select(F.xxhash64("_id")))(F.xxhash64("doc_id"))).select("doc_id", "text")
    extend = F.flatten(F.transform("found", lambda item: F.transform(item["hits"], lambda hit: _span(hit, item))))
    spans = texts.join(near, F.col("doc_id").eqNullSafe(F.col("_id"))).select("_id", "found", words("text").alias("words")).select(
        "_id", F.explode(extend).alias("s")).where("s is not null")
    places = F.collect_set(F.struct("s.first", "s.last"))
    extended = spans.groupBy("_id").agg(places.alias("places"), F.sort_array(F.collect_set("s.item_id")).alias("items"))
    positions = F.array_distinct(F.flatten(F.transform("places", lambda s: F.sequence(s["first"], s["last"]))))
    counted = extended.select("_id", F.size(positions).cast("long").alias("n_hit"), "items")
    return candidates.select("doc_id", "n_words").join(counted, F.col("doc_id").eqNullSafe(F.col("_id")), "left").select(
        "doc_id", "n_words", F.coalesce("n_hit", F.lit(0).cast("long")).alias("n_hit"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"), F.col("n_hit").isNotNull().alias("contaminated"))


def without_benchmark(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs`` without benchmark passages; rows that share a contaminated doc_id go together."""
    found = stage(find_benchmark(docs, benchmark).where("contaminated").select("doc_id"), "contaminated")
    touched = sieve(found.select(F.xxhash64("doc_id")))(F.xxhash64("doc_id"))
    row = docs.where(touched).select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"))
    clean = row.join(found, F.col("row.doc_id").eqNullSafe(F.col("doc_id")), "left_anti")
    return docs.where(~touched).unionByName(clean.select("row.*"))


def document_contamination(spark: SparkSession, root: str) -> DataFrame:
    """Benchmark passages in every document stored under ``root``, with a digest of the items' ids."""
    found = find_benchmark(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"), "contaminated")
