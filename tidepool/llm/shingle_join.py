"""Near-duplicate documents by an exact Jaccard join of their word shingles.

Sets of high similarity must share a token among the first few of each, whatever
order the tokens are in (prefix filter).  Here they have to do so in three orders:
one by rarity over the corpus, which finds candidates, and by ascending and by
descending hash, which candidates have to pass as well before their whole sets are
compared.  The place of the first shared token also bounds how many can follow it.

Documents with equal sets are one class.  Classes meet in a bucket for each shared
token.  A group of near copies would give a pair for any two of them, so buckets
are worked off in rounds: classes that are not yet linked to the bucket's largest
group are compared with one class of it, then with a few, until little is left or
nothing more is linked.  The last round compares what is still apart with all of the bucket.
A bitmap of each set first rules out pairs that lack too many tokens, so whole sets
are shuffled for few pairs; a link is never lost, and what is linked already is never
compared again.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.llm.components import connected
from tidepool.llm.word_hashes import join_texts, mix, run_hashes, word_hashes
from tidepool.session import bound_batches, read_table, stage

WORDS, PERCENT = 4, 85
BUCKETS = 1 << 16
DRAWN = 8  # classes of a bucket that a round compares with
_BIT_WORDS = 32
_PER_ROW = 1000  # comparisons of bitmaps that the last round may make for each row
_FEW = 1_000_000  # rows of numbers that may be sent to every task
_PIECE = 1 << 19


def _pieces(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The rows of ``frames`` with about _PIECE characters of text at once, so that a task never holds the shingles of many texts."""
    for frame in frames:
        sizes = frame["text"].str.len().fillna(0).to_numpy(dtype=np.int64) if len(frame) else np.zeros(0, dtype=np.int64)
        piece = np.cumsum(sizes) // _PIECE
        cuts = [0, *(np.flatnonzero(piece[1:] != piece[:-1]) + 1), len(frame)]
        for a, b in zip(cuts[:-1], cuts[1:]):
            yield frame.iloc[a:b]


def _every_shingle(texts: Iterable[str | None], words: int) -> Iterator[np.ndarray]:
    """For each text the 64-bit hashes of its shingles in their order, repeats included."""
    flat, begins = join_texts([(t or "").encode("utf-8", "replace") for t in texts], lower=True)
    starts, hashes = word_hashes(flat, b" \t\n\v\f\r")
    runs, bounds = run_hashes(hashes, words), np.append(np.searchsorted(starts, begins), len(starts))
    for a, b in zip(bounds[:-1], bounds[1:]):
        few = 0 < b - a < words
        yield mix(run_hashes(hashes[a:b], b - a) + np.uint64(b - a)) if few else runs[a : max(b - words + 1, a)]


def _distinct(tokens: np.ndarray) -> np.ndarray:
    """The different ``tokens`` in ascending order; sorting takes a fraction of the time of np.unique, which hashes them first."""
    tokens = np.sort(tokens)
    return tokens[np.append(True, tokens[1:] != tokens[:-1])] if len(tokens) else tokens


def shingles(texts: Iterable[str | None], words: int = WORDS) -> list[np.ndarray]:
    """Sorted 64-bit hashes of each text's distinct shingles: ASCII letters lower-cased, words cut at ASCII white space.

    A text of fewer words has one shingle, all of it; one without words has none.
    """
    return [_distinct(found) for found in _every_shingle(texts, words)]


def _nodes(sets: list[np.ndarray]) -> np.ndarray:
    """A signed hash of each set, which stands for its class."""
    return np.array([xxhash.xxh64_intdigest(s.tobytes()) for s in sets], dtype=np.uint64).view(np.int64)


def _bucket(tokens: np.ndarray) -> np.ndarray:
    return (tokens >> np.uint64(48)).astype(np.int64)


def _prefix(tokens: np.ndarray, ranks: np.ndarray, percent: int) -> np.ndarray:
    """The rarest tokens, the rarest first, as many as a similar set cannot all lack."""
    size = len(tokens) - -(-percent * len(tokens) // 100) + 1 if len(tokens) else 0
    return tokens[np.argsort(ranks[_bucket(tokens)], kind="stable")[:size]].view(np.int64)


def _ranks(docs: DataFrame, words: int) -> np.ndarray:
    """For each bucket of tokens its rank by the number of their occurrences, the rarest first."""

    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found = np.zeros(BUCKETS, dtype=np.int64)
        for frame in _pieces(frames):
            for each in _every_shingle(frame["text"], words):
                np.add.at(found, _bucket(each), 1)
        yield pd.DataFrame({"bucket": np.arange(BUCKETS), "n": found})[found > 0]

    counted, found = np.zeros(BUCKETS, dtype=np.int64), docs.select("text").mapInPandas(count, "bucket int, n long")
    for row in found.groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        counted[row.bucket] = row.n
    ranks = np.empty(BUCKETS, dtype=np.uint16)  # short numbers are sorted faster
    ranks[np.argsort(counted, kind="stable")] = np.arange(BUCKETS)
    return ranks


def _sets(docs: DataFrame, ranks: np.ndarray, words: int, percent: int) -> DataFrame:
    """Columns doc_id, node (a hash of the set), n (its size) and rare (its first tokens by rarity)."""

    def read(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in _pieces(frames):
            found = shingles(frame["text"], words)
            yield pd.DataFrame({
                "doc_id": frame["doc_id"], "node": _nodes(found), "n": [len(s) for s in found], "rare": [_prefix(s, ranks, percent) for s in found]})

    return docs.select(F.col("doc_id").cast("long"), "text").mapInPandas(read, "doc_id long, node long, n long, rare array<long>")


def _bitmap(tokens: np.ndarray) -> np.ndarray:
    bits = np.zeros(64 * _BIT_WORDS, dtype=bool)
    bits[tokens % np.uint64(len(bits))] = True
    return np.packbits(bits, bitorder="little").view("<i8")


def _profiles(texts: DataFrame, words: int) -> DataFrame:
    """Columns node, tokens and bits: each class's whole set in ascending order, and a bitmap of it."""

    def read(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in _pieces(frames):
            found = shingles(frame["text"], words)
            yield pd.DataFrame({"node": _nodes(found), "tokens": [s.view(np.int64) for s in found], "bits": [_bitmap(s) for s in found]})

    return texts.select("text").mapInPandas(read, "node long, tokens array<long>, bits array<long>")


def _with_profiles(pairs: DataFrame, profiles: DataFrame, *columns: str) -> DataFrame:
    """``pairs`` (a, b) with ``columns`` of both sides; only profiles that are wanted are shuffled."""
    narrow, few = pairs, pairs.count() <= _FEW
    for side in ("a", "b"):
        own = profiles.select(F.col("node").alias(side), *[F.col(c).alias(f"{side}_{c}") for c in columns])
        pairs = pairs.join(own.join(F.broadcast(narrow.select(side).distinct()), side, "left_semi") if few else own, side)
    return pairs


def _links(pairs: DataFrame, profiles: DataFrame, percent: int) -> DataFrame:
    """The ``pairs`` (a, b, a_n, b_n) whose sets are similar: those that pass the bitmaps and the two other orders are compared as a whole."""
    marked = _with_profiles(pairs, profiles, "bits")
    lacking = lambda x, y: F.aggregate(
        F.zip_with(f"{x}_bits", f"{y}_bits", lambda own, other: F.bit_count(own.bitwiseAND(F.bitwise_not(other)))), F.lit(0), lambda n, more: n + more)
    likely = stage(marked.where(_enough(lacking, percent)).select("a", "b"), "shingle-likely")
    whole = _with_profiles(likely, profiles, "tokens")
    both = F.size(F.array_intersect("a_tokens", "b_tokens"))
    either = F.size("a_tokens") + F.size("b_tokens") - both
    size = lambda side: (F.size(f"{side}_tokens") - F.ceil(F.size(f"{side}_tokens") * F.lit(percent) / 100 - 1e-9) + 1).cast("int")
    lowest = lambda side: F.slice(f"{side}_tokens", 1, size(side))
    highest = lambda side: F.slice(f"{side}_tokens", -size(side), size(side))
    passing = F.arrays_overlap(lowest("a"), lowest("b")) & F.arrays_overlap(highest("a"), highest("b"))
    return whole.where(F.when(passing, both * 100 >= either * percent)).select("a", "b")


def _enough(lacking: Callable[[str, str], Column], percent: int) -> Column:
    """Whether sides a and b can be similar if each lacks at least ``lacking(one, other)`` of the other's tokens."""
    shared = (F.col("a_n") + F.col("b_n")) * percent
    return ((F.col("a_n") - lacking("a", "b")) * (100 + percent) >= shared) & ((F.col("b_n") - lacking("b", "a")) * (100 + percent) >= shared)


def _apart(known: DataFrame) -> DataFrame:
    """The rows of buckets with several groups, with each bucket's size and largest group (main, and its first class)."""
    groups = known.groupBy("token", "root").agg(F.count("*").alias("members"), F.min("node").alias("first"))
    buckets = groups.groupBy("token").agg(
        F.max(F.struct("members", "root", "first")).alias("main"), F.sum("members").alias("size"), F.count("*").alias("groups"))
    return stage(known.join(buckets.where("groups > 1").select(
        "token", "size", F.col("main.root").alias("main"), F.col("main.first").alias("first")), "token"), "shingle-buckets")


def _met(outside: DataFrame, others: DataFrame, percent: int, *bits: str) -> DataFrame:
    """Pairs (a, b, a_n, b_n) of classes in one bucket but in different groups that may be similar by size, place of the token and bitmap."""
    # The JVM never compiles long methods.  Bitmaps that can't be NULL and a single sum keep the loop over all pairs short enough.
    known = {b: F.coalesce(b, F.lit(0)) for b in bits}
    columns = {c: F.col(c) for c in ("node", "n", "at", "root")} | known | {"unmarked": F.col("n") - sum(map(F.bit_count, known.values()))}
    one = lambda rows, side: rows.select("token", *[value.alias(f"{side}_{c}") for c, value in columns.items()])
    close = (F.col("a_n") * 100 >= F.col("b_n") * percent) & (F.col("b_n") * 100 >= F.col("a_n") * percent)
    # Under the first token that two sets share, none of those before it are shared.
    close &= _enough(lambda x, y: F.col(f"{x}_at"), percent)
    if bits:
        # Each bit that only one set has stands for a token that the other lacks, so no more can be shared than common bits and tokens without a bit of their own.
        common = sum(F.bit_count(F.col(f"a_{b}").bitwiseAND(F.col(f"b_{b}"))) for b in bits)
        close &= (common + F.least("a_unmarked", "b_unmarked")) * (100 + percent) >= (F.col("a_n") + F.col("b_n")) * percent
    return one(outside, "a").join(one(others, "b"), "token").where((F.col("a_root") != F.col("b_root")) & close).select(
        F.col("a_node").alias("a"), F.col("b_node").alias("b"), "a_n", "b_n")


def _linked_classes(prefixes: DataFrame, profiles: DataFrame, percent: int) -> DataFrame:
    """Columns node and root for each class that is similar to another; ``prefixes`` has token, node, n and at, the token's place."""
    links = prefixes.select(F.col("node").alias("a"), F.col("node").alias("b")).where("false")
    live, round_no, linking = _apart(prefixes.withColumn("root", F.col("node"))), 0, True
    while True:
        rows, compared = live.agg(F.count("*"), F.sum(F.when(F.col("root") != F.col("main"), F.col("size")))).first()
        if not rows:
            return connected(links)
        last = round_no > 1 and (not linking or compared <= _PER_ROW * prefixes.count())
        if last:
            bits = [f"bits{i}" for i in range(_BIT_WORDS)]
            marked = live.join(profiles.select("node", *[F.get("bits", F.lit(i)).alias(b) for i, b in enumerate(bits)]), "node")
            marked = stage(marked, "shingle-bitmaps")
            pairs = _met(marked.where("root != main"), marked, percent, *bits)
        else:
            # The same few classes in all buckets of a group; at first one for each class, which links most small groups.
            drawn = F.pmod(F.xxhash64("node", F.lit(round_no)), F.lit(1 << 20)) * F.col("size") < DRAWN << 20
            few = live.where(F.col("node") == F.col("first") if round_no == 0 else drawn | (F.col("node") == F.col("first")))
            pairs = _met(live.where("root != main"), few, percent)
            pairs = pairs if round_no else pairs.groupBy("a", "a_n").agg(F.max(F.struct("b", "b_n")).alias("b")).select("a", "a_n", "b.*")
        found = stage(_links(stage(pairs.distinct(), "shingle-pairs"), profiles, percent), "shingle-links")
        links, linking, round_no = links.unionByName(found), not found.isEmpty(), round_no + 1
        roots = connected(links)
        if last:
            return roots
        live = _apart(live.select("token", "node", "n", "at").join(roots, "node", "left").withColumn("root", F.coalesce("root", "node")))


def near_duplicate_groups(docs: DataFrame, words: int = WORDS, percent: int = PERCENT) -> DataFrame:
    """Columns doc_id, n_shingles and component_id, one row for each row of ``docs``.

    Documents are linked if their sets have at least ``percent`` % of all their
    shingles in common; component_id is the smallest doc_id that can be reached
    over links, the document's own included.  NULL texts and texts without words
    are linked with nothing.  Rows with equal ids each get a row.  Sets that only
    rows without a doc_id have are linked with nothing and have no component_id.
    Sets are known by 64 bits, so among a billion different ones two may be taken
    for one another, with a chance of 3 %.
    """
    bound_batches(docs.sparkSession)
    found = stage(_sets(docs, _ranks(docs, words), words, percent), "shingle-sets")
    classes = stage(found.where("n > 0").groupBy("node").agg(
        F.min("doc_id").alias("first_id"), F.max("n").alias("n"), F.max("rare").alias("rare")), "shingle-classes")
    rare = classes.select("node", "n", F.posexplode("rare").alias("at", "token"))
    # The smaller of two similar sets has the first shared token among still fewer.
    early = (F.col("n") - F.col("at")) * (100 + percent) >= F.col("n") * (2 * percent)
    shared = rare.groupBy("token").agg(F.min("node").alias("least"), F.max("node").alias("most"), F.max(early).alias("early"))
    shared = shared.where("least != most and early").select("token")
    shared = stage(shared, "shingle-shared")
    met = rare.join(F.broadcast(shared) if shared.count() <= _FEW else shared, "token")
    prefixes = stage(met, "shingle-prefixes")
    wanted = stage(prefixes.select("node").distinct().join(classes, "node").select(F.col("first_id").alias("doc_id")).distinct(), "shingle-wanted")
    texts = docs.select("doc_id", "text").join(F.broadcast(wanted) if wanted.count() <= _FEW else wanted, "doc_id", "left_semi")
    roots = _linked_classes(prefixes, stage(_profiles(texts, words), "shingle-profiles"), percent)
    members = roots.unionByName(roots.select(F.col("root").alias("node"), "root").distinct())
    smallest = members.join(classes, "node").groupBy("root").agg(F.min("first_id").alias("component_id"))
    linked = stage(members.join(smallest, "root").select("node", "component_id"), "shingle-groups")
    ids = classes.join(linked, "node", "left").select("node", F.coalesce("component_id", "first_id").alias("component_id"))
    return found.join(ids, "node", "left").select("doc_id", F.col("n").alias("n_shingles"), F.coalesce("component_id", "doc_id").alias("component_id"))


def document_groups(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents with similar shingle sets among all stored under ``root``."""
    return near_duplicate_groups(read_table(spark, root, "documents"))
