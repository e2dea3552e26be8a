"""Spelling variants: words that differ by one inserted, deleted or replaced character.

The vocabulary is kept as two tries, one of the words and one of the reversed
words, each stored as a distributed table of edges.  An edge leads over all
characters up to the next fork.  Two near words share half of their characters
at the start or at the end, so each word looks for neighbours only at the forks
in its second half, in both tries.

The search joins a table of states (word, position, node, edits) with the edges,
level by level.  At a fork a word may leave its own path by one edit; from there
on the edges have to spell the rest of the word.  An edge also has a 64-bit filter
of the endings of the words behind it, which drops most states that would not
reach a word.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from os.path import commonprefix

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidepool.session import stage

LEAST_LENGTH, LEAST_COUNT, RATIO = 7, 2, 10
_START = 3  # forks before this many characters never matter: half of the shortest word
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def _fork_depths(words: DataFrame, descending: bool) -> DataFrame:
    """Columns way, key and depth: how many characters each key shares with the keys before it, at its forks.

    Keys with the same first characters are sorted in one task and read one after
    another; only the forks on the current path are held.
    """

    def forks(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        before, path = (None, ""), []
        for frame in frames:
            found = []
            for way, key in zip(frame["way"], frame["key"]):
                shared = len(commonprefix((before[1], key))) if before[0] == way else 0
                while path and path[-1] > shared:
                    path.pop()
                if shared >= _START and (not path or path[-1] < shared):
                    path.append(shared)
                # Words of nearly this length look for it in its second half only.
                found += [(way, key, depth) for depth in path if depth >= (len(key) - 1) // 2]
                before = way, key
            yield pd.DataFrame(found, columns=["way", "key", "depth"])

    order = F.desc("key") if descending else F.asc("key")
    return words.repartition("way", F.left("key", F.lit(_START))).sortWithinPartitions("way", order).mapInPandas(
        forks, "way int, key string, depth int")


def _rest(text: str | Column, start: Column | int) -> Column:
    """The characters of a text after the first ``start``."""
    return F.substring(text, F.lit(start) + 1 if isinstance(start, int) else start + 1, F.lit(1 << 30))


def _mark(ending: Column) -> Column:
    """One of 64 bits for an ending."""
    return F.call_function("shiftleft", F.lit(1).cast("long"), F.pmod(F.xxhash64(ending), F.lit(64)).cast("int"))


def _tries(words: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The forks on each word's path (way, key, depth, node) and the edges of both tries.

    An edge starts at ``node`` and spells ``label``.  It leads to the fork ``child``
    or, if that is NULL, ends at the word ``target``.
    """
    ways = words.select(F.explode(F.array(
        F.struct(F.lit(0).alias("way"), F.col("word").alias("key")),
        F.struct(F.lit(1).alias("way"), F.reverse("word").alias("key")))).alias("w")).select("w.*")
    ways = stage(ways, "spelling-keys")
    depths = _fork_depths(ways, False).unionByName(_fork_depths(ways, True))
    per_key = stage(depths.groupBy("way", "key").agg(F.sort_array(F.collect_set("depth")).alias("depths")), "spelling-forks")
    node = lambda depth: F.xxhash64("way", F.left("key", depth))
    forks = per_key.select("way", "key", F.posexplode("depths").alias("i", "depth"), F.get("depths", F.col("i") + 1).alias("next"))
    own = forks.withColumn("node", node(F.col("depth")))
    end = F.coalesce("next", F.length("key"))
    last = F.col("next").isNull()
    edges = own.groupBy(
        "node", F.substring("key", F.col("depth") + 1, end - F.col("depth")).alias("label"),
        F.when(~last, node(F.col("next"))).alias("child"), F.when(last, F.col("key")).alias("target"),
    ).agg(F.bit_or(_mark(_rest(F.col("key"), end))).alias("endings"))
    return own.select("way", "key", "depth", "node"), stage(edges, "spelling-edges")


def _reaches(ending: Column) -> Column:
    """Whether a word behind the edge may end like this; an edge that ends a word leaves nothing."""
    open_end = F.col("child").isNotNull() | (ending == "")
    return open_end & (F.col("endings").bitwiseAND(_mark(ending)) != 0)


def _off_the_path(forks: DataFrame, edges: DataFrame) -> DataFrame:
    """States after one edit at a fork: a character replaced, added or left out, and then an edge."""
    rest, label, size = _rest(F.col("key"), F.col("depth")), F.col("label"), F.length("label")
    tail, after = _rest(rest, 1), _rest(label, 1)
    ways = {  # characters of the word used up, and whether edge and word agree
        "replaced": (size, (rest != "") & (label != "") & tail.startswith(after)),
        "added": (size - 1, (label != "") & rest.startswith(after)),
        "left_out": (size + 1, (rest != "") & tail.startswith(label)),
    }
    steps = [F.when(fits & _reaches(_rest(rest, used)), F.col("depth") + used) for used, fits in ways.values()]
    met = forks.where(F.col("depth") >= F.floor(F.length("key") / 2)).join(edges, "node").where(F.left(label, F.lit(1)) != F.left(rest, F.lit(1)))
    reached = met.select("way", "key", F.explode(F.array_distinct(F.array_compact(F.array(*steps)))).alias("position"), "child", "target")
    return reached.select("way", "key", "position", F.col("child").alias("node"), F.lit(1).alias("edits"), "target")


def _along(states: DataFrame, edges: DataFrame) -> DataFrame:
    """States one edge further on, where edges have to spell the word."""
    rest, end = _rest(F.col("key"), F.col("position")), F.col("position") + F.length("label")
    moved = states.drop("target").join(edges, "node").where(rest.startswith(F.col("label")) & _reaches(_rest(F.col("key"), end)))
    return moved.select("way", "key", end.alias("position"), F.col("child").alias("node"), "edits", "target")


def near_words(words: DataFrame) -> DataFrame:
    """Columns word and near: all pairs of words, both ways round, that differ by one character.

    Column ``word`` of the input has distinct words of at least six characters.
    """
    forks, edges = _tries(words)
    states, found = stage(_off_the_path(forks, edges), "spelling-states"), []
    while True:
        found.append(states.where("target is not null"))
        going = states.where("node is not null")
        if going.isEmpty():
            break
        states = stage(_along(going, edges), "spelling-states")
    text = lambda key: F.when(F.col("way") == 0, F.col(key)).otherwise(F.reverse(key))
    pairs = reduce(DataFrame.unionByName, found).select(text("key").alias("word"), text("target").alias("near")).distinct()
    # Forks are known by a hash, so that two of them might be taken for one.
    return pairs.where(F.levenshtein("word", "near", 1) == 1)


def occurrences(docs: DataFrame, *keep: str, least_length: int = LEAST_LENGTH) -> DataFrame:
    """A row for each run of Latin letters of at least ``least_length``, A to Z lower-cased, as ``word``; a NULL text has none."""
    runs = F.regexp_extract_all("text", F.lit(f"([A-Za-z\u00C0-\u00FF]{{{least_length},}})"))
    return docs.select(*keep, F.explode(runs).alias("word")).withColumn("word", F.translate("word", _UPPER, _LOWER))


def count_words(found: DataFrame, least_length: int = LEAST_LENGTH, least_count: int = LEAST_COUNT) -> DataFrame:
    """Columns word and n of all words that are long and frequent enough."""
    return found.where(F.length("word") >= least_length).groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= least_count)


def _roots(forms: DataFrame) -> DataFrame:
    """Columns word and root: the last form on the way from each word; every pass doubles the steps taken."""
    roots = stage(forms.select("word", F.col("form").alias("root")), "spelling-roots")
    while True:
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("last"))
        further = roots.join(onward, "root")
        if further.isEmpty():
            return roots
        roots = stage(roots.join(onward, "root", "left").select("word", F.coalesce("last", "root").alias("root")), "spelling-roots")


def group_variants(counted: DataFrame, ratio: int = RATIO) -> DataFrame:
    """Columns word, form, root, n, n_near and form_n for each row (word, n) of ``counted``.

    ``form`` is the most frequent near word (of equals the first in code point
    order) if it occurs at least ``ratio`` times as often; ``root`` is where
    following forms ends, the word itself if it has no form.  Words have to be
    distinct and of at least six characters.
    """
    counted = stage(counted, "spelling-words")
    near = near_words(counted.select("word")).join(counted.select(F.col("word").alias("near"), F.col("n").alias("near_n")), "near")
    best = near.groupBy("word").agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("n"), "near")).alias("best"))
    usual = -F.col("best.n") >= F.col("n") * ratio
    known = stage(counted.join(best, "word", "left").select(
        "word", F.when(usual, F.col("best.near")).alias("form"), "n", F.coalesce("n_near", F.lit(0).cast("long")).alias("n_near"),
        F.when(usual, -F.col("best.n")).alias("form_n")), "spelling-forms")
    return known.join(_roots(known.where("form is not null")), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
