"""Near-duplicate documents by SimHash fingerprints and a binary trie self-join.

A fingerprint has 64 bits; bit i is set if it is set in over half of the hashes
of the text's word shingles.  Near copies differ in few bits.  To find all
fingerprints within ``max_bits`` of each other, the bits are cut into
``max_bits + 2`` blocks.  Two fingerprints within the budget agree in at least
two blocks, so each pair of blocks gives a key, and fingerprints meet under
their keys.  There they form binary tries.  The join walks pairs of trie nodes
together, adds up the bits in which they differ, and leaves a pair as soon as
the budget is exceeded.  A task returns links from each fingerprint to the
smallest one it has reached, never all pairs of a group of copies.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.llm.components import connected
from tidepool.session import bound_batches, read_table, stage

BITS = 64
WORDS, MAX_BITS, SEED = 4, 4, 42
FRONTIER = 1 << 19


def fingerprint(text: str | None, words: int = WORDS, seed: int = SEED) -> int:
    """The fingerprint of one text: ASCII letters lower-cased, words cut at ASCII white space.

    A text of fewer than ``words`` words has one shingle, all of it; one without words has fingerprint 0.
    """
    found = (text or "").encode("utf-8", "replace").lower().split()
    if not found:
        return 0
    shingles = map(b" ".join, zip(*(found[i:] for i in range(words)))) if len(found) >= words else [b" ".join(found)]
    hashes = np.array([xxhash.xxh64_intdigest(s, seed) for s in shingles], dtype="<u8")
    set_bits = np.zeros(BITS, dtype=np.int64)
    for part in range(0, len(hashes), 1 << 16):
        block = hashes[part : part + (1 << 16)].view(np.uint8).reshape(-1, 8)
        set_bits += np.unpackbits(block, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(set_bits * 2 > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, words: int = WORDS) -> DataFrame:
    """Columns (doc_id, bits): the fingerprint of each row's text as a signed long."""

    def batches(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            bits = np.array([fingerprint(t, words) for t in frame["text"]], dtype=np.uint64)
            yield pd.DataFrame({"doc_id": frame["doc_id"], "bits": bits.view(np.int64)})

    bound_batches(docs.sparkSession)
    return docs.select("doc_id", "text").mapInPandas(batches, "doc_id long, bits long")


def _stars(size: int, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links from each linked entry to the first entry of its local component."""
    label = np.arange(size)
    while True:
        least = np.minimum(label[left], label[right])
        new = label.copy()
        np.minimum.at(new, left, least)
        np.minimum.at(new, right, least)
        np.minimum.at(new, label[left], least)
        np.minimum.at(new, label[right], least)
        new = new[new]
        if (new == label).all():
            break
        label = new
    node = np.flatnonzero(label != np.arange(size))
    return node, label[node]


def trie_links(group: np.ndarray, bits: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect all entries of one group within ``max_bits`` of each other.

    ``group`` and ``bits`` (unsigned) are sorted together and hold no pair twice.
    A trie node is a range of entries with equal leading bits.
    """
    size = len(bits)
    edge = np.flatnonzero(np.diff(group, prepend=group[:1] - 1) != 0) if size else np.zeros(0, dtype=np.int64)
    last = np.append(edge[1:], size)
    many = last - edge > 1
    roots = np.stack([edge[many], last[many], edge[many], last[many], np.zeros(many.sum(), dtype=np.int64)])
    stack = [(0, roots)]
    links = [np.zeros((2, 0), dtype=np.int64)]
    held = 0
    ones: dict[int, np.ndarray] = {}
    while stack:
        depth, nodes = stack.pop()
        if nodes.shape[1] > FRONTIER:
            half = nodes.shape[1] // 2
            stack += [(depth, nodes[:, :half]), (depth, nodes[:, half:])]
            continue
        a, a_end, b, b_end, _ = nodes
        leaf = (a_end - a == 1) & (b_end - b == 1)
        pair = nodes[:, leaf]
        near = np.bitwise_count(bits[pair[0]] ^ bits[pair[2]]) <= max_bits
        links.append(pair[:, near & (pair[0] != pair[2])][[0, 2]])
        held += links[-1].shape[1]
        if held > FRONTIER:
            links = [np.stack(_stars(size, *np.concatenate(links, axis=1)))]
            held = links[0].shape[1]
        a, a_end, b, b_end, differing = nodes = nodes[:, ~leaf]
        if not nodes.shape[1]:
            continue
        if depth not in ones:
            ones[depth] = np.concatenate(([0], np.cumsum((bits >> np.uint64(BITS - 1 - depth)) & np.uint64(1)))).astype(np.int64)
        count = ones[depth]
        a_mid, b_mid = a_end - (count[a_end] - count[a]), b_end - (count[b_end] - count[b])
        children = np.concatenate([
            np.stack([a, a_mid, b, b_mid, differing]),
            np.stack([a_mid, a_end, b_mid, b_end, differing]),
            np.stack([a, a_mid, b_mid, b_end, differing + 1]),
            np.stack([a_mid, a_end, b, b_mid, differing + 1])[:, a != b],
        ], axis=1)
        filled = (children[1] > children[0]) & (children[3] > children[2]) & (children[4] <= max_bits)
        alone = (children[0] == children[2]) & (children[1] - children[0] == 1)
        children = children[:, filled & ~alone]
        if children.shape[1]:
            stack.append((depth + 1, children))
    return _stars(size, *np.concatenate(links, axis=1))


def _block_masks(max_bits: int) -> list[int]:
    """For each pair of blocks, a mask of their bits."""
    cuts = [round(i * BITS / (max_bits + 2)) for i in range(max_bits + 3)]
    blocks = [(1 << hi) - (1 << lo) for lo, hi in zip(cuts, cuts[1:])]
    return [a | b for a, b in combinations(blocks, 2)]


def _signed(x: int) -> int:
    return x - (1 << BITS) if x >> (BITS - 1) else x


def near_links(distinct: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links (a, b) that connect all fingerprints of column ``bits`` within ``max_bits`` of each other."""
    keys = F.array(*[
        F.struct(F.lit(i).alias("part"), F.col("bits").bitwiseAND(F.lit(_signed(m))).alias("key"))
        for i, m in enumerate(_block_masks(max_bits))
    ])

    def batches(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = pd.concat([pd.DataFrame({"part": [], "key": [], "bits": []}, dtype=np.int64), *frames])
        bits = rows["bits"].to_numpy(np.int64).view(np.uint64)
        part, key = rows["part"].to_numpy(), rows["key"].to_numpy()
        order = np.lexsort((bits, key, part))
        part, key, bits = part[order], key[order], bits[order]
        group = np.cumsum((np.diff(part, prepend=-1) != 0) | (np.diff(key, prepend=0) != 0))
        node, root = trie_links(group, bits, max_bits)
        yield pd.DataFrame({"a": bits[node].view(np.int64), "b": bits[root].view(np.int64)})

    spread = distinct.select(F.explode(keys).alias("k"), "bits").select("k.part", "k.key", "bits")
    return spread.repartition("part", "key").mapInPandas(batches, "a long, b long")


def near_duplicate_groups(docs: DataFrame, words: int = WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """Columns doc_id, fingerprint (16 hex digits) and component_id, one row for each row of ``docs``.

    Documents whose fingerprints differ in at most ``max_bits`` bits are linked;
    component_id is the smallest doc_id that can be reached over links, the
    document's own included.  NULL and empty texts share fingerprint 0 and are
    linked like any others.  Rows with equal ids each get a row.  A group whose
    ids are all NULL has a NULL component_id.
    """
    found = stage(fingerprints(docs, words), "fingerprints")
    first = stage(found.groupBy("bits").agg(F.min("doc_id").alias("first_id")), "first-ids")
    roots = connected(near_links(first.select("bits"), max_bits))
    members = roots.select(F.col("node").alias("bits"), "root").unionByName(
        roots.select(F.col("root").alias("bits"), "root").distinct()
    )
    smallest = members.join(first, "bits").groupBy("root").agg(F.min("first_id").alias("component_id"))
    linked = members.join(smallest, "root").select("bits", "component_id")
    groups = first.join(linked, "bits", "left").select(
        "bits", F.coalesce("component_id", "first_id").alias("component_id")
    )
    return found.join(groups, "bits").select(
        "doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id"
    )


def keep_one_of_each_group(docs: DataFrame, words: int = WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """The rows of ``docs`` without near duplicates: of each group the smallest doc_id stays.

    Rows that share a doc_id are one document and stay or go together; rows without a doc_id stay.
    """
    groups = near_duplicate_groups(docs, words, max_bits)
    later = groups.where("doc_id != component_id").select("doc_id").distinct()
    return docs.join(stage(later, "near-duplicates"), "doc_id", "left_anti").select(*docs.columns)


def document_groups(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate groups of every document stored under ``root``."""
    return near_duplicate_groups(read_table(spark, root, "documents"))
