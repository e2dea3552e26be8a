"""Token counts that follow edits without counting a text again.

For each text a tree is kept.  Its leaves are blocks of pre-tokens (the matches
of the tokenizer's split pattern) with their lengths and token counts; each node
above holds the sums of its two children.  An edit goes down the tree to the
block where it begins, splits the text anew from a little before the edit until
a match ends where an old one ended, and updates the sums above the changed
blocks.
"""

from __future__ import annotations

import base64
from collections.abc import Callable, Iterator
from functools import lru_cache

import pandas as pd
import regex
import tiktoken
from pyspark.sql import DataFrame

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
BLOCK = 128
CONTEXT = 3  # characters that a match can look ahead
_SPLIT = regex.compile(SPLIT_PATTERN)


class CountTree:
    """Pre-token lengths and token counts of one text, summed over a binary tree of blocks."""

    def __init__(self, text: str, count: Callable[[str], int]):
        self.text, self.count, self.recounted = text, count, 0
        words = _SPLIT.findall(text)
        self.blocks = [[(len(w), count(w)) for w in words[i : i + BLOCK]] for i in range(0, len(words), BLOCK)] or [[]]
        self.base = 1 << (len(self.blocks) - 1).bit_length()
        self.sums = [(0, 0)] * (2 * self.base)
        for i, block in enumerate(self.blocks):
            self.sums[self.base + i] = self._total(block)
        for node in range(self.base - 1, 0, -1):
            self._add(node)

    @staticmethod
    def _total(block: list[tuple[int, int]]) -> tuple[int, int]:
        return sum(n for n, _ in block), sum(t for _, t in block)

    def _add(self, node: int) -> None:
        (a, b), (c, d) = self.sums[2 * node], self.sums[2 * node + 1]
        self.sums[node] = a + c, b + d

    def _set(self, block: int, leaves: list[tuple[int, int]]) -> None:
        self.blocks[block] = leaves
        node = self.base + block
        self.sums[node] = self._total(leaves)
        while node > 1:
            node //= 2
            self._add(node)

    @property
    def tokens(self) -> int:
        return self.sums[1][1]

    def _find(self, at: int) -> tuple[int, int, int]:
        """Block, leaf and start of the pre-token that holds character ``at`` (or of the end of the text)."""
        node, start = 1, 0
        while node < self.base:
            node *= 2
            if at >= start + self.sums[node][0] and self.sums[node + 1][0]:
                start += self.sums[node][0]
                node += 1
        block = node - self.base
        leaf = 0
        for leaf, (length, _) in enumerate(self.blocks[block]):
            if start + length > at:
                return block, leaf, start
            start += length
        return block, len(self.blocks[block]), start

    def edit(self, start: int, removed: int, inserted: str) -> None:
        """Replace ``removed`` characters from ``start`` on; both are cut to the text."""
        start = min(max(0, start), len(self.text))
        removed = min(max(0, removed), len(self.text) - start)
        # White space may be matched up to the end of its run, so begin before the run.
        before = start
        while before and self.text[before - 1].isspace():
            before -= 1
        block, leaf, at = self._find(max(0, before - CONTEXT))
        self.text = self.text[:start] + inserted + self.text[start + removed :]
        shift, edited = len(inserted) - removed, start + len(inserted)
        last, old, old_end = block, leaf, at  # the old pre-tokens before (last, old) end at old_end
        new: list[tuple[int, int]] = []
        end = at
        for match in _SPLIT.finditer(self.text, at):
            new.append((match.end() - match.start(), self.count(match.group())))
            end = match.end()
            while old_end + shift < end or old_end < start + removed:
                if old == len(self.blocks[last]):
                    if last + 1 == len(self.blocks):
                        break
                    last, old = last + 1, 0
                    continue
                old_end += self.blocks[last][old][0]
                old += 1
            if end >= edited and old_end + shift == end:
                break
        else:
            last, old = len(self.blocks) - 1, len(self.blocks[-1])
        self.recounted += len(new)
        rest = self.blocks[last][old:]
        head = self.blocks[block][:leaf]
        for i in range(block + 1, last + 1):
            self._set(i, [])
        self._set(block, head + new + rest)


@lru_cache(maxsize=2)
def _encoding(rank_file: str) -> tiktoken.Encoding:
    with open(rank_file, "rb") as lines:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, lines)}
    return tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})


def word_counter(rank_file: str, most: int = 500_000) -> Callable[[str], int]:
    """A function that counts the tokens of one pre-token and remembers up to ``most`` of them."""
    encode = _encoding(rank_file).encode_ordinary
    return lru_cache(maxsize=most)(lambda word: len(encode(word)))


def count_with_edits(docs: DataFrame, rank_file: str, edits: str = "edits") -> DataFrame:
    """Columns doc_id, n_tokens, n_tokens_edited and n_recounted, one row for each row of ``docs``.

    ``edits`` is an array of (start, removed, inserted), applied in order: from
    character ``start`` on, ``removed`` characters give way to ``inserted``.
    Places beyond the text are cut to it.  A NULL text is empty; NULL edits, and
    NULL parts of one, change nothing.  n_recounted says how many pre-tokens the
    edits made the tree count again.
    """

    def batches(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        count = word_counter(rank_file)
        for frame in frames:
            rows = []
            for text, changes in zip(frame["text"], frame["edits"]):
                tree = CountTree(text or "", count)
                before = tree.tokens
                for change in changes if changes is not None else ():
                    if change is not None:
                        tree.edit(int(change["start"] or 0), int(change["removed"] or 0), change["inserted"] or "")
                rows.append((before, tree.tokens, tree.recounted))
            found = pd.DataFrame(rows, columns=["n_tokens", "n_tokens_edited", "n_recounted"])
            found.insert(0, "doc_id", frame["doc_id"].to_numpy())
            yield found

    return docs.selectExpr("doc_id", "text", f"`{edits}` as edits").mapInPandas(
        batches, "doc_id long, n_tokens long, n_tokens_edited long, n_recounted long")
