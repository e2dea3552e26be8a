"""Document fingerprints from Lempel-Ziv phrases.

A text is parsed once from left to right into the phrases that a Lempel-Ziv (78)
compressor would put into its dictionary, with words as symbols.  Texts that
compress well together share phrases, so the overlap of two phrase sets tells
how alike two texts are.  A fingerprint keeps the smallest hashes of the phrase
set, from which the overlap is estimated.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SIZE = 64
# Scripts that put no spaces between words: Thai and Lao, Myanmar, Khmer, kana, and Han.
_UNSPACED = "\u0E00-\u0EFF\u1000-\u109F\u1780-\u17FF\u3040-\u30FF\u3400-\u4DBF\u4E00-\u9FFF\uF900-\uFAFF\U00020000-\U0003FFFF"
_ANY_UNSPACED = re.compile(f"[{_UNSPACED}]")
_SYMBOL = re.compile(rf"[{_UNSPACED}]|[^\s{_UNSPACED}]+")


def symbols(text: str) -> list[str]:
    """The words of a text; in scripts without spaces, its characters."""
    return _SYMBOL.findall(text) if not text.isascii() and _ANY_UNSPACED.search(text) else text.split()


def parse(text: str, known: set[str], phrase: str = "") -> tuple[list[str], str]:
    """Add the phrases of a text to ``known``; return the new ones and the unfinished phrase.

    Each phrase is the longest one that is known and one more symbol.
    """
    new: list[str] = []
    for symbol in symbols(text):
        phrase += symbol
        if phrase in known:
            phrase += " "
        else:
            known.add(phrase)
            new.append(phrase)
            phrase = ""
    return new, phrase


def _hashes(phrases: list[str]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh32_intdigest, phrases), dtype=">u4", count=len(phrases))


def _common_start(texts: Sequence[str]) -> int:
    """Length of a beginning that all texts share, up to a blank."""
    first, low, high = texts[0], 0, min(map(len, texts))
    while low < high:
        middle = (low + high + 1) // 2
        if all(t.startswith(first[low:middle], low) for t in texts):
            low = middle
        else:
            high = middle - 1
    return first.rfind(" ", 0, low) + 1


def fingerprints(texts: Sequence[str], size: int = SIZE) -> list[str]:
    """Fingerprints of versions of one text, each as if parsed alone; what all begin with is parsed once.

    A fingerprint lists the ``size`` smallest 32-bit phrase hashes in ascending
    order, 8 hex digits each.  A text without words has an empty one.
    """
    start = _common_start(texts) if len(texts) > 1 else 0
    known: set[str] = set()
    shared, open_phrase = parse(texts[0][:start], known)
    shared_hashes, found = _hashes(shared), []
    for text in texts:
        new, _ = parse(text[start:], known, open_phrase)
        known.difference_update(new)
        hashes = np.concatenate((shared_hashes, _hashes(new)))
        # A few more than needed, since two phrases may have one hash.
        most = min(len(hashes), 2 * size)
        found.append(np.unique(np.partition(hashes, most - 1)[:most] if most else hashes)[:size].astype(">u4").tobytes().hex())
    return found


def with_fingerprints(docs: DataFrame, versions: dict[str, str], others: dict[str, str] | None = None,
                      size: int = SIZE) -> DataFrame:
    """Replace text columns by their fingerprints; both mappings go from text column to result column.

    ``versions`` are columns with versions of one text, which mostly begin
    alike; ``others`` have any text.  Whole texts are read.  NULL texts and those
    without words have an empty fingerprint.  Other columns and repeated rows
    pass through; a column that has a result's name is replaced.
    """
    others = others or {}
    both = versions | others
    rest = [c for c in docs.columns if c not in both and c not in both.values()]
    fields = [f"`{c}` {docs.schema[c].dataType.simpleString()}" for c in rest]

    def batches(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            known: dict[str, str] = {}
            for texts in frame[list(versions)].fillna("").itertuples(index=False, name=None):
                if not all(t in known for t in texts):
                    known.update(zip(texts, fingerprints(texts, size)))
            for c in others:
                known.update((t, fingerprints([t], size)[0]) for t in frame[c].dropna().unique() if t not in known)
            yield frame[rest].assign(**{out: frame[c].fillna("").map(known).fillna("") for c, out in both.items()})

    return docs.select(*rest, *both).mapInPandas(batches, ", ".join(fields + [f"`{out}` string" for out in both.values()]))


def likeness(left: str | Column, right: str | Column, size: int = SIZE) -> Column:
    """Estimated overlap (0 to 1) of the phrase sets behind two fingerprints.

    Of the ``size`` smallest hashes of both sets together, the share that both
    hold.  Two empty fingerprints are alike (1), an empty and another are not (0).
    """

    def compare(a: pd.Series, b: pd.Series) -> pd.Series:
        return pd.Series([_overlap(x, y, size) for x, y in zip(a, b)], dtype=float)

    return F.pandas_udf(compare, "double")(left, right)


def _overlap(left: str, right: str, size: int) -> float:
    if left == right:
        return 1.0
    a, b = (np.frombuffer(bytes.fromhex(x or ""), dtype=">u4") for x in (left, right))
    both = np.union1d(a, b)[:size]
    return float(np.isin(np.intersect1d(a, b, assume_unique=True), both).sum()) / len(both)
