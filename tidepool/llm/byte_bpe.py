"""Byte-level BPE encoding and decoding by replaying merges over a word list.

A corpus repeats its words, so merges are not replayed text by text.  Each task
gathers the distinct words of a batch of documents, lays their bytes end to end
and keeps an inverted index from token pair to the positions where it stands.
Merges are applied in rank order to all positions of a pair at once; only the
neighbours that a merge touches enter the index again.  Documents then look
their words up.  No row leaves its task, and memory is bounded by one batch.

A vocabulary is a rank file: one line for each token, its bytes in base64 and
its rank, which is also its id.  The path must be readable on every executor.
"""

from __future__ import annotations

import base64
import hashlib
import heapq
import os
from collections.abc import Iterator, Sequence
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession

from tidepool.session import bound_batches, read_table

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RANK_FILE = "byte_bpe_multi_50k.tiktoken"
NO_PAIR = 1 << 30
PIECE_BYTES = 4 << 20  # of a column that are encoded or decoded at once, which takes about thirty times as much memory
_AT_ONCE = 1 << 16  # pairs or parts of texts that are worked on in 64-bit numbers or Python objects at a time

_SPACE = r"[\x09-\x0d\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"
_CUT = b"\xff"  # never occurs in UTF-8


class Vocabulary:
    """Token bytes by id, ids by bytes, and the id that each mergeable pair becomes."""

    def __init__(self, path: str):
        with open(path, "rb") as lines:
            self.ids = {base64.b64decode(a): int(b) for a, b in map(bytes.split, lines)}
        self.size = max(self.ids.values()) + 1
        spelling = [b""] * self.size
        for token, i in self.ids.items():
            spelling[i] = token
        self.spelling = pa.array(spelling, pa.binary())
        self.of_byte = np.array([self.ids[bytes([b])] for b in range(256)], dtype=np.int32)
        pairs = {
            self.ids[token[:cut]] * self.size + self.ids[token[cut:]]: i
            for token, i in self.ids.items()
            for cut in range(1, len(token))
            if token[:cut] in self.ids and token[cut:] in self.ids
        }
        self.pair_keys = np.array(sorted(pairs), dtype=np.int64)
        self.pair_ids = np.array([pairs[k] for k in self.pair_keys.tolist()], dtype=np.int32)

    def merged(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The id of each pair's merged token, NO_PAIR where the pair doesn't merge."""
        ids = np.empty(len(left), dtype=np.int32)
        for i in range(0, len(left), _AT_ONCE):
            key = left[i : i + _AT_ONCE].astype(np.int64) * self.size + right[i : i + _AT_ONCE]
            at = np.minimum(np.searchsorted(self.pair_keys, key), len(self.pair_keys) - 1)
            ids[i : i + _AT_ONCE] = np.where(self.pair_keys[at] == key, self.pair_ids[at], np.int32(NO_PAIR))
        return ids


def replay_merges(words: Sequence[bytes], vocab: Vocabulary) -> pa.ListArray:
    """Token ids of each word (none of them empty): every merge in rank order over all words."""
    if not words:
        return pa.array([], pa.list_(pa.int32()))
    token = vocab.of_byte[np.frombuffer(b"".join(words), dtype=np.uint8)]
    ends = np.cumsum([len(w) for w in words])
    after = np.arange(1, len(token) + 1, dtype=np.int32)
    before = np.arange(-1, len(token) - 1, dtype=np.int32)
    after[ends - 1] = -1
    before[np.concatenate(([0], ends[:-1]))] = -1

    pair = np.full(len(token), NO_PAIR, dtype=np.int32)
    places: dict[int, list[np.ndarray]] = {}
    waiting: list[int] = []

    def enter(positions: np.ndarray) -> None:
        """Put positions into the index under the token that their pair becomes."""
        ids = pair[positions]
        known = ids != NO_PAIR
        positions, ids = positions[known], ids[known]
        if not len(ids):
            return
        order = np.argsort(ids, kind="stable")
        positions, ids = positions[order], ids[order]
        starts = [0, *(np.flatnonzero(ids[1:] != ids[:-1]) + 1).tolist()]
        for i, a, b in zip(ids[starts].tolist(), starts, [*starts[1:], len(ids)]):
            if i not in places:
                places[i] = []
                heapq.heappush(waiting, i)
            places[i].append(positions[a:b])

    inner = np.flatnonzero(after >= 0).astype(np.int32)
    pair[inner] = vocab.merged(token[inner], token[inner + 1])
    enter(inner)
    alive = np.ones(len(token), dtype=bool)
    while waiting:
        new = heapq.heappop(waiting)
        at = np.concatenate(places.pop(new))
        at = np.sort(at[pair[at] == new])
        at = at[np.diff(at, prepend=-1) != 0]
        if not len(at):
            continue
        right = after[at]
        if (right[:-1] == at[1:]).any():
            # A run such as "aaa" holds overlapping pairs: take them from the left.
            kept, taken = [], -1
            for k, (p, n) in enumerate(zip(at.tolist(), right.tolist())):
                if p != taken:
                    kept.append(k)
                    taken = n
            at, right = at[kept], right[kept]
        following = after[right]
        token[at], alive[right], pair[right], pair[at] = new, False, NO_PAIR, NO_PAIR
        after[at] = following
        has_next = following >= 0
        heads, following = at[has_next], following[has_next]
        before[following] = heads
        pair[heads] = vocab.merged(token[heads], token[following])
        previous = before[at]
        previous = previous[previous >= 0]
        pair[previous] = vocab.merged(token[previous], token[after[previous]])
        enter(np.concatenate((previous, heads)))

    offsets = np.concatenate(([0], np.cumsum(alive)[ends - 1])).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(token[alive]))


@lru_cache(maxsize=2)
def vocabulary(path: str) -> Vocabulary:
    """The vocabulary of a rank file, read once in each Python process."""
    return Vocabulary(path)


@lru_cache(maxsize=2)
def _splitter(pattern: str) -> regex.Pattern:
    return regex.compile(pattern)


def _cut_at_spaces(texts: pa.Array) -> pa.ListArray:
    """Cut texts before each space, where no match of the split pattern can cross.

    Matches only reach over such a cut where three white-space characters meet
    or two end the text; such a text stays whole.
    """
    whole = pc.match_substring_regex(texts, f"{_SPACE}{{3}}|{_SPACE}{{2}}$")
    raw = texts.cast(pa.large_binary())
    return pc.split_pattern(pc.if_else(whole, raw, pc.replace_substring(raw, b" ", _CUT + b" ")), _CUT)


def _joined(lists: pa.ListArray, groups: np.ndarray) -> pa.ListArray:
    """One list for each group of consecutive lists; ``groups`` has the groups' offsets."""
    return pa.ListArray.from_arrays(pa.array(lists.offsets.to_numpy()[groups]), lists.values)


def encode_texts(texts: pa.Array, vocab: Vocabulary, pattern: str = SPLIT_PATTERN) -> pa.ListArray:
    """Token ids of each text; every match of ``pattern`` is encoded by itself."""
    cut = _cut_at_spaces(texts.cast(pa.large_string()).fill_null(""))
    parts = cut.flatten().dictionary_encode()
    split = _splitter(pattern).findall
    number: dict[str, int] = {}
    members: list[int] = []
    sizes = [0]
    for part in (p for i in range(0, len(parts.dictionary), _AT_ONCE) for p in parts.dictionary.slice(i, _AT_ONCE).to_pylist()):
        part = part.decode("utf-8")
        for word in [part] if part[1:].isalpha() and part[0] == " " else split(part):
            members.append(number.setdefault(word, len(number)))
        sizes.append(len(members))
    words = [w.encode() for w in number]
    del number
    # A word that is itself a token needs no merges.
    single = np.array([vocab.ids.get(w, -1) for w in words], dtype=np.int32)
    replayed = replay_merges([w for w, i in zip(words, single.tolist()) if i < 0], vocab)
    known = pa.ListArray.from_arrays(pa.array(np.arange((single >= 0).sum() + 1, dtype=np.int32)),
                                     pa.array(single[single >= 0]))
    place = np.where(single < 0, np.cumsum(single < 0) - 1, len(replayed) + np.cumsum(single >= 0) - 1)
    of_word = pa.concat_arrays([replayed, known])
    of_part = _joined(of_word.take(pa.array(place[np.array(members, dtype=np.int64)])), np.array(sizes))
    return _joined(of_part.take(parts.indices), cut.offsets.to_numpy())


def decode_ids(ids: pa.ListArray, vocab: Vocabulary) -> pa.Array:
    """The bytes that each list of token ids stands for."""
    return pc.binary_join(pa.ListArray.from_arrays(ids.offsets, vocab.spelling.take(ids.values)), b"")


def _with_column(docs: DataFrame, source: str, out: str, kind: pa.DataType, sql_kind: str, make) -> DataFrame:
    """Add column ``out``, computed from about PIECE_BYTES of column ``source`` at once."""
    bound_batches(docs.sparkSession)
    names = [c for c in docs.columns if c != out]
    schema = ", ".join([f"`{c}` {docs.schema[c].dataType.simpleString()}" for c in names] + [f"`{out}` {sql_kind}"])

    def batches(found: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in found:
            size = batch.column(batch.schema.get_field_index(source)).nbytes
            rows = max(batch.num_rows * PIECE_BYTES // max(size, PIECE_BYTES), 1)
            for piece in (batch.slice(i, rows) for i in range(0, batch.num_rows, rows)):
                columns = [piece.column(piece.schema.get_field_index(c)) for c in names]
                new = make(piece.column(piece.schema.get_field_index(source))).cast(kind)
                yield pa.RecordBatch.from_arrays([*columns, new], names=[*names, out])

    return docs.mapInArrow(batches, schema)


def encode(docs: DataFrame, rank_file: str, text: str = "text", out: str = "token_ids") -> DataFrame:
    """Add ``out``: the token ids (array of int) of column ``text``.

    A NULL or empty text has no tokens (an empty array).  Rows are independent:
    repeated rows and NULLs in other columns pass through; a column already
    named ``out`` is replaced.
    """
    return _with_column(docs, text, out, pa.list_(pa.int32()), "array<int>",
                        lambda texts: encode_texts(texts, vocabulary(rank_file)))


def decode(docs: DataFrame, rank_file: str, ids: str = "token_ids", out: str = "decoded") -> DataFrame:
    """Add ``out``: the bytes that the token ids in column ``ids`` stand for; NULL ids give NULL."""
    return _with_column(docs, ids, out, pa.binary(), "binary",
                        lambda lists: pc.if_else(lists.is_null(), pa.scalar(None, pa.binary()),
                                                 decode_ids(_joined(lists.fill_null([]), np.arange(len(lists) + 1)),
                                                            vocabulary(rank_file))))


def _sha256(values: pa.Array) -> list[str]:
    return [hashlib.sha256(v.as_buffer()).hexdigest() for v in values]


def round_trip_digests(docs: DataFrame, rank_file: str) -> DataFrame:
    """Encode and decode each text; return sizes and digests instead of the ids.

    Columns: doc_id, n_tokens, ids_sha256 (of the decimal ids joined by commas)
    and decoded_sha256 (of the decoded bytes), one row for each input row.
    """

    def batches(found: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocab = vocabulary(rank_file)
        for batch in found:
            ids = encode_texts(batch.column(1), vocab)
            listed = pc.binary_join(pa.ListArray.from_arrays(ids.offsets, ids.values.cast(pa.string())), ",")
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).cast(pa.int64()), ids.value_lengths().cast(pa.int64()), pa.array(_sha256(listed), pa.string()),
                 pa.array(_sha256(decode_ids(ids, vocab)), pa.string())],
                names=["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"],
            )

    return docs.select("doc_id", "text").mapInArrow(
        batches, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string"
    )


def documents_round_trip(spark: SparkSession, root: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token counts and round-trip digests of every document stored under ``root``."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return round_trip_digests(read_table(spark, root, "documents"), os.path.join(folder, RANK_FILE))
