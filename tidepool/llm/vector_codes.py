"""Vector compression by product quantisation in exact integers.

Vectors become integers and are cut into parts; each part gets the number of the
nearest entry in that part's codebook.  Codebooks are refined in rounds, each of
which moves an entry to the mean of the parts that chose it.

Vectors are dealt into chunks once.  In a chunk the points of each part are
sorted along a Hilbert curve and cut into flat blocks, which keep the box around
their points and the points' sum.  In a round, the distances from an entry to the
near and the far side of a box show whether it can be the nearest of any point in
the block.  Only the entries on this shortlist are compared with the points, and
a block with one entry left needs no comparison: its stored sum is enough.

Every distance and sum is a whole number and exact, so results do not depend on
how vectors are dealt over tasks.
"""

from __future__ import annotations

import hashlib
import io
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.session import read_table, stage

SCALE, PARTS, ENTRIES, ROUNDS = 1024, 4, 256, 4
CHUNK, BLOCK = 4096, 32


def hilbert_order(points: np.ndarray) -> np.ndarray:
    """The order of ``points`` (rows of whole numbers) along a Hilbert curve through their box."""
    axes = min(points.shape[1], 63)
    bits = max(1, 63 // axes)
    low, high = points[:, :axes].min(axis=0), points[:, :axes].max(axis=0)
    cell = (points[:, :axes] - low) * ((1 << bits) - 1) // np.maximum(high - low, 1)
    x = cell.astype(np.int64).T.copy()
    # Undo the turns and reflections of the curve from the largest cells to the smallest.
    for level in range(bits - 1, 0, -1):
        side = 1 << level
        for i in range(axes):
            far = (x[i] & side) != 0
            swap = np.where(far, 0, (x[0] ^ x[i]) & (side - 1))
            x[0] = np.where(far, x[0] ^ (side - 1), x[0] ^ swap)
            x[i] ^= swap
    for i in range(1, axes):
        x[i] ^= x[i - 1]
    turned = np.zeros(x.shape[1], dtype=np.int64)
    for level in range(bits - 1, 0, -1):
        turned = np.where(x[-1] & (1 << level), turned ^ ((1 << level) - 1), turned)
    x ^= turned
    key = np.zeros(x.shape[1], dtype=np.int64)
    for level in range(bits - 1, -1, -1):
        for i in range(axes):
            key = (key << 1) | ((x[i] >> level) & 1)
    return np.argsort(key, kind="stable")


def _pack(values: np.ndarray) -> bytes:
    out = io.BytesIO()
    np.save(out, values)
    return out.getvalue()


def _unpack(raw: bytes) -> np.ndarray:
    return np.load(io.BytesIO(raw))


def _exact(values: np.ndarray, *others: np.ndarray) -> type:
    """The fastest type in which squared distances between the values are exact."""
    most = max((float(np.abs(v).max()) for v in (values, *others) if v.size), default=0)
    return np.float64 if values.shape[-1] * (2 * most) ** 2 < 2**52 else object


def block_starts(size: int) -> np.ndarray:
    return np.arange(0, size, BLOCK)


def nearest(points: np.ndarray, book: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For points in curve order: the nearest entry, the squared distance to it, and the blocks that have one entry.

    Ties go to the lower entry.  The third result has the entry of each block
    whose points all chose it by the box alone, else -1.
    """
    kind = _exact(points, book)
    points, book = points.astype(kind), book.astype(kind)
    starts = block_starts(len(points))
    low, high = np.minimum.reduceat(points, starts)[:, None], np.maximum.reduceat(points, starts)[:, None]
    # In slices, so that a large codebook takes no more memory.
    near, far = [], []
    for part in range(0, len(starts), 64):
        a, b = low[part : part + 64], high[part : part + 64]
        outside = np.maximum(np.maximum(a - book, book - b), 0)
        across = np.maximum(abs(book - a), abs(book - b))
        near.append((outside * outside).sum(axis=2))
        far.append((across * across).sum(axis=2).min(axis=1))
    short = np.concatenate(near) <= np.concatenate(far)[:, None]
    squares = (book * book).sum(axis=1)
    chosen, sole = np.empty(len(points), dtype=np.int64), np.full(len(starts), -1)
    for i, start in enumerate(starts):
        entries, block = np.flatnonzero(short[i]), slice(start, start + BLOCK)
        if len(entries) == 1:
            chosen[block] = sole[i] = entries[0]
        else:
            distances = squares[entries] - 2 * (points[block] @ book[entries].T)
            chosen[block] = entries[np.argmin(distances, axis=1)]
    between = points - book[chosen]
    return chosen, (between * between).sum(axis=1), sole


def _chunk(ids: pa.Array, labels: pa.Array, vectors: np.ndarray, parts: int, scale: int) -> pa.RecordBatch:
    """One chunk as one row: each part's points in curve order, that order, and the sums of its blocks."""
    whole = np.floor(vectors.astype(np.float64) * scale)
    whole = whole.astype(np.int16 if np.abs(whole).max() < 2**15 else np.int64)
    orders, points, sums = [], [], []
    for part in np.split(whole, parts, axis=1):
        order = hilbert_order(part.astype(np.int64))
        orders.append(_pack(order.astype(np.int16)))
        points.append(_pack(part[order]))
        sums.append(_pack(np.add.reduceat(part[order].astype(np.int64), block_starts(len(part)))))
    one = lambda values: pa.ListArray.from_arrays([0, len(values)], values)
    return pa.record_batch({"ids": one(ids), "labels": one(labels), "orders": pa.array([orders]), "points": pa.array([points]), "sums": pa.array([sums])})


def _in_chunks(vectors: DataFrame, parts: int, scale: int) -> DataFrame:
    """Chunks of at most CHUNK vectors, one row each."""

    def chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, CHUNK):
                rows = batch.slice(at, CHUNK)
                flat = rows["vector"].flatten().to_numpy(zero_copy_only=False)
                yield _chunk(rows["vec_id"], rows["label"], flat.reshape(rows.num_rows, -1), parts, scale)

    label = vectors.schema["label"].dataType.simpleString()
    return vectors.select("vec_id", "label", "vector").mapInArrow(
        chunks, f"ids array<long>, labels array<{label}>, orders array<binary>, points array<binary>, sums array<binary>")


def _moved(chunks: DataFrame, books: list[np.ndarray]) -> list[np.ndarray]:
    """The codebooks after one round; an entry that no part chose stays."""

    def partial(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        totals = [np.zeros(b.shape, dtype=np.int64) for b in books]
        counts = [np.zeros(len(b), dtype=np.int64) for b in books]
        for frame in frames:
            for row in frame.itertuples():
                for part, book in enumerate(books):
                    points, sums = _unpack(row.points[part]).astype(np.int64), _unpack(row.sums[part])
                    chosen, _, sole = nearest(points, book)
                    np.add.at(totals[part], sole[sole >= 0], sums[sole >= 0])
                    open_points = np.repeat(sole < 0, BLOCK)[: len(points)]
                    np.add.at(totals[part], chosen[open_points], points[open_points])
                    counts[part] += np.bincount(chosen, minlength=len(book))
        yield pd.DataFrame(
            [(part, entry, int(counts[part][entry]), totals[part][entry])
             for part in range(len(books)) for entry in np.flatnonzero(counts[part])],
            columns=["part", "entry", "n", "total"])

    sums = chunks.select("points", "sums").mapInPandas(partial, "part int, entry int, n long, total array<long>")
    whole = F.array(*[F.sum(F.get("total", F.lit(i)).cast("decimal(38,0)")) for i in range(books[0].shape[1])])
    books = [b.copy() for b in books]
    # One row for each entry of a codebook, whatever the number of vectors.
    for row in sums.groupBy("part", "entry").agg(F.sum("n").alias("n"), whole.alias("total")).collect():
        books[row.part][row.entry] = [int(x) // row.n for x in row.total]
    return books


def _coded(chunks: DataFrame, books: list[np.ndarray]) -> DataFrame:
    """Columns vec_id, label, code and error of each vector in the chunks."""
    most = max(map(len, books))
    names = np.array([f"{i:0{max(2, len(f'{most - 1:x}'))}x}" for i in range(most)], dtype=object)

    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                ids, labels = batch["ids"][row].values, batch["labels"][row].values
                text, error = np.full(len(ids), "", dtype=object), np.zeros(len(ids), dtype=np.int64)
                for part, book in enumerate(books):
                    order = _unpack(batch["orders"][row][part].as_py())
                    chosen, distance, _ = nearest(_unpack(batch["points"][row][part].as_py()).astype(np.int64), book)
                    text[order] += names[chosen]
                    error[order] += distance.astype(np.int64)
                yield pa.record_batch({"vec_id": ids, "label": labels, "code": pa.array(text, pa.string()), "error": error})

    label = chunks.schema["labels"].dataType.elementType.simpleString()
    return chunks.select("ids", "labels", "orders", "points").mapInArrow(code, f"vec_id long, label {label}, code string, error long")


def compress(vectors: DataFrame, vector: str = "embedding", parts: int = PARTS, entries: int = ENTRIES,
             rounds: int = ROUNDS, scale: int = SCALE) -> tuple[DataFrame, list[np.ndarray]]:
    """Codes of all usable rows (vec_id, label, code, error) and the codebook of each part.

    A component x becomes floor(scale * x).  Codebooks start as the parts of the
    vectors with the smallest vec_ids; with fewer vectors they are shorter.  Rows
    whose vector is NULL, empty, or holds a NULL or non-finite component are left
    out.  All others need one length, divisible by ``parts``, and squared
    distances within 64 bits.  Repeated rows each get a row; a NULL vec_id or
    label stays NULL.  Without usable rows the result is empty.
    """
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = vectors.select("vec_id", "label", F.col(vector).alias("vector")).where((F.size("vector") > 0) & finite)
    first = usable.orderBy(F.asc_nulls_last("vec_id"), "vector").limit(entries).select("vector").collect()
    if not first:
        label = vectors.schema["label"].dataType.simpleString()
        return vectors.sparkSession.createDataFrame([], f"vec_id long, label {label}, code string, error long"), []
    start = np.floor(np.array([r.vector for r in first], dtype=np.float64) * scale).astype(np.int64)
    books = np.split(start, parts, axis=1)
    chunks = stage(_in_chunks(usable, parts, scale), "vector-chunks")
    for _ in range(rounds):
        books = _moved(chunks, books)
    return _coded(chunks, books), books


def codebooks_digest(books: list[np.ndarray]) -> str:
    """SHA-256 of all components as decimal text, by part, entry and position."""
    return hashlib.sha256(",".join(str(x) for book in books for x in book.ravel()).encode()).hexdigest()


def compressed_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """Codes of every usable vector stored under ``root``, with the error summed over equal labels."""
    found, books = compress(read_table(spark, root, "embeddings"))
    coded = stage(found, "vector-codes")
    by_label = coded.groupBy(F.col("label").alias("_label")).agg(F.sum("error").alias("label_error"))
    return coded.join(by_label, F.col("label").eqNullSafe(F.col("_label"))).select(
        "vec_id", "code", "error", "label_error", F.lit(codebooks_digest(books)).alias("codebooks_sha256"))
