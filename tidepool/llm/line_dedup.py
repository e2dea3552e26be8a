"""Near-duplicate lines by an exact set-similarity join.

A line is the set of its word shingles.  Lines of at least 0.8 Jaccard
similarity must share a shingle among the few rarest of each (prefix filter), so
only those are joined, and pairs whose lengths or positions rule out enough
overlap are left out before the sets are compared.

Shingles carry their order in themselves: the leading bits hold the rank of
their first word by frequency over the corpus, which bounds the shingle's own.
Word frequencies are counted over all lines in a table of fixed size.  Equal
lines are one class before the join, however often they occur.

Texts are shuffled only where a line may have to be compared or removed.  A sieve
of fixed size says so in the task that reads the text; it can let too many
through, never too few.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidepool.llm.sieve import constant, sieve
from tidepool.session import read_table, stage

WORDS = 5
SIMILARITY = 0.8
BUCKETS = 1 << 16
COMMON = 2_000_000  # words of a bucket from which on its shingles are not sorted to see whether they are shared
_HASH_BITS = 47
_BIT_WORDS = 4


def _words(line: str) -> Column:
    return F.array_remove(F.split(F.replace(F.replace(line, F.lit("\t"), F.lit(" ")), F.lit("\r"), F.lit(" ")), " "), "")


def _bucket(word: Column) -> Column:
    return F.pmod(F.hash(word), F.lit(BUCKETS))


def _ranks(lines: DataFrame) -> tuple[Column, int]:
    """For each bucket of words its rank by frequency, the rarest first, as a constant array, and the first rank of a COMMON one."""
    counts = dict(lines.select(F.explode(_words("line")).alias("w")).groupBy(_bucket(F.col("w"))).count().collect())
    ranks = [0] * BUCKETS
    for rank, bucket in enumerate(sorted(range(BUCKETS), key=lambda b: (counts.get(b, 0), b))):
        ranks[bucket] = rank
    return constant(ranks), BUCKETS - sum(n >= COMMON for n in counts.values())


def _with_tokens(lines: DataFrame, ranks: Column) -> DataFrame:
    """Add ``tokens``: the distinct shingles of ``line``, the rarest first; a line of fewer words has one."""
    mask = F.lit((1 << _HASH_BITS) - 1)
    first = lambda w: F.shiftleft(F.get(ranks, _bucket(w)), _HASH_BITS).bitwiseOR(F.xxhash64(w).bitwiseAND(mask))
    mixed = lambda by: lambda a, b: a.bitwiseXOR(F.shiftleft(b, by).bitwiseAND(mask))
    beside = lambda a, b, step, by: F.zip_with(a, F.slice(b, step + 1, F.greatest(F.size(b) - step, F.lit(0))), mixed(by))
    whole = F.array(F.xxhash64("_words").bitwiseAND(mask))
    return (
        lines.withColumn("_words", _words("line")).withColumn("_w", F.transform("_words", first))
        .withColumn("_t", beside("_w", "_w", 1, 1)).withColumn("_t", beside("_t", "_t", 2, 2)).withColumn("_t", beside("_t", "_w", 4, 5))
        .withColumn("_t", F.slice("_t", 1, F.greatest(F.size("_t") - (WORDS - 1), F.lit(0))))
        .withColumn("tokens", F.when(F.size("_t") > 0, F.sort_array(F.array_distinct("_t"))).otherwise(whole))
        .drop("_words", "_w", "_t")
    )


def _bits(word: int) -> Column:
    """One of the 64-bit words of a bitmap over ``tokens``."""
    own = F.filter("tokens", lambda t: t.bitwiseAND(F.lit(_BIT_WORDS - 1)) == word)
    bit = lambda t: F.call_function("shiftleft", F.lit(1).cast("long"), F.shiftright(t, 8).bitwiseAND(F.lit(63)).cast("int"))
    return F.aggregate(own, F.lit(0).cast("long"), lambda found, t: found.bitwiseOR(bit(t)))


def _spot(doc_id: str, line_no: str) -> Column:
    """A hash of a line's ``key`` and its place."""
    return F.xxhash64("key", doc_id, line_no)


def _numbered_lines(docs: DataFrame) -> DataFrame:
    """Columns doc_id, line_no, line and key for each line with words."""
    lines = docs.select("doc_id", F.posexplode(F.split("text", "\n")).alias("line_no", "line"))
    return lines.where(F.trim(F.translate("line", "\t\r", "  ")) != "").withColumn("key", F.xxhash64("line"))


def _meeting_places(prefix: DataFrame, common: int) -> DataFrame:
    """Columns key and token: the rows of ``prefix`` under which lines have to be compared.

    A shingle that only one line has finds nothing.  Of shingles that stand in
    exactly the same lines, the rarest finds all that the others would.
    Shingles whose first word has at least the rank ``common`` may stand in any number of
    lines, so they are kept without being gathered in one task.
    """
    bounded = F.shiftright("token", _HASH_BITS) < common
    same = Window.partitionBy("token")
    shared = prefix.where(bounded).select("key", "token", F.min("key").over(same).alias("least"), F.max("key").over(same).alias("most"))
    met = shared.where("least != most").select("key", "token").unionByName(prefix.where(~bounded)) if common < BUCKETS else (
        shared.where("least != most").select("key", "token"))
    met = stage(met.distinct(), "shared-prefixes")
    members = met.groupBy("token").agg(F.bit_xor(F.xxhash64("key")).alias("members"), F.count("*").alias("n")).where("n > 1")
    rarest = members.groupBy("members", "n").agg(F.min("token").alias("token")).select("token")
    return met.join(rarest, "token")


def _read_again(lines: DataFrame, wanted: DataFrame) -> DataFrame:
    """The ``lines`` at the spots of ``wanted`` and a few others, read where they are stored."""
    return lines.withColumn("spot", _spot("doc_id", "line_no")).where(sieve(wanted.select("spot"))(F.col("spot")))


def _least(n: Column) -> Column:
    """The size of the smallest set that can be similar to one of ``n`` shingles."""
    return F.ceil(n * F.lit(SIMILARITY) - 1e-9)


def _overlap() -> Column:
    """How many shingles sides a and b must share."""
    return F.ceil((F.col("a.n") + F.col("b.n")) * (SIMILARITY / (1 + SIMILARITY)) - 1e-9)


def _may_be_similar() -> Column:
    """Whether sides a and b are different lines under one shingle that can be similar by their sizes and bitmaps."""
    # Each bit that only one set has stands for a shingle that the other lacks.
    lacking = lambda x, y: sum(F.bit_count(F.col(f"{x}.bits{i}").bitwiseAND(F.bitwise_not(f"{y}.bits{i}"))) for i in range(_BIT_WORDS))
    return (
        (F.col("a.token") == F.col("b.token")) & (F.col("a.key") != F.col("b.key"))
        & (F.col("a.n") >= _least(F.col("b.n"))) & (F.col("b.n") >= _least(F.col("a.n")))
        & (F.col("a.n") - lacking("a", "b") >= _overlap()) & (F.col("b.n") - lacking("b", "a") >= _overlap())
    )


def _likely(lines: DataFrame, wanted: DataFrame, ranks: Column) -> DataFrame:
    """The rows of ``wanted`` that may have a similar line, with only the places where they meet it.

    Most lines that share a rare shingle have little else in common.  Their sizes and
    bitmaps show it, so that neither their texts nor their sets are shuffled.
    """
    bits = [f"bits{i}" for i in range(_BIT_WORDS)]
    sized = _with_tokens(_read_again(lines, wanted), ranks).select("spot", "key", F.size("tokens").alias("n"), *[_bits(i).alias(b) for i, b in enumerate(bits)])
    marked = stage(sized.join(wanted, "spot").dropDuplicates(["spot"]), "line-bitmaps")
    met = marked.select("spot", "first", "key", "n", *bits, F.explode("places").alias("token"))
    found = met.alias("b").join(met.alias("a"), _may_be_similar(), "left_semi")
    return stage(found.groupBy("spot", "first").agg(F.collect_list("token").alias("places")), "likely-lines")


def later_matches(lines: DataFrame, classes: DataFrame) -> DataFrame:
    """Column key: the classes of equal ``lines`` that are similar to an earlier class.

    ``classes`` has the first place of each key, which gives the order.  Texts
    are read again where they are needed, so that mostly numbers are shuffled.
    """
    ranks, common = _ranks(lines)
    sized = _with_tokens(lines, ranks).withColumn("n", F.size("tokens"))
    rare = F.slice("tokens", 1, (F.col("n") - _least(F.col("n")) + 1).cast("int"))
    places = _meeting_places(sized.select("key", F.explode(rare).alias("token")), common)
    found = places.groupBy("key").agg(F.collect_list("token").alias("places")).join(classes, "key")
    wanted = stage(found.select(_spot("first.doc_id", "first.line_no").alias("spot"), "first", "places"), "lines-to-compare")
    likely = _likely(lines, wanted, ranks)
    # Only the first of equal lines is shuffled, once, by a hash of its text and place.
    texts = _read_again(lines, likely).select("spot", "key", "line").join(likely, "spot").dropDuplicates(["spot"])
    sets = _with_tokens(texts, ranks).select("key", "first", "places", "tokens", F.size("tokens").alias("n"))
    sets = stage(sets.select("*", *[_bits(i).alias(f"bits{i}") for i in range(_BIT_WORDS)]), "line-sets")
    met = sets.select("*", F.explode("places").alias("token")).drop("places").withColumn("at", F.array_position("tokens", F.col("token")) - 1)
    # Sets are compared inside the join, which stops at a line's first match:
    # a group of similar lines never becomes a table of pairs.
    possible = F.least(F.col("a.n") - F.col("a.at"), F.col("b.n") - F.col("b.at"))
    # Both sides name the key, so that they have the same columns and share one shuffle.
    return met.alias("b").join(
        met.alias("a"), _may_be_similar() & (F.col("a.first") < F.col("b.first")) & (possible >= _overlap())
        & (F.size(F.array_intersect("a.tokens", "b.tokens")) >= _overlap()), "left_semi").select("key").distinct()


def _without(lines: Column, gone: Column) -> Column:
    """The text of ``lines`` without those at the sorted places ``gone``, in one pass over both."""
    before = F.concat(F.array(F.lit(-1)), F.slice(gone, 1, F.greatest(F.size(gone) - 1, F.lit(0))))
    marks = F.flatten(F.zip_with(gone, before, lambda at, last: F.concat(F.array_repeat(F.lit(False), at - last - 1), F.array(F.lit(True)))))
    kept = F.filter(F.arrays_zip(lines.alias("line"), marks.alias("gone")), lambda x: ~F.coalesce(x["gone"], F.lit(False)))
    return F.array_join(F.transform(kept, lambda x: x["line"]), "\n")


def drop_repeated_lines(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` with each line removed that equals or nearly equals an earlier one.

    Lines are ordered by doc_id and place.  The first of equal lines stays, and
    a line goes if any earlier line has at least SIMILARITY of its shingles.
    Blank lines stay.  No row is dropped: a text may become empty, and a NULL
    text stays NULL.  Rows that share a doc_id lose the same lines.  Rows
    without a doc_id come first in the order.  Other columns may have any name.
    """
    lines = _numbered_lines(docs)
    place = F.struct("doc_id", "line_no")
    classes = stage(lines.groupBy("key").agg(F.min(place).alias("first")), "line-classes")
    near = later_matches(lines, classes).withColumn("near", F.lit(True))
    known = classes.join(near, "key", "left")
    gone = lines.drop("line").join(known, "key").where(F.col("near").isNotNull() | ~place.eqNullSafe(F.col("first")))
    per_doc = stage(gone.groupBy("doc_id").agg(F.sort_array(F.collect_set("line_no")).alias("gone")), "repeated-lines")
    touched = sieve(per_doc.select(F.xxhash64("doc_id")))(F.xxhash64("doc_id"))
    row = F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row")
    found = docs.where(touched).select(row).join(per_doc, F.col("row.doc_id").eqNullSafe(F.col("doc_id")), "left")
    text = F.when(F.col("gone").isNull(), F.col("row.text")).otherwise(_without(F.split("row.text", "\n"), F.col("gone")))
    mended = found.select(*[text.alias(c) if c == "text" else F.col(f"row.`{c}`") for c in docs.columns])
    return mended.unionByName(docs.where(~touched))


def documents_without_repeated_lines(spark: SparkSession, root: str) -> DataFrame:
    """Every document stored under ``root`` without repeated lines."""
    return drop_repeated_lines(read_table(spark, root, "documents"))
