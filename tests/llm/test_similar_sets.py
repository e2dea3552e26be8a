"""Vector codes, spelling variants and the shingle join against brute force, on rows made up here."""

import random
import re
from collections import defaultdict

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from tidepool.llm import shingle_join, spelling, vector_codes


def brute_codes(rows, entries, rounds, parts=4):
    rows = sorted((r for r in rows if r[1] and all(x is not None and np.isfinite(x) for x in r[1])), key=lambda r: r[0])
    whole = np.split(np.floor(np.array([r[1] for r in rows]) * 1024).astype(np.int64), parts, axis=1)
    books = [p[:entries].copy() for p in whole]
    distances = lambda p, b: ((p[:, None] - b[None]) ** 2).sum(axis=2)
    for _ in range(rounds):
        for p, b in zip(whole, books):
            chosen = distances(p, b).argmin(axis=1)
            for e in np.unique(chosen):
                b[e] = p[chosen == e].sum(axis=0) // (chosen == e).sum()
    last = [distances(p, b) for p, b in zip(whole, books)]
    return {r[0]: ("".join(f"{d[i].argmin():02x}" for d in last), int(sum(d[i].min() for d in last))) for i, r in enumerate(rows)}, books


def test_vector_codes_equal_brute_force(spark):
    """Clustered vectors with ties, odd rows, one very large component, and an extra column."""
    draw = np.random.default_rng(1)
    centres = draw.normal(size=(9, 12))
    rows = [(i, [float(x) for x in np.float32(centres[i % 9] + draw.integers(-2, 3, 12) / 64)], i % 3) for i in range(900)]
    rows += [(900, None, 1), (901, [], 1), (902, [float("nan")] * 12, 1), (903, [None] + [0.0] * 11, None), (904, [0.5] * 12, None), (905, [9000.0] + [0.0] * 11, 2)]
    table = spark.createDataFrame([(*r, "x") for r in rows], "vec_id LONG, embedding ARRAY<FLOAT>, label INT, code STRING").repartition(3)
    found, books = vector_codes.compress(table, entries=20, rounds=3)
    want, want_books = brute_codes(rows, 20, 3)
    assert {r.vec_id: (r.code, r.error) for r in found.collect()} == want
    assert vector_codes.codebooks_digest(books) == vector_codes.codebooks_digest(want_books)
    assert vector_codes.compress(table.where("false"))[0].count() == 0


def test_spelling_variants_equal_all_pairs(spark):
    """Words of few letters, many one character apart, with long ones that share long beginnings."""
    draw = random.Random(2)
    words = {"".join(draw.choices("abß", k=draw.randint(7, 9))) for _ in range(400)} | {"a" * n for n in range(7, 15)}
    long = "".join(draw.choices("abcdefgh", k=3000))
    words |= {long, long[:1500] + long[1501:], long[:2000] + "x" + long[2000:], long[:10] + "x" + long[11:]}
    counts = {w: draw.choice([2, 3, 30, 400, 5000]) for w in words}

    def near(a, b):
        a, b = sorted((a, b), key=len)
        at = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
        return a != b and (a[at + 1 :] == b[at + 1 :] if len(a) == len(b) else len(b) == len(a) + 1 and a[at:] == b[at + 1 :])

    beside = {a: [b for b in counts if near(a, b)] for a in counts}
    best = {a: min(found, key=lambda b: (-counts[b], b), default=None) for a, found in beside.items()}
    form = {a: b if b and counts[b] >= 10 * counts[a] else None for a, b in best.items()}

    def last(a):
        while form[a]:
            a = form[a]
        return a

    table = spark.createDataFrame(list(counts.items()), "word STRING, n LONG")
    got = {r.word: (r.form, r.root, r.n, r.n_near, r.form_n) for r in spelling.group_variants(table).collect()}
    assert got == {a: (form[a], last(a), counts[a], len(beside[a]), counts.get(form[a])) for a in counts}
    assert spelling.group_variants(table.where("false")).count() == 0


def test_words_are_long_runs_of_latin_letters(spark):
    docs = spark.createDataFrame([("Straßen-ÉCOLESX abcdefg1 ABCDEFG",), (None,), ("",)], "text STRING")
    assert {tuple(r) for r in spelling.count_words(spelling.occurrences(docs), least_count=1).collect()} == {("straßen", 1), ("Écolesx", 1), ("abcdefg", 2)}


def test_shingle_groups_equal_all_pairs(spark):
    """Groups of near copies, some too different to link, with NULL, empty and short texts and repeated rows."""
    draw, texts = random.Random(3), []
    vocab = [f"w{i}" for i in range(400)]
    for copies in (2, 3, 60, 5, 40):
        base = draw.choices(vocab, k=draw.randint(30, 120))
        for _ in range(copies):
            words = list(base)
            for _ in range(draw.randint(0, 4)):
                words[draw.randrange(len(words))] = draw.choice(vocab)
            texts.append("  ".join(words))
    texts += [None, "", " a b", "A\tb", "a b c", texts[0]]
    sets = []
    for text in texts:
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        sets.append({tuple(words[i : i + 4]) for i in range(len(words) - 3)} or ({tuple(words)} if words else set()))
    root = list(range(len(texts)))
    for b in range(len(sets)):
        for a in range(b):
            both = len(sets[a] & sets[b])
            if both and 100 * both >= 85 * len(sets[a] | sets[b]) and root[a] != root[b]:
                low, high = sorted((root[a], root[b]))
                root = [low if r == high else r for r in root]
    docs = spark.createDataFrame([*enumerate(texts), (0, texts[0]), (None, None)], "doc_id LONG, text STRING").withColumn("node", F.lit("x"))
    got = defaultdict(set)
    for r in shingle_join.near_duplicate_groups(docs).collect():
        got[r.doc_id].add((r.n_shingles, r.component_id))
    assert got == {None: {(0, None)}} | {i: {(len(s), root[i])} for i, s in enumerate(sets)}
    assert shingle_join.near_duplicate_groups(docs.where("false")).count() == 0


def test_shingles_of_many_texts_at_once_equal_those_of_each():
    """Made-up texts with all kinds of white space, NULL, long words and words that share long beginnings."""
    draw = random.Random(4)
    words = ["a", "B", "b", "é", "x" * 8, "x" * 9, "y" * 64, "y" * 65, "y" * 300, "y" * 299 + "z", "\x00", "a\x00"]
    texts = [None, "", " \t\n\v\f\r", *("".join(draw.choice(words) + draw.choice(" \t\n\v\f\r") for _ in range(draw.randint(1, 40))) for _ in range(300))]
    known = {}
    for text, found in zip(texts, shingle_join.shingles(texts), strict=True):
        split = [w.lower() if w.isascii() else w for w in re.findall(r"[^\x20\x09-\x0D]+", text or "")]
        wanted = {tuple(split[i : i + 4]) for i in range(len(split) - 3)} or ({tuple(split)} if split else set())
        assert len(found) == len(wanted) and np.array_equal(found, shingle_join.shingles([text])[0])
        known.setdefault(frozenset(wanted), set()).add(found.tobytes())
    assert all(len(hashes) == 1 for hashes in known.values()) and len(set.union(*known.values())) == len(known)


def test_bitmaps_mark_every_token():
    """Texts with repeated shingles, one without any, and one with more shingles than a bitmap has bits."""
    texts = ["a b c d " * 9, "", " ".join(map(str, range(5000)))]
    for tokens, size in zip(shingle_join.shingles(texts), (4, 0, 4997), strict=True):
        assert len(tokens) == size and (tokens[1:] > tokens[:-1]).all()
        bits = sum((int(word) % (1 << 64)) << (64 * i) for i, word in enumerate(shingle_join._bitmap(tokens)))
        assert {i for i in range(2048) if bits >> i & 1} == {int(t) % 2048 for t in tokens}


def test_comparison_of_bitmaps_is_right_and_compiled(spark):
    """Sets near and far, all in one bucket; the JVM leaves methods of over 8,000 bytes to its interpreter."""
    draw = np.random.default_rng(5)
    base = draw.integers(0, 1 << 63, 200, dtype=np.uint64)
    sets = [np.unique(np.append(base[: 200 - k], draw.integers(0, 1 << 63, m, dtype=np.uint64))) for k in range(0, 60, 6) for m in range(0, 60, 6)]
    marks = [[int(x) for x in shingle_join._bitmap(s)] for s in sets]
    names = [f"bits{i}" for i in range(len(marks[0]))]
    table = spark.createDataFrame([(1, i, len(s), 0, i, *m) for i, (s, m) in enumerate(zip(sets, marks))],
                                  ", ".join(f"{c} LONG" for c in ("token", "node", "n", "at", "root", *names)))
    met = shingle_join._met(table, table, 85, *names)
    lacking = lambda a, b: sum(((x & ~y) % (1 << 64)).bit_count() for x, y in zip(marks[a], marks[b]))
    likely = lambda a, b: all((len(sets[x]) - lacking(x, y)) * 185 >= (len(sets[a]) + len(sets[b])) * 85 for x, y in ((a, b), (b, a)))
    near = lambda a, b: min(len(sets[a]), len(sets[b])) * 100 >= max(len(sets[a]), len(sets[b])) * 85
    wanted = {(a, b) for a in range(len(sets)) for b in range(len(sets)) if a != b and near(a, b) and likely(a, b)}
    assert {(r.a, r.b) for r in met.collect()} == wanted and 0 < len(wanted) < len(sets) ** 2 / 2
    debug = getattr(getattr(spark._jvm.org.apache.spark.sql.execution.debug, "package$"), "MODULE$")
    made = debug.codegenStringSeq(met._jdf.queryExecution().executedPlan())
    assert 0 < max(made.apply(i)._3().maxMethodCodeSize() for i in range(made.size())) < 8000


def test_tasks_hold_the_shingles_of_few_texts():
    frame = pd.DataFrame({"doc_id": range(60), "text": ["word " * 20_000, None, ""] * 20})
    pieces = list(shingle_join._pieces(iter([frame, frame[:0]])))
    assert pd.concat(pieces).equals(frame) and max(p["text"].str.len().sum() for p in pieces) <= 700_000
