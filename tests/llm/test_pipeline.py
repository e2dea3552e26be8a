"""All stages of the corpus pipeline over small tables made up for the test."""

import random

import corpus_pipeline


def store(spark, folder, docs, labels, items):
    spark.createDataFrame(docs, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return str(folder)


def test_each_stage_takes_effect_and_clean_documents_stay(spark, tmp_path):
    draw = random.Random(11)
    vocab = [f"{a}{b}" for a in "bdfgklmnprst" for b in ("ola", "emi", "uran", "ipse", "oto")]
    prose = lambda n: " ".join(draw.choices(vocab, k=n))
    texts = {i: prose(80) + (" idiot ###" * 4 if i % 4 == 0 else "") for i in range(120)}
    item, line = prose(30), prose(20)
    texts |= {201: texts[1], 203: prose(40) + " " + item + " " + prose(40), 205: prose(60) + "\n" + line, 207: prose(60) + "\n" + line, 209: None}
    docs = [(i, t, "en", "web", len(t or "")) for i, t in texts.items()]
    labels = [(i, 1, int(i % 4 == 0)) for i in range(100)]
    found = {r.doc_id: r for r in corpus_pipeline.run(spark, store(spark, tmp_path, docs, labels, [(1, item), (2, None)])).collect()}
    clean = {i for i in range(120) if i % 4} | {205, 207}
    assert clean <= found.keys() and not found.keys() & {*range(0, 120, 4), 203}
    # The copy loses its only line, so it is like the row without text, and one of the two stays.
    assert [r.text or "" for i, r in found.items() if i not in clean] == [""]
    assert line in found[205].text and line not in found[207].text


def test_empty_tables_give_an_empty_corpus(spark, tmp_path):
    assert corpus_pipeline.run(spark, store(spark, tmp_path, [], [], [])).count() == 0
