"""Python workers get long texts in batches of bounded size."""

import pyarrow as pa
import pytest

from tidepool.llm import byte_bpe, simhash
from tidepool.session import BATCH_BYTES


@pytest.mark.parametrize("operator", [lambda docs: byte_bpe.encode(docs, "no such file"), simhash.fingerprints], ids=["encode", "fingerprints"])
def test_long_texts_come_in_small_batches(spark, operator):
    spark.conf.unset("spark.sql.execution.arrow.maxBytesPerBatch")
    docs = spark.range(0, 300, 1, 1).selectExpr("id doc_id", "repeat('made up ', 20000) text")
    operator(docs)  # not run, so it needs no vocabulary

    def sizes(batches):
        for batch in batches:
            yield pa.RecordBatch.from_pydict({"rows": [batch.num_rows], "size": [batch.nbytes]})

    found = docs.mapInArrow(sizes, "rows long, size long").collect()
    assert sum(r.rows for r in found) == 300
    assert max(r.size for r in found) < 2 * BATCH_BYTES


def test_long_texts_are_encoded_in_pieces(spark):
    docs = spark.range(0, 300, 1, 1).selectExpr("id doc_id", "repeat('made up ', 20000) text")
    sized = byte_bpe._with_column(docs, "text", "size", pa.int64(), "long", lambda texts: pa.array([texts.nbytes] * len(texts), pa.int64()))
    found = sized.select("doc_id", "size").collect()
    assert [r.doc_id for r in found] == list(range(300))
    assert max(r.size for r in found) <= 1.1 * byte_bpe.PIECE_BYTES
