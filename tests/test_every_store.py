"""Jobs that write several stores from one read, merges into a relational table, and as-of joins."""

import datetime as dt
import random
import time

import pyarrow.parquet as pq
import pytest

from tests.conftest import data_dir, duck_for
from tests.helpers import assert_same_rows
from tidepool.jobs import topic_streams, topics
from tidepool.operators.as_of import as_of_join
from tidepool.sources.topics import MESSAGE_SCHEMA
from tidepool.streaming.runner import AVAILABLE_NOW

DERBY = {"driver": "org.apache.derby.jdbc.EmbeddedDriver"}


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_enriched_checks_match_reference(spark, name):
    assert_same_rows(topic_streams.service_check_enriched(spark, data_dir(name)), duck_for(data_dir(name)), topics.SERVICE_CHECK_ENRICHED_SQL)


def test_as_of_join_equals_a_search_for_each_row(spark):
    """Made-up rows and changes, most of one key, over many chunks."""
    draw = random.Random(2)
    moment = lambda: dt.datetime(2024, 3, 4, tzinfo=dt.timezone.utc) + dt.timedelta(seconds=draw.randrange(9000))
    key = lambda: draw.choice(["hot", "hot", "hot", "a", "b", None])
    rows = [(i, key(), moment()) for i in range(600)] + [(600, "hot", None)]
    changes = {(k, at): (draw.choice([None, ("x",), (None,)]), (str(i),)) for i, (k, at) in enumerate((key(), moment()) for _ in range(200))}
    table = spark.createDataFrame([(k, at, *v) for (k, at), v in changes.items()], "k STRING, at TIMESTAMP, v STRUCT<v: STRING>, w STRUCT<v: STRING>")
    got = as_of_join(spark.createDataFrame(rows, "id INT, k STRING, at TIMESTAMP"), table, "k", "at", "v", "w", target_rows=20)

    def known(k, at, which):
        found = [(t, v[which]) for (c, t), v in changes.items() if c == k and k and at and t <= at and v[which] is not None]
        return max(found, key=lambda x: x[0])[1] if found else None

    want = {i: (known(k, at, 0), known(k, at, 1)) for i, k, at in rows}
    assert {r.id: (r.v and tuple(r.v), r.w and tuple(r.w)) for r in got.collect()} == want
