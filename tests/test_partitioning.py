"""Results do not depend on how the work is partitioned."""

import pytest

from tests.conftest import data_dir
from tidepool.jobs import ledger, persons, topics


@pytest.mark.parametrize("job", [
    ledger.cash_balance_running,
    persons.late_drop_window_counts,
    persons.person_sessions,
    topics.partition_offset_audit,
])
def test_same_result_with_other_shuffle_partitions(spark, job):
    root = data_dir("odd")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        few = sorted(map(repr, job(spark, root).collect()))
        spark.conf.set("spark.sql.shuffle.partitions", "17")
        many = sorted(map(repr, job(spark, root).collect()))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert few == many
