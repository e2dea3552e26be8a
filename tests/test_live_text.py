"""Running word counts over live text, and the state tables behind streams."""

import random

import pytest

from tests.conftest import data_dir, duck_for
from tests.helpers import assert_same_rows
from tidepool.jobs import text_feed


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_counts_match_reference(spark, name):
    assert_same_rows(text_feed.word_counts_in_order(spark, data_dir(name)), duck_for(data_dir(name)), text_feed.COUNTS_IN_ORDER_SQL)
