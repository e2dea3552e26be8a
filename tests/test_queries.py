"""Every job with a reference SQL statement, on the smallest tables and on the
odd tables (NULLs, repeated rows, repeated keys), compared row for row."""

import pytest

from tests.conftest import data_dir, duck_for
from tests.helpers import assert_same_rows
from tidepool.jobs import (
    ledger,
    persons,
    registry,
    topic_streams,
    topics,
    wide,
    words,
)

BATCH = [
    ("window_counts_json_batch", persons.window_counts_json_batch, persons.GENDER_WINDOW_COUNTS_SQL),
    ("json_decode_lenient", persons.json_decode_lenient, persons.JSON_DECODE_LENIENT_SQL),
    ("hourly_counts_by_gender", persons.hourly_counts_by_gender, persons.HOURLY_COUNTS_SQL),
    ("sliding_window_counts", persons.sliding_window_counts, persons.SLIDING_WINDOW_COUNTS_SQL),
    ("distinct_persons_per_window", persons.distinct_persons_per_window, persons.DISTINCT_PERSONS_SQL),
    ("late_drop_window_counts", persons.late_drop_window_counts, persons.LATE_DROP_WINDOW_COUNTS_SQL),
    ("late_message_report", persons.late_message_report, persons.LATE_MESSAGE_REPORT_SQL),
    ("microbatch_window_counts", persons.microbatch_window_counts, persons.MICROBATCH_WINDOW_COUNTS_SQL),
    ("person_latest_state", persons.person_latest_state, persons.PERSON_LATEST_STATE_SQL),
    ("person_activity_summary", persons.person_activity_summary, persons.PERSON_ACTIVITY_SUMMARY_SQL),
    ("age_band_counts", persons.age_band_counts, persons.AGE_BAND_COUNTS_SQL),
    ("top_persons_per_day", persons.top_persons_per_day, persons.TOP_PERSONS_PER_DAY_SQL),
    ("event_lag_stats", persons.event_lag_stats, persons.EVENT_LAG_STATS_SQL),
    ("person_sessions", persons.person_sessions, persons.PERSON_SESSIONS_SQL),
    ("person_state_changes", persons.person_state_changes, persons.PERSON_STATE_CHANGES_SQL),
    ("dedup_person_events", persons.dedup_person_events, persons.DEDUP_PERSON_EVENTS_SQL),
    ("topic_start_offsets", persons.topic_start_offsets, persons.TOPIC_START_OFFSETS_SQL),
    ("bad_message_quarantine", persons.bad_message_quarantine, persons.BAD_MESSAGE_QUARANTINE_SQL),
    ("decode_error_summary", persons.decode_error_summary, persons.DECODE_ERROR_SUMMARY_SQL),
    ("ledger_cleanse", ledger.ledger_cleanse, ledger.LEDGER_CLEANSE_SQL),
    ("business_date_slice", ledger.business_date_slice, ledger.BUSINESS_DATE_SLICE_SQL),
    ("ledger_dedup", ledger.ledger_dedup, ledger.LEDGER_DEDUP_SQL),
    ("ledger_conflicts", ledger.ledger_conflicts, ledger.LEDGER_CONFLICTS_SQL),
    ("ledger_daily_totals", ledger.ledger_daily_totals, ledger.LEDGER_DAILY_TOTALS_SQL),
    ("customer_cash_position", ledger.customer_cash_position, ledger.CUSTOMER_CASH_POSITION_SQL),
    ("cash_balance_running", ledger.cash_balance_running, ledger.CASH_BALANCE_RUNNING_SQL),
    ("ledger_late_rows", ledger.ledger_late_rows, ledger.LEDGER_LATE_ROWS_SQL),
    ("top_customers_per_branch", ledger.top_customers_per_branch, ledger.TOP_CUSTOMERS_PER_BRANCH_SQL),
    ("ledger_minute_flows_batch", ledger.ledger_minute_flows_batch, ledger.LEDGER_MINUTE_FLOWS_SQL),
    ("cash_account_latest_upsert", ledger.cash_account_latest_upsert, ledger.CASH_ACCOUNT_LATEST_SQL),
    ("ledger_partitioned_archive", ledger.ledger_partitioned_archive, ledger.LEDGER_CLEANSE_SQL),
    ("word_count_totals", words.word_count_totals, words.WORD_COUNT_TOTALS_SQL),
    ("word_count_per_file", words.word_count_per_file, words.WORD_COUNT_PER_FILE_SQL),
    ("word_count_running", words.word_count_running, words.WORD_COUNT_RUNNING_SQL),
    ("word_count_file_output", words.word_count_file_output, words.WORD_COUNT_LINES_SQL),
    ("top_words", words.top_words, words.TOP_WORDS_SQL),
    ("word_count_unicode", words.word_count_unicode, words.WORD_COUNT_UNICODE_SQL),
    ("wide_column_scan", wide.wide_column_scan, wide.WIDE_COLUMN_SCAN_SQL),
    ("wide_column_snapshot_as_of", wide.wide_column_snapshot_as_of, wide.WIDE_COLUMN_SNAPSHOT_SQL),
    ("wide_column_compaction", wide.wide_column_compaction, wide.WIDE_COLUMN_COMPACTION_SQL),
    ("app_state_summary", registry.app_state_summary, registry.APP_STATE_SUMMARY_SQL),
    ("csv_decode_lenient", topics.csv_decode_lenient, topics.CSV_DECODE_LENIENT_SQL),
    ("csv_skip_comments", topics.csv_skip_comments, topics.CSV_SKIP_COMMENTS_SQL),
    ("window_counts_csv_batch", topics.window_counts_csv_batch, topics.CSV_WINDOW_COUNTS_SQL),
    ("service_check_gaps", topics.service_check_gaps, topics.SERVICE_CHECK_GAPS_SQL),
    ("topic_throughput_per_minute", topics.topic_throughput_per_minute, topics.TOPIC_THROUGHPUT_SQL),
    ("partition_offset_audit", topics.partition_offset_audit, topics.PARTITION_OFFSET_AUDIT_SQL),
    ("csv_message_relay_batch", topics.csv_message_relay_batch, topics.CSV_MESSAGE_RELAY_SQL),
]

CLEAN = [
    ("json_decode_strict", persons.json_decode_strict, persons.JSON_DECODE_STRICT_SQL),
    ("csv_encode", persons.csv_encode_persons, persons.CSV_ENCODE_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name,job,sql", BATCH, ids=[b[0] for b in BATCH])
def test_batch_job_matches_reference(spark, folder, name, job, sql):
    root = data_dir(folder)
    assert_same_rows(job(spark, root), duck_for(root), sql, f"{name} on {folder}")


@pytest.mark.parametrize("name,job,sql", CLEAN, ids=[c[0] for c in CLEAN])
def test_validated_topic_job_matches_reference(spark, name, job, sql):
    root = data_dir("sf0.01")
    assert_same_rows(job(spark, root), duck_for(root), sql, f"{name} on sf0.01")


def test_strict_decoding_fails_on_raw_topic(spark):
    with pytest.raises(Exception, match="strict JSON decoding failed"):
        persons.json_decode_strict(spark, data_dir("sf0.001"), topic="persons.raw").collect()


@pytest.mark.parametrize("relay,source", [
    (topic_streams.csv_to_json_transcode, topics.csv_skip_comments),
])
def test_json_relays_round_trip(spark, relay, source):
    from tidepool.functions.json_codec import decode_json_lenient
    from tidepool.functions.layout import PERSON

    root = data_dir("odd")
    back = decode_json_lenient(relay(spark, root), PERSON)
    cols = ["topic", "partition", "offset", "id", "name", "gender", "age", "address", "log_time"]
    got = sorted(tuple(r) for r in back.select(*cols).collect())
    want = sorted(tuple(r) for r in source(spark, root).select(*cols).collect())
    assert got == want


@pytest.mark.parametrize("stream,batch,folder", [
    (topic_streams.csv_to_json_transcode, topics.csv_to_json_batch, "odd"),
    (topic_streams.raw_message_console, topics.raw_messages, "odd"),
])
def test_stream_equals_batch(spark, stream, batch, folder):
    root = data_dir(folder)
    got = stream(spark, root)
    want = batch(spark, root).select(*got.columns)
    assert sorted(map(repr, got.collect())) == sorted(map(repr, want.collect()))
