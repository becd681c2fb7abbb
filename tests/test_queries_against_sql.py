"""Check that each query with a reference SQL statement returns the same result as that statement."""

import pytest

from queuetide.plans import (
    consuming,
    deletes,
    messages,
    objects,
    publishing,
    retained,
    text_sources,
    traffic,
    user_code,
    words,
)
from tests.support import assert_matches_sql, parametrize_datasets

STATEMENTS = {
    consuming.word_count_job: consuming.BATCH_WORD_COUNTS_SQL,
    consuming.body_count_job: consuming.BATCH_BODY_COUNTS_SQL,
    consuming.sliding_word_count: consuming.SLIDING_WORD_COUNTS_SQL,
    consuming.sent_time_word_count: consuming.SENT_TIME_WORD_COUNTS_SQL,
    consuming.running_word_totals: consuming.QUEUE_WORD_TOTALS_SQL,
    consuming.queue_body_scan: consuming.LANDED_BODIES_SQL,
    consuming.queue_envelope_scan: consuming.LANDED_ENVELOPES_SQL,
    consuming.message_log: consuming.MESSAGE_LOG_SQL,
    consuming.consume_once_fanout: consuming.FAN_OUT_COUNTS_SQL,
    retained.envelope_body_count_job: retained.ENVELOPE_BODY_COUNTS_SQL,
    retained.sliding_body_count: retained.SLIDING_BODY_COUNTS_SQL,
    retained.verified_word_count: retained.VERIFIED_WORD_COUNTS_SQL,
    retained.envelope_ack_ledger: retained.PENDING_DELETES_SQL,
    retained.envelope_decode: retained.DECODED_MESSAGES_SQL,
    retained.envelope_custom_attributes: retained.CUSTOM_ATTRIBUTES_SQL,
    retained.envelope_unknown_members: retained.UNKNOWN_FIELDS_SQL,
    retained.envelope_quarantine: retained.INVALID_ENVELOPES_SQL,
    retained.quarantine_replay: retained.CORRECTED_BODY_COUNTS_SQL,
    publishing.republish_lost_events: publishing.LOST_EVENTS_SQL,
    publishing.send_failures: publishing.SEND_FAILURES_SQL,
    publishing.publish_funnel: publishing.PUBLISH_FUNNEL_SQL,
    publishing.publish_latency: publishing.PUBLISH_LATENCY_SQL,
    words.colon_split: words.WORD_POSITIONS_SQL,
    words.word_totals: words.WORD_TOTALS_SQL,
    words.body_totals: words.BODY_TOTALS_SQL,
    words.top_words: words.TOP_WORDS_SQL,
    words.batch_top_words: words.BATCH_TOP_WORDS_SQL,
    words.trending_words: words.TRENDING_WORDS_SQL,
    words.adjacent_word_pairs: words.BIGRAM_COUNTS_SQL,
    words.word_count_rollup: words.WORD_ROLLUP_SQL,
    words.redelivery_overcount: words.OVERCOUNT_SQL,
    text_sources.socket_reconnects: text_sources.RECONNECTS_SQL,
    text_sources.socket_peer_outages: text_sources.PEER_OUTAGES_SQL,
    text_sources.document_line_count: text_sources.LINE_TOTALS_SQL,
    user_code.user_function_reduce: user_code.LABELLED_NUMBER_STATISTICS_SQL,
    user_code.user_message_handler: user_code.SECOND_WORD_OUTCOMES_SQL,
    messages.message_attributes: messages.SYSTEM_ATTRIBUTES_SQL,
    messages.body_checksum_audit: messages.UNVERIFIED_BODIES_SQL,
    messages.redelivery_histogram: messages.REDELIVERY_HISTOGRAM_SQL,
    messages.message_sample: messages.MESSAGE_SAMPLE_SQL,
    messages.message_archive: messages.ARCHIVE_SUMMARY_SQL,
    messages.forward_chain_roots: messages.FORWARD_ROOTS_SQL,
    deletes.pending_messages: deletes.PENDING_MESSAGES_SQL,
    deletes.poll_delete_gaps: deletes.PARTLY_DELETED_POLLS_SQL,
    deletes.dead_letter_routing: deletes.POISON_MESSAGES_SQL,
    deletes.dead_letter_redrive: deletes.DEAD_LETTERS_SQL,
    deletes.delete_audit: deletes.DELETE_STATUSES_SQL,
    deletes.visibility_timeout_advice: deletes.TIMEOUT_RECOMMENDATIONS_SQL,
    deletes.delivery_delete_match: deletes.TIMELY_DELETES_SQL,
    deletes.message_state_merge: deletes.MESSAGE_STATES_SQL,
    traffic.batch_throughput: traffic.BATCH_LOAD_SQL,
    traffic.poll_fill: traffic.POLL_UTILIZATION_SQL,
    traffic.queue_backlog: traffic.BACKLOG_SQL,
    traffic.in_flight_peak: traffic.IN_FLIGHT_PEAKS_SQL,
    traffic.receiver_outages: traffic.RECEIVE_GAPS_SQL,
    traffic.out_of_order_messages: traffic.OUT_OF_ORDER_MESSAGES_SQL,
    traffic.sender_sessions: traffic.SENDER_SESSIONS_SQL,
    traffic.traffic_spike_alerts: traffic.TRAFFIC_SPIKES_SQL,
    objects.object_records: objects.TYPED_RECORDS_SQL,
    objects.object_state_merge: objects.OBJECT_INVENTORY_SQL,
    objects.bucket_activity: objects.BUCKET_ACTIVITY_SQL,
    objects.event_field_profile: objects.FIELD_PROFILE_SQL,
}


@parametrize_datasets
@pytest.mark.parametrize("query", STATEMENTS, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(spark, data_dirs, data, query):
    assert_matches_sql(
        query(spark, data_dirs[data]), STATEMENTS[query], data_dirs[data]
    )


def test_page_word_counts_match_reference_sql(spark, sample_dir):
    result = text_sources.user_defined_source(spark, sample_dir)
    assert_matches_sql(result, text_sources.PAGE_WORD_COUNTS_SQL, sample_dir)
