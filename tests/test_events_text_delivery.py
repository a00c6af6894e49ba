import pytest
from pyspark.sql import functions as F

from eventide.plans import delivery, events, text
from tests.helpers import assert_matches_sql

ORACLE_CASES = [
    (text.tokenize, text.TOKENS_SQL),
    (text.word_count, text.WORD_COUNT_SQL),
    (text.word_count_trace, text.WORD_COUNT_TRACE_SQL),
    (events.click_browse_join, events.CLICK_BROWSE_JOIN_SQL),
    (events.union_streams, events.UNION_STREAMS_SQL),
    (events.failed_login_sequence, events.FAILED_LOGIN_SEQUENCE_SQL),
    (events.unpaid_orders, events.UNPAID_ORDERS_SQL),
    (delivery.read_topic_values, delivery.READ_TOPIC_VALUES_SQL),
    (delivery.parse_topic_readings, delivery.PARSE_TOPIC_READINGS_SQL),
    (delivery.write_topic_values, delivery.WRITE_TOPIC_VALUES_SQL),
    (delivery.upsert_latest_temps, delivery.UPSERT_LATEST_TEMPS_SQL),
    (delivery.index_sensor_documents, delivery.INDEX_SENSOR_DOCUMENTS_SQL),
]


@pytest.mark.parametrize("query,sql", ORACLE_CASES, ids=[c[0].__name__ for c in ORACLE_CASES])
@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_matches_sql(spark, request, which, query, sql):
    folder = request.getfixturevalue(which)
    assert_matches_sql(query(spark, folder), folder, sql)


def test_small_buckets(spark, sf001):
    assert_matches_sql(text.word_count_trace(spark, sf001, target_rows=20), sf001,
                       text.WORD_COUNT_TRACE_SQL)
    assert_matches_sql(events.failed_login_sequence(spark, sf001, target_rows=3), sf001,
                       events.FAILED_LOGIN_SEQUENCE_SQL)
