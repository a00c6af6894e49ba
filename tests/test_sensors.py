import pytest
from pyspark.sql import functions as F

from eventide.plans import sensors as sn
from tests.helpers import assert_matches_sql

ORACLE_CASES = [
    (sn.running_min_max, sn.RUNNING_MIN_MAX_SQL),
    (sn.running_sum, sn.RUNNING_SUM_SQL),
    (sn.running_max_by, sn.RUNNING_MAX_BY_SQL),
    (sn.window_min_last, sn.WINDOW_MIN_LAST_SQL),
    (sn.window_max, sn.WINDOW_MAX_SQL),
    (sn.window_max_report, sn.WINDOW_MAX_REPORT_SQL),
    (sn.sensor_daily_extremes, sn.SENSOR_DAILY_EXTREMES_SQL),
    (sn.sensor_hourly_rollup, sn.SENSOR_HOURLY_ROLLUP_SQL),
    (sn.sensor_sessions, sn.SENSOR_SESSIONS_SQL),
    (sn.count_window_tumbling, sn.COUNT_WINDOW_TUMBLING_SQL),
    (sn.count_window_sliding, sn.COUNT_WINDOW_SLIDING_SQL),
    (sn.window_all, sn.WINDOW_ALL_SQL),
    (sn.route_temperatures, sn.ROUTE_TEMPERATURES_SQL),
    (sn.filter_digit_sum, sn.FILTER_DIGIT_SUM_SQL),
    (sn.jump_alert, sn.JUMP_ALERT_SQL),
    (sn.rising_temperature_alert, sn.RISING_TEMPERATURE_ALERT_SQL),
    (sn.delayed_followup, sn.DELAYED_FOLLOWUP_SQL),
    (sn.fire_alert, sn.FIRE_ALERT_SQL),
    (sn.gated_readings, sn.GATED_READINGS_SQL),
]


@pytest.mark.parametrize("query,sql", ORACLE_CASES, ids=[c[0].__name__ for c in ORACLE_CASES])
@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_matches_sql(spark, request, which, query, sql):
    folder = request.getfixturevalue(which)
    assert_matches_sql(query(spark, folder), folder, sql)


SCANNED = [(sn.running_min_max, sn.RUNNING_MIN_MAX_SQL), (sn.running_sum, sn.RUNNING_SUM_SQL),
           (sn.running_max_by, sn.RUNNING_MAX_BY_SQL), (sn.sensor_sessions, sn.SENSOR_SESSIONS_SQL),
           (sn.count_window_tumbling, sn.COUNT_WINDOW_TUMBLING_SQL),
           (sn.count_window_sliding, sn.COUNT_WINDOW_SLIDING_SQL),
           (sn.jump_alert, sn.JUMP_ALERT_SQL),
           (sn.rising_temperature_alert, sn.RISING_TEMPERATURE_ALERT_SQL),
           (sn.fire_alert, sn.FIRE_ALERT_SQL), (sn.gated_readings, sn.GATED_READINGS_SQL)]


@pytest.mark.parametrize("query,sql", SCANNED, ids=[c[0].__name__ for c in SCANNED])
def test_small_buckets(spark, sf001, query, sql):
    # tiny buckets force many carry-ins per key
    assert_matches_sql(query(spark, sf001, target_rows=7), sf001, sql)
