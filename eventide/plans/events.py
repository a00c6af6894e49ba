"""Jobs over user event streams: click-to-browse interval join and merge,
failed-login sequences and unpaid orders.

``click_stream`` / ``browse_stream``: ``user_id, action, ts``.
``login_events``: ``seq, user_id, ip, event_type, ts``.
``order_events``: ``order_id, user_id, event_type, ts``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from eventide.operators import joins, patterns, routing
from eventide.sources.tables import read_table

BROWSE_LOOKBACK = "10 minutes"
FAILED_LOGINS = 3
LOGIN_SPAN = "5 seconds"
PAYMENT_TIMEOUT = "5 seconds"

# SQL over the same tables that states what the queries below return; the
# tests compare each query with it.
CLICK_BROWSE_JOIN_SQL = """
SELECT c.user_id, c.ts AS click_ts, b.ts AS browse_ts
FROM click_stream c JOIN browse_stream b
  ON c.user_id = b.user_id AND b.ts >= c.ts - INTERVAL 10 MINUTE AND b.ts <= c.ts
"""

UNION_STREAMS_SQL = """
SELECT user_id, action, ts FROM click_stream
UNION ALL
SELECT user_id, action, ts FROM browse_stream
"""

FAILED_LOGIN_SEQUENCE_SQL = """
WITH ordered AS (
  SELECT *, lead(event_type, 1) OVER w AS type2, lead(event_type, 2) OVER w AS type3,
         lead(ip, 1) OVER w AS ip2, lead(ip, 2) OVER w AS ip3, lead(ts, 2) OVER w AS ts3
  FROM login_events
  WINDOW w AS (PARTITION BY user_id ORDER BY ts, seq)
)
SELECT user_id, seq AS first_seq, ts AS first_ts, ts3 AS last_ts, ip AS ip1, ip2, ip3
FROM ordered
WHERE event_type = 'fail' AND type2 = 'fail' AND type3 = 'fail'
  AND ts3 - ts < INTERVAL 5 SECOND
"""

UNPAID_ORDERS_SQL = """
WITH creates AS (
  SELECT DISTINCT order_id, user_id, ts FROM order_events WHERE event_type = 'create'
),
pays AS (
  SELECT order_id, ts FROM order_events WHERE event_type = 'pay'
)
SELECT order_id, user_id, ts AS created_ts, ts + INTERVAL 5 SECOND AS timeout_ts
FROM creates c
WHERE NOT EXISTS (SELECT 1 FROM pays p WHERE p.order_id = c.order_id
                  AND p.ts >= c.ts AND p.ts < c.ts + INTERVAL 5 SECOND)
"""


def click_browse_join(spark: SparkSession, folder: str) -> DataFrame:
    """Each click paired with the same user's browses in the 10 minutes up
    to and including it: ``user_id, click_ts, browse_ts``."""
    clicks = read_table(spark, folder, "click_stream", ["user_id", "ts"])
    browses = read_table(spark, folder, "browse_stream", ["user_id", "ts"])
    pairs = joins.interval_join(clicks.alias("c"), browses.alias("b"), ["user_id"], "ts", "ts",
                                f"-{BROWSE_LOOKBACK}", "0 seconds")
    return pairs.select(F.col("c.user_id").alias("user_id"), F.col("c.ts").alias("click_ts"),
                        F.col("b.ts").alias("browse_ts"))


def union_streams(spark: SparkSession, folder: str) -> DataFrame:
    """Clicks and browses merged into one stream of user actions."""
    cols = ["user_id", "action", "ts"]
    return routing.union_streams(read_table(spark, folder, "click_stream", cols),
                                 read_table(spark, folder, "browse_stream", cols))


def failed_login_sequence(spark: SparkSession, folder: str,
                          target_rows: int = 1_000_000) -> DataFrame:
    """Three adjacent failed logins of one user within 5 seconds."""
    logins = read_table(spark, folder, "login_events", ["seq", "user_id", "ip", "event_type", "ts"])
    is_fail = F.col("event_type") == F.lit("fail")
    m = patterns.match_sequence(logins, ["user_id"], "ts", "seq", [is_fail] * FAILED_LOGINS,
                                LOGIN_SPAN, ["ip"], target_rows=target_rows)
    return m.select("user_id", F.col("seq_1").alias("first_seq"), F.col("ts_1").alias("first_ts"),
                    F.col(f"ts_{FAILED_LOGINS}").alias("last_ts"), F.col("ip_1").alias("ip1"),
                    F.col("ip_2").alias("ip2"), F.col("ip_3").alias("ip3"))


def unpaid_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Orders not paid within 5 seconds of being created (a payment exactly
    5 s later is too late)."""
    events = read_table(spark, folder, "order_events", ["order_id", "user_id", "event_type", "ts"])
    creates = (events.where(F.col("event_type") == "create")
               .select("order_id", "user_id", "ts").distinct())
    pays = events.where(F.col("event_type") == "pay").select("order_id", "ts")
    late = joins.match_timeout(creates, pays, ["order_id"], "ts", PAYMENT_TIMEOUT)
    return late.select("order_id", "user_id", F.col("ts").alias("created_ts"),
                       (F.col("ts") + F.expr(f"INTERVAL {PAYMENT_TIMEOUT}")).alias("timeout_ts"))
