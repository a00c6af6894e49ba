"""The jobs that store outputs: partitioned tables, quarantines, routes."""

import os

from eventide.plans import sensors, timed
from tests.helpers import sql_result


def test_routes_in_their_own_folders(spark, odd, scratch_dir):
    out = os.path.join(scratch_dir, "routes")
    sensors.write_routes_job(spark, odd, out)
    assert sorted(n for n in os.listdir(out) if n.startswith("route=")) == \
        ["route=high", "route=low", "route=main"]
    main = spark.read.parquet(os.path.join(out, "route=main")).count()
    assert main == spark.read.parquet(os.path.join(odd, "sensor_readings.parquet")).count()


def test_digit_filter_quarantine(spark, odd, scratch_dir):
    kept, bad = os.path.join(scratch_dir, "kept"), os.path.join(scratch_dir, "bad")
    sensors.write_digit_filter(spark, odd, kept, bad)
    ids = {r[0] for r in spark.read.parquet(bad).select("sensor_id").distinct().collect()}
    assert ids and all("_" not in i or not i.split("_", 1)[1].isdigit() for i in ids)


def test_late_rows_side_output(spark, sf001, scratch_dir):
    on_time, late = os.path.join(scratch_dir, "on_time"), os.path.join(scratch_dir, "late")
    timed.write_late_split(spark, sf001, on_time, late)
    total = len(sql_result(sf001, timed.VALID_KEYED_TIMES_SQL))
    assert spark.read.parquet(on_time).count() + spark.read.parquet(late).count() == total
