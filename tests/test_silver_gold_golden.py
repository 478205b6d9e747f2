import datetime as dt
from pyspark.sql import functions as F
from fleetlake.operators.windows import window_metrics


def test_one_pass_equals_single_metrics(spark, data_dir):
    from fleetlake.plans import reports

    root = f"{data_dir}/sf0.001"
    both = reports.window_metrics_one_pass(spark, root)
    for fn, metric in ((reports.avg_speed_5min, "avg_speed"), (reports.max_engine_temp_5min, "max_engine_temp"),
                       (reports.event_count_5min, "event_count")):
        single = fn(spark, root)
        assert single.exceptAll(both.select(*single.columns)).count() == 0
        assert both.select(*single.columns).exceptAll(single).count() == 0
    silver_rows = spark.read.parquet(f"{root}/silver_readings.parquet").count()
    assert both.agg(F.sum("event_count")).first()[0] == silver_rows


def test_window_edges_are_half_open(spark):
    t = dt.datetime(2024, 1, 1, 10, 5, tzinfo=dt.timezone.utc)
    df = spark.createDataFrame([("A", t, 10.0, 70.0), ("A", t - dt.timedelta(microseconds=1), 20.0, 70.0)],
                               "vehicle_id string, event_time timestamp, speed_kmph double, engine_temp_c double")
    starts = sorted(r.window_start.strftime("%H:%M") for r in window_metrics(df).collect())
    assert starts == ["10:00", "10:05"]
