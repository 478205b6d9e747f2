import os

from fleetlake.plans import serving


def test_publishing_twice_succeeds_and_keeps_files(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    first = {r.table_name: r.row_count for r in serving.gold_catalog_tables(spark, root).collect()}
    second = {r.table_name: r.row_count for r in serving.gold_catalog_tables(spark, root).collect()}
    assert first == second and len(first) == 3
    spark.sql("DROP TABLE IF EXISTS default.vehicle_speed_5min")
    assert os.path.exists(f"{root}/gold_speed_5min.parquet")
    views = {r.view_name: r.row_count for r in serving.gold_serving_views(spark, root).collect()}
    views_again = {r.view_name: r.row_count for r in serving.gold_serving_views(spark, root).collect()}
    assert views == views_again
    assert set(views) == {"gold.v_vehicle_speed_5min", "gold.v_vehicle_eng_temp", "gold.v_vehicle_event_count_5min"}
    minutes = {r[0] for r in spark.table("gold.v_vehicle_speed_5min").select("window_minutes").distinct().collect()}
    assert minutes == {5}
    assert dict(spark.table("gold.v_vehicle_speed_5min").dtypes)["window_start"] == "timestamp_ntz"
