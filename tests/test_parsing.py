from fixtures import  messages_df
from fleetlake.plans.reports import payload_field_profile


# Every message body in this module is made up for the test.


def test_field_profile(spark, scratch):
    bodies = ['{"speed_kmph": 72.5, "Speed_KMPH": 1, "new field": {"a": [1]}}', '{"speed_kmph": 72, "vehicle_id": null, "Speed_KMPH": null}',
              '{"fuel_level_pct": "NaN", "latitude": "1.5"}', '{"speed_kmph": 1, "speed_kmph": 2}', '{"speed_kmph": 1} tail', '[{"speed_kmph": 1}]',
              '{"speed_kmph": 1}, "end"', "{}", "null", "", None]
    messages_df(spark, bodies).write.parquet(f"{scratch}/telemetry_messages.parquet")
    rows = {r.field: tuple(r)[1:] for r in payload_field_profile(spark, scratch).collect()}
    assert rows == {
        "speed_kmph": (True, 3, 0, 1),
        "Speed_KMPH": (False, 2, 1, 1),
        "new field": (False, 1, 0, 1),
        "vehicle_id": (True, 1, 1, 0),
        "fuel_level_pct": (True, 1, 0, 0),
        "latitude": (True, 1, 0, 1),
    }


def test_field_profile_does_not_parse_bodies_to_filter_them(spark, scratch):
    messages_df(spark, ['{"speed_kmph": 1}']).write.parquet(f"{scratch}/telemetry_messages.parquet")
    plan = payload_field_profile(spark, scratch)._jdf.queryExecution().optimizedPlan().toString()
    assert "parseJson" in plan
    assert not [line for line in plan.splitlines() if "Filter" in line and "parseJson" in line]
