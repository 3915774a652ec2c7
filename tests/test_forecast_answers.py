"""Forecast answers worked out by hand, for wells and requests made up for the test."""

import json

from derrick.plans import wells

TABLES = {
    "wells": ([("W1", "One", "F", "2020-01-01", None, 180.0, 0.15)],
              "id_well string, name string, field string, active_from string, active_to string, base_prod double, daily_decline double"),
    "forecast_requests": ([(1, True, "W1", "2026-03-01", "2026-03-03"), (2, True, "W1", "2026-03-03", "2026-03-01"),
                           (3, True, "W1", "03/01/2026", "2026-03-03"), (4, True, "W9", "2026-03-01", "2026-03-03")],
                          "request_id long, authorized boolean, id_well string, date_start string, date_end string"),
}
DAYS = [("2026-03-01", 180.0), ("2026-03-02", 179.85), ("2026-03-03", 179.7)]


def _tables(spark):
    tables = {name: spark.createDataFrame(*given) for name, given in TABLES.items()}
    return {"wells": tables["wells"].selectExpr("*", "timestamp'2026-01-01' as updated_at"),
            "forecast_requests": tables["forecast_requests"].selectExpr("*", "timestamp'2026-03-01' as received_at")}


def test_only_the_valid_request_is_answered_with_daily_values(spark):
    tables = _tables(spark)
    rows = wells.daily_forecast(spark, tables).orderBy("date").collect()
    assert [(r["request_id"], str(r["date"]), r["prod"]) for r in rows] == [(1, *day) for day in DAYS]
    nested = wells.forecast_nested(spark, tables).collect()
    assert [(p["date"], p["prod"]) for p in nested[0]["data"]] == DAYS and len(nested) == 1
    body = json.loads(wells.forecast_documents(spark, tables).first()["body"])
    assert body == {"id_well": "W1", "data": [{"date": d, "prod": p} for d, p in DAYS]}
