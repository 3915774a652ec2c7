"""DuckDB SQL that states what some queries return, used to check them.

Each query with a statement has a ``.sql`` file in ``sql/`` named for what
it computes.  The SQL reads the raw tables as views under their table names
and is written in a different shape from the Spark plan (range joins and
correlated subqueries instead of block joins and explodes), so the two do
not share mistakes.
"""

from __future__ import annotations

import os

SQL_DIR = os.path.join(os.path.dirname(__file__), "sql")

# Query name -> file in sql/ stating its result.
STATEMENTS = {
    "load_well_catalog": "current_well_catalog.sql",
    "catalog_duplicates": "duplicate_well_ids.sql",
    "daily_forecast": "daily_forecast_rows.sql",
    "triage_well_requests": "as_of_request_outcomes.sql",
    "active_well_counts_by_date": "active_well_counts.sql",
    "validate_dates": "date_text_checks.sql",
    "request_observations": "clean_request_observations.sql",
    "latency_histogram": "cumulative_latency_buckets.sql",
    "target_up": "up_series.sql",
    "load_container_samples": "loaded_container_samples.sql",
    "latency_quantiles_exact": "nearest_rank_latency.sql",
    "error_rate_by_handler": "client_and_server_error_rates.sql",
    "service_status": "instance_up_status.sql",
    "recent_downtime_flag": "recent_downtime.sql",
    "container_memory": "container_memory_bytes.sql",
    "container_cpu": "container_cpu_rates.sql",
    "alert_service_down": "service_down_alerts.sql",
    "alert_service_recovered": "service_recovered_alerts.sql",
    "group_alerts": "alert_groups_per_tick.sql",
    "scrape_gaps": "scrape_failure_gaps.sql",
}


# Query name -> file in sql/, and the queries whose results it reads as views.
FROM_RESULTS = {
    "service_level_report": ("hourly_service_levels.sql", ("request_observations", "target_up")),
    "compare_service_runs": ("run_comparison.sql", ("request_observations",)),
    "field_production_outlook": ("field_production.sql", ("load_well_catalog",)),
    "remaining_production": ("production_left.sql", ("load_well_catalog",)),
    "container_usage_report": ("container_usage.sql", ("load_container_samples",)),
    "forecasts_outside_activity": ("forecast_days_outside_activity.sql", ("daily_forecast", "load_well_catalog")),
}


def statement(name: str) -> str:
    """The SQL text stating the result of query ``name``."""
    file = STATEMENTS[name] if name in STATEMENTS else FROM_RESULTS[name][0]
    with open(os.path.join(SQL_DIR, file), encoding="utf-8") as f:
        return f.read()


def all_statements() -> dict[str, str]:
    """Every query name with its SQL text, where that reads the raw tables alone."""
    return {name: statement(name) for name in STATEMENTS}
