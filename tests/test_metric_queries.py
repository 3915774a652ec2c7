import pytest

from derrick.plans import alerting as A
from derrick.plans import reference_sql
from derrick.plans import service as S
from tests.conftest import data_dir
from tests.oracle import assert_same

QUERIES = {
    "request_observations": S.request_observations,
    "latency_histogram": S.latency_histogram,
    "target_up": S.target_up,
    "load_container_samples": S.load_container_samples,
    "latency_quantiles_exact": S.latency_quantiles_exact,
    "error_rate_by_handler": S.error_rate_by_handler,
    "service_status": S.service_status,
    "recent_downtime_flag": S.recent_downtime_flag,
    "container_memory": S.container_memory,
    "container_cpu": S.container_cpu,
    "alert_service_down": A.alert_service_down,
    "alert_service_recovered": A.alert_service_recovered,
    "group_alerts": A.group_alerts,
    "scrape_gaps": S.scrape_gaps,
}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(QUERIES))
def test_matches_sql_statement(spark, name, folder):
    d = data_dir(folder)
    assert_same(QUERIES[name](spark, d), reference_sql.statement(name), d)
