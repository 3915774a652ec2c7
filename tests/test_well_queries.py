import pytest

from derrick.plans import reference_sql
from derrick.plans import wells as W
from tests.conftest import data_dir
from tests.oracle import assert_same

QUERIES = {
    "load_well_catalog": W.well_catalog,
    "catalog_duplicates": W.catalog_duplicates,
    "daily_forecast": W.daily_forecast,
    "triage_well_requests": W.triage_well_requests,
    "active_well_counts_by_date": W.active_well_counts_by_date,
    "validate_dates": W.validate_dates,
}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(QUERIES))
def test_matches_sql_statement(spark, name, folder):
    d = data_dir(folder)
    assert_same(QUERIES[name](spark, d), reference_sql.statement(name), d)
