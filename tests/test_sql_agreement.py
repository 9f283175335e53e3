"""Every job that has a DuckDB statement returns the same bag of rows, on the
sf0.01 tables and on the odd tables (NULLs, repeated rows, repeated keys)."""

import os

import pytest

from plenaria.plans import catalog
from tests.compare import assert_same_bag
from tests.conftest import data_root

TABLES = [
    "ballots", "gov_terms", "party_aliases", "party_descriptions", "featured_parties",
    "manual_ballots", "manual_sessions", "id_overrides", "bill_listings", "bill_details", "roll_call_docs",
]
# Jobs that must stop on the odd tables: some manual ballots there carry
# names that neither the stored ballots nor the override list resolve.
FAIL_ON_UNRESOLVED_NAMES = {
    "apply_id_overrides", "backfill_manual_sessions", "append_manual_sessions", "full_load_vote_table",
}


@pytest.fixture(scope="module")
def odd_dir():
    path = os.path.join(data_root(), "odd")
    if not os.path.isdir(path):
        pytest.skip("no odd tables next to the scale folders")
    return path


@pytest.mark.parametrize("name", sorted(catalog.checking_sql()))
def test_job_matches_sql(spark, tables_dir, name):
    job = getattr(catalog, name)
    assert_same_bag(job(spark, tables_dir), tables_dir, catalog.checking_sql()[name], TABLES)


@pytest.mark.parametrize("name", sorted(set(catalog.checking_sql()) - FAIL_ON_UNRESOLVED_NAMES))
def test_job_matches_sql_on_odd_tables(spark, odd_dir, name):
    job = getattr(catalog, name)
    assert_same_bag(job(spark, odd_dir), odd_dir, catalog.checking_sql()[name], TABLES)


@pytest.mark.parametrize("name", sorted(FAIL_ON_UNRESOLVED_NAMES))
def test_unresolved_manual_names_stop_the_job(spark, odd_dir, name):
    with pytest.raises(Exception, match="manual ballots without a member id"):
        getattr(catalog, name)(spark, odd_dir).count()
