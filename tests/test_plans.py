"""Physical plans: everything stays JVM-side, no join emits all pairs, filters
and column pruning reach the Parquet scan, and dimensions are broadcast."""

import contextlib
import io
import os

import pytest
from pyspark.sql import functions as F

from plenaria.operators import cleaning
from plenaria.operators.chamber import party_turnout
from plenaria.operators.cleaning import dedupe_votes, rated_of_distinct, rated_votes
from plenaria.operators.rollcalls import party_line_loyalty, roll_call_results
from plenaria.operators.scorecards import duplicate_ballot_audit, party_switchers
from plenaria.operators.series import member_series
from plenaria.plans import catalog
from plenaria.schemas import VOTE_COLUMNS
from tests.conftest import data_root

# Jobs that write tables or files as they run; their read-back plans are
# plain scans, so they are left out of the plan checks.
WRITING_JOBS = {
    "full_load_vote_table",
    "first_install",
    "successive_refreshes",
    "incremental_refresh_vote_table",
    "stream_vote_ingest",
    "stream_member_scorecards",
    "write_read_vote_table",
    "build_reports",
    "export_report_csv",
    "export_json_documents",
    "refresh_reports",
    "participation_weight",
    "repair_vote_table",
}
PLAN_JOBS = sorted(
    name
    for name, fn in vars(catalog).items()
    if callable(fn)
    and not name.startswith("_")
    and getattr(fn, "__module__", "") == catalog.__name__
    and name not in WRITING_JOBS
    and name != "checking_sql"
)
PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")
ALL_PAIRS_NODES = ("CartesianProduct", "BroadcastNestedLoopJoin")


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


@pytest.fixture(scope="module")
def small_tables():
    return os.path.join(data_root(), "sf0.001")


@pytest.mark.parametrize("name", PLAN_JOBS)
def test_plan_is_jvm_side_without_all_pairs_joins(spark, small_tables, name):
    plan = plan_text(getattr(catalog, name)(spark, small_tables))
    for node in PYTHON_NODES + ALL_PAIRS_NODES:
        assert node not in plan, f"{name} plans {node}"


def test_rated_filters_reach_the_scan(spark, small_tables):
    plan = plan_text(catalog.member_scorecard(spark, small_tables))
    pushed = [line for line in plan.splitlines() if line.startswith("PushedFilters")]
    assert pushed
    for line in pushed:
        assert "IsNotNull(term)" in line
        assert "Liberado" in line


def test_projection_prunes_the_scan(spark, small_tables):
    plan = plan_text(catalog.party_directory(spark, small_tables))
    schemas = [line for line in plan.splitlines() if line.startswith("ReadSchema")]
    assert schemas == ["ReadSchema: struct<party:string>"]


def test_dimensions_are_broadcast(spark, small_tables):
    for job in (catalog.canonicalize_party, catalog.describe_party, catalog.assign_term):
        plan = plan_text(job(spark, small_tables))
        assert "BroadcastHashJoin" in plan, job.__name__
        assert "SortMergeJoin" not in plan, job.__name__


@pytest.mark.parametrize("name", ["support_histogram", "party_histograms"])
def test_empty_bins_cost_no_further_scan(spark, small_tables, name):
    plan = plan_text(getattr(catalog, name)(spark, small_tables))
    scans = [line for line in plan.splitlines() if line.startswith("Location") and "ballots.parquet" in line]
    # One scan counts votes, the other the roll calls that attendance is measured against.
    assert 1 <= len(scans) <= 2


def test_ballots_are_dealt_once_to_find_repeats_and_count_them(spark):
    votes = spark.createDataFrame([tuple("1" for _ in VOTE_COLUMNS)], ", ".join(f"{name} string" for name in VOTE_COLUMNS))
    plan = duplicate_ballot_audit(dedupe_votes(votes))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1


def test_votes_of_members_who_stay_in_their_party_are_never_sorted(spark, small_tables):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as for a table too large to broadcast
    try:
        plan = party_switchers(rated_votes(spark.read.parquet(os.path.join(small_tables, "ballots.parquet"))))._jdf.queryExecution().sparkPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    semi = [line for line in plan.splitlines() if "LeftSemi" in line]
    assert semi and all("BroadcastHashJoin" in line for line in semi)


def test_turnout_deals_votes_by_day_only(spark, small_tables):
    plan = party_turnout(spark.read.parquet(os.path.join(small_tables, "ballots.parquet")))._jdf.queryExecution().executedPlan().toString()
    dealt = [line for line in plan.splitlines() if "Exchange hashpartitioning" in line]
    assert dealt and not [line for line in dealt if "member_id" in line and "vote_date" in line]


@pytest.mark.parametrize("job", [duplicate_ballot_audit, roll_call_results])
def test_larger_vote_tables_are_dealt_into_more_parts(spark, monkeypatch, job):
    monkeypatch.setattr(cleaning, "ROWS_PER_PART", 3)
    columns = [F.col("id").cast("string").alias(name) for name in VOTE_COLUMNS]
    votes = spark.range(40).select(*columns)
    found = job(dedupe_votes(votes) if job is duplicate_ballot_audit else votes)
    assert found.rdd.getNumPartitions() == 14


@pytest.mark.parametrize("most", [0, 100])
def test_repeated_rows_are_found_by_their_hashes(spark, monkeypatch, most):
    monkeypatch.setattr(cleaning, "ROWS_PER_PART", 3)
    monkeypatch.setattr(cleaning, "MOST_REPEATED", most)
    # Rows 0 to 9 come twice; without their NULLs, rows 10 and 11 would read alike.
    columns = [F.when(F.col("id") < 10, F.col("id").cast("string")).otherwise(F.lit("x")).alias(name) for name in VOTE_COLUMNS[2:]]
    ends = [F.when(F.col("id") != row, F.lit("y")).alias(name) for row, name in zip((10, 11), VOTE_COLUMNS)]
    rows = spark.range(12).select(*ends, *columns)
    votes = rows.unionByName(rows.limit(10))
    found = cleaning.without_repeats(votes)
    assert found.columns == list(VOTE_COLUMNS)
    assert sorted(found.collect(), key=str) == sorted(rows.collect(), key=str)


@pytest.mark.parametrize("name", ["duplicate_ballot_audit", "roll_call_results"])
def test_only_the_needed_columns_of_large_tables_travel(spark, small_tables, monkeypatch, name):
    monkeypatch.setattr(cleaning, "ROWS_PER_PART", 1000)
    found = getattr(catalog, name)(spark, small_tables)
    steps = found._jdf.queryExecution().explainString(spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")).split("\n\n")
    dealt = [step for step in steps if "REPARTITION_BY_NUM" in step]
    assert dealt and not any("party_description" in step for step in dealt)


def test_loyalty_deals_votes_once_and_joins_nothing(spark, small_tables):
    plan = party_line_loyalty(spark.read.parquet(os.path.join(small_tables, "ballots.parquet")))._jdf.queryExecution().executedPlan().toString()
    assert "Join" not in plan
    assert len([line for line in plan.splitlines() if "Exchange hashpartitioning" in line and "roll_call_id" in line]) == 1


MEMBER_JOBS = [
    "member_series_monthly",
    "member_series_quarterly",
    "member_series_yearly_raw",
    "bin_opening_affiliation",
]


@pytest.mark.parametrize("name", MEMBER_JOBS)
def test_results_per_member_move_votes_once(spark, small_tables, name):
    plan = getattr(catalog, name)(spark, small_tables)._jdf.queryExecution().executedPlan().toString()
    assert len([line for line in plan.splitlines() if "Exchange hashpartitioning" in line and "member_id" in line]) == 1


@pytest.mark.parametrize("name", ["member_scorecard", "party_member_scorecard"])
def test_votes_are_not_dealt_again_to_count_roll_calls(spark, small_tables, name):
    plan = getattr(catalog, name)(spark, small_tables)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("REPARTITION_BY") == 1
