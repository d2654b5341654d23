"""Builds on published tables: continuing from the last build, keeping sound tables, masks and single models."""

import datetime as dt
from decimal import Decimal

import pytest

from stagemart.plans import build
from stagemart.plans.build import ACCOUNTS, OPPORTUNITIES, PAGE_VIEWS, PIPELINE, SOURCE_ACCOUNT, SOURCE_OPPORTUNITY, Build
from stagemart.sources.catalog import Catalog

T = dt.datetime
ACCOUNT = (
    "account_id string, account_name string, industry string, billing_state string, customer_tier string, "
    "arr decimal(18,2), created_date timestamp_ntz, _fivetran_synced timestamp_ntz"
)
OPPORTUNITY = (
    "opportunity_id string, account_id string, owner_id string, stage_name string, amount decimal(18,2), close_date date, "
    "created_date timestamp_ntz, last_modified_date timestamp_ntz, is_deleted boolean, _fivetran_synced timestamp_ntz"
)


def raw(spark, accounts, opportunities):
    """Made-up replica rows: ``accounts`` as (id, sync day), ``opportunities`` as (id, stage, sync day)."""
    a = [(i, f"name {i}", "x", "NY", "smb", None, T(2025, 1, 1), T(2026, 1, day)) for i, day in accounts]
    o = [(i, "A1", "U1", stage, Decimal(10), None, T(2025, 1, 1), T(2026, 1, day), False, T(2026, 1, day)) for i, stage, day in opportunities]
    return {SOURCE_ACCOUNT: spark.createDataFrame(a, ACCOUNT), SOURCE_OPPORTUNITY: spark.createDataFrame(o, OPPORTUNITY)}


MODELS = (ACCOUNTS, OPPORTUNITIES, PIPELINE)


def marts(catalog):
    return {r.opportunity_id: r.stage_name for r in catalog.read("revops_pipeline").collect()}


def test_a_build_continues_from_the_last_one(spark):
    catalog = Catalog.of_run(spark, "continue")
    first = raw(spark, [("A1", 1)], [("O1", "Prospecting", 1), ("O2", "Negotiation", 1)])
    assert not build.run_build(Build(catalog, first), MODELS).failed
    second = raw(spark, [("A1", 1), ("A2", 2)], [("O1", "Closed Won", 2), ("O3", "Prospecting", 2)])
    result = build.run_build(Build(Catalog(spark, catalog.database), second), MODELS)
    assert not result.failed and result.runs[OPPORTUNITIES].result.delta_rows == 2
    assert marts(catalog) == {"O1": "CLOSED WON", "O2": "NEGOTIATION", "O3": "PROSPECTING"}
    stored = {r.opportunity_id: r.last_modified_date for r in catalog.read("opportunities").collect()}
    assert stored["O2"] == T(2026, 1, 1)


def test_a_failed_check_keeps_the_published_mart(spark):
    catalog = Catalog.of_run(spark, "guard")
    build.run_build(Build(catalog, raw(spark, [("A1", 1)], [("O1", "Prospecting", 1)])), MODELS)
    reader = spark.newSession().table(catalog.name("revops_pipeline"))
    odd_stage = raw(spark, [("A1", 1)], [("O1", "Closed Won", 2), ("O2", "Proposal", 2)])
    result = build.run_build(Build(catalog, odd_stage), MODELS)
    states = {node: status for node, _, status, _ in result.nodes}
    assert result.failed and states["opportunities_stage_name_accepted_values"] == "fail" and states[PIPELINE] == "skipped"
    assert states["pipeline_opportunity_id_unique"] == "skipped" and states["accounts_account_id_unique"] == "pass"
    assert marts(catalog) == {"O1": "PROSPECTING"} and reader.count() == 1


def test_a_table_with_a_broken_key_is_not_published(spark):
    catalog = Catalog.of_run(spark, "key")
    run = Build(catalog, raw(spark, [("A1", 1), ("A1", 2), (None, 1)], [])).run_model(ACCOUNTS)
    assert run.failures == {"accounts_account_id_not_null": 1, "accounts_account_id_unique": 1}
    assert not run.published and not catalog.exists("accounts") and run.table.count() == 3


@pytest.mark.parametrize("role, seen", [("ANALYST", True), ("READER", False), (None, False)])
def test_another_session_reads_through_the_stored_tags(spark, role, seen):
    catalog = Catalog.of_run(spark, "roles")
    build.run_build(Build(catalog, raw(spark, [("A1", 1)], [("O1", "Prospecting", 1)])), MODELS)
    row = build.read_published(spark.newSession(), catalog.database, "revops_pipeline", role).first()
    assert (row.amount is not None, row.weighted_amount is not None, row.account_name) == (seen, seen, "name A1")


def test_selected_model_leaves_other_tables_alone(spark, sf0001):
    catalog = Catalog.of_run(spark, "one")
    build.adopt_previous(catalog, sf0001)
    before = {t: catalog.read(t).inputFiles() for t in ("accounts", "opportunities", "page_views")}
    result = build.run_selected(Build(catalog, build.raw_tables(spark, sf0001)), PAGE_VIEWS)
    assert [n[:3] for n in result.nodes] == [
        ("page_views", "model", "success"), ("page_views_event_id_not_null", "test", "pass"), ("page_views_event_id_unique", "test", "pass"),
    ]
    assert {t for t in before if catalog.read(t).inputFiles() != before[t]} == {"page_views"}
    assert not catalog.exists("revops_pipeline")


def test_merge_report_laws(spark, sf0001):
    rows = build.continue_scheduled_builds(spark, sf0001).collect()
    first, second = ({r.table_name: r for r in rows if r.build == n} for n in (1, 2))
    assert set(first) == set(second) == {"accounts", "opportunities", "page_views"}
    for r in rows:
        assert r.rows_after == r.rows_before + r.inserted and r.inserted <= r.merged
    for name in first:
        assert (second[name].rows_before, second[name].watermark_before) == (first[name].rows_after, first[name].watermark_after)


def test_command_line_exits_by_the_checks(spark, sf0001, capsys):
    database = Catalog.of_run(spark, "command").database
    assert build.main(["accounts", sf0001, database]) == 0
    assert build.main(["opportunities", sf0001, database, "dev"]) == 1  # its stage names are not all standard
    assert "opportunities_stage_name_accepted_values\ttest\tfail" in capsys.readouterr().out
    assert build.main(["deploy"]) == 2
