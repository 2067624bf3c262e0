"""Test physical plans for file scans, column pruning, join types and shuffle counts."""

import pytest

from docktide.plans.gate import has_required_keys
from docktide.queries import data_quality, operations, reports
from docktide.queries.inputs import ledger_lines
from docktide.sources.ledgers import parse_ledgers
from tests.support import LEDGER_HEADER, get_physical_plan, write_tables


@pytest.mark.parametrize(
    ("query", "shuffles"),
    [
        (reports.enrich_trips, 0),
        (operations.forecast_risk_map, 0),
        (reports.hourly_inventory_delta, 1),
        (reports.asset_trajectories, 1),
        (reports.bike_ride_chains, 1),
        (reports.calendar_variance_share, 2),
        (reports.station_capacity_stress, 2),
        (reports.station_hourly_profile, 2),
        (reports.drain_episodes, 2),
        (reports.route_flows, 2),
    ],
)
def test_number_of_shuffles(spark, sample_dir, query, shuffles):
    plan = get_physical_plan(query(spark, sample_dir))
    assert plan.count("Exchange hashpartitioning") == shuffles
    assert "SinglePartition" not in plan


def test_hourly_flows_scan_once_and_prune_unused_columns(spark, sample_dir):
    plan = get_physical_plan(reports.hourly_inventory_delta(spark, sample_dir))
    assert plan.count("FileScan") == 1
    assert not any(
        unused in plan for unused in ("trip_id", "bike_id", "user_type", "Join")
    )


@pytest.mark.parametrize(
    "query",
    [reports.network_scorecard, data_quality.weather_gaps, reports.weather_sensitivity],
)
def test_totals_and_ranges_avoid_cross_joins(spark, sample_dir, query):
    plan = get_physical_plan(query(spark, sample_dir))
    assert "CartesianProduct" not in plan and "NestedLoop" not in plan


def test_ledger_line_is_split_once_when_filtering_on_parsed_columns(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        {"ledger_lines": [("a.csv", 1, LEDGER_HEADER), ("a.csv", 2, "1,300,1,,2")]},
    )
    plan = get_physical_plan(
        parse_ledgers(ledger_lines(spark, data_dir)).where(has_required_keys())
    )
    plan_without_headers = plan.partition("BroadcastExchange")[0]
    assert plan_without_headers.count("split(line") == 1
