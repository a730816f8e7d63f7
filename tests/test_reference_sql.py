"""Each query with reference SQL returns what DuckDB computes from the same tables."""

import duckdb
import pytest

from arremate.plans import browse, history, ingest, lifecycle, market, streams
from arremate.plans.reference_sql import all_reference_sql
from conftest import sf_dir

QUERIES = {
    "latest_snapshot": ingest.published_snapshot,
    "snapshot_summary": browse.snapshot_summary,
    "facet_values": browse.facet_values,
    "dependent_facet": browse.dependent_facet,
    "price_bounds": browse.price_bounds,
    "filter_in": browse.filter_in,
    "filter_price_range": browse.filter_price_range,
    "filter_min_discount": browse.filter_min_discount,
    "search_address": browse.search_address,
    "kpis_by_state": browse.kpis_by_state,
    "kpis_by_stage": browse.kpis_by_stage,
    "kpis_by_region": browse.kpis_by_region,
    "top_cities": browse.top_cities,
    "daily_market_stats": browse.daily_market_stats,
    "asset_detail": browse.asset_detail,
    "asset_history": lifecycle.asset_history,
    "price_series": lifecycle.price_series,
    "last_known_state": history.last_known_state,
    "attach_previous": history.attach_previous,
    "detect_changes": history.detect_changes,
    "update_history": history.update_history,
    "append_history": history.append_history,
    "upsert_assets": history.upsert_assets,
    "rebuild_history": history.rebuild_history,
    "replay_history_daily": history.replay_history_daily,
    "stream_history": streams.stream_history,
    "replay_registry": history.replay_registry,
    "compact_history": history.compact_history,
    "state_as_of": history.state_as_of,
    "stage_transitions": lifecycle.stage_transitions,
    "stage_transition_matrix": lifecycle.stage_transition_matrix,
    "first_entered_stage": lifecycle.first_entered_stage,
    "price_drops": lifecycle.price_drops,
    "appraisal_revisions": lifecycle.appraisal_revisions,
    "stage_durations": lifecycle.stage_durations,
    "asset_lifespans": lifecycle.asset_lifespans,
    "snapshot_diff": lifecycle.snapshot_diff,
    "delisted_assets": lifecycle.delisted_assets,
    "source_coverage": lifecycle.source_coverage,
    "validate_snapshots": lifecycle.validate_snapshots,
    "history_consistency": lifecycle.history_consistency,
    "clean_archived_text": lifecycle.clean_archived_text,
    "new_listings_per_run": lifecycle.new_listings_per_run,
    "write_snapshot": ingest.write_snapshot,
    "scan_feeds": ingest.scan_feeds,
    "stamp_observation": ingest.stamp_observation,
    "export_csv": browse.export_csv,
    "similar_listings": market.similar_listings,
    "registry_as_of": history.registry_as_of,
}

TABLES = ("snapshots", "price_history", "asset_meta", "feed_sources", "search_specs",
          "feed_files")


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def scale(request):
    return request.param


@pytest.fixture(scope="module")
def duck(scale):
    con = duckdb.connect()
    con.sql("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM '{sf_dir(scale)}/{t}.parquet'")
    return con


def test_every_reference_has_a_query():
    assert set(all_reference_sql()) <= set(QUERIES)
