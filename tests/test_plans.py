"""Physical plan checks: no pair-producing joins, no Python row UDFs, filters pushed into the scan."""

import contextlib
import io

import pytest

from scoreboard.plans import boards, gameplay, lookups, maintenance, players, reports
from tests.conftest import data_root

BATCH_JOBS = [
    boards.daily_top, boards.daily_board, boards.efficiency_top, boards.rank_by_mode, boards.rank_all_time,
    boards.personal_best, boards.daily_personal_best, boards.top_scores, boards.top_players,
    boards.top_players_pool, boards.recent_entries, boards.localize_times, boards.annotate_board,
    reports.player_stats, reports.duplicate_attempts, reports.hourly_activity, reports.approx_hourly_players,
    reports.name_length_histogram, reports.daily_participants, reports.high_scores, reports.summary_metrics,
    reports.table_counts, reports.audit_entries, reports.audit_names, reports.quality_report,
    reports.filter_scores, reports.with_daily_seed, reports.with_epoch_seed, reports.daily_summary,
    reports.player_profiles, reports.name_collisions,
    lookups.has_daily_score, lookups.has_started_attempt, lookups.name_taken, lookups.rank_for_score,
    lookups.efficiency_rank, lookups.player_standing, lookups.rank_at_submission, lookups.merge_high_scores,
    lookups.flag_high_scores, lookups.answer_board_requests,
    gameplay.running_scores, gameplay.summarize_games, gameplay.chain_statistics, reports.seed_audit, gameplay.plays_to_board, gameplay.score_tap_words,
    players.derive_player_ids, players.resolve_players,
    maintenance.migrate_legacy_scores, maintenance.export_offline_lists, maintenance.ingest_offline_scores,
    maintenance.submit_daily_scores, maintenance.run_daily_attempts, maintenance.retention_preview,
]

FORBIDDEN = ["CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython",
             "FlatMapGroupsInPandas", "MapInPandas"]


def physical_plan(df) -> str:
    buffer = io.StringIO()
    with contextlib.redirect_stdout(buffer):
        df.explain("formatted")
    return buffer.getvalue()


@pytest.mark.parametrize("job", BATCH_JOBS, ids=lambda j: f"{j.__module__.rsplit('.', 1)[1]}.{j.__name__}")
def test_plan_has_no_pairs_or_python_rows(spark, job):
    plan = physical_plan(job(spark, data_root("sf0.001")))
    for node in FORBIDDEN:
        assert node not in plan, f"{node} in plan:\n{plan}"


def test_board_filters_reach_the_scan(spark):
    plan = physical_plan(boards.daily_top(spark, data_root("sf0.001")))
    pushed = [line for line in plan.splitlines() if line.startswith("PushedFilters:")]
    assert any("EqualTo(game_mode,daily_challenge)" in p and "EqualTo(attempt_date,2025-11-30)" in p for p in pushed)
    assert "TakeOrderedAndProject" in plan


def test_scans_read_only_needed_columns(spark):
    plan = physical_plan(reports.daily_participants(spark, data_root("sf0.001")))
    assert "ReadSchema: struct<player_name:string,game_mode:string,attempt_date:date>" in plan


def test_per_group_top_k_is_limited_before_the_shuffle(spark):
    plan = physical_plan(boards.top_scores(spark, data_root("sf0.001")))
    assert "WindowGroupLimit" in plan


def test_partitioned_store_is_pruned(spark, scratch_dir):
    from scoreboard.operators import boards as board_ops
    from scoreboard.plans import maintenance
    from scoreboard.sources.store import read_scores_store

    maintenance.ingest_submissions(spark, data_root("sf0.001"), out=scratch_dir)
    store = read_scores_store(spark, f"{scratch_dir}/scores")
    plan = physical_plan(board_ops.daily_top(store, "2025-11-30"))
    filters = [line for line in plan.splitlines() if line.startswith("PartitionFilters:")]
    assert any("game_mode" in f and "attempt_date" in f for f in filters), plan
