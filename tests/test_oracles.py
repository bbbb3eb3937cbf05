"""Every job with reference SQL must return exactly what DuckDB returns for that SQL.

Runs on the smallest scale and on the small copy with nulls, repeated rows and
repeated keys.
"""

import pytest

from scoreboard.plans import boards, engagement, gameplay, live, lookups, maintenance, reports
from tests.conftest import data_root
from tests.oracle import assert_same, duck

CASES = [
    (boards.daily_top, boards.DAILY_TOP_SQL),
    (boards.daily_board, boards.DAILY_BOARD_SQL),
    (boards.efficiency_top, boards.EFFICIENCY_TOP_SQL),
    (boards.rank_by_mode, boards.RANK_BY_MODE_SQL),
    (boards.rank_all_time, boards.RANK_ALL_TIME_SQL),
    (boards.personal_best, boards.PERSONAL_BEST_SQL),
    (boards.daily_personal_best, boards.DAILY_PERSONAL_BEST_SQL),
    (boards.top_scores, boards.TOP_SCORES_SQL),
    (boards.top_players, boards.TOP_PLAYERS_SQL),
    (boards.top_players_pool, boards.TOP_PLAYERS_POOL_SQL),
    (boards.recent_entries, boards.RECENT_ENTRIES_SQL),
    (boards.publish_daily_boards, boards.PUBLISH_DAILY_BOARDS_SQL),
    (reports.player_stats, reports.PLAYER_STATS_SQL),
    (reports.duplicate_attempts, reports.DUPLICATE_ATTEMPTS_SQL),
    (reports.hourly_activity, reports.HOURLY_ACTIVITY_SQL),
    (reports.name_length_histogram, reports.NAME_LENGTH_HISTOGRAM_SQL),
    (reports.daily_participants, reports.DAILY_PARTICIPANTS_SQL),
    (reports.high_scores, reports.HIGH_SCORES_SQL),
    (reports.summary_metrics, reports.SUMMARY_METRICS_SQL),
    (reports.table_counts, reports.TABLE_COUNTS_SQL),
    (reports.audit_entries, reports.AUDIT_ENTRIES_SQL),
    (reports.audit_names, reports.AUDIT_NAMES_SQL),
    (reports.quality_report, reports.QUALITY_REPORT_SQL),
    (reports.filter_scores, reports.FILTER_SCORES_SQL),
    (reports.with_daily_seed, reports.WITH_DAILY_SEED_SQL),
    (reports.with_epoch_seed, reports.WITH_EPOCH_SEED_SQL),
    (reports.daily_summary, reports.DAILY_SUMMARY_SQL),
    (reports.player_profiles, reports.PLAYER_PROFILES_SQL),
    (reports.name_collisions, reports.NAME_COLLISIONS_SQL),
    (reports.seed_audit, reports.SEED_AUDIT_SQL),
    (lookups.has_daily_score, lookups.HAS_DAILY_SCORE_SQL),
    (lookups.has_started_attempt, lookups.HAS_STARTED_ATTEMPT_SQL),
    (lookups.name_taken, lookups.NAME_TAKEN_SQL),
    (lookups.rank_for_score, lookups.RANK_FOR_SCORE_SQL),
    (lookups.efficiency_rank, lookups.EFFICIENCY_RANK_SQL),
    (lookups.player_standing, lookups.PLAYER_STANDING_SQL),
    (lookups.rank_at_submission, lookups.RANK_AT_SUBMISSION_SQL),
    (lookups.merge_high_scores, lookups.MERGE_HIGH_SCORES_SQL),
    (lookups.flag_high_scores, lookups.FLAG_HIGH_SCORES_SQL),
    (maintenance.ingest_submissions, maintenance.INGEST_SUBMISSIONS_SQL),
    (maintenance.migrate_legacy_scores, maintenance.MIGRATE_LEGACY_SCORES_SQL),
    (maintenance.import_legacy_scores, maintenance.IMPORT_LEGACY_SCORES_SQL),
    (engagement.daily_streaks, engagement.DAILY_STREAKS_SQL),
    (engagement.player_retention, engagement.PLAYER_RETENTION_SQL),
    (engagement.reconcile_daily_attempts, engagement.RECONCILE_DAILY_ATTEMPTS_SQL),
    (engagement.submission_latency, engagement.SUBMISSION_LATENCY_SQL),
    (engagement.daily_completion, engagement.DAILY_COMPLETION_SQL),
    (engagement.shared_device_attempts, engagement.SHARED_DEVICE_ATTEMPTS_SQL),
    (engagement.lead_history, engagement.LEAD_HISTORY_SQL),
    (engagement.player_sessions, engagement.PLAYER_SESSIONS_SQL),
    (gameplay.review_word_list, gameplay.REVIEW_WORD_LIST_SQL),
    (gameplay.letter_balance, gameplay.LETTER_BALANCE_SQL),
    (maintenance.repair_scores, maintenance.REPAIR_SCORES_SQL),
    (maintenance.expire_daily_data, maintenance.EXPIRE_DAILY_DATA_SQL),
    (maintenance.retention_preview, maintenance.RETENTION_PREVIEW_SQL),
    (maintenance.submit_daily_scores, maintenance.SUBMIT_DAILY_SCORES_SQL),
    (live.stream_ingest_submissions, maintenance.INGEST_SUBMISSIONS_SQL),
    (live.stream_daily_admission, live.STREAM_DAILY_ADMISSION_SQL),
    (live.stream_hourly_activity, live.STREAM_HOURLY_ACTIVITY_SQL),
    (live.stream_top_players, live.STREAM_TOP_PLAYERS_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[f"{j.__module__.rsplit('.', 1)[1]}.{j.__name__}" for j, _ in CASES])
def test_matches_reference_sql(spark, scale, job, sql):
    root = data_root(scale)
    assert_same(job(spark, root), duck(root), sql)
