"""Each job matches its DuckDB statement over the raw tables, on the sf0.01 extract and on the
small extract full of NULLs, repeated rows and repeated keys."""

import pytest

from switchboard.operators import board, callers, calls, identity, quality, relations, timeline, views, workforce
from switchboard.plans import calls as C
from switchboard.plans import live as L
from switchboard.plans import quality as Q
from switchboard.plans import views as V
from switchboard.plans import workforce as W
from tests.compare import duck, rows_of_spark, rows_of_sql

JOBS = {
    "agents_connected": (L.agents_connected, relations.AGENTS_CONNECTED_SQL),
    "agents_on_call": (L.agents_on_call, relations.AGENTS_ON_CALL_SQL),
    "agents_paused": (L.agents_paused, relations.AGENTS_PAUSED_SQL),
    "agents_scheduled": (L.agents_scheduled, relations.AGENTS_SCHEDULED_SQL),
    "last_activity": (L.last_activity, relations.LAST_ACTIVITY_SQL),
    "user_directory": (L.user_directory, relations.USER_DIRECTORY_SQL),
    "person_directory": (L.person_directory, relations.PERSON_DIRECTORY_SQL),
    "user_operations": (L.user_operations, relations.USER_OPERATIONS_SQL),
    "campaign_directory": (L.campaign_directory, relations.CAMPAIGN_DIRECTORY_SQL),
    "detail_on_call": (L.detail_on_call, board.DETAIL_ON_CALL_SQL),
    "detail_paused": (L.detail_paused, board.DETAIL_PAUSED_SQL),
    "detail_available": (L.detail_available, board.DETAIL_AVAILABLE_SQL),
    "status_board": (L.status_board, board.STATUS_BOARD_SQL),
    "status_cards": (L.status_cards, board.STATUS_CARDS_SQL),
    "agent_directory": (V.agent_directory, views.AGENT_DIRECTORY_SQL),
    "cards_by_operation": (V.cards_by_operation, views.CARDS_BY_OPERATION_SQL),
    "state_transitions": (V.state_transitions, views.STATE_TRANSITIONS_SQL),
    "idle_ranking": (V.idle_ranking, views.IDLE_RANKING_SQL),
    "cards_board_reconciliation": (V.cards_board_reconciliation, views.CARDS_BOARD_RECONCILIATION_SQL),
    "operation_membership_summary": (V.operation_membership_summary, views.OPERATION_MEMBERSHIP_SUMMARY_SQL),
    "call_facts": (C.call_facts, calls.CALL_FACTS_SQL),
    "transfer_facts": (C.transfer_facts, calls.TRANSFER_FACTS_SQL),
    "calls_per_interval": (C.calls_per_interval, calls.CALLS_PER_INTERVAL_SQL),
    "handle_time_daily": (C.handle_time_daily, calls.HANDLE_TIME_DAILY_SQL),
    "agent_daily_activity": (C.agent_daily_activity, calls.AGENT_DAILY_ACTIVITY_SQL),
    "concurrent_calls_peak": (C.concurrent_calls_peak, calls.CONCURRENT_CALLS_PEAK_SQL),
    "transfer_rate_by_campaign": (C.transfer_rate_by_campaign, calls.TRANSFER_RATE_BY_CAMPAIGN_SQL),
    "repeat_callers": (C.repeat_callers, calls.REPEAT_CALLERS_SQL),
    "last_activity_daily": (C.last_activity_daily, calls.LAST_ACTIVITY_DAILY_SQL),
    "stale_open_calls": (C.stale_open_calls, calls.STALE_OPEN_CALLS_SQL),
    "longest_calls_now": (C.longest_calls_now, calls.LONGEST_CALLS_NOW_SQL),
    "contact_episodes": (C.contact_episodes, callers.CONTACT_EPISODES_SQL),
    "first_contact_resolution": (C.first_contact_resolution, callers.FIRST_CONTACT_RESOLUTION_SQL),
    "pause_call_overlaps": (V.pause_call_overlaps, timeline.PAUSE_CALL_OVERLAPS_SQL),
    "account_link_repair": (V.account_link_repair, identity.ACCOUNT_LINK_REPAIR_SQL),
    "clock_record_facts": (W.clock_record_facts, workforce.CLOCK_RECORD_FACTS_SQL),
    "pause_time_daily": (W.pause_time_daily, workforce.PAUSE_TIME_DAILY_SQL),
    "long_open_pauses": (W.long_open_pauses, workforce.LONG_OPEN_PAUSES_SQL),
    "stale_open_pauses": (W.stale_open_pauses, workforce.STALE_OPEN_PAUSES_SQL),
    "schedule_adherence_daily": (W.schedule_adherence_daily, workforce.SCHEDULE_ADHERENCE_DAILY_SQL),
    "scheduled_absent": (W.scheduled_absent, workforce.SCHEDULED_ABSENT_SQL),
    "connected_unscheduled": (W.connected_unscheduled, workforce.CONNECTED_UNSCHEDULED_SQL),
    "shift_coverage_hourly": (W.shift_coverage_hourly, workforce.SHIFT_COVERAGE_HOURLY_SQL),
    "orphan_transfers": (Q.orphan_transfers, quality.ORPHAN_TRANSFERS_SQL),
    "dangling_references": (Q.dangling_references, quality.DANGLING_REFERENCES_SQL),
    "shared_documents": (Q.shared_documents, quality.SHARED_DOCUMENTS_SQL),
    "shared_hr_keys": (Q.shared_hr_keys, quality.SHARED_HR_KEYS_SQL),
    "duplicate_hr_documents": (Q.duplicate_hr_documents, quality.DUPLICATE_HR_DOCUMENTS_SQL),
    "duplicate_clock_records": (Q.duplicate_clock_records, quality.DUPLICATE_CLOCK_RECORDS_SQL),
    "validate_sources": (Q.validate_sources, quality.VALIDATE_SOURCES_SQL),
}


@pytest.mark.parametrize("extract", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(JOBS))
def test_job_matches_sql(spark, data_root, extract, name):
    job, sql = JOBS[name]
    root = f"{data_root}/{extract}"
    got, want = rows_of_spark(job(spark, root)), rows_of_sql(duck(root), sql)
    assert got == want, (f"{sum(got.values())} rows vs {sum(want.values())}; "
                         f"unexpected {list((got - want).items())[:3]}; missing {list((want - got).items())[:3]}")
