"""Edge-case tests for each report, with hand-computed expected values. 2024-01-01 is a Monday."""

from datetime import date, timedelta

import pytest

from mailwake.operators import audit
from mailwake.periods import DateWindow
from mailwake.reports import (
    audience,
    campaigns,
    completeness,
    compliance,
    timing,
    volumes,
)
from tests.builders import (
    NOW,
    to_utc,
    contact,
    make_event,
    make_forward,
    make_log_row,
    raw_event,
    values,
)

MONDAY = "2024-01-01"
NEXT_MONDAY = "2024-01-08"
JUST_AFTER = "2024-01-08 00:00:01"
NEW_YEAR = date(2024, 1, 1)


@pytest.fixture
def events(frames):
    """Return a factory that builds an activities DataFrame from (type, time[, contact[, message]]) tuples."""
    return lambda *rows: frames.activities(
        *(make_event(event_id, *row) for event_id, row in enumerate(rows))
    )


def test_cell_rates_exclude_bounced_emails_and_count_each_email_once(frames, events):
    activities = events(
        *[
            ("send", MONDAY, "A"),
            ("send", NEXT_MONDAY, "A"),
            ("open", "2023-01-01", "A"),
            ("open", MONDAY, "A"),
        ],
        *[
            ("send", MONDAY, "A", "M2"),
            ("click", None, "A", "M2"),
            ("click", MONDAY, "A", "never sent"),
        ],
        *[("send", MONDAY, "B"), ("bounce", MONDAY, "B"), ("send", MONDAY, "unknown")],
    )
    contacts = frames.contacts(
        contact("A", "", campaign_cd="X", cell_cd="1"), contact("B", "")
    )
    assert values(campaigns.campaign_cell_response(activities, contacts)) == [
        ("", "", 1, 1, 0, 0, 1, 0, None, None, None),
        ("X", "1", 2, 1, 1, 0, 0, 0, 0.5, 0, 0),
    ]


def test_action_totals_distinguish_blank_cell_from_subtotals(frames, events):
    activities = events(
        ("open", MONDAY, "A"),
        ("open", MONDAY, "A"),
        ("open", MONDAY, "B"),
        ("view", MONDAY, "B"),
    )
    contacts = frames.contacts(
        contact("A", "", campaign_cd="X", cell_cd="1"),
        contact("B", "", campaign_cd="X"),
    )
    assert values(
        campaigns.campaign_action_totals(
            activities, frames.deliveries(make_forward("W", None, "A")), contacts
        )
    ) == [
        ("all", "", "", "OP", 3, 2),
        ("campaign", "X", "", "OP", 3, 2),
        ("cell", "X", "", "OP", 1, 1),
        ("cell", "X", "1", "OP", 2, 1),
    ]


def test_baseline_cell_breaks_size_ties_by_byte_order(frames, events):
    cells = {
        "A": ("X", "a"),
        "B": ("X", "a"),
        "C": ("X", "Z"),
        "D": ("X", "Z"),
        "E": ("Y", "1"),
        "F": ("Y", "2"),
    }
    contacts = frames.contacts(
        *(
            contact(contact_id, "", campaign_cd=campaign, cell_cd=cell)
            for contact_id, (campaign, cell) in cells.items()
        )
    )
    activities = events(
        *(("send", MONDAY, contact_id) for contact_id in cells),
        *(("click", MONDAY, contact_id) for contact_id in "AAB"),
    )
    assert values(campaigns.cell_lift_test(activities, contacts)) == [
        ("X", "Z", 2, 0, 0, "Z", 0, None),
        ("X", "a", 2, 2, 1, "Z", 1, 2),
        ("Y", "1", 1, 0, 0, "1", 0, None),
        ("Y", "2", 1, 0, 0, "1", 0, None),
    ]


def test_funnel_requires_ordered_stages_within_inclusive_one_week_window(
    frames, events
):
    activities = events(
        *(("send", MONDAY, contact_id) for contact_id in "ABCDE"),
        *[
            ("open", NEXT_MONDAY, "A"),
            ("click", NEXT_MONDAY, "A"),
            ("open", JUST_AFTER, "B"),
            ("send", JUST_AFTER, "B"),
        ],
        *[
            ("open", "2023-12-31", "C"),
            ("click", "2024-01-02 08:00:00", "C"),
            ("open", "2024-01-02 09:00:00", "C"),
        ],
        *[("open", MONDAY, "D"), ("click", JUST_AFTER, "D"), ("click", MONDAY, "E")],
    )
    assert values(campaigns.message_funnel(activities, frames.messages())) == [
        ("M1", None, 5, 3, 1, 0.6, 1 / 3)
    ]


def test_top_messages_count_distinct_contacts_and_break_ties_by_id(frames, events):
    clicks = [("click", MONDAY, "A", message_id) for message_id in "abcdeeeef"] + [
        ("click", MONDAY, "B", "f")
    ]
    top_messages = campaigns.top_messages_per_campaign(
        events(*clicks),
        frames.contacts(contact("A", ""), contact("B", "")),
        frames.messages(),
    )
    assert values(top_messages, "place", "message_id", "clickers") == [
        (1, "f", 2),
        (2, "a", 1),
        (3, "b", 1),
        (4, "c", 1),
        (5, "d", 1),
    ]


def test_domain_deliverability_ignores_case_and_groups_by_first_send_month(
    frames, events
):
    contacts = frames.contacts(
        contact("A", " a@É.example "), contact("B", "b@é.example"), contact("C", "c@@x")
    )
    activities = events(
        *(("send", MONDAY, contact_id) for contact_id in "ABCD"),
        ("send", "2024-02-01", "A"),
        ("bounce", "2024-03-01", "A"),
    )
    assert values(campaigns.mail_domain_deliverability(activities, contacts)) == [
        ("", NEW_YEAR, 2, 0, 0, 0, 0),
        ("é.example", NEW_YEAR, 2, 1, 0, 0.5, 0),
    ]


def test_new_and_engaged_recipients_are_determined_relative_to_forward_time(
    frames, events
):
    forwards = frames.deliveries(
        *(make_forward("W1", MONDAY, contact_id) for contact_id in "ABC"),
        make_forward("W2", NEXT_MONDAY, "C"),
    )
    activities = events(
        *[
            ("send", MONDAY, "A"),
            ("open", MONDAY, "A"),
            ("send", "2023-12-31 23:59:59", "B"),
        ],
        *[("click", NEXT_MONDAY, "B", "M2"), ("open", JUST_AFTER, "C")],
    )
    assert values(campaigns.forward_follow_up(forwards, activities)) == [
        ("M1", 2, 3, 2, 1)
    ]


def test_suppression_applies_to_all_contacts_sharing_an_email(frames, events):
    emails = {
        "A": " Ö@shop.example",
        "B": "ö@shop.example",
        "C": "NOT FOUND",
        "D": "d@shop.example",
        "E": "e@shop.example",
    }
    suppression_events = events(
        ("unsubscribe", MONDAY, "A"),
        ("bounce", None, "A"),
        ("bounce", MONDAY, "C"),
        ("bounce", None, "D"),
    )
    assert values(
        compliance.suppression_list(
            suppression_events, frames.contacts(*map(contact, emails, emails.values()))
        )
    ) == [
        ("d@shop.example", False, True, None, 1),
        ("ö@shop.example", True, True, to_utc(MONDAY), 2),
    ]


def test_sends_after_opt_out_flags_strictly_later_sends_and_prefers_unsubscribe_on_tie(
    events,
):
    activities = events(
        ("bounce", NEXT_MONDAY),
        ("unsubscribe", NEXT_MONDAY),
        ("send", NEXT_MONDAY),
        ("send", JUST_AFTER),
    )
    assert values(
        compliance.sends_after_opt_out(activities), "id", "stop_type", "seconds_after"
    ) == [(3, "unsubscribe", 1)]


def test_control_totals_count_raw_rows_without_cleaning(frames):
    feed = frames.activity_feed(
        *[
            raw_event(1, "OPEN", "2024-01-01 23:59:59.9", ""),
            raw_event(2, "OPEN", MONDAY, None),
        ],
        *[raw_event(3, None, MONDAY), raw_event(4, "open", None, "0")],
    )
    statistics = volumes.load_statistics(feed, "activity_type", "activity_ts")
    assert values(statistics) == [("OPEN", NEW_YEAR, 2, to_utc("2024-01-01 23:59:59"))]
    assert values(volumes.monthly_row_counts(feed=(feed, "activity_ts"))) == [
        ("feed", "", 1, 1),
        ("feed", "2024-01", 3, 2),
    ]


def test_only_unmatched_contacts_count_as_missing_or_dropped(frames, events):
    activities = events(
        *(("send", MONDAY, contact_id) for contact_id in "ABCDD"), ("send", None, "A")
    )
    contacts = frames.contacts(
        contact("A", "NOT FOUND"), contact("B", "0"), contact("C", " ")
    )
    assert values(
        volumes.missing_contact_backlog(activities, frames.deliveries(), contacts)
    ) == [
        ("activities", "", 1, 0, 0),
        ("activities", "2024-01", 5, 2, 1),
    ]
    reconciliation = values(
        volumes.export_reconciliation(activities, frames.deliveries(), contacts)
    )
    assert reconciliation == [(NEW_YEAR, "send", 5, 1, 1, 1, 2)]


def test_event_is_late_if_first_received_after_2am_cutoff(frames):
    arrivals = [
        ("A", "2024-01-02 02:00:00"),
        ("A", "2024-01-09"),
        (None, "2024-01-02 02:00:01.9"),
        ("C", "2023-12-31"),
    ]
    feed = frames.activity_feed(
        *(
            raw_event(0, "open", MONDAY, contact_id, received_at=to_utc(ts))
            for contact_id, ts in arrivals
        )
    )
    assert values(volumes.late_event_report(feed)) == [
        (NEW_YEAR, "open", 2, 1, 0.5, 26 * 3600 + 1)
    ]


def test_session_continues_across_exact_30_minute_gaps_and_day_boundaries(events):
    multi_day_session = [
        (
            "open",
            to_utc("2024-01-01 23:00:00") + timedelta(minutes=30 * step),
            "A",
            f"M{step % 3}",
        )
        for step in range(100)
    ]
    boundary_events = [
        ("open", "2024-01-01 23:30:00", "B"),
        ("click", "2024-01-02", "B"),
        ("click", "2024-01-02", "B", "M2"),
    ]
    boundary_events += [
        ("open", "2024-01-02 00:30:01", "B"),
        ("open", "2024-01-02 23:59:59", "B"),
        ("send", "2024-01-02 00:20:00", "B"),
    ]
    assert values(
        timing.engagement_sessions(events(*multi_day_session, *boundary_events))
    ) == [
        ("A", to_utc("2024-01-01 23:00:00"), to_utc("2024-01-04 00:30:00"), 100, 0, 3),
        ("B", to_utc("2024-01-01 23:30:00"), to_utc("2024-01-02"), 1, 2, 2),
        ("B", to_utc("2024-01-02 00:30:01"), to_utc("2024-01-02 00:30:01"), 1, 0, 1),
        ("B", to_utc("2024-01-02 23:59:59"), to_utc("2024-01-02 23:59:59"), 1, 0, 1),
    ]


def test_time_to_first_open_uses_nearest_rank_percentiles_and_ignores_opens_before_send(
    events,
):
    noon = to_utc("2024-01-01 12:00:00")
    opens = [
        ("open", noon + timedelta(seconds=delay), contact_id)
        for contact_id, delay in zip("AABCD", [-1, 0, 10, 86_390, -5])
    ]
    sends = [("send", noon, contact_id) for contact_id in "ABCD"] + [
        ("send", "2024-01-07 23:59:59", "E")
    ]
    assert values(timing.time_to_first_open(events(*opens, *sends))) == [
        (1, 12, 4, 3, 10, 86_390, 28_800),
        (7, 23, 1, 0, None, None, None),
    ]


def test_cohort_weeks_start_on_monday_at_midnight(events):
    activities = events(
        *[
            ("send", MONDAY, "A"),
            ("send", "2024-01-07 23:59:59", "B"),
            ("open", MONDAY, "B"),
            ("open", "2023-12-31", "A"),
        ],
        *[
            ("open", NEXT_MONDAY, "A"),
            ("click", JUST_AFTER, "A"),
            ("click", NEXT_MONDAY, "B"),
            ("open", MONDAY, "C"),
        ],
    )
    assert values(audience.weekly_cohort_retention(activities)) == [
        (NEW_YEAR, 0, 2, 1, 0.5),
        (NEW_YEAR, 1, 2, 2, 1),
    ]


def test_high_water_mark_uses_last_saved_value_not_max_timestamp(frames):
    timestamps = [to_utc(NEXT_MONDAY), to_utc(MONDAY), None]
    log = frames.load_log(
        *(
            make_log_row(n, "send", MONDAY, None, last_event_at=ts)
            for n, ts in enumerate(timestamps)
        )
    )
    assert values(audit.high_water_marks(log, ["open", "send"])) == [
        ("open", to_utc("2002-01-01"), None),
        ("send", to_utc(MONDAY), 1),
    ]


def test_only_successful_loads_close_coverage_gaps(frames):
    log = frames.load_log(
        make_log_row(
            1, "send", "2023-12-01", "2024-01-02", finished_at=NOW, message="0"
        ),
        make_log_row(
            2, "send", "2024-01-02", "2024-01-03", finished_at=NOW, message="timed out"
        ),
        make_log_row(3, "send", "2024-01-03", None, finished_at=NOW),
        make_log_row(4, "send", "2024-01-04", "2024-01-07", finished_at=NOW),
        make_log_row(5, "send", "2024-01-05", "2024-01-06", finished_at=NOW),
        make_log_row(6, "open", MONDAY, NEXT_MONDAY),
    )
    gaps = audit.coverage_gaps(
        log, DateWindow.of(MONDAY, NEXT_MONDAY), ["open", "send"]
    )
    assert values(gaps.selectExpr("event_type", "day(gap_from)", "gap_days")) == [
        ("open", 1, 7),
        ("send", 2, 2),
        ("send", 7, 1),
    ]


def test_daily_audit_uses_best_load_status_and_matches_stored_ids_across_all_dates(
    frames, events
):
    log = frames.load_log(
        make_log_row(1, "send", MONDAY, "2024-01-02", finished_at=NOW),
        make_log_row(
            2,
            "send",
            MONDAY,
            "2024-01-03",
            modified_at=NOW - timedelta(seconds=7200),
            export_finished_at=NOW,
        ),
        make_log_row(
            3, "send", MONDAY, "2024-01-04", modified_at=NOW - timedelta(seconds=7201)
        ),
        make_log_row(4, "send", "2024-01-04", None, finished_at=NOW),
    )
    feed = frames.activity_feed(
        *(
            raw_event(seq, "send", MONDAY, contact_id)
            for seq, contact_id in enumerate(["A", "A", "A", "0"])
        )
    )
    activities = events(("send", MONDAY), ("send", None))
    period = DateWindow.of(MONDAY, "2024-01-05")
    audit_df = completeness.audit_event_days(
        log, activities, feed, frames.profiles(), period, NOW
    )
    assert audit_df.count() == 20
    assert [row[2:] for row in values(audit_df.filter("event_type = 'send'"))] == [
        *[("loaded", True, 1, 1), ("running", True, 0, 0)],
        *[("broken", False, 0, 0), ("unlogged", False, 0, 0)],
    ]
