"""Read-only audits, reports and predictions that run against a live warehouse."""

from collections.abc import Callable
from dataclasses import dataclass
from datetime import date, datetime

from pyspark.sql import DataFrame

from mailwake.models import forecast, recommendations, segments
from mailwake.operators import audit, engagement
from mailwake.periods import DateWindow, DateLike, load_window
from mailwake.plans import learning
from mailwake.plans.warehouse import Warehouse
from mailwake.reports import (
    attribution,
    audience,
    campaigns,
    completeness,
    compliance,
    sketches,
    timing,
    volumes,
)
from mailwake.reports.mails import mail_outcome_flags
from mailwake.sources.tables import ProviderTables


@dataclass(frozen=True)
class ReportContext:
    """The inputs available to a report. Events and forwards are filtered to the window, if one is set."""

    warehouse: Warehouse
    as_of: datetime
    window: DateWindow | None
    pulled: ProviderTables | None

    @property
    def today(self) -> date:
        return self.as_of.date()

    @property
    def period(self) -> DateWindow:
        if self.window is None:
            raise ValueError("this inquiry needs a window")
        return self.window

    @property
    def provider(self) -> ProviderTables:
        if self.pulled is None:
            raise ValueError("this inquiry needs the provider's tables")
        return self.pulled

    @property
    def feed(self) -> DataFrame:
        feed = self.provider.activity_feed
        return feed.filter(self.window.holds("activity_ts")) if self.window else feed

    @property
    def log(self) -> DataFrame:
        return self.warehouse.load_log.read()

    @property
    def events(self) -> DataFrame:
        return self.warehouse.activities.read(self.window)

    @property
    def all_events(self) -> DataFrame:
        return self.warehouse.activities.read()

    @property
    def forwards(self) -> DataFrame:
        return self.warehouse.read_forwards(self.window)

    @property
    def contacts(self) -> DataFrame:
        return self.warehouse.contacts.read()


def run_report(
    warehouse: Warehouse,
    name: str,
    as_of: datetime | None = None,
    start: DateLike | None = None,
    end: DateLike | None = None,
    provider: ProviderTables | None = None,
) -> DataFrame:
    """Run a report from ``REPORT_REGISTRY`` on the current tables, by default as of now and over the full history."""
    if name not in REPORT_REGISTRY:
        raise ValueError(
            f"{name!r} cannot be asked of a warehouse; choose from {', '.join(REPORT_REGISTRY)}"
        )
    if (start is None) != (end is None):
        raise ValueError("a window needs both a start and an end")
    return REPORT_REGISTRY[name](
        ReportContext(
            warehouse,
            as_of or warehouse.clock(),
            start and load_window(start, end),
            provider,
        )
    )


def _audit_event_days(scope: ReportContext) -> DataFrame:
    tables = (
        scope.log,
        scope.all_events,
        scope.provider.activity_feed,
        scope.provider.contact_profiles,
    )
    return completeness.audit_event_days(
        *tables, scope.period, scope.as_of, scope.warehouse.load_log.stale_after
    )


def _campaign_reach(scope: ReportContext) -> DataFrame:
    months = scope.window and [
        f"{month.start:%Y-%m}" for month in scope.window.month_slices()
    ]
    return learning.estimate_reach_for_months(scope.warehouse, months)


REPORT_REGISTRY: dict[str, Callable[[ReportContext], DataFrame]] = {
    # Load log audits.
    "audit_event_days": _audit_event_days,
    "classify_loads": lambda s: audit.classify_loads(
        s.log, s.as_of, s.warehouse.load_log.stale_after
    ),
    "interrupted_exports": lambda s: audit.interrupted_exports(
        s.log, s.as_of, s.warehouse.load_log.stale_after
    ),
    "last_successful_loads": lambda s: audit.last_successful_loads(s.log),
    "first_load_per_window": lambda s: audit.first_load_attempts(s.log),
    "incomplete_windows": lambda s: audit.incomplete_windows(s.log),
    "exportable_windows": lambda s: audit.exportable_windows(s.log),
    "high_water_marks": lambda s: audit.high_water_marks(s.log),
    "load_coverage_gaps": lambda s: audit.coverage_gaps(s.log, s.period),
    "finished_days": lambda s: completeness.reconcile_daily_loads(
        s.log.filter(s.period.holds("window_from")), s.events, s.forwards
    ),
    "load_saves": lambda s: s.warehouse.load_log.read_saves(),
    "topups": lambda s: s.warehouse.load_log.read_topups(),
    # Control totals.
    "monthly_row_counts": lambda s: volumes.monthly_row_counts(
        activities=(s.events, "sent_at"), deliveries=(s.forwards, "start_ts")
    ),
    "missing_contact_backlog": lambda s: volumes.missing_contact_backlog(
        s.events, s.forwards, s.contacts
    ),
    "export_reconciliation": lambda s: volumes.export_reconciliation(
        s.events, s.forwards, s.contacts
    ),
    "late_event_report": lambda s: volumes.late_event_report(s.feed),
    # Campaigns and messages.
    "engagement_rollup": lambda s: engagement.engagement_rollup(s.events),
    "engagement_summary": lambda s: engagement.engagement_summary(s.events, s.contacts),
    "campaign_cell_response": lambda s: campaigns.campaign_cell_response(
        s.events, s.contacts
    ),
    "campaign_action_totals": lambda s: campaigns.campaign_action_totals(
        s.events, s.forwards, s.contacts
    ),
    "cell_lift_test": lambda s: campaigns.cell_lift_test(s.events, s.contacts),
    "message_funnel": lambda s: campaigns.message_funnel(s.events, s.provider.messages),
    "top_messages_per_campaign": lambda s: campaigns.top_messages_per_campaign(
        s.events, s.contacts, s.provider.messages
    ),
    "mail_domain_deliverability": lambda s: campaigns.mail_domain_deliverability(
        s.events, s.contacts
    ),
    "forward_follow_up": lambda s: campaigns.forward_follow_up(
        s.forwards, s.all_events
    ),
    "message_path_attribution": lambda s: attribution.message_path_attribution(s.feed),
    # Timing, audience and compliance. Opt-outs never expire, so the compliance reports read the full history.
    "time_to_first_open": lambda s: timing.time_to_first_open(s.events),
    "engagement_sessions": lambda s: timing.engagement_sessions(s.events),
    "automated_click_bursts": lambda s: timing.automated_click_bursts(s.events),
    "opt_out_send_pressure": lambda s: timing.opt_out_send_pressure(s.events),
    "orphan_responses": lambda s: timing.orphan_responses(s.all_events),
    "contact_engagement_profile": lambda s: audience.contact_engagement_profile(
        s.contacts, s.events, s.today
    ),
    "rolling_active_contacts": lambda s: audience.rolling_active_contacts(
        s.all_events, s.period
    ),
    "weekly_cohort_retention": lambda s: audience.weekly_cohort_retention(s.events),
    "contact_identity_groups": lambda s: audience.contact_identity_groups(s.contacts),
    "suppression_list": lambda s: compliance.suppression_list(s.all_events, s.contacts),
    "sends_after_opt_out": lambda s: compliance.sends_after_opt_out(s.all_events),
    # Sketches and models. The first three use artifacts saved by the jobs in ``learning``.
    "approx_campaign_reach": _campaign_reach,
    "open_propensity_scores": lambda s: learning.score_mails(
        s.warehouse, mail_outcome_flags(s.events), s.period.start
    ),
    "contact_lapse_risk": lambda s: learning.score_contacts(s.warehouse, s.today),
    "approx_audience_overlap": lambda s: sketches.audience_overlap(s.events),
    "approx_arrival_lag": lambda s: sketches.arrival_lag_percentiles(s.feed),
    "approx_heavy_contacts": lambda s: sketches.find_heavy_hitter_contacts(s.events),
    "engagement_segments": lambda s: segments.engagement_segments(s.events),
    "daily_volume_forecast": lambda s: forecast.daily_volume_forecast(
        s.all_events, s.period
    ),
    "next_message_recommendations": lambda s: recommendations.next_message_recommendations(
        s.all_events, s.provider.messages
    ),
}
