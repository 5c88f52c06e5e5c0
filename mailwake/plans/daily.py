"""The scheduled daily job, which loads the previous day's raw provider data and exports its response file."""

from dataclasses import dataclass
from datetime import timedelta

from mailwake.periods import DateWindow, DateLike, parse_day
from mailwake.plans.contacts import ContactResolutionStats, resolve_contacts
from mailwake.plans.exports import STANDARD, FeedStyle, FeedOutput, export
from mailwake.plans.loads import LoadReport, load
from mailwake.plans.warehouse import Warehouse
from mailwake.sources.tables import ProviderTables


@dataclass(frozen=True)
class DailyRunResult:
    """The result of each step of a daily run."""

    loads: LoadReport
    contacts: ContactResolutionStats
    output: FeedOutput


def run_daily(
    warehouse: Warehouse,
    provider: ProviderTables,
    run_date: DateLike | None = None,
    feed_format: FeedStyle = STANDARD,
) -> DailyRunResult:
    """Load the day before ``run_date`` (yesterday by default), insert its new contacts and export it.

    Every step is idempotent, so an interrupted job can simply be rerun.
    """
    today = warehouse.clock().date() if run_date is None else parse_day(run_date)
    window = DateWindow(today - timedelta(days=1), today)
    load_report = load(warehouse, provider, window.start, window.end)
    contact_stats = resolve_contacts(warehouse, provider.contact_profiles, window)
    (output,) = export(warehouse, window.start, window.end, feed_format)
    return DailyRunResult(load_report, contact_stats, output)
