"""Run the jobs from a shell or a scheduler."""

import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from contextlib import ExitStack
from datetime import date, datetime, timedelta
from functools import cached_property, partial
from pkgutil import resolve_name
from zoneinfo import ZoneInfo

from pyspark.sql import SparkSession

from mailwake.operators import extracts
from mailwake.operators.audit import STALE_AFTER
from mailwake.periods import DateWindow, load_window, parse_day
from mailwake.plans import adoption, archives, contacts, exports, learning, loads, pulls
from mailwake.plans.corrections import write_export_corrections
from mailwake.plans.daily import run_daily
from mailwake.plans.inquiries import REPORT_REGISTRY, run_report
from mailwake.plans.load_log import LoadBlocked
from mailwake.plans.stepping import Pace
from mailwake.plans.totals import merge_batch, merge_rollup
from mailwake.plans.warehouse import Warehouse
from mailwake.queries.catalogue import CATALOGUE
from mailwake.scratch import owned_scratch
from mailwake.session import build_session
from mailwake.sources.delimited import write_quoted_extract
from mailwake.sources.paged import PAGE_SIZE, PagedService
from mailwake.sources.remote import RequestPolicy
from mailwake.sources.tables import TableFolder
from mailwake.sources.versioned import ConcurrentChange
from mailwake.streaming import jobs, running
from mailwake.streaming.days import load_event_days, load_forward_days
from mailwake.streaming.events import JOIN_SALT_BUCKETS
from mailwake.vocabulary import CAMPAIGN_FIELDS, LOADED_TYPES

logger = logging.getLogger(__name__)


class Run(ExitStack):
    """The parsed options of one CLI invocation and the resources built from them.

    The Spark session is created lazily, and all scratch tables are cleaned up on exit.
    """

    def __init__(self, options: Namespace):
        super().__init__()
        self.options = options

    @cached_property
    def spark(self) -> SparkSession:
        spark = build_session(time_zone=self.options.time_zone)
        self.enter_context(owned_scratch(spark))
        return spark

    @cached_property
    def tables(self) -> TableFolder:
        return TableFolder(self.spark, self.options.tables, self.options.format)

    @cached_property
    def warehouse(self) -> Warehouse:
        clock = partial(datetime.now, ZoneInfo(self.options.time_zone))
        fields = dict(zip(CAMPAIGN_FIELDS, self.options.field_ids))
        stale_after = timedelta(seconds=self.options.stale_after)
        policy = RequestPolicy(
            self.options.attempts,
            per_second=self.options.rate,
            workers=self.options.workers,
        )
        settings = {
            "clock": clock,
            "campaign_fields": fields,
            "stale_after": stale_after,
            "requests": policy,
        }
        return Warehouse(self.spark, self.options.warehouse, **settings)

    def stream_folder(self, name: str) -> str:
        return f"{self.warehouse.root}/streams/{name}"

    @property
    def pace(self) -> Pace:
        return Pace.every(self.options.save_every, self.options.stop_after)

    @property
    def period(self) -> DateWindow:
        if not (self.options.start and self.options.end):
            raise ValueError("this job needs --from and --to")
        return load_window(self.options.start, self.options.end)

    @property
    def as_of(self) -> datetime:
        timestamp = self.options.as_of
        if timestamp is None:
            return self.warehouse.clock()
        zone = ZoneInfo(self.options.time_zone)
        return (
            timestamp.astimezone(zone)
            if timestamp.tzinfo
            else timestamp.replace(tzinfo=zone)
        )

    @property
    def style(self) -> exports.FeedStyle:
        return exports.FeedStyle(
            self.options.prefix, self.options.clock, self.options.single_file
        )


def daily(run: Run) -> None:
    """Load yesterday's data, store its new contacts and write its response file."""
    run_daily(run.warehouse, run.tables, run.options.run_date, run.style)


def pull(run: Run) -> None:
    """Fetch a date window from the provider's paginated API and land it in the table folder."""
    options = run.options
    service = PagedService(
        resolve_name(options.service), options.page_size, policy=run.warehouse.requests
    )
    pulls.ingest_raw_feeds(
        run.warehouse,
        service,
        options.tables,
        options.start,
        options.end,
        options.types,
        run.pace,
    )


def load(run: Run) -> None:
    """Load events and forwards for a date window, defaulting to the next week of each type."""
    options = run.options
    loads.load(
        run.warehouse,
        run.tables,
        options.start,
        options.end,
        options.types,
        options.retry_failed,
        run.pace,
    )


def backlog(run: Run) -> None:
    """Load a long window of all types with periodic checkpoints, and store its new contacts."""
    loads.load_backlog(
        run.warehouse, run.tables, run.options.start, run.options.end, run.pace
    )


def resume(run: Run) -> None:
    """Resume interrupted loads."""
    loads.resume(run.warehouse, run.tables, run.options.types, run.pace)


def repair(run: Run) -> None:
    """Load the event types missing from windows in the load log."""
    loads.load_missing_types(run.warehouse, run.tables)


def topup(run: Run) -> None:
    """Load late-arriving events for days that are already loaded, and store their contacts."""
    loads.load_late_arrivals(
        run.warehouse, run.tables, run.options.start, run.options.end, run.pace
    )


def reload(run: Run) -> None:
    """Reload the given days, overwriting their stored events."""
    loads.reload_days(run.warehouse, run.tables, run.options.start, run.options.end)


def resolve(run: Run) -> None:
    """Look up and store every contact referenced by stored events or forwards, optionally within a window."""
    if run.options.end and not run.options.start:
        raise ValueError("a window with an end needs a start")
    window = run.options.start and load_window(run.options.start, run.options.end)
    profiles = (
        resolve_name(run.options.lookup)
        if run.options.lookup
        else run.tables.contact_profiles
    )
    contacts.resolve_contacts(run.warehouse, profiles, window)


def refresh(run: Run) -> None:
    """Refresh the stored addresses from a full snapshot of profiles."""
    contacts.upsert_profiles(run.warehouse, run.tables.contact_profiles)


def export(run: Run) -> None:
    """Write the response feed for a window, defaulting to the oldest window that is ready."""
    if run.options.start:
        exports.export(run.warehouse, run.options.start, run.options.end, run.style)
    elif run.options.end:
        raise ValueError("a window with an end needs a start")
    else:
        exports.export_next_ready(run.warehouse, run.style)


def corrections(run: Run) -> None:
    """Write the rows that the consumer of published response files must add or retract."""
    feed_format = exports.FeedStyle(run.options.prefix, run.options.clock)
    write_export_corrections(
        run.warehouse,
        run.options.published,
        run.options.start,
        run.options.end,
        feed_format,
    )


def totals(run: Run) -> None:
    """Idempotently merge a window's stored events into per-message and per-mail totals. Windows must not overlap."""
    for merge in (merge_batch, merge_rollup):
        merge(run.warehouse, run.warehouse.activities.read(run.period), str(run.period))


def backfill(run: Run) -> None:
    """Write the response feed for a long window directly from the raw data."""
    exports.backfill(
        run.warehouse, run.tables, run.options.start, run.options.end, run.style
    )


def extract(run: Run) -> None:
    """Write the three quoted extracts for an inclusive date range, or for all data unless both dates are given."""
    warehouse = run.warehouse
    bounds = (run.options.start, run.options.end)
    stored_contacts = warehouse.contacts.read()
    events = warehouse.activities.read_own()
    window = None
    if all(bounds):
        # Events dated before the range may have been updated within it, so only later dates can be pruned.
        window = DateWindow(bounds[0], bounds[1] + timedelta(days=1))
        events = events.filter(
            DateWindow(date.min, window.end).holds("event_date")
            | events["event_date"].isNull()
        )
    outputs = {
        "activities": extracts.activity_extract(events, stored_contacts, *bounds),
        "deliveries": extracts.delivery_extract(
            warehouse.read_forwards(window), *bounds
        ),
        "contacts": extracts.contact_extract(stored_contacts, *bounds),
    }
    suffix = "_".join(f"{day:%Y_%m_%d}" for day in bounds) if all(bounds) else "all"
    for name, df in outputs.items():
        write_quoted_extract(df, f"{warehouse.exports}/{name}_extract_{suffix}")


def archive(run: Run) -> None:
    """Write a compressed archive of the event extract for each month."""
    manifest = archives.archive_months(
        run.warehouse, run.options.start, run.options.end, run.options.restart
    )
    for month in sorted(manifest.collect()):
        print(*month, sep="\t")


def adopt(run: Run) -> None:
    """Bootstrap an empty warehouse from existing activities, deliveries, contacts and load log."""
    adoption.bootstrap_warehouse(run.warehouse, run.tables)


def stream(run: Run) -> None:
    """Run a streaming job over the files landed since its last run."""
    name, tables = run.options.job, run.tables
    if run.options.batch_bytes and name not in (
        "events",
        "response-feed",
        "engagement-totals",
    ):
        raise ValueError(
            f"{name} needs each pull whole and in order, so its batches cannot be limited by size"
        )
    folder = run.stream_folder(name)
    source = (
        "delivery_feed" if name in ("forwards", "forward-days") else "activity_feed"
    )
    schema = getattr(tables, source).schema
    feed = running.read_landed_stream(
        run.spark,
        tables.path_of(source),
        schema,
        tables.file_format,
        run.options.batch_bytes,
    )
    writer = _STREAM_JOBS[name](feed, run, f"{folder}/output")
    running.run_available_now(run.spark, writer, f"{folder}/checkpoint")


def compact(run: Run) -> None:
    """Compact small files in the contacts table, the forwards index and the event partitions before a given day."""
    run.warehouse.compact(run.options.before)


def leftovers(run: Run) -> None:
    """List orphaned folders that no table references, for a retention job to delete."""
    streaming_tables = (
        jobs.engagement_table(
            run.spark, f"{run.stream_folder('engagement-totals')}/output"
        ),
        jobs.bounce_alert_table(
            run.spark, f"{run.stream_folder('bounce-alerts')}/output"
        ),
    )
    for folder in (
        folder
        for store in (run.warehouse, *streaming_tables)
        for folder in store.leftovers()
    ):
        print(folder)


def learn(run: Run) -> None:
    """Train and save the open and lapse models, and save the reach sketches."""
    learning.train_open_model(run.warehouse, run.as_of.date())
    learning.train_lapse_model(run.warehouse, run.as_of.date())
    learning.save_reach_sketches(run.warehouse)


def query(run: Run) -> None:
    """Run a report on a warehouse or, without one, a built-in query on a table folder. Write or show the result."""
    options = run.options
    if options.warehouse:
        result = run_report(
            run.warehouse,
            options.name,
            run.as_of,
            options.start,
            options.end,
            options.tables and run.tables,
        )
    elif (
        options.tables
        and options.name in CATALOGUE
        and not (options.as_of or options.start or options.end)
    ):
        result = CATALOGUE[options.name].run(run.spark, options.tables)
    else:
        raise ValueError(
            "name a warehouse; only a ready-made query, with its own dates, runs on tables alone"
        )
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show(truncate=40)


def queries(run: Run) -> None:
    """List the built-in queries. Those marked with an asterisk can also run against a warehouse."""
    for name, entry in CATALOGUE.items():
        print(f"{name:30}{'*' if name in REPORT_REGISTRY else ' '} {entry.purpose}")


_STREAM_JOBS = {
    "events": lambda feed, run, path: jobs.ingest_activities(
        feed, run.warehouse, run.tables
    ),
    "forwards": lambda feed, run, path: jobs.upsert_forwards(feed, run.warehouse),
    "event-days": lambda feed, run, path: load_event_days(
        feed, run.warehouse, run.tables, run.period
    ),
    "forward-days": lambda feed, run, path: load_forward_days(
        feed, run.warehouse, run.tables, run.period
    ),
    "response-feed": lambda feed, run, path: jobs.write_response_feed(
        feed, run.warehouse, run.tables, path
    ),
    "distinct-events": lambda feed, run, path: jobs.append_distinct_events(feed, path),
    "daily-totals": lambda feed, run, path: jobs.append_daily_totals(feed, path),
    "engagement-totals": lambda feed, run, path: jobs.update_engagement_totals(
        feed, path
    ),
    "click-matches": lambda feed, run, path: jobs.append_send_click_matches(
        feed, path, run.options.spread
    ),
    "bounce-alerts": lambda feed, run, path: jobs.update_bounce_alerts(feed, path),
}

_DEFAULT_OPTIONS = {
    "time_zone": "UTC",
    "attempts": RequestPolicy.attempts,
    "rate": None,
    "workers": None,
}
_DATE_ARG_SPEC = {"type": parse_day, "metavar": "YYYY-MM[-DD]"}
_TABLE_OPTIONS = {
    "--tables": {
        "required": True,
        "help": "folder that holds the input tables as <name>.<format>",
    },
    "--format": {"choices": ["parquet", "json"], "default": "parquet"},
}
_WAREHOUSE_OPTIONS = {
    "--warehouse": {
        "required": True,
        "help": "root folder of the stored tables and exports",
    },
    "--time-zone": {
        "default": "UTC",
        "help": "where days begin and how times are printed",
    },
    "--stale-after": {
        "type": int,
        "default": STALE_AFTER.total_seconds(),
        "metavar": "SECONDS",
        "help": "how long a load may give no sign of life before it is taken over",
    },
    "--field-ids": {
        "nargs": len(CAMPAIGN_FIELDS),
        "default": list(CAMPAIGN_FIELDS.values()),
        "metavar": tuple(name.upper() for name in CAMPAIGN_FIELDS),
        "help": "the provider's ids of the campaign fields",
    },
}
_WINDOW_OPTIONS = {
    "--from": {"dest": "start", **_DATE_ARG_SPEC},
    "--to": {"dest": "end", **_DATE_ARG_SPEC},
}
_REQUIRED_WINDOW_OPTIONS = {
    flag: {**option, "required": True} for flag, option in _WINDOW_OPTIONS.items()
}
_TYPE_OPTIONS = {
    "--types": {"nargs": "+", "choices": LOADED_TYPES, "default": LOADED_TYPES}
}
_CHECKPOINT_OPTIONS = {
    "--save-every": {
        "type": int,
        "metavar": "DAYS",
        "help": "days of the window between two saves",
    },
    "--stop-after": {
        "type": int,
        "metavar": "SAVES",
        "help": "stop early, and leave the rest to a later run",
    },
}
_AS_OF_OPTIONS = {
    "--as-of": {
        "type": datetime.fromisoformat,
        "metavar": "TIME",
        "help": "the present time, by default now",
    }
}
_STREAM_OPTIONS = {
    "job": {"choices": _STREAM_JOBS},
    "--batch-bytes": {
        "type": int,
        "help": "work a backlog off in batches of this size, if order does not matter",
    },
    "--spread": {
        "type": int,
        "default": JOIN_SALT_BUCKETS,
        "help": "into how many parts each mail's sends and clicks are split",
    },
}
_QUERY_OPTIONS = {
    "name": {"choices": {**CATALOGUE, **REPORT_REGISTRY}, "metavar": "NAME"},
    "--output": {"help": "new Parquet folder"},
    **{
        flag: {**option, "required": False}
        for flag, option in (_WAREHOUSE_OPTIONS | _TABLE_OPTIONS).items()
    },
}
_EXPORT_STYLE_OPTIONS = {
    "--prefix": {
        "default": exports.STANDARD.prefix,
        "help": "start of the output names",
    },
    "--clock": {"choices": ["24h", "12h"], "default": exports.STANDARD.clock},
    "--single-file": {"action": "store_true", "help": "write one unescaped text file"},
}
_SERVICE_OPTIONS = {
    "--service": {
        "required": True,
        "metavar": "MODULE:FUNCTION",
        "help": "the function that reads one page",
    },
    "--tables": {"required": True, "help": "folder in which the feeds are landed"},
    "--page-size": {"type": int, "default": PAGE_SIZE},
}
_LOOKUP_OPTIONS = {
    "--lookup": {
        "metavar": "MODULE:FUNCTION",
        "help": "fetches profiles by id, in place of their table",
    }
}
_REQUEST_OPTIONS = {
    "--attempts": {"type": int, "help": "how often a failing request is sent"},
    "--rate": {
        "type": float,
        "help": "the most requests a second that all workers send together",
    },
    "--workers": {"type": int, "help": "requests in flight, by default one per core"},
}
_PUBLISHED_OPTIONS = {
    "--published": {
        "nargs": "+",
        "required": True,
        "metavar": "FOLDER",
        "help": "the outputs that were sent",
    },
    **{flag: _EXPORT_STYLE_OPTIONS[flag] for flag in ("--prefix", "--clock")},
}

_COMMANDS: dict[Callable[[Run], None], dict[str, dict]] = {
    daily: _WAREHOUSE_OPTIONS
    | _TABLE_OPTIONS
    | _EXPORT_STYLE_OPTIONS
    | {"--run-date": _DATE_ARG_SPEC},
    pull: _WAREHOUSE_OPTIONS
    | _SERVICE_OPTIONS
    | _REQUEST_OPTIONS
    | _REQUIRED_WINDOW_OPTIONS
    | _TYPE_OPTIONS
    | _CHECKPOINT_OPTIONS,
    load: _WAREHOUSE_OPTIONS
    | _TABLE_OPTIONS
    | _WINDOW_OPTIONS
    | _TYPE_OPTIONS
    | _CHECKPOINT_OPTIONS
    | {"--retry-failed": {"action": "store_true"}},
    backlog: _WAREHOUSE_OPTIONS
    | _TABLE_OPTIONS
    | _REQUIRED_WINDOW_OPTIONS
    | _CHECKPOINT_OPTIONS,
    resume: _WAREHOUSE_OPTIONS | _TABLE_OPTIONS | _TYPE_OPTIONS | _CHECKPOINT_OPTIONS,
    repair: _WAREHOUSE_OPTIONS | _TABLE_OPTIONS,
    topup: _WAREHOUSE_OPTIONS
    | _TABLE_OPTIONS
    | _REQUIRED_WINDOW_OPTIONS
    | _CHECKPOINT_OPTIONS,
    reload: _WAREHOUSE_OPTIONS | _TABLE_OPTIONS | _REQUIRED_WINDOW_OPTIONS,
    resolve: _WAREHOUSE_OPTIONS
    | _TABLE_OPTIONS
    | _WINDOW_OPTIONS
    | _LOOKUP_OPTIONS
    | _REQUEST_OPTIONS,
    refresh: _WAREHOUSE_OPTIONS | _TABLE_OPTIONS,
    export: _WAREHOUSE_OPTIONS | _WINDOW_OPTIONS | _EXPORT_STYLE_OPTIONS,
    corrections: _WAREHOUSE_OPTIONS | _REQUIRED_WINDOW_OPTIONS | _PUBLISHED_OPTIONS,
    totals: _WAREHOUSE_OPTIONS | _REQUIRED_WINDOW_OPTIONS,
    backfill: _WAREHOUSE_OPTIONS
    | _TABLE_OPTIONS
    | _REQUIRED_WINDOW_OPTIONS
    | _EXPORT_STYLE_OPTIONS,
    extract: _WAREHOUSE_OPTIONS | _WINDOW_OPTIONS,
    archive: _WAREHOUSE_OPTIONS
    | _REQUIRED_WINDOW_OPTIONS
    | {"--restart": {"action": "store_true", "help": "write finished months again"}},
    adopt: _WAREHOUSE_OPTIONS | _TABLE_OPTIONS,
    stream: _STREAM_OPTIONS | _WAREHOUSE_OPTIONS | _TABLE_OPTIONS | _WINDOW_OPTIONS,
    compact: _WAREHOUSE_OPTIONS
    | {
        "--before": {
            **_DATE_ARG_SPEC,
            "required": True,
            "help": "the first day that is not closed",
        }
    },
    leftovers: _WAREHOUSE_OPTIONS,
    learn: _WAREHOUSE_OPTIONS | _AS_OF_OPTIONS,
    query: _QUERY_OPTIONS | _WINDOW_OPTIONS | _AS_OF_OPTIONS,
    queries: {},
}


def build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="mailwake", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for command, arguments in _COMMANDS.items():
        subparser = subparsers.add_parser(
            command.__name__, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command, **_DEFAULT_OPTIONS)
        for flag, spec in arguments.items():
            subparser.add_argument(flag, **spec)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return the exit code: 1 if the request is invalid or conflicts with the warehouse state."""
    options = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    try:
        with Run(options) as run:
            options.command(run)
    except (ValueError, LoadBlocked, ConcurrentChange) as error:
        logger.error("%s", error)
        return 1
    return 0
