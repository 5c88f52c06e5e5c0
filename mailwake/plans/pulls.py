"""Ingest raw events and forwards from the provider's paginated API into landing tables that the load jobs read."""

from collections.abc import Sequence
from contextlib import nullcontext
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from mailwake import schemas
from mailwake.operators.events import validate_types
from mailwake.periods import DateLike, load_window
from mailwake.plans.load_log import ACTIVITY_FEED, DELIVERY_FEED, Load, LoadLog
from mailwake.plans.loads import LoadReport, plan_loads
from mailwake.plans.stepping import (
    StepResult,
    Pace,
    Slice,
    Step,
    slices_predicate_sql,
    run_feeds,
    run_steps,
    span,
    tally,
)
from mailwake.plans.warehouse import Warehouse
from mailwake.session import create_empty_df
from mailwake.sources.landed import read_landed
from mailwake.sources.paged import PagedService, read_pages
from mailwake.sources.tables import TableFolder
from mailwake.sources.versioned import Check, VersionStore
from mailwake.vocabulary import LOADED_TYPES

_FEED_SCHEMAS = {
    ACTIVITY_FEED: schemas.ACTIVITY_FEED,
    DELIVERY_FEED: schemas.DELIVERY_FEED,
}


def ingest_raw_feeds(
    warehouse: Warehouse,
    service: PagedService,
    folder: str,
    start: DateLike,
    end: DateLike | None = None,
    types: Sequence[str] = LOADED_TYPES,
    pace: Pace = Pace.every(7),
) -> LoadReport:
    """Ingest a window of the given types into the Parquet tables ``activity_feed`` and ``delivery_feed`` in ``folder``.

    Each step covers a few days and is committed atomically, after which every type's position and row count are
    checkpointed in the warehouse's pull log. A request that keeps failing aborts the pull, and its error is logged.
    On a rerun, failed or stale pulls resume from their last checkpoint and finished ones are skipped. No ``seq`` is
    ingested twice, even when windows overlap.
    """
    window = load_window(start, end, today=warehouse.clock().date())
    log = warehouse.pull_log
    report = plan_loads(
        log,
        [
            Load(event_type, window)
            for event_type in validate_types(types, LOADED_TYPES)
        ],
        retry_failed=True,
    )
    # Ingest the feeds sequentially so that their combined requests stay within the service's rate limit.
    for feed in _FEED_SCHEMAS:
        feed_loads = [load for load in report.chosen if load.feed == feed]
        executed_loads = run_feeds(
            log, feed_loads, partial(_ingest_feed, log, service, folder, pace)
        )
        report.finished += (load for load in executed_loads if load.is_through)
    return report


def read_landed_feed(spark: SparkSession, folder: str, feed: str) -> DataFrame:
    """Read the landing table of the ``"activity"`` or ``"delivery"`` feed, with each row's source ``request_id``."""
    landing_table = _landing_table(spark, folder, feed)
    schema = schemas.extend_schema(_FEED_SCHEMAS[feed], request_id=schemas.STRING)
    return (
        read_landed(spark, landing_table.location.path, schema)
        if landing_table.latest()
        else create_empty_df(spark, schema)
    )


def _landing_table(spark: SparkSession, folder: str, feed: str) -> VersionStore:
    return VersionStore(spark, TableFolder(spark, folder).path_of(f"{feed}_feed"))


def _ingest_feed(
    log: LoadLog, service: PagedService, folder: str, pace: Pace, loads: list[Load]
) -> list[Load]:
    spark, feed = log.table.spark, loads[0].feed
    landing_table = _landing_table(spark, folder, feed)

    def ingest_step(step: Step, _: list[Slice], before_publishing: Check) -> StepResult:
        incoming_df = read_pages(
            spark,
            service,
            [load_slice.load.event_type for load_slice in step],
            span(step),
        ).filter(slices_predicate_sql(step))
        existing_df = read_landed_feed(spark, folder, feed).filter(
            slices_predicate_sql(step)
        )
        if not existing_df.isEmpty():
            incoming_df = incoming_df.join(existing_df, "seq", "left_anti")
        landing_table.publish(
            lambda staged: incoming_df.write.parquet(staged.path),
            before_publishing=before_publishing,
        )
        return StepResult(
            tally(
                read_landed_feed(spark, folder, feed).filter(
                    slices_predicate_sql(step)
                ),
                step,
            )
        )

    return run_steps(log, pace.steps(loads), lambda _: nullcontext(ingest_step))
