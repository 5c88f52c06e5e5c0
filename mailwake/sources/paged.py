"""Batch and streaming Spark data source for the provider's paginated API.

The API lists rows of one type from a start time onward, ordered by timestamp and ``seq``, and does not report a page
count, so each listing must be paginated sequentially. To read in parallel, the time range is split into intervals that
are distributed across executors. Each interval has its own listing, which is read until a page passes the interval end.
"""

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass, replace
from datetime import UTC, datetime, timedelta
from functools import partial
from itertools import count
from math import ceil
from uuid import uuid4

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, datasource
from pyspark.sql.functions import col
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from mailwake import schemas
from mailwake.functions.times import MICROSECOND
from mailwake.operators.events import validate_types
from mailwake.periods import DateWindow
from mailwake.session import add_optimizer_barrier, ship_library
from mailwake.sources.remote import RequestSender, RequestFailedError, RequestPolicy
from mailwake.vocabulary import EVENT_TYPES, FORWARD

# The provider's default and minimum page sizes, in rows.
PAGE_SIZE = 5000
MIN_PAGE_SIZE = 1000

# Takes a type, a start time, a 1-based page number and a page size, and returns that page's rows in the schema of the
# type's feed. Pages past the last one are empty. Runs on executors and must be idempotent.
ReadPage = Callable[
    [str, datetime, int, int], Iterable[Mapping[str, object]] | pa.Table
]


@dataclass(frozen=True)
class PagedService:
    """A page-fetching function with its pagination and request settings.

    ``stretch`` is the interval length. It should span many pages, since each interval's last page is partly discarded.
    """

    read_page: ReadPage
    page_size: int = PAGE_SIZE
    stretch: timedelta = timedelta(days=1)
    policy: RequestPolicy = RequestPolicy()

    def __post_init__(self) -> None:
        if self.page_size < MIN_PAGE_SIZE:
            raise ValueError(f"a page must hold at least {MIN_PAGE_SIZE} rows")
        if self.stretch <= timedelta(0):
            raise ValueError("a stretch must have some length")


def read_pages(
    spark: SparkSession, service: PagedService, types: Sequence[str], window: DateWindow
) -> DataFrame:
    """Read rows of the given event types, or forwards, within a window, each tagged with its ``request_id``.

    The type and time filters are pushed down to the API. Every action on the DataFrame resends the requests.
    """
    scan = _Listing.of(spark, service, types)
    df = spark.read.format(
        _register_data_source(spark, replace(scan, types=scan.feed.types))
    ).load()
    # All queries on a loaded DataFrame share the most recently pushed filters, so block any further pushdown.
    return add_optimizer_barrier(
        df.where(col(scan.feed.kind).isin(*scan.types) & window.holds(scan.feed.time))
    )


def stream_pages(
    spark: SparkSession,
    service: PagedService,
    types: Sequence[str],
    start: datetime,
    settled_until: Callable[[], datetime],
) -> DataFrame:
    """Stream the same rows as :func:`read_pages` from ``start`` onward, using event time as the offset.

    Each micro-batch ends at ``settled_until()``, the time before which the provider's data no longer changes.
    """
    scan = replace(
        _Listing.of(spark, service, types), start=start, settled_until=settled_until
    )
    return spark.readStream.format(_register_data_source(spark, scan)).load()


@dataclass(frozen=True)
class _FeedSpec:
    schema: StructType
    kind: str
    time: str
    types: tuple[str, ...]


_ACTIVITY_FEED_SPEC = _FeedSpec(
    schemas.ACTIVITY_FEED, "activity_type", "activity_ts", EVENT_TYPES
)
_DELIVERY_FEED_SPEC = _FeedSpec(
    schemas.DELIVERY_FEED, "delivery_type", "start_ts", (FORWARD,)
)


@dataclass
class _WorkerPartition(datasource.InputPartition):
    stretches: list[tuple[str, datetime, datetime]]
    workers: int


@dataclass(frozen=True)
class _Listing:
    service: PagedService
    feed: _FeedSpec
    types: tuple[str, ...]
    workers: int
    start: datetime | None = None
    end: datetime | None = None
    settled_until: Callable[[], datetime] | None = None

    @classmethod
    def of(
        cls, spark: SparkSession, service: PagedService, types: Sequence[str]
    ) -> "_Listing":
        feed = _DELIVERY_FEED_SPEC if FORWARD in types else _ACTIVITY_FEED_SPEC
        return cls(
            service,
            feed,
            validate_types(types, feed.types),
            service.policy.workers_on(spark),
        )

    def narrowed(self, predicate: datasource.Filter) -> "_Listing":
        """Return a copy with the predicate pushed down, or ``self`` if the predicate is not supported."""
        column = getattr(predicate, "attribute", None)
        if column == (self.feed.kind,) and isinstance(
            predicate, datasource.EqualTo | datasource.In
        ):
            allowed_types = (
                predicate.value
                if isinstance(predicate, datasource.In)
                else [predicate.value]
            )
            return replace(
                self,
                types=tuple(
                    event_type
                    for event_type in self.types
                    if event_type in allowed_types
                ),
            )
        if column == (self.feed.time,) and isinstance(
            predicate, datasource.GreaterThanOrEqual
        ):
            return replace(
                self, start=max(self.start or predicate.value, predicate.value)
            )
        if column == (self.feed.time,) and isinstance(predicate, datasource.LessThan):
            return replace(self, end=min(self.end or predicate.value, predicate.value))
        return self

    def shares(self) -> list[_WorkerPartition]:
        start = self.start.astimezone(UTC)
        end = self.end.astimezone(UTC)
        step = self.service.stretch
        start_times = [start + i * step for i in range(ceil((end - start) / step))]
        intervals = [
            (event_type, ts, min(ts + step, end))
            for event_type in self.types
            for ts in start_times
        ]
        num_workers = max(min(self.workers, len(intervals)), 1)
        return [
            _WorkerPartition(intervals[i::num_workers], num_workers)
            for i in range(num_workers)
        ]

    def read(self, partition: _WorkerPartition) -> Iterator[pa.RecordBatch]:
        sender = RequestSender(self.service.policy, partition.workers)
        for interval in partition.stretches:
            yield from self._read_stretch(sender, *interval)

    def _read_stretch(
        self, sender: RequestSender, event_type: str, start: datetime, end: datetime
    ) -> Iterator[pa.RecordBatch]:
        """Paginate through one interval. Only an empty page marks the end of the data, as pages may be short.

        Rows that arrive during pagination shift others onto the next page, where they are deduplicated. If the API
        returns unsorted rows or ignores the page number, the read fails rather than returning incomplete data.
        """
        time_col = pc.field(self.feed.time)
        seq_col = pc.field("seq")
        last_time, last_seq = page_end_key = start - MICROSECOND, 2**63 - 1
        for page_number in count(1):
            request_id = f"{event_type}/{start.isoformat()}/{page_number}"
            page = sender.send(
                request_id, partial(self._page, event_type, start, page_number)
            )
            if not len(page):
                return
            keys = page.select([self.feed.time, "seq"])
            prev_end_key = page_end_key
            page_end_key = tuple(column[-1].as_py() for column in keys.columns)
            if page_end_key == prev_end_key or keys != keys.sort_by(
                [(key, "ascending") for key in keys.column_names]
            ):
                raise RequestFailedError(
                    f"the answer to request {request_id} is out of order or repeats the one before"
                )
            new_rows = page.filter(
                (
                    (time_col > last_time)
                    | ((time_col == last_time) & (seq_col > last_seq))
                )
                & (time_col < end)
            )
            yield from new_rows.append_column(
                "request_id", pa.repeat(request_id, len(new_rows))
            ).to_batches()
            last_time, last_seq = max(page_end_key, (last_time, last_seq))
            if last_time >= end:
                return

    def _page(self, event_type: str, start: datetime, page_number: int) -> pa.Table:
        schema = to_arrow_schema(self.feed.schema)
        rows = self.service.read_page(
            event_type, start, page_number, self.service.page_size
        )
        if isinstance(rows, pa.Table):
            return rows.select(schema.names).cast(schema)
        return pa.Table.from_pylist(list(rows), schema)


class _BatchReader(datasource.DataSourceReader):
    def __init__(self, listing: _Listing):
        self.listing = listing

    def pushFilters(
        self, filters: list[datasource.Filter]
    ) -> Iterator[datasource.Filter]:
        for predicate in filters:
            previous_listing, self.listing = self.listing, self.listing.narrowed(
                predicate
            )
            if self.listing is previous_listing:
                yield predicate

    def partitions(self) -> list[_WorkerPartition]:
        return self.listing.shares()

    def read(self, partition: _WorkerPartition) -> Iterator[pa.RecordBatch]:
        return self.listing.read(partition)


class _StreamReader(datasource.DataSourceStreamReader):
    def __init__(self, listing: _Listing):
        self.listing = listing

    def initialOffset(self) -> dict:
        return {"until": self.listing.start.isoformat()}

    def latestOffset(self) -> dict:
        return {
            "until": max(self.listing.settled_until(), self.listing.start).isoformat()
        }

    def partitions(self, start: dict, end: dict) -> list[_WorkerPartition]:
        start_time, end_time = (
            datetime.fromisoformat(offset["until"]) for offset in (start, end)
        )
        if end_time < start_time:
            raise ValueError(
                f"the provider's listings were settled until {start_time}, and now only until {end_time}"
            )
        return replace(self.listing, start=start_time, end=end_time).shares()

    def read(self, partition: _WorkerPartition) -> Iterator[pa.RecordBatch]:
        return self.listing.read(partition)


def _register_data_source(spark: SparkSession, listing: _Listing) -> str:
    """Register a data source for the listing and return its format name.

    Data source options are strings and cannot carry a function, so each listing needs its own source.
    """
    source_name = f"mailwake_pages_{uuid4().hex}"

    class PagedDataSource(datasource.DataSource):
        @classmethod
        def name(cls) -> str:
            return source_name

        def schema(self) -> StructType:
            return schemas.extend_schema(listing.feed.schema, request_id=schemas.STRING)

        def reader(self, schema: StructType) -> _BatchReader:
            return _BatchReader(listing)

        def streamReader(self, schema: StructType) -> _StreamReader:
            return _StreamReader(listing)

    ship_library(spark)
    spark.dataSource.register(PagedDataSource)
    return source_name
