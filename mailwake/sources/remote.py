"""Call the provider's APIs from executors, with retries, rate limiting and batched contact lookups."""

from collections.abc import Callable, Iterable, Iterator, Mapping
from dataclasses import dataclass
from itertools import batched, count
from random import uniform
from time import monotonic, sleep
from typing import TypeVar

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from mailwake import schemas
from mailwake.session import ship_library

# Maximum number of ids the provider accepts per request.
REQUEST_SIZE = 100

T = TypeVar("T")
Fetch = Callable[[list[str]], Iterable[Mapping[str, object]]]


class RequestFailedError(Exception):
    """Raised when a request exhausts its retries or returns an invalid response."""


@dataclass(frozen=True)
class RequestPolicy:
    """Retry, rate limit and concurrency settings for API requests.

    A request that raises an error in ``retry_on`` is retried, up to ``attempts`` attempts in total. The backoff starts
    at ``first_pause`` seconds and doubles up to ``longest_pause``, with up to 50% jitter added so that workers do not
    retry in lockstep. An error's ``retry_after``, in seconds, sets the minimum delay. ``workers`` tasks (one per core
    by default) send requests concurrently, each limited to its share of ``per_second``, including retries.
    """

    attempts: int = 5
    first_pause: float = 0.5
    longest_pause: float = 30.0
    per_second: float | None = None
    workers: int | None = None
    retry_on: tuple[type[Exception], ...] = (Exception,)

    def __post_init__(self) -> None:
        if any(
            value is not None and value <= 0
            for value in (self.attempts, self.per_second, self.workers)
        ):
            raise ValueError(
                "the attempts, the rate and the number of workers must be positive"
            )

    def workers_on(self, spark: SparkSession) -> int:
        return self.workers or spark.sparkContext.defaultParallelism


class RequestSender:
    """Sends one worker's requests sequentially, throttled to a ``1 / workers`` share of the rate limit."""

    def __init__(self, policy: RequestPolicy, workers: int):
        self.policy = policy
        self._gap = workers / policy.per_second if policy.per_second else 0.0
        self._ready_at = monotonic() + uniform(0, self._gap)

    def send(self, name: str, request_fn: Callable[[], T]) -> T:
        """Call ``request_fn`` with retries and return its result. It must read the full response before returning."""
        backoff = self.policy.first_pause
        for attempt in count(1):
            sleep(max(self._ready_at - monotonic(), 0))
            self._ready_at = monotonic() + self._gap
            try:
                return request_fn()
            except self.policy.retry_on as error:
                if attempt == self.policy.attempts:
                    raise RequestFailedError(
                        f"request {name} failed {attempt} times, last with {error!r}"
                    ) from error
                sleep(
                    max(
                        backoff * uniform(1, 1.5),
                        getattr(error, "retry_after", None) or 0,
                    )
                )
                backoff = min(2 * backoff, self.policy.longest_pause)


def lookup_in_batches(
    ids: DataFrame,
    fetch: Fetch,
    schema: StructType = schemas.CONTACT_PROFILES,
    batch_size: int = REQUEST_SIZE,
    workers: int | None = None,
    policy: RequestPolicy = RequestPolicy(),
) -> DataFrame:
    """Return one row per distinct ``contact_id``, with the ``schema`` columns plus ``found`` and ``request_id``.

    ``fetch`` runs on the executors. It receives up to ``batch_size`` ids and returns a mapping for each profile found,
    in any order; duplicates and unrequested profiles are tolerated. Failed requests are retried individually according
    to ``policy``. A retried Spark task resends all of its requests, so ``fetch`` must be idempotent. ``workers``
    overrides the policy's number of concurrent requests. ``request_id`` is the first contact id in the request.
    """
    if batch_size < 1:
        raise ValueError("a request must hold at least one id")
    output_schema = schemas.extend_schema(
        schema, found=schemas.BOOLEAN, request_id=schemas.STRING
    )
    arrow_schema = to_arrow_schema(output_schema)
    workers = workers or policy.workers_on(ids.sparkSession)

    def fetch_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sender = RequestSender(policy, workers)
        contact_ids = (
            contact_id
            for batch in batches
            for contact_id in batch.column(0).to_pylist()
        )
        for id_batch in batched(contact_ids, batch_size):
            profiles = sender.send(
                id_batch[0],
                lambda: {row["contact_id"]: row for row in fetch(list(id_batch))},
            )
            records = [
                dict(
                    profiles.get(contact_id, {}),
                    contact_id=contact_id,
                    found=contact_id in profiles,
                    request_id=id_batch[0],
                )
                for contact_id in id_batch
            ]
            yield pa.RecordBatch.from_pylist(records, arrow_schema)

    ship_library(ids.sparkSession)
    distinct_ids_df = (
        ids.select("contact_id")
        .dropna()
        .distinct()
        .repartitionByRange(workers, "contact_id")
    )
    return distinct_ids_df.sortWithinPartitions("contact_id").mapInArrow(
        fetch_partition, output_schema
    )
