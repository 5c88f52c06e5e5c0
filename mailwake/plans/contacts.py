"""Jobs that update the contacts table."""

import logging
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnotnull

from mailwake.operators.contacts import (
    LOOKUP_COLUMNS,
    count_facts_per_contact,
    look_up_contacts,
    missing_contact_ids,
    build_new_contacts,
    upsert_contacts,
    exclude_known_contacts,
)
from mailwake.periods import DateWindow
from mailwake.plans.warehouse import Warehouse
from mailwake.scratch import materialize, materialize_measured, owned_scratch
from mailwake.session import cached
from mailwake.sources.remote import Fetch, lookup_in_batches

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class ContactResolutionStats:
    """Counts of fact rows with a missing contact, and of those contacts found and not found at the provider."""

    fact_rows: int = 0
    found: int = 0
    not_found: int = 0


def resolve_contacts(
    warehouse: Warehouse, profiles: DataFrame | Fetch, window: DateWindow | None = None
) -> ContactResolutionStats:
    """Ensure every stored event and forward has a contact row, optionally limited to a window.

    ``profiles`` is the provider's profiles table, or a function that fetches profiles in small batches.
    """
    return insert_missing_contacts(
        warehouse,
        profiles,
        warehouse.activities.read(window),
        warehouse.read_forwards(window),
    )


def find_missing_contacts(warehouse: Warehouse, *fact_tables: DataFrame) -> DataFrame:
    """Return the contacts referenced by the facts but missing from the warehouse, with their ``fact_rows`` counts.

    Facts are aggregated to distinct ids to avoid skew, then partitioned to match the contacts table's buckets.
    """
    return exclude_known_contacts(
        warehouse.contacts.aligned(count_facts_per_contact(*fact_tables)),
        warehouse.contacts.read(),
    )


def insert_missing_contacts(
    warehouse: Warehouse, profiles: DataFrame | Fetch, *fact_tables: DataFrame
) -> ContactResolutionStats:
    """Look up and insert the missing contacts referenced by the facts. Existing rows are never updated."""
    stats = ContactResolutionStats()

    def look_up_missing(_: DataFrame) -> DataFrame | None:
        nonlocal stats
        missing = find_missing_contacts(warehouse, *fact_tables)
        missing_ids, missing_metrics = materialize_measured(
            missing, fact_rows=F.sum("fact_rows")
        )
        logger.info("%d fact rows lack a contact", missing_metrics["fact_rows"] or 0)
        if not missing_metrics["fact_rows"]:
            return None
        profiles_df = profiles
        if not isinstance(profiles, DataFrame):
            profiles_df = lookup_in_batches(
                missing_ids, profiles, policy=warehouse.requests
            ).filter("found")
        lookup_results, lookup_metrics = materialize_measured(
            look_up_contacts(missing_ids, profiles_df, warehouse.campaign_fields),
            found=count_if("found"),
            not_found=count_if(~col("found")),
        )
        stats = ContactResolutionStats(**missing_metrics, **lookup_metrics)
        logger.info("%d contacts found, %d not found", stats.found, stats.not_found)
        return build_new_contacts(lookup_results, warehouse.clock())

    with owned_scratch(warehouse.spark):
        warehouse.contacts.append(look_up_missing)
    return stats


@contextmanager
def contacts_of_batch(
    warehouse: Warehouse,
    profiles: DataFrame,
    facts: DataFrame,
    narrow: Callable[[DataFrame], DataFrame],
) -> Iterator[DataFrame]:
    """Insert the new contacts of a small batch of facts, then yield the lookup columns of all the batch's contacts.

    ``narrow`` is a pre-filter that must keep at least the rows relevant to the batch. It is applied to the single scan
    of the stored contacts. The lookup reads the missing ids twice, so they are materialized first.
    """
    columns = ["contact_id", *LOOKUP_COLUMNS]
    cache_stack, contacts = ExitStack(), None

    def look_up_missing(stored: DataFrame) -> DataFrame | None:
        nonlocal contacts
        contacts = cache_stack.enter_context(
            cached(narrow(stored).filter(isnotnull("contact_email")).select(columns))
        )
        missing_ids, missing_metrics = materialize_measured(
            missing_contact_ids(contacts, facts), contacts=count("*")
        )
        if not missing_metrics["contacts"]:
            return None
        lookup_results = materialize(
            look_up_contacts(missing_ids, profiles, warehouse.campaign_fields).select(
                columns
            )
        )
        contacts = contacts.union(lookup_results)
        return build_new_contacts(lookup_results, warehouse.clock())

    with cache_stack:
        warehouse.contacts.append(look_up_missing)
        yield contacts


def upsert_profiles(warehouse: Warehouse, profiles: DataFrame) -> None:
    """Upsert a full profile snapshot: update email addresses, insert new contacts and keep stored campaign values."""
    now = warehouse.clock()
    warehouse.contacts.rewrite(
        lambda stored: upsert_contacts(stored, profiles, now, warehouse.campaign_fields)
    )
