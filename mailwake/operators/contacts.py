"""Operators for populating and maintaining the ``contacts`` table.

A contact is looked up once, when it is first seen. Its campaign values are frozen at that point, so responses are
always attributed to the campaign that acquired the contact.
"""

from collections.abc import Iterator, Mapping
from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    expr,
    floor,
    isnotnull,
    lit,
)

from mailwake import schemas
from mailwake.functions.text import has_value, null_to_empty
from mailwake.functions.times import parse_rundate
from mailwake.operators.columns import conform_to_schema
from mailwake.operators.joins import lookup
from mailwake.operators.ordering import with_global_row_number
from mailwake.operators.upsert import with_change_tracking, update_timestamp_if
from mailwake.vocabulary import CAMPAIGN_FIELDS, NOT_FOUND

# Defaults for a new contact row. Any other attribute that the lookup does not populate is null.
NEW_CONTACT_DEFAULTS = {"soft_bounce_count": 0, "hard_bounce_count": 0, "is_valid": "Y"}

# Contact columns populated by the profile lookup and included in exports.
LOOKUP_COLUMNS = ("contact_email", "campaign_cd", "cell_cd", "rundate")

PAGE_SIZE = 100


def filter_has_email(contacts: DataFrame) -> DataFrame:
    """Keep contacts with a non-empty email, including malformed addresses and the not-found marker."""
    return contacts.filter(has_value("contact_email"))


def count_facts_per_contact(*fact_tables: DataFrame) -> DataFrame:
    """Count the rows per contact id across the fact tables as ``fact_rows``."""
    ids = reduce(DataFrame.union, (facts.select("contact_id") for facts in fact_tables))
    return (
        ids.filter(isnotnull("contact_id"))
        .groupBy("contact_id")
        .agg(count("*").alias("fact_rows"))
    )


def distinct_contact_ids(**fact_tables: DataFrame) -> DataFrame:
    """Return the distinct contact ids in the named fact tables, with an ``in_<name>`` flag for each table."""
    tagged_ids = (
        facts.select("contact_id", lit(name).alias("_table"))
        for name, facts in fact_tables.items()
    )
    flags = (bool_or(col("_table") == name).alias(f"in_{name}") for name in fact_tables)
    return (
        reduce(DataFrame.union, tagged_ids)
        .filter(isnotnull("contact_id"))
        .groupBy("contact_id")
        .agg(*flags)
    )


def known_contact_ids(contacts: DataFrame) -> DataFrame:
    """Return the contact ids that need no lookup. Contacts marked not found count as known and are never retried."""
    return contacts.filter(isnotnull("contact_email")).select("contact_id")


def missing_contact_ids(contacts: DataFrame, *fact_tables: DataFrame) -> DataFrame:
    """Return the contact ids in the fact tables that still need a lookup, with their ``fact_rows`` counts."""
    return exclude_known_contacts(count_facts_per_contact(*fact_tables), contacts)


def exclude_known_contacts(ids: DataFrame, contacts: DataFrame) -> DataFrame:
    """Keep the rows of ``ids`` that still need a lookup. Expects one row per contact id.

    An anti join can only broadcast its right side, and Spark badly underestimates the size of a single column from a
    wide, compressed table. Force a sort-merge join so that each micro-batch does not collect all stored ids to the
    driver.
    """
    return ids.join(
        known_contact_ids(contacts).hint("merge"), "contact_id", "left_anti"
    )


def unresolved_contact_ids(requested: DataFrame, returned: DataFrame) -> DataFrame:
    """Return the requested contact ids for which no profile was returned."""
    return _distinct_ids(requested).join(
        _distinct_ids(returned), "contact_id", "left_anti"
    )


def page_contact_ids(
    ids: DataFrame, limit: int = PAGE_SIZE, after: str | None = None
) -> DataFrame:
    """Return the page of distinct contact ids following the cursor ``after``, or the first page, in ascending order.

    Uses keyset pagination: the cursor predicate is pushed down to the scan and each task keeps only ``limit`` rows, so
    later pages cost no more than the first. Inserts and deletes between calls do not shift pages. To number all pages
    at once, see :func:`with_page_numbers`.
    """
    if limit < 1:
        raise ValueError("a page must hold at least one id")
    cursor_filter = (
        isnotnull("contact_id") if after is None else col("contact_id") > after
    )
    return ids.filter(cursor_filter).orderBy("contact_id").limit(limit)


def iter_contact_id_pages(
    ids: DataFrame, limit: int = PAGE_SIZE, after: str | None = None
) -> Iterator[list[str]]:
    """Yield pages of contact ids for a consumer outside Spark. To resume, pass the last consumed id as ``after``."""
    while page := [
        row.contact_id
        for row in page_contact_ids(ids.select("contact_id"), limit, after).collect()
    ]:
        yield page
        after = page[-1]


def with_page_numbers(ids: DataFrame, page_size: int = PAGE_SIZE) -> DataFrame:
    """Assign a 1-based ``page_no`` and ``page_position`` to distinct contact ids, in ascending order."""
    index = col("_index")
    return with_global_row_number(
        ids.select("contact_id"), ["contact_id"], "_index"
    ).select(
        "contact_id",
        (floor(index / page_size) + 1).alias("page_no"),
        (index % page_size + 1).cast("int").alias("page_position"),
    )


def pivot_contact_fields(
    profiles: DataFrame, fields: Mapping[str, str] = CAMPAIGN_FIELDS
) -> DataFrame:
    """Pivot ``custom_fields`` into one string column per entry in ``fields``: the last non-empty value, or ``''``."""

    def last_non_empty_value(field_id: str) -> Column:
        non_empty_entries = f"filter(custom_fields, entry -> entry.field_id = {field_id!r} AND entry.field_value <> '')"
        return null_to_empty(
            expr(f"try_element_at({non_empty_entries}, -1).field_value")
        )

    return profiles.withColumns(
        {name: last_non_empty_value(field_id) for name, field_id in fields.items()}
    ).drop("custom_fields")


def extract_profile_values(
    profiles: DataFrame, fields: Mapping[str, str] = CAMPAIGN_FIELDS
) -> DataFrame:
    """Extract ``contact_id`` and the lookup columns from profiles, dropping duplicates from overlapping pages."""
    profile_values = pivot_contact_fields(profiles, fields).withColumns(
        {"contact_email": null_to_empty("email"), "rundate": parse_rundate("rundate")}
    )
    return profile_values.select("contact_id", *LOOKUP_COLUMNS).distinct()


def look_up_contacts(
    ids: DataFrame, profiles: DataFrame, fields: Mapping[str, str] = CAMPAIGN_FIELDS
) -> DataFrame:
    """Add ``found`` and the lookup columns to distinct ids. Ids without a profile get the not-found marker."""
    profile_values = extract_profile_values(
        profiles.join(ids, "contact_id", "left_semi"), fields
    )
    joined = ids.join(profile_values, "contact_id", "left").withColumn(
        "found", isnotnull("contact_email")
    )
    return joined.fillna({"contact_email": NOT_FOUND})


def build_new_contacts(contact_values: DataFrame, as_of: datetime) -> DataFrame:
    """Build full ``contacts`` rows from ids and any available contact columns. ``added_at`` defaults to ``as_of``."""
    return conform_to_schema(
        contact_values, schemas.CONTACTS, {**NEW_CONTACT_DEFAULTS, "added_at": as_of}
    )


def upsert_contacts(
    contacts: DataFrame,
    profiles: DataFrame,
    as_of: datetime,
    fields: Mapping[str, str] = CAMPAIGN_FIELDS,
) -> DataFrame:
    """Upsert profiles into ``contacts``. For existing contacts, only the email and ``modified_at`` are updated."""
    return _upsert_addresses(contacts, extract_profile_values(profiles, fields), as_of)


def mark_contacts_not_found(
    contacts: DataFrame, ids: DataFrame, as_of: datetime
) -> DataFrame:
    """Upsert the not-found marker as the email of ``ids``, so that their events are still exported."""
    placeholders = _distinct_ids(ids).withColumn("contact_email", lit(NOT_FOUND))
    return _upsert_addresses(contacts, placeholders, as_of)


def refresh_campaign_codes(
    contacts: DataFrame,
    profiles: DataFrame,
    as_of: datetime,
    fields: Mapping[str, str] = CAMPAIGN_FIELDS,
) -> DataFrame:
    """Refresh campaign and cell codes from the provider's current profiles, timestamping only the changed rows."""
    columns = ["contact_id", "campaign_cd", "cell_cd"]
    current_codes = pivot_contact_fields(profiles, fields).select(columns).distinct()
    without_profile = contacts.select(columns).join(
        _distinct_ids(profiles), "contact_id", "left_anti"
    )
    return with_change_tracking(
        contacts, current_codes.union(without_profile), ["contact_id"], as_of
    )


def attach_contacts(facts: DataFrame, contacts: DataFrame) -> DataFrame:
    """Left join the contact lookup columns onto ``facts``. Unmatched rows get the not-found marker as their email."""
    joined = lookup(
        facts, contacts.select("contact_id", *LOOKUP_COLUMNS), "contact_id", "left"
    )
    return joined.fillna({"contact_email": NOT_FOUND})


def build_contact_lookup(
    contacts: DataFrame,
    profiles: DataFrame,
    fields: Mapping[str, str] = CAMPAIGN_FIELDS,
) -> DataFrame:
    """Return the lookup columns for every contact in either input, preferring stored rows over profiles."""
    new_contacts = extract_profile_values(
        profiles.join(contacts, "contact_id", "left_anti"), fields
    )
    return contacts.select(new_contacts.columns).union(new_contacts)


def _distinct_ids(df: DataFrame) -> DataFrame:
    return df.select("contact_id").distinct()


def _upsert_addresses(
    contacts: DataFrame, updates: DataFrame, as_of: datetime
) -> DataFrame:
    addresses = updates.select("contact_id", col("contact_email").alias("_address"))
    updated = contacts.join(addresses, "contact_id", "left").withColumns(
        {
            "contact_email": coalesce("_address", "contact_email"),
            "modified_at": update_timestamp_if(
                isnotnull("_address"), "modified_at", as_of
            ),
        }
    )
    inserted = build_new_contacts(
        updates.join(contacts, "contact_id", "left_anti"), as_of
    )
    return updated.drop("_address").unionByName(inserted)
