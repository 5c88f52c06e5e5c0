"""Queries that find contacts missing from the warehouse and load their profiles from the provider."""

from pyspark.sql import DataFrame, SparkSession

from mailwake.operators import contacts
from mailwake.plans import contacts as jobs
from mailwake.queries import shared_sql as sql
from mailwake.queries.common import NOW, create_scratch_warehouse, open_tables

_MAINTAINED_COLUMNS = (
    "contact_id",
    *contacts.LOOKUP_COLUMNS,
    "added_at",
    "modified_at",
)
_NOW = "TIMESTAMPTZ '2024-03-04 02:00:00+00'"


def distinct_contact_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Return the distinct contact IDs in the stored events and forwards, with a flag for each source table."""
    tables = open_tables(spark, folder)
    return contacts.distinct_contact_ids(
        activities=tables.activities, deliveries=tables.deliveries
    )


DISTINCT_CONTACT_IDS_SQL = """
SELECT contact_id, contact_id IN (SELECT contact_id FROM activities) AS in_activities,
       contact_id IN (SELECT contact_id FROM deliveries) AS in_deliveries
FROM (SELECT contact_id FROM activities UNION SELECT contact_id FROM deliveries)
"""


def contacts_with_email(spark: SparkSession, folder: str) -> DataFrame:
    """Return the stored contacts that have a non-empty email value."""
    with_email_df = contacts.filter_has_email(open_tables(spark, folder).contacts)
    return with_email_df.select("contact_id", "contact_email", "campaign_cd", "cell_cd")


CONTACTS_WITH_EMAIL_SQL = """
SELECT contact_id, contact_email, campaign_cd, cell_cd FROM contacts WHERE contact_email NOT IN ('', '0')
"""


def missing_contact_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Return the contact IDs in stored events that are missing from the contact table, with their event counts."""
    tables = open_tables(spark, folder)
    return contacts.missing_contact_ids(tables.contacts, tables.activities)


MISSING_CONTACT_IDS_SQL = """
SELECT contact_id, count(*) AS fact_rows FROM activities ANTI JOIN contacts USING (contact_id) GROUP BY ALL
"""


def contacts_to_resolve(spark: SparkSession, folder: str) -> DataFrame:
    """Return the contact IDs from both events and forwards that need a profile lookup."""
    tables = open_tables(spark, folder)
    return contacts.missing_contact_ids(
        tables.contacts, tables.activities, tables.deliveries
    )


CONTACTS_TO_RESOLVE_SQL = f"WITH {sql.MISSING_CONTACTS_CTE} SELECT * FROM missing"


def unresolved_contact_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Return the contact IDs pending lookup that have no provider profile."""
    profiles_df = open_tables(spark, folder).contact_profiles
    return contacts.unresolved_contact_ids(
        contacts_to_resolve(spark, folder), profiles_df
    )


UNRESOLVED_CONTACT_IDS_SQL = f"""
WITH {sql.MISSING_CONTACTS_CTE} SELECT contact_id FROM missing ANTI JOIN contact_profiles USING (contact_id)
"""


def page_contact_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Return the second page of sorted contact IDs with stored events, at 100 IDs per page."""
    fact_counts_df = contacts.count_facts_per_contact(
        open_tables(spark, folder).activities
    )
    first_page = next(contacts.iter_contact_id_pages(fact_counts_df), [None])
    return contacts.page_contact_ids(fact_counts_df, after=first_page[-1])


PAGE_CONTACT_IDS_SQL = """
SELECT contact_id, count(*) AS fact_rows FROM activities GROUP BY ALL ORDER BY contact_id LIMIT 100 OFFSET 100
"""


def missing_contact_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Split the contact IDs pending lookup into deterministic pages of 100."""
    return contacts.with_page_numbers(contacts_to_resolve(spark, folder))


MISSING_CONTACT_PAGES_SQL = f"""
WITH {sql.MISSING_CONTACTS_CTE}
SELECT contact_id, place // 100 + 1 AS page_no, (place % 100 + 1)::INTEGER AS page_position
FROM (SELECT contact_id, row_number() OVER (ORDER BY contact_id) - 1 AS place FROM missing)
"""


def pivot_contact_fields(spark: SparkSession, folder: str) -> DataFrame:
    """Pivot each profile's three campaign fields into string columns."""
    return contacts.pivot_contact_fields(open_tables(spark, folder).contact_profiles)


PIVOT_CONTACT_FIELDS_SQL = f"""
SELECT contact_id, email, {sql.field("f_campaign")} AS campaign_cd, {sql.field("f_cell")} AS cell_cd,
       {sql.field("f_rundate")} AS rundate
FROM contact_profiles
"""


def attach_contacts(spark: SparkSession, folder: str) -> DataFrame:
    """Left join the stored forwards to contacts to add each recipient's email address and campaign fields."""
    tables = open_tables(spark, folder)
    return contacts.attach_contacts(tables.deliveries, tables.contacts)


ATTACH_CONTACTS_SQL = """
SELECT d.*, coalesce(contact_email, 'NOT FOUND') AS contact_email, campaign_cd, cell_cd, rundate
FROM deliveries d LEFT JOIN contacts USING (contact_id)
"""


def resolve_contacts(spark: SparkSession, folder: str) -> DataFrame:
    """Insert the missing contacts referenced by stored events and forwards, and return the contact table."""
    tables = open_tables(spark, folder)
    warehouse = create_scratch_warehouse(
        spark,
        activities=tables.activities,
        deliveries=tables.deliveries,
        contacts=tables.contacts,
    )
    jobs.resolve_contacts(warehouse, tables.contact_profiles)
    return warehouse.contacts.read().select(*_MAINTAINED_COLUMNS)


RESOLVE_CONTACTS_SQL = f"""
WITH {sql.MISSING_CONTACTS_CTE}, {sql.PROFILE_VALUES_CTE}
SELECT contact_id, contact_email, campaign_cd, cell_cd, rundate, added_at, modified_at FROM contacts
UNION ALL
SELECT contact_id, coalesce(contact_email, 'NOT FOUND'), campaign_cd, cell_cd, rundate, {_NOW}, NULL
FROM missing LEFT JOIN profile_values USING (contact_id)
"""


def mark_contacts_not_found(spark: SparkSession, folder: str) -> DataFrame:
    """Mark contacts with stored events but no provider profile as not found, and return the contact table."""
    tables = open_tables(spark, folder)
    deleted_ids_df = contacts.unresolved_contact_ids(
        tables.activities, tables.contact_profiles
    )
    return contacts.mark_contacts_not_found(
        tables.contacts, deleted_ids_df, NOW
    ).select(*_MAINTAINED_COLUMNS)


MARK_CONTACTS_NOT_FOUND_SQL = f"""
WITH deleted AS (SELECT DISTINCT contact_id, true AS gone FROM activities ANTI JOIN contact_profiles USING (contact_id))
SELECT contact_id, if(gone, 'NOT FOUND', contact_email) AS contact_email, campaign_cd, cell_cd, rundate,
       coalesce(c.added_at, {_NOW}) AS added_at, if(gone AND c.added_at IS NOT NULL, {_NOW}, modified_at) AS modified_at
FROM contacts c FULL JOIN deleted USING (contact_id)
"""


def upsert_all_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert all profiles, refreshing only the email address of existing contacts, and return the contact table."""
    tables = open_tables(spark, folder)
    warehouse = create_scratch_warehouse(spark, contacts=tables.contacts)
    jobs.upsert_profiles(warehouse, tables.contact_profiles)
    return warehouse.contacts.read().select(*_MAINTAINED_COLUMNS)


UPSERT_ALL_PROFILES_SQL = f"""
WITH {sql.PROFILE_VALUES_CTE}
SELECT contact_id, coalesce(p.contact_email, c.contact_email) AS contact_email, c.campaign_cd, c.cell_cd, c.rundate,
       added_at, if(p.contact_email IS NULL, modified_at, {_NOW}) AS modified_at
FROM contacts c LEFT JOIN profile_values p USING (contact_id)
UNION ALL
SELECT *, {_NOW}, NULL FROM profile_values ANTI JOIN contacts USING (contact_id)
"""


def stamp_campaign_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Refresh each contact's campaign and cell, updating audit timestamps only for new or changed rows."""
    tables = open_tables(spark, folder)
    return contacts.refresh_campaign_codes(
        tables.contacts, tables.contact_profiles, NOW
    )


STAMP_CAMPAIGN_CHANGES_SQL = f"""
WITH {sql.PROFILE_VALUES_CTE}
SELECT contact_id, coalesce(p.campaign_cd, c.campaign_cd) AS campaign_cd, coalesce(p.cell_cd, c.cell_cd) AS cell_cd,
       CASE WHEN c.added_at IS NULL THEN 'inserted'
            WHEN p.contact_email IS NULL OR p.campaign_cd = c.campaign_cd AND p.cell_cd = c.cell_cd THEN 'unchanged'
            ELSE 'changed' END AS change_kind,
       coalesce(c.added_at, {_NOW}) AS added_at, if(change_kind = 'changed', {_NOW}, c.modified_at) AS modified_at
FROM contacts c FULL JOIN profile_values p USING (contact_id)
"""
