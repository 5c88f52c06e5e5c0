"""Tests for resolving and upserting contacts from a profile table or a lookup service."""

from collections import Counter

import pytest

from mailwake.plans.contacts import (
    ContactResolutionStats,
    resolve_contacts,
    upsert_profiles,
)
from mailwake.plans.warehouse import Warehouse
from mailwake.sources.remote import lookup_in_batches
from tests.builders import (
    NOW,
    to_utc,
    contact,
    list_data_files,
    make_event,
    make_forward,
    make_profile,
    values,
)
from tests.comparing import assert_same_rows

STORED_CONTACTS = [
    contact("C1", "old@shop.example", campaign_cd="OLD", first_name="Kim"),
    contact("C5", "NOT FOUND"),
]
PROFILES = [
    make_profile("C1", "new@shop.example", f_campaign="NEW"),
    *[make_profile("C2", None, f_campaign="0", f_rundate="2023-12-01")] * 2,
    make_profile("C5", "back@shop.example"),
]
NEW_CONTACT = contact(
    "C2", "", campaign_cd="0", cell_cd="", rundate=to_utc("2023-12-01"), added_at=NOW
)


@pytest.mark.parametrize("source", ["table", "service"])
def test_resolve_contacts_is_insert_only_and_idempotent(
    spark, frames, tmp_path, source
):
    profile_rows = PROFILES

    def fetch_profiles(ids: list[str]) -> list[dict]:
        return [row for row in profile_rows if row["contact_id"] in ids]

    profile_source = (
        frames.profiles(*profile_rows) if source == "table" else fetch_profiles
    )
    warehouse = Warehouse(
        spark,
        tmp_path,
        activities=frames.activities(
            *(
                make_event(n, "send", None, contact_id)
                for n, contact_id in enumerate(["C1", "C2", "C2", "C5"])
            )
        ),
        deliveries=frames.deliveries(make_forward("W1", "2024-01-01", "C3")),
        contacts=frames.contacts(*STORED_CONTACTS),
        clock=lambda: NOW,
    )
    assert resolve_contacts(warehouse, profile_source) == ContactResolutionStats(
        fact_rows=3, found=1, not_found=1
    )
    expected_df = frames.contacts(
        *STORED_CONTACTS, NEW_CONTACT, contact("C3", "NOT FOUND", added_at=NOW)
    )
    assert_same_rows(Warehouse(spark, tmp_path).contacts.read(), expected_df)

    files_before = list_data_files(tmp_path)
    assert resolve_contacts(warehouse, profile_source) == ContactResolutionStats()
    assert list_data_files(tmp_path) == files_before


def test_upsert_updates_only_email_of_existing_contacts(spark, frames, tmp_path):
    warehouse = Warehouse(
        spark, tmp_path, contacts=frames.contacts(*STORED_CONTACTS), clock=lambda: NOW
    )
    upsert_profiles(warehouse, frames.profiles(*PROFILES))
    updated_rows = (
        {**row, "contact_email": email, "modified_at": NOW}
        for row, email in zip(
            STORED_CONTACTS, ["new@shop.example", "back@shop.example"]
        )
    )
    assert_same_rows(
        warehouse.contacts.read(), frames.contacts(*updated_rows, NEW_CONTACT)
    )


def test_upsert_uses_custom_campaign_field_mapping(spark, frames, tmp_path):
    warehouse = Warehouse(
        spark,
        tmp_path,
        campaign_fields={"campaign_cd": "x1", "cell_cd": "x2", "rundate": "x3"},
    )
    upsert_profiles(
        warehouse,
        frames.profiles(
            make_profile("C1", "a@shop.example", f_campaign="other", x1="FALL", x2="B")
        ),
    )
    assert values(warehouse.contacts.read(), "campaign_cd", "cell_cd") == [
        ("FALL", "B")
    ]


def test_lookup_fills_batches_and_drops_duplicate_and_unrequested_results(frames):
    def fetch(ids):
        assert len(ids) == len(set(ids)) <= 100
        profiles = [
            {"contact_id": contact_id, "email": f"{contact_id}@shop.example"}
            for contact_id in ids
            if int(contact_id) % 3
        ]
        return [*reversed(profiles), *profiles, {"contact_id": "unasked"}]

    contact_ids = [str(i) for i in range(450)]
    results = lookup_in_batches(
        frames.texts(None, *contact_ids, *contact_ids).toDF("contact_id"),
        fetch,
        workers=2,
    ).collect()
    assert sorted((row.contact_id, row.found, row.email) for row in results) == [
        (
            (contact_id, True, f"{contact_id}@shop.example")
            if int(contact_id) % 3
            else (contact_id, False, None)
        )
        for contact_id in sorted(contact_ids)
    ]
    batch_sizes = Counter(row.request_id for row in results).values()
    assert max(batch_sizes) == 100 and sum(size < 100 for size in batch_sizes) <= 2
