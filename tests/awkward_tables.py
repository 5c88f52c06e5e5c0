"""Synthetic data for all ten tables, in which nearly every row is an edge case.

Timestamps cluster around query boundaries and each other, offset by a microsecond or by exactly one of the intervals
the queries use. Keys are duplicated, one hot contact has a third of the rows, and null or malformed values are common.
"""

import json
from datetime import datetime, timedelta
from pathlib import Path
from random import Random

from mailwake import schemas
from mailwake.vocabulary import LOADED_TYPES
from tests.builders import (
    NOW,
    to_utc,
    contact,
    make_event,
    make_forward,
    make_log_row,
    raw_event,
    make_raw_forward,
    write_rows,
)

CONTACTS = [
    *(f"c{i}" for i in range(40)),
    "C1",
    " c1",
    "é",
    "",
    "0",
    " ",
    "AB" * 16,
    "0f" * 18,
    "a-" * 32,
]
MESSAGES = ["m1", "m2", "m3", "m4", "m5", "m6", "M1", "ü", "", "0", "1" * 33]
DELIVERIES = ["d1", "d1", "d1", "d2", "", "0", " ", None]
TEXTS = [
    "A",
    "A",
    "B",
    "a",
    "",
    "0",
    " A ",
    "A|B",
    'say "hi"',
    "\\",
    "two\nlines",
    "\r\n",
    "冬",
    "NULL",
    "#",
    None,
]
EMAILS = [
    "",
    "0",
    " ",
    "NOT FOUND",
    "@x.example",
    "a@",
    "a@b@c",
    " ÉVA@X.example ",
    "éva@x.example",
    "\ta@y.example",
]
RUNDATES = [
    "2023-12-01",
    "2023-12-01 15:30:00",
    "2023-12-01T15:30:00",
    "2023-02-30",
    "0000-00-00 00:00:00",
    "2023",
]
TIME_TEXTS = [
    *(
        *RUNDATES,
        "2024-02-29T23:59:59.999999999-05:30",
        "2024-02-01 00:00:00Z",
        "2024-02-01 24:00:00",
        "2024-02-01\n",
    ),
    *(
        "1708673552",
        "999999999",
        "17086735520",
        " 2024-02-01",
        "2024-2-1",
        "2024-02-01T10:15",
        "now",
        "",
        None,
    ),
]
EVENT_TYPES = (
    ["send"] * 5
    + ["open"] * 5
    + ["click"] * 6
    + ["bounce", "bounce", "unsubscribe", "view", "OPEN"]
)
STORED_BOUNDARY_DATES = [
    *(
        "2023-09-02",
        "2023-10-01",
        "2023-10-10",
        "2023-10-15",
        "2023-11-15",
        "2023-11-23",
        "2023-11-27",
        "2023-12-01",
    ),
    *(
        "2023-12-23",
        "2023-12-25",
        "2024-01-01",
        "2024-01-10",
        "2024-01-15",
        "2024-01-22",
        "2024-01-23",
        "2024-01-27",
    ),
]
FEED_BOUNDARY_DATES = [
    "2024-01-22",
    "2024-01-23",
    "2024-01-27",
    "2024-02-01",
    "2024-03-01",
    "2024-03-03",
    "2024-03-04",
]
TIME_OFFSETS = [
    timedelta(seconds=offset)
    for offset in (0, 0, 0, 0, 1, 30, 1800, 3600, 47_100, 86_400, 172_800, 604_800)
]
TIME_JITTERS = [
    timedelta(microseconds=jitter)
    for jitter in (0, 0, 0, 0, 1, -1, 500_000, -1_000_000)
]


def write_edge_case_tables(folder: Path, seed: int) -> None:
    generator = _EdgeCaseGenerator(seed)
    tables = {
        "activity_feed": (generator.activity_feed(), schemas.ACTIVITY_FEED),
        "delivery_feed": (generator.delivery_feed(), schemas.DELIVERY_FEED),
        "contact_profiles": (generator.contact_profiles(), schemas.CONTACT_PROFILES),
        "messages": (generator.messages(), schemas.MESSAGES),
        "landed_lines": (generator.landed_lines(), schemas.LANDED_LINES),
        "activities": (generator.activities(), schemas.ACTIVITIES),
        "deliveries": (generator.deliveries(), schemas.DELIVERIES),
        "contacts": (generator.contacts(), schemas.CONTACTS),
        "legacy_reporting": (generator.legacy_reporting(), schemas.LEGACY_REPORTING),
        "load_log": (generator.load_log(), schemas.LOAD_LOG),
    }
    for name, (rows, schema) in tables.items():
        generator.shuffle(rows)
        write_rows(folder / f"{name}.parquet", rows, schema)


class _EdgeCaseGenerator(Random):
    def time(self, boundary_dates: list[str]) -> datetime | None:
        if self.random() < 0.04:
            return to_utc(
                self.choice(
                    [
                        None,
                        None,
                        "1970-01-01",
                        "1999-12-31 23:59:59",
                        "2000-01-01",
                        "2034-02-06",
                    ]
                )
            )
        return (
            to_utc(self.choice(boundary_dates))
            + self.choice(TIME_OFFSETS)
            + self.choice(TIME_JITTERS)
        )

    def mail(self) -> tuple[str, str, str | None]:
        if self.random() < 1 / 3:
            return "c0", self.choice(MESSAGES[:2]), self.choice(["d1", None])
        return self.choice(CONTACTS), self.choice(MESSAGES), self.choice(DELIVERIES)

    def maybe(self, value: object, probability: float = 0.9) -> object:
        return value if self.random() < probability else None

    def entries(self, factory, max_size: int) -> list | None:
        return self.maybe(
            [self.maybe(factory()) for _ in range(self.randint(0, max_size))]
        )

    def recipient(self) -> tuple[str | None, str | None]:
        return self.choice(
            ["subscriber"] * 5 + ["Subscriber", "list", None]
        ), self.maybe(self.choice(CONTACTS[30:]))

    def field(self) -> tuple[str | None, str | None]:
        field_id = self.choice(["f_campaign", "f_cell", "f_rundate", "F_CELL", None])
        return field_id, self.choice(TIME_TEXTS if field_id == "f_rundate" else TEXTS)

    def activity_feed(self) -> list[dict]:
        rows = []
        for _ in range(3000):
            event_time = self.time(FEED_BOUNDARY_DATES)
            is_plausible = event_time is not None and event_time.year == 2024
            received_at = (
                (event_time if is_plausible else NOW)
                + self.choice(TIME_OFFSETS)
                + self.choice(TIME_JITTERS)
            )
            contact_id, message_id, delivery_id = self.mail()
            rows.append(
                raw_event(
                    0,
                    (
                        self.maybe(self.choice(EVENT_TYPES), 0.98)
                        if self.random() > 0.01
                        else "conversion"
                    ),
                    event_time,
                    self.maybe(contact_id, 0.98),
                    message_id=self.maybe(message_id, 0.98),
                    delivery_id=delivery_id,
                    activity_id=self.choice(TEXTS),
                    bounce_type=self.choice(
                        [
                            "conn_perm",
                            "sub_perm",
                            "content_perm",
                            "SUB_PERM",
                            "sub_temp",
                            None,
                        ]
                    ),
                    received_at=received_at,
                )
            )
        rows.sort(key=lambda row: row["received_at"])
        return [{**row, "seq": 2000 + 2 * i} for i, row in enumerate(rows)]

    def delivery_feed(self) -> list[dict]:
        return [
            make_raw_forward(
                seq,
                self.choice([*DELIVERIES, *(f"w{i}" for i in range(30))]),
                self.time(FEED_BOUNDARY_DATES),
                message_id=self.maybe(self.choice(MESSAGES)),
                delivery_type=self.choice(
                    ["forwardtoafriend"] * 8 + ["ForwardToAFriend", None]
                ),
                status=self.choice(["sent", "skipped", None]),
                recipients=self.entries(self.recipient, 5),
            )
            for seq in range(500)
        ]

    def contact_profiles(self) -> list[dict]:
        rows = [
            {
                "contact_id": contact_id,
                "email": self.maybe(self.choice(EMAILS)),
                "custom_fields": self.entries(self.field, 9),
            }
            for contact_id in ["c0", *self.sample(CONTACTS[1:], 36)]
        ]
        return rows + rows[:12] + rows[:3]

    def messages(self) -> list[dict]:
        return [
            {"message_id": message_id, "message_name": self.choice(TEXTS)}
            for message_id in [*MESSAGES[1:], "unsent"]
        ]

    def landed_lines(self) -> list[dict]:
        def make_object_list(factory, *keys: str) -> list | None:
            return self.entries(lambda: dict(zip(keys, factory())), 4)

        def make_body() -> str | None:
            record = {
                key: self.choice(TEXTS)
                for key in ("trackingType", "contactId", "messageId", "type", "ID")
            }
            record |= {
                key: self.choice(TIME_TEXTS) for key in ("activityDate", "start")
            }
            record |= {
                "id": self.maybe(self.choice(CONTACTS)),
                "email": self.choice(EMAILS),
                "more": {"id": "inner"},
            }
            record["recipients"] = make_object_list(self.recipient, "type", "id")
            record["fields"] = make_object_list(self.field, "fieldId", "content")
            text = json.dumps(
                dict(self.sample(list(record.items()), 11)),
                ensure_ascii=self.random() < 0.5,
            )
            # Intentionally malformed payloads.
            malformed = [
                text[: self.randrange(len(text))],
                text + text,
                f"{text},{text}",
                f"[{text}]",
                text + "]",
            ]
            malformed += [
                f"{text},{text}]",
                text.replace('"', "'"),
                "null",
                "7",
                '"text"',
                "<html>",
                "",
                " ",
                None,
            ]
            return (
                self.choice(malformed)
                if self.random() < 0.25
                else self.choice([text, text, f" {text}\n", "{}"])
            )

        feeds = ["activity", "delivery", "contact", "Activity"]
        return [
            {"line_id": line_id, "feed": self.choice(feeds), "body": make_body()}
            for line_id in range(900)
        ]

    def activities(self) -> list[dict]:
        rows = []
        for row_id in range(4000):
            contact_id, message_id, delivery_id = self.mail()
            boundary_dates = Random(contact_id + message_id).sample(
                STORED_BOUNDARY_DATES, 2
            )
            row = make_event(
                row_id,
                self.choice(EVENT_TYPES),
                self.time(boundary_dates),
                contact_id,
                message_id,
                delivery_id=delivery_id,
            )
            if self.random() < 0.03:
                row |= {
                    "opened_count": 300,
                    "opened_at_last": self.time(STORED_BOUNDARY_DATES),
                }
            rows.append({**row, "message_name": self.choice(TEXTS)})
        send_times = (f"2023-11-15 {hour:02}:30:00" for hour in range(0, 24, 6))
        return [
            *rows,
            *(
                make_event(-i, "send", time, "c1", "m1")
                for i, time in enumerate(send_times, 1)
            ),
        ]

    def deliveries(self) -> list[dict]:
        pairs = [
            (f"w{i}", contact_id)
            for i in range(20, 50)
            for contact_id in self.sample(CONTACTS, 12)
        ]
        return [
            make_forward(
                delivery_id,
                self.time(STORED_BOUNDARY_DATES),
                contact_id,
                message_id=self.choice(MESSAGES),
                status=self.choice(TEXTS[:-1]),
                delivery_type=self.choice(
                    ["forwardtoafriend"] * 8 + ["normal", "send"]
                ),
            )
            for delivery_id, contact_id in pairs
        ]

    def contacts(self) -> list[dict]:
        string_columns = (
            "campaign_cd",
            "cell_cd",
            "first_name",
            "last_name",
            "status",
            "contact_source",
            "custom_source",
        )
        time_columns = (
            "rundate",
            "soft_bounce_last_date",
            "hard_bounce_last_date",
            "modified_at",
        )
        return [
            contact(
                contact_id,
                self.choice([*EMAILS, *(f"p{i}@mail.example" for i in range(12))]),
                **{
                    name: self.choice(TEXTS[:3] if self.random() < 0.5 else TEXTS)
                    for name in string_columns
                },
                **{
                    name: self.maybe(self.time(STORED_BOUNDARY_DATES), 0.7)
                    for name in time_columns
                },
                created_at=self.time(["2021-01-01", "2022-06-01", "2024-01-01"]),
                hard_bounce_count=self.choice([0, 0, 2, -1]),
                customer_number=self.choice(
                    [*map(str, range(20)), "", " ", "p1@mail.example", None]
                ),
            )
            for contact_id in ["c0", *self.sample(CONTACTS[1:], 34)]
        ]

    def legacy_reporting(self) -> list[dict]:
        time_columns = ("bounced_at", "opened_at", "clicked_at")
        return [
            {
                **{
                    "contact_id": contact_id,
                    "message_id": message_id,
                    "sent_at": to_utc("2023-11-01"),
                    "added_at": NOW,
                },
                **{
                    name: self.choice([0, 1, 255])
                    for name in ("opened_count", "clicked_count")
                },
                **{
                    name: self.maybe(self.time(STORED_BOUNDARY_DATES), 0.5)
                    for name in time_columns
                },
                **{
                    name: self.choice(TEXTS)
                    for name in ("contact_email", "message_name")
                },
            }
            for contact_id in [*CONTACTS[::2], "gone"]
            for message_id in MESSAGES[::2]
        ]

    def load_log(self) -> list[dict]:
        windows = [
            *(
                ("2020-12-01", "2021-01-06"),
                ("2021-01-05", "2021-02-01"),
                ("2022-05-05", "2022-05-01"),
            ),
            *(
                ("2023-11-27", "2023-12-04"),
                ("2023-11-27", "2023-11-28"),
                ("2024-01-15", "2024-01-20"),
            ),
            *(
                ("2024-01-22", None),
                ("2024-01-23", "2024-01-27"),
                ("2024-01-24", "2024-02-01"),
            ),
            *(
                ("2024-01-27", "2024-03-01"),
                ("2024-03-03", "2024-03-09"),
                ("2024-04-01", "2024-04-02"),
            ),
        ]
        heartbeats = [
            None,
            NOW - timedelta(hours=2),
            NOW - timedelta(hours=2, microseconds=1),
            to_utc("2024-02-01"),
        ]
        rows = []
        for start, end in windows:
            is_past = start < "2024-01-22"
            for event_type in (*LOADED_TYPES, "conversion"):
                for attempt in range(
                    self.choice([1, 2, 3] if is_past else [0, 1, 1, 2])
                ):
                    is_successful = is_past and attempt == 0
                    exported_at = (
                        NOW
                        if start < "2023"
                        else self.maybe(NOW, 0.7) if start == "2024-01-15" else None
                    )
                    rows.append(
                        make_log_row(
                            len(rows),
                            event_type,
                            start,
                            end,
                            message=(
                                None
                                if is_successful
                                else self.choice(
                                    [None, None, None, "", "0", "timed out"]
                                )
                            ),
                            finished_at=NOW if is_successful else self.maybe(NOW, 0.2),
                            last_event_at=self.maybe(
                                self.time(FEED_BOUNDARY_DATES[:3])
                            ),
                            started_at=self.choice(heartbeats),
                            modified_at=self.choice(heartbeats),
                            export_started_at=exported_at,
                            export_finished_at=exported_at,
                        )
                    )
        return rows
