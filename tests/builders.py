"""Test data builders. Each provides defaults for the fields a test does not specify."""

from collections.abc import Iterable
from datetime import UTC, date, datetime, timedelta
from pathlib import Path
from types import SimpleNamespace

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from mailwake import schemas

NOW = datetime(2024, 3, 4, 2, tzinfo=UTC)


def to_utc(time: str | datetime | None) -> datetime | None:
    return (
        datetime.fromisoformat(time).replace(tzinfo=UTC)
        if isinstance(time, str)
        else time
    )


def raw_event(
    seq: int,
    activity_type: str | None,
    time: str | datetime | None,
    contact="C1",
    **others,
) -> dict:
    return {
        "seq": seq,
        "activity_id": str(seq),
        "activity_ts": to_utc(time),
        "activity_type": activity_type,
        "contact_id": contact,
        "message_id": "M1",
        "delivery_id": "D1",
        "received_at": to_utc(time) or NOW,
        **others,
    }


def make_raw_forward(
    seq: int,
    delivery: str | None,
    time: str | datetime | None,
    *subscribers: str,
    **others,
) -> dict:
    return {
        "seq": seq,
        "delivery_id": delivery,
        "start_ts": to_utc(time),
        "message_id": "M1",
        "delivery_type": "forwardtoafriend",
        "status": "sent",
        "recipients": [
            {"recipient_type": "subscriber", "recipient_id": contact}
            for contact in subscribers
        ],
        "received_at": NOW,
        **others,
    }


def make_profile(contact: str, email: str | None, **fields: str | None) -> dict:
    custom_fields = [
        {"field_id": field_id, "field_value": value}
        for field_id, value in fields.items()
    ]
    return {"contact_id": contact, "email": email, "custom_fields": custom_fields}


def make_event(
    row_id: int,
    activity_type: str,
    time: str | datetime | None,
    contact="C1",
    message="M1",
    **others,
) -> dict:
    row = {
        "id": row_id,
        "contact_id": contact,
        "message_id": message,
        "delivery_id": "D1",
        "sent_at": to_utc(time),
    }
    for prefix, counted_type in (("opened", "open"), ("clicked", "click")):
        timestamp = to_utc(time) if activity_type == counted_type else None
        row[f"{prefix}_count"] = int(activity_type == counted_type)
        row[f"{prefix}_at_first"] = row[f"{prefix}_at_last"] = timestamp
    return {**row, "activity_type": activity_type, **others}


def make_forward(
    delivery: str, time: str | datetime | None, contact: str, **others
) -> dict:
    row = {"delivery_id": delivery, "start_ts": to_utc(time), "contact_id": contact}
    return {
        **row,
        "message_id": "M1",
        "status": "sent",
        "delivery_type": "forwardtoafriend",
        **others,
    }


def contact(contact_id: str, email: str, **others) -> dict:
    row = {
        "contact_id": contact_id,
        "contact_email": email,
        "added_at": to_utc("2023-01-01"),
    }
    return {
        **row,
        "soft_bounce_count": 0,
        "hard_bounce_count": 0,
        "is_valid": "Y",
        **others,
    }


def make_log_row(
    row_id: int, event_type: str, start: str, end: str | None, **others
) -> dict:
    """Build a load log row for an unfinished load that started a day ago, unless overridden by ``others``."""
    return {
        "id": row_id,
        "feed": "delivery" if event_type == "forwardtoafriend" else "activity",
        "event_type": event_type,
        "window_from": date.fromisoformat(start),
        "window_to": end and date.fromisoformat(end),
        "total": 0,
        "started_at": NOW - timedelta(days=1),
        **others,
    }


def make_arrow_table(rows: Iterable[dict], schema: StructType) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(schema))


def write_rows(path: Path, rows: Iterable[dict], schema: StructType) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(make_arrow_table(rows, schema), path)


def values(df: DataFrame, *columns: str) -> list:
    """Collect sorted values for a single column, or sorted tuples for several, with timestamps in UTC."""
    table = (df.select(*columns) if columns else df).toArrow()
    tuples = zip(*(column.to_pylist() for column in table.columns))
    sorted_rows = sorted(
        tuples, key=lambda row: [(value is not None, value) for value in row]
    )
    return [row[0] for row in sorted_rows] if table.num_columns == 1 else sorted_rows


def list_data_files(folder: str | Path) -> set[Path]:
    return set(Path(folder).rglob("part-*"))


class DataFrameFactory:
    """Creates DataFrames from the row dicts returned by the builders."""

    def __init__(self, spark: SparkSession):
        self.spark = spark

    def of(self, schema: StructType, rows: Iterable[dict]) -> DataFrame:
        return self.spark.createDataFrame(make_arrow_table(rows, schema), schema)

    def activity_feed(self, *rows: dict) -> DataFrame:
        return self.of(schemas.ACTIVITY_FEED, rows)

    def delivery_feed(self, *rows: dict) -> DataFrame:
        return self.of(schemas.DELIVERY_FEED, rows)

    def profiles(self, *rows: dict) -> DataFrame:
        return self.of(schemas.CONTACT_PROFILES, rows)

    def messages(self, *ids: str) -> DataFrame:
        return self.of(
            schemas.MESSAGES,
            (
                {"message_id": message_id, "message_name": f"Name of {message_id}"}
                for message_id in ids
            ),
        )

    def activities(self, *rows: dict) -> DataFrame:
        return self.of(schemas.ACTIVITIES, rows)

    def deliveries(self, *rows: dict) -> DataFrame:
        return self.of(schemas.DELIVERIES, rows)

    def contacts(self, *rows: dict) -> DataFrame:
        return self.of(schemas.CONTACTS, rows)

    def load_log(self, *rows: dict) -> DataFrame:
        return self.of(schemas.LOAD_LOG, rows)

    def texts(self, *texts: str | None) -> DataFrame:
        return self.of(
            schemas.build_string_schema(["text"]), ({"text": text} for text in texts)
        )

    def provider(
        self,
        events: Iterable[dict] = (),
        forwards: Iterable[dict] = (),
        profiles: Iterable[dict] = (),
    ):
        return SimpleNamespace(
            activity_feed=self.activity_feed(*events),
            delivery_feed=self.delivery_feed(*forwards),
            contact_profiles=self.profiles(*profiles),
            messages=self.messages("M1"),
        )
