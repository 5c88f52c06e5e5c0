"""Tests for diffing feeds and deduplicating events without shuffling the text of unchanged or unique rows."""

from mailwake import schemas
from mailwake.operators.events import EVENT_KEY, dedupe_activities
from mailwake.operators.responses import diff_feeds
from tests.builders import values
from tests.comparing import track_shuffle_bytes_per_task

FIELDS = schemas.RESPONSE_FEED.names


def test_diff_does_not_shuffle_text_of_unchanged_lines(spark):
    """Use synthetic lines with MD5 digests as field values so that shuffle compression cannot shrink them."""
    digest_exprs = [f"md5(concat(id, '{name}')) AS {name}" for name in FIELDS[1:]]
    published_df, current_df = (
        ids_df.selectExpr("string(id) AS contact_id", *digest_exprs)
        for ids_df in (
            spark.range(20_000).union(spark.range(7, 8)),
            spark.range(1, 20_001),
        )
    )
    with track_shuffle_bytes_per_task(spark) as shuffle_bytes:
        changed_rows = values(
            diff_feeds(published_df, current_df),
            "contact_id",
            "published_lines",
            "current_lines",
        )
    assert changed_rows == [("0", 1, 0), ("20000", 0, 1), ("7", 2, 1)]
    text_bytes = 2 * 20_000 * 32 * len(digest_exprs)
    assert sum(shuffle_bytes) < text_bytes / 5


def test_diff_detects_value_shifted_to_adjacent_column(spark):
    def make_feed(*row_prefixes: tuple):
        return spark.createDataFrame(
            [(*prefix, *"cdefgh") for prefix in row_prefixes], schemas.RESPONSE_FEED
        )

    diff_df = diff_feeds(
        make_feed(("a", None), ("ab", "")), make_feed((None, "a"), ("a", "b"))
    )
    changed_rows = diff_df.select(
        "contact_id", "contact_email", "published_lines", "current_lines"
    ).collect()
    assert set(changed_rows) == {
        ("a", None, 1, 0),
        ("ab", "", 1, 0),
        (None, "a", 0, 1),
        ("a", "b", 0, 1),
    }


def test_dedupe_does_not_shuffle_unique_events(spark):
    """Use synthetic events with MD5 digests as keys, where only the first two events are duplicated."""
    digest_exprs = [
        f"md5(concat(id % 20000, '{name}')) AS {name}" for name in EVENT_KEY
    ]
    with track_shuffle_bytes_per_task(spark) as shuffle_bytes:
        deduped_rows = values(
            dedupe_activities(spark.range(20_002).selectExpr("id", *digest_exprs)),
            "id",
            "copies",
        )
    assert deduped_rows == [
        (event_id, 2 if event_id < 2 else 1) for event_id in range(20_000)
    ]
    text_bytes = 20_000 * 32 * len(digest_exprs)
    assert sum(shuffle_bytes) < text_bytes / 5
