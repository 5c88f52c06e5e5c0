"""Check that sketch estimates stay within their error bounds relative to exact results."""

import pytest
from pyspark.sql.functions import rand

from mailwake.queries import estimates
from mailwake.reports import sketches
from mailwake.sources.tables import TableFolder
from tests.builders import values
from tests.comparing import assert_same_rows, fetch_sorted_rows

ENGAGEMENT_SQL_CLAUSE = (
    "FROM activities WHERE activity_type IN ('open', 'click') AND sent_at IS NOT NULL"
)


@pytest.fixture(scope="module")
def crowd_folder(spark, tmp_path_factory) -> str:
    """Write synthetic tables whose contact and lag cardinalities exceed sketch capacity, with a third of rows on one contact."""
    folder = tmp_path_factory.mktemp("crowd")
    activities_df = spark.range(1_200_000).selectExpr(
        """CAST(CASE WHEN id % 3 = 0 THEN 0 WHEN id % 10 = 1 THEN floor(100 * pow(rand(1), 2))
                ELSE floor(150000 * rand(2) + id / 10) END AS STRING) AS contact_id""",
        "if(id % 7 = 0, 'click', 'open') AS activity_type",
        "timestamp_seconds(1700000000 + id * 2) AS sent_at",
    )
    activities_df.write.parquet(f"{folder}/activities.parquet")
    lag_expr = "pow(10, 5 * rand(3)) * INTERVAL 1 SECOND"
    feed_df = activities_df.selectExpr(
        "*", "sent_at AS activity_ts", f"sent_at + {lag_expr} AS received_at"
    )
    feed_df.write.parquet(f"{folder}/activity_feed.parquet")
    contacts_df = spark.range(260_000).selectExpr(
        "string(id) AS contact_id", "if(id % 9 = 0, NULL, 'BIG') AS campaign_cd"
    )
    contacts_df.write.parquet(f"{folder}/contacts.parquet")
    return str(folder)


@pytest.fixture(params=["sample_folder", "awkward_folder", "crowd_folder"])
def folder(request) -> str:
    return request.getfixturevalue(request.param)


def test_reach_is_within_five_percent(spark, folder):
    exact_rows = fetch_sorted_rows(
        folder,
        """SELECT coalesce(campaign_cd, '') AS campaign, activity_type, coalesce(event_month, 'all'),
                  count(*), count(DISTINCT contact_id)
           FROM (SELECT *, strftime(sent_at, '%Y-%m') AS event_month FROM activities) JOIN contacts USING (contact_id)
           WHERE activity_type IN ('send', 'open', 'click') AND sent_at IS NOT NULL
           GROUP BY campaign, activity_type, ROLLUP (event_month)""",
    )
    approx_rows = values(estimates.approx_campaign_reach(spark, folder))
    for (*key, estimate), (*exact_key, exact_reach) in zip(
        approx_rows, exact_rows, strict=True
    ):
        assert key == exact_key
        assert abs(estimate - exact_reach) <= max(2, 0.05 * exact_reach)


def test_reach_sketches_merge_across_arbitrary_months(spark, sample_folder):
    tables = TableFolder(spark, sample_folder)
    sketches_df = sketches.build_reach_sketches(tables.activities, tables.contacts)
    reach_df = sketches.reach_in_months(sketches_df, ["2023-10", "2024-01"])
    assert values(reach_df) == fetch_sorted_rows(
        sample_folder,
        """SELECT coalesce(campaign_cd, ''), activity_type, count(*), count(DISTINCT contact_id)
           FROM activities JOIN contacts USING (contact_id)
           WHERE activity_type IN ('send', 'open', 'click') AND strftime(sent_at, '%Y-%m') IN ('2023-10', '2024-01')
           GROUP BY ALL""",
    )


def test_overlap_error_is_bounded_relative_to_union_size(spark, folder):
    exact_rows = fetch_sorted_rows(
        folder,
        f"""WITH members AS (SELECT DISTINCT date_trunc('week', sent_at)::DATE AS monday, contact_id {ENGAGEMENT_SQL_CLAUSE}),
            sizes AS (SELECT monday, count(*) AS n FROM members GROUP BY ALL),
            shared AS (SELECT a.monday AS one, b.monday AS other, count(*) AS n
                       FROM members a JOIN members b USING (contact_id) GROUP BY ALL)
            SELECT a.monday, b.monday, a.n + b.n - coalesce(shared.n, 0), coalesce(shared.n, 0)
            FROM sizes a JOIN sizes b ON a.monday < b.monday LEFT JOIN shared ON one = a.monday AND other = b.monday""",
    )
    approx_rows = values(estimates.approx_audience_overlap(spark, folder))
    for (*weeks, approx_union, approx_intersection), (
        *exact_weeks,
        exact_union,
        exact_intersection,
    ) in zip(approx_rows, exact_rows, strict=True):
        assert weeks == exact_weeks and 0 <= approx_intersection <= approx_union
        assert abs(approx_union - exact_union) <= max(2, 0.03 * exact_union)
        assert abs(approx_intersection - exact_intersection) <= max(
            2, 0.05 * exact_union
        )


def test_estimates_are_invariant_to_duplicates_and_row_order(spark, crowd_folder):
    tables = TableFolder(spark, crowd_folder)
    duplicated_df = tables.activities.union(
        tables.activities.sample(0.3, seed=1)
    ).repartition(5, rand(4))
    assert_same_rows(
        sketches.audience_overlap(duplicated_df),
        sketches.audience_overlap(tables.activities),
    )
    reach_sketches = (
        sketches.build_reach_sketches(df, tables.contacts)
        for df in (duplicated_df, tables.activities)
    )
    assert_same_rows(
        *(
            sketches.campaign_reach(sketches_df).drop("events")
            for sketches_df in reach_sketches
        )
    )


def test_lag_percentiles_are_observed_values_within_rank_error(spark, folder):
    exact_rows = fetch_sorted_rows(
        folder,
        """SELECT activity_type, date_trunc('week', received_at)::DATE,
                  list((epoch_us(received_at) - epoch_us(activity_ts)) // 1000000)
           FROM activity_feed
           WHERE activity_type IN ('send', 'open', 'click', 'bounce', 'unsubscribe')
             AND activity_ts BETWEEN '2000-01-01' AND received_at
           GROUP BY ALL""",
    )
    approx_rows = values(estimates.approx_arrival_lag(spark, folder))
    for (activity_type, week, event_count, *percentiles), (*key, lags) in zip(
        approx_rows, exact_rows, strict=True
    ):
        assert [activity_type, week, event_count] == [*key, len(lags)]
        for quantile, estimate in zip((0.5, 0.95, 0.99), percentiles):
            assert estimate in lags
            assert (
                sum(lag < estimate for lag in lags) <= (quantile + 0.002) * event_count
            )
            assert (
                sum(lag <= estimate for lag in lags) >= (quantile - 0.002) * event_count
            )


def test_finds_all_heavy_hitters_and_excludes_infrequent_contacts(spark, folder):
    exact_rows = fetch_sorted_rows(
        folder,
        f"""SELECT date_trunc('month', sent_at)::DATE AS first_day, activity_type, contact_id, count(*),
                   (sum(count(*)) OVER (PARTITION BY first_day, activity_type))::BIGINT {ENGAGEMENT_SQL_CLAUSE} GROUP BY 1, 2, 3""",
    )
    heavy_hitters = {
        row[:3]: row[3:]
        for row in values(estimates.approx_heavy_contacts(spark, folder))
    }
    for *key, event_count, monthly_total in exact_rows:
        if reported_counts := heavy_hitters.pop(tuple(key), None):
            assert (
                event_count
                >= monthly_total / 1000
                >= abs(reported_counts[0] - event_count)
                and reported_counts[1] == monthly_total
            )
        else:
            assert event_count <= monthly_total / 500
    assert not heavy_hitters
