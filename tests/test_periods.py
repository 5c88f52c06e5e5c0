from datetime import date

import pytest

from mailwake.periods import DateWindow, export_window, load_window, parse_day


@pytest.mark.parametrize(
    "text",
    [
        "2024",
        "2024-1",
        "2024-02-30",
        "2024-13",
        "0000-00-00",
        "2024-02-01\n",
        "today",
        "",
    ],
)
def test_parse_day_rejects_invalid_dates(text):
    with pytest.raises(ValueError):
        parse_day(text)


def test_load_window_defaults_to_one_week_and_export_window_to_month_end():
    assert load_window("2023-12-28") == DateWindow(date(2023, 12, 28), date(2024, 1, 4))
    assert export_window("2023-12") == DateWindow(date(2023, 12, 1), date(2024, 1, 1))
    assert export_window("2024-02-10").length == 20


@pytest.mark.parametrize("end", ["2024-03-01", "2024-02-29", "2024-03-05", None])
def test_load_window_rejects_empty_reversed_or_future_range(end):
    with pytest.raises(ValueError):
        load_window("2024-03", end, today=date(2024, 3, 4))


def test_export_window_allows_empty_range_but_rejects_reversed_range():
    assert export_window("2024-03", "2024-03").month_slices() == []
    with pytest.raises(ValueError):
        export_window("2024-03", "2024-02-29")


def test_month_slices_cover_window_exactly_across_year_boundary():
    window = DateWindow.of("2023-10-10", "2024-03")
    slices = window.month_slices()
    assert [month_slice.length for month_slice in slices] == [22, 30, 31, 31, 29]
    assert [
        day for month_slice in slices for day in month_slice.days()
    ] == window.days()
