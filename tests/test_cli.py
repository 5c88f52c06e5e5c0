"""End-to-end CLI tests covering the warehouse lifecycle."""

import sys
from datetime import date
from functools import partial
from pathlib import Path
from types import SimpleNamespace

import pytest

from mailwake.cli import main
from mailwake.operators.contacts import missing_contact_ids
from mailwake.plans import exports
from mailwake.plans.inquiries import REPORT_REGISTRY, run_report
from mailwake.plans.warehouse import Warehouse
from mailwake.queries.catalogue import CATALOGUE
from mailwake.session import run_concurrently
from mailwake.sources.tables import TableFolder
from tests.builders import NOW, list_data_files, raw_event, values
from tests.comparing import assert_same_rows, run_sql


def test_migrates_repairs_and_runs_legacy_warehouse(spark, sample_folder, tmp_path):
    warehouse_args = ["--warehouse", str(tmp_path)]
    common_args = [*warehouse_args, "--tables", sample_folder]
    daily_export_prefix = f"{tmp_path}/exports/daily_response_file"
    for command in (
        ["adopt", *common_args],
        ["resume", *common_args],
        ["repair", *common_args],
        ["topup", *common_args, "--from", "2024-01", "--to", "2024-01-22"],
        ["reload", *common_args, "--from", "2024-01-23", "--to", "2024-01-27"],
        ["load", *common_args, "--from", "2024-02", "--types", "open", "click"],
        ["daily", *common_args, "--run-date", "2024-03-04"],
        ["stream", "events", *common_args],
        [
            "stream",
            "forward-days",
            *common_args,
            "--from",
            "2024-02-20",
            "--to",
            "2024-03",
        ],
        ["totals", *warehouse_args, "--from", "2023-10", "--to", "2023-11"],
        ["compact", *warehouse_args, "--before", "2024-01-10"],
        ["resolve", *common_args, "--from", "2024-02"],
        ["resolve", *common_args],
        ["learn", *warehouse_args, "--as-of", "2024-01-22"],
        ["leftovers", *warehouse_args],
        ["refresh", *common_args],
        ["export", *warehouse_args, "--prefix", "queued"],
        [
            "export",
            *warehouse_args,
            "--from",
            "2024-02",
            "--single-file",
            "--clock",
            "12h",
        ],
        ["backfill", *common_args, "--from", "2024-02-10", "--to", "2024-02-12"],
        [
            "corrections",
            *warehouse_args,
            "--from",
            "2024-03-03",
            "--to",
            "2024-03-04",
            "--published",
            f"{daily_export_prefix}_2024_03_03",
        ],
        ["extract", *warehouse_args],
        ["archive", *warehouse_args, "--from", "2023-12", "--to", "2024-01"],
    ):
        assert main(command) == 0, command
    assert main(["adopt", *common_args]) == 1

    warehouse = Warehouse(spark, tmp_path)
    events_df = warehouse.activities.read()
    assert events_df.count() == events_df.select("id").distinct().count()
    assert missing_contact_ids(
        warehouse.contacts.read(), events_df, warehouse.deliveries.read()
    ).isEmpty()
    assert {path.name for path in Path(warehouse.exports).glob("[!.q]*")} == {
        *(
            "daily_response_file_2024_03_03",
            "daily_response_file_2024_02_01.txt",
            "daily_response_file_2024_02_10",
        ),
        *(
            "activities_extract_all",
            "deliveries_extract_all",
            "contacts_extract_all",
            "activities_2023_12",
        ),
        "daily_response_file_corrections_2024_03_03_2024_03_04",
    }
    assert list(Path(warehouse.exports).glob("queued_*"))

    def count_report_rows(name: str) -> int:
        return run_report(
            warehouse,
            name,
            NOW,
            "2024-01-08",
            "2024-02-05",
            TableFolder(spark, sample_folder),
        ).count()

    files_before = list_data_files(tmp_path)
    row_counts = run_concurrently(
        spark, [partial(count_report_rows, name) for name in REPORT_REGISTRY]
    )
    assert [
        name for name, row_count in zip(REPORT_REGISTRY, row_counts) if not row_count
    ] == []
    assert list_data_files(tmp_path) == files_before


def test_warehouse_query_lists_interrupted_export(
    spark, sample_folder, tmp_path, monkeypatch
):
    def raise_interrupt(*_) -> None:
        raise KeyboardInterrupt

    warehouse_args = ["--warehouse", f"{tmp_path}/warehouse"]
    window_args = ["--from", "2024-02-01", "--to", "2024-02-02"]
    assert (
        main(["backlog", *warehouse_args, *window_args, "--tables", sample_folder]) == 0
    )
    monkeypatch.setattr(exports, "write_response_feed", raise_interrupt)
    with pytest.raises(KeyboardInterrupt):
        main(["export", *warehouse_args, *window_args])
    for name, as_of_args, expected in (
        ("now", [], []),
        ("later", ["--as-of", "2999-01-01"], [date(2024, 2, 1)]),
    ):
        assert (
            main(
                [
                    "query",
                    "interrupted_exports",
                    *warehouse_args,
                    *as_of_args,
                    "--output",
                    f"{tmp_path}/{name}",
                ]
            )
            == 0
        )
        assert (
            values(spark.read.parquet(f"{tmp_path}/{name}"), "window_from") == expected
        )
    assert main(["query", "audit_event_days", *warehouse_args]) == 1


def test_pull_and_resolve_call_configured_provider_functions(
    spark, frames, tmp_path, monkeypatch
):
    rows = [raw_event(1, "open", "2024-02-01")]
    fake_provider = SimpleNamespace(
        read_page=lambda event_type, start, page, size: rows * (page == 1),
        fetch=lambda ids: [
            {"contact_id": contact_id, "email": f"{contact_id}@shop.example"}
            for contact_id in ids
        ],
    )
    monkeypatch.setitem(sys.modules, "made_up_provider", fake_provider)
    common_args = [
        "--warehouse",
        f"{tmp_path}/own",
        "--tables",
        str(tmp_path),
        "--service",
        "made_up_provider:read_page",
    ]
    command = [
        "pull",
        *common_args,
        "--from",
        "2024-02-01",
        "--to",
        "2024-02-02",
        "--types",
        "open",
    ]
    assert (main([*command, "--page-size", "999"]), main(command)) == (1, 0)
    assert values(TableFolder(spark, tmp_path).activity_feed, "seq") == [1]

    frames.messages("M1").write.parquet(f"{tmp_path}/messages.parquet")
    frames.profiles().write.parquet(f"{tmp_path}/contact_profiles.parquet")
    assert main(["load", *common_args[:4], *command[-6:]]) == 0
    assert (
        main(
            [
                "resolve",
                *common_args[:4],
                "--lookup",
                "made_up_provider:fetch",
                "--rate",
                "100",
            ]
        )
        == 0
    )
    assert values(
        Warehouse(spark, f"{tmp_path}/own").contacts.read(), "contact_email"
    ) == ["C1@shop.example"]


def test_lists_queries_and_writes_query_result(spark, sample_folder, tmp_path, capsys):
    assert main(["queries"]) == 0
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        CATALOGUE
    )
    assert (
        main(
            [
                "query",
                "suppression_list",
                "--tables",
                sample_folder,
                "--output",
                f"{tmp_path}/result",
            ]
        )
        == 0
    )
    expected = run_sql(sample_folder, CATALOGUE["suppression_list"].sql)
    assert_same_rows(spark.read.parquet(f"{tmp_path}/result"), expected)


def test_invalid_dates_exit_with_error_status(spark, tmp_path):
    with pytest.raises(SystemExit):
        main(["export", "--warehouse", str(tmp_path), "--from", "last week"])
    assert (
        main(
            [
                "export",
                "--warehouse",
                str(tmp_path),
                "--from",
                "2024-02",
                "--to",
                "2024-01",
            ]
        )
        == 1
    )
    assert not list(tmp_path.iterdir())
