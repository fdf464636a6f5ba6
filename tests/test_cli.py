"""Tests for the CLI. The malformed lines are synthetic."""

from __future__ import annotations

import json

import pytest

from forecourt.cli import main
from forecourt.plans.load import STAGES, stage_tables
from forecourt.schemas import DEALER
from tests.support import HEADER, to_multiset, record


@pytest.fixture
def run(warehouse, capsys):
    """Return a helper that runs a warehouse command, checks its exit status and returns stdout."""

    def run_command(command: str, *args: object, status: int = 0) -> str:
        argv = [command, warehouse.root, *map(str, args), "--prefix", warehouse.prefix]
        assert main(argv) == status
        return capsys.readouterr().out

    return run_command


@pytest.fixture
def inbox(tmp_path):
    folder = tmp_path / "inbox"
    folder.mkdir()
    (folder / "good.csv").write_text(f"{HEADER}\n{record(7)}\n")
    return folder


def test_end_to_end_from_file_ingestion_to_fact_table_restore(warehouse, inbox, run):
    (inbox / "bad.csv").write_text(f"{HEADER}\nbad line\n")
    assert "bad.csv" in run("load-files", inbox, status=1)
    for command in ("load", "compact bronze", "resync", "refresh", "summarize"):
        run(*command.split())
    assert "DT20240101" in run("status")
    assert to_multiset(warehouse.wide.read_by_name(), "dealer_name", "revenue") == {
        ("Acme", 7): 1
    }
    assert to_multiset(warehouse.monthly_sales.read_by_name(), "period", "revenue") == {
        ("2024-01", 7): 1
    }

    run("restore", "fact_sales", 0)
    history = [
        line.split("\t")[:2] for line in run("history", "fact_sales").splitlines()
    ]
    assert history == [["0", "create"], ["1", "refresh"], ["2", "restore"]]
    (obsolete_path,) = run("obsolete", "fact_sales").splitlines()
    assert warehouse.fact.version(1).paths == [f"{obsolete_path}/period=2024-01"]


def test_single_stage_or_report_runs_on_existing_warehouse(warehouse, inbox, run):
    run("load-files", inbox)
    run("load", "--until", "bronze")
    for num_completed, stage in enumerate(STAGES[1:], start=2):
        run("stage", stage, "--initial")
        version_counts = [
            len(table.history()) for table in stage_tables(warehouse).values()
        ]
        assert version_counts == [1] * num_completed + [0] * (
            len(STAGES) - num_completed
        )
    with pytest.raises(FileExistsError):
        run("stage", "dim_dealer", "--initial")

    assert "Van-1" in run("report", "top_models_per_dealer")
    run("restate")
    assert {len(table.history()) for table in stage_tables(warehouse).values()} == {1}


def test_reloaded_file_is_duplicated_in_bronze_but_not_in_clean_silver(
    warehouse, inbox, run
):
    for _ in range(2):
        run("load-files", inbox)
    for command in ("load --until silver", "repair-retries", "clean", "track-names"):
        run(*command.split())
    assert to_multiset(warehouse.bronze.read(), "revenue") == {7: 2}
    assert to_multiset(warehouse.clean_silver.read(), "revenue", "copies") == {
        (7, 2): 1
    }
    assert to_multiset(warehouse.history(DEALER).read(), "dealer_name") == {"Acme": 1}


def test_missing_branch_fails_integrity_check_until_star_schema_is_rekeyed(
    warehouse, inbox, run
):
    (inbox / "no branch.csv").write_text(f"{HEADER}\n{record(8).removeprefix('B1')}\n")
    run("watch-files", inbox)
    run("load")
    assert '"unassigned_revenue": 8' in run("check", status=1)
    run("rekey")
    run("check")
    assert to_multiset(warehouse.fact.read(), "revenue") == {7: 1, 8: 1}


def test_query_writes_parquet_output(spark, datasets, tmp_path):
    folder = str(datasets / "sf0.001")
    output = str(tmp_path / "result")
    assert main(["query", "star_integrity_check", folder, "--output", output]) == 0
    assert spark.read.parquet(output).count() == 4
