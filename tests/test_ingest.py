from __future__ import annotations

import pytest

from forecourt.plans.ingest import backfill, ingest, read_watermark
from forecourt.sources.sales import DataFrameSource
from tests.support import (
    SimulatedCrash,
    to_multiset,
    make_sale,
    sales,
    stopping_before_publish,
)


def make_source(spark, *date_ids) -> DataFrameSource:
    return DataFrameSource(
        sales(spark, *(make_sale(date_id=date_id) for date_id in date_ids))
    )


def get_ingest_state(warehouse) -> tuple[list[str], str | None]:
    date_ids = sorted(to_multiset(warehouse.bronze.read(), "date_id").elements())
    return date_ids, read_watermark(warehouse.watermark)


def test_ingest_copies_only_rows_above_watermark(spark, warehouse):
    ingest(
        make_source(spark, "DT2", "DT2", None), warehouse.bronze, warehouse.watermark
    )
    updated_source = make_source(spark, "DT2", "DT1", "DT10", "DT3")
    batch = ingest(updated_source, warehouse.bronze, warehouse.watermark)
    assert (batch.after, batch.through) == ("DT2", "DT3")
    assert get_ingest_state(warehouse) == (["DT2", "DT2", "DT3"], "DT3")
    assert all(
        file.endswith(".snappy.parquet")
        for file in warehouse.bronze.read().inputFiles()
    )


@pytest.mark.parametrize("date_ids", [["DT5"], ["DT1"], [None], []])
def test_ingest_publishes_nothing_without_new_rows(spark, warehouse, date_ids):
    ingest(make_source(spark, "DT5"), warehouse.bronze, warehouse.watermark)
    assert (
        ingest(make_source(spark, *date_ids), warehouse.bronze, warehouse.watermark)
        is None
    )
    assert len(warehouse.bronze.history()) == len(warehouse.watermark.history()) == 1


def test_rows_arriving_mid_run_are_deferred_to_next_run(spark, warehouse, monkeypatch):
    source = make_source(spark, "DT1", "DT2")
    with monkeypatch.context() as patch:
        patch.setattr(source, "greatest_date_id", lambda after: "DT1")
        ingest(source, warehouse.bronze, warehouse.watermark)
    assert get_ingest_state(warehouse) == (["DT1"], "DT1")
    ingest(source, warehouse.bronze, warehouse.watermark)
    assert get_ingest_state(warehouse) == (["DT1", "DT2"], "DT2")


def test_ingest_recovers_from_crashes_without_losing_or_duplicating_rows(
    spark, warehouse
):
    ingest(make_source(spark, "DT1"), warehouse.bronze, warehouse.watermark)
    for table in (warehouse.watermark, warehouse.bronze, warehouse.watermark):
        with pytest.raises(SimulatedCrash), stopping_before_publish(table):
            ingest(
                make_source(spark, "DT2", "DT2", "DT9"),
                warehouse.bronze,
                warehouse.watermark,
            )
    assert read_watermark(warehouse.watermark) == "DT1"

    ingest(
        make_source(spark, "DT2", "DT2", "DT3"), warehouse.bronze, warehouse.watermark
    )
    assert get_ingest_state(warehouse) == (["DT1", "DT2", "DT2", "DT3"], "DT3")


def test_ingest_rolls_back_failed_run_even_without_new_rows(spark, warehouse):
    with pytest.raises(SimulatedCrash), stopping_before_publish(warehouse.watermark):
        ingest(make_source(spark, "DT1"), warehouse.bronze, warehouse.watermark)
    ingest(make_source(spark), warehouse.bronze, warehouse.watermark)
    assert get_ingest_state(warehouse) == ([], None)


def test_backfill_resumes_from_stored_watermark(spark, warehouse):
    source = make_source(spark, "", "DT1", "DT2", "DT2", "DT3", "DT4", None)

    def start_backfill():
        return backfill(source, warehouse.bronze, warehouse.watermark, dates_per_run=2)

    assert next(start_backfill()).through == "DT1"
    with pytest.raises(SimulatedCrash), stopping_before_publish(warehouse.watermark):
        next(start_backfill())
    assert [(batch.after, batch.through) for batch in start_backfill()] == [
        ("DT1", "DT3"),
        ("DT3", "DT4"),
    ]
    assert get_ingest_state(warehouse) == (
        ["", "DT1", "DT2", "DT2", "DT3", "DT4"],
        "DT4",
    )
