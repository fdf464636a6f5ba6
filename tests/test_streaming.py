"""Test that streams reach the same final state regardless of batching, input order and restarts."""

from __future__ import annotations

import random
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from forecourt.operators.silver import to_silver
from forecourt.plans.dimensions import load_dimension
from forecourt.queries import streams_sql
from forecourt.queries.dataset import FACT, Dataset, stored
from forecourt.schemas import BRONZE, DEALER, DIMENSIONS, PARKED_SALE, STRING
from forecourt.streaming import gold, silver
from forecourt.streaming.deliveries import ingest_file_stream
from forecourt.streaming.runs import StreamRun, read_parquet_stream
from tests.support import (
    HEADER,
    assert_same_table,
    to_multiset,
    record,
    run_sql,
    make_sale,
    sales,
    stopping_before_publish,
)


@pytest.fixture
def run(tmp_path) -> StreamRun:
    return StreamRun(str(tmp_path / "checkpoint"))


@pytest.fixture
def feed(spark, awkward, tmp_path, run):
    """Feed bronze to a stream in three shuffled files, with a restart and a replayed batch."""
    bronze = pq.read_table(f"{awkward}/car_sales_bronze.parquet")
    shuffled_indices = random.Random(5).sample(range(len(bronze)), len(bronze))
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()

    def feed_stream(start_query) -> None:
        for part in range(3):
            pq.write_table(
                bronze.take(shuffled_indices[part::3]), landing_dir / f"{part}.parquet"
            )
            if part > 0:
                stream_df = read_parquet_stream(
                    spark, str(landing_dir), BRONZE, files_per_batch=1
                )
                start_query(stream_df).awaitTermination()
                delete_last_commit(run)

    return feed_stream


def delete_last_commit(run: StreamRun) -> None:
    """Delete the latest checkpoint commit to simulate a crash after the last batch was written."""
    commits_dir = Path(run.checkpoint) / "commits"
    last_batch_id = max(
        int(commit.name) for commit in commits_dir.iterdir() if commit.name.isdigit()
    )
    for name in (f"{last_batch_id}", f".{last_batch_id}.crc"):
        (commits_dir / name).unlink(missing_ok=True)


def test_bronze_rows_are_appended_to_silver_exactly_once(
    spark, awkward, tmp_path, run, feed
):
    silver_dir = str(tmp_path / "silver")
    feed(
        lambda bronze_df: silver.append_silver_continuously(bronze_df, silver_dir, run)
    )
    expected = run_sql(awkward, streams_sql.STREAM_BRONZE_TO_SILVER)
    assert_same_table(spark.read.parquet(silver_dir).toArrow(), expected)


def test_sales_are_deduplicated_across_batches_and_restarts(
    awkward, warehouse, run, feed
):
    distinct_sales = warehouse.distinct_sales
    feed(
        lambda bronze_df: silver.deduplicate_sales_continuously(
            bronze_df, distinct_sales, run
        )
    )
    assert len(distinct_sales.history()) == 3
    assert_same_table(
        distinct_sales.read().toArrow(),
        run_sql(awkward, streams_sql.STREAM_RETRY_DEDUPE),
    )


def test_late_rows_do_not_restore_stale_names_or_change_surrogate_keys(
    spark, awkward, warehouse, run, feed
):
    table = warehouse.live_dimension(DEALER)
    table.adopt(Dataset(spark, awkward).path(stored(DEALER)))
    feed(
        lambda bronze_df: gold.upsert_members_continuously(
            bronze_df, DEALER, table, run
        )
    )

    expected = run_sql(awkward, streams_sql.STREAM_DEALER_UPSERT).drop(
        [DEALER.key, "previous_key"]
    )
    assert_same_table(table.read().drop(DEALER.key).toArrow(), expected)
    assert to_multiset(table.read(1), DEALER.key, DEALER.id) <= to_multiset(
        table.read(), DEALER.key, DEALER.id
    )
    assert set(to_multiset(table.read(), DEALER.key).values()) == {1}


def test_fact_upsert_keeps_latest_record_and_quarantines_unresolved_sales_once(
    spark, awkward, run, feed
):
    data = Dataset(spark, awkward)
    warehouse = data.sandbox(*DIMENSIONS)
    fact = warehouse.live_fact.adopt(data.path(FACT))
    dimensions = warehouse.dimensions
    quarantine = warehouse.parked_sales
    feed(
        lambda bronze_df: gold.upsert_facts_continuously(
            bronze_df, dimensions, fact, quarantine, run
        )
    )

    assert_same_table(
        fact.read().toArrow(), run_sql(awkward, streams_sql.STREAM_FACT_UPSERT)
    )
    is_resolved = " AND ".join(
        f"{d.id} IN (SELECT {d.id} FROM {stored(d)})" for d in DIMENSIONS
    )
    unresolved = run_sql(
        awkward, f"FROM car_sales_bronze WHERE ({is_resolved}) IS NOT TRUE"
    )
    assert_same_table(quarantine.read().toArrow(), unresolved.select(PARKED_SALE.names))


def test_quarantined_sales_become_facts_once_dimension_members_exist(spark, warehouse):
    fact = warehouse.live_fact
    quarantine = warehouse.parked_sales
    quarantine.append(
        sales(
            spark, make_sale(revenue=1), make_sale(revenue=2, dealer_id="still unknown")
        )
    )
    for dimension, table in warehouse.dimensions.items():
        load_dimension(to_silver(sales(spark, make_sale())), dimension, table)

    gold.replay_parked(warehouse.read_dimensions(), fact, quarantine)
    assert (
        to_multiset(fact.read(), "revenue"),
        to_multiset(quarantine.read(), "revenue"),
    ) == ({1: 1}, {2: 1})


def test_no_sale_is_lost_if_dimension_members_arrive_before_batch_replay(
    spark, warehouse, run
):
    landing_dir = f"{warehouse.root}/landing"
    tables = (warehouse.live_fact, warehouse.parked_sales)
    sales(spark, make_sale()).write.parquet(landing_dir)

    def run_stream() -> None:
        bronze_df = read_parquet_stream(spark, landing_dir, BRONZE)
        query = gold.upsert_facts_continuously(
            bronze_df, warehouse.dimensions, *tables, run
        )
        query.awaitTermination()

    with pytest.raises(StreamingQueryException), stopping_before_publish(
        warehouse.parked_sales
    ):
        run_stream()
    for dimension, table in warehouse.dimensions.items():
        load_dimension(to_silver(sales(spark, make_sale())), dimension, table)
    run_stream()
    assert [table.read().count() for table in tables] == [1, 0]


def test_weekly_totals_count_every_row_once_including_late_data(
    awkward, warehouse, run, feed
):
    totals = warehouse.weekly_sales
    feed(
        lambda bronze_df: gold.aggregate_weekly_totals_continuously(
            bronze_df, totals, run
        )
    )
    expected = run_sql(awkward, streams_sql.STREAM_WEEKLY_CATEGORY_SALES)
    assert_same_table(totals.read().toArrow(), expected)


def test_files_are_ingested_exactly_once_after_failure_between_table_writes(
    warehouse, tmp_path, run
):
    landing_dir = tmp_path / "inbox"
    landing_dir.mkdir()
    accepted_table = warehouse.source_table()

    def ingest_files() -> None:
        ingest_file_stream(
            str(landing_dir), accepted_table, warehouse.rejected_lines, run
        ).awaitTermination()

    (landing_dir / "a.csv").write_text(f"{HEADER}\n{record(1)}\nmade-up bad line\n")
    with pytest.raises(StreamingQueryException), stopping_before_publish(
        accepted_table
    ):
        ingest_files()
    (landing_dir / "b.csv").write_text(f"Note,{HEADER}\nhello,{record(2)}")
    ingest_files()
    ingest_files()
    loaded = to_multiset(accepted_table.read(file_name=STRING), "file_name", "revenue")
    assert loaded == {("a.csv", 1): 1, ("b.csv", 2): 1}
    assert to_multiset(warehouse.rejected_lines.read(), "file_name", "line_no") == {
        ("a.csv", 3): 1
    }


def test_stream_with_trigger_interval_stays_active(spark, warehouse, tmp_path):
    landing_dir = str(tmp_path / "landing")
    distinct_sales = warehouse.distinct_sales
    sales(spark).write.parquet(landing_dir)
    run = StreamRun(str(tmp_path / "checkpoint"), interval="100 milliseconds")
    query = silver.deduplicate_sales_continuously(
        read_parquet_stream(spark, landing_dir, BRONZE), distinct_sales, run
    )
    try:
        sales(spark, make_sale(), make_sale()).write.parquet(landing_dir, mode="append")
        query.processAllAvailable()
        assert query.isActive
    finally:
        query.stop()
    assert distinct_sales.read().count() == 1
