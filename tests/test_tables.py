from __future__ import annotations

from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from forecourt.queries.dataset import FACT, Dataset
from forecourt.schemas import BIGINT, STRING, build_schema
from forecourt.sources.catalog import CatalogNameConflictError
from forecourt.sources.files import HadoopFileSystem
from forecourt.sources.scratch import materialize, scratch_scope, get_shared_folder
from forecourt.sources.tables import Table
from forecourt.sources.versions import ConcurrentWriteError
from forecourt.warehouse import Warehouse
from tests.support import SimulatedCrash, to_multiset, stopping_before_publish

ID_SCHEMA = build_schema(id=BIGINT)


@pytest.fixture
def table(spark, tmp_path) -> Table:
    return Table(spark, str(tmp_path / "a table+%20[1]{2,3}"), ID_SCHEMA)


def ids(rows) -> list[int]:
    return sorted(to_multiset(rows, "id").elements())


def with_tens(rows):
    return rows.withColumn("ten", F.expr("id div 10")).repartition("ten")


def test_missing_table_reads_as_empty_with_its_schema(table):
    assert not table.exists()
    assert table.read().dtypes == [("id", "bigint")]
    assert table.read().isEmpty()


def test_supports_time_travel_and_restore(spark, table):
    table.replace(spark.range(2), "create")
    table.append(spark.range(1))
    table.replace(table.read().select((F.col("id") + 10).alias("id")))
    table.restore(1)

    operations = [version.operation for version in table.history()]
    assert operations == ["create", "append", "replace", "restore"]
    assert [ids(table.read(version)) for version in range(3)] == [
        [0, 1],
        [0, 0, 1],
        [10, 10, 11],
    ]
    assert ids(table.read()) == [0, 0, 1]
    with pytest.raises(LookupError):
        table.read(4)


def test_failed_or_interrupted_write_is_not_visible(spark, table):
    table.replace(spark.range(2))
    with pytest.raises(PySparkException):
        table.replace(spark.range(9).filter(F.assert_true(F.col("id") < 8).isNull()))
    with pytest.raises(SimulatedCrash), stopping_before_publish(table):
        table.append(spark.range(9))
    assert len(table.history()) == 1
    assert ids(table.read()) == [0, 1]


def test_write_rejects_mismatched_column_type(spark, table):
    with pytest.raises(TypeError, match="id:bigint"):
        table.replace(spark.range(1).select(F.col("id").cast("string")))


def test_writes_are_idempotent_per_job_and_step(spark, table):
    for step in (0, 0, 1, 0):
        table.at_step("job", step).append(spark.range(step, step + 1))
    table.append(spark.range(7, 8))
    table.at_step("job", 1).append(spark.range(5))
    table.at_step("other job", 0).append(spark.range(9, 10))
    assert ids(table.read()) == [0, 1, 7, 9]


def test_replace_folders_preserves_other_folders(spark, table):
    table.partitioned_by("ten", with_tens).replace(spark.range(30))
    table.append(spark.range(30, 34, numPartitions=2))
    files_before = set(table.read().inputFiles())

    folders = table.folders_holding(lambda rows: rows.filter("id = 5"))
    assert [Path(folder).name for folder in folders] == ["ten=0"]
    table.replace_folders(folders, spark.range(1), "delete")

    assert ids(table.read()) == [0, *range(10, 34)]
    assert len(files_before - set(table.read().inputFiles())) == 1
    assert all(
        Path(path.removeprefix("file:")).is_dir() for path in table.version().paths
    )
    with pytest.raises(LookupError):
        table.replace_folders(folders, spark.range(1), "delete")


def test_concurrent_write_conflict_fails_without_data_loss(spark, table, monkeypatch):
    concurrent_writer = Table(spark, table.path, ID_SCHEMA)

    def stage_after_concurrent_append(rows):
        concurrent_writer.append(spark.range(7, 8))
        return concurrent_writer.stage(rows)

    monkeypatch.setattr(table, "stage", stage_after_concurrent_append)
    with pytest.raises(ConcurrentWriteError):
        table.append(spark.range(1))
    assert ids(table.read()) == [7]


def test_only_folders_unreferenced_by_retained_versions_are_obsolete(spark, table):
    table.replace(spark.range(1))
    replaced, (unpublished,) = table.location(), table.stage(spark.range(1))
    table.partitioned_by("ten", with_tens).replace(spark.range(20))
    first_partition_folders = table.folders_holding(lambda rows: rows.filter("id = 0"))
    table.replace_folders(first_partition_folders, spark.range(1), "x")

    assert set(table.obsolete_folders()) == {
        replaced,
        unpublished,
        *first_partition_folders,
    }
    assert table.obsolete_folders(keep=3) == [unpublished]


def test_adopt_does_not_copy_or_modify_external_data(spark, table, tmp_path):
    external_dir = tmp_path / "outside"
    spark.range(3).write.parquet(str(external_dir))
    files_before = sorted(external_dir.iterdir())

    assert all(
        "/outside/" in file
        for file in table.adopt(str(external_dir)).read().inputFiles()
    )
    table.replace(spark.range(1))
    assert sorted(external_dir.iterdir()) == files_before


def test_audit_columns_are_returned_only_on_request(spark, table):
    table.append(spark.range(1))
    table.append(spark.range(1, 2).withColumn("why", F.lit("late")))
    assert table.read().columns == ["id"]
    assert to_multiset(table.read(why=STRING)) == {(0, None): 1, (1, "late"): 1}


@pytest.mark.parametrize("limit", [0, 2, 4])
def test_write_split_routes_each_row_to_exactly_one_table(
    spark, table, tmp_path, limit
):
    other = Table(spark, str(tmp_path / "aside"), ID_SCHEMA)
    table.write_split(spark.range(4), F.col("id") >= limit, other, "split")
    assert (ids(table.read()), ids(other.read())) == (
        list(range(limit)),
        list(range(limit, 4)),
    )


def test_catalog_table_accepts_appends_after_empty_write(spark, warehouse, table):
    registered = warehouse.catalog_table("gold", "numbers", ID_SCHEMA)
    registered.write_split(spark.range(2), F.lit(True), table, "split")
    assert ids(registered.read_by_name()) == []
    registered.append(spark.range(1))
    assert ids(registered.read_by_name()) == [0]


def test_catalog_entry_points_to_current_version(spark, warehouse):
    table = warehouse.catalog_table("gold", "numbers", ID_SCHEMA)
    table.replace(spark.range(2))
    assert ids(spark.sql(f"SELECT * FROM {table.name}")) == [0, 1]
    table.replace(spark.range(1))
    assert ids(spark.table(table.name)) == [0]
    table.restore(0)
    assert ids(spark.table(table.name)) == [0, 1]
    assert spark.catalog.getTable(table.name).tableType == "EXTERNAL"


def test_append_to_catalog_table_reuses_existing_files(spark, warehouse, table):
    name = warehouse.catalog_table("gold", "numbers", ID_SCHEMA).name
    named = Table(spark, table.path, ID_SCHEMA, name)
    named.replace(spark.range(2))
    named.append(spark.range(1).withColumn("why", F.lit("late")))
    named.partitioned_by("ten", with_tens).append(spark.range(9, 11))

    assert spark.table(name).schema == ID_SCHEMA
    assert spark.catalog.getTable(name).tableType == "EXTERNAL"
    assert ids(spark.table(name)) == [0, 0, 1, 9, 10]
    assert set(named.read(0).inputFiles()) < set(spark.table(name).inputFiles())
    named.restore(0)
    assert ids(spark.table(name)) == [0, 1]
    named.write_split(
        spark.range(1), F.lit(True), warehouse.table("gold", "aside", ID_SCHEMA), "x"
    )
    assert ids(spark.table(name)) == []


def test_managed_table_location_is_never_changed(spark, warehouse):
    table = warehouse.catalog_table("gold", "numbers", ID_SCHEMA)
    spark.range(7, 8).write.saveAsTable(f"{table.name}_theirs")
    with pytest.raises(CatalogNameConflictError, match="owns its data"):
        Table(spark, table.path, ID_SCHEMA, f"{table.name}_theirs").replace(
            spark.range(1)
        )
    assert ids(spark.table(f"{table.name}_theirs")) == [7]


def test_opening_table_recreates_dropped_catalog_entry(spark, warehouse):
    table = warehouse.catalog_table("gold", "numbers", ID_SCHEMA)
    table.replace(spark.range(2))
    spark.sql(f"DROP TABLE {table.name}")
    assert ids(
        warehouse.catalog_table("gold", "numbers", ID_SCHEMA).read_by_name()
    ) == [0, 1]


def test_catalog_entry_is_updated_with_single_alter_statement(
    spark, warehouse, monkeypatch
):
    table = warehouse.catalog_table("gold", "numbers", ID_SCHEMA).partitioned_by(
        "ten", with_tens
    )
    table.replace(spark.range(30))
    statements, run_sql = [], spark.sql
    monkeypatch.setattr(
        spark, "sql", lambda sql: statements.append(sql) or run_sql(sql)
    )
    table.replace_folders(table.version().paths[:1], spark.range(29, 31), "x")
    warehouse.catalog_table("gold", "numbers", ID_SCHEMA)

    assert [sql.split()[0] for sql in statements if not sql.startswith("DESCRIBE")] == [
        "ALTER"
    ]
    assert ids(spark.table(table.name)) == [*range(10, 30), 29, 30]


def test_rejects_catalog_names_used_by_other_warehouses_or_applications(
    spark, warehouse, tmp_path
):
    existing = warehouse.catalog_table("gold", "numbers", ID_SCHEMA)
    existing.replace(spark.range(2))
    spark.range(2).write.saveAsTable(
        f"{existing.name}_theirs", path=str(tmp_path / "theirs")
    )

    other_warehouse = Warehouse(spark, str(tmp_path / "rival"), warehouse.prefix)
    for name in ("numbers", "numbers_theirs"):
        table = other_warehouse.catalog_table("gold", name, ID_SCHEMA)
        with pytest.raises(CatalogNameConflictError):
            table.replace(spark.range(5))
        assert not table.exists()
        assert ids(spark.table(table.name)) == [0, 1]
    with pytest.raises(CatalogNameConflictError):
        other_warehouse.catalog_table(
            "gold", "numbers", ID_SCHEMA
        ).adopt_catalog_entry()


def test_scratch_scope_drops_sandboxes_but_preserves_source_data(spark, awkward):
    dataset = Dataset(spark, awkward)
    with scratch_scope():
        sandbox = dataset.sandbox(FACT)
        assert spark.catalog.tableExists(sandbox.fact.name)
    assert not any(map(spark.catalog.databaseExists, sandbox.namespaces.values()))
    assert not HadoopFileSystem(spark, sandbox.root).exists(sandbox.root)
    assert not dataset.read(FACT).isEmpty()


def test_create_text_does_not_overwrite_existing_file(spark, tmp_path):
    fs = HadoopFileSystem(spark, str(tmp_path))
    path = str(tmp_path / "record")
    fs.create_text(path, "première")
    with pytest.raises(FileExistsError):
        fs.create_text(path, "second")
    assert fs.read_text(path) == "première"


def test_scratch_scope_deletes_only_data_materialized_inside_it(spark):
    def get_local_path(rows) -> Path:
        return Path(rows.inputFiles()[0].removeprefix("file://"))

    outer_path = get_local_path(materialize(spark.range(3)))
    with scratch_scope():
        scoped_path = get_local_path(materialize(spark.range(3)))
        assert scoped_path.exists()
    assert scoped_path.is_relative_to(get_shared_folder(spark).removeprefix("file:"))
    assert outer_path.exists()
    assert not scoped_path.exists()
