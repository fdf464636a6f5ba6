"""A snapshot of a warehouse between two loads, with one Parquet file or folder per table."""

from __future__ import annotations

from dataclasses import dataclass
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from forecourt import schemas
from forecourt.operators.dimensions import Dimensions
from forecourt.operators.silver import to_silver
from forecourt.operators.star import StarSchema
from forecourt.plans.ingest import get_watermark
from forecourt.schemas import DIMENSIONS, Dimension
from forecourt.sources.catalog import drop_namespace
from forecourt.sources.files import HadoopFileSystem, escape_glob
from forecourt.sources.sales import DataFrameSource
from forecourt.sources.scratch import new_scratch_path, register_cleanup
from forecourt.streaming.runs import read_parquet_stream
from forecourt.warehouse import Warehouse

DELIVERIES = "car_sales_csv"
SOURCE = "car_sales_source"
WATERMARK = "load_watermark"
BRONZE = "car_sales_bronze"
FACT = "stored_fact"


def stored(dimension: Dimension) -> str:
    """Return the dataset's table name for a dimension."""
    return f"stored_{dimension.table}"


SCHEMAS = {
    DELIVERIES: schemas.DELIVERED_LINE,
    SOURCE: schemas.SALE,
    WATERMARK: schemas.WATERMARK,
    BRONZE: schemas.BRONZE,
    **{stored(dimension): dimension.schema for dimension in DIMENSIONS},
    FACT: schemas.FACT,
}


@dataclass(frozen=True)
class Dataset:
    """A folder containing ``<table>.parquet`` for each table in ``SCHEMAS``."""

    spark: SparkSession
    folder: str

    def path(self, table: str) -> str:
        return f"{str(self.folder).rstrip('/')}/{table}.parquet"

    def read(self, table: str) -> DataFrame:
        return self.spark.read.schema(SCHEMAS[table]).parquet(
            escape_glob(self.path(table))
        )

    def watch(self, table: str) -> DataFrame:
        """Read a table as a streaming DataFrame."""
        return read_parquet_stream(self.spark, self.path(table), SCHEMAS[table])

    def sale_source(self) -> DataFrameSource:
        """Return the source with an inferred schema, so its actual columns can be validated."""
        return DataFrameSource(self.spark.read.parquet(escape_glob(self.path(SOURCE))))

    def watermark(self) -> str | None:
        return get_watermark(self.read(WATERMARK))

    def silver(self) -> DataFrame:
        """Derive silver from bronze, since datasets do not store a silver table."""
        return to_silver(self.read(BRONZE))

    def dimensions(self) -> Dimensions:
        return {dimension: self.read(stored(dimension)) for dimension in DIMENSIONS}

    def star(self) -> StarSchema:
        return StarSchema(self.read(FACT), self.dimensions())

    def register_star(self, namespace: str) -> None:
        """Register the star schema in the catalog as external tables at their existing paths."""
        for name, table in {
            "fact_sales": FACT,
            **{d.table: stored(d) for d in DIMENSIONS},
        }.items():
            path = escape_glob(self.path(table))
            self.spark.catalog.createTable(
                f"{namespace}.{name}", path, "parquet", SCHEMAS[table]
            )

    def sandbox(self, *tables: str | Dimension) -> Warehouse:
        """Create a warehouse with isolated namespaces, seeded with the given tables.

        Tables are referenced in place, so no data is copied and the dataset is never modified.
        Inside a ``scratch_scope``, the sandbox's folder and namespaces are removed on scope exit.
        """
        root = new_scratch_path(self.spark, "warehouse")
        warehouse = Warehouse(self.spark, root, prefix=f"sandbox_{uuid4().hex[:12]}_")
        register_cleanup(lambda: _clean_up_sandbox(warehouse))
        warehouse_attrs = {WATERMARK: "watermark", BRONZE: "bronze", FACT: "fact"}
        for table in tables:
            if isinstance(table, Dimension):
                warehouse.dimensions[table].adopt(self.path(stored(table)))
            else:
                getattr(warehouse, warehouse_attrs[table]).adopt(self.path(table))
        return warehouse


def _clean_up_sandbox(sandbox: Warehouse) -> None:
    for namespace in sandbox.namespaces.values():
        drop_namespace(sandbox.spark, namespace)
    HadoopFileSystem(sandbox.spark, sandbox.root).remove(sandbox.root)
