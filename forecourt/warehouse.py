"""Table definitions and storage paths for the warehouse."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from forecourt import schemas
from forecourt.operators.dimensions import Dimensions
from forecourt.operators.star import StarSchema
from forecourt.plans.by_date import partition_by_month
from forecourt.schemas import DIMENSIONS, Dimension
from forecourt.sources import catalog
from forecourt.sources.files import HadoopFileSystem
from forecourt.sources.tables import Table


class Warehouse:
    """All tables under one ``root`` directory, by layer. Each table is created on first write.

    Silver and gold tables are also registered in the Spark catalog, e.g. ``gold.fact_sales``. A
    namespace ``prefix`` lets several warehouses share one catalog, and ``gold`` overrides the full
    name of the gold namespace.
    """

    def __init__(
        self, spark: SparkSession, root: str, prefix: str = "", gold: str | None = None
    ):
        self.spark = spark
        self.root = HadoopFileSystem(spark, root).qualify(root)
        self.prefix = prefix
        self.namespaces = {"silver": f"{prefix}silver", "gold": gold or f"{prefix}gold"}
        self._has_namespaces = False

    def create_namespaces(self) -> None:
        """Create the catalog namespaces if they do not exist."""
        if not self._has_namespaces:
            for layer, namespace in self.namespaces.items():
                catalog.create_namespace(self.spark, namespace, f"{self.root}/{layer}")
            self._has_namespaces = True

    def table(self, layer: str, name: str, schema: StructType) -> Table:
        """Return a path-based table that is not registered in the catalog."""
        return Table(self.spark, f"{self.root}/{layer}/{name}", schema)

    def catalog_table(
        self, layer: str, name: str, schema: StructType, folder: str | None = None
    ) -> Table:
        """Return a table that SQL can query by name, restoring its catalog entry if missing."""
        self.create_namespaces()
        path = f"{self.root}/{layer}/{folder or name}"
        full_name = f"{self.namespaces[layer]}.{name}"
        table = Table(self.spark, path, schema, full_name)
        table.register()
        return table

    def read_dimensions(self) -> Dimensions:
        """Read the current state of the four dimension tables."""
        return {
            dimension: table.read_by_name()
            for dimension, table in self.dimensions.items()
        }

    def read_star(self) -> StarSchema:
        """Read the current state of the fact table and its dimensions."""
        return StarSchema(self.fact.read_by_name(), self.read_dimensions())

    # Source and bronze

    def source_table(self, name: str = "car_sales") -> Table:
        """Return the table of typed sales from input files, used without a source database."""
        return self.table("source", name, schemas.SALE)

    @cached_property
    def watermark(self) -> Table:
        """The high watermark: the date ID up to which the source is considered ingested."""
        return self.table("control", "watermark", schemas.WATERMARK)

    @cached_property
    def bronze(self) -> Table:
        """Raw ingested sales, each with its load timestamp."""
        return partition_by_month(self.table("bronze", "car_sales", schemas.BRONZE))

    # Silver

    @cached_property
    def silver(self) -> Table:
        """All bronze sales, enriched with model category and revenue per unit."""
        return partition_by_month(
            self.catalog_table("silver", "carsales", schemas.SILVER, "car_sales")
        )

    @cached_property
    def clean_silver(self) -> Table:
        """Deduplicated, validated sales for analysis."""
        return self.catalog_table("silver", "clean_sales", schemas.CLEAN_SILVER)

    # Gold

    @cached_property
    def dimensions(self) -> dict[Dimension, Table]:
        """Branch, dealer, model and date dimensions, with surrogate keys and latest attributes."""
        return {d: self.catalog_table("gold", d.table, d.schema) for d in DIMENSIONS}

    @cached_property
    def fact(self) -> Table:
        """The measures of each sale, with foreign keys to the four dimensions."""
        return self.catalog_table("gold", "fact_sales", schemas.FACT)

    @cached_property
    def calendar(self) -> Table:
        """One row per day in the sales date range, with calendar attributes."""
        return self.catalog_table("gold", "dim_calendar", schemas.CALENDAR)

    def history(self, dimension: Dimension) -> Table:
        """Return the SCD Type 2 history table for the dimension's attribute."""
        tracked_attribute = dimension.attribute.removeprefix(f"{dimension.name}_")
        name = f"{dimension.table}_{tracked_attribute}_history"
        return self.catalog_table("gold", name, dimension.history_schema)

    @cached_property
    def history_fact(self) -> Table:
        """Sales measures, keyed to the branch and dealer versions in effect on the sale date."""
        return self.catalog_table("gold", "fact_sales_history", schemas.HISTORY_FACT)

    @cached_property
    def wide(self) -> Table:
        """Denormalized sales: the fact table joined to all its dimensions."""
        return self.catalog_table("gold", "wide_sales", schemas.WIDE)

    @cached_property
    def monthly_sales(self) -> Table:
        """Totals per month and model category."""
        return self.catalog_table("gold", "monthly_sales", schemas.MONTHLY_SALES)

    @cached_property
    def activity_sketches(self) -> Table:
        """Monthly distinct-count sketches of the dimension members with sales."""
        return self.table("gold", "activity_sketches", schemas.ACTIVITY_SKETCHES)

    # Tables maintained by streaming jobs

    def stream_checkpoint(self, stream_name: str) -> str:
        """Return the checkpoint location for the named stream."""
        return f"{self.root}/control/streams/{stream_name}"

    @cached_property
    def distinct_sales(self) -> Table:
        """Deduplicated streaming sales."""
        return self.table("silver", "distinct_sales", schemas.SALE)

    def live_dimension(self, dimension: Dimension) -> Table:
        """Return the streaming dimension table, which also stores each name's as-of date."""
        return self.table("gold", f"{dimension.table}_live", dimension.streamed_schema)

    @cached_property
    def live_fact(self) -> Table:
        """Streaming facts, each with its delivery timestamp."""
        return self.table("gold", "fact_sales_live", schemas.STREAMED_FACT)

    @cached_property
    def weekly_sales(self) -> Table:
        """Totals per week and model category."""
        return self.table("gold", "weekly_sales", schemas.WEEKLY_SALES)

    # Quarantine: records rejected, deferred or removed by the jobs

    @cached_property
    def failed_files(self) -> Table:
        """Files rejected by the most recent whole-file load."""
        return self.table("quarantine", "failed_files", schemas.FAILED_FILE)

    @cached_property
    def rejected_lines(self) -> Table:
        """Input lines that could not be parsed, with their raw text."""
        return self.table("quarantine", "rejected_lines", schemas.REJECTED_LINE)

    @cached_property
    def rejected_sales(self) -> Table:
        """Sales excluded from the clean silver table."""
        return self.table("quarantine", "rejected_sales", schemas.REJECTED_SALE)

    @cached_property
    def parked_sales(self) -> Table:
        """Streaming sales waiting for a late-arriving dimension member."""
        return self.table("quarantine", "parked_sales", schemas.PARKED_SALE)

    @cached_property
    def fact_conflicts(self) -> Table:
        """Incoming facts that conflicted in the most recent merge."""
        return self.table("quarantine", "fact_conflicts", schemas.FACT)

    @cached_property
    def fact_deletions(self) -> Table:
        """Fact keys deleted by the most recent sync."""
        return self.table("quarantine", "fact_deletions", schemas.FACT)

    @cached_property
    def undated_facts(self) -> Table:
        """Facts without a date that the first slice load found in an existing star schema."""
        return self.table("quarantine", "undated_facts", schemas.FACT)
