"""Column names and types of every table in the warehouse."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

BIGINT = LongType()
BINARY = BinaryType()
BOOLEAN = BooleanType()
DATE = DateType()
DOUBLE = DoubleType()
INT = IntegerType()
STRING = StringType()
TIMESTAMP = TimestampNTZType()

# The header name of each sale column in delivered files, in the standard column order.
HEADER_NAMES = {
    "branch_id": "Branch_ID",
    "dealer_id": "Dealer_ID",
    "model_id": "Model_ID",
    "revenue": "Revenue",
    "units_sold": "Units_Sold",
    "date_id": "Date_ID",
    "sale_day": "Day",
    "sale_month": "Month",
    "sale_year": "Year",
    "branch_name": "BranchName",
    "dealer_name": "DealerName",
}
_COLUMN_ALIASES = {**HEADER_NAMES, "revenue_per_unit": "RevenuePerUnit"}


def build_schema(*base_schemas: StructType, **column_types: DataType) -> StructType:
    """Build a schema from the fields of ``base_schemas``, followed by ``column_types``."""
    base_fields = [field for base in base_schemas for field in base.fields]
    return StructType(
        base_fields + [StructField(name, dtype) for name, dtype in column_types.items()]
    )


def resolve_columns(df: DataFrame, schema: StructType) -> dict[str, str]:
    """Map each ``schema`` column to its name in ``df``, omitting missing columns.

    Matching is case-insensitive and also accepts the header names used in delivered files.
    """
    source_columns = {name.lower(): name for name in df.columns}
    matches = {
        name: source_columns.get(name)
        or source_columns.get(_COLUMN_ALIASES.get(name, name).lower())
        for name in schema.names
    }
    return {name: source_name for name, source_name in matches.items() if source_name}


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Conform ``df`` to ``schema`` by column name; see ``resolve_columns``.

    Extra columns are dropped and numeric columns are cast to the declared type. A missing column
    or an incompatible type raises an error, so schema drift never silently loads as nulls.
    """
    column_mapping = resolve_columns(df, schema)
    missing = [name for name in schema.names if name not in column_mapping]
    if missing:
        raise ValueError(f"missing columns: {', '.join(missing)}")
    return df.select(*column_mapping.values()).toDF(*column_mapping).to(schema)


# Source and bronze

SALE = build_schema(
    branch_id=STRING,
    dealer_id=STRING,
    model_id=STRING,
    revenue=BIGINT,
    units_sold=BIGINT,
    date_id=STRING,
    sale_day=INT,
    sale_month=INT,
    sale_year=INT,
    branch_name=STRING,
    dealer_name=STRING,
)
SALE_COLUMNS = tuple(SALE.names)
STRING_COLUMNS = tuple(field.name for field in SALE if field.dataType == STRING)
NUMERIC_COLUMNS = tuple(field.name for field in SALE if field.dataType != STRING)
ID_COLUMNS = ("branch_id", "dealer_id", "model_id", "date_id")
ADDITIVE_MEASURES = ("revenue", "units_sold")

DELIVERED_LINE = build_schema(file_name=STRING, line_no=BIGINT, line_text=STRING)
REJECTED_LINE = build_schema(DELIVERED_LINE, reject_reason=STRING)
FAILED_FILE = build_schema(
    file_name=STRING,
    bad_lines=BIGINT,
    first_bad_line_no=BIGINT,
    first_reject_reason=STRING,
)

WATERMARK = build_schema(last_load=STRING)
BRONZE = build_schema(SALE, loaded_at=TIMESTAMP)

# Silver

SILVER = build_schema(SALE, model_category=STRING, revenue_per_unit=DOUBLE)
STREAMED_SILVER = build_schema(SILVER, loaded_at=TIMESTAMP)
CLEAN_SILVER = build_schema(SILVER, copies=BIGINT)
REJECTED_SALE = build_schema(CLEAN_SILVER, reject_reason=STRING)

# Gold


@dataclass(frozen=True)
class Dimension:
    """A star schema dimension with a surrogate key, a natural key and at most one attribute.

    A renamable dimension has a slowly changing attribute; otherwise the natural key determines it.
    """

    name: str
    attribute: str | None = None
    is_renamable: bool = False

    @property
    def table(self) -> str:
        return f"dim_{self.name}"

    @property
    def key(self) -> str:
        return f"dim_{self.name}_key"

    @property
    def id(self) -> str:
        return f"{self.name}_id"

    @property
    def member_columns(self) -> tuple[str, ...]:
        return (self.id, self.attribute) if self.attribute else (self.id,)

    @property
    def member_schema(self) -> StructType:
        return build_schema(**dict.fromkeys(self.member_columns, STRING))

    @property
    def schema(self) -> StructType:
        return build_schema(build_schema(**{self.key: BIGINT}), self.member_schema)

    @property
    def streamed_schema(self) -> StructType:
        """The streaming schema, which adds ``last_date_id`` to track how recent each name is."""
        return build_schema(self.schema, last_date_id=STRING)

    @property
    def history_schema(self) -> StructType:
        """The SCD Type 2 schema, with one row per attribute value and validity period."""
        return build_schema(
            build_schema(version_key=BIGINT),
            self.member_schema,
            version_no=INT,
            valid_from=STRING,
            valid_to=STRING,
            is_current=BOOLEAN,
        )


BRANCH = Dimension("branch", "branch_name", is_renamable=True)
DEALER = Dimension("dealer", "dealer_name", is_renamable=True)
MODEL = Dimension("model", "model_category")
SALE_DATE = Dimension("date")
DIMENSIONS = (BRANCH, DEALER, MODEL, SALE_DATE)
RENAMABLE_DIMENSIONS = (BRANCH, DEALER)
# Not part of the star schema: a branch dimension whose attribute is the owning dealer.
BRANCH_OWNERSHIP = Dimension("branch", "dealer_id", is_renamable=True)

MEMBER_COLUMNS = tuple(
    name for dimension in DIMENSIONS for name in dimension.member_columns
)
FACT_KEYS = (BRANCH.key, DEALER.key, SALE_DATE.key, MODEL.key)
MEASURES = (*ADDITIVE_MEASURES, "revenue_per_unit")

_FACT_KEYS_SCHEMA = build_schema(**dict.fromkeys(FACT_KEYS, BIGINT))
_ADDITIVE_MEASURES_SCHEMA = build_schema(**dict.fromkeys(ADDITIVE_MEASURES, BIGINT))
_MEASURES_SCHEMA = build_schema(_ADDITIVE_MEASURES_SCHEMA, revenue_per_unit=DOUBLE)
_CATEGORY_TOTALS_SCHEMA = build_schema(
    build_schema(model_category=STRING, sale_rows=BIGINT), _ADDITIVE_MEASURES_SCHEMA
)

FACT = build_schema(_FACT_KEYS_SCHEMA, _MEASURES_SCHEMA)
STREAMED_FACT = build_schema(FACT, loaded_at=TIMESTAMP)
HISTORY_FACT = build_schema(
    build_schema(branch_version_key=BIGINT, dealer_version_key=BIGINT),
    build_schema(model_id=STRING, date_id=STRING),
    _MEASURES_SCHEMA,
)
PARKED_SALE = build_schema(
    build_schema(**dict.fromkeys(ID_COLUMNS, STRING)),
    _ADDITIVE_MEASURES_SCHEMA,
    loaded_at=TIMESTAMP,
)
WIDE = build_schema(
    _FACT_KEYS_SCHEMA,
    *(dimension.member_schema for dimension in DIMENSIONS),
    _MEASURES_SCHEMA,
)
CALENDAR = build_schema(
    SALE_DATE.schema,
    calendar_date=DATE,
    calendar_year=INT,
    calendar_quarter=INT,
    calendar_month=INT,
    day_of_month=INT,
    iso_weekday=INT,
)
WEEKLY_SALES = build_schema(build_schema(week_start=DATE), _CATEGORY_TOTALS_SCHEMA)
MONTHLY_SALES = build_schema(build_schema(period=STRING), _CATEGORY_TOTALS_SCHEMA)
ACTIVITY_SKETCHES = build_schema(
    month=STRING,
    sale_rows=BIGINT,
    branches=BINARY,
    dealers=BINARY,
    branch_models=BINARY,
)
