"""DuckDB reference SQL for the delivery queries."""

from __future__ import annotations

from forecourt import schemas
from forecourt.queries.common_sql import SALE_COLUMNS_SQL, same
from forecourt.schemas import HEADER_NAMES, NUMERIC_COLUMNS

_EXPECTED_HEADERS = list(HEADER_NAMES.values())
_NUMERIC_TYPES = {
    name: schemas.SALE[name].dataType.simpleString() for name in NUMERIC_COLUMNS
}
_FIELD_PATTERN = r'("(?:[^"\\]|\\.)*"|[^",]*),'

_SPLIT_LINES = rf"""
SELECT file_name, line_no, line_text,
       line_no = min(line_no) OVER (PARTITION BY file_name) AS is_header,
       CASE WHEN regexp_full_match(line_text || ',', '(?s)(?:{_FIELD_PATTERN})+') THEN
           [if(f LIKE '"%', regexp_replace(f[2:-2], '\\(["\\])', '\1', 'g'), f)
            FOR f IN regexp_extract_all(line_text || ',', '(?s){_FIELD_PATTERN}', 1)] END AS fields
FROM car_sales_csv WHERE line_text <> ''"""

_RAW_COLUMNS = ", ".join(
    f"nullif(line.fields[list_position(header.fields, '{header}')], '') AS {column}"
    for column, header in HEADER_NAMES.items()
)
_NUMERIC_CASTS = {
    name: rf"try_cast(regexp_extract({name}, '^ *([+-]?[0-9]+)(\.[0-9]+)? *$', 1) AS {sql_type})"
    for name, sql_type in _NUMERIC_TYPES.items()
}
_BAD_NUMBER = " OR ".join(
    f"({name} IS NOT NULL AND {_NUMERIC_CASTS[name]} IS NULL)"
    for name in _NUMERIC_TYPES
)
_TYPED_COLUMNS = ", ".join(
    f"if(reject_reason IS NULL, {_NUMERIC_CASTS.get(name, name)}, NULL) AS {name}"
    for name in HEADER_NAMES
)

VALIDATED_LINES = f"""
WITH split AS ({_SPLIT_LINES}),
texts AS (
    SELECT file_name, line.line_no, line.is_header, header.fields AS names, line.fields, {_RAW_COLUMNS}
    FROM split line JOIN (FROM split WHERE is_header) header USING (file_name)),
checked AS (
    SELECT *, CASE
        WHEN list_sort([n FOR n IN names IF n IN {_EXPECTED_HEADERS}])
             IS DISTINCT FROM list_sort({_EXPECTED_HEADERS}) THEN 'header'
        WHEN len(fields) IS DISTINCT FROM len(names) THEN 'layout'
        WHEN NOT is_header AND ({_BAD_NUMBER}) THEN 'number' END AS reject_reason
    FROM texts)
SELECT file_name, line_no, is_header, reject_reason, {_TYPED_COLUMNS} FROM checked"""

VALID_RECORDS = f"""
SELECT file_name, {SALE_COLUMNS_SQL} FROM ({VALIDATED_LINES}) WHERE NOT is_header AND reject_reason IS NULL"""

VALID_FILE_RECORDS = f"""
SELECT {SALE_COLUMNS_SQL} FROM ({VALIDATED_LINES})
QUALIFY count(reject_reason) OVER (PARTITION BY file_name) = 0 AND NOT is_header"""

SOURCE_PREP_LOAD = (
    f"SELECT {SALE_COLUMNS_SQL} FROM car_sales_source UNION ALL ({VALID_FILE_RECORDS})"
)

CSV_FAILED_FILES = f"""
SELECT file_name, count(*) AS bad_lines, min(line_no) AS first_bad_line_no,
       arg_min(reject_reason, line_no) AS first_reject_reason
FROM ({VALIDATED_LINES}) WHERE reject_reason IS NOT NULL GROUP BY ALL"""

CSV_QUARANTINE_LOAD = (
    f"SELECT * EXCLUDE is_header FROM ({VALIDATED_LINES}) WHERE NOT is_header"
)

SOURCE_LOAD_ONCE = f"""
SELECT {SALE_COLUMNS_SQL}, min(file_name) AS file_name
FROM ({VALID_RECORDS}) delivered ANTI JOIN car_sales_source known ON {same("delivered", "known")}
GROUP BY ALL"""

CSV_DELIVERY_AUDIT = f"""
WITH contents AS (
    SELECT file_name, list(line_text ORDER BY line_no) AS texts,
           any_value(fields) FILTER (is_header) AS names
    FROM ({_SPLIT_LINES}) GROUP BY ALL),
files AS (
    SELECT file_name, coalesce(texts, []) AS texts, coalesce(names, []) AS names
    FROM (SELECT DISTINCT file_name FROM car_sales_csv) LEFT JOIN contents USING (file_name))
SELECT file_name, greatest(len(texts) - 1, 0) AS data_lines,
       len([n FOR n IN {_EXPECTED_HEADERS} IF NOT list_contains(names, n)])::INT AS missing_columns,
       len([n FOR n IN names IF n NOT IN {_EXPECTED_HEADERS}])::INT AS extra_columns,
       names = {_EXPECTED_HEADERS} AS is_standard,
       nullif(min(file_name) OVER (PARTITION BY texts), file_name) AS copy_of
FROM files"""
