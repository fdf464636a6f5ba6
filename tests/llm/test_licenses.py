from __future__ import annotations

import duckdb
import pyarrow.parquet as pq
import pytest

from forecourt.llm.license_templates import (
    NAME_TEMPLATES,
    NOTICE_TEMPLATES,
    LicenseTemplate,
)
from forecourt.llm.licenses import scan_licenses
from forecourt.llm.queries import license_scan
from forecourt.llm.queries_sql import LICENSE_NAME_PLACES
from tests.llm.support import (
    collect_by_doc_id,
    documents,
    make_edge_case_rows,
    generate_text,
)
from tests.support import assert_same_table, get_physical_plan

LICENSE_MENTIONS = [
    "MIT License",
    "the GNU\nGeneral-Public_LICENSE; Apache license, cc by CC BY cc",
    "mit licenses, émit license, mit license, apache 2 license, general public license",
    "by cc license mit license gnu general public",
    f"{generate_text(1, 30_000)} apache license",
    "cc by " * 10_000,
]


def labels(spark, texts: list[str], **options) -> list[set[str]]:
    results = collect_by_doc_id(
        scan_licenses(documents(spark, enumerate(texts)), **options)
    )
    return [
        {match.label for match in results[doc_id].matches}
        for doc_id in range(len(texts))
    ]


@pytest.mark.parametrize(
    "rows",
    ["sample", [], [*enumerate(LICENSE_MENTIONS), *make_edge_case_rows()]],
    ids=len,
)
def test_license_names_match_on_consecutive_words(spark, datasets, tmp_path, rows):
    folder = datasets / "sf0.01" if rows == "sample" else tmp_path
    if rows != "sample":
        pq.write_table(documents(spark, rows).toArrow(), folder / "documents.parquet")
    with duckdb.connect() as connection:
        connection.register("documents", pq.read_table(folder / "documents.parquet"))
        expected = connection.sql(LICENSE_NAME_PLACES).to_arrow_table()
    actual = license_scan(spark, str(folder)).toArrow()
    assert_same_table(actual.select(expected.column_names), expected)
    for row in actual.to_pylist():
        assert set(row["base_labels"].split(",")) - {""} <= set(
            row["labels"].split(",")
        )
        assert 0.6 <= row["score"] <= 1 if row["labels"] else row["score"] == 0


def test_every_template_matches_its_own_text(spark):
    templates = NAME_TEMPLATES + NOTICE_TEMPLATES
    results = labels(
        spark,
        [
            f"{generate_text(n, n)} {template.text}"
            for n, template in enumerate(templates)
        ],
    )
    assert all(
        template.label in doc_labels
        for template, doc_labels in zip(templates, results, strict=True)
    )


def test_notice_matching_allows_rewording_except_in_key_phrases(spark):
    mit_prefix = "Permission is hereby granted, free of charge, to any"
    mit_suffix = (
        "obtaining one copy of this fine software and associated documentation files"
    )
    gpl_notice = (
        "it under the terms of the GNU General Public License as published by the Free Software "
        "Foundation, either version 3 of the License"
    )
    texts = [
        f"{mit_prefix} human being {mit_suffix}",
        f"{mit_prefix} person {mit_suffix}".replace("free", "not free"),
        mit_prefix,
    ]
    assert labels(spark, [*texts, gpl_notice]) == [
        {"mit"},
        set(),
        set(),
        {"gpl", "gpl-3.0"},
    ]


def test_rare_words_score_higher_and_only_at_expected_position(spark):
    custom_templates = [LicenseTemplate("own", "[granted] rare common", slack=0)]
    texts = ["granted rare x", "granted x common", "granted x x rare", *["common"] * 60]
    assert labels(spark, texts, templates=custom_templates, min_score=0.8)[:3] == [
        {"own"},
        set(),
        set(),
    ]
    with pytest.raises(ValueError, match="key phrase"):
        labels(spark, texts, templates=[LicenseTemplate("own", "no brackets")])


def test_scan_tokenizes_once_without_python_udfs_or_shuffles(spark, datasets):
    plan = get_physical_plan(license_scan(spark, str(datasets / "sf0.001")))
    assert not [
        node for node in ("Python", "Arrow", "Pandas", "Exchange") if node in plan
    ]
    assert plan.count("regexp_extract_all") == 1
