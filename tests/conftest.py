from __future__ import annotations

import os
from pathlib import Path
from uuid import uuid4

import pytest

from forecourt.session import build_session
from forecourt.warehouse import Warehouse
from tests.awkward import write_edge_case_dataset
from tests.support import NO_BROADCAST_CONF, HEADER, MONDAY, settings, write_dataset


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "4g",
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def datasets() -> Path:
    """Return the directory containing the sample dataset at several scale factors."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def awkward(tmp_path_factory) -> str:
    return write_edge_case_dataset(tmp_path_factory.mktemp("data") / "awk ward+%20[1]")


@pytest.fixture(scope="session")
def empty(tmp_path_factory) -> str:
    return write_dataset(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="session")
def blank(tmp_path_factory) -> str:
    """Write a dataset in which every nullable column is null and return its path."""
    return write_dataset(
        tmp_path_factory.mktemp("blank"),
        car_sales_csv=[("", -(2**63), HEADER), ("", 2**63 - 1, "," * 10)],
        car_sales_source=[{}, {}],
        load_watermark=[{}],
        car_sales_bronze=[{"date_id": "", "loaded_at": MONDAY}] * 2,
        stored_dim_branch=[(-1, None, None)],
        stored_dim_date=[(0, "")],
        stored_fact=[{}, {}],
    )


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(
        spark, str(tmp_path / "warehouse"), prefix=f"test_{uuid4().hex[:8]}_"
    )


@pytest.fixture
def nothing_is_small(spark):
    with settings(spark, NO_BROADCAST_CONF):
        yield
