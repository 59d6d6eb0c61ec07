"""Shared fixtures: a local session, the test data folders and DuckDB views."""

from __future__ import annotations

import os

import duckdb
import pytest

from cartwheel.session import build_session

FEEDS = ["shoppers", "products", "shop_events", "user_searches", "query_vectors"]


def _data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.fail("TEST_DATA_DIR must name the folder holding sf0.001, sf0.01 and sf0.1")
    return root


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[8]",
        app_name="cartwheel-tests",
        shuffle_partitions=8,
        conf={"spark.driver.memory": "8g", "spark.sql.session.timeZone": "America/New_York"},
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("checkpoints")))
    yield session


@pytest.fixture(scope="session")
def data_dir() -> str:
    return f"{_data_root()}/sf0.01"


@pytest.fixture(scope="session")
def small_dir() -> str:
    return f"{_data_root()}/sf0.001"


@pytest.fixture(scope="session")
def odd_dir() -> str:
    path = f"{_data_root()}/odd"
    if not os.path.isdir(path):
        pytest.skip("no odd-rows folder next to the scale folders")
    return path


def duck_for(folder: str):
    con = duckdb.connect()
    for t in FEEDS:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{folder}/{t}.parquet'")
    return con


@pytest.fixture(scope="session")
def duck(data_dir):
    return duck_for(data_dir)


@pytest.fixture()
def out_dir(tmp_path):
    return str(tmp_path)
