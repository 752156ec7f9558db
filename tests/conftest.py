import os

import duckdb
import pytest

from talentscan.session import build_session

SCRAPED_TABLES = ("players", "appearances", "player_valuations", "game_events", "competitions", "clubs")


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        raise RuntimeError("set TEST_DATA_DIR to the folder holding sf0.001, sf0.01 and sf0.1")
    return root


def tables_dir(name: str) -> str:
    """A scale folder under TEST_DATA_DIR, or the sibling folder of odd rows."""
    root = data_root()
    path = os.path.join(root, name)
    if not os.path.isdir(path):
        path = os.path.join(os.path.dirname(root.rstrip("/")), name)
    if not os.path.isdir(path):
        pytest.skip(f"no table folder {name}")
    return path


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", app_name="talentscan-tests", shuffle_partitions=4)
    session.sparkContext.setLogLevel("ERROR")
    yield session


_CONNECTIONS: dict[str, duckdb.DuckDBPyConnection] = {}


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with every scraped table of ``folder`` as a view."""
    if folder not in _CONNECTIONS:
        con = duckdb.connect()
        for name in SCRAPED_TABLES:
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
        _CONNECTIONS[folder] = con
    return _CONNECTIONS[folder]
