import os

import duckdb
import pytest


@pytest.fixture(scope="session")
def tokenizer_dir():
    return os.environ["TOKENIZER_DIR"]


@pytest.fixture(scope="session")
def duck(data):
    """Return a DuckDB connection with the text tables registered as views."""
    connection = duckdb.connect()
    for name in ("documents", "labels", "benchmark", "pages"):
        connection.read_parquet(f"{data.folder}/{name}.parquet").create_view(name)
    return connection
