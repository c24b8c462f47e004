import pyarrow.parquet as pq
import pytest

from tests.llm.corpora import SCHEMA


@pytest.fixture(scope="session")
def sample_rows(sample_dir) -> list[tuple]:
    table = pq.read_table(f"{sample_dir}/documents.parquet", columns=SCHEMA.names)
    return [tuple(row.values()) for row in table.to_pylist()]
