import pyarrow.parquet as pq
import pytest

from tests.llm.support import EDGE_CASE_ROWS, documents


@pytest.fixture(scope="session")
def sample_rows(data_root) -> list[tuple]:
    table = pq.read_table(
        data_root / "sf0.001" / "documents.parquet",
        columns=["doc_id", "text", "source"],
    )
    return [tuple(row.values()) for row in table.to_pylist()]


@pytest.fixture(params=["odd", "empty"])
def rows(request, sample_rows) -> list[tuple]:
    """Return either the sample documents plus the edge cases, or an empty list."""
    return sample_rows + EDGE_CASE_ROWS if request.param == "odd" else []


@pytest.fixture
def folder_of(spark, tmp_path):
    """Writes rows as the ``documents.parquet`` of a new folder."""

    def write_documents(rows, partitions: int = 3) -> str:
        documents(spark, rows, partitions).write.parquet(
            str(tmp_path / "documents.parquet")
        )
        return str(tmp_path)

    return write_documents
