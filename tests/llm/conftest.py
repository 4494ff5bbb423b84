from __future__ import annotations

import pyarrow.parquet as pq
import pytest

from spanloom.sources.dataset import table_path


@pytest.fixture(scope="session")
def corpus(data_dir: str) -> dict[int, dict]:
    """Documents from the realistic dataset, keyed by ``doc_id`` and merged with their labels where present."""
    labels = {
        row["doc_id"]: row
        for row in pq.read_table(table_path(data_dir, "labels")).to_pylist()
    }
    documents = pq.read_table(table_path(data_dir, "documents")).to_pylist()
    return {row["doc_id"]: row | labels.get(row["doc_id"], {}) for row in documents}
