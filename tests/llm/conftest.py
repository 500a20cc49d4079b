import os
from pathlib import Path

import pyarrow.parquet as pq
import pytest


@pytest.fixture(scope="session")
def tokenizers() -> Path:
    return Path(os.environ["TOKENIZER_DIR"])


@pytest.fixture(scope="session")
def sample_texts(data) -> list[str]:
    return pq.read_table(data / "sf0.001" / "documents.parquet")["text"].to_pylist()


@pytest.fixture
def small_batches(configure):
    """Shrink Arrow batches so that groups and hash chains span batch boundaries."""
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "37"})
