import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.llm.writing import make_labelled_texts
from tillhouse.llm.training import Sample


@pytest.fixture(scope="session")
def sample_rows(sample_dir):
    """Return a function that reads a sample table's rows without Spark, sorted by id."""

    def read_rows(name: str) -> list[dict]:
        table = pq.read_table(f"{sample_dir}/{name}.parquet")
        return table.sort_by(table.column_names[0]).to_pylist()

    return read_rows


@pytest.fixture(scope="session")
def training_sample() -> Sample:
    texts, labels = zip(
        *sorted(make_labelled_texts(seed=1, count=400), key=lambda pair: pair[1])
    )
    return Sample(pa.array(texts), np.array(labels), np.ones(len(labels)))
