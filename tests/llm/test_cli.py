"""Tests that the CLI writes a job's result and never overwrites existing output."""

import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException

from tillhouse.llm.cli import main


def test_job_writes_result_and_refuses_to_overwrite(
    spark, sample_dir, sample_rows, tmp_path
):
    argv = [
        "chat_examples",
        "--data",
        sample_dir,
        "--result",
        str(tmp_path / "examples"),
    ]
    main(argv)
    with pytest.raises(AnalysisException, match="already exists"):
        main(argv)
    written_ids = pq.read_table(tmp_path / "examples")["conv_id"].to_pylist()
    assert sorted(written_ids) == sorted(
        {row["conv_id"] for row in sample_rows("conversations")}
    )
