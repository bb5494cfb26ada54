"""Test that a write overwrites the previous version of a table but never unrelated files."""

import pytest

from tillhouse.sources.folder import TableFolder


@pytest.mark.parametrize("partition_by", [[], ["half"]])
def test_write_overwrites_existing_table(spark, tmp_path, partition_by):
    folder = TableFolder(spark, tmp_path)
    df = spark.range(4).selectExpr("id", "id % 2 AS half")
    folder.write("numbers", df, partition_by)
    assert folder.write("numbers", df.filter("id = 3"), partition_by).collect() == [
        (3, 1)
    ]


@pytest.mark.parametrize("in_the_way", ["dim_store", "dim_store/leases.csv"])
def test_write_does_not_overwrite_unrelated_files(spark, tmp_path, in_the_way):
    existing_file = tmp_path / in_the_way
    existing_file.parent.mkdir(exist_ok=True)
    existing_file.write_text("kept by hand")
    with pytest.raises(FileExistsError, match="not replaced"):
        TableFolder(spark, tmp_path).write("dim_store", spark.range(1))
    assert existing_file.read_text() == "kept by hand"
