"""Stored tables do not fall apart into small files."""

from pathlib import Path

from pyspark.sql import functions as F

from vulnscope.sources.store import HistoryStore


def test_each_run_of_a_small_table_is_one_file(spark, tmp_path):
    rows = spark.range(4000).select(F.col("id"), (F.col("id") % 3).alias("run_id")).repartition(8)
    HistoryStore(spark, str(tmp_path))._write("products_snapshot", rows, "load")
    files = list(Path(tmp_path).glob("products_snapshot/load_id=load/run_id=*/*.parquet"))
    assert len(files) == 3
    assert spark.read.parquet(str(tmp_path / "products_snapshot")).count() == 4000
