"""Published tables keep earlier versions readable and survive failed runs."""

import pytest
from pyspark.sql import functions as F

from rfmlens.plans.storage import VersionedTable, publish


def test_results_still_read_after_a_rerun_and_a_failed_run(spark, tmp_path):
    path = str(tmp_path / "table")
    first = publish(spark.range(3), path)
    second = publish(spark.range(5), path)
    with pytest.raises(Exception, match="broken"):
        publish(spark.range(2).select(F.raise_error(F.lit("broken")).cast("long").alias("id")), path)
    assert (first.count(), second.count()) == (3, 5)
    assert VersionedTable(spark, path).read().count() == 5


def test_partition_labels_stay_text_and_empty_tables_read(spark, tmp_path):
    rows = spark.createDataFrame([("001", 1), ("004", 2)], "label string, n int")
    published = publish(rows, str(tmp_path / "labels"), partition_by=["label"])
    assert sorted(map(tuple, published.collect())) == [("001", 1), ("004", 2)]
    assert publish(rows.limit(0), str(tmp_path / "none"), partition_by=["label"]).collect() == []
