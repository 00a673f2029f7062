from pyspark.sql.functions import col

from tillscope.sources.versioned import VersionedTable


def test_large_partitioned_write_avoids_sort(spark, large_input, tmp_path):
    table = VersionedTable(spark, str(tmp_path / "table"), ["month"])
    table.replace(
        spark.range(0, 3000, 1, 2).withColumn("month", (col("id") % 30).cast("int"))
    )
    spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
    write = spark._jsparkSession.sharedState().statusStore().executionsList().last()
    assert (
        "InsertInto" in write.physicalPlanDescription()
        and "Sort" not in write.physicalPlanDescription()
    )
    assert (
        spark.sparkContext._jsc.sc()
        .statusStore()
        .lastStageAttempt(write.stages().head())
        .peakExecutionMemory()
        == 0
    )
    assert sorted(table.read().collect()) == [
        (row_id, row_id % 30) for row_id in range(3000)
    ]
    assert spark.conf.get("spark.sql.maxConcurrentOutputFileWriters") == "0"
