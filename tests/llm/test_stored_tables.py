"""Writing intermediate tables: what stays on disk afterwards."""

import time

from pyspark.sql import functions as F

from roomcast.llm.tables import FREE_SHUFFLES, stored


def shuffle_files(spark):
    blocks = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllFiles()
    return {name for i in range(blocks.size()) if (name := blocks.apply(i).getName()).startswith("shuffle_")}


def test_no_shuffle_files_stay_after_a_table_is_stored(spark):
    before, setting = shuffle_files(spark), spark.conf.get(FREE_SHUFFLES)
    table = stored(spark.range(10_000).groupBy((F.col("id") % 100).alias("k")).count(), "counts")
    until = time.time() + 20
    while shuffle_files(spark) - before and time.time() < until:
        time.sleep(0.1)
    assert shuffle_files(spark) - before == set()
    assert table.count() == 100
    assert spark.conf.get(FREE_SHUFFLES) == setting
