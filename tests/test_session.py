import time

from pyspark.sql import functions as F

from rollbook.session import materialise


def test_written_rows_leave_no_shuffle_files(spark):
    disk = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()

    def files():
        found = disk.getAllFiles()
        return {found.apply(i).getName() for i in range(found.size())}

    before = files()
    rows = spark.range(1000).groupBy((F.col("id") % 10).alias("key")).count()
    assert materialise(spark, rows, "counts").count() == 10
    rows = materialise(spark, rows.repartition(3), "counts")
    for _ in range(50):
        left = {name for name in files() - before if name.startswith("shuffle_") and name.endswith(".data")}
        if len(left) <= 1:  # that of the count above
            break
        time.sleep(0.2)
    assert len(left) <= 1
