import glob
import time

from parley import session


def test_stored_tables_leave_no_shuffle_files(spark):
    disk = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()

    def shuffle_files() -> set[str]:
        return {f for folder in disk.localDirsString() for f in glob.glob(f"{folder}/*/shuffle_*.data")}

    before = shuffle_files()
    rows = session.store(spark.range(1000).repartition(3, "id"))
    for _ in range(50):
        if not shuffle_files() - before:
            break
        time.sleep(0.1)
    assert not shuffle_files() - before
    assert rows.count() == 1000
