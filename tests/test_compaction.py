"""Compacted stream tables hold the same rows in few files, whatever streams and readers do meanwhile."""

from pyspark.sql import functions as F

from hearth.streaming.cdc import latest_changes
from hearth.streaming.sources import compact, other_batches, read_batches, write_batch


def ids(df):
    return sorted(r["id"] for r in df.select("id").collect())


def test_many_batches_become_few_files(spark, tmp_path):
    target = str(tmp_path / "t")
    for n in range(30):
        write_batch(spark.range(n * 10, n * 10 + 10, numPartitions=2), target, f"b{n}")
    before = read_batches(spark, target)
    assert len(before.inputFiles()) == 60

    def reduce(rows):  # a stream goes on while the table is compacted
        write_batch(spark.range(300, 310), target, "b30")
        return rows

    assert len(compact(spark, target, reduce)) == 30
    after = read_batches(spark, target)
    assert len(after.inputFiles()) <= 12 and ids(after) == list(range(310))
    assert ids(before) == list(range(300))  # earlier readers still have their files
    assert ids(other_batches(spark, target, "b3")) == [i for i in range(310) if i // 10 != 3]
    compact(spark, target)
    assert compact(spark, target) == []
    write_batch(spark.range(0, 10), target, "b0")  # a replay of what is merged already
    write_batch(spark.range(310, 320), target, "b31")
    assert ids(read_batches(spark, target)) == list(range(320))


def test_a_stop_halfway_changes_nothing(spark, tmp_path):
    target = str(tmp_path / "t")
    write_batch(spark.range(5), target, "a")
    try:
        compact(spark, target, lambda rows: rows.withColumn("id", F.when(F.col("id") < 3, F.col("id")).otherwise(F.raise_error(F.lit("stop")).cast("long"))))
    except Exception as error:
        assert "stop" in str(error)
    assert ids(read_batches(spark, target)) == list(range(5))


def test_history_shrinks_to_the_latest_change(spark, tmp_path):
    target = str(tmp_path / "t")
    for seq in range(4):
        rows = [("accounts", key, seq, "u" if key else "d") for key in range(3)]
        write_batch(spark.createDataFrame(rows, "source_table string, row_key long, seq long, op string"), target, f"b{seq}")
    compact(spark, target, latest_changes)
    assert sorted((r["row_key"], r["seq"]) for r in read_batches(spark, target).collect()) == [(0, 3), (1, 3), (2, 3)]
