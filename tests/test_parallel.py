"""How work is dealt to tasks."""

from flowlake.operators.parallel import pack


def test_a_great_many_tiny_tasks_are_packed(spark):
    few = 4 * spark.sparkContext.defaultParallelism
    packed = pack(spark.range(0, 1_000, numPartitions=10 * few))
    assert packed.rdd.getNumPartitions() == few and packed.count() == 1_000
    assert pack(spark.range(0, 10, numPartitions=3)).rdd.getNumPartitions() == 3
