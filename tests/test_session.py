"""Session helpers: shared work folders and spreading small inputs."""

from ordertide.session import checkpoint_root, fresh_dir, spread_small_input


def test_work_folders_live_under_the_checkpoint_root(spark):
    root = checkpoint_root(spark)
    assert root == spark.sparkContext.getCheckpointDir()
    a, b = fresh_dir(spark, "job"), fresh_dir(spark, "job")
    assert a != b and a.startswith(root.rstrip("/") + "/ordertide/job-")


def test_small_inputs_are_spread_and_large_ones_left_alone(spark):
    cores = spark.sparkContext.defaultParallelism
    small = spark.range(10).coalesce(1)
    assert spread_small_input(small).rdd.getNumPartitions() == cores
    wide = spark.range(100).repartition(cores * 2)
    assert spread_small_input(wide) is wide
    assert sorted(r.id for r in spread_small_input(small).collect()) == list(range(10))
