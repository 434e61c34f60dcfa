"""Where jobs put their outputs and checkpoints."""

from weft.session import run_dir, shared_root, shuffle_partitions


def test_outputs_go_under_the_configured_checkpoint_folder(spark):
    root = shared_root(spark)
    assert root == spark.conf.get("spark.checkpoint.dir")
    assert spark.sparkContext.getCheckpointDir() is not None
    first, second = run_dir(spark, "job"), run_dir(spark, "job")
    assert first != second and first.startswith(root) and second.startswith(root)
    assert shuffle_partitions(spark) == 4
