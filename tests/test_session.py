"""Work folders come from the session's checkpoint setting."""

from starmart.session import fresh_location, shared_work_dir, work_dir


def test_work_dir_is_the_configured_checkpoint_folder(spark):
    configured = spark.sparkContext.getConf().get("spark.checkpoint.dir")
    assert shared_work_dir(spark) == configured.rstrip("/")
    assert work_dir(spark) == configured.rstrip("/")


def test_fresh_locations_differ(spark):
    a, b = fresh_location(spark, "x"), fresh_location(spark, "x")
    assert a != b and a.startswith(work_dir(spark))
