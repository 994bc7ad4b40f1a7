"""Jobs write under the session's shared checkpoint folder and never replace it."""

from tidewater.session import SESSION_SETTINGS, configure, shared_dir, work_dir


def test_shared_folder_comes_from_the_session(spark):
    configured = spark.sparkContext.getCheckpointDir()
    assert configured
    assert shared_dir(spark) == configured.rstrip("/")
    a, b = work_dir(spark, "run"), work_dir(spark, "run")
    assert a != b and a.startswith(configured.rstrip("/") + "/run-")
    assert spark.sparkContext.getCheckpointDir() == configured


def test_configure_sets_what_correctness_needs(spark):
    configure(spark)
    for key, value in SESSION_SETTINGS.items():
        assert spark.conf.get(key) == value
