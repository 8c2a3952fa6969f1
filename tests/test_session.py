from topicforge.session import shared_dir, work_path


def test_work_folder_follows_the_session_checkpoint_setting(spark):
    configured = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    assert configured
    assert shared_dir(spark) == configured.rstrip("/")
    assert work_path(spark, "models", "x") == f"{configured.rstrip('/')}/topicforge/models/x"
