"""Session helpers: the shared folder, fresh work folders and checkpoints."""

from tollgate.session import checkpointed, new_work_dir, shared_dir, use_utc


def test_shared_folder_comes_from_the_session(spark):
    folder = shared_dir(spark)
    assert folder and not folder.endswith("/")
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        assert folder == configured.rstrip("/")


def test_work_folders_are_fresh(spark):
    a, b = new_work_dir(spark, "x"), new_work_dir(spark, "x")
    assert a != b and a.startswith(shared_dir(spark))


def test_checkpoint_cuts_lineage(spark):
    df = spark.range(10).selectExpr("id * 2 AS v")
    cp = checkpointed(df)
    assert sorted(r.v for r in cp.collect()) == list(range(0, 20, 2))
    assert "Scan ExistingRDD" in cp._jdf.queryExecution().executedPlan().toString() or "LogicalRDD" in cp._jdf.queryExecution().analyzed().toString()


def test_utc_session(spark):
    use_utc(spark)
    assert spark.conf.get("spark.sql.session.timeZone") == "UTC"
