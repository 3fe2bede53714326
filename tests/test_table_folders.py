"""Jobs over tables that are stored as folders of part files, and over empty tables."""

from pathlib import Path

from cohort_stats.jobs import facts, people


def as_folders(spark, data_dir, out):
    for path in Path(data_dir).glob("*.parquet"):
        if path.stem in ("citizens", "salary", "trips", "fact_changes", "age_bands"):
            spark.read.parquet(str(path)).repartition(3).write.parquet(f"{out}/{path.name}")
    return str(out)


def test_no_people(spark, data_root, tmp_path):
    citizens = spark.read.parquet(f"{data_root}/sf0.001/citizens.parquet").limit(0)
    citizens.write.parquet(f"{tmp_path}/citizens.parquet")
    assert people.people_date_validation(spark, str(tmp_path)).count() == 0


def test_default_selections_match_a_part(spark, data_root):
    data = f"{data_root}/sf0.001"
    total = spark.read.parquet(f"{data}/salary.parquet").count()
    assert 0 < facts.fact_id_range(spark, data).count() < total
    assert 0 < facts.fact_param_filter(spark, data).count() < total


def test_latest_changes_take_one_shuffle(spark, data_root):
    from cohort_stats.operators.changes import latest_changes

    changes = spark.read.parquet(f"{data_root}/sf0.001/fact_changes.parquet")
    plan = latest_changes(changes, counted=False)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1
