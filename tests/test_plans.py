"""Plan shape of the main jobs: pruned scans, pushed filters, few exchanges."""

import contextlib
import io
import os
import re

import pytest

from cohort_stats.jobs import facts, people, reports


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


@pytest.fixture()
def no_broadcast(spark):
    """Plan as for large tables: no side is small enough to broadcast."""
    old = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", old)


@pytest.fixture(scope="module")
def folder(data_root):
    path = os.path.join(data_root, "sf0.01")
    if not os.path.isdir(path):
        pytest.skip("sf0.01 tables are missing")
    return path


def scans(text: str) -> list[str]:
    return re.findall(r"Location: InMemoryFileIndex \[[^\]]*/(\w+)\.parquet\]", text)


def test_report_scans_each_input_once_with_pruned_columns(spark, folder, no_broadcast):
    text = plan_text(reports.age_band_report(spark, folder, 2017))
    assert sorted(scans(text)) == ["citizens", "salary", "trips"]
    assert "ReadSchema: struct<passport_number:int,amount:int>" in text
    assert "ReadSchema: struct<passport:bigint,birth_date:string>" in text
    assert "PythonUDF" not in text and "ArrowEvalPython" not in text
    # People flags and fact totals are each hashed on the passport once; the
    # join between them adds no exchange, and the last one is the tiny global total.
    hashed = re.findall(r"Arguments: hashpartitioning\((\w+)#\d+L?, \d+\)", text)
    assert hashed == ["passport", "passport"]
    assert text.count("SinglePartition") == 1
    assert "SortMergeJoin" in text and "BroadcastNestedLoopJoin" not in text


def test_report_parses_birth_dates_once_per_row(spark, folder):
    text = plan_text(reports.age_band_report(spark, folder, 2017))
    assert text.count("RLIKE(birth_date") == 1


def test_id_range_is_pushed_into_the_scan(spark, folder):
    text = plan_text(facts.fact_id_range(spark, folder, 500))
    assert re.search(r"PushedFilters: \[.*GreaterThan\(id,500\)", text)


def test_unmatched_facts_are_filtered_without_shuffling_facts(spark, folder):
    text = plan_text(facts.facts_without_person(spark, folder))
    # The unmatched passports are a small written table: broadcast, no fact shuffle.
    assert "BroadcastHashJoin" in text and "LeftSemi" in text
    assert not re.search(r"hashpartitioning\(cast\(passport_number", text)


def test_people_without_facts_reduces_facts_first(spark, folder, no_broadcast):
    text = plan_text(people.people_without_facts(spark, folder))
    assert "LeftAnti" in text
    assert text.count("ReadSchema: struct<passport_number:int>") == 2


def test_change_merge_filters_facts_without_shuffling_them(spark, folder):
    text = plan_text(reports.age_band_report_after_changes(spark, folder, 2017))
    assert re.search(r"BroadcastHashJoin LeftAnti", text)
    assert not re.search(r"hashpartitioning\(metric#\d+, id#\d+L?", text)
    assert not re.search(r"hashpartitioning\(id#\d+L?", text)
