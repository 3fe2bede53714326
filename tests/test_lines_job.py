"""The console-lines job: six lines written as text, values reading back exactly."""

import glob
import os

import pytest

from cohort_stats.jobs import reports
from cohort_stats.session import fresh_path
from helpers import close


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_lines_job_writes_six_ordered_lines(spark, data_root, dataset):
    folder = os.path.join(data_root, dataset)
    out = fresh_path(spark, "test-report-lines")
    lines = reports.age_band_report_lines(spark, folder, 2017, output_path=out)
    rows = sorted(lines.collect(), key=lambda r: r.line_no)
    report = {
        (r.metric, r.band): r.avg_value
        for r in reports.age_band_report(spark, folder, 2017).collect()
    }
    assert [r.line_no for r in rows] == [1, 2, 3, 4, 5, 6]
    assert [r.metric for r in rows] == ["salary"] * 3 + ["trips"] * 3
    for r in rows:
        label, value = r.line.split(",")
        assert label == r.band
        assert close(float(value), report[(r.metric, r.band)])
    files = sorted(glob.glob(out.removeprefix("file:") + "/text/part-*"))
    text = "".join(open(p).read() for p in files).splitlines()
    assert text == [r.line for r in rows]
