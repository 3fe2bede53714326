"""Other shapes of the report: one map per run, or console-style text lines."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def report_as_map(report: DataFrame) -> DataFrame:
    """One row with ``report MAP<STRING, ARRAY<DOUBLE>>``: metric to band values.

    Each list holds the metric's values ordered by band, youngest first. The
    report is a handful of rows, so the single group is bounded by the
    number of metrics times bands.
    """
    per_metric = report.groupBy("metric").agg(
        F.transform(
            F.array_sort(F.collect_list(F.struct("band_order", "avg_value"))),
            lambda e: e["avg_value"],
        ).alias("values")
    )
    return per_metric.agg(
        F.map_from_entries(F.collect_list(F.struct("metric", "values"))).alias("report")
    )


def report_as_lines(
    report: DataFrame, metric_order: Sequence[str], band_orders: Sequence[int]
) -> DataFrame:
    """``line_no, metric, band, line``: one ``band,value`` line per report row.

    Lines run through the metrics in the given order and, within a metric,
    through the bands in the given order (youngest first); they carry
    neither a header nor the metric name. Values are written as decimal text
    that reads back to the same double. Line numbers are computed from the
    two positions, so numbering needs no sort or single-partition window.
    """
    metric_pos = F.array_position(F.array(*[F.lit(m) for m in metric_order]), F.col("metric"))
    band_pos = F.array_position(F.array(*[F.lit(int(b)) for b in band_orders]), F.col("band_order"))
    line_no = (metric_pos - 1) * F.lit(len(band_orders)) + band_pos
    return report.select(
        line_no.cast("int").alias("line_no"),
        "metric",
        "band",
        F.concat_ws(",", F.col("band"), _decimal_text(F.col("avg_value"))).alias("line"),
    )


def _decimal_text(value):
    """Decimal text for a double that reads back to the same double.

    The shortest round-trip form is used; when that form has an exponent,
    the value is written out as a plain decimal with 17 places instead,
    trailing zeros trimmed.
    """
    shortest = value.cast("string")
    plain = F.regexp_replace(
        F.regexp_replace(value.cast("decimal(38,17)").cast("string"), r"0+$", ""), r"\.$", ".0"
    )
    return F.when(shortest.contains("E"), plain).otherwise(shortest)
