"""Writers for people files and report text.

Every writer creates its target folder and refuses one that already
exists, so a write never removes what a path held before.
"""

from __future__ import annotations

from pyspark.sql import DataFrame


def write_people_json(people: DataFrame, path: str) -> None:
    """People as JSON lines, one object per row; null fields are left out."""
    people.write.mode("errorifexists").json(path)


def write_people_csv(people: DataFrame, path: str) -> None:
    """People as CSV files with a header line.

    Text is written exactly: white space is kept, empty text is quoted so it
    reads back as empty text, and null is an unquoted empty field.
    """
    (
        people.write.mode("errorifexists")
        .option("header", True)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("quoteAll", False)
        .option("escape", '"')
        .option("emptyValue", '""')
        .csv(path)
    )


def write_lines(lines: DataFrame, path: str, column: str = "line") -> None:
    """One text line per row, no header.

    A frame sorted with ``orderBy`` is range-partitioned, and its part files
    are numbered in partition order, so reading the files in name order
    gives the lines in the frame's order without funnelling them through
    one task.
    """
    lines.select(column).write.mode("errorifexists").text(path)
