"""Birth-date parsing against a plain reading of the rules on random text."""

import calendar
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from cohort_stats.functions.dates import LENIENT, STRICT, birth_date_status, birth_year

_FORM = re.compile(r"([0-9]{4})-(0?[1-9]|1[0-2])-(0?[1-9]|[12][0-9]|3[01])")


def expected(text):
    if text is None:
        return None, None, "missing"
    m = _FORM.fullmatch(text)
    if not m:
        return None, None, "unreadable"
    year, month, day = (int(g) for g in m.groups())
    length = 29 if month == 2 and calendar.isleap(year) else calendar.monthrange(2001, month)[1]
    exists = day <= length
    return year, year if exists else None, "valid" if exists else "rolled_over"


pieces = st.sampled_from(
    ["1", "2", "0", "9", "12", "13", "31", "30", "29", "00", "-", "--", " ", "\t", "\n",
     "/", ".", "１", "٣", "1980", "2000", "1900", "0000", "02", "x"]
)
texts = st.one_of(
    st.none(),
    st.lists(pieces, max_size=6).map("".join),
    st.builds(
        lambda y, m, d, lead_m, lead_d: f"{y:04d}-{'0' if lead_m else ''}{m}-{'0' if lead_d else ''}{d}",
        st.integers(0, 9999), st.integers(0, 14), st.integers(0, 33), st.booleans(), st.booleans(),
    ),
)


@settings(max_examples=5, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(texts, min_size=1, max_size=200))
def test_parser_matches_rules(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "birth_date string")
    got = df.select(
        birth_year("birth_date", LENIENT), birth_year("birth_date", STRICT), birth_date_status("birth_date")
    ).collect()
    assert [tuple(r) for r in got] == [expected(v) for v in values]
