"""Declared schemas of the tables the library reads and writes.

Readers apply these instead of inferring a schema, so a job never pays for
an inference pass and a column that changes type fails loudly at bind time.
"""

from pyspark.sql import types as T

# People as the main job reads them: one row per recorded birth date.
PEOPLE = T.StructType(
    [
        T.StructField("passport", T.LongType()),
        T.StructField("birth_date", T.StringType()),
    ]
)

# People as a CSV export delivers them: every column is text.
PEOPLE_TEXT = T.StructType(
    [
        T.StructField("passport", T.StringType()),
        T.StructField("birth_date", T.StringType()),
    ]
)

# One monthly measurement of one person; ``amount`` is a salary or a trip count.
FACT_FIELDS = [
    T.StructField("id", T.LongType()),
    T.StructField("passport_number", T.IntegerType()),
    T.StructField("month", T.IntegerType()),
    T.StructField("amount", T.IntegerType()),
]
FACTS = T.StructType(FACT_FIELDS)
FACT_COLUMNS = [f.name for f in FACT_FIELDS]

# Fact rows of several collections in one frame, tagged by collection name.
METRIC_FACTS = T.StructType([T.StructField("metric", T.StringType())] + FACT_FIELDS)

# Change log of the fact collections: full new records with a source sequence.
FACT_CHANGES = T.StructType(
    [T.StructField("metric", T.StringType())]
    + FACT_FIELDS
    + [
        T.StructField("seq", T.LongType()),
        T.StructField("changed_at", T.TimestampType()),
    ]
)

# Key-value stores: text values, or whole fact records keyed by their id as text.
TEXT_PAIRS = T.StructType(
    [T.StructField("key", T.StringType()), T.StructField("value", T.StringType())]
)
RECORD_PAIRS = T.StructType(
    [T.StructField("key", T.StringType()), T.StructField("value", FACTS)]
)

KEY_LOOKUPS = T.StructType(
    [T.StructField("probe_id", T.LongType()), T.StructField("key", T.StringType())]
)

AGE_BANDS = T.StructType(
    [
        T.StructField("preset", T.StringType()),
        T.StructField("band_order", T.IntegerType()),
        T.StructField("band", T.StringType()),
        T.StructField("min_age", T.IntegerType()),
        T.StructField("max_age", T.IntegerType()),
    ]
)

# The report: one row per metric and band.
REPORT = T.StructType(
    [
        T.StructField("metric", T.StringType()),
        T.StructField("band_order", T.IntegerType()),
        T.StructField("band", T.StringType()),
        T.StructField("avg_value", T.DoubleType()),
    ]
)
