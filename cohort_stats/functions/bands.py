"""Age bands: presets and their predicates.

A band keeps ages between ``min_age`` and ``max_age`` inclusive; a missing
bound is open. Bands may leave gaps and may overlap: a person whose ages
fall in several bands counts in each of them.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class AgeBand:
    order: int
    label: str
    min_age: int | None = None
    max_age: int | None = None

    def contains(self, age: Column) -> Column:
        """Whether an age lies in the band; false for a null age."""
        cond = age.isNotNull()
        if self.min_age is not None:
            cond = cond & (age >= F.lit(self.min_age))
        if self.max_age is not None:
            cond = cond & (age <= F.lit(self.max_age))
        return cond


# The default bands: ages 20 and 51 belong to no band.
COMPAT = (
    AgeBand(1, "under_twenty", None, 19),
    AgeBand(2, "twenty_2_fifty", 21, 50),
    AgeBand(3, "over_fifty", 52, None),
)

# Contiguous bands: under 20, 20 to 50, 51 and over.
CONTIGUOUS = (
    AgeBand(1, "under_twenty", None, 19),
    AgeBand(2, "twenty_2_fifty", 20, 50),
    AgeBand(3, "over_fifty", 51, None),
)

PRESETS = {"compat": COMPAT, "contiguous": CONTIGUOUS}

# A preset is configuration, not data: refuse tables that hold more bands than this.
MAX_BANDS = 64


def bands_from_table(age_bands: DataFrame, preset: str) -> tuple[AgeBand, ...]:
    """Read one preset's bands from a stored band table.

    The table holds a handful of preset rows that do not grow with the data;
    the size check keeps it that way before the rows reach the driver.
    """
    rows = (
        age_bands.where(F.col("preset") == F.lit(preset))
        .select("band_order", "band", "min_age", "max_age")
        .dropDuplicates(["band_order"])
        .limit(MAX_BANDS + 1)
        .collect()
    )
    if not rows:
        raise ValueError(f"no age bands stored for preset {preset!r}")
    if len(rows) > MAX_BANDS:
        raise ValueError(f"preset {preset!r} has more than {MAX_BANDS} bands")
    return tuple(
        sorted(
            (AgeBand(r.band_order, r.band, r.min_age, r.max_age) for r in rows),
            key=lambda b: b.order,
        )
    )


def resolve_bands(bands: str | tuple[AgeBand, ...] | list[AgeBand]) -> tuple[AgeBand, ...]:
    if isinstance(bands, str):
        try:
            return PRESETS[bands]
        except KeyError:
            raise ValueError(f"unknown band preset {bands!r}; use one of {sorted(PRESETS)}")
    bands = tuple(bands)
    if not bands:
        raise ValueError("at least one age band is required")
    if len({b.order for b in bands}) != len(bands):
        raise ValueError("band orders must be unique")
    return bands
