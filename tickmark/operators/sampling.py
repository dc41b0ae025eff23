"""Shared attribute sampling helpers: default sample sizes and a seeded random sort key."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tickmark.functions.text import as_column, case_when

# Maps minimum population size to default sample size; smaller populations are tested in full. These
# are working defaults, not an auditing standard: an engagement should document its own size.
SAMPLE_SIZES = {100: 40, 25: 25}


def default_sample_size(population: int) -> int:
    """Return the default sample size for a population."""
    return next(
        (size for threshold, size in SAMPLE_SIZES.items() if population >= threshold),
        population,
    )


def default_sample_size_column(population: Column) -> Column:
    """Return the default sample size for a column of population sizes."""
    tiers = (
        (population >= threshold, size) for threshold, size in SAMPLE_SIZES.items()
    )
    return case_when(tiers, population)


def sampling_sort_key(identifier: Column | str, seed: int) -> Column:
    """Return a deterministic pseudo-random sort key: the SHA-256 of `<seed>:<identifier>`.

    The sample is reproducible with any tool and does not depend on row order or partitioning.
    """
    return F.sha2(
        F.concat_ws(":", F.lit(str(seed)), as_column(identifier).cast("string")), 256
    )
