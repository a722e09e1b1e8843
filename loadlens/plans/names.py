"""Sequence name parsing and chart labels."""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, regexp_extract, when

from loadlens.domain import AUTOSCALED

FIXED_PREFIX = "fixed_"

# Default offset of a label from its data point, in typographic points.
DEFAULT_LABEL_DX = 8
DEFAULT_LABEL_DY = -20


@dataclass(frozen=True)
class NamingConvention:
    """A team's naming convention for fixed-fleet sequences and the autoscaled sequence."""

    fixed_prefix: str = FIXED_PREFIX
    autoscaled: str = AUTOSCALED

    def standard_sequences(self) -> list[str]:
        """Return the standard sequence names: one to ten fixed servers, plus autoscaling."""
        fleets = ["1server", *(f"{count}servers" for count in range(2, 11))]
        return [*(self.fixed_prefix + fleet for fleet in fleets), self.autoscaled]


def describe_sequences(
    df: DataFrame, labels: DataFrame, naming: NamingConvention
) -> DataFrame:
    """Add ``family``, ``n_servers``, ``label``, ``dx`` and ``dy`` for the ``sequence`` column.

    Only the ``fixed`` family has a server count; it is 0 if the name doesn't contain one.
    """
    name = col("sequence")
    is_fixed = name.startswith(naming.fixed_prefix)
    is_autoscaled = name == naming.autoscaled
    family = when(is_fixed, "fixed").when(is_autoscaled, AUTOSCALED).otherwise("other")
    server_count = regexp_extract(
        name, rf"{re.escape(naming.fixed_prefix)}(\d+)", 1
    ).try_cast("int")
    return df.join(labels, "sequence", "left").select(
        *df.columns,
        family.alias("family"),
        when(is_fixed, coalesce(server_count, lit(0))).alias("n_servers"),
        coalesce("label", name).alias("label"),
        coalesce("dx", lit(DEFAULT_LABEL_DX)).alias("dx"),
        coalesce("dy", lit(DEFAULT_LABEL_DY)).alias("dy"),
    )
