"""Stretches of days with a steady rejection rate.

Lines are first counted per terminal and day. The best cut of a terminal's days is found
exactly, by dynamic programming over its days: a terminal with a third of all lines still
has one row per day.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paysift.functions.verdicts import is_accepted, is_rejected

PENALTY = 10.0


def best_cuts(n: np.ndarray, rejected: np.ndarray, penalty: float) -> list[int]:
    """First positions of the stretches with the least summed cost plus ``penalty`` each.

    A stretch costs the negative log-likelihood of its rejections at its own mean rate.
    """
    lines, refused = (np.append(0.0, np.cumsum(x)) for x in (n, rejected))
    least, begin = np.zeros(len(lines)), np.zeros(len(lines), int)
    for end in range(1, len(lines)):
        total, r = lines[end] - lines[:end], refused[end] - refused[:end]
        with np.errstate(divide="ignore", invalid="ignore"):
            parts = [np.where(x > 0, x * np.log(x / total), 0.0) for x in (r, total - r)]
        cost = least[:end] - parts[0] - parts[1] + penalty
        begin[end] = cost.argmin()
        least[end] = cost[begin[end]]
    cuts, at = [], len(n)
    while at > 0:
        at = begin[at]
        cuts.append(int(at))
    return cuts[::-1]


def rejection_rate_shifts(enriched: DataFrame, penalty: float = PENALTY) -> DataFrame:
    """Per terminal, stretches of its days with lines: their first and last day, counts and rate."""
    judged = enriched.where((is_accepted() | is_rejected()) & F.col("day").isNotNull() & F.col("ID").isNotNull())
    days = judged.groupBy("ID", "day").agg(F.count(F.lit(1)).alias("n"), F.count_if(is_rejected()).alias("n_rejected"))

    def cut(days: pd.DataFrame) -> pd.DataFrame:
        days = days.sort_values("day", ignore_index=True)
        cuts = best_cuts(days["n"].to_numpy(), days["n_rejected"].to_numpy(), penalty)
        stretch = np.searchsorted(cuts, np.arange(len(days)), "right")
        found = days.groupby(stretch).agg(ID=("ID", "first"), first_day=("day", "first"), last_day=("day", "last"), n_lines=("n", "sum"), n_rejected=("n_rejected", "sum"))
        return found.assign(rate=found["n_rejected"] / found["n_lines"])

    schema = "ID string, first_day date, last_day date, n_lines bigint, n_rejected bigint, rate double"
    return days.groupBy("ID").applyInPandas(cut, schema)
