"""Chains of repair steps, each working on the result of the one before.

A step finds outlying or missing values of a column and replaces or deletes
them.  Its statistics come from the rows and values that the step before left,
are computed once and enter the plan as literals, so the chain stays one linear
pass over the table.  What each step changes is counted during that same pass
(``DataFrame.observe``), not by extra jobs.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from quarry.functions.text import is_missing_number, is_missing_text
from quarry.operators.quantiles import quantile_values


@dataclass(frozen=True)
class RepairStep:
    """``action`` is 'mean', 'median' or 'delete'; text can only be deleted.

    With ``outliers`` the step looks for values farther than so many
    interquartile ranges from the middle half, else for missing ones.  With
    ``within``, a condition such as a range or list of ids, other rows stay as
    they are.
    """
    name: str
    column: str
    action: str
    outliers: float | None = None
    within: Column | None = None


class Repaired:
    """``rows``, and the report on the steps once ``rows`` have been written or collected.

    The first job on ``rows`` counts.  It should take them as they are: a global
    sort, for instance, reads its input twice and would count each change twice.
    """

    def __init__(self, steps: Sequence[RepairStep], rows: DataFrame, counts: Sequence[Observation]):
        self.steps, self.rows, self._counts = steps, rows, counts

    def report(self) -> DataFrame:
        """Per step ``step``, ``name``, ``action`` and ``n_rows`` replaced or deleted."""
        rows = [(i, s.name, s.action, int(c.get["n"] or 0)) for i, (s, c) in enumerate(zip(self.steps, self._counts), 1)]
        return self.rows.sparkSession.createDataFrame(rows, "step int, name string, action string, n_rows bigint")


def _change(rows: DataFrame, step: RepairStep) -> tuple[Column, float | None]:
    """Which rows the step changes, and the value that replaces theirs."""
    is_text = dict(rows.dtypes)[step.column] == "string"
    if step.action not in ("mean", "median", "delete") or is_text and (step.action != "delete" or step.outliers is not None):
        raise ValueError(f"{step.name}: {step.action!r} is no action for {step.column}")
    value = F.col(step.column)
    found, median = is_missing_text(value) if is_text else is_missing_number(value), None
    if step.outliers is not None:
        quartiles = quantile_values(rows, step.column, [0.25, 0.5, 0.75])
        low, median, high = quartiles or (0.0, None, 0.0)
        reach = step.outliers * (high - low)
        found = ~is_missing_number(value) & ((value < low - reach) | (value > high + reach)) if quartiles else F.lit(False)
    elif step.action == "median":
        median = (quantile_values(rows, step.column, [0.5]) or [None])[0]
    found = F.coalesce(found & (F.lit(True) if step.within is None else step.within), F.lit(False))
    if step.action == "mean":
        return found, rows.agg(F.avg(F.when(~is_missing_number(value), value))).first()[0]
    return found, median


def repair_chain(rows: DataFrame, steps: Sequence[RepairStep]) -> Repaired:
    """Apply ``steps`` in order.

    Column ``<column>_repair`` of each column with a replacing step names the step
    that replaced a row's value last, else null.  Means and medians cover all values
    present before the step, outlying ones included; without any value nothing is
    replaced.
    """
    marks = dict.fromkeys(f"{s.column}_repair" for s in steps if s.action != "delete")
    rows = rows.withColumns({mark: F.lit(None).cast("string") for mark in marks})
    counted, counts = rows, []
    for step in steps:
        found, value = _change(rows, step)
        if step.action != "delete" and value is None:
            found = F.lit(False)
        counts.append(Observation())

        def apply(table: DataFrame) -> DataFrame:
            if step.action == "delete":
                return table.where(~found)
            # both columns change at once: the condition reads the old value
            return table.withColumns({step.column: F.when(found, F.lit(value)).otherwise(F.col(step.column)),
                                      f"{step.column}_repair": F.when(found, step.name).otherwise(F.col(f"{step.column}_repair"))})

        # later statistics are read from the same steps without counters
        counted = apply(counted.observe(counts[-1], F.count_if(found).alias("n")))
        rows = apply(rows)
    return Repaired(steps, counted, counts)
