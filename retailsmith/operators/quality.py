"""Named row expectations: drop or warn, and count what they catch.

An expectation is a boolean predicate over a dataset's output rows.  A
predicate that is false *or NULL* is a violation.  ``drop`` rules remove the
row; ``warn`` rules keep it.  Counters are attached to the running plan with
``DataFrame.observe``, so the counts come back with the write at no extra scan.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Expectation:
    dataset: str
    rule: str
    action: str  # "drop" or "warn"
    predicate: str  # Spark SQL boolean expression over the dataset's columns

    def holds(self) -> Column:
        """True only when the predicate is true (NULL counts as a violation)."""
        return F.coalesce(F.expr(self.predicate), F.lit(False))


def apply_drops(df: DataFrame, rules: Sequence[Expectation]) -> DataFrame:
    """Remove the rows that violate any ``drop`` rule."""
    for rule in rules:
        if rule.action == "drop":
            df = df.filter(rule.holds())
    return df


def violation_metrics(rules: Sequence[Expectation]) -> list[Column]:
    """Aggregate columns counting rows checked and each rule's violations."""
    return [F.count(F.lit(1)).alias("rows_checked")] + [F.count_if(~r.holds()).alias(r.rule) for r in rules]


def observe_violations(df: DataFrame, rules: Sequence[Expectation], name: str) -> tuple[DataFrame, Observation]:
    """Attach rule counters to a batch ``df``; read them from the Observation after an action.

    On a stream use ``df.observe(name, *violation_metrics(rules))``: the
    counts then appear in each micro-batch's progress report.
    """
    obs = Observation(name)
    return df.observe(obs, *violation_metrics(rules)), obs
