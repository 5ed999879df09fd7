"""Quality rules learned as a decision list.

Sequential covering: a rule grows by adding the threshold condition that best
separates low-quality documents from good ones, is pruned on documents that it
has not grown on, and the documents that it covers are set aside before the
next rule grows. The rules come out as an ordered Spark conditional expression.
All counts are aggregated over the whole labelled table; only counts for each
feature and threshold reach the driver.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoreline.llm.common import hashed_fraction, saved

BINS = 32
PRUNING_SHARE = 1 / 3


@dataclass(frozen=True)
class Condition:
    feature: str
    above: bool
    threshold: float

    def column(self) -> Column:
        value = F.col(self.feature)
        return value > self.threshold if self.above else value <= self.threshold

    def __str__(self) -> str:
        return f"{self.feature} {'>' if self.above else '<='} {self.threshold:.6g}"


Rule = tuple[Condition, ...]


def _holds(rule: Rule) -> Column:
    found = F.lit(True)
    for condition in rule:
        found = found & condition.column()
    return found


def decision(rules: list[Rule]) -> Column:
    """Number of the first rule that a row meets, null if it meets none."""
    chain = F.lit(None).cast("int")
    for i, rule in reversed(list(enumerate(rules))):
        chain = F.when(_holds(rule), F.lit(i)).otherwise(chain)
    return chain


def _gain(bad: float, good: float, bad_before: float, good_before: float) -> float:
    """Information that a condition adds about the low-quality rows it keeps."""
    if not bad:
        return 0.0
    return bad * (math.log2(bad / (bad + good)) - math.log2(bad_before / (bad_before + good_before)))


def _best_condition(rows: DataFrame, cuts: dict[str, list[float]]) -> tuple[Condition | None, float, float]:
    """The condition with the most gain over ``rows``, with the bad and good rows it keeps."""
    bins = F.array(*[F.struct(F.lit(name).alias("feature"), sum((F.col(name) > c).cast("int") for c in at).alias("bin"))
                     for name, at in cuts.items()])
    counted = rows.select("bad", F.explode(bins).alias("b")).groupBy("b.feature", "b.bin") \
        .agg(F.sum("bad").alias("bad"), F.sum(1 - F.col("bad")).alias("good")).collect()
    best, most = (None, 0.0, 0.0), 1e-9
    for name, at in cuts.items():
        own = {r["bin"]: (r["bad"], r["good"]) for r in counted if r["feature"] == name}
        bad_all, good_all = (sum(v[i] for v in own.values()) for i in (0, 1))
        bad = good = 0.0
        for i, cut in enumerate(at):
            bad, good = bad + own.get(i, (0, 0))[0], good + own.get(i, (0, 0))[1]
            for above, b, g in ((False, bad, good), (True, bad_all - bad, good_all - good)):
                if bad_all and (gain := _gain(b, g, bad_all, good_all)) > most:
                    best, most = (Condition(name, above, cut), b, g), gain
    return best


def learn_rules(labelled: DataFrame, features: list[str], label: str = "quality", id_col: str = "doc_id",
                max_rules: int = 8, max_conditions: int = 3, min_precision: float = 0.95,
                min_covered: int = 5) -> list[Rule]:
    """Learn rules for rows with ``label`` 0 against rows with ``label`` 1.

    A rule is accepted if at least ``min_precision`` of the rows it covers, and
    at least ``min_covered`` of them, have label 0. Rows with another label are
    left out; without both labels there are no rules.
    """
    rows = saved(labelled.where(F.col(label).isin(0, 1)).select(
        *features, (1 - F.col(label)).alias("bad"), (hashed_fraction(id_col, "prune") < PRUNING_SHARE).alias("held")),
        "labelled-statistics")
    at = [i / BINS for i in range(1, BINS)]
    found = rows.agg(*[F.percentile_approx(f, at, 10_000).alias(f) for f in features]).first()
    if found[0] is None:
        return []
    cuts = {f: sorted(set(found[f])) for f in features}
    rules: list[Rule] = []
    while len(rules) < max_rules:
        left = rows.where(decision(rules).isNull()) if rules else rows
        rule: Rule = ()
        while len(rule) < max_conditions:
            condition, bad, good = _best_condition(left.where(~F.col("held") & _holds(rule)), cuts)
            if condition is None:
                break
            rule += (condition,)
            if not good:
                break
        if not rule:
            break
        # The shortest prefix with the best balance on unseen rows stays.
        sums = left.agg(*[F.sum(F.when(_holds(rule[:k]) & side, value)).alias(f"{name}{k}")
                          for k in range(1, len(rule) + 1)
                          for name, side, value in (("b", F.col("held"), F.col("bad")), ("n", F.col("held"), F.lit(1)),
                                                    ("all_b", F.lit(True), F.col("bad")), ("all_n", F.lit(True), F.lit(1)))]).first()
        value = lambda k: (2 * (sums[f"b{k}"] or 0) - (sums[f"n{k}"] or 0)) / (sums[f"n{k}"] or 1)
        size = max(range(1, len(rule) + 1), key=lambda k: (value(k), -k))
        bad, n = sums[f"all_b{size}"] or 0, sums[f"all_n{size}"] or 0
        if n < min_covered or bad < min_precision * n:
            break
        rules.append(rule[:size])
    return rules
