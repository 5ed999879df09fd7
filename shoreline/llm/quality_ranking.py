"""Quality scores from pairwise preferences (Bradley-Terry).

A document of good quality should outrank one of low quality. The chance that
document a outranks document b is modelled as the logistic function of the
difference of their scores, and a score is a weighted sum of text statistics. So
the weights are fitted by logistic regression, without an intercept, on feature
differences of preference pairs. A quantile of the trained scores becomes the
threshold between the two qualities.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoreline.llm.common import saved
from shoreline.operators.features import stratum_ranks

# Documents with this score or more are predicted to be good.
THRESHOLD = 0.3
PAIRS_PER_DOCUMENT = 4


@dataclass(frozen=True)
class Ranking:
    """Weights of scaled features; ``cutoff`` is the raw score that stands for ``THRESHOLD``."""

    features: tuple[str, ...]
    centres: tuple[float, ...]
    weights: tuple[float, ...]
    cutoff: float

    def raw(self) -> Column:
        terms = [(F.col(f) - c) * w for f, c, w in zip(self.features, self.centres, self.weights, strict=True)]
        return sum(terms, F.lit(0.0))

    def score(self) -> Column:
        """Score from 0 to 1: higher means that good quality is likelier."""
        shifted = self.raw() - self.cutoff + math.log(THRESHOLD / (1 - THRESHOLD))
        return 1 / (1 + F.exp(-shifted))


def train(labelled: DataFrame, features: list[str], label: str = "quality", id_col: str = "doc_id") -> Ranking:
    """Fit the weights on preference pairs between rows with ``label`` 1 and rows with ``label`` 0.

    Every such row takes part: the rows of each label are dealt in turn to groups, in which all rows of one
    label meet all of the other. So there are a few pairs for each row, however many rows there are.
    Without both labels every row scores ``THRESHOLD``.
    """
    rows = saved(stratum_ranks(labelled.where(F.col(label).isin(0, 1)).select(id_col, F.col(label).alias("label"), *features),
                               "label", id_col), "ranking-rows")
    sizes = {r[0]: r[1] for r in rows.groupBy("label").count().collect()}
    if len(sizes) < 2:
        return Ranking(tuple(features), (0.0,) * len(features), (0.0,) * len(features), 0.0)
    dealt = rows.withColumn("pair_group", F.col("rank") % max(1, min(sizes.values()) // PAIRS_PER_DOCUMENT))
    moments = rows.agg(*[F.avg(f).alias(f"m_{f}") for f in features], *[F.stddev_pop(f).alias(f"s_{f}") for f in features]).first()
    centres = [moments[f"m_{f}"] for f in features]
    scales = [moments[f"s_{f}"] or 1.0 for f in features]
    good = dealt.where("label = 1").select("pair_group", F.col(id_col).alias("winner"), F.struct(*features).alias("a"))
    bad = dealt.where("label = 0").select("pair_group", F.col(id_col).alias("loser"), F.struct(*features).alias("b"))
    # Half of the pairs are turned round, so that both outcomes occur.
    pairs = good.join(bad, "pair_group").withColumn("won", F.pmod(F.xxhash64("winner", "loser"), F.lit(2)).cast("double"))
    turn = 2 * F.col("won") - 1
    vectors = VectorAssembler(inputCols=[f"d_{f}" for f in features], outputCol="difference").transform(
        pairs.select("won", *[((F.col(f"a.{f}") - F.col(f"b.{f}")) / s * turn).alias(f"d_{f}")
                              for f, s in zip(features, scales, strict=True)]))
    fitted = LogisticRegression(featuresCol="difference", labelCol="won", fitIntercept=False, standardization=False,
                                regParam=1e-3, maxIter=50).fit(saved(vectors.select("won", "difference"), "preferences"))
    weights = [float(w) / s for w, s in zip(fitted.coefficients, scales, strict=True)]
    open_ranking = Ranking(tuple(features), tuple(centres), tuple(weights), 0.0)
    return Ranking(tuple(features), tuple(centres), tuple(weights), _cutoff(rows.select("label", open_ranking.raw().alias("raw"))))


def _cutoff(scored: DataFrame) -> float:
    """Halfway between the scores that most of the low-quality and of the good documents do not cross."""
    low = scored.where("label = 0").agg(F.percentile_approx("raw", 0.95, 10_000)).first()[0]
    high = scored.where("label = 1").agg(F.percentile_approx("raw", 0.02, 10_000)).first()[0]
    return (low + high) / 2
