"""The chance that a customer buys again, learned from what customers did after a past date.

Customers are described as they stood at that date by recency, frequency and monetary value,
on a logarithmic scale.  Whether each came back within the horizon trains a logistic model
with a penalty on its weights.

Customers with equal metrics are counted together once, and that table is all the fit reads.
Newton's method then needs one small aggregation a step: Spark sums the loss, its gradient and
its 4 x 4 curvature over all tasks, and only these sums reach the driver.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rfmlens.functions.money import MONEY_WIDE
from rfmlens.functions.time import whole_days
from rfmlens.operators.ranking import checkpointed

METRICS = ("recency", "frequency", "monetary")
MAX_STEPS = 100
#: The fit ends when a step promises to lower the loss by less than this.
TOLERANCE = 1e-20


@dataclass(frozen=True)
class ReturnModel:
    """A fitted model.  Inputs that were constant in training have weight 0 and deviation 1."""

    intercept: float | None
    means: tuple[float, ...] = (0.0, 0.0, 0.0)
    deviations: tuple[float, ...] = (1.0, 1.0, 1.0)
    weights: tuple[float, ...] = (0.0, 0.0, 0.0)
    #: The outcome of every customer, if all had the same.
    certain: float | None = None

    def probability(self) -> Column:
        """Chance of a return for rows with the three metrics; NULL without training rows."""
        if self.certain is not None or self.intercept is None:
            return F.lit(self.certain).cast("double")
        return logistic(self.intercept, self.weights, _standardised(self.means, self.deviations))


def logistic(intercept: float, weights: tuple[float, ...], inputs: list[Column]) -> Column:
    score = sum((F.lit(w) * x for w, x in zip(weights, inputs, strict=True)), F.lit(intercept))
    return 1 / (1 + F.exp(-score))


def _logarithm(metric: str) -> Column:
    return F.log1p(F.greatest(F.col(metric).cast("double"), F.lit(0.0)))


def _standardised(means: tuple[float, ...], deviations: tuple[float, ...]) -> list[Column]:
    return [(_logarithm(m) - F.lit(mean)) / F.lit(dev) for m, mean, dev in zip(METRICS, means, deviations, strict=True)]


def outcomes(receipts: DataFrame, as_of: dt.datetime | str, horizon_days: int) -> DataFrame:
    """Customers with a receipt before ``as_of``: their metrics by then, ``returned`` (1 if they
    have one from then on and before the horizon ends) and the ``revenue`` of those receipts."""
    start = F.lit(as_of).cast("timestamp_ntz")
    end = start + F.make_dt_interval(F.lit(horizon_days))
    before, after = F.col("ts") < start, (F.col("ts") >= start) & (F.col("ts") < end)
    per_customer = receipts.groupBy("customer_id").agg(
        F.max(F.when(before, F.col("ts"))).alias("last_ts"),
        F.count_if(before).alias("frequency"),
        F.sum(F.when(before, F.col("amount"))).cast(MONEY_WIDE).alias("monetary"),
        F.max(after.cast("int")).alias("returned"),
        F.coalesce(F.sum(F.when(after, F.col("amount"))), F.lit(0)).cast(MONEY_WIDE).alias("revenue"),
    )
    recency = whole_days(start, F.col("last_ts"), non_negative=True).alias("recency")
    return per_customer.where(F.col("last_ts").isNotNull()).select("customer_id", recency, "frequency", "monetary", "returned", "revenue")


def fit_return_model(customers: DataFrame, penalty: float = 0.005) -> ReturnModel:
    """The model with the least mean log loss plus ``penalty`` times the sum of squared weights
    (the intercept is free), for ``customers`` with the three metrics and ``returned``."""
    counted = checkpointed(customers.groupBy(*METRICS).agg(F.count("*").alias("n"), F.sum("returned").alias("back")))
    logs = [_logarithm(m) for m in METRICS]
    total = counted.agg(
        F.sum("n").alias("n"), F.sum("back").alias("back"),
        *[F.sum(F.col("n") * x) for x in logs], *[F.min(x) for x in logs], *[F.max(x) for x in logs],
    ).first()
    n, back = total[0], total[1]
    if not n:
        return ReturnModel(None)
    if back in (0, n):
        return ReturnModel(None, certain=float(back > 0))
    varies = [low < high for low, high in zip(total[5:8], total[8:11], strict=True)]
    means = tuple(s / n for s in total[2:5])
    squares = counted.agg(*[F.sum(F.col("n") * (x - F.lit(m)) ** 2) for x, m in zip(logs, means, strict=True)]).first()
    deviations = tuple(float(np.sqrt(s / n)) if v else 1.0 for s, v in zip(squares, varies, strict=True))

    inputs = [F.lit(1.0), *_standardised(means, deviations)]
    used = [0, *[i + 1 for i, v in enumerate(varies) if v]]
    punished = np.array([0.0, *[2 * penalty] * 3])

    def sums(at: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
        """Loss, gradient and curvature at the weights ``at``."""
        score = sum((F.lit(float(w)) * x for w, x in zip(at[1:], inputs[1:], strict=True)), F.lit(float(at[0])))
        rows = counted.select("n", "back", score.alias("score"), *[x.alias(f"x{i}") for i, x in enumerate(inputs)])
        chance, x = 1 / (1 + F.exp(-F.col("score"))), [F.col(f"x{i}") for i in range(4)]
        softplus = F.greatest("score", F.lit(0.0)) + F.log1p(F.exp(-F.abs("score")))
        pairs = [(i, j) for i in range(4) for j in range(i, 4)]
        found = rows.agg(
            F.sum(F.col("n") * softplus - F.col("back") * F.col("score")),
            *[F.sum((F.col("n") * chance - F.col("back")) * x[i]) for i in range(4)],
            *[F.sum(F.col("n") * chance * (1 - chance) * x[i] * x[j]) for i, j in pairs],
        ).first()
        curvature = np.diag(punished)
        for (i, j), value in zip(pairs, found[5:], strict=True):
            curvature[i, j] += value / n
            curvature[j, i] = curvature[i, j]
        return found[0] / n + punished @ at**2 / 2, np.array(found[1:5]) / n + punished * at, curvature

    weights = np.array([np.log(back / (n - back)), 0.0, 0.0, 0.0])
    loss, gradient, curvature = sums(weights)
    for _ in range(MAX_STEPS):
        step = np.zeros(4)
        step[used] = np.linalg.solve(curvature[np.ix_(used, used)], gradient[used])
        gain = gradient @ step
        if gain < TOLERANCE:
            break
        size, found = 1.0, sums(weights - step)
        while found[0] > loss - size * gain / 4 and gain * size > 1e-14:
            size /= 2
            found = sums(weights - size * step)
        weights = weights - size * step
        loss, gradient, curvature = found
    return ReturnModel(float(weights[0]), means, deviations, tuple(map(float, weights[1:])))


def return_likelihood(profile: DataFrame, model: ReturnModel) -> DataFrame:
    """Profile rows with the model's ``return_probability``."""
    return profile.select("customer_id", *METRICS, model.probability().alias("return_probability"))
