"""Logistic scoring model: feature derivation, linear predictor, probability and bands.

A model is data (frozen dataclasses), so the same code applies the national
model as delivered and any re-fitted or demo variant.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Bound:
    """Replace a value by ``replacement`` when ``value <op> threshold`` holds."""

    op: str
    threshold: float
    replacement: float

    def test(self, c: Column) -> Column:
        t = F.lit(self.threshold)
        return {"<": c < t, "<=": c <= t, ">": c > t, ">=": c >= t}[self.op]


@dataclass(frozen=True)
class Feature:
    """One model term, named after its input column with ``1`` appended.

    kind:
      ``indicator``  1 when the input equals ``match`` (or is NULL and
                     ``null_value`` is 1), else 0; integer.
      ``presence``   1 when the input is not NULL, else 0; integer.
      ``known``      the same as a double, for a measure that counts by being there.
      ``capped``     NULL becomes ``fill``; then the first matching bound
                     replaces the value. A fill value is never capped.
      ``raw``        the input itself, NULL kept: a NULL makes the logit NULL.
    transform: None, ``sqrt`` or ``square``, applied after capping.
    """

    source: str
    kind: str
    weight: float
    match: float | str | None = None
    null_value: float = 0.0
    fill: float = 0.0
    bounds: tuple[Bound, ...] = ()
    transform: str | None = None
    name: str | None = None

    @property
    def output(self) -> str:
        return self.name or f"{self.source}1"

    def expr(self) -> Column:
        x = F.col(self.source)
        if self.kind == "indicator":
            return (
                F.when(x.isNull(), F.lit(int(self.null_value)))
                .when(x == F.lit(self.match), F.lit(1))
                .otherwise(F.lit(0))
            )
        if self.kind == "presence":
            return x.isNotNull().cast("int")
        if self.kind == "known":
            return x.isNotNull().cast("double")
        if self.kind == "raw":
            return x.cast("double")
        if self.kind != "capped":
            raise ValueError(f"unknown feature kind {self.kind!r}")
        xd = x.cast("double")
        chain = F.when(xd.isNull(), F.lit(float(self.fill)))
        for b in self.bounds:
            chain = chain.when(b.test(xd), F.lit(float(b.replacement)))
        value = chain.otherwise(xd)
        if self.transform == "sqrt":
            return F.sqrt(value)
        if self.transform == "square":
            return value * value
        if self.transform is not None:
            raise ValueError(f"unknown transform {self.transform!r}")
        return value


@dataclass(frozen=True)
class LogisticModel:
    """Intercept plus weighted features, the logistic link, and score bands.

    ``cutoffs`` are the lower bounds of bands 1..9 and must not increase:
    band 1 if score >= c1, band k if c(k-1) > score >= ck, band 10 if score < c9.
    """

    intercept: float
    features: tuple[Feature, ...]
    cutoffs: tuple[float, ...] = field(default=(1.0,) * 9)

    def __post_init__(self) -> None:
        cs = list(self.cutoffs)
        if any(b > a for a, b in zip(cs, cs[1:])):
            raise ValueError("band cutoffs must be non-increasing")

    def with_cutoffs(self, cutoffs: tuple[float, ...]) -> "LogisticModel":
        return LogisticModel(self.intercept, self.features, tuple(cutoffs))

    def feature_columns(self) -> dict[str, Column]:
        """Derived features, keyed by output name (raw terms are not derived)."""
        return {f.output: f.expr() for f in self.features if f.kind != "raw"}

    def logit(self) -> Column:
        """Intercept plus every weighted term, summed left to right.

        NULL when any term is NULL. Derived features are recomputed inline, so
        the logit needs no earlier projection of them.
        """
        z = F.lit(float(self.intercept))
        for f in self.features:
            z = z + F.lit(float(f.weight)) * f.expr()
        return z

    def score(self, logit: Column | None = None) -> Column:
        return logistic(self.logit() if logit is None else logit)

    def band(self, score: Column) -> Column:
        return score_band(score, self.cutoffs)


def logistic(z: Column) -> Column:
    """``exp(z) / (1 + exp(z))`` written as ``1 / (1 + exp(-z))`` so it stays
    finite for large ``z``."""
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-z))


def score_band(score: Column, cutoffs: tuple[float, ...]) -> Column:
    """Band 1 (best) to ``len(cutoffs) + 1``; NULL score gives NULL band."""
    chain = None
    for i, cut in enumerate(cutoffs, start=1):
        cond = score >= F.lit(float(cut))
        chain = F.when(cond, F.lit(i)) if chain is None else chain.when(cond, F.lit(i))
    last = len(cutoffs) + 1
    cond = score < F.lit(float(cutoffs[-1]))
    return (chain.when(cond, F.lit(last)) if chain is not None else F.when(cond, F.lit(last))).cast("int")


def _cap_one(source: str, weight: float, extra: tuple[Bound, ...] = (), transform: str | None = None,
             fill: float = 0.0) -> Feature:
    return Feature(source, "capped", weight, fill=fill, bounds=extra, transform=transform)


# The national prospect model as delivered: intercept 1, every weight +1 or -1,
# and all nine band cutoffs equal to 1.
NATIONAL_MODEL = LogisticModel(
    intercept=1.0,
    features=(
        Feature("gender1", "indicator", +1.0, match=1, null_value=1, name="gender11"),
        Feature("invest_insur_investments_all", "presence", +1.0),
        Feature("mt_active_on_fb", "raw", +1.0),
        _cap_one("mt_retired_but_still_working", -1.0),
        Feature("num_sourc_verify_hh", "known", +1.0),
        _cap_one("distance", -1.0, (Bound(">", 1, 1),)),
        Feature("mt_likely_cruiser", "known", -1.0),
        Feature("mt_online_magazinenewspaper_subscribers", "known", -1.0),
        _cap_one("mt_price_motivated_personal_care_product_users", +1.0, (Bound("<", 1, 1),)),
        _cap_one("mt_monitored_home_security_system_owners", -1.0, (Bound(">", 1, 1), Bound("<=", 0, 1)),
                 transform="sqrt"),
        _cap_one("propensity_to_buy_luxury_truck_full_size", +1.0, (Bound("<=", 0, 1),), transform="sqrt",
                 fill=1.0),
    ),
    cutoffs=(1.0,) * 9,
)

# Cutoffs 0.9, 0.8, ..., 0.1, which make every band reachable.
TENTHS_CUTOFFS = (0.9, 0.8, 0.7, 0.6, 0.5, 0.4, 0.3, 0.2, 0.1)
