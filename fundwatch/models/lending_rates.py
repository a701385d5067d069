"""Estimate the market rate for lending a security from the loans that clients have made.

The log rate is modelled as a per-security intercept (its level) plus a discount for loan size. A
security with few loans is shrunk towards the prior for securities with that loan count, and an
unseen one gets the prior for rarely lent securities. Per-security sums are sufficient statistics,
so fitting scans the loans once.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    exp,
    greatest,
    isnotnull,
    least,
    lit,
    log,
    regr_intercept,
    regr_slope,
    regr_sxx,
    regr_sxy,
    regr_syy,
    try_divide,
    var_pop,
    zeroifnull,
)

from fundwatch.relational import lookup
from fundwatch.sources.folders import materialize

# Ridge penalty that prevents a spurious size effect when loan sizes are almost equal.
_SIZE_RIDGE = 1.0


def filter_valid_loans(loans: DataFrame, quantity_col: str) -> DataFrame:
    """Keep the loans with a non-null ISIN, a positive rate and a positive ``quantity_col``."""
    return loans.filter(
        isnotnull("cod_isin") & (col("taxa_remu") > 0) & (col(quantity_col) > 0)
    )


@dataclass(frozen=True)
class LendingRateModel:
    """A fitted model: levels for known and unseen securities, size effect and log rate bounds."""

    levels: DataFrame
    unseen_level: float
    size_effect: float
    lowest: float
    highest: float

    @classmethod
    def fit(cls, lent: DataFrame) -> "LendingRateModel":
        """Fit on the ``lent`` table. With no valid loans, every expected rate is 1."""
        moments = materialize(_security_moments(lent), "lending-rates")
        within_df = moments.agg(
            (F.sum("size_rate") / (F.sum("size_size") + _SIZE_RIDGE)).alias(
                "size_effect"
            ),
            F.sum("size_rate").alias("size_rate"),
            F.sum("rate_rate").alias("rate_rate"),
            F.sum(col("loans") - 1).alias("freedom"),
            F.min("lowest").alias("lowest"),
            F.max("highest").alias("highest"),
        )
        fit = within_df.fillna(0).first()
        residual_var = max(fit.rate_rate - fit.size_effect * fit.size_rate, 0.0) / max(
            fit.freedom, 1
        )

        raw_level = col("mean_rate") - fit.size_effect * col("mean_size")
        log_count = log("loans")
        between_df = moments.agg(
            coalesce(regr_intercept(raw_level, log_count), avg(raw_level)).alias(
                "rare"
            ),
            regr_slope(raw_level, log_count).alias("slope"),
            var_pop(raw_level).alias("spread"),
        )
        trend = between_df.fillna(0).first()

        prior_level = trend.rare + trend.slope * log_count
        reliability = try_divide(
            lit(trend.spread), trend.spread + residual_var / col("loans")
        )
        level = prior_level + zeroifnull(reliability) * (raw_level - prior_level)
        levels = moments.select("cod_isin", level.alias("level"))
        return cls(levels, trend.rare, fit.size_effect, fit.lowest, fit.highest)

    def score(self, loans: DataFrame, quantity_col: str) -> DataFrame:
        """Add ``expected_rate`` using only the ISIN and ``quantity_col`` (must be positive)."""
        level = coalesce("level", lit(self.unseen_level))
        log_rate = _clamp(
            level + self.size_effect * log(quantity_col), self.lowest, self.highest
        )
        with_levels = lookup(loans, self.levels, "cod_isin", "left")
        return with_levels.select(*loans.columns, exp(log_rate).alias("expected_rate"))


def expected_borrowing_rates(lent: DataFrame, borrowed: DataFrame) -> DataFrame:
    """Return each valid borrowing with its actual rate and the rate predicted from ``lent``."""
    quantity_col = "qtde_acoe_orig"
    loans = filter_valid_loans(borrowed, quantity_col).select(
        "client_id", "cod_isin", quantity_col, "taxa_remu"
    )
    return LendingRateModel.fit(lent).score(loans, quantity_col)


def _security_moments(lent: DataFrame) -> DataFrame:
    """Compute the means and centred sums of products of log size and log rate per security."""
    log_size = log("qtde_acoe")
    log_rate = log("taxa_remu")
    return (
        filter_valid_loans(lent, "qtde_acoe")
        .groupBy("cod_isin")
        .agg(
            count("*").alias("loans"),
            avg(log_size).alias("mean_size"),
            avg(log_rate).alias("mean_rate"),
            regr_sxx(log_rate, log_size).alias("size_size"),
            regr_sxy(log_rate, log_size).alias("size_rate"),
            regr_syy(log_rate, log_size).alias("rate_rate"),
            F.min(log_rate).alias("lowest"),
            F.max(log_rate).alias("highest"),
        )
    )


def _clamp(value: Column, lower: float, upper: float) -> Column:
    return least(greatest(value, lit(lower)), lit(upper))
