"""Predict which newly loaded prices will be restated, so that they can be checked first.

Uses logistic regression on features available when a price is first loaded: the size of the move,
whether it is unusual for the fund, and whether it repeats the last price or reverses the last move.
"""

from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    exp,
    greatest,
    lit,
    log10,
    posexplode,
    rint,
    when,
)

from fundwatch.functions.moves import relative_change
from fundwatch.operators.prices import (
    FUND_DAY_KEYS,
    first_loaded_price_agg,
    fund_history_window,
    price_rows,
)
from fundwatch.relational import single_row_df, union_all
from fundwatch.sources.files import read_table, write_table
from fundwatch.sources.folders import Scratch
from fundwatch.sources.schemas import REAL, schema_of

# A price is restated if any value differs from the first loaded by over 1 part in RESTATED_PARTS.
RESTATED_PARTS = 200

FEATURES = ("move", "large_move", "unusual_move", "rebound", "repeat", "first_repeat")
WEIGHTS_SCHEMA = schema_of(intercept=REAL, **dict.fromkeys(FEATURES, REAL))

# Prior: the probability of restatement is 50% at a log-scaled move of PRIOR_EVEN_MOVE, and grows
# with the move. Each move level adds PRIOR_EXAMPLES pseudo-examples to the training data.
PRIOR_EVEN_MOVE = 5
PRIOR_EXAMPLES = 5.0
PRIOR_MOVES = 7

# Ridge penalty on the summed loss, so that, like the prior, it matters less as the data grows.
L2_PENALTY = 1.0

BASELINE_WINDOW_PRICES = 10
MIN_MOVE = 1e-6

# Features are quantised to this many steps per unit for training, so that examples with the same
# features aggregate into one weighted row and the optimiser iterates over a small table.
_FEATURE_STEPS = 4


def first_loads(nav: DataFrame) -> DataFrame:
    """Return ``fund_id, nav_date, first_nav, restated`` for prices with a positive first value."""
    first_nav = col("first_nav")
    max_deviation = greatest(col("highest") - first_nav, first_nav - col("lowest"))
    return (
        price_rows(nav)
        .groupBy(*FUND_DAY_KEYS)
        .agg(
            first_loaded_price_agg("loaded_at").alias("first_nav"),
            F.min("nav").alias("lowest"),
            F.max("nav").alias("highest"),
        )
        .filter(first_nav > 0)
        .select(
            *FUND_DAY_KEYS,
            "first_nav",
            (max_deviation * RESTATED_PARTS > first_nav).alias("restated")
        )
    )


def with_features(loads: DataFrame) -> DataFrame:
    """Add ``FEATURES`` to the output of ``first_loads``, using first values only and no look-ahead.

    Moves are measured in orders of magnitude above ``MIN_MOVE``.
    """
    window = fund_history_window()
    price, move = col("first_nav"), col("move")

    def move_at_lag(lag: int) -> Column:
        lagged_price = coalesce(F.lag(price, lag).over(window), price)
        return _log_scale_move(F.abs(relative_change(lagged_price, price)))

    def excess_over(threshold: Column) -> Column:
        return greatest(move - threshold, lit(0.0))

    baseline = avg(when(move > 0, move)).over(
        window.rowsBetween(-BASELINE_WINDOW_PRICES, -1)
    )
    prev_price_moved = F.lag(move, 1, 0.0).over(window) > 0
    return loads.withColumn("move", move_at_lag(1)).withColumns(
        {
            "large_move": excess_over(_log_scale_move(lit(1 / RESTATED_PARTS))),
            "unusual_move": excess_over(baseline),
            "rebound": excess_over(move_at_lag(2)),
            "repeat": (move == 0).cast("double"),
            "first_repeat": ((move == 0) & prev_price_moved).cast("double"),
        }
    )


@dataclass(frozen=True)
class RestatementModel:
    """A persisted model: the intercept and the weight of each feature."""

    weights: dict[str, float]

    @classmethod
    def fit(cls, examples: DataFrame, path: str) -> "RestatementModel":
        """Fit on the output of ``with_features``, save to ``path`` and return the saved model."""
        spark = examples.sparkSession
        rounded = [
            (rint(col(n) * _FEATURE_STEPS) / _FEATURE_STEPS).alias(n) for n in FEATURES
        ]
        label = col("restated").cast("double").alias("label")
        train_df = union_all(
            [examples.groupBy(label, *rounded).count(), _prior_examples(spark)]
        )
        with Scratch(spark) as scratch:
            # Sort so that the weights are deterministic regardless of input partitioning.
            weights = _fit_weights(
                scratch.save(train_df.fillna(0).orderBy("label", *FEATURES))
            )
        write_table(single_row_df(spark, WEIGHTS_SCHEMA, weights), path)
        return cls.load(spark, path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "RestatementModel":
        """Load the model that ``fit`` saved to ``path``."""
        return cls(read_table(spark, path, schema=WEIGHTS_SCHEMA).first().asDict())

    def score(self, examples: DataFrame) -> DataFrame:
        """Replace the features with ``risk_score`` (0 to 1, higher if restatement is likelier)."""
        log_odds = sum(
            (col(n) * self.weights[n] for n in FEATURES), self.weights["intercept"]
        )
        return examples.withColumn("risk_score", 1 / (1 + exp(-log_odds))).drop(
            *FEATURES
        )


def _prior_examples(spark: SparkSession) -> DataFrame:
    """Build weighted pseudo-examples, so that a model with no real data ranks prices by move."""
    positive_weight = PRIOR_EXAMPLES / (1 + exp(PRIOR_EVEN_MOVE - col("id")))
    label_weights = posexplode(
        array(PRIOR_EXAMPLES - positive_weight, positive_weight)
    ).alias("label", "count")
    return spark.range(PRIOR_MOVES, numPartitions=1).select(
        col("id").alias("move"), label_weights
    )


def _fit_weights(train_df: DataFrame) -> dict[str, float]:
    model = LogisticRegression(
        weightCol="count",
        regParam=L2_PENALTY / train_df.agg(F.sum("count")).first()[0],
        standardization=False,
        maxIter=40,
        tol=1e-5,
    ).fit(train_df.withColumn("features", array_to_vector(array(*FEATURES))))
    return {
        "intercept": model.intercept,
        **dict(zip(FEATURES, map(float, model.coefficients))),
    }


def _log_scale_move(move: Column) -> Column:
    return log10(1 + move / MIN_MOVE)
