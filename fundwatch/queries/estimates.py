"""Queries that fit and apply the models. Predictions cover a period held out from training."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from fundwatch.clock import subtract_months
from fundwatch.models import (
    lateness,
    lending_rates,
    peers,
    restatements,
    risk_clusters,
    stale_prices,
)
from fundwatch.queries.standard import AS_OF, table, tables
from fundwatch.sources.folders import materialize, new_scratch_path

PEER_MONTHS = 3
LATENESS_SCORED_FROM = date(2022, 1, 1)
RESTATEMENTS_SCORED_FROM = date(2021, 10, 1)


def approx_peer_funds(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Find each fund's five most similar peers by price movement over the last three months."""
    nav = table(spark, data_dir, "nav")
    return peers.approx_peer_funds(nav, subtract_months(as_of, PEER_MONTHS), as_of)


def fund_risk_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster funds into four groups by price behaviour."""
    features = risk_clusters.price_behaviour(table(spark, data_dir, "nav"))
    return risk_clusters.fund_risk_clusters(features)


def late_price_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on pre-2022 prices and return each 2022 price's lateness label and probability."""
    nav = table(spark, data_dir, "nav")
    is_holdout = col("nav_date") >= LATENESS_SCORED_FROM
    training = lateness.price_arrivals(nav.filter(~is_holdout))
    model = lateness.LatenessModel.fit(
        training, new_scratch_path(spark, "lateness-model")
    )
    return model.score(lateness.price_arrivals(nav.filter(is_holdout)))


def restatement_risk_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the restatement risk score and actual outcome for each price since October 2021."""
    first_loads = restatements.first_loads(table(spark, data_dir, "nav"))
    examples = materialize(
        restatements.with_features(first_loads), "restatement-examples"
    )
    is_holdout = col("nav_date") >= RESTATEMENTS_SCORED_FROM
    model_path = new_scratch_path(spark, "restatement-model")
    model = restatements.RestatementModel.fit(examples.filter(~is_holdout), model_path)
    return model.score(examples.filter(is_holdout))


def lending_rate_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the rate of each borrowed position from a model fitted on lent positions."""
    return lending_rates.expected_borrowing_rates(
        *tables(spark, data_dir, "lent", "borrowed")
    )


def stale_price_estimate(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Estimate each stale fund's price on the report date, with a 95% prediction interval."""
    return stale_prices.stale_price_estimate(table(spark, data_dir, "nav"), as_of)
