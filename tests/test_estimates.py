"""Tests for approximations against exact results, and models against baselines on held-out data."""

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit

from fundwatch.clock import list_weekdays
from fundwatch.models import (
    lateness,
    lending_rates,
    neighbours,
    restatements,
    risk_clusters,
)
from fundwatch.models.neighbours import nearest_neighbours
from fundwatch.models.stale_prices import stale_price_estimate
from fundwatch.operators.securities import approx_security_holders
from fundwatch.queries import books, estimates, quality
from fundwatch.queries.definitions import DEADLINE, EVENING, PRICE_ROWS, PRICES, STEPS
from fundwatch.sources.catalog import Sources
from tests.support import (
    collect_by_key,
    day,
    connect_duckdb,
    make_table,
    price_table,
    saved_tables,
)

FUND_DAY = ["fund_id", "nav_date"]


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def to_pandas(table) -> pd.DataFrame:
    return table.toArrow().to_pandas()


def sql_to_pandas(data_dir: str, sql: str) -> pd.DataFrame:
    return connect_duckdb(data_dir).sql(sql).to_arrow_table().to_pandas()


def joined(actual: pd.DataFrame, expected: pd.DataFrame, join_key) -> pd.DataFrame:
    """Join actual and expected results, asserting that they are non-empty and match one-to-one."""
    merged = actual.merge(
        expected, on=join_key, suffixes=("", "_expected"), validate="one_to_one"
    )
    assert len(merged) == len(actual) == len(expected) > 0
    return merged


def area_under_curve(scores: pd.Series, is_positive: pd.Series) -> float:
    n_pos = is_positive.sum()
    n_neg = (~is_positive).sum()
    return (scores.rank()[is_positive].sum() - n_pos * (n_pos + 1) / 2) / (
        n_pos * n_neg
    )


def assert_good_neighbours(actual: pd.DataFrame, ids: np.ndarray, vectors: np.ndarray):
    actual.columns = ["id", "rank", "neighbour", "similarity"]
    actual = actual.sort_values(
        ["id", "similarity", "neighbour"], ascending=[True, False, True]
    )
    k = min(5, len(ids) - 1)
    assert actual["id"].tolist() == np.repeat(ids, k).tolist()
    assert actual["rank"].tolist() == list(range(1, k + 1)) * len(ids)
    assert not actual.duplicated(["id", "neighbour"]).any()

    similarity_matrix = vectors @ vectors.T
    np.fill_diagonal(similarity_matrix, -np.inf)
    rows = ids.searchsorted(actual["id"])
    columns = ids.searchsorted(actual["neighbour"])
    assert actual["similarity"].to_numpy() == pytest.approx(
        similarity_matrix[rows, columns], abs=1e-9
    )
    kth_similarity = np.sort(similarity_matrix, axis=1)[:, -k]
    assert (actual["similarity"] >= kth_similarity[rows] - 0.02).mean() >= 0.9


def l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def assert_good_clusters(funds: pd.DataFrame):
    funds = funds.sort_values(["mean_move", "fund_id"])
    features = funds[["mean_move", "up_share"]]
    points = ((features - features.mean()) / features.std(ddof=0)).fillna(0)

    def compute_inertia(labels) -> float:
        return (
            ((points - points.groupby(labels).transform("mean")) ** 2).to_numpy().sum()
        )

    quartiles = np.repeat(
        range(4), [len(part) for part in np.array_split(range(len(funds)), 4)]
    )
    assert set(funds.cluster) <= {0, 1, 2, 3}
    assert compute_inertia(funds.cluster) <= compute_inertia(quartiles) + 1e-9
    centroids = points.groupby(funds.cluster).mean()
    distances = ((points.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(axis=2)
    assigned_distances = distances[
        np.arange(len(funds)), centroids.index.get_indexer(funds.cluster)
    ]
    assert (assigned_distances <= distances.min(axis=1) + 1e-9).mean() >= 0.95


def test_approx_quantiles_are_observed_values_within_rank_tolerance(spark, data_dir):
    expected = sql_to_pandas(
        data_dir,
        f"""WITH {STEPS}
        SELECT date_trunc('month', nav_date)::DATE AS month_start,
               list_sort(list(abs(nav::DECIMAL(28, 8) - prev_nav) / nav * 100)) AS moves
        FROM steps WHERE nav > 0 AND prev_date = nav_date - 1 GROUP BY ALL""",
    )
    actual = to_pandas(quality.approx_change_quantiles(spark, data_dir))
    for month in joined(actual, expected, "month_start").itertuples():
        size = len(month.moves)
        assert month.move_count == size and month.p50 <= month.p95 <= month.p99
        for quantile, value in ((0.5, month.p50), (0.95, month.p95), (0.99, month.p99)):
            ranks = 1 + np.flatnonzero(
                np.isclose(month.moves, value, rtol=1e-9, atol=1e-12)
            )
            assert np.abs(ranks - quantile * size).min() <= 0.001 * size + 1


def test_approx_holder_counts_are_within_tolerance(spark, data_dir):
    tables = ("equity", "entitlements", "lent", "borrowed")
    union_sql = " UNION ALL ".join(
        f"SELECT client_id, cod_isin FROM {table}" for table in tables
    )
    expected = sql_to_pandas(
        data_dir,
        f"""SELECT cod_isin, count(*) AS row_count, count(DISTINCT client_id) AS clients
        FROM ({union_sql}) WHERE COLUMNS(*) IS NOT NULL GROUP BY ALL""",
    )
    merged = joined(
        to_pandas(books.approx_security_holders(spark, data_dir)), expected, "cod_isin"
    )
    assert (merged.row_count == merged.row_count_expected).all()
    assert (
        (merged.client_estimate - merged.clients).abs()
        <= np.maximum(2, 0.05 * merged.clients)
    ).all()


def test_approx_holder_count_is_within_tolerance_at_high_cardinality(spark):
    df = spark.range(2**33, 2**33 + 300_000).selectExpr(
        "id AS client_id", "'X' AS cod_isin"
    )
    (actual,) = approx_security_holders([df, df]).collect()
    assert (actual.row_count, actual.client_estimate) == (
        600_000,
        pytest.approx(300_000, rel=0.05),
    )


def test_approx_peer_funds_are_close_to_exact_nearest_neighbours(spark, data_dir):
    returns = sql_to_pandas(
        data_dir,
        f"""WITH {STEPS} SELECT fund_id, nav_date, nav / prev_nav - 1 AS move FROM steps
        WHERE prev_date = nav_date - 1 AND nav > 0 AND prev_nav > 0
          AND nav_date BETWEEN DATE '2021-12-11' AND DATE '2022-03-11'""",
    ).pivot(index="fund_id", columns="nav_date", values="move")
    eligible = returns[
        (returns.count(axis=1) >= 30) & (returns.abs().sum(axis=1) > 0)
    ].fillna(0)
    actual = to_pandas(estimates.approx_peer_funds(spark, data_dir))
    assert_good_neighbours(
        actual, eligible.index.to_numpy(), l2_normalize(eligible.to_numpy())
    )


@pytest.mark.parametrize("size", [3, 1500])
def test_nearest_neighbours_handles_random_and_duplicate_vectors(spark, size):
    vectors = l2_normalize(np.random.default_rng(4).normal(size=(size, 20)))
    vectors[: size // 3] = vectors[0]
    ids = np.arange(size) * 2**32
    vectors_df = spark.createDataFrame(pa.table({"id": ids, "vector": list(vectors)}))
    result_df = nearest_neighbours(vectors_df, count=5)
    assert_good_neighbours(to_pandas(result_df), ids, vectors)


def test_comparisons_per_vector_stay_nearly_constant_at_10x_scale(spark):
    def count_comparisons_per_vector(size: int) -> float:
        vectors = l2_normalize(np.random.default_rng(size).normal(size=(size, 8)))
        vectors_df = spark.createDataFrame(
            pa.table({"id": np.arange(size), "vector": list(vectors)})
        )
        with saved_tables() as tables:
            assert_good_neighbours(
                to_pandas(nearest_neighbours(vectors_df, 5)), np.arange(size), vectors
            )
        assignments = [
            table.to_pandas() for table in tables if "part" in table.column_names
        ]
        group_sizes = pd.concat(
            pdf.groupby(["group", "part"]).size() for pdf in assignments
        )
        return (group_sizes**2).sum() / size

    assert count_comparisons_per_vector(4000) < 1.6 * count_comparisons_per_vector(400)


def test_large_cells_and_converged_groups_reduce_vector_assignments(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "LARGE_CELL_ROWS", 256, raising=False)
    ids = np.arange(1000)
    vectors = l2_normalize(np.random.default_rng(5).normal(size=(1000, 20)))
    vectors_df = spark.createDataFrame(pa.table({"id": ids, "vector": list(vectors)}))
    with saved_tables() as tables:
        assert_good_neighbours(
            to_pandas(nearest_neighbours(vectors_df, 5)), ids, vectors
        )
    assert sum(
        table.num_rows for table in tables if "part" in table.column_names
    ) < 45 * len(ids)


def test_neighbours_within_quantization_error_are_ranked_by_exact_similarity(spark):
    angles = np.array([0, *(0.5 - 1e-8 * np.arange(8))])
    vectors = np.column_stack([np.cos(angles), np.sin(angles)])
    vectors_df = spark.createDataFrame(
        pa.table({"id": np.arange(9), "vector": list(vectors)})
    )
    result_df = nearest_neighbours(vectors_df, 5).where("id = 0")
    assert collect_by_key(result_df, "rank", "neighbour") == {
        1: 8,
        2: 7,
        3: 6,
        4: 5,
        5: 4,
    }


def test_clusters_converge_and_match_or_beat_quartile_baseline(spark, data_dir):
    expected = sql_to_pandas(
        data_dir,
        f"""WITH {PRICES},
        pairs AS (
            SELECT *, lag(nav) OVER (PARTITION BY fund_id ORDER BY nav_date) AS earlier
            FROM prices WHERE nav > 0 QUALIFY earlier IS NOT NULL
        )
        SELECT fund_id, avg(abs(nav - earlier) / greatest(nav, earlier) * 100) AS mean_move,
               avg((nav > earlier)::INT) AS up_share
        FROM pairs GROUP BY ALL HAVING count(*) >= 20""",
    )
    merged = joined(
        to_pandas(estimates.fund_risk_clusters(spark, data_dir)), expected, "fund_id"
    )
    assert np.allclose(merged.mean_move, merged.mean_move_expected, rtol=1e-9)
    assert np.allclose(merged.up_share, merged.up_share_expected, rtol=1e-9)
    assert_good_clusters(merged)


@pytest.mark.parametrize("moves", [[1], [1, 2, 50], [0.25] * 9, list(range(41))])
def test_clustering_handles_small_constant_or_evenly_spaced_inputs(spark, moves):
    funds = pd.DataFrame(
        {"fund_id": range(len(moves)), "mean_move": moves, "up_share": 0.5}
    )
    features_df = spark.createDataFrame(pa.table(funds.astype({"mean_move": float})))
    assert_good_clusters(to_pandas(risk_clusters.fund_risk_clusters(features_df)))


def test_lateness_model_brier_score_is_on_par_with_per_fund_baseline(spark, data_dir):
    expected = sql_to_pandas(
        data_dir,
        f"""WITH {PRICE_ROWS},
        examples AS (
            SELECT fund_id, nav_date, min(loaded_at) > {DEADLINE} AS is_late,
                   if(nav_date < DATE '2022-01-01', is_late::INT, NULL) AS known
            FROM price_rows GROUP BY fund_id, nav_date
        )
        SELECT fund_id, nav_date, is_late,
               (coalesce(sum(known) OVER own, 0) + 10 * avg(known) OVER ())
               / (count(known) OVER own + 10) AS baseline
        FROM examples WINDOW own AS (PARTITION BY fund_id) QUALIFY known IS NULL""",
    )
    merged = joined(
        to_pandas(estimates.late_price_model(spark, data_dir)), expected, FUND_DAY
    )
    assert (merged.is_late == merged.is_late_expected).all()
    assert merged.late_probability.between(0, 1).all()
    brier_scores = (
        merged[["late_probability", "baseline"]]
        .sub(merged.is_late, axis=0)
        .pow(2)
        .mean()
    )
    assert brier_scores.late_probability <= 1.02 * brier_scores.baseline


def test_lateness_model_predicts_one_half_without_training_data(spark, tmp_path):
    lateness.LatenessModel.fit(
        lateness.price_arrivals(price_table(spark, [])), str(tmp_path)
    )
    model = lateness.LatenessModel.load(spark, str(tmp_path))
    scored_df = model.score(price_table(spark, [(1, "2030-01-04")]).select(*FUND_DAY))
    assert collect_by_key(scored_df, "fund_id", "late_probability") == {1: 0.5}


def test_restatement_model_auc_is_on_par_with_price_change_baseline(spark, data_dir):
    expected = sql_to_pandas(
        data_dir,
        f"""WITH {PRICE_ROWS},
        loads AS (
            SELECT *, first(nav) OVER (PARTITION BY fund_id, nav_date ORDER BY loaded_at, nav DESC)
                          AS first_nav
            FROM price_rows
        ),
        examples AS (
            SELECT fund_id, nav_date, first_nav,
                   bool_or(abs(nav::DECIMAL(28, 8) - first_nav) * 200 > first_nav) AS restated
            FROM loads WHERE first_nav > 0 GROUP BY ALL
        )
        SELECT *, abs(first_nav - lag(first_nav, 1, first_nav) OVER history) / first_nav AS baseline
        FROM examples WINDOW history AS (PARTITION BY fund_id ORDER BY nav_date)
        QUALIFY nav_date >= DATE '2021-10-01'""",
    )
    merged = joined(
        to_pandas(estimates.restatement_risk_model(spark, data_dir)), expected, FUND_DAY
    )
    assert (merged.first_nav == merged.first_nav_expected).all()
    assert (merged.restated == merged.restated_expected).all() and np.isfinite(
        merged.risk_score
    ).all()
    baseline_auc = area_under_curve(merged.baseline, merged.restated)
    assert area_under_curve(merged.risk_score, merged.restated) >= baseline_auc - 0.02


def test_restatement_weights_move_gradually_from_the_prior(spark, tmp_path):
    def fit_weights(n_restated: int) -> dict[str, float]:
        train_df = spark.range(n_restated).select(lit(True).alias("restated"))
        features = {
            name: lit(float(name == "repeat")) for name in restatements.FEATURES
        }
        fit = restatements.RestatementModel.fit
        return fit(train_df.withColumns(features), str(tmp_path)).weights

    prior_weights, weights_after_one, weights_after_many = map(fit_weights, (0, 1, 30))
    assert prior_weights["move"] > 0.5 and prior_weights["repeat"] == 0
    assert 0 < weights_after_one["repeat"] < weights_after_many["repeat"]


def test_restatement_features_do_not_leak_corrections_or_future_prices(spark):
    rows = [
        (1, f"2022-03-0{n}", value)
        for n, value in enumerate([10, 11, 11, 50, 12], start=1)
    ]
    future_rows = [(1, "2022-03-04", 11.5, "2022-03-09 10:00"), (1, "2022-03-06", 900)]

    def compute_features(nav_rows):
        first_loads_df = restatements.first_loads(price_table(spark, nav_rows))
        return collect_by_key(
            restatements.with_features(first_loads_df),
            "nav_date",
            *restatements.FEATURES,
        )

    assert compute_features(rows).items() < compute_features(rows + future_rows).items()


def test_lending_rate_model_beats_per_security_mean_baseline(spark, sample_dir):
    baseline_query = connect_duckdb(sample_dir).sql("""WITH given AS (
            SELECT cod_isin, ln(taxa_remu) AS rate FROM lent
            WHERE cod_isin IS NOT NULL AND taxa_remu > 0 AND qtde_acoe > 0
        ),
        means AS (SELECT cod_isin, avg(rate) AS mean FROM given GROUP BY ALL)
        SELECT count(*), avg((ln(taxa_remu) - coalesce(mean, (SELECT avg(rate) FROM given))) ^ 2)
        FROM borrowed LEFT JOIN means USING (cod_isin)
        WHERE cod_isin IS NOT NULL AND taxa_remu > 0 AND qtde_acoe_orig > 0""")
    expected_count, baseline_mse = baseline_query.fetchall()[0]
    actual = to_pandas(estimates.lending_rate_model(spark, sample_dir))
    assert len(actual) == expected_count
    assert (
        np.log(actual.expected_rate / actual.taxa_remu.astype(float)) ** 2
    ).mean() < baseline_mse


@pytest.mark.parametrize("given, expected", [([], 1), ([4], 4), ([2, 8, 0, None], 4)])
def test_lending_rate_model_handles_little_or_no_training_data(spark, given, expected):
    lent_rows = [
        {"cod_isin": "A", "qtde_acoe": 100, "taxa_remu": rate} for rate in given
    ]
    borrowed_rows = [
        {"cod_isin": isin, "qtde_acoe_orig": 5, "taxa_remu": 77}
        for isin in ("A", "a", None)
    ]
    rates_df = lending_rates.expected_borrowing_rates(
        make_table(spark, "lent", lent_rows),
        make_table(spark, "borrowed", borrowed_rows),
    )
    actual = collect_by_key(rates_df, "cod_isin", "expected_rate")
    assert actual == pytest.approx({"A": expected, "a": expected})


def test_every_stale_fund_has_estimate_within_prediction_interval(spark, data_dir):
    stale_funds = sql_to_pandas(data_dir, f"WITH {EVENING} SELECT fund_code FROM stale")
    merged = joined(
        to_pandas(estimates.stale_price_estimate(spark, data_dir)),
        stale_funds,
        "fund_code",
    )
    assert (
        (0 < merged.low)
        & (merged.low <= merged.estimate)
        & (merged.estimate <= merged.high)
    ).all()


def test_held_out_price_estimates_beat_forward_fill_baseline(spark, sample_dir):
    as_of = day("2022-03-11")
    ground_truth = sql_to_pandas(
        sample_dir,
        f"""WITH {PRICES} SELECT fund_id::VARCHAR AS fund_code, nav::DOUBLE AS truth
        FROM prices WHERE nav_date = DATE '{as_of}' AND nav > 0 ORDER BY fund_id""",
    ).iloc[::2]
    is_held_out = col("fund_id").isin(ground_truth.fund_code.map(int).tolist())
    nav_df = Sources.in_folder(spark, sample_dir).read("nav")
    train_df = nav_df.where(
        ~(is_held_out & col("nav_date").between("2022-03-05", as_of))
    )

    merged = to_pandas(stale_price_estimate(train_df, as_of)).merge(
        ground_truth, on="fund_code"
    )
    assert len(merged) > 50
    assert merged.truth.between(merged.low, merged.high).mean() >= 0.85
    errors = np.log(
        merged[["estimate", "last_nav"]].astype(float).div(merged.truth, axis=0)
    ).abs()
    assert errors.estimate.median() < errors.last_nav.median()


def test_estimate_recovers_known_beta_and_is_null_for_unpriceable_funds(spark):
    days = list_weekdays(day("2022-01-03"), day("2022-03-11"))
    market = np.cumsum(np.random.default_rng(6).normal(0, 0.01, len(days)))

    def make_price_rows(fund_id, beta, day_indices):
        return [
            (fund_id, days[n], round(100 * np.exp(beta * market[n]), 8))
            for n in day_indices
        ]

    rows = make_price_rows(1, 1, range(len(days))) + make_price_rows(
        2, 1, range(len(days) - 1)
    )
    rows += make_price_rows(3, 2, range(0, len(days) - 5, 3)) + make_price_rows(
        4, 1, [len(days) - 6]
    )
    result_df = stale_price_estimate(
        price_table(spark, [*rows, (5, days[-4], -1)]), days[-1]
    )
    assert collect_by_key(result_df, "fund_code", "estimate") == {
        "3": pytest.approx(100 * np.exp(2 * market[-1])),
        "4": pytest.approx(100 * np.exp(market[-1])),
        "5": None,
    }
    (unpriced,) = [row for row in result_df.collect() if row.fund_code == "5"]
    assert (
        unpriced.low,
        unpriced.high,
        unpriced.market_move_pct,
        unpriced.return_count,
    ) == (None,) * 3 + (0,)


def test_beta_shrinkage_decreases_with_each_return_regardless_of_age(spark):
    days = list_weekdays(day("2020-06-01"), day("2022-03-11"))
    market = 0.01 * (np.arange(len(days)) % 2)
    noise = 0.01 * (np.arange(len(days)) % 3)

    def make_price_rows(fund_id, log_levels, day_indices):
        return [
            (fund_id, days[n], round(100 * np.exp(log_levels[n]), 8))
            for n in day_indices
        ]

    rows = make_price_rows(100, market + noise, range(len(days)))
    rows += make_price_rows(101, market - noise, range(len(days) - 1))
    for n_returns in range(8):
        rows += make_price_rows(
            n_returns, 3 * market, range(len(days) - 6 - n_returns, len(days) - 5)
        )
    # Price this fund every third day so it is excluded from the market return.
    rows += make_price_rows(8, 3 * market, [*range(0, 150, 3), len(days) - 6])
    betas = collect_by_key(
        stale_price_estimate(price_table(spark, rows), days[-1]), "fund_code", "beta"
    )
    beta_increments = np.diff([betas[str(n_returns)] for n_returns in range(8)])
    assert (
        betas["0"] == 1 and (beta_increments > 0).all() and (beta_increments < 1).all()
    )
    assert betas["8"] == pytest.approx(3, abs=0.2)
