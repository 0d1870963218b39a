"""Test models against brute-force NumPy reference implementations and on held-out accuracy."""

import logging

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import Observation
from pyspark.sql.functions import count

from lapsewatch.errors import DataError
from lapsewatch.models import bootstrap, validation
from lapsewatch.models.challenger import fit_forest
from lapsewatch.models.clusters import cluster_customers, fit_clusters
from lapsewatch.models.features import FEATURE_EXPRESSIONS
from lapsewatch.models.logistic import ChurnModel, TrainingSet, fit_churn_model
from lapsewatch.operators.sampling import with_stratified_fold
from lapsewatch.plans import training
from lapsewatch.queries import campaigns, inputs, models, rule
from lapsewatch.queries.snapshots import CUSTOMER_SNAPSHOT_SQL
from lapsewatch.schemas import SNAPSHOT
from tests.made_up_shop import customer
from tests.support import (
    ReferenceModel,
    as_pandas,
    pairwise_auc,
    make_df,
    build_feature_matrix,
    reference_rule_scores,
    run_sql,
    read_stored_table,
)


@pytest.fixture(scope="module")
def everyone(awkward_shop):
    return (
        read_stored_table(awkward_shop, "customer_features")
        .set_index("customer_id")
        .sort_index()
    )


@pytest.fixture(scope="module")
def usable(everyone):
    return everyone.dropna(subset="aov_180d")


@pytest.fixture(scope="module")
def predictions(spark, awkward_shop):
    return index_by_customer(models.churn_probability(spark, awkward_shop))


@pytest.fixture(scope="module")
def held_out(usable, predictions):
    """Return the validation set with model and rule scores computed without Spark."""
    val_set = usable[predictions.split_name == "validation"]
    reference = ReferenceModel(usable[predictions.split_name == "train"])
    return val_set.assign(
        model=reference.probability(val_set), rule=reference_rule_scores(val_set)
    )


def index_by_customer(df):
    return as_pandas(df).set_index("customer_id").sort_index()


def sort_by_score_desc(customers, score_col):
    return customers.sort_values([score_col, "customer_id"], ascending=[False, True])


def lift(customers, score_col, k):
    return (
        sort_by_score_desc(customers, score_col).churn_60d.head(k).mean()
        / customers.churn_60d.mean()
    )


def test_fitted_model_matches_reference_and_round_trips(
    spark, awkward_shop, usable, root
):
    result = training.fit_model(spark, inputs.snapshot_location(awkward_shop), root)
    actual = (
        as_pandas(result.table)
        .set_index("term")
        .loc[[*FEATURE_EXPRESSIONS, "intercept"]]
    )
    reference = ReferenceModel(usable)
    np.testing.assert_allclose(actual.coefficient, reference.coefficients, atol=1e-6)
    np.testing.assert_allclose(actual.feature_mean, [*reference.means, np.nan])
    np.testing.assert_allclose(actual.feature_scale, [*reference.scales, np.nan])
    n_excluded = 400 - len(usable)
    assert result.report == {
        "n_train": len(usable),
        "converged": True,
        "n_set_aside": n_excluded,
    }
    assert ChurnModel.load(spark, root).term_rows() == [
        row[:4] for row in result.table.collect()
    ]


def test_fit_handles_constant_features_and_separable_classes(spark):
    rows = [customer(n, recency=n, spend=0.1, churned=int(n > 14)) for n in range(40)]
    model = fit_churn_model(make_df(spark, rows, SNAPSHOT))
    assert model.scaling.scales[1:] == (1, 1, 1)
    reference = ReferenceModel(pd.DataFrame(rows))
    np.testing.assert_allclose(
        [*model.weights, model.intercept], reference.coefficients, atol=1e-6
    )


def test_fit_reports_non_convergence_at_iteration_limit(spark, caplog):
    rows = [customer(n, recency=n, churned=int(n % 5 < n // 8)) for n in range(40)]
    with caplog.at_level(logging.WARNING):
        model = TrainingSet.of(make_df(spark, rows, SNAPSHOT)).fit(max_iterations=1)
    assert not model.converged
    assert "did not converge" in caplog.text


@pytest.mark.parametrize("n_customers", [0, 3])
def test_training_requires_both_classes(spark, n_customers):
    with pytest.raises(DataError, match="lacks a class"):
        fit_churn_model(make_df(spark, map(customer, range(n_customers)), SNAPSHOT))


def test_model_is_fit_on_training_split_only(usable, predictions):
    reference = ReferenceModel(usable[predictions.split_name == "train"])
    np.testing.assert_allclose(
        predictions.churn_probability, reference.probability(usable), atol=1e-6
    )


def test_scaling_is_fit_on_training_split_only(spark, awkward_shop, usable):
    actual = index_by_customer(models.standardize_features(spark, awkward_shop))
    x_train = build_feature_matrix(usable[actual.split_name == "train"])
    expected = (build_feature_matrix(usable) - x_train.mean(axis=0)) / x_train.std(
        axis=0
    )
    np.testing.assert_allclose(actual.filter(like="_z"), expected, atol=1e-9)


def test_model_and_rule_are_evaluated_on_same_validation_set(
    spark, awkward_shop, held_out
):
    path = inputs.snapshot_location(awkward_shop)
    rows = training.compare_with_rule(spark, path, ks=[10, 50, 1000]).table.collect()
    assert len(rows) == 6
    for row in rows:
        auc = pairwise_auc(held_out[row.scorer], held_out.churn_60d)
        expected = (len(held_out), lift(held_out, row.scorer, row.k), auc)
        assert (row.n_validation, row.lift, row.auc) == pytest.approx(expected)


@pytest.mark.parametrize("query", [models.model_vs_rule, models.model_gain_interval])
def test_lift_gain_equals_model_lift_minus_rule_lift(
    spark, awkward_shop, held_out, query
):
    actual = {row.k: row.lift_gain for row in query(spark, awkward_shop).collect()}
    ks = (100, 200, 500, 1000)
    assert actual == pytest.approx(
        {k: lift(held_out, "model", k) - lift(held_out, "rule", k) for k in ks}
    )


def test_gain_interval_matches_full_bootstrap(spark):
    rng, n, k = np.random.default_rng(3), 3000, 300
    churned = (rng.random(n) < 0.4).astype("int32")
    noisy_scores = {
        "model": churned + rng.normal(0, 1, n),
        "rule": churned + rng.normal(0, 3, n),
    }
    scores = pd.DataFrame(
        {"customer_id": range(n), "churn_60d": churned, **noisy_scores}
    )
    replicates = (
        scores.sample(n, replace=True, random_state=seed) for seed in range(600)
    )
    gains = [
        lift(sample, "model", k) - lift(sample, "rule", k) for sample in replicates
    ]
    actual = bootstrap.gain_interval(spark.createDataFrame(scores), [k]).first()
    expected = np.quantile(gains, [0.025, 0.975])
    np.testing.assert_allclose(
        [actual.gain_lower, actual.gain_upper], expected, atol=0.04
    )
    assert actual.model_justified


def test_cross_validation_uses_out_of_fold_predictions(spark, awkward_shop, usable):
    path = inputs.snapshot_location(awkward_shop)
    result = training.cross_validate(spark, path, penalties=[1, 10_000], n_folds=3)
    folds = index_by_customer(
        with_stratified_fold(spark.read.parquet(path).dropna(), 3)
    ).fold
    rows = result.table.collect()
    assert len(rows) == 6
    for row in rows:
        fold = usable[folds == row.fold]
        probabilities = ReferenceModel(
            usable[folds != row.fold], row.penalty
        ).probability(fold)
        loss = -np.log(
            np.where(fold.churn_60d, probabilities, 1 - probabilities)
        ).mean()
        expected = (len(fold), pairwise_auc(probabilities, fold.churn_60d), loss)
        assert (row.n_validation, row.auc, row.log_loss) == pytest.approx(
            expected, abs=1e-5
        )
    assert result.report["best_penalty"] == 1


def test_fits_one_model_per_segment_with_both_classes(spark, everyone):
    edges = np.sort(everyone.monetary_180d)[[133, 266]]
    segment = pd.cut(
        everyone.monetary_180d, [0, *edges, np.inf], labels=["low", "mid", "high"]
    )
    customers = everyone.assign(churn_60d=everyone.churn_60d.where(segment != "mid", 0))
    snapshot = spark.createDataFrame(customers.reset_index())
    actual = as_pandas(validation.fit_segment_coefficients(snapshot))
    assert set(actual.value_segment) == {"low", "high"}
    for name, terms in actual.groupby("value_segment"):
        reference = ReferenceModel(customers[segment == name].dropna())
        coefficients = terms.set_index("term").coefficient[
            [*FEATURE_EXPRESSIONS, "intercept"]
        ]
        np.testing.assert_allclose(coefficients, reference.coefficients, atol=1e-6)


def test_out_of_time_scoring_reuses_training_scaling(spark, awkward_shop, usable):
    later_snapshot = run_sql(CUSTOMER_SNAPSHOT_SQL, awkward_shop).to_pandas().dropna()
    later_snapshot = later_snapshot.set_index("customer_id").sort_index()
    actual = index_by_customer(models.out_of_time_scoring(spark, awkward_shop))
    assert actual.seen_in_training.to_dict() == {
        n: n in usable.index for n in later_snapshot.index
    }
    expected = ReferenceModel(usable).probability(later_snapshot)
    np.testing.assert_allclose(actual.churn_probability, expected, atol=1e-6)


def test_pricing_backtest(spark, awkward_shop, usable):
    probabilities = {
        "saved_by_score": reference_rule_scores(usable),
        "saved_by_model": ReferenceModel(usable).probability(usable),
        "saved_by_outcome": usable.churn_60d,
    }
    ranked = sort_by_score_desc(usable.assign(**probabilities), "saved_by_score")
    cumulative = (
        ranked[list(probabilities)].mul(0.1 * ranked.monetary_180d, axis=0).cumsum()
    )
    actual = as_pandas(
        campaigns.campaign_value_backtest(spark, awkward_shop)
    ).sort_values("k")
    assert dict(zip(actual.k, actual.total_cost)) == {
        50: 250,
        100: 500,
        200: 1000,
        300: 1500,
    }
    np.testing.assert_allclose(
        actual[list(probabilities)], cumulative.iloc[actual.k - 1], rtol=1e-6
    )


def test_forest_validation_auc_is_comparable_to_baseline(spark, sample_shop):
    result = training.train_challenger(spark, inputs.snapshot_location(sample_shop))
    actual = index_by_customer(result.table).query("split_name == 'validation'")
    auc_by_scorer = {row["scorer"]: row["auc"] for row in result.report["validation"]}
    auc = pairwise_auc(actual.churn_probability, actual.churn_60d)
    assert auc_by_scorer["challenger"] == pytest.approx(auc)
    assert auc > auc_by_scorer["baseline"] - 0.03
    assert actual.churn_probability.mean() == pytest.approx(
        actual.churn_60d.mean(), abs=0.05
    )


def test_forest_learns_feature_interaction_without_main_effects(spark):
    rng = np.random.default_rng(5)
    pairs = zip(rng.integers(0, 181, 3000).tolist(), rng.uniform(1, 200, 3000).tolist())
    rows = [
        customer(n, r, 1, s, int((r > 90) == (s > 100)))
        for n, (r, s) in enumerate(pairs)
    ]
    forest = fit_forest(make_df(spark, rows[:2000], SNAPSHOT))
    actual = as_pandas(forest.score(make_df(spark, rows[2000:], SNAPSHOT)))
    assert pairwise_auc(actual.churn_probability, actual.churn_60d) > 0.95


def test_forest_scores_in_session_with_observed_metrics(spark):
    rows = [customer(n, recency=10 + 160 * (n % 2), churned=n % 2) for n in range(200)]
    # Repartition because Spark scores a local relation without serializing the model to tasks.
    customers = make_df(spark, rows, SNAPSHOT).repartition(2)
    observation = Observation()
    customers.observe(observation, count("*").alias("n")).collect()
    assert observation.get == {"n": 200}
    actual = index_by_customer(fit_forest(customers).score(customers))
    assert (actual.churn_probability > 0.5).to_dict() == {
        n: n % 2 == 1 for n in range(200)
    }


def test_calibration_matches_isotonic_regression(spark, awkward_shop, everyone):
    scores = reference_rule_scores(everyone)
    pooled = everyone.churn_60d.groupby(scores).agg(["sum", "count"])
    sums, counts = (np.concatenate([[0], pooled[name].cumsum()]) for name in pooled)
    # Max-min formula: the fit at i is the max over start <= i of the min over end >= i
    # of the mean label from start to end.
    fitted = [
        ((sums[i:] - sums[:i, None]) / (counts[i:] - counts[:i, None]))
        .min(axis=1)
        .max()
        for i in range(1, len(sums))
    ]
    actual = index_by_customer(rule.rule_score_calibration(spark, awkward_shop))
    expected = scores.map(dict(zip(pooled.index, fitted)))
    np.testing.assert_allclose(actual.calibrated_probability, expected, atol=1e-12)


def squared_distances(points, centroids):
    return ((points[:, None] - centroids) ** 2).sum(axis=2)


def best_kmeans_cost(points, k):
    rng, costs = np.random.default_rng(0), []
    for _ in range(60):
        centroids = rng.choice(np.unique(points, axis=0), k, replace=False)
        for _ in range(30):
            assignments = squared_distances(points, centroids).argmin(axis=1)
            centroids = np.array(
                [points[assignments == n].mean(axis=0) for n in set(assignments)]
            )
        costs.append(squared_distances(points, centroids).min(axis=1).sum())
    return min(costs)


def test_clusters_are_near_optimal_and_numbered_by_spend(spark, awkward_shop, everyone):
    actual = index_by_customer(models.rfm_clusters(spark, awkward_shop))
    features = np.log1p(everyone[["monetary_180d", "frequency_180d"]]).join(
        everyone.recency_days
    )
    standardized = (features - features.mean()) / features.std(ddof=0)
    centroids = standardized.groupby(actual.cluster_id).mean()
    assert list(centroids.sort_values("monetary_180d").index) == [0, 1, 2, 3]
    sq_distances = squared_distances(standardized.to_numpy(), centroids.to_numpy())
    assigned_sq_distances = sq_distances[np.arange(len(actual)), actual.cluster_id]
    np.testing.assert_allclose(
        actual.distance, np.sqrt(assigned_sq_distances), atol=1e-7
    )
    assert (assigned_sq_distances <= sq_distances.min(axis=1)).mean() >= 0.99
    assert assigned_sq_distances.sum() <= 1.15 * best_kmeans_cost(
        standardized.to_numpy(), 4
    )


def test_fewer_distinct_customers_than_clusters(spark):
    rows = [customer(1, spend=900.0), customer(2), customer(3)]
    actual = sorted(cluster_customers(make_df(spark, rows, SNAPSHOT)).collect())
    assert [row.cluster_id for row in actual] == [1, 0, 0]
    assert [row.distance for row in actual] == pytest.approx([0, 0, 0], abs=1e-9)


def test_clustering_reports_convergence_status(spark, caplog):
    rows = [customer(n, n % 181, 1 + n % 7, 1.01**n) for n in range(600)]
    customers = make_df(spark, rows, SNAPSHOT)
    assignments, one_pass_fit = fit_clusters(customers, n_starts=1, max_passes=1)
    assert not one_pass_fit.converged and "did not converge" in caplog.text
    assert one_pass_fit.cost == pytest.approx(
        sum(row.distance**2 for row in assignments.collect())
    )
    _, full_fit = fit_clusters(customers, n_starts=2)
    assert full_fit.converged and full_fit.cost < one_pass_fit.cost
