import numpy as np
import pytest
from numpy.testing import assert_allclose
from pyspark.errors import PySparkException
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql.functions import array

from cohortwise.functions.frames import create_small_df
from cohortwise.operators import logistic, validation
from cohortwise.operators.logistic import ModelSpec, fit_models
from cohortwise.operators.newton import ModelVariant, logistic_regression
from cohortwise.operators.passes import run_on_block
from cohortwise.operators.propensity import train_propensity_models
from cohortwise.operators.scoring import score_customers, get_top_contributions
from cohortwise.sources.outputs import write_parquet
from tests import brute_force as brute
from tests.tables import customers, to_sorted_pandas, collect_sorted_rows

MODEL_SCHEMA = (
    "cluster INT, features ARRAY<STRING>, means ARRAY<DOUBLE>, scales ARRAY<DOUBLE>, "
    "coefficients ARRAY<DOUBLE>, intercept DOUBLE"
)


def make_classification_data(
    n_samples: int, seed: int = 0
) -> tuple[np.ndarray, np.ndarray]:
    """Generate three features on very different scales, the last constant, and labels that depend on the first two."""
    rng = np.random.default_rng(seed)
    signal = rng.normal(size=(n_samples, 2))
    labels = (rng.random(n_samples) < 1 / (1 + np.exp(2 - signal @ [1.5, -1]))).astype(
        int
    )
    return (
        np.column_stack([signal * [1e6, 1e-3] + [5e8, 0], np.full(n_samples, 0.1)]),
        labels,
    )


def test_training_eligibility_reports_each_skip_reason(spark):
    labels = [0, 1] * 50 + ([0, 1] * 50)[:99] + [None] + [0] * 100 + [0] * 80 + [1] * 20
    df = customers(
        spark, range(400), cluster=np.repeat([-1, 0, 1, 2], 100), responded=labels
    )
    assert collect_sorted_rows(
        validation.check_training_eligibility(df, ModelSpec.of(df, "cluster"))
    ) == [
        (-1, 100, 100, 50, "noise", None, None),
        (0, 100, 99, 49, "too_small", None, None),
        (1, 100, 100, 0, "single_class", None, None),
        (2, 100, 100, 20, "trained", 2.5, 0.625),
    ]


def test_stratified_folds_with_uneven_class_counts(spark, many_tasks):
    df = customers(spark, range(13), cluster=[0] * 13, responded=[0] * 7 + [1] * 6)
    folds = to_sorted_pandas(
        validation.stratified_folds(df, ModelSpec.of(df, "cluster", min_labelled=1))
    )
    assert list(folds.fold) == [0, 0, 1, 1, 2, 3, 4, 0, 1, 2, 2, 3, 4]


def test_auc_gives_tied_scores_half_credit(spark, many_tasks):
    df = customers(
        spark, [0.1, 0.4, 0.4, 0.8, 0.3], team=[0, 0, 0, 0, 1], label=[0, 0, 1, 1, 1]
    )
    assert collect_sorted_rows(validation.compute_auc(df, ["team"], "x0", "label")) == [
        (0, 2, 2, 0.875),
        (1, 1, 0, None),
    ]


def test_model_matches_known_scores_before_and_after_saving(spark, tmp_path):
    bought = [True] * 10 + [False] * 70 + [True] * 10 + [False] * 10
    df = customers(spark, [-1] * 80 + [1] * 20, cluster=[0] * 100, bought=bought)
    models_df = train_propensity_models(df, target="bought").models
    assert_allclose(
        [*models_df.first().coefficients, models_df.first().intercept],
        [0.747366, -0.167190],
        atol=1e-6,
    )
    scores = to_sorted_pandas(score_customers(df, models_df, target="bought"))
    assert_allclose(scores.propensity_score[[0, 99]], [0.367985, 0.790434], atol=1e-6)
    assert scores.equals(
        to_sorted_pandas(
            score_customers(
                df, write_parquet(models_df, str(tmp_path)), target="bought"
            )
        )
    )


def test_logistic_regression_matches_mllib(spark):
    features, labels = make_classification_data(400)
    weights = 400 / (2 * np.where(labels == 1, labels.sum(), 400 - labels.sum()))
    df = customers(
        spark, brute.z_scores(features[:, :2]), 1, label=labels, weight=weights
    )
    estimator = LogisticRegression(
        regParam=1 / 400, standardization=False, weightCol="weight", tol=1e-12
    )
    expected = estimator.fit(
        df.withColumn("features", array_to_vector(array("x0", "x1")))
    )
    model = run_on_block(
        logistic_regression(ModelVariant()),
        np.vstack([labels, np.zeros(400), features.T]),
    )
    assert model["intercept"] == pytest.approx(expected.intercept, abs=1e-6)
    assert_allclose(model["coefficients"], [*expected.coefficients, 0], atol=1e-6)


def test_logistic_regression_converges_on_separable_data_with_outlier():
    features = np.append(np.random.default_rng(0).normal(size=5_000), 1e4)[:, None]
    labels = (features[:, 0] > 3).astype(int)
    model = run_on_block(
        logistic_regression(ModelVariant()),
        np.vstack([labels, np.zeros(5_001), features.T]),
    )
    assert_allclose(
        [model["intercept"], *model["coefficients"]],
        brute.fit_logistic_regression(features, labels),
        atol=1e-7,
    )


def test_distributed_fit_of_large_groups_matches_reference(spark, monkeypatch):
    monkeypatch.setattr(logistic, "MAX_VALUES_PER_TASK", 900)
    monkeypatch.setattr(logistic, "MAX_FITS_PER_PASS", 4)
    features, labels = make_classification_data(2_000)
    groups = np.repeat([0, 1, 2, 3], [900, 500, 400, 200])
    folds = np.arange(2_000) % 5
    labels[groups == 2] = 0
    df = customers(spark, features, cluster=groups, responded=labels, fold=folds)
    models = fit_models(
        df,
        ModelSpec(("cluster",), ("x0", "x1", "x2")),
        [ModelVariant(), ModelVariant(2, 0.01)],
    ).collect()
    assert sorted(model.cluster for model in models) == [0, 0, 1, 1, 3, 3]
    for model in models:
        train_mask = (groups == model.cluster) & (folds != model.held_out)
        assert (model.n_labelled, model.scales[2]) == (train_mask.sum(), 1)
        expected = brute.fit_logistic_regression(
            features[train_mask], labels[train_mask], model.c
        )
        assert_allclose([model.intercept, *model.coefficients], expected, atol=1e-8)


@pytest.mark.parametrize(
    ("value", "label", "message"),
    [(np.nan, 1, "x0 has missing"), (1, 9, "must be 0, 1 or null")],
)
def test_rejects_invalid_training_rows(spark, value, label, message):
    df = customers(spark, [0, value], cluster=[0, 0], responded=[0, label])
    with pytest.raises(PySparkException, match=message):
        fit_models(df, ModelSpec.of(df, "cluster"))


def test_scores_saturate_at_zero_or_one_when_contributions_overflow(spark):
    models_df = create_small_df(
        spark,
        [(0, ["x1", "x0"], [0.0, 0.0], [1e-320, 1e-320], [-1e300, 1e300], 0.0)],
        MODEL_SCHEMA,
    )
    scores_df = score_customers(
        customers(spark, [[9, 1], [1, 9]], cluster=[0, 0]), models_df
    )
    assert collect_sorted_rows(scores_df) == [(0, 0, 1.0, 10), (1, 0, 0.0, 1)]


def test_large_finite_contributions_are_not_clipped(spark):
    models_df = create_small_df(
        spark,
        [(0, ["x0", "x1"], [1.0, 0.0], [1e-100, 4.0], [1e100, 2.0], 0.0)],
        MODEL_SCHEMA,
    )
    top_contributions = to_sorted_pandas(
        get_top_contributions(customers(spark, [[4, 6]], cluster=[0]), models_df),
        "position",
    )
    assert_allclose(top_contributions.contribution, [3e200, 3])


def test_scoring_returns_empty_without_models_and_raises_on_missing_feature(spark):
    df = customers(spark, [1], cluster=[0])
    assert (
        collect_sorted_rows(
            score_customers(df, create_small_df(spark, [], MODEL_SCHEMA))
        )
        == []
    )
    with pytest.raises(PySparkException, match="logins"):
        score_customers(
            df,
            create_small_df(
                spark, [(0, ["logins"], [0.0], [1.0], [1.0], 0.0)], MODEL_SCHEMA
            ),
        )
