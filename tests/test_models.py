"""Tests for model quality on held-out data and for the SVM solver against a reference dual solution."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from feedmill.jobs import learning
from feedmill.jobs.sql import load_statement
from feedmill.models.boosting import BoostedTrees, BoostingParams
from feedmill.models.calibration import CalibratedSvm
from feedmill.models.features import FeatureScaler
from feedmill.models.hinge import ConvergenceError
from feedmill.models.passes import row_matrices
from feedmill.models.svm import SvmModel, SvmParams, fit_svm
from feedmill.sources.tables import read_table, table_path
from tests.support import assert_same_rows, run_sql


@pytest.fixture(scope="module")
def factors(data_dir):
    pdf = pd.read_parquet(table_path(data_dir, "factor_rows")).replace(
        [np.inf, -np.inf], np.nan
    )
    return (
        pdf.assign(early=pdf.observed_at < learning.FIRST_TEST_DAY)
        .set_index("sample_id")
        .sort_index()
    )


def run_job(job, spark, data_dir):
    return job(spark, data_dir).toPandas().set_index("sample_id").sort_index()


def standardise(factors, train_mask):
    x = factors[learning.FACTORS]
    return ((x - x[train_mask].mean()) / x[train_mask].std(ddof=0)).fillna(0).to_numpy()


def r_squared(prediction, label):
    return 1 - ((prediction - label) ** 2).mean() / label.var(ddof=0)


@pytest.mark.parametrize(
    ("job", "label", "least"),
    [
        (learning.svm_linear_classify, "rises", 0.84),
        (learning.svm_rbf_classify, "regime", 0.62),
        (learning.boosted_classify, "regime", 0.83),
    ],
)
def test_classifier_accuracy_on_held_out_days(
    spark, data_dir, factors, job, label, least
):
    result = run_job(job, spark, data_dir)
    has_label = factors[label].notna()
    assert result.is_train.equals(factors.early & has_label)
    accuracy = (result.prediction == factors[label])[~factors.early & has_label].mean()
    assert np.allclose(result.test_accuracy, accuracy) and accuracy >= least
    if "probabilities" in result:
        probabilities = np.stack(result.probabilities)
        assert (
            np.allclose(probabilities.sum(axis=1), 1)
            and (probabilities.argmax(axis=1) == result.prediction).all()
        )


@pytest.mark.parametrize(
    ("job", "least"),
    [
        (learning.svm_regress, 0.68),
        (learning.svm_nu_regress, 0.68),
        (learning.boosted_regress, 0.62),
    ],
)
def test_regressor_r_squared_on_held_out_days(spark, data_dir, factors, job, least):
    result = run_job(job, spark, data_dir)
    score = r_squared(
        result.prediction[~factors.early], factors.next_return[~factors.early]
    )
    assert (
        np.isfinite(result.prediction).all()
        and np.allclose(result.test_r2, score)
        and score >= least
    )


def test_one_class_svm_flags_outliers(spark, data_dir, factors):
    is_outlier = run_job(learning.svm_one_class, spark, data_dir).prediction == -1
    norms = np.linalg.norm(standardise(factors, factors.early), axis=1)
    assert 0.45 <= is_outlier[factors.early].mean() <= 0.55
    assert is_outlier[norms > 4].mean() >= 0.9 and is_outlier[norms < 1.8].mean() <= 0.1


def test_tree_dump_supports_standalone_prediction(spark, data_dir, factors):
    nodes = {
        (node.tree_no, node.node_no): node
        for node in learning.boosted_model_dump(spark, data_dir).collect()
    }

    def predict_tree(tree_no, row, node_no=0):
        node = nodes[tree_no, node_no]
        if node.feature is None:
            return node.leaf_value
        return predict_tree(
            tree_no,
            row,
            node.left_node if row[node.feature] <= node.threshold else node.right_node,
        )

    test_set = factors[~factors.early]
    rows = test_set[learning.FACTORS].fillna(0).to_dict("records")
    predictions = [
        sum(predict_tree(tree_no, row) for tree_no in range(20)) for row in rows
    ]
    split_nodes = [node for node in nodes.values() if node.feature]
    children = [
        (node.tree_no, child)
        for node in split_nodes
        for child in (node.left_node, node.right_node)
    ]
    assert sorted(children + [(tree_no, 0) for tree_no in range(20)]) == sorted(nodes)
    assert r_squared(np.array(predictions), test_set.next_return) >= 0.55


def test_kernel_selection_maximises_validation_accuracy(spark, data_dir):
    ranking = learning.svm_kernel_selection(spark, data_dir).toPandas()
    assert (
        len(ranking.groupby(["form", "kernel"])) == 8
        and (ranking.test_accuracy > 0.8).all()
    )
    assert ranking.validation_accuracy[ranking.is_best].tolist() == [
        ranking.validation_accuracy.max()
    ]


def test_book_model_labels_next_mid_price_move_and_beats_majority_baseline(
    spark, data_dir
):
    result_df = learning.book_signal_model(spark, data_dir)
    labels_sql = f"""
        WITH mids AS MATERIALIZED (
            SELECT trade_date, symbol, packed_time, bid_prices[1] + ask_prices[1] AS mid
            FROM ({load_statement("book_depth_replay").replace("[1:10]", "[1:5]")}) WHERE mid IS NOT NULL)
        SELECT trade_date, symbol, packed_time,
               (SELECT (arg_min(later.mid, later.packed_time) > now.mid)::INT FROM mids later
                WHERE later.trade_date = now.trade_date AND later.symbol = now.symbol
                  AND later.packed_time > now.packed_time AND later.mid <> now.mid) AS rises
        FROM mids now"""
    assert_same_rows(
        result_df.select("trade_date", "symbol", "packed_time", "rises"),
        run_sql(labels_sql, data_dir),
    )
    assert result_df.first().test_accuracy > result_df.first().majority_accuracy


def solve_svm_dual(gram, labels, cost):
    """Return exact soft-margin decision values, solving the dual by SMO with maximal violating pair selection."""
    dual_coef = np.zeros(len(labels))
    lower = np.minimum(labels * cost, 0)
    upper = np.maximum(labels * cost, 0)
    while True:
        grad = labels - gram @ dual_coef
        i = np.where(dual_coef < upper, grad, -np.inf).argmax()
        j = np.where(dual_coef > lower, grad, np.inf).argmin()
        if grad[i] - grad[j] < 1e-7:
            return gram @ dual_coef + grad[i]
        curvature = max(gram[i, i] + gram[j, j] - 2 * gram[i, j], 1e-12)
        step = min(
            (grad[i] - grad[j]) / curvature,
            upper[i] - dual_coef[i],
            dual_coef[j] - lower[j],
        )
        dual_coef[[i, j]] += [step, -step]


@pytest.fixture(scope="module")
def rings(spark):
    x = np.random.default_rng(3).normal(size=(120, 2))
    x = (x - x.mean(axis=0)) / x.std(axis=0)
    target = (
        x[:, 0] + x[:, 1] ** 2 + np.random.default_rng(4).normal(scale=0.3, size=120)
    )
    return pd.DataFrame(
        {
            "a": x[:, 0],
            "b": x[:, 1],
            "target": target,
            "label": np.where(target > 1, 1, -1),
        }
    )


@pytest.mark.parametrize("kernel", ["linear", "rbf"])
def test_classifier_matches_exact_dual_solution(spark, rings, tmp_path, kernel):
    df = spark.createDataFrame(rings)
    x = rings[["a", "b"]].to_numpy()
    fit_svm(df, ["a", "b"], "label", SvmParams(kernel=kernel, tolerance=1e-4)).save(
        spark, f"{tmp_path}/model"
    )
    decisions = (
        SvmModel.load(spark, f"{tmp_path}/model").predict(df).toPandas().decision
    )
    gram = (
        x @ x.T
        if kernel == "linear"
        else np.exp(-((x[:, None] - x) ** 2).sum(axis=2) / 2)
    )
    assert (
        np.abs(decisions - solve_svm_dual(gram, rings.label.to_numpy(), 1.0)).max()
        < 0.02
    )


def test_default_training_converges_within_tolerance_of_optimum(spark, rings):
    x = rings[["a", "b"]].to_numpy()
    labels = rings.label.to_numpy()

    def primal_objective(decisions):
        weights = np.linalg.lstsq(x, decisions - decisions.mean())[0]
        return weights @ weights / 2 + np.maximum(1 - labels * decisions, 0).sum()

    model = fit_svm(
        spark.createDataFrame(rings), ["a", "b"], "label", SvmParams(kernel="linear")
    )
    optimum = primal_objective(solve_svm_dual(x @ x.T, labels, 1.0))
    assert (
        primal_objective(x @ model.coefficients[0] + model.biases[0]) <= 1.001 * optimum
    )


def test_nu_bounds_fraction_of_margin_errors(spark, rings):
    df = spark.createDataFrame(rings)
    predictions = (
        fit_svm(df, ["a", "b"], "label", SvmParams("nu_svc", nu=0.4))
        .predict(df)
        .toPandas()
    )
    margins = predictions.decision * predictions.label
    assert (margins < 0.95).mean() <= 0.4 <= (margins < 1.05).mean()
    regressor = fit_svm(
        df, ["a", "b"], "target", SvmParams("nu_svr", "poly", degree=2, coef0=1)
    )
    assert df.agg(regressor.score(F.col("target"))).first()[0] > 0.9


def test_svm_fits_single_class_with_constant_and_missing_features(spark):
    df = spark.createDataFrame(
        [(1.0, None, 7)] * 5 + [(1.0, float("nan"), None)],
        "a double, b double, label int",
    )
    assert {
        row.prediction
        for row in fit_svm(df, ["a", "b"], "label", SvmParams()).predict(df).collect()
    } == {7}


def test_tree_aggregation_sums_across_partitions(spark):
    with row_matrices(
        spark.range(0, 1000, 1, 40).select(F.col("id").cast("double"))
    ) as matrices:
        assert matrices.total(lambda matrix: matrix.sum(axis=0)).tolist() == [499_500]


@pytest.mark.parametrize(
    "options",
    [
        {"nu": 0},
        {"nu": 1.1},
        {"c": -1},
        {"kernel": "cubic"},
        {"form": "svc"},
        {"gamma": 0},
    ],
)
def test_invalid_svm_params_are_rejected(options):
    with pytest.raises(ValueError, match=next(iter(options))):
        SvmParams(**options)


def test_class_probabilities_are_calibrated_on_held_out_days(spark, data_dir, factors):
    result = run_job(learning.svm_class_probabilities, spark, data_dir)
    probabilities = np.stack(result.probabilities)
    test_mask = (~factors.early & factors.regime.notna()).to_numpy()
    assert (
        np.allclose(probabilities.sum(axis=1), 1)
        and (probabilities.argmax(axis=1) == result.prediction).all()
    )
    log_loss = -np.log(
        probabilities[test_mask, factors.regime[test_mask].astype(int)]
    ).mean()
    assert np.allclose(result.test_log_loss, log_loss) and log_loss <= 0.7


def test_class_unseen_in_training_has_zero_probability(spark):
    df = spark.range(40, numPartitions=1).selectExpr("id x", "if(id < 20, 0, 2) y")
    model = CalibratedSvm.fit(
        fit_svm(df, ["x"], "y", SvmParams(kernel="linear")), df, "y"
    )
    predictions = model.predict(df, [0, 1, 2]).collect()
    assert all(
        row.prediction == row.y and row.probabilities[1] == 0 for row in predictions
    )


def test_fit_svm_raises_on_non_convergence(spark, small_data_dir):
    df = read_table(spark, small_data_dir, "factor_rows")
    with pytest.raises(ConvergenceError, match="2 passes"):
        fit_svm(df, ["f1"], "rises", SvmParams(kernel="linear", max_passes=2))


def test_boosted_trees_are_independent_of_input_partitioning(spark):
    def fit_and_dump_trees(num_partitions):
        df = spark.range(0, 30_000, 1, num_partitions).select(
            F.sin("id").alias("x"), F.exp(F.sin("id")).alias("y")
        )
        (ensemble,) = BoostedTrees.fit(
            df, FeatureScaler.none(["x"]), "y", BoostingParams(trees=1, max_depth=2)
        ).ensembles
        return ensemble.toDebugString.splitlines()[1:]

    assert fit_and_dump_trees(2) == fit_and_dump_trees(5)
