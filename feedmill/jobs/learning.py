"""ML jobs for factor data and order books. Models are trained on earlier days and evaluated on later days."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedmill.functions.missing import finite_or_null
from feedmill.functions.temporal import timestamp_ntz_literal
from feedmill.jobs.feeds import read_feeds
from feedmill.models import scores
from feedmill.models.boosting import BoostedTrees, BoostingParams, dump_trees
from feedmill.models.calibration import CalibratedSvm
from feedmill.models.features import FeatureScaler
from feedmill.models.kernels import KERNELS
from feedmill.models.linear import LinearModel
from feedmill.models.svm import SvmModel, SvmParams, compare_svms, fit_svm, fit_svms
from feedmill.operators import book_signals
from feedmill.operators.order_life import build_order_events, compute_order_steps
from feedmill.operators.snapshots import build_depth_snapshots
from feedmill.plans.storage import materialize, new_scratch_path
from feedmill.sinks.partitioned import Table
from feedmill.sources.tables import read_table, stream_table
from feedmill.streaming.scoring import ModelScorer

FACTORS = [f"f{number}" for number in range(1, 9)]
REGIMES = [0, 1, 2]
VALIDATION_START = "2024-03-05 13:00:00"
FIRST_TEST_DAY = "2024-03-06"

DEPLOYED_MODEL = LinearModel(
    dict(zip(FACTORS, [1.2, -1.8, 0.3, 0.05, 0.002, -0.04, -0.0001, 0.1])),
    intercept=-0.2,
    threshold=1e-9,
)
RISE_LINEAR_MODEL = LinearModel({"f1": 1.0, "f2": -2.0})
RETURN_LINEAR_MODEL = LinearModel({"f1": 0.8, "f2": -1.0})


def svm_linear_classify(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict ``rises`` with a linear SVM classifier and report margins and test accuracy."""
    predictions = _with_accuracy(
        _predict_with_svm(spark, data_dir, "rises", SvmParams(kernel="linear")),
        F.col("rises"),
    )
    return predictions.select(
        "sample_id",
        "is_train",
        F.col("decision").alias("margin"),
        "prediction",
        "test_accuracy",
    )


def svm_rbf_classify(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict ``regime`` with an RBF-kernel SVM classifier and report test accuracy."""
    predictions = _with_accuracy(
        _predict_with_svm(spark, data_dir, "regime", SvmParams()), F.col("regime")
    )
    return predictions.select("sample_id", "is_train", "prediction", "test_accuracy")


def svm_class_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict ``regime`` probabilities with a calibrated RBF-kernel SVM and report test log loss."""
    samples = _read_factor_rows(spark, data_dir)
    model_dir = new_scratch_path(spark, "calibrated-svm")
    label = F.when(F.col("regime").isin(REGIMES), F.col("regime"))
    is_train = (_is_train_period() & label.isNotNull()).alias("is_train")
    train_df = samples.filter(is_train)
    CalibratedSvm.fit(
        fit_svm(train_df, FACTORS, "regime", SvmParams()), train_df, "regime"
    ).save(spark, model_dir)
    predictions = CalibratedSvm.load(spark, model_dir).predict(samples, REGIMES)
    scored = scores.with_scores(
        predictions,
        ~_is_train_period(),
        test_log_loss=scores.log_loss(F.get("probabilities", label)),
    )
    return scored.select(
        "sample_id", is_train, "probabilities", "prediction", "test_log_loss"
    )


def svm_regress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict ``next_return`` with RBF-kernel support vector regression and report test R-squared."""
    return _with_r_squared(
        _predict_with_svm(spark, data_dir, "next_return", SvmParams(form="epsilon_svr"))
    )


def svm_nu_regress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict ``next_return`` with nu-SVR, which sizes its epsilon tube to contain half of the training samples."""
    return _with_r_squared(
        _predict_with_svm(
            spark, data_dir, "next_return", SvmParams(form="nu_svr", nu=0.5)
        )
    )


def svm_one_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect outliers with a one-class SVM whose boundary encloses the most typical half of the training samples."""
    predictions = _predict_with_svm(
        spark, data_dir, None, SvmParams(form="one_class", nu=0.5)
    )
    return predictions.select(
        "sample_id", _is_train_period().alias("is_train"), "decision", "prediction"
    )


def svm_kernel_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare C-SVC and nu-SVC models of ``rises`` across four kernels and save the best by validation accuracy.

    The validation set is the afternoon before the test period, so test accuracy is unbiased for the selected model too.
    """
    samples = _read_factor_rows(spark, data_dir).filter(F.col("rises").isNotNull())
    is_train = F.col("observed_at") < timestamp_ntz_literal(VALIDATION_START)
    samples = samples.withColumn(
        "role",
        F.when(is_train, "train")
        .when(_is_train_period(), "validation")
        .otherwise("test"),
    )
    param_grid = [
        SvmParams(form, kernel) for form in ("c_svc", "nu_svc") for kernel in KERNELS
    ]
    models = fit_svms(
        samples.filter(F.col("role") == "train"), FACTORS, "rises", param_grid
    )

    output_dir = new_scratch_path(spark, "svm-selection")
    splits = ["train", "validation", "test"]
    ranking = (
        Table(spark, f"{output_dir}/ranking")
        .append(compare_svms(models, samples, "rises", "role", splits))
        .read()
    )
    best_model_no = ranking.orderBy(F.desc("validation"), "model_no").first().model_no
    models[best_model_no].save(spark, f"{output_dir}/model.json")
    accuracies = [F.col(split).alias(f"{split}_accuracy") for split in splits]
    return ranking.select(
        "form",
        "kernel",
        *accuracies,
        (F.col("model_no") == best_model_no).alias("is_best"),
    )


def boosted_classify(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict ``regime`` probabilities with boosted trees and report test accuracy."""
    samples = _read_factor_rows(spark, data_dir)
    label = F.when(F.col("regime").isin(REGIMES), F.col("regime"))
    train_df = samples.filter(_is_train_period() & label.isNotNull())
    model = BoostedTrees.fit(
        train_df,
        FeatureScaler.fit(train_df, FACTORS),
        "regime",
        BoostingParams(),
        REGIMES,
    )
    predictions = _with_accuracy(_save_and_reload(spark, model).predict(samples), label)
    return predictions.select(
        "sample_id", "is_train", "probabilities", "prediction", "test_accuracy"
    )


def boosted_regress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict ``next_return`` with boosted trees and report test R-squared."""
    samples = _read_factor_rows(spark, data_dir)
    train_df = samples.filter(
        _is_train_period() & finite_or_null(F.col("next_return")).isNotNull()
    )
    model = BoostedTrees.fit(
        train_df, FeatureScaler.fit(train_df, FACTORS), "next_return", BoostingParams()
    )
    return _with_r_squared(_save_and_reload(spark, model).predict(samples))


def boosted_model_dump(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the nodes of 20 boosted trees for ``next_return``, so other systems can reproduce the predictions."""
    train_df = _read_factor_rows(spark, data_dir).filter(_is_train_period())
    model_dir = new_scratch_path(spark, "boosted-trees")
    BoostedTrees.fit(
        train_df, FeatureScaler.none(FACTORS), "next_return", BoostingParams(trees=20)
    ).save(spark, model_dir)
    return dump_trees(spark, model_dir)


def model_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the heuristic linear models for ``rises`` and ``next_return`` per symbol."""
    rises = F.col("rises")
    next_return = F.col("next_return")
    samples = read_table(spark, data_dir, "factor_rows").filter(
        F.col("symbol").isNotNull()
    )
    return samples.groupBy("symbol").agg(
        F.count(rises).alias("class_count"),
        scores.accuracy(RISE_LINEAR_MODEL.prediction(), rises).alias("accuracy"),
        F.count(finite_or_null(next_return)).alias("regress_count"),
        scores.mean_squared_error(RETURN_LINEAR_MODEL.margin(), next_return).alias(
            "mse"
        ),
        scores.r_squared(RETURN_LINEAR_MODEL.margin(), next_return).alias("r2"),
    )


def stream_model_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the deployed linear model from its file and score a stream of factor rows."""
    output_dir = new_scratch_path(spark, "model-scoring")
    DEPLOYED_MODEL.save(spark, f"{output_dir}/model.json")
    model = LinearModel.load(spark, f"{output_dir}/model.json")
    scorer = ModelScorer(
        stream_table(spark, data_dir, "factor_rows"), output_dir, model, ["sample_id"]
    )
    return scorer.run().predictions.read()


def book_signal_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict whether the mid price rises next, using boosted trees on the spread and imbalances of rebuilt books.

    The last trading day is held out. ``majority_accuracy`` is the majority-class baseline for that day.
    """
    snapshots = build_depth_snapshots(
        compute_order_steps(build_order_events(*read_feeds(spark, data_dir))), depth=5
    )
    samples = materialize(
        book_signals.build_labelled_features(snapshots), "book-features"
    )
    rises = F.col("rises")
    is_train_day = (
        F.col("trade_date")
        < samples.filter(rises.isNotNull()).agg(F.max("trade_date")).first()[0]
    )
    samples = samples.withColumn("is_train", is_train_day & rises.isNotNull())
    params = BoostingParams(trees=10, max_depth=3)
    model = BoostedTrees.fit(
        samples.filter("is_train"),
        FeatureScaler.none(book_signals.FEATURES),
        "rises",
        params,
        [0, 1],
    )
    predictions = _save_and_reload(spark, model).predict(samples)
    predictions = predictions.withColumn(
        "rise_probability", F.col("probabilities")[1]
    ).drop("probabilities")
    return scores.with_scores(
        predictions,
        ~is_train_day,
        test_accuracy=scores.accuracy(F.col("prediction"), rises),
        majority_accuracy=F.greatest(F.avg(rises), 1 - F.avg(rises)),
    )


def _is_train_period() -> Column:
    return F.col("observed_at") < timestamp_ntz_literal(FIRST_TEST_DAY)


def _read_factor_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "factor_rows").withColumn(
        "rises", (F.col("rises") == 1).cast("int")
    )


def _predict_with_svm(
    spark: SparkSession, data_dir: str, label_col: str | None, params: SvmParams
) -> DataFrame:
    samples = _read_factor_rows(spark, data_dir)
    model_path = f"{new_scratch_path(spark, 'svm')}/model.json"
    fit_svm(samples.filter(_is_train_period()), FACTORS, label_col, params).save(
        spark, model_path
    )
    return SvmModel.load(spark, model_path).predict(samples)


def _save_and_reload(spark: SparkSession, model: BoostedTrees) -> BoostedTrees:
    model_dir = new_scratch_path(spark, "boosted-trees")
    model.save(spark, model_dir)
    return BoostedTrees.load(spark, model_dir)


def _with_accuracy(predictions: DataFrame, label: Column) -> DataFrame:
    scored = scores.with_scores(
        predictions,
        ~_is_train_period(),
        test_accuracy=scores.accuracy(F.col("prediction"), label),
    )
    return scored.withColumn("is_train", _is_train_period() & label.isNotNull())


def _with_r_squared(predictions: DataFrame) -> DataFrame:
    label = finite_or_null(F.col("next_return"))
    scored = scores.with_scores(
        predictions,
        ~_is_train_period(),
        test_r2=scores.r_squared(F.col("prediction"), label),
    )
    return scored.select(
        "sample_id",
        (_is_train_period() & label.isNotNull()).alias("is_train"),
        "prediction",
        "test_r2",
    )
