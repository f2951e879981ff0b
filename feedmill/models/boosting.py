"""MLlib gradient-boosted trees, extended with multiclass classification and missing-value imputation."""

from __future__ import annotations

import json
from collections.abc import Callable, Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import asdict, dataclass

from pyspark import inheritable_thread_target
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import GBTRegressionModel, GBTRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedmill.functions.missing import finite_or_null
from feedmill.functions.types import column
from feedmill.models.features import FeatureScaler, require_features
from feedmill.plans.storage import SharedPath, cached, get_shared_root

_PARALLEL_CLASSES = 8
_LEAST_PARTITIONS = 8
_ROWS_PER_PARTITION = 1 << 20


@dataclass(frozen=True)
class BoostingParams:
    trees: int = 20
    max_depth: int = 4
    learning_rate: float = 0.3
    min_rows_per_leaf: int = 10
    bins: int = 64

    def __post_init__(self) -> None:
        if min(self.trees, self.max_depth, self.min_rows_per_leaf) < 1 or self.bins < 2:
            raise ValueError(
                "trees, depth and rows per leaf must be positive, and bins at least 2"
            )
        if not 0 < self.learning_rate <= 1:
            raise ValueError("the learning rate must lie in (0, 1]")


@dataclass(frozen=True)
class BoostedTrees:
    """A regressor if ``classes`` is empty; otherwise a one-vs-rest classifier, with a single ensemble if binary."""

    scaling: FeatureScaler
    classes: list[int]
    ensembles: list[GBTRegressionModel | GBTClassificationModel]

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        scaler: FeatureScaler,
        label_col: str,
        params: BoostingParams,
        classes: Sequence[int] = (),
    ) -> BoostedTrees:
        """Train on all rows whose label is finite, or in ``classes`` if given. ``scaler`` imputes missing features."""
        spark, classes = df.sparkSession, sorted(classes)
        if len(classes) == 1:
            raise ValueError("a classifier needs at least two classes")
        require_features(df, scaler.features)
        # MLlib needs a checkpoint directory to truncate the lineage of large ensembles with reliable checkpoints.
        if spark.sparkContext.getCheckpointDir() is None:
            spark.sparkContext.setCheckpointDir(get_shared_root(spark))
        has_valid_label = (
            column(label_col).isin(classes)
            if classes
            else finite_or_null(column(label_col)).isNotNull()
        )
        target = column(label_col).cast("double").alias("label")
        features_df = _with_feature_vector(df.filter(has_valid_label), scaler).select(
            "_features", target
        )
        options = {
            "featuresCol": "_features",
            "maxIter": params.trees,
            "maxDepth": params.max_depth,
            "minInstancesPerNode": params.min_rows_per_leaf,
            "maxBins": params.bins,
            "seed": 1,
        }
        if not (row_count := features_df.count()):
            raise ValueError("there are no training rows")
        # MLlib samples split candidates per partition, so partition and sort by row hash for deterministic results.
        row_hash = F.xxhash64("_features", "label")
        partitioned_df = features_df.repartition(
            max(row_count // _ROWS_PER_PARTITION, _LEAST_PARTITIONS), row_hash
        )
        with cached(partitioned_df.sortWithinPartitions(row_hash)) as train_df:
            if not classes:
                # Halve the step size because MLlib's squared-error gradient is twice the residual.
                return cls(
                    scaler,
                    [],
                    [
                        GBTRegressor(stepSize=params.learning_rate / 2, **options).fit(
                            train_df
                        )
                    ],
                )

            def fit_one_vs_rest(positive_class: int) -> GBTClassificationModel:
                binary_df = train_df.withColumn(
                    "label", (F.col("label") == positive_class).cast("double")
                )
                return GBTClassifier(stepSize=params.learning_rate, **options).fit(
                    binary_df
                )

            return cls(
                scaler,
                classes,
                _map_concurrently(
                    spark, fit_one_vs_rest, classes if len(classes) > 2 else classes[1:]
                ),
            )

    def save(self, spark: SparkSession, folder: str) -> None:
        indices = range(len(self.ensembles))
        _map_concurrently(
            spark,
            lambda index: self.ensembles[index].save(f"{folder}/ensemble_{index}"),
            indices,
        )
        metadata = {
            "scaling": asdict(self.scaling),
            "classes": self.classes,
            "ensembles": len(self.ensembles),
        }
        SharedPath(spark, f"{folder}/model.json").write_text(json.dumps(metadata))

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> BoostedTrees:
        metadata = json.loads(SharedPath(spark, f"{folder}/model.json").read_text())
        model_cls = (
            GBTClassificationModel if metadata["classes"] else GBTRegressionModel
        )
        ensemble_paths = [
            f"{folder}/ensemble_{index}" for index in range(metadata["ensembles"])
        ]
        ensembles = _map_concurrently(spark, model_cls.load, ensemble_paths)
        return cls(FeatureScaler(**metadata["scaling"]), metadata["classes"], ensembles)

    def predict(self, df: DataFrame) -> DataFrame:
        """Add a ``prediction`` column and, for classifiers, a ``probabilities`` array in class order."""
        require_features(df, self.scaling.features)
        scored_df = _with_feature_vector(df, self.scaling)
        if not self.classes:
            return self.ensembles[0].transform(scored_df).drop("_features")
        ensemble_probs = []
        for index, ensemble in enumerate(self.ensembles):
            disabled_outputs = {
                ensemble.rawPredictionCol: "",
                ensemble.predictionCol: "",
            }
            output_params = {
                ensemble.probabilityCol: f"_chances{index}",
                **disabled_outputs,
            }
            scored_df = ensemble.transform(scored_df, output_params)
            ensemble_probs.append(vector_to_array(F.col(f"_chances{index}")))
        class_probs = (
            ensemble_probs[0]
            if len(ensemble_probs) == 1
            else F.array(*[probs[1] for probs in ensemble_probs])
        )
        scored_df = scored_df.withColumn("_chances", class_probs)
        clipped = F.transform("_chances", lambda prob: F.greatest(prob, F.lit(1e-300)))
        normalized = F.transform(
            clipped,
            lambda prob: prob
            / F.aggregate(clipped, F.lit(0.0), lambda acc, x: acc + x),
        )
        best_index = F.array_position("probabilities", F.array_max("probabilities")) - 1
        probabilities_df = scored_df.select(
            *map(column, df.columns), normalized.alias("probabilities")
        )
        return probabilities_df.withColumn(
            "prediction", F.lit(self.classes)[best_index.cast("int")]
        )


def dump_trees(spark: SparkSession, folder: str, ensemble_index: int = 0) -> DataFrame:
    """Return the nodes of a saved ensemble. A raw prediction is the sum of the ``leaf_value`` reached in each tree.

    Values less than or equal to ``threshold``, in the feature's original units, go to ``left_node``.
    """
    model = BoostedTrees.load(spark, folder)
    tree_weights = model.ensembles[ensemble_index].treeWeights
    scaler = model.scaling
    nodes_df = spark.read.parquet(f"{folder}/ensemble_{ensemble_index}/data").select(
        "treeID", "nodeData.*"
    )
    is_split = F.col("leftChild") >= 0
    feature_index = F.col("split.featureIndex")
    scaled_threshold = F.col("split.leftCategoriesOrThreshold")[0]
    threshold = (
        scaled_threshold * F.lit(scaler.scales)[feature_index]
        + F.lit(scaler.centres)[feature_index]
    )
    return nodes_df.select(
        F.col("treeID").alias("tree_no"),
        F.col("id").alias("node_no"),
        F.when(is_split, F.lit(scaler.features)[feature_index]).alias("feature"),
        F.when(is_split, threshold).alias("threshold"),
        F.when(is_split, F.col("leftChild")).alias("left_node"),
        F.when(is_split, F.col("rightChild")).alias("right_node"),
        F.when(
            ~is_split, F.col("prediction") * F.lit(tree_weights)[F.col("treeID")]
        ).alias("leaf_value"),
    )


def _with_feature_vector(df: DataFrame, scaler: FeatureScaler) -> DataFrame:
    return df.withColumn("_features", array_to_vector(F.array(*scaler.columns())))


def _map_concurrently(spark: SparkSession, func: Callable, items: Iterable) -> list:
    """Map ``func`` over ``items`` in threads. Boosting runs many small sequential jobs, so classes overlap well."""
    items = list(items)
    with ThreadPoolExecutor(_PARALLEL_CLASSES) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(func), item) for item in items
        ]
        return [future.result() for future in futures]
