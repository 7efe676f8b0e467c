"""Machine learning models for the library, fitted with MLlib or from Spark aggregates.

The two supervised models hold out labelled molecules whose id ends in 0 or 1 as the test set. They
train on the remaining labelled molecules, using only fingerprint bits as features.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import IndexToString, StringIndexer
from pyspark.ml.linalg import VectorUDT
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from molkin.files import Written
from molkin.frames import create_local_df
from molkin.functions.bits import N_BITS, words_to_positions
from molkin.functions.numbers import finite_or_null
from molkin.kernels.bits import to_sparse_vectors, squared_distances
from molkin.operators.patterns import distinct_patterns
from molkin.operators.staging import stage, stage_measured
from molkin.plans.analytics import select_finite_alogp
from molkin.plans.fingerprinting import read_library
from molkin.registry import job
from molkin.sources.tables import read_table
from molkin.sources.warehouse import Warehouse

PCA_PROPERTIES = (
    "mw_freebase",
    "alogp",
    "psa",
    "cx_logp",
    "aromatic_rings",
    "heavy_atoms",
)

# The L2 penalty is relative to the summed loss, so regularisation weakens as the library grows.
_RIDGE_PENALTY = 5.0
_LOGISTIC_PENALTY = 1.0
_ITERATIONS = 25


def predict_alogp(
    library: DataFrame, properties: DataFrame, warehouse: Warehouse
) -> DataFrame:
    """Fit ridge regression on fingerprints, write every molecule's ``predicted_alogp`` and report the test RMSE."""
    dataset = _stage_train_test_split(library, select_finite_alogp(properties), "alogp")
    df = _with_features(dataset.rows)
    if dataset.measures["labels_differ"]:
        ridge = LinearRegression(
            labelCol="alogp",
            solver="l-bfgs",
            **_build_estimator_params(dataset, _RIDGE_PENALTY),
        )
        df = ridge.fit(df.filter("role = 'train'")).transform(df)
    else:
        df = df.withColumn(
            "prediction", F.lit(dataset.measures["least_label"]).cast("double")
        )
    predictions = df.selectExpr(
        "molecule_id", "role", "alogp", "prediction as predicted_alogp"
    )
    return _write_with_test_error(
        predictions,
        warehouse,
        "alogp",
        "sqrt(avg(pow(predicted_alogp - alogp, 2))) as rmse",
    )


def predict_species(
    library: DataFrame, properties: DataFrame, warehouse: Warehouse
) -> DataFrame:
    """Fit logistic regression on fingerprints, write every molecule's ``predicted_species`` and report the test error."""
    label_col = "molecular_species"
    dataset = _stage_train_test_split(
        library, properties.select("molecule_id", label_col), label_col
    )
    df = _with_features(dataset.rows)
    if dataset.measures["labels_differ"]:
        is_train = F.col("role") == "train"
        label_indexer = StringIndexer(inputCol=label_col, outputCol="label").fit(
            dataset.rows.filter(is_train)
        )
        classifier = LogisticRegression(
            predictionCol="class", **_build_estimator_params(dataset, _LOGISTIC_PENALTY)
        )
        df = classifier.fit(label_indexer.transform(df.filter(is_train))).transform(df)
        df = IndexToString(
            inputCol="class", outputCol="prediction", labels=label_indexer.labels
        ).transform(df)
    else:
        df = df.withColumn(
            "prediction", F.lit(dataset.measures["least_label"]).cast("string")
        )
    predictions = df.selectExpr(
        "molecule_id", "role", label_col, "prediction as predicted_species"
    )
    error_rate = f"avg(int(predicted_species != {label_col})) as error_rate"
    return _write_with_test_error(predictions, warehouse, "species", error_rate)


def cluster_library_kmeans(
    library: DataFrame, warehouse: Warehouse, n_regions: int
) -> DataFrame:
    """Run k-means on fingerprints, write the centroids and return each molecule's squared distance to its centroid.

    Centroids are recomputed from the final assignments, so the distances are exact even if k-means stopped early.
    """
    library = stage(library)
    patterns = distinct_patterns(library)
    if patterns.n_patterns > 1:
        # Fit on distinct fingerprints so a heavily duplicated one cannot be sampled as several initial centroids.
        k = min(n_regions, patterns.n_patterns)
        k_means = KMeans(
            k=k, initMode="random", seed=0, maxIter=_ITERATIONS, weightCol="n_copies"
        )
        predictions = k_means.fit(_with_features(patterns.rows)).transform(
            _with_features(library)
        )
    else:
        predictions = library.withColumn("prediction", F.lit(0))
    assignments = stage(
        predictions.selectExpr("molecule_id", "prediction as region", "words")
    )

    sizes, centroids = _compute_centroids(assignments, n_regions)
    centroid_rows = [
        (int(region), int(sizes[region]), centroids[region])
        for region in np.flatnonzero(sizes)
    ]
    centroids_df = create_local_df(
        warehouse.spark,
        centroid_rows,
        "region int, n_molecules bigint, mean array<double>",
    )
    warehouse.table("region_means").replace(centroids_df)

    @F.arrow_udf("double")
    def squared_distance_udf(words: pa.Array, region_ids: pa.Array) -> pa.Array:
        return squared_distances(words, region_ids, centroids)

    return assignments.select(
        "molecule_id",
        "region",
        squared_distance_udf("words", "region").alias("distance"),
    )


def project_pca(
    properties: DataFrame, feature_cols: Sequence[str], positive_loading_col: str
) -> DataFrame:
    """Project complete rows onto ``pc1, pc2``, the first two principal components of the standardised columns.

    Signs are chosen so that ``positive_loading_col`` has a non-negative loading. A single aggregation computes
    the means and covariances, and only that small matrix is decomposed on the driver.
    """
    columns = [F.col(name).cast("double") for name in feature_cols]
    complete_rows = properties.filter(
        F.least(*(finite_or_null(column).isNotNull() for column in columns))
    )
    means, has_variance, lower_triangle = complete_rows.agg(
        F.array(*(F.zeroifnull(F.avg(column)) for column in columns)),
        F.array(*(~F.min(column).eqNullSafe(F.max(column)) for column in columns)),
        F.array(
            *(
                F.zeroifnull(F.covar_samp(a, b))
                for i, a in enumerate(columns)
                for b in columns[: i + 1]
            )
        ),
    ).first()
    covariance = np.zeros((len(feature_cols), len(feature_cols)))
    covariance[np.tril_indices(len(feature_cols))] = lower_triangle
    # Floating-point error can give a constant column a tiny variance, which scaling would amplify.
    scale = np.divide(
        1,
        np.sqrt(covariance.diagonal()),
        out=np.zeros(len(feature_cols)),
        where=has_variance,
    )
    components = np.linalg.eigh(covariance * np.outer(scale, scale)).eigenvectors.T[
        ::-1
    ]

    def project_onto(component: np.ndarray) -> Column:
        weights = (
            component
            * scale
            * (-1 if component[feature_cols.index(positive_loading_col)] < 0 else 1)
        )
        return sum(
            (column - mean) * float(weight)
            for column, mean, weight in zip(columns, means, weights)
        )

    return complete_rows.select(
        "molecule_id",
        project_onto(components[0]).alias("pc1"),
        project_onto(components[1]).alias("pc2"),
    )


def _stage_train_test_split(
    library: DataFrame, labels: DataFrame, label_col: str
) -> Written:
    is_held_out = F.right("molecule_id", F.lit(1)).isin("0", "1")
    role = (
        F.when(F.col(label_col).isNull(), "unlabelled")
        .when(is_held_out, "test")
        .otherwise("train")
    )
    labelled = library.join(labels, "molecule_id", "left")
    train_label = F.when(F.col("role") == "train", F.col(label_col))
    return stage_measured(
        labelled.select("molecule_id", role.alias("role"), label_col, "words"),
        n_train=F.count(train_label),
        least_label=F.min(train_label),
        labels_differ=F.min(train_label) < F.max(train_label),
    )


def _with_features(molecules: DataFrame) -> DataFrame:
    @F.arrow_udf(VectorUDT())
    def sparse_vector_udf(words: pa.Array) -> pa.Array:
        return to_sparse_vectors(words)

    return molecules.withColumn("features", sparse_vector_udf("words"))


def _build_estimator_params(dataset: Written, penalty: float) -> dict:
    return {
        "regParam": penalty / dataset.measures["n_train"],
        "standardization": False,
        "maxIter": _ITERATIONS,
    }


def _compute_centroids(
    assignments: DataFrame, n_regions: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each cluster's size and centroid. Sizes are counted via a sentinel bit appended to every fingerprint."""
    positions = F.array_append(words_to_positions(F.col("words")), N_BITS)
    set_bits = assignments.select("region", F.explode(positions).alias("bit"))
    region, bit, count = (
        column.to_numpy()
        for column in set_bits.groupBy("region", "bit").count().toArrow().columns
    )
    bit_counts = np.zeros((n_regions, N_BITS + 1))
    bit_counts[region, bit] = count
    return bit_counts[:, N_BITS], bit_counts[:, :N_BITS] / np.maximum(
        bit_counts[:, N_BITS:], 1
    )


def _write_with_test_error(
    predictions: DataFrame, warehouse: Warehouse, target_name: str, metric_expr: str
) -> DataFrame:
    written = warehouse.table(f"predicted_{target_name}").replace(predictions).rows
    metrics = (
        written.filter("role = 'test'")
        .selectExpr("count(*) as n_test", metric_expr)
        .first()
    )
    warehouse.report(f"predict_{target_name}", **metrics.asDict())
    return written


@job
def learn_alogp(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit an ``alogp`` regression model on fingerprint bits and apply it to every molecule, labelled or not.

    Returns each molecule's role, label and prediction. The test set error is written to
    the report.
    """
    properties = read_table(spark, data_dir, "compound_properties")
    return predict_alogp(
        read_library(spark, data_dir), properties, Warehouse(spark, output_dir)
    )


@job
def learn_species(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit a molecular species classifier on fingerprint bits and apply it to every molecule, labelled or not.

    Returns each molecule's role, label and prediction. The test set error is written to
    the report.
    """
    properties = read_table(spark, data_dir, "compound_properties")
    return predict_species(
        read_library(spark, data_dir), properties, Warehouse(spark, output_dir)
    )


@job
def learn_library_regions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    n_regions: int = 32,
) -> DataFrame:
    """Cluster the library into coarse regions with k-means, 32 by default.

    Returns each molecule's region and its squared distance to that region's centroid. The centroids are
    written as a table.
    """
    return cluster_library_kmeans(
        read_library(spark, data_dir), Warehouse(spark, output_dir), n_regions
    )


@job
def learn_property_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reduce six properties to two dimensions with PCA, for plotting.

    Only molecules with all six values finite are included.
    """
    return project_pca(
        read_table(spark, data_dir, "compound_properties"), PCA_PROPERTIES, "alogp"
    )
