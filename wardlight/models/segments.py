"""Patient segmentation using k-means on age, number of admissions and total billing."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, count, lit

from wardlight.functions.money import total
from wardlight.models.predictions import UNLIMITED_ITERATIONS
from wardlight.sources.scratch import materialize

_FEATURE_EXPRS = (
    "double(age)",
    "log1p(admissions)",
    "log1p(greatest(total_billing, 0))",
)

# Grid cell width, in standard deviations.
_CELL_SIZE = 0.1


def segment_patients(
    admission: DataFrame, patient: DataFrame, num_segments: int = 6, seed: int = 0
) -> DataFrame:
    """Assign a ``segment`` from 1 to ``num_segments`` to each patient in ``patient`` who has an admission.

    Centroids are fitted on the weighted cells of a fine grid, so the training set does not grow with the
    patient count. Each patient is then assigned to the centroid nearest to their own feature vector.
    """
    profiles = materialize(
        admission.groupBy("patient_id")
        .agg(count("*").alias("admissions"), total().alias("total_billing"))
        .join(patient, "patient_id")
        .select("patient_id", "age", "admissions", "total_billing")
    )
    scaled_features = _standardize_features(profiles)
    grid_cells = materialize(
        profiles.groupBy(
            array([F.round(feature / _CELL_SIZE) for feature in scaled_features]).alias(
                "cell"
            )
        )
        .agg(
            array([avg(feature) for feature in scaled_features]).alias("mean"),
            count("*").alias("weight"),
        )
        .orderBy("cell")
    ).withColumn("features", array_to_vector("mean"))
    if grid_cells.count() < 2:
        return profiles.withColumn("segment", lit(1))
    model = KMeans(
        k=num_segments,
        weightCol="weight",
        seed=seed,
        maxIter=UNLIMITED_ITERATIONS,
        tol=0.01,
    ).fit(grid_cells)
    clustered = model.transform(
        profiles.withColumn("features", array_to_vector(array(scaled_features)))
    )
    return clustered.selectExpr(*profiles.columns, "prediction + 1 as segment")


def _standardize_features(profiles: DataFrame) -> list[Column]:
    """Return the feature columns scaled to zero mean and unit variance. Constant features become 0."""
    stats = profiles.selectExpr(
        *(f"array(avg({expr}), stddev_pop({expr}))" for expr in _FEATURE_EXPRS)
    ).first()
    return [
        (F.expr(expr) - mean) / stddev if stddev else lit(0.0)
        for expr, (mean, stddev) in zip(_FEATURE_EXPRS, stats)
    ]
