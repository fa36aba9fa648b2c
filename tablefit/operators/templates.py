"""Nearest-centroid classification with leave-one-out evaluation.

Removing a vector from a class of size n scales its distance to the class centroid by n / (n - 1).
A single centroid table therefore covers every held-out vector, and no class is ever collected.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablefit.functions.vectors import squared_norm
from tablefit.operators.joins import join_dimension
from tablefit.operators.search import Space, build_index, without_spare_copies
from tablefit.operators.statistics import mean_vector


def fit_templates(vectors: DataFrame, label_col: str, width: int) -> DataFrame:
    """Compute the row count (`n_members`) and centroid (`template`) of each class in `label_col`."""
    return vectors.groupBy(label_col).agg(
        F.count("*").alias("n_members"), mean_vector(width).alias("template")
    )


def classify_leave_one_out(
    vectors: DataFrame, templates: DataFrame, label_col: str, width: int
) -> DataFrame:
    """Classify each row of `id, <label_col>, features` as if `templates` were fitted without it.

    Returns `id`, the label, `predicted`, the Euclidean `distance` to the predicted class, and
    `own_distance` to the row's own class. Ties resolve to the lower label. The prediction and
    distances are null when the corresponding template does not exist.
    """
    n_members = F.col("n_members")
    offset = F.zip_with("features", "template", lambda value, mean: value - mean)
    own_distance = F.sqrt(squared_norm(offset)) * F.try_divide(n_members, n_members - 1)
    queries = join_dimension(vectors, templates, label_col).select(
        "id",
        label_col,
        "features",
        own_distance.alias("own_distance"),
        F.array(label_col).alias("banned"),
    )
    centroids = templates.select(label_col, "template").toDF("id", "features")
    index = build_index(without_spare_copies(centroids, 2), Space(width, "euclidean"))
    nearest = F.least(
        _distance_label_pair(F.col("own_distance"), F.col(label_col)),
        _distance_label_pair(F.sqrt(F.abs(F.get("scores", 0))), F.get("matches", 0)),
    )
    predictions = index.search(queries, 1).withColumn("best", nearest)
    return predictions.select(
        "id", label_col, "best.predicted", "best.distance", "own_distance"
    )


def _distance_label_pair(distance: Column, label: Column) -> Column:
    pair = F.struct(distance.alias("distance"), label.alias("predicted"))
    return F.when(distance.isNotNull(), pair)
