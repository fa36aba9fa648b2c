"""Exact silhouette coefficients under squared Euclidean distance, without pairwise comparisons.

A vector's mean squared distance to a cluster's members equals its squared distance to the cluster
mean plus the within-cluster variance. A fitted clustering already provides the means and
variances, so a single scan with no shuffle is enough.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablefit.operators.kmeans import Clustering, nearest_centre
from tablefit.tasks import map_vectors

_DISTANCE_SCHEMA = "cluster int, own_dist double, next_cluster int, next_dist double"


def with_silhouettes(df: DataFrame, clustering: Clustering) -> DataFrame:
    """Add `cluster, own_dist, next_cluster, next_dist, silhouette` to the clustered `features`.

    `own_dist` is the mean squared distance to the other members of the same cluster, and
    `next_dist` is the smallest mean squared distance to any other cluster. If there is no other
    member or no other cluster, the corresponding columns are null and the silhouette is 0.
    """
    centres, sizes, means = clustering.centres, clustering.sizes, clustering.means()
    sq_offsets = ((means - centres) ** 2).sum(axis=1)
    variances = np.where(
        sizes > 0, (clustering.costs / sizes.clip(1) - sq_offsets).clip(0), np.inf
    )
    # Members of a zero-cost cluster equal its centre, so use it to avoid rounding error in the mean.
    means = np.where(clustering.costs[:, None] > 0, means, centres)

    def compute_distances(vectors: np.ndarray) -> list:
        rows, (own_cluster, _) = np.arange(len(vectors)), nearest_centre(
            vectors, centres
        )
        dist_to_means = np.column_stack(
            [((vectors - mean) ** 2).sum(axis=1) for mean in means]
        )
        dist_to_members = dist_to_means + variances
        n_other_members = sizes[own_cluster] - 1
        own_dist = (
            dist_to_members[rows, own_cluster]
            * sizes[own_cluster]
            / n_other_members.clip(1)
        )
        dist_to_members[rows, own_cluster] = np.inf
        next_cluster = dist_to_members.argmin(axis=1)
        next_dist = dist_to_members[rows, next_cluster]
        return [
            own_cluster.astype(np.int32),
            pa.array(own_dist, mask=n_other_members == 0),
            pa.array(next_cluster.astype(np.int32), mask=np.isinf(next_dist)),
            pa.array(next_dist, mask=np.isinf(next_dist)),
        ]

    distances = map_vectors(
        df, centres.shape[1], compute_distances, _DISTANCE_SCHEMA, keep_features=True
    )
    intra_dist = F.col("own_dist")
    inter_dist = F.col("next_dist")
    silhouette = F.zeroifnull(
        F.try_divide(inter_dist - intra_dist, F.greatest(intra_dist, inter_dist))
    )
    return distances.withColumn("silhouette", silhouette)
