"""Top-k vector search by dot product, cosine similarity or Euclidean distance.

Vector pairs are never materialised as rows: tasks score them by matrix multiplication and keep only
the top k. An item table within the broadcast threshold is broadcast. A larger one is stored in
blocks that the query tasks read sequentially. In both cases the queries are not shuffled.
"""

from tablefit.operators.search.approximate import approximate_neighbours

__all__ = [
    "approximate_neighbours",
]
