"""Near-duplicate detection using sketches, LSH banding, exact verification and connected components.

Documents with identical shingle sets are first collapsed into one node, so exact duplicates add no
further cost. Full shingle sets are stored and compared only for nodes that share an LSH bucket.
"""

from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablefit.llm.components import connected_components
from tablefit.llm.corpus import (
    document_key,
    apply_text_udf,
    checkpoint_and_cleanup,
    nest_columns,
)
from tablefit.llm.sketches import band_keys, compute_sketches
from tablefit.llm.verification import verify_candidates
from tablefit.llm.words import build_shingle_sets, split_words
from tablefit.tasks import to_arrow, to_list_array


@dataclass(frozen=True)
class SimilarityConfig:
    """Settings for near-duplicate matching.

    Two documents match if the Jaccard similarity of their `width`-word shingles is at least
    `threshold`. Text is split on ASCII whitespace and only A-Z is lowercased. A text with fewer
    than `width` words forms a single shingle.

    With `bands` bands of `rows` coordinates, LSH misses a pair of similarity s with probability
    about `(1 - s ** rows) ** bands`. With the defaults, that is 6e-7 at s = 0.8 and lower above it.
    """

    width: int = 5
    threshold: float = 0.8
    bands: int = 36
    rows: int = 5


def group_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return `doc_id`, `n_shingles`, `component_id` and a `kept` flag for each row.

    `component_id` is the lowest `doc_id` in the row's connected component, and rows with that id
    are kept. Null texts and texts without words never match. Matching uses only the text, even for
    rows that share an id. Null ids sort last, so `component_id` is null only if every id in the
    component is null.
    """
    component_id = F.col("first.doc_id")
    return _assign_components(docs, config).select(
        "identity.doc_id",
        "n_shingles",
        component_id.alias("component_id"),
        component_id.eqNullSafe(F.col("identity.doc_id")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep exactly one row with the lowest id per component, even with duplicate rows or ids."""
    representatives = _assign_components(docs, config).filter(
        F.col("identity") == F.col("first")
    )
    unique_docs = nest_columns(docs, document_key()).dropDuplicates(["identity"])
    return unique_docs.join(
        checkpoint_and_cleanup(representatives.select("identity").distinct()),
        "identity",
    ).select("row.*")


def _assign_components(docs: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Return each row's `identity`, `n_shingles` and component representative's key (`first`)."""
    signatures = checkpoint_and_cleanup(_compute_signatures(docs, config))
    sort_key = F.struct(F.isnull("identity.doc_id").alias("unnamed"), "identity")
    nodes = checkpoint_and_cleanup(
        signatures.filter(F.col("n_shingles") > 0)
        .groupBy("digest")
        .agg(
            F.min(sort_key)["identity"].alias("identity"),
            F.first("buckets").alias("buckets"),
        )
        .withColumn("node", F.monotonically_increasing_id())
    )
    candidates = _candidates(nodes)
    shingle_sets = _load_shingle_sets(
        docs, nodes.join(candidates, "node", "semi"), config.width
    )
    edges = verify_candidates(candidates, shingle_sets, Fraction(str(config.threshold)))

    connected_nodes = checkpoint_and_cleanup(
        nodes.drop("buckets").join(connected_components(edges), "node")
    )
    representatives = checkpoint_and_cleanup(
        connected_nodes.groupBy("root").agg(F.min(sort_key)["identity"].alias("first"))
    )
    representative_by_digest = checkpoint_and_cleanup(
        nodes.join(
            connected_nodes.join(representatives, "root").select("node", "first"),
            "node",
            "left",
        ).select("digest", F.coalesce("first", "identity").alias("first"))
    )
    return signatures.join(representative_by_digest, "digest", "left").select(
        "identity", "n_shingles", F.coalesce("first", "identity").alias("first")
    )


def _compute_signatures(docs: DataFrame, config: SimilarityConfig) -> DataFrame:
    def compute_batch_signatures(texts: pa.Array) -> pa.Array:
        shingles, offsets = build_shingle_sets(split_words(texts), config.width)
        sketches = compute_sketches(shingles, offsets, config.bands * config.rows)
        columns = {
            "n_shingles": np.diff(offsets),
            "digest": pa.array(
                map(xxhash.xxh3_128_digest, np.split(shingles, offsets[1:-1]))
            ),
            "buckets": to_arrow(band_keys(sketches, config.bands).view(np.int64)),
        }
        return pa.record_batch(columns).to_struct_array()

    return_type = "n_shingles bigint, digest binary, buckets array<bigint>"
    signature = apply_text_udf(docs.sparkSession, compute_batch_signatures, return_type)
    return docs.select(document_key(), signature.alias("summary")).select(
        "identity", "summary.*"
    )


def _candidates(nodes: DataFrame) -> DataFrame:
    """Return nodes that share LSH `buckets`, with their total collision count as `centrality`."""
    memberships = nodes.select("node", F.explode("buckets").alias("bucket"))
    shared_buckets = checkpoint_and_cleanup(
        memberships.groupBy("bucket").count().filter(F.col("count") > 1)
    )
    return checkpoint_and_cleanup(
        memberships.join(shared_buckets, "bucket")
        .groupBy("node")
        .agg(
            F.collect_list("bucket").alias("buckets"),
            F.sum(F.col("count") - 1).alias("centrality"),
        )
    )


def _load_shingle_sets(docs: DataFrame, nodes: DataFrame, width: int) -> DataFrame:
    """Compute each node's `shingles` in a second scan of the documents."""

    def build_shingle_lists(texts: pa.Array) -> pa.Array:
        shingles, offsets = build_shingle_sets(split_words(texts), width)
        return to_list_array(np.diff(offsets), shingles.view(np.int64))

    texts = (
        docs.select(document_key(), "text")
        .join(checkpoint_and_cleanup(nodes.select("identity", "node")), "identity")
        .select("node", "text")
        .dropDuplicates(["node"])
    )
    shingles = apply_text_udf(docs.sparkSession, build_shingle_lists, "array<bigint>")
    return checkpoint_and_cleanup(texts.select("node", shingles.alias("shingles")))
