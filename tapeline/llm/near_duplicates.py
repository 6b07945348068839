"""Cluster near-duplicate documents by the Jaccard similarity of their word shingles.

1. Documents with identical shingle sets collapse into one node, so duplicates add no further work.
2. MinHash LSH banding assigns similar nodes to shared buckets.
3. Each bucket yields a star of candidate edges from its most central member to every other member.
   That is one edge per member, regardless of bucket size. Edges are verified against the full sets.
4. Two members can be similar even if neither is similar to the centre. Where a bucket still spans
   several components, an exact prefix filter on the rarest shingles finds the remaining candidates.
5. The clusters are the connected components of the verified edges.

A single set, bucket, centre or shingle can cover much of the corpus, so joins on these keys are
salted to handle skew.
"""

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    coalesce,
    col,
    count,
    desc,
    explode,
    expr,
    least,
    max_by,
    min_by,
    struct,
    when,
)

from tapeline.llm.batches import bounded_batches
from tapeline.llm.corpus import (
    broadcast_if_small,
    document_id,
    skew_aware_join,
    materialize_result,
    sanitized_text,
)
from tapeline.llm.minhash import band_buckets, shingle_sets
from tapeline.operators.components import component_roots
from tapeline.operators.salting import HotKeys
from tapeline.sources.scratch import materialize


def find_near_duplicates(
    documents: DataFrame,
    min_percent: int = 75,
    shingle_words: int = 5,
    bands: int = 32,
    bins_per_band: int = 4,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and a ``kept`` flag for each row.

    Two documents match if their shingle sets have a Jaccard similarity of at least ``min_percent``
    percent. ``component_id`` is the smallest id in the connected component, and that document is
    kept. With the defaults, a pair exactly at the threshold shares no bucket with probability 5e-6.

    A text that is null or has no words has no shingles and no matches. Long texts are not
    truncated. Rows with the same ``doc_id`` are treated as one document with the matches of all its
    texts. A row with a null id never matches and is always kept.
    """
    if not 0 < min_percent <= 100:
        raise ValueError("min_percent must be from 1 to 100.")
    texts = documents.select(document_id(), sanitized_text())

    def cluster_documents() -> DataFrame:
        sketches = materialize(
            _compute_sketches(texts, shingle_words, bands, bins_per_band)
        )
        nodes = materialize(_deduplicate_sets(sketches))
        stars = materialize(_build_bucket_stars(nodes))
        sets = materialize(_compute_candidate_shingles(texts, stars, shingle_words))

        star_edges = stars.filter("node != centre")
        verified_edges = _confirmed(
            star_edges.select("centre", "node"), sets, min_percent
        )
        roots = component_roots(verified_edges)
        candidates = _find_remaining_candidates(
            _find_unresolved_nodes(star_edges, roots).join(sets, "node"), min_percent
        )
        extra_edges = _confirmed(candidates, sets, min_percent).union(
            _shared_id_edges(sketches, nodes)
        )
        return _assign_components(
            sketches, nodes, component_roots(roots.union(extra_edges))
        )

    return materialize_result(documents.sparkSession, cluster_documents)


def drop_near_duplicates(documents: DataFrame, **options) -> DataFrame:
    """Return the document that :func:`find_near_duplicates` keeps from each cluster, unchanged.

    If several rows share its id, keep one row whose text sorts first.
    """
    assignments = find_near_duplicates(documents, **options).filter(
        "doc_id IS NOT NULL"
    )
    id_counts = assignments.groupBy("doc_id", "kept").count()
    affected_ids = broadcast_if_small(
        materialize(id_counts.filter("NOT kept OR count > 1"))
    )
    duplicate_ids = affected_ids.filter("kept")
    unaffected = documents.join(
        affected_ids, documents["doc_id"] == affected_ids["doc_id"], "anti"
    )
    if duplicate_ids.isEmpty():
        return unaffected
    duplicate_rows = documents.join(
        duplicate_ids, documents["doc_id"] == duplicate_ids["doc_id"], "semi"
    )
    first_row = min_by(struct("*"), sanitized_text()).alias("row")
    return unaffected.union(
        duplicate_rows.groupBy("doc_id").agg(first_row).select("row.*")
    )


def _compute_sketches(
    texts: DataFrame, width: int, bands: int, bins_per_band: int
) -> DataFrame:
    def sketch_batches(batches):
        for batch in bounded_batches(batches):
            sets = shingle_sets(batch["text"], width)
            buckets = band_buckets(sets, bands, bins_per_band)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_shingles": sets.sizes,
                    "digest": [
                        xxhash.xxh3_128_digest(shingles) for shingles in sets.rows()
                    ],
                    "buckets": list(buckets),
                }
            )

    schema = "doc_id long, n_shingles long, digest binary, buckets array<long>"
    return texts.mapInArrow(sketch_batches, schema)


def _deduplicate_sets(sketches: DataFrame) -> DataFrame:
    """Return one ``node`` per distinct shingle set, identified by its smallest ``doc_id``."""
    eligible = sketches.filter("n_shingles > 0 AND doc_id IS NOT NULL")
    return eligible.groupBy("digest", "buckets").agg(F.min("doc_id").alias("node"))


def _build_bucket_stars(nodes: DataFrame) -> DataFrame:
    """Return ``bucket``, ``node`` and ``centre`` for buckets with more than one member.

    The centre is the member whose shared buckets have the largest total size across all bands.
    Among edited copies this is usually the original, which matches more of them than any other.
    """
    memberships = nodes.select("node", explode("buckets").alias("bucket"))
    shared_buckets = materialize(
        memberships.groupBy("bucket").count().filter("count > 1")
    )
    with_counts = skew_aware_join(
        memberships, shared_buckets, "bucket", spread_by="node", counts=shared_buckets
    )
    centrality = F.sum("count").over(Window.partitionBy("node")).alias("company")
    members = materialize(with_counts.select("bucket", "node", centrality))
    centre = min_by("node", struct(-col("company"), "node")).alias("centre")
    centres = materialize(members.groupBy("bucket").agg(centre))
    return skew_aware_join(
        members.drop("company"),
        centres,
        "bucket",
        spread_by="node",
        counts=shared_buckets,
    )


def _compute_candidate_shingles(
    texts: DataFrame, stars: DataFrame, width: int
) -> DataFrame:
    """Compute ``shingles`` for each ``node`` in a star. Other documents' shingles are not stored."""

    def shingle_batches(batches):
        for batch in bounded_batches(batches):
            sets = shingle_sets(batch["text"], width)
            shingles = pa.ListArray.from_arrays(sets.offsets, sets.values.view("int64"))
            yield pa.record_batch({"node": batch["doc_id"], "shingles": shingles})

    candidate_ids = materialize(stars.select(col("node").alias("doc_id")).distinct())
    candidate_texts = texts.join(broadcast_if_small(candidate_ids), "doc_id", "semi")
    return candidate_texts.mapInArrow(
        shingle_batches, "node long, shingles array<long>"
    )


def _jaccard_margin(overlap: Column, sizes: Column, min_percent: int) -> Column:
    """Return a margin that is non-negative when two sets meet the Jaccard threshold.

    ``overlap`` is the size of their intersection, and ``sizes`` is the sum of their sizes.
    """
    return (100 + min_percent) * overlap - min_percent * sizes


def _confirmed(candidates: DataFrame, sets: DataFrame, min_percent: int) -> DataFrame:
    """Return the candidate edges whose full shingle sets meet the Jaccard threshold.

    Either endpoint may be a hot key.
    """
    edges = materialize(candidates.toDF("hub", "node").distinct())
    endpoints = edges.select(explode(array("hub", "node")).alias("end"))
    hot_keys = HotKeys(endpoints.groupBy("end").count())
    with_node_sets = hot_keys.join(edges, sets, "node", spread_by="hub")
    pairs = hot_keys.join(
        with_node_sets, sets.toDF("hub", "hub_shingles"), "hub", spread_by="node"
    )
    overlap = F.size(array_intersect("shingles", "hub_shingles")).cast("long")
    sizes = F.size("shingles").cast("long") + F.size("hub_shingles")
    is_similar = _jaccard_margin(overlap, sizes, min_percent) >= 0
    return pairs.filter((sizes > 0) & is_similar).select("hub", "node")


def _component() -> Column:
    return coalesce("root", "node").alias("component")


def _find_unresolved_nodes(star_edges: DataFrame, roots: DataFrame) -> DataFrame:
    """Return ``node`` and ``component`` for non-centre nodes sharing a bucket across components."""
    with_roots = star_edges.join(roots, "node", "left")
    labelled = materialize(with_roots.select("bucket", "node", _component()))
    is_mixed = (F.min("component") < F.max("component")).alias("is_mixed")
    mixed_buckets = materialize(
        labelled.groupBy("bucket").agg(is_mixed).filter("is_mixed")
    )
    unresolved = skew_aware_join(
        labelled, mixed_buckets, "bucket", spread_by="node", how="semi"
    )
    return unresolved.drop("bucket").distinct()


def _prefix_shingles(sets: DataFrame, min_percent: int) -> DataFrame:
    """Return each node's prefix: the shingles that could be the rarest it shares with a match.

    ``rest`` counts the node's shared shingles from that one onward, rarest first, and is an upper
    bound on the pair's overlap.
    """
    size = F.size("shingles").cast("long").alias("size")
    shingle = explode("shingles").alias("shingle")
    postings = materialize(sets.select("node", "component", size, shingle))
    shared_shingles = materialize(
        postings.groupBy("shingle").count().filter("count > 1")
    )
    by_frequency_desc = Window.partitionBy("node", "size").orderBy(
        desc("count"), "shingle"
    )
    with_counts = skew_aware_join(
        postings, shared_shingles, "shingle", spread_by="node", counts=shared_shingles
    )
    ranked = with_counts.withColumn("rest", count("*").over(by_frequency_desc))
    return ranked.filter(100 * col("rest") >= min_percent * col("size")).drop("count")


def _find_remaining_candidates(sets: DataFrame, min_percent: int) -> DataFrame:
    """Return candidate edges that include every match between different components.

    Uses the positional filter of Xiao et al. (2008). A node that cannot match even the node with
    the most slack for a shingle is pruned before the join, and each shingle's largest component is
    not self-joined. This avoids an all-pairs join for common passages and large duplicate clusters.
    """
    slack = _jaccard_margin(col("rest"), 2 * col("size"), min_percent)
    postings = materialize(
        _prefix_shingles(sets, min_percent).withColumn("slack", slack)
    )
    by_component = postings.groupBy("shingle", "component").agg(
        count("*").alias("holders"), F.max("slack").alias("slack")
    )
    by_shingle = by_component.groupBy("shingle").agg(
        count("*").alias("components"),
        max_by("component", "holders").alias("largest"),
        F.max("slack").alias("best_slack"),
    )
    candidate_shingles = materialize(
        by_shingle.filter("components > 1 AND best_slack >= 0")
    )
    viable = skew_aware_join(
        postings, candidate_shingles, "shingle", spread_by="node"
    ).filter("slack >= -best_slack")
    posting = struct("node", "component", "largest", "size", "rest")
    outside_largest = viable.filter("component != largest").select(
        "shingle", posting.alias("a")
    )
    all_viable = viable.select("shingle", posting.alias("b"))
    pairs = HotKeys(viable.groupBy("shingle").count()).join(
        all_viable, outside_largest, "shingle", "b.node"
    )
    is_canonical_pair = expr("b.component = b.largest OR a.component < b.component")
    can_match = (
        _jaccard_margin(least("a.rest", "b.rest"), expr("a.size + b.size"), min_percent)
        >= 0
    )
    return pairs.filter(is_canonical_pair & can_match).select("b.node", "a.node")


def _shared_id_edges(sketches: DataFrame, nodes: DataFrame) -> DataFrame:
    """Return edges connecting each duplicate ``doc_id`` to the nodes of all its texts."""
    duplicate_ids = sketches.groupBy("doc_id").count().filter("count > 1")
    digests = sketches.select("doc_id", "digest").join(duplicate_ids, "doc_id", "semi")
    return digests.join(nodes, "digest").select("doc_id", "node")


def _assign_components(
    sketches: DataFrame, nodes: DataFrame, roots: DataFrame
) -> DataFrame:
    components = nodes.join(roots, "node", "left").select("digest", _component())
    has_id = col("doc_id").isNotNull()
    component_id = when(has_id, coalesce("component", "doc_id"))
    hot_digests = HotKeys(sketches.groupBy("digest").count())
    return hot_digests.join(
        sketches, components, "digest", spread_by="doc_id", how="left"
    ).select(
        "doc_id",
        "n_shingles",
        component_id.alias("component_id"),
        component_id.eqNullSafe(col("doc_id")).alias("kept"),
    )
