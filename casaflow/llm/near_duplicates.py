"""Cluster near-duplicate documents using SuperMinHash buckets, verification on full shingle sets, and union-find.

Buckets are never expanded into all pairs. Documents with identical shingle sets are deduplicated first. Each bucket's
most central member is then compared with the others, which connects a cluster of duplicates in linear time. A bucket is
resolved once its members are in one component, and members that only share a passage with the others are pruned.
Unresolved buckets are probed with more members on each pass until none remain, so no candidate pair that could merge
two components is skipped.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import count

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from casaflow.frames import (
    aggregate,
    first_per_key,
    null_safe_join,
    top_n_per_key,
    with_columns,
)
from casaflow.llm.arrays import lengths_to_offsets
from casaflow.llm.corpus import deduplicate_by_doc_id, map_batches, texts
from casaflow.llm.superminhash import (
    PARITY_WORDS,
    Banding,
    compute_band_keys,
    compute_parity_bitmaps,
    build_shingle_sets,
)
from casaflow.operators.components import connected_components
from casaflow.scratch import materialised, delete_materialised

# The number of probes per unresolved bucket grows by this factor on each pass.
_PROBE_GROWTH = 128


@dataclass(frozen=True)
class Similarity:
    """Near-duplicate thresholds. Documents are linked if their word shingles' Jaccard similarity is at least `percent`.

    LSH banding misses a pair exactly at the threshold with probability `miss_rate`, and closer pairs far less often.
    """

    shingle_words: int = 5
    percent: int = 80
    miss_rate: float = 1e-6


def _to_list_array(arrays: Iterable[np.ndarray]) -> pa.Array:
    arrays = list(arrays)
    offsets = lengths_to_offsets([len(values) for values in arrays]).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, np.concatenate(arrays).view(np.int64))


def _sketch_batch(similarity: Similarity, batch: pa.RecordBatch) -> pa.RecordBatch:
    shingle_sets = build_shingle_sets(batch["text"], similarity.shingle_words)
    return pa.record_batch(
        {
            "doc_id": batch["doc_id"],
            "n_shingles": [len(shingles) for shingles in shingle_sets],
            "set_digest": [
                xxhash.xxh3_128_digest(shingles) for shingles in shingle_sets
            ],
            "buckets": _to_list_array(
                compute_band_keys(
                    shingle_sets,
                    Banding.for_similarity(
                        similarity.percent / 100, similarity.miss_rate
                    ),
                )
            ),
            "parity": _to_list_array(compute_parity_bitmaps(shingle_sets)),
        }
    )


def _shingle_batch(similarity: Similarity, batch: pa.RecordBatch) -> pa.RecordBatch:
    shingles = _to_list_array(
        build_shingle_sets(batch["text"], similarity.shingle_words)
    )
    return batch.drop_columns("text").append_column("shingles", shingles)


class UnionFind:
    """Disjoint-set forest in which each set's root is its smallest member."""

    def __init__(self):
        self._parents: dict[int, int] = {}

    def find(self, node: int) -> int:
        """Return the root of the node's set, using path halving to speed up later lookups."""
        while (parent := self._parents.get(node, node)) != node:
            self._parents[node] = node = self._parents.get(parent, parent)
        return node

    def union(self, node: int, other: int) -> None:
        """Merge the sets containing the two nodes."""
        min_root, max_root = sorted((self.find(node), self.find(other)))
        if min_root != max_root:
            self._parents[max_root] = min_root

    def edges(self) -> Iterator[dict[str, int]]:
        """Return an edge from each non-root node to its root."""
        return ({"node": node, "other": self.find(node)} for node in self._parents)


def _verify_pairs(similarity: Similarity, batch: pa.RecordBatch) -> pa.RecordBatch:
    """Merge the components of pairs whose exact Jaccard similarity meets the threshold. Return a spanning forest."""
    union_find = UnionFind()
    sets = [
        build_shingle_sets(batch[name], similarity.shingle_words)
        for name in ("text", "probe_text")
    ]
    for node, other, left, right in zip(
        batch["component"].to_pylist(), batch["probe_component"].to_pylist(), *sets
    ):
        if union_find.find(node) != union_find.find(other):
            intersection_size = len(np.intersect1d(left, right, assume_unique=True))
            if 100 * intersection_size >= similarity.percent * (
                len(left) + len(right) - intersection_size
            ):
                union_find.union(node, other)
    return pa.RecordBatch.from_pylist(
        list(union_find.edges()), pa.schema({"node": pa.int64(), "other": pa.int64()})
    )


def _find_candidates(docs: DataFrame, sketches: DataFrame) -> DataFrame:
    """Return the first document of each distinct shingle set that shares a bucket, with its text and shared buckets."""
    non_empty = sketches.filter("n_shingles > 0").select(
        "set_digest", "doc_id", "buckets"
    )
    entries = first_per_key(non_empty, ["set_digest"], ["doc_id"]).selectExpr(
        "doc_id", "explode(buckets) AS bucket"
    )
    shared_buckets = aggregate(entries, ["bucket"], n_members="count(*)").filter(
        "n_members > 1"
    )
    members = aggregate(
        null_safe_join(entries, shared_buckets, ["bucket"]),
        ["doc_id"],
        buckets="collect_list(bucket)",
        centrality="sum(n_members)",
    )
    return members.join(
        sketches.select("doc_id", "n_shingles", "parity"), "doc_id"
    ).join(docs, "doc_id")


def _probed_pairs(members: DataFrame, probes: DataFrame, percent: int) -> DataFrame:
    """Pair probes with same-bucket members of other components, unless set sizes or parity bits rule out a link."""
    probes = probes.toDF(*(f"probe_{name}" for name in probes.columns))
    hamming_distance = " + ".join(
        f"bit_count(parity[{i}] ^ probe_parity[{i}])" for i in range(PARITY_WORDS)
    )
    min_difference = f"greatest({hamming_distance}, abs(n_shingles - probe_n_shingles))"
    can_match = f"{100 + percent} * {min_difference} <= {100 - percent} * (n_shingles + probe_n_shingles)"
    # The null-safe join key forces a separate shuffle on each side, which allows skewed buckets to be split.
    pairs = members.join(
        probes,
        expr(
            f"bucket <=> probe_bucket AND component != probe_component AND {can_match}"
        ),
    )
    return pairs.select(
        "doc_id", "component", "probe_doc_id", "probe_component"
    ).distinct()


def _build_links(
    pairs: DataFrame, candidates: DataFrame, similarity: Similarity
) -> DataFrame:
    doc_texts = candidates.select("doc_id", "text")
    pairs = null_safe_join(
        pairs, doc_texts.toDF("probe_doc_id", "probe_text"), ["probe_doc_id"]
    )
    forests = map_batches(
        null_safe_join(pairs, doc_texts, ["doc_id"]),
        partial(_verify_pairs, similarity),
        "node long, other long",
    )
    # A retried task may emit different spanning edges. Materialise them so a shuffle can't mix two task attempts.
    return materialised(forests, "links")


def _update_components(df: DataFrame, roots: DataFrame) -> DataFrame:
    df = df.join(roots.toDF("doc_id", "root"), "doc_id", "left")
    return with_columns(df, component="coalesce(root, doc_id)").drop("root")


def _filter_unresolved_buckets(members: DataFrame, percent: int) -> DataFrame:
    """Keep members of buckets that span multiple components, flagging those in each bucket's largest component.

    A member is pruned from a bucket if its `n_shared` shingles are too few to link it with even the smallest set there.
    """
    components = aggregate(
        members,
        ["bucket", "component"],
        n_members="count(*)",
        smallest="min(n_shingles)",
    )
    majority_expr = "max(struct(n_members, component)).component"
    buckets = aggregate(
        components,
        ["bucket"],
        n_groups="count(*)",
        majority=majority_expr,
        smallest="min(smallest)",
    )
    unresolved = null_safe_join(members, buckets.filter("n_groups > 1"), ["bucket"])
    eligible = unresolved.filter(
        f"100 * n_shared >= {percent} * (n_shingles + smallest - n_shared)"
    )
    return materialised(
        with_columns(eligible, in_majority="component = majority").select(
            members.columns
        ),
        "members",
    )


def _prune_low_overlap_docs(
    members: DataFrame, candidates: DataFrame, similarity: Similarity
) -> DataFrame:
    """Count the shingles shared with other components as `n_shared`, and drop documents with too few to link."""
    docs = (
        members.select("doc_id", "component")
        .distinct()
        .join(candidates.select("doc_id", "text"), "doc_id")
    )
    schema = "doc_id bigint, component bigint, shingles array<bigint>"
    shingle_sets = map_batches(docs, partial(_shingle_batch, similarity), schema)
    shingles = shingle_sets.selectExpr(
        "doc_id", "component", "explode(shingles) AS shingle"
    )
    shared_shingles = aggregate(
        shingles, ["shingle"], across="min(component) < max(component)"
    ).filter("across")
    counts = aggregate(
        null_safe_join(shingles, shared_shingles, ["shingle"], "left_semi"),
        ["doc_id"],
        n_shared="count(*)",
    )
    return (
        members.drop("n_shared")
        .join(counts, "doc_id")
        .filter(f"100 * n_shared >= {similarity.percent} * n_shingles")
    )


def _find_connected_components(
    candidates: DataFrame, similarity: Similarity
) -> DataFrame:
    """Map each linked candidate (`node`) to the lowest document id in its connected component (`root`)."""
    members = candidates.selectExpr(
        "* EXCEPT (text, buckets)", "explode(buckets) AS bucket"
    )
    members = with_columns(
        members, component="doc_id", in_majority="false", n_shared="n_shingles"
    )
    roots = None
    for pass_no in count():
        # Every cross-component pair has a member outside the bucket's largest component, so only those need to probe.
        minority_members = members.filter("NOT in_majority")
        probes = top_n_per_key(
            minority_members,
            ["bucket"],
            ["centrality DESC", "doc_id"],
            _PROBE_GROWTH**pass_no,
        )
        links = _build_links(
            _probed_pairs(members, probes, similarity.percent), candidates, similarity
        )
        roots = connected_components(links if roots is None else links.union(roots))
        unprobed = members.join(
            probes.select("bucket", "doc_id"), ["bucket", "doc_id"], "left_anti"
        )
        members = _filter_unresolved_buckets(
            _update_components(unprobed, roots), similarity.percent
        )
        if pass_no == 0 and not members.isEmpty():
            members = _filter_unresolved_buckets(
                _prune_low_overlap_docs(members, candidates, similarity),
                similarity.percent,
            )
        if members.filter("NOT in_majority").isEmpty():
            return roots


def _grouped(docs: DataFrame, similarity: Similarity) -> DataFrame:
    schema = "doc_id bigint, n_shingles bigint, set_digest binary, buckets array<bigint>, parity array<bigint>"
    sketches = materialised(
        map_batches(docs, partial(_sketch_batch, similarity), schema), "sketches"
    )
    candidates = materialised(_find_candidates(docs, sketches), "candidates")
    roots = _find_connected_components(candidates, similarity)
    delete_materialised(candidates)
    distinct_sets = aggregate(
        sketches.filter("n_shingles > 0"), ["set_digest"], doc_id="min(doc_id)"
    )
    components = _update_components(distinct_sets, roots).select(
        "set_digest", "component"
    )
    df = null_safe_join(sketches, components, ["set_digest"], "left")
    df = df.selectExpr(
        "doc_id", "n_shingles", "coalesce(component, doc_id) AS component_id"
    )
    return with_columns(df, kept="doc_id = component_id")


def group_near_duplicates(
    docs: DataFrame, similarity: Similarity = Similarity()
) -> DataFrame:
    """Cluster near duplicates, returning `doc_id`, `n_shingles`, `component_id` and `kept` for each document.

    `component_id` is the lowest id in the document's connected component, and `kept` flags the document with that id.

    Rows with a null `doc_id` are dropped and the rest are deduplicated (see `deduplicate_by_doc_id`). Empty input gives
    empty output. Null and blank texts have no shingles and are never linked. Long texts are not truncated. The
    similarity threshold is inclusive. Other columns are ignored.
    """
    return _grouped(deduplicate_by_doc_id(texts(docs)), similarity)


def drop_near_duplicates(
    docs: DataFrame, similarity: Similarity = Similarity()
) -> DataFrame:
    """Keep the document with the lowest id in each `group_near_duplicates` component, preserving all columns."""
    docs = deduplicate_by_doc_id(docs)
    duplicates = materialised(
        _grouped(texts(docs), similarity).filter("NOT kept").select("doc_id"), "copies"
    )
    return docs.join(duplicates, docs["doc_id"] == duplicates["doc_id"], "left_anti")
