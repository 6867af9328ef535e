"""Near-duplicate detection using SimHash (Charikar, 2002) and sharded BK-trees.

Fingerprints within a small Hamming distance match on whole blocks of their 64 bits, so only the shards
for a fingerprint's own block values need to be searched (Manku et al., 2007). The search is exact:
every pair within the distance is connected, directly or transitively.

A shard normally fits in one tree, which is searched by the task that builds it. An oversized shard is
split into several trees, which are broadcast to the tasks holding its other fingerprints, or shuffled if
their measured size is too large to broadcast. The full set of fingerprints is never collected in one place.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, expr
from xxhash import xxh64_intdigest

from fundwright.functions.sql import exprs
from fundwright.llm.bk_tree import BKTree
from fundwright.llm.columns import DOCUMENT_KEY, TEXT_BYTES, unpack_struct
from fundwright.llm.groups import (
    union_roots,
    with_component_representatives,
    split_buckets,
)
from fundwright.llm.repeats import COPY_COUNT_AGGREGATES, left_join_skewed
from fundwright.operators.joins import lookup
from fundwright.runtime import MeasuredFrame, checkpoint_with_stats, parallelism

_SHINGLE_BATCH_SIZE = 1 << 15
_EDGES_SCHEMA = "nodes ARRAY<BIGINT>, roots ARRAY<BIGINT>"


@dataclass(frozen=True)
class SimHash:
    """Settings for fingerprinting `shingle_words`-word shingles and matching within Hamming distance `max_distance`.

    `tree_size` is the number of fingerprints above which a shard is split. It does not affect the results.
    """

    shingle_words: int = 3
    max_distance: int = 3
    seed: int = 42
    tree_size: int = 2048

    def __post_init__(self) -> None:
        if (
            self.shingle_words < 1
            or self.tree_size < 2
            or not 0 <= self.max_distance < 16
        ):
            raise ValueError(
                f"Shingles need a word, trees two places, and the distance is 0 to 15: {self}"
            )

    def fingerprint(self, text: bytes) -> int:
        """Compute the signed 64-bit SimHash, setting each bit that is set in over half of the shingles' XXH64 hashes.

        Words are split on ASCII whitespace, with A-Z lowercased. Every occurrence of a shingle counts.
        A text shorter than one shingle is treated as a single shingle, and one with no words has fingerprint 0.
        """
        words = text.lower().split()
        shingles = zip(
            *(
                islice(words, n, None)
                for n in range(min(self.shingle_words, len(words)))
            )
        )
        hashes = np.fromiter(
            map(xxh64_intdigest, map(b" ".join, shingles), repeat(self.seed)), ">u8"
        )
        bit_counts = np.zeros(64, np.int64)
        for start in range(0, len(hashes), _SHINGLE_BATCH_SIZE):
            bits = np.unpackbits(
                hashes[start : start + _SHINGLE_BATCH_SIZE].view(np.uint8)
            )
            bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
        return int.from_bytes(
            np.packbits(bit_counts > len(hashes) // 2).tobytes(), signed=True
        )

    def fingerprints(self) -> Column:
        """Return the BIGINT fingerprint of the `text` column."""

        @arrow_udf("bigint")
        def simhash(texts: pa.Array) -> pa.Array:
            return pa.array(
                (self.fingerprint(text.as_py()) for text in texts), pa.int64()
            )

        return simhash(expr(TEXT_BYTES))

    def block_masks(self, num_shards: int) -> list[int]:
        """Return bit masks such that any two fingerprints within `max_distance` match under at least one.

        Uses the fewest blocks that still give each mask enough bits to distinguish `num_shards` shards.
        """
        num_blocks = self.max_distance + 1
        while 64 * (num_blocks - self.max_distance) // num_blocks < math.log2(
            num_shards
        ):
            num_blocks += 1
        masks = [
            (1 << 64 * (n + 1) // num_blocks) - (1 << 64 * n // num_blocks)
            for n in range(num_blocks)
        ]
        combined_masks = map(sum, combinations(masks, num_blocks - self.max_distance))
        return [mask - (mask >> 63 << 64) for mask in combined_masks]


def find_simhash_groups(docs: DataFrame, settings: SimHash = SimHash()) -> DataFrame:
    """Return `doc_id`, the BIGINT `fingerprint` and `component_id` for each row of `docs` (`doc_id`, `text`).

    `component_id` is the smallest id in the row's connected component, including its own. Null, empty and
    blank texts have fingerprint 0 and are matched like any other. Duplicate rows are all returned, and
    sharing an id does not by itself connect rows. A null id represents a group only if all of the group's
    ids are null. Other columns are ignored, texts are never truncated, and empty input produces empty
    output.
    """
    return _with_group_representatives(docs, settings).selectExpr(
        "document.id AS doc_id",
        "node AS fingerprint",
        "coalesce(leader, document).id AS component_id",
    )


def drop_near_duplicates(docs: DataFrame, settings: SimHash = SimHash()) -> DataFrame:
    """Keep the row with the smallest `doc_id` in each group from `find_simhash_groups`, with all its columns.

    If several rows in a group have that id, ties are broken by content hash.
    """
    grouped = _with_group_representatives(docs, settings).filter("leader IS NOT NULL")
    counts = grouped.groupBy("document").agg(
        *exprs("count_if(document = leader) AS winners", "count(*) AS copies")
    )
    duplicate_keys = checkpoint_with_stats(
        counts.filter("winners <> 1"),
        "count_if(winners > 1) AS tied",
        *COPY_COUNT_AGGREGATES,
    )
    joined = left_join_skewed(
        docs.selectExpr("struct(*) AS row", f"{DOCUMENT_KEY} AS document"),
        duplicate_keys,
        "document",
    )
    deduplicated = joined.filter("winners IS NULL").select("row")
    if duplicate_keys.figures["tied"]:
        resolved_ties = (
            joined.filter("winners > 1")
            .groupBy("document")
            .agg(*exprs("min_by(row, xxhash64(string(row))) AS row"))
        )
        deduplicated = deduplicated.unionByName(resolved_ties.select("row"))
    return deduplicated.select(*unpack_struct("row", docs.columns))


def find_near_duplicate_edges(
    fingerprints: MeasuredFrame, settings: SimHash
) -> DataFrame:
    """Return enough edges (`node`, `root`) between the distinct `node`s of `fingerprints` to connect all near duplicates."""
    num_partitions = parallelism(fingerprints.frame.sparkSession)
    num_shards = 2 * fingerprints.rows // settings.tree_size + 1
    masks = settings.block_masks(num_shards)
    shard_exprs = (
        f"{n * num_shards}L + pmod(xxhash64(node & {mask}L), {num_shards}L)"
        for n, mask in enumerate(masks)
    )
    sharded = fingerprints.compact().selectExpr(
        "node", f"explode(array({', '.join(shard_exprs)})) AS shard"
    )

    def build_and_search(group: pa.Table) -> pa.Table:
        tree = BKTree.build(group["node"].to_numpy())
        is_split_shard = group["parts"][0].as_py() > 1
        tree_columns = {
            name: [values if is_split_shard else values[:0]]
            for name, values in tree._asdict().items()
        }
        shard_columns = {name: group[name][:1] for name in ("shard", "part", "parts")}
        return pa.table(
            shard_columns
            | tree_columns
            | _find_spanning_edges(tree, tree.fingerprints, settings.max_distance)
        )

    def search_trees(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in zip(*batch.columns):
                queries, *tree_arrays = (cell.values.to_numpy() for cell in row)
                yield pa.record_batch(
                    _find_spanning_edges(
                        BKTree(*tree_arrays), queries, settings.max_distance
                    )
                )

    trees = checkpoint_with_stats(
        split_buckets(sharded, ["shard"], settings.tree_size)
        .repartition(num_partitions, "shard", "part")
        .groupBy("shard", "part")
        .applyInArrow(
            build_and_search,
            f"shard BIGINT, part BIGINT, parts BIGINT, fingerprints ARRAY<BIGINT>, edges ARRAY<BIGINT>, {_EDGES_SCHEMA}",
        ),
        "count_if(parts > 1) AS crowded",
    )
    edges = trees.frame.select("nodes", "roots")
    if trees.figures["crowded"]:
        split_shards = trees.frame.filter("parts > 1")
        queries = split_shards.filter("part > 0").selectExpr(
            "shard",
            "fingerprints AS queries",
            "part AS asker",
            "explode(sequence(0, part - 1)) AS part",
        )
        lookup_trees = checkpoint_with_stats(
            split_shards.select("shard", "part", "fingerprints", "edges")
        )
        partitioned_queries = queries.repartition(
            num_partitions, "shard", "part", "asker"
        )
        query_tree_pairs = lookup(
            partitioned_queries, lookup_trees, ["shard", "part"], spread_by="asker"
        )
        edges = edges.unionByName(
            query_tree_pairs.select("queries", "fingerprints", "edges").mapInArrow(
                search_trees, _EDGES_SCHEMA
            )
        )
    return edges.selectExpr("inline(arrays_zip(nodes, roots)) AS (node, root)")


def _with_group_representatives(docs: DataFrame, settings: SimHash) -> DataFrame:
    """Return each row's key (`document`), fingerprint (`node`) and group representative (`leader`, null for singletons)."""
    fingerprinted = checkpoint_with_stats(
        docs.select(
            expr(DOCUMENT_KEY).alias("document"), settings.fingerprints().alias("node")
        )
    ).compact()
    nodes = checkpoint_with_stats(
        fingerprinted.groupBy("node").agg(
            *exprs("count(*) AS copies", "min(document) AS first")
        )
    )
    representatives = with_component_representatives(
        nodes.compact(), find_near_duplicate_edges(nodes, settings)
    ).select("node", "leader")
    return lookup(
        fingerprinted,
        checkpoint_with_stats(representatives),
        ["node"],
        spread_by="document",
        how="left",
    )


def _find_spanning_edges(
    tree: BKTree, queries: np.ndarray, radius: int
) -> dict[str, list[np.ndarray]]:
    nodes, node_indices = np.unique(
        np.concatenate([queries, tree.fingerprints]), return_inverse=True
    )
    roots = np.arange(len(nodes))
    for query_indices, match_indices in tree.search(queries, radius):
        union_roots(
            roots,
            node_indices[query_indices],
            node_indices[len(queries) + match_indices],
        )
    non_roots = np.flatnonzero(roots != np.arange(len(nodes)))
    return {"nodes": [nodes[non_roots]], "roots": [nodes[roots[non_roots]]]}
