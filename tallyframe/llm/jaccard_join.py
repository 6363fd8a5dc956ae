"""Similarity self-join of a corpus on the Jaccard similarity of word shingles.

1. A single scan computes a MinHash signature for every text. Exact duplicates (texts with the same
   words) are collapsed into one *node*.
2. Nodes that share a prefix in any tree of the LSH forest fall into the same *bucket* and become
   candidate pairs. Most nodes share no bucket, so their texts are never shuffled.
3. The remaining nodes are packed into *blocks* of bounded size, with similar nodes co-located. A
   *tile* is one block, or the nodes of two blocks that share buckets. This splits a very large
   cluster of near-duplicates into many evenly sized tasks.
4. Each tile searches its own sorted tries, verifies candidates with exact Jaccard similarity, and
   returns one row per node rather than one per pair.

Each pair of nodes belongs to exactly one tile, so no link (similar pair) is counted twice, and
results are never capped. Cost is linear in the number of exact duplicates, but quadratic for
distinct texts that are all similar, because their number of links is quadratic.
"""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyframe.functions.sql_text import column
from tallyframe.llm import batches
from tallyframe.llm.components import connected_components, find_local_roots
from tallyframe.llm.lsh_forest import LSHForest, SimilarPairs
from tallyframe.plans.joins import lookup_join
from tallyframe.plans.staging import stage

DEFAULT_LSH_FOREST = LSHForest()
BLOCK_BYTES = 4 * batches.MEBIBYTE

# Minimum size charged per text when sizing blocks, since a tile also needs memory for each pair.
_MIN_TEXT_BYTES = 4096


def jaccard_join(
    docs: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    forest: LSHForest = DEFAULT_LSH_FOREST,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return the key, class_id and n_links of every row. Other columns are ignored.

    n_links is the number of other similar rows, including duplicate texts and duplicate rows.
    class_id is the smallest key in the row's cluster (connected component), and is null only if
    every key in the cluster is null. Null texts and texts without words match nothing. Texts are
    not truncated, the threshold is inclusive, and empty input gives empty output.
    """
    corpus = _compute_signatures(docs, key, text, forest, block_bytes)
    clustered_df = lookup_join(corpus.rows, corpus.classes(), ["words"], "left")
    return clustered_df.select(
        F.col("origin.key").alias(key),
        F.coalesce("keeper.key", "origin.key").alias("class_id"),
        F.zeroifnull("n_links").alias("n_links"),
    )


def find_jaccard_pairs(
    docs: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    forest: LSHForest = DEFAULT_LSH_FOREST,
    block_bytes: int = BLOCK_BYTES,
) -> tuple[DataFrame, DataFrame]:
    """Return the similar pairs behind ``jaccard_join``, without expanding exact duplicates.

    The first DataFrame has columns first, second and similarity, with one row per pair of distinct
    similar texts, identified by their representative keys in ascending order. The second maps each
    row's key to its representative, the smallest key among its exact duplicates.
    """
    corpus = _compute_signatures(docs, key, text, forest, block_bytes)

    def build_pair_table(tile: pa.Table, links: SimilarPairs) -> pa.Table:
        keys = tile["key"]
        pair_keys = {"one": keys.take(links.first), "other": keys.take(links.second)}
        return pa.table(pair_keys | {"similarity": links.similarity})

    key_type = docs.schema[key].dataType.simpleString()
    pairs_df = corpus.search(
        build_pair_table, f"one {key_type}, other {key_type}, similarity double"
    ).selectExpr(
        "least(one, other) AS first", "greatest(one, other) AS second", "similarity"
    )
    duplicates_df = corpus.nodes.filter("copies > 1").select(
        "words", F.col("origin").alias("keeper")
    )
    membership_df = lookup_join(corpus.rows, duplicates_df, ["words"], "left").select(
        F.col("origin.key").alias(key),
        F.coalesce("keeper.key", "origin.key").alias("representative"),
    )
    return pairs_df, membership_df


def drop_near_duplicates(
    docs: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    forest: LSHForest = DEFAULT_LSH_FOREST,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Deduplicate to exactly one row per ``jaccard_join`` cluster, keeping the smallest key."""
    corpus = _compute_signatures(docs, key, text, forest, block_bytes)
    clustered_df = lookup_join(corpus.rows, corpus.classes(), ["words"])
    duplicates_df = stage(
        clustered_df.groupBy(
            "origin", (F.col("origin") == F.col("keeper")).alias("stays")
        )
        .count()
        .filter("NOT stays OR count > 1")
        .drop("count")
    )
    rows_df = docs.select(F.struct("*").alias("row"), _row_id(key, text))
    rows_df = lookup_join(rows_df, duplicates_df, ["origin"], "left")
    deduplicated_df = rows_df.filter(F.col("stays").isNull())
    if not duplicates_df.filter("stays").isEmpty():
        deduplicated_df = deduplicated_df.unionByName(
            rows_df.filter("stays").dropDuplicates(["origin"])
        )
    return deduplicated_df.select("row.*")


@dataclass(frozen=True)
class _MinHashCorpus:
    """A corpus with its MinHash signatures computed.

    ``texts`` maps each row ID (origin) to its text, and ``rows`` maps it to the digest of its
    words. ``nodes`` has one row per digest: node, the smallest origin, copies, n_bytes and its
    bucket in each tree.
    """

    texts: DataFrame
    rows: DataFrame
    nodes: DataFrame
    forest: LSHForest
    block_bytes: int

    def classes(self) -> DataFrame:
        """Return n_links and the cluster's smallest row ID per digest with duplicates or links."""
        summaries_df = stage(
            self.search(_summarise_tile_links, "node long, root long, linked_rows long")
        )
        roots_df = connected_components(
            summaries_df.filter("root < node").select("node", "root")
        )
        link_counts_df = summaries_df.groupBy("node").agg(
            F.sum("linked_rows").alias("linked_rows")
        )
        members_df = stage(
            self.nodes.select("node", "words", "origin", "copies")
            .join(link_counts_df.join(roots_df, "node", "left"), "node", "left")
            .select(
                "words",
                "origin",
                F.coalesce("root", "node").alias("root"),
                (F.col("copies") - 1 + F.zeroifnull("linked_rows")).alias("n_links"),
            )
            .filter("n_links > 0")
        )
        canonical_df = stage(
            members_df.groupBy("root").agg(F.min("origin").alias("keeper"))
        )
        return stage(
            lookup_join(members_df, canonical_df, ["root"]).select(
                "words", "keeper", "n_links"
            )
        )

    def search(
        self, build_result: Callable[[pa.Table, SimilarPairs], pa.Table], schema: str
    ) -> DataFrame:
        """Find each tile's similar pairs and convert them to ``schema`` with ``build_result``."""
        forest = self.forest

        def search_tile(block_pair: tuple[pa.Scalar, ...], tile: pa.Table) -> pa.Table:
            tile = tile.sort_by("node")
            group_ids = tile[
                "node" if block_pair[0] == block_pair[1] else "block"
            ].to_numpy()
            result = build_result(
                tile, forest.links(tile["text"].combine_chunks(), group_ids)
            )
            if tile.nbytes > batches.MEBIBYTE:
                batches.release_memory()
            return result

        routes_df = stage(self._routes())
        candidates_df = stage(
            self.nodes.select("node", "origin", "copies").join(
                routes_df, "node", "semi"
            )
        )
        texts_df = lookup_join(self.texts, candidates_df, ["origin"])
        texts_df = texts_df.select(
            "node", "origin.key", "copies", "text"
        ).dropDuplicates(["node"])
        tiles_df = texts_df.join(routes_df.hint("merge"), "node").withColumns(
            {"low": F.least("block", "partner"), "high": F.greatest("block", "partner")}
        )
        # Tiles are far more expensive than their size suggests, so prevent partition coalescing.
        num_partitions = int(
            tiles_df.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        tiles_df = tiles_df.repartition(num_partitions, "low", "high")
        return tiles_df.groupBy("low", "high").applyInArrow(search_tile, schema)

    def _routes(self) -> DataFrame:
        """Return each node's block and every partner block that shares a bucket with the node."""
        node_buckets_df = self.nodes.select(
            "node", F.explode("buckets").alias("bucket")
        )
        shared_buckets_df = stage(
            node_buckets_df.groupBy("bucket").count().filter("count > 1")
        )
        members_df = stage(lookup_join(node_buckets_df, shared_buckets_df, ["bucket"]))
        assigned_df = stage(
            members_df.join(self._blocks(members_df), "node").drop("count")
        )
        # Pair up blocks first, so that a very large bucket is joined per block, not per node.
        bucket_blocks_df = stage(assigned_df.select("bucket", "block").distinct()).hint(
            "merge"
        )
        block_pairs_df = bucket_blocks_df.join(
            bucket_blocks_df.withColumnRenamed("block", "partner"), "bucket"
        )
        return (
            assigned_df.join(block_pairs_df.hint("merge"), ["bucket", "block"])
            .drop("bucket")
            .distinct()
        )

    def _blocks(self, members_df: DataFrame) -> DataFrame:
        """Assign a block to each node in a shared bucket.

        Nodes are grouped by the largest bucket within two hops (their leader), which co-locates
        near-duplicates. Each group is then hash-partitioned into as many blocks as its size needs.
        """
        max_leader = F.max("leader").alias("leader")
        node_leaders_df = (
            members_df.withColumn("leader", F.struct("count", "bucket"))
            .groupBy("node")
            .agg(max_leader)
        )
        bucket_leaders_df = stage(
            members_df.join(node_leaders_df, "node").groupBy("bucket").agg(max_leader)
        )
        weight = F.greatest("n_bytes", F.lit(_MIN_TEXT_BYTES)).alias("weight")
        weighted_df = stage(
            lookup_join(members_df, bucket_leaders_df, ["bucket"])
            .groupBy("node")
            .agg(max_leader["bucket"].alias("leader"))
            .join(self.nodes.select("node", "words", weight), "node")
        )
        num_blocks = F.ceil(F.sum("weight") / self.block_bytes).alias("blocks")
        sized_df = lookup_join(
            weighted_df,
            stage(weighted_df.groupBy("leader").agg(num_blocks)),
            ["leader"],
        )
        block_id = F.xxhash64("leader", F.pmod(F.xxhash64("words"), "blocks"))
        return sized_df.select("node", block_id.alias("block"))


def _compute_signatures(
    docs: DataFrame, key: str, text: str, forest: LSHForest, block_bytes: int
) -> _MinHashCorpus:
    texts_df = docs.select(
        _row_id(key, text), batches.sanitize_text(text).alias("text")
    )
    sketch = batches.apply_text_udf(
        texts_df, "text", forest.sketch, "words binary, buckets array<long>"
    )
    sized_df = texts_df.withColumn("n_bytes", F.octet_length("text"))
    rows_df = stage(
        batches.with_struct_fields(sized_df, sketch, "words", "buckets").drop("text")
    )
    nodes_df = stage(
        rows_df.filter(F.col("words").isNotNull())
        .groupBy("words")
        .agg(
            F.min("origin").alias("origin"),
            F.count("*").alias("copies"),
            F.max("n_bytes").alias("n_bytes"),
            F.first("buckets").alias("buckets"),
        )
        .withColumn("node", F.monotonically_increasing_id())
    )
    return _MinHashCorpus(
        texts_df, rows_df.select("origin", "words"), nodes_df, forest, block_bytes
    )


def _row_id(key: str, text: str) -> Column:
    """Build a row ID that works even with duplicate keys. IDs sort by key, with nulls last."""
    return F.struct(
        column(key).isNull().alias("keyless"),
        column(key).alias("key"),
        F.xxhash64(column(text)).alias("text_hash"),
    ).alias("origin")


def _summarise_tile_links(tile: pa.Table, links: SimilarPairs) -> pa.Table:
    """Return each linked node's root (smallest connected node in the tile) and linked row count."""
    nodes = tile["node"].to_numpy()
    copies = tile["copies"].to_numpy()
    src = np.append(links.first, links.second)
    dst = np.append(links.second, links.first)
    linked_rows = np.bincount(src, copies[dst], len(nodes)).astype(np.int64)
    roots = nodes[find_local_roots(links.first, links.second, len(nodes))]
    summary = pa.table({"node": nodes, "root": roots, "linked_rows": linked_rows})
    return summary.filter(linked_rows > 0)
