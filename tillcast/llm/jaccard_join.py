"""Exact Jaccard similarity self-join of documents, comparing word shingles by their 64-bit hashes.

1. Documents with the same shingle set form an equivalence class, and only one representative per class is searched.
2. Corpus-wide posting lists assign the classes to overlapping blocks, so that every similar pair shares a block.
3. Each block is partitioned into slices of bounded size. A *tile* of one or two slices is searched with DivideSkip.

A large group of near-duplicates produces a block with many slices. When computing groups, each slice is first searched
together with a few *pivots* from its block, which takes linear time. Members connected to the largest group of pivots
are marked *settled*, and need not be compared with each other in subsequent tiles.
"""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillcast.functions.columns import unique_column_name
from tillcast.llm.batches import map_groups
from tillcast.llm.components import connected_components
from tillcast.llm.frames import (
    skew_join,
    document_key,
    shuffle_hash_join,
    stage,
    stage_and_count,
    tile_number,
)
from tillcast.llm.shingle_blocks import compute_signatures, with_blocks
from tillcast.llm.shingle_tiles import all_links, search_slice, spanning_links
from tillcast.llm.shingles import SimilarityConfig

_PIVOTS = 16
_LINK_SCHEMA = "doc_id long, other_id long"


def near_duplicate_groups(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return each row's `doc_id`, `n_shingles` and `component_id`, the minimum id in its connected component.

    A null text has no shingles. A row with a null id has no links and a null component. Repeated rows are treated like
    any other duplicates. Groups that share a minimum id, because different texts have that id, are merged.
    """
    return _assign_components(docs, similarity).select(
        "key.doc_id", "n_shingles", "component_id"
    )


def similar_pairs(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> tuple[DataFrame, DataFrame]:
    """Return all similar class pairs as (`class_id`, `other_id`, `jaccard`), and each row's `doc_id` and `class_id`.

    A class is identified by its minimum id. The number of pairs is quadratic in the near-duplicates of a text, so
    prefer `near_duplicate_groups` unless the pairs themselves are needed.
    """
    members, candidates = _members_and_candidates(docs, similarity)
    search_fn = partial(all_links, similarity=similarity)
    pairs = map_groups(
        _explode_slice_pairs(candidates),
        "tile",
        search_fn,
        "class_id long, other_id long, jaccard double",
    )
    return pairs.distinct(), members.select("key.doc_id", "class_id")


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep a single row with the minimum `doc_id` from each group. Rows with a null id or no words are always kept."""
    key_col = unique_column_name(docs, "_key")
    is_canonical_col = unique_column_name(docs, "_leads")
    groups = _assign_components(docs, similarity).where(
        "n_shingles > 0 AND key.doc_id IS NOT NULL"
    )
    key_counts = groups.groupBy(
        F.col("key").alias(key_col),
        F.expr("key.doc_id = component_id").alias(is_canonical_col),
    ).count()
    # Most documents are absent from this table because they are canonical for their group and have a single row.
    duplicate_keys, n_repeated_canonical = stage_and_count(
        key_counts.where(~F.col(is_canonical_col) | (F.col("count") > 1)),
        F.col(is_canonical_col),
    )
    keyed_docs = docs.withColumn(key_col, document_key())
    deduplicated = shuffle_hash_join(keyed_docs, duplicate_keys, [key_col], "left_anti")
    if n_repeated_canonical:
        deduplicated = deduplicated.union(
            shuffle_hash_join(
                keyed_docs,
                duplicate_keys.where(is_canonical_col),
                [key_col],
                "left_semi",
            ).dropDuplicates([key_col])
        )
    return deduplicated.drop(key_col)


def _assign_components(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    members, candidates = _members_and_candidates(docs, similarity)
    is_pivot = (F.col("n_slices") > 1) & (
        F.pmod(F.xxhash64("draw"), "n_members") < _PIVOTS
    )
    slices = (
        candidates.withColumn("is_pivot", is_pivot)
        .withColumn(
            "other",
            F.explode(
                F.when(F.col("is_pivot"), _slices_to_compare()).otherwise(
                    F.array("slice")
                )
            ),
        )
        .withColumn("tile", F.shiftright(F.xxhash64("block"), 1) + F.col("other"))
    )
    schema = f"{_LINK_SCHEMA}, block long, n_shingles long, draw long, settled boolean, text string"
    slice_results = map_groups(
        slices, "tile", partial(search_slice, similarity=similarity), schema
    )
    slice_results, n_second_pass_rows = stage_and_count(
        slice_results, F.col("text").isNotNull()
    )
    links = slice_results.select("doc_id", "other_id")
    if n_second_pass_rows:
        tiles = _explode_slice_pairs(
            _assign_slices(slice_results.dropna(subset=["text"]), similarity)
        )
        links = links.union(
            stage(
                map_groups(
                    tiles,
                    "tile",
                    partial(spanning_links, similarity=similarity),
                    _LINK_SCHEMA,
                )
            )
        )
    assignments = skew_join(
        members,
        connected_components(links).withColumnRenamed("node", "class_id"),
        ["class_id"],
        "left",
    )
    return assignments.withColumn(
        "component_id", F.coalesce("component_id", "class_id")
    )


def _members_and_candidates(
    docs: DataFrame, similarity: SimilarityConfig
) -> tuple[DataFrame, DataFrame]:
    """Return each row's class, and one candidate (`doc_id` and text) per class and block, assigned to a slice."""
    texts = docs.select(document_key().alias("key"), F.col("text").cast("string"))
    signatures = stage(
        compute_signatures(texts, similarity).withColumn(
            "entry", F.monotonically_increasing_id()
        )
    )
    can_link = (F.col("n_shingles") > 0) & F.col("key.doc_id").isNotNull()
    representative = F.min(F.struct("entry", "key", "n_shingles", "n_spare")).alias(
        "head"
    )
    classes = stage(
        signatures.where(can_link)
        .groupBy("digest")
        .agg(F.min("key.doc_id").alias("doc_id"), representative)
    )
    class_id = (
        F.when(can_link, F.col("doc_id"))
        .otherwise(F.col("key.doc_id"))
        .alias("class_id")
    )
    members = skew_join(signatures, classes, ["digest"], "left").select(
        "key", "n_shingles", class_id
    )

    blocks = stage(with_blocks(classes.select("doc_id", "head.*"), signatures))
    slices = _assign_slices(
        blocks.withColumns({"draw": F.col("key.text_hash"), "settled": F.lit(False)}),
        similarity,
    )
    return members, shuffle_hash_join(texts, slices, ["key"]).dropDuplicates(
        ["key", "block"]
    ).drop("key")


def _assign_slices(blocks: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Assign each member a `slice` out of its block's `n_slices`. Members that are not `settled` use the first `n_open`."""

    def count_slices(condition: Column) -> Column:
        n_members = F.count_if(condition)
        n_shingles = F.sum(F.when(condition, F.col("n_shingles")))
        required_slices = F.greatest(
            n_members / similarity.slice_documents,
            n_shingles / similarity.slice_shingles,
        )
        return F.least(F.ceil(required_slices), n_members)

    is_settled = F.col("settled")
    n_open = F.col("n_open")
    block_sizes = blocks.groupBy("block").agg(
        F.count("*").alias("n_members"),
        count_slices(~is_settled).alias("n_open"),
        count_slices(is_settled).alias("n_settled"),
    )
    slice_id = F.when(is_settled, n_open + F.pmod("draw", "n_settled")).otherwise(
        F.pmod("draw", n_open)
    )
    blocks_with_sizes = skew_join(
        blocks, block_sizes.where("n_members > 1 AND n_open > 0"), ["block"]
    )
    return blocks_with_sizes.withColumns(
        {"slice": slice_id, "n_slices": n_open + F.col("n_settled")}
    )


def _slices_to_compare() -> Column:
    """Return the slices to compare a member with: all in its block, or only the unsettled ones if it is settled."""
    return F.sequence(
        F.lit(0),
        F.when(F.col("settled"), F.col("n_open")).otherwise(F.col("n_slices")) - 1,
    )


def _explode_slice_pairs(slices: DataFrame) -> DataFrame:
    """Explode each member into one row per `other` slice that it must be compared with."""
    tile = tile_number("block", "slice", "other").alias("tile")
    return slices.withColumn("other", F.explode(_slices_to_compare())).select(
        tile, "slice", "other", "doc_id", "text"
    )
