"""Exact Jaccard self-join of documents on word shingles, using grouped prefix filtering.

With shingles sorted by ascending frequency, two similar sets must share a shingle in their prefixes. Sets with the
same size and prefix are grouped and filtered together (Bouros, Ge and Mamoulis, "Spatio-Textual Similarity
Joins", 2012), using the positional filter of Xiao et al. ("Efficient Similarity Joins for Near Duplicate Detection",
2008). Only members of groups that pass the filter are compared.

None of the following steps introduces false negatives:

1. Deduplicate identical sets, and prune sets known to have too many shingles that occur in no other set.
2. Count the shingles of the remaining sets and sort them by frequency. Same-size sets that differ only in shingles
   unique to them are equally similar to every other set, so they are merged into one *member*.
3. Collapse members into groups, and pack groups that share a prefix shingle into *blocks* of bounded size.
4. Form a *tile* from each pair of blocks with overlapping prefixes. One task filters its group pairs and verifies
   their members. It emits a link count and one edge per member, so pairs are never materialised as rows, even for
   very large duplicate clusters.
"""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    ceil,
    col,
    collect_list,
    count,
    explode,
    expr,
    greatest,
    max_by,
    pmod,
    posexplode,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from markloom.llm.blocks import Columns, map_partitions, map_text_blocks
from markloom.llm.corpus import broadcast_if_small, select_texts
from markloom.llm.prefix_tiles import verify_tiles
from markloom.llm.shingles import build_shingle_sets
from markloom.operators.columns import quoted
from markloom.operators.components import connected_components
from markloom.operators.skew import (
    lookup_join,
    salted_join,
    repartition_for_parallelism,
)
from markloom.workspace import stage_compact, stage_result, stage_table

# Target maximum number of members and shingles per block.
BLOCK_MEMBERS = 512
BLOCK_SHINGLES = 250_000
# The prefilter samples this multiple of the number of unshared shingles a set can have and still match another.
SCREEN_MARGIN = 1.4


def jaccard_classes(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """Link documents whose shingle sets have Jaccard similarity of at least ``percent``, and find connected components.

    Returns per ``doc_id``: ``n_shingles``, ``component_id`` (the smallest id in its component) and ``n_links``.
    Null or wordless text has no shingles and no links. Rows with a null id are dropped. Rows that share an id count as
    one document, using their largest set. Other columns are ignored. Shingles are compared by 64-bit hash.
    """
    return _compute_jaccard_classes(docs, width, percent).drop("n_rows")


def drop_near_duplicates(
    docs: DataFrame, width: int = 5, percent: int = 80
) -> DataFrame:
    """Deduplicate to one row per `jaccard_classes` component, keeping the smallest id. Rows with a null id are kept."""
    components = _compute_jaccard_classes(docs, width, percent)
    duplicates = stage_compact(
        components.filter("doc_id <> component_id OR n_rows > 1"), "near-copies"
    )
    deduplicated = docs.join(
        broadcast_if_small(duplicates.select("doc_id")), "doc_id", "left_anti"
    )
    duplicate_root_ids = duplicates.filter("doc_id = component_id").select("doc_id")
    if not duplicate_root_ids.isEmpty():
        rows = docs.join(broadcast_if_small(duplicate_root_ids), "doc_id", "left_semi")
        canonical = rows.groupBy(col("doc_id").alias("id")).agg(
            max_by(struct("*"), struct("text")).alias("row")
        )
        deduplicated = deduplicated.unionByName(canonical.select("row.*"))
    return deduplicated.select(*map(quoted, docs.columns))


def _compute_jaccard_classes(docs: DataFrame, width: int, percent: int) -> DataFrame:
    if width < 1 or not 0 < percent <= 100:
        raise ValueError(
            "Shingles need at least one word, and the similarity must be above 0 and at most 100 percent."
        )
    spark = docs.sparkSession
    texts = select_texts(docs).dropna(subset="doc_id")

    def compute_components() -> DataFrame:
        sets = stage_result(
            spark, lambda: _prefilter_sets(texts, width, percent), "shingle-sets"
        )
        distinct_sets = stage_compact(
            _deduplicate_candidate_sets(sets), "distinct-sets"
        )
        ordered_sets = stage_result(
            spark,
            lambda: _order_shingles_by_frequency(texts, distinct_sets, width, percent),
            "ordered-sets",
        )
        members = stage_compact(_build_members(ordered_sets, percent), "members")
        links = stage_result(spark, lambda: _links(members, percent), "member-links")
        return _assign_document_components(
            sets,
            distinct_sets,
            _assign_set_components(ordered_sets, members, links, percent),
        )

    return stage_result(spark, compute_components, "jaccard-classes")


def _prefilter_sets(texts: DataFrame, width: int, percent: int) -> DataFrame:
    """Return each id's set ``size`` and ``digest``, and an ``alone`` flag for sets guaranteed to have no match.

    Only shingles in a fixed part of the hash range are counted, across all texts. This gives a lower bound on each
    set's unshared shingles, which is enough to prune most documents. The rest go on to the full count.
    """

    def compute_probes(block: pa.RecordBatch) -> Columns:
        sets = build_shingle_sets(block["text"], width)
        return (
            block["doc_id"],
            sets.sizes,
            sets.digests(),
            sets.as_lists(SCREEN_MARGIN * (1 - percent / 100)),
        )

    schema = "doc_id bigint, size bigint, digest binary, probes array<bigint>"
    sketches = stage_table(
        map_text_blocks(texts, compute_probes, schema), "shingle-probes"
    )
    probes = sketches.select("doc_id", explode("probes").alias("shingle"))
    frequencies = probes.groupBy("shingle").agg(
        F.min("doc_id").alias("doc_id"), count("*").alias("holders")
    )
    unshared_counts = (
        frequencies.filter("holders = 1").groupBy("doc_id").agg(count("*").alias("own"))
    )
    largest_set = F.max(struct("size", "digest")).alias("set")
    sets = (
        sketches.groupBy("doc_id")
        .agg(largest_set, count("*").alias("n_rows"))
        .join(unshared_counts, "doc_id", "left")
    )
    is_isolated = f"n_rows = 1 AND 100 * (set.size - zeroifnull(own)) < {percent} * set.size OR set.size = 0 AS alone"
    return sets.selectExpr("doc_id", "n_rows", "set.*", is_isolated)


def _deduplicate_candidate_sets(sets: DataFrame) -> DataFrame:
    """Deduplicate the sets that passed the prefilter by digest, using the smallest ``doc_id`` as ``set_id``."""
    return (
        sets.filter("NOT alone")
        .groupBy("digest")
        .agg(F.min("doc_id").alias("set_id"), count("*").alias("copies"))
    )


def _order_shingles_by_frequency(
    texts: DataFrame, distinct_sets: DataFrame, width: int, percent: int
) -> DataFrame:
    """Return the sets with enough shared shingles to match, listing those in ``shared`` by ascending frequency."""

    def compute_shingles(block: pa.RecordBatch) -> Columns:
        sets = build_shingle_sets(block["text"], width)
        return (
            block["set_id"],
            block["copies"],
            block["digest"],
            sets.digests(),
            sets.sizes,
            sets.as_lists(),
        )

    candidates = texts.withColumnRenamed("doc_id", "set_id").join(
        broadcast_if_small(distinct_sets), "set_id"
    )
    schema = "set_id bigint, copies bigint, wanted binary, digest binary, size bigint, shingles array<bigint>"
    sets = stage_table(
        map_text_blocks(candidates, compute_shingles, schema).filter("digest = wanted"),
        "whole-sets",
    )
    postings = sets.select("set_id", explode("shingles").alias("shingle"))
    frequencies = postings.groupBy("shingle").count().filter("count > 1")
    sorted_shingles = sort_array(collect_list(struct("count", "shingle")))["shingle"]
    ordered_sets = lookup_join(postings, frequencies, ["shingle"]).groupBy("set_id")
    ordered_sets = ordered_sets.agg(array_distinct(sorted_shingles).alias("shared"))
    set_stats = sets.groupBy("set_id").agg(
        F.max("copies").alias("copies"), F.max("size").alias("size")
    )
    sets_with_stats = ordered_sets.join(set_stats, "set_id")
    member_key = struct(
        xxhash64("size", "shared").alias("high"),
        xxhash64("shared", "size").alias("low"),
    )
    return sets_with_stats.filter(f"100 * size(shared) >= {percent} * size").withColumn(
        "kind", member_key
    )


def _build_members(ordered_sets: DataFrame, percent: int) -> DataFrame:
    """Merge sets into one member per ``kind``. The ``prefix`` omits unshared shingles, which would sort first."""
    members = ordered_sets.groupBy("kind", "size", "shared").agg(
        F.min("set_id").alias("member"), F.sum("copies").alias("documents")
    )
    min_overlap = expr(f"({percent} * size + 99) DIV 100")
    return members.withColumn(
        "prefix", F.slice("shared", 1, (size("shared") - min_overlap + 1).cast("int"))
    )


def _links(members: DataFrame, percent: int) -> DataFrame:
    """Return, per tile and linked ``member``, the smallest member reachable in it and the ``linked`` document count."""
    groups = stage_compact(_groups(members), "prefix-groups")
    tiles = _build_candidate_tiles(groups, percent).withColumn(
        "block", explode(array_distinct(array("left", "right")))
    )
    partitioned = repartition_for_parallelism(
        lookup_join(tiles, groups, ["block"]), ["left", "right"]
    )
    side_aggs = [
        collect_list(when(condition, struct("size", "prefix", "members"))).alias(name)
        for name, condition in (
            ("lefts", expr("block = left")),
            ("rights", expr("block <> left")),
        )
    ]

    def verify_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        return (
            verify_tiles(batch["lefts"], batch["rights"], percent) for batch in batches
        )

    tile_groups = (
        partitioned.groupBy("left", "right").agg(*side_aggs).select("lefts", "rights")
    )
    return map_partitions(
        tile_groups, verify_partition, "member bigint, reached bigint, linked bigint"
    )


def _groups(members: DataFrame) -> DataFrame:
    """Group members by ``block``, size and prefix. Very large groups are split across several blocks.

    The blocking key (``anchor``) is the member's prefix shingle that occurs in the most prefixes, so near duplicates
    almost always share it.
    """
    postings = members.select(
        "member", size("shared").alias("weight"), explode("prefix").alias("shingle")
    )
    shared_postings = lookup_join(
        postings, postings.groupBy("shingle").count().filter("count > 1"), ["shingle"]
    )
    anchor = F.max(struct("count", "shingle"))["shingle"].alias("anchor")
    anchors = stage_compact(
        shared_postings.groupBy("member", "weight").agg(anchor), "anchors"
    )
    n_blocks = ceil(
        greatest(count("*") / BLOCK_MEMBERS, F.sum("weight") / BLOCK_SHINGLES)
    ).alias("parts")
    block_id = xxhash64("anchor", pmod(xxhash64("member"), col("parts"))).alias("block")
    member_blocks = lookup_join(
        anchors, anchors.groupBy("anchor").agg(n_blocks), ["anchor"]
    ).select("member", block_id)
    grouped = members.join(member_blocks, "member").groupBy("block", "size", "prefix")
    return grouped.agg(
        collect_list(struct("member", "documents", "shared")).alias("members")
    )


def _build_candidate_tiles(groups: DataFrame, percent: int) -> DataFrame:
    """Return the block pairs (``left`` <= ``right``) that may contain a matching pair of groups.

    Positional filter: the overlap of two sets cannot exceed the number of shingles in either set from their first
    common shingle onwards. This gives an upper bound on the other set's size, stored as the posting's ``reach``.
    """
    n_shared = size(col("members")[0]["shared"]).alias("n_shared")
    postings = groups.select(
        "block", "size", n_shared, posexplode("prefix").alias("place", "shingle")
    )
    size_bound = expr(f"(n_shared - place) * {100 + percent} DIV {percent} - size")
    summary = postings.groupBy("shingle", "block").agg(
        F.min("size").alias("size"), F.max(size_bound).alias("reach")
    )
    summary = stage_compact(summary, "block-prefixes")
    left, right = (
        summary.toDF("shingle", side, f"{side}_size", f"{side}_reach")
        for side in ("left", "right")
    )
    is_candidate = (
        "left <= right AND right_size <= left_reach AND left_size <= right_reach"
    )
    return (
        salted_join(left, right, "shingle")
        .filter(is_candidate)
        .select("left", "right")
        .distinct()
    )


def _assign_set_components(
    ordered_sets: DataFrame, members: DataFrame, links: DataFrame, percent: int
) -> DataFrame:
    """Return, per ``set_id``, its component ``root`` and the number of ``linked`` documents with a different set."""
    roots = connected_components(links.select("member", "reached")).toDF(
        "member", "root"
    )
    # The intersection of two sets with the same `kind` is exactly their `shared` shingles.
    is_similar = f"{100 + percent}L * size(shared) >= {2 * percent} * size AS alike"
    member_components = (
        members.selectExpr("kind", "member", "documents", is_similar)
        .join(
            links.groupBy("member").agg(F.sum("linked").alias("linked")),
            "member",
            "left",
        )
        .join(roots, "member", "left")
    )
    return lookup_join(
        ordered_sets.select("set_id", "copies", "kind"), member_components, ["kind"]
    ).selectExpr(
        "set_id",
        "coalesce(root, if(alike, member, set_id)) AS root",
        "zeroifnull(linked) + if(alike, documents - copies, 0) AS linked",
    )


def _assign_document_components(
    sets: DataFrame, distinct_sets: DataFrame, set_components: DataFrame
) -> DataFrame:
    return lookup_join(
        sets, distinct_sets.join(set_components, "set_id", "left"), ["digest"], "left"
    ).selectExpr(
        "doc_id",
        "size AS n_shingles",
        "coalesce(root, set_id, doc_id) AS component_id",
        "zeroifnull(copies - 1) + zeroifnull(linked) AS n_links",
        "n_rows",
    )
