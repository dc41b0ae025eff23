"""Near-duplicate detection using an inverted index on MinHash signature coordinates.

1. Documents with identical shingle sets are deduplicated, so exact copies add no further work.
2. Each set is indexed under every (coordinate, value) of its signature. Similar sets collide in at
   least a threshold number of these posting lists, and therefore in one of the shortest few lists
   of either set, its *prefix*. Only prefix postings are merged; the long lists are skipped, and the
   collision count is completed from the signatures (Sarawagi and Kirpal, "Efficient set joins on
   similarity predicates", 2004).
3. Sets that reach the threshold with the same centre, the most representative set of a list, form a
   *group* (the `clan` column), and each set joins the largest group it qualifies for. The merge
   skips pairs within a group, which would recur in many lists, and pairs ruled out by set size.
   Long lists are split into tiles of bounded size.
4. Candidate pairs that reach the threshold, across groups or within one, are verified on their full
   shingle sets. These are shuffled in *blocks* rather than per pair, and each task emits only a
   spanning forest of its edges. In a large group, sets verified against the centre need not be
   compared with each other, so a large cluster of near duplicates takes linear time. Only sets that
   fail that check are compared with all other members.
"""

from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property, partial
from itertools import accumulate
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from tickmark.llm.collisions import (
    Match,
    confirmed_links,
    count_collisions,
    sketch,
    wanted_blocks,
)
from tickmark.llm.rows import document_key, deduplicate_by_key, text_or_empty
from tickmark.llm.shingles import compute_shingle_sets, signature
from tickmark.llm.tasks import map_groups, apply_batch_udf
from tickmark.plans.graphs import connected_components
from tickmark.plans.skew import skew_aware_join
from tickmark.plans.staging import (
    materialize_with_cleanup,
    materialize,
    release,
    run_concurrently,
    eager_shuffle_cleanup,
)

# Approximate maximum number of shingles in a block of full sets.
_BLOCK_SHINGLES = 1 << 18


@dataclass(frozen=True)
class MinHashSettings:
    """Similarity threshold and search parameters for near-duplicate detection.

    `miss_chance` is the false negative probability for a pair exactly at the `similarity`
    threshold; it is far lower for more similar pairs. `tile_rows` controls the size of each unit of
    work and does not affect the result.
    """

    shingle_words: int = 5
    similarity: float = 0.8
    coordinates: int = 128
    miss_chance: float = 1e-9
    tile_rows: int = 256

    def __post_init__(self):
        if (
            min(self.shingle_words, self.coordinates, self.tile_rows) < 1
            or self.coordinates % 64
        ):
            raise ValueError(
                "sizes must be positive, and the coordinates a multiple of 64"
            )
        if not (0 < self.similarity <= 1 and 0 <= self.miss_chance < 1):
            raise ValueError(
                "the similarity must be in (0, 1], and the miss chance in [0, 1)"
            )
        if not self.match.collisions:
            raise ValueError("so low a similarity needs more coordinates")

    @cached_property
    def match(self) -> Match:
        """The similarity as an exact fraction, and the highest collision threshold within `miss_chance`."""
        threshold = Fraction(self.similarity).limit_denominator(10**6)
        total = self.coordinates
        binomial_pmf = (
            comb(total, n) * threshold**n * (1 - threshold) ** (total - n)
            for n in range(total)
        )
        return Match(
            threshold, sum(cdf <= self.miss_chance for cdf in accumulate(binomial_pmf))
        )


def cluster_similar_documents(
    docs: DataFrame, settings: MinHashSettings = MinHashSettings()
) -> DataFrame:
    """Cluster documents into connected components by Jaccard similarity.

    Each document is represented by its distinct word shingles, split on ASCII whitespace, with A-Z
    lowercased; a text shorter than the shingle size gives one shingle. Shingles are compared by
    64-bit hashes, and long texts are not truncated. The similarity threshold is inclusive.

    Returns one row per input row: `doc_id`, `n_shingles`, `component_id`, the minimum id in the
    cluster (null only if all ids are), and `kept`, whether that is the row's own id. A null, empty
    or whitespace-only text has no shingles and matches nothing. Duplicate rows get the same result,
    a null id is never kept, empty input gives empty output, and other input columns are ignored.
    """
    with eager_shuffle_cleanup(docs.sparkSession):
        return materialize_with_cleanup(
            docs.sparkSession, partial(_assign_clusters, docs, settings)
        )


def _assign_clusters(docs: DataFrame, settings: MinHashSettings) -> DataFrame:
    spark = docs.sparkSession
    texts = docs.select(
        document_key().alias("key"), text_or_empty().cast("binary").alias("data")
    )
    doc_digests, sets = _deduplicate_shingle_sets(texts, settings)
    postings = materialize_with_cleanup(
        spark, partial(_build_prefix_postings, sets, settings)
    )
    assignments = materialize_with_cleanup(
        spark, partial(_assign_groups_and_blocks, sets, postings, settings)
    )
    candidate_blocks = materialize_with_cleanup(
        spark, partial(_find_candidate_blocks, postings, assignments, settings)
    )
    full_sets = materialize_with_cleanup(
        spark, partial(_attach_shingles, texts, assignments, candidate_blocks, settings)
    )
    edges = _verify_candidate_pairs(full_sets, candidate_blocks, settings)

    components = connected_components(
        edges.selectExpr("string(src) src", "string(dst) dst")
    )
    set_components = components.selectExpr("bigint(node) AS id", "component")
    members = materialize(
        sets.select("id", "digest", "key.doc_id").join(set_components, "id")
    )
    representatives = materialize(
        members.groupBy("component").agg(F.min("doc_id").alias("leader"))
    )
    set_representatives = skew_aware_join(
        members, representatives, ["component"], spread_by="id"
    ).select("digest", "leader")
    min_doc_ids = materialize(
        sets.join(set_representatives, "digest", "left").selectExpr(
            "digest", "coalesce(leader, key.doc_id) least"
        )
    )
    return skew_aware_join(
        doc_digests, min_doc_ids, ["digest"], spread_by="doc_id"
    ).selectExpr(
        "doc_id",
        "size AS n_shingles",
        "coalesce(least, doc_id) AS component_id",
        "coalesce(doc_id = component_id, false) AS kept",
    )


def _deduplicate_shingle_sets(
    texts: DataFrame, settings: MinHashSettings
) -> tuple[DataFrame, DataFrame]:
    """Return each row's shingle set `digest`, and the distinct non-empty sets, each with an `id`."""
    schema = "digest binary, size long, signature array<long>, sketch array<long>"
    summary = apply_batch_udf(
        partial(_summarize_shingle_sets, settings), schema, F.col("data")
    )
    summaries = materialize(
        texts.select("key", summary.alias("set")).select("key", "set.*")
    )
    representative = F.min_by(
        F.struct("key", "size", "signature", "sketch"),
        F.struct(F.isnull("key.doc_id"), "key"),
    )
    sets = (
        summaries.filter(F.col("size") > 0)
        .groupBy("digest")
        .agg(representative.alias("first"))
        .select(F.monotonically_increasing_id().alias("id"), "digest", "first.*")
    )
    doc_digests = summaries.select("key.doc_id", "digest", "size")
    materialized = run_concurrently(
        texts.sparkSession, [partial(materialize, df) for df in (doc_digests, sets)]
    )
    release(summaries)
    return tuple(materialized)


def _summarize_shingle_sets(settings: MinHashSettings, texts: pa.Array) -> list[tuple]:
    def summarize(shingles: np.ndarray) -> tuple:
        minhashes = signature(shingles, settings.coordinates)
        return (
            xxh3_128_digest(shingles),
            len(shingles),
            minhashes.view(np.int64),
            sketch(minhashes),
        )

    return list(map(summarize, compute_shingle_sets(texts, settings.shingle_words)))


def _build_prefix_postings(sets: DataFrame, settings: MinHashSettings) -> DataFrame:
    """Return an (`id`, `list`, `centre`) posting for each prefix list that a set shares with another.

    Prefix filtering skips a set's longest lists, one fewer than the collision threshold, since they
    cannot produce a match on their own. A list's centre is the member whose own lists are longest,
    which makes it the most representative of its near duplicates.
    """
    postings = sets.select("id", F.posexplode("signature")).select(
        "id", F.col("col").bitwiseXOR(F.col("pos")).alias("list")
    )
    list_lengths = materialize(
        postings.groupBy("list").count().filter(F.col("count") > 1)
    )
    num_skipped = settings.match.collisions - 1
    prefixes = materialize(
        skew_aware_join(postings, list_lengths, ["list"], "inner", spread_by="id")
        .repartition("id")
        .groupBy("id")
        .agg(
            F.collect_list(F.struct("count", "list")).alias("lists"),
            F.sum(F.ceil(F.log2("count"))).alias("typicality"),
        )
        .filter(F.size("lists") > num_skipped)
        .selectExpr(
            *("id", "typicality"),
            f"explode(slice(sort_array(lists).list, 1, size(lists) - {num_skipped})) AS list",
        )
    )
    centres = materialize(
        prefixes.groupBy("list")
        .agg(
            F.max(F.struct("typicality", "id"))["id"].alias("centre"),
            F.count("*").alias("size"),
        )
        .filter(F.col("size") > 1)
    )
    shared_postings = skew_aware_join(
        prefixes, centres, ["list"], "inner", spread_by="id"
    )
    return shared_postings.select("id", "list", "centre")


def _assign_groups_and_blocks(
    sets: DataFrame, postings: DataFrame, settings: MinHashSettings
) -> DataFrame:
    """Assign each indexed set to a group (`clan`) and to a `block` within that group.

    Among the centres of its lists that a set reaches the collision threshold with, it picks the one
    that matches the most sets, and is assigned to the centre which that one picked. This avoids
    splitting a dense cluster and its outliers across groups whose members would all be candidates
    for each other. A set with no matching centre forms its own group.
    """
    centres = postings.groupBy("id").agg(F.collect_set("centre").alias("centres"))
    indexed_sets = materialize(
        sets.select("id", "key", "size", "sketch").join(centres, "id")
    )
    centre_pairs = indexed_sets.withColumn("centre", F.explode("centres")).drop(
        "centres"
    )
    centre_sketches = indexed_sets.selectExpr("id AS centre", "sketch AS theirs")
    matches_centre = (
        count_collisions(F.col("sketch"), F.col("theirs")) >= settings.match.collisions
    )
    compared_pairs = materialize(
        skew_aware_join(
            centre_pairs, centre_sketches, ["centre"], "inner", spread_by="id"
        )
        .withColumn("is_kin", matches_centre)
        .drop("theirs")
    )
    match_counts = materialize(
        compared_pairs.groupBy("centre").agg(F.count_if("is_kin").alias("votes"))
    )
    best_centre = F.max(F.when(F.col("is_kin"), F.struct("votes", "centre")))["centre"]
    selected_centres = materialize(
        skew_aware_join(
            compared_pairs, match_counts, ["centre"], "inner", spread_by="id"
        )
        .groupBy("id", "key", "size", "sketch")
        .agg(F.coalesce(best_centre, "id").alias("centre"))
    )
    centre_groups = selected_centres.selectExpr("id AS centre", "centre AS clan")
    members = skew_aware_join(
        selected_centres, centre_groups, ["centre"], "inner", spread_by="id"
    ).drop("centre")
    size_aggs = F.count("*").alias("members"), F.ceil(
        F.sum(_block_load(settings))
    ).alias("blocks")
    group_sizes = materialize(members.groupBy("clan").agg(*size_aggs))
    return skew_aware_join(
        members, group_sizes, ["clan"], "inner", spread_by="id"
    ).withColumn("block", F.xxhash64("clan", _hash_bucket(F.col("blocks"))))


def _find_candidate_blocks(
    postings: DataFrame, placed: DataFrame, settings: MinHashSettings
) -> DataFrame:
    """Merge the posting lists to find the blocks (`met`) of other groups to compare each `id` with.

    Only sets outside a list's largest group probe the list, so single-group lists are skipped.
    """
    group_postings = materialize(
        postings.select("id", "list").join(placed.select("id", "clan"), "id")
    )
    largest_groups = materialize(
        group_postings.groupBy("list", "clan")
        .count()
        .groupBy("list")
        .agg(
            F.max(F.struct("count", "clan"))["clan"].alias("host"),
            F.count("*").alias("clans"),
        )
        .filter(F.col("clans") > 1)
    )
    list_members = skew_aware_join(
        group_postings, largest_groups, ["list"], "inner", spread_by="id"
    ).selectExpr("id", "list AS group", "clan != host AS is_stray")
    tiles = _assign_tiles(
        list_members.withColumn("load", F.lit(1 / settings.tile_rows))
    ).join(placed.select("id", "size", "sketch", "clan", "block"), "id")
    candidate_blocks = map_groups(
        tiles, "tile", partial(wanted_blocks, settings.match), "id long, met long"
    )
    return candidate_blocks.distinct()


def _attach_shingles(
    texts: DataFrame, placed: DataFrame, wanted: DataFrame, settings: MinHashSettings
) -> DataFrame:
    """Return the sets that have a candidate match, with their `shingles` added."""
    grouped_ids = placed.filter(F.col("members") > 1).select(
        F.explode(F.array("id", "clan"))
    )
    candidate_sets = materialize(
        placed.join(wanted.select("id").union(grouped_ids).distinct(), "id")
    )

    def hash_shingles(batch: pa.Array) -> list[np.ndarray]:
        return [
            hashes.view(np.int64)
            for hashes in compute_shingle_sets(batch, settings.shingle_words)
        ]

    shingles = apply_batch_udf(hash_shingles, "array<long>", F.col("data"))
    candidate_texts = deduplicate_by_key(texts, "key", F.lit(0)).join(
        candidate_sets, "key"
    )
    return candidate_texts.withColumn("shingles", shingles).drop("key", "data")


def _verify_candidate_pairs(
    full: DataFrame, wanted: DataFrame, settings: MinHashSettings
) -> DataFrame:
    """Compare full shingle sets within groups and across candidate blocks, returning verified edges."""
    threshold = settings.match.similarity
    multi_block_sets = full.filter(F.col("blocks") > 1)
    centres = full.join(
        materialize(multi_block_sets.selectExpr("clan AS id").distinct()), "id", "semi"
    )
    centre_shingles = materialize(
        centres.selectExpr("id AS clan", "shingles AS theirs")
    )
    intersection_size = F.size(F.array_intersect("shingles", "theirs")).cast("long")
    total_size = F.col("size") + F.size("theirs")
    centre_edges = materialize(
        skew_aware_join(
            multi_block_sets, centre_shingles, ["clan"], "inner", spread_by="id"
        )
        .filter(
            intersection_size * (threshold.denominator + threshold.numerator)
            >= total_size * threshold.numerator
        )
        .selectExpr("id", "clan AS centre")
    )
    group_members = full.filter(F.col("members") > 1).join(centre_edges, "id", "left")
    group_columns = F.col("clan").alias("group"), F.isnull("centre").alias("is_stray")
    within_group_tiles = _assign_tiles(
        group_members.select("id", *group_columns, _block_load(settings).alias("load"))
    )
    cross_group_tiles = wanted.join(full, "id").selectExpr(
        "id",
        "xxhash64(least(block, met), greatest(block, met)) AS tile",
        "block > met AS is_target",
        "false AS is_inner",
    )
    set_details = full.selectExpr("id", "id AS clan", "size", "sketch", "shingles")
    tiles = within_group_tiles.unionByName(cross_group_tiles).join(set_details, "id")
    verify_tile = partial(confirmed_links, settings.match)
    return map_groups(tiles, "tile", verify_tile, "src long, dst long").union(
        centre_edges
    )


def _assign_tiles(members: DataFrame) -> DataFrame:
    """Split each `group` into tiles so each probe row (`is_stray`) is paired with all others once.

    A group is partitioned into chunks with a total `load` of about 1, probe chunks first. Each
    probe chunk is compared with every later chunk, one per tile, and with itself in the first such
    tile. The remaining chunks are only probed.
    """
    members = materialize(members)
    chunk_counts = materialize(
        members.groupBy("group")
        .agg(
            F.expr("ceil(sum(if(is_stray, load, 0))) AS stray"),
            F.expr("ceil(sum(if(is_stray, 0, load))) AS settled"),
        )
        .filter(F.col("stray") > 0)
    )
    chunk = F.when(F.col("is_stray"), _hash_bucket(F.col("stray"))).otherwise(
        F.col("stray") + _hash_bucket(F.col("settled"))
    )
    paired_chunks = F.expr(
        "sequence(0, if(is_stray, greatest(stray + settled - 1, chunk + 1), stray - 1))"
    )
    return (
        skew_aware_join(members, chunk_counts, ["group"], "inner", spread_by="id")
        .withColumn("chunk", chunk)
        .withColumn("met", F.explode(F.array_remove(paired_chunks, F.col("chunk"))))
        .selectExpr(
            "id",
            "xxhash64(group, least(chunk, met), greatest(chunk, met)) AS tile",
            "chunk > met AS is_target",
            "chunk + 1 = met AS is_inner",
        )
    )


def _block_load(settings: MinHashSettings) -> Column:
    """Return the fraction of a block's capacity that a full shingle set occupies."""
    fraction = F.least(F.col("size") / _BLOCK_SHINGLES, F.lit(1))
    return F.greatest(fraction, F.lit(1 / settings.tile_rows))


def _hash_bucket(num_buckets: Column) -> Column:
    return F.pmod(F.xxhash64("id"), num_buckets)
