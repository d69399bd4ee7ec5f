"""An exact Jaccard self-join of word shingles by universe partitioning (Deng et al., 2015).

Two sets are linked if they meet the similarity threshold. They then differ in at most H shingles,
where H depends on the smaller set's size. Shingles are hashed into more than H segments per size
band, and each segment of a set is allocated 0, 1 or 2 probes, H + 1 in total. By the pigeonhole
principle, every linked set matches exactly on a probed segment, or is one deletion away on a
segment with two probes. The join allocates probes to the shortest posting lists:

1. Prune texts with H + 1 unshared segments. This single count eliminates most texts.
2. Deduplicate the remaining sets and group equivalent ones, which differ only in shingles that no
   other set has. Index the segments and one-deletion neighbours of one representative per group.
3. Allocate each representative's probes by cost, and probe the corresponding posting lists.
4. Verify candidates exactly within block pairs of bounded size, without materializing set pairs.

Exact duplicates take linear work, however many there are. So do pages generated from one template,
which are equivalent sets, and near-duplicates that all lie close to one centre, because the
triangle inequality proves their links. Any other large group needs pairwise comparison, which is
distributed over as many block pairs as necessary.
"""

from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from labtally.llm.batches import distribute_library
from labtally.llm.frames import (
    join_annotations,
    document_key,
    let,
    null_to_empty,
    get_unused_column_name,
)
from labtally.llm.shingle_sets import (
    NO_CORE,
    Similarity,
    set_segments,
    text_sets,
    text_signatures,
    verify_block_pair,
)
from labtally.operators.components import connected_components
from labtally.operators.joins import lookup_join
from labtally.operators.ordering import top_n_per_group
from labtally.scratch import keeps_only_result, materialize, release
from labtally.session import setting

# Approximate shingles per block. A per-set overhead also bounds the number of sets in a block.
BLOCK_SHINGLES = 250_000
SET_OVERHEAD = 200
# With fewer sets than this, pairwise comparison is cheaper than computing their centre.
MIN_CORE_SETS = 50
CENTRE_SAMPLE_SIZE = 9
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def jaccard_groups(
    docs: DataFrame,
    similarity: Similarity = Similarity(),
    block_shingles: int = BLOCK_SHINGLES,
) -> DataFrame:
    """Cluster near-duplicate documents, adding `n_shingles`, `component_id` and `n_links`.

    Text is tokenized on ASCII whitespace, with A to Z lowercased. `component_id` is the smallest
    `doc_id` in the document's connected component, including its own, and `n_links` counts the
    other documents directly linked to it.

    A text that is null or has no words has no links. Duplicate rows count as one document. Rows
    with a null `doc_id` are included, but `component_id` is null only if the component has no
    other ID. Empty input returns no rows.
    """
    groups = _group_documents(docs, similarity, block_shingles)
    return join_annotations(docs, document_key(), groups.drop("is_first"))


def drop_near_duplicates(
    docs: DataFrame,
    similarity: Similarity = Similarity(),
    block_shingles: int = BLOCK_SHINGLES,
) -> DataFrame:
    """Keep one row per `jaccard_groups` component, choosing one with the smallest `doc_id`."""
    first_keys = (
        _group_documents(docs, similarity, block_shingles)
        .filter("is_first")
        .select("key")
    )
    key_col = get_unused_column_name(docs, "key")
    rank_col = get_unused_column_name(docs, "place")
    deduplicated = top_n_per_group(
        docs.withColumn(key_col, document_key()), [key_col], [key_col], 1, rank_col
    )
    return deduplicated.join(first_keys.toDF(key_col), key_col, "semi").drop(
        key_col, rank_col
    )


@keeps_only_result
def _group_documents(
    docs: DataFrame, similarity: Similarity, block_shingles: int
) -> DataFrame:
    """Return `key`, `n_shingles`, `component_id`, `n_links` and `is_first` for each document."""
    spark = docs.sparkSession
    distribute_library(spark)
    texts = docs.select(
        document_key().alias("key"), null_to_empty("text").cast("binary").alias("text")
    )
    base_schema = f"key {texts.schema['key'].dataType.simpleString()}, size long"
    # Every step is materialized, so its shuffle files can be deleted as soon as it completes.
    with setting(spark, _SHUFFLE_CLEANUP_CONF, "true"):
        signatures = texts.mapInArrow(
            partial(text_signatures, similarity),
            f"{base_schema}, band long, signatures array<long>",
        )
        pruned = materialize(_find_texts_without_candidates(signatures, similarity))
        candidates = materialize(
            texts.join(pruned, "key", "anti").mapInArrow(
                partial(text_sets, similarity),
                f"{base_schema}, fingerprint binary, shingles array<long>",
            )
        )
        members = materialize(candidates.drop("shingles").distinct())
        sets = materialize(_deduplicate_sets(candidates, members))
        release(candidates)
        groups = materialize(
            _group_sets(sets, _find_similarity_links(sets, similarity, block_shingles))
        )

    documents = members.join(groups, "fingerprint", "left").unionByName(pruned, True)
    first_key = F.coalesce("first", "key")
    return documents.select(
        "key",
        F.col("size").alias("n_shingles"),
        first_key["doc_id"].alias("component_id"),
        F.zeroifnull("n_links").alias("n_links"),
        (first_key == F.col("key")).alias("is_first"),
    )


def _required_probe_count(size: Column, similarity: Similarity) -> Column:
    return F.floor(size * (100 - similarity.percent) / similarity.percent) + 1


def _find_texts_without_candidates(
    signatures: DataFrame, similarity: Similarity
) -> DataFrame:
    """Return `key` and `size` of texts whose unshared segments cover all probes in every band."""
    text_band_cols = ("doc_id", "text_hash", "size", "band")
    unshared_counts = (
        signatures.select(
            "key.*", "size", "band", F.explode("signatures").alias("signature")
        )
        .groupBy("signature")
        .agg(
            F.count("*").alias("holders"),
            *[F.min(name).alias(name) for name in text_band_cols],
        )
        .filter("holders = 1")
        .groupBy(*text_band_cols)
        .count()
    )
    smaller_set_size = F.least("size", F.pow(2, "band") - 1)
    min_match_size = F.ceil(F.col("size") * similarity.percent / 100)
    band_count = F.length(F.bin("size")) - F.length(F.bin(min_match_size)) + 1
    return (
        unshared_counts.filter(
            F.col("count") >= _required_probe_count(smaller_set_size, similarity)
        )
        .groupBy("doc_id", "text_hash", "size")
        .count()
        .filter(F.col("count") == band_count)
        .select(F.struct("doc_id", "text_hash").alias("key"), "size")
    )


def _deduplicate_sets(candidates: DataFrame, members: DataFrame) -> DataFrame:
    """Return distinct non-empty sets with `set_id`, document count `copies` and `first` document."""
    first_doc = F.min(F.struct(F.col("key.doc_id").isNull().alias("unnamed"), "key"))
    copy_counts = members.groupBy("fingerprint").agg(
        F.count("*").alias("copies"), first_doc.alias("first")
    )
    return (
        top_n_per_group(candidates.filter("size > 0"), ["fingerprint"], ["size"], 1)
        .select("fingerprint", "size", "shingles")
        .join(copy_counts, "fingerprint")
        .withColumn("set_id", F.monotonically_increasing_id())
    )


@keeps_only_result
def _find_similarity_links(
    sets: DataFrame, similarity: Similarity, block_shingles: int
) -> DataFrame:
    """Return edges from `set_id` to a connected `root`, each with a partial count of `links`."""
    equivalent_sets = _group_equivalent_sets(sets, similarity)
    is_representative = F.col("set_id") == F.col("root")
    weights = equivalent_sets.filter(is_representative).select(
        "set_id", F.col("all_copies").alias("copies")
    )
    representatives = materialize(sets.drop("copies", "first").join(weights, "set_id"))
    verified = _verified_links(representatives, similarity, block_shingles)
    totals = (
        verified.groupBy("set_id").agg(F.sum("links")).toDF("root", "outside_links")
    )
    inherited_links = F.zeroifnull(F.when(~is_representative, F.col("outside_links")))
    return (
        lookup_join(equivalent_sets, totals, "root", "left")
        .select(
            "set_id", "root", (F.col("twin_links") + inherited_links).alias("links")
        )
        .filter("links > 0")
        .unionByName(verified)
    )


@keeps_only_result
def _group_equivalent_sets(sets: DataFrame, similarity: Similarity) -> DataFrame:
    """Map each `set_id` to the representative (`root`) of its equivalence class.

    `all_copies` is the class's document count, and `twin_links` counts the set's links within it.

    A shingle unique to one set contributes to no intersection. Equal-sized sets that agree on all
    other shingles therefore have the same external links, and either all or none of them link to
    each other. Sets that share too few shingles to have any link are dropped.
    """
    unshared_stats = (
        sets.select("set_id", F.explode("shingles").alias("shingle"))
        .groupBy("shingle")
        .agg(F.count("*").alias("holders"), F.min("set_id").alias("set_id"))
        .filter("holders = 1")
        .groupBy("set_id")
        .agg(
            F.count("*").alias("private"), F.bit_xor("shingle").alias("private_digest")
        )
    )
    digest = F.aggregate(
        "shingles", F.lit(0).cast("long"), lambda acc, shingle: acc.bitwiseXOR(shingle)
    )
    size, shared = F.col("size"), F.col("shared")
    set_stats = materialize(
        sets.select("set_id", "size", "copies", digest.alias("digest"))
        .join(unshared_stats, "set_id", "left")
        .withColumn("shared", size - F.zeroifnull("private"))
        .withColumn(
            "digest", F.col("digest").bitwiseXOR(F.zeroifnull("private_digest"))
        )
        .filter(100 * shared >= similarity.percent * size)
    )
    class_keys = ["size", "shared", "digest"]
    classes = set_stats.groupBy(class_keys).agg(
        F.min("set_id").alias("root"), F.sum("copies").alias("all_copies")
    )
    is_clique = 100 * shared >= similarity.percent * (2 * size - shared)
    links = F.when(is_clique, F.col("all_copies") - F.col("copies")).otherwise(0)
    return lookup_join(set_stats, classes, class_keys).select(
        "set_id", "root", "all_copies", links.alias("twin_links")
    )


@keeps_only_result
def _verified_links(
    sets: DataFrame, similarity: Similarity, block_shingles: int
) -> DataFrame:
    """Find links using the pigeonhole index, in the schema of `_find_similarity_links`."""
    postings = materialize(
        sets.select("set_id", "shingles").mapInArrow(
            partial(set_segments, similarity),
            "set_id long, size long, own_band boolean, signature long, subset array<long>",
        )
    )
    probe_lists = _find_probe_lists(postings)
    segment_costs = _compute_segment_costs(postings, probe_lists)
    partition_keys = materialize(_assign_partition_keys(segment_costs))
    probes = materialize(
        _allocate_probes(segment_costs, similarity)
        .join(probe_lists, ["signature", "point"])
        .join(partition_keys.toDF("leader", "home"), "leader", "left")
        .select("set_id", "size", "list", F.coalesce("home", "leader").alias("home"))
    )
    roles = materialize(_assign_join_roles(probes, postings, probe_lists))
    release(postings, probe_lists, segment_costs, probes)

    cores = _find_core_cliques(sets, partition_keys, similarity)
    roles = roles.join(cores.select("set_id", "core"), "set_id", "left").fillna(
        {"core": NO_CORE}
    )
    payloads = roles.drop("size").join(
        sets.select("set_id", "copies", "shingles"), "set_id"
    )

    def verify(block_pair: pa.Table) -> pa.Table:
        return verify_block_pair(similarity, block_pair)

    return (
        _assign_block_pairs(roles, block_shingles)
        .join(payloads, ["set_id", "probing"])
        .select("*", F.inline("cells"))
        .drop("cells")
        .groupBy("home", "probing_block", "listed_block")
        .applyInArrow(verify, "set_id long, root long, links long")
        .unionByName(cores.drop("core"))
    )


@keeps_only_result
def _find_probe_lists(postings: DataFrame) -> DataFrame:
    """Return each posting `list` to probe, per segment `signature` and probe number (`point`).

    List s holds the sets with segment s, and list ~s those that yield s after one deletion. The
    first probe reads s. The second reads ~s and the list of each of the segment's own deletions.
    `leader` is the list's smallest set ID, and `cost` is the number of other sets in it.
    """
    posting_lists = materialize(
        postings.groupBy("signature").agg(
            F.count("*").alias("length"),
            F.min("set_id").alias("leader"),
            F.first("subset").alias("subset"),
        )
    )
    entry = F.struct("signature", "leader", "length")
    deletions = posting_lists.select(
        entry.alias("larger"), F.explode("subset").alias("shingle")
    ).select(
        "larger",
        F.col("larger.signature").bitwiseXOR(F.col("shingle")).alias("signature"),
    )
    neighbours = materialize(deletions.join(posting_lists.drop("subset"), "signature"))
    exact_matches = posting_lists.filter("length > 1").select(
        "signature", F.lit(1), "signature", "leader", F.col("length") - 1
    )
    subsets = neighbours.select(
        "larger.signature", F.lit(2), "signature", "leader", "length"
    )
    supersets = neighbours.groupBy("signature").agg(
        F.lit(2),
        F.bitwise_not("signature"),
        F.min("larger.leader"),
        F.sum("larger.length"),
    )
    return (
        exact_matches.union(subsets)
        .union(supersets)
        .toDF("signature", "point", "list", "leader", "cost")
    )


@keeps_only_result
def _compute_segment_costs(postings: DataFrame, reach: DataFrame) -> DataFrame:
    """Return each set's own-band segments with both probe costs and, if shared, their `leader`."""
    is_first_probe = F.col("point") == 1
    costs = materialize(
        reach.groupBy("signature").agg(
            F.sum(F.when(is_first_probe, F.col("cost"))).alias("first_price"),
            F.sum(F.when(~is_first_probe, F.col("cost"))).alias("second_price"),
            F.min(F.when(is_first_probe, F.col("leader"))).alias("leader"),
        )
    )
    own_band_segments = postings.filter("own_band").select(
        "set_id", "size", "signature"
    )
    return own_band_segments.join(costs, "signature", "left")


def _assign_partition_keys(segment_costs: DataFrame) -> DataFrame:
    """Assign each `set_id` a partition key (`home`) shared by nearly all its near-duplicates.

    Near-duplicates co-occur in many posting lists. Each list is processed in its leader's
    partition, so a set is shuffled once for all of them. A set's preferred leader (`favourite`) is
    the most frequent leader of its shared lists. Its partition key is the most common preferred
    leader among the sets in that leader's lists.
    """

    def most_common(counts: DataFrame, group_col: str, value_col: str) -> DataFrame:
        return counts.groupBy(group_col).agg(
            F.min_by(value_col, F.struct(-F.col("count"), value_col))
        )

    leader_counts = materialize(
        segment_costs.dropna(subset="leader").groupBy("set_id", "leader").count()
    )
    preferred_leaders = materialize(
        most_common(leader_counts, "set_id", "leader").toDF("set_id", "favourite")
    )
    preference_counts = (
        leader_counts.join(preferred_leaders, "set_id")
        .groupBy("leader", "favourite")
        .count()
    )
    partition_keys = most_common(preference_counts, "leader", "favourite").toDF(
        "favourite", "home"
    )
    return lookup_join(preferred_leaders, partition_keys, "favourite").select(
        "set_id", "home"
    )


def _allocate_probes(segment_costs: DataFrame, similarity: Similarity) -> DataFrame:
    """Select each set's cheapest probes, then drop those that match no other set."""
    first_cost = F.zeroifnull("first_price")
    second_cost = F.zeroifnull("second_price")
    # The second probe requires the first. If the second is cheaper, rank both by their mean cost.
    mean_cost = (first_cost + second_cost) / 2
    options = (
        (1, first_cost, F.least(first_cost, mean_cost)),
        (2, second_cost, F.greatest(second_cost, mean_cost)),
    )
    probes = [
        F.struct(
            F.lit(probe_number).alias("point"), cost.alias("price"), rank.alias("rank")
        )
        for probe_number, cost, rank in options
    ]
    cost_window = Window.partitionBy("set_id").orderBy("rank", "signature", "point")
    return (
        segment_costs.repartition("set_id")
        .select("set_id", "size", "signature", F.inline(F.array(*probes)))
        .withColumn("place", F.row_number().over(cost_window))
        .filter(
            (F.col("place") <= _required_probe_count(F.col("size"), similarity))
            & (F.col("price") > 0)
        )
    )


def _assign_join_roles(
    probes: DataFrame, postings: DataFrame, reach: DataFrame
) -> DataFrame:
    """Collect each set's posting `lists` and partition keys (`homes`) per side: probe or index."""
    probed_lists = probes.select("list", "home").distinct()
    deletion_list = F.bitwise_not("list").alias("list")
    deletion_entries = reach.filter("point = 2 AND list != ~signature").select(
        "signature", deletion_list
    )
    entries = materialize(
        deletion_entries.join(probed_lists, "list").unionByName(
            probed_lists.withColumn("signature", F.col("list"))
        )
    )
    index_side = postings.join(entries, "signature")
    return (
        probes.withColumn("probing", F.lit(True))
        .union(index_side.select(*probes.columns, F.lit(False)))
        .groupBy("set_id", "size", "probing")
        .agg(F.collect_set(F.struct("list", "home")).alias("entries"))
        .withColumns({"lists": F.col("entries.list"), "homes": F.col("entries.home")})
        .drop("entries")
    )


@keeps_only_result
def _find_core_cliques(
    sets: DataFrame, homes: DataFrame, similarity: Similarity
) -> DataFrame:
    """Return `set_id`, `core`, `root` and `links` for sets whose mutual links need no comparison.

    Jaccard distance is a metric, so all sets within half the allowed distance of any one centre
    link to each other. A partition's centre holds the shingles found in a majority of its
    `CENTRE_SAMPLE_SIZE` sampled sets. A poor sample leaves more pairs to compare but does not
    change the result.
    """
    large_partitions = (
        homes.groupBy("home")
        .count()
        .filter(F.col("count") >= MIN_CORE_SETS)
        .select("home")
    )
    members = materialize(
        sets.join(materialize(lookup_join(homes, large_partitions, "home")), "set_id")
    )

    def filter_majority(shingles: Column) -> Column:
        return F.filter(
            shingles,
            lambda shingle, i: shingle == F.get(shingles, i + CENTRE_SAMPLE_SIZE // 2),
        )

    sorted_shingles = F.sort_array(F.flatten(F.collect_list("shingles")))
    centres = materialize(
        top_n_per_group(members, ["home"], ["fingerprint"], CENTRE_SAMPLE_SIZE)
        .groupBy("home")
        .agg(F.array_distinct(let(sorted_shingles, filter_majority)).alias("centre"))
    )
    union_size = F.size(F.array_union("shingles", "centre")).cast("long")
    symmetric_diff_size = 2 * union_size - F.col("size") - F.size("centre")
    core_members = materialize(
        members.join(centres, "home")
        .filter(200 * symmetric_diff_size <= (100 - similarity.percent) * union_size)
        .select("set_id", "copies", F.col("home").alias("core"))
    )
    totals = core_members.groupBy("core").agg(
        F.min("set_id").alias("root"), F.sum("copies").alias("all")
    )
    link_count = (F.col("all") - F.col("copies")).alias("links")
    return lookup_join(core_members, totals, "core").select(
        "set_id", "core", "root", link_count
    )


def _assign_block_pairs(roles: DataFrame, block_shingles: int) -> DataFrame:
    """Assign each set to block pairs (`cells`), per join side and partition key (`home`).

    A partition's probe and index sides are each split into blocks, which are paired across sides.
    Blocks of the partition's own core have negative IDs and are not paired with each other.
    """
    assignments = materialize(
        roles.select(
            "set_id",
            "size",
            "probing",
            "core",
            F.explode(F.array_distinct("homes")).alias("home"),
        )
    )
    is_probe_side = F.col("probing")
    in_core = F.col("core") == F.col("home")

    def count_blocks(side_filter: Column) -> Column:
        weights = (
            F.when(side_filter & core_filter, F.col("size") + SET_OVERHEAD)
            for core_filter in (in_core, ~in_core)
        )
        counts = (
            F.zeroifnull(F.ceil(F.sum(weight) / block_shingles)) for weight in weights
        )
        return F.struct(
            *[count.alias(name) for count, name in zip(counts, ("inner", "outer"))]
        )

    def build_block_pairs(own_side: str, other_side: str) -> Column:
        own_counts = F.col(f"{own_side}s")
        other_counts = F.col(f"{other_side}s")
        set_hash = F.xxhash64("set_id")
        block = F.when(in_core, -1 - F.pmod(set_hash, own_counts["inner"])).otherwise(
            F.pmod(set_hash, own_counts["outer"])
        )
        first = F.when(in_core, 0).otherwise(-other_counts["inner"])
        last = other_counts["outer"] - 1

        def build_pair(other_block: Column) -> Column:
            block_ids = {own_side: block, other_side: other_block}
            return F.struct(
                *[block_ids[name].alias(name) for name in sorted(block_ids)]
            )

        return F.when(first <= last, F.transform(F.sequence(first, last), build_pair))

    sides = ("probing_block", "listed_block")
    block_pairs = F.when(is_probe_side, build_block_pairs(*sides)).otherwise(
        build_block_pairs(*reversed(sides))
    )
    block_counts = assignments.groupBy("home").agg(
        count_blocks(is_probe_side).alias("probing_blocks"),
        count_blocks(~is_probe_side).alias("listed_blocks"),
    )
    return lookup_join(assignments, block_counts, "home").select(
        "set_id", "size", "probing", "home", block_pairs.alias("cells")
    )


def _group_sets(sets: DataFrame, links: DataFrame) -> DataFrame:
    """Return each set's `fingerprint`, `n_links` and the key of its component's `first` document."""
    components = connected_components(
        sets.select("set_id"), links.select("set_id", "root")
    )
    totals = links.groupBy("set_id").agg(F.sum("links").alias("links"))
    labelled = materialize(
        sets.select("set_id", "fingerprint", "copies", "first")
        .join(components.select(F.col("node").alias("set_id"), "component"), "set_id")
        .join(totals, "set_id", "left")
        .withColumn("n_links", F.col("copies") - 1 + F.zeroifnull("links"))
    )
    first_keys = labelled.groupBy("component").agg(F.min("first")["key"].alias("first"))
    return lookup_join(labelled.drop("first"), first_keys, "component").select(
        "fingerprint", "n_links", "first"
    )
