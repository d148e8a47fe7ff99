"""Exact near-duplicate clustering using a grouped prefix join on word shingles.

With shingles globally ordered by ascending frequency, two similar sets must share a shingle in
their prefixes. Sets with the same size and prefix are grouped and filtered together; only groups
that pass are expanded and verified. See Bouros, Ge and Mamoulis, "Spatio-Textual Similarity Joins"
(2012), and Xiao et al., "Efficient Similarity Joins for Near Duplicate Detection" (2008).

Three optimizations keep the work linear in common cases without changing the result:

- Identical sets are deduplicated by key up front.
- Sets with too many unique shingles cannot match any other set and are pruned.
- Each group is first verified against one pivot per prefix shingle. This connects a large cluster
  with about one comparison per member, leaving only cross-component pairs to check.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from depthline.llm.components import connected_components
from depthline.llm.expressions import null_to_empty, expand_struct
from depthline.llm.shingles import shingle_set
from depthline.operators.joins import join_lookup
from depthline.sources.tables import write_table
from depthline.sources.workspace import scratch_path, scratch_scope, stage

# Oversampling factor for the pre-filter, applied to the fraction of unique shingles needed to prune.
_SCREEN_SURPLUS = 1.5


@dataclass(frozen=True)
class _JaccardBounds:
    """Integer bounds implied by a Jaccard similarity of at least `percent`."""

    percent: int

    def prefix(self, size: Column) -> Column:
        """Return the prefix length within which a set must share a shingle with any match."""
        return F.call_function("div", size * (100 - self.percent), F.lit(100)) + 1

    def reached(self, overlap: Column, size: Column, other_size: Column) -> Column:
        """Return whether sets of these sizes meet the threshold with `overlap` shared shingles."""
        return (100 + self.percent) * overlap.cast("long") >= self.percent * (
            size + other_size
        )


def cluster_near_duplicates(
    docs: DataFrame, shingle_words: int = 5, min_percent: int = 80
) -> DataFrame:
    """Return `doc_id`, `n_shingles`, `component_id` and `class_key` for each row of `docs`.

    Two texts match if their `shingle_set`s have a Jaccard similarity of at least `min_percent`.
    `component_id` is the smallest `doc_id` in the row's connected component, including its own.
    The only approximation is that shingles are compared by 64-bit hash.

    A text that is null or has no words has no shingles, no matches and a null `class_key`. Other
    rows share that key if and only if they are connected. Rows are keyed by text, so a duplicate
    `doc_id` does not merge clusters and duplicate rows each get a result. A row with a null
    `doc_id` is matched normally but is ignored when choosing `component_id`. Other columns are
    ignored, and empty input returns an empty result.
    """
    clustered = _assign_clusters(docs, shingle_words, min_percent)
    cluster_ids = stage(
        clustered.groupBy("class_key").agg(F.min("doc_id").alias("first")), "names"
    ).rows
    component_id = F.coalesce("first", "doc_id").alias("component_id")
    joined = clustered.join(cluster_ids, "class_key", "left")
    return joined.select(
        "doc_id", F.col("size").alias("n_shingles"), component_id, "class_key"
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 5, min_percent: int = 80
) -> DataFrame:
    """Deduplicate `docs` to one row per `cluster_near_duplicates` cluster, keeping all columns.

    The row with the smallest `doc_id` (nulls last) is kept. Ties between rows with the same id and
    text are broken arbitrarily. Rows with no words are never treated as duplicates.
    """
    clustered = _assign_clusters(docs, shingle_words, min_percent).filter(
        F.col("class_key").isNotNull()
    )
    row_key = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "text_key")
    members = stage(
        clustered.groupBy("class_key", row_key.alias("row")).count(), "members"
    ).rows
    by_cluster = members.groupBy("class_key")
    representatives = by_cluster.agg(
        F.min("row").alias("first"), F.sum("count").alias("n")
    )
    duplicate_clusters = stage(
        representatives.filter(F.col("n") > 1), "first-members"
    ).rows
    is_representative = (F.col("row") == F.col("first")).alias("stays")
    duplicates = members.join(duplicate_clusters, "class_key").filter(
        ~is_representative | (F.col("count") > 1)
    )
    duplicates = stage(
        duplicates.select("row", is_representative),
        "copies",
        metrics={"any": F.max("stays")},
    )

    wrapped = docs.select(F.struct("*").alias("columns"), "doc_id", _text_key())
    keyed = wrapped.withColumn("row", row_key)
    flagged = join_lookup(keyed, duplicates, ["row"], "doc_id", "left")
    deduplicated = flagged.filter(F.col("stays").isNull())
    if duplicates.metrics["any"]:
        deduplicated = deduplicated.union(
            flagged.filter("stays").dropDuplicates(["row"])
        )
    return deduplicated.select("columns.*")


def _text_key() -> Column:
    return F.unhex(F.md5(null_to_empty("text"))).alias("text_key")


def _assign_clusters(docs: DataFrame, width: int, min_percent: int) -> DataFrame:
    """Write each row's `doc_id`, `text_key`, `size` and `class_key`, then drop staging tables."""
    if width < 1 or not 0 < min_percent <= 100:
        raise ValueError(
            "Shingles need a word, and the similarity must be 1 to 100 percent"
        )
    threshold = _JaccardBounds(min_percent)
    result_path = scratch_path(docs.sparkSession, "classes")
    texts = docs.select("doc_id", _text_key(), null_to_empty("text").alias("text"))
    sampled_shingles = shingle_set(
        F.col("text"), width, _SCREEN_SURPLUS * (101 - min_percent) / 100
    )
    class_key = F.when(F.col("size") > 0, F.coalesce("root_key", "set_key")).alias(
        "class_key"
    )
    with scratch_scope(docs.sparkSession):
        sketches = stage(
            expand_struct(texts, sampled_shingles).drop("text"), "shingle-screens"
        ).rows
        sets = _find_candidate_sets(texts, sketches, width, threshold)
        node_keys = sets.select(F.col("set_id").alias("node"), "set_key")
        components = _cluster_sets(sets, threshold).join(node_keys, "node")
        components = components.join(node_keys.toDF("root", "root_key"), "root").select(
            "set_key", "root_key"
        )
        clustered = sketches.join(components, "set_key", "left")
        return write_table(
            clustered.select("doc_id", "text_key", "size", class_key), result_path
        ).rows


def _find_candidate_sets(
    texts: DataFrame, sketches: DataFrame, width: int, threshold: _JaccardBounds
) -> DataFrame:
    """Return `set_id`, `set_key`, `size` and all `shingles` of each distinct set that may match.

    Every set samples shingles from the same hash range, so a shingle sampled by only one set is
    unique to it. A set with enough unique shingles to fill its prefix cannot have a match.
    """
    set_hash = F.xxhash64("set_key").alias("owner")
    sampled_shingles = sketches.select(set_hash, "shingles").select(
        "owner", F.explode("shingles").alias("one")
    )
    unique_counts = (
        sampled_shingles.groupBy("one")
        .agg(F.min("owner").alias("owner"), F.max("owner").alias("last_owner"))
        .filter(F.col("owner") == F.col("last_owner"))
        .groupBy("owner")
        .agg(F.count("*").alias("n_unique"))
    )
    candidates = (
        sketches.filter(F.col("size") > 0)
        .groupBy("set_key", "size", set_hash)
        .agg(F.min("text_key").alias("text_key"))
        .join(unique_counts, "owner", "left")
        .filter(F.coalesce("n_unique", F.lit(0)) < threshold.prefix(F.col("size")))
    )
    candidate_keys = stage(candidates.select("text_key"), "linkable-texts")
    candidate_texts = join_lookup(
        texts, candidate_keys, ["text_key"], "doc_id", row_bytes=64
    )
    distinct_texts = candidate_texts.select("text").distinct()
    sets = expand_struct(distinct_texts, shingle_set(F.col("text"), width)).drop("text")
    return stage(
        sets.withColumn("set_id", F.monotonically_increasing_id()), "shingle-sets"
    ).rows


def _cluster_sets(sets: DataFrame, threshold: _JaccardBounds) -> DataFrame:
    """Return the connected components of `sets`, using `set_id` as the node id."""
    prefixes = stage(_build_prefixes(sets, threshold), "prefixes").rows
    representatives = prefixes.groupBy("prefix_key").agg(F.min("set_id").alias("group"))
    members = prefixes.join(stage(representatives, "groups").rows, "prefix_key").drop(
        "prefix_key"
    )
    members = stage(members, "group-members").rows

    # `group` is the representative's `set_id`. `rest` counts a shingle and all later ones in the set.
    postings = (
        members.filter(F.col("set_id") == F.col("group"))
        .select(
            "group", "size", "n_shared", F.posexplode("prefix").alias("rank", "shingle")
        )
        .select(
            "shingle",
            "group",
            "size",
            (F.col("n_shared") - F.col("rank")).alias("rest"),
        )
    )
    members = members.select("group", "set_id")

    pivot_edges = _verify(
        _generate_pivot_pairs(postings, members, threshold), sets, threshold
    )
    roots = connected_components(pivot_edges)
    member_roots = members.join(
        roots.withColumnRenamed("node", "set_id"), "set_id", "left"
    )
    member_roots = stage(
        member_roots.withColumn("root", F.coalesce("root", "set_id")), "placed-members"
    ).rows
    cross_edges = stage(
        _verify(
            _generate_cross_component_pairs(postings, member_roots, threshold),
            sets,
            threshold,
        ),
        "bridges",
    )
    return (
        connected_components(roots.union(cross_edges.rows))
        if cross_edges.n_rows
        else roots
    )


def _build_prefixes(sets: DataFrame, threshold: _JaccardBounds) -> DataFrame:
    """Build each set's `prefix`, rarest shingle first, and a `prefix_key` from it and the size.

    Shingles unique to one set sort first and cannot match, so only their count is kept.
    Near-duplicates that differ only in those shingles then end up in the same group.
    """
    set_shingles = sets.select("set_id", "size", F.explode("shingles").alias("shingle"))
    shared_shingles = stage(
        set_shingles.groupBy("shingle").count().filter(F.col("count") > 1),
        "frequencies",
    )
    ranked = F.sort_array(F.collect_list(F.struct("count", "shingle"))).shingle
    n_unique = F.col("size") - F.size("ranked")
    prefix_length = threshold.prefix(F.col("size")) - n_unique
    signature = F.struct("size", "n_shared", "prefix").cast("string")
    return (
        set_shingles.join(shared_shingles.rows, "shingle")
        .groupBy("set_id", "size")
        .agg(ranked.alias("ranked"))
        .filter(prefix_length > 0)
        .withColumns(
            {
                "n_shared": F.size("ranked"),
                "prefix": F.slice("ranked", 1, prefix_length),
            }
        )
        .select(
            "set_id", "size", "n_shared", "prefix", F.md5(signature).alias("prefix_key")
        )
    )


def _passes_pair_filters(threshold: _JaccardBounds) -> Column:
    """Check the length and positional filters, assuming this is the first shared shingle."""
    return threshold.reached(
        F.least("rest", "other_rest"), F.col("size"), F.col("other_size")
    )


def _with_other_prefix(rows: DataFrame) -> DataFrame:
    """Prefix every column except `shingle` with `other_`, for the right side of a pair join."""
    return rows.toDF(
        *(name if name == "shingle" else f"other_{name}" for name in rows.columns)
    )


def _generate_pivot_pairs(
    postings: DataFrame, members: DataFrame, threshold: _JaccardBounds
) -> DataFrame:
    """Pair each group's members with its representative and with one pivot per prefix shingle.

    The pivot has the fewest rarer shingles, so among edited copies it is closest to the original.
    """
    posting = F.struct(
        (F.col("size") - F.col("rest")).alias("position"), "group", "size", "rest"
    )
    pivots = postings.groupBy("shingle").agg(F.min(posting).alias("pivot"))
    pivots = stage(
        _with_other_prefix(pivots.select("shingle", "pivot.*")), "pivots"
    ).rows
    candidates = postings.join(pivots, "shingle").filter(
        _passes_pair_filters(threshold)
    )
    group_pairs = candidates.select("group", "other_group").distinct()
    member_pairs = group_pairs.join(members, "group").select("set_id", "other_group")
    return member_pairs.union(members.select("set_id", "group"))


def _generate_cross_component_pairs(
    postings: DataFrame, member_roots: DataFrame, threshold: _JaccardBounds
) -> DataFrame:
    """Return all pairs of sets from different components that pass the filters.

    Components are paired before their groups, so pairs within a component are never generated.
    The smaller set of a pair must match within the shorter prefix required for equal-sized sets.
    """
    group_postings = postings.join(
        member_roots.select("group", "root").distinct(), "group"
    )
    group_postings = stage(group_postings, "placed-postings").rows
    in_short_prefix = threshold.reached(F.col("rest"), F.col("size"), F.col("size"))
    bound_aggs = (
        F.min("size").alias("size"),
        F.max("rest").alias("rest"),
        F.max(in_short_prefix).alias("leads"),
    )
    component_postings = stage(
        group_postings.groupBy("shingle", "root").agg(*bound_aggs), "component-postings"
    ).rows
    component_pairs = (
        component_postings.filter("leads")
        .join(_with_other_prefix(component_postings), "shingle")
        .filter(
            (F.col("root") != F.col("other_root")) & _passes_pair_filters(threshold)
        )
        .select("shingle", "root", "other_root")
    )
    is_smaller = F.array("size", "root") < F.array("other_size", "other_root")
    group_pairs = (
        component_pairs.join(
            group_postings.filter(in_short_prefix), ["shingle", "root"]
        )
        .join(_with_other_prefix(group_postings), ["shingle", "other_root"])
        .filter(is_smaller & _passes_pair_filters(threshold))
        .select("group", "root", "other_group", "other_root")
        .distinct()
    )
    return (
        group_pairs.join(member_roots, ["group", "root"])
        .join(_with_other_prefix(member_roots), ["other_group", "other_root"])
        .select("set_id", "other_set_id")
    )


def _verify(pairs: DataFrame, sets: DataFrame, threshold: _JaccardBounds) -> DataFrame:
    """Return the `set_id` pairs whose full shingle sets meet the similarity threshold."""
    pairs = pairs.toDF("set_id", "other_set_id").filter(
        F.col("set_id") != F.col("other_set_id")
    )
    shingle_sets = sets.select("set_id", "size", "shingles")
    overlap = F.size(F.array_intersect("shingles", "other_shingles"))
    return (
        pairs.distinct()
        .join(shingle_sets, "set_id")
        .join(_with_other_prefix(shingle_sets), "other_set_id")
        .filter(threshold.reached(overlap, F.col("size"), F.col("other_size")))
        .select("set_id", "other_set_id")
    )
