"""Exact Jaccard self-join of sets using adaptive prefix filtering (based on Wang, Li and Feng, SIGMOD 2012).

Shingles are sorted by ascending frequency. If two sets of sizes n and m share at least o shingles, then for any k <= o
their prefixes of length n - o + k and m - o + k share at least k. A larger k means more postings to join but fewer
candidate pairs to verify, so k is chosen per set from the lengths of the posting lists that it would add.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockferry.operators.components import attach_component, connected_components
from stockferry.operators.joins import lookup_join
from stockferry.operators.skew import find_hot_keys
from stockferry.runtime import Workspace, get_shuffle_partitions

MAX_MATCHES = 8
POSTINGS_PER_TILE = 1_000

# Comparing this many shingles of a candidate costs about as much as joining one posting.
_SHINGLES_PER_POSTING = 8


class PrefixJoin:
    """Self-join `sets` (`node`, `shingles`) on a Jaccard similarity of at least `percent`%.

    Nodes and shingles are 64-bit integers. Results are valid only for the lifetime of the workspace.
    """

    def __init__(
        self,
        sets: DataFrame,
        percent: int,
        workspace: Workspace,
        tile_postings: int = POSTINGS_PER_TILE,
    ):
        self.percent = percent
        self.work = workspace
        self.tile_postings = tile_postings
        sets = workspace.stash(
            sets.withColumn("size", F.size("shingles").cast("bigint"))
        )
        postings = sets.select("node", "size", F.explode("shingles").alias("shingle"))
        frequencies = workspace.stash(
            postings.groupBy("shingle").count().filter(F.col("count") > 1)
        )
        self.ranked = workspace.stash(self._rank(postings.join(frequencies, "shingle")))
        workspace.release(sets, frequencies)

    def links(self) -> DataFrame:
        """Return each similar pair once, as nodes `a` and `b` with their `similarity`."""
        return self._verified(
            self._across_groups(
                self._prefixes(self.ranked.withColumn("group", F.col("node")))
            )
        )

    def components(self) -> DataFrame:
        """Return the connected `component` of each candidate `node`, without enumerating pairs within dense groups.

        Each set is first compared with just one pivot per prefix shingle, which takes linear work and connects most of
        each near-duplicate group. The full join then considers only pairs that are not yet connected.
        """
        singleton_prefixes = self._prefixes(
            self.ranked.withColumn("group", F.col("node"))
        )
        groups = connected_components(
            self._verified(self._with_pivots(singleton_prefixes))
        )
        grouped_prefixes = self.work.stash(
            self._prefixes(attach_component(self.ranked, "node", groups, "group"))
        )
        merged_groups = connected_components(
            self._verified(self._across_groups(grouped_prefixes))
        )
        nodes = attach_component(self.ranked.select("node"), "node", groups, "group")
        return attach_component(nodes, "group", merged_groups, "component").select(
            "node", "component"
        )

    def _overlap(self, size: Column, other_size: Column) -> Column:
        """Return the minimum overlap that two sets of these sizes need to meet the similarity threshold."""
        return ceil_ratio(size + other_size, self.percent, 100 + self.percent)

    def _counts(self, posting: Column, other_size: Column, matches: Column) -> Column:
        """Check whether the posting can be among the first `matches` shingles shared with a similar set of `other_size`."""
        max_unmatched = posting["size"] - self._overlap(posting["size"], other_size)
        return (posting["own"] <= max_unmatched) & (
            posting["position"] < max_unmatched + matches
        )

    def _rank(self, shared_postings: DataFrame) -> DataFrame:
        """Return the `shared` shingles, `prefix` and required number of `matches` for each set that can still match.

        Shingles unique to a set sort first, and only their count is kept, in `own`.
        """
        sorted_shingles = F.sort_array(
            F.collect_list(F.struct("count", "shingle"))
        ).alias("ordered")
        size = F.col("size")
        min_overlap = ceil_ratio(F.col("size"), self.percent, 100)
        sets = (
            shared_postings.repartition("node")
            .groupBy("node", "size")
            .agg(sorted_shingles)
        )
        sets = sets.withColumn(
            "spare", (F.size("ordered") - min_overlap).cast("int")
        ).filter(F.col("spare") >= 0)

        # Estimate the cost against sets of the same size. A set just below the threshold for a large group of those
        # then gets a prefix that excludes the group's posting lists, instead of joining with every member only to fall
        # short of the required matches.
        def estimate_cost(matches: Column) -> Column:
            prefix_length = (F.size("ordered") - self._overlap(size, size)).cast(
                "int"
            ) + matches
            prefix = F.slice("ordered", 1, F.greatest(prefix_length, F.lit(0)))
            num_postings = F.aggregate(
                prefix, F.lit(0.0), lambda acc, entry: acc + entry["count"] - 1
            )
            # There is at most one candidate pair per `matches` postings.
            total_cost = num_postings * (1 + size / _SHINGLES_PER_POSTING / matches)
            return F.struct(total_cost.alias("cost"), matches.alias("matches"))

        match_options = F.sequence(
            F.lit(1), F.least(min_overlap, F.lit(MAX_MATCHES)).cast("int")
        )
        return sets.withColumn(
            "matches", F.array_min(F.transform(match_options, estimate_cost))["matches"]
        ).select(
            "node",
            "size",
            "matches",
            (size - F.size("ordered")).alias("own"),
            F.col("ordered.shingle").alias("shared"),
            F.slice("ordered.shingle", 1, F.col("spare") + F.col("matches")).alias(
                "prefix"
            ),
        )

    @staticmethod
    def _prefixes(ranked: DataFrame) -> DataFrame:
        """Return one `posting` per prefix `shingle`. Postings of the set with the fewest unique shingles sort first."""
        exploded = ranked.select("*", F.posexplode("prefix").alias("place", "shingle"))
        position = (F.col("own") + F.col("place")).alias("position")
        posting = F.struct("own", "node", "group", "size", "matches", position)
        return exploded.select("shingle", posting.alias("posting"))

    @staticmethod
    def _with_pivots(prefixes: DataFrame) -> DataFrame:
        """Pair each posting `a` with the pivot `b`, the smallest posting in its posting list."""
        pivots = prefixes.groupBy("shingle").agg(F.min("posting").alias("b"))
        pairs = lookup_join(
            prefixes.withColumnRenamed("posting", "a"), pivots, "shingle", "inner"
        )
        return pairs.filter(F.col("a.node") != F.col("b.node"))

    def _across_groups(self, prefixes: DataFrame) -> DataFrame:
        """Pair postings `a` and `b` from different groups within each posting list, where `b` is the smaller set.

        Postings in a list's largest group are never joined with each other, so single-group lists cost nothing.
        Postings positioned too late in their set to count even against the list's smallest set are also pruned.
        """
        group_stats = prefixes.groupBy("shingle", "posting.group").agg(
            F.count("*").alias("count"), F.min("posting.size").alias("least_size")
        )
        list_stats = group_stats.groupBy("shingle").agg(
            F.max(F.struct("count", "group")).alias("largest"),
            F.sum("count").alias("members"),
            F.min("least_size").alias("least_size"),
        )
        list_stats = list_stats.withColumn(
            "strays", F.col("members") - F.col("largest.count")
        ).filter(F.col("strays") > 0)
        posting = F.col("posting")
        candidates = lookup_join(prefixes, list_stats, "shingle", "inner")
        candidates = self.work.stash(
            candidates.filter(
                self._counts(posting, F.col("least_size"), posting["matches"])
            )
        )

        # The smaller set of a pair needs more overlap than its prefix was sized for, so a shorter prefix is sufficient.
        smaller_side = candidates.filter(
            self._counts(posting, posting["size"], posting["matches"])
        )
        outside_largest = posting["group"] != F.col("largest.group")
        pairs = self._tiled(
            candidates.filter(outside_largest), "strays", smaller_side, "members"
        ).union(
            self._tiled(
                candidates.filter(~outside_largest),
                "largest.count",
                smaller_side.filter(outside_largest),
                "strays",
            )
        )
        is_ordered = F.struct("b.size", "b.node") < F.struct("a.size", "a.node")
        return pairs.filter(is_ordered & (F.col("a.group") != F.col("b.group")))

    def _tiled(
        self,
        left: DataFrame,
        left_count_col: str,
        right: DataFrame,
        right_count_col: str,
    ) -> DataFrame:
        """Join postings on shingle, splitting the cross product of long posting lists into tiles to mitigate skew."""
        num_rows, num_columns = (
            F.ceil(F.col(count_col) / self.tile_postings)
            for count_col in (left_count_col, right_count_col)
        )
        join_keys = ["shingle", "row", "column"]

        def partition_by_tile(
            postings: DataFrame, side: str, row: Column, column: Column
        ) -> DataFrame:
            tiles = postings.select(
                "shingle",
                F.col("posting").alias(side),
                row.alias("row"),
                column.alias("column"),
            )
            return tiles.repartition(
                get_shuffle_partitions(self.work.spark), *join_keys
            )

        def hash_to_bucket(num_buckets: Column) -> Column:
            return F.pmod(F.xxhash64("posting.node"), num_buckets)

        def explode_buckets(num_buckets: Column) -> Column:
            return F.explode(F.sequence(F.lit(0), num_buckets - 1))

        left_tiles = partition_by_tile(
            left, "a", hash_to_bucket(num_rows), explode_buckets(num_columns)
        )
        right_tiles = partition_by_tile(
            right, "b", explode_buckets(num_rows), hash_to_bucket(num_columns)
        )
        return left_tiles.join(right_tiles.hint("merge"), join_keys).select("a", "b")

    def _verified(self, pairs: DataFrame) -> DataFrame:
        """Verify the similarity of pairs with enough prefix matches. In the result, `a` and `b` are group ids."""
        a, b = F.col("a"), F.col("b")
        required_matches = F.least(a["matches"], b["matches"])
        pairs = pairs.filter(
            self._counts(a, b["size"], required_matches)
            & self._counts(b, a["size"], required_matches)
        )
        pair_keys = [
            F.col(f"{side}.{field}").alias(f"{field}_{side}")
            for side in "ab"
            for field in ("node", "group")
        ]
        match_counts = pairs.groupBy(
            *pair_keys, required_matches.alias("needed")
        ).count()
        candidates = enriched = self.work.stash(
            match_counts.filter(F.col("count") >= F.col("needed"))
        )
        for side in "ab":
            sets = self.ranked.select(
                *(
                    F.col(name).alias(f"{name}_{side}")
                    for name in ("node", "size", "shared")
                )
            )
            enriched = lookup_join(
                enriched,
                sets,
                f"node_{side}",
                "inner",
                find_hot_keys(candidates, f"node_{side}"),
            )
        overlap = F.size(F.array_intersect("shared_a", "shared_b"))
        similar_pairs = enriched.filter(
            overlap >= self._overlap(F.col("size_a"), F.col("size_b"))
        )
        similarity = overlap / (F.col("size_a") + F.col("size_b") - overlap)
        return similar_pairs.select(
            F.col("group_a").alias("a"),
            F.col("group_b").alias("b"),
            similarity.alias("similarity"),
        )


def ceil_ratio(value: Column, numerator: int, denominator: int) -> Column:
    """Return `value * numerator / denominator` rounded up, using exact integer arithmetic."""
    return F.call_function(
        "div", value * numerator + (denominator - 1), F.lit(denominator)
    )
