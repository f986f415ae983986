"""An exact self-join of documents on the Jaccard similarity of their word shingles.

The join is size-aware (Deng, Tao and Li, 2018). With shingles sorted by ascending frequency, two
similar sets share at least two shingles in their prefixes. Small sets, up to a size boundary, are
indexed by every two-shingle subset of the prefix. Large sets would have too many subsets, so they
scan the inverted lists of their prefix instead. A cost model selects the boundary.

1. Deduplicate identical sets and prune those with too few shared shingles.
2. Index the remaining sets by prefix subset or by single prefix shingle.
3. Verify, block by block, the pairs in each list that pass the size and positional filters.

For `components`, step 3 first compares each set with a single central set. This connects a group
of near-duplicates in linear time and avoids generating all pairs within the group.
"""

from collections.abc import Iterator
from fractions import Fraction
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    greatest,
    isnotnull,
    least,
    lit,
    log2,
    sequence,
    stack,
    struct,
    xxhash64,
)

from optionledger.llm.batches import slice_batches
from optionledger.llm.columns import hash_bucket, sanitize_text
from optionledger.llm.shingles import (
    count_shared_shingles,
    summarize_shingle_sets,
    rank_shared_shingles,
)
from optionledger.llm.tables import checkpoint_and_clean_shuffle
from optionledger.llm.words import shingle_sets
from optionledger.operators.components import connected_components
from optionledger.operators.joins import lookup

# Lists are split into blocks of about this many shingles. A set counts as at least `_LEAST_LOAD`.
_BLOCK_LOAD, _LEAST_LOAD = 1 << 17, 1 << 9

# Cap on the estimated scan cost per list when selecting the boundary. Longer lists mostly contain
# near-duplicates, which subset indexing would not filter out either.
_MAX_CHANCE_CANDIDATES = 8

_LINKS_SCHEMA = "doc_id bigint, partner_id bigint, overlap bigint, jaccard double"


class JaccardJoin:
    """Matches documents whose `width`-word shingle sets have a similarity of at least `threshold`.

    `docs` has one `text` per `doc_id`. Other columns, duplicate rows and null ids are ignored.
    Text is split on ASCII whitespace, and A-Z are lowercased. A text shorter than `width` words is
    one shingle. Null, empty or blank texts have no shingles and never match. Texts are never
    truncated. Similarities are compared as exact fractions, and shingles by their 64-bit hashes.
    `boundary` overrides the maximum size of a small set; it does not affect the results.
    """

    def __init__(
        self,
        docs: DataFrame,
        width: int = 5,
        threshold: float = 0.8,
        boundary: int | None = None,
    ):
        if width < 1 or not 0 < threshold <= 1:
            raise ValueError("The width must be positive, and the threshold in (0, 1]")
        self._docs = docs.filter(isnotnull("doc_id")).select(
            col("doc_id").cast("bigint"), "text"
        )
        self._width = width
        self._over, self._under = (
            Fraction(threshold).limit_denominator(10_000).as_integer_ratio()
        )
        # At thresholds up to 0.5, two distinct sets can match on a single shared shingle.
        self._given_boundary = boundary if threshold > 0.5 else 0

    @cached_property
    def members(self) -> DataFrame:
        """Each `doc_id` with `n_shingles` and `set_id`, the smallest id that has the same set."""
        sets = checkpoint_and_clean_shuffle(
            summarize_shingle_sets(self._docs, self._width).distinct()
        )
        set_ids = (
            sets.filter("size > 0")
            .groupBy("digest")
            .agg(F.min("doc_id").alias("set_id"))
        )
        return checkpoint_and_clean_shuffle(
            lookup(sets, set_ids, ["digest"]).select(
                "doc_id",
                col("size").alias("n_shingles"),
                coalesce("set_id", "doc_id").alias("set_id"),
            )
        )

    def pairs(self) -> DataFrame:
        """Return all matching `set_id` pairs: `doc_id` < `partner_id`, `overlap` and `jaccard`.

        The output is quadratic in the size of a near-duplicate group; `components` avoids that.
        """
        return self._verified(
            _generate_cross_group_pairs(
                self._entries.withColumn("group", col("doc_id"))
            )
        )

    def link_counts(self) -> DataFrame:
        """Return `members` with `n_links`, the number of other documents that each one matches.

        Exact duplicates are counted without being paired, so this costs little more than `pairs`.
        """
        doc_counts = checkpoint_and_clean_shuffle(
            self.members.groupBy("set_id").agg(count("*").alias("copies"))
        )
        both_directions = stack(lit(2), "doc_id", "partner_id", "partner_id", "doc_id")
        edges = self.pairs().select(both_directions.alias("set_id", "partner_id"))
        partner_counts = lookup(
            edges, doc_counts.toDF("partner_id", "copies"), ["partner_id"]
        )
        match_counts = (
            doc_counts.unionByName(partner_counts.drop("partner_id"))
            .groupBy("set_id")
            .agg((F.sum("copies") - 1).alias("n_links"))
        )
        return lookup(self.members, match_counts, ["set_id"])

    def components(self) -> DataFrame:
        """Return `members` with `component_id`, the smallest id in each connected component."""
        leader_links = checkpoint_and_clean_shuffle(
            self._verified(_generate_leader_pairs(self._entries))
        )
        leader_groups = leader_links.select("doc_id", col("partner_id").alias("group"))
        groups = _merge_groups(
            _with_group(self._contenders.select("doc_id"), leader_groups), leader_links
        )
        links = self._verified(
            _generate_cross_group_pairs(
                checkpoint_and_clean_shuffle(_with_group(self._entries, groups))
            )
        )
        groups = _merge_groups(groups, links)

        component_ids = groups.groupBy("group").agg(
            F.min("doc_id").alias("component_id")
        )
        set_components = lookup(groups, component_ids, ["group"]).withColumnRenamed(
            "doc_id", "set_id"
        )
        return lookup(self.members, set_components, ["set_id"]).select(
            "doc_id",
            "n_shingles",
            coalesce("component_id", "set_id").alias("component_id"),
            "set_id",
        )

    @cached_property
    def boundary(self) -> int:
        """The maximum size of a small set, chosen to minimize the total subset and scan cost."""
        if self._given_boundary is not None:
            return self._given_boundary
        # Round sizes up to log-scale buckets, four per doubling, so there are at most 256.
        size_bucket = F.pow(2, ceil(4 * log2("size")) / 4).cast("bigint")
        prefix_length = count("*")
        scan_cost = F.sum(least(col("frequency") - 1, lit(_MAX_CHANCE_CANDIDATES)))
        savings_by_size = sorted(
            self._prefixes.groupBy("doc_id", size_bucket.alias("size"))
            .agg((scan_cost - prefix_length * (prefix_length - 1) / 2).alias("saving"))
            .groupBy("size")
            .agg(F.sum("saving"))
            .collect()
        )
        sizes, savings = zip((0, 0), *savings_by_size)
        return sizes[np.argmax(np.cumsum(savings))]

    @cached_property
    def _contenders(self) -> DataFrame:
        """The texts of the distinct sets with enough shared shingles to be match candidates."""
        total_shingles = self.members.agg(F.sum("n_shingles")).first()[0] or 0
        candidate_ids = checkpoint_and_clean_shuffle(
            self.members.filter("doc_id = set_id")
            .join(
                count_shared_shingles(self._docs, self._width, total_shingles), "doc_id"
            )
            .filter(self._enough(col("shared"), col("n_shingles")))
            .select("doc_id")
        )
        texts = self._docs.join(candidate_ids, "doc_id", "semi").dropDuplicates(
            ["doc_id"]
        )
        return checkpoint_and_clean_shuffle(texts.withColumn("text", sanitize_text()))

    @cached_property
    def _prefixes(self) -> DataFrame:
        """Each set's prefix: the shingles that can be the first or second shared with a match."""
        ranked = rank_shared_shingles(self._contenders, self._width)
        return checkpoint_and_clean_shuffle(
            ranked.filter(self._enough(col("remaining") + 1, col("size")))
        )

    @cached_property
    def _entries(self) -> DataFrame:
        """The inverted index, keyed by `list`. Only entries with `scans` set probe their list.

        `reach` is the maximum size of a matching set, assuming the two sets share no shingles
        rarer than those in the list's key.
        """
        size = col("size")
        remaining = col("remaining")
        is_large = size > self.boundary
        shingle_index = self._prefixes.withColumns(
            {"list": col("shingle"), "scans": is_large}
        )
        max_size_sum = call_function(
            "div", remaining * (self._over + self._under), lit(self._over)
        )
        return checkpoint_and_clean_shuffle(
            shingle_index.unionByName(
                _build_prefix_pair_index(self._prefixes.filter(~is_large)),
                allowMissingColumns=True,
            )
            .filter(self._enough(remaining, size))
            .select(
                "list",
                "doc_id",
                "size",
                (max_size_sum - size).alias("reach"),
                "scans",
                "centrality",
            )
            .filter(col("scans") | (col("reach") > self.boundary))
        )

    def _enough(self, overlap: Column, size: Column) -> Column:
        return overlap * self._under >= size * self._over

    def _verified(self, pairs: DataFrame) -> DataFrame:
        """Return pairs that meet the threshold. A text is shuffled once per `cell` that uses it."""
        width = self._width
        numerator = self._over
        denominator = self._under

        def verify_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for cells in slice_batches(batches):
                stats = np.fromiter(
                    _compute_overlaps(cells["docs"], width), (np.int64, 4)
                ).T
                doc_ids, partner_ids, overlap, union = stats[
                    :, stats[2] * denominator >= stats[3] * numerator
                ]
                yield pa.record_batch(
                    [doc_ids, partner_ids, overlap, overlap / union],
                    ["doc_id", "partner_id", "overlap", "jaccard"],
                )

        endpoints = stack(lit(2), "doc_id", "partner_id", "partner_id", lit(None))
        cell_docs = (
            pairs.select("cell", endpoints.alias("doc_id", "partner_id"))
            .groupBy("cell", "doc_id")
            .agg(collect_list("partner_id").alias("partners"))
        )
        return (
            cell_docs.join(self._contenders, "doc_id")
            .groupBy("cell")
            .agg(collect_list(struct("doc_id", "partners", "text")).alias("docs"))
            .mapInArrow(verify_batches, _LINKS_SCHEMA)
        )


def _build_prefix_pair_index(prefixes: DataFrame) -> DataFrame:
    """Index sets by each pair of prefix shingles, with an upper bound on the resulting overlap."""
    shingles = collect_list(struct("shingle", "remaining"))
    return (
        prefixes.groupBy("doc_id", "size", "centrality")
        .agg(shingles.alias("prefix"))
        .withColumn("first", explode("prefix"))
        .withColumn("second", explode("prefix"))
        .filter("first.remaining > second.remaining")
        .select(
            "doc_id",
            "size",
            "centrality",
            xxhash64("first.shingle", "second.shingle").alias("list"),
            (col("second.remaining") + 1).alias("remaining"),
            lit(True).alias("scans"),
        )
    )


def _is_candidate_pair(other: Column) -> Column:
    """Check whether an index entry can match `other`, an entry struct from the same list."""
    sizes_compatible = (other["size"] <= col("reach")) & (col("size") <= other["reach"])
    return sizes_compatible & (col("scans") | other["scans"])


def _estimate_workload() -> Column:
    return F.sum(greatest("size", lit(_LEAST_LOAD)))


def _generate_leader_pairs(entries: DataFrame) -> DataFrame:
    """Pair each set with at most one candidate: the most central eligible leader of its lists."""
    leaders = entries.groupBy("list").agg(
        F.max(struct("centrality", "doc_id", "size", "reach", "scans")).alias("leader"),
        ceil(_estimate_workload() / _BLOCK_LOAD).alias("blocks"),
    )
    cell = xxhash64("list", hash_bucket("doc_id", col("blocks")))
    candidate = struct("leader.centrality", "leader.doc_id", cell.alias("cell"))
    return (
        lookup(entries, leaders, ["list"], "inner")
        .filter(
            (col("doc_id") != col("leader.doc_id")) & _is_candidate_pair(col("leader"))
        )
        .groupBy("doc_id")
        .agg(F.max(candidate).alias("best"))
        .select("doc_id", col("best.doc_id").alias("partner_id"), "best.cell")
    )


def _generate_cross_group_pairs(entries: DataFrame) -> DataFrame:
    """Generate candidate pairs that share a list and are not yet in the same `group`.

    Every pair has an entry outside the list's largest group. Each block of these outer entries is
    joined to each block of the list in a separate `cell`, spreading long lists over many tasks.
    """
    group_stats = entries.groupBy("list", "group").agg(
        _estimate_workload().alias("load"),
        F.min("size").alias("smallest"),
        F.max("reach").alias("farthest"),
    )
    list_stats = group_stats.groupBy("list").agg(
        F.max(struct("load", "group"))["group"].alias("main"),
        ceil(F.sum("load") / _BLOCK_LOAD).alias("blocks"),
        ceil((F.sum("load") - F.max("load")) / _BLOCK_LOAD).alias("outer_blocks"),
        F.min("smallest").alias("smallest"),
        F.max("farthest").alias("farthest"),
    )
    entries = checkpoint_and_clean_shuffle(
        lookup(
            entries, list_stats.filter("outer_blocks > 0"), ["list"], "inner"
        ).filter("reach >= smallest AND size <= farthest")
    )

    def salt_and_replicate(
        rows: DataFrame, salt_col: str, replica_col: str
    ) -> DataFrame:
        replica_ids = explode(sequence(lit(0), col(f"{replica_col}s") - 1))
        return rows.withColumn(
            salt_col, hash_bucket("doc_id", col(f"{salt_col}s"))
        ).withColumn(replica_col, replica_ids)

    join_keys = ["list", "block", "outer_block"]
    outer_entries = salt_and_replicate(
        entries.filter("`group` != main"), "outer_block", "block"
    )
    all_entries = salt_and_replicate(entries, "block", "outer_block").select(
        *join_keys, struct("doc_id", "group", "size", "reach", "scans").alias("other")
    )
    return (
        outer_entries.join(all_entries.hint("merge"), join_keys)
        .filter((col("group") != col("other.group")) & _is_candidate_pair(col("other")))
        .groupBy(
            least("doc_id", "other.doc_id").alias("doc_id"),
            greatest("doc_id", "other.doc_id").alias("partner_id"),
        )
        .agg(F.min(xxhash64(*join_keys)).alias("cell"))
    )


def _compute_overlaps(
    cells: pa.ListArray, width: int
) -> Iterator[tuple[int, int, int, int]]:
    """Yield both ids, the intersection size and the union size for each candidate pair."""
    ids, partners, texts = cells.flatten().flatten()
    sets = dict(zip(ids.to_pylist(), shingle_sets(texts, width)))
    for doc_id, partner_ids in zip(ids.to_pylist(), partners.to_pylist()):
        for partner_id in partner_ids:
            overlap = len(
                np.intersect1d(sets[doc_id], sets[partner_id], assume_unique=True)
            )
            yield doc_id, partner_id, overlap, len(sets[doc_id]) + len(
                sets[partner_id]
            ) - overlap


def _with_group(rows: DataFrame, groups: DataFrame) -> DataFrame:
    """Add the `group` of each `doc_id`, defaulting to the id itself."""
    return rows.join(groups, "doc_id", "left").withColumn(
        "group", coalesce("group", "doc_id")
    )


def _merge_groups(groups: DataFrame, links: DataFrame) -> DataFrame:
    """Merge the groups connected by `links`."""
    edges = (
        links.join(groups.toDF("doc_id", "one"), "doc_id")
        .join(groups.toDF("partner_id", "other"), "partner_id")
        .filter("one != other")
        .select(col("one").cast("string"), col("other").cast("string"))
    )
    components = connected_components(edges).select(
        col("node").cast("bigint").alias("group"), col("component").cast("bigint")
    )
    return checkpoint_and_clean_shuffle(
        lookup(groups, components, ["group"]).select(
            "doc_id", coalesce("component", "group").alias("group")
        )
    )
