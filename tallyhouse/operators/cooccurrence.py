"""Market basket analysis: frequent pairs and frequent itemsets of any size.

Results are exact for baskets of any size, and only small baskets are collected in a single task.
"""

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from tallyhouse.operators.joins import HotKeySample, lookup, union_all
from tallyhouse.operators.running import running_totals
from tallyhouse.operators.staging import (
    release,
    hash_repartition,
    stage,
    stage_with_count,
)
from tallyhouse.session import run_concurrently

#: Baskets with more items than this count as large and are split into blocks of about this size.
BLOCK_SIZE = 256

#: The itemset formed by replacing the last element of ``ids`` with ``next``.
_SIBLING = "array_append(slice(ids, 1, size(ids) - 1), next) AS sibling"


class Baskets:
    """Deduplicated, non-null ``basket`` and ``item`` rows, staged for co-occurrence counting.

    Items get numeric IDs because counting combinations of integers is much cheaper than strings.
    ``items`` holds each ``item`` with its support count (``baskets``) and ``id``. Set ``distinct``
    if the input is already deduplicated to avoid a shuffle.
    """

    def __init__(
        self, rows: DataFrame, block_size: int = BLOCK_SIZE, distinct: bool = False
    ):
        self._block_size = block_size
        non_null = rows.filter("basket IS NOT NULL AND item IS NOT NULL")
        self._contents = stage(non_null if distinct else non_null.distinct())
        items = self._contents.groupBy("item").agg(F.count("*").alias("baskets"))
        observation = Observation()
        sizes = self._contents.groupBy("basket").agg(F.count("*").alias("size"))
        sizes = sizes.observe(observation, F.count("*").alias("count"))
        self.items, (self._large, self._large_count) = run_concurrently(
            rows.sparkSession,
            [
                lambda: stage(items.withColumn("id", F.monotonically_increasing_id())),
                lambda: stage_with_count(sizes.filter(f"size > {block_size}")),
            ],
        )
        #: The number of baskets.
        self.count: int = observation.get["count"]

    def frequent_pairs(self, min_baskets: int) -> DataFrame:
        """Return item pairs ``a`` < ``b`` whose support count (``baskets``) is at least ``min_baskets``.

        Each side is a struct of the ``item``, its own support count (``baskets``) and its ``id``.
        """
        frequent_items = self.items.filter(f"baskets >= {min_baskets}")
        if self._large_count:
            candidates, masks = self._hopeful_pairs(
                frequent_items.select("item", "id"), min_baskets
            )
            counts = _add_skipped_basket_counts(candidates, masks)
            sample = HotKeySample(candidates, "a", "b")
        else:
            basket_items = self._numbered(frequent_items)
            sample = HotKeySample(
                basket_items.selectExpr("id AS a", "id AS b"), "a", "b"
            )
            counts = _sum_pair_counts([_pairs_in_small_baskets(basket_items)])

        pairs = counts.filter(f"baskets >= {min_baskets}")
        items = self.items.selectExpr("id", "struct(item, baskets, id)")
        for side in ("a", "b"):
            pairs = lookup(pairs, items.toDF(side, f"of_{side}"), side, sample=sample)
        return pairs.selectExpr(
            "least(of_a, of_b) AS a", "greatest(of_a, of_b) AS b", "baskets"
        )

    def frequent_sets(self, min_baskets: int) -> DataFrame:
        """Return all sets of two or more ``items`` that occur in at least ``min_baskets`` ``baskets``.

        Each iteration extends itemsets by one item, in ascending support order to limit the
        candidates. A basket contains an extended itemset if it contains both parent itemsets, so
        each iteration reads only the previous one's output, which shrinks quickly.
        """
        pairs = self.frequent_pairs(min_baskets).selectExpr(
            "if(a.baskets <= b.baskets, array(a, b), array(b, a)) AS pair", "baskets"
        )
        itemsets = stage(
            pairs.selectExpr("pair.id AS ids", "pair.item AS items", "baskets")
        )
        successors = itemsets.selectExpr(
            "ids[0] AS last", "ids[1] AS next", "items[1] AS item"
        )

        results = [itemsets]
        occurrences = None
        to_release = []
        while True:
            extensions, extension_count = stage_with_count(
                _candidate_extensions(itemsets, successors)
            )
            if not extension_count:
                release(extensions, *to_release)
                return union_all(results).drop("ids")
            prev_occurrences = (
                self._pair_occurrences(extensions)
                if occurrences is None
                else occurrences
            )
            occurrences = _extend_occurrences(prev_occurrences, extensions)
            counts = occurrences.groupBy("ids").agg(F.count("*").alias("baskets"))
            candidates = extensions.selectExpr(
                "array_append(ids, next) AS ids", "items"
            )
            itemsets = stage(
                candidates.join(counts.filter(f"baskets >= {min_baskets}"), "ids")
            )
            results.append(itemsets)
            release(extensions, prev_occurrences)
            to_release = [occurrences]

    def _hopeful_pairs(
        self, items: DataFrame, min_baskets: int
    ) -> tuple[DataFrame, DataFrame]:
        """Return candidate pairs that could reach ``min_baskets``, and per-item large-basket bitmasks.

        Pair generation skips each item's ``min_baskets - 1`` largest baskets. A frequent pair is
        still generated from its smallest shared basket, and skipped baskets are only probed for
        pairs flagged ``may_gain``. A few huge baskets therefore take linear, not quadratic, time.

        Each item's bitmasks are ORed into one word; items with disjoint words share no skipped
        basket. The words are joined before pair generation, so the many rare pairs need no join.
        """
        by_size = running_totals(
            self._large, [F.desc("size"), "basket"], baskets=F.lit(1)
        )
        indexed_baskets = stage(
            by_size.selectExpr("basket", "size", "running_baskets - 1 AS number")
        )
        large_baskets = stage(
            lookup(self._contents, indexed_baskets, "basket", how="inner")
        )
        large_baskets = stage(
            lookup(large_baskets, items, "item", how="inner").drop("item")
        )
        ranked = running_totals(large_baskets, ["number"], ["id"], places=F.lit(1))
        ranked = stage(
            ranked.selectExpr(
                *large_baskets.columns, f"running_places < {min_baskets} AS sits_out"
            )
        )

        bit = "shiftleft(1L, int(number % 64))"
        masks = stage(
            ranked.groupBy("id", F.expr("number div 64 AS word")).agg(
                F.expr(f"bit_or({bit}) AS held"),
                F.expr(f"bit_or(if(sits_out, {bit}, 0)) AS sat_out"),
            )
        )
        merged_masks = masks.groupBy("id").agg(
            F.expr("sum(bit_count(held)) AS large"),
            F.expr("bit_or(held) AS held"),
            F.expr("bit_or(sat_out) AS sat_out"),
        )
        item_masks = stage(items.join(merged_masks, "id", "left"))

        small_baskets = lookup(self._contents, self._large, "basket", how="anti")
        small_baskets = lookup(
            small_baskets,
            item_masks,
            "item",
            "inner",
            HotKeySample(self._contents, "item"),
        ).drop("item")
        unskipped = lookup(
            ranked.filter("NOT sits_out"), item_masks.drop("item"), "id", how="inner"
        )
        item_expr = "struct(id, large, held, sat_out)"
        masks_overlap = "((a.sat_out & b.held) | (b.sat_out & a.held)) <> 0"
        candidates = (
            _pairs_in_small_baskets(small_baskets, item_expr)
            .union(_pairs_by_blocks(unskipped, self._block_size, item_expr))
            .selectExpr(
                "a.id AS a",
                "b.id AS b",
                f"if({masks_overlap}, least(a.large, b.large), 0) AS room",
            )
            .groupBy("a", "b", "room")
            .agg(F.count("*").alias("baskets"))
            .filter(f"baskets + room >= {min_baskets}")
        )
        return (
            stage(candidates.selectExpr("a", "b", "baskets", "room > 0 AS may_gain")),
            masks,
        )

    def _pair_occurrences(self, extensions: DataFrame) -> DataFrame:
        """Return ``basket`` and ``ids`` for only the parent pairs of candidate 3-itemsets."""
        pairs = extensions.selectExpr(
            "array(ids[0]) AS ids", "explode(array(ids[1], next)) AS next"
        )
        required_ids = extensions.selectExpr("explode(array_append(ids, next)) AS id")
        basket_items = self._numbered(self.items.join(required_ids, "id", "semi"))
        return _extend_occurrences(
            basket_items.selectExpr("basket", "array(id) AS ids"), pairs.distinct()
        )

    def _numbered(self, items: DataFrame) -> DataFrame:
        """Return the ``basket`` and item ``id`` of each occurrence of the given items."""
        return lookup(self._contents, items, "item", how="inner").select("basket", "id")


def _pairs_in_small_baskets(
    basket_items: DataFrame, item_expr: str = "id"
) -> DataFrame:
    return (
        hash_repartition(basket_items, "basket")
        .groupBy("basket")
        .agg(F.expr(f"collect_list({item_expr}) AS ids"))
        .selectExpr("ids", "explode(ids) AS a")
        .selectExpr("a", "explode(ids) AS b")
        .filter("a < b")
        .selectExpr("a", "b", "1L AS baskets")
    )


def _add_skipped_basket_counts(hopeful: DataFrame, masks: DataFrame) -> DataFrame:
    """Add the shared large baskets that either item skipped to each candidate pair's count."""
    other_masks = masks.toDF("other", "word", "other_held", "other_sat_out")
    # To avoid double counting, a basket skipped by both items is counted only for the first.
    skipped_bits = "sat_out & other_held & ~if(id = a, 0, other_sat_out)"
    matched = lookup(_probes(hopeful, masks), other_masks, ["other", "word"], "inner")
    skipped_counts = matched.selectExpr(
        "a", "b", f"bit_count({skipped_bits}) AS baskets"
    ).filter("baskets > 0")
    return _sum_pair_counts([hopeful.drop("may_gain"), skipped_counts])


def _probes(hopeful: DataFrame, masks: DataFrame) -> DataFrame:
    """Join the candidate pairs flagged ``may_gain`` to their items' skipped-basket bitmasks.

    Each row holds one item's ``id``, the ``other`` item's ID and the bitmasks for 64 baskets.
    """
    sides = hopeful.filter("may_gain").selectExpr(
        "a", "b", "stack(2, a, b, b, a) AS (id, other)"
    )
    return lookup(sides, masks.filter("sat_out <> 0"), "id", how="inner")


def _pairs_by_blocks(
    basket_items: DataFrame, block_size: int, item_expr: str
) -> DataFrame:
    """Generate item pairs by splitting baskets into blocks, with one join key per block pair."""
    blocks = (
        basket_items.selectExpr("*", f"size div {block_size} AS last")
        .groupBy("basket", "last", F.expr("pmod(xxhash64(id), last + 1) AS block"))
        .agg(F.expr(f"collect_list({item_expr}) AS ids"))
    )
    join_keys = ["basket", "low", "high"]
    lower = blocks.selectExpr(
        "basket", "block", "explode(sequence(block, last))", "ids"
    )
    upper = blocks.selectExpr("basket", "explode(sequence(0L, block))", "block", "ids")
    return (
        hash_repartition(lower.toDF(*join_keys, "ids"), *join_keys)
        .join(upper.toDF(*join_keys, "others"), join_keys)
        .selectExpr("low < high AS apart", "explode(ids) AS one", "others")
        .selectExpr("apart", "one", "explode(others) AS other")
        .filter("apart OR one < other")
        .selectExpr(
            "least(one, other) AS a", "greatest(one, other) AS b", "1L AS baskets"
        )
    )


def _sum_pair_counts(counts: list[DataFrame]) -> DataFrame:
    return union_all(counts).groupBy("a", "b").agg(F.sum("baskets").alias("baskets"))


def _candidate_extensions(itemsets: DataFrame, successors: DataFrame) -> DataFrame:
    """Return potentially frequent extensions as parent ``ids``, ``next`` ID and resulting ``items``."""
    with_last_id = itemsets.selectExpr("ids", "items", "element_at(ids, -1) AS last")
    return (
        lookup(with_last_id, successors, "last", how="inner")
        .selectExpr("ids", "next", "array_append(items, item) AS items", _SIBLING)
        .join(itemsets.selectExpr("ids AS sibling"), "sibling", "semi")
        .drop("sibling")
    )


def _extend_occurrences(occurrences: DataFrame, extensions: DataFrame) -> DataFrame:
    """Return the baskets that contain each extended itemset."""
    return stage(
        lookup(occurrences, extensions.select("ids", "next"), "ids", how="inner")
        .selectExpr("*", _SIBLING)
        .join(
            occurrences.withColumnRenamed("ids", "sibling"),
            ["basket", "sibling"],
            "semi",
        )
        .selectExpr("basket", "array_append(ids, next) AS ids")
    )
