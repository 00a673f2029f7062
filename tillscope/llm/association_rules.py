"""Mine minimal token sets that predict unwanted URLs, using MLlib's FP-growth and DataFrame operations.

FP-growth enumerates every frequent itemset, and n tokens have 2^n subsets, so it only runs on baskets of typical size.
Itemsets in larger baskets are extended one token at a time, as long as they can still lead to a minimal rule.
"""

from collections.abc import Iterator
from functools import reduce

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_except,
    array_join,
    array_remove,
    col,
    collect_list,
    count,
    explode,
    least,
    lit,
    sequence,
    sha2,
    size,
    sort_array,
    struct,
    transform,
    unhex,
    when,
)

from tillscope.operators.skew import join_lookup
from tillscope.plans.sizing import get_shuffle_partitions
from tillscope.sources.scratch import Store

_LABEL_ITEM = "unwanted"
_BATCH_SIZE = 10_000


class RuleMiner:
    """Mines rules from ``token_sets``: distinct ``tokens`` sets with total (``urls``) and unwanted (``bad``) counts.

    An itemset is a rule if the URLs containing it include at least ``min_bad`` bad URLs, and the fraction of bad URLs
    is at least ``min_confidence``.
    """

    def __init__(
        self, token_sets: DataFrame, min_bad: float, min_confidence: float, store: Store
    ):
        self._min_bad = min_bad
        self._min_confidence = min_confidence
        self._store = store
        self._is_frequent = col("bad") >= min_bad
        self._is_rule = self._is_frequent & (col("bad") / col("urls") >= min_confidence)
        hashed_sets = token_sets.withColumn(
            "kind", unhex(sha2(array_join("tokens", " "), 256))
        )
        tokens = hashed_sets.select(
            "kind", "urls", "bad", explode("tokens").alias("token")
        )
        frequent_tokens = (
            tokens.groupBy("token").agg(*_count_aggregates()).filter(self._is_frequent)
        )
        self._frequent = store(
            frequent_tokens.select("token", col("urls").alias("token_urls"))
        )
        grouped_tokens = join_lookup(
            tokens, self._frequent, ["token"], "left_semi"
        ).groupBy("kind", "urls", "bad")
        baskets = grouped_tokens.agg(sort_array(collect_list("token")).alias("tokens"))
        self._baskets = store(baskets.groupBy("tokens").agg(*_count_aggregates()))

    def smallest_rules(self, max_basket_size: int) -> DataFrame:
        """Return the minimal rules, with their tokens (``wanted``), rarest token (``key``), ``urls`` and ``bad``.

        FP-growth handles baskets with up to ``max_basket_size`` frequent tokens. The limit does not affect results.
        """
        is_large = size("tokens") > max_basket_size
        rules = self._by_fp_growth(self._baskets.filter(~is_large))
        large_baskets = self._baskets.filter(is_large)
        if not large_baskets.isEmpty():
            fully_counted = rules.join(
                match_rules(large_baskets, self._indexed(rules)), "wanted", "left_anti"
            )
            rules = self._store(
                reduce(
                    DataFrame.union, self._grown_within(large_baskets), fully_counted
                )
            )
        return self._counted(self._smallest(rules)).filter(self._is_rule)

    def _by_fp_growth(self, baskets: DataFrame) -> DataFrame:
        """Run FP-growth on ``baskets`` alone and return the rule antecedents as ``wanted``."""
        transactions = self._store(_expand_transactions(baskets))
        n_transactions = transactions.count()
        if n_transactions < self._min_bad:
            return transactions.toDF("wanted").filter(lit(False))
        # Set minSupport just below the threshold so rounding cannot exclude a count that meets it.
        fp_growth = FPGrowth(
            minSupport=(self._min_bad - 0.5) / n_transactions,
            minConfidence=self._min_confidence,
        )
        rules = fp_growth.fit(transactions).associationRules.filter(
            col("consequent")[0] == _LABEL_ITEM
        )
        return self._store(rules.select(sort_array("antecedent").alias("wanted")))

    def _grown_within(self, baskets: DataFrame) -> Iterator[DataFrame]:
        """Yield rules contained in any of ``baskets``, including all minimal ones, one itemset size at a time.

        Each token in a minimal rule excludes a good URL that the other tokens would match, and the same holds for its
        subsets. An itemset is therefore extended only if it matches fewer good URLs than each of its subsets, and all
        of those were extended.
        """
        distinct_tokens = baskets.select(explode("tokens").alias("token")).distinct()
        candidates = distinct_tokens.select(
            array("token").alias("wanted"), lit(float("inf")).alias("good_before")
        )
        n_good = col("urls") - col("bad")
        while not (candidates := self._store(candidates)).isEmpty():
            frequent_itemsets = self._store(
                self._counted(candidates).filter(self._is_frequent)
            )
            yield frequent_itemsets.filter(self._is_rule).select("wanted")
            extendable = frequent_itemsets.filter(
                ~self._is_rule & (n_good < col("good_before"))
            )
            matches = match_rules(
                baskets.select("tokens"),
                extendable.select("wanted", "key", n_good.alias("good")),
            )
            extensions = matches.select(
                "wanted",
                "good",
                explode(array_except("tokens", "wanted")).alias("token"),
            )
            supersets = extensions.distinct().groupBy(
                sort_array(array_append("wanted", col("token"))).alias("wanted")
            )
            candidates = supersets.agg(
                count("*").alias("parts"), F.min("good").alias("good_before")
            )
            candidates = candidates.filter(col("parts") == size("wanted")).drop("parts")

    def _smallest(self, rules: DataFrame) -> DataFrame:
        """Return the minimal ``wanted`` itemsets, dropping any that are supersets of another."""
        itemsets = rules.toDF("tokens")
        # Nearly all non-minimal itemsets contain a rule with one token fewer, so an equi-join can prune them.
        subsets = itemsets.select(
            "tokens",
            explode(transform("tokens", lambda token: array_remove("tokens", token))),
        )
        supersets = join_lookup(
            subsets.toDF("tokens", "shorter"),
            itemsets.toDF("shorter"),
            ["shorter"],
            "left_semi",
        )
        itemsets = self._store(itemsets.join(supersets, "tokens", "left_anti"))
        index = itemsets.select(
            col("tokens").alias("wanted"), col("tokens")[0].alias("key")
        )
        redundant = match_rules(itemsets, index).filter(col("tokens") != col("wanted"))
        return self._store(
            itemsets.join(redundant, "tokens", "left_anti").toDF("wanted")
        )

    def _counted(self, itemsets: DataFrame) -> DataFrame:
        """Add each ``wanted`` itemset's join key and its ``urls`` and ``bad`` counts across all baskets."""
        return (
            match_rules(self._baskets, self._indexed(itemsets))
            .groupBy(*itemsets.columns, "key")
            .agg(*_count_aggregates())
        )

    def _indexed(self, itemsets: DataFrame) -> DataFrame:
        tokens = join_lookup(
            itemsets.withColumn("token", explode("wanted")),
            self._frequent,
            ["token"],
            "inner",
        )
        return self._store(
            tokens.groupBy(*itemsets.columns).agg(
                F.min(struct("token_urls", "token")).token.alias("key")
            )
        )


def match_rules(df: DataFrame, rules: DataFrame) -> DataFrame:
    """Join each row to the rules whose ``wanted`` tokens it contains. Rules are indexed only by their ``key`` token."""
    candidates = join_lookup(
        df.withColumn("key", explode("tokens")), rules, ["key"], "inner"
    )
    return candidates.filter(size(array_except("wanted", "tokens")) == 0)


def _expand_transactions(baskets: DataFrame) -> DataFrame:
    """Expand ``baskets`` into one ``items`` row per URL: its tokens, plus the label item if the URL is bad."""
    # One basket may cover a large share of all URLs, so batch and repartition it before exploding to avoid skew.
    batch_start = col("first")
    last_index = col("urls") - 1
    batches = baskets.withColumn(
        "first", explode(sequence(lit(0), last_index, lit(_BATCH_SIZE)))
    )
    url_index = explode(
        sequence(batch_start, least(batch_start + _BATCH_SIZE - 1, last_index))
    )
    exploded = batches.repartition(
        get_shuffle_partitions(baskets.sparkSession), "tokens", batch_start
    ).withColumn("number", url_index)
    items = when(
        col("number") < col("bad"), array_append("tokens", _LABEL_ITEM)
    ).otherwise(col("tokens"))
    return exploded.select(items.alias("items"))


def _count_aggregates() -> list[Column]:
    return [F.sum(name).alias(name) for name in ("urls", "bad")]
