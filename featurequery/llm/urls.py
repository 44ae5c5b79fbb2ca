"""Filter URLs using host and path lists, and association rules mined from labelled URLs with FP-growth."""

import math
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from featurequery.llm.batches import join_lookup_column
from featurequery.plans.columns import union_all
from featurequery.plans.joins import lookup_join
from featurequery.plans.staging import Staged, stage, stage_table

ALLOW, BLOCK = "allow", "block"

_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"
_UPPER_CASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_RULES_DDL = "tokens ARRAY<STRING>, support BIGINT, confidence DOUBLE"


@dataclass(frozen=True)
class RuleMiningConfig:
    """Support and confidence thresholds for association rule mining.

    A rule's tokens must co-occur in at least a ``support_share`` fraction and a ``least_support`` count of blocked
    URLs, and at least a ``confidence`` fraction of matching labelled URLs must be blocked. FP-growth enumerates every
    subset of a frequent basket, so URLs with more than ``basket_tokens`` frequent tokens are mined separately, one
    rule length at a time. That setting affects only the execution plan, not the rules, which can be of any length.
    """

    support_share: float = 0.005
    least_support: int = 3
    confidence: float = 0.95
    basket_tokens: int = 10


def host(url: Column) -> Column:
    """Extract the ASCII-lowercased host, from the first ``://`` up to ``/``, ``?`` or ``#``; empty if absent."""
    return F.translate(_extract_url_part(url, 1), _UPPER_CASE, _UPPER_CASE.lower())


def path(url: Column) -> Column:
    """Extract the path, from the end of the host up to ``?`` or ``#``; empty if absent."""
    return _extract_url_part(url, 2)


def tokens(url: Column) -> Column:
    """Extract distinct lowercase alphabetic tokens, each prefixed with its URL component: host, path or query."""
    parts = {
        "host": host(url),
        "path": path(url),
        "query": F.regexp_extract(url, r"^[^?#]*\?([^#]*)", 1),
    }

    def tokenize_part(name: str) -> Column:
        part_tokens = F.regexp_extract_all(
            F.lower(F.coalesce(parts[name], F.lit(""))), F.lit(r"\p{L}+"), 0
        )
        return F.transform(
            part_tokens, lambda token: F.concat(F.lit(f"{name}:"), token)
        )

    return F.array_distinct(F.concat(*map(tokenize_part, parts)))


def build_host_list(spark: SparkSession, verdicts: Mapping[str, str]) -> DataFrame:
    """Build a ``(rule, verdict)`` DataFrame for :func:`apply_host_list`."""
    return spark.createDataFrame(list(verdicts.items()), "rule STRING, verdict STRING")


def apply_host_list(pages: DataFrame, host_list: DataFrame) -> DataFrame:
    """Add the ``host`` and ``path`` of each ``url``, and the matching ``rule`` and ``verdict`` (null if unmatched).

    A rule such as ``example.net/en/`` matches its host and all subdomains by path prefix. The longest rule takes
    precedence, and ties favour block rules. A null URL, or one without ``://``, has an empty host and path and
    matches no rule. The list can be of any size, since each domain suffix of a host is used as a join key.
    """
    rule_host = "substring_index(rule, '/', 1)"
    rule_path = "regexp_extract(rule, '(?s)/.*', 0)"
    parsed = host_list.selectExpr(
        f"{rule_host} AS ending", f"{rule_path} AS prefix", "rule", "verdict"
    ).dropna()
    index = stage(
        parsed.filter("ending != ''"),
        labels="coalesce(max(size(split(ending, '[.]'))), 1)",
    )

    parsed_pages = pages.withColumns(
        {"host": host(F.col("url")), "path": path(F.col("url"))}
    )
    suffixes = f"array_distinct(transform(sequence(1, {index.metrics['labels']}), n -> substring_index(host, '.', -n)))"
    probes = parsed_pages.selectExpr("host", "path", f"explode({suffixes}) AS ending")
    matches = lookup_join(probes, index, ["ending"]).filter("startswith(path, prefix)")
    best_rule = F.expr(
        f"max_by(struct(rule, verdict), struct(length(rule), verdict = '{BLOCK}', rule)) AS winner"
    )
    best_matches = stage(matches.groupBy("host", "path").agg(best_rule))
    joined, rule_col = join_lookup_column(
        parsed_pages,
        best_matches,
        {"host": F.col("host"), "path": F.col("path")},
        "winner",
    )
    return joined.withColumns(
        {field: F.col(rule_col)[field] for field in ("rule", "verdict")}
    ).drop(rule_col)


def mine_rules(
    labelled_urls: DataFrame, config: RuleMiningConfig = RuleMiningConfig()
) -> DataFrame:
    """Return ``(tokens, support, confidence)`` for the combinations of ``url`` tokens that predict ``blocked``.

    Rows are deduplicated by URL and label, and dropped if either is null. A rule that is a superset of a shorter
    rule is pruned. The result is empty if there are no blocked URLs.
    """
    examples = (
        labelled_urls.select("url", F.col("blocked").cast("boolean"))
        .dropna()
        .distinct()
    )
    staged = stage_table(
        examples.withColumn("held", tokens(F.col("url"))), blocked="count_if(blocked)"
    )
    n_blocked = staged.metrics["blocked"]
    min_support = math.ceil(
        max(config.support_share * n_blocked, config.least_support, 1)
    )
    if n_blocked < min_support:
        return labelled_urls.sparkSession.createDataFrame([], _RULES_DDL)

    metrics = (
        F.count_if("blocked").alias("support"),
        F.avg(F.col("blocked").cast("int")).alias("confidence"),
    )

    def filter_by_support(candidates: DataFrame) -> DataFrame:
        matches = _match_rules(
            staged.rows.select("blocked", "held"), candidates
        ).groupBy("tokens")
        return matches.agg(*metrics, F.expr("count_if(NOT blocked) AS allowed")).filter(
            F.col("support") >= min_support
        )

    url_tokens = staged.rows.select("url", "blocked", F.explode("held").alias("token"))
    frequent_tokens = stage(
        url_tokens.groupBy("token")
        .agg(*metrics)
        .filter(F.col("support") >= min_support)
    )
    by_url = lookup_join(
        url_tokens.filter("blocked"), frequent_tokens, ["token"]
    ).groupBy("url")
    itemsets = list(
        _mine_frequent_itemsets(
            by_url.agg(F.collect_list("token").alias("held")),
            min_support,
            config,
            filter_by_support,
        )
    )
    if not itemsets:
        return labelled_urls.sparkSession.createDataFrame([], _RULES_DDL)

    scored = filter_by_support(stage(union_all(itemsets).distinct()).rows)
    rules = stage(
        scored.filter(F.col("confidence") >= config.confidence).drop("allowed")
    ).rows
    supersets = _match_rules(rules.selectExpr("tokens AS held"), rules).filter(
        "size(held) > size(tokens)"
    )
    return rules.join(supersets.selectExpr("held AS tokens"), "tokens", "left_anti")


def apply_rules(pages: DataFrame, rules: DataFrame) -> DataFrame:
    """Add the best matching rule's tokens as ``mined_rule``, and its ``confidence`` (both null if unmatched).

    A rule matches if ``url`` contains all its tokens. Matches are ranked by highest confidence, then highest
    support, then token order. A null URL matches no rule.
    """
    urls = (
        pages.select("url").dropna().distinct().withColumn("held", tokens(F.col("url")))
    )
    best_rule = F.expr(
        "min_by(struct(tokens, confidence), struct(-confidence, -support, tokens)) AS best"
    )
    best_matches = stage(_match_rules(urls, rules).groupBy("url").agg(best_rule))
    joined, rule_col = join_lookup_column(
        pages, best_matches, {"url": F.col("url")}, "best"
    )
    return joined.withColumns(
        {
            "mined_rule": F.col(rule_col)["tokens"],
            "confidence": F.col(rule_col)["confidence"],
        }
    ).drop(rule_col)


def _mine_frequent_itemsets(
    baskets: DataFrame,
    min_support: int,
    config: RuleMiningConfig,
    filter_by_support: Callable[[DataFrame], DataFrame],
) -> Iterator[DataFrame]:
    """Yield the sorted ``tokens`` of every itemset that meets ``min_support`` and could be a minimal rule.

    The support threshold is split between the short and long baskets. A frequent itemset must meet the local
    threshold in at least one group, so none is missed. A later count over all baskets removes the false positives.
    """
    is_long = f"size(held) > {config.basket_tokens:d}"
    staged = stage(baskets, n_long=f"count_if({is_long})")
    n_long = staged.metrics["n_long"]
    n_short = staged.count - n_long
    long_support = min(n_long, min_support // 2)
    if n_short >= min_support - long_support:
        fp_growth = FPGrowth(
            itemsCol="held", minSupport=(min_support - long_support - 0.5) / n_short
        )
        itemsets = fp_growth.fit(staged.rows.filter(f"NOT {is_long}")).freqItemsets
        yield itemsets.select(F.sort_array("items").alias("tokens"))
    if n_long > long_support:
        yield from _mine_itemsets_apriori(
            staged.rows.filter(is_long),
            long_support + 1,
            config.confidence,
            filter_by_support,
        )


def _mine_itemsets_apriori(
    baskets: DataFrame,
    min_support: int,
    min_confidence: float,
    filter_by_support: Callable[[DataFrame], DataFrame],
) -> Iterator[DataFrame]:
    """Yield frequent itemsets level by level using Apriori (Agrawal and Srikant, 1994).

    Itemsets below ``min_confidence`` are extended one token at a time until none could be part of a minimal rule.
    """
    prefixes = baskets.withColumn("tokens", F.array().cast("ARRAY<STRING>"))
    frontier = None
    while True:
        extensions = prefixes.select("tokens", F.explode("held").alias("token")).filter(
            "forall(tokens, own -> own < token)"
        )
        counts = extensions.groupBy(
            F.concat("tokens", F.array("token")).alias("tokens")
        ).count()
        level = stage(counts.filter(F.col("count") >= min_support).select("tokens"))
        if not level.count:
            return
        yield level.rows
        low_confidence = (
            filter_by_support(level.rows)
            .filter(F.col("confidence") < min_confidence)
            .select("tokens", "allowed")
        )
        frontier = stage(
            low_confidence
            if frontier is None
            else _prune_redundant_itemsets(low_confidence, frontier)
        )
        if not frontier.count:
            return
        prefixes = _match_rules(baskets, frontier.rows.select("tokens"))


def _prune_redundant_itemsets(itemsets: DataFrame, prev_level: Staged) -> DataFrame:
    """Keep ``(tokens, allowed)`` rows whose immediate subsets are all in ``prev_level`` and match more allowed URLs.

    A token that excludes no allowed URL from an itemset excludes none from its supersets. Any rule containing that
    itemset would still be a rule without the token, so tokens that always co-occur need not be combined.
    """
    subsets_expr = (
        "explode(transform(tokens, token -> array_remove(tokens, token))) AS tokens"
    )
    subsets = itemsets.selectExpr("struct(tokens, allowed) AS whole", subsets_expr)
    counts = (
        lookup_join(subsets, prev_level, ["tokens"])
        .filter("whole.allowed < allowed")
        .groupBy("whole")
        .count()
    )
    return counts.filter(F.col("count") == F.size("whole.tokens")).select("whole.*")


def _match_rules(df: DataFrame, rules: DataFrame) -> DataFrame:
    """Join each row to every rule whose ``tokens`` are a subset of the row's ``held`` array.

    The inverted index keys each rule only by its rarest token across all rules. Each match is therefore produced
    once, and very common URL tokens, such as ``www``, generate few candidates.
    """
    postings = rules.withColumn("token", F.explode("tokens"))
    token_counts = stage(postings.groupBy("token").agg(F.count("*").alias("n")))
    by_rule = lookup_join(postings, token_counts, ["token"]).groupBy(*rules.columns)
    index = stage(by_rule.agg(F.expr("min_by(token, struct(n, token)) AS token")))
    candidates = lookup_join(
        df.withColumn("token", F.explode("held")), index, ["token"]
    )
    return candidates.filter("size(array_except(tokens, held)) = 0").drop("token")


def _extract_url_part(url: Column, group: int) -> Column:
    return F.regexp_extract(F.coalesce(url, F.lit("")), _HOST_AND_PATH, group)
