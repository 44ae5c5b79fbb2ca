"""Quality filters applied as a short-circuit cascade, ordered by rejection rate per unit cost.

Only built-in Spark functions are used. The rules follow those published with the Gopher (Rae et al., 2021) and
C4 (Raffel et al., 2020) corpora, excluding the English-specific ones.
"""

import logging
from collections.abc import Callable, Sequence
from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from featurequery.llm.batches import temp_column_name, with_derived_columns

log = logging.getLogger(__name__)

_WHITE_SPACE = " \t\n\v\f\r"
_SYMBOL = "[#*$%&|<>]"
_WORD_WITHOUT_LETTER = r"\s[^\p{L}\s]++(?!\S)"


class Rule(NamedTuple):
    """A named quality rule. The ``rejects`` predicate takes the text (never null) and its word count."""

    name: str
    rejects: Callable[[Column, Column], Column]


class RuleEstimate(NamedTuple):
    """A rule's mean cost per document and its rejection rate among documents that pass all earlier rules."""

    rule: Rule
    nanoseconds: float
    selectivity: float


def count(text: Column, pattern: str) -> Column:
    return F.regexp_count(text, F.lit(pattern)).cast("long")


def words(text: Column) -> Column:
    return F.array_remove(F.split(_normalize_whitespace(text), " "), "")


def word_chars(text: Column) -> Column:
    """Count the non-whitespace code points."""
    return F.length(F.replace(_normalize_whitespace(text), F.lit(" "))).cast("long")


def lines(text: Column) -> Column:
    """Return the non-blank lines."""
    return F.filter(
        F.split(text, "\n"), lambda line: F.btrim(line, F.lit(_WHITE_SPACE)) != ""
    )


def duplicate_lines(text: Column) -> Column:
    """Count the :func:`lines` that duplicate an earlier line."""
    return _evaluate_once(
        lines(text), lambda found: F.size(found) - F.size(F.array_distinct(found))
    ).cast("long")


def repeated_words(text: Column) -> Column:
    """Count the words covered by a repeated word trigram, including its first occurrence.

    Sorting within the row makes equal trigrams adjacent without a shuffle. Trigrams are first sorted as longs, with
    the hash in the high bits and the position in the low bits. Only the few with matching hashes are compared as text.
    """
    return _evaluate_once(
        words(text),
        lambda found: _evaluate_once(
            _sort_trigrams_by_hash(found), partial(_count_repeated_trigram_words, found)
        ),
    )


def _sort_trigrams_by_hash(found: Column) -> Column:
    starts = F.when(
        F.size(found) > 3, F.sequence(F.lit(0), F.size(found) - 3)
    ).otherwise(F.array())
    hashed = F.transform(
        starts,
        lambda pos: F.shiftleft(
            F.hash(*_get_trigram(found, pos)).cast("long"), 32
        ).bitwiseOR(pos),
    )
    return F.sort_array(hashed)


def _count_repeated_trigram_words(found: Column, windows: Column) -> Column:
    def decode_trigram(encoded: Column) -> Column:
        pos = encoded.bitwiseAND(0x7FFFFFFF).cast("int")
        return F.struct(
            F.concat_ws(" ", *_get_trigram(found, pos)).alias("words"), pos.alias("at")
        )

    candidates = F.sort_array(
        F.transform(
            _find_duplicates_by_key(windows, lambda encoded: F.shiftright(encoded, 32)),
            decode_trigram,
        )
    )
    repeated_starts = _evaluate_once(
        candidates,
        lambda trigrams: _find_duplicates_by_key(
            trigrams, lambda trigram: trigram["words"]
        ),
    )["at"]
    return F.size(
        F.array_distinct(
            F.flatten(
                F.transform(repeated_starts, lambda pos: F.sequence(pos, pos + 2))
            )
        )
    ).cast("long")


def _get_trigram(found: Column, pos: Column) -> list[Column]:
    return [found[pos], found[pos + 1], found[pos + 2]]


def _find_duplicates_by_key(
    sorted_items: Column, key: Callable[[Column], Column]
) -> Column:
    """Return the items whose key occurs more than once. The array must already be sorted by that key."""

    def is_duplicate(item: Column, index: Column) -> Column:
        return (key(item) == key(F.get(sorted_items, index - 1))) | (
            key(item) == key(F.get(sorted_items, index + 1))
        )

    return F.filter(sorted_items, is_duplicate)


def _matching_line_fraction(
    text: Column, predicate: Callable[[Column], Column]
) -> Column:
    return _evaluate_once(
        lines(text),
        lambda found: F.try_divide(F.size(F.filter(found, predicate)), F.size(found)),
    )


def _is_bullet(line: Column) -> Column:
    return F.substring(F.btrim(line, F.lit(_WHITE_SPACE)), 1, 2).isin(
        "- ", "* ", "• ", "‣ ", "◦ ", "▪ "
    )


def _ends_with_ellipsis(line: Column) -> Column:
    trimmed = F.btrim(line, F.lit(_WHITE_SPACE))
    return trimmed.endswith("...") | trimmed.endswith("…")


def _normalize_whitespace(text: Column) -> Column:
    """Replace each whitespace character with a space. Literal replace and split is several times faster than a regex."""
    return reduce(
        lambda acc, char: F.replace(acc, F.lit(char), F.lit(" ")),
        _WHITE_SPACE[1:],
        text,
    )


def _evaluate_once(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once, however often ``body`` uses it, and only if the cascade reaches this expression."""
    return F.transform(F.array(value), body)[0]


_METRICS = {
    "n_words": lambda text: F.size(words(text)).cast("long"),
    "word_chars": word_chars,
    "n_symbols": lambda text: count(text, _SYMBOL),
    "n_dup_lines": duplicate_lines,
    "n_repeat_words": repeated_words,
}

MIN_WORDS = 50


def _build_default_rules(
    get_metric: Callable[[str, Column], Column],
) -> tuple[Rule, ...]:
    """Build the default rules, using ``get_metric(name, text)`` to resolve the metrics they need."""

    def has_abnormal_word_length(text: Column, n_words: Column) -> Column:
        return _evaluate_once(
            get_metric("word_chars", text),
            lambda n_chars: (n_chars < 2 * n_words) | (n_chars > 12 * n_words),
        )

    def has_many_non_alpha_words(text: Column, n_words: Column) -> Column:
        return count(F.concat(F.lit(" "), text), _WORD_WITHOUT_LETTER) > 0.2 * n_words

    return (
        Rule("too_few_words", lambda text, n_words: n_words < MIN_WORDS),
        Rule(
            "repeated_windows",
            lambda text, n_words: 2 * get_metric("n_repeat_words", text) > n_words,
        ),
        Rule("odd_word_length", has_abnormal_word_length),
        Rule(
            "many_symbols",
            lambda text, n_words: get_metric("n_symbols", text) > 0.1 * n_words,
        ),
        Rule("words_without_letters", has_many_non_alpha_words),
        Rule(
            "shouting", lambda text, n_words: count(text, r"\p{Lu}{2,}") > 0.5 * n_words
        ),
        Rule(
            "duplicate_lines",
            lambda text, n_words: get_metric("n_dup_lines", text)
            > 0.5 * F.size(lines(text)),
        ),
        Rule(
            "bullet_lines",
            lambda text, n_words: _matching_line_fraction(text, _is_bullet) > 0.9,
        ),
        Rule(
            "ellipsis_lines",
            lambda text, n_words: _matching_line_fraction(text, _ends_with_ellipsis)
            > 0.3,
        ),
        Rule("placeholder_text", lambda text, n_words: text.rlike("(?i)lorem ipsum")),
    )


RULES = _build_default_rules(lambda name, text: _METRICS[name](text))


def add_quality_metrics(docs: DataFrame) -> DataFrame:
    """Add ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` and ``n_repeat_words``; all 0 for a null text."""
    # Spark interprets expressions inside lambdas. Separate columns let the split and sort run as compiled code.
    words_col = temp_column_name()
    trigrams_col = temp_column_name()
    tokenized = docs.withColumn(words_col, words(_text())).withColumn(
        trigrams_col, _sort_trigrams_by_hash(F.col(words_col))
    )
    metrics = {name: metric_fn(_text()) for name, metric_fn in _METRICS.items()}
    metrics |= {
        "n_words": F.size(words_col).cast("long"),
        "n_repeat_words": _count_repeated_trigram_words(
            F.col(words_col), F.col(trigrams_col)
        ),
    }
    metrics_struct = F.struct(*(value.alias(name) for name, value in metrics.items()))
    return with_derived_columns(
        tokenized,
        metrics_struct,
        lambda struct: {name: struct[name] for name in metrics},
    ).drop(words_col, trigrams_col)


def order_rules(
    docs: DataFrame, rules: Sequence[Rule] = RULES, sample_rows: int = 2000
) -> list[RuleEstimate]:
    """Order the rules by documents rejected per unit of time, highest first.

    A single job times every rule on a random sample of about ``sample_rows`` documents. Each rule is scored only on
    documents that pass all earlier rules, so overlapping rules do not all rank highly. Rules with no additional
    rejections come last, ordered by cost. If the sample is empty, the input order is preserved.
    """
    return _profile_rules(
        _sample_texts(docs, sample_rows), rules, _METRICS["n_words"](_text())
    )


def judge(
    docs: DataFrame, rules: Sequence[Rule] = RULES, sample_rows: int = 2000
) -> DataFrame:
    """Add ``kept`` and ``failed_rule``, the first rule to reject the ``text`` in :func:`order_rules` order.

    Later rules are skipped once a document is rejected. Sampling affects only the order, so ``kept`` is
    deterministic, while ``failed_rule`` may name any failing rule. A null text is treated as empty, and a rule that
    returns null does not reject. The documents are not shuffled.
    """
    return _apply_rule_cascade(
        docs, order_rules(docs, rules, sample_rows), _METRICS["n_words"](_text())
    )


def measure_and_judge(docs: DataFrame, sample_rows: int = 2000) -> DataFrame:
    """Add the columns from :func:`add_quality_metrics` and from :func:`judge` with the default rules.

    Rules that need a metric reuse its column, so they are very cheap and move to the front of the cascade.
    """
    rules = _build_default_rules(lambda name, text: F.col(name))
    n_words = F.col("n_words")
    return _apply_rule_cascade(
        add_quality_metrics(docs),
        _profile_rules(
            add_quality_metrics(_sample_texts(docs, sample_rows)), rules, n_words
        ),
        n_words,
    )


def _sample_texts(docs: DataFrame, n_rows: int) -> DataFrame:
    return docs.select("text").sample(min(1.0, n_rows / max(docs.count(), 1)), seed=0)


def _profile_rules(
    sample: DataFrame, rules: Sequence[Rule], n_words: Column
) -> list[RuleEstimate]:
    nano_time = F.reflect(F.lit("java.lang.System"), F.lit("nanoTime")).cast("long")

    def time_rules(word_count: Column) -> Column:
        timings = (
            (
                nano_time,
                F.coalesce(rule.rejects(_text(), word_count), F.lit(False)),
                nano_time,
            )
            for rule in rules
        )
        return F.array(
            *(
                F.struct(
                    start.alias("start"), rejects.alias("rejects"), end.alias("end")
                )
                for start, rejects, end in timings
            )
        )

    trials = sample.select(
        F.explode(F.array(_evaluate_once(n_words, time_rules))).alias("trials")
    )
    total_costs = F.array(
        *(
            F.sum(F.expr(f"trials[{i}].end - trials[{i}].start"))
            for i in range(len(rules))
        )
    )
    outcomes = (
        trials.groupBy("trials.rejects")
        .agg(F.count("*").alias("n"), total_costs.alias("costs"))
        .collect()
    )

    n_sampled = sum(outcome.n for outcome in outcomes) or 1
    mean_costs = {
        i: max(sum(outcome.costs[i] for outcome in outcomes) / n_sampled, 1)
        for i in range(len(rules))
    }
    estimates = []
    while mean_costs:
        n_remaining = sum(outcome.n for outcome in outcomes) or 1
        rejection_rates = {
            i: sum(outcome.n for outcome in outcomes if outcome.rejects[i])
            / n_remaining
            for i in mean_costs
        }
        best = max(
            mean_costs,
            key=lambda i: (rejection_rates[i] / mean_costs[i], -mean_costs[i]),
        )
        estimates.append(
            RuleEstimate(rules[best], mean_costs.pop(best), rejection_rates[best])
        )
        outcomes = [outcome for outcome in outcomes if not outcome.rejects[best]]
    return estimates


def _apply_rule_cascade(
    docs: DataFrame, estimates: Sequence[RuleEstimate], n_words: Column
) -> DataFrame:
    for rule, nanoseconds, selectivity in estimates:
        log.info(
            "%s rejects %.1f%% at %.0f ns a document",
            rule.name,
            100 * selectivity,
            nanoseconds,
        )

    def find_first_failed_rule(word_count: Column) -> Column:
        return F.coalesce(
            *(
                F.when(rule.rejects(_text(), word_count), rule.name)
                for rule, *_ in estimates
            )
        )

    return with_derived_columns(
        docs,
        _evaluate_once(n_words, find_first_failed_rule),
        lambda name: {"failed_rule": name, "kept": name.isNull()},
    )


def _text() -> Column:
    return F.coalesce("text", F.lit(""))
