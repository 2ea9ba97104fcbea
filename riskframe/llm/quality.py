"""Reject low-quality documents with a rule cascade that short-circuits on the first failed rule.

Rule order affects the cost but not which documents are kept. Each rule is therefore profiled on a
sample, and those with the most rejections per unit of time run first. The cascade is a single ``CASE``
expression, so Spark evaluates later branches only for rows that passed the earlier ones.
Everything here runs in the JVM.
"""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskframe.llm.columns import (
    WHITE_SPACE,
    evaluate_once,
    text_or_empty,
    with_struct_fields,
    split_words,
)
from riskframe.llm.sampling import sample_texts

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
PHRASE_WORDS = 3
SAMPLE_ROWS = 500


class QualityRule(NamedTuple):
    """A named quality check. ``is_broken`` takes a non-null text and its word array; a null result counts as a pass."""

    name: str
    is_broken: Callable[[Column, Column], Column]


class RuleEstimate(NamedTuple):
    """A rule's mean cost per sampled document and its rejection rate among documents that passed earlier rules."""

    rule: QualityRule
    nanoseconds: float
    rejection_rate: float


def word_chars(tokens: Column) -> Column:
    """Count the code points across all words."""
    return F.length(F.array_join(tokens, "")).cast("long")


def count_symbols(text: Column) -> Column:
    """Count the characters that are typical of markup, tables and spam."""
    return _count_matches(text, "[#*$%&|<>]")


def count_duplicate_lines(text: Column) -> Column:
    """Count the non-blank lines that duplicate an earlier line."""
    return evaluate_once(_non_blank_lines(text), _count_duplicates)


def count_repeated_words(tokens: Column) -> Column:
    """Count the words covered by a trigram that occurs more than once, including its first occurrence.

    Sorting makes duplicate trigrams adjacent. Integers sort much faster than strings, so trigrams are
    sorted by hash first, and only the few candidates that share a hash are then sorted by text.
    """

    def get_ngram(pos: Column) -> list[Column]:
        return [
            F.get(tokens, pos + offset if offset else pos)
            for offset in range(PHRASE_WORDS)
        ]

    def resolve_ngram(key: Column) -> Column:
        pos = key.bitwiseAND(0xFFFFFFFF).cast("int")
        return F.struct(
            F.concat_ws(" ", *get_ngram(pos)).alias("text"), pos.alias("at")
        )

    start_tokens = F.slice(
        tokens, 1, F.greatest(F.size(tokens) - (PHRASE_WORDS - 1), F.lit(0))
    )
    keys = F.transform(
        start_tokens,
        lambda _, pos: F.shiftleft(F.xxhash64(*get_ngram(pos)), 32).bitwiseOR(pos),
    )
    candidates = _collect_from_sorted_pairs(
        keys, lambda a, b: F.when(F.shiftright(a.bitwiseXOR(b), 32) == 0, F.array(a, b))
    )
    starts = _collect_from_sorted_pairs(
        F.transform(candidates, resolve_ngram),
        lambda a, b: F.when(a.text == b.text, F.array(a.at, b.at)),
    )
    covered_positions = F.flatten(
        F.transform(starts, lambda pos: F.sequence(pos, pos + PHRASE_WORDS - 1))
    )
    return F.size(F.array_distinct(covered_positions)).cast("long")


def is_too_short(n_words: Column) -> Column:
    """Return whether a text has too few words to be useful for training."""
    return n_words < MIN_WORDS


def is_repetitive(n_repeat_words: Column, n_words: Column) -> Column:
    """Return whether repeated trigrams cover more than ``MAX_REPEAT_PERCENT`` percent of a text's words."""
    return 100 * n_repeat_words > MAX_REPEAT_PERCENT * n_words.cast("long")


def _collect_from_sorted_pairs(
    values: Column, pair_func: Callable[[Column, Column], Column]
) -> Column:
    """Apply ``pair_func`` to adjacent values in sorted order and return the distinct elements of the resulting arrays."""
    pair_results = evaluate_once(
        F.sort_array(values),
        lambda ordered: F.zip_with(
            ordered, F.slice(ordered, 2, F.size(ordered)), pair_func
        ),
    )
    return F.array_distinct(
        F.flatten(F.filter(pair_results, lambda result: result.isNotNull()))
    )


def _count_matches(text: Column, character_class: str) -> Column:
    return F.regexp_count(text, F.lit(character_class)).cast("long")


def _non_blank_lines(text: Column) -> Column:
    return F.filter(F.split(text, "\n"), lambda line: line.rlike(f"[^{WHITE_SPACE}]"))


def _count_duplicates(values: Column) -> Column:
    return (F.size(values) - F.size(F.array_distinct(values))).cast("long")


def _has_excess_duplicate_lines(text: Column, _: Column) -> Column:
    return evaluate_once(
        _non_blank_lines(text),
        lambda lines: _count_duplicates(lines)
        > F.greatest(0.3 * F.size(lines), F.lit(2)),
    )


BASE_RULES = (
    QualityRule("too_short", lambda _, tokens: is_too_short(F.size(tokens))),
    QualityRule(
        "repeated_phrases",
        lambda _, tokens: is_repetitive(count_repeated_words(tokens), F.size(tokens)),
    ),
)
# The thresholds are loose enough for prose in any language with space-delimited words.
CONTENT_RULES = (
    QualityRule(
        "odd_word_length",
        lambda _, tokens: ~F.try_divide(word_chars(tokens), F.size(tokens)).between(
            2, 15
        ),
    ),
    QualityRule("repeated_lines", _has_excess_duplicate_lines),
    QualityRule(
        "few_letters",
        lambda text, _: _count_matches(text, r"[^a-z \p{L}\p{M}\s]")
        > 0.4 * F.length(text),
    ),
    QualityRule(
        "many_symbols", lambda text, tokens: count_symbols(text) > 0.1 * F.size(tokens)
    ),
    QualityRule(
        "shouting",
        lambda text, _: _count_matches(text, r"[\p{Lu}!]") > 0.3 * F.length(text),
    ),
    QualityRule(
        "placeholder",
        lambda text, _: text.contains("Lorem ipsum") | text.contains("lorem ipsum"),
    ),
)
DEFAULT_RULES = BASE_RULES + CONTENT_RULES


def add_text_statistics(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` and ``n_repeat_words``, computed on the full text.

    All are 0 for a null or empty text. Existing columns with these names are overwritten; others are preserved.
    """

    def compute_statistics(tokens: Column) -> Column:
        return F.struct(
            F.size(tokens).cast("long").alias("n_words"),
            word_chars(tokens).alias("word_chars"),
            count_symbols(text_or_empty(text)).alias("n_symbols"),
            count_duplicate_lines(text_or_empty(text)).alias("n_dup_lines"),
            count_repeated_words(tokens).alias("n_repeat_words"),
        )

    return with_struct_fields(
        docs, evaluate_once(split_words(text), compute_statistics)
    )


def apply_quality_rules(
    docs: DataFrame,
    text: str = "text",
    rules: Sequence[QualityRule] = DEFAULT_RULES,
    sample_rows: int = SAMPLE_ROWS,
) -> DataFrame:
    """Add ``kept`` (true if the text passes every rule) and ``rejected_by`` (the first failed rule, or null).

    The rules are ordered by profiling at most ``sample_rows`` texts, then applied to every full text
    without a shuffle. Timings vary, so ``rejected_by`` may differ between runs for a text that fails
    several rules; ``kept`` is deterministic. A null text is treated as empty, which the default rules
    reject as too short. Duplicate rows get the same result. Existing columns with the two output names
    are overwritten; others are preserved. Empty input produces empty output.
    """
    return run_cascade(
        docs,
        [estimate.rule for estimate in plan_cascade(docs, text, rules, sample_rows)],
        text,
    )


def run_cascade(
    docs: DataFrame, rules: Sequence[QualityRule], text: str = "text"
) -> DataFrame:
    """Add ``kept`` and ``rejected_by`` by evaluating the rules in the given order."""

    def find_first_failed_rule(tokens: Column) -> Column:
        cascade = F.when(F.lit(False), F.lit(None).cast("string"))
        for rule in rules:
            cascade = cascade.when(
                rule.is_broken(text_or_empty(text), tokens), rule.name
            )
        return cascade

    evaluated = with_struct_fields(
        docs,
        F.struct(
            evaluate_once(split_words(text), find_first_failed_rule).alias(
                "rejected_by"
            )
        ),
    )
    return evaluated.withColumn("kept", F.col("rejected_by").isNull())


def plan_cascade(
    docs: DataFrame,
    text: str = "text",
    rules: Sequence[QualityRule] = DEFAULT_RULES,
    sample_rows: int = SAMPLE_ROWS,
) -> list[RuleEstimate]:
    """Order the rules to minimise evaluation cost, as profiled on at most ``sample_rows`` distinct texts.

    Each step greedily picks the rule with the most rejections per nanosecond among the texts not yet
    rejected, so a rule made redundant by an earlier one runs later. Ties go to the cheaper rule, and an
    empty sample preserves the given order.
    """
    if not rules:
        return []
    sample = sample_texts(docs.select(text_or_empty(text).alias("text")), sample_rows)
    profiles = evaluate_once(
        split_words("text"),
        lambda tokens: F.array(
            *(_profile_rule(rule, F.col("text"), tokens) for rule in rules)
        ),
    )
    # This collects one row per combination of failed rules, so the result is bounded by the sample size.
    outcomes = (
        with_struct_fields(sample, F.struct(profiles.alias("trials")))
        .groupBy(F.col("trials.is_broken").alias("broken"))
        .agg(
            F.count("*").alias("n"),
            F.array(
                *(
                    F.sum(F.col("trials")[index].nanoseconds)
                    for index in range(len(rules))
                )
            ).alias("nanoseconds"),
        )
        .collect()
    )
    n_sampled = max(sum(outcome.n for outcome in outcomes), 1)
    costs = {
        index: max(
            sum(outcome.nanoseconds[index] for outcome in outcomes) / n_sampled, 1.0
        )
        for index in range(len(rules))
    }
    plan = []
    while costs:
        n_remaining = max(sum(outcome.n for outcome in outcomes), 1)
        rejection_rates = {
            index: sum(outcome.n for outcome in outcomes if outcome.broken[index])
            / n_remaining
            for index in costs
        }
        *_, best_index = min(
            (-rejection_rates[index] / cost, cost, index)
            for index, cost in costs.items()
        )
        plan.append(
            RuleEstimate(
                rules[best_index], costs.pop(best_index), rejection_rates[best_index]
            )
        )
        outcomes = [outcome for outcome in outcomes if not outcome.broken[best_index]]
    return plan


def _profile_rule(rule: QualityRule, text: Column, tokens: Column) -> Column:
    """Return the rule's result and elapsed time, measured on the executor to exclude scheduling overhead."""

    def now() -> Column:
        return F.java_method(F.lit("java.lang.System"), F.lit("nanoTime")).cast("long")

    is_broken = F.coalesce(rule.is_broken(text, tokens), F.lit(False))
    return evaluate_once(
        now(),
        lambda start: F.struct(
            is_broken.alias("is_broken"), (now() - start).alias("nanoseconds")
        ),
    )
