"""Rule-based quality filtering of documents and of hosts that publish mostly low-quality content.

Failures are counted per host, and each host's failure rate is shrunk towards the overall mean using a beta
prior fitted to all hosts. A host with only two bad pages is therefore not rejected, but one with thousands is.
Only DataFrame functions are used. Metrics are computed map-side, so counts are shuffled rather than text.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lanewise.llm.arrays import index_range, let, total
from lanewise.llm.corpus import (
    document_key,
    text_or_empty,
    join_results,
    exclude_documents,
    split_words,
)
from lanewise.operators.lookup import Lookup
from lanewise.session import checkpoint, checkpoint_with_metrics

METRICS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_shouted_words",
)

# Minimum and maximum prior strength, as a pseudo-count of documents.
_PRIOR_STRENGTHS = (2.0, 1e6)


@dataclass(frozen=True)
class Rules:
    """Quality thresholds. A document fails if it has fewer than ``min_words`` words or exceeds a ``max_`` limit.

    Repeated words are those in an n-gram of ``window_words`` words that occurs at least twice in the text.
    Shouted words are all uppercase and end in an exclamation mark. A host is rejected if its failure
    rate exceeds ``max_host_failure_rate`` by ``host_deviations`` posterior standard deviations.
    """

    min_words: int = 20
    window_words: int = 8
    max_repeated_word_percent: int = 30
    max_symbols_per_100_words: int = 25
    max_duplicate_line_percent: int = 60
    max_shouted_word_percent: int = 25
    max_host_failure_rate: float = 0.5
    host_deviations: float = 3.0


DEFAULT_RULES = Rules()


def apply_quality_rules(
    docs: DataFrame, host: Column | str = "source", rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Add the ``METRICS`` columns and the quality check results to each document.

    ``failed_rules`` lists the violated rules; ``base_failed`` is true if they include ``too_short`` or
    ``repetitive``. ``host_failure_rate`` is the host's smoothed failure rate, and ``kept`` is true if no rule
    is violated and ``host_rejected`` is false. For web pages, pass ``extract_domain(url)`` as ``host``.

    Null and empty texts get 0 for every metric and fail as too short. A document without a host is evaluated
    on its own and has a null failure rate. A value exactly at a threshold passes. Every row counts towards its
    host, including duplicates and null ids. Long texts are not truncated. Existing columns with the same names
    as the output columns are overwritten, and an empty corpus returns no rows.
    """
    return join_results(
        docs, _evaluate_documents(docs, host, rules).distinct(), key=document_key(host)
    )


def drop_low_quality(
    docs: DataFrame, host: Column | str = "source", rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return the rows that ``apply_quality_rules`` marks as ``kept``, with all columns unchanged."""
    rejected_keys = (
        _evaluate_documents(docs, host, rules)
        .filter(~F.col("kept"))
        .select("key")
        .distinct()
    )
    return exclude_documents(docs, rejected_keys, document_key(host))


def extract_domain(url: Column) -> Column:
    """Return the URL's lowercase host without a leading ``www.``, or null if it has no host."""
    return F.regexp_replace(F.lower(F.try_parse_url(url, F.lit("HOST"))), r"^www\.", "")


def evaluate_hosts(doc_results: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Aggregate per-document (host, failed) rows into (host, documents, failures, host_failure_rate, host_rejected)."""
    n_docs = F.col("documents").cast("double")
    n_failures = F.col("failures").cast("double")
    by_host = doc_results.filter(F.col("host").isNotNull()).groupBy("host")
    host_counts, *moments = checkpoint_with_metrics(
        by_host.agg(
            F.count("*").alias("documents"), F.count_if("failed").alias("failures")
        ),
        F.count("*"),
        *(
            F.zeroifnull(F.sum(term))
            for term in (n_docs, n_failures, n_docs**2, n_failures**2 / n_docs)
        ),
    )
    alpha, beta = _fit_beta_prior(*moments)
    posterior_strength = n_docs + alpha + beta
    rate = (n_failures + alpha) / posterior_strength
    stddev = F.sqrt(rate * (1 - rate) / (posterior_strength + 1))
    is_rejected = rate - rules.host_deviations * stddev > rules.max_host_failure_rate
    return host_counts.withColumns(
        {"host_failure_rate": rate, "host_rejected": is_rejected}
    )


def _fit_beta_prior(
    n_hosts: int,
    n_docs: float,
    n_failures: float,
    sum_squared_sizes: float,
    sum_squared_rates: float,
) -> tuple[float, float]:
    """Fit a beta distribution to the hosts' failure rates by the method of moments (Kleinman, 1973).

    The correlation between documents of the same host is estimated from the overdispersion of the rates relative
    to a binomial model. ``sum_squared_rates`` is the sum of squared host failure rates, weighted by document count.
    """
    min_strength, max_strength = _PRIOR_STRENGTHS
    mean = (n_failures + 1) / (n_docs + 2)
    strength = min_strength
    if 1 < n_hosts < n_docs and 0 < n_failures < n_docs:
        pooled_rate = n_failures / n_docs
        chi_square = (sum_squared_rates - n_failures * pooled_rate) / (
            pooled_rate * (1 - pooled_rate)
        )
        correlation = (chi_square - (n_hosts - 1)) / (
            n_docs - sum_squared_sizes / n_docs - (n_hosts - 1)
        )
        strength = (
            min(max(1 / correlation - 1, min_strength), max_strength)
            if correlation > 0
            else max_strength
        )
    return mean * strength, (1 - mean) * strength


def _evaluate_documents(docs: DataFrame, host: Column | str, rules: Rules) -> DataFrame:
    host = F.col(host) if isinstance(host, str) else host
    metrics = F.inline(F.array(_compute_metrics(text_or_empty(), rules.window_words)))
    doc_metrics = checkpoint(
        docs.select(document_key(host), host.cast("string").alias("host"), metrics)
    )
    violations = _rule_violations(rules)
    failed_rules = F.array_compact(
        F.array(
            *(F.when(is_violated, name) for name, is_violated in violations.items())
        )
    )
    evaluated = doc_metrics.withColumns(
        {
            "failed_rules": failed_rules,
            "base_failed": violations["too_short"] | violations["repetitive"],
        }
    )
    failed = F.size("failed_rules") > 0
    host_results = evaluate_hosts(
        evaluated.select("host", failed.alias("failed")), rules
    ).drop("documents", "failures")
    joined = (
        Lookup(host_results, ["host"])
        .join(evaluated, "left")
        .fillna(False, "host_rejected")
    )
    return joined.withColumn("kept", ~failed & ~F.col("host_rejected")).drop("host")


def _rule_violations(rules: Rules) -> dict[str, Column]:
    def exceeds_percent(numerator: str, max_percent: int, denominator: str) -> Column:
        return 100 * F.col(numerator) > max_percent * F.col(denominator)

    return {
        "too_short": F.col("n_words") < rules.min_words,
        "repetitive": exceeds_percent(
            "n_repeat_words", rules.max_repeated_word_percent, "n_words"
        ),
        "symbols": exceeds_percent(
            "n_symbols", rules.max_symbols_per_100_words, "n_words"
        ),
        "duplicate_lines": exceeds_percent(
            "n_dup_lines", rules.max_duplicate_line_percent, "n_lines"
        ),
        "shouting": exceeds_percent(
            "n_shouted_words", rules.max_shouted_word_percent, "n_words"
        ),
    }


def _compute_metrics(text: Column, window_words: int) -> Column:
    """Return a struct of the text's ``METRICS``."""

    def build_struct(words: Column, lines: Column) -> Column:
        n_shouted_words = F.regexp_count(text, F.lit(r"(?<!\S)\p{Lu}++[.,]?!"))
        values = (
            F.size(words),
            F.length(F.concat_ws("", words)),
            F.regexp_count(text, F.lit("[#*$%&|<>]")),
            F.size(lines) - F.size(F.array_distinct(lines)),
            _count_repeated_words(words, window_words),
            F.size(lines),
            F.when(text.contains("!"), n_shouted_words).otherwise(0),
        )
        return F.struct(
            *(
                value.cast("long").alias(name)
                for name, value in zip(METRICS, values, strict=True)
            )
        )

    non_blank_lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"\S"))
    return let(
        split_words(text),
        lambda words: let(non_blank_lines, lambda lines: build_struct(words, lines)),
    )


def _count_repeated_words(words: Column, width: int) -> Column:
    """Count the words covered by an n-gram of ``width`` words that occurs more than once.

    Comparing n-gram hashes rules out duplicates for most texts. Only the remaining texts have their n-grams sorted.
    """

    def find_duplicate_starts(ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, index: Column) -> Column:
            return ngram["text"].isin(
                F.get(ngrams, index - 1)["text"], F.get(ngrams, index + 1)["text"]
            )

        return F.sort_array(F.filter(ngrams, is_duplicate)["start"])

    def count_covered_words(starts: Column) -> Column:
        return total(
            F.transform(
                starts,
                lambda start, index: F.least(
                    start - F.get(starts, index - 1), F.lit(width)
                ),
            )
        )

    def get_ngram(start: Column) -> Column:
        return F.concat_ws(" ", F.slice(words, start + 1, width))

    ngram_starts = index_range(F.size(words) - width + 1)
    hashes = F.transform(ngram_starts, lambda start: F.xxhash64(get_ngram(start)))
    ngrams = F.transform(
        ngram_starts,
        lambda start: F.struct(get_ngram(start).alias("text"), start.alias("start")),
    )
    may_repeat = F.size(F.array_distinct(hashes)) < F.size(words) - width + 1
    return F.when(
        may_repeat,
        let(let(F.sort_array(ngrams), find_duplicate_starts), count_covered_words),
    ).otherwise(0)
