"""Document- and host-level quality filtering using built-in Spark functions.

Each document is checked against a few rules. Each host's failure rate is then shrunk towards the mean across hosts with
a fitted beta prior, so that a few bad documents don't get a small host rejected, and the result is joined back.
"""

from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame

from casaflow.frames import (
    aggregate,
    null_safe_join,
    repartition_small_input,
    with_columns,
)
from casaflow.functions.sql import let, literal, named_struct
from casaflow.llm.corpus import WORD_PATTERN, deduplicate_by_doc_id, split_words
from casaflow.scratch import materialised

_SYMBOL = "[#*$%&|<>]"
# Minimum and maximum weight of the prior, as an equivalent number of documents.
_PRIOR_WEIGHTS = (2.0, 1000.0)


@dataclass(frozen=True)
class QualityRules:
    """Rule thresholds. The length and repetition rules reject a document; all four affect its host's failure rate."""

    min_words: int = 20
    repeat_window: int = 8
    max_repeat_percent: int = 30
    max_symbols_per_100_words: int = 10
    max_duplicate_line_percent: int = 30
    max_host_failure_rate: float = 0.5


class BetaPrior(NamedTuple):
    """Beta prior on a host's failure rate, expressed as pseudo-counts."""

    failures: float
    passes: float


def _count_repeated_words(words: str, ngram_size: int) -> str:
    """Build SQL that counts the words covered by repeated n-grams. Sorting them avoids comparing all pairs."""
    ngram_words = ", ".join(f"{words}[i + {offset}]" for offset in range(ngram_size))
    ngrams = f"transform(sequence(0, size({words}) - {ngram_size}), i -> concat_ws(' ', {ngram_words}))"
    sorted_ngrams = f"sort_array(transform(windows, (w, i) -> {named_struct(content='w', start='i')}))"
    duplicates = "filter(ordered, (w, i) -> w.content IN (get(ordered, i - 1).content, get(ordered, i + 1).content))"
    starts = let(
        "ordered", sorted_ngrams, f"sort_array(transform({duplicates}, w -> w.start))"
    )
    span_lengths = f"transform(starts, (start, i) -> least({ngram_size}, get(starts, i + 1) - start))"
    covered_count = let(
        "starts", starts, f"aggregate({span_lengths}, 0L, (total, n) -> total + n)"
    )
    repeated_count = let(
        "windows",
        ngrams,
        f"if(size(array_distinct(windows)) = size(windows), 0L, {covered_count})",
    )
    return f"if(size({words}) <= {ngram_size}, 0L, {repeated_count})"


def _extract_host(source: str) -> str:
    """Build SQL that extracts a URL's normalized host, falling back to the source name for non-URLs."""
    host = f"lower(coalesce(try_parse_url({source}, 'HOST'), trim({source})))"
    return f"nullif(regexp_replace({host}, '^www[.]', ''), '')"


def compute_quality_metrics(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Compute each row's `host`, counts, `base_failed` (too short or repetitive) and `any_failed` (fails any rule)."""
    word_counts = named_struct(
        n_words="bigint(size(words))",
        word_chars="bigint(length(array_join(words, '')))",
        n_repeat_words=_count_repeated_words("words", rules.repeat_window),
    )
    lines = f"filter(split(text, '\\n'), line -> line RLIKE {literal(WORD_PATTERN)})"
    line_counts = named_struct(
        n_lines="bigint(size(lines))",
        n_dup_lines="bigint(size(lines) - size(array_distinct(lines)))",
    )
    normalized = docs.selectExpr(
        "doc_id",
        f"{_extract_host('string(source)')} AS host",
        "coalesce(string(text), '') AS text",
    )
    counts = (
        repartition_small_input(normalized, "doc_id")
        .selectExpr(
            "*", f"inline(array({let('words', split_words('text'), word_counts)}))"
        )
        .selectExpr("*", f"inline(array({let('lines', lines, line_counts)}))")
        .selectExpr(
            "* EXCEPT (text)",
            f"bigint(regexp_count(text, {literal(_SYMBOL)})) AS n_symbols",
        )
    )
    base_failed = f"n_words < {rules.min_words} OR 100 * n_repeat_words > {rules.max_repeat_percent} * n_words"
    return with_columns(
        counts,
        base_failed=base_failed,
        any_failed=f"""{base_failed} OR 100 * n_symbols > {rules.max_symbols_per_100_words} * n_words
            OR 100 * n_dup_lines > {rules.max_duplicate_line_percent} * n_lines""",
    )


def fit_prior(hosts: DataFrame) -> BetaPrior:
    """Fit a beta prior to all hosts' `n_docs` and `n_failed` by the method of moments.

    Hosts are weighted equally so that a large one doesn't dominate the fit. The variance of the rates is corrected
    for the sampling noise of small hosts.
    """
    mean, variance, mean_inverse_size = hosts.selectExpr(
        "avg(n_failed / n_docs)", "var_samp(n_failed / n_docs)", "avg(1 / n_docs)"
    ).first()
    mean = mean or 0.0
    min_weight, max_weight = _PRIOR_WEIGHTS
    if variance is None or mean_inverse_size == 1 or mean in (0, 1):
        weight = min_weight
    else:
        correlation = (variance / (mean * (1 - mean)) - mean_inverse_size) / (
            1 - mean_inverse_size
        )
        weight = max(min_weight, 1 / max(correlation, 1 / (max_weight + 1)) - 1)
    return BetaPrior(mean * weight, (1 - mean) * weight)


def evaluate_hosts(
    metrics: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Aggregate `compute_quality_metrics` output into per-host counts, smoothed `host_failure_rate` and `host_rejected`.

    A host is rejected if both its raw and smoothed rates exceed the threshold, so the prior can only prevent rejection.
    """
    counts = aggregate(
        metrics.filter("host IS NOT NULL"),
        ["host"],
        n_docs="count(*)",
        n_failed="count_if(any_failed)",
    )
    hosts = materialised(counts, "hosts")
    prior = fit_prior(hosts)
    smoothed_rate = f"(n_failed + {literal(prior.failures)}) / (n_docs + {literal(prior.failures + prior.passes)})"
    rejected = f"least({smoothed_rate}, n_failed / n_docs) > {literal(rules.max_host_failure_rate)}"
    return with_columns(hosts, host_failure_rate=smoothed_rate, host_rejected=rejected)


def judge_documents(docs: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """Return quality metrics, host results and a `kept` flag for each row of `doc_id`, `text` and `source`.

    Each input row produces one output row, even with a null or duplicate id, and empty input gives empty output. Null
    or empty text has no words and is rejected. Long text is not truncated. A row without a source has no host, so only
    `base_failed` can reject it. Values equal to a threshold pass. Other input columns are ignored.
    """
    metrics = materialised(compute_quality_metrics(docs, rules), "measures")
    host_results = evaluate_hosts(metrics, rules).select(
        "host", "host_failure_rate", "host_rejected"
    )
    joined = null_safe_join(metrics, host_results, ["host"], "left").fillna(
        {"host_rejected": False}
    )
    return with_columns(joined, kept="NOT (base_failed OR host_rejected)")


def drop_rejected(docs: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """Apply `deduplicate_by_doc_id` and drop the documents that `judge_documents` rejects, preserving all columns."""
    docs = deduplicate_by_doc_id(docs)
    rejected = materialised(
        judge_documents(docs, rules).filter("NOT kept").select("doc_id"), "rejected"
    )
    return docs.join(rejected, docs["doc_id"] == rejected["doc_id"], "left_anti")
