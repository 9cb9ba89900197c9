"""Rule-based quality filtering for documents and their hosts.

Uses only built-in Spark expressions.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.functions.text import string_literal
from starloom.llm.corpus import doc_id, stored, sanitize_text
from starloom.llm.expressions import let
from starloom.operators.joins import lookup_join

_WORD = string_literal(r"[^\x20\x09-\x0D]+")
_SYMBOLS = string_literal(r"[#*$%&|<>]+")
# Bounds on the prior strength, as a document pseudo-count. The upper bound applies when hosts differ
# only by sampling noise; it still lets a host with many documents deviate from the prior.
_LEAST_STRENGTH, _MOST_STRENGTH = 2.0, 1000.0


@dataclass(frozen=True)
class QualityThresholds:
    """Quality thresholds for documents and hosts. Percentages are inclusive upper bounds."""

    min_words: int = 50
    repeated_words_percent: int = 50
    repeated_lines_percent: int = 30
    symbols_percent: int = 10
    host_failure_rate: float = 0.5

    def rules(self) -> dict[str, Column]:
        """Map each rule name to its failure condition on the output of ``compute_text_metrics``."""

        def exceeds_percent(count_col: str, percent: int, total_col: str) -> Column:
            return 100 * F.col(count_col) > percent * F.col(total_col)

        return {
            "too_short": F.col("n_words") < self.min_words,
            "repeats_words": exceeds_percent(
                "n_repeat_words", self.repeated_words_percent, "n_words"
            ),
            "repeats_lines": exceeds_percent(
                "n_dup_lines", self.repeated_lines_percent, "n_lines"
            ),
            "many_symbols": exceeds_percent(
                "n_symbols", self.symbols_percent, "word_chars"
            ),
        }


def compute_text_metrics(docs: DataFrame, host: Column) -> DataFrame:
    """Return each row's ``doc_id``, ``host`` and the metrics used by the quality rules.

    Words are separated by ASCII whitespace, and blank lines are ignored. ``word_chars`` counts code
    points in words, ``n_dup_lines`` counts lines that duplicate an earlier one, and
    ``n_repeat_words`` counts words covered by a trigram that occurs more than once in the text.
    All metrics are zero for null text.
    """
    metrics_sql = let(
        f"""named_struct(
            'n_words', bigint(size(words)),
            'word_chars', bigint(length(concat_ws('', words))),
            'n_symbols', bigint(length(concat_ws('', regexp_extract_all(text, {_SYMBOLS}, 0)))),
            'n_lines', bigint(size(lines)),
            'n_dup_lines', bigint(size(lines) - size(array_distinct(lines))),
            'n_repeat_words', bigint(if(size(words) < 4, 0, {_repeated_word_count_sql("words")}))
        )""",
        words=f"regexp_extract_all(text, {_WORD}, 0)",
        lines=f"filter(split(text, '\\n'), line -> line RLIKE {_WORD})",
    )
    texts = docs.select(doc_id(), host.cast("string").alias("host"), sanitize_text())
    return texts.selectExpr("doc_id", "host", f"inline(array({metrics_sql}))")


def _repeated_word_count_sql(words: str) -> str:
    """Build SQL to count words in repeated trigrams, found by sorting and comparing neighbours.

    Integers sort much faster than strings, so only trigrams that share a hash are compared as text.
    """
    trigram = f"{words}[at], {words}[at + 1], {words}[at + 2]"
    return let(
        "size(array_distinct(flatten(transform(repeats.at, at -> sequence(at, at + 2)))))",
        keys=f"""sort_array(transform(
            sequence(0, size({words}) - 3), at -> shiftleft(bigint(hash({trigram})), 32) | at
        ))""",
        suspects="""transform(
            filter(keys, (key, i) -> shiftright(key ^ get(keys, i - 1), 32) = 0
                OR shiftright(key ^ get(keys, i + 1), 32) = 0),
            key -> int(key & 2147483647)
        )""",
        runs=f"""sort_array(transform(
            suspects, at -> named_struct('run', concat_ws(' ', {trigram}), 'at', at)
        ))""",
        repeats="""filter(
            runs, (r, i) -> r.run = get(runs, i - 1).run OR r.run = get(runs, i + 1).run
        )""",
    )


def estimate_beta_prior(host_stats: DataFrame) -> tuple[float, float]:
    """Estimate the ``(alpha, beta)`` parameters of a beta prior on host failure rates.

    ``host_stats`` has ``documents`` and ``failures`` counts. Uses the method of moments, corrected
    for sampling variance. Hosts are weighted equally so that a large one cannot dominate the prior.
    """
    failure_rate = F.col("failures") / F.col("documents")
    moments = host_stats.agg(
        F.avg(failure_rate), F.var_pop(failure_rate), F.avg(1 / F.col("documents"))
    )
    mean, variance, sampling_noise = moments.first()
    mean = mean or 0.0
    strength = _MOST_STRENGTH
    if 0 < mean < 1 and sampling_noise < 1:
        correlation = (variance / (mean * (1 - mean)) - sampling_noise) / (
            1 - sampling_noise
        )
        if correlation > 0:
            strength = min(max(1 / correlation - 1, _LEAST_STRENGTH), _MOST_STRENGTH)
    return mean * strength, (1 - mean) * strength


def evaluate_hosts(
    metrics: DataFrame, thresholds: QualityThresholds = QualityThresholds()
) -> DataFrame:
    """Count each host's failing documents, per rule and overall, and flag rejected hosts.

    ``host_failure_rate`` is the posterior mean, so a small host is not rejected for a few bad pages.
    """
    rules = thresholds.rules()
    rule_counts = [
        F.count_if(condition).alias(rule) for rule, condition in rules.items()
    ]
    failures = F.count_if(F.greatest(*rules.values())).alias("failures")
    host_stats = metrics.filter("host IS NOT NULL").groupBy("host")
    host_stats = stored(
        host_stats.agg(F.count("*").alias("documents"), failures, *rule_counts), "hosts"
    )
    alpha, beta = estimate_beta_prior(host_stats)
    failure_rate = (F.col("failures") + alpha) / (F.col("documents") + alpha + beta)
    return host_stats.withColumns(
        {
            "host_failure_rate": failure_rate,
            "host_rejected": failure_rate > thresholds.host_failure_rate,
        }
    )


def apply_quality_rules(
    docs: DataFrame, host: Column, thresholds: QualityThresholds = QualityThresholds()
) -> DataFrame:
    """Return the ``compute_text_metrics`` output with host-level results and a ``kept`` flag.

    ``host`` gives each row's domain, for example ``F.try_parse_url("url", F.lit("HOST"))``.
    Documents that are too short or have too many repeated words are flagged ``base_failed`` and
    rejected. The other rules only affect the host's failure rate, and rejecting a host rejects all
    its documents. Rows with a null host skip the host check. Duplicate rows are each counted.
    """
    metrics = stored(compute_text_metrics(docs, host), "measures")
    host_results = evaluate_hosts(metrics, thresholds).select(
        "host", "host_failure_rate", "host_rejected"
    )
    rules = thresholds.rules()
    return (
        lookup_join(metrics, host_results, ["host"])
        .fillna({"host_rejected": False})
        .withColumn("base_failed", rules["too_short"] | rules["repeats_words"])
        .withColumn("kept", F.expr("NOT base_failed AND NOT host_rejected"))
    )
