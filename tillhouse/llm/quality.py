"""Quality rules with cutoffs calibrated to bound the false rejection rate of good documents.

The method is Learn then Test (Angelopoulos et al., 2021). A training split of the labelled documents
gives each signal's mean and standard deviation over good documents per stratum, which define the
candidate cutoff levels. The holdout split certifies levels with exact binomial bounds. All rules share
one level, so the bound covers them jointly. Fixed-sequence testing (loosest level first, stopping at
the first failure) corrects for multiple levels, and a Bonferroni correction for multiple strata.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from itertools import takewhile
from operator import add

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    avg,
    col,
    collect_set,
    expr,
    greatest,
    lit,
    pmod,
    size,
    stddev_pop,
    struct,
    when,
    xxhash64,
)

from tillhouse.llm import binomial
from tillhouse.llm.documents import KEY, select_texts, join_findings
from tillhouse.llm.quality_signals import COUNT_COLUMNS, with_text_counts
from tillhouse.operators.joins import join_lookup
from tillhouse.runtime import materialize

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50

# Maps each rule to its signal expression (higher is worse) and a floor for its standard deviation.
RULES = {
    "symbols": ("n_symbols / word_chars", 0.005),
    "punctuation": ("n_punctuation / word_chars", 0.005),
    "capitals": ("n_capitals / word_chars", 0.005),
    "digits": ("n_digits / word_chars", 0.02),
    "long_words": ("ln(word_chars / n_words)", 0.02),
    "short_words": ("-ln(word_chars / n_words)", 0.02),
    "few_distinct_words": ("-ln(n_distinct_words) / ln(n_words)", 0.005),
    "repeated_words": ("n_repeat_words / n_words", 0.02),
    "repeated_lines": ("n_dup_lines / n_lines", 0.02),
}
# Candidate cutoffs in standard deviations above the signal's mean, loosest first.
CUTOFF_LEVELS = [round(64 * 2 ** (-level / 4), 2) for level in range(25)]
# One in this many labelled documents goes to the training split; the rest form the holdout.
_LEVEL_RISK_DIVISOR = 4


@dataclass(frozen=True)
class FalseRejectionGuarantee:
    """Upper bound on the fraction of good documents rejected, holding in all strata jointly with ``confidence``."""

    max_false_rejection: float = 0.05
    confidence: float = 0.95

    def __post_init__(self) -> None:
        if not (0 < self.max_false_rejection < 1 and 0.5 < self.confidence < 1):
            raise ValueError(
                "max_false_rejection must lie between 0 and 1, and confidence between 0.5 and 1"
            )


def evaluate_quality(
    docs: DataFrame,
    labels: DataFrame,
    stratum: str = "lang",
    guarantee: FalseRejectionGuarantee = FalseRejectionGuarantee(),
) -> DataFrame:
    """Return each row's ``doc_id``, ``stratum``, text counts and quality rule results.

    ``base_failed`` flags texts that are null, have under 50 words, or have over half their words in
    repeats. The rest are checked against cutoffs from ``calibrate_cutoffs``: ``failed_rules`` lists
    those exceeded, and ``kept`` is true if there are none. A signal equal to its cutoff passes.
    ``false_rejection_bound`` is the certified bound for the stratum, or null if it has no cutoffs.

    ``labels`` has a ``doc_id`` and a ``quality`` of 1 for good or 0 for bad. Null is treated as its
    own stratum. Rows with null or duplicate ids are evaluated like any other.
    """
    return _apply_quality_rules(docs, labels, stratum, guarantee).drop("checksum")


def drop_low_quality(
    docs: DataFrame,
    labels: DataFrame,
    stratum: str = "lang",
    guarantee: FalseRejectionGuarantee = FalseRejectionGuarantee(),
) -> DataFrame:
    """Return the rows of ``docs`` that pass ``evaluate_quality``."""
    rejected_df = _apply_quality_rules(docs, labels, stratum, guarantee).filter(
        ~col("kept")
    )
    # A duplicate document may appear in several strata and be rejected in only some of them.
    rejected_strata_df = materialize(
        rejected_df.groupBy(KEY).agg(collect_set(array("stratum")).alias("strata")),
        "rejected",
    )
    is_rejected = array_contains(
        "found.strata", array(col("doc")[stratum].cast("string"))
    )
    return (
        join_findings(docs, rejected_strata_df)
        .filter(~is_rejected.eqNullSafe(True))
        .select("doc.*")
    )


def calibrate_cutoffs(
    counts: DataFrame, labels: DataFrame, guarantee: FalseRejectionGuarantee
) -> DataFrame:
    """Return the per-rule ``cutoffs`` and certified ``false_rejection_bound`` for each ``stratum``.

    Uses all labelled rows of ``counts`` that pass the base rules. Selects the loosest certified level
    with the fewest holdout errors, so cutoffs are tightened only when that rejects more bad documents
    than good ones. Strata with too few good examples to certify any level are omitted. Null labels
    are ignored, duplicate rows count once, and a document with conflicting labels counts as good.
    """
    resolved_labels_df = (
        labels.groupBy("doc_id").agg(F.max(col("quality") == 1).alias("good")).dropna()
    )
    labelled_df = (
        counts.filter(~_fails_base_rules())
        .distinct()
        .join(resolved_labels_df, "doc_id")
    )
    is_training = pmod(xxhash64("doc_id"), lit(_LEVEL_RISK_DIVISOR)) == 0

    stats_df = (
        labelled_df.filter(is_training & col("good"))
        .groupBy("stratum")
        .agg(*map(_signal_stats, RULES))
    )
    stats_df = materialize(stats_df, "usual-signals")
    risk = (1 - guarantee.confidence) / max(stats_df.count(), 1)

    max_z_score = greatest(
        *((_signal(rule) - col(rule)["mean"]) / col(rule)["spread"] for rule in RULES)
    )
    holdout_df = join_lookup(
        labelled_df.filter(~is_training), stats_df, ["stratum"]
    ).withColumn("excess", max_z_score)
    levels_passed = reduce(
        add, ((col("excess") <= level).cast("int") for level in CUTOFF_LEVELS)
    )
    histogram_df = holdout_df.groupBy(
        "stratum", "good", levels_passed.alias("rungs_passed")
    ).count()
    selected_levels_df = histogram_df.groupBy("stratum").applyInPandas(
        lambda histogram: _select_cutoff_level(
            histogram, guarantee.max_false_rejection, risk
        ),
        "stratum string, rung double, false_rejection_bound double",
    )
    cutoffs = struct(
        *(
            (col(rule)["mean"] + col("rung") * col(rule)["spread"]).alias(rule)
            for rule in RULES
        )
    )
    return join_lookup(selected_levels_df, stats_df, ["stratum"]).select(
        "stratum", cutoffs.alias("cutoffs"), "false_rejection_bound"
    )


def _apply_quality_rules(
    docs: DataFrame, labels: DataFrame, stratum: str, guarantee: FalseRejectionGuarantee
) -> DataFrame:
    counts_df = with_text_counts(
        select_texts(docs, col(stratum).cast("string").alias("stratum"))
    )
    counts_df = materialize(counts_df, "text-counts")
    cutoffs_df = materialize(calibrate_cutoffs(counts_df, labels, guarantee), "cutoffs")
    violations = (when(_signal(rule) > col("cutoffs")[rule], rule) for rule in RULES)
    failed_rules = when(_fails_base_rules(), array()).otherwise(
        array_compact(array(*violations))
    )
    return join_lookup(counts_df, cutoffs_df, ["stratum"], "left").select(
        *KEY,
        "stratum",
        *COUNT_COLUMNS,
        _fails_base_rules().alias("base_failed"),
        failed_rules.alias("failed_rules"),
        (~_fails_base_rules() & (size(failed_rules) == 0)).alias("kept"),
        "false_rejection_bound",
    )


def _signal(rule: str) -> Column:
    return when(col("n_words") > 1, expr(RULES[rule][0]))


def _signal_stats(rule: str) -> Column:
    stddev = greatest(stddev_pop(_signal(rule)), lit(RULES[rule][1]))
    return struct(avg(_signal(rule)).alias("mean"), stddev.alias("spread")).alias(rule)


def _fails_base_rules() -> Column:
    return (col("n_words") < MIN_WORDS) | (
        100 * col("n_repeat_words") > MAX_REPEAT_PERCENT * col("n_words")
    )


def _select_cutoff_level(
    histogram: pd.DataFrame, max_false_rejection: float, risk: float
) -> pd.DataFrame:
    """Select a stratum's best certified level, if any, from document counts by label and levels passed."""
    by_label = histogram.pivot(index="rungs_passed", columns="good", values="count")
    by_label = (
        by_label.reindex(index=range(len(CUTOFF_LEVELS) + 1), columns=[False, True])
        .fillna(0)
        .astype("int64")
    )
    true_rejections, false_rejections = by_label.cumsum().to_numpy().T.tolist()
    bounds = (
        binomial.clopper_pearson_upper_bound(count, false_rejections[-1], risk)
        for count in false_rejections[:-1]
    )
    certified_bounds = list(
        takewhile(lambda bound: bound <= max_false_rejection, bounds)
    )
    best_levels = sorted(
        range(len(certified_bounds)),
        key=lambda level: false_rejections[level] - true_rejections[level],
    )[:1]
    rows = [
        (histogram["stratum"].iloc[0], CUTOFF_LEVELS[level], certified_bounds[level])
        for level in best_levels
    ]
    return pd.DataFrame(rows, columns=["stratum", "rung", "false_rejection_bound"])
