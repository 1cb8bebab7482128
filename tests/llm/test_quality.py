import math
from collections import Counter
from random import Random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import array, col, lit

from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    labels,
    edge_case_documents,
    prose,
    collect_rows,
)
from tillhouse.llm import binomial, quality

BASE_COUNTS = list(brute_force.text_counts(""))


def _expected_base_counts(rows):
    return Counter(
        (doc_id, *brute_force.text_counts(text).values()) for doc_id, text in rows
    )


@pytest.mark.parametrize(
    "hits, trials", [(0, 1), (0, 59), (3, 100), (250, 900), (19, 20)]
)
def test_binomial_cdf_at_upper_bound_equals_significance_level(hits, trials):
    rate = binomial.clopper_pearson_upper_bound(hits, trials, 0.01)
    cdf = sum(
        math.comb(trials, k) * rate**k * (1 - rate) ** (trials - k)
        for k in range(hits + 1)
    )
    assert cdf == pytest.approx(0.01)


def test_upper_bound_handles_zero_and_billions_of_trials():
    assert binomial.clopper_pearson_upper_bound(0, 0, 0.05) == 1
    assert binomial.clopper_pearson_upper_bound(
        10**8, 10**10, 0.05
    ) == pytest.approx(0.01 + 1.645 * math.sqrt(0.0099e-10), abs=1e-9)


def test_false_rejection_guarantee_holds_across_holdouts_that_favor_stricter_cutoffs():
    rng = np.random.default_rng(0)
    n_levels = len(quality.CUTOFF_LEVELS)
    # Each cutoff level rejects another 0.5% of the good documents and a much larger share of the bad ones.
    good_fractions = [*[0.005] * n_levels, 1 - 0.005 * n_levels]
    bad_counts = [1_000] * (n_levels + 1)
    true_rates = []
    for _ in range(200):
        counts = [*rng.multinomial(600, good_fractions), *bad_counts]
        index = pd.MultiIndex.from_product([["en"], [True, False], range(n_levels + 1)])
        counts_pdf = index.to_frame(
            index=False, name=["stratum", "good", "rungs_passed"]
        ).assign(count=counts)
        (level,) = quality._select_cutoff_level(
            counts_pdf, max_false_rejection=0.049, risk=0.1
        )["rung"]
        true_rates.append(0.005 * (quality.CUTOFF_LEVELS.index(level) + 1))
    assert np.mean(np.array(true_rates) > 0.049) <= 0.1
    assert np.mean(true_rates) > 0.025


def test_calibrates_cutoffs_per_stratum_only_with_enough_labels(spark):
    def make_text(n):
        # Corrupt the prose on purpose to create low-quality documents. In the null stratum, symbols are normal.
        has_symbols = n % 10 == 0 or n % 3 == 1
        is_uppercase = n % 10 == 5
        text = prose(n).replace(" ", " ## ") if has_symbols else prose(n)
        return text.upper() if is_uppercase else text

    def is_good(n):
        return n % 10 != 5 and (n % 10 != 0 or n % 3 == 1)

    stratum = array(lit("en"), lit(None), lit("rare"))[(col("doc_id") % 3).cast("int")]
    docs = documents(spark, [(n, make_text(n)) for n in range(1_200)]).withColumn(
        "lang", stratum
    )
    labels_df = labels(
        spark, [(n, int(is_good(n)), 0) for n in range(900) if n % 3 != 2 or n < 90]
    )
    expected = Counter((n,) for n in range(1_200) if is_good(n) or n % 3 == 2)
    evaluated_df = quality.evaluate_quality(docs, labels_df)
    assert collect_rows(evaluated_df.filter("kept"), "doc_id") == expected
    bounds = dict(collect_rows(evaluated_df, "stratum", "false_rejection_bound").keys())
    assert (
        bounds["rare"] is None and 0 < bounds["en"] <= 0.05 and 0 < bounds[None] <= 0.05
    )
    assert evaluated_df.filter("doc_id = 15").first().failed_rules == ["capitals"]
    assert collect_rows(quality.drop_low_quality(docs, labels_df), "doc_id") == expected


def test_counts_and_base_rules_match_brute_force(spark):
    rng = Random(0)
    unique_words = [f"w{n}" for n in range(50)]
    texts = [
        "".join(rng.choices(["a", "é#", " ", "\n", "\r", "\xa0"], k=rng.randrange(40)))
        for _ in range(300)
    ]
    boundary_cases = [
        unique_words[:49],
        unique_words,
        unique_words[:25] + ["x"] * 25,
        unique_words[:24] + ["x"] * 26,
    ]
    rows = list(enumerate([*map(" ".join, boundary_cases), *texts]))
    evaluated_df = quality.evaluate_quality(documents(spark, rows), labels(spark, []))
    assert collect_rows(evaluated_df, "doc_id", *BASE_COUNTS) == _expected_base_counts(
        rows
    )
    assert sorted(
        collect_rows(evaluated_df.filter("NOT base_failed"), "doc_id", "kept")
    ) == [(1, True), (2, True)]


def test_handles_edge_cases_and_empty_input(spark):
    labels_df = labels(
        spark,
        [
            (None, 1, 0),
            *((n, label, 0) for n in range(11) for label in (1, 1, 0, None)),
        ],
    )
    evaluated_df = quality.evaluate_quality(edge_case_documents(spark), labels_df)
    assert collect_rows(evaluated_df, "doc_id", *BASE_COUNTS) == _expected_base_counts(
        EDGE_CASE_ROWS
    )
    assert sorted(collect_rows(evaluated_df.filter("NOT kept"), "doc_id")) == [
        (1,),
        (2,),
        (3,),
        (4,),
        (5,),
        (7,),
        (8,),
    ]
    assert not collect_rows(
        quality.evaluate_quality(documents(spark, []), labels_df), "kept"
    )
