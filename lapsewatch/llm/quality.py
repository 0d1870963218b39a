"""Quality rules with cutoffs calibrated to bound the false rejection rate on good documents.

Each rule rejects documents whose signal exceeds a cutoff. For a stratum with `n` good documents
in the labelled holdout, set each cutoff at or above that rule's r-th largest good value, where
the ranks r sum to `b` across rules. The rejection region then lies within `b` of the `n + 1`
statistically equivalent blocks (Tukey 1947), so the probability that the combined rules reject
more than a fraction `alpha` of all good documents is at most

    P(Binomial(n, alpha) < b).

`calibrate` selects the largest `b` that keeps this exact bound below `delta` divided by the number
of strata (Bonferroni correction), so the guarantee holds for all strata simultaneously.
The module is implemented entirely in Spark SQL.
"""

from collections.abc import Callable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count_if,
    desc,
    get,
    greatest,
    lag,
    least,
    length,
    lit,
    map_from_entries,
    posexplode,
    regexp_count,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from lapsewatch.llm.batches import column
from lapsewatch.llm.discrete import binomial_cdf
from lapsewatch.llm.joins import broadcast_if_small
from lapsewatch.scratch import materialize

WORD = r"[^\x20\x09-\x0D]+"
SYMBOL = r"[#*$%&|<>]"
MIN_WORDS = 10
REPEAT_WINDOW = 5
MAX_REPEAT_PERCENT = 20

# Signals are quantized (rounding up) to this many levels to bound each stratum's histogram size.
_LEVELS = 1000

Signals = Mapping[str, Column]


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once per row, regardless of how often `body` references it."""
    return transform(array(value), lambda bound: body(bound))[0]


def _n_repeats(values: Column) -> Column:
    return _let(values, lambda bound: size(bound) - size(array_distinct(bound)))


def _n_repeat_words(words: Column) -> Column:
    """Count the words covered by n-grams that occur more than once in the text."""

    def ngram_at(start: Column) -> list[Column]:
        return [words[start + offset] for offset in range(REPEAT_WINDOW)]

    def ngram_with_start(start: Column) -> Column:
        return struct(
            concat_ws(" ", *ngram_at(start)).alias("words"), start.alias("start")
        )

    def find_duplicate_starts(ngrams: Column) -> Column:
        def equals_neighbour(ngram: Column, index: Column) -> Column:
            before, after = (get(ngrams, index + step)["words"] for step in (-1, 1))
            return (ngram["words"] == before) | (ngram["words"] == after)

        return sort_array(F.filter(ngrams, equals_neighbour)["start"])

    def count_covered_words(starts: Column) -> Column:
        def count_new_words(start: Column, index: Column) -> Column:
            return least(start - get(starts, index - 1), lit(REPEAT_WINDOW))

        return aggregate(
            transform(starts, count_new_words), lit(0), lambda acc, n: acc + n
        )

    ngram_starts = sequence(lit(0), size(words) - REPEAT_WINDOW)
    hashes = transform(ngram_starts, lambda start: xxhash64(*ngram_at(start)))
    sorted_ngrams = sort_array(transform(ngram_starts, ngram_with_start))
    # Distinct hashes imply distinct n-grams, so most texts can skip the sort.
    return (
        when(size(words) <= REPEAT_WINDOW, 0)
        .when(_n_repeats(hashes) == 0, 0)
        .otherwise(
            _let(_let(sorted_ngrams, find_duplicate_starts), count_covered_words)
        )
    )


def measure(documents: DataFrame, text_col: str = "text") -> DataFrame:
    """Add the metrics used by the rules, plus `base_failed`, in one scan without a shuffle.

    - `n_words`, `word_chars`: number of words and total code points in those words;
    - `n_symbols`, `n_capitals`: number of `SYMBOL` matches and of upper-case letters;
    - `n_lines`, `n_dup_lines`: number of non-blank lines and of those repeating an earlier line;
    - `n_repeat_words`: words covered by duplicate 5-grams, including the first occurrence;
    - `base_failed`: true if there are fewer than ten words or more than 20% are repeated;
    - `text_digest`: hash of the text, used to deduplicate the holdout.

    Null text is treated as empty. Existing columns with these names are overwritten.
    """
    text = coalesce(column(text_col).cast("string"), lit(""))
    words = regexp_extract_all(text, lit(WORD), 0)
    lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD))
    counts = {
        "n_words": size(words),
        "word_chars": length(concat_ws("", words)),
        "n_symbols": regexp_count(text, lit(SYMBOL)),
        "n_capitals": regexp_count(text, lit(r"\p{Lu}")),
        "n_lines": size(lines),
        "n_dup_lines": _n_repeats(lines),
        "n_repeat_words": _let(words, _n_repeat_words),
    }
    metrics_df = documents.withColumns(
        {name: count.cast("bigint") for name, count in counts.items()}
        | {"text_digest": xxhash64(text)}
    )
    too_repetitive = 100 * col("n_repeat_words") > MAX_REPEAT_PERCENT * col("n_words")
    return metrics_df.withColumn(
        "base_failed", (col("n_words") < MIN_WORDS) | too_repetitive
    )


def default_signals() -> Signals:
    """Return ratios in [0, 1] (higher is worse). Earlier rules take priority if labels are few."""
    return {
        "symbols": try_divide("n_symbols", "word_chars"),
        "capitals": try_divide("n_capitals", "word_chars"),
        "long_words": 1 - try_divide("n_words", "word_chars"),
        "repeated_lines": try_divide("n_dup_lines", "n_lines"),
        "short_words": try_divide("n_words", "word_chars"),
    }


def _quantize(signal: Column) -> Column:
    return ceil(least(greatest(signal, lit(0.0)), lit(1.0)) * _LEVELS) / _LEVELS


def _max_rejected_blocks(holdout: DataFrame, alpha: float, delta: float) -> DataFrame:
    """Return the maximum number of blocks each stratum may reject, omitting strata with none."""
    strata = holdout.filter("good").groupBy("stratum").agg(F.count("*").alias("n_good"))
    significance = delta / max(1, strata.count())
    return (
        binomial_cdf(strata, "stratum", col("n_good"), alpha)
        .filter(col("cdf") <= significance)
        .groupBy("stratum", "n_good")
        .agg((F.max("k") + 1).alias("blocks"), F.max("cdf").alias("p_value"))
    )


def _candidate_cutoffs(holdout: DataFrame) -> DataFrame:
    """Count the rejections for a cutoff just above each observed level, per stratum and rule."""
    histogram = (
        holdout.select("stratum", "good", posexplode("levels").alias("place", "level"))
        .groupBy("stratum", "place", "level")
        .agg(count_if("good").alias("good"), count_if(~col("good")).alias("bad"))
    )
    level_window = Window.partitionBy("stratum", "place").orderBy(desc("level"))
    higher_levels = level_window.rowsBetween(Window.unboundedPreceding, -1)
    return histogram.select(
        col("stratum").alias("candidate_stratum"),
        "place",
        ((col("level") + lag("level").over(level_window)) / 2).alias("cutoff"),
        F.sum("good").over(higher_levels).alias("good_rejected"),
        F.sum("bad").over(higher_levels).alias("bad_rejected"),
    )


def calibrate(
    labelled_df: DataFrame,
    good: Column,
    stratum_col: str = "lang",
    alpha: float = 0.05,
    delta: float = 0.05,
    signals: Signals | None = None,
) -> DataFrame:
    """Calibrate cutoffs on labelled `measure` output, materializing one row per stratum and rule.

    With probability `1 - delta`, in every stratum the combined rules reject at most a fraction
    `alpha` of the good texts that pass the base checks. Among the cutoffs that satisfy the bound,
    each rule uses the one that maximizes bad rejections minus good rejections, with ties going
    to the most permissive. Rules with no positive gain, and strata with too few labels for a
    guarantee, are omitted and reject nothing.

    Rows where `good` is null are ignored, and null is treated as a separate stratum. Texts are
    deduplicated because the bound assumes independent samples.
    """
    if not (0 < alpha < 1 and 0 < delta < 1):
        raise ValueError("alpha and delta must lie strictly between 0 and 1")
    signals = signals or default_signals()
    holdout = (
        labelled_df.filter(good.isNotNull() & ~col("base_failed"))
        .select(
            column(stratum_col).alias("stratum"),
            good.alias("good"),
            array(*map(_quantize, signals.values())).alias("levels"),
            "text_digest",
        )
        .distinct()
    )
    budgets = _max_rejected_blocks(holdout, alpha, delta)
    rule_budget = ceil((col("blocks") - col("place")) / len(signals))
    gain = col("bad_rejected") - col("good_rejected")
    best = F.max(struct(gain.alias("gain"), "cutoff", "good_rejected", "bad_rejected"))
    return materialize(
        _candidate_cutoffs(holdout)
        .join(budgets, col("candidate_stratum").eqNullSafe(col("stratum")))
        .filter((col("good_rejected") < rule_budget) & (gain > 0))
        .withColumn("rule", lit(list(signals))[col("place")])
        .groupBy("stratum", "rule", "n_good", "p_value")
        .agg(best.alias("best"))
        .select("stratum", "rule", "best.*", "n_good", "p_value")
        .drop("gain")
    )


def apply_cutoffs(
    df: DataFrame,
    cutoffs: DataFrame,
    stratum_col: str = "lang",
    signals: Signals | None = None,
) -> DataFrame:
    """Add `failed_rules` and `kept`, which is true if the base checks and all rules pass.

    All rows are preserved, including duplicates. Existing columns with these names are overwritten.
    """
    signals = signals or default_signals()
    cutoff_map = map_from_entries(collect_list(struct("rule", "cutoff")))
    lookup_df = broadcast_if_small(
        cutoffs.groupBy("stratum").agg(cutoff_map.alias("cutoffs"))
    )
    failures = (
        when(_quantize(signal) > lookup_df["cutoffs"][rule], lit([rule])).otherwise(
            array()
        )
        for rule, signal in signals.items()
    )
    return (
        df.join(lookup_df, df[stratum_col].eqNullSafe(lookup_df["stratum"]), "left")
        .withColumn("failed_rules", reduce(concat, failures))
        .withColumn("kept", ~col("base_failed") & (size("failed_rules") == 0))
        .drop(lookup_df["stratum"], lookup_df["cutoffs"])
    )
