"""Document quality rules with cutoffs calibrated to bound the false rejection rate.

The procedure follows Angelopoulos et al., "Learn then Test" (2021). Each rule has a nominal limit, and a stratum's
cutoffs are those limits multiplied by a single *tolerance*. A fixed grid of tolerances is tested on a labelled holdout
set, from loose to strict, using exact binomial tests. Fixed-sequence testing uses no extra error budget, and the budget
is split across strata (Bonferroni correction). The passing tolerance with the fewest holdout errors is selected.

Only built-in Spark expressions are used, and the text is never shuffled to compute metrics or apply rules.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from math import log, log1p, pi

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_join,
    array_max,
    coalesce,
    col,
    desc,
    exp,
    explode,
    expr,
    factorial,
    get,
    isnull,
    least,
    length,
    lit,
    map_from_entries,
    regexp_count,
    regexp_extract_all,
    row_number,
    sequence,
    size,
    sort_array,
    split,
    struct,
    to_json,
    transform,
    when,
    xxhash64,
)

from mailwake.llm.support.steps import (
    let,
    materialize_lookup_table,
    store,
    sanitize_text,
)
from mailwake.operators.joins import lookup

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
SYMBOL_PATTERN = r"[#*$%&|<>]"
_NON_ALPHA_WORD_PATTERN = r"(?<!\S)[^\s\p{L}]++(?!\S)"

# Base rules, which apply regardless of the labels.
MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
REPEAT_WINDOW = 8

# Tolerances are 2 ** (step / _STEPS_PER_DOUBLING), ranging from 0.5 to 16.
_STEPS_PER_DOUBLING = 8
_STRICTEST_STEP, _LOOSEST_STEP = -8, 32
_TERMS_PER_CHUNK = 4096


@dataclass(frozen=True)
class QualityRule:
    """A rule that a document violates when ``signal``, a SQL expression over its metrics, exceeds the cutoff."""

    name: str
    signal: str
    nominal_limit: float

    @property
    def outcome(self) -> Column:
        severity = coalesce(expr(self.signal) / self.nominal_limit, lit(0.0))
        return struct(severity.alias("severity"), lit(self.name).alias("name"))


RULES = (
    QualityRule("symbols_per_word", "try_divide(n_symbols, n_words)", 0.1),
    QualityRule("capital_share", "try_divide(n_capitals, word_chars)", 0.15),
    QualityRule(
        "letterless_word_share", "try_divide(n_letterless_words, n_words)", 0.2
    ),
    QualityRule("duplicate_line_share", "try_divide(n_dup_lines, n_lines)", 0.3),
    QualityRule("repeated_word_share", "try_divide(n_repeat_words, n_words)", 0.2),
    QualityRule("mean_word_length", "try_divide(word_chars, n_words)", 10.0),
    QualityRule("words_per_character", "try_divide(n_words, word_chars)", 1 / 3),
)


@dataclass(frozen=True)
class QualityPolicy:
    """Calibration target: with probability ``confidence``, no stratum's false rejection rate exceeds ``max_false_rejection``.

    The guarantee covers documents that pass the base rules, and assumes the labelled ones are a random sample of them.
    """

    strata: Sequence[str] = ("lang",)
    max_false_rejection: float = 0.05
    confidence: float = 0.95
    rules: Sequence[QualityRule] = RULES

    def __post_init__(self) -> None:
        if not (0 < self.max_false_rejection < 1 and 0.5 < self.confidence < 1):
            raise ValueError(
                "max_false_rejection must lie between 0 and 1, and confidence between 0.5 and 1"
            )

    @property
    def stratum(self) -> Column:
        return to_json(struct(*self.strata), {"ignoreNullFields": "false"})

    @property
    def worst_rule(self) -> Column:
        """The ``name`` and ``severity`` (signal divided by nominal limit) of a document's highest-severity rule."""
        return array_max(array(*(rule.outcome for rule in self.rules)))


def evaluate_quality(
    documents: DataFrame, labels: DataFrame, policy: QualityPolicy = QualityPolicy()
) -> DataFrame:
    """Return one row per row of ``documents``, with its metrics, ``base_failed``, ``rejected_by`` and ``kept``.

    ``labels`` has ``doc_id`` and ``quality`` (1 good, 0 bad); other or null labels, and null ids, are ignored. Null
    and empty texts have no words and fail the base rules. Null is treated as a separate stratum. A stratum with too few
    good labels for any tolerance to pass is evaluated on the base rules only. A document exactly at a cutoff is kept.
    Other columns are not read.
    """
    metrics = store(compute_quality_metrics(documents, policy))
    return apply_cutoffs(
        metrics, store(calibrate_cutoffs(metrics, labels, policy)), policy
    )


def filter_by_quality(
    documents: DataFrame, labels: DataFrame, policy: QualityPolicy = QualityPolicy()
) -> DataFrame:
    """Return the rows of ``documents`` that pass :func:`evaluate_quality`, unchanged."""
    results = evaluate_quality(documents, labels, policy)
    rejected = materialize_lookup_table(
        results.filter(~col("kept")).select("doc_id", "content"), row_bytes=16
    )
    join_condition = documents["doc_id"].eqNullSafe(rejected["doc_id"]) & (
        _content_hash(policy) == rejected["content"]
    )
    return documents.join(rejected, join_condition, "left_anti")


def compute_quality_metrics(
    documents: DataFrame, policy: QualityPolicy = QualityPolicy()
) -> DataFrame:
    """Return each row's ``doc_id``, ``stratum``, ``content`` hash, the counts used by the rules, and ``base_failed``."""
    text = col("text")
    lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    tokenized = documents.select(
        "doc_id",
        policy.stratum.alias("stratum"),
        _content_hash(policy).alias("content"),
        sanitize_text("text").alias("text"),
    ).withColumns(
        {"words": regexp_extract_all(text, lit(WORD_PATTERN), 0), "lines": lines}
    )
    counts = {
        "n_words": size("words"),
        "word_chars": length(array_join("words", "")),
        "n_symbols": regexp_count(text, lit(SYMBOL_PATTERN)),
        "n_dup_lines": size("lines") - size(array_distinct("lines")),
        "n_repeat_words": let(col("words"), _count_words_in_repeats),
        "n_lines": size("lines"),
        "n_capitals": regexp_count(text, lit(r"\p{Lu}")),
        "n_letterless_words": regexp_count(text, lit(_NON_ALPHA_WORD_PATTERN)),
    }
    n_words = col("n_words")
    n_repeat_words = col("n_repeat_words")
    return tokenized.select(
        "doc_id",
        "stratum",
        "content",
        *(count.cast("long").alias(name) for name, count in counts.items())
    ).withColumn(
        "base_failed",
        (n_words < MIN_WORDS) | (100 * n_repeat_words > MAX_REPEAT_PERCENT * n_words),
    )


def calibrate_cutoffs(
    metrics: DataFrame, labels: DataFrame, policy: QualityPolicy = QualityPolicy()
) -> DataFrame:
    """Return one row per stratum with a passing tolerance, including its per-rule ``cutoffs`` and holdout statistics.

    Duplicate texts are not independent, so they count as one observation, which is good if any copy is labelled good.
    Ties in accuracy are broken by proximity to the nominal limits, and then in favour of the looser tolerance.
    """
    valid_labels = (
        labels.filter(col("quality").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.max("quality").alias("quality"))
    )
    steps = sequence(lit(_STRICTEST_STEP), lit(_LOOSEST_STEP))
    rejecting_steps = let(
        policy.worst_rule["severity"],
        lambda severity: F.filter(
            steps, lambda step: severity > _step_to_tolerance(step)
        ),
    )
    holdout = store(
        metrics.filter(~col("base_failed"))
        .join(valid_labels, "doc_id")
        .groupBy(
            "stratum", "content", array_max(rejecting_steps).alias("rejected_up_to")
        )
        .agg((F.max("quality") == 1).alias("good"))
        .groupBy("stratum", "rejected_up_to", "good")
        .count()
    )
    error_budget = (1 - policy.confidence) / max(
        holdout.select("stratum").distinct().count(), 1
    )

    def count_where(condition: Column) -> Column:
        return F.sum(when(condition, col("count")).otherwise(0))

    is_good = col("good")
    is_rejected = coalesce(col("step") <= col("rejected_up_to"), lit(False))
    step_stats = (
        holdout.withColumn("step", explode(steps))
        .groupBy("stratum", "step")
        .agg(
            count_where(is_good).alias("n_good"),
            count_where(is_good & is_rejected).alias("good_rejected"),
            count_where(~is_good & ~is_rejected).alias("bad_kept"),
        )
    )
    # Stricter steps reject at least as many documents, so p-values are monotonic and the passing steps are the loosest.
    # A step that rejects more than the allowed rate has a p-value above 0.5, so skip computing it.
    within_limit = col("good_rejected") <= col("n_good") * policy.max_false_rejection
    p_value = when(
        within_limit,
        binomial_cdf(col("good_rejected"), col("n_good"), policy.max_false_rejection),
    )
    n_errors = col("good_rejected") + col("bad_kept")
    rank_window = Window.partitionBy("stratum").orderBy(
        n_errors, F.abs("step"), desc("step")
    )
    cutoffs = (
        struct(lit(rule.name), col("tolerance") * rule.nominal_limit)
        for rule in policy.rules
    )
    return (
        step_stats.withColumn("p_value", p_value)
        .filter(col("p_value") <= error_budget)
        .withColumns(
            {
                "place": row_number().over(rank_window),
                "tolerance": _step_to_tolerance(col("step")),
            }
        )
        .filter(col("place") == 1)
        .withColumn("cutoffs", map_from_entries(array(*cutoffs)))
        .drop("place", "step")
    )


def apply_cutoffs(
    metrics: DataFrame, cutoffs: DataFrame, policy: QualityPolicy = QualityPolicy()
) -> DataFrame:
    """Evaluate document metrics against cutoffs from :func:`calibrate_cutoffs`, which may come from an earlier corpus."""
    violated_rule = when(col("worst.severity") > col("tolerance"), col("worst.name"))
    return (
        lookup(metrics, cutoffs.select("stratum", "tolerance"), "stratum", "left")
        .withColumn("worst", policy.worst_rule)
        .withColumn(
            "rejected_by", when(col("base_failed"), "base").otherwise(violated_rule)
        )
        .withColumns({"severity": col("worst.severity"), "kept": isnull("rejected_by")})
        .drop("worst")
    )


def binomial_cdf(successes: Column, trials: Column, success_prob: float) -> Column:
    """Return the exact binomial probability of at most ``successes`` in ``trials``.

    The result is at most alpha if and only if the Clopper-Pearson upper bound at level alpha is at most ``success_prob``.
    """

    def pmf(k: Column) -> Column:
        log_coefficient = (
            _log_factorial(trials) - _log_factorial(k) - _log_factorial(trials - k)
        )
        return exp(
            log_coefficient
            + k * log(success_prob)
            + (trials - k) * log1p(-success_prob)
        )

    def add_chunk(total: Column, chunk_start: Column) -> Column:
        k_values = sequence(
            chunk_start, least(chunk_start + _TERMS_PER_CHUNK - 1, successes)
        )
        return aggregate(k_values, total, lambda acc, k: acc + pmf(k))

    return aggregate(
        sequence(lit(0), successes, lit(_TERMS_PER_CHUNK)), lit(0.0), add_chunk
    )


def _log_factorial(number: Column) -> Column:
    """Return log(n!). Above 20, where factorials overflow 64 bits, Stirling's series is accurate to double precision."""
    n = number.cast("double")
    correction = (
        1 / 12 - (1 / 360 - (1 / 1260 - 1 / (1680 * n * n)) / (n * n)) / (n * n)
    ) / n
    stirling = n * F.log(n) - n + F.log(2 * pi * n) / 2 + correction
    return when(number <= 20, F.log(factorial(number.cast("int")))).otherwise(stirling)


def _step_to_tolerance(step: Column) -> Column:
    return F.pow(2.0, step / _STEPS_PER_DOUBLING)


def _content_hash(policy: QualityPolicy) -> Column:
    return xxhash64("text", policy.stratum)


def _count_words_in_repeats(words: Column) -> Column:
    """Count the words covered by repeated n-grams. A hash check lets most texts skip the sort."""
    starts = sequence(lit(1), size(words) - REPEAT_WINDOW + 1)

    def build_ngram(start: Column) -> Column:
        return struct(
            array_join(F.slice(words, start, REPEAT_WINDOW), " ").alias("window"),
            start.alias("start"),
        )

    def find_duplicate_starts(sorted_ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, index: Column) -> Column:
            return ngram["window"].isin(
                get(sorted_ngrams, index - 1)["window"],
                get(sorted_ngrams, index + 1)["window"],
            )

        return sort_array(F.filter(sorted_ngrams, is_duplicate)["start"])

    def count_covered_words(duplicate_starts: Column) -> Column:
        increments = transform(
            duplicate_starts,
            lambda start, index: least(
                start - get(duplicate_starts, index - 1), lit(REPEAT_WINDOW)
            ),
        )
        return aggregate(increments, lit(0), lambda acc, count: acc + count)

    return (
        when(size(words) <= REPEAT_WINDOW, 0)
        .when(
            size(array_distinct(_window_hashes(words, REPEAT_WINDOW))) == size(words), 0
        )
        .otherwise(
            let(
                let(sort_array(transform(starts, build_ngram)), find_duplicate_starts),
                count_covered_words,
            )
        )
    )


def _window_hashes(words: Column, width: int) -> Column:
    """Hash the window of up to ``width`` words starting at each word by combining two half-width window hashes."""
    if width == 1:
        return transform(words, lambda word: xxhash64(word))

    def combine_hashes(half_hashes: Column) -> Column:
        return transform(
            half_hashes,
            lambda left_hash, index: xxhash64(
                left_hash, get(half_hashes, index + width // 2)
            ),
        )

    return let(_window_hashes(words, width - width // 2), combine_hashes)
