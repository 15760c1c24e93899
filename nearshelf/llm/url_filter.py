"""Allow or block URLs by rule, falling back to the likelihood ratio of two character n-gram models.

Only built-in DataFrame functions are used, so no Python runs on the executors.
"""

from __future__ import annotations

import string
from collections.abc import Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nearshelf.operators.joins import lookup_join
from nearshelf.sources.scratch import materialize_table

ALLOW, BLOCK = "allow", "block"

# Control characters that pad the start and end of a URL.
_START, _END = "\x02", "\x03"
# The lowest-order model backs off to a uniform distribution over this many characters.
_ALPHABET_SIZE = 256
# Log ratios are summed as integer multiples of this unit, so the sum is order-independent.
_RATIO_UNIT = 1e-9
_CALIBRATE_EVERY = 5
_MIN_VARIANCE = 1e-4


class Rule(NamedTuple):
    """A verdict for a host and its subdomains, applied to paths that start with ``path``."""

    verdict: str
    host: str
    path: str = "/"


@dataclass(frozen=True)
class UrlParams:
    """URL model parameters.

    A context has up to ``max_context`` characters and is used if it occurs at least
    ``min_context_count`` times. Log ratios of the ``broadcast_grams`` most frequent n-grams are
    broadcast and the rest are joined separately; this does not affect results.
    """

    max_context: int = 3
    min_context_count: int = 2
    broadcast_grams: int = 500_000

    def __post_init__(self) -> None:
        if (
            self.max_context < 0
            or self.min_context_count < 1
            or self.broadcast_grams < 0
        ):
            raise ValueError(
                f"min_context_count must be positive, and no size negative: {self}"
            )


@dataclass(frozen=True)
class UrlModel:
    """Counts for both Markov models, and the linear calibration from log ratio to log odds."""

    params: UrlParams
    grams: DataFrame
    contexts: DataFrame
    slope: float = 1.0
    midpoint: float = 0.0


def filter_urls(
    pages: DataFrame,
    rules: Sequence[Rule],
    model: UrlModel | None = None,
    *,
    url_col: str = "url",
    min_allow_chance: float = 0.5,
) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``log_ratio``, ``allow_chance`` and ``verdict``.

    A matching rule sets the verdict. Otherwise, a URL is blocked if its ``allow_chance`` is below
    ``min_allow_chance``. If no ``model`` is given, one is fitted on the URLs labelled by the rules.
    Null URLs are treated as empty, and duplicate rows get the same result.
    """
    model = model or fit_url_model(
        apply_rules(pages.select(F.col(url_col).alias("url")), rules),
        verdict_col="verdict",
    )
    labelled = apply_rules(
        score_urls(pages, model, url_col=url_col), rules, url_col=url_col
    )
    model_verdict = F.when(F.col("allow_chance") < min_allow_chance, BLOCK).otherwise(
        ALLOW
    )
    return labelled.withColumn("verdict", F.coalesce("verdict", model_verdict))


def apply_rules(
    pages: DataFrame, rules: Sequence[Rule], *, url_col: str = "url"
) -> DataFrame:
    """Add ``host``, ``path``, and the longest matching ``rule`` and its ``verdict`` (null if none).

    The host extends from the first '://' to the next '/', '?' or '#', with A-Z lowercased. The path
    extends from there to '?' or '#'. Both are empty if there is no '://'. Block rules win ties.
    """
    if invalid_verdicts := {rule.verdict for rule in rules} - {ALLOW, BLOCK}:
        raise ValueError(f"A rule must allow or block, got {sorted(invalid_verdicts)}")
    host, path = (
        F.regexp_extract(_clean_url_column(url_col), "://([^/?#]*)([^?#]*)", group)
        for group in (1, 2)
    )
    host = F.translate(host, string.ascii_uppercase, string.ascii_lowercase)
    dotted_host = F.concat(F.lit("."), "host")
    url_path = F.col("path")
    sorted_rules = sorted(
        rules, key=lambda rule: (-len(rule.host + rule.path), rule.verdict != BLOCK)
    )
    matches = [
        dotted_host.endswith(f".{r.host.lower()}") & url_path.startswith(r.path)
        for r in sorted_rules
    ]

    def select_first_match(values: Sequence[str]) -> Column:
        return F.coalesce(*map(F.when, matches, values), F.lit(None).cast("string"))

    return pages.withColumns({"host": host, "path": path}).withColumns(
        {
            "rule": select_first_match(
                [rule.host + rule.path for rule in sorted_rules]
            ),
            "verdict": select_first_match([rule.verdict for rule in sorted_rules]),
        }
    )


def fit_url_model(
    labelled: DataFrame,
    params: UrlParams = UrlParams(),
    *,
    url_col: str = "url",
    verdict_col: str = "verdict",
) -> UrlModel:
    """Fit one language model on the distinct allowed URLs and one on the distinct blocked URLs.

    For calibration, a 20% holdout set is scored with counts from the remaining URLs, and each
    class's scores are modelled as Gaussians with equal variance and priors. Rows with a null or
    unknown verdict are ignored. If either class is missing, every probability is 0.5.
    """
    examples = materialize_table(
        labelled.select(
            _clean_url_column(url_col).alias("url"), F.col(verdict_col).alias("verdict")
        )
        .filter(F.col("verdict").isin(ALLOW, BLOCK))
        .distinct()
        .withColumn("aside", F.pmod(F.xxhash64("url"), F.lit(_CALIBRATE_EVERY)) == 0)
    )
    max_order_counts = materialize_table(
        examples.select(
            "verdict", "aside", _explode_ngrams("url", params).alias("gram")
        )
        .groupBy("gram", "aside")
        .agg(
            *(
                F.count_if(F.col("verdict") == label).alias(label)
                for label in (ALLOW, BLOCK)
            )
        )
    )
    model = _add_lower_order_ngrams(max_order_counts, params)
    if examples.select("verdict").distinct().count() < 2:
        return replace(model, slope=0.0)

    calibration_model = _add_lower_order_ngrams(
        max_order_counts.filter(~F.col("aside")), params
    )
    holdout_scores = score_urls(examples.filter("aside"), calibration_model).groupBy(
        "verdict"
    )
    moments = sorted(
        holdout_scores.agg(F.avg("log_ratio"), F.var_pop("log_ratio")).collect()
    )
    if len(moments) < 2:
        return model
    (_, allowed_mean, allowed_variance), (_, blocked_mean, blocked_variance) = moments
    variance = max((allowed_variance + blocked_variance) / 2, _MIN_VARIANCE)
    slope = max(allowed_mean - blocked_mean, 0) / variance
    midpoint = (allowed_mean + blocked_mean) / 2
    return replace(model, slope=round(slope, 6), midpoint=round(midpoint, 9))


def score_urls(pages: DataFrame, model: UrlModel, *, url_col: str = "url") -> DataFrame:
    """Add ``log_ratio`` and the calibrated probability ``allow_chance``.

    ``log_ratio`` is the log-likelihood ratio averaged over a URL's characters and end marker. Each
    distinct URL is scored once and each distinct n-gram is smoothed once. The most frequent n-grams
    are broadcast, so only rare ones are shuffled, which avoids skew from hot keys.
    """
    url_hash = F.unhex(F.md5(_clean_url_column(url_col)))
    urls = pages.select(
        url_hash.alias("key"), _clean_url_column(url_col).alias("url")
    ).distinct()
    url_ngrams = materialize_table(urls).select(
        "key", _explode_ngrams("url", model.params).alias("gram")
    )
    ratios = materialize_table(
        _add_log_ratios(url_ngrams.groupBy("gram").count(), model)
    )
    frequent_ngrams = ratios.orderBy(F.desc("count"), "gram").limit(
        model.params.broadcast_grams
    )
    frequent_ngrams = F.broadcast(materialize_table(frequent_ngrams.drop("count")))
    rare_ngrams = lookup_join(
        url_ngrams.join(frequent_ngrams, "gram", "anti"), ratios.drop("count"), ["gram"]
    )
    scores = (
        url_ngrams.join(frequent_ngrams, "gram")
        .unionByName(rare_ngrams)
        .groupBy("key")
        .agg((F.sum("units") * _RATIO_UNIT / F.count("*")).alias("log_ratio"))
    )
    keyed_pages = pages.select(url_hash.alias("key"), F.struct("*").alias("row"))
    log_odds = model.slope * (F.col("log_ratio") - model.midpoint)
    scored_row = F.col("row").withField("log_ratio", F.col("log_ratio"))
    scored_row = scored_row.withField("allow_chance", 1 / (1 + F.exp(-log_odds)))
    return (
        lookup_join(keyed_pages, scores, ["key"])
        .select(scored_row.alias("row"))
        .select("row.*")
    )


def _clean_url_column(name: str) -> Column:
    return F.coalesce(F.make_valid_utf8(F.col(name).cast("string")), F.lit(""))


def _explode_ngrams(url_col: str, params: UrlParams) -> Column:
    """Explode a URL into one maximum-order n-gram per character, including the end marker."""
    padded = F.concat(F.lit(_START * params.max_context), F.lower(url_col), F.lit(_END))
    lookahead_pattern = f"(?s)(?=(.{{{params.max_context + 1}}}))."
    return F.explode(F.regexp_extract_all(padded, F.lit(lookahead_pattern)))


def _add_lower_order_ngrams(max_order_counts: DataFrame, params: UrlParams) -> UrlModel:
    """Count n-grams of every order, and the total and distinct continuations of each context."""
    suffixes = [
        F.right("gram", F.lit(size + 1)) for size in range(params.max_context + 1)
    ]
    ngram_counts = materialize_table(
        max_order_counts.select(
            F.explode(F.array(*suffixes)).alias("ending"), ALLOW, BLOCK
        )
        .groupBy("ending")
        .agg(F.sum(ALLOW).alias(ALLOW), F.sum(BLOCK).alias(BLOCK))
    )
    contexts = ngram_counts.groupBy(
        F.left("ending", F.length("ending") - 1).alias("context")
    ).agg(
        *(F.sum(label).alias(f"{label}_total") for label in (ALLOW, BLOCK)),
        *(
            F.count_if(F.col(label) > 0).alias(f"{label}_kinds")
            for label in (ALLOW, BLOCK)
        ),
    )
    return UrlModel(params, ngram_counts, materialize_table(contexts))


def _add_log_ratios(ngrams: DataFrame, model: UrlModel) -> DataFrame:
    """Add ``units``: the fixed-point log-likelihood ratio of each ``gram``'s last character.

    Starting from the empty context, each context that meets ``min_context_count`` is interpolated
    with the shorter ones using Witten-Bell smoothing, so the effective order varies by character.
    """
    labels = (ALLOW, BLOCK)
    input_cols = ngrams.columns
    df = ngrams.withColumns(
        {f"{label}_chance": F.lit(1 / _ALPHABET_SIZE) for label in labels}
    )
    for size in range(model.params.max_context + 1):
        suffix = F.right("gram", F.lit(size + 1))
        df = df.withColumns({"ending": suffix, "context": F.left(suffix, F.lit(size))})
        df = lookup_join(
            df, model.grams.filter(F.length("ending") == size + 1), ["ending"], "left"
        )
        df = lookup_join(
            df, model.contexts.filter(F.length("context") == size), ["context"], "left"
        )
        df = df.select(
            *input_cols,
            *(_interpolated_probability(label, model.params) for label in labels),
        )
    log_ratio = F.log(f"{ALLOW}_chance") - F.log(f"{BLOCK}_chance")
    return df.select(
        *input_cols, F.rint(log_ratio / _RATIO_UNIT).cast("bigint").alias("units")
    )


def _interpolated_probability(label: str, params: UrlParams) -> Column:
    lower_order_prob, total, n_distinct = (
        F.col(f"{label}_{name}") for name in ("chance", "total", "kinds")
    )
    interpolated = (F.coalesce(label, F.lit(0)) + n_distinct * lower_order_prob) / (
        total + n_distinct
    )
    prob = F.when(total >= params.min_context_count, interpolated).otherwise(
        lower_order_prob
    )
    return prob.alias(f"{label}_chance")
