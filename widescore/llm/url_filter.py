"""Allow or block URLs by rule, falling back to boosted trees on lexical features when no rule matches.

Uses only DataFrame and SQL expressions. No Python runs on the executors, and classification needs no shuffle.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_remove,
    avg,
    broadcast,
    coalesce,
    col,
    count,
    explode,
    expr,
    greatest,
    lit,
    log2,
    regexp_extract,
    replace,
    right,
    split,
    struct,
    translate,
    when,
    xxhash64,
)

from widescore.functions.wide import quote_identifier
from widescore.llm.sql_boosting import ForestParams, fit_forest
from widescore.runtime import checkpoint

ALLOW, BLOCK = "allow", "block"

_HOST_AND_PATH = "://([^/?#]*)([^?#]*)"

# URL components that are target-encoded by block rate, each as a source column and an extraction regex.
_AFFIXES = {
    "top_domain": ("host", r"([^.]*)\z"),
    "domain": ("host", r"([^.]*\.[^.]*)\z"),
    "extension": ("path", r"\.([^./]*)\z"),
    "section": ("path", "^/([^/]*)"),
}
_MAX_AFFIX_LENGTH = 253


class Rule(NamedTuple):
    """An allow or block rule for a host and its subdomains, matching paths that start with ``path``."""

    verdict: str
    host: str
    path: str = "/"


@dataclass(frozen=True)
class UrlModel:
    """A SQL expression for a URL's log-odds of being blocked, and the affix rate lookup table for its features."""

    logit_sql: str
    affix_rates: DataFrame
    prior: float


def url_host(url: Column) -> Column:
    """Extract the host from the first ``://`` up to ``/``, ``?`` or ``#``, lowercasing A-Z; empty if absent."""
    return translate(
        regexp_extract(_url_string(url), _HOST_AND_PATH, 1),
        ascii_uppercase,
        ascii_lowercase,
    )


def url_path(url: Column) -> Column:
    """Extract the path after the host, up to ``?`` or ``#``; empty if there is no ``://``."""
    return regexp_extract(_url_string(url), _HOST_AND_PATH, 2)


def longest_matching_rule(host: Column, path: Column, rules: Sequence[Rule]) -> Column:
    """Return a ``(rule, verdict)`` struct for the longest matching rule, or null. Ties are broken by rule order."""
    matched_rule = when(
        lit(False), lit(None).cast("struct<rule:string,verdict:string>")
    )
    for rule in sorted(rules, key=lambda rule: -len(rule.host + rule.path)):
        if rule.verdict not in (ALLOW, BLOCK):
            raise ValueError(
                f"A verdict is '{ALLOW}' or '{BLOCK}', not {rule.verdict!r}"
            )
        is_match = (
            (host == rule.host) | host.endswith(f".{rule.host}")
        ) & path.startswith(rule.path)
        rule_struct = struct(
            lit(rule.host + rule.path).alias("rule"), lit(rule.verdict).alias("verdict")
        )
        matched_rule = matched_rule.when(is_match, rule_struct)
    return matched_rule


def label_by_rules(
    pages: DataFrame, rules: Sequence[Rule], url_col: str = "url"
) -> DataFrame:
    """Return ``(url, blocked)`` training examples; ``blocked`` is null where no rule matches."""
    verdict = longest_matching_rule(col("host"), col("path"), rules).verdict
    return _parse_urls(pages, url_col).select(
        "url", (verdict == BLOCK).alias("blocked")
    )


def train_url_model(
    labelled: DataFrame,
    url_col: str = "url",
    label_col: str = "blocked",
    params: ForestParams = ForestParams(),
    min_affix_share: float = 1e-4,
    smoothing: float = 20.0,
) -> UrlModel:
    """Fit boosted trees on all URLs with a true/false or 1/0 label. Null labels are skipped and duplicates are kept.

    An affix gets its own rate only if it covers at least ``smoothing`` examples and ``min_affix_share`` of the total.
    This guards against target leakage and bounds the size of the broadcast table.
    """
    label = col(label_col).cast("boolean").cast("int").alias("label")
    examples = checkpoint(
        _parse_urls(labelled, url_col, label).filter(col("label").isNotNull())
    )
    n_examples, prior = examples.agg(
        count("*"), coalesce(avg("label"), lit(0.0))
    ).first()
    affix_rates = checkpoint(
        examples.select("label", explode(array(*_affix_keys().values())).alias("key"))
        .groupBy("key")
        .agg(count("*").alias("n"), F.sum("label").alias("blocked"))
        .filter(col("n") >= max(smoothing, min_affix_share * n_examples))
        .select(
            "key",
            ((col("blocked") + smoothing * prior) / (col("n") + smoothing)).alias(
                "rate"
            ),
        )
    )
    features = checkpoint(
        _with_features(examples, affix_rates, prior).drop("url", "host", "path")
    )
    feature_cols = [name for name in features.columns if name != "label"]
    return UrlModel(
        fit_forest(features, feature_cols, "label", params), affix_rates, prior
    )


def classify_urls(
    pages: DataFrame,
    model: UrlModel,
    rules: Sequence[Rule] = (),
    url_col: str = "url",
    threshold: float = 0.5,
) -> DataFrame:
    """Add or replace the ``host``, ``path``, ``rule``, ``block_score`` and ``verdict`` columns.

    A matching rule sets the verdict; otherwise it is 'block' if the score exceeds ``threshold``. Null URLs are treated
    as empty: host and path are empty, no rule matches and the model is used. All rows are preserved, including
    duplicates. A model trained on no examples allows every URL.
    """
    parsed = _parse_urls(
        pages, url_col, struct(*map(quote_identifier, pages.columns)).alias("page")
    )
    score = expr(f"1 / (1 + exp(-({model.logit_sql})))")
    matched_rule = longest_matching_rule(col("host"), col("path"), rules)
    scored = _with_features(parsed, model.affix_rates, model.prior).withColumns(
        {"block_score": score, "fitted": matched_rule}
    )
    verdict = coalesce(
        "fitted.verdict", when(col("block_score") > threshold, BLOCK).otherwise(ALLOW)
    )
    added_cols = ["host", "path", "rule", "block_score", "verdict"]
    passthrough_cols = [
        col("page")[name].alias(name)
        for name in pages.columns
        if name.lower() not in added_cols
    ]
    return scored.withColumns({"rule": col("fitted.rule"), "verdict": verdict}).select(
        *passthrough_cols, *added_cols
    )


def lexical_features(url: Column, host: Column, path: Column) -> dict[str, Column]:
    """Return a URL's numeric lexical features, keyed by name."""
    length = F.length(url)

    def count_characters(text: Column, characters: str) -> Column:
        return F.length(text) - F.length(translate(text, characters, ""))

    def accumulate_entropy(acc: Column, character: Column) -> Column:
        probability = (length - F.length(replace(url, character))) / length
        return acc - probability * log2(probability)

    query = regexp_extract(url, r"^[^?#]*\?([^#]*)", 1)
    characters = array_remove(array_distinct(split(url, "")), "")
    return {
        "length": length,
        "host_length": F.length(host),
        "host_depth": count_characters(host, "."),
        "path_depth": count_characters(path, "/"),
        "host_hyphens": count_characters(host, "-"),
        "digit_ratio": count_characters(url, "0123456789") / greatest(length, lit(1)),
        "entropy": aggregate(characters, lit(0.0), accumulate_entropy),
        "n_parameters": when(query == "", 0).otherwise(
            count_characters(query, "&") + 1
        ),
    }


def _url_string(url: Column) -> Column:
    return coalesce(url.cast("string"), lit(""))


def _parse_urls(df: DataFrame, url_col: str, *extra_cols: Column) -> DataFrame:
    url = col(url_col)
    return df.select(
        _url_string(url).alias("url"),
        url_host(url).alias("host"),
        url_path(url).alias("path"),
        *extra_cols,
    )


def _affix_keys() -> dict[str, Column]:
    def extract_affix(column: str, pattern: str) -> Column:
        # Truncate the input for end-anchored patterns, which take quadratic time on very long strings.
        return regexp_extract(
            column if pattern[0] == "^" else right(column, lit(_MAX_AFFIX_LENGTH)),
            pattern,
            1,
        )

    return {
        name: xxhash64(lit(name), extract_affix(*spec))
        for name, spec in _AFFIXES.items()
    }


def _with_features(df: DataFrame, affix_rates: DataFrame, prior: float) -> DataFrame:
    for name, key in _affix_keys().items():
        rates = broadcast(affix_rates.toDF("key", f"{name}_rate"))
        df = (
            df.withColumn("key", key)
            .join(rates, "key", "left")
            .drop("key")
            .fillna(prior, [f"{name}_rate"])
        )
    return df.withColumns(lexical_features(col("url"), col("host"), col("path")))
