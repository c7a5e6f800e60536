"""Filter pages by URL using allow/block rules, falling back to boosted trees over URL features.

Feature extraction, training and inference all use Spark SQL; no Python runs on the executors.
"""

from __future__ import annotations

import string
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from duebook.functions.sql import columns, case_when, literal, map_lookup, full_match
from duebook.llm.boosting import BoostedTrees, BoostingParams, fit_boosted_trees
from duebook.llm.documents import sized_lookup
from duebook.llm.sampling import bounded_sample
from duebook.operators.joins import lookup_join
from duebook.operators.lineage import materialize_to_parquet

ALLOW, BLOCK = "allow", "block"

# Hostname keywords that indicate advertising, adult, gambling, drug and piracy sites.
BLOCKLIST_WORDS = (
    *(
        "ads",
        "adserver",
        "adult",
        "bet",
        "bets",
        "betting",
        "casino",
        "escort",
        "pharma",
        "pills",
        "poker",
    ),
    *("porn", "slots", "spam", "torrent", "tracker", "viagra", "warez", "xxx"),
)

_HOST_AND_PATH = literal(r"://([^/?#]*)([^?#]*)")
_URL_PARTS = {
    "url": "coalesce(url, '')",
    "host": (
        f"translate(regexp_extract(coalesce(url, ''), {_HOST_AND_PATH}, 1), "
        f"'{string.ascii_uppercase}', '{string.ascii_lowercase}')"
    ),
    "path": f"regexp_extract(coalesce(url, ''), {_HOST_AND_PATH}, 2)",
}
# Common country-code second-level domains, such as com.br and co.uk.
_COUNTRY_SUFFIX = r"(?:ac|co|com|edu|gov|net|org)\.[a-z]{2}"
# Pseudocount for smoothing each suffix's block rate towards the global rate.
_PRIOR_EXAMPLES = 10


def _count(text: str, pattern: str) -> str:
    return f"regexp_count({text}, {literal(pattern)})"


def _digit_ratio(text: str) -> str:
    return f"{_count(text, '[0-9]')} / greatest(length({text}), 1)"


def _entropy(text: str) -> str:
    """Build SQL for the Shannon entropy of the text's characters, in bits."""
    symbols = f"array_distinct(regexp_extract_all({text}, '(?s).', 0))"
    probabilities = f"transform({symbols}, symbol -> 1 - length(replace({text}, symbol, '')) / length({text}))"
    return (
        f"aggregate({probabilities}, 0D, (bits, share) -> bits - share * log2(share))"
    )


def _suffix(host: str) -> str:
    """Build SQL for the host's TLD or two-label country suffix, ignoring userinfo, port and trailing dots."""
    hostname = f"trim(TRAILING '.' FROM substring_index(substring_index({host}, '@', -1), ':', 1))"
    tld, last_two_labels = (
        f"substring_index({hostname}, '.', {-n_labels})" for n_labels in (1, 2)
    )
    return (
        f"if({full_match(last_two_labels, _COUNTRY_SUFFIX)}, {last_two_labels}, {tld})"
    )


# Hash the suffix to a fixed-width join key, so the statistics rows stay small regardless of URL content.
_SUFFIX = f"xxhash64({_suffix('host')}) AS suffix"

LEXICAL_FEATURES = {
    "url_length": "length(url)",
    "host_length": "length(host)",
    "depth": _count("path", "[^/]+"),
    "host_labels": _count("host", "[^.]+"),
    "host_hyphens": _count("host", "-"),
    "digit_ratio": _digit_ratio("url"),
    "host_digit_ratio": _digit_ratio("host"),
    "entropy": _entropy("url"),
    "host_entropy": _entropy("host"),
    "parameters": _count("regexp_extract(url, '^[^?#]*[?]([^#]*)', 1)", "[^&;]+"),
    "suffix_length": f"length({_suffix('host')})",
}
FEATURES = (*LEXICAL_FEATURES, "suffix_share", "suffix_block_rate")


@dataclass(frozen=True)
class UrlRule:
    """A rule that assigns ``verdict`` to URLs on a lowercase ``host`` or its subdomains with the prefix ``path``."""

    verdict: str
    host: str
    path: str

    @property
    def name(self) -> str:
        return self.host + self.path


@dataclass(frozen=True)
class UrlClassifier:
    """Boosted trees over ``FEATURES``, per-suffix statistics, and the default ``block_rate`` for unseen suffixes."""

    trees: BoostedTrees
    suffixes: DataFrame
    block_rate: float


def label_urls(
    pages: DataFrame,
    rules: Sequence[UrlRule],
    blocklist_words: Sequence[str] = BLOCKLIST_WORDS,
) -> DataFrame:
    """Generate weak labels for each ``url``: ``blocked`` comes from its matching rule, or else from host keywords.

    Rules and keywords are not features, so the model learns what such URLs look like instead of memorizing the lists.
    """
    parsed_urls = pages.select(*columns(**_URL_PARTS))
    is_blocklisted = f"arrays_overlap(split(host, '[^a-z]+'), cast({literal(list(blocklist_words))} AS array<string>))"
    verdict = _rule_verdict(_matching_rule(rules), rules)
    return parsed_urls.selectExpr(
        "url", f"coalesce({verdict} = '{BLOCK}', {is_blocklisted}) AS blocked"
    )


def train_url_classifier(
    labelled_urls: DataFrame,
    max_examples: int = 50_000,
    boosting: BoostingParams = BoostingParams(),
) -> UrlClassifier:
    """Train a classifier from ``url`` and the boolean label ``blocked``.

    Suffix statistics use all labelled URLs; the trees are fitted on a sample of at most ``max_examples``.
    Rows without a URL or a label are dropped, and the rest are deduplicated. If no rows remain, every
    URL scores 0.5.
    """
    examples = materialize_to_parquet(
        labelled_urls.select("url", "blocked")
        .filter("url <> '' AND blocked IS NOT NULL")
        .distinct()
    )
    n_examples, block_rate = examples.selectExpr(
        "count(*)", "coalesce(avg(int(blocked)), 0)"
    ).first()
    parsed_urls = examples.select("blocked", *columns(**_URL_PARTS))
    prior = literal(_PRIOR_EXAMPLES * block_rate)
    aggregations = columns(
        suffix_share=f"count(*) / {n_examples}",
        suffix_block_rate=f"(count_if(blocked) + {prior}) / (count(*) + {_PRIOR_EXAMPLES})",
    )
    suffix_stats = sized_lookup(parsed_urls.groupBy(expr(_SUFFIX)).agg(*aggregations))
    sample = _with_features(
        bounded_sample(parsed_urls, "url", max_examples), suffix_stats, block_rate
    )
    trees = fit_boosted_trees(
        materialize_to_parquet(sample.select("blocked", *FEATURES)),
        FEATURES,
        "blocked",
        boosting,
    )
    return UrlClassifier(trees, suffix_stats, block_rate)


def classify_urls(
    pages: DataFrame,
    rules: Sequence[UrlRule],
    classifier: UrlClassifier,
    threshold: float = 0.5,
) -> DataFrame:
    """Return each page as a ``row`` struct with its URL's ``host``, ``path``, ``rule``, ``score`` and ``verdict``.

    The host follows the first ``://`` and is lowercased (ASCII only); the path runs from there to a ``?`` or
    ``#``. The longest matching rule sets the verdict, with ties going to the first. If no rule matches, the
    URL is blocked when the model's ``score`` exceeds ``threshold``. The pages are not shuffled unless the
    suffix table is too large to broadcast.

    A URL that is null, empty or missing ``://`` has an empty host and path, and falls back to the model.
    Long URLs are not truncated. Rows are classified independently, so duplicates and null ids are kept.
    Empty input returns no rows. Other columns, whatever their names, stay nested in ``row``.
    """
    parsed_urls = pages.select(*columns(row="struct(*)", **_URL_PARTS))
    scored = _with_features(
        parsed_urls, classifier.suffixes, classifier.block_rate
    ).select(
        "row",
        "host",
        "path",
        *columns(rule=_matching_rule(rules), score=classifier.trees.probability()),
    )
    model_verdict = f"if(score > {literal(float(threshold))}, '{BLOCK}', '{ALLOW}')"
    return scored.selectExpr(
        "*", f"coalesce({_rule_verdict('rule', rules)}, {model_verdict}) AS verdict"
    )


def filter_allowed_pages(
    pages: DataFrame, rules: Sequence[UrlRule], classifier: UrlClassifier
) -> DataFrame:
    """Return the pages that ``classify_urls`` allows, preserving all input columns."""
    return (
        classify_urls(pages, rules, classifier)
        .filter(f"verdict = '{ALLOW}'")
        .select("row.*")
    )


def _with_features(
    parsed_urls: DataFrame, suffix_stats: DataFrame, block_rate: float
) -> DataFrame:
    lexical_features = columns(
        **{name: f"double({feature})" for name, feature in LEXICAL_FEATURES.items()}
    )
    joined = lookup_join(
        parsed_urls.selectExpr("*", _SUFFIX), suffix_stats, ["suffix"], "left"
    )
    defaults = {"suffix_share": 0.0, "suffix_block_rate": block_rate}
    suffix_features = columns(
        **{
            name: f"coalesce({name}, {literal(value)})"
            for name, value in defaults.items()
        }
    )
    return joined.select(*parsed_urls.columns, *lexical_features, *suffix_features)


def _matching_rule(rules: Sequence[UrlRule]) -> str:
    conditions = {
        rule.name: f"endswith(concat('.', host), {literal(f'.{rule.host}')}) AND startswith(path, {literal(rule.path)})"
        for rule in sorted(rules, key=lambda rule: -len(rule.name))
    }
    return case_when(conditions) if rules else "string(NULL)"


def _rule_verdict(rule_expr: str, rules: Sequence[UrlRule]) -> str:
    return (
        map_lookup(rule_expr, {rule.name: rule.verdict for rule in reversed(rules)})
        if rules
        else "string(NULL)"
    )
