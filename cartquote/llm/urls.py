"""Allow or block pages by URL, using rules first and a word-based classifier as the fallback.

Host and path are segmented into words with a unigram model and scored with multinomial naive Bayes.
Vocabulary, weights and rules are joined as tables, so none has to fit on one machine. Training
counts each word once per host, so that hosts with many pages do not dominate the model.

Every input row gives one output row, including duplicates and null ids. A null URL, or one
without ``://``, has an empty host and path. The model allows a URL with no known words or with
even odds. Ties between equally long rules resolve to blocking. Long URLs are not truncated.
Empty input gives empty output, and result columns overwrite ``keep`` columns of the same name.
"""

from __future__ import annotations

import string
from collections.abc import Sequence
from math import log
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    bool_or,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    count_distinct,
    create_map,
    explode,
    lit,
    lower,
    md5,
    regexp_extract,
    regexp_extract_all,
    size,
    split,
    struct,
    substring_index,
    translate,
    try_url_decode,
    unhex,
)

from cartquote.functions.columns import named_columns, union_all
from cartquote.llm.frames import sanitize_text
from cartquote.llm.segmentation import Unigrams, count_words, segment_names
from cartquote.plans.joins import build_lookup_table
from cartquote.plans.scratch import materialize

# Words in the names of gambling, adult, drug, advertising and piracy sites.
UNWANTED_WORDS = """
    casino casinos poker bets betting slots jackpot roulette gambling lottery
    porn xxx adult escort escorts nude erotic hentai
    pills viagra cialis steroids
    ads adserver popunder clickbait spam scam phishing malware
    warez torrent torrents keygen
""".split()

# Words common in host names, regardless of the page language.
_SITE_WORDS = """
    www blog shop store news mail web site online home my the best top free cheap buy get win play
    live daily world city book books food travel sport sports game games music video photo health
    school tech data cloud market money bonus club hub zone example
""".split()

_HOST_PATH_PATTERN = r"://([^/?#]*+)([^?#]*+)"
_SMOOTHING = 0.1


class UrlModel(NamedTuple):
    """The unigrams, a table of each ``word``'s log ``odds`` of blocking, and the prior log odds."""

    unigrams: Unigrams
    word_odds: DataFrame
    prior: float


def extract_host(url_col: str = "url") -> Column:
    """Extract the host, from the first ``://`` up to ``/``, ``?`` or ``#``, lowercasing ASCII."""
    host = regexp_extract(sanitize_text(url_col), _HOST_PATH_PATTERN, 1)
    return translate(host, string.ascii_uppercase, string.ascii_lowercase).alias("host")


def extract_path(url_col: str = "url") -> Column:
    """Extract the path, from the end of the host up to ``?`` or ``#``."""
    return regexp_extract(sanitize_text(url_col), _HOST_PATH_PATTERN, 2).alias("path")


def count_page_unigrams(pages: DataFrame) -> Unigrams:
    """Count the words in each page's title and the hyphenated words in its ``url``."""
    title = regexp_extract(sanitize_text("html"), r"(?i)<title[^<>]*+>([^<]*+)", 1)
    hyphenated_words = regexp_extract_all(
        sanitize_text("url"), lit(r"(?<!\p{L})\p{L}++(?:[-_]\p{L}++)++"), 0
    )
    texts = pages.select(concat_ws(" ", title, hyphenated_words).alias("text"))
    return count_words(texts, [*UNWANTED_WORDS, *_SITE_WORDS])


def train_on_labels(labelled_urls: DataFrame, unigrams: Unigrams) -> UrlModel:
    """Fit a model to rows of ``url`` and ``is_blocked``, ignoring null labels."""
    addresses = labelled_urls.where("is_blocked IS NOT NULL").select(
        extract_host(), extract_path(), "is_blocked"
    )
    host_words = _tokenize_addresses(addresses, unigrams).select(
        "host", "word", "is_blocked"
    )
    return _fit_naive_bayes(host_words.distinct(), unigrams)


def train_on_words(
    pages: DataFrame, unigrams: Unigrams, unwanted_words: Sequence[str] = UNWANTED_WORDS
) -> UrlModel:
    """Fit a model on weak labels: a host is blocked if its name has any of ``unwanted_words``.

    The model then learns which other host and path words co-occur with those words.
    """
    host_words = materialize(
        _tokenize_addresses(pages.select(extract_host(), extract_path()), unigrams)
        .groupBy("host", "word")
        .agg(
            bool_or(col("in_host") & col("word").isin(*unwanted_words)).alias(
                "is_unwanted"
            )
        )
    )
    labels = build_lookup_table(host_words, ["host"], is_blocked="bool_or(is_unwanted)")
    return _fit_naive_bayes(host_words.join(labels, "host"), unigrams)


def classify_urls(
    pages: DataFrame,
    rules: DataFrame,
    model: UrlModel,
    keep: Sequence[str] = ("page_id",),
) -> DataFrame:
    """Return the ``keep`` columns and each ``url``'s ``host``, ``path``, ``rule`` and ``verdict``.

    ``rules`` has a ``host``, ``path`` and ``verdict``; rows with nulls are ignored. A rule matches
    its host and all subdomains by path prefix, and the longest match takes precedence.
    ``log_odds`` is the model's score: above 0 it favours blocking, and it is null if all words are
    out of vocabulary.
    """
    address_cols = ["host", "path"]
    addresses = materialize(pages.select(extract_host(), extract_path()).distinct())
    scored_words = _tokenize_addresses(addresses, model.unigrams).join(
        model.word_odds, "word"
    )
    address_lookup = build_lookup_table(
        union_all(
            [scored_words.select("address", "odds"), _match_rules(addresses, rules)]
        ),
        ["address"],
        log_odds=f"{model.prior}D + sum(odds)",
        best="max(struct(length(rule), verdict, rule))",
    )
    result_exprs = {
        "rule": "best.rule",
        "verdict": "coalesce(best.verdict, IF(log_odds > 0, 'block', 'allow'))",
        "log_odds": "log_odds",
    }
    passthrough_cols = [
        name for name in keep if name.lower() not in {*address_cols, *result_exprs}
    ]
    return (
        pages.select(
            struct(*passthrough_cols).alias("kept"), extract_host(), extract_path()
        )
        .withColumn("address", _address_key())
        .join(address_lookup, "address", "left")
        .select("kept.*", *address_cols, *named_columns(**result_exprs))
    )


def _address_key() -> Column:
    """Hash host and path into a compact join key, to avoid repeating a long path for every word."""
    return unhex(md5(concat("host", "path")))


def _match_rules(addresses: DataFrame, rules: DataFrame) -> DataFrame:
    valid_rules = rules.selectExpr(
        "lower(host) AS domain", "path AS prefix", "verdict"
    ).dropna()
    max_depth = valid_rules.agg(F.max(size(split("domain", r"\.")))).first()[0] or 1
    domains = [
        substring_index("host", ".", -depth) for depth in range(1, max_depth + 1)
    ]
    return (
        addresses.withColumn("domain", explode(array_distinct(array(*domains))))
        .join(valid_rules, "domain")
        .where("startswith(path, prefix)")
        .select(
            _address_key().alias("address"),
            *named_columns(rule="concat(domain, prefix)"),
            "verdict",
        )
    )


def _tokenize_addresses(addresses: DataFrame, unigrams: Unigrams) -> DataFrame:
    """Return one row per ``word`` of each ``address``, with ``in_host`` and a hashed ``host``."""

    def extract_tokens(text: Column) -> Column:
        return regexp_extract_all(lower(text), lit(r"\p{L}++"), 0)

    path = coalesce(try_url_decode("path"), "path")
    tokens = (
        addresses.withColumns(
            {
                "address": _address_key(),
                "parts": create_map(
                    lit(True),
                    extract_tokens(col("host")),
                    lit(False),
                    extract_tokens(path),
                ),
                "host": unhex(md5("host")),
            }
        )
        .selectExpr("* EXCEPT (parts, path)", "explode(parts) AS (in_host, names)")
        .selectExpr("* EXCEPT (names)", "explode(names) AS name")
    )
    segmented = tokens.join(segment_names(tokens, unigrams), "name")
    return segmented.selectExpr("* EXCEPT (name, words)", "explode(words) AS word")


def _fit_naive_bayes(host_words: DataFrame, unigrams: Unigrams) -> UrlModel:
    """Fit naive Bayes from one row per ``host``, ``word`` and class.

    Each class is smoothed in proportion to its size, so rare words favour neither class and the
    vocabulary size cancels out. Odds are stored as decimals, so that their sums do not depend on
    row order.
    """
    host_words = materialize(host_words.select("host", "word", "is_blocked"))
    class_sizes = host_words.groupBy("is_blocked").agg(
        count_distinct("host") + 1, count("*") + 1
    )
    counts_by_class = {True: (1, 1), False: (1, 1)} | {
        row[0]: row[1:] for row in class_sizes.collect()
    }
    (blocked_hosts, blocked_words), (allowed_hosts, allowed_words) = (
        counts_by_class[True],
        counts_by_class[False],
    )
    smoothing = _SMOOTHING / (blocked_words + allowed_words)
    log_odds_expr = f"""CAST(log1p(count_if(is_blocked) / {smoothing * blocked_words}D)
        - log1p(count_if(NOT is_blocked) / {smoothing * allowed_words}D) AS decimal(8, 5))"""
    word_odds = materialize(
        host_words.groupBy("word").agg(*named_columns(odds=log_odds_expr))
    )
    return UrlModel(unigrams, word_odds, log(blocked_hosts / allowed_hosts))
