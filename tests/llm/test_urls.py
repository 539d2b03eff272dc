"""Tests for URL rules, word segmentation and naive Bayes classification. All URLs are synthetic."""

from __future__ import annotations

import re
from collections import Counter
from itertools import pairwise, product
from math import log
from random import Random

import pytest

from cartquote.llm import queries, segmentation, urls
from tests.llm.samples import sort_rows, table

BENIGN_WORDS = "garden recipe library museum weather railway".split()
SPAM_WORDS = "casino jackpot poker bonus lucky spins".split()


def generate_labeled_sites(seed: int, count: int) -> list[tuple[str, bool]]:
    rng, sites = Random(seed), []
    for i in range(count):
        words = SPAM_WORDS if i % 3 == 0 else BENIGN_WORDS
        name = "".join([*rng.sample(words, 2), rng.choice(["world", "online"])])
        sites.append(
            (f"https://{name}.test/{rng.choice(words)}/{i}", words is SPAM_WORDS)
        )
    return sites


@pytest.fixture(scope="module")
def unigrams(spark):
    texts = [(" ".join([*BENIGN_WORDS, *SPAM_WORDS, "world", "online"] * 50),), (None,)]
    return segmentation.count_words(table(spark, "text string", texts))


@pytest.fixture(scope="module")
def model(spark, unigrams):
    labeled_urls = [
        *generate_labeled_sites(1, 90),
        (None, True),
        ("https://casino.test/", None),
    ]
    return urls.train_on_labels(
        table(spark, "url string, is_blocked boolean", labeled_urls), unigrams
    )


@pytest.fixture(scope="module")
def judge(spark, model):
    rules = spark.sql(
        f"{queries.URL_RULES_SQL} UNION ALL VALUES ('net', '/es/', 'allow')"
    )

    def classify_rows(rows: list[tuple]) -> list:
        pages = table(spark, "page_id long, url string", rows)
        return urls.classify_urls(pages, rules, model).collect()

    return classify_rows


def test_segmentation_finds_minimum_cost_split(spark):
    counts = {"ab": 9000, "aba": 700, "ba": 4000, "bab": 90, "bb": 5}
    text = " ".join(word for word, count in counts.items() for _ in range(count))
    unigrams = segmentation.count_words(table(spark, "text string", [(text,)]))
    names = ["".join(letters) for letters in product("ab", repeat=7)]
    names_df = table(
        spark, "name string", [(name,) for name in [*names, *names, None, ""]]
    )
    result = segmentation.segment_names(names_df, unigrams).collect()

    def cost(words) -> float:
        return sum(
            log(unigrams.total / counts.get(w, 10.0 ** (1 - len(w)))) for w in words
        )

    assert sorted(row.name for row in result) == names
    for name, words in result:
        splits = (
            [0, *(n for n in range(1, 7) if mask >> n & 1), 7]
            for mask in range(0, 128, 2)
        )
        min_cost = min(
            cost(name[a:b] for a, b in pairwise(offsets)) for offsets in splits
        )
        assert "".join(words) == name and cost(words) == pytest.approx(min_cost)


def test_held_out_hosts_are_classified_by_url_words(judge):
    sites = generate_labeled_sites(2, 60)
    verdicts = {
        row.page_id: row.verdict
        for row in judge(list(enumerate(url for url, _ in sites)))
    }
    assert [verdicts[n] == "block" for n in range(60)] == [
        is_blocked for _, is_blocked in sites
    ]


def test_log_odds_match_reference_naive_bayes_at_any_word_position(judge):
    word_pattern = "|".join([*BENIGN_WORDS, *SPAM_WORDS, "world", "online", "test"])
    host_words = {
        (url.split("/")[2], word, is_blocked)
        for url, is_blocked in generate_labeled_sites(1, 90)
        for word in re.findall(word_pattern, url)
    }
    counts = Counter(row[1:] for row in host_words)
    class_totals = Counter([True, False, *(r[2] for r in host_words)])
    host_counts = Counter(
        [True, False, *(label for _, label in {row[::2] for row in host_words})]
    )

    def likelihood(word, label):
        return counts[word, label] / class_totals[label] + 0.1 / class_totals.total()

    test_urls = [url for url, _ in generate_labeled_sites(3, 20)] + [
        f"https://q.test/{'q' * 60}jackpot"
    ]
    for row in judge(list(enumerate(test_urls))):
        words = re.findall(word_pattern, test_urls[row.page_id])
        log_ratio = sum(
            log(likelihood(word, True) / likelihood(word, False)) for word in words
        )
        assert row.log_odds == pytest.approx(
            log_ratio + log(host_counts[True] / host_counts[False]), abs=1e-3
        )


def test_zero_log_odds_are_allowed_and_long_words_are_not_split(spark):
    long_word = "rindfleischetikettierungsgesetz"
    unigrams = segmentation.count_words(
        table(spark, "text string", [(f"{long_word} shop",)])
    )
    odds = table(spark, "word string, odds double", [(long_word, 2.0), ("shop", -2.0)])
    model = urls.UrlModel(unigrams, odds.select("word", "odds"), 0.0)
    rows = [(1, f"http://{long_word}shop/"), (2, f"http://{long_word}{long_word}shop/")]
    pages = table(spark, "page_id long, url string", rows)
    rules = spark.sql(queries.URL_RULES_SQL)
    result = sorted(urls.classify_urls(pages, rules, model).collect())
    assert [(row.log_odds, row.verdict) for row in result] == [
        (0, "allow"),
        (2, "block"),
    ]


def test_hosts_without_blocklisted_words_are_blocked_by_cooccurrence(spark):
    def create_pages_df(sites):
        title = f"<title>{' '.join(BENIGN_WORDS + SPAM_WORDS)}</title>"
        rows = [(page_id, url, title) for page_id, (url, _) in enumerate(sites)]
        return table(spark, "page_id long, url string, html string", rows)

    held_out = [
        ("https://luckyspins.org/", True),
        ("https://spinsbonusclub.org/", True),
    ]
    held_out += [
        ("https://gardenmuseum.org/", False),
        ("https://weatherclub.org/", False),
    ]
    train_df = create_pages_df(generate_labeled_sites(1, 90))
    model = urls.train_on_words(train_df, urls.count_page_unigrams(train_df))
    result = urls.classify_urls(
        create_pages_df(held_out), spark.sql(queries.URL_RULES_SQL), model
    ).collect()
    assert [row.verdict == "block" for row in sorted(result)] == [
        site[1] for site in held_out
    ]
    assert not any(word in url for url, _ in held_out for word in urls.UNWANTED_WORDS)


def test_longest_rule_takes_precedence_and_malformed_urls_are_allowed(judge):
    cases = [
        ("http://CASINO.com/x?y#z", "casino.com", "/x", "com/", "allow"),
        (
            "http://m.example.com/en/1",
            "m.example.com",
            "/en/1",
            "example.com/en/",
            "block",
        ),
        (
            "x://a.www.example.com/en/",
            "a.www.example.com",
            "/en/",
            "www.example.com/en/",
            "allow",
        ),
        ("http://myexample.com/en/1", "myexample.com", "/en/1", "com/", "allow"),
        ("http://net/es/", "net", "/es/", "net/es/", "block"),
        ("http://É.net/ES/", "É.net", "/ES/", None, "allow"),
        (
            "http://luckycasino.com?to=http://a.com/",
            "luckycasino.com",
            "",
            None,
            "block",
        ),
        (
            "http://a.org/%zz" + "q" * 50_000,
            "a.org",
            "/%zz" + "q" * 50_000,
            None,
            "allow",
        ),
        ("example.com/en/", "", "", None, "allow"),
        *[(None, "", "", None, "allow")] * 2,
    ]
    result = judge([(None, case[0]) for case in cases])
    assert sort_rows(row[1:5] for row in result) == sort_rows(
        case[1:] for case in cases
    )


def test_empty_input_returns_no_rows(spark):
    pages = table(spark, "page_id long, url string, html string", [])
    model = urls.train_on_words(pages, urls.count_page_unigrams(pages))
    assert (
        urls.classify_urls(
            pages, spark.sql(queries.URL_RULES_SQL).limit(0), model
        ).collect()
        == []
    )


def test_sample_hosts_without_matching_rule_are_blocked_if_spam(spark, sample_folder):
    result = (
        queries.url_filter_decisions(spark, sample_folder(0.1))
        .where("rule IS NULL")
        .collect()
    )
    assert {(row.verdict, "-" in row.host) for row in result} == {
        ("allow", False),
        ("block", True),
    }
