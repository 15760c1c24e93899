"""Test URL rules on known cases and the Markov models against a reference implementation."""

import math
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from nearshelf.llm.queries import URL_RULES
from nearshelf.llm.url_filter import (
    Rule,
    UrlParams,
    apply_rules,
    filter_urls,
    fit_url_model,
)
from tests.llm.samples import collect_sorted
from tests.support.frames import make_df

# All URLs in this module are synthetic test data.
GOOD_WORDS = "garden library recipe history museum river".split()
BAD_WORDS = "xx-bets 777win pillz fr33-cash clickz".split()


def pages(spark, urls):
    return make_df(spark, list(enumerate(urls)), "page_id bigint, url string")


def make_synthetic_urls(words, count, seed):
    rng = random.Random(seed)
    return [
        f"https://{rng.choice(words)}.example/{rng.choice(words)}/{rng.randrange(99)}"
        for _ in range(count)
    ]


def log_likelihood(training_urls, url):
    """Return the URL's mean log-likelihood per character, with Witten-Bell smoothing.

    Uses contexts of up to three characters that occur at least twice in the training data.
    """

    def get_transitions(text):
        padded = f"\x02\x02\x02{text.lower()}\x03"
        return [(padded[n - 3 : n], padded[n]) for n in range(3, len(padded))]

    transition_counts = defaultdict(Counter)
    for context, character in (
        t for text in set(training_urls) for t in get_transitions(text)
    ):
        for start in range(4):
            transition_counts[context[start:]][character] += 1
    total = 0
    for context, character in get_transitions(url):
        prob = 1 / 256
        for counts in (transition_counts[context[start:]] for start in (3, 2, 1, 0)):
            if counts.total() >= 2:
                prob = (counts[character] + len(counts) * prob) / (
                    counts.total() + len(counts)
                )
        total += math.log(prob)
    return total / (len(url) + 1)


def test_longest_matching_rule_takes_precedence(spark):
    expected = {
        "http://A.Example.NET/en/1?q=/#x": (
            "a.example.net",
            "/en/1",
            "example.net/en/",
            "allow",
        ),
        "http://example.net/EN/": ("example.net", "/EN/", "net/", "block"),
        "http://badexample.net/en/": ("badexample.net", "/en/", "net/", "block"),
        "http://net/": ("net", "/", "net/", "block"),
        "http://planet/": ("planet", "/", None, None),
        "http://a.net": ("a.net", "", None, None),
        "http://a.net:80/": ("a.net:80", "/", None, None),
        "http://example.com/de": ("example.com", "/de", None, None),
        "x://É.org?to=http://b.org/fr/": ("É.org", "", None, None),
        "://a.org/fr/\nmore#": ("a.org", "/fr/\nmore", "org/fr/", "allow"),
        "example.net/en/": ("", "", None, None),
        None: ("", "", None, None),
    }
    rows = collect_sorted(apply_rules(pages(spark, expected), URL_RULES), "page_id")
    assert {row.url: row[2:] for row in rows} == expected


def test_block_rule_wins_ties_and_invalid_verdict_raises(spark):
    rules = [Rule("allow", "a.example"), Rule("block", "a.example")]
    assert (
        apply_rules(pages(spark, ["x://a.example/"]), rules).first().verdict == "block"
    )
    with pytest.raises(ValueError, match="allow or block"):
        apply_rules(pages(spark, []), [Rule("maybe", "example")])


def test_log_ratios_match_reference_and_classify_unseen_urls_without_python_udfs(spark):
    good = make_synthetic_urls(GOOD_WORDS, 60, 1)
    bad = make_synthetic_urls(BAD_WORDS, 60, 2)
    labelled = [(url, "allow") for url in good + good[:9]] + [
        (url, "block") for url in bad
    ]
    labelled = make_df(spark, [*labelled, ("x", None)], "url string, verdict string")
    model = fit_url_model(labelled, UrlParams(broadcast_grams=40))
    urls = [
        *make_synthetic_urls(GOOD_WORDS, 15, 3),
        *make_synthetic_urls(BAD_WORDS, 15, 4),
    ]
    urls += [None, "", "ÄÖ 🙂\n", "https://river.example/" + "long/" * 20_000, urls[0]]
    name_collision_df = pages(spark, urls).withColumns(
        {"key": F.lit(1), "log_ratio": F.lit("x")}
    )
    classified_df = filter_urls(name_collision_df, [], model)
    rows = collect_sorted(classified_df, "page_id")
    assert [row.log_ratio for row in rows] == pytest.approx(
        [
            log_likelihood(good, url or "") - log_likelihood(bad, url or "")
            for url in urls
        ],
        abs=1e-8,
    )
    assert [row.verdict for row in rows[:30]] == ["allow"] * 15 + ["block"] * 15
    assert {row.key for row in rows} == {1}
    plan = classified_df._jdf.queryExecution().executedPlan().toString()
    assert not any(word in plan for word in ("Python", "Arrow", "Pandas"))


def test_only_rules_block_when_a_training_class_is_missing(spark):
    urls = ["http://a.net/1", "http://a.com/1", None]
    rows = collect_sorted(filter_urls(pages(spark, urls), URL_RULES), "page_id")
    assert [row.verdict for row in rows] == ["block", "allow", "allow"]
