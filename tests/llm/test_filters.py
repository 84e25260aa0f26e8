"""Tests for repetition and URL filters against row-by-row reference implementations."""

from __future__ import annotations

import math
import random
from collections import Counter, defaultdict

import pytest

from emberline.llm import presets
from emberline.llm.repetition import RepetitionRules, apply_repetition_rules
from emberline.llm.url_filter import (
    UrlRule,
    apply_rules,
    classify_urls,
    log_likelihood_ratios,
)
from emberline.sources.tables import create_literal_df
from tests.llm.corpora import (
    LONG_TEXT,
    EDGE_CASE_TEXTS,
    documents,
    collect_sorted_dicts,
    with_conflicting_columns,
    split_words,
)


def reference_metrics(text: str | None) -> dict:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]

    def find_repeated_positions(ngram_size: int, skip: int) -> set[int]:
        ngram_starts = defaultdict(list)
        for pos in range(len(words) - ngram_size + 1):
            ngram_starts[tuple(words[pos : pos + ngram_size])].append(pos)
        starts = (
            pos
            for positions in ngram_starts.values()
            if len(positions) > 1
            for pos in positions[skip:]
        )
        return {pos + offset for pos in starts for offset in range(ngram_size)}

    word_chars = sum(map(len, words))
    line_chars = sum(map(len, lines))
    return {
        "n_words": len(words),
        "word_chars": word_chars,
        "n_symbols": sum(map((text or "").count, "#*$%&|<>")),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(find_repeated_positions(3, 0)),
        "line_coverage": (line_chars - sum(map(len, set(lines)))) / max(line_chars, 1),
        "ngram_coverage_7": sum(
            len(words[pos]) for pos in find_repeated_positions(7, 1)
        )
        / max(word_chars, 1),
    }


def test_repetition_metrics_match_brute_force(spark):
    rng = random.Random(0)
    random_texts = [
        "".join(rng.choices(["a ", "bé ", "<#>\n"], k=length)) for length in range(90)
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *random_texts,
        *random_texts[-3:],
        f"{LONG_TEXT} {LONG_TEXT[:500]}",
    ]
    docs = with_conflicting_columns(documents(spark, texts), "kept", "N_WORDS")
    for row in collect_sorted_dicts(apply_repetition_rules(docs)):
        assert (
            row.items()
            >= (reference_metrics(row["text"]) | {"_fields": "extra"}).items()
        )


def test_repetition_rules_at_threshold_boundaries(spark):
    def make_words(count: int, prefix: str = "w") -> str:
        return " ".join(f"{prefix}{i:03}" for i in range(count))

    cases = {
        make_words(49): ["min_words"],
        make_words(50): [],
        f"{make_words(90)} {make_words(10)}": [],
        f"{make_words(89)} {make_words(11)}": ["ngram_coverage_10"],
        " ".join(f"a b c {make_words(3, str(n))}" for n in range(10)): [],
        " ".join(f"a b c {make_words(2, str(n))}" for n in range(10)): ["repeat_words"],
        "\n".join(f"{'z' * 20}\n{make_words(5, str(n))}" for n in range(10)): [
            "line_coverage"
        ],
        None: ["min_words"],
    }
    for row in apply_repetition_rules(
        documents(spark, list(cases), [None] * 8)
    ).collect():
        assert (row.failed_rules, row.kept) == (cases[row.text], not cases[row.text])
        assert row.base_failed == bool(
            {"min_words", "repeat_words"} & set(row.failed_rules)
        )
    lenient_rules = RepetitionRules(min_words=0, max_ngram_coverage={})
    assert apply_repetition_rules(documents(spark, [None]), lenient_rules).first().kept
    assert apply_repetition_rules(documents(spark, [])).count() == 0


def pages(spark, urls: list):
    return create_literal_df(spark, list(enumerate(urls)), "page_id long, url string")


def test_longest_matching_url_rule_takes_precedence(spark):
    cases = {
        "https://A.Example.NET/en/1?x=/de/": (
            "a.example.net",
            "/en/1",
            "example.net/en/",
            "allow",
        ),
        "http://example.net/EN/": ("example.net", "/EN/", "net/", "block"),
        "http://myexample.net/en/": ("myexample.net", "/en/", "net/", "block"),
        "http://net/": ("net", "/", "net/", "block"),
        "http://a.net": ("a.net", "", None, None),
        "http://a.net?to=/en/": ("a.net", "", None, None),
        "http://a.net:80/": ("a.net:80", "/", None, None),
        "http://planet/": ("planet", "/", None, None),
        "://É.org/fr/a\nb#c://d.net/": ("É.org", "/fr/a\nb", "org/fr/", "allow"),
        "https://example.com/de/": ("example.com", "/de/", "example.com/de/", "block"),
        "example.net/en/": ("", "", None, None),
        None: ("", "", None, None),
    }
    rows = apply_rules(pages(spark, list(cases)), presets.URL_RULES).collect()
    assert {row.url: tuple(row[2:]) for row in rows} == cases
    tied_rules = [UrlRule("block", "b", "/x/"), UrlRule("allow", "a.b", "/")]
    assert (
        apply_rules(pages(spark, ["http://a.b/x/"]), tied_rules).first().rule == "a.b/"
    )


def test_log_likelihood_ratios_match_witten_bell_reference(spark):
    labels = {
        "abab": "allow",
        "abc🔥": "allow",
        "CCA": "block",
        "cc": "block",
        "": None,
        "zb": None,
    }

    def get_trigrams(url: str) -> list[str]:
        padded = f"\x02\x02{url.lower()}\x03"
        return [padded[pos : pos + 3] for pos in range(len(padded) - 2)]

    def estimate_prob(ngram: str, label: str) -> float:
        if not ngram:
            return 1 / len(
                {trigram[-1] for url in labels for trigram in get_trigrams(url)}
            )
        observed = (
            trigram
            for url in labels
            if labels[url] == label
            for trigram in get_trigrams(url)
        )
        next_chars = Counter(
            trigram[-1] for trigram in observed if trigram[:-1].endswith(ngram[:-1])
        )
        backoff = estimate_prob(ngram[1:], label)
        total = next_chars.total()
        num_types = len(next_chars)
        return (
            backoff
            if total < 2
            else (next_chars[ngram[-1]] + num_types * backoff) / (total + num_types)
        )

    rows = [(url, url, label) for url, label in labels.items()]
    urls = create_literal_df(spark, rows, "key string, url string, teaches string")
    for row in log_likelihood_ratios(urls, order=2).collect():
        ratios = [
            math.log(estimate_prob(g, "block") / estimate_prob(g, "allow"))
            for g in get_trigrams(row.key)
        ]
        assert row.value == pytest.approx(sum(ratios) / len(ratios), abs=1e-8)


def test_url_classifier_generalises_rules_to_unlabelled_hosts(spark):
    rng = random.Random(0)

    def generate_urls(host: str, words: str, count: int) -> list[str]:
        paths = ("-".join(rng.sample(words.split(), 3)) for _ in range(count))
        return [f"https://{host}/{path}/{rng.randrange(999)}" for path in paths]

    spam = "casino bonus jackpot slots poker"
    news = "weather science council harvest museum"
    urls = [*generate_urls("a.test", spam, 80), *generate_urls("b.test", news, 80)]
    urls += [*generate_urls("c.test", spam, 20), *generate_urls("c.test", news, 20)]
    edge_cases = [
        None,
        None,
        "",
        "https://c.test/" + "long/" * 20_000,
        *[urls[170]] * 100,
    ]
    df = with_conflicting_columns(
        pages(spark, urls + edge_cases), "verdict", "host", "_log_ratio"
    )
    rows = collect_sorted_dicts(
        classify_urls(df, [UrlRule("block", "a.test"), UrlRule("allow", "b.test")])
    )
    verdicts = [row["verdict"] for row in rows]
    assert (
        verdicts[:200]
        == ["block"] * 80 + ["allow"] * 80 + ["block"] * 20 + ["allow"] * 20
    )
    assert verdicts[204:] == ["block"] * 100 and set(verdicts) == {"allow", "block"}
    assert all(
        0 <= row["block_probability"] <= 1 and row["_log_ratio"] == "extra"
        for row in rows
    )


@pytest.mark.parametrize(
    "urls", [[], [f"http://a.net/{n}" for n in range(9)] + ["http://b.com/"]]
)
def test_url_classifier_falls_back_to_rules_when_a_class_is_missing(spark, urls):
    rows = collect_sorted_dicts(
        classify_urls(pages(spark, urls), presets.URL_RULES, order=1)
    )
    assert [row["verdict"] for row in rows] == (
        ["block"] * 9 + ["allow"] if urls else []
    )
