import math
import re
from collections import Counter, defaultdict
from statistics import fmean, pvariance

import pytest
from xxhash import xxh64_intdigest

from shoplens.llm import queries, urls
from shoplens.llm.urls import ALLOW, BLOCK, UrlRule
from tests.comparison import assert_rows, get_physical_plan, collect_sorted_rows
from tests.llm.made_up_corpus import generate_text, read_stored_rows, table

SCHEMA = "page_id long, url string"
LABEL_SCHEMA = "url string, verdict string"
RULES = [UrlRule(BLOCK, "bad.test", "/"), UrlRule(ALLOW, "good.test", "/")]


def make_url(seed, domain, verdict):
    words = generate_text(seed, 3, "south" if verdict == BLOCK else "north").split()
    return f"https://{words[0]}.{domain}/{'-'.join(words[1:])}"


def make_labelled_urls():
    pairs = [("bad.test", BLOCK), ("good.test", ALLOW)]
    return [(make_url(i, *pairs[i % 2]), pairs[i % 2][1]) for i in range(300)]


def test_longest_matching_rule_takes_precedence(spark):
    cases = [
        ("http://a.NET/x?q#f", "a.net", "/x", "net/", BLOCK),
        (
            "https://m.Example.net/en/1",
            "m.example.net",
            "/en/1",
            "example.net/en/",
            ALLOW,
        ),
        ("https://example.net/EN/1", "example.net", "/EN/1", "net/", BLOCK),
        ("https://myexample.net/en/", "myexample.net", "/en/", "net/", BLOCK),
        ("x://example.com/de/#/a", "example.com", "/de/", "example.com/de/", BLOCK),
        ("://org/fr/\n://b", "org", "/fr/\n://b", "org/fr/", ALLOW),
        ("http://a.net?x=/", "a.net", "", None, None),
        ("http://internet/", "internet", "/", None, None),
        ("http://É.net:80/", "É.net:80", "/", None, None),
        ("a.net/", "", "", None, None),
        (None, "", "", None, None),
    ]
    pages_df = table(spark, enumerate(case[0] for case in cases), SCHEMA)
    result_df = urls.apply_rules(pages_df, queries.URL_RULES)
    actual = collect_sorted_rows(
        result_df, "page_id", "url", "host", "path", "rule", "verdict"
    )
    assert [row[1:] for row in actual] == cases


@pytest.fixture(scope="module")
def model(spark):
    return urls.train_url_model(
        table(spark, make_labelled_urls(), LABEL_SCHEMA), order=2
    )


def test_model_contains_all_repeated_ngrams(model):
    counts = {ALLOW: Counter(), BLOCK: Counter()}
    for url, verdict in make_labelled_urls():
        padded = f"\x02\x02{url.lower()}\x03"
        ends = range(3, len(padded) + 1)
        counts[verdict].update(
            padded[end - size : end] for end in ends for size in (1, 2, 3)
        )
    repeated = [
        ngram for ngram, count in (counts[ALLOW] + counts[BLOCK]).items() if count > 1
    ]
    expected = [
        (ngram, counts[ALLOW][ngram], counts[BLOCK][ngram]) for ngram in repeated
    ]
    assert sorted(map(tuple, model.grams.collect())) == sorted(expected)


@pytest.mark.parametrize("broadcast_windows", [0, 30, urls.MAX_BROADCAST_WINDOWS])
def test_scores_match_witten_bell_reference(spark, model, broadcast_windows):
    ngrams = model.grams.collect()

    def mean_log_likelihood(url, verdict):
        padded, total = f"\x02\x02{url.lower()}\x03", 0
        for end in range(2, len(padded)):
            prob = 1 / urls.ALPHABET_SIZE
            for context in (padded[end - size : end] for size in range(3)):
                counts = +Counter(
                    {g.gram[-1]: g[verdict] for g in ngrams if g.gram[:-1] == context}
                )
                if counts:
                    prob = (counts[padded[end]] + len(counts) * prob) / (
                        counts.total() + len(counts)
                    )
            total += math.log(prob)
        return total / (len(url) + 1)

    rows = [("",), ("HTTP://Kalvin.test/😀",), (make_url(1, "new.test", BLOCK),)]
    rows += [("https://new.test/" + "ab" * 20,)]
    unseen_df = table(spark, rows, "url string").selectExpr("url", "url AS trial")
    scored_rows = urls.score_urls(unseen_df, model, broadcast_windows).collect()
    assert len(scored_rows) == len(rows)
    for row in scored_rows:
        expected = mean_log_likelihood(row.trial, BLOCK) - mean_log_likelihood(
            row.trial, ALLOW
        )
        assert row.score == pytest.approx(expected)


def test_block_probability_is_half_at_midpoint_of_class_means(spark):
    rows = [(-2.0, ALLOW), (0.0, ALLOW), (1.0, BLOCK), (5.0, BLOCK)]
    scores_df = table(spark, rows, "score double, verdict string")
    probs = dict(scores_df.select("score", urls.block_probability(scores_df)).collect())
    slope = 4 / (2.5 + urls.VARIANCE_FLOOR)
    assert (probs[1], probs[0]) == pytest.approx((0.5, 1 / (1 + math.exp(slope))))


def test_model_classifies_urls_without_matching_rule(shuffling_spark):
    expected = {1000 + key: (BLOCK, ALLOW)[key % 2] for key in range(100)}
    rows = list(enumerate(url for url, _ in make_labelled_urls()))
    rows += [(key, make_url(key, "new.test", label)) for key, label in expected.items()]
    rows += [(-1, make_url(-1, "good.test", BLOCK))]
    result_df = urls.filter_urls(table(shuffling_spark, rows, SCHEMA), RULES)
    verdicts = dict(collect_sorted_rows(result_df, "page_id", "verdict"))
    assert sum(verdicts[key] == label for key, label in expected.items()) >= 97
    assert verdicts[-1] == ALLOW
    assert not any(
        name in get_physical_plan(result_df) for name in ("Python", "Arrow", "Pandas")
    )


def test_labels_train_model_and_rules_override_labels(spark):
    expected = {key: (BLOCK, ALLOW)[key % 2] for key in range(1000, 1100)}
    benign_urls = [make_url(-key, "new.test", ALLOW) for key in (1, 2, 3)]
    allowlisted_url = make_url(-4, "good.test", ALLOW)
    labels = [
        *make_labelled_urls(),
        (benign_urls[0], ALLOW),
        (benign_urls[0], BLOCK),
        (benign_urls[1], None),
    ]
    labels += [(benign_urls[2], "unsure"), (allowlisted_url, BLOCK), (None, BLOCK)]
    rows = [*enumerate([*benign_urls, allowlisted_url, ""])]
    rows += [(key, make_url(key, "new.test", label)) for key, label in expected.items()]
    pages_df = table(spark, rows, SCHEMA)
    labels_df = table(spark, labels, LABEL_SCHEMA)
    actual = collect_sorted_rows(
        urls.filter_urls(pages_df, RULES[1:], labelled=labels_df), "page_id", "verdict"
    )
    assert len(actual) == len(rows)
    assert actual[:5] == [*enumerate([BLOCK, ALLOW, ALLOW, ALLOW, BLOCK])]
    assert sum(expected[key] == verdict for key, verdict in actual[5:]) >= 97


def test_overfit_model_has_low_confidence_on_unseen_hosts(spark):
    def make_site_urls(key):
        return [
            f"https://{generate_text(key, 2).replace(' ', '')}.test/{page}"
            for page in range(8)
        ]

    labels = [
        (url, (BLOCK, ALLOW)[key % 2])
        for key in range(400)
        for url in make_site_urls(key)
    ]
    pages_df = table(
        spark, [(key, make_site_urls(key)[0]) for key in range(400, 500)], SCHEMA
    )
    result_df = urls.filter_urls(
        pages_df, [], labelled=table(spark, labels, LABEL_SCHEMA)
    )
    assert fmean(abs(row.block_probability - 0.5) for row in result_df.collect()) < 0.1


def test_calibrates_with_only_two_hosts(spark):
    rows = [
        (key, re.sub(r"//[^.]+\.", "//", url))
        for key, (url, _) in enumerate(make_labelled_urls())
    ]
    rows += [
        (-1, make_url(-1, "new.test", BLOCK)),
        (-2, make_url(-2, "new.test", ALLOW)),
    ]
    unmatched_df = urls.filter_urls(table(spark, rows, SCHEMA), RULES).where(
        "rule IS NULL"
    )
    assert collect_sorted_rows(unmatched_df, "page_id", "verdict") == [
        (-2, ALLOW),
        (-1, BLOCK),
    ]


def test_handles_edge_case_pages_with_missing_training_class(spark):
    long_url = "http://new.test/" + "é" * 100_000
    rows = [(0, None), (1, ""), (2, long_url), *[(None, "http://bad.test/")] * 2]
    result_df = urls.filter_urls(table(spark, rows, SCHEMA), RULES)
    assert collect_sorted_rows(
        result_df, "page_id", "verdict", "block_probability"
    ) == [
        *[(key, ALLOW, 0.5) for key in range(3)],
        *[(None, BLOCK, 0.5)] * 2,
    ]
    assert urls.filter_urls(table(spark, [], SCHEMA), []).collect() == []


def test_url_verdicts_query_covers_all_pages_and_model_agrees_with_rules(
    spark, shop_dir
):
    actual = queries.url_verdicts(spark, shop_dir).collect()
    assert sorted(row[:1] for row in actual) == sorted(
        read_stored_rows(shop_dir, "pages", "page_id")
    )
    matches = [
        (row.block_probability > 0.5) == (row.verdict == BLOCK)
        for row in actual
        if row.rule
    ]
    assert sum(matches) > 0.85 * len(matches)
    assert {row.verdict for row in actual if not row.rule} == {ALLOW, BLOCK}


def test_url_verdicts_query_matches_python_reference(spark, shop_dir):
    urls_by_page = dict(read_stored_rows(shop_dir, "pages", "page_id", "url"))

    def apply_rules(url):
        host, slash, path = re.split("[?#]", url.partition("://")[2])[0].partition("/")
        host, path = host.lower(), slash + path
        matching_rules = [
            (rule.host + rule.path, rule.verdict)
            for rule in queries.URL_RULES
            if f".{host}".endswith(f".{rule.host}") and path.startswith(rule.path)
        ]
        return (
            host,
            path,
            *max(matching_rules, key=lambda rule: len(rule[0]), default=(None, None)),
        )

    def extract_ngrams(url):
        padded = f"\x02\x02\x02\x02{url.lower()}\x03"
        return [
            [padded[end - n : end + 1] for n in range(5)]
            for end in range(4, len(padded))
        ]

    ngram_counts = {ALLOW: Counter(), BLOCK: Counter()}
    held_out = {ALLOW: [], BLOCK: []}
    for url in set(urls_by_page.values()):
        host, _, _, verdict = apply_rules(url)
        if verdict and xxh64_intdigest(host.encode(), 42) % 4:
            ngram_counts[verdict].update(
                ngram for ngrams in extract_ngrams(url) for ngram in ngrams
            )
        elif verdict:
            held_out[verdict].append(url)
    counts_by_context = defaultdict(Counter)
    for verdict, class_counts in ngram_counts.items():
        for ngram, count in class_counts.items():
            if ngram_counts[ALLOW][ngram] + ngram_counts[BLOCK][ngram] > 1:
                counts_by_context[verdict, ngram[:-1]][ngram] = count

    def log_prob(ngrams, verdict):
        prob = 1 / 128
        for ngram in ngrams:
            if counts := counts_by_context[verdict, ngram[:-1]]:
                prob = (counts[ngram] + len(counts) * prob) / (
                    counts.total() + len(counts)
                )
        return math.log(prob)

    def score(url):
        return fmean(
            log_prob(ngrams, BLOCK) - log_prob(ngrams, ALLOW)
            for ngrams in extract_ngrams(url)
        )

    allow_scores, block_scores = (
        [score(url) for url in held_out[verdict]] for verdict in (ALLOW, BLOCK)
    )
    slope = (fmean(block_scores) - fmean(allow_scores)) / (
        fmean(map(pvariance, (allow_scores, block_scores))) + 1e-3
    )
    expected = []
    for key, url in sorted(urls_by_page.items()):
        *fields, verdict = apply_rules(url)
        prob = 1 / (
            1
            + math.exp(
                slope * ((fmean(allow_scores) + fmean(block_scores)) / 2 - score(url))
            )
        )
        verdict = verdict or (BLOCK if prob > 0.5 else ALLOW)
        expected.append((key, *fields, verdict, score(url), prob))
    assert_rows(queries.url_verdicts(spark, shop_dir), *expected)
