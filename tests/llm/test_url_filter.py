"""Tests for URL rules and the path-template tree. All hosts and pages are synthetic."""

import math
import random
from collections import Counter, defaultdict
from unittest import mock

import pytest
from pyspark.sql import functions as F

from issuemill.llm import path_templates
from issuemill.llm.jobs import URL_RULES
from issuemill.llm.url_filter import is_junk_page, classify_urls
from issuemill.sources import scratch
from tests.llm.corpora import generate_text, with_conflicting_columns
from tests.support import create_df, get_physical_plan


def judge_pages(pages_df, rules):
    return classify_urls(pages_df, rules, F.col("bad") == 1)


def create_pages_df(spark, rows):
    return create_df(spark, "url string, bad int", rows).repartition(3)


def test_parses_host_and_path_and_applies_longest_matching_rule(spark):
    long_path = "/a" * 50_000
    cases = {
        "HTTP://WWW.Example.ORG/en/12?q=/x#y": (
            "www.example.org",
            "/en/12",
            "example.org/en/1",
        ),
        "http://example.org/en/2": ("example.org", "/en/2", "org/"),
        "http://example.org/es/": ("example.org", "/es/", "example.org/es/"),
        "http://example.org/ES/": ("example.org", "/ES/", "org/"),
        "http://badexample.org/es/": ("badexample.org", "/es/", "org/"),
        "http://example.org?/es/": ("example.org", "", None),
        "http://example.org:80/es/": ("example.org:80", "/es/", None),
        "x://com/de/\n://y": ("com", "/de/\n://y", "com/de/"),
        "http://É.sitcom/de/": ("É.sitcom", "/de/", None),
        f"http://a.net{long_path}": ("a.net", long_path, None),
        "example.org/es/": ("", "", None),
        "": ("", "", None),
        None: ("", "", None),
    }
    rows = [(url, None) for url in cases] * 2
    pages_df = with_conflicting_columns(
        create_pages_df(spark, rows), "host Path rule shape rejected is_bad"
    )
    classified_df = judge_pages(pages_df, URL_RULES)
    results = classified_df.collect()
    assert len(results) == len(rows)
    for row in results:
        assert (row.host, row.path, row.rule) == cases[row.url]
        assert row.verdict == ("allow" if row.rule in (None, "org/") else "block")
        assert (row.shape, row.rejected) == ("shape", "rejected")
    assert "Python" not in get_physical_plan(classified_df)


def test_templates_generalise_merge_and_reject(spark):
    slugs = generate_text(0, 60).split()
    rows = [
        *(
            (f"http://a.net/{section}/{n}", n % 20 == 0)
            for section in ("news", "blog")
            for n in range(40)
        ),
        *((f"http://a.net/tag/{slug}", True) for slug in slugs[:30]),
        *((f"http://a.net/search/{slug}", i > 0) for i, slug in enumerate(slugs[30:])),
        *((f"http://b.net/tag/{slug}", False) for slug in slugs),
        *((f"http://b.net/thin/{n}", True if n == 0 else None) for n in range(9)),
        ("http://a.net/tag/unlabelled", None),
        ("http://a.net/news/0f8fad5b-d9cb-469f-a165-70867728950e", None),
    ]
    pages_df = create_pages_df(
        spark, [(url, None if is_bad is None else int(is_bad)) for url, is_bad in rows]
    )
    actual = {
        row.url: (row.template, row.verdict)
        for row in judge_pages(pages_df, []).collect()
    }
    assert actual["http://a.net/tag/unlabelled"] == ("/{search+1}/*", "block")
    assert (
        actual["http://a.net/news/20"]
        == actual[rows[-1][0]]
        == ("/{blog+1}/*", "allow")
    )
    assert actual[f"http://b.net/tag/{slugs[0]}"] == ("/tag/*", "allow")
    assert actual["http://b.net/thin/0"] == ("/thin/*", "allow")


@pytest.mark.parametrize("depth", [6, 5000])
def test_distinguishes_branches_at_any_depth(spark, depth):
    prefix = "/a" * depth
    rows = [
        (f"http://a.net{prefix}/{section}/{n}", int(section == "spam"))
        for section in ("spam", "news")
        for n in range(20)
    ]
    results = judge_pages(create_pages_df(spark, rows), []).collect()
    assert len(results) == len(rows)
    assert {(row.bad, row.template, row.verdict) for row in results} == {
        (1, f"{prefix}/spam/*", "block"),
        (0, f"{prefix}/news/*", "allow"),
    }


def test_expanding_by_branch_point_matches_expanding_by_level(spark, monkeypatch):
    rng = random.Random(0)
    rows = []
    for host, count in (("a.net", 300), ("b.net", 20), ("c.net", 4)):
        for _ in range(count):
            slug = "".join(rng.choices("ghijklmnop", k=6))
            section = rng.choice(["spam", "news", "blog", slug])
            segments = [rng.choice(["de", "en"]), "x", slug, section, "y", "z"][
                : rng.randint(0, 8)
            ]
            rows.append((f"http://{host}/{'/'.join(segments)}", int(section == "spam")))
    branch_point_results = sorted(
        judge_pages(create_pages_df(spark, rows), []).collect()
    )
    monkeypatch.setattr(path_templates, "FEW_LEVELS", 6)
    assert branch_point_results == sorted(
        judge_pages(create_pages_df(spark, rows), []).collect()
    )
    assert "/{de+1}/x/*/spam/y/z" in {row.template for row in branch_point_results}


def compute_reference_templates(pages, template="", level=0):
    """Recursively compute each path's template from (path segments, label) pairs."""
    templates = {path: template for path, _ in pages if len(path) == level}
    counts = Counter(path[level] for path, _ in pages if len(path) > level)
    branches = defaultdict(list)
    rate_bins = defaultdict(list)
    merged_groups = []
    for path, label in pages:
        if len(path) > level:
            branches[path[level] if counts[path[level]] >= 5 else "*"].append(
                (path, label)
            )

    def get_labels(names):
        return [
            label for name in names for _, label in branches[name] if label is not None
        ]

    def have_similar_rates(low, high):
        pooled_rate = sum(low + high) / len(low + high)
        std_error = math.sqrt(
            pooled_rate * (1 - pooled_rate) * (1 / len(low) + 1 / len(high))
        )
        return sum(high) / len(high) - sum(low) / len(low) < 2.58 * std_error

    for name in branches:
        labels = get_labels([name])
        rate_bins[
            math.floor(20 * (sum(labels) / len(labels))) if len(labels) >= 5 else None
        ].append(name)
    singleton_groups = [[name] for name in rate_bins.pop(None, [])]
    for _, names in sorted(rate_bins.items()):
        if merged_groups and have_similar_rates(
            get_labels(merged_groups[-1]), get_labels(names)
        ):
            merged_groups[-1] += names
        else:
            merged_groups.append(names)
    for names in merged_groups + singleton_groups:
        first, *others = sorted(names)
        name = f"{{{first}+{len(others)}}}" if others and first != "*" else first
        subtree_pages = [
            page for branch_name in names for page in branches[branch_name]
        ]
        templates |= compute_reference_templates(
            subtree_pages, f"{template}/{name}", level + 1
        )
    return templates


def check_templates_and_count_writes(spark, pages):
    """Assert that the templates match the reference and return the number of scratch writes."""
    pages_df = create_pages_df(
        spark, [(f"http://a.net/{'/'.join(path)}", label) for path, label in pages]
    )
    with mock.patch.object(
        scratch, "_next_step", wraps=scratch._next_step
    ) as next_step_spy:
        actual = {
            tuple(row.path.split("/")[1:]): row.template
            for row in judge_pages(pages_df, []).collect()
        }
    assert actual == compute_reference_templates(pages)
    return next_step_spy.call_count


def test_write_count_is_independent_of_crawler_trap_depth(spark):
    def make_crawler_trap(depth):
        paths = [(*["on"] * level, "off") for level in range(depth) for _ in range(5)]
        return [(path, len(path) % 2 if len(path) % 3 else None) for path in paths]

    assert check_templates_and_count_writes(
        spark, make_crawler_trap(200)
    ) == check_templates_and_count_writes(spark, make_crawler_trap(4))


@pytest.mark.parametrize("max_row_shapes", [0, 150, 2048])
def test_templates_match_reference_for_any_row_shape_limit(
    spark, monkeypatch, max_row_shapes
):
    monkeypatch.setattr(path_templates, "MAX_ROW_SHAPES", max_row_shapes)
    rng = random.Random(0)
    segments = ["spam", "news", "blog", "tags", *generate_text(0, 40).split()]
    weights = [40, 40, 20, 10, *[1] * 40]
    paths = [
        tuple(rng.choices(segments, weights, k=rng.randint(1, 5))) for _ in range(1500)
    ]
    pages = [
        (p, rng.choice([None, *[int("spam" in p)] * 6, int("tags" in p)]))
        for p in paths
    ]
    check_templates_and_count_writes(spark, pages)


def test_rule_overrides_rejected_template(spark):
    rows = [(f"http://a.com/{slug}/1", 1) for slug in generate_text(0, 50).split()]
    classified_df = judge_pages(
        create_pages_df(spark, [*rows, ("http://a.com/fr/1", 1)]), URL_RULES
    )
    assert {
        (row.template, row.rule, row.verdict) for row in classified_df.collect()
    } == {
        ("/*/*", None, "block"),
        ("/*/*", "com/fr/", "allow"),
    }


def test_flags_short_or_symbol_heavy_pages_as_junk(spark):
    text = generate_text(0, 40)
    cases = {
        f"<p>{text} &amp; more</p><script>{'$#' * 500}</script><!-- {'*' * 500} -->": False,
        f"<p>{text.replace(' ', '### ')}</p>": True,
        f"<p>Not found</p><style>{text}": True,
        "<" * 200_000: True,
        None: None,
    }
    pages_df = create_df(spark, "html string", [(html,) for html in cases])
    assert (
        dict(pages_df.withColumn("junk", is_junk_page(F.col("html"))).collect())
        == cases
    )


def test_empty_table(spark):
    assert judge_pages(create_pages_df(spark, []), URL_RULES).collect() == []
