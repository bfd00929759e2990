"""Allow or block URLs using manual rules, falling back to learned path templates."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from issuemill.functions.literals import literal_array
from issuemill.llm.columns import ascii_lower, let
from issuemill.llm.path_templates import TreeSettings, learn_templates, path_shape

ALLOW, BLOCK = "allow", "block"
HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"
# Matches scripts, styles, comments, tags and entities. Unclosed markup runs to the end of the page.
MARKUP = (
    r"(?is)<(?:(script|style)\b.*?(?:</\1\s*>|\z)|!--.*?(?:-->|\z)|[^>]*>?)|&#?\w+;"
)
MIN_WORD_CHARACTERS = 50
MAX_SYMBOL_RATIO = 0.1


@dataclass(frozen=True)
class UrlRule:
    """An allow or block rule for a ``path`` prefix on a host and all its subdomains."""

    verdict: str
    host: str
    path: str = "/"


def is_junk_page(html: Column) -> Column:
    """Return a weak label flagging too little text or too many symbols. Null if the HTML is null."""

    def is_low_quality(visible_text: Column) -> Column:
        symbol_count = F.length(
            F.regexp_replace(visible_text, r"[^!#$%&*+<=>^_|~]+", "")
        )
        char_count = F.length(F.regexp_replace(visible_text, r"\s+", ""))
        is_too_short = char_count - symbol_count < MIN_WORD_CHARACTERS
        return is_too_short | (symbol_count > MAX_SYMBOL_RATIO * char_count)

    return let(F.regexp_replace(html, MARKUP, ""), is_low_quality)


def classify_urls(
    pages: DataFrame,
    rules: Sequence[UrlRule],
    is_bad: Column,
    settings: TreeSettings | None = None,
) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``verdict``, ``template`` and ``bad_share`` to each page.

    The longest matching rule applies, with ties broken by list order. If no rule matches, a page is
    blocked when its template is rejected. Templates are learned from rule verdicts, falling back to
    the nullable ``is_bad`` for unmatched pages. If there are no labels, no template is rejected.

    A ``url`` that is null or has no ``://`` gets an empty host and path. Rows are not deduplicated:
    each one is classified and contributes to template learning.
    """
    settings = settings or TreeSettings()
    url = F.coalesce(pages["url"], F.lit(""))
    host = ascii_lower(F.regexp_extract(url, HOST_AND_PATH, 1))
    path = F.regexp_extract(url, HOST_AND_PATH, 2)
    rule = _longest_matching_rule(host, path, rules)

    label = F.coalesce(rule["verdict"] == BLOCK, is_bad)
    labelled = pages.select(host, path, label).toDF("host", "path", "is_bad")
    templates = learn_templates(labelled, settings)
    template_verdict = F.when(templates["rejected"], BLOCK).otherwise(ALLOW)
    new_columns = {
        "host": host,
        "path": path,
        "rule": F.concat(rule["host"], rule["path"]),
        "verdict": F.coalesce(rule["verdict"], template_verdict),
        "template": templates["template"],
        "bad_share": templates["bad_share"],
    }
    join_condition = (host == templates["host"]) & (
        path_shape(path) == templates["shape"]
    )
    base_pages = pages.drop(*new_columns)
    return base_pages.join(templates, join_condition, "left").select(
        base_pages["*"], *(column.alias(name) for name, column in new_columns.items())
    )


def _longest_matching_rule(
    host: Column, path: Column, rules: Sequence[UrlRule]
) -> Column:
    sorted_rules = sorted(rules, key=lambda rule: -len(rule.host + rule.path))
    rule_array = literal_array(
        map(vars, sorted_rules), "struct<verdict string, host string, path string>"
    )

    def find_first_match(url_parts: Column) -> Column:
        def matches_url(rule: Column) -> Column:
            host_matches = url_parts[0].endswith(F.concat(F.lit("."), rule["host"]))
            return host_matches & url_parts[1].startswith(rule["path"])

        return F.get(F.filter(rule_array, matches_url), 0)

    return let(F.array(F.concat(F.lit("."), host), path), find_first_match)
