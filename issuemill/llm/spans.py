"""Column expressions over arrays of spans: structs with a ``start`` and an exclusive ``end``.

Spans may overlap. Sorting the starts and ends independently gives their union without a running
maximum: a gap occurs exactly where a start is greater than the previous end.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from issuemill.llm.columns import array_sum, let


def make_finding(kind: Column, start: Column, end: Column, by_rule: Column) -> Column:
    """Build a finding struct: its kind, code-point span, and whether a fixed rule detected it."""
    return F.struct(
        kind.alias("kind"),
        start.alias("start"),
        end.alias("end"),
        by_rule.alias("by_rule"),
    )


def sort_findings(findings: Column, kinds: Sequence[str]) -> Column:
    """Sort findings by start offset, then by the position of their kind in ``kinds``."""

    def add_sort_key(item: Column) -> Column:
        rank = F.array_position(F.lit(list(kinds)), item["kind"])
        return F.struct(
            item["start"].alias("start"), rank.alias("place"), item.alias("found")
        )

    return F.sort_array(F.transform(findings, add_sort_key))["found"]


def covered_length(spans: Column) -> Column:
    """Count the positions covered by at least one span."""

    def sum_lengths(ends: Column) -> Column:
        return array_sum(
            F.transform(
                F.sort_array(spans["start"]),
                lambda start, i: ends[i] - F.greatest(start, F.get(ends, i - 1)),
            )
        )

    return let(F.sort_array(spans["end"]), sum_lengths)


def replace_spans(
    units: Column, spans: Column, replacement: Callable[[Column], Column]
) -> Column:
    """Concatenate an array of strings, replacing the elements covered by each span.

    Spans must be sorted by start. Overlapping spans are merged and use the first one's replacement.
    """

    def rewrite(parts: Column, ends: Column) -> Column:
        def join_range(start: Column, end: Column) -> Column:
            return F.array_join(F.slice(parts, start + 1, end - start), "")

        def previous_end(i: Column) -> Column:
            return F.coalesce(F.get(ends, i - 1), F.lit(0))

        def rewrite_segment(span: Column, i: Column) -> Column:
            rewritten = F.concat(
                join_range(previous_end(i), span["start"]), replacement(span)
            )
            return F.when(span["start"] >= previous_end(i), rewritten)

        suffix = join_range(previous_end(F.size(ends)), F.size(parts))
        return F.concat(F.array_join(F.transform(spans, rewrite_segment), ""), suffix)

    sorted_ends = F.sort_array(spans["end"])
    return let(units, lambda parts: let(sorted_ends, lambda ends: rewrite(parts, ends)))


def redact_text(text: Column, findings: Column) -> Column:
    """Replace each finding with a tag such as ``[EMAIL]``. Text without findings is unchanged."""
    redacted = replace_spans(
        F.split(text, ""),
        findings,
        lambda finding: F.concat(F.lit("["), F.upper(finding["kind"]), F.lit("]")),
    )
    return F.when(F.size(findings) > 0, redacted).otherwise(text)
