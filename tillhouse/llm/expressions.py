"""Row-level expressions composed from built-in SQL functions, designed to scale linearly with text length."""

import json
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

CONTEXT_CHARS = 40


def bind_once(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once. Spark would otherwise recompute it at every use in a lambda."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def total(numbers: Column) -> Column:
    return F.aggregate(numbers, F.lit(0).cast("long"), lambda acc, x: acc + x)


def scan_left(numbers: Column, step: Callable[[Column, Column], Column]) -> Column:
    """Fold an integer array starting from 0 and return every accumulator state, including the initial and final ones.

    Appending to an array copies it, so the states are accumulated in chunks of about sqrt(n) elements.
    """

    def scan_chunk(states: Column, chunk: Column) -> Column:
        def append_state(acc: Column, x: Column) -> Column:
            return F.concat(acc, F.array(step(F.element_at(acc, -1), x)))

        return F.concat(
            F.slice(states, 1, F.size(states) - 1),
            F.aggregate(chunk, F.slice(states, -1, 1), append_state),
        )

    def scan_in_chunks(values: Column) -> Column:
        chunk_size = F.sqrt(F.size(values)).cast("int") + 16
        chunks = F.transform(
            F.sequence(F.lit(0), F.size(values), chunk_size),
            lambda i: F.slice(values, i + 1, chunk_size),
        )
        return F.aggregate(chunks, F.array(F.lit(0)), scan_chunk)

    return bind_once(numbers, scan_in_chunks)


def long_array(values: Sequence[int]) -> Column:
    """Build a constant bigint array from a single JSON literal, which stays cheap for large arrays."""
    return F.from_json(F.lit(json.dumps(list(values))), "array<bigint>")


def count_below(sorted_values: Sequence[int], value: Column) -> Column:
    """Count the ascending `sorted_values` that are less than `value`, using binary search. Return 0 for null."""
    numbers = long_array(sorted_values)
    strides = long_array(
        [2**bit for bit in reversed(range(len(sorted_values).bit_length()))]
    ).cast("array<int>")
    return F.aggregate(
        strides,
        F.lit(0),
        lambda count, stride: F.when(
            F.get(numbers, count + stride - 1) < value, count + stride
        ).otherwise(count),
    )


class Pattern(NamedTuple):
    """A regular expression that never produces an empty match.

    `mark` is a substring of every match, used as a prefilter: texts that don't contain it are skipped.
    """

    kind: str
    regex: str
    mark: str = ""


def matches(text: Column, patterns: Sequence[Pattern]) -> Column:
    """Return the leftmost, non-overlapping matches of each pattern, in pattern order.

    Each match has `start` and `end` as zero-based code point offsets, its `kind` and `value`, and the `before`
    and `after` context, truncated at the same pattern's adjacent match. Null text has no matches. Offsets are
    cumulative sums of match and gap lengths, because seeking in UTF-8 takes linear time.
    """
    text = F.coalesce(text, F.lit(""))

    def search_pattern(pattern: Pattern) -> Column:
        def with_gaps(values: Column) -> Column:
            gaps = F.when(F.size(values) > 0, F.split(text, pattern.regex))
            return F.struct(
                F.lit(pattern.kind).alias("kind"),
                values.alias("values"),
                gaps.alias("gaps"),
            )

        return F.when(
            text.contains(pattern.mark),
            bind_once(F.regexp_extract_all(text, F.lit(pattern.regex), 0), with_gaps),
        )

    def locate_matches(result: Column) -> Column:
        values, gaps = result["values"], result["gaps"]
        lengths = F.transform(
            values, lambda value, i: F.length(gaps[i]) + F.length(value)
        )
        return bind_once(
            scan_left(lengths, lambda offset, length: offset + length),
            lambda ends: F.transform(
                values,
                lambda value, i: F.struct(
                    (ends[i + 1] - F.length(value)).alias("start"),
                    ends[i + 1].alias("end"),
                    result["kind"].alias("kind"),
                    value.alias("value"),
                    F.right(gaps[i], F.lit(CONTEXT_CHARS)).alias("before"),
                    F.left(gaps[i + 1], F.lit(CONTEXT_CHARS)).alias("after"),
                ),
            ),
        )

    results = F.array(*map(search_pattern, patterns))
    return F.flatten(
        F.transform(
            F.filter(results, lambda result: result["gaps"].isNotNull()), locate_matches
        )
    )


def merge_spans(spans: Column) -> Column:
    """Merge overlapping or adjacent spans. Each span is a struct with `start` as its first field and an `end`.

    A merged span takes its other fields from its first span.
    """

    def merge_sorted(sorted_spans: Column, max_ends: Column) -> Column:
        group_starts = F.transform(
            sorted_spans,
            lambda span, i: F.when((i == 0) | (span["start"] > max_ends[i]), i),
        )
        return bind_once(
            F.concat(F.array_compact(group_starts), F.array(F.size(sorted_spans))),
            lambda boundaries: F.transform(
                F.slice(boundaries, 2, F.size(boundaries)),
                lambda boundary, i: sorted_spans[boundaries[i]].withField(
                    "end", max_ends[boundary]
                ),
            ),
        )

    return bind_once(
        F.sort_array(spans),
        lambda ordered: bind_once(
            scan_left(ordered["end"], F.greatest),
            lambda max_ends: merge_sorted(ordered, max_ends),
        ),
    )


def replace_spans(
    text: Column, spans: Column, replacement: Callable[[Column], Column]
) -> Column:
    """Merge the spans and replace each one in the text with `replacement(span)`. Offsets are in code points."""

    def rebuild_text(chars: Column, merged: Column) -> Column:
        def get_gap_before(i: Column) -> Column:
            start = F.coalesce(F.get(merged, i - 1)["end"], F.lit(0))
            end = F.coalesce(F.get(merged, i)["start"], F.size(chars))
            return F.array_join(F.slice(chars, start + 1, end - start), "")

        segments = F.transform(
            merged, lambda span, i: F.concat(get_gap_before(i), replacement(span))
        )
        return F.concat(F.array_join(segments, ""), get_gap_before(F.size(merged)))

    replaced = bind_once(
        F.split(text, ""),
        lambda chars: bind_once(
            merge_spans(spans), lambda merged: rebuild_text(chars, merged)
        ),
    )
    return F.when(F.size(spans) > 0, replaced).otherwise(text)
