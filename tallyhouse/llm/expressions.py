"""Column expressions for arrays and strings. Span search and replacement run in near-linear time.

A span is a struct of zero-based code point offsets: ``start`` (inclusive) and ``end`` (exclusive).
"""

import codecs
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Returns the substring between a start and an end offset.
Slicer = Callable[[Column, Column], Column]

_SCAN_BLOCK = 128


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if ``body`` uses it inside a loop."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def scan(values: Column, merge: Callable[[Column, Column], Column]) -> Column:
    """Compute a prefix scan of an integer array: zero, then the running results of ``merge``.

    Appending to an array copies it, so the results are built in blocks.
    """

    def append_result(acc: Column, value: Column) -> Column:
        return F.array_append(acc, merge(F.element_at(acc, -1), value))

    def scan_blocks(values: Column) -> Column:
        def append_block(blocks: Column, offset: Column) -> Column:
            carry = F.array(F.element_at(F.element_at(blocks, -1), -1))
            block = F.aggregate(
                F.slice(values, offset + 1, _SCAN_BLOCK), carry, append_result
            )
            return F.array_append(blocks, F.slice(block, 2, _SCAN_BLOCK))

        offsets = F.sequence(F.lit(0), F.size(values), F.lit(_SCAN_BLOCK))
        return F.flatten(F.aggregate(offsets, F.lit([[0]]), append_block))

    return let(values, scan_blocks)


def contains_sorted(values: Column, value: Column) -> Column:
    """Test membership in an ascending array by binary search. Each step evaluates both inputs."""

    def advance(index: Column, bit: Column) -> Column:
        next_index = index + F.call_function("shiftleft", F.lit(1), bit)
        return F.when(F.get(values, next_index - 1) < value, next_index).otherwise(
            index
        )

    bits = F.sequence(F.log2(F.size(values) + 1).cast("int"), F.lit(0))
    return F.get(values, F.aggregate(bits, F.lit(0), advance)).eqNullSafe(value)


def find_all(text: Column, pattern: Column) -> Column:
    """Return the spans of the leftmost non-overlapping regex matches, each with its ``value``.

    The pattern must not match the empty string.
    """

    def to_spans(matches: Column) -> Column:
        gaps = F.slice(F.split(text, pattern), 1, F.size(matches))
        strides = F.zip_with(
            gaps, matches, lambda gap, value: F.length(gap) + F.length(value)
        )
        ends = F.slice(
            scan(strides, lambda acc, stride: acc + stride), 2, F.size(matches)
        )
        return F.when(F.size(matches) > 0, F.zip_with(matches, ends, _span)).otherwise(
            F.array()
        )

    return let(F.regexp_extract_all(text, pattern, 0), to_spans)


def _span(value: Column, end: Column) -> Column:
    return F.struct(
        (end - F.length(value)).alias("start"), end.alias("end"), value.alias("value")
    )


def with_slicer(text: Column, body: Callable[[Slicer], Column]) -> Column:
    """Call ``body`` with ``slice_text(start, end)``, which slices the text, clamped to its bounds.

    Seeking to an offset in UTF-8 requires scanning from the start, so slices are taken from UTF-32.
    """

    def apply_body(utf32_bytes: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            offset = F.greatest(start, F.lit(0))
            byte_slice = F.substring(utf32_bytes, 4 * offset + 1, 4 * (end - offset))
            # The decoder strips one leading BOM, so prepend one to preserve any BOM in the text.
            return F.decode(F.concat(F.lit(codecs.BOM_UTF32_BE), byte_slice), "UTF-32")

        return body(slice_text)

    return let(F.encode(text, "UTF-32"), apply_body)


def replace_spans(
    text: Column, spans: Column, replacement: Callable[[Column], Column]
) -> Column:
    """Replace each span in the text with ``replacement(span)``. Spans must be sorted by start.

    Spans may overlap. A span fully covered by earlier spans is skipped.
    """

    def rewrite(slice_text: Slicer, max_ends: Column) -> Column:
        def build_segment(span: Column, index: Column) -> Column:
            segment = F.concat(
                slice_text(max_ends[index], span.start), replacement(span)
            )
            return F.when(span.end > max_ends[index], segment)

        suffix = slice_text(F.element_at(max_ends, -1), F.length(text))
        return F.concat(F.array_join(F.transform(spans, build_segment), ""), suffix)

    running_max_ends = scan(spans.end, F.greatest)
    replaced = with_slicer(
        text,
        lambda slice_text: let(
            running_max_ends, lambda ends: rewrite(slice_text, ends)
        ),
    )
    return F.when(F.size(spans) > 0, replaced).otherwise(text)


def is_finite_vector(col_name: str) -> Column:
    """Check that an array is non-null, non-empty and has no null, infinite or NaN elements."""
    all_finite = F.forall(col_name, lambda value: F.abs(value) < float("inf"))
    return F.coalesce((F.size(col_name) > 0) & all_finite, F.lit(False))
