"""Find and replace text spans using only column expressions. Offsets are in code points and end-exclusive."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from wickline.llm.columns import find_all, let

_BYTE_ORDER_MARK = "\ufeff".encode("utf-32-be")


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Return 0 followed by the running results of applying ``combine`` over an integer array.

    Appending to an array copies it, so the n values are processed in chunks of about sqrt(n).
    """

    def scan_chunk(chunk: Column, start: Column) -> Column:
        def accumulate(acc: Column, value: Column) -> Column:
            return F.concat(acc, F.array(combine(F.element_at(acc, -1), value)))

        return F.aggregate(
            chunk, F.array(start), accumulate, lambda acc: F.slice(acc, 2, F.size(acc))
        )

    def append_chunk(acc: Column, chunk: Column) -> Column:
        return F.concat(
            acc, F.array(scan_chunk(chunk, F.element_at(F.element_at(acc, -1), -1)))
        )

    def split_into_chunks(array: Column) -> Column:
        chunk_size = F.sqrt(F.size(array)).cast("int") + 1
        return F.transform(
            F.sequence(F.lit(1), F.size(array) + 1, chunk_size),
            lambda pos: F.slice(array, pos, chunk_size),
        )

    return F.flatten(
        F.aggregate(
            let(values, split_into_chunks), F.array(F.array(F.lit(0))), append_chunk
        )
    )


def find_match_spans(text: Column, pattern: str) -> Column:
    """Return the ``start``, ``end`` and ``value`` of each leftmost match. ``pattern`` must not yield empty matches."""

    def locate_matches(matches: Column) -> Column:
        gaps = F.when(
            F.size(matches) > 0, F.slice(F.split(text, pattern), 1, F.size(matches))
        ).otherwise(matches)
        segment_lengths = F.zip_with(
            gaps, matches, lambda gap, match: F.length(gap) + F.length(match)
        )

        def build_spans(end_offsets: Column) -> Column:
            def build_span(match: Column, index: Column) -> Column:
                end = end_offsets[index + 1]
                return F.struct(
                    (end - F.length(match)).alias("start"),
                    end.alias("end"),
                    match.alias("value"),
                )

            return F.transform(matches, build_span)

        return let(
            prefix_scan(segment_lengths, lambda acc, length: acc + length), build_spans
        )

    return let(find_all(text, pattern), locate_matches)


def to_code_points(text: Column) -> Column:
    """Encode text as fixed-width UTF-32 so that ``slice_code_points`` can slice it without scanning from the start."""
    return F.encode(text, "UTF-32")


def slice_code_points(code_points: Column, start: Column, end: Column) -> Column:
    """Decode the range ``[start, end)`` of a ``to_code_points`` result. Return an empty string if ``end <= start``."""
    sliced_bytes = F.substring(
        code_points, 4 * start + 1, 4 * F.greatest(end - start, F.lit(0))
    )
    return F.decode(F.concat(F.lit(_BYTE_ORDER_MARK), sliced_bytes), "UTF-32")


def running_max_end(spans: Column) -> Column:
    """Return the maximum end offset before each span, then the overall maximum. Spans must be sorted by start."""
    return prefix_scan(spans["end"], F.greatest)


def replace_spans(text: Column, spans: Column) -> Column:
    """Replace each span in the text with its ``replacement``. Spans must be sorted by start and may overlap."""

    def rebuild_text(code_points: Column, max_ends: Column) -> Column:
        def build_segment(span: Column, index: Column) -> Column:
            gap = slice_code_points(code_points, max_ends[index], span.start)
            return F.when(
                span["end"] > max_ends[index], F.concat(gap, span.replacement)
            )

        tail = slice_code_points(
            code_points, F.element_at(max_ends, -1), F.length(text)
        )
        return F.concat(F.array_join(F.transform(spans, build_segment), ""), tail)

    return let(
        to_code_points(text),
        lambda code_points: let(
            running_max_end(spans), lambda max_ends: rebuild_text(code_points, max_ends)
        ),
    )
