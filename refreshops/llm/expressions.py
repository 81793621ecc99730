"""Column expressions shared across operators."""

from collections.abc import Callable, Iterable
from functools import partial, reduce
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    coalesce,
    concat,
    element_at,
    flatten,
    floor,
    get,
    greatest,
    lit,
    regexp_extract,
    regexp_extract_all,
    sequence,
    size,
    substring,
    transform,
    translate,
    when,
)

# Appending to an array copies it, so long arrays are scanned in blocks.
_SCAN_BLOCK_SIZE = 256
# Texts are split into blocks of this many code points because substring cost grows with the offset.
TEXT_BLOCK_SIZE = 1024
_URL = "://([^/?#]*)([^?#]*)"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if a lambda uses it per element."""
    return transform(F.array(value), lambda bound: body(bound))[0]


def running(
    values: Column, start: Column, combine: Callable[[Column, Column], Column]
) -> Column:
    """Return a prefix scan of ``values``: ``start``, then the accumulator after each element."""

    def get_last(array: Column) -> Column:
        return element_at(array, -1)

    def append_value(acc: Column, value: Column) -> Column:
        return concat(acc, F.array(combine(get_last(acc), value)))

    def append_block(acc: Column, block: Column) -> Column:
        scanned = aggregate(block, F.array(get_last(get_last(acc))), append_value)
        return concat(acc, F.array(F.slice(scanned, 2, _SCAN_BLOCK_SIZE)))

    def scan(array: Column) -> Column:
        block_starts = sequence(lit(1), size(array) + 1, lit(_SCAN_BLOCK_SIZE))
        blocks = transform(
            block_starts, lambda pos: F.slice(array, pos, _SCAN_BLOCK_SIZE)
        )
        return flatten(aggregate(blocks, F.array(F.array(start)), append_block))

    return let(values, scan)


def merge_spans(spans: Column) -> Column:
    """Merge adjacent or overlapping spans, which must be sorted by ``start``.

    Each merged span keeps the other struct fields of the first span in its group.
    """

    def merge_groups(spans: Column, max_ends: Column) -> Column:
        def extend_span(
            group_starts: Column, span_idx: Column, group_idx: Column
        ) -> Column:
            next_group_start = coalesce(get(group_starts, group_idx + 1), size(spans))
            return spans[span_idx].withField("end", max_ends[next_group_start])

        indices = transform(spans, lambda _, i: i)
        group_starts = F.filter(indices, lambda i: spans[i]["start"] > max_ends[i])
        return let(
            group_starts, lambda starts: transform(starts, partial(extend_span, starts))
        )

    def scan_and_merge(spans: Column) -> Column:
        return let(
            running(spans["end"], lit(-1), greatest), partial(merge_groups, spans)
        )

    return let(spans, scan_and_merge)


def split_text_blocks(text: Column) -> Column:
    """Split text into blocks so that repeated substring extraction is cheap."""
    return regexp_extract_all(text, lit(f"(?s).{{1,{TEXT_BLOCK_SIZE}}}"), 0)


def excerpt(blocks: Column, start: Column, end: Column) -> Column:
    """Extract the 0-based code point range ``[start, end)`` from ``split_text_blocks`` output."""
    first_block, last_block = (
        floor(position / TEXT_BLOCK_SIZE).cast("int") for position in (start, end)
    )
    covering_blocks = F.slice(blocks, first_block + 1, last_block - first_block + 1)
    return substring(
        array_join(covering_blocks, ""), start % TEXT_BLOCK_SIZE + 1, end - start
    )


def case_when(cases: Iterable[tuple[Column, object]]) -> Column:
    """Return the value of the first case whose condition is true, or null if none match."""
    first, *rest = cases
    return reduce(lambda acc, case: acc.when(*case), rest, when(*first))


def empty_if_null(text: Column | str) -> Column:
    """Replace null with the empty string."""
    return coalesce(text, lit(""))


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return translate(text, ascii_uppercase, ascii_lowercase)


def url_host(url: Column | str) -> Column:
    """Extract the lowercased host, or an empty string if there is none.

    The host is the text after the first ``://``, up to the next ``/``, ``?`` or ``#``.
    """
    return ascii_lower(regexp_extract(empty_if_null(url), _URL, 1))


def url_path(url: Column | str) -> Column:
    """Extract the path up to ``?`` or ``#``, or an empty string if there is no host."""
    return regexp_extract(empty_if_null(url), _URL, 2)
