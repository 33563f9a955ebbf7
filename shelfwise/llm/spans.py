"""Positions of pattern matches inside texts, as a column."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters of text kept before a match, for judging it by its context.
CONTEXT = 40
SPAN = "struct<kind:string,start:int,end:int,found:string,before:string>"


def find_spans(text: str, kind: str, pattern: str, needs: str = "true") -> Column:
    """All leftmost non-overlapping matches of a Java pattern in column ``text``.

    Gives an array of ``SPAN`` in text order; offsets count code points and
    ``end`` is exclusive.  A null text has no matches.  The pattern must not
    match an empty string.  ``needs`` is a cheap SQL condition that holds for
    every text with a match; the others are not searched.
    """
    quoted = "'" + pattern.replace("\\", "\\\\").replace("'", "\\'") + "'"
    # The text before each match and the match itself, in step.
    pieces = (f"filter(zip_with(split({text}, {quoted}, -1), regexp_extract_all({text}, {quoted}, 0), "
              "(gap, found) -> struct(gap, found)), p -> p.found is not null)")
    span = (f"cast(struct('{kind}', stop - length(p.found), stop, p.found, right(p.gap, {CONTEXT})) as {SPAN})")
    lengths = "transform(pieces, p -> length(p.gap) + length(p.found))"
    spans = let("pieces", f"if({needs}, {pieces}, null)",
                f"zip_with(pieces, {running(lengths, 'a + b')}, (p, stop) -> {span})")
    return F.expr(f"coalesce({spans}, cast(array() as array<{SPAN}>))")


def let(name: str, value: str, body: str) -> str:
    """SQL for ``body``, in which ``name`` stands for ``value``, worked out once."""
    return f"transform(array({value}), {name} -> {body})[0]"


def running(values: str, combine: str) -> str:
    """SQL for the running total of an array, such as its sum or maximum.

    ``combine`` joins two totals ``a`` and ``b``, in any order.  Every pass
    doubles the stretch that a total covers, so the time hardly grows faster
    than the array; appending to an array would copy it each time.
    """
    return let("line", values, f"""aggregate(
        if(size(line) > 1, sequence(0, length(bin(size(line) - 1)) - 1), array()), line,
        (done, k) -> transform(done, (a, i) -> if(i < shiftleft(1, k), a,
            {let("b", "done[i - shiftleft(1, k)]", combine)})))""")


def span_text(spans: str) -> Column:
    """``kind:start:end`` of each span, comma-joined."""
    return F.expr(f"array_join(transform({spans}, s -> concat_ws(':', s.kind, s.start, s.end)), ',')")
