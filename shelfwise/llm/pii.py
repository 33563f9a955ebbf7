"""Personal data in texts, by weak supervision.

Broad patterns propose spans.  Three labelers vote on each one: its exact
format, lists of known prefixes and endings, and the words before it.
Expectation-maximisation works out from their agreement how reliable each
labeler is, and so how likely each span is personal.  Those likelihoods train
the final classifier, which sees only the shape and surroundings of a span and
so also judges spans on which the labelers abstain.

Everything that touches texts is built-in column functions.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.spans import find_spans, let, running
from shelfwise.llm.storage import stored

# Kinds in the order of reports.  The first four are reported whenever their
# format holds.  \G lets a match start right after another one; elsewhere a
# match starts only where its first run of characters does, which finds the
# same matches without trying every character of a long run.
PATTERNS = {
    "email": r"[A-Za-z0-9._%+-](?:(?<=\G.)|(?<![A-Za-z0-9._%+-].))[A-Za-z0-9._%+-]*+@"
             r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"[0-9](?<![0-9].)[0-9]*+\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
    "mailbox": r"[A-Za-z0-9._%+-](?<![A-Za-z0-9._%+-].)[A-Za-z0-9._%+-]*+\x20?[(\[]at[)\]]\x20?"
               r"[A-Za-z0-9-]++(?:(?:\.|\x20?[(\[]dot[)\]]\x20?)[A-Za-z0-9-]++)++",
    "local_phone": r"[(0-9](?<![0-9+.-].)(?:(?<=\()[0-9]{3}|[0-9]{2})\)?[\x20.-][0-9]{3}[\x20.-][0-9]{4}(?![0-9.-])",
    "id_number": r"[0-9](?<![0-9-].)[0-9]{2}-[0-9]{2}-[0-9]{4}(?![0-9-])",
    "iban": r"[A-Z](?<![A-Za-z0-9].)[A-Z][0-9]{2}(?:\x20?[A-Z0-9]{4}){3,7}(?:\x20?[A-Z0-9]{1,3})?(?![A-Za-z0-9])",
}
# What a text must hold to have a match; the rest need a digit.
NEEDS = {"email": "contains(text, '@')",
         "mailbox": "contains(text, 'at)') or contains(text, 'at]')"}
BASE = ("email", "ip", "card", "phone")

# Endings of mail domains, first digits of payment cards, and address ranges
# that belong to no person.
MAIL_ENDINGS = "com org net edu gov info io de fr es uk it nl eu ch at be se pl us ca au"
CARD_STARTS = "^(4|5[1-5]|2[2-7]|3[47]|6(011|5))"
OPEN_ADDRESSES = r"^(0|10|127|169\\.254|192\\.168|2[2-5][0-9])\\."
# Words before a span that speak for or against personal data.
PERSONAL_WORDS = ("mail|e-mail|contact|write to|call|phone|tel|mobile|fax|card|visa|account|ssn|"
                  "social security|iban|address|reach|kontakt|courriel|correo|telefon|tarjeta|carte")
OTHER_WORDS = "version|release|order|invoice|isbn|issue|section|chapter|figure|serial|part no|sku"

ROUNDS = 30
_DIGITS = "regexp_replace(s.found, '[^0-9]', '')"
_LUHN = (f"aggregate(transform(split(reverse({_DIGITS}), ''), (d, i) -> try_cast(d as int) * (i % 2 + 1)),"
         " 0, (a, x) -> a + coalesce(x - if(x > 9, 9, 0), 0)) % 10 = 0")

# The expressions below judge a span named ``s``.
# Whether it has the exact format of its kind.
VALID = f"""case s.kind
    when 'ip' then forall(split(s.found, '[.]'), p -> length(ltrim('0', p)) <= 3
                          and coalesce(try_cast(right(p, 3) as int), 0) <= 255)
    when 'card' then if(length({_DIGITS}) between 16 and 19, {_LUHN}, false)
    when 'phone' then length({_DIGITS}) between 8 and 15
    else true end"""
IS_BASE = "s.kind in ({})".format(", ".join(f"'{k}'" for k in BASE))
# The labelers: 1 personal, 0 not, null no opinion.
VOTES = {
    "by_format": "if(s.kind in ('ip', 'card', 'phone'), int(s.valid), null)",
    "by_list": """case s.kind
        when 'email' then int(array_contains(split('{}', ' '), lower(substring_index(s.found, '.', -1))))
        when 'card' then int(s.found rlike '{}')
        when 'ip' then int(not s.found rlike '{}') end""".format(
            MAIL_ENDINGS, CARD_STARTS, OPEN_ADDRESSES),
    "by_context": f"""case
        when lower(s.before) rlike '\\\\b({PERSONAL_WORDS})\\\\b[^.]{{0,20}}$' then 1
        when lower(s.before) rlike '\\\\b({OTHER_WORDS})\\\\b[^.]{{0,20}}$' then 0 end""",
}
# What the classifier sees: a few values for each feature.
FEATURES = """array(
    concat('format ', s.kind, ' ', s.valid),
    concat('length ', s.kind, ' ', least(int(length(s.found) / 4), 12)),
    concat('marks ', s.kind, ' ', least(length(regexp_replace(s.found, '[A-Za-z0-9]', '')), 6)),
    concat('after ', case when s.before = '' then 'start' when s.before rlike '[ \\n\\t]$' then 'space'
           when s.before rlike '[A-Za-z0-9]$' then 'word' else 'mark' end))"""


def estimate(patterns: list[tuple[tuple, int]], rounds: int = ROUNDS) -> dict[tuple, float]:
    """Chance that spans with each pattern of votes are personal.

    ``patterns`` holds ((kind, vote, ...), spans) pairs.  Each labeler has one
    rate of right votes per answer, each kind one share of personal spans.
    """
    chance = {votes: (sum(v for v in votes[1:] if v is not None) + 1)
              / (sum(v is not None for v in votes[1:]) + 2) for votes, _ in patterns}
    for _ in range(rounds):
        def rate(pick, side):
            # One made-up span for each answer keeps rates off 0 and 1.
            near = [(n * (chance[v] if side else 1 - chance[v]), x) for v, n in patterns
                    if (x := pick(v)) is not None]
            return (sum(w for w, x in near if x) + 1) / (sum(w for w, _ in near) + 2)

        kinds = {votes[0] for votes, _ in patterns}
        share = {k: (sum(n * chance[v] for v, n in patterns if v[0] == k) + 1)
                 / (sum(n for v, n in patterns if v[0] == k) + 2) for k in kinds}
        width = max((len(v) for v, _ in patterns), default=1)
        says = {(i, side): rate(lambda v, i=i: v[i], side) for i in range(1, width) for side in (0, 1)}
        for votes, _ in patterns:
            odds = math.log(share[votes[0]] / (1 - share[votes[0]]))
            for i, vote in enumerate(votes[1:], 1):
                if vote is not None:
                    yes, no = says[i, 1], says[i, 0]
                    odds += math.log(yes / no if vote else (1 - yes) / (1 - no))
            chance[votes] = 1 / (1 + math.exp(-max(-30.0, min(30.0, odds))))
    return chance


def _classifier(spans: DataFrame) -> str:
    """Log-odds that a span ``s`` is personal, learned from the column ``s``."""
    voted = spans.select(F.expr("s.kind").alias("kind"), *[F.expr(v).alias(k) for k, v in VOTES.items()],
                         F.expr(FEATURES).alias("features"))
    # Bounded by kinds, answers and feature values, however many spans there are.
    rows = voted.groupBy("kind", *VOTES, "features").count().collect()
    patterns: dict[tuple, int] = {}
    for row in rows:
        votes = (row.kind, *(row[k] for k in VOTES))
        patterns[votes] = patterns.get(votes, 0) + row["count"]
    chance = estimate(list(patterns.items()))
    seen: dict[str, list[float]] = {}
    total = [1.0, 1.0]
    for row in rows:
        p = chance[(row.kind, *(row[k] for k in VOTES))]
        for side, weight in enumerate(((1 - p) * row["count"], p * row["count"])):
            total[side] += weight
            for feature in row.features:
                seen.setdefault(feature, [1.0, 1.0])[side] += weight
    odds = [f"'{f}', {math.log(yes / total[1]) - math.log(no / total[0]):.6f}D"
            for f, (no, yes) in sorted(seen.items())] or ["'', 0D"]
    return (f"aggregate({FEATURES}, {math.log(total[1] / total[0]):.6f}D, "
            f"(a, f) -> a + coalesce(element_at(map({', '.join(odds)}), f), 0D))")


def personal_data(docs: DataFrame, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Add ``spans``, the personal data of each text, to the rows of ``docs``.

    Each span has ``kind``, ``start`` and ``end`` (code points, end exclusive),
    ``found``, ``before`` and ``valid``, in the order of PATTERNS and then of
    the text.  Spans whose format fails only serve as counter-examples.  Base
    kinds with a valid format are always reported; a span of another kind is
    added when the classifier finds it more likely personal than not and it
    overlaps no base span.  A
    null text has no spans.  ``keep`` names the columns to return (all, if
    None); one called ``spans`` is replaced.
    """
    columns = [c for c in (docs.columns if keep is None else keep) if c != "spans"]
    names = [f"in{i}" for i in range(len(columns))]
    texts = docs.select(*[F.col(f"`{c}`").alias(n) for c, n in zip(columns, names)],
                        F.col(f"`{text}`").cast("string").alias("text"))
    texts = texts.withColumn("digits", F.col("text").rlike("[0-9]"))
    proposed = texts.select(*names, F.concat(
        *[find_spans("text", kind, pattern, NEEDS.get(kind, "digits"))
          for kind, pattern in PATTERNS.items()]).alias("found"))
    proposed = stored(proposed.withColumn("found", F.expr(
        f"""transform(found, s -> struct(s.kind as kind, s.start as start, s.end as end, s.found as found,
            s.before as before, {VALID} as valid))""")), "proposed")
    odds = _classifier(proposed.select(F.explode("found").alias("s")))
    # A span is clear when no base span that starts before it reaches into it,
    # and none starts inside it.
    known = proposed.select(*names, F.expr("filter(found, s -> s.valid)").alias("known"))
    placed = known.withColumn("placed", F.expr(f"""array_sort(transform(known, (s, i) ->
        struct(s.start as start, i as i, s.end as end, {IS_BASE} as base)))"""))
    ends = running("transform(placed, p -> if(p.base, p.end, 0))", "greatest(a, b)")
    starts = running("reverse(transform(placed, p -> if(p.base, p.start, 2147483647)))", "least(a, b)")
    clear = let("ends", ends, let("starts", f"reverse({starts})", """array_sort(transform(placed, (p, n) ->
        struct(p.i as i, ends[n] <= p.start and starts[n] >= p.end as clear)))"""))
    spans = F.expr(f"filter(known, (s, i) -> {IS_BASE} or (clear[i].clear and {odds} > 0))")
    return placed.withColumn("clear", F.expr(clear)).select(
        *[F.col(n).alias(c) for c, n in zip(columns, names)], spans.alias("spans"))


# Long texts are cut from blocks of this many characters, as finding a place
# in a string takes time in proportion to what lies before it.
BLOCK = 4096


def mask(docs: DataFrame, text: str = "text") -> DataFrame:
    """Replace the personal data of every text by its kind in brackets.

    The columns stay as they are, and so do null and empty texts.  Overlapping spans are masked once, from the
    start of the first to the end of the last.
    """
    # A cut begins where all spans before it have ended.
    merged = let("s", "array_sort(transform(spans, s -> struct(s.start as start, s.end as end, s.kind as kind)))",
                 let("ends", running("transform(s, x -> x.end)", "greatest(a, b)"), let("heads", """filter(
        transform(s, (x, i) -> struct(x.start as start, x.kind as kind, i as i)),
        x -> x.i = 0 or x.start >= ends[greatest(x.i - 1, 0)])""", """transform(heads, (x, n) -> struct(
        x.start as start, ends[coalesce(get(heads, n + 1).i, size(s)) - 1] as end, x.kind as kind))""")))

    def part(start: str, end: str) -> str:
        return let("a", start, let("b", end, f"""substring(array_join(slice(blocks, a div {BLOCK} + 1,
            b div {BLOCK} - a div {BLOCK} + 1), ''), a % {BLOCK} + 1, b - a)"""))

    clean = let("blocks", f"regexp_extract_all(text, '(?s).{{1,{BLOCK}}}', 0)", f"""concat(
        array_join(transform(cuts, (s, i) -> concat({part("if(i = 0, 0, cuts[greatest(i - 1, 0)].end)", "s.start")},
                                                    '[', upper(s.kind), ']')), ''),
        {part("element_at(cuts, -1).end", "length(text)")})""")
    others = [c for c in docs.columns if c != text]
    rows = docs.select(F.struct(F.lit(0), *[F.col(f"`{c}`").alias(f"in{i}") for i, c in enumerate(others)]).alias("row"),
                       F.col(f"`{text}`").cast("string").alias("text"))
    found = personal_data(rows).withColumn("cuts", F.expr(merged))
    masked = F.when(F.size("cuts") > 0, F.expr(clean)).otherwise(F.col("text"))
    return found.select(*[masked.alias(c) if c == text else F.col(f"row.in{others.index(c)}").alias(c)
                          for c in docs.columns])
