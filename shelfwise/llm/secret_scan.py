"""Secrets in texts, scanned once per distinct text and rule version.

Every version of a file is known by the digest of its content.  A ledger
records which rules have read which blob and what they found.  A scan reads
only blobs, and on them only rules, that the ledger does not have yet; the
findings are then joined back to every path that holds the blob.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.spans import find_spans
from shelfwise.llm.storage import stored


@dataclass(frozen=True)
class Rule:
    """A pattern for one kind of secret; a changed rule needs a new version."""

    kind: str
    pattern: str
    version: int = 1
    # SQL on a span ``s`` that must hold, and on ``text`` for a match to be possible.
    check: str = "true"
    needs: str = "true"

    @property
    def name(self) -> str:
        return f"{self.kind}:{self.version}"


_WORD = r"(?i:password|passwd|secret|token|api_?key)"
RULES = (
    Rule("assign", _WORD + r"""["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
         check=f"""length(regexp_extract(s.found, '^{_WORD}["\\']? *[:=] *["\\']?(.*)$', 1)) >= 12"""),
    Rule("access", r"AKIA[A-Z0-9]{14,}+", needs="contains(text, 'AKIA')"),
    Rule("hex", r"[0-9a-f](?<![0-9a-f].)[0-9a-f]{15,}+"),
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----[^-]++-----END [A-Z ]*PRIVATE KEY-----",
         needs="contains(text, 'PRIVATE KEY-----')"),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]{8,}+\.eyJ[A-Za-z0-9_-]{8,}+\.[A-Za-z0-9_-]{8,}+",
         needs="contains(text, '.eyJ')"),
    Rule("url_login", r"://[^\s:/@]{1,64}+:[^\s:/@]{6,64}+@", needs="contains(text, '://')"),
    Rule("host_token", r"(?:gh[pousr]_[A-Za-z0-9]{36}|xox[abprs]-[A-Za-z0-9-]{20,}+)",
         needs="text rlike 'gh[pousr]_|xox[abprs]-'"),
)


def blob_id(text: str):
    """The content address of column ``text``; null counts as empty."""
    return F.sha2(F.coalesce(F.col(text).cast("string"), F.lit("")), 256)


def scan(versions: DataFrame, ledger: DataFrame | None = None, text: str = "text",
         rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Ledger rows for what the ledger lacks: ``blob, rules, spans``.

    One row per distinct text of ``versions`` that some rule has not read;
    ``rules`` names the rules read now, as ``kind:version``.  Append the rows
    to the ledger before the next scan.  Other columns, repeats and order of
    ``versions`` do not matter.
    """
    blobs = versions.select(blob_id(text).alias("blob"),
                            F.coalesce(F.col(text).cast("string"), F.lit("")).alias("text"))
    names = F.array(*[F.lit(r.name) for r in rules])
    if ledger is None:
        blobs = blobs.dropDuplicates(["blob"]).withColumn("rules", names)
    else:
        read = ledger.groupBy("blob").agg(F.flatten(F.collect_list("rules")).alias("read"))
        blobs = (blobs.join(read, "blob", "left")
                 .withColumn("rules", F.array_except(names, F.coalesce("read", F.array())))
                 .where(F.size("rules") > 0).dropDuplicates(["blob"]))
    spans = [find_spans("text", r.kind, r.pattern,
                        f"array_contains(rules, '{r.name}') and ({r.needs})")
             for r in rules]
    checks = " ".join(f"when '{r.kind}' then {r.check}" for r in rules)
    found = blobs.select("blob", "rules", F.concat(*spans).alias("spans"))
    return found.withColumn("spans", F.expr(f"filter(spans, s -> case s.kind {checks} end)"))


def findings(versions: DataFrame, ledger: DataFrame, text: str = "text",
             keep: list[str] | None = None, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Add ``spans``, the secrets of each text by the ledger, to every row.

    Spans have ``kind``, ``start``, ``end`` (code points, end exclusive),
    ``found`` and ``before``, by start and then by the order of ``rules``.  A
    text that no rule has read has none.  ``keep`` names the columns to return
    (all, if None); one called ``spans`` is replaced.
    """
    columns = [c for c in (versions.columns if keep is None else keep) if c != "spans"]
    names = [f"in{i}" for i in range(len(columns))]
    order = f"array({', '.join(repr(r.kind) for r in rules)})"
    known = ledger.where(F.size("spans") > 0).groupBy("blob").agg(
        F.flatten(F.collect_list("spans")).alias("spans"))
    known = known.withColumn("spans", F.expr(f"""transform(array_sort(transform(spans, s -> struct(
        s.start as start, array_position({order}, s.kind) as place, s as s))), x -> x.s)"""))
    rows = versions.select(*[F.col(f"`{c}`").alias(n) for c, n in zip(columns, names)],
                           blob_id(text).alias("blob"))
    empty = F.array().cast(known.schema["spans"].dataType)
    return rows.join(known, "blob", "left").select(
        *[F.col(n).alias(c) for c, n in zip(columns, names)], F.coalesce("spans", empty).alias("spans"))


def scan_all(versions: DataFrame, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Scan from an empty ledger and report on every row; see ``findings``."""
    return findings(versions, stored(scan(versions, text=text), "ledger"), text, keep)
