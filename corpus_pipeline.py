"""From raw documents to training tokens, one written table per stage.

Texts in no language go, then all but one of each near-duplicate group, then
texts taken from benchmarks; what stays loses its personal data and is
encoded as pieces.  Every stage reads the table that the one before it wrote,
so a lost executor or a restart costs at most one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.llm import decontaminate, langid, pieces, pii, simhash
from shelfwise.llm.storage import stored
from shelfwise.sources.tables import read_table


# Names a row of a stage, as ids can be missing or repeated.
ROW = "_corpus_stage_row"


def _numbered(docs: DataFrame) -> DataFrame:
    """``docs`` with a number for every row, written so that it never changes."""
    return stored(docs.withColumn(ROW, F.monotonically_increasing_id()), "numbered")


def _without(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """Numbered ``docs`` less the listed rows, and less the numbers.  The list
    is short next to the texts, and written first so that Spark knows how short."""
    return docs.join(stored(dropped.select(ROW), "dropped"), ROW, "left_anti").drop(ROW)


def in_a_language(spark: SparkSession, docs: DataFrame, data_dir: str,
                  languages: list[str] | None = None) -> DataFrame:
    """Keep texts in one of ``languages``, by default in any language.

    Null texts and texts without letters are in none.  When no text says its
    language, there is none to learn, and every text with a letter stays.
    """
    model = langid.train(docs)
    if not model.languages:
        return docs.where(langid.has_letter("text"))
    return langid.in_languages(docs, model, languages)


def one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each near-duplicate group.

    One without an id stays only when no other of its group has one.
    """
    docs = _numbered(docs)
    ranked = docs.select(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", ROW).alias("rank"), "text")
    found = simhash.near_duplicates(ranked, doc_id="rank")
    return _without(docs, found.where(f"rank.{ROW} != component_id.{ROW}").select(f"rank.{ROW}"))


def without_benchmarks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents of which a twentieth or more comes from benchmark items."""
    docs = _numbered(docs)
    found = decontaminate.contamination(docs, read_table(spark, data_dir, "benchmark"), doc_id=ROW)
    return _without(docs, found.where("contaminated"))


def without_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace personal data by its kind in brackets."""
    return pii.mask(docs)


def as_pieces(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Encode the texts; ``ids`` takes the place of ``text``."""
    return pieces.encode(docs, pieces.load_vocabulary())


STAGES = [
    ("language identification", in_a_language),
    ("near-duplicate removal", one_of_each_group),
    ("benchmark decontamination", without_benchmarks),
    ("personal data removal", without_personal_data),
    ("piece encoding", as_pieces),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of ``data_dir``."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
