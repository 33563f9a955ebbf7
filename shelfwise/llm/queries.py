"""The text operators applied to the stored tables, one function per query."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.llm import (bpe, chat, decontaminate, langid, lexical, neighbours, phrases,
                           pieces, pii, secret_scan, simhash, warc)
from shelfwise.llm.spans import span_text
from shelfwise.session import work_path
from shelfwise.sources.tables import read_table


def chat_digests(turns: DataFrame) -> DataFrame:
    """Format conversations for training and describe what reads back.

    One row per ``conv_id`` of ``turns``: the number of turns, a digest of all
    roles and texts, the length and digest of the texts under the loss mask,
    and the length of the formatted conversation.
    """
    made = chat.conversations(chat.threads(turns))
    read = made.select(F.col("leaf.thread").alias("conv_id"), "formatted", chat.read_turns().alias("turns"),
                       F.array_join(chat.read_learned(), "").alias("loss"))
    said = F.array_join(F.transform("turns", lambda t: F.concat(t.role, F.lit("\n"), t.text, F.lit("\n"))), "")
    return read.select(
        "conv_id", F.size("turns").cast("bigint").alias("n_turns"), F.sha2(said, 256).alias("turns_sha256"),
        F.length("loss").cast("bigint").alias("loss_chars"), F.sha2("loss", 256).alias("loss_sha256"),
        F.length("formatted").cast("bigint").alias("formatted_chars"))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents with their SimHash fingerprint and near-duplicate group."""
    return simhash.near_duplicates(read_table(spark, data_dir, "documents"))


def _counted(spans: DataFrame, kinds: tuple[str, ...]) -> DataFrame:
    """Spans per kind, a digest of these kinds' spans, and all spans as text."""
    wanted = ", ".join(f"'{k}'" for k in kinds)
    base = spans.withColumn("base", F.expr(f"filter(spans, s -> s.kind in ({wanted}))"))
    return base.select(
        "doc_id", *[F.size(F.expr(f"filter(base, s -> s.kind = '{k}')")).cast("bigint").alias(f"n_{k}")
                    for k in kinds],
        F.sha2(span_text("base"), 256).alias("base_sha256"), span_text("spans").alias("spans"))


def personal_data_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data found in each document: counts, digest and positions."""
    docs = read_table(spark, data_dir, "documents")
    return _counted(pii.personal_data(docs, keep=["doc_id"]), pii.BASE)


def secret_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets found in each document: counts, digest and positions."""
    docs = read_table(spark, data_dir, "documents")
    return _counted(secret_scan.scan_all(docs, keep=["doc_id"]), ("assign", "access", "hex"))


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document come from benchmark items, and which."""
    found = decontaminate.contamination(read_table(spark, data_dir, "documents"),
                                        read_table(spark, data_dir, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("bigint").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), "contaminated")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of each document, learned from three quarters of them.

    The held-out quarter shows how good the predictions are.
    """
    docs = read_table(spark, data_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    model = langid.train(docs.where(~held_out))
    return langid.identify(docs, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive every page, read the archive back and describe its records."""
    path = work_path(spark, "archive")
    warc.write_archive(read_table(spark, data_dir, "pages"), path)
    records = warc.read_archive(spark, path)
    return records.select(
        "page_id", F.octet_length("payload").cast("bigint").alias("payload_bytes"),
        F.sha2("payload", 256).alias("payload_digest"), warc.header_field("WARC-Type").alias("record_type"),
        F.regexp_extract(warc.header_field("WARC-Refers-To"), r"(-?\d+)>$", 1)
        .cast(records.schema["page_id"].dataType).alias("refers_to"))


# Every row whose id this divides is a query of ``nearest_embeddings``.
QUERY_STEP = 20


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth one."""
    rows = read_table(spark, data_dir, "embeddings")
    asked = rows.where(F.col("vec_id") % QUERY_STEP == 0).select(F.col("vec_id").alias("query_id"))
    return neighbours.search(neighbours.build(rows), asked, 20)


def language_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """The phrases that hold together best in each language of the documents."""
    return phrases.collocations(read_table(spark, data_dir, "documents"))


def ranked_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 50 documents that match each benchmark item's words best."""
    index = lexical.build(read_table(spark, data_dir, "documents"))
    return lexical.search(index, read_table(spark, data_dir, "benchmark"), 50)


def tokenized_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode every document as byte-level BPE tokens and decode them again.

    One row per document: the number of tokens, a digest of their ids and one
    of the decoded text.  A null text counts as empty.
    """
    docs = read_table(spark, data_dir, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    vocabulary = bpe.load_ranks()
    encoded = bpe.encode(docs, vocabulary).select(
        "doc_id", (F.octet_length("tokens") / 4).cast("bigint").alias("n_tokens"),
        F.sha2("tokens", 256).alias("ids_sha256"), "tokens")
    return bpe.decode(encoded, vocabulary).select(
        "doc_id", "n_tokens", "ids_sha256", F.sha2("text", 256).alias("decoded_sha256"))


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode every document as pieces, decode it, and compare.

    One row per document: the number and a hash of its piece ids, and whether
    they decode to its text (null for a null text).
    """
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    vocabulary = pieces.load_vocabulary()
    encoded = pieces.encode(docs.withColumn("was", F.xxhash64("text")), vocabulary).select(
        "doc_id", "was", F.size("ids").cast("bigint").alias("n_pieces"),
        F.xxhash64("ids").alias("pieces_hash"), "ids")
    same = F.when(F.col("text").isNotNull(), F.xxhash64("text") == F.col("was"))
    return pieces.decode(encoded, vocabulary).select("doc_id", "n_pieces", "pieces_hash", same.alias("decodes"))
