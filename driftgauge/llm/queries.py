"""Predefined corpus queries that run each operator over a full table with production settings.

Each query takes ``(spark, data_dir)``, where the directory contains ``documents``, ``labels``,
``benchmark``, ``pages`` and ``embeddings`` as ``<name>.parquet``.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_max,
    coalesce,
    col,
    crc32,
    floor,
    length,
    lit,
    regexp_replace,
    sha2,
    size,
    transform,
    trim,
    when,
)

from driftgauge.llm.decontamination import find_contamination
from driftgauge.llm.jaccard import jaccard_join
from driftgauge.llm.language_model import score_corpus
from driftgauge.llm.packing import pack_pieces
from driftgauge.llm.quality import fit_quality_model, score_quality
from driftgauge.llm.search import build_index, top_k
from driftgauge.llm.sharding import assign_shards, record_size
from driftgauge.llm.substrings import remove_repeats
from driftgauge.llm.tokens import tokenize_and_split, tokenizer_path
from driftgauge.llm.url_filter import ALLOW, BLOCK, classify_urls, create_rule_table
from driftgauge.llm.warc.archive import archive_pages, payload_digest, restore_pages
from driftgauge.session import new_workspace_path

N_SHARDS = 24
SEQUENCE_TOKENS = 4096
END_OF_TEXT_ID = 1
TOKENIZER_FILE = "word_bpe_49k.json"
URL_RULES = (
    ("net/", BLOCK),
    ("example.net/en/", ALLOW),
    ("example.com/de/", BLOCK),
    ("org/fr/", ALLOW),
)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table from the data directory."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def assign_fold(n_folds: int) -> Column:
    """Return a document's fold: the CRC-32 of its id as a string, modulo ``n_folds``."""
    return crc32(col("doc_id").cast("string").cast("binary")) % n_folds


def training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the training labels for the quality classifier, holding out one third."""
    return read_table(spark, data_dir, "labels").filter(assign_fold(3) != 1)


def packing_plan(docs: DataFrame) -> DataFrame:
    """Return each document piece's sequence and offset, with a checksum replacing its token ids."""
    pieces = tokenize_and_split(
        docs, tokenizer_path(TOKENIZER_FILE), SEQUENCE_TOKENS, END_OF_TEXT_ID
    )
    return pack_pieces(
        pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's cluster and link count, at Jaccard >= 0.9 on three-word shingles."""
    return jaccard_join(
        read_table(spark, data_dir, "documents"), n=3, threshold=0.9
    ).drop("n_rows")


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents, in id order, to 24 shards balanced by byte size.

    Shard boundaries are recomputed when the shard count changes, so ``grown_shard`` is null.
    """
    doc_sizes = read_table(spark, data_dir, "documents").select(
        "doc_id",
        record_size(col("text")).alias("size"),
        crc32(coalesce("text", lit("")).cast("binary")).alias("text_crc32"),
    )
    return assign_shards(doc_sizes, N_SHARDS, col("size")).select(
        "doc_id",
        "size",
        "text_crc32",
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
        "byte_offset",
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 13-word windows seen in earlier documents.

    Returns each document's total and removed word counts, and a digest of the remaining text.
    """
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    normalized_text = regexp_replace(
        coalesce("text", lit("")), r"[ \t-\r]{2,}|[\t-\r]", " "
    )
    return remove_repeats(docs, window=13).select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(trim(normalized_text), 256).alias("kept_sha256"),
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into sequences of 4096 tokens."""
    return packing_plan(read_table(spark, data_dir, "documents"))


def benchmark_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag benchmark contamination per document, with item ids and the longest overlap in words."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return find_contamination(docs, read_table(spark, data_dir, "benchmark")).select(
        "doc_id",
        "contaminated",
        size("overlaps").alias("n_overlaps"),
        coalesce(array_max("overlaps.length"), lit(0)).alias("longest_overlap"),
        array_distinct("overlaps.item_id").alias("item_ids"),
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC archives and read back their record metadata."""
    archive_dir = new_workspace_path(spark, "archives")
    archive_pages(read_table(spark, data_dir, "pages"), archive_dir)
    payload_cols = {
        "payload_bytes": length("payload").cast("long"),
        "payload_digest": payload_digest(col("payload")),
    }
    restored = restore_pages(spark, archive_dir, payload_cols, partitionBytes=16 << 20)
    return restored.select("page_id", *payload_cols, "record_type", "refers_to")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of high quality, and whether its label was held out."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    scored = score_quality(
        docs, fit_quality_model(docs, training_labels(spark, data_dir))
    )
    return scored.select(
        "doc_id", (assign_fold(3) == 1).alias("held_out"), "score", "predicted"
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under both models, trained on 90% of the corpus."""
    docs = read_table(spark, data_dir, "documents")
    docs = docs.select("doc_id", (assign_fold(10) == 0).alias("held_out"), "text")
    return score_corpus(docs, learn_from=~col("held_out"))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the allow/block verdict and matching rule for each page's URL."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    return classify_urls(pages, create_rule_table(spark, URL_RULES)).drop("url")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top five neighbors of every fiftieth embedding by fixed-point inner product."""

    def to_fixed_point(x: Column) -> Column:
        return when(F.abs(x) < float("inf"), floor(256 * x.cast("double")))

    vectors = read_table(spark, data_dir, "embeddings")
    vectors = vectors.select(
        "vec_id", transform("embedding", to_fixed_point).alias("embedding")
    )
    return top_k(build_index(vectors), vectors.filter(col("vec_id") % 50 == 0), k=5)
