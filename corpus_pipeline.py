"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage is a function of ``(spark, docs, sf_dir)``, where ``sf_dir`` is the data directory that
also holds ``labels`` and ``benchmark``. All stages except the last preserve the input columns.
Every stage returns an empty result for empty input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, when

from driftgauge.llm.decontamination import find_contamination
from driftgauge.llm.frames import unwrap_columns, wrap_columns
from driftgauge.llm.jaccard import drop_near_duplicates
from driftgauge.llm.quality import fit_quality_model, score_quality
from driftgauge.llm.queries import packing_plan, read_table, training_labels
from driftgauge.llm.substrings import remove_repeats
from driftgauge.session import new_workspace_path


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the quality classifier. Keep all if none are labelled.

    Null text is scored as an empty string, and duplicate rows get the same prediction.
    """
    model = fit_quality_model(docs, training_labels(spark, sf_dir))
    scored_df = score_quality(wrap_columns(docs, text=col("text")), model)
    return unwrap_columns(scored_df.filter(col("predicted") == 1))


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop near-duplicates (0.8 Jaccard similarity on 5-word shingles), keeping the smallest id.

    Blank documents are kept. Rows with a null id are dropped, and the rest are deduplicated by id.
    """
    return drop_near_duplicates(docs, n=5, threshold=0.8)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages of 50 or more words found in an earlier document, and update ``n_chars``.

    Documents with every word removed are dropped; those that had no words are left unchanged.
    """
    reserved_columns = {"doc_id", "text", "n_chars"}
    aliases = [
        name if name in reserved_columns else f"other_{i}"
        for i, name in enumerate(docs.columns)
    ]
    deduped_df = remove_repeats(docs.toDF(*aliases), window=50)
    is_unchanged = col("n_removed") == 0
    result_df = deduped_df.filter(is_unchanged | (col("n_removed") < col("n_words")))
    if "n_chars" in aliases:
        n_chars = when(is_unchanged, col("n_chars")).otherwise(length("text"))
        result_df = result_df.withColumn("n_chars", n_chars)
    return result_df.select(*aliases).toDF(*docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that overlap a benchmark item. Rows with null or empty text are kept."""
    benchmark_df = read_table(spark, sf_dir, "benchmark")
    flagged_df = find_contamination(wrap_columns(docs, text=col("text")), benchmark_df)
    return unwrap_columns(flagged_df.filter(~col("contaminated")))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign every document chunk to a sequence. Null text contributes only its end token."""
    return packing_plan(docs)


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("ngram_jaccard_join", keep_one_of_each_group),
    ("substring_dedup", cut_repeated_passages),
    ("benchmark_decontamination", drop_contaminated),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, staging each result as Parquet in the shared workspace."""
    workspace = new_workspace_path(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{workspace}/{name}")
        docs = spark.read.parquet(f"{workspace}/{name}")
    return docs
