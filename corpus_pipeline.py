"""Pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output and the directory of the standard tables. Every stage
except the last preserves its input columns, including any extra ones. Empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scoreloom.llm import plans
from scoreloom.llm.minhash import drop_near_duplicates
from scoreloom.llm.passages import remove_duplicate_passages
from scoreloom.runtime.workspace import materialize, staging

MIN_WORD_SHARE = 0.5
MIN_QUALITY = 0.5


def keep_identified(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents in which at least half of the words belong to a single language known to the model.

    Documents with null text or no letters are dropped. A null ``lang`` or ID has no effect, and duplicate rows get the
    same result. If there are no language labels to train on, all documents are kept.
    """
    model = plans.train_language_model(docs)
    return (
        docs.where(model.predict()["word_share"] >= MIN_WORD_SHARE)
        if model.languages
        else docs
    )


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a quality classifier on the documents' labels and keep those scoring at least ``MIN_QUALITY``.

    Every row is scored, with null text treated as empty. Without labels, every score is 0.5 and all rows are kept.
    """
    return docs.where(
        plans.train_quality_model(docs, sf_dir).score(docs) >= MIN_QUALITY
    )


def keep_one_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates, keeping one row with the lowest ID per group. Rows with no ID or no words are kept."""
    return drop_near_duplicates(docs)


def cut_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove passages that appear in an earlier document, recompute ``n_chars`` and drop documents left blank.

    Rows with no passages removed, including those with null text or a null ID, pass through unchanged.
    """
    deduped_df = remove_duplicate_passages(
        docs.selectExpr("doc_id", "text", "struct(* EXCEPT (text)) AS rest")
    )
    is_unchanged = F.size("removed") == 0
    updates = {
        "text": F.col("text"),
        "n_chars": F.when(is_unchanged, F.col("rest.n_chars")).otherwise(
            F.length("text")
        ),
    }
    columns = (
        updates.get(name, F.col("rest")[name]).alias(name) for name in docs.columns
    )
    return deduped_df.where(is_unchanged | F.col("text").rlike(r"\S")).select(*columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all documents into training sequences, one output row per chunk. Null text yields only the end marker."""
    return plans.build_sequence_layout(docs)


PIPELINE_STAGES = [
    ("language_id", keep_identified),
    ("quality_classifier", keep_good),
    ("minhash_near_dedup", keep_one_copy),
    ("substring_dedup", cut_repeats),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the pipeline on ``documents``. Each stage writes to the shared directory, and the next reads from there."""
    docs = plans.read_table(spark, sf_dir, "documents")
    with staging(spark) as checkpoint:
        for _, stage_fn in PIPELINE_STAGES[:-1]:
            docs = checkpoint(stage_fn(spark, docs, sf_dir))
        return materialize(PIPELINE_STAGES[-1][1](spark, docs, sf_dir))
