"""Pipeline that turns raw documents into a sharded training data mixture.

Each stage takes the Spark session, the previous stage's output and the source directory. Nulls,
duplicate rows and empty tables are handled as documented by the stage's operator. Input columns
listed in `COLUMNS` are passed through, and all others are dropped.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length

from swapflow.llm.decontamination import with_contamination
from swapflow.llm.documents import read_table
from swapflow.llm.language import train_language_model, with_language
from swapflow.llm.mixing import mix_sources
from swapflow.llm.near_duplicates import without_near_duplicates
from swapflow.llm.queries import MIX_CONFIG, SHARD_BYTES
from swapflow.llm.sharding import write_shards
from swapflow.storage.scratch import materialize, create_scratch_folder

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train a language classifier on `lang` and drop documents it cannot confidently classify.

    Documents with no letters are also dropped. Rows with no `lang` are classified like any other.
    """
    classified = with_language(docs, train_language_model(docs))
    return classified.where(~col("rejected")).select(*COLUMNS)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the lowest `doc_id` in each group."""
    return without_near_duplicates(docs.select(*COLUMNS))


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the text overlaps the `benchmark` table."""
    checked = with_contamination(docs, read_table(spark, sf_dir, "benchmark"), slop=0)
    return checked.where(~col("contaminated")).select(*COLUMNS)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample documents so each source has exactly its target share of words."""
    mixed = mix_sources(docs.select(*COLUMNS), MIX_CONFIG)
    return mixed.withColumn("n_chars", length("text").cast("bigint"))


def cut_into_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write the documents as shards of bounded size, and return them with their `shard`."""
    path = f"{create_scratch_folder(spark, 'shards')}/documents"
    return write_shards(docs.select(*COLUMNS), path, SHARD_BYTES)


STAGES = [
    ("language_id", keep_known_languages),
    ("near_dedup", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("mixing", mix_to_weights),
    ("sharding", cut_into_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all `STAGES` to the `documents` table, materializing the output of each stage."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
