"""From raw documents to packed training sequences.

Each stage is a function of (spark, docs, source_dir); its result is written
as Parquet and read again as the next stage's documents, so a lost executor
or a restart never repeats earlier stages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storeledger.llm import curve_packing, exact_copies, pseudonyms, similar_texts, weak_quality
from storeledger.llm.corpus import stored, table, vocabulary


def drop_junk(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    return weak_quality.drop_junk(docs)


def drop_copies(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """One document of each distinct text."""
    return exact_copies.drop_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """One document of each class of similar texts."""
    return similar_texts.drop_similar(docs)


def hide_personal_data(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Personal values replaced by pseudonyms; the character count follows the text."""
    hidden = pseudonyms.pseudonymise(docs, pseudonyms.pseudonym_key()).select(docs.columns)
    return hidden.withColumn("n_chars", F.length("text").cast("bigint")) if "n_chars" in docs.columns else hidden


def pack_sequences(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Sequences of 4,096 tokens, neighbours in vocabulary next to each other, with the token ids and their checksum."""
    return curve_packing.pack(docs, vocabulary("word_bpe_49k.json"), end_id=2).withColumn("ids_crc32", F.crc32("ids"))


STAGES = [
    ("quality", drop_junk),
    ("exact copies", drop_copies),
    ("near copies", drop_near_copies),
    ("personal data", hide_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """All stages over the documents of ``source_dir``."""
    docs = table(spark, source_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, source_dir), name.replace(" ", "-"))
    return docs
