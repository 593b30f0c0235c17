"""From raw documents to training sequences, in stages that each read what the one before wrote.

1. Quality rules drop junk.
2. Of each group of near copies, one document stays.
3. Personal data, and terms that reveal it, are masked.
4. What is left is tokenized and packed into sequences of 4,096 ids.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from orderlens.llm import bpe, disclosure, near_duplicates, packing, quality
from orderlens.llm.common import import_on_workers
from orderlens.sources.sinks import job_folder, new_run_id


def quality_rules(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents that meet every rule; null and empty texts don't. Repeated rows stay or go together."""
    return quality.keep_good(docs)


def near_copies(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """One document of each group of near copies, that with the smallest doc_id; repeated rows are kept once."""
    return near_duplicates.deduplicated(docs, shingle_words=5, percent=80)


def personal_data(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """All documents, with identifiers and revealing terms masked in ``text``; a null text stays null."""
    return disclosure.sanitised(docs)


def sequences(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """The pieces of training sequences that the documents' token ids make; a null or empty text has its end token alone."""
    return packing.pack_documents(docs, bpe.tokenizer_path("word_bpe_49k.json"))


STAGES = [
    ("quality rules", quality_rules),
    ("near duplicates", near_copies),
    ("personal data", personal_data),
    ("packing", sequences),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each stage's result stays in a folder of the run, under the session's shared one.

    Every stage but the last keeps all columns of ``documents``, also extra
    ones whatever their names. Documents without words fall to the quality
    rules. An empty table gives no sequences.
    """
    import_on_workers(spark)
    folder = os.path.join(job_folder(spark, "corpus"), new_run_id())
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES, 1):
        written = os.path.join(folder, f"stage_{number}")
        stage(spark, docs, source_dir).write.parquet(written)
        docs = spark.read.parquet(written)
    return docs
