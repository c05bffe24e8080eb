"""From raw documents to packed training sequences.

Each stage reads what the one before it kept and returns documents in the
same columns; the last returns the places of their tokens in sequences.
Rows are told apart by id and text, so a repeated id doesn't lose a document.

Defined cases: of fully equal rows one is packed; a null text counts as empty; an
empty table gives no rows; the tables' other columns are kept up to packing.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.llm import decontamination, line_dedup, packing, simhash_dedup, toxicity
from linkrank.llm.row_keys import row_key
from linkrank.sources.staging import save_table
from linkrank.sources.tables import read_table


#: Benchmark items of fewer words are phrases that clean documents use too.
LEAST_ITEM_WORDS = 8


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out documents that are more likely toxic than not."""
    model = toxicity.fit(docs, read_table(spark, sf_dir, "labels"))
    return model.score(docs, docs.columns, "_toxicity").where("_toxicity < 0.5").drop("_toxicity")


def cut_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages that an earlier document has; every document stays, with what is left of it."""
    cut = line_dedup.remove_repeated_passages(docs)
    return cut.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    classes = simhash_dedup.near_duplicates(docs.select(row_key("doc_id", "text").alias("doc_id"), "text"))
    chosen = save_table(classes.where("doc_id = component_id").select(F.col("doc_id").alias("_row")).distinct(), "chosen")
    return docs.withColumn("_row", row_key("doc_id", "text")).join(chosen, "_row", "left_semi").dropDuplicates(["_row"]).select(docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out documents that hold a benchmark item of at least ``LEAST_ITEM_WORDS`` words."""
    items = decontamination.items_of_words(read_table(spark, sf_dir, "benchmark"), LEAST_ITEM_WORDS)
    found = decontamination.contained_items(docs.select(row_key("doc_id", "text").alias("doc_id"), "text"), items)
    held = save_table(found.select(F.col("doc_id").alias("_row")).distinct(), "contaminated")
    return docs.withColumn("_row", row_key("doc_id", "text")).join(held, "_row", "left_anti").select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place all tokens in sequences of 2048."""
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], packing.VOCABULARY)
    return packing.pack(save_table(packing.token_pieces(docs, vocabulary), "pieces"))


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("toxicity", drop_toxic),
    ("line_dedup", cut_repeats),
    ("near_duplicates", keep_one_of_each),
    ("decontamination", drop_contaminated),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents; each one's result is stored before the next reads it."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = save_table(stage(spark, docs, sf_dir), name)
    return docs
