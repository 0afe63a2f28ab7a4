"""Pipeline from raw documents to packed training sequences: filter, deduplicate, mix and pack.

Each stage takes (spark, docs, data_dir). Its output is materialized as Parquet and read back as the next
stage's ``docs``, so losing an executor only requires recomputing part of one stage.

Every stage processes texts without truncation, accepts nulls in any column, and returns an empty table for
empty input. All stages except the last preserve the input columns, regardless of their names.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, input_file_name, regexp_extract, struct

from leafcast.llm import curriculum, packing, queries, simhash, toxicity
from leafcast.llm.tokenizing import resolve_tokenizer_path
from leafcast.runtime import materialize_as_parquet
from leafcast.sources.warehouse import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a model trained on the warehouse's ``labels`` table.

    Null and empty texts are treated as having no toxic words. Duplicate rows are all kept or all dropped.
    """
    model = queries.train_toxicity_model(docs, read_table(spark, data_dir, "labels"))
    scored_df = toxicity.score_toxicity(_wrap_in_struct(docs, "text"), model)
    return scored_df.filter(col("score") < queries.TOXICITY_THRESHOLD).select(
        "document.*"
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each SimHash group.

    Null and empty texts form one group, and duplicate rows share a group. Null ids sort last.
    """
    return simhash.drop_near_duplicates(
        docs, queries.SHINGLE_WORDS, queries.MAX_DIFFERING_BITS
    )


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Upsample or downsample each source to its target size, and sort the documents into training order.

    Documents without words are dropped, null is a valid source, and duplicate rows are separate documents.
    Ties in position are broken by id.
    """
    schedules_df = curriculum.assign_schedules_round_robin(docs, queries.SCHEDULES)
    size = curriculum.word_count(col("document.text"))
    plan_df = curriculum.plan_curriculum(
        _wrap_in_struct(docs, "doc_id", "source"), schedules_df, size
    )
    return curriculum.build_training_order(plan_df).select("document.*")


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Tokenize and pack documents into one row of token ids per piece. Null text yields only the end token.

    ``part`` is the number of the sorted mixing output's part file that a piece came from, so that training
    can follow the curriculum. It is null if the rows come from elsewhere.
    """
    part_number = regexp_extract(input_file_name(), r"/part-(\d+)[^/]*$", 1).try_cast(
        "int"
    )
    input_df = docs.select("doc_id", "text", part_number.alias("part"))
    tokenizer_path = resolve_tokenizer_path(queries.PACKING_TOKENIZER)
    packed_df = packing.pack_documents(
        input_df,
        tokenizer_path,
        queries.WINDOW,
        queries.END_ID,
        carry=["doc_id", "part"],
    )
    return packed_df.withColumn("ids_crc32", crc32("token_ids"))


STAGES = [
    ("toxicity", drop_toxic),
    ("simhash_near_dedup", drop_near_duplicates),
    ("mixing", mix_sources),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` of a warehouse folder, and return the packed pieces."""
    docs = read_table(spark, data_dir, "documents")
    for _, stage in STAGES:
        docs = materialize_as_parquet(stage(spark, docs, data_dir))
    return docs


def _wrap_in_struct(docs: DataFrame, *top_level_cols: str) -> DataFrame:
    """Nest each row in a ``document`` struct so that new columns cannot overwrite the original ones."""
    return docs.select(*top_level_cols, struct("*").alias("document"))


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=run.__doc__)
    parser.add_argument(
        "warehouse", help="folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="new folder for the packed pieces")
    args = parser.parse_args()
    run(SparkSession.builder.getOrCreate(), args.warehouse).write.parquet(args.output)
