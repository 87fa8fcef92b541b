"""Convert raw documents into packed training sequences in four stages.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the input table directory, and
processes the full output of the previous stage. All stages except the last return the
``documents`` schema. Every stage returns an empty DataFrame for empty input.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlens.llm.language import fit_language_model, identify_languages
from feedlens.llm.line_dedup import dedup_lines
from feedlens.llm.packing import assemble_sequences, pack_documents
from feedlens.llm.queries import PACKING_TOKENIZER, get_tokenizer_path
from feedlens.llm.simhash import drop_near_duplicates
from feedlens.sources.scratch import ScratchTable, scratch_scope

DOCUMENT_COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def keep_identified(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose text is null, has no letters, or has no single identifiable language.

    The language model is fitted on labelled documents and applied to all documents, labelled or
    not. Duplicate rows are kept or dropped together. Columns outside the ``documents`` schema are
    dropped.
    """
    predictions = identify_languages(
        docs.select(DOCUMENT_COLUMNS), fit_language_model(docs)
    )
    return predictions.filter("NOT rejected").select(DOCUMENT_COLUMNS)


def delete_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate runs of lines, keeping the first occurrence, and drop documents left blank.

    ``n_chars`` is recomputed when the text changes. Documents with no removed lines pass through
    unchanged, even if null or empty. Rows with the same id and text get the same result.
    """
    return (
        dedup_lines(docs.select(DOCUMENT_COLUMNS))
        .filter((F.col("removed_lines") == 0) | F.col("text").rlike(r"\S"))
        .withColumn("n_chars", F.expr("if(removed_lines = 0, n_chars, length(text))"))
        .select(DOCUMENT_COLUMNS)
    )


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping the row with the smallest id in each group.

    Null and empty texts form one group.
    """
    return drop_near_duplicates(
        docs.select(DOCUMENT_COLUMNS), shingle_words=4, max_distance=4
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's chunks and their token ids, packed into 1,024-token sequences."""
    return pack_documents(
        docs, get_tokenizer_path(PACKING_TOKENIZER), sequence_length=1024
    )


STAGES = [
    ("language_id", keep_identified),
    ("line_dedup", delete_repeated_lines),
    ("simhash_near_dedup", keep_one_per_group),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output as Parquet."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    scratch_table = ScratchTable(spark)
    for _, stage in STAGES:
        with scratch_scope():
            docs = scratch_table.write(stage(spark, docs, sf_dir))
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "--data", required=True, help="folder that holds documents.parquet"
    )
    parser.add_argument(
        "--output", required=True, help="a new folder for the padded sequences"
    )
    args = parser.parse_args()
    session = SparkSession.builder.appName("corpus pipeline").getOrCreate()
    assemble_sequences(run(session, args.data)).write.parquet(args.output)
