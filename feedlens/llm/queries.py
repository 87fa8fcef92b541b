"""Queries that run each operator with its production settings on a full table in a directory.

Every query takes ``(spark, data_dir)``. Where an operator outputs text, token ids or payloads, the
query returns their digests, which are easy to store and compare between runs.
"""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlens.llm.bpe import Vocabulary, decode_ids, encode_texts
from feedlens.llm.exact_search import build_approximation_files, top_inner_products
from feedlens.llm.language import fit_language_model, identify_languages
from feedlens.llm.licenses import scan_licenses
from feedlens.llm.line_dedup import dedup_lines
from feedlens.llm.multi_index import build_multi_index, find_nearest_neighbours
from feedlens.llm.packing import pack_documents
from feedlens.llm.sharding import assign_shards
from feedlens.llm.simhash import find_near_duplicates
from feedlens.llm.warc_reader import read_warc
from feedlens.llm.warc_writer import write_warc
from feedlens.scaling.joins import join_lookup
from feedlens.sources.scratch import materialize, create_scratch_dir

PACKING_TOKENIZER = "byte_bpe_50k.json"
MULTILINGUAL_RANKS = "byte_bpe_multi_50k.tiktoken"

_IS_QUERY = "vec_id % 100 = 0"


def get_tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path to a vocabulary file. The directory defaults to ``$TOKENIZER_DIR``."""
    base_dir = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not base_dir:
        raise ValueError(f"set TOKENIZER_DIR to the folder that holds {name}")
    return os.path.join(base_dir, name)


def _read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, excluding the 20% marked ``held_out`` from training.

    Documents with a null id are in neither the holdout set nor the training set.
    """
    docs = _read_table(spark, data_dir, "documents")
    is_held_out = F.expr("crc32(string(doc_id)) % 5 = 0")
    model = fit_language_model(docs.filter(~is_held_out))
    flagged_docs = docs.select(
        "doc_id", is_held_out.eqNullSafe(True).alias("held_out"), "text"
    )
    return identify_languages(flagged_docs, model).drop("text")


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's licenses, their most restrictive terms, and the match locations."""
    return scan_licenses(
        _read_table(spark, data_dir, "documents").select("doc_id", "text")
    ).drop("text")


def warc_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC and read them back, resolving revisits to their original payloads."""
    warc_dir = create_scratch_dir(spark)
    write_warc(_read_table(spark, data_dir, "pages"), warc_dir)
    summary_expr = "struct(page_id, bigint(length(payload)) AS bytes, sha2(payload, 256) AS digest)"
    records = materialize(
        read_warc(spark, warc_dir).selectExpr(
            "record_type",
            "coalesce(refers_to, record_id) AS source",
            f"{summary_expr} AS own",
        )
    )
    responses = records.filter("record_type = 'response'").selectExpr(
        "source", "own AS original"
    )
    return join_lookup(records, responses, "source", "left").selectExpr(
        "own.page_id",
        "original.bytes AS payload_bytes",
        "original.digest AS payload_digest",
        "record_type",
        "if(record_type = 'revisit', original.page_id, NULL) AS refers_to",
    )


def packing(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents into 1,024-token sequences and return the position of each chunk."""
    docs = _read_table(spark, data_dir, "documents")
    return pack_documents(
        docs, get_tokenizer_path(PACKING_TOKENIZER, tokenizer_dir)
    ).select(
        "doc_id",
        "start",
        "length",
        F.crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
        "curve_key",
    )


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count and the digests of its token ids and decoded bytes."""
    vocabulary = Vocabulary.load(get_tokenizer_path(MULTILINGUAL_RANKS, tokenizer_dir))
    encoded = encode_texts(
        _read_table(spark, data_dir, "documents"), vocabulary
    ).select("doc_id", "ids")
    return decode_ids(encoded, vocabulary).selectExpr(
        "doc_id",
        "bigint(size(ids)) AS n_tokens",
        "sha2(concat_ws(',', cast(ids AS ARRAY<STRING>)), 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's fingerprint and the smallest id in its near-duplicate cluster."""
    clusters = find_near_duplicates(_read_table(spark, data_dir, "documents"))
    return clusters.withColumn(
        "fingerprint", F.expr("lower(lpad(hex(fingerprint), 16, '0'))")
    )


def sharding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a shard and slot across 16 shards balanced by byte size."""
    docs = _read_table(spark, data_dir, "documents").select("doc_id", "text")
    return assign_shards(docs, shards=16).selectExpr(
        "doc_id",
        "size",
        "crc32(coalesce(text, '')) AS text_crc32",
        "'bytes' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
    )


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove previously seen runs of lines from each document and report the removed spans."""
    return dedup_lines(
        _read_table(spark, data_dir, "documents").select("doc_id", "text")
    )


def exact_top_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact top 10 by inner product for every 100th embedding, excluding itself."""
    embeddings = _read_table(spark, data_dir, "embeddings")
    return top_inner_products(
        build_approximation_files(embeddings), embeddings.filter(_IS_QUERY)
    )


def approximate_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search the multi-index for 10 approximate nearest neighbours of every 100th embedding."""
    embeddings = _read_table(spark, data_dir, "embeddings")
    return find_nearest_neighbours(
        build_multi_index(embeddings), embeddings.filter(_IS_QUERY)
    )
