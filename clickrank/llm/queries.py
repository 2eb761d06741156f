"""Queries that run the corpus operators with default settings, as functions of (spark, data_dir).

`data_dir` contains `documents`, `labels`, `pages` and `conversations` as `<name>.parquet`. When an
operator returns text or token ids, its query reports their digests. The tokenizer is loaded from
the directory set in the `TOKENIZER_DIR` environment variable.

Where a result can be expressed in SQL, a constant next to the query provides a DuckDB reference
implementation, which is not designed to scale. The tests compare each query with its reference SQL.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat_ws,
    crc32,
    from_json,
    length,
    lit,
    sha2,
    size,
    to_json,
)

from clickrank.functions.reshape import named_struct
from clickrank.llm.bpe import WordBpe, decode, encode
from clickrank.llm.chat import render_perspectives
from clickrank.llm.corpus import fold_id
from clickrank.llm.exact_dedup import find_exact_duplicates
from clickrank.llm.language_model import train_language_model
from clickrank.llm.minhash import MinHash
from clickrank.llm.near_dedup import find_near_duplicates
from clickrank.llm.packing import split_into_pieces, pack_sequences
from clickrank.llm.quality import assess_quality
from clickrank.llm.token_shards import ShardLayout, describe_sequences, write_shards
from clickrank.llm.toxicity import ToxicityModel, train_toxicity_model
from clickrank.llm.warc.pages import archive_pages, restore_pages
from clickrank.queries.common import table
from clickrank.sources.scratch import scratch_folder

TOKENIZER_FILE = "word_bpe_49k.json"
END_ID = 2


def default_tokenizer(tokenizer_dir: str | None = None) -> WordBpe:
    """Load the default tokenizer from `tokenizer_dir`, falling back to `TOKENIZER_DIR`."""
    tokenizer_dir = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not tokenizer_dir:
        raise ValueError(f"set TOKENIZER_DIR to the folder that holds {TOKENIZER_FILE}")
    return WordBpe.load(os.path.join(tokenizer_dir, TOKENIZER_FILE))


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group and whether deduplication retains it."""
    return find_exact_duplicates(table(spark, data_dir, "documents"))


EXACT_COPIES_SQL = """
WITH normalised AS (
    SELECT doc_id, translate(
        coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text
    FROM documents
)
SELECT doc_id, max(doc_id) OVER equal AS keep_id, count(*) OVER equal AS group_size,
    doc_id = keep_id AS kept, sha256(text) AS text_sha256
FROM normalised WINDOW equal AS (PARTITION BY text)
"""


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count, with digests of its token ids and decoded text."""
    tokenizer = default_tokenizer()
    ids_digest = sha2(concat_ws(" ", col("ids").cast("array<string>")), 256)
    # Each key field adds per-token overhead, so use a single string key instead of a struct.
    summary_json = to_json(
        named_struct(doc_id=col("doc_id"), n_tokens=size("ids"), ids_sha256=ids_digest)
    )
    parsed_summary = from_json(
        "summary", "doc_id long, n_tokens long, ids_sha256 string"
    )
    encoded_df = encode(table(spark, data_dir, "documents"), tokenizer).withColumn(
        "summary", summary_json
    )
    decoded_df = decode(encoded_df, tokenizer, key="summary").withColumn(
        "summary", parsed_summary
    )
    return decoded_df.select("summary.*", sha2("text", 256).alias("decoded_sha256"))


def quality_assessments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics, boilerplate counts and filter result."""
    return assess_quality(table(spark, data_dir, "documents")).drop("clean_text")


def token_pieces(docs_df: DataFrame) -> DataFrame:
    """Tokenize documents and split them into pieces, each with its `ids` and their checksum."""
    pieces_df = split_into_pieces(
        encode(docs_df, default_tokenizer(), with_bytes=True), END_ID
    )
    # A Python checksum UDF would need a second worker per task, with its own copies of the ids.
    checksum = crc32("id_bytes").alias("ids_crc32")
    return pieces_df.select("doc_id", "start", "length", "ids", checksum, "doc_tokens")


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the placement of each document piece in packed sequences of 4,096 tokens."""
    return pack_sequences(token_pieces(table(spark, data_dir, "documents")).drop("ids"))


def token_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as packed binary shards, read them back and describe each sequence."""
    tokenizer = default_tokenizer()
    shard_dir = scratch_folder(spark, "shards")
    encoded_df = encode(table(spark, data_dir, "documents"), tokenizer)
    write_shards(encoded_df, shard_dir, ShardLayout(END_ID, id_type=tokenizer.id_type))
    return describe_sequences(spark, shard_dir)


def chat_perspectives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render each conversation per participant, with a mask that selects their own turns."""
    return render_perspectives(table(spark, data_dir, "conversations"))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster at an 85% shingle similarity threshold."""
    return find_near_duplicates(
        table(spark, data_dir, "documents"), MinHash(threshold_percent=85)
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability, holding out one of seven folds from training."""
    docs_df = table(spark, data_dir, "documents")
    is_held_out = fold_id(7) == 2
    model = train_language_model(docs_df.where(~is_held_out))
    train_tokens = lit(int(model.tokens.sum())).cast("long").alias("train_tokens")
    scored_df = model.score(docs_df).withColumn("held_out", is_held_out)
    return scored_df.select(
        "doc_id", "held_out", "n_tokens", "n_known", train_tokens, "base_score", "score"
    )


def _is_label_held_out() -> Column:
    return fold_id(5) == 0


def toxicity_model(docs_df: DataFrame, data_dir: str) -> ToxicityModel:
    """Train a toxicity model on the given documents, holding out one fifth of the labels."""
    labels_df = table(docs_df.sparkSession, data_dir, "labels")
    return train_toxicity_model(docs_df, labels_df.where(~_is_label_held_out()))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability and its flagged passages."""
    docs_df = table(spark, data_dir, "documents")
    scored_df = (
        toxicity_model(docs_df, data_dir)
        .score(docs_df)
        .withColumn("held_out", _is_label_held_out())
    )
    return scored_df.select("doc_id", "held_out", "score", "predicted", "passages")


def warc_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages, read the archives back, and report each page's record and payload."""
    archive_dir = scratch_folder(spark, "archives")
    archive_pages(table(spark, data_dir, "pages"), archive_dir)
    return restore_pages(spark, archive_dir).select(
        "page_id",
        length("payload").cast("long").alias("payload_bytes"),
        sha2("payload", 256).alias("payload_digest"),
        "record_type",
        "refers_to",
    )


WARC_ROUND_TRIP_SQL = """
WITH payloads AS (
    SELECT page_id, coalesce(html, '') AS payload,
        min(page_id) OVER (PARTITION BY coalesce(html, '')) AS first_id,
        strlen(payload) >= 100 AND page_id > first_id AS revisit
    FROM pages
)
SELECT page_id, strlen(payload) AS payload_bytes, sha256(payload) AS payload_digest,
    CASE WHEN revisit THEN 'revisit' ELSE 'response' END AS record_type,
    CASE WHEN revisit THEN first_id END AS refers_to
FROM payloads
"""
