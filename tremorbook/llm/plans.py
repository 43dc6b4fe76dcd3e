"""Preconfigured jobs over a directory of corpus tables, using production settings.

The directory holds the Parquet tables ``documents`` (doc_id, text, lang, source, n_chars),
``labels`` (doc_id, toxic), ``benchmark`` (item_id, text) and ``embeddings`` (vec_id, embedding,
label).
"""

import hashlib
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col, crc32, octet_length

from tremorbook.llm import (
    context_mixing,
    decontamination,
    embedding_dedup,
    licences,
    mixing,
    sharding,
    simhash,
    token_counts,
    token_store,
    toxicity,
    unigram,
)
from tremorbook.llm.bpe_codec import Decoder, build_lexicon, iter_id_chunks, encode_text
from tremorbook.llm.documents import ROW_KEY, assign_fold, text
from tremorbook.llm.tokenizer_files import read_vocabulary
from tremorbook.sources.datasets import get_table_path
from tremorbook.sources.workspace import new_scratch_path

SHINGLE_WORDS, MAX_DIFFERING_BITS = 4, 4
SHARDS = 16
# Source is excluded so that every shard preserves the source mix and duplicates stay co-located.
SHARD_DIMENSIONS = ("lang", "n_chars")
CONTEXT_TOKENS = 4096
END_ID = 2


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(get_table_path(data_dir, name))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity, holding out a fifth of the labels as a test set."""
    documents, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    held_out = assign_fold(5).eqNullSafe(0)
    model = toxicity.train(
        toxicity.sample_labelled_texts(documents, labels.filter(~held_out))
    )
    scored = documents.select(
        "doc_id", held_out.alias("held_out"), toxicity.score(model).alias("score")
    )
    return scored.withColumn(
        "predicted", (col("score") >= toxicity.THRESHOLD).cast("int")
    )


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster each label's vectors into connected components at cosine similarity >= 0.98."""
    config = embedding_dedup.LshSearchConfig(min_cosine=0.98)
    return embedding_dedup.find_near_duplicates(
        read_table(spark, data_dir, "embeddings"), config
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a position in a source mix that downsamples the largest sources."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "source")
    return mixing.interleave_sources(
        documents, mixing.compute_capped_weights(documents)
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each document is contaminated with a benchmark item."""
    documents = read_table(spark, data_dir, "documents")
    leaks = decontamination.find_leaks(
        documents, read_table(spark, data_dir, "benchmark")
    )
    return decontamination.build_contamination_report(documents, leaks)


def licence_scan(
    spark: SparkSession, data_dir: str, licence_dir: str | None = None
) -> DataFrame:
    """Detect the known licences in each document and classify how restrictive they are.

    ``licence_dir`` may hold additional licences as ``<identifier>.txt`` files.
    """
    documents = read_table(spark, data_dir, "documents")
    catalogue = licences.built_in_catalogue(spark)
    if licence_dir:
        catalogue = catalogue.union(licences.load_catalogue(spark, licence_dir))
    return licences.build_licence_report(
        documents, licences.find_licences(documents, catalogue)
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate cluster."""
    documents = read_table(spark, data_dir, "documents")
    return simhash.near_duplicates(
        documents, SHINGLE_WORDS, MAX_DIFFERING_BITS
    ).selectExpr(
        "doc_id",
        "lower(lpad(hex(fingerprint), 16, '0')) AS fingerprint",
        "component_id",
        "kept",
    )


def shard_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to one of 16 shards of near-equal byte size, by language and length."""
    documents = read_table(spark, data_dir, "documents")
    checksummed = documents.withColumn("text_crc32", crc32(text().cast("binary")))
    keep_cols = ["doc_id", "text_crc32", *SHARD_DIMENSIONS]
    return sharding.assign_shards(
        checksummed, SHARD_DIMENSIONS, shards=SHARDS, keep=keep_cols
    ).selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'bytes' AS law",
        "shard",
        "slot",
        "CAST(NULL AS int) AS grown_shard",
        *SHARD_DIMENSIONS,
    )


def document_token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count each document's tokens and the characters that fit in a 4096-token context window."""
    model = read_vocabulary("piece_bpe_32k.model", tokenizer_dir)
    tokenized = token_counts.with_prefix_tokens(
        read_table(spark, data_dir, "documents"), model
    )
    return tokenized.select(
        "doc_id",
        octet_length(text()).cast("long").alias("n_bytes"),
        token_counts.token_count().alias("n_tokens"),
        (token_counts.token_count() > CONTEXT_TOKENS).alias("over_limit"),
        token_counts.max_prefix_length(CONTEXT_TOKENS).alias("chars_within_limit"),
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with context-mixing and unigram models trained on six of seven folds."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    held_out = assign_fold(7).eqNullSafe(2)
    train_df = documents.filter(~held_out)
    baseline = unigram.score(documents, unigram.count_tokens(train_df))
    scores = context_mixing.score(documents, context_mixing.train(train_df))
    return baseline.join(scores, ROW_KEY).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        "train_tokens",
        "base_score",
        "score",
        "bits_per_byte",
    )


def _crc32_of_ids(ids: pa.Array) -> pa.Array:
    checksums = (zlib.crc32(row.values.to_numpy().astype("<u4")) for row in ids)
    return pa.array(np.fromiter(checksums, np.int64, len(ids)))


def token_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write all token ids to ORC, then read back each document's offset, length and checksum."""
    path = output_dir or new_scratch_path(spark, "token-store")
    tokenizer = read_vocabulary("word_bpe_49k.json", tokenizer_dir)
    token_store.write_tokens(
        read_table(spark, data_dir, "documents"), path, tokenizer, END_ID
    )
    checksum = arrow_udf(_crc32_of_ids, "long")("ids")
    stored_tokens = token_store.read_tokens(spark, path)
    return stored_tokens.select(
        "doc_id", "start", "n_tokens", checksum.alias("ids_crc32")
    )


def token_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode each document using a corpus lexicon, decode it, and hash the ids and decoded text."""
    documents = read_table(spark, data_dir, "documents")
    tokenizer = read_vocabulary("word_bpe_49k.json", tokenizer_dir)
    ids = encode_text(build_lexicon(documents, tokenizer))

    def compute_digests(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        decode = Decoder(tokenizer)
        for id_lists in (chunk for batch in batches for chunk in iter_id_chunks(batch)):
            packed_ids = (row.values.to_numpy().astype("<u4") for row in id_lists)
            decoded_texts = (row.as_buffer() for row in decode(id_lists))
            columns = {
                "n_tokens": id_lists.value_lengths().cast(pa.int64()),
                "ids_sha256": [hashlib.sha256(row).hexdigest() for row in packed_ids],
                "decoded_sha256": [
                    hashlib.sha256(row).hexdigest() for row in decoded_texts
                ],
            }
            yield pa.record_batch(columns).to_struct_array()

    # Spark chains both UDFs in one Python worker, so the ids are never sent back to the JVM.
    digests = arrow_udf(
        compute_digests, "n_tokens long, ids_sha256 string, decoded_sha256 string"
    )(ids)
    return documents.select("doc_id", digests.alias("digests")).select(
        "doc_id", "digests.*"
    )
