"""A word unigram model with add-one smoothing, used as the baseline for language model scores.

A text is tokenised into words, with A-Z lower-cased, followed by one end token. Counts are exact
and distributed. The most frequent tokens are broadcast, so only rare ones need a shuffle join.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, desc, explode, expr, lit, size

from tremorbook.llm.batches import (
    ArrayFunction,
    summarise_chunks,
    to_list_array,
    map_texts,
    split_words,
)
from tremorbook.llm.documents import ROW_KEY, row_key
from tremorbook.sources.workspace import materialise

# Words never contain whitespace, so the end token cannot collide with one.
END = "\n"


def _tokens(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    words, text_idx = split_words(pc.ascii_lower(texts))
    end_tokens = pa.repeat(pa.scalar(END, words.type), len(texts))
    return pa.concat_arrays([words, end_tokens]), np.concatenate(
        [text_idx, np.arange(len(texts))]
    )


def count_tokens(documents: DataFrame) -> DataFrame:
    """Return a materialised table of each ``token`` in the documents and its ``count``."""

    def count_chunk(texts: pa.Array) -> pa.RecordBatch:
        return pa.record_batch(
            _tokens(texts)[0].value_counts().flatten(), ["token", "count"]
        )

    partial_counts_df = summarise_chunks(
        documents, count_chunk, "token string, count long"
    )
    return materialise(
        partial_counts_df.groupBy("token").agg(F.sum("count").alias("count")),
        "unigrams",
    )


def score(
    documents: DataFrame, counts: DataFrame, frequent_tokens: int = 200_000
) -> DataFrame:
    """Compute the unigram log-probability of each document.

    Returns ``doc_id``, ``row_key``, ``n_tokens``, ``n_known``, ``train_tokens`` and ``base_score``.
    The score sums log10((c + 1) / (N + V + 1)) over a text's tokens, where c is the token's count,
    N the total count and V the vocabulary size. A null or empty text has only the end token.
    ``frequent_tokens`` caps the size of the broadcast lookup table and only affects performance.
    """
    total_tokens, vocab_size = counts.agg(
        coalesce(F.sum("count"), lit(0)), count("*")
    ).first()
    # Leave long tokens to the join to bound the broadcast size in bytes.
    short_tokens_df = counts.filter("octet_length(token) <= 32")
    top_tokens = (
        short_tokens_df.orderBy(desc("count"), "token").limit(frequent_tokens).toArrow()
    )
    broadcast_counts = documents.sparkSession.sparkContext.broadcast(
        top_tokens.combine_chunks()
    )

    def init_task() -> ArrayFunction:
        frequent_vocab = broadcast_counts.value["token"].combine_chunks()
        log_counts = np.log10(broadcast_counts.value["count"].to_numpy() + 1)

        def look_up_tokens(texts: pa.Array) -> pa.Array:
            tokens, text_idx = _tokens(texts)
            vocab_idx = (
                pc.index_in(tokens, value_set=frequent_vocab).fill_null(-1).to_numpy()
            )
            is_frequent = vocab_idx >= 0
            rare_idx = np.flatnonzero(~is_frequent)
            rare_idx = rare_idx[np.argsort(text_idx[rare_idx], kind="stable")]
            columns = {
                "n_tokens": np.bincount(text_idx, minlength=len(texts)),
                "log_counts": np.bincount(
                    text_idx[is_frequent],
                    log_counts[vocab_idx[is_frequent]],
                    len(texts),
                )
                * 1.0,
                "rare": to_list_array(
                    tokens.take(rare_idx),
                    np.bincount(text_idx[rare_idx], minlength=len(texts)),
                ),
            }
            return pa.record_batch(columns).to_struct_array()

        return look_up_tokens

    token_stats = map_texts(
        init_task, "struct<n_tokens: long, log_counts: double, rare: array<string>>"
    )
    stats_df = documents.select(
        "doc_id", row_key().alias(ROW_KEY), token_stats.alias("found")
    )
    indexed_df = stats_df.selectExpr(
        "doc_id", ROW_KEY, "found.*", "monotonically_increasing_id() AS row"
    )
    materialised_df = materialise(indexed_df, "rare-tokens")
    rare_stats_df = (
        materialised_df.select("row", explode("rare").alias("token"))
        .join(counts, "token")
        .groupBy("row")
        .agg(
            count("*").alias("rare_known"),
            expr("sum(log10(count + 1)) AS rare_log_counts"),
        )
    )
    return (
        materialised_df.withColumn("rare", size("rare"))
        .join(rare_stats_df, "row", "left")
        .selectExpr(
            "doc_id",
            ROW_KEY,
            "n_tokens",
            "n_tokens - rare + coalesce(rare_known, 0) AS n_known",
            f"{total_tokens}L AS train_tokens",
            f"""log_counts + coalesce(rare_log_counts, 0) - n_tokens * log10({total_tokens + vocab_size + 1}d)
            AS base_score""",
        )
    )
