"""Byte-level BPE encoding and decoding, accelerated by a precompiled lexicon.

A small set of words makes up most of a corpus. These are counted across all documents, merged once,
and compiled with their token ids into a transducer that every executor memory-maps. Only words
missing from it are merged at encoding time. The ids are the same for any lexicon, even an empty
one, so a lexicon built on one corpus can be reused for another.

    lexicon = build_lexicon(documents, tokenizer_file)
    encoded = documents.select("doc_id", encode_text(lexicon).alias("ids"))
    texts = encoded.select("doc_id", decode_ids("ids", tokenizer_file).alias("text"))
"""

import json
import uuid
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    length,
    lit,
    make_valid_utf8,
    substring,
)

from tremorbook.llm.batches import CHUNK_BYTES, to_list_array, map_texts, iter_chunks
from tremorbook.llm.bpe_merges import BpeMerger, spelled_bytes
from tremorbook.llm.bpe_words import SPECIAL_TOKEN_PREFIX, WordSplitter
from tremorbook.llm.documents import text
from tremorbook.llm.transducer import Transducer, compile_transducer
from tremorbook.sources.files import HadoopFileSystem
from tremorbook.sources.workspace import materialise, new_scratch_path

MAX_LEXICON_WORDS = 100_000
# Together with the word limit, this bounds the lexicon size. Longer words are merged on the fly.
_MAX_WORD_BYTES = 64
_TOKENIZER_FILENAME = "tokenizer.json"


@dataclass(frozen=True)
class Lexicon:
    """A tokenizer file's contents and the ``SparkFiles`` name of its compiled transducer."""

    tokenizer_file: bytes
    name: str


class Encoder:
    """Encodes an array of texts into lists of token ids."""

    def __init__(self, tokenizer_file: bytes, transducer: Transducer):
        config = json.loads(tokenizer_file)
        self._split = WordSplitter(config)
        self._merge = BpeMerger(config["model"])
        self._transducer = transducer

    def __call__(self, texts: pa.Array) -> pa.ListArray:
        words = _words(texts, self._split)
        dict_encoded = words.values.dictionary_encode()
        lexicon_ids = self._transducer(dict_encoded.dictionary)
        misses = np.flatnonzero(lexicon_ids.is_null())
        result_indices = np.arange(len(lexicon_ids))
        result_indices[misses] = len(lexicon_ids) + np.arange(len(misses))
        distinct_word_ids = pa.concat_arrays(
            [lexicon_ids, self._merge(dict_encoded.dictionary.take(misses))]
        )
        ids = distinct_word_ids.take(result_indices[dict_encoded.indices.to_numpy()])
        return pa.ListArray.from_arrays(ids.offsets.take(words.offsets), ids.values)


class Decoder:
    """Decodes an array of token id lists into texts. See ``decode_ids``."""

    def __init__(self, tokenizer_file: bytes):
        config = json.loads(tokenizer_file)
        decoder_type = (config["decoder"] or {}).get("type")
        if decoder_type not in (None, "ByteLevel"):
            raise ValueError(f"Cannot decode by {decoder_type}")
        to_bytes, self._separator = (
            (spelled_bytes, b"") if decoder_type else (str.encode, b" ")
        )
        id_to_bytes = {
            token_id: to_bytes(token)
            for token, token_id in config["model"]["vocab"].items()
        }
        id_to_bytes |= {
            token["id"]: to_bytes(token["content"]) for token in config["added_tokens"]
        }
        self._tokens = pa.array(
            map(id_to_bytes.get, range(max(id_to_bytes) + 1)), pa.binary()
        )

    def __call__(self, ids: pa.ListArray) -> pa.Array:
        flat_ids = ids.flatten().fill_null(-1).to_numpy()
        tokens = self._tokens.take(
            pa.array(flat_ids, mask=(flat_ids < 0) | (flat_ids >= len(self._tokens)))
        )
        token_lists = to_list_array(
            tokens, pc.list_value_length(ids).fill_null(0).to_numpy()
        )
        if tokens.null_count:
            row_indices = (
                pc.list_parent_indices(token_lists).filter(tokens.is_valid()).to_numpy()
            )
            token_lists = to_list_array(
                tokens.drop_null(), np.bincount(row_indices, minlength=len(ids))
            )
        joined = pc.binary_join(token_lists, self._separator)
        try:
            return joined.cast(pa.string())
        except pa.ArrowInvalid:
            return pa.array(
                [value.decode(errors="replace") for value in joined.to_pylist()]
            )


def _words(texts: pa.Array, splitter: WordSplitter) -> pa.ListArray:
    return pa.array([*map(splitter, texts.to_pylist())], pa.list_(pa.binary()))


def count_words(documents_df: DataFrame, tokenizer_file: bytes) -> DataFrame:
    """Return each distinct pre-tokenised ``word``, as bytes, with its frequency in ``repeats``."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        splitter = WordSplitter(json.loads(tokenizer_file))
        for batch in batches:
            for texts in iter_chunks(batch.column(0)):
                counts = _words(texts, splitter).values.value_counts()
                yield pa.record_batch(counts.flatten(), ["word", "repeats"])

    texts_df = documents_df.select(make_valid_utf8(text()))
    partial_counts_df = texts_df.mapInArrow(
        count_partition, "word binary, repeats long"
    )
    return partial_counts_df.groupBy("word").agg(F.sum("repeats").alias("repeats"))


def _get_frequent_words(counts_df: DataFrame, limit: int) -> list[bytes]:
    """Return the words above the lowest frequency threshold that leaves at most ``limit``."""
    is_regular_word = substring("word", 1, 1) != lit(SPECIAL_TOKEN_PREFIX)
    words_df = materialise(
        counts_df.filter(is_regular_word & (length("word") <= _MAX_WORD_BYTES)), "words"
    )
    threshold = 0
    # Safe to collect: frequencies that sum to n have fewer than sqrt(2 * n) distinct values.
    for frequency, num_words in sorted(
        words_df.groupBy("repeats").count().collect(), reverse=True
    ):
        if (limit := limit - num_words) < 0:
            threshold = frequency
            break
    return words_df.filter(col("repeats") > threshold).toArrow()["word"].to_pylist()


def build_lexicon(
    documents_df: DataFrame,
    tokenizer_file: bytes,
    path: str | None = None,
    max_words: int = MAX_LEXICON_WORDS,
) -> Lexicon:
    """Compile the most frequent words into a new directory ``path``, by default a scratch path.

    ``tokenizer_file`` is a byte-level BPE tokenizer in the ``tokenizers`` JSON format. If a tie
    would exceed ``max_words``, all tied words are excluded. Empty input produces a lexicon with
    only the special tokens.
    """
    spark = documents_df.sparkSession
    config = json.loads(tokenizer_file)
    merger = BpeMerger(config["model"])
    path = path or new_scratch_path(spark, "lexicon")
    fs = HadoopFileSystem(spark, path)
    if fs.exists(path):
        raise FileExistsError(path)
    words = _get_frequent_words(count_words(documents_df, tokenizer_file), max_words)
    entries = [
        *zip(words, merger(pa.array(words, pa.binary())).to_pylist(), strict=True)
    ]
    entries += [
        (SPECIAL_TOKEN_PREFIX + t["content"].encode(), [t["id"]])
        for t in config["added_tokens"]
    ]
    # Executors keep all of an application's files in one directory, so the name must be unique.
    fs.write_bytes(
        f"{path}/lexicon-{uuid.uuid4().hex}.arrow", compile_transducer(entries)
    )
    fs.write_bytes(f"{path}/{_TOKENIZER_FILENAME}", tokenizer_file)
    return load_lexicon(spark, path)


def load_lexicon(spark: SparkSession, path: str) -> Lexicon:
    """Load a saved lexicon and distribute it to the local disk of current and future executors."""
    fs = HadoopFileSystem(spark, path)
    tokenizer_file = fs.read_text(f"{path}/{_TOKENIZER_FILENAME}").encode()
    (filename,) = set(fs.names(path)) - {_TOKENIZER_FILENAME}
    spark.sparkContext.addFile(fs.qualified(f"{path}/{filename}"))
    return Lexicon(tokenizer_file, filename)


def encode_text(lexicon: Lexicon) -> Column:
    """Encode the ``text`` column into token ids, without adding tokens, padding or truncating.

    Null or empty text produces an empty list. Special tokens in the text map to their ids. Invalid
    UTF-8 is treated as U+FFFD.
    """

    def create_encoder() -> Encoder:
        return Encoder(lexicon.tokenizer_file, Transducer(SparkFiles.get(lexicon.name)))

    return map_texts(create_encoder, "array<int>")


def decode_ids(ids: Column | str, tokenizer_file: bytes) -> Column:
    """Decode lists of token ids into text, including special tokens.

    If the tokenizer has no decoder, the raw token strings are joined with spaces. A byte-level
    decoder restores the original bytes, replacing invalid UTF-8 with U+FFFD. Null and unknown ids
    are skipped, and a null list decodes to an empty string.
    """

    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        decoder = Decoder(tokenizer_file)
        for batch in batches:
            yield from map(decoder, iter_id_chunks(batch))

    return arrow_udf(decode, "string")(ids)


def iter_id_chunks(ids: pa.ListArray) -> Iterator[pa.ListArray]:
    """Yield consecutive slices that each decode to a few megabytes, never splitting a list."""
    chunk_indices = ids.offsets.to_numpy()[:-1] // (CHUNK_BYTES // 2)
    starts = np.flatnonzero(np.diff(chunk_indices, prepend=-1))
    return (
        ids[start:end]
        for start, end in zip(starts, [*starts[1:], len(ids)], strict=False)
    )
