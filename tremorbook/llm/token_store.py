"""Store token ids in ORC files, sorted by document id.

ORC run-length encodes the integers. Stripes are read by separate tasks, and their statistics, row
indexes and Bloom filters let readers skip data that cannot contain the requested documents.

A store has two directories. ``tokens`` holds the documents, each with its ``part`` (one file) and
the ``offset`` of its ids in that part. ``parts`` holds each part's start offset; it is written last.
"""

import itertools
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    make_valid_utf8,
    octet_length,
    xxhash64,
)
from tokenizers import Tokenizer

from tremorbook.llm.batches import (
    MemoizedFunction,
    to_list_array,
    iter_chunks,
    split_words,
)
from tremorbook.llm.documents import text

_TOKEN_IDS_TYPE = pa.list_(pa.int32())
_WORDS_PER_CALL = 256
_MARKER = "~"
_BATCH_BYTES = 4 << 20
# Documents per row index entry and Bloom filter. This is the minimum that ORC allows.
_ROW_INDEX_STRIDE = 1000


class Encoder:
    """Encodes texts with a ``tokenizers`` file, without special tokens, padding or truncation.

    If the tokenizer discards whitespace, texts are encoded word by word, with the ids cached per
    distinct word. Otherwise each text is encoded whole.
    """

    def __init__(self, tokenizer_file: bytes, end_id: int):
        self._tokenizer = Tokenizer.from_buffer(tokenizer_file)
        self._tokenizer.no_padding()
        self._tokenizer.no_truncation()
        self._end_id = end_id
        self._marker = self._ids(_MARKER)
        self._words = MemoizedFunction(self._ids_of_words, capacity=1_500_000)
        probes = ["It's", "1", "(Çà),", "new", "york"]
        expected_ids = [token for probe in probes for token in self._ids(probe)]
        added_tokens = self._tokenizer.get_added_tokens_decoder().values()
        self.goes_by_words = (
            len(self._marker) == 1
            and all(len(token.content.split()) == 1 for token in added_tokens)
            and all(
                self._ids(sep.join(["", *probes, ""])) == expected_ids
                for sep in " \t\n\v\f\r"
            )
        )

    def __call__(self, texts: pa.Array) -> pa.ListArray:
        if self.goes_by_words:
            words, text_idx = split_words(texts)
            ids = self._words(words)
        else:
            ids = self._ids_singly(texts.to_pylist())
            text_idx = np.arange(len(texts))
        lengths = np.bincount(text_idx, pc.list_value_length(ids), len(texts)).astype(
            np.int64
        )
        terminated_ids = np.insert(
            ids.flatten().to_numpy(), lengths.cumsum(), self._end_id
        )
        return to_list_array(terminated_ids, lengths + 1)

    def _ids(self, value: str) -> list[int]:
        return self._tokenizer.encode_batch_fast([value], add_special_tokens=False)[
            0
        ].ids

    def _ids_singly(self, values: list[str]) -> pa.Array:
        return pa.array(map(self._ids, values), _TOKEN_IDS_TYPE)

    def _ids_of_words(self, words: pa.Array) -> pa.Array:
        """Encode words in marker-delimited batches to amortise the tokenizer's call overhead."""
        encoded_batches = [pa.array([], _TOKEN_IDS_TYPE)]
        for batch in itertools.batched(words.to_pylist(), _WORDS_PER_CALL):
            ids = np.array(self._ids(f" {_MARKER} ".join([*batch, ""])), np.int32)
            is_marker = ids == self._marker[0]
            ends = np.flatnonzero(is_marker)
            if len(ends) == len(batch):
                encoded_batches.append(
                    to_list_array(ids[~is_marker], np.diff(ends, prepend=-1) - 1)
                )
            else:
                encoded_batches.append(self._ids_singly(list(batch)))
        return pa.concat_arrays(encoded_batches)


def write_tokens(
    documents: DataFrame,
    path: str,
    tokenizer_file: bytes,
    end_id: int,
    part_bytes: int = 128 << 20,
    stripe_bytes: int = 16 << 20,
    stripe_rows: int = 100_000,
) -> None:
    """Encode every text, append ``end_id``, and write a new store. Fails if one already exists.

    Each file holds the ids for about ``part_bytes`` of text, and each stripe is limited to about
    ``stripe_bytes`` or ``stripe_rows`` documents. A null or empty text encodes to just ``end_id``.
    Null document ids sort first, and documents with the same id are ordered by text hash.
    """
    spark = documents.sparkSession
    texts = documents.select("doc_id", make_valid_utf8(text()).alias("text"))
    total_bytes = texts.agg(F.sum(octet_length("text"))).first()[0] or 0
    num_partitions = max(
        math.ceil(total_bytes / part_bytes), spark.sparkContext.defaultParallelism
    )
    sort_keys = [col("doc_id"), xxhash64("text")]
    ordered = texts.repartitionByRange(num_partitions, *sort_keys).sortWithinPartitions(
        *sort_keys
    )

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(tokenizer_file, end_id)
        partition_id = TaskContext.get().partitionId()
        token_offset = 0
        for batch in batches:
            row_offset = 0
            for chunk in iter_chunks(batch["text"], _BATCH_BYTES):
                ids = encoder(chunk)
                offsets = ids.offsets.to_numpy().astype(np.int64)
                columns = {
                    "doc_id": batch["doc_id"][row_offset : row_offset + len(ids)],
                    "part": np.full(len(ids), partition_id, np.int32),
                    "offset": token_offset + offsets[:-1],
                    "n_tokens": np.diff(offsets),
                    "ids": ids,
                }
                yield pa.record_batch(columns)
                row_offset = row_offset + len(ids)
                token_offset = token_offset + offsets[-1]

    id_type = texts.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {id_type}, part int, offset long, n_tokens long, ids array<int>"
    orc_options = {
        "orc.stripe.size": stripe_bytes,
        "orc.stripe.row.count": stripe_rows,
        "orc.rows.between.memory.checks": _ROW_INDEX_STRIDE,
        "orc.row.index.stride": _ROW_INDEX_STRIDE,
        "orc.bloom.filter.columns": "doc_id",
        "orc.bloom.filter.fpp": 0.01,
    }
    encoded = ordered.mapInArrow(encode_partition, schema)
    encoded.write.options(**orc_options).orc(f"{path}/tokens", compression="zstd")

    part_sizes = (
        spark.read.schema(schema)
        .orc(f"{path}/tokens")
        .groupBy("part")
        .agg(count("*").alias("documents"), F.sum("n_tokens").alias("tokens"))
    )
    running_total = F.sum("tokens").over(Window.orderBy("part"))
    part_sizes.withColumn("first_token", running_total - col("tokens")).write.orc(
        f"{path}/parts"
    )


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """Read a store as ``doc_id``, ``start`` (global token offset), ``n_tokens`` and ``ids``.

    A filter on ``doc_id`` is pushed down to the files' statistics and Bloom filters.
    """
    parts = spark.read.orc(f"{path}/parts").select("part", "first_token")
    # Safe to broadcast: there is one row per file, and Spark already holds the file listing.
    joined = spark.read.orc(f"{path}/tokens").join(broadcast(parts), "part")
    return joined.selectExpr(
        "doc_id", "first_token + offset AS start", "n_tokens", "ids"
    )
