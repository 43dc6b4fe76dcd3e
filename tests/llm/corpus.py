"""Small test corpora. All text is synthetic."""

import os
import random
from collections.abc import Iterable
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession

from tremorbook.llm.tokenizer_files import TOKENIZER_DIR_ENV_VAR, read_vocabulary

DOCUMENT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)
SCHEMAS = {
    "documents": DOCUMENT_SCHEMA,
    "labels": pa.schema({"doc_id": pa.int64(), "toxic": pa.int32()}),
    "benchmark": pa.schema({"item_id": pa.int64(), "text": pa.string()}),
    "conversations": pa.schema(
        {
            "conv_id": pa.int64(),
            "turn": pa.int64(),
            "role": pa.string(),
            "text": pa.string(),
        }
    ),
    "embeddings": pa.schema(
        {"vec_id": pa.int64(), "embedding": pa.list_(pa.float32()), "label": pa.int32()}
    ),
}
# Names that collide with the operators' own columns, plus one that requires quoting.
CONFLICTING_COLUMNS = (
    "row_key",
    "document",
    "node",
    "size",
    "slot",
    "score",
    "rank",
    "stream",
    "key",
    "a.b",
)

_SYLLABLES = "ba de fi go hu ka le mi no pu ra se ti vo wu é ñu zö".split()


def generate_text(rng: random.Random, num_words: int) -> str:
    return " ".join(
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def document(doc_id: int | None, text: str | None, **metadata: str | None) -> dict:
    defaults = {
        "lang": "en",
        "source": "web",
        "n_chars": None if text is None else len(text),
    }
    return {"doc_id": doc_id, "text": text, **defaults, **metadata}


def make_edge_case_documents() -> list[dict]:
    """Build regular documents plus nulls, blanks, duplicate texts, rows and IDs, and a long text."""
    rng = random.Random(1)
    rows = [
        document(
            n,
            generate_text(rng, rng.randint(20, 200)),
            source=f"s{n % 3}",
            lang="ab"[n % 2],
        )
        for n in range(10, 70)
    ]
    texts = [
        None,
        "",
        " \t\n\v\f\r ",
        "one",
        "Two  WORDS",
        "ÀÉ İ ß ﬁ 𝔘 x y \x00 é ́ 漢字 ▁a▁▁b 12345 it's ~ a~b",
        "<s> </s> <unk> <|endoftext|> x<|startoftext|>y",
        "   runs    of\r\n\r\n\tspace" + " " * 40 + "end ",
        "z" * 5000,
        generate_text(rng, 30_000),
    ]
    rows += [document(100 + n, text) for n, text in enumerate(texts)]
    rows += [document(200 + n, rows[0]["text"]) for n in range(5)]
    rows += [
        rows[1],
        rows[1],
        document(12, generate_text(rng, 50)),
        document(None, generate_text(rng, 50)),
    ]
    return [*rows, document(-5, generate_text(rng, 50), source=None, lang=None)]


def create_corpus_df(
    spark: SparkSession, rows: Iterable[dict], name: str = "documents"
) -> DataFrame:
    return spark.createDataFrame(pa.Table.from_pylist(list(rows), SCHEMAS[name]))


def write_corpus(output_dir: Path, **tables: list[dict]) -> str:
    """Write the corpus tables as Parquet and return the directory path.

    Omitted tables are written empty. Every table also gets the `CONFLICTING_COLUMNS`.
    """
    for name, schema in SCHEMAS.items():
        table = pa.Table.from_pylist(tables.get(name, []), schema)
        for column in CONFLICTING_COLUMNS:
            table = table.append_column(
                column, pa.array(["extra"] * len(table), pa.string())
            )
        pq.write_table(table, output_dir / f"{name}.parquet")
    return str(output_dir)


def load_vocabulary(name: str) -> bytes:
    if TOKENIZER_DIR_ENV_VAR not in os.environ:
        pytest.skip(f"Set {TOKENIZER_DIR_ENV_VAR} to the folder of the tokenizer files")
    return read_vocabulary(name)
