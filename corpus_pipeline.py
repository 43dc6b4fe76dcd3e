"""From raw documents to sharded training data.

Filters toxic documents, removes near-duplicates and benchmark contamination, mixes the sources to
target weights, and shards the result. Each stage's output is written to shared storage and read
back, so losing an executor never forces recomputation of earlier stages.

    spark-submit corpus_pipeline.py <folder of tables> <new output folder>
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from tremorbook.llm import decontamination, mixing, plans, sharding, simhash, toxicity
from tremorbook.session import build_session
from tremorbook.sources.workspace import materialise


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity classifier on ``labels`` and drop the documents it flags.

    All documents are kept if there are no usable labels. Null and empty texts get the lowest
    possible score, and duplicate rows are either all dropped or all kept.
    """
    labels = plans.read_table(spark, sf_dir, "labels")
    return toxicity.drop_toxic(
        docs, toxicity.train(toxicity.sample_labelled_texts(docs, labels))
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate by SimHash, keeping one row with the smallest id per group.

    Null and empty texts form a single group.
    """
    groups = simhash.near_duplicates(
        docs, plans.SHINGLE_WORDS, plans.MAX_DIFFERING_BITS
    )
    return simhash.drop_near_duplicates(docs, groups)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a ``benchmark`` item. Null and empty texts are kept."""
    leaks = decontamination.find_leaks(
        docs, plans.read_table(spark, sf_dir, "benchmark")
    )
    return decontamination.drop_contaminated(docs, leaks)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample the largest sources and keep all others in full.

    Documents are sampled by a hash of their id. Null is treated as a separate source, and
    duplicate rows are counted individually.
    """
    return mixing.select_mixed_documents(docs, mixing.compute_capped_weights(docs))


def assign_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add ``size``, ``shard`` and ``slot``, replacing any existing columns with those names.

    Row order is not preserved between stages, so sources are interleaved again within each shard.
    Null metadata sorts first, and ties are broken by text and then id. Duplicate rows get the same
    shard but different slots.
    """
    return sharding.assign_shards(
        docs, plans.SHARD_DIMENSIONS, shards=plans.SHARDS, interleave="source"
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("simhash_near_dedup", drop_near_duplicates),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("source_mixing", mix_sources),
    ("sharding", assign_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``. Empty input gives empty output."""
    docs = plans.read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialise(stage(spark, docs, sf_dir), name)
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data", help="folder with documents, labels and benchmark as Parquet"
    )
    parser.add_argument("output", help="new folder for the shards")
    arguments = parser.parse_args()
    sharding.write_shards(
        run(build_session("corpus-pipeline"), arguments.data), arguments.output
    )
