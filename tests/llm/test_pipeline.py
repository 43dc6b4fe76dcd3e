"""End-to-end pipeline tests and checks common to all jobs. The toxic text is synthetic."""

import random

import pytest

import corpus_pipeline
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    document,
    make_edge_case_documents,
    generate_text,
    load_vocabulary,
    write_corpus,
)
from tests.support.tables import collect_rows
from tremorbook.llm import plans
from tremorbook.sources.workspace import materialise

NATIVE_JOBS = [plans.source_mix, plans.benchmark_leaks, plans.shard_assignment]
JOBS = [
    *NATIVE_JOBS,
    plans.toxicity_scores,
    plans.embedding_groups,
    plans.licence_scan,
    plans.simhash_groups,
    plans.document_token_counts,
    plans.language_model_scores,
    plans.token_files,
    corpus_pipeline.run,
]


def test_each_stage_removes_only_expected_documents(spark, tmp_path):
    rng = random.Random(13)
    benchmark_text = generate_text(rng, 25)
    clean = [
        document(1000 + n, generate_text(rng, 80), source="hot") for n in range(200)
    ]
    toxic = [
        document(2000 + n, f"{generate_text(rng, 40)} nitwit {generate_text(rng, 40)}")
        for n in range(40)
    ]
    duplicates = [
        document(3000 + n, clean[n]["text"].replace(" ", "\n")) for n in range(5)
    ]
    contaminated = [
        document(4000 + n, f"{generate_text(rng, 60)} {benchmark_text.upper()}")
        for n in range(5)
    ]
    labels = [{"doc_id": row["doc_id"], "toxic": 0} for row in clean[:150]]
    labels += [{"doc_id": row["doc_id"], "toxic": 1} for row in toxic[:30]]
    rows = clean + toxic + duplicates + contaminated + make_edge_case_documents()
    benchmark = [{"item_id": 1, "text": benchmark_text}]
    data_dir = write_corpus(
        tmp_path, documents=rows, labels=labels, benchmark=benchmark
    )

    documents_df = plans.read_table(spark, data_dir, "documents")
    columns = documents_df.columns
    input_ids = [row["doc_id"] for row in rows]
    removed_by_stage = []
    for name, stage in corpus_pipeline.STAGES:
        assert documents_df.columns == columns
        documents_df = materialise(stage(spark, documents_df, data_dir), name)
        output_ids = [row["doc_id"] for row in collect_rows(documents_df)]
        for doc_id in output_ids:
            input_ids.remove(doc_id)
        removed_by_stage.append(sorted(input_ids, key=lambda doc_id: doc_id or 0))
        input_ids = output_ids

    assert removed_by_stage[0] == list(range(2000, 2040))
    assert removed_by_stage[1] == [
        11,
        11,
        101,
        102,
        *range(200, 205),
        *range(3000, 3005),
    ]
    assert removed_by_stage[2] == list(range(4000, 4005))
    assert sum(
        1000 <= (doc_id or 0) < 1200 for doc_id in removed_by_stage[3]
    ) > 0.8 * len(removed_by_stage[3])
    assert removed_by_stage[4] == []
    assert documents_df.columns[-3:] == ["size", "shard", "slot"]
    assert {
        documents_df.first()[name]
        for name in CONFLICTING_COLUMNS
        if name not in ("size", "slot")
    } == {"extra"}


@pytest.mark.parametrize("job", JOBS, ids=lambda job: job.__name__)
def test_empty_input_returns_no_rows(spark, empty_dir, job):
    if job in (plans.document_token_counts, plans.token_files):
        load_vocabulary("word_bpe_49k.json")
    assert job(spark, empty_dir).collect() == []


@pytest.mark.parametrize("job", NATIVE_JOBS, ids=lambda job: job.__name__)
def test_native_job_plans_have_no_python_udfs_or_cross_joins(
    spark, odd_dir, capsys, job
):
    job(spark, odd_dir).explain()
    plan = capsys.readouterr().out
    assert not any(
        operator in plan
        for operator in ("Python", "Arrow", "RDD", "Cartesian", "NestedLoop")
    )
