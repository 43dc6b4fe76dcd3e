"""Tests that jobs run without this package installed on the executors."""

import os
import subprocess
import sys
from pathlib import Path

import tremorbook
from tests.llm.corpus import (
    document,
    make_edge_case_documents,
    load_vocabulary,
    write_corpus,
)

DRIVER_SCRIPT = """
import sys
sys.path.insert(0, sys.argv[1])
from tremorbook.llm import conversation_repair, plans
from tremorbook.session import build_session

spark = build_session("away", {"spark.master": "local[2]", "spark.sql.shuffle.partitions": "2"})
for job in sys.argv[3:]:
    assert getattr(plans, job)(spark, sys.argv[2]).collect(), job
said = spark.sql("SELECT 1L AS conv_id, 0L AS turn, 'user' AS role, 'Made up.' AS text")
assert conversation_repair.repair(said).collect()
"""
JOBS_WITH_PYTHON_TASKS = [
    "toxicity_scores",
    "embedding_groups",
    "simhash_groups",
    "document_token_counts",
    "language_model_scores",
    "token_files",
    "token_round_trip",
]


def test_jobs_with_python_tasks_run_without_package_on_executors(tmp_path):
    load_vocabulary("word_bpe_49k.json")
    # The toxic text is synthetic test data.
    toxic_documents = [document(300 + n, f"you nitwit number {n}") for n in range(40)]
    labels = [
        {"doc_id": n, "toxic": int(n >= 300)}
        for n in [*range(10, 70), *range(300, 340)]
    ]
    embeddings = [
        {"vec_id": n, "embedding": [1.0, n / 50], "label": 0} for n in range(20)
    ]
    tables = {
        "documents": make_edge_case_documents() + toxic_documents,
        "labels": labels,
        "embeddings": embeddings,
    }
    package_root = str(Path(tremorbook.__file__).parents[1])
    data_dir = write_corpus(tmp_path, **tables)
    result = subprocess.run(
        [
            sys.executable,
            "-c",
            DRIVER_SCRIPT,
            package_root,
            data_dir,
            *JOBS_WITH_PYTHON_TASKS,
        ],
        cwd=tmp_path,
        env={name: value for name, value in os.environ.items() if name != "PYTHONPATH"},
        capture_output=True,
        text=True,
        timeout=900,
    )
    assert result.returncode == 0, result.stderr[-3000:]
