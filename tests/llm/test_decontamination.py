"""Tests for benchmark decontamination. All questions are synthetic."""

import random
from itertools import groupby

import pytest

from tests.llm.corpus import (
    document,
    create_corpus_df,
    make_edge_case_documents,
    generate_text,
    write_corpus,
)
from tests.support.tables import get_executed_plan, collect_rows
from tremorbook.llm import decontamination, plans
from tremorbook.llm.documents import join_findings

QUESTION_TEMPLATE = (
    "{a} carries {n} {unit} of flour to the mill, where {b} weighs it and hands {a} a receipt. "
    "Later {b} sells {m} {unit} at the market and pays {a} half of what {b} earned. "
    "How much of the {n} {unit} is left?"
)
ORIGINAL_QUESTION = QUESTION_TEMPLATE.format(
    a="Alice", b="Bob", n="12", m="5", unit="kg"
)
SHORT_QUESTION = "Which river flows through the old town?"
NUMBER_SERIES = "2 3 5 7 11 13 17 19 23 29 31 37 41 43"
BENCHMARK_ITEMS = [
    ORIGINAL_QUESTION,
    SHORT_QUESTION,
    NUMBER_SERIES,
    "Die Straße führt über den Fluß bis zu dem großen Tor",
    "Why?",
]
BENCHMARK_ITEMS += [
    "Who wrote Grey Tide?",
    "What is 17 plus 25?",
    "小明有三个苹果，他吃了一个，还剩几个？",
]

# Case name -> (passage, leaked item ID or None, whether its slots were reparameterised).
CASES = {
    "verbatim": (ORIGINAL_QUESTION, 0, False),
    "shouted": (ORIGINAL_QUESTION.upper().replace(" ", "!! "), 0, False),
    "lower case": (ORIGINAL_QUESTION.lower(), 0, False),
    "title case": (ORIGINAL_QUESTION.title(), 0, False),
    "a long part": (" ".join(ORIGINAL_QUESTION.split()[10:26]), 0, False),
    "one word changed": (ORIGINAL_QUESTION.replace("market", "fair"), 0, False),
    "refilled": (
        QUESTION_TEMPLATE.format(
            a="Zoé", b="Omar", n="1,250.5", m="nine", unit="pounds"
        ),
        0,
        True,
    ),
    "refilled in lower case": (
        QUESTION_TEMPLATE.format(a="zoe", b="omar", n=3, m=4, unit="g"),
        0,
        True,
    ),
    "four words": ("Q: who wrote grey tide?", 5, False),
    "four words within a sentence": ("ask the one who wrote Grey Tide.", None, False),
    "four words with other names": ("Who wrote Blue Dawn?", None, False),
    "three words refilled": ("What is 31 plus 44?", 6, True),
    "no spaces": (f"请回答下面的问题{BENCHMARK_ITEMS[7]}答案是两个", 7, False),
    "short item": (SHORT_QUESTION, 1, False),
    "numbers only": (NUMBER_SERIES, 2, False),
    "shouted sharp s": (BENCHMARK_ITEMS[3].upper(), 3, False),
    "a short part": (" ".join(ORIGINAL_QUESTION.split()[4:13]), None, False),
    "other numbers only": (" ".join(map(str, range(100, 114))), None, False),
    "too short an item": ("Why?", None, False),
    "inconsistent slots": (
        "Zoe carries 3 miles of flour to the mill, where Omar weighs it and hands Ines a receipt. "
        "Later Karl sells 4 hours at the market and pays Mia half of what Yuri earned. "
        "How much of the 8 litres is left?",
        None,
        False,
    ),
}


@pytest.fixture(scope="module")
def report(spark, tmp_path_factory):
    rng = random.Random(9)
    texts = [
        f"{generate_text(rng, 30)}.\n{case[0]} {generate_text(rng, 30)}"
        for case in CASES.values()
    ]
    texts.append(f"{generate_text(rng, 20_000)} {ORIGINAL_QUESTION} {SHORT_QUESTION}")
    rows = [document(1000 + n, text) for n, text in enumerate(texts)]
    items = [
        {"item_id": n, "text": text}
        for n, text in enumerate([*BENCHMARK_ITEMS, None, ""])
    ]
    output_dir = tmp_path_factory.mktemp("leaks")
    corpus_dir = write_corpus(
        output_dir,
        documents=rows + make_edge_case_documents(),
        benchmark=items + items[:1],
    )
    return collect_rows(plans.benchmark_leaks(spark, corpus_dir))


@pytest.mark.parametrize("name", CASES)
def test_classifies_passage_contamination(report, name):
    _, item_id, is_reparameterised = CASES[name]
    (row,) = (row for row in report if row["doc_id"] == 1000 + list(CASES).index(name))
    assert (row["contaminated"], row["item_id"]) == (item_id is not None, item_id)
    assert row["reparameterised"] == is_reparameterised


def test_items_at_end_of_long_text_are_counted_once(report):
    (row,) = (row for row in report if row["doc_id"] == 1000 + len(CASES))
    assert (row["leaked_items"], row["coverage"], row["item_id"]) == (2, 1.0, 0)


def test_edge_case_documents_are_reported_uncontaminated(report):
    contamination_flags = [
        row["contaminated"] for row in report if (row["doc_id"] or 0) < 1000
    ]
    assert contamination_flags == [False] * len(make_edge_case_documents())


def test_detects_reparameterised_questions_with_many_slots(spark, tmp_path):
    weights_template = (
        "{} has {} kg, {} has {} kg and {} has {} kg. How many kg do they have?"
    )
    series_template = "{} {} {} {} {} {} are given, so continue {} {} {} {} {} {}"
    items = [
        weights_template.format("Tom", 5, "Ann", 3, "Bob", 7),
        series_template.format(*range(12)),
    ]
    reparameterised = weights_template.format("Ivo", 11, "Mia", 40, "Zoe", 2).replace(
        "kg", "pounds"
    )
    texts = [
        f"Exercise 4. {reparameterised} Answer: 53",
        f"see page 9: {series_template.format(*range(50, 62))} 62 and so on",
        "Ivo has 11 kg, Mia has 40 miles and Zoe has 2 hours. How many cups do they have?",
        "Ivo ran 11 km, Mia ran 40 km and Zoe ran 2 km.",
        reparameterised.lower(),
    ]
    corpus_dir = write_corpus(
        tmp_path,
        documents=[document(*row) for row in enumerate(texts)],
        benchmark=[{"item_id": n, "text": text} for n, text in enumerate(items)],
    )
    actual = sorted(plans.benchmark_leaks(spark, corpus_dir).collect())
    assert [(row.item_id, row.coverage, row.reparameterised) for row in actual] == [
        (0, 1.0, True),
        (1, 1.0, True),
        (None, 0.0, False),
        (None, 0.0, False),
        (0, 1.0, True),
    ]


def collect_leaks(spark, texts: list[str], items: list[str]) -> set[tuple[int, int]]:
    documents_df = create_corpus_df(
        spark, (document(*row) for row in enumerate(texts))
    ).repartition(2)
    benchmark_df = create_corpus_df(
        spark, ({"item_id": n, "text": t} for n, t in enumerate(items)), "benchmark"
    )
    leaks_df = join_findings(
        documents_df, decontamination.find_leaks(documents_df, benchmark_df)
    )
    assert get_executed_plan(leaks_df).count("regexp_extract_all") == 1
    return {(row.doc_id, row.item_id) for row in leaks_df.collect() if row.coverage}


def test_shared_boilerplate_causes_no_false_positives_or_negatives(spark):
    rng = random.Random(2)
    instruction = generate_text(rng, 18)
    items = [f"{instruction} {generate_text(rng, 3 + n % 20)}" for n in range(60)]
    items += [
        f"how far does a cart roll in {n} hours on the level road" for n in range(40)
    ]
    texts = [items[0], items[19].removeprefix(instruction), items[70]]
    texts.append(items[70].replace("10", "77"))
    texts += [
        f"{generate_text(rng, 9)} {instruction} zzz {generate_text(rng, 30)}"
        for _ in range(50)
    ]
    leaks = collect_leaks(spark, texts, items)
    (representative_id,) = (item_id for doc_id, item_id in leaks if doc_id == 3)
    assert (
        leaks
        == {(0, 0), (1, 19), (2, 70), (2, representative_id), (3, representative_id)}
        and representative_id >= 60
    )


def has_leaked_brute_force(item: list[str], text: list[str]) -> bool:
    """Check every alignment for a leak. Supports only plain words, names and numbers."""
    covered = set()
    for offset in range(-len(item), len(text)):
        aligned = {
            n: text[n + offset].lower()
            for n in range(len(item))
            if 0 <= n + offset < len(text)
        }
        anchors = {
            n
            for n in aligned
            if aligned[n] == item[n].lower() or (aligned[n] + item[n]).isdigit()
        }
        positions = set()
        for _, run in groupby(aligned, lambda n: n in anchors or item[n].istitle()):
            if (run_anchors := anchors.intersection(run)) and max(run_anchors) - min(
                run_anchors
            ) + 1 >= 8:
                positions.update(range(min(run_anchors), max(run_anchors) + 1))
        slots = [(item[n], aligned[n]) for n in positions if not item[n].islower()]
        substitutions = set(slots)
        names = [new for old, new in substitutions if old.istitle()]
        if (
            len(substitutions) - len(dict(substitutions)) + len(names) - len(set(names))
            <= len(slots) / 4
        ):
            covered |= positions
    return len(covered) >= min(13, 0.6 * len(item))


def test_randomly_perturbed_copies_match_brute_force_alignment(spark):
    rng, items, texts = random.Random(3), [], []
    for _ in range(12):
        items.append(generate_text(rng, rng.randint(24, 60)).split())
        for position in range(4, len(items[-1]) - 1, 5):
            items[-1][position] = rng.choice(
                ["Ada", "Ben"] if position % 10 == 9 else ["3", "14"]
            )
    for _ in range(120):
        replacements = {
            "Ada": "cleo",
            "Ben": rng.choice(["cleo", "Dan"]),
            "3": "8",
            "14": "14",
        }
        words = [replacements.get(word, word) for word in rng.choice(items)]
        for position in rng.sample(range(len(words)), rng.choice([0, 1, 3])):
            words[position] = rng.choice(["other", "99"])
        excerpt = words[rng.randrange(10) :][: rng.choice([9, 12, 13, 15, 60])]
        texts.append(
            f"{generate_text(rng, 3)} {' '.join(excerpt)} {generate_text(rng, 3)}"
        )
    expected = {
        (doc_id, item_id)
        for doc_id, text in enumerate(texts)
        for item_id, item in enumerate(items)
        if has_leaked_brute_force(item, text.split())
    }
    assert 30 < len(expected) < 90
    assert collect_leaks(spark, texts, [" ".join(item) for item in items]) == expected


def test_reports_unsearchable_items(spark):
    items = (
        {"item_id": n, "text": t} for n, t in enumerate([None, "", "Why?", "Why not?"])
    )
    unsearchable_df = decontamination.find_unsearchable_items(
        create_corpus_df(spark, items, "benchmark")
    )
    assert sorted(unsearchable_df.collect()) == [(0,), (1,), (2,)]
