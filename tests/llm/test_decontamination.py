"""Test template-based benchmark decontamination. The questions defined here are synthetic."""

from __future__ import annotations

import re
from itertools import product
from random import Random

import pytest

from cartquote.llm import decontamination, queries
from cartquote.llm.frames import read_table
from cartquote.plans import joins
from tests.llm.samples import (
    create_documents_df,
    sort_rows,
    make_edge_case_documents,
    generate_text,
    table,
)

QUESTION_TEMPLATE = (
    "{0} walks {3} {6} to the market with {1} and buys {4} ripe melons there. "
    "If {2} then walks the same {5} {6} back, how far has {0} gone in all?"
)
ORIGINAL_QUESTION = QUESTION_TEMPLATE.format("Ada", "Ben", "Ada", 3, 12, 3, "miles")
BENCHMARK_ITEMS = [
    (1, ORIGINAL_QUESTION),
    (7, ORIGINAL_QUESTION),
    (2, "name the largest moon of saturn"),
    (3, "What is 2 + 2?"),
    (4, None),
    (None, "große straßen führen über die alte brücke bis zum hafen hinunter"),
]
FILLER = generate_text(Random(2), 30)
TEXTS = {
    1: f"{FILLER} {ORIGINAL_QUESTION} {FILLER}",
    2: QUESTION_TEMPLATE.format("Zoë", "Omar", "Zoë", "4.5", "seven", "4.5", "km"),
    3: QUESTION_TEMPLATE.format("Zoë", "Zoë", "Omar", 4, 9, 5, "km"),
    4: ORIGINAL_QUESTION.upper().replace(" ", "!! "),
    5: ORIGINAL_QUESTION.lower(),
    6: f"{FILLER}: name the largest moon of saturn",
    7: f"What is 3 + 4? {FILLER} walks 3 miles to the market with Ben and {FILLER}",
    8: BENCHMARK_ITEMS[-1][1].upper(),
    9: generate_text(Random(4), 40_000)
    + " "
    + ORIGINAL_QUESTION.replace("ripe", "very ripe"),
}
ROWS = [
    *TEXTS.items(),
    (1, TEXTS[1]),
    (None, ORIGINAL_QUESTION),
    *make_edge_case_documents(),
]


@pytest.fixture(scope="module")
def benchmark(spark):
    return table(spark, "item_id long, text string", BENCHMARK_ITEMS)


@pytest.fixture(scope="module")
def flagged(spark, benchmark):
    return decontamination.flag_contaminated(
        create_documents_df(spark, ROWS), benchmark
    ).collect()


def test_flags_copies_and_consistent_variants(flagged):
    contaminated = [
        (r.doc_id, r.item_id, r.changed_slots) for r in flagged if r.is_contaminated
    ]
    expected = [
        (1, 1, 0),
        (1, 1, 0),
        (2, 1, 9),
        (4, 1, 0),
        (5, 1, 0),
        (6, 2, 0),
        (8, None, 0),
    ]
    assert sort_rows(contaminated) == sort_rows([*expected, (9, 1, 0), (None, 1, 0)])
    assert len(flagged) == len(ROWS)
    assert {(row.n_items, row.coverage) for row in flagged} == {(0, None), (1, 1.0)}


def test_inconsistent_variant_matches_when_slot_conflicts_are_allowed(spark, benchmark):
    docs_df = create_documents_df(spark, [(3, TEXTS[3])])
    leaks_df = decontamination.find_leaks(docs_df, benchmark, max_conflicts=1)
    assert [row.item_id for row in leaks_df.collect()] == [1]
    plan = leaks_df._jdf.queryExecution().executedPlan().toString()
    assert not any(
        operator in plan
        for operator in ("Python", "InArrow", "Cartesian", "NestedLoop")
    )


def test_supports_multiword_slot_values(spark):
    multiword_variant = QUESTION_TEMPLATE.format(
        "Mary Ann", "Jo Li", "Mary Ann", "forty-two", 9, "forty-two", "km"
    )
    loan_template = "{0} lends {2} coins to {1} and asks what is now owed to {0}"
    sum_template = "what is the sum of the values {} taken all together"
    items = [
        (1, ORIGINAL_QUESTION),
        (2, loan_template.format("Eva Marie Berg", "Tom", "two hundred")),
        (3, sum_template.format(" ".join(map(str, range(30))))),
    ]
    texts = [
        multiword_variant,
        multiword_variant.replace("If Mary Ann", "If Jo Li").replace(
            "same forty-two", "same 8"
        ),
        f"Question: {loan_template.format('Al', 'Kim Park', 5)}? Answer below.",
        f"Question: {items[1][1]}? Answer below.",
        sum_template.format(7),
    ]
    leaks_df = decontamination.find_leaks(
        create_documents_df(spark, list(enumerate(texts))),
        table(spark, "item_id long, text string", items),
    )
    actual = sorted(
        (row.key.doc_id, row.item_id, row.changed_slots) for row in leaks_df.collect()
    )
    assert actual == [(0, 1, 9), (2, 2, 3), (3, 2, 0)]


def collect_leaks(spark, texts: list[str], items: list[str]) -> list[tuple]:
    benchmark = table(spark, "item_id long, text string", list(enumerate(items)))
    leaks_df = decontamination.find_leaks(
        create_documents_df(spark, list(enumerate(texts))), benchmark
    )
    return sorted(
        map(tuple, leaks_df.select("key.doc_id", "item_id", "matched_words").collect())
    )


def test_matches_slot_heavy_items_and_case_variants_without_false_positives(spark):
    items = [
        "Convert 12 km to miles and 30 kg to pounds and 5 liters to gallons.",
        "Who wrote The Old Man And The Sea and For Whom The Bell Tolls?",
        "Add 1, 2, 3, 4, 5, 6, 7, 8, 9, 10 and 11.",
        "which of these birds can fly backwards and also hover in one place for long",
        "What is the capital of France?",
        "Yes",
    ]
    texts = [
        f"{FILLER} Question 7: {item} 8 Answers"
        for item in [*items[:3], items[3].title()]
    ]
    texts += [
        "So. What is the capital of Peru?",
        "yes!",
        "Lima is the capital of Peru, yes",
    ]
    assert [leak[:2] for leak in collect_leaks(spark, texts, items)] == [
        (i, i) for i in range(6)
    ]


def test_ignores_shared_instruction_and_deduplicates_items_by_template(spark):
    random = Random(3)
    instruction = f"Answer {generate_text(random, 15)}:"
    items = [
        f"{instruction} {generate_text(random, 2 + i % 20)} q{i}" for i in range(300)
    ]
    items += [
        f"how many legs do {i} spiders have when they all sit together"
        for i in range(99)
    ]
    texts = [f"{instruction} {generate_text(random, 30)}" for _ in range(300)]
    texts += [f"{FILLER} {items[i]}" for i in (0, 19, 350)] + [
        items[300].replace("0", "777")
    ]
    actual = [leak[:2] for leak in collect_leaks(spark, texts, items)]
    assert actual == [(300, 0), (301, 19), (302, 300), (302, 350), (303, 300)]


def test_breaks_ties_by_lowest_item_id(spark):
    first = generate_text(Random(5), 20)
    second = generate_text(Random(6), 20)
    benchmark = table(spark, "item_id long, text string", [(9, first), (4, second)])
    flagged_df = decontamination.flag_contaminated(
        create_documents_df(spark, [(1, f"{first} {second}")]), benchmark
    )
    assert flagged_df.select("n_items", "item_id").first() == (2, 4)


def compute_reference_coverage(text: list[str], item: list[str]) -> set[int]:
    """Return matched item positions. Assumes numbers and names are single, non-adjacent words."""

    def mask_number(word):
        return "<number>" if word.isdigit() else word

    def mask_slot(word):
        return "<name>" if word.istitle() else mask_number(word)

    covered = set()
    mask_pairs = [(mask_slot, mask_slot), (mask_number, mask_slot), (str, str)]
    for (mask_item, mask_text), offset in product(
        mask_pairs, range(-len(item), len(text))
    ):
        positions = {
            start + step
            for start in range(max(-offset, 0), min(len(item), len(text) - offset) - 7)
            if all(
                mask_item(item[i]) == mask_text(text[i + offset])
                for i in range(start, start + 8)
            )
            for step in range(8)
        }
        slots = [
            (item[i], text[i + offset])
            for i in positions
            if mask_item(item[i]) != item[i]
        ]
        names = {slot for slot in slots if slot[0].istitle()}
        conflicts = (
            len(set(slots))
            - len(dict(slots))
            + len(names)
            - len({new for _, new in names})
        )
        if conflicts <= 0.2 * len(slots) or sum(old != new for old, new in slots) <= 1:
            covered |= positions
    return covered


def test_random_variants_match_reference(spark):
    random = Random(7)
    slot_values = [["Ada", "Ben", "Cy", "Di"], ["1", "2", "3", "4"]]
    items = [
        " ".join(
            f"{generate_text(random, 2)} {random.choice(sum(slot_values, []))}"
            for _ in range(8)
        ).split()
        for _ in range(6)
    ]
    texts = []
    for item in items * 15:
        substitutions = {
            old: new
            for values in slot_values
            for old, new in zip(values, random.sample(values, 4))
        }
        skip_rate = random.choice([0, 0.2, 0.5])
        words = [
            substitutions.get(word, word) if random.random() > skip_rate else word
            for word in item
        ]
        words[random.randrange(24)] = "edited"
        texts.append(["intro", *words[random.randrange(8) :], "outro"])
    match_counts = [
        (a, b, len(compute_reference_coverage(texts[a], items[b])))
        for a in range(90)
        for b in range(6)
    ]
    expected = [leak for leak in match_counts if leak[2] >= 13]
    assert (
        collect_leaks(spark, *(list(map(" ".join, side)) for side in (texts, items)))
        == expected
    )
    assert 15 < len(expected) < 75


def test_drops_same_rows_when_benchmark_exceeds_broadcast_limit(
    spark, benchmark, monkeypatch
):
    monkeypatch.setattr(joins, "BROADCAST_LIMIT_BYTES", 0)
    docs_df = create_documents_df(spark, ROWS)
    clean_df = decontamination.drop_contaminated(docs_df, benchmark)
    assert clean_df.columns == docs_df.columns
    assert sort_rows(clean_df.select("doc_id", "text").collect()) == sort_rows(
        [(3, TEXTS[3]), (7, TEXTS[7]), *make_edge_case_documents()]
    )


def test_empty_tables(spark, benchmark):
    assert (
        decontamination.flag_contaminated(
            create_documents_df(spark, []), benchmark
        ).collect()
        == []
    )
    docs_df = create_documents_df(spark, [(1, ORIGINAL_QUESTION)])
    assert (
        not decontamination.flag_contaminated(docs_df, benchmark.limit(0))
        .first()
        .is_contaminated
    )


def test_sample_leaks_match_substring_search(spark, sample_folder):
    folder = sample_folder(0.01)

    def read_normalized(name: str) -> dict[int, str]:
        rows = read_table(spark, folder, name).collect()
        return {row[0]: " ".join(re.findall(r"\w+", row.text.upper())) for row in rows}

    items = read_normalized("benchmark").values()
    expected_ids = {
        n
        for n, text in read_normalized("documents").items()
        if any(item in text for item in items)
    }
    contaminated = (
        queries.benchmark_contamination(spark, folder)
        .where("is_contaminated")
        .collect()
    )
    assert expected_ids and {row.doc_id for row in contaminated} == expected_ids
