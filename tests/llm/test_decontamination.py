"""Test benchmark matching against a reference dynamic programming implementation of edit distance."""

import re
from random import Random

import pyarrow as pa

from tests.llm.corpus import documents, generate_text, table, words
from tests.tables import assert_same_rows, read_rows, sample_dir
from tideline.llm import reports
from tideline.llm.decontamination import find_benchmark_matches, drop_contaminated
from tideline.llm.edit_search import PassageIndex, find_closest_passage

BENCHMARK_SCHEMA = "item_id long, text string"


def min_edit_distance(item: list, text: list) -> int:
    row = [0] * (len(text) + 1)
    for i, item_word in enumerate(item, 1):
        prev_row, row = row, [i]
        for j, text_word in enumerate(text):
            row.append(
                min(
                    prev_row[j] + (item_word != text_word),
                    prev_row[j + 1] + 1,
                    row[j] + 1,
                )
            )
    return min(row)


def apply_random_edits(item: list[str], num_edits: int, rng: Random) -> list[str]:
    edited = list(item)
    for _ in range(num_edits):
        pos = rng.randrange(len(edited))
        edit_type = rng.randrange(3)
        edited[pos : pos + (edit_type > 0)] = words(rng.getrandbits(32), edit_type < 2)
    return edited


def test_bit_vector_edit_distance_matches_reference():
    rng = Random(0)
    for _ in range(300):
        item, text = (
            rng.choices(range(4), k=rng.randint(min_length, 80))
            for min_length in (1, 0)
        )
        assert find_closest_passage(item, text)[0] == min_edit_distance(item, text)


def test_search_returns_exact_distances_and_meets_target_recall():
    rng = Random(0)
    items = [words(seed, 10 + seed) for seed in range(60)]
    contaminated = [
        (
            item_id,
            words(99, variant % 3 * 9)
            + apply_random_edits(item, len(item) // 5 + variant // 8, rng)
            + words(98, variant % 2),
        )
        for item_id, item in enumerate(items)
        for variant in range(10)
    ]
    index = PassageIndex(pa.array(map(" ".join, items)), edit_share=0.2, recall=0.99)
    results = index.search(pa.array(" ".join(text) for _, text in contaminated))
    for (_, text), matches in zip(contaminated, results):
        assert all(
            edits == min_edit_distance(items[item], text) <= len(items[item]) // 5
            for item, edits, _ in matches
        )
    hits = [
        item_id in [item for item, _, _ in matches]
        for (item_id, text), matches in zip(contaminated, results)
        if min_edit_distance(items[item_id], text) <= len(items[item_id]) // 5
    ]
    assert len(hits) > 450 and sum(hits) >= 0.98 * len(hits)


def test_long_items_are_matched_by_chunk_and_verified_in_full():
    rng, item = Random(0), words(1, 5000)
    index = PassageIndex(pa.array([" ".join(item)]), edit_share=0.2, recall=0.99)
    variants = [
        words(2, 37 * i) + apply_random_edits(item, 1000, rng) for i in range(20)
    ]
    *results, truncated_matches = index.search(
        pa.array(map(" ".join, [*variants, item[:3900]]))
    )
    assert (
        all(len(matches) == 1 and 800 < matches[0][1] <= 1000 for matches in results)
        and not truncated_matches
    )


def test_contamination_report_matches_reference(spark):
    def tokenize(row: dict) -> list[str]:
        return re.findall(r"[^\W_]+", row["text"].casefold())

    input_dir, expected = sample_dir("sf0.001"), []
    items = {row["item_id"]: tokenize(row) for row in read_rows(input_dir, "benchmark")}
    for row in read_rows(input_dir, "documents"):
        doc_words = set(text := tokenize(row))
        candidates = {
            item_id: item
            for item_id, item in items.items()
            if 5 * sum(word not in doc_words for word in item) <= len(item)
        }
        matches = [
            (edits, item_id)
            for item_id, item in candidates.items()
            if 5 * (edits := min_edit_distance(item, text)) <= len(item)
        ]
        expected.append(
            (
                row["doc_id"],
                bool(matches),
                len(matches),
                *min(matches, default=(None, None)),
            )
        )
    assert any(row[1] for row in expected)
    assert_same_rows(reports.contamination(spark, input_dir), expected)


def test_edge_case_documents_and_items_across_multiple_blocks(spark):
    first_text = generate_text(1, 20)
    second_text = generate_text(2, 40)
    chinese_text = "天地玄黄宇宙洪荒日月盈昃"
    items = [
        (1, first_text),
        (1, first_text),
        (None, second_text),
        (3, chinese_text),
        (4, None),
        (5, ""),
        (6, "the end"),
        (7, "Lone"),
    ]
    items = table(spark, items, BENCHMARK_SCHEMA)
    clean = [
        (1, None),
        (2, ""),
        (3, "the " + generate_text(3, 200)),
        (4, generate_text(2, 20)),
        (5, "shares an id"),
    ]
    contaminated = [
        (5, first_text.upper().replace(" ", " |\n")),
        (None, f"{generate_text(4, 50_000)} {second_text}"),
    ]
    contaminated += [(7, f"曰{chinese_text}。")] * 2 + [
        (8, "So, THE end."),
        (9, "a lone word"),
    ]
    docs = table(spark, clean + contaminated)
    matches = find_benchmark_matches(docs, items, block_bytes=200).drop("row")
    short_matches = [(8, 6, 2, 0, 3), (9, 7, 1, 0, 2)]
    assert_same_rows(
        matches,
        [
            (5, 1, 20, 0, 20),
            (None, None, 40, 0, 50_040),
            *[(7, 3, 12, 0, 13)] * 2,
            *short_matches,
        ],
    )
    assert_same_rows(drop_contaminated(docs, items), table(spark, clean))


def test_empty_tables(spark):
    assert (
        find_benchmark_matches(
            documents(spark, ["a b c d e f", ""]), table(spark, [], BENCHMARK_SCHEMA)
        ).collect()
        == []
    )
    for texts in ([], [None]):
        assert (
            find_benchmark_matches(
                documents(spark, texts),
                table(spark, [(1, "a b c d e f")], BENCHMARK_SCHEMA),
            ).collect()
            == []
        )
