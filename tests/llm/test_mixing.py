"""Test source mixing against reference budget redistribution and sampling. All texts are synthetic."""

import random
from collections import Counter, defaultdict

import pytest

from tallyhouse.llm.mixing import allocate_copies, cyclic_weights, mix
from tests.llm.made_up import documents, uses_python_workers, split_words

WEIGHTS = cyclic_weights([5, 2, 1])


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(1)
    doc_counts = {
        "": 2,
        "B": 2000,
        "a": 60,
        "b": 170,
        "\uffff": 300,
        "𝒜": 250,
        None: 500,
    }
    texts = [
        ("w\t" * rng.choice([4, 9, 64]), name)
        for name, count in doc_counts.items()
        for _ in range(count)
    ]
    edge_cases = [
        (None, "no id", "a"),
        (-1, None, "a"),
        (-2, " ", "wordless"),
        *[(-3, "said twice", "B")] * 2,
    ]
    return [(doc_id, *row) for doc_id, row in enumerate(texts)] + edge_cases


@pytest.fixture(scope="module")
def allocated(shuffling_spark, rows):
    allocated_df = allocate_copies(
        documents(shuffling_spark, rows, "size", "target"), WEIGHTS
    )
    assert not uses_python_workers(allocated_df)
    rows_by_source = defaultdict(list)
    for row in allocated_df.collect():
        rows_by_source[row.source].append(row)
    return rows_by_source


def test_targets_match_iterative_capped_redistribution(rows, allocated):
    sizes = Counter()
    for _, text, source in rows:
        sizes[source] += len(split_words(text))
    sorted_sources = [*sorted(set(sizes) - {None}), None]
    weights, capped_targets = dict(zip(sorted_sources, [5, 2, 1] * 3)), {}
    for _ in sorted_sources:
        scale = (sizes.total() - sum(capped_targets.values())) / sum(
            weights[name] for name in set(sizes) - set(capped_targets)
        )
        capped_targets |= {
            name: 3 * size
            for name, size in sizes.items()
            if scale * weights[name] > 3 * size
        }
    assert len(capped_targets) > 2
    for name in sorted_sources:
        (actual,) = {(row.source_size, row.target) for row in allocated[name]}
        assert actual == pytest.approx(
            (sizes[name], capped_targets.get(name, scale * weights[name]))
        )


def test_source_allocation_is_within_half_a_document_of_target(rows, allocated):
    assert sum(map(len, allocated.values())) == len(rows)
    for source_rows in allocated.values():
        assert abs(sum(row.taken for row in source_rows) - source_rows[0].target) <= 32
        for row in source_rows:
            assert row.taken == row.copies * row.size and row.copies <= 3
            assert (
                abs(row.copies - row.target / row.source_size) < 1
                if row.size
                else row.copies == 0
            )


def test_inclusion_probability_increases_with_document_size(allocated):
    def get_sampling_rate(size: int) -> float:
        copies = [row.copies for row in allocated["B"] if row.size == size]
        return sum(copies) / len(copies)

    assert get_sampling_rate(64) / get_sampling_rate(4) == pytest.approx(4, rel=0.3)


def test_mix_replicates_rows_as_allocated_regardless_of_partitioning(
    spark, rows, allocated
):
    docs_df = documents(spark, rows, "row", "size", "copies").repartition(3)
    mixed_df = mix(docs_df, WEIGHTS)
    mixed_rows = mixed_df.collect()
    expected_counts = Counter()
    for row in sum(allocated.values(), []):
        expected_counts[row.doc_id] += row.copies
    assert Counter(row.doc_id for row in mixed_rows) == expected_counts
    assert mixed_df.columns == docs_df.columns and set(mixed_rows) <= set(
        docs_df.collect()
    )


def test_reallocates_null_weight_source_budget_to_single_long_document(spark):
    docs_df = documents(spark, [(1, "w " * 100_000, "a"), (2, "w " * 100_000, "b")])
    allocated_df = allocate_copies(
        docs_df,
        lambda sources_df: sources_df.selectExpr(
            "*", "if(source = 'a', 1, NULL) AS weight"
        ),
    )
    assert dict(allocated_df.select("doc_id", "copies").collect()) == {1: 2, 2: 0}
