import random
from collections import Counter
from dataclasses import replace
from fractions import Fraction

import pytest

from airshed.llm.apportionment import allocate_sainte_lague
from airshed.llm.mixing import MixConfig, mix_documents, plan_mix
from airshed.llm.rows import repeat_rows
from airshed.operators.frames import create_small_df
from tests.compare import collect_records, collect_rows
from tests.llm.corpus import documents, with_clashing_columns, split_words

MIX = MixConfig(weights=(5, 2, 1), shard_documents=50)
# Sources are in code point order, which differs from both alphabetical and UTF-16 order.
DOCUMENTS_PER_SOURCE = {
    "": 4,
    "Z": 600,
    "a": 150,
    "b": 70,
    "blank": 0,
    "Ａ": 200,
    "😀": 300,
    None: 1,
}


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(1)
    sources = [
        source for source, count in DOCUMENTS_PER_SOURCE.items() for _ in range(count)
    ]
    rows = [
        (doc_id, "w\t" * rng.randrange(1, 400), source)
        for doc_id, source in enumerate(sources)
    ]
    edge_cases = [
        (None, "no id", "a"),
        (5, "shared id", "a"),
        (-1, None, "blank"),
        (-2, " ", "Z"),
        (-3, "w " * 100_000, "Z"),
    ]
    return [*rows, *edge_cases, *[rows[700]] * 30]


def reference_mix_targets(sizes, weights, budget):
    capped = {}
    while uncapped_weight := sum(
        weight for source, weight in weights.items() if source not in capped
    ):
        budget_per_weight = Fraction(budget - sum(capped.values()), uncapped_weight)
        targets = {
            source: weight * budget_per_weight for source, weight in weights.items()
        } | capped
        if not (
            over_cap := {
                source: 3 * sizes[source]
                for source in targets
                if targets[source] > 3 * sizes[source]
            }
        ):
            return targets
        capped |= over_cap
    return capped


def test_allocates_seats_to_highest_quotients(spark):
    rng, parties, expected = random.Random(2), [], []
    for house in range(150):
        votes = [
            rng.choice([0, 1, 3, 9, 15, rng.randrange(1000)])
            for _ in range(rng.randrange(1, 12))
        ]
        total_seats, seats = rng.choice([0, 1, 2, 7, rng.randrange(300)]), [0] * len(
            votes
        )
        for _ in range(total_seats if any(votes) else 0):
            seats[
                max(
                    range(len(votes)),
                    key=lambda party: Fraction(votes[party], 2 * seats[party] + 1),
                )
            ] += 1
        parties += [
            (house, party, count, total_seats) for party, count in enumerate(votes)
        ]
        expected += [(house, party, count) for party, count in enumerate(seats)]
    df = create_small_df(
        spark, parties, "house int, party int, votes bigint, house_seats bigint"
    )
    assert (
        collect_rows(
            allocate_sainte_lague(df, ["house"], "party"), "house", "party", "seats"
        )
        == expected
    )


def test_sampled_sizes_approximate_capped_source_targets(spark, rows):
    plan = collect_records(
        plan_mix(with_clashing_columns(documents(spark, rows, "source string")), MIX)
    )
    sizes, sampled_sizes = Counter(), Counter()
    for row in plan:
        sizes[row["source"]] += row["size"]
        sampled_sizes[row["source"]] += row["taken"]
    assert Counter((row["doc_id"], row["size"]) for row in plan) == Counter(
        (i, len(split_words(t))) for i, t, _ in rows
    )

    targets = reference_mix_targets(
        sizes, dict(zip(DOCUMENTS_PER_SOURCE, MIX.weights * 3)), sizes.total()
    )
    for row in plan:
        assert (row["source_size"], row["target"]) == pytest.approx(
            (sizes[row["source"]], targets[row["source"]])
        )
        assert (
            sum(span["length"] for span in row["spans"])
            == row["taken"]
            <= 3 * row["size"]
        )
        assert all(
            0 <= span["start"] < span["start"] + span["length"] <= row["size"]
            for span in row["spans"]
        )
    assert dict(sampled_sizes) == pytest.approx(
        {source: float(target) for source, target in targets.items()}, rel=0.01
    )
    assert sum(
        row["taken"] % row["size"] > 0 for row in plan if row["size"]
    ) < 0.05 * len(plan)


def test_plan_depends_on_seed_but_not_partitioning(spark, rows):
    def collect_plan(df, config):
        return collect_rows(plan_mix(df, config), "doc_id", "size", "taken")

    baseline = collect_plan(documents(spark, rows, "source string"), MIX)
    assert baseline == collect_plan(
        documents(spark, rows[::-1], "source string").repartition(5), MIX
    )
    assert baseline != collect_plan(
        documents(spark, rows, "source string"), replace(MIX, seed=1)
    )


def test_named_weights_drop_and_repeat_whole_documents(spark):
    rows = [
        (1, "a b", "rare"),
        *[(2, "c d e f", None)] * 2,
        (3, "w " * 12, "unnamed"),
        (4, None, "rare"),
    ]
    mixed = mix_documents(
        with_clashing_columns(documents(spark, rows, "source string")),
        MixConfig({"rare": 1, None: 1}),
    )
    expected = [(*rows[0], "untouched")] * 3 + [(*rows[1], "untouched")] * 4
    assert collect_rows(mixed, "doc_id", "text", "source", "times") == expected


def test_handles_empty_input_and_rejects_negative_weights(spark):
    assert collect_rows(plan_mix(documents(spark, [], "source string"), MIX)) == []
    with pytest.raises(ValueError, match="negative"):
        MixConfig({"a": -1})


def test_repeat_rows_numbers_copies_consecutively_for_large_counts(spark):
    counts = create_small_df(
        spark, [("none", 0), ("few", 2), ("many", 25_001)], "name string, times bigint"
    )
    assert collect_rows(repeat_rows(counts, "times")) == [
        ("few", 1),
        ("few", 2),
        *(("many", n) for n in range(1, 25_002)),
    ]
