"""Test the generic operators against brute-force implementations on skewed data."""

import random
import statistics
from itertools import product

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from erario.operators import edit_distance as fuzzy
from erario.operators import graphs, medians, ordering, skew
from tests.support import assert_rows_equal, edit_distance

KEYS = ["hot"] * 20 + [None, *(f"k{n}" for n in range(30))]


@pytest.fixture(scope="module")
def skewed(frame):
    rng = random.Random(3)
    values = [5] * 10 + list(range(-3, 12))
    rows = [(rng.choice(KEYS), rng.choice(values), row_id) for row_id in range(600)]
    return frame("key string, value int, id int", rows)


def max_partition_fraction(df) -> float:
    sizes = [
        row["count"] for row in df.groupBy(F.spark_partition_id()).count().collect()
    ]
    return max(sizes) / sum(sizes)


def test_hot_key_requires_high_row_count_and_fraction(skewed, configure):
    assert skew.build_hot_key_predicate(skewed, ["key"]) is None
    configure({skew.HOT_KEY_ROWS_CONF: "5"})
    is_hot = skew.build_hot_key_predicate(skewed, ["key"])
    assert_rows_equal(skewed.filter(is_hot).select("key").distinct(), [("hot",)])


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_join_matches_plain_join(frame, skewed, any_size, how):
    lookup_df = frame(
        "key string, label int",
        [("hot", 1), ("hot", 1), ("k1", 2), (None, 3), ("x", 4)],
    )
    expected = skewed.join(lookup_df, "key", how).collect()
    assert_rows_equal(skew.lookup_join(skewed, lookup_df, ["key"], how), expected)


def test_lookup_join_rejects_join_types_unsafe_for_salting(skewed):
    with pytest.raises(ValueError, match="full"):
        skew.lookup_join(skewed, skewed, ["key"], "full")


def test_hot_key_is_salted_when_lookup_is_too_large_to_broadcast(
    spark, frame, as_if_large
):
    df = spark.range(800, numPartitions=8).withColumn("key", F.lit("hot"))
    joined_df = skew.lookup_join(
        df, frame("key string, label int", [("hot", 1)]), ["key"]
    )
    assert max_partition_fraction(joined_df) <= 0.5


@pytest.mark.parametrize("n_rows", [900, 90_000])
def test_key_with_a_third_of_known_row_count_is_hot_at_any_size(spark, n_rows):
    df = spark.range(n_rows).withColumn("key", F.expr("if(id % 3 = 0, 0, id)"))
    is_hot = skew.build_hot_key_predicate(df, ["key"], n_rows)
    assert_rows_equal(df.filter(is_hot).select("key").distinct(), [(0,)])


def test_hot_key_in_single_partition_is_salted_by_other_columns(
    spark, frame, as_if_large, configure
):
    configure({"spark.sql.shuffle.partitions": "32"})
    df = spark.range(800, numPartitions=1).withColumn(
        "key", F.expr("if(id > 0, 'hot', 'cold')")
    )
    lookup_df = frame("key string, label int", [("hot", 1)])
    joined_df = skew.salted_join(df, lookup_df, ["key"], spread_by=["id"])
    assert max_partition_fraction(joined_df) <= 0.2
    assert_rows_equal(joined_df, df.join(lookup_df, "key", "left").collect())


def test_null_safe_join_matches_null_keys(frame):
    left_df = frame("a int, b int", [(1, None), (None, None), (2, 2)])
    right_df = frame("a int, b int, c int", [(1, None, 7), (None, None, 8)])
    joined_df = skew.null_safe_join(left_df, right_df, ["a", "b"], "left")
    assert_rows_equal(joined_df, [(1, None, 7), (None, None, 8), (2, 2, None)])


@pytest.mark.parametrize("group", [[], ["key"]])
def test_running_totals_match_window_function(skewed, any_size, group):
    order_by = [F.desc("value"), "id"]
    window = Window.partitionBy(*group)
    total = F.sum("value")
    expected = skewed.select(
        "*", total.over(window.orderBy(*order_by)), total.over(window)
    )
    assert_rows_equal(
        ordering.with_running_totals(skewed, group, order_by, n=F.col("value")),
        expected.collect(),
    )


def test_running_totals_balance_single_group_across_partitions(skewed, as_if_large):
    assert (
        max_partition_fraction(
            ordering.with_running_totals(skewed, [], ["id"], n=F.lit(1))
        )
        < 0.35
    )


def test_row_numbers_match_window_function(skewed, any_size):
    expected = skewed.select(F.row_number().over(Window.orderBy("value", "id")), "*")
    assert_rows_equal(
        ordering.with_row_numbers(skewed, ["value", "id"], "place"), expected.collect()
    )


@pytest.mark.parametrize("partitions", ["2", "23"])
def test_ties_spanning_partitions_get_the_same_rank(
    skewed, as_if_large, configure, partitions
):
    configure({"spark.sql.shuffle.partitions": partitions})
    expected = skewed.select(
        "*", F.rank().over(Window.partitionBy("key").orderBy(F.desc("value")))
    )
    ranked_df = ordering.with_descending_ranks(skewed, ["key"], "value", "id", "rnk")
    assert_rows_equal(ranked_df, expected.collect())


def test_predecessors_skip_duplicates(skewed, any_size):
    previous_id = F.lag("id").over(Window.partitionBy("key").orderBy("value", "id"))
    actual = ordering.with_predecessor(
        skewed.union(skewed), ["key"], ["value", "id"], "last"
    )
    assert_rows_equal(
        actual.select("id", "last.id"), skewed.select("id", previous_id).collect()
    )


def test_median_and_mad_are_exact(skewed, any_size):
    df = skewed.dropna().select(
        "key", (F.col("id") % 37 * F.col("value")).alias("value")
    )
    values_by_key = {}
    for key, value in df.collect():
        values_by_key.setdefault(key, []).append(value)
    expected = []
    for key, values in values_by_key.items():
        median = float(statistics.median(values))
        mad = statistics.median(abs(value - median) for value in values)
        expected += [(key, value, len(values), median, mad) for value in values]
    actual = medians.with_median_and_mad(df, "key", "value")
    assert_rows_equal(
        actual.select("key", "value", "n_values", "median", "spread"), expected
    )


def test_connected_components_handle_long_chains_hubs_and_cycles(frame):
    nodes = random.Random(5).sample(range(1000), 130)
    chain = nodes[:70]
    hub = nodes[70:120]
    cycle = nodes[120:129]
    isolated_node = nodes[129]
    edges = [
        (node, f"chain {i + step}") for i, node in enumerate(chain) for step in (0, 1)
    ]
    edges += [(node, "hub") for node in hub * 2] + [(isolated_node, "alone")]
    edges += [
        (node, str((i + step) % 9)) for i, node in enumerate(cycle) for step in (0, 1)
    ]
    actual = graphs.find_connected_components(
        frame("member int, via string", edges), "member", "via", "least"
    )
    components = (sorted(component) for component in (chain, hub, cycle))
    assert_rows_equal(
        actual,
        [(node, min_node) for min_node, *others in components for node in others],
    )


def test_terminal_node_resolution_distinguishes_long_chains_from_cycles(frame):
    chain = [(n, n + 1 if n < 36 else None, f"label {n}") for n in range(37)]
    cycle = [(100 + n, 100 + (n + 1) % 5, "circling") for n in range(5)] + [
        (200, 102, "way in")
    ]
    actual = graphs.resolve_terminal_nodes(
        frame("node int, successor int, label string", chain + cycle)
    )
    expected_chain = [(n, "label 36", 37 - n) for n in range(37)]
    assert_rows_equal(
        actual, expected_chain + [(node, None, None) for node, _, _ in cycle]
    )


@pytest.mark.parametrize(
    ("max_edits", "bucket_size"), [(0, 64), (1, 64), (2, 64), (2, 3)]
)
def test_similar_pairs_match_brute_force_edit_distance(frame, max_edits, bucket_size):
    rng = random.Random(max_edits)

    def generate_texts() -> set[str]:
        suffixes = (
            "".join(rng.choices("ABÇ🌊", k=rng.randint(0, 7))) for _ in range(90)
        )
        return {rng.choice(["", "FUNDO DE "]) + suffix for suffix in suffixes}

    probes = generate_texts()
    targets = generate_texts()
    distances = ((*pair, edit_distance(*pair)) for pair in product(probes, targets))
    input_dfs = (frame("text string", zip(texts)) for texts in (probes, targets))
    actual = fuzzy.find_similar_pairs(*input_dfs, max_edits, bucket_size)
    assert_rows_equal(actual, [row for row in distances if row[2] <= max_edits])


def test_long_common_affix_does_not_cause_row_explosion(frame, monkeypatch):
    captured_dfs, materialize = [], fuzzy.materialize
    monkeypatch.setattr(
        fuzzy,
        "materialize",
        lambda df: captured_dfs.append(materialize(df)) or captured_dfs[-1],
    )
    rng = random.Random(3)
    affix = "NUCLEO DE MARES E FAROIS " * 20
    infixes = sorted({"".join(rng.choices("ABCDEFGH", k=6)) for _ in range(1000)})
    names = [(affix + infix + affix,) for infix in infixes]
    input_dfs = frame("text string", names), frame("text string", names[::4])
    actual = fuzzy.find_similar_pairs(*input_dfs, max_edits=2)

    # A common prefix and suffix do not affect the edit distance.
    distances = ((a, b, edit_distance(a, b)) for a, b in product(infixes, infixes[::4]))
    assert_rows_equal(
        actual,
        [(affix + a + affix, affix + b + affix, n) for a, b, n in distances if n <= 2],
    )
    assert len(captured_dfs) == 2 and max(df.count() for df in captured_dfs) <= 3 * len(
        infixes
    )
