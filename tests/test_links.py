from fractions import Fraction
from itertools import combinations
from random import Random

import pytest
from pyspark.sql import functions as F

from doorward.operators import overlap as overlap_module
from doorward.operators.components import component_roots
from doorward.operators.overlap import OverlapThreshold, match_sets, owner_pairs
from doorward.plans.links.kinship import find_campaigns
from doorward.plans.links.risk import propagate_risk
from doorward.session import pin
from doorward.sources.catalog import create_literal_dataframe
from tests.compare import rows
from tests.samples import make_blacklist_df, event, make_events_df


def generate_similar_sets(seed: int) -> dict[int, set[int]]:
    """Generate similar sets from base sets of 3 to 300 tokens, including duplicates and tokens common to all sets."""
    rng = Random(seed)
    sets = []
    for size in (3, 8, 15, 17, 31, 40, 70, 300):
        base_tokens = rng.sample(range(2, 900), size)
        for _ in range(7):
            sampled_tokens = rng.sample(
                base_tokens,
                rng.choice([size, rng.randint(size // 5, size), size - size // 8]),
            )
            noise_tokens = rng.sample(range(2000), rng.randint(0, size // 4))
            sets += [{0, 1, *sampled_tokens, *noise_tokens}] * rng.choice([1, 1, 1, 6])
    return dict(enumerate(sets))


@pytest.mark.parametrize(
    "overlap",
    [OverlapThreshold(3, Fraction(1, 5)), OverlapThreshold(2, Fraction(7, 10))],
)
def test_set_similarity_join_matches_brute_force_comparison(spark, overlap):
    sets = generate_similar_sets(seed=overlap.at_least)
    token_rows = [(owner, token) for owner, tokens in sets.items() for token in tokens]
    tokens_df = create_literal_dataframe(
        spark, token_rows, {"owner": "int", "token": "int"}
    )
    matches = match_sets(tokens_df, overlap, tile_rows=2, segment_width=50)
    pairs = owner_pairs(matches.members, matches.pairs, tile_rows=2)
    assert rows(pairs, "owner_a", "owner_b", "shared") == [
        (a, b, shared)
        for a, b in combinations(sets, 2)
        if (shared := len(sets[a] & sets[b]))
        >= max(overlap.at_least, overlap.share * max(len(sets[a]), len(sets[b])))
    ]


def test_connected_components_of_shuffled_chain_cycle_and_star(spark):
    chain = Random(5).sample(range(120), 120)
    edges = [*zip(chain, chain[1:]), (200, 201), (201, 202), (202, 200), (202, 202)]
    edges += [(399, leaf) for leaf in range(300, 310)] * 2
    roots = component_roots(
        create_literal_dataframe(spark, edges, {"left": "int", "right": "int"}),
        "left",
        "right",
    )
    expected = {
        **dict.fromkeys(range(1, 120), 0),
        201: 200,
        202: 200,
        **dict.fromkeys([*range(301, 310), 399], 300),
    }
    assert rows(roots) == sorted(expected.items())


def test_synchronized_botnet_is_counted_without_materializing_pairs(spark):
    num_bots = 50_000
    shared_and_unique_slots = F.array(F.lit(0), F.lit(1), F.lit(2), F.col("id") + 3)
    failures = (
        spark.range(num_bots)
        .withColumn(
            "slot", F.explode(F.flatten(F.array_repeat(shared_and_unique_slots, 6)))
        )
        .select(
            F.format_string("bot-%05d", "id").alias("ip"),
            F.lit("login_fail").alias("action"),
            F.timestamp_seconds(F.col("slot") * 30).alias("event_time"),
        )
    )
    summary = (
        find_campaigns(failures).groupBy("campaign", "campaign_size", "links").count()
    )
    assert rows(summary) == [("bot-00000", num_bots, num_bots - 1, num_bots)]


def test_large_sets_are_matched_with_arrays_bounded_by_segment_width(
    spark, monkeypatch
):
    pinned_dfs = []
    monkeypatch.setattr(
        overlap_module, "pin", lambda df: pinned_dfs.append(pin(df)) or pinned_dfs[-1]
    )
    windows = spark.range(60_000).select(
        F.explode(F.lit(["a", "b"])).alias("owner"), F.col("id").alias("token")
    )
    pairs = match_sets(
        windows.filter("owner = 'a' OR token % 3 = 0"),
        OverlapThreshold(3, Fraction(1, 5)),
    ).pairs
    assert rows(pairs, "a.size", "b.size", "shared") == [(60_000, 20_000, 20_000)]
    array_columns = [
        (df, name)
        for df in pinned_dfs
        for name, dtype in df.dtypes
        if dtype.startswith("array")
    ]
    assert (
        max(df.agg(F.max(F.size(name))).first()[0] for df, name in array_columns)
        <= overlap_module.SEGMENT_WIDTH
    )


def test_risk_propagates_only_to_ips_connected_to_blacklisted_ip(spark):
    scans = [
        event(0, ip, "port_scan", port)
        for ip, port in [("listed", 1), ("near", 1), ("apart", 2)]
    ]
    risk = dict(
        rows(
            propagate_risk(
                make_events_df(spark, scans),
                make_blacklist_df(spark, "listed"),
                round_trips=1,
            ),
            "ip",
            "risk",
        )
    )
    assert risk == pytest.approx(
        {"listed": 0.15 + 0.85**2 / 2, "near": 0.85**2 / 2, "apart": 0}
    )
