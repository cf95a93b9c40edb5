"""Check the approximate and iterative reports against brute-force results."""

import heapq
import math
from collections import defaultdict
from random import Random

import numpy as np
import pytest
from pyspark import SparkContext

from icelane.duckdb_sql import load_duckdb_sql
from icelane.operators.skew import SKEW_THRESHOLD_SETTING
from icelane.plans.ice.profile import approx_ice_quartiles
from icelane.plans.routes.network import approx_port_pair_counts, multi_leg_savings
from icelane.plans.routes.spread import approx_saving_quartiles, route_index_interval
from tests.support import assert_same_rows, connect_duckdb, write_tables


def make_leg(corridor_id, origin, dest, route, distance_nm):
    names = ("corridor_id", "origin_port", "dest_port", "route", "distance_nm")
    return {
        **dict(zip(names, (corridor_id, origin, dest, route, distance_nm))),
        "year": 2024,
    }


def assign_leg_ids(legs):
    return [{**row, "leg_id": i} for i, row in enumerate(legs)]


@pytest.fixture(scope="module")
def crowded(tmp_path_factory):
    """Write three corridors: skewed (a million pairings), one outlier saving, constant savings."""
    rng = Random(2)

    def random_distance(typical):
        noisy = rng.randint(-500, 2 * typical)
        shorter = rng.randint(1, typical)
        return rng.choice([typical, noisy, shorter, shorter, shorter])

    legs = [
        make_leg(1, "a", "b", route, random_distance(typical))
        for route, typical in (("polar", 7000), ("cape", 11000))
        for _ in range(1000)
    ]
    for i in range(40):
        legs += [
            make_leg(2, "a", str(i), "polar", 7000 + i),
            make_leg(2, "a", str(i), "cape", 9000 if i else 900),
        ]
        legs += [
            make_leg(3, "a", str(i), "polar", 7000),
            make_leg(3, "a", str(i), "cape", 9000),
        ]
    return write_tables(
        tmp_path_factory.mktemp("crowded"), route_economics=assign_leg_ids(legs)
    )


def exact_savings_by_corridor(folder):
    sql = f"SELECT corridor_id, saving_pct FROM ({load_duckdb_sql('pairings')})"
    savings = (
        connect_duckdb(folder).sql(sql).df().dropna().groupby("corridor_id").saving_pct
    )
    return {corridor_id: np.sort(values) for corridor_id, values in savings}


def assert_quartiles_within(row, sorted_values, relative_error):
    n = len(sorted_values)
    assert row.n == n and row.q25 <= row.q50 <= row.q75
    for quantile, estimate in ((0.25, row.q25), (0.5, row.q50), (0.75, row.q75)):
        min_rank = max(math.floor((quantile - relative_error) * n), 1)
        max_rank = min(math.ceil((quantile + relative_error) * n) + 1, n)
        assert sorted_values[min_rank - 1] <= estimate <= sorted_values[max_rank - 1]


def saving_to_index(saving):
    return 0.5 + 0.5 * np.tanh((saving - 25) / 30)


def resampled_means(savings, resamples=4000):
    rng = np.random.default_rng(0)
    if len(savings) <= 20_000:
        return np.concatenate(
            [
                rng.choice(savings, (100, len(savings))).mean(1)
                for _ in range(resamples // 100)
            ]
        )
    return rng.normal(
        savings.mean(), savings.std() / math.sqrt(len(savings)), resamples
    )


@pytest.mark.parametrize("estimate", [approx_saving_quartiles, route_index_interval])
def test_route_estimates_do_not_depend_on_parallelism_or_config(
    spark, crowded, settings, monkeypatch, estimate
):
    expected = estimate(spark, crowded).collect()
    monkeypatch.setattr(SparkContext, "defaultParallelism", 3)
    settings({"spark.sql.shuffle.partitions": 3, "spark.sql.adaptive.enabled": False})
    settings({SKEW_THRESHOLD_SETTING: 1})
    assert_same_rows(estimate(spark, crowded).collect(), expected)


def dijkstra(legs, start):
    adjacency = defaultdict(list)
    for origin, dest, leg_nm, _ in legs:
        adjacency[origin].append((leg_nm, dest))
    distances, queue = {}, [(0, start)]
    while queue:
        distance, port = heapq.heappop(queue)
        if port not in distances:
            distances[port] = distance
            for leg_nm, dest in adjacency[port]:
                heapq.heappush(queue, (distance + leg_nm, dest))
    return distances


@pytest.fixture
def long_way_round(tables):
    """Write a route network with shortest-path edge cases.

    A 12-hop path is shorter than the direct leg, one port is reachable only by a polar leg,
    and two ports tie as the busiest.
    """
    hops = [make_leg(1, f"p{i}", f"p{i + 1}", "cape", 2**27) for i in range(12)]
    extra_legs = [
        ("p0", "p12", "cape", 2**31 - 1),
        ("p12", "isle", "polar", 2**31 - 1),
        ("p12", "p0", "cape", 1),
    ]
    ignored_legs = [
        ("far", "p0", "cape", 5),
        ("p1", "p9", "cape", 0),
        ("p1", None, "cape", 1),
    ]
    return tables(
        route_economics=assign_leg_ids(
            hops + [make_leg(2, *row) for row in extra_legs + ignored_legs]
        )
    )
