"""Tests for player pools, ratings and nearest neighbours against NumPy reference calculations."""

import math
from collections import defaultdict
from itertools import combinations, product

import numpy as np
import pytest

from feltwork import schemas
from feltwork.operators import meetings, neighbours, ratings
from feltwork.operators.tendencies import STYLE_FEATURES
from feltwork.queries import players, players_sql
from tests.builders import action, table
from tests.compare import assert_rows_equal, connect_duckdb

SEATS_SQL = """
SELECT hand_id, player, coalesce(max(chips_won) > 0, false), max(chips_inicial) - min(chips)
FROM action_log WHERE player IS NOT NULL AND seat IS NOT NULL GROUP BY hand_id, player"""


@pytest.fixture(params=["small_dir", "scrambled_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def build_adjacency_matrices(data_dir) -> tuple[list[str], np.ndarray, np.ndarray]:
    """Return the sorted player names and matrices of hand counts and chip flows, indexed by [loser, winner]."""
    seats = connect_duckdb(data_dir).sql(SEATS_SQL).fetchall()
    names = sorted({seat[1] for seat in seats})
    hands = defaultdict(lambda: ([], []))
    for hand_id, player, won, loss in seats:
        hands[hand_id][won].append((names.index(player), max(loss or 0, 0)))
    hand_counts, chip_flows = np.zeros((2, len(names), len(names)))
    for losers, winners in hands.values():
        for (loser, loss), (winner, _) in product(losers, winners):
            hand_counts[loser, winner] += 1
            chip_flows[loser, winner] += loss / len(winners)
    return names, hand_counts, chip_flows


def test_chip_flow_rank_matches_exact_pagerank(spark, folder):
    names, _, chip_flows = build_adjacency_matrices(folder)
    transitions = np.where(chip_flows.any(axis=1, keepdims=True), chip_flows, 1.0)
    transitions /= transitions.sum(axis=1, keepdims=True)
    expected = np.linalg.solve(
        np.eye(len(names)) - 0.85 * transitions.T,
        np.full(len(names), 0.15 / len(names)),
    )
    actual_names, scores, in_degrees = zip(
        *sorted(players.chip_flow_rank(spark, folder).collect())
    )
    assert (list(actual_names), list(in_degrees)) == (
        names,
        (chip_flows > 0).sum(axis=0).tolist(),
    )
    np.testing.assert_allclose(scores, expected, rtol=2e-7)


def test_strength_ratings_satisfy_bradley_terry_equations(spark, folder):
    names, hand_counts, _ = build_adjacency_matrices(folder)
    actual_names, wins, losses, strength_values = zip(
        *sorted(players.player_strength_ratings(spark, folder).collect())
    )
    assert (list(actual_names), list(wins), list(losses)) == (
        names,
        hand_counts.sum(axis=0).tolist(),
        hand_counts.sum(axis=1).tolist(),
    )
    strengths = np.array(strength_values)
    expected = (
        (hand_counts + hand_counts.T)
        * strengths[:, None]
        / (strengths[:, None] + strengths)
    ).sum(axis=1) + 2 * strengths / (strengths + 1)
    np.testing.assert_allclose(expected, np.array(wins) + 1, rtol=0.01)


def test_strength_ratings_converge_when_one_player_always_wins(spark):
    rows = [
        action(n, name, chips_won=won)
        for n in range(500)
        for name, won in [("ash", 1.0), ("elm", None)]
    ]
    ratings_df = ratings.player_strength_ratings(
        table(spark, [*rows, action(0, "oak", seat=None)], schemas.ACTION_LOG)
    )
    ash, elm = (row.strength for row in sorted(ratings_df.collect()))
    assert 500 * elm / (ash + elm) + 2 * elm / (elm + 1) == pytest.approx(1, rel=0.01)


def test_long_player_chain_forms_one_connected_component(spark):
    names = [f"p{n:02}" for n in np.random.default_rng(1).permutation(40)]
    rows = [
        action(f"{n}-{repeat}", name)
        for n in range(39)
        for repeat in range(3)
        for name in names[n : n + 2]
    ]
    rows += [action(f"0-{repeat}", "passer-by") for repeat in range(2)] * 2
    expected = [
        (name, "p00", 40, 1 if name in (names[0], names[-1]) else 2) for name in names
    ]
    pools_df = meetings.player_pools(table(spark, rows, schemas.ACTION_LOG))
    assert_rows_equal(pools_df, [*expected, ("passer-by", "passer-by", 1, 0)])


def test_skewed_hand_ids_preserve_all_player_pairs(spark):
    rng = np.random.default_rng(2)
    sizes = [150, 140, 100, 70, *[5] * 120]
    players_by_hand = [
        sorted(f"p{n}" for n in rng.choice(200, size, replace=False)) for size in sizes
    ]
    pair_counts = defaultdict(int)
    for pair in (pair for names in players_by_hand for pair in combinations(names, 2)):
        pair_counts[pair] += 1
    actions_df = table(
        spark,
        [action(n, name) for n, names in enumerate(players_by_hand) for name in names],
        schemas.ACTION_LOG,
    )
    pairs_df = meetings.head_to_head(actions_df).select(*meetings.PAIR_KEY, "n_hands")
    assert_rows_equal(pairs_df, [(*pair, n) for pair, n in pair_counts.items()])
    regulars_df = meetings.regular_opponents(actions_df.select("player", "hand_id"), 3)
    assert_rows_equal(regulars_df, [pair for pair, n in pair_counts.items() if n >= 3])


def assert_nearest_neighbours(neighbours_df, points: dict[str, tuple]) -> None:
    neighbours_by_player = defaultdict(list)
    for player, _, neighbour, distance in sorted(neighbours_df.collect()):
        assert neighbour != player and distance == pytest.approx(
            math.dist(points[player], points[neighbour])
        )
        neighbours_by_player[player].append((neighbour, distance))
    for player, point in points.items():
        expected_distances = np.sort(
            np.linalg.norm(np.array(list(points.values())) - point, axis=1)
        )[1:6]
        assert list(dict(neighbours_by_player[player]).values()) == pytest.approx(
            expected_distances.tolist()
        )


def test_similar_players_match_exact_nearest_neighbours(spark, large_dir):
    styles_sql = f"SELECT player, vpip, pfr, coalesce(aggression, 0) FROM ({players_sql.PLAYER_STYLES}) WHERE n_hands >= 20"
    points = {
        player: tuple(point)
        for player, *point in connect_duckdb(large_dir).sql(styles_sql).fetchall()
    }
    assert_nearest_neighbours(players.similar_players(spark, large_dir), points)


@pytest.mark.parametrize("size", [1, 3, 400])
def test_nearest_neighbours_handle_duplicates_dense_clusters_and_outliers(
    spark, many_slices, size
):
    rng = np.random.default_rng(3)
    vectors = [
        [0.0] * 3,
        [1.0] * 3,
        *[[0.5] * 3] * 130,
        *0.25 + rng.random((130, 3)) * 1e-8,
        *rng.random((138, 3)),
    ]
    points = {f"p{n}": tuple(vector) for n, vector in enumerate(vectors[:size])}
    rows = [
        {"player": player, **dict(zip(STYLE_FEATURES, point))}
        for player, point in points.items()
    ]
    schema = schemas.build_schema(
        player=schemas.STRING, **dict.fromkeys(STYLE_FEATURES, schemas.DOUBLE)
    )
    assert_nearest_neighbours(
        neighbours.similar_players(table(spark, rows, schema), STYLE_FEATURES), points
    )
