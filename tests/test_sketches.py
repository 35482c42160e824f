"""Test approximate aggregations against exact results."""

import pytest

from feltwork import schemas
from feltwork.operators import sketches
from feltwork.operators.field import frequent_betting_sequences
from feltwork.queries import players
from feltwork.queries.players_sql import PLAY_CTES, ROW_TIME
from tests.builders import action, table
from tests.compare import assert_rows_equal, connect_duckdb

ACTIVE_PLAYERS_SQL = f"""WITH {PLAY_CTES},
dated AS (SELECT stakes_bb, player, {ROW_TIME}::DATE AS played_on FROM seated)
SELECT stakes_bb, day, count(*) FILTER (played_on = day), count(DISTINCT player) FILTER (played_on = day),
    count(DISTINCT player)
FROM (SELECT DISTINCT stakes_bb, played_on AS day FROM dated) JOIN dated USING (stakes_bb)
WHERE played_on BETWEEN day - 6 AND day GROUP BY stakes_bb, day"""

OPPONENT_COUNTS_SQL = f"""WITH {PLAY_CTES}
SELECT a.player, count(DISTINCT hand_id), count(DISTINCT b.player) - 1
FROM played a JOIN played b USING (hand_id) GROUP BY a.player"""

POTS_SQL = """
SELECT stakes_bb, list(pot) FROM (
    SELECT stakes_bb, round(sum(chips_won::DECIMAL(24, 8)), 2)::DOUBLE AS pot
    FROM (SELECT DISTINCT * FROM action_log WHERE chips_won IS NOT NULL) GROUP BY hand_id, stakes_bb)
GROUP BY stakes_bb"""


@pytest.fixture(params=["large_dir", "scrambled_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def assert_estimates_match_sql(actual_df, sql: str, data_dir: str, exact: int) -> None:
    for actual, expected in zip(
        sorted(actual_df.collect()),
        sorted(connect_duckdb(data_dir).sql(sql).fetchall()),
        strict=True,
    ):
        assert actual[:exact] == expected[:exact]
        assert actual[exact:] == pytest.approx(expected[exact:], rel=0.05, abs=2)


def test_approx_active_players(spark, folder):
    assert_estimates_match_sql(
        players.approx_active_players(spark, folder),
        ACTIVE_PLAYERS_SQL,
        folder,
        exact=3,
    )


def test_approx_opponent_counts(spark, folder):
    assert_estimates_match_sql(
        players.approx_opponent_counts(spark, folder),
        OPPONENT_COUNTS_SQL,
        folder,
        exact=2,
    )


def test_approx_opponent_counts_with_high_cardinality(spark):
    rows = [action(n // 5, f"guest{n}") for n in range(20_000)] + [
        action(n, "ash") for n in range(4000)
    ]
    ash_row = (
        sketches.approx_opponent_counts(table(spark, rows, schemas.ACTION_LOG))
        .filter("player = 'ash'")
        .first()
    )
    assert (ash_row.n_hands, ash_row.n_opponents) == (
        4000,
        pytest.approx(20_000, rel=0.05),
    )


def test_approx_pot_quantiles(spark, folder):
    pots_by_stake = dict(connect_duckdb(folder).sql(POTS_SQL).fetchall())
    rows = players.approx_pot_quantiles(spark, folder).collect()
    assert {row.stakes_bb: row.n_pots for row in rows} == {
        stake: len(sizes) for stake, sizes in pots_by_stake.items()
    }
    for stake, n_pots, *estimates in rows:
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates):
            assert estimate in pots_by_stake[stake]
            assert (
                sum(pot < estimate for pot in pots_by_stake[stake])
                <= (quantile + 0.005) * n_pots
            )
            assert (
                sum(pot <= estimate for pot in pots_by_stake[stake])
                >= (quantile - 0.005) * n_pots
            )


def test_long_betting_sequence_counts_toward_total_but_is_reported_only_if_frequent(
    spark,
):
    rows = [action(n, "ash", action="folds") for n in range(199)]
    rows += [action("endless", f"guest{n}", action="calls") for n in range(1000)]
    actions_df = table(spark, rows, schemas.ACTION_LOG)
    assert_rows_equal(
        frequent_betting_sequences(actions_df), [("preflop", "folds", 199, 200)]
    )
    assert frequent_betting_sequences(actions_df, min_share=0.005).count() == 2
