"""Player statistics in DuckDB SQL. Names ending in ``_CTES`` are fragments of a WITH clause."""

from feltwork.queries.profiles_sql import PROFILE_CTES, WITH_ACTIONS

ROW_TIME = r"try_strptime(regexp_extract(date_time, '^\d{4}/\d\d/\d\d \d\d?:\d\d:\d\d'), '%Y/%m/%d %H:%M:%S')"

PLAY_CTES = f"""
seated AS (SELECT * FROM action_log WHERE player IS NOT NULL AND seat IS NOT NULL),
street_rows AS (SELECT DISTINCT * FROM seated WHERE stage IN ('preflop', 'flop', 'turn', 'river')),
decisions AS (
    SELECT DISTINCT hand_id, stage, sequential_number, player, seat, split_part(action, ' ', 1) AS verb
    FROM street_rows WHERE verb IN ('folds', 'checks', 'calls', 'bets', 'raises')),
wins AS (SELECT DISTINCT player, hand_id, true AS won FROM action_log WHERE chips_won > 0),
played AS (
    SELECT player, hand_id, count(*) FILTER (chips_won > 0) > 0 AS won, bool_or(stage = 'flop') AS saw_flop,
        count(*) FILTER (action LIKE '%raises%') > 0 AS raised,
        count(*) FILTER (stage = 'showdown' AND (action LIKE 'shows%' OR action LIKE 'mucks%')) > 0 AS compared
    FROM seated GROUP BY player, hand_id),
times AS (
    SELECT hand_id, min({ROW_TIME}) AS played_at, min(stakes_bb) AS stakes_bb
    FROM action_log GROUP BY hand_id HAVING played_at IS NOT NULL),
results AS (
    SELECT * FROM (
        SELECT player, hand_id, list(DISTINCT table_name) AS table_names,
            (coalesce(max(chips_won), 0) + min(chips) - max(chips_inicial))::DECIMAL(24, 8)::DECIMAL(18, 2) AS net
        FROM action_log WHERE player IS NOT NULL GROUP BY player, hand_id
    ) JOIN times USING (hand_id) WHERE net IS NOT NULL)"""

PLAYER_STYLES = f"""WITH {PLAY_CTES}
SELECT player, count(DISTINCT hand_id) FILTER (stage = 'preflop') AS n_hands,
    count(DISTINCT hand_id) FILTER (stage = 'preflop' AND verb IN ('calls', 'bets', 'raises')) / n_hands AS vpip,
    count(DISTINCT hand_id) FILTER (stage = 'preflop' AND verb = 'raises') / n_hands AS pfr,
    count(*) FILTER (stage <> 'preflop') AS n_postflop,
    count(*) FILTER (stage <> 'preflop' AND verb IN ('bets', 'raises')) / nullif(n_postflop, 0) AS aggression
FROM decisions GROUP BY player HAVING n_hands > 0"""

RERAISES = f"""WITH {PLAY_CTES},
facing AS (
    SELECT *, (SELECT count(*) FROM decisions r WHERE (r.hand_id, r.stage, r.verb) = (d.hand_id, 'preflop', 'raises')
               AND r.sequential_number < d.sequential_number) AS k
    FROM decisions d WHERE stage = 'preflop'),
opening AS (SELECT *, bool_or(k = 0 AND verb = 'raises') OVER (PARTITION BY player, hand_id) AS opened FROM facing)
SELECT player, count(DISTINCT hand_id) FILTER (k = 1) AS n_chances,
    count(DISTINCT hand_id) FILTER (k = 1 AND verb = 'raises') AS n_reraises,
    count(DISTINCT hand_id) FILTER (k = 2 AND opened) AS n_faced,
    count(DISTINCT hand_id) FILTER (k = 2 AND opened AND verb = 'folds') AS n_folded,
    n_reraises / nullif(n_chances, 0) AS reraise_rate, n_folded / nullif(n_faced, 0) AS fold_rate
FROM opening GROUP BY player"""

CONTINUATION_BETS = f"""WITH {PLAY_CTES},
flop AS (SELECT * FROM decisions WHERE stage = 'flop'),
aggressors AS (
    SELECT hand_id, first(player ORDER BY sequential_number DESC, player) AS player
    FROM decisions WHERE stage = 'preflop' AND verb = 'raises' GROUP BY hand_id),
turns AS (
    SELECT hand_id, player, min(sequential_number) AS turn
    FROM aggressors LEFT JOIN flop USING (hand_id, player) GROUP BY ALL),
judged AS (
    SELECT t.player, turn IS NOT NULL AND count(*) FILTER (sequential_number < turn AND verb = 'bets') = 0 AS chance,
        count(*) FILTER (sequential_number = turn AND f.player = t.player AND verb = 'bets') > 0 AS bet,
        count(*) FILTER (sequential_number > turn AND verb IN ('calls', 'raises')) > 0 AS fought
    FROM turns t LEFT JOIN flop f USING (hand_id) GROUP BY hand_id, t.player, turn)
SELECT player, count(*) AS n_led, count(*) FILTER (chance) AS n_chances, count(*) FILTER (chance AND bet) AS n_cbets,
    count(*) FILTER (chance AND bet AND NOT fought) AS n_uncontested, n_cbets / nullif(n_chances, 0) AS cbet_rate
FROM judged GROUP BY player"""

SHOWDOWNS = f"""WITH {PLAY_CTES}
SELECT player, count(*) AS n_flops, count(*) FILTER (compared) AS n_showdowns,
    count(*) FILTER (won AND compared) AS n_won_showdown, count(*) FILTER (won AND NOT compared) AS n_won_without,
    n_showdowns / n_flops AS showdown_rate, n_won_showdown / nullif(n_showdowns, 0) AS showdown_win_rate
FROM played WHERE saw_flop GROUP BY player"""

STREET_FUNNEL = f"""{WITH_ACTIONS} {PROFILE_CTES},
spread AS (
    SELECT *, unnest(['preflop', 'flop', 'turn', 'river']) AS stage, unnest([1, 2, 3, 4]) AS place,
        list_position(['preflop', 'flop', 'turn', 'river'], max_stage) AS depth
    FROM stages_reached WHERE player IS NOT NULL AND seat IS NOT NULL AND max_stage IS NOT NULL),
funnel AS (
    SELECT player, seat, stage, place, sum(if(depth >= place, stage_reached, 0))::BIGINT AS n_reached,
        sum(if(depth >= place, hands_won, 0))::BIGINT AS n_won
    FROM spread GROUP BY ALL)
SELECT player, seat, stage, n_reached, n_won, n_reached / first_value(n_reached) OVER streets AS reach_rate,
    n_reached / nullif(lag(n_reached) OVER streets, 0) AS step_rate
FROM funnel WINDOW streets AS (PARTITION BY player, seat ORDER BY place)"""

BET_SIZES = rf"""WITH {PLAY_CTES},
bets AS (
    SELECT *, regexp_extract(action, '^bets \$(\d+(?:\.\d+)?)', 1)::DOUBLE / stakes_bb::DOUBLE AS size
    FROM street_rows LEFT JOIN wins USING (player, hand_id)
    WHERE regexp_matches(action, '^bets \$\d') AND regexp_full_match(stakes_bb, '\d+(\.\d+)?')
        AND try_cast(stakes_bb AS DOUBLE) > 0)
SELECT player, stage, count(*) AS n_bets, avg(size) AS mean_size, median(size) AS median_size, max(size) AS max_size,
    avg(size) FILTER (won) AS mean_size_won, avg(size) FILTER (won IS NULL) AS mean_size_lost
FROM bets GROUP BY player, stage"""

LEAKS = f"""WITH {PLAY_CTES},
tallies AS (
    SELECT player, seat, stage, candidate AS verb, count(*) AS n_decisions, count(*) FILTER (made = candidate) AS n
    FROM (SELECT player, seat, stage, verb AS made,
              unnest(['folds', 'checks', 'calls', 'bets', 'raises']) AS candidate FROM decisions)
    GROUP BY player, seat, stage, candidate),
rates AS (
    SELECT * EXCLUDE (n), n / n_decisions AS rate,
        (sum(n) OVER spot - n) / nullif(sum(n_decisions) OVER spot - n_decisions, 0) AS field_rate
    FROM tallies WINDOW spot AS (PARTITION BY seat, stage, verb))
SELECT *, (rate - field_rate) / nullif(sqrt(field_rate * (1 - field_rate) / n_decisions), 0) AS z_score
FROM rates WHERE n_decisions >= 20"""

POPULATION_BASELINES = f"""WITH {PLAY_CTES}
SELECT stakes_bb, seat, stage, count(DISTINCT player) AS n_players, count(DISTINCT hand_id) AS n_hands,
    count(*) AS n_actions, avg((action LIKE '%folds%')::INT) AS fold_rate,
    avg((action LIKE '%calls%')::INT) AS call_rate, avg((action LIKE '%raises%')::INT) AS raise_rate
FROM street_rows WHERE regexp_matches(action, 'folds|checks|calls|bets|raises')
GROUP BY CUBE (stakes_bb, seat, stage) HAVING count(*) > 0"""

SHOWN_RANGES = rf"""WITH {PLAY_CTES},
showings AS (
    SELECT DISTINCT hand_id, player, seat,
        CASE WHEN action[8] = action[11] THEN action[8] || action[11]
             ELSE if(strpos('23456789TJQKA', action[8]) > strpos('23456789TJQKA', action[11]),
                     action[8] || action[11], action[11] || action[8]) || if(action[9] = action[12], 's', 'o')
        END AS holding
    FROM seated WHERE stage = 'showdown' AND regexp_matches(action, '^shows \[[2-9TJQKA][cdhs] [2-9TJQKA][cdhs]\]')),
raisers AS (
    SELECT DISTINCT player, hand_id, true AS raised
    FROM action_log WHERE stage = 'preflop' AND action LIKE '%raises%')
SELECT seat, holding, count(*) AS n_shown, count(raised) AS n_raised, count(won) AS n_won, n_won / n_shown AS win_rate
FROM showings LEFT JOIN raisers USING (player, hand_id) LEFT JOIN wins USING (player, hand_id) GROUP BY seat, holding"""

BETTING_LINES = f"""WITH {PLAY_CTES},
streets AS (
    SELECT player, hand_id, stage, string_agg(letter, '' ORDER BY sequential_number, letter) AS letters
    FROM (SELECT *, if(verb = 'checks', 'x', verb[1]) AS letter FROM decisions) GROUP BY ALL),
lines AS (
    SELECT player, hand_id,
        string_agg(letters, '/' ORDER BY list_position(['preflop', 'flop', 'turn', 'river'], stage)) AS betting_line
    FROM streets GROUP BY player, hand_id)
SELECT betting_line, count(*) AS n_plays, count(DISTINCT player) AS n_players, count(won) AS n_won,
    n_won / n_plays AS win_rate
FROM lines LEFT JOIN wins USING (player, hand_id) GROUP BY betting_line"""

FREQUENT_SEQUENCES = f"""WITH {PLAY_CTES}
SELECT stage, moves, count(*) AS est_count, (sum(count(*)) OVER (PARTITION BY stage))::BIGINT AS n_rounds
FROM (
    SELECT stage, string_agg(verb, ' ' ORDER BY sequential_number, verb) AS moves
    FROM decisions GROUP BY hand_id, stage)
GROUP BY stage, moves QUALIFY est_count * 100 >= n_rounds"""

PLAYER_SESSIONS = f"""WITH {PLAY_CTES},
gaps AS (
    SELECT *,
        coalesce(played_at > lag(played_at) OVER (PARTITION BY player ORDER BY played_at) + INTERVAL 30 MINUTE, true)
        AS opens
    FROM results),
numbered AS (SELECT *, (sum(opens::INT) OVER (PARTITION BY player ORDER BY played_at))::INT AS session_no FROM gaps)
SELECT player, session_no, min(played_at) AS started_at, max(played_at) AS ended_at, count(*) AS n_hands,
    len(list_distinct(flatten(list(table_names)))) AS n_tables, sum(net)::DECIMAL(18, 2) AS net
FROM numbered GROUP BY player, session_no"""

BANKROLL_CURVES = f"""WITH {PLAY_CTES},
balances AS (
    SELECT player, hand_id, played_at, row_number() OVER career AS hand_index, net,
        (sum(net) OVER career)::DECIMAL(18, 2) AS balance
    FROM results WINDOW career AS (PARTITION BY player ORDER BY played_at, hand_id))
SELECT *,
    (greatest(max(balance) OVER (PARTITION BY player ORDER BY hand_index), 0) - balance)::DECIMAL(18, 2) AS drawdown
FROM balances"""

RECENT_FORM = f"""WITH {PLAY_CTES},
dated AS (SELECT *, played_at::DATE AS played_on FROM played JOIN times USING (hand_id))
SELECT player, day, count(*) FILTER (played_on = day) AS n_day, count(*) FILTER (played_on > day - 7) AS n_week,
    avg(raised::INT) FILTER (played_on > day - 7) AS raise_rate, avg(won::INT) FILTER (played_on > day - 7) AS win_rate,
    avg(raised::INT) FILTER (played_on <= day - 7) AS earlier_raise_rate
FROM (SELECT DISTINCT player, played_on AS day FROM dated) JOIN dated USING (player)
WHERE played_on <= day GROUP BY player, day"""

LEADERBOARDS = f"""WITH {PLAY_CTES}
SELECT month, stakes_bb, (row_number() OVER (PARTITION BY month, stakes_bb ORDER BY net DESC, player))::INT AS place,
    player, n_hands, net, 100 * net::DOUBLE / n_hands AS net_per_100
FROM (
    SELECT date_trunc('month', played_at)::DATE AS month, stakes_bb, player, count(*) AS n_hands,
        sum(net)::DECIMAL(18, 2) AS net
    FROM results GROUP BY ALL)
QUALIFY place <= 10"""

SAMPLED_HANDS = f"""WITH {PLAY_CTES}
SELECT player, hand_id, won, count(*) OVER (PARTITION BY player, won) AS n_stratum,
    n_stratum / least(n_stratum, 3) AS weight
FROM played QUALIFY row_number() OVER (PARTITION BY player, won ORDER BY md5(player || '|' || hand_id), hand_id) <= 3"""

HEAD_TO_HEAD = f"""WITH {PLAY_CTES}
SELECT a.player AS player_a, b.player AS player_b, count(*) AS n_hands,
    count(*) FILTER (a.saw_flop AND b.saw_flop) AS n_flops, count(*) FILTER (a.won AND NOT b.won) AS a_wins,
    count(*) FILTER (b.won AND NOT a.won) AS b_wins, count(*) FILTER (a.won AND b.won) AS n_split
FROM played a JOIN played b ON a.hand_id = b.hand_id AND a.player < b.player GROUP BY a.player, b.player"""

PLAYER_POOLS = f"""WITH RECURSIVE {PLAY_CTES},
links AS MATERIALIZED (
    SELECT a.player, b.player AS other FROM played a JOIN played b ON a.hand_id = b.hand_id AND a.player <> b.player
    GROUP BY ALL HAVING count(*) >= 3),
reach AS (
    SELECT DISTINCT player, player AS origin FROM played
    WHERE player NOT IN (SELECT player FROM links WHERE other < player)
    UNION SELECT other, origin FROM reach JOIN links USING (player))
SELECT player, min(origin) AS pool, count(*) OVER (PARTITION BY min(origin)) AS pool_size,
    (SELECT count(*) FROM links WHERE links.player = reach.player) AS n_links
FROM reach GROUP BY player"""
