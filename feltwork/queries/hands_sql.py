"""DuckDB reference SQL for the hand-history queries. Names ending in ``_CTES`` are fragments of a WITH clause."""

# Defines the `hands`, `headers` and `accepted` CTEs. Requires a relation named `logs`.
HAND_CTES = r"""
pieces AS (
    SELECT path, modified, list_filter(
        list_transform(
            string_split(regexp_replace(text, '\r\n?', chr(10), 'g'), repeat(chr(10), 3)),
            lambda piece: regexp_replace(piece, '^[\s\v\x{85}\p{Z}]+|[\s\v\x{85}\p{Z}]+$', '', 'g')),
        lambda piece: piece <> '') AS texts
    FROM logs),
hands AS (
    SELECT path, modified, (generate_subscripts(texts, 1) - 1)::INT AS hand_no, unnest(texts) AS hand_text FROM pieces),
headers AS (
    SELECT *,
        nullif(regexp_extract(parts[1], 'PokerStars Hand #(\d+):', 1), '') AS hand_id,
        nullif(regexp_extract(parts[1], '\(\$(\d+\.\d+)/\$(\d+\.\d+)\)', 1), '') AS stakes_sb,
        nullif(regexp_extract(parts[1], '\(\$(\d+\.\d+)/\$(\d+\.\d+)\)', 2), '') AS stakes_bb,
        nullif(regexp_extract(parts[1], ' - (.+)$', 1), '') AS date_time,
        nullif(regexp_extract(parts[2], 'Table ''([^'']+)''', 1), '') AS table_name,
        nullif(regexp_extract(parts[2], 'Seat #(\d+)', 1), '') AS button_seat,
        CASE WHEN hand_id IS NULL THEN 'no_hand_id' WHEN stakes_sb IS NULL THEN 'no_stakes'
             WHEN date_time IS NULL THEN 'no_time' WHEN table_name IS NULL THEN 'no_table'
             WHEN button_seat IS NULL THEN 'no_button' END AS error
    FROM (SELECT *, string_split(hand_text, chr(10)) AS parts FROM hands)),
accepted AS (SELECT * FROM headers WHERE error IS NULL)"""

# Extends HAND_CTES with `lines` and `roster`.
LINE_CTES = HAND_CTES + r""",
numbered AS (
    SELECT * EXCLUDE (parts, hand_text), (generate_subscripts(parts, 1) - 1)::INT AS line_no, unnest(parts) AS line
    FROM accepted),
marked AS (
    SELECT *, CASE WHEN line_no > 1 THEN nullif(
        regexp_extract(line, '^\*\*\* (HOLE CARDS|FLOP|TURN|RIVER|SHOWDOWN|SUMMARY) \*\*\*', 1), '') END AS marker
    FROM numbered),
lines AS MATERIALIZED (
    SELECT *,
        coalesce(lower(nullif(last_value(marker IGNORE NULLS) OVER above, 'HOLE CARDS')), 'preflop') AS stage,
        count(*) FILTER (marker = 'FLOP') OVER above AS flops,
        count(*) FILTER (marker <> 'HOLE CARDS') OVER above AS restarts,
        CASE WHEN line_no > 1 AND marker IS NULL AND NOT starts_with(line, 'Seat ') THEN line END AS play,
        nullif(regexp_extract(play, '(.+): (.+)', 1), '') AS actor,
        nullif(regexp_extract(play, '(.+): (.+)', 2), '') AS action,
        nullif(regexp_extract(action, '\$(\d+\.\d+)', 1), '') AS amount,
        nullif(regexp_extract(play, '(.+) collected \$(\d+(?:\.\d+)?) (.+)', 1), '') AS collector,
        nullif(regexp_extract(play, '(.+) collected \$(\d+(?:\.\d+)?) (.+)', 2), '') AS figure
    FROM marked
    WINDOW above AS (PARTITION BY path, hand_no ORDER BY line_no)),
roster AS (
    SELECT path, hand_no, line_no, hand_id, found.name AS player, found.number::INT AS seat_number,
        ['BTN', 'SB', 'BB', 'UTG', 'MP', 'HJ'][((seat_number - button_seat::INT) % 6 + 6) % 6 + 1] AS seat,
        found.stack AS stack, date_time, table_name
    FROM (
        SELECT *, regexp_extract(
            line, 'Seat (\d+): (.+) \(\$(\d+(?:\.\d+)?) in chips\)', ['number', 'name', 'stack']) AS found
        FROM lines WHERE line_no > 1 AND starts_with(line, 'Seat '))
    WHERE found.name <> '')"""

# Extends LINE_CTES with `sourced` and `parsed`: the action log with and without lineage columns.
LOG_CTES = LINE_CTES + """,
entries AS (
    SELECT *, 0 AS kind, actor AS name, amount::DECIMAL(30, 10) AS paid FROM lines WHERE actor IS NOT NULL
    UNION ALL
    SELECT *, 1, collector, NULL FROM lines WHERE collector IS NOT NULL AND stage = 'showdown'),
sourced AS (
    SELECT e.path, e.hand_no,
        (row_number() OVER (PARTITION BY e.path, e.hand_no ORDER BY e.line_no, kind))::INT AS row_no,
        e.hand_id, stakes_sb, stakes_bb, e.date_time, e.table_name, button_seat, r.seat,
        CASE kind WHEN 0 THEN name ELSE r.player END AS player,
        stack::DOUBLE AS chips_inicial,
        (stack::DECIMAL(30, 10) - sum(coalesce(paid, 0)) OVER (
            PARTITION BY e.path, e.hand_no, r.line_no ORDER BY e.line_no, kind))::DOUBLE AS chips,
        stage,
        (sum(coalesce(paid, 0)) OVER (PARTITION BY e.path, e.hand_no, flops ORDER BY e.line_no, kind))::DOUBLE AS pot,
        row_number() OVER (PARTITION BY e.path, e.hand_no, restarts ORDER BY e.line_no, kind) AS sequential_number,
        NULL::VARCHAR AS hand,
        CASE kind WHEN 0 THEN action END AS action,
        CASE kind WHEN 1 THEN name END AS winner,
        CASE kind WHEN 1 THEN figure::DOUBLE END AS chips_won
    FROM entries e ASOF LEFT JOIN roster r
        ON e.path = r.path AND e.hand_no = r.hand_no AND e.name = r.player AND e.line_no > r.line_no),
parsed AS (SELECT * EXCLUDE (path, hand_no, row_no) FROM sourced)"""

WITH_LOGS = "WITH logs AS (SELECT * FROM hand_logs),"

SPLIT_HANDS = f"""{WITH_LOGS} {HAND_CTES}
SELECT path, hand_no, hand_text, len(parts)::INT AS n_lines FROM headers"""

HAND_HEADERS = f"""{WITH_LOGS} {HAND_CTES}
SELECT path, hand_no, hand_id, stakes_sb, stakes_bb, date_time, table_name, button_seat, error FROM headers"""

DUPLICATE_HANDS = f"""{WITH_LOGS} {HAND_CTES}
SELECT hand_id, count(*) AS n_copies, count(DISTINCT path) AS n_files, count(DISTINCT hand_text) AS n_versions,
    first(path ORDER BY modified, path) AS first_path
FROM accepted GROUP BY hand_id HAVING count(*) > 1"""

CLASSIFIED_LINES = f"""{WITH_LOGS} {LINE_CTES}
SELECT path, hand_no, line_no, lines.hand_id, line, stage,
    CASE WHEN line_no < 2 THEN 'header' WHEN roster.player IS NOT NULL THEN 'roster'
         WHEN marker IS NOT NULL THEN 'marker'
         WHEN collector IS NOT NULL AND stage = 'showdown' THEN if(actor IS NULL, 'collection', 'both')
         WHEN actor IS NOT NULL THEN 'action' ELSE 'other' END AS kind
FROM lines LEFT JOIN roster USING (path, hand_no, line_no)"""

ROSTERS = f"""{WITH_LOGS} {LINE_CTES}
SELECT path, hand_no, line_no, hand_id, player, seat_number, seat, stack::DOUBLE AS chips_inicial FROM roster"""

ACTIONS = f"""{WITH_LOGS} {LINE_CTES}
SELECT path, hand_no, line_no, hand_id, stage, actor AS player, action, amount::DOUBLE AS amount
FROM lines WHERE actor IS NOT NULL"""

COLLECTIONS = f"""{WITH_LOGS} {LINE_CTES}
SELECT path, hand_no, line_no, hand_id, stage, collector AS winner, figure::DOUBLE AS chips_won,
    stage = 'showdown' AS counted,
    EXISTS (FROM roster r WHERE (r.path, r.hand_no, r.player) = (l.path, l.hand_no, l.collector)
            AND r.line_no < l.line_no) AS seated
FROM lines l WHERE collector IS NOT NULL"""

ACTION_LOG = f"{WITH_LOGS} {LOG_CTES} SELECT * FROM parsed"

RECONCILED_POTS = rf"""{WITH_LOGS} {LINE_CTES},
stated AS (
    SELECT path, hand_no, first(regexp_extract(
        line, '^Total pot \$(\d+(?:\.\d+)?) \| Rake \$(\d+(?:\.\d+)?)', ['pot', 'rake']) ORDER BY line_no) AS found
    FROM lines WHERE stage = 'summary' AND regexp_matches(line, '^Total pot \$\d+(\.\d+)? \| Rake \$\d')
    GROUP BY ALL),
paid AS (
    SELECT path, hand_no, sum(figure::DECIMAL(18, 2)) AS paid_out
    FROM lines WHERE stage = 'showdown' AND collector IS NOT NULL GROUP BY ALL)
SELECT path, hand_no, hand_id, found.pot::DECIMAL(18, 2) AS total_pot, found.rake::DECIMAL(18, 2) AS rake,
    coalesce(paid_out, 0)::DECIMAL(18, 2) AS collected, (total_pot - rake - collected)::DECIMAL(18, 2) AS gap,
    CASE WHEN total_pot IS NULL THEN 'no_summary' WHEN gap = 0 THEN 'balanced'
         WHEN paid_out IS NULL THEN 'no_winner' ELSE 'unbalanced' END AS status
FROM accepted LEFT JOIN stated USING (path, hand_no) LEFT JOIN paid USING (path, hand_no)"""

AUDITED_AMOUNTS = rf"""{WITH_LOGS} {LINE_CTES},
chosen AS (
    SELECT path, hand_no, hand_id FROM accepted
    QUALIFY row_number() OVER (PARTITION BY hand_id ORDER BY path, hand_no) = 1),
written AS (
    SELECT path, hand_no, line_no, 'seat' AS kind, stack AS figure FROM roster
    UNION ALL SELECT path, hand_no, line_no, 'stake', regexp_extract(
        action, '^(?:posts small blind|posts big blind|calls|bets|raises \$\d+(?:\.\d+)? to) \$(\d+(?:\.\d+)?)', 1)
    FROM lines WHERE stage IN ('preflop', 'flop', 'turn', 'river')
    UNION ALL SELECT path, hand_no, line_no, 'returned',
        regexp_extract(line, '^Uncalled bet \(\$(\d+(?:\.\d+)?)\) returned to .', 1) FROM lines
    UNION ALL SELECT path, hand_no, line_no, 'collected', figure FROM lines WHERE stage <> 'summary'),
figures AS (SELECT *, try_cast(figure AS DECIMAL(18, 2)) AS fitted FROM written WHERE figure <> '')
SELECT path, hand_no, hand_id, count(*) AS n_figures, max(fitted) AS largest, count(*) - count(fitted) AS n_oversized,
    min(line_no) FILTER (fitted IS NULL) AS oversized_line_no,
    bool_and(fitted IS NOT NULL OR kind = 'seat') AS in_results,
    bool_and(fitted IS NOT NULL OR kind = 'collected') AS in_replay
FROM figures JOIN chosen USING (path, hand_no) GROUP BY path, hand_no, hand_id"""

TRUE_NET_RESULTS = rf"""{WITH_LOGS} {LINE_CTES},
chosen AS (
    SELECT path, hand_no FROM accepted QUALIFY row_number() OVER (PARTITION BY hand_id ORDER BY path, hand_no) = 1),
own AS (SELECT * FROM lines SEMI JOIN chosen USING (path, hand_no)),
stakes AS (
    SELECT hand_id, actor AS player, stage, line_no,
        nullif(regexp_extract(action, '^(?:posts small blind|posts big blind|calls|bets) \$(\d+(?:\.\d+)?)', 1), '')
            ::DECIMAL(18, 2) AS added,
        nullif(regexp_extract(action, '^raises \$\d+(?:\.\d+)? to \$(\d+(?:\.\d+)?)', 1), '')::DECIMAL(18, 2) AS raised
    FROM own WHERE stage IN ('preflop', 'flop', 'turn', 'river') AND actor IS NOT NULL),
payments AS (
    SELECT hand_id, player, sum(coalesce(added, raised)) AS staked FROM stakes s
    WHERE NOT EXISTS (
        FROM stakes later WHERE (later.hand_id, later.player, later.stage) = (s.hand_id, s.player, s.stage)
            AND later.line_no > s.line_no AND later.raised IS NOT NULL)
    GROUP BY ALL),
refunds AS (
    SELECT hand_id, found.name AS player, sum(found.figure::DECIMAL(18, 2)) AS refunded
    FROM (SELECT hand_id, regexp_extract(
        line, '^Uncalled bet \(\$(\d+(?:\.\d+)?)\) returned to (.+)$', ['figure', 'name']) AS found FROM own)
    WHERE found.name <> '' GROUP BY ALL),
winnings AS (
    SELECT hand_id, collector AS player, sum(figure::DECIMAL(18, 2)) AS taken
    FROM own WHERE stage <> 'summary' GROUP BY ALL)
SELECT player, count(*) AS n_hands, coalesce(sum(staked), 0)::DECIMAL(18, 2) AS paid,
    coalesce(sum(refunded), 0)::DECIMAL(18, 2) AS returned, coalesce(sum(taken), 0)::DECIMAL(18, 2) AS collected,
    (collected + returned - paid)::DECIMAL(18, 2) AS net
FROM (SELECT DISTINCT hand_id, player FROM roster SEMI JOIN chosen USING (path, hand_no))
LEFT JOIN payments USING (hand_id, player) LEFT JOIN refunds USING (hand_id, player)
LEFT JOIN winnings USING (hand_id, player)
GROUP BY player"""

NEW_FILES = "SELECT path, strlen(text) AS length, modified FROM hand_logs ANTI JOIN log_manifest USING (path)"
