"""Maintenance queries in DuckDB SQL. Each incremental job is expressed as the full rebuild it must match."""

from feltwork import schemas
from feltwork.queries.hands_sql import LOG_CTES, WITH_LOGS
from feltwork.queries.players_sql import ROW_TIME
from feltwork.queries.profiles_sql import BY_STAGE, PROFILE_CTES

# Hand logs after applying the latest update for each path.
WITH_UPDATED_LOGS = """WITH last_updates AS (
    SELECT * FROM log_updates QUALIFY row_number() OVER (PARTITION BY path ORDER BY modified DESC, update_id DESC) = 1),
logs AS (
    SELECT * FROM hand_logs ANTI JOIN last_updates USING (path)
    UNION ALL SELECT path, modified, text FROM last_updates WHERE text IS NOT NULL),"""

APPENDED_LOG = (
    f"{WITH_LOGS} {LOG_CTES} SELECT * FROM action_log UNION ALL SELECT * FROM parsed"
)

MERGED_LOG = f"""{WITH_LOGS} {LOG_CTES},
chosen AS (
    SELECT path, hand_no, hand_id FROM sourced JOIN logs USING (path) GROUP BY path, hand_no, hand_id, modified
    QUALIFY row_number() OVER (PARTITION BY hand_id ORDER BY count(*) DESC, modified DESC, path, hand_no) = 1)
SELECT * FROM action_log ANTI JOIN chosen USING (hand_id)
UNION ALL SELECT * EXCLUDE (path, hand_no, row_no) FROM sourced SEMI JOIN chosen USING (path, hand_no)"""

UPDATED_BY_STAGE = f"""{WITH_LOGS} {LOG_CTES},
earlier AS ({BY_STAGE}),
actions AS (SELECT * FROM action_log UNION ALL SELECT * FROM parsed), {PROFILE_CTES}
SELECT n.*,
    CASE WHEN o.n_hands IS NULL THEN 'inserted' WHEN n IS DISTINCT FROM o THEN 'updated'
         ELSE 'unchanged' END AS status
FROM by_stage n LEFT JOIN earlier o
    ON n.player IS NOT DISTINCT FROM o.player AND n.seat IS NOT DISTINCT FROM o.seat AND n.stage = o.stage"""

UPDATED_SOURCED_LOG = f"{WITH_UPDATED_LOGS} {LOG_CTES} SELECT * FROM sourced"

_COLUMN_STATS = " UNION ALL ".join(
    f"""SELECT '{name}' AS name, '{field.name}' AS column_name, {ordinal} AS column_no, count(*) AS n_rows,
    count(*) - count({field.name}) AS n_null,
    {f"count(DISTINCT {field.name})" if field.dataType == schemas.STRING else "NULL"}::BIGINT AS n_distinct,
    {"NULL" if field.dataType == schemas.STRING else f"coalesce(sum({field.name}), 0)"}::DOUBLE AS total FROM {name}"""
    for name, schema in [
        ("historia", schemas.ACTION_LOG),
        ("stages_reached", schemas.STAGES_REACHED),
        ("by_stage", schemas.BY_STAGE),
    ]
    for ordinal, field in enumerate(schema, 1)
)
EXPORTED_COLUMNS = f"WITH historia AS ({MERGED_LOG}), actions AS (FROM historia), {PROFILE_CTES} {_COLUMN_STATS}"

COMPACTION_REPORT = f"""
SELECT played_at::DATE AS day, sum(copies)::BIGINT AS rows_in, count(*) AS rows_out, count(DISTINCT hand_id) AS n_hands,
    min(played_at) AS first_at, max(played_at) AS last_at
FROM (SELECT *, {ROW_TIME} AS played_at FROM (SELECT *, count(*) AS copies FROM action_log GROUP BY ALL))
GROUP BY ALL"""

AUDIT_FINDINGS = """WITH kept AS (SELECT DISTINCT * FROM action_log),
stages AS (
    SELECT hand_id, list(sequential_number ORDER BY sequential_number) <> range(1, count(*) + 1) AS broken
    FROM kept GROUP BY hand_id, stage),
players AS (
    SELECT hand_id, count(DISTINCT seat) AS n_seats FROM kept WHERE player IS NOT NULL GROUP BY hand_id, player),
audited AS (
    SELECT hand_id, (SELECT count(*) FROM action_log a WHERE a.hand_id = kept.hand_id) AS n_rows, count(*) AS n_kept,
        count(DISTINCT (stakes_sb, stakes_bb, date_time, table_name, button_seat)) AS n_headers,
        (SELECT count(*) FROM stages s WHERE s.hand_id = kept.hand_id AND broken) AS n_broken_stages,
        count(*) FILTER (player IS NULL OR seat IS NULL) AS n_unseated, count(*) FILTER (chips < 0) AS n_negative,
        (SELECT count(*) FROM players p WHERE p.hand_id = kept.hand_id AND n_seats > 1) AS n_double_seated,
        coalesce(max(chips_won) > 0, false) AS has_winner
    FROM kept GROUP BY hand_id)
SELECT hand_id, n_rows, n_rows - n_kept AS n_repeats, * EXCLUDE (hand_id, n_rows, n_kept) FROM audited
WHERE n_headers > 1 OR NOT has_winner OR n_repeats + n_broken_stages + n_unseated + n_negative + n_double_seated > 0"""
