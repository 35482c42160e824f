"""DuckDB reference SQL for the coaching queries. Names ending in ``_CTES`` are fragments of a WITH clause."""

from feltwork.queries.players_sql import PLAY_CTES
from feltwork.queries.profiles_sql import PROFILE_CTES, WITH_ACTIONS


def _render_template_sql(template_name: str, *placeholders: str) -> str:
    """Return a SQL expression that fills a stored template's placeholders from the columns of the same name."""
    when_clauses = " ".join(
        f"WHEN '{{{name}}}' THEN {name}::VARCHAR" for name in placeholders
    )
    return f"array_to_string(list_transform({template_name}, lambda piece: CASE piece {when_clauses} ELSE piece END), '')"


# Defines the single-row `wording` CTE, with each template tokenized into placeholders and single characters.
TEMPLATE_CTES = r"""
template_pieces AS (
    SELECT template_name, regexp_extract_all(template, '(?s)\{\w+\}|.') AS pieces FROM prompt_templates),
wording AS (
    FROM template_pieces PIVOT (any_value(pieces)
        FOR template_name IN ('quick_advice', 'spot_question', 'stats_advice', 'opponent_advice')))"""

# Normalize the payload to strict JSON token by token, then parse it with the JSON functions.
REPLY_CTES = r"""
cut AS (
    SELECT *, nullif(regexp_extract(reply, '(?s)(.+)player_info = ', 1), '') AS situation,
        nullif(replace(regexp_extract(reply, '(?s)player_info = (\{.+\})', 1), chr(10), ''), '') AS payload,
        row_number() OVER (PARTITION BY snapshot_id ORDER BY received_at DESC, reply_id DESC) = 1 AS is_current
    FROM (SELECT DISTINCT * FROM model_replies)),
documents AS (
    SELECT reply_id, try_cast(array_to_string(list_transform(
        regexp_extract_all(payload, '(?s)"(?:[^"\\]|\\.)*"|''(?:[^''\\]|\\.)*''|None|,\s*[\]}]|.'),
        lambda token: CASE
            WHEN token = 'None' THEN 'null'
            WHEN length(token) = 1 OR token[1] = ',' THEN token[-1]
            ELSE '"' || coalesce(array_to_string(list_transform(regexp_extract_all(token[2:-2], '(?s)\\?.'),
                lambda letter: CASE letter WHEN '\''' THEN '''' WHEN '"' THEN '\"' ELSE letter END), ''), '') || '"'
        END), '') AS JSON) AS document
    FROM cut),
members AS MATERIALIZED (
    SELECT reply_id, key, min(id) AS place, arg_max(value, id) AS value, arg_max(type, id) AS type
    FROM documents, json_each(document) GROUP BY reply_id, key),
shapes AS (
    SELECT reply_id,
        CASE WHEN count(*) FILTER (key IN ('player', 'stage', 'seat') AND type = 'ARRAY') = 3 THEN 'by_column'
             WHEN count(*) FILTER (type <> 'OBJECT') = 0 THEN 'by_name' END AS shape,
        count(DISTINCT json_array_length(value)) FILTER (key IN ('player', 'stage', 'seat')) > 1 AS unequal
    FROM documents LEFT JOIN members USING (reply_id) WHERE document IS NOT NULL GROUP BY reply_id),
cells AS MATERIALIZED (
    SELECT reply_id, shape, m.key AS outer_key, place, c.key AS inner_key,
        last(c.type ORDER BY c.id) AS type, last(c.value ->> '$' ORDER BY c.id) AS text
    FROM members m JOIN shapes USING (reply_id), json_each(m.value) c
    WHERE if(shape = 'by_column', m.key IN ('player', 'stage', 'seat'), c.key IN ('game_phase', 'table_position'))
    GROUP BY reply_id, shape, m.key, place, c.key),
decoded AS MATERIALIZED (
    SELECT cut.*, shape,
        CASE WHEN reply IS NULL THEN 'no_reply' WHEN payload IS NULL THEN 'no_payload'
             WHEN situation IS NULL THEN 'no_situation'
             WHEN shape IS NULL OR reply_id IN (SELECT reply_id FROM cells WHERE type NOT IN ('VARCHAR', 'NULL'))
                 THEN 'bad_payload'
             WHEN shape = 'by_column' AND unequal THEN 'unequal_lists' END AS fault
    FROM cut LEFT JOIN shapes USING (reply_id)),
listed AS MATERIALIZED (
    SELECT reply_id, entry_no::INT AS entry_no, snapshot_id, shape, player, stage, seat, is_current, situation
    FROM (
        SELECT reply_id, inner_key::INT AS entry_no, max(text) FILTER (outer_key = 'player') AS player,
            max(text) FILTER (outer_key = 'stage') AS stage, max(text) FILTER (outer_key = 'seat') AS seat
        FROM cells WHERE shape = 'by_column' GROUP BY reply_id, inner_key
        UNION ALL
        SELECT reply_id, row_number() OVER (PARTITION BY reply_id ORDER BY place) - 1, key,
            max(text) FILTER (inner_key = 'game_phase'), max(text) FILTER (inner_key = 'table_position')
        FROM members JOIN shapes USING (reply_id) LEFT JOIN cells USING (reply_id, place)
        WHERE shapes.shape = 'by_name' GROUP BY reply_id, place, key
    ) JOIN decoded USING (reply_id) WHERE fault IS NULL),
verdicts AS (
    SELECT snapshot_id, player, stage, seat, count(*) AS n_entries,
        CASE WHEN player IS NULL THEN 'no_name' WHEN player = hero THEN 'hero'
             WHEN coalesce(stage, '') NOT IN ('preflop', 'flop', 'turn', 'river') THEN 'bad_stage'
             WHEN coalesce(seat, '') NOT IN ('BTN', 'SB', 'BB', 'UTG', 'MP', 'HJ') THEN 'bad_seat'
             ELSE 'opponent' END AS verdict
    FROM listed LEFT JOIN screenshots USING (snapshot_id) WHERE is_current
    GROUP BY snapshot_id, player, stage, seat, hero),
opponents AS (SELECT snapshot_id, player, stage, seat FROM verdicts WHERE verdict = 'opponent'),
descriptions AS (
    SELECT snapshot_id, hero,
        CASE WHEN hero IS NULL THEN 'null_slot' WHEN reply IS NULL THEN 'no_reply' ELSE fault END AS error,
        CASE WHEN error IS NULL THEN d.situation END AS situation
    FROM screenshots LEFT JOIN (FROM decoded WHERE is_current) d USING (snapshot_id) WHERE path LIKE '%.png')"""

PLAYER_STATS_CTES = f"""{PROFILE_CTES},
records AS (
    SELECT player, seat, sum(stage_reached)::BIGINT AS n_plays, sum(n_raises)::BIGINT AS n_raises,
        sum(hands_won)::BIGINT AS n_wins
    FROM stages_reached GROUP BY player, seat)"""

_REQUEST_FIELDS = ("hero", "player", "stage", "seat", "play")
_CONTEXT_FIELDS = ("n_plays", "n_raises", "n_wins", "situation")

SCREENSHOT_CTES = f"""{TEMPLATE_CTES},
pictures AS (
    SELECT snapshot_id, path, 'data:image/jpeg;base64,' || to_base64(content) AS data_url,
        CASE WHEN hero IS NOT NULL THEN {_render_template_sql("quick_advice", "hero")} END AS prompt
    FROM screenshots, wording WHERE path LIKE '%.png')"""

CHAT_REQUESTS = f"""WITH {SCREENSHOT_CTES}
SELECT snapshot_id, data_url, prompt,
    CASE WHEN prompt IS NOT NULL
        THEN json_object('model', 'gpt-4o', 'messages', [json_object('role', 'user', 'content', [
        json_object('type', 'text', 'text', prompt),
        json_object('type', 'image_url', 'image_url', json_object('url', data_url))])])::VARCHAR END AS request
FROM pictures"""

RENDERED_PROMPTS = f"""WITH {TEMPLATE_CTES},
requests AS (
    SELECT DISTINCT *, nullif(concat_ws(',', if(hero IS NULL, 'hero', NULL), if(play IS NULL, 'play', NULL),
        if(player IS NULL, 'player', NULL), if(seat IS NULL, 'seat', NULL), if(stage IS NULL, 'stage', NULL)), '')
            AS missing
    FROM advice_requests)
SELECT request_id, CASE WHEN missing IS NULL THEN {_render_template_sql("spot_question", *_REQUEST_FIELDS)} END AS prompt, missing
FROM requests, wording"""

COMPLETED_REQUESTS = f"""
SELECT request_id, CASE WHEN md5(prompt) NOT LIKE '0%' THEN md5(prompt) END AS reply,
    CASE WHEN prompt IS NULL THEN 'null_slot' WHEN reply IS NULL THEN 'model_failed' END AS error
FROM ({RENDERED_PROMPTS})"""

SPLIT_REPLIES = f"WITH {REPLY_CTES} SELECT reply_id, snapshot_id, situation, payload, fault FROM decoded"
REPLY_PLAYERS = (
    f"WITH {REPLY_CTES} SELECT * EXCLUDE (is_current, situation) FROM listed"
)
PLAYERS_BY_NAME = (
    f"SELECT * EXCLUDE (shape) FROM ({REPLY_PLAYERS}) WHERE shape = 'by_name'"
)
PLAYERS_BY_COLUMN = (
    f"SELECT * EXCLUDE (shape) FROM ({REPLY_PLAYERS}) WHERE shape = 'by_column'"
)
OPPONENT_VERDICTS = f"WITH {REPLY_CTES} SELECT * FROM verdicts"

REPLY_QUALITY = f"""WITH {REPLY_CTES}
SELECT day, outcome, count(*) AS n_replies, count(*) / sum(count(*)) OVER (PARTITION BY day) AS share,
    count(*) FILTER (NOT is_current) AS n_superseded,
    median((epoch_us(received_at) - epoch_us(taken_at)) / 1e6) AS median_seconds
FROM (SELECT *, make_timestamp(epoch_us(received_at))::DATE AS day, coalesce(fault, 'readable') AS outcome FROM decoded)
LEFT JOIN screenshots USING (snapshot_id) GROUP BY day, outcome"""

OPPONENT_STAGE_STATS = f"""{WITH_ACTIONS} {PROFILE_CTES}, {REPLY_CTES}
SELECT snapshot_id, by_stage.* FROM by_stage JOIN opponents USING (player, seat, stage)"""

OPPONENT_REACH_STATS = f"""{WITH_ACTIONS} {PROFILE_CTES}, {REPLY_CTES}
SELECT snapshot_id, stages_reached.*, stage FROM stages_reached JOIN opponents USING (player, seat)"""

STATS_AS_OF = f"""WITH {PLAY_CTES}
SELECT request_id, count(DISTINCT hand_id) AS n_plays, count(*) FILTER (action LIKE '%raises%') AS n_raises,
    count(DISTINCT hand_id) FILTER (chips_won > 0) AS n_wins, max(played_at) AS last_played_at
FROM (SELECT DISTINCT * FROM advice_requests) r LEFT JOIN (FROM action_log JOIN times USING (hand_id)) h
    ON h.player = r.player AND h.seat = r.seat AND epoch_us(played_at) <= epoch_us(asked_at) - 300000000
GROUP BY request_id"""

# DuckDB's levenshtein counts bytes, so both names are first re-encoded with one byte per character.
MATCHED_NAMES = f"""WITH {PLAY_CTES}, {REPLY_CTES},
forms AS (
    SELECT player, count(hand_id) AS n_hands,
        translate(trim(player, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS form
    FROM (SELECT player, hand_id FROM played UNION ALL SELECT player, NULL FROM listed WHERE player IS NOT NULL)
    GROUP BY player),
compared AS (
    SELECT n.player AS name, k.player, k.n_hands, levenshtein(
        translate(n.form, n.form || k.form, alphabet), translate(k.form, n.form || k.form, alphabet))::INT AS distance
    FROM (SELECT *, (SELECT string_agg(chr(code::INT), '') FROM range(1, 128) t(code)) AS alphabet FROM forms) n
    JOIN forms k ON n.n_hands = 0 AND k.n_hands > 0 AND abs(length(n.form) - length(k.form)) <= 1
        AND levenshtein(n.form, k.form) <= 4)
SELECT name, first(c.player ORDER BY distance, c.n_hands DESC, c.player) AS player, min(distance) AS distance,
    count(distance) AS n_candidates
FROM (SELECT player AS name FROM forms WHERE n_hands = 0) LEFT JOIN (FROM compared WHERE distance <= 1) c USING (name)
GROUP BY name"""

ALIGNED_SCREENSHOTS = f"""WITH {PLAY_CTES}, {REPLY_CTES},
matched AS (
    SELECT snapshot_id, hand_id, (epoch_us(taken_at) - epoch_us(played_at)) // 1000000 AS lag_seconds
    FROM screenshots LEFT JOIN (FROM played JOIN times USING (hand_id))
        ON player = hero AND epoch_us(taken_at) - epoch_us(played_at) BETWEEN 0 AND 180000000
    QUALIFY row_number() OVER (PARTITION BY snapshot_id ORDER BY played_at DESC, hand_id DESC) = 1)
SELECT snapshot_id, m.hand_id, lag_seconds, count(DISTINCT l.player) AS n_listed,
    CASE WHEN m.hand_id IS NOT NULL THEN count(DISTINCT s.player) END AS n_present,
    CASE WHEN m.hand_id IS NOT NULL THEN count(DISTINCT s.player) FILTER (s.seat = l.seat) END AS n_placed
FROM matched m LEFT JOIN (FROM listed WHERE is_current) l USING (snapshot_id)
LEFT JOIN seated s ON s.hand_id = m.hand_id AND s.player = l.player
GROUP BY snapshot_id, m.hand_id, lag_seconds"""

TABLE_DESCRIPTIONS = f"""WITH {REPLY_CTES}
SELECT d.snapshot_id, situation, player, stage, seat, error
FROM descriptions d LEFT JOIN opponents o ON o.snapshot_id = d.snapshot_id AND error IS NULL"""

REQUEST_ADVICE = f"""{WITH_ACTIONS} {PLAYER_STATS_CTES}, {REPLY_CTES}, {TEMPLATE_CTES},
briefed AS (
    SELECT r.*, coalesce(n_plays, 0) AS n_plays, coalesce(n_raises, 0) AS n_raises, coalesce(n_wins, 0) AS n_wins,
        md5(d.situation) AS situation,
        CASE WHEN d.situation IS NULL THEN 'no_description'
             WHEN hero || player || stage || seat || play IS NULL THEN 'null_slot' END AS error
    FROM (SELECT DISTINCT * FROM advice_requests) r LEFT JOIN records USING (player, seat)
    LEFT JOIN (FROM decoded WHERE is_current AND fault IS NULL) d USING (snapshot_id))
SELECT request_id, snapshot_id, player, n_plays, n_raises, n_wins,
    CASE WHEN error IS NULL THEN situation END AS current_situation,
    CASE WHEN error IS NULL THEN md5({_render_template_sql("stats_advice", *_REQUEST_FIELDS, *_CONTEXT_FIELDS)}) END AS optimal_move, error
FROM briefed, wording"""

OPPONENT_ADVICE = f"""{WITH_ACTIONS} {PLAYER_STATS_CTES}, {REPLY_CTES}, {TEMPLATE_CTES},
briefed AS (
    SELECT snapshot_id, hero, player, stage, seat, n_plays, records.n_raises, n_wins, raises_per_hand,
        md5(situation) AS situation
    FROM descriptions JOIN opponents USING (snapshot_id) JOIN records USING (player, seat)
    LEFT JOIN by_stage USING (player, seat, stage) WHERE error IS NULL)
SELECT snapshot_id, player, stage, seat, n_plays, n_raises, n_wins, raises_per_hand, situation AS current_situation,
    md5({_render_template_sql("opponent_advice", *_REQUEST_FIELDS[:-1], *_CONTEXT_FIELDS)}) AS optimal_move
FROM briefed, wording"""
