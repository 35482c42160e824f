"""Queries over logged detections in DuckDB SQL. Names ending in ``_CTES`` are fragments of a WITH clause."""

WITH_FRAMES = (
    "WITH frames AS (SELECT DISTINCT ON (stream_id, frame_no) * FROM frame_detections),"
)

# Derive targets, streaks and regions from a relation named frames, using plain window functions over entire streams.
TRACKING_CTES = """
targets AS (
    SELECT *, list_filter(boxes, lambda box: box.cls = 13 AND isfinite(box.x1) AND isfinite(box.y1)
        AND isfinite(box.x2) AND isfinite(box.y2))[1] AS target, target IS NOT NULL AS hit
    FROM frames),
streaks AS (
    SELECT *, (sum(if(hit, 0, greatest(len(boxes), 1))) OVER (PARTITION BY stream_id, hits ORDER BY frame_no))::BIGINT
        AS misses
    FROM (SELECT *, count(target) OVER (PARTITION BY stream_id ORDER BY frame_no) AS hits FROM targets)),
offsets AS (
    SELECT *, sum(target.x1 - 2) OVER held AS x, sum(target.y1 - 2) OVER held AS y,
        last_value(target IGNORE NULLS) OVER held AS box
    FROM (
        SELECT *, count(*) FILTER (misses >= 5) OVER (PARTITION BY stream_id ORDER BY frame_no) AS resets
        FROM streaks)
    WINDOW held AS (PARTITION BY stream_id, resets ORDER BY frame_no)),
regions AS (
    SELECT stream_id, frame_no, hit, misses, coalesce(x, 0) AS x1, coalesce(y, 0) AS y1,
        coalesce(x + (box.x2 - box.x1) + 3, screen_width, 1920) AS x2,
        coalesce(y + (box.y2 - box.y1) + 5, screen_height, 1080) AS y2
    FROM offsets LEFT JOIN capture_streams USING (stream_id))"""

TARGET_BOXES = (
    f"{WITH_FRAMES} {TRACKING_CTES} SELECT stream_id, frame_no, target.* FROM targets"
)
MISS_STREAKS = f"{WITH_FRAMES} {TRACKING_CTES} SELECT stream_id, frame_no, hit, misses FROM streaks"
REGIONS = f"{WITH_FRAMES} {TRACKING_CTES} SELECT * FROM regions"

EPISODES = f"""{WITH_FRAMES} {TRACKING_CTES},
inside AS (
    SELECT *, resets - (misses >= 5)::INT AS attempt FROM offsets
    QUALIFY bool_or(hit) OVER (PARTITION BY stream_id, attempt ORDER BY frame_no))
SELECT stream_id, (row_number() OVER (PARTITION BY stream_id ORDER BY attempt))::INT AS episode_no,
    min(frame_no) AS first_frame, max(frame_no) AS last_frame, count(*) AS n_frames, count(target) AS n_hits,
    max(misses) >= 5 AS lost,
    (epoch_us(arg_max(captured_at, frame_no)) - epoch_us(arg_min(captured_at, frame_no))) / 1e6 AS seconds,
    avg(target.conf) FILTER (isfinite(target.conf)) AS mean_conf
FROM inside GROUP BY stream_id, attempt"""
