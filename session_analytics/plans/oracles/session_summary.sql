-- One row per labelled session.
SELECT session_id, min(player_id) AS player_id, count(*) AS events,
       min(event_time) AS first_event_time, max(event_time) AS last_event_time,
       CAST(count(DISTINCT CAST(timezone('UTC', event_time) AS DATE)) AS INTEGER) AS dates,
       sum(stake_amount) AS stake_total, max(session_duration_seconds) AS max_duration_seconds
FROM raw_session_events GROUP BY 1
