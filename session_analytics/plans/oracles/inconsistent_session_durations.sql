-- Sessions whose events repeat different session lengths.
SELECT session_id, count(*) AS events, count(DISTINCT session_duration_seconds) AS durations,
       min(session_duration_seconds) AS min_duration_seconds, max(session_duration_seconds) AS max_duration_seconds
FROM raw_session_events GROUP BY 1 HAVING count(DISTINCT session_duration_seconds) >= 2
