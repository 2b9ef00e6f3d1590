-- Sessions whose events touch two or more UTC days.
WITH ev AS (SELECT session_id, CAST(timezone('UTC', event_time) AS DATE) AS d FROM raw_session_events)
SELECT session_id, min(d) AS first_date, max(d) AS last_date,
       CAST(count(DISTINCT d) AS INTEGER) AS dates, count(*) AS events
FROM ev GROUP BY 1 HAVING count(DISTINCT d) >= 2
