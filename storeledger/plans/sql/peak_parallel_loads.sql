-- uses: log
WITH ran AS (
  SELECT log_id, started_at, finished_at,
         unnest(generate_series(date_trunc('hour', started_at), finished_at - INTERVAL 1 MICROSECOND, INTERVAL 1 HOUR)) AS hour
  FROM log WHERE finished_at > started_at),
parts AS (SELECT hour, greatest(started_at, hour) AS a, least(finished_at, hour + INTERVAL 1 HOUR) AS b FROM ran),
at_starts AS (
  SELECT s.hour, s.a, count(*) AS running
  FROM (SELECT DISTINCT hour, a FROM parts) s JOIN parts p ON p.hour = s.hour AND p.a <= s.a AND p.b > s.a GROUP BY s.hour, s.a)
SELECT hour, (SELECT max(running) FROM at_starts x WHERE x.hour = parts.hour) AS peak,
       sum(date_diff('microsecond', a, b)) / 1e6 AS busy_seconds
FROM parts GROUP BY hour
