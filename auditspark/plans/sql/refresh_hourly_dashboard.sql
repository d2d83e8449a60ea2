-- Events, users and addresses per feed, hour and type, computed from all events at once.
WITH /*events*/
timed AS (SELECT * FROM std WHERE event_time IS NOT NULL)
SELECT vendor, date_trunc('hour', event_time) AS hour, event_type, count(*) AS events,
       count(DISTINCT lower(user_email)) AS users, count(DISTINCT source_ip) AS source_ips,
       max(CAST(ingest_time AS DATE)) AS refreshed_on
FROM timed
GROUP BY ALL
