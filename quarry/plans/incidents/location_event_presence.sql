WITH ev AS (SELECT e.id, e.event_type, i.location FROM incident_events e JOIN incidents i ON i.id = e.id),
pl AS (SELECT location, event_type, count(*) AS loc_rows, count(DISTINCT id) AS loc_incidents FROM ev GROUP BY 1, 2),
own AS (SELECT DISTINCT id, event_type FROM ev)
SELECT i.id, pl.event_type, pl.loc_rows::BIGINT AS loc_rows, pl.loc_incidents::BIGINT AS loc_incidents,
       (own.id IS NOT NULL)::INT AS own
FROM incidents i JOIN pl ON pl.location = i.location
LEFT JOIN own ON own.id = i.id AND own.event_type = pl.event_type
