WITH ev AS (
  SELECT id, count(*) AS n_events,
         list_sort(list_distinct(list(TRY_CAST(regexp_extract(event_type, '^event_type (\d+)$', 1) AS INT)))) AS nums
  FROM incident_events GROUP BY id)
SELECT i.id, coalesce(ev.n_events, 0)::BIGINT AS n_events,
       coalesce(ev.nums[1], -1)::INT AS e1, coalesce(ev.nums[2], -1)::INT AS e2,
       coalesce(ev.nums[3], -1)::INT AS e3, coalesce(ev.nums[4], -1)::INT AS e4,
       coalesce(ev.nums[5], -1)::INT AS e5
FROM incidents i LEFT JOIN ev ON ev.id = i.id
