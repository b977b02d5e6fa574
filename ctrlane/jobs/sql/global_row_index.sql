-- Consecutive numbers by event time (nulls last), then ID.
WITH t AS (SELECT ID, any_value(event_time)::TIMESTAMP AS event_time FROM train_impressions GROUP BY ID)
SELECT ID, event_time, row_number() OVER (ORDER BY event_time ASC NULLS LAST, ID) - 1 AS row_index FROM t
