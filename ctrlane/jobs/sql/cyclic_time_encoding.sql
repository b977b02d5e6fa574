-- Hour and weekday on the circle, periods 24 and 7.
WITH t AS (SELECT ID, any_value(hour) AS hour, any_value(day_of_week) AS dow FROM train_impressions GROUP BY ID),
x AS (SELECT ID, TRY_CAST(trim(hour) AS DOUBLE) AS h, TRY_CAST(trim(dow) AS DOUBLE) AS d FROM t)
SELECT ID, sin(2 * pi() * (((h % 24) + 24) % 24) / 24) AS Sin_hour, cos(2 * pi() * (((h % 24) + 24) % 24) / 24) AS Cos_hour,
       sin(2 * pi() * (((d % 7) + 7) % 7) / 7) AS Sin_dow, cos(2 * pi() * (((d % 7) + 7) % 7) / 7) AS Cos_dow
FROM x
