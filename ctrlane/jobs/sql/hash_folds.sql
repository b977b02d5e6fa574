-- Five folds from the first 8 hex digits of MD5(ID).
SELECT DISTINCT ID, CAST(('0x' || substr(md5(ID), 1, 8))::UBIGINT % 5 AS INTEGER) AS fold FROM train_impressions
