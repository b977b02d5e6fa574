-- 80/20 split by a salted MD5 hash of the ID.
SELECT DISTINCT ID, (('0x' || substr(md5('split:' || ID), 1, 8))::UBIGINT % 1000) < 800 AS is_train FROM train_impressions
