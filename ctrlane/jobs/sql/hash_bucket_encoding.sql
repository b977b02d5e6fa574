-- Category levels (null as __NA__) hashed into one million buckets.
SELECT DISTINCT ID,
  CAST(('0x' || substr(md5(coalesce(gender, '__NA__')), 1, 8))::UBIGINT % 1000000 AS INTEGER) AS gender_hash,
  CAST(('0x' || substr(md5(coalesce(age_group, '__NA__')), 1, 8))::UBIGINT % 1000000 AS INTEGER) AS age_group_hash,
  CAST(('0x' || substr(md5(coalesce(inventory_id, '__NA__')), 1, 8))::UBIGINT % 1000000 AS INTEGER) AS inventory_id_hash,
  CAST(('0x' || substr(md5(coalesce(day_of_week, '__NA__')), 1, 8))::UBIGINT % 1000000 AS INTEGER) AS day_of_week_hash,
  CAST(('0x' || substr(md5(coalesce(hour, '__NA__')), 1, 8))::UBIGINT % 1000000 AS INTEGER) AS hour_hash
FROM train_impressions
