-- Columns of the stored training table in order, with Spark type names and the stored row count.
WITH d AS (SELECT row_number() OVER () AS position, column_name, column_type FROM (DESCRIBE train_impressions))
SELECT position::INTEGER AS position, column_name AS "column",
       CASE column_type WHEN 'VARCHAR' THEN 'string' WHEN 'FLOAT' THEN 'float' WHEN 'DOUBLE' THEN 'double'
                        WHEN 'TINYINT' THEN 'tinyint' WHEN 'SMALLINT' THEN 'smallint' WHEN 'INTEGER' THEN 'int'
                        WHEN 'BIGINT' THEN 'bigint' WHEN 'BOOLEAN' THEN 'boolean'
                        WHEN 'TIMESTAMP WITH TIME ZONE' THEN 'timestamp' WHEN 'TIMESTAMP' THEN 'timestamp_ntz'
                        ELSE lower(column_type) END AS data_type,
       (SELECT count(*) FROM train_impressions)::BIGINT AS rows
FROM d
