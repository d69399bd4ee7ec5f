-- Building block. Reads a relation named texts, which has a column named value.
SELECT *,
       CASE WHEN regexp_full_match(value, ' *[+-]?[0-9]+ *')
            THEN TRY_CAST(value AS BIGINT) END AS as_integer,
       CASE WHEN regexp_full_match(value, '\d{4}-\d\d-\d\d') AND value >= '0001'
            THEN TRY_CAST(value AS TIMESTAMP) END AS as_date
FROM texts
