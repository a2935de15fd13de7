WITH counted AS (
    UNPIVOT (SELECT {'filled': count(COLUMNS(*)), 'total': count(*), 'kind': typeof(min(COLUMNS(*)))} FROM league_matches)
    ON COLUMNS(*) INTO NAME column_name VALUE c
)
SELECT column_name, CASE c.kind WHEN 'VARCHAR' THEN 'string' WHEN 'INTEGER' THEN 'int' ELSE lower(c.kind) END AS column_type,
       c.total AS n_rows, c.filled AS n_filled, n_rows - n_filled AS n_null, 100 * n_null / nullif(n_rows, 0) AS null_pct,
       (sum(n_null) OVER ())::BIGINT AS total_nulls, (row_number() OVER (ORDER BY n_null DESC, column_name))::INT AS null_rank
FROM counted
