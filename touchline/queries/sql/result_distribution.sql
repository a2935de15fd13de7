SELECT league_id, ['1', '2', 'X'][code + 1] AS outcome, count(*) FILTER (result = code) AS n, 100 * n / count(*) AS pct
FROM played_matches, range(3) codes(code)
GROUP BY league_id, code
