WITH measured AS (
    UNPIVOT (
        SELECT match_id, league_id, COLUMNS('^(home|away)_(ranking|pts|gd)$|_last5$|^hist_')::DOUBLE FROM match_features
    ) ON COLUMNS(* EXCLUDE (match_id, league_id)) INTO NAME feature VALUE x
), trained AS (
    SELECT feature, x FROM measured SEMI JOIN training_matches USING (match_id)
), awaited AS (
    SELECT league_id, feature, x FROM measured WHERE match_id IN (SELECT match_id FROM split_by_date WHERE subset = 'pending')
), pooled AS (
    SELECT league_id, feature, x, true AS is_pending FROM awaited
    UNION ALL
    SELECT league_id, feature, x, false FROM trained JOIN (SELECT DISTINCT league_id, feature FROM awaited) USING (feature)
), shares AS (
    SELECT *,
           count(*) FILTER (is_pending) OVER rising / count(*) FILTER (is_pending) OVER whole AS pending_share,
           count(*) FILTER (NOT is_pending) OVER rising / count(*) FILTER (NOT is_pending) OVER whole AS train_share,
           min(x) FILTER (NOT is_pending) OVER whole AS lowest, max(x) FILTER (NOT is_pending) OVER whole AS highest
    FROM pooled
    WINDOW whole AS (PARTITION BY league_id, feature), rising AS (PARTITION BY league_id, feature ORDER BY x)
)
SELECT league_id, feature, count(*) FILTER (NOT is_pending) AS n_train, count(*) FILTER (is_pending) AS n_pending,
       max(abs(pending_share - train_share)) AS distance,
       min(x) FILTER (train_share >= 0.5) AS train_median, min(x) FILTER (pending_share >= 0.5) AS pending_median,
       count(*) FILTER (x NOT BETWEEN lowest AND highest) AS n_outside
FROM shares
GROUP BY ALL
HAVING n_train > 0
