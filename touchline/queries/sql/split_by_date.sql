SELECT match_id, league_id, repaired_date AS match_date, result,
       CASE WHEN result IS NOT NULL AND repaired_date < DATE '2021-08-30' THEN 'trainable'
            WHEN result IS NULL AND repaired_date BETWEEN DATE '2021-08-30' AND DATE '2022-05-29' THEN 'pending'
            ELSE 'neither' END AS subset
FROM keyed_matches
