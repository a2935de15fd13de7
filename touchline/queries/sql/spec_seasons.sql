SELECT model_id, training_seasons,
       CASE WHEN NOT contains(spec, ':') THEN [spec]
            WHEN spec SIMILAR TO '[0-9]{1,4}:[0-9]{1,4}'
            THEN [y || '-' || (y + 1) FOR y IN generate_series(split_part(spec, ':', 1)::INT, split_part(spec, ':', 2)::INT)] END AS seasons
FROM (SELECT *, trim(training_seasons, ' ') AS spec FROM model_specs)
