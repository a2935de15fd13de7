SELECT * FROM played_matches WHERE season IN (SELECT y || '-' || (y + 1) FROM range(2010, 2021) years(y))
