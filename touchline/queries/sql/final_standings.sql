SELECT * FROM league_tables WHERE season <> '2021-2022'
