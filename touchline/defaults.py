"""Defaults for the match archive. Each can be overridden through a job parameter."""

from datetime import date

TOP_DIVISION = 1

# The season in progress when the archive was scraped, the scrape date, and the
# season's last scheduled date.
CURRENT_SEASON = "2021-2022"
CUTOFF_DATE = date(2021, 8, 30)
SEASON_END = date(2022, 5, 29)

TRAINING_SEASONS = "2010:2020"
SEED = 42
