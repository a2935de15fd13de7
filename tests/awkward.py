"""Small synthetic tables with a deliberately high proportion of edge cases.

All names, scores and malformed lines are fictional test data.
"""

import random
from datetime import date, datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from touchline.keys import FIXTURE_KEY
from touchline.sources.schemas import TABLE_SCHEMAS
from touchline.sources.tables import table_path

TEAM_NAMES = [
    "Alton",
    "Altham",
    "Real SD Alton",
    "FC Real Bree",
    "Cole_B",
    "Real Madrone",
]
EDGE_CASE_TEAM_NAMES = [
    None,
    "",
    "alton",
    "Alton ",
    "Straße",
    "Zoë",
    "Zoë",
    "Ａx",
    "\U0001f600 FC",
    'Say, "hi"\\',
    "x" * 300,
]
SEASONS = [
    "1935-1936",
    "2013-2014",
    "2014-2015",
    "2018-2019",
    "2019-2020",
    "2020-2021",
    "2021-2022",
]
EDGE_CASE_SEASONS = [
    None,
    "",
    "n/a",
    "2019/20",
    "2019",
    " 2020 -21",
    "Season 2019-2020",
    "999999999",
    "1234567890",
    "2019\n",
]
EDGE_CASE_SCORES = [
    None,
    "",
    " 02 : 1 ",
    "x:1",
    "3",
    "2:",
    "1:2:3",
    "ppd.",
    "1000:0",
    "999:0",
    "1:0\n",
    "١:٢",
    "-1:0",
]
EDGE_CASE_SCORES += ['void, "see report"\r\n' + "appeal " * 400]
EDGE_CASE_DATES = [
    None,
    "",
    "TBC",
    "2/30/29",
    "2/29/00",
    "1/1/25",
    "1/2/25",
    "5/29/22",
    "9/12/2020",
    "0/1/20",
    "9/5/20\n",
]
TIMES = ["4:30 PM", "16:30", "12:00 AM", "12:00 PM", "08:05 AM", "0:00"]
EDGE_CASE_TIMES = [None, "25:00", "13:30 PM", "4:30 pm", "0:30 AM"]
EDGE_CASE_NUMBERS = [None, 0, -1, 2**31 - 1]

CSV_LINES = [
    "season,division,matchday,date,time,home_team,away_team,score",
    "2020-2021,1,1,9/12/20,4:30 PM,Alton,Bree,2:0",
    '2020-2021,"01",002,,"","Say, ""hi""", Bree ,"a\nb"',
    '2020-2021,1,1,,,"""",",",',
    "2020-2021,1,1,,,Alton,Bree,2:0\n",
    '2020-2021,1,1,,,Alton,Bree,"' + 'long ""note"" ' * 5000 + '"',
    ",1,1,,,Alton,Bree,",
    ",,,,,,,",
    "2020-2021,1,1,,,Alton,Bree",
    "2020-2021,1,1,,,Alton,Bree,2:0,extra",
    '2020-2021,1,1,,,Alton,Bree,"2:',
    '2020-2021,1,1,,,Al"ton,Bree,2:0',
    '2020-2021,1,1,,,"Alton"x,Bree,2:0',
    "2020-2021, 1,1,,,Alton,Bree,2:0",
    "2020-2021,1,1234567890,,,Alton,Bree,2:0",
    "<p>page not available</p>",
    " ",
    "",
    None,
]


class _TestDataGenerator(random.Random):
    def mostly(self, default, edge_cases: list, edge_case_rate: float = 0.08):
        return self.choice(edge_cases) if self.random() < edge_case_rate else default

    def version(self) -> dict:
        match_date = f"{self.randint(1, 12)}/{self.randint(1, 3):0{self.randint(1, 2)}}/{self.choice([20, 21])}"
        return {
            "match_date": self.mostly(match_date, EDGE_CASE_DATES),
            "match_time": self.choice(TIMES + EDGE_CASE_TIMES),
            "score": self.mostly(
                f"{self.randint(0, 3)}:{self.randint(0, 2)}", EDGE_CASE_SCORES, 0.2
            ),
        }

    def fixture(self) -> dict:
        return {
            "league_id": self.choice([1, 1, 1, 2, -7]),
            "season": self.mostly(self.choice(SEASONS), EDGE_CASE_SEASONS, 0.2),
            "division": self.mostly(self.randint(1, 2), EDGE_CASE_NUMBERS, 0.04),
            "matchday": self.mostly(self.randint(1, 8), EDGE_CASE_NUMBERS, 0.04),
            "home_team": self.mostly(self.choice(TEAM_NAMES), EDGE_CASE_TEAM_NAMES),
            "away_team": self.mostly(self.choice(TEAM_NAMES), EDGE_CASE_TEAM_NAMES),
            **self.version(),
        }

    def numbered(self, rows: list[dict], id_column: str) -> list[dict]:
        ids = self.sample(range(-(2**40), 2**40), len(rows))
        return [{**row, id_column: row_id} for row, row_id in zip(rows, ids)]


def generate_edge_case_tables(seed: int = 7) -> dict[str, list[dict]]:
    """Generate rows for every table. One hot fixture key, with varying scores, accounts for a third of the matches."""
    gen = _TestDataGenerator(seed)
    fixtures = [gen.fixture() for _ in range(600)]
    hot_key = dict(zip(FIXTURE_KEY, [1, "2019-2020", 1, 3, "Alton", "Cole_B"]))
    null_key_match = {**gen.fixture(), "league_id": 99, "season": None}
    matches = [
        *fixtures,
        *({**hot_key, **gen.version()} for _ in range(300)),
        null_key_match,
    ]

    updated_fixtures = [hot_key, *fixtures[:120], *(gen.fixture() for _ in range(40))]
    scrape_times = [
        datetime(2021, 10, 30) + timedelta(minutes=30 * step)
        for step in range(0, 150, 12)
    ]
    updates = [
        {
            **gen.choice(updated_fixtures),
            **gen.version(),
            "scraped_at": gen.choice(scrape_times),
        }
        for _ in range(400)
    ]
    updates = gen.numbered(
        [*updates, {**fixtures[300], "scraped_at": scrape_times[0]}], "update_id"
    )

    scheduled = [
        row
        for row in [*updated_fixtures, *fixtures]
        if None not in (row["season"], row["division"], row["matchday"])
    ]
    predictions = [
        {
            **gen.choice(scheduled),
            "pred": gen.choice("112Xx"),
            "confidence": gen.random(),
        }
        for _ in range(500)
    ]
    scored_fixtures = [
        {
            **gen.choice(scheduled),
            "model_id": gen.choice([1, 1, 2, 13]),
            "match_date": gen.choice([None, date(1929, 2, 10), date(2021, 9, 5)]),
            "prediction": gen.mostly(gen.randint(0, 1), [2, 3, -1]),
            "confidence": gen.mostly(
                gen.random(), [0.0, 0.3, 1.0, 1.5, -0.1, float("nan")]
            ),
        }
        for _ in range(300)
    ]
    requests = [
        {
            **gen.choice(scheduled),
            "matchday": gen.choice([None, 3, 5, 77]),
            "requested_at": gen.choice(scrape_times),
        }
        for _ in range(30)
    ]
    watchlists = [
        None,
        [],
        ["Alton", None, "Alton", "alton", "Nobody"],
        TEAM_NAMES * 20,
    ]
    specs = [
        "2010:2020",
        " 2019:2019 ",
        "2019/20",
        "2020:2010",
        "first:last",
        "1:2:3",
        "12345:12346",
        "",
    ]
    return {
        "league_matches": gen.numbered(matches, "match_id"),
        "match_updates": [*updates, *gen.sample(updates, 60)],
        "match_csv_lines": gen.numbered(
            [{"league_id": 1, "line_text": text} for text in CSV_LINES * 2], "line_id"
        ),
        "scored_fixtures": gen.numbered(scored_fixtures, "scored_id"),
        "stored_predictions": gen.numbered(predictions, "prediction_id"),
        "legacy_predictions": predictions[:20] * 2,
        "prediction_requests": gen.numbered(
            [*requests, *[{**requests[0], **hot_key}] * 3], "request_id"
        ),
        "team_watchlists": gen.numbered(
            [{"league_id": 1, "teams": teams} for teams in watchlists], "watchlist_id"
        ),
        "model_specs": [
            {"model_id": model_id, "training_seasons": spec}
            for model_id, spec in enumerate(specs, 1)
        ],
        "team_codes": [
            {"short_name": "MADRONE", "team_code": "RMA"},
            {"short_name": "STRASSE", "team_code": "ALT"},
        ],
    }


def to_arrow_table(name: str, rows: list[dict]) -> pa.Table:
    """Convert rows to an Arrow table using the schema of table ``name``."""
    return pa.Table.from_pylist(rows, to_arrow_schema(TABLE_SCHEMAS[name]))


def write_tables(data_dir: str, tables: dict[str, list[dict]]) -> str:
    """Write every table to ``data_dir`` as Parquet. Tables missing from ``tables`` are written empty."""
    for name in TABLE_SCHEMAS:
        pq.write_table(
            to_arrow_table(name, tables.get(name, [])), table_path(data_dir, name)
        )
    return data_dir
