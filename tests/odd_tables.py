"""Small input tables of edge cases. All rows, including the malformed ones, are synthetic."""

import json
import math
import random
from datetime import date, datetime, timedelta
from itertools import count, product
from pathlib import Path

from marketvane.columns import DAILY_SERIES, FEATURE_COLUMNS, LEVELS, MONTHLY_SERIES
from tests.support import read_sample_table, write_table

EDGE_CASE_NUMBERS = [
    None,
    "",
    ".",
    "NaN",
    "Infinity",
    "1d",
    "1e999",
    "4%",
    "0",
    "-3",
    " .5 ",
    "1,200",
    "7\n",
]
EDGE_CASE_DATES = [
    None,
    "",
    "2023-02-30",
    "13/01/2023",
    "2023-1-5",
    "20230105",
    "2023-06",
    "0000-01-01",
]
MISSING_VALUES = [None, math.nan, math.inf, -math.inf]
DAYS = [date(2023, 8, 1) + timedelta(days=n) for n in range(270)]
WEEKDAYS = [day for day in DAYS if day.weekday() < 5]
MONTHS = [date(year, month, 1) for year in (2022, 2023, 2024) for month in range(1, 13)]
SCENARIO = dict(zip(LEVELS, [1710.5, 3900, 21.25, 99, 2.5, 9100, 24.5, 66]))


def write_input_tables(data_dir: Path) -> str:
    """Write every input table to `data_dir`."""
    builders = {
        "daily_quotes": daily_quotes,
        "monthly_releases": monthly_releases,
        "raw_files": raw_files,
        "feature_history": feature_history,
        "score_log": score_log,
        "predict_requests": predict_requests,
        "scenario_uploads": scenario_uploads,
    }
    for table_name, build_rows in builders.items():
        write_table(data_dir, table_name, build_rows(random.Random(table_name)))
    return copy_sample_model(data_dir)


def copy_sample_model(data_dir: Path) -> str:
    """Copy the sample model to `data_dir`."""
    write_table(data_dir, "model_features", read_sample_table("model_features"))
    return write_table(data_dir, "model_trees", read_sample_table("model_trees"))


def daily_quotes(rng: random.Random) -> list[dict]:
    """Generate quotes for four markets: complete, no silver, core series only, and invalid only."""
    series_by_market = {
        1: [*DAILY_SERIES, "treasury_2y", "cpi", "Gold"],
        2: ["gold", "sp500", "vix"],
        -3: ["gold", "sp500", "silver"],
    }
    rows = []
    for market_id, series_names in series_by_market.items():
        for series in series_names:
            for day in DAYS if series == "vix" else WEEKDAYS[30 * (series == "oil") :]:
                for _ in range(rng.choices([0, 1, 2, 3], [2, 90, 6, 2])[0]):
                    date_text = rng.choice(
                        [f"{day}", f"{day:%m/%d/%Y}", f" {day:%-m/%-d/%Y}"]
                    )
                    price_text = f"{rng.uniform(900, 1100):,.2f}"
                    rows.append(
                        {
                            "market_id": market_id,
                            "series": series,
                            "date_text": _maybe_replace(
                                rng, date_text, EDGE_CASE_DATES
                            ),
                            "price_text": _maybe_replace(
                                rng, price_text, EDGE_CASE_NUMBERS
                            ),
                            "volume_text": rng.choice([None, "", "12.5K", "300"]),
                            "change_text": rng.choice(
                                [None, "", "-1.5%", "0.25", "%", "n/a"]
                            ),
                            "received_at": _add_days(day, rng.choice([0, 0, 1, 200])),
                        }
                    )
    rows.append(
        {"market_id": 4, "series": "gold", "received_at": _add_days(DAYS[0], 0)}
    )
    return _add_ids_and_duplicates(rng, rows, "line_id")


def monthly_releases(rng: random.Random) -> list[dict]:
    days = [*MONTHS, date(2023, 2, 28), date(2024, 2, 29), date(2023, 11, 15)]
    rows = [
        {
            "market_id": market_id,
            "series": series,
            "observation_date": _maybe_replace(
                rng, f"{day}", [*EDGE_CASE_DATES, f"{day:%m/%d/%Y}"], 0.1
            ),
            "value_text": _maybe_replace(
                rng, f"{rng.uniform(90, 110):.1f}", EDGE_CASE_NUMBERS, 0.15
            ),
            "received_at": _add_days(day, rng.choice([-3, 40, 40, 300])),
        }
        for market_id in (1, 2, 9)
        for series in (*MONTHLY_SERIES, "gold")
        for day in days
        for _ in range(rng.choice([0, 1, 1, 1, 2, 3]))
    ]
    return _add_ids_and_duplicates(rng, rows, "release_id")


def make_series_csv(rng: random.Random, series: str) -> str:
    """Generate the text of a well-formed CSV download for one series."""
    if series in MONTHLY_SERIES:
        lines = [f"{month},{rng.uniform(90, 110):.1f}" for month in MONTHS]
        return "\n".join(["observation_date,FIGURE", *lines])
    days = [*reversed(WEEKDAYS), WEEKDAYS[40]]
    lines = [
        f'{day:%m/%d/%Y},"{rng.uniform(900, 1100):,.2f}",1,2.5K,0.5%' for day in days
    ]
    return "\r\n".join(["\ufeffDate,Price,Open,Vol.,Change %", *lines, "unknown,-", ""])


def raw_files(rng: random.Random) -> list[dict]:
    """Generate files for three folders: one complete, one without oil, and one of CSV edge cases."""
    series_names = [*DAILY_SERIES, *MONTHLY_SERIES]
    files = [
        (1, series, make_series_csv(rng, series))
        for series in [*series_names, "gold", "copper"]
    ]
    files.append((1, "silver", "<html>\n<body>Try again later</body>"))
    files += [
        (2, series, make_series_csv(rng, series))
        for series in series_names
        if series != "oil"
    ]
    edge_case_csvs = [
        None,
        "",
        "\ufeff",
        "\n\r\n",
        "observation_date",
        "observation_date,X",
        "\n\nobservation_date,X\n\n2020-01-01,1\n\n",
        "observation_date,X\n2020-01-01,1\n \n",
        "X,observation_date,Y\n1,2020-01-15\n2,2020-01-15,3,surplus",
        'observation_date,X\n2020-01-01,"1,200.5"\n2020-02-01,3.9%\n2020-03-01,',
        "observation_date,X\n01/02/2020,1",
        "observation_date,X,Y\n2020-01-01,1,5%\n2020-02-01,2,n/a",
        "observation_date,X,X\n2020-01-01,1,5%\n2020-02-01,2,n/a",
        "observation_date,observation_date\n2020-01-01,1",
        "observation_date,X\n2020-01-01,%",
        "observation_date,Open,Change %\n2020-01-01,1,2%",
        "date,DATE,observation_date\n5,2020-01-01,2020-02-01",
        '"observation_date","A ""quoted"", name",\n"2020-01-01"," 7 ",""',
        " observation_date,X\n2020-01-01,1",
        ",observation_date\n4,2020-01-01",
    ]
    files += [
        (3, series, csv_text)
        for series in ("vix", "cpi")
        for csv_text in edge_case_csvs
    ]
    return [
        {"file_id": n, "folder_id": folder_id, "series": series, "csv_text": csv_text}
        | {"received_at": _add_days(DAYS[-1], 0)}
        for n, (folder_id, series, csv_text) in enumerate(files)
    ]


def feature_history(rng: random.Random) -> list[dict]:
    """Generate studies that span both periods, have one class, lack a feature, or have one row."""
    studies = {
        1: (date(2016, 6, 1), 330),
        2: (date(2016, 9, 1), 130),
        3: (date(2020, 9, 20), 150),
    }
    rows = []
    for study_id, (start_date, num_days) in {
        **studies,
        4: (date(2005, 12, 31), 1),
    }.items():
        for n in range(num_days):
            edge_values = [*MISSING_VALUES, 0.0]
            row = {
                name: _maybe_replace(
                    rng, round(rng.gauss(20, 8), 1), edge_values, 0.004
                )
                for name in FEATURE_COLUMNS
            }
            label = (
                1
                if study_id == 2
                else _maybe_replace(rng, rng.randint(0, 1), [None, 2], 0.1)
            )
            row |= {
                "study_id": study_id,
                "trade_date": start_date + timedelta(days=n),
                "target": label,
            }
            row |= {"m2_m2sl": 0.1} | ({"gold_price": None} if study_id == 3 else {})
            rows.append(row)
    return rng.sample(rows, len(rows)) + rng.choices(rows, k=60)


def make_learnable_history(rng: random.Random) -> list[dict]:
    """Generate dirty feature rows where gold tends to outperform on high VIX and falling stocks."""
    rows = []
    for study_id, n in product(range(3), range(700)):
        row = {name: rng.gauss(20, 8) for name in FEATURE_COLUMNS} | {"m2_m2sl": 0.1}
        label = int(row["vix_value"] - row["sp500_return_20d"] + rng.gauss(0, 4) > 3)
        row = {
            name: _maybe_replace(rng, value, MISSING_VALUES, 0.002)
            for name, value in row.items()
        }
        row |= {
            "study_id": study_id,
            "trade_date": date(2015, 9, 1) + timedelta(days=n),
        }
        rows.append(row | {"target": _maybe_replace(rng, label, [None, 2], 0.03)})
    return rng.sample(rows, len(rows)) + rng.choices(rows, k=100)


def score_log(rng: random.Random) -> list[dict]:
    edge_values = [0.0, 0.0625, 0.3, 0.4, 0.5, 0.6, 0.7, 1.0, None, math.nan, -0.1, 1.1]
    rows = [
        {
            "model_name": model_name,
            "study_id": rng.choice([1, 2, 7]),
            "trade_date": date(2016, 11, 1) + timedelta(days=rng.randrange(120)),
            "fold": rng.choice([None, None, 0, 1, 2]),
            "actual": {"only_wins": 1, "only_losses": 0}.get(
                model_name, rng.choice([0, 1, 0, 1, None, 2])
            ),
            "probability": _maybe_replace(rng, rng.random(), edge_values, 0.5),
            "scored_at": _add_days(DAYS[0], 0),
        }
        for model_name in ["busy"] * 400
        + ["Rare"] * 20
        + ["only_wins", "only_losses"] * 15
    ]
    return _add_ids_and_duplicates(rng, rows, "score_id")


def predict_requests(rng: random.Random) -> list[dict]:
    valid_json = json.dumps(SCENARIO)
    edge_values = [
        None,
        True,
        [1],
        {"value": 1},
        "NaN",
        "1,725.40",
        " 12.5 ",
        "",
        0,
        -4,
        1e-3,
    ]
    payloads = [
        None,
        "",
        "null",
        "{}",
        "7",
        f"[{valid_json}]",
        valid_json[:-9],
        valid_json + "}",
        valid_json + valid_json,
    ]
    payloads += [
        json.dumps(SCENARIO | {rng.choice(LEVELS): value}) for value in edge_values
    ]
    payloads += [
        valid_json.replace("gold_price", "GOLD_PRICE"),
        json.dumps(SCENARIO, indent=2),
    ]
    payloads += [
        valid_json[:-1] + suffix
        for suffix in (', "vix_value": 55}', ', "gold_ma_20": 5}')
    ]
    payloads += [
        json.dumps({k: v * rng.uniform(0.5, 2) for k, v in SCENARIO.items()})
        for _ in range(40)
    ]
    start_time = datetime(2024, 9, 1, 22)
    rows = [
        {"payload": payload, "received_at": start_time + timedelta(minutes=5 * n)}
        for n, payload in enumerate(payloads)
    ]
    return _add_ids_and_duplicates(rng, rows, "request_id")


def scenario_uploads(rng: random.Random) -> list[dict]:
    header = ",".join(LEVELS)
    line_a, line_b = (
        ",".join(f"{v * rng.uniform(0.5, 2):.2f}" for v in SCENARIO.values())
        for _ in "ab"
    )
    csv_texts = [
        None,
        "",
        header,
        f"\ufeff{header}\r\n{line_a}\r\n\r\n{line_a}\r\n{line_b}",
        f'note,{header},gold_ma_20\n"a, ""b""",{line_a},9\n,{line_b}\n{line_a}',
        f"{header},gold_price\n{line_a},junk\n{line_a[:20]}\n,,,,,,,\n4%,{line_b}",
        f"{','.join(reversed(LEVELS))}\n{line_a}",
        f"{header.replace('vix_value', 'VIX_VALUE')}\n{line_a}\n{line_b}",
    ]
    return [
        {"upload_id": n, "csv_text": csv_text, "received_at": _add_days(DAYS[0], 0)}
        for n, csv_text in enumerate(csv_texts)
    ]


def _maybe_replace(
    rng: random.Random, value, replacements: list, probability: float = 0.01
):
    return rng.choice(replacements) if rng.random() < probability else value


def _add_days(day: date, days: int) -> datetime:
    return datetime(day.year, day.month, day.day) + timedelta(days=days)


def _add_ids_and_duplicates(
    rng: random.Random, rows: list[dict], id_column: str
) -> list[dict]:
    rows_with_ids = [
        row | {id_column: n} for n, row in zip(count(-5), rng.sample(rows, len(rows)))
    ]
    return rows_with_ids + rng.choices(rows_with_ids, k=len(rows) // 10)
