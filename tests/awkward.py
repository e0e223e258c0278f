"""Small input tables dominated by edge cases. All data, including the corrupted JSON, is synthetic."""

import math
import random
from datetime import timedelta

from plumbline.operators.harmonise import SEXES, WEALTH_BANDS
from tests import build
from tests.build import (
    RUN_STARTED_AT,
    dhs_page,
    raw_dhs,
    raw_who,
    response,
    snapshot_file,
    text_file,
)

EDGE_CASE_VALUES = [None, math.nan, math.inf, -math.inf, 0.0, -0.0, -3.7, 1234.56]
EDGE_CASE_YEARS = [None, 0, -3, 1929, 1930, 2030, 2031, 2**31 - 1, -(2**31)]
EDGE_CASE_CODES = [None, "", "aaa", " AAA ", "aa", "ZZZ"]
EDGE_CASE_TOKENS = [
    None,
    "",
    " 7 ",
    "2003.7",
    2003.7,
    "1e3",
    "12,5",
    "NaN",
    "-inf",
    "1.5d",
    "true",
    True,
    [1],
    {},
    3 * 10**9,
]
EDGE_CASE_TEXTS = [
    "",
    " padded ",
    'say "hi", twice',
    "two\nlines",
    "cr\rlf\r\n",
    "back\\slash",
    "#hash",
    "é😀",
    "None",
    7,
]
RUN_DATES = ["2025-02-03", "2025-02-10", "2025-02-24", "2025-03-03"]


def tables() -> dict[str, list[dict]]:
    rng = random.Random(7)
    extra_pairs = [
        (5, "deaths_dhs", "cover"),
        (8, "stunting", "cover"),
        (9, "stunting", "nothing"),
        (12, "no", "no"),
    ]
    return {
        "countries": build.COUNTRIES,
        "indicators": [
            *build.INDICATORS,
            build.indicator("never", "who"),
            build.indicator("other", "registry"),
        ],
        "series_pairs": build.PAIRS
        + [dict(zip(build.PAIRS[0], pair)) for pair in extra_pairs],
        "api_responses": _responses(),
        "snapshot_files": _files(),
        "who_rows": _generate_who_rows(rng),
        "dhs_rows": _generate_dhs_rows(rng),
        "stored_facts": _generate_stored_facts(rng),
        "sampling_errors": _generate_sampling_errors(rng),
    }


def _corrupt_rows(
    rng: random.Random, rows: list[dict], **edge_cases: list
) -> list[dict]:
    """Randomly drop rows, duplicate rows, repeat keys with conflicting values, and inject edge-case values."""
    edge_cases |= {"value": EDGE_CASE_VALUES, "year": EDGE_CASE_YEARS}
    corrupted = []
    for row in rows:
        draw = rng.random()
        if draw < 0.02:
            corrupted += [row, row]
        elif draw < 0.05:
            corrupted += [
                row | {"value": row["value"] * rng.uniform(0.8, 1.2)}
                for _ in range(rng.randint(2, 4))
            ]
        elif draw < 0.15:
            column = rng.choice(list(edge_cases))
            corrupted += [row | {column: rng.choice(edge_cases[column])}, row][
                : rng.randint(1, 2)
            ]
        elif draw < 0.97:
            corrupted.append(row)
    return corrupted


def _level(rng: random.Random, year: int) -> float:
    return 95 * 0.97 ** (year - 1990) * rng.uniform(0.85, 1.15)


def _generate_stored_facts(rng: random.Random) -> list[dict]:
    rows = []
    for country in ("AAA", "BBB", "CCC", "DDD"):
        for name in ("deaths", "cover"):
            for year in range(1990, 2025):
                value = _level(rng, year)
                bounds = {"value_low": value * 0.95, "value_high": value * 1.05}
                rows.append(
                    build.estimate(country, year, value, indicator=name, **bounds)
                )
        for name in ("deaths_dhs", "stunting"):
            years = rng.sample(range(1985, 2025), 22)
            rows += [
                build.survey(country, year, _level(rng, year - 2), indicator=name)
                for year in years
            ]
    edge_cases = {
        "country_iso3": EDGE_CASE_CODES,
        "country_name": [None, ""],
        "source": ["who"],
        "value_low": EDGE_CASE_VALUES,
    }
    rows = _corrupt_rows(rng, rows, **edge_cases)
    rows += [build.estimate("ZER", year, 0.0) for year in range(2000, 2006)] + [
        build.survey("ZER", 2005, 1.37)
    ]
    for last_year in (1, 2**31 - 1, 4 - 2**31):
        rows += [
            build.estimate("FAR", year, 50.03)
            for year in range(last_year - 4, last_year + 1)
        ]
        rows += [
            build.survey("FAR", last_year, 51.17),
            build.survey("FAR", last_year - 4, 48.41),
        ]
    rows += [
        build.estimate("ALL", year, _level(rng, year)) for year in range(2000, 2020)
    ]
    return rows + [build.survey("LON", 2003, 5.0)]


def _generate_who_rows(rng: random.Random) -> list[dict]:
    rows = []
    for name, run_dates in (("deaths", RUN_DATES), ("cover", RUN_DATES[::2])):
        for country in ("AAA", "BBB"):
            for year in range(1994, 2014):
                base_value = _level(rng, year)
                for run_date in run_dates:
                    value = base_value * rng.choice([1, 1, 1.03])
                    total = build.who_row(
                        indicator=name,
                        country_iso3=country,
                        year=year,
                        value=value,
                        run_date=run_date,
                    )
                    total |= {"value_low": value * 0.97, "value_high": value * 1.03}
                    subgroups = [{"sex_dimension": sex} for sex in SEXES] + [
                        {"dim3": band} for band in WEALTH_BANDS
                    ]
                    subgroup_rows = [
                        total | subgroup | {"value": _level(rng, year)}
                        for subgroup in subgroups
                        if year % 5 == 0
                    ]
                    rows += [total, *subgroup_rows]
    labels = {"sex_dimension": [None, ""], "dim2": ["", "x" * 1200], "dim3": [None, ""]}
    labels["spatial_type"] = [None, "REGION"]
    valid_run = build.who_row(run_date="2025-02-17")
    run_without_facts = build.who_row(run_date="2025-01-27", value=None)
    return [
        *_corrupt_rows(
            rng,
            rows,
            country_iso3=EDGE_CASE_CODES,
            value_low=EDGE_CASE_VALUES,
            **labels,
        ),
        valid_run,
        run_without_facts,
    ]


def _generate_dhs_rows(rng: random.Random) -> list[dict]:
    periods = [
        ("deaths_dhs", build.FIVE_YEAR_RECALL),
        ("deaths_dhs", "Two years preceding the survey"),
        ("deaths_dhs", build.TEN_YEAR_RECALL),
    ]
    rows = [
        build.dhs_row(
            indicator=name, country_dhs=country, year=year, survey_id=f"{country}{year}"
        )
        | {
            "recall_period": recall,
            "value": _level(rng, year - 2),
            "run_date": run_date,
        }
        for name, recall in [
            *periods,
            ("stunting", ""),
            ("unruled", ""),
            ("unlisted", ""),
        ]
        for country in ("AA", "BB")
        for year in range(1998, 2014, 2)
        for run_date in RUN_DATES[1:]
    ]
    labels = {
        "characteristic": [None, "total"],
        "recall_period": [None, ""],
        "survey_id": [None, "second"],
    }
    return _corrupt_rows(rng, rows, country_dhs=EDGE_CASE_CODES, **labels)


def _generate_sampling_errors(rng: random.Random) -> list[dict]:
    survey_ids = [
        None,
        *(
            f"{country}{year}"
            for country in ("AA", "BB")
            for year in range(1998, 2012, 2)
        ),
    ]
    return [
        {
            "indicator": name,
            "survey_id": survey_id,
            "characteristic": label,
            "recall_period": recall,
            "std_error": error,
        }
        for name, recall in [
            ("deaths_dhs", build.FIVE_YEAR_RECALL),
            ("stunting", ""),
            ("stunting", None),
        ]
        for survey_id in survey_ids
        for label in ("Total", "total")
        for error in (rng.uniform(0.1, 3), rng.choice(EDGE_CASE_VALUES))
    ]


def _generate_edge_case_elements() -> tuple[list, list]:
    non_objects = [None, 5, "5", '{"Id": 1}', [{"Id": 1}], {}]
    who = [
        raw_who(n, TimeDim=token, NumericValue=token, Low=token)
        for n, token in enumerate(EDGE_CASE_TOKENS)
    ]
    who += [
        raw_who(n, SpatialDim=text, Dim1=text) for n, text in enumerate(EDGE_CASE_TEXTS)
    ]
    who += [
        raw_who(1, Id="1"),
        raw_who(2, Id=2.5),
        {"spatialdim": "AAA", "Lineage": {"a": [None]}},
    ]
    dhs = [
        raw_dhs(n, SurveyYear=token, Value=token)
        for n, token in enumerate(EDGE_CASE_TOKENS)
    ]
    dhs += [
        raw_dhs(n, CountryName=text, ByVariableLabel=text)
        for n, text in enumerate(EDGE_CASE_TEXTS)
    ]
    return who + non_objects, dhs + non_objects


def _files() -> list[dict]:
    who, dhs = _generate_edge_case_elements()
    valid_file = snapshot_file("2025-03-10/who/deaths.json", [raw_who(1), raw_who(1)])
    malformed = [
        "",
        " ",
        "null",
        "[]",
        valid_file["content"][:-9],
        valid_file["content"] + "]",
        valid_file["content"] * 2,
    ]
    return [
        valid_file,
        snapshot_file("2025-03-10/dhs/stunting.json", [raw_dhs(1, ByVariableLabel="")]),
        snapshot_file("2025-03-17 b%/who/cover.json", [raw_who(2)]),
        snapshot_file("2025-03-24/who/deaths.json", who),
        snapshot_file("2025-03-24/who/cover.json", []),
        snapshot_file("2025-03-24/dhs/deaths_dhs.json", dhs, row_count=str(len(dhs))),
        snapshot_file(
            "2025-03-24/dhs/deaths_dhs (copy).json",
            dhs[:3],
            indicator_name="deaths_dhs",
        ),
        snapshot_file("2025-03-24/who/retry/deaths.json", who[:3]),
        snapshot_file("2025-03-24/who/deaths.json.tmp", who[:3]),
        snapshot_file("2025-03-24/registry/other.json", dhs[:2]),
        snapshot_file(
            "2025-03-24/who/mislabelled.json", who[:2], source="", indicator_code=5
        ),
        snapshot_file("2025-03-24/who/unlabelled.json", who[:2], source=None),
        snapshot_file("2025-03-24/who/numbered.json", who[:2], indicator_name=5),
        snapshot_file("2025-03-24/dhs/stunting.json", "[]"),
        snapshot_file("2025-03-24/dhs/unruled.json", None),
        text_file("raw/loose.json", valid_file["content"]),
        text_file("elsewhere/2099-01-01/who/deaths.json", valid_file["content"]),
        *(
            text_file(f"raw/2025-03-24/who/broken{n}.json", content)
            for n, content in enumerate(malformed)
        ),
    ]


def _responses() -> list[dict]:
    who, dhs = _generate_edge_case_elements()
    evening = {"run_started_at": RUN_STARTED_AT + timedelta(hours=18)}
    last_week = {"run_started_at": RUN_STARTED_AT - timedelta(7)}
    log = [
        response("who", "DEATHS", None, status=None),
        response("who", "DEATHS", '{"value": [{"Id"', attempt=2),
        response("who", "DEATHS", {"value": who, "TotalPages": 2}, attempt=3),
        response("who", "DEATHS", {"value": who[:1]}, attempt=3),
        response("who", "DEATHS", {"error": "slow down"}, status=429, **evening),
        response("who", "DEATHS", {"value": who[:2]}, attempt=4, **evening),
        response("who", "COVER", {"value": who[:4], "@odata.nextLink": "more"}),
        response("who", "COVER", {"value": None}, **evening),
        response("who", "NEVER", "[]"),
        response("who", "NEVER", "{} trailing", attempt=2),
        response(
            "who", "UNLISTED", {"value": who[:2], "@odata.nextLink": 5}, status=304
        ),
        response("registry", "OTHER", {"value": who[:2]}),
        dhs_page("DEATHS_DHS", 3, 2, dhs[20:]),
        dhs_page("DEATHS_DHS", 1, 2, dhs[:10]),
        dhs_page("DEATHS_DHS", 2, 2.5, dhs[9:20]),
        dhs_page("DEATHS_DHS", 4, 4, dhs[:1]),
        dhs_page("DEATHS_DHS", 0, 0, dhs[:1]),
        *(dhs_page("STUNTING", page, 3, dhs[: page % 2]) for page in (1, 2, 3)),
        *(dhs_page("UNRULED", page, 3, dhs[:2]) for page in (1, 3)),
        *(dhs_page("STUNTING", page, "2", dhs[:2], **last_week) for page in (1, 2)),
        dhs_page("UNRULED", 2, 2, dhs[:2], **last_week),
        response("dhs", "DEATHS_DHS", {"RecordCount": 9, "Data": dhs[:2]}, **last_week),
    ]
    return log + log[::3]
