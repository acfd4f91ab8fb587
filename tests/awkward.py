"""A full set of input tables populated with edge cases.

All data is synthetic, including the deliberately malformed payloads and arguments.
"""

import random
from datetime import date, datetime
from itertools import product

from tests.building import HOUR, at, payload, price_row, record, series, time_text

BASE_TIME = datetime(2025, 2, 20)
NAN = float("nan")

TIMESTAMP_STRINGS = [
    None,
    "",
    "soon",
    "2025-02-30T00:00:00Z",
    "2025-03-01T24:00:00Z",
    "2025-03-01T00:00:60Z",
    "2025-03-01 00:00:00Z",
    "2025-03-01T00:00:00.5Z",
    "2025-03-01T00:00:00+0100",
    "2025-03-01T00:00:00Z\n",
    " 2025-03-01T00:00:00",
    "0000-01-01T00:00:00",
    "2025-03-01T00:00:00",
    "2025-03-01T05:45:00+05:45",
    "2025-02-28T23:30:00-00:30",
]


def _zone_rows() -> list[tuple]:
    areas = {
        "north": ["NO1", "NO2", "NO3", "NO4", "NO5", "FLAT", "HALF"],
        "chain": ["C1", "C2", "C3", "C4", "C5"],
        "alone": ["SPIKY"],
        "unpriced": ["NONE1", "NONE2"],
        None: ["NULLS", "SPARSE", "Ø/1", "OLD"],
    }
    return [
        (zone, f'{zone}, "øst"', area)
        for area, zones in areas.items()
        for zone in zones
    ]


def _stored_price_rows(rng: random.Random) -> list[tuple]:
    def random_prices(hours, missing_rate=0.02):
        sampled_hours = [hour for hour in hours if rng.random() > missing_rate]
        return {
            h: None if rng.random() < missing_rate else round(rng.gauss(0.6, 0.4), 5)
            for h in sampled_hours
        }

    # Spikes span the end of February, and an extreme outlier precedes a near-constant period.
    spiky_prices = random_prices(range(700), missing_rate=0) | {
        214: 9.0,
        215: 14.0,
        216: 22.0,
        217: 40.0,
        300: 1e6,
    }
    spiky_prices |= {hour: 0.5 for hour in range(301, 600)} | {520: 0.50001}
    mixed_interval_prices = random_prices(
        [*range(400), *(400 + q / 4 for q in range(200)), 453.75]
    )
    rows = [
        *series("NO1", random_prices(range(1250)), BASE_TIME),
        *series("NO2", random_prices([*range(300), *range(900, 1200)]), BASE_TIME),
        *series("NO3", mixed_interval_prices, BASE_TIME),
        *series("NO5", [0.3], datetime(2025, 4, 7, 23, 59, 59, 999_999)),
        *series("no1", random_prices(range(191), missing_rate=0), BASE_TIME),
        *series("HALF", random_prices(range(216), missing_rate=0), at(0.5, BASE_TIME)),
        *series("FLAT", [0.1] * 500, BASE_TIME),
        *series("NULLS", [None] * 200, BASE_TIME),
        *series("SPIKY", spiky_prices, BASE_TIME),
        *series("SPARSE", random_prices(range(0, 9_000, 42)), datetime(2024, 1, 1)),
        *series("OLD", random_prices(range(420)), datetime(1969, 12, 22, 0, 30)),
        *series("WEEKLY", [round(rng.random(), 5) for _ in range(168)] * 3, BASE_TIME),
        *series(
            "AUTUMN",
            random_prices(range(80), missing_rate=0),
            datetime(2024, 10, 25, 22),
        ),
        (
            "Ø/1",
            at(215, BASE_TIME),
            at(218, BASE_TIME),
            -0.0,
            0.5,
            None,
            ' a,"b"\r\nc\\ ',
        ),
        ("Ø/1", at(216, BASE_TIME), at(216, BASE_TIME), 1e-7, None, 10.0, ""),
        ("Ø/1", at(217, BASE_TIME), at(218, BASE_TIME), 0.0, 0.5, 10.0, None),
    ]
    # Each adjacent pair of zones in the chain differs in a separate 25% of the hours.
    chain_prices = random_prices(range(100), missing_rate=0)
    for step, zone in enumerate(["C3", "C5", "C1", "C4", "C2"]):
        rows += series(zone, chain_prices, BASE_TIME)
        chain_prices = chain_prices | random_prices(
            range(25 * step, 25 * step + 25), missing_rate=0
        )
    return rows


def _raw_record_rows(rng: random.Random) -> list[tuple]:
    rows = []
    for payload_id in range(-5, 90):
        zone = rng.choice(["NO1", "NO1", "no1"])
        day = rng.randrange(12)
        received_at = at(24 * (day + rng.choice([-1, -1, 0, 6, 9])), BASE_TIME)
        for seq in range(rng.choice([1, 24, 24, 70])):
            hour = 24 * day + seq % 30 + rng.choice([0] * 30 + [0.25])
            timestamps = [
                time_text(hour, BASE_TIME),
                time_text(hour + rng.choice([1] * 30 + [0]), BASE_TIME),
            ]
            if rng.random() < 0.05:
                timestamps[rng.randrange(2)] = rng.choice(TIMESTAMP_STRINGS)
            values = [
                rng.choice([0.5, 0.5, 0.0, -0.25] * 8 + [None, NAN]) for _ in range(3)
            ]
            rows += [
                (payload_id, seq, zone, received_at, *timestamps, *values)
            ] * rng.choice([1, 1, 1, 2])
    return [*rows, (99, 0, "VOID", BASE_TIME)]


def _batch_rows(rng: random.Random) -> list[tuple]:
    rows = []
    for batch_id in range(-20_000, 100_000, 3_000):
        for hour in rng.sample(range(495, 505), 4):
            rows.append(
                (
                    batch_id,
                    *price_row(
                        "FLAT", at(hour, BASE_TIME), rng.choice([0.1, NAN, None])
                    ),
                )
            )
    valid_row = price_row("NEW", BASE_TIME, 2.0)
    rejected_rows = [
        (1, *valid_row),
        (1, *valid_row),
        (2, *valid_row),
        (2, None, BASE_TIME, BASE_TIME),
        (3, "NO1", BASE_TIME),
    ]
    return [*rows, *rejected_rows, (4, "NO1", BASE_TIME, BASE_TIME - HOUR)]


def _payload_texts() -> list[str]:
    def make_record(hour, nok=1.0, **overrides):
        return record(hour, nok, BASE_TIME, **overrides)

    valid_payload = payload(make_record(0), make_record(1, -2))
    without_rate = {key: value for key, value in make_record(2).items() if key != "EXR"}
    return [
        valid_payload,
        f"\n  {valid_payload}\t",
        payload(
            make_record(0, None),
            make_record(0, 3e-5),
            make_record(0, 4.0),
            make_record(2_000, note={"a": [1]}),
        ),
        payload(
            make_record(3, "1.5"),
            make_record(4, True),
            make_record(5, "NaN"),
            make_record(6, [1]),
            make_record(7, EXR="ten"),
        ),
        payload(
            make_record(8, time_end=None),
            make_record(9, time_end=time_text(9, BASE_TIME)),
            make_record(10),
        ),
        payload(without_rate, make_record(11, EXR=None)),
        payload(without_rate),
        payload({}),
        payload({key.lower(): value for key, value in make_record(12).items()}),
        payload(make_record(13), make_record(14, time_start=20250301)),
        *(
            payload(make_record(15), make_record(400, time_start=text))
            for text in TIMESTAMP_STRINGS
        ),
        payload(make_record(16), None),
        payload(make_record(17), [make_record(18)]),
        payload("busy", 1, [2]),
        "[]",
        "",
        "null",
        "<html>down</html>",
        valid_payload[1:-1],
        valid_payload[:-1],
        valid_payload + "]",
        valid_payload + " x",
        f"{valid_payload},{valid_payload}",
        valid_payload.replace('"', "'"),
        payload(make_record(19))[1:-1],
    ]


def _files(rng: random.Random) -> list[tuple]:
    payloads = _payload_texts()
    names = [
        f"hks_2025_01-{n // 2 + 1:02d}_{['NO1', 'X9'][n % 2]}.json"
        for n in range(len(payloads))
    ]
    invalid_suffixes = [
        "02-30_NO1.json",
        "02-01_no1.json",
        "02-01_.json",
        "02-01_NO1.json\n",
        "2-1_NO1.json",
    ]
    files = [
        *zip(names, payloads, strict=True),
        *((f"hks_2025_{s}", payloads[0]) for s in invalid_suffixes),
    ]
    return [(name, at(rng.randrange(3)), content) for name, content in files]


def _fetch_rows(rng: random.Random) -> list[tuple]:
    rows = []
    responses = [(200, body) for body in [*_payload_texts(), None]]
    responses += list(product([None, 404, 503], [None, _payload_texts()[0]])) * 2
    for fetch_id, (status, body) in enumerate(responses * 2):
        run_id = rng.randrange(12)
        zone = rng.choice(["NO1", "no1", "C1"])
        request = run_id, zone, date(2025, 3, rng.randint(1, 9))
        fetched_at = datetime(2025, 4, rng.choice([13, 14]), rng.choice([0, 23]))
        rows.append(
            (
                fetch_id,
                *request,
                fetched_at,
                status,
                rng.choice([None, "timed\nout"]),
                body,
            )
        )
    return rows


ZONE_LISTS = [
    None,
    "",
    " ,\t",
    "NO1",
    " no2 ,NO1,,no2 ",
    "ø/1,spiky",
    "XX9",
    "NO3",
    "nulls",
]
DATE_RANGES = [
    ("2025-03-01", "2025-03-04"),
    ("2025-02-21", "2025-04-12"),
    ("2025-03-09", "2025-03-09"),
    ("2025-03-04", "2025-03-01"),
    ("2025-03-01", ""),
    (None, None),
    ("2025-3-1", "2025-02-30"),
]


def _ingest_run_rows() -> list[tuple]:
    run_args = product(DATE_RANGES, ZONE_LISTS)
    flag_values = [None, True, False]
    return [
        (n, BASE_TIME, *dates, zones, flag_values[n % 3])
        for n, (dates, zones) in enumerate(run_args)
    ]


def _request_rows(rng: random.Random) -> list[tuple]:
    kinds = ["query", "backtest", "export", "dashboard", "Query"]
    date_ranges = [*DATE_RANGES, ("0001-01-01", "9999-12-31")]
    zone_lists = [*ZONE_LISTS, ",".join(["FLAT"] * 80)]
    limits = [None, 0, -1, 1, 30, 200]
    formats = [None, None, "CSV", "Parquet", "xlsx", ""]
    return [
        (n, BASE_TIME, kind, zones, *dates, rng.choice(limits), rng.choice(formats))
        for n, (kind, zones, dates) in enumerate(
            product(kinds, zone_lists, date_ranges)
        )
    ]


def build_edge_case_tables(seed: int = 7) -> dict[str, list[tuple]]:
    rng = random.Random(seed)
    tables = {
        "bidding_zones": _zone_rows(),
        "spot_prices": _stored_price_rows(rng),
        "raw_prices": _raw_record_rows(rng),
        "price_batches": _batch_rows(rng),
        "bronze_files": _files(rng),
        "ingest_runs": _ingest_run_rows(),
        "price_fetches": _fetch_rows(rng),
        "price_requests": _request_rows(rng),
    }
    return {name: rng.sample(rows, len(rows)) for name, rows in tables.items()}
