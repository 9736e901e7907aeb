"""Synthetic edge-case rows added to the sample archive for tests. Malformed rows are intentional."""

import datetime as dt

from tests.builders import cube, day, month, observation_list

_BASE_ID = 900_000_000_000_000


def _with_ids(*rows: tuple) -> list[tuple]:
    return [(_BASE_ID + index, *row) for index, row in enumerate(rows)]


def _trade(
    symbol: str | None, time: str | None, price: float | None, volume: float | None
) -> tuple:
    return (
        symbol,
        price,
        volume,
        time and f"2026-01-02 {time}",
        None,
        "2026-01-03 08:00",
        0,
        0,
    )


_TRADES = _with_ids(
    _trade("TIE", "10:00:00.100", 12.0, 1.0),
    _trade("TIE", "10:00:00.900", None, 2.0),
    _trade("TIE", "10:04:59.100", 14.0, None),
    _trade("TIE", "10:04:59.999999", 9.0, 5.0),
    _trade("TIE", "10:05:00", 20.0, 6.0),
    _trade("TIE", "10:05:00", 20.0, 6.0),
    _trade("TIE", "10:06:00", 20.5, 1.0),
    _trade("TIE", "10:07:00.001", 19.5, 1.0),
    _trade("TIE", "23:59:59.999", 19.0, 1.0),
    _trade("", "00:00:00", 1.0, 0.5),
    _trade("VOID", "11:00:00", None, None),
    _trade("FLAT", "12:00:00", 51.5, 1.0),
    _trade("FLAT", "12:00:01", 48.0, 1.0),
    _trade(None, None, None, None),
    ("UNDATED", 1.0, 1.0, "1970-01-01", None, "2026-01-03 08:00", 0, 0),
    ("UNDATED", 2.0, 1.0, "1969-12-31 23:50:01", None, "2025-12-30 08:00", 0, 0),
)

_MESSAGE_VALUES = [
    b'{"type":"trade","data":[null,{},{"s":"X","t":1767700000999,"p":1,"v":0.5,"c":[null]}]}',
    b'{"type":"ping","data":[{"s":"X","t":1767700000001,"p":2,"v":1}]}',
    b' {"type" : "trade", "data" : null}\n',
    b'{"type":"trade","data":[{"s":"X","t":1767700000000,"p":3,"v":1}]} and more',
    b'{"type":"trade","data":[]}{"type":"trade"}',
    b'[{"type":"trade","data":[{"s":"X","t":1767700000000,"p":4,"v":1}]}]',
    b'{"type":"trade","data":[{"s":"\xff","t":1767700000000,"p":5,"v":1}]}',
    b"{'type':'trade'}",
    b"null",
    b"",
    None,
]
_MESSAGES = [
    (n * n, 0, "other", None, value, "2026-01-06 12:00", 0)
    for n, value in enumerate(_MESSAGE_VALUES)
]

_FRAMES = [
    '{"type":"tr\\u0061de",\r\n"data":[{},null,{"s":"é"}]}',
    '{"type":"trade","data":null}',
    '{"type":"trade"}}',
    '{"type":"trade"},{"type":"trade"}',
    '{"type":"trade"},{"_end_of_text":true}]} junk',
    '{"type":"trade "}',
    '{"Type":"trade"}',
    '{"type":"news","data":{"type":"trade"}}',
    '"trade"',
    " ",
]


def _bar(
    load_offset: int, symbol: str, date: object, price: float | None, ingested_at: str
) -> tuple:
    return (
        _BASE_ID + load_offset,
        symbol,
        date,
        price,
        price,
        price,
        price,
        price,
        100,
        None,
        ingested_at,
    )


_BARS = [
    *(
        _bar(0, "FLAT", day("2025-10-01") + dt.timedelta(days=n), 50.0, "2026-01-03")
        for n in range(95)
    ),
    _bar(1, "a/b=%c ", "2025-03-31", 0.0, "2025-06-30 23:59:59.999999"),
    _bar(2, "a/b=%c ", "2025-04-30", 10.0, "2025-07-01"),
    _bar(2, "a/b=%c ", "2025-04-30", 10.0, "2025-07-01"),
    _bar(2, "a/b=%c ", "2025-06-30", 11.0, "2025-07-01"),
    _bar(3, "a/b=%c ", "2025-06-30", None, "2025-07-01"),
    _bar(4, "007", "2025-09-30", 7.0, "2026-01-01"),
    _bar(5, "", "2024-02-29", 1.0, "2024-03-01"),
]

_NUMERIC_STRINGS = [
    "1e3",
    "+.5",
    "5.",
    " -2 ",
    "\t2",
    "NaN",
    "Infinity",
    "1e999",
    "1d",
    "0x10",
    "1_0",
    "2\n",
    "٣",
    None,
]
_OBSERVATION_LISTS = [
    (
        "007",
        observation_list(
            *((f"2025-01-{n + 1:02}", text) for n, text in enumerate(_NUMERIC_STRINGS))
        ),
    ),
    (
        "007",
        observation_list(
            ("2025-1-1", "1"),
            ("2025-02-30", "1"),
            ("2025-03-01 ", "1"),
            ("2025-03-01T00", "1"),
        ),
    ),
    (
        "a/b=%c",
        observation_list(
            ("2024-02-29", "1"),
            ("2024-02-29", "."),
            release='a "quoted" é',
            revision=None,
        ),
    ),
    ("a/b=%c", '{"observations":[null,{}],"error_code":null}'),
    ("vix", observation_list(("2025-01-02", "1"), error_code=0)),
    ("VIX", observation_list(("2025-01-02", "99")) + " trailing text"),
    ("VIX", f"[{observation_list(('2025-01-03', '99'))}]"),
    ("", "{}"),
    ("BLANK", "  "),
]

_MONTHS = ["2025-01", "2025-02"]
_CUBES = [
    cube(
        {"time": _MONTHS, "geo": {"FR": 1, "DE": 0}},
        {"0": 1, "1": None, "3": 4.5, "4": 9, "-1": 9},
    ),
    cube(
        {"geo": {"DE": 0, "AT": 0, "FR": 2, "XX": None}, "time": _MONTHS},
        {str(n): n for n in range(8)},
    ),
    cube(
        {"geo": {"FR": 3_000_000_000}, "time": ["2025-03"]},
        {"0": 1, "3000000000": 2},
        size=[2**40, 1],
    ),
    cube(
        {
            "geo": ["FR"],
            "time": {"2025-13": 0, "2025-Q1": 1, "2025-q1": 1, "2025.04": 2},
        },
        {"0": 1, "2": 3},
    ),
    cube({"geo": ["FR"], "geo2": ["DE"], "a": ["x=y"]}, {"0": 1}),
    cube({"geo": ["FR"], "time": _MONTHS}, {"0": 1}, size=[0, 2]),
    cube({"geo": ["FR"], "time": _MONTHS}, {"0": 1}, id=["geo", "period"]),
    cube({"geo": ["FR"], "time": _MONTHS}, {"0": 1}, size=None, id=None),
    cube({"geo": ["FR"], "time": _MONTHS}, {"0": 1}, dimension=None),
    cube({"geo": ["FR"], "time": _MONTHS}, None),
    cube({"geo": ["FR"], "time": _MONTHS}, {"0": 77}) + "]",
]


def _observation(
    load_offset: int, symbol: str, date: object, value: float | None, ingested_at: str
) -> tuple:
    return (
        _BASE_ID + load_offset,
        symbol,
        date,
        value,
        None,
        None,
        None,
        None,
        ingested_at,
    )


_OBSERVATIONS = [
    _observation(0, "FED_FUNDS", "2025-11-20", 1.0, "2025-11-10"),
    _observation(1, "FED_FUNDS", "2025-11-20", 2.0, "2025-11-24 23:59:59.999999"),
    _observation(2, "FED_FUNDS", "2025-11-20", None, "2025-11-27"),
    _observation(3, "INDUSTRIAL_PRODUCTION_EU", "2024-05-15", 100.0, "2024-07-01"),
    _observation(4, "007", "2025-01-01", 1000.0, "2026-01-02 12:00"),
    _observation(5, "007", "2025-01-02", 3.0, "2026-01-02 12:00:00.000001"),
    _observation(5, "007", "2025-01-06", None, "2025-02-01"),
    *(_observation(6, "PEG", month(n), 0.1, "2025-11-01") for n in range(1, 35)),
]

_FILTERS = {
    "ANY": None,
    "EMPTY": [],
    "FRANCE": [("geo", "FR"), ("geo", "FR")],
    "TORN": [("geo", "FR"), ("geo", "DE")],
    "ONE_MONTH": [("time", "2025-02"), ("geo", "FR")],
    "NULL_CODE": [("unit", None)],
    "NULL_PAIR": [None],
    "UNKNOWN": [("unit", "FR")],
}

_REQUESTS = [
    ("prices", "FLAT", "0001-01-01", "9999-12-31", None),
    ("prices", "FLAT", "2025-10-31", "2025-10-31", ["ignored"]),
    ("prices", "FLAT", " 2025-10-31", None, None),
    ("prices", "PEG", None, "", None),
    ("prices", "", None, None, None),
    ("list", "PEG", None, "2023-02-30", None),
    ("list", "PEG", "2030-01-01", None, None),
    ("cube", "FED_FUNDS", "2025-11", "2026-01", []),
    ("cube", "PEG", None, None, ["2024-02", "2024-02", "2030-01"]),
    ("cube", "PEG", None, None, ["2024-02", None]),
    ("cube", "PEG", "2024-13", "2024-01", None),
    ("cube", "PEG", "2024-01-01", "2024-02-01", None),
    ("cube", None, "nonsense", None, ["2024-02"]),
]

EDGE_CASE_ROWS = {
    "trades": _TRADES + _TRADES[:5],
    "trade_messages": _MESSAGES + _MESSAGES[::3],
    "socket_frames": _with_ids(
        *(("2026-01-08 23:59:59.999", frame) for frame in _FRAMES)
    ),
    "daily_bars": _BARS,
    "observation_docs": _with_ids(
        *((dataset, "2026-01-02 12:00", body) for dataset, body in _OBSERVATION_LISTS)
    ),
    "cube_docs": _with_ids(
        *(("awkward", "inflation", "2026-01-01", body) for body in _CUBES)
    ),
    "indicator_values": _OBSERVATIONS + _OBSERVATIONS[:2],
    "activity_values": [
        (_BASE_ID, "NOWHERE", "2025-03-03", None, None, None, "2025-03-04")
    ]
    * 2,
    "series_catalog": [
        *(
            (symbol, "cube", "awkward", None, None, None, None, None, pairs)
            for symbol, pairs in _FILTERS.items()
        ),
        ("PEG", "list", "PEG", "monthly", "US", "policy_rate", "yoy", "unheard of"),
    ],
    "instruments": [
        ("FLAT", None, None, "AMER", None, None, "PG00000"),
        ("a/b=%c ", None, None, "NEW"),
    ],
    "load_requests": _with_ids(*((*request, "2026-01-01") for request in _REQUESTS)),
}
