"""A small metering database in which nearly every value is an edge case.

All rows are synthetic test data, and the malformed JSON lines are intentional.
"""

import random
from datetime import date, datetime
from decimal import Decimal

from skipscan.queries.tables import SCHEMAS
from tests.support import write_parquet

LOWEST, HIGHEST = -(2**63), 2**63 - 1
HOT_DEVICE = 7
LONG_NAME = "счётчик " * 40

DEVICES = [
    None,
    LOWEST,
    -5,
    0,
    2**53,
    2**53 + 1,
    HIGHEST,
    *range(10, 45),
    *[HOT_DEVICE] * 21,
]
CHANNELS = [None, -1, 0, 1, 1, 2, 4, 5, 8, 2**31 - 1]
ARRIVAL_TIMES = [
    datetime(2024, 1, 1),
    datetime(2024, 2, 29, 23, 59, 59, 999_999),
    datetime(2024, 3, 1),
    datetime(2024, 3, 10, 2, 30),
    datetime(2024, 3, 10, 2, 30, 0, 500_000),
    datetime(2024, 5, 1),
    datetime(2024, 6, 1),
    datetime(2024, 6, 24),
    datetime(2024, 7, 1),
    datetime(2024, 7, 1, 0, 0, 0, 1),
    datetime(2024, 9, 1),
    datetime(2024, 10, 1),
    datetime(2024, 10, 1, 0, 0, 0, 120),
    datetime(2024, 11, 3, 1, 30),
    datetime(2024, 12, 24, 18),
]
TIMES = [
    None,
    datetime.min,
    datetime(1969, 12, 31, 23, 59, 59, 500_000),
    datetime(2000, 1, 1),
    *ARRIVAL_TIMES,
]
DAYS = [
    None,
    date(1969, 12, 31),
    date(2022, 12, 31),
    date(2023, 1, 1),
    date(2024, 4, 1),
    date(2024, 7, 1),
]
FLOATS = [
    None,
    0.0,
    -0.0,
    0.1,
    -9999.0,
    1e-7,
    1e7,
    1e16,
    2e23,
    3.4e38,
    5e-324,
    float("inf"),
    float("nan"),
]
PRICES = [
    None,
    Decimal("0"),
    Decimal("-0.01"),
    Decimal("11.49"),
    Decimal("11.50"),
    Decimal("999999.99"),
]
FLAGS = [None, True, False]
TEXTS = [
    *[
        None,
        "",
        " ",
        "null",
        "ok",
        "OK",
        "ok ",
        " ok",
        "ok\t",
        "2021",
        "2022-11-30",
        "NaN",
        "s",
    ],
    *[
        "café",
        "cafe\u0301",
        "CAFÉ",
        "\U0001f525",
        "\ufeff",
        "\u2028",
        "\x00\x1f\x7f",
        "a\r\nb\b\f",
    ],
    *['"quoted"', "back\\slash", "\\u00E9", "a/b", '{"device_id":1}', "é\\" * 5_000],
]
TAGS = [None, [], [None], ["a"], ["a", "b"], ["b", "a"], ["é", ""]]
ORIGINS = [None, (None, None), ("gw", None), ("gw", 1), ("GW", 1)]
NAMES = [None, "id", "ID", "a", "b", "c", "a b", "größe", ""]

NUMBER_LITERALS = [
    *[
        "null",
        "true",
        '"7"',
        "7.0",
        "7e0",
        "07",
        "-0",
        "+7",
        "7.",
        "- 7",
        "[7]",
        '{"device_id":7}',
        "NaN",
        "1e999",
    ],
    *[str(HIGHEST + 1), str(LOWEST - 1), "9" * 40, "[\\]"],
]
TIMESTAMP_STRINGS = [
    *[
        "2024-07-01",
        "2024-07-01 00:00:00",
        "2024-07-01T00:00:00Z",
        "2024-07-01T00:00:00.000001",
    ],
    *[
        "2024-07-01T02:00:00+02:00",
        "2024-06-30T18:30:00-05:30",
        "2024-07-01T01:00:00+02:00",
        "2024-03-10T02:30:00",
    ],
    *[
        "2024",
        "2024-07",
        "2024-W27",
        "2024-07-01T24:00:00",
        "2024-02-30",
        "0000-00-00",
        "2024-07-01T00:00",
        "",
    ],
    *[
        "2024-07-01T00:00:60",
        "2024-07-01T00:00:00.0000001",
        " 2024-07-01",
        "2024-07-01\\n",
        "2024-07-01Z",
        "soon",
    ],
    *[
        "2024-7-1",
        "2024-07-01t00:00:00",
        "2024-07-01T00:00:00+0200",
        "\\u0032024-07-01",
    ],
]
EDGE_CASE_LINES = [
    *[
        "",
        "   ",
        "\t",
        "null",
        "7",
        "[]",
        "{}",
        '"text"',
        "device_id,channel",
        '[{"channel":1,"device_id":7}]',
    ],
    *[
        "{'channel':1,'device_id':7}",
        "{channel:1,device_id:7}",
        '{"channel":1,"device_id":7',
        '{"channel":1,"dev',
    ],
    *[
        '{"channel":1,"device_id":7}' + tail
        for tail in ("}", "x", ",", "]", "{}", ",{}", ',{"end":0}]', " ", "\t")
    ],
    '{"channel":1,"device_id":7,}',
    ' { "device_id" : 7 , "channel" : 1 } ',
    '{"channel":1,"Device_ID":7}',
    '{"channel":1,"device_id":7,"Device_ID":8}',
    '{"channel":1,"device\\u005fid":7}',
    '{"channel":1,"device_id":"x","device_id":7}',
    '{"channel":1,"device_id":7,"device_id":null}',
    '{"channel":1,"meta":{"device_id":7,"seen":"2024-07-01"}}',
    '{"channel":1,"device_id":7,"end":0,"":"2024-07-01","note":"a \\"b\\", c: }","list":[1,{"a":null}],"ok":false}',
    '{"channel":1,"device_id":7,"note":"bad \\x escape"}',
    '{"channel":1,"device_id":7,"note":"raw \t tab"}',
    *[f'{{"device_id":{number}}}' for number in NUMBER_LITERALS],
    *[f'{{"channel":{number},"device_id":7}}' for number in NUMBER_LITERALS],
    *[
        f'{{"channel":1,"device_id":7,"measured_at":{number}}}'
        for number in NUMBER_LITERALS
    ],
    *[
        f'{{"channel":1,"device_id":7,"measured_at":"{time}"}}'
        for time in TIMESTAMP_STRINGS
    ],
]
REQUEST_FILTERS = [
    *[
        None,
        "",
        "a",
        "a = 1",
        "a != 1",
        "a >= 1",
        "\ta<=-1.5e3 ",
        "a == 2024",
        "a > 2024-07-01",
        "ID < 1",
        ">1",
    ],
    *[
        "a >= 1 >= 2",
        "a === 1",
        "a ==== 1",
        "1 < a < 2",
        "a <> 1",
        "a => 1",
        "a > .5",
        "a > 1.",
        "a > nan",
        "a >",
    ],
    *[
        "a b > 2024-03-10 02:30:00",
        "a > 2024-02-30",
        "a > 2024-07-01T24:00:00",
        "a > 2024-07-01T00:00:00Z",
        "a > 1\n",
    ],
]
SAVED_FILTERS = {
    "plain": ["channel >= 1", " channel<=4 ", "channel >= 1"],
    "Plain": ["channel > 1.5"],
    "never": ["channel > 4", "channel < 2"],
    "": ["device_id == 7"],
    "_odd/name %2F.é*": [
        "measured_at > 2024-07-01",
        "billed_on <= 2024-04-01T12:00:00",
    ],
    LONG_NAME: ["channel == 1"],
    f"{LONG_NAME}2": ["channel == 2"],
    "exact": ["device_id > 9007199254740992"],
    "fraction": ["charge >= 11.495", "charge < 1e3"],
    "zero": ["reading_value == 0"],
    "positive": ["reading_value > 1e-7"],
    "gap": ["received_at == 2024-03-10 02:30:00"],
    "half valid": ["channel >= 1", None],
    "refused": [
        "quality == 1",
        "Channel > 1",
        "channel != 1",
        "channel\t> 1",
        "measured_at > 2024",
        "charge > x",
        "",
    ],
}
DATE_FILTERS = {
    "march": ["measured_at == March 2024"],
    "from july": [
        "measured_at >= 2024.07",
        "measured_at < 1st Oct 2024 12:00 pm +02:00",
    ],
    "unfinished": ["measured_at >= Nov 2024", None],
    "guesswork": ["measured_at > 1/2/77"],
}
SOURCE_INDEXES = {
    ("readings", "PRIMARY"): ["reading_id"],
    ("readings", "ix_series"): ["device_id", "channel", "measured_at", "reading_value"],
    ("readings", "ix_twin"): ["device_id", "channel"],
    ("readings", "ix_text"): ["quality", "frame", "Channel", "note"],
    ("readings", "ix_value"): ["reading_value"],
    ("devices", "ix_model"): ["model", "firmware"],
    ("devices", "ix_gone"): ["dropped"],
    ("alarms", "ix_device"): ["device_id", "alarm_code", "severity", "raised_at"],
    ("alarms", "_one/column"): ["severity"],
    ("alarms", LONG_NAME): ["raised_at"],
    ("alarms", "ix_twice"): ["fingerprint", "severity", "fingerprint"],
    ("alarms", "ix_message"): ["raised_at", "message"],
    ("alarms", "ix_tags"): ["tags"],
    ("Readings", "ix_billing"): ["billed_on", "device_id"],
}


def odd_rows():
    """Generate deterministic edge-case rows for each table."""
    choice = random.Random(5).choice

    def generate_rows(count, *value_pools):
        return [tuple(map(choice, value_pools)) for _ in range(count)]

    def add_ids(rows, step=1):
        return [(index**2 * step - 50, *row) for index, row in enumerate(rows)]

    frames = [None, b"", b"\x00\xff"]
    readings = generate_rows(
        900,
        DEVICES,
        CHANNELS,
        TIMES,
        FLOATS,
        TEXTS,
        FLAGS,
        PRICES,
        DAYS,
        ARRIVAL_TIMES,
        frames,
        TEXTS,
    )
    alarms = generate_rows(
        300, DEVICES, TIMES, DEVICES, TEXTS, CHANNELS, TEXTS, TAGS, ORIGINS
    )
    meter_ids = sorted(set(DEVICES) - {None, 10} | {100, 105})
    meters = generate_rows(
        len(meter_ids), DEVICES, CHANNELS, TEXTS, TEXTS, CHANNELS, PRICES, DAYS, FLAGS
    )

    log_times = [datetime(2025, 1, day) for day in (15, 16, 17, 18, 19)]
    actions = ["insert", "insert", "delete", "verify", "Insert"]
    ids = [n**2 * 3 - 50 for n in range(900, 970)]
    changes = generate_rows(
        250, log_times, actions, ids, DEVICES, CHANNELS, TIMES, FLOATS
    )

    tables = ["db.t", "db.T", "db.ü", "db.t "]
    fleet_indexes = [
        (table, index_name, position, choice(NAMES), 1, None)
        for table in tables
        for index_name in [
            "PRIMARY",
            "a",
            "B",
            "ä",
            "\uffff",
            "\U0001f525",
            *map(str, range(12)),
        ]
        for position in choice([[1], [1, 2], [3, 1, 2], [1, 3], [2], range(12, 0, -1)])
    ]
    key_column_lists = [
        None,
        [],
        [None],
        *([choice(NAMES) for _ in range(choice([1, 1, 2, 3]))] for _ in range(20)),
    ]
    filters = [None, [], REQUEST_FILTERS, *([text] for text in REQUEST_FILTERS)]
    folders = ["out/a", "out/A", "", *map(str, range(300))]
    requests = generate_rows(
        400,
        [*tables, "unknown"],
        key_column_lists,
        NAMES,
        NAMES,
        FLAGS,
        [None],
        filters,
        folders,
        ARRIVAL_TIMES,
    )

    return {
        "readings": add_ids(readings + readings[:40], step=3),
        "devices": [(device, *meter) for device, meter in zip(meter_ids, meters)],
        "alarms": alarms + alarms[:20],
        "reading_changes": add_ids(changes),
        "source_indexes": [
            (table, index_name, position, column, 1)
            for (table, index_name), columns in SOURCE_INDEXES.items()
            for position, column in reversed(list(enumerate(columns, 1)))
        ],
        "fleet_indexes": fleet_indexes + fleet_indexes[::5],
        "key_lines": add_ids(_generate_key_lines(readings, choice)),
        "wanted_keys": generate_rows(200, [*DEVICES, 99], [*CHANNELS, 99]),
        "archive_lines": add_ids(_generate_archive_lines(readings)),
        "dump_requests": add_ids(requests),
        "saved_filters": add_ids(
            (name, text) for name, texts in SAVED_FILTERS.items() for text in texts
        ),
        "date_filters": add_ids(
            (name, text) for name, texts in DATE_FILTERS.items() for text in texts
        ),
    }


def null_rows():
    """Return single-row tables with every nullable column set to null, using ``no_rows`` for the rest."""
    timestamp = ARRIVAL_TIMES[0]
    return {
        **no_rows(),
        "readings": [(1, *[None] * 8, timestamp, None, None)],
        "devices": [(5, *[None] * 8)],
        "alarms": [(None,) * 8],
        "reading_changes": [(1, timestamp, "insert", 2, *[None] * 4)],
        "fleet_indexes": [("db.t", "ix", 1, None, 1, None)],
        "key_lines": [(1, "channels", "keys.jsonl", "")],
        "wanted_keys": [(None, None)],
        "archive_lines": [(1, "february", "00", "")],
        "dump_requests": [(1, "db.t", *[None] * 6, "out", timestamp)],
        "saved_filters": [(1, "extract", None)],
    }


def no_rows():
    """Return empty tables, except for the index metadata that the jobs require."""
    series_columns = SOURCE_INDEXES["readings", "ix_series"]
    index_rows = [
        ("readings", "ix_series", position, column, 1)
        for position, column in enumerate(series_columns, 1)
    ]
    return {**dict.fromkeys(SCHEMAS, []), "source_indexes": index_rows}


VARIANTS = {"odd": odd_rows, "null": null_rows, "empty": no_rows}


def write_tables(folder, rows_by_table):
    for name, rows in rows_by_table.items():
        write_parquet(folder / f"{name}.parquet", rows, SCHEMAS[name])
    return str(folder)


def _generate_key_lines(readings, choice):
    files = [
        "keys.jsonl",
        "0/keys.jsonl",
        "1/a b/_kéys*.jsonl",
        f"{LONG_NAME}/{LONG_NAME}",
    ]
    for folder in ("devices", "channels", "moments", "other"):
        for device, channel, measured_at, *_ in readings[:250]:
            json_fields = [
                f'"device_id":{device}',
                f'"channel":{channel}',
                f'"measured_at":"{measured_at}"',
            ]
            n_fields = {"channels": 2, "moments": 3}.get(folder, 1)
            yield folder, choice(files), "{" + ",".join(
                sorted(json_fields[:n_fields])
            ).replace("None", "null") + "}"
        yield from ((folder, choice(files), line) for line in EDGE_CASE_LINES)
    yield "unreadable", "keys.jsonl", "no record here"


def _generate_archive_lines(readings):
    """Yield ``(run name, chunk folder, line)`` rows for the archived dumps.

    In the February run, chunk ``02`` is valid, ``03`` is missing, ``07`` has only malformed lines,
    and ``_copy`` duplicates ``01``.
    """
    for run_name, snapshot_time in (
        ("january", datetime(2024, 2, 1)),
        ("february", datetime(2024, 3, 1)),
    ):
        for device, channel, measured_at, *_, received_at, _, _ in readings:
            if received_at < snapshot_time and None not in (device, channel):
                chunk = min(5, max(0, device // 10))
                timestamp_json = (
                    f'"{measured_at.replace(microsecond=0).isoformat()}"'
                    if measured_at
                    else "null"
                )
                line = f'{{"channel":{channel},"device_id":{device},"measured_at":{timestamp_json}}}'
                folders = {
                    1: ["01", "_copy"],
                    2: ["02", "02"],
                    3: [],
                    4: [LONG_NAME],
                }.get(chunk, [f"{chunk:02d}"])
                yield from ((run_name, folder, line) for folder in folders)
        yield from ((run_name, "00", line) for line in EDGE_CASE_LINES)
        yield run_name, "07", "{"
    yield LONG_NAME, "010", '{"channel":1,"device_id":7,"measured_at":"2024-03-10T02:30:00"}'
