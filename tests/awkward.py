"""Small synthetic input tables that cover the skew and edge cases their schemas allow.

One procedure has a third of the transactions, and a third of those share one timestamp. A single
hot key accounts for a third of each change log and of the CSV lines. Every nullable column has
nulls, timestamps fall on day, week, month and year boundaries, and the history has a full year
without transactions.
"""

import random
from datetime import date, timedelta

from tests.support import at

BLOCKS = [
    (1, 1, "Aduanas", True),
    (2, 1, "ADUANAS ", True),
    (3, 2, "Tributos", True),
    (4, 2, "Tributos", True),
    (5, None, None, True),
    (6, None, "", True),
    (7, 3, "Energía", True),
    (8, 4, "Minería", False),
    (9, 5, "Salud", None),
    (10, 6, 'a|b, "c"', True),
    (11, 7, "Without procedures", True),
]

NAMES = [
    *[
        "Visado",
        "Visado",
        "visado ",
        " Visado",
        "Visad",
        "Bisado",
        "Zarpe",
        "Zarpe|Arribo",
    ],
    *[
        "Devolución",
        "DEVOLUCIÓN",
        "Devolucio\u0301n",
        'O\'Neil \\ "x"\r\ny',
        "a",
        "b",
        "a😀",
    ],
    *["", " ", None, None],
]

EDGE_CASE_TIMESTAMPS = [
    at("2018-11-04 00:00"),
    at("2018-11-04 00:30"),
    at("2020-12-31 23:59:59.999999"),
    at("2021-01-03 23:59:59.999999"),
    at("2021-01-04 00:00"),
    at("2021-03-14 23:59:59.999999"),
    at("2021-03-15 00:00"),
    at("2024-02-29 23:59:59.999999"),
    at("2024-07-10 23:59:59.999999"),
    at("2024-07-11 00:00"),
    at("2024-12-30 08:00"),
    at("2025-06-30 23:59:59.999999"),
]

# Deliberately malformed CSV lines, plus valid lines that look malformed.
EDGE_CASE_LINES = [
    *[
        "tx_id,proc_id,ts,active",
        " tx_id,proc_id,ts,active",
        "",
        "   ",
        ",,,",
        "1,2,3",
        "1,2,,1,",
    ],
    *[
        "NULL,1,2024-01-01,1",
        "+5,1,2024-01-01,1",
        "٥,1,2024-01-01,1",
        "5\t,1,2024-01-01,1",
    ],
    *[
        "1234567890123456789,1,2024-01-01,1",
        "123456789012345678,NULL,NULL,NULL",
        "6\n,1,,1",
    ],
    *[
        "7,1.0,2024-01-01,1",
        "7,null,2024-01-01,1",
        "7,1,2023-02-29,1",
        "7,1,0000-01-01,1",
    ],
    *["7,1,2024-1-1,1", "7,1,2024-01-01T10:00:00,1", "7,1,2024-01-01 24:00:00,1"],
    *[
        "7,1,2024-01-01 10:00:60,1",
        "7,1,2024-01-01 10:00:00.5,1",
        "7,1,2024-01-01,true",
    ],
    *[" 0007 , 01 , 2024-02-29 10:00:00.250 , 1 ", "8,2,2018-11-04 00:30:00,1", "9,,,"],
]


def tables(seed=7):
    rng = random.Random(seed)

    def random_timestamp():
        if rng.random() < 0.1:
            return rng.choice(EDGE_CASE_TIMESTAMPS)
        return at("2020-01-01") + timedelta(seconds=rng.randrange(2400 * 86400))

    def random_flag():
        return rng.choices([True, False, None], [12, 1, 1])[0]

    def random_proc_values():
        enabled_date = rng.choice(
            [None, None, date(2001, 1, 1), date(2030, 1, 1), date(2021, 3, 31)]
        )
        enabled_date = random_timestamp().date() if rng.random() < 0.5 else enabled_date
        block_id = rng.choice(
            [1, 1, 1, 1, 1, 2, 3, 3, 4, 4, 5, 5, 6, 7, 8, 9, 10, 99, None]
        )
        return (
            block_id,
            rng.choice([1, 1, 2, None]),
            rng.choice(NAMES),
            random_flag(),
            enabled_date,
        )

    def random_tx_values():
        if rng.random() < 1 / 3:
            return (
                1,
                at("2022-05-05 10:00") if rng.random() < 1 / 3 else random_timestamp(),
                random_flag(),
            )
        proc_id = rng.choices([None, 9999, int(120 ** rng.random())], [1, 1, 30])[0]
        return (
            proc_id,
            None if rng.random() < 0.02 else random_timestamp(),
            random_flag(),
        )

    def random_ingestion_time(ts):
        delay = rng.choice(
            [0, 1e-6, 0.999999, 60, -3600, -4e6, 5 * 86400 + 1e-6, 3e6, 4e7]
        )
        return (ts or random_timestamp()) + timedelta(seconds=delay)

    def random_change_log(size, hot_key, other_keys, generate_values):
        log = []
        for position in range(size):
            op = rng.choice("IUUD")
            after_image = generate_values()
            key = hot_key if rng.random() < 1 / 3 else rng.choice(other_keys)
            after_image = [None] * len(after_image) if op == "D" else after_image
            log.append(
                ((position - 5) * 10**9, op, key, *after_image, random_timestamp())
            )
        log += rng.sample(log, size // 10)
        return rng.sample(log, len(log))

    def random_csv_line():
        if rng.random() < 0.2:
            return rng.choice(EDGE_CASE_LINES)
        tx_id = 500 if rng.random() < 1 / 3 else rng.randrange(500, 900)
        return f"{tx_id},{rng.randrange(1, 30)},{random_timestamp():%Y-%m-%d %H:%M:%S},{rng.choice('1110')}"

    def random_name_filter(names):
        if rng.random() < 0.5:
            return rng.choice([None, None, None, "", "  ", "|", " | ", "\t"])
        return "|".join(
            rng.choice(names) or "unknown" for _ in range(rng.randrange(1, 6))
        )

    def random_report_params():
        start, end = sorted([random_timestamp().date(), random_timestamp().date()])
        valid_ranges = [(None, None), (start, end), (start, end), (start, start)]
        edge_case_ranges = [(None, end), (start, None), (end, start), (start, date.max)]
        edge_case_ranges += [
            (date(1999, 12, 31), date(2000, 1, 1)),
            (date(2016, 2, 2), date(2028, 2, 28)),
        ]
        date_range = rng.choice(valid_ranges * 3 + edge_case_ranges)
        return (
            *date_range,
            random_name_filter([block[2] for block in BLOCKS]),
            random_name_filter(NAMES),
        )

    procs = [(1, 1, 1, "Visado", True, date(2020, 6, 15))]
    procs += [(proc_id, *random_proc_values()) for proc_id in range(2, 131)]
    transactions = [(tx_id, *random_tx_values()) for tx_id in range(-10, 6000)]
    file_names = ["a.csv", "B.csv", "é.csv", "～.csv", "😀.csv"]
    return {
        "proc_blocks": BLOCKS,
        "procs": procs,
        "proc_tx": [(*row, random_ingestion_time(row[2])) for row in transactions],
        "proc_tx_changes": random_change_log(
            900, 17, range(5700, 6100), random_tx_values
        ),
        "proc_changes": random_change_log(150, 3, range(2, 140), random_proc_values),
        "proc_tx_lines": [
            (name, line_no, random_csv_line())
            for name in file_names
            for line_no in range(1, 201)
        ],
        "report_calls": [
            (call_id, random_timestamp(), *random_report_params())
            for call_id in range(300)
        ],
        "saved_reports": [
            (report_id, None, *random_report_params()) for report_id in range(-1, 24)
        ],
    }
