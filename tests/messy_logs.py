"""Generate random logs with frequent edge cases. All text is synthetic test data and is deliberately corrupted."""

import random
from datetime import datetime, timedelta

DOC_IDS = [
    f"{base}_{number}"
    for base in ("LAW", "REG011", "reg011", "EXP4_")
    for number in range(4)
]
MALFORMED_DOC_IDS = [
    "9REG1_1",
    "LAW_",
    "LAW_1,",
    "{LAW_1}",
    "LAW_1\xa0",
    "LAW_2\u2028",
    "x{LAW_3",
    "_1_1",
    "(a)LAW_2",
]
SEARCH_IDS = ["1001", "1002", "-123", "0123", "00123", "0000", "9" * 25]
MALFORMED_SEARCH_IDS = [
    "123",
    "+1234",
    "{2020}",
    "12a4",
    "-12",
    "\u0661\u0662\u0663\u0664",
]
QUERIES = [
    "{tax}",
    "{ TAX }",
    "{tax\t code}",
    "{Tax Code}",
    "{\u041d\u0414\u0421}",
    "{}",
    "{ }",
    "{a\xa0b}",
    "{open",
    "[{x}] {y}",
    "{QS 2020}",
]
INVALID_TIMESTAMPS = [
    "31.02.2024_10:00:00",
    "99.99.2024_00:00:00",
    "01.03.2024_10:00",
    "01.03.2024_24:00:00",
    "01.03.2024_23:59:60",
    "0000-01-01T00:00",
    "2024-03-01T10:00:00.5",
    "Fri,_1_mar_2024_10:00:00",
    "2024-03-01T10:00+03",
]
EXTREME_TIMESTAMPS = [
    "01.01.0001_00:00:00",
    "9999-12-30T23:59:59Z",
    "10.10.1582_12:00:00",
    "Wed,_31_Dec_1969_23:59:59_-0500",
]
# Just before a month boundary, and just before the daylight saving gap in the test time zone.
BASE_TIMESTAMPS = [datetime(2024, 2, 29, 23, 30), datetime(2024, 3, 10, 1, 45)]
OFFSET_SECONDS = [0, 0, 1, 59, 60, 900, 1799, 1800, 1801, 3600, 3601, 86400, 86401]
TIMESTAMP_FORMATS = [
    "%d.%m.%Y_%H:%M:%S",
    "%d/%m-%YT%H:%M:%S+0300",
    "%Y-%m-%dT%H:%M:%S-05:00",
    "%Y.%m.%d_%H:%M",
    "Xyz,_%d_%b_%Y_%H:%M:%S_+0300",
]


def generate_timestamp(rng):
    random_value = rng.random()
    if random_value < 0.12:
        return rng.choice(
            INVALID_TIMESTAMPS + EXTREME_TIMESTAMPS + ["", "", "01.03.2024"]
        )
    return (
        rng.choice(BASE_TIMESTAMPS) + timedelta(seconds=rng.choice(OFFSET_SECONDS))
    ).strftime(rng.choice(TIMESTAMP_FORMATS))


def search_id(rng):
    return rng.choice(SEARCH_IDS if rng.random() < 0.85 else MALFORMED_SEARCH_IDS)


def documents(rng, max_count):
    return " ".join(
        rng.choice(DOC_IDS if rng.random() < 0.9 else MALFORMED_DOC_IDS)
        for _ in range(rng.randint(0, max_count))
    )


def event(rng):
    result_lines = [
        f"{search_id(rng)} {documents(rng, 6)}",
        *(documents(rng, 3) for _ in range(rng.choice([0, 0, 1, 9]))),
    ]
    field_lines = rng.choices(
        [
            f"number {documents(rng, 1)}",
            'title "LAW_1 2020"',
            "year 2020",
            "Year <x y>",
            "",
        ],
        k=rng.randint(0, 4),
    )
    noise_lines = [
        None,
        "",
        " \t",
        "qs 1001",
        "CARD_SEARCH_END",
        f"CARD_SEARCH_END QS {generate_timestamp(rng)} REG011_1",
        "{QS}",
    ]
    doc_open_lines = [
        f"DOC_OPEN {generate_timestamp(rng)} {search_id(rng)} {rng.choice(DOC_IDS)} {documents(rng, 1)}"
    ]
    return rng.choice(
        [
            [f"QS {generate_timestamp(rng)} {rng.choice(QUERIES)}", *result_lines],
            [f"QS {generate_timestamp(rng)} {rng.choice(QUERIES)} {result_lines[0]}"],
            [
                f"CARD_SEARCH_START {generate_timestamp(rng)}",
                *field_lines,
                f"CARD_SEARCH_END {documents(rng, 1)}",
                *result_lines,
            ],
            [
                f"CARD_SEARCH_START {generate_timestamp(rng)} {documents(rng, 1)}",
                *field_lines,
                *result_lines,
            ],
            doc_open_lines,
            doc_open_lines,
            doc_open_lines * 2,
            [
                "[node 3] DOC_OPEN",
                generate_timestamp(rng),
                f"{search_id(rng)}\t{documents(rng, 2)}",
            ],
            [
                f"{rng.choice(['SESSION_START', 'SESSION_END'])} {generate_timestamp(rng)} {documents(rng, 1)}"
            ],
            [rng.choice(noise_lines)],
        ]
    )


def generate_log_lines(rng, num_events):
    return [line for _ in range(num_events) for line in event(rng)][rng.randint(0, 1) :]


def generate_log_line_rows(rng):
    files = {
        f"s{number}.log": generate_log_lines(rng, rng.choice([1, 2, 5, 12]))
        for number in range(40)
    }
    files["hot.log"] = generate_log_lines(rng, 250)
    files["copy of s7.log"] = files["s7.log"]
    files["hot (2).log"] = [line or "" for line in files["hot.log"]]
    files["blank.log"] = [None, " "]
    files["unmarked.log"] = [documents(rng, 3) for _ in range(30)]
    burst_timestamps = [
        datetime(2024, 2, 29, 23, 59, 30) + timedelta(seconds=5 * (i // 2))
        for i in range(30)
    ]
    files["robot.log"] = [
        f"QS {timestamp:%d.%m.%Y_%H:%M:%S} {{bot}} {7000 + i}"
        for i, timestamp in enumerate(burst_timestamps)
    ]
    files["robot.log"] += ["LAW_1", "DOC_OPEN 01.03.2024_00:05:00 7029 LAW_1"]
    files["robot.log.1"] = ["DOC_OPEN 01.03.2024_00:06:00 7029 LAW_1", "SESSION_END"]
    rows = []
    for source, lines in files.items():
        line_no = rng.choice([0, 0, 0, 70])
        for line in lines:
            line_no += rng.choice([1] * 12 + [2, 20])
            delay = timedelta(
                seconds=rng.choice(OFFSET_SECONDS),
                microseconds=rng.choice([0, 999_999]),
            )
            received_at = (
                None if rng.random() < 0.1 else rng.choice(BASE_TIMESTAMPS) + delay
            )
            rows += [(source, line_no, line, received_at)] * rng.choice([1] * 9 + [3])
    rng.shuffle(rows)
    return rows


def generate_deliveries(rng, log_line_rows):
    rows = []
    for delivery_id in range(60):
        text = "".join(
            (line or "") + rng.choice(["\n", "\r\n", "\r"])
            for line in generate_log_lines(rng, rng.choice([1, 4, 15]))
        )
        content = (
            rng.choice([b"", b"\xef\xbb\xbf"])
            + text.encode()
            + rng.choice([b"", b"", b"\xff\xed\xa0\x80 \xe2\x82"])
        )
        source = rng.choice(
            [f"s{rng.randrange(30, 55)}.log"] * 6
            + ["_partial.log", ".hidden.log", "a b+c%20[1].log"]
        )
        rows.append(
            (
                delivery_id,
                source,
                rng.choice(BASE_TIMESTAMPS),
                rng.choice([content] * 8 + [None, b""]),
            )
        )
    unchanged_rows = sorted({row for row in log_line_rows if row[0] == "blank.log"})
    rows.append(
        (
            60,
            "blank.log",
            BASE_TIMESTAMPS[0],
            "".join(f"{row[2] or ''}\n" for row in unchanged_rows).encode(),
        )
    )
    return rows


def generate_messy_tables(seed):
    """Generate rows for all five input tables, keyed by table name."""
    rng = random.Random(seed)
    entries = [
        *DOC_IDS[::2],
        *MALFORMED_DOC_IDS,
        " LAW_1\r",
        "LAW_1",
        "QS",
        "0000",
        "{tax}",
        "A_1,B_2",
        "NONE_1",
        "",
        " ",
        None,
    ]
    target_args = [
        "a.txt",
        "b,c.txt",
        "blank.txt",
        "gone.txt",
        " LAW_1, REG011_2,,LAW_1",
        "LAW_3",
        ", ,",
        "",
        None,
    ]
    event_names = [
        "QS",
        "CARD_SEARCH_START",
        "CARD_SEARCH_END",
        "DOC_OPEN",
        "qs",
        " QS",
        "SESSION_START",
        None,
    ]
    log_line_rows = generate_log_line_rows(rng)
    return {
        "log_lines": log_line_rows,
        "log_files": generate_deliveries(rng, log_line_rows),
        "watch_list": [(entry,) for entry in entries],
        "target_files": [(rng.choice(target_args[:2]), entry) for entry in entries * 2]
        + [("blank.txt", " ")],
        "count_requests": [
            (request_id, rng.choice(event_names), rng.choice(target_args))
            for request_id in range(80)
        ],
    }
