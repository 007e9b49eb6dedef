"""A small dataset covering every edge case the jobs must handle, with hot keys that hold a third of the rows.

All of the data is synthetic, including the users, the IP addresses and the deliberately malformed lines.
"""

from __future__ import annotations

import json
import random
from pathlib import Path

from tests.support.tables import (
    DAY,
    HOUR,
    MINUTE,
    SECOND,
    START_MS,
    make_click_line,
    impression,
    millis_to_datetime,
    write_tables,
)

REFERRERS = [
    *(
        "b.example",
        "B.example",
        " https://WWW.b.example:80/x?y ",
        "www.www.b.example",
        "http://",
        "www.",
        "É.example",
    ),
    *(
        "a, b",
        "a",
        "null",
        "",
        None,
        "r}",
        "r/~7^",
        "tab\tinside",
        'quote"\\',
        "😀.example",
        "ｆｕｌｌ",
        7,
        "ftp://c",
    ),
]
ADS = ["ad1", "ad10", "ad2", "AD1", "c", "b, c", "null", "", None, 7, "7", True]
USERS = [*(f"u{number}" for number in range(25)), "", None, "192.0.2.1"]
ADDRESSES = [*(f"192.0.2.{number}" for number in range(1, 200)), "", None, "u1"]
DELAYS = [
    -1,
    0,
    1,
    10 * SECOND,
    10 * SECOND + 1,
    20 * SECOND + 1,
    MINUTE,
    30 * MINUTE,
    30 * MINUTE + 1,
    8 * DAY,
]
LAGS = [*[SECOND] * 12, HOUR, HOUR + 1, -HOUR, -HOUR - 1, 9 * DAY]
EDGE_CASE_NUMBERS = [
    None,
    0,
    -5,
    "12",
    "soon",
    12.0,
    10**13 - 1,
    10**13,
    10**30,
    [1],
    {"ts": 1},
    True,
]

MALFORMED_LINES = [
    *(
        "",
        " \t ",
        "junk",
        "no referrer here",
        "123",
        "null",
        '"text"',
        "[1,2]",
        "{",
        "{}",
        "}{",
    ),
    '{"impressionId":"i1","referrer":"torn',
    '{"impressionId":"i1"}{"impressionId":"i2"}',
    '{"impressionId":"i1"},{"impressionId":"i2"}',
    '{"impressionId":"i1"} tail',
    '{"impressionId":"i1"}]',
    '{"impressionId":"i1"}}',
    '[{"impressionId":"i1"}]',
    '{"impressionId":"i1",}',
    "{'impressionId':'i1'}",
    '{"impressionId":"i1","ts":NaN}',
    '{"impressionId":"i1","ts":012}',
    '{"impressionId":"i1","note":"raw\ttab"}',
    '{"impressionId":null,"referrer":"r"}',
    '{"impressionID":"i1"}',
    '{"nested":{"impressionId":"i1"}}',
]
EDGE_CASE_LINES = [
    '{"impressionId":"x","impressionId":"i3","ts":1,"ts":"2","slot":"top","slot":4}',
    '{"impressionId":"i4","note":"no referrer"}',
    'referrer {"impressionId":"i5"} \t',
    '{ "impressionId" : "i6" , "old" : {"a":1,"a":[{"b":"}"}]} , "tags":[], "":false, "n":-1.5e3 }',
    '{"impressionId":"i\\u0037","referrer":"https:\\/\\/b.example\\/","\\u0061dId":"ad1"}',
    '{"impressionId":"i8","\\u0072eferrer":"hidden.example"}',
]

WORDS = [
    *(
        "cat",
        "Cat,",
        "CAT",
        "cart",
        "cut",
        "at",
        "a",
        "dog",
        "dogs",
        "(dog)",
        "don't",
        "...",
        "42",
        "Zebra",
    ),
    *(
        "café",
        "café",
        "CAFÉ!",
        "ΟΔΟΣ",
        "İz",
        "ｆｕｌｌ",
        "😀",
        "a😀b",
        "no break",
        "v\x0btab",
        "p s",
    ),
    *("x" * 300, "x" * 299 + "y", *(f"rare{number}" for number in range(150))),
]
SEPARATORS = [*[" "] * 8, "  ", "\t", "\f", "\n", "\r\n", "\r", "\n\n", " \r\r\n"]
LINE_ENDS = ["\n", "\r\n", "\r", None]
SEARCHES = [
    *(
        ("the", None),
        ("the", "the"),
        ("cat dog", None),
        ("cat dog", None),
        ("the the", "cat"),
        ("the cat the", ""),
    ),
    *(
        (" dog\tthe  cat ", "Zebra 42"),
        (None, "cat"),
        ("", None),
        (" \t", None),
        ("missing the", None),
        ("ct", None),
    ),
    *(
        ("q", None),
        ("cafe", None),
        ("a😁b 😀", None),
        ("rare1", None),
        ("x" * 298, None),
        ("the the the", "missing"),
    ),
]


def write_edge_case_tables(data_dir: Path) -> str:
    """Write the edge-case input tables to ``data_dir``. The data is deterministic."""
    rng = random.Random(11)
    lines = _generate_log_lines(rng)
    files = _generate_files(rng)
    return write_tables(
        data_dir,
        impression_log=_generate_log_rows(rng, lines[::2]),
        click_log=_generate_log_rows(rng, lines[1::2]),
        ad_catalog=[
            ("ad1", 1, 10, "cat dog cat"),
            ("ad10", 1, 10, "the"),
            ("ad2", None, 10, "the  dog"),
            ("c", None, None, None),
            ("", 2, None, ""),
            ("never", 3, 30, "the cat"),
            ("never-either", 3, 30, "cat the"),
            ("7", 4, 30, "café rare1 rare2 the"),
            ("AD1", 4, 30, "the"),
            ("null", 4, 30, "the Zebra"),
        ],
        corpus_files=files.items(),
        corpus_changes=_generate_changes(rng, files),
        text_lines=_generate_shipped_lines(rng),
        saved_searches=[
            (search_id, *search) for search_id, search in enumerate(SEARCHES)
        ],
        documents=[
            (number * 7 - 100, text) for number, text in enumerate(files.values())
        ],
    )


def _skewed_choice(rng: random.Random, hot_key: object, other_keys: list) -> object:
    return hot_key if rng.random() < 1 / 3 else rng.choice(other_keys)


def _maybe_edge_case_number(rng: random.Random, default: int) -> object:
    return rng.choice(EDGE_CASE_NUMBERS) if rng.random() < 0.06 else default


def _generate_log_lines(rng: random.Random) -> list[tuple[int, str]]:
    lines = []
    for number in range(1200):
        midnight = START_MS + rng.randrange(24) * DAY
        impression_ts = (
            midnight + rng.randrange(-6, 6) * 30 * MINUTE + rng.choice([0, 0, 1, -1])
        )
        user = _skewed_choice(rng, "hot-user", USERS)
        for _ in range(rng.choice([0, *[1] * 8, 2, 3])):
            fields = {
                "ts": _maybe_edge_case_number(
                    rng, impression_ts + rng.choice([0, 0, 0, -MINUTE])
                ),
                "userId": user,
                "device": rng.choice(["phone", "tv", None]),
                "slot": _maybe_edge_case_number(rng, rng.randint(1, 3)),
            }
            referrer = _skewed_choice(rng, "hot.example", REFERRERS)
            ad = _skewed_choice(rng, "ad1", ADS)
            lines.append(
                (impression_ts, impression(f"i{number}", referrer, ad, **fields))
            )
        for _ in range(rng.choice([0, 0, 0, 1, 1, 2, 4])):
            click_ts = impression_ts + rng.choice(DELAYS)
            click_user = user if rng.random() < 0.7 else f"guest{rng.randrange(150)}"
            fields = {
                "adId": rng.choice(ADS),
                "userId": click_user,
                "ip": rng.choice(ADDRESSES),
            }
            impression_id = rng.choice([*[f"i{number}"] * 8, "", "undefined"])
            lines.append(
                (
                    click_ts,
                    make_click_line(
                        impression_id,
                        ts=_maybe_edge_case_number(rng, click_ts),
                        **fields,
                    ),
                )
            )

    click_ts = START_MS + DAY
    lines.append(
        (
            click_ts,
            impression("hot-id", "hot.example", "ad1", ts=click_ts, userId="hot-user"),
        )
    )
    for _ in range(700):
        click_ts += rng.choice(
            [0, 1, *[2 * SECOND] * 9, 10 * SECOND + 1, MINUTE - 1, MINUTE, MINUTE + 1]
        )
        bot = _skewed_choice(rng, "bot", ["bot", "bot2", None])
        lines.append(
            (click_ts, make_click_line("hot-id", ts=click_ts, userId=bot, ip="hot"))
        )
    for edge in range(60):
        lines.append(
            (
                START_MS,
                make_click_line(
                    "chain", userId=f"link{edge // 2:02}", ip=f"hop{(edge + 1) // 2}"
                ),
            )
        )

    lines += [
        (START_MS + rng.randrange(20 * DAY), line)
        for line in MALFORMED_LINES + EDGE_CASE_LINES
    ]
    lines += [
        (ts, "17\t" + json.dumps(json.loads(line), ensure_ascii=False))
        for ts, line in lines[:300:3]
    ]
    rng.shuffle(lines)
    return lines


def _generate_log_rows(rng: random.Random, lines: list[tuple[int, str]]) -> list[tuple]:
    rows = [
        (
            _skewed_choice(rng, "hot.log", ["a.log", "b/é.log", ""]),
            number * 40 - 80,
            millis_to_datetime(ts + rng.choice(LAGS)),
            line,
        )
        for number, (ts, line) in enumerate(lines)
    ]
    return rows + rng.choices(rows, k=100)


def _text(
    rng: random.Random, word_count: int, separators: list[str] = SEPARATORS
) -> str:
    parts = (
        _skewed_choice(rng, "the", WORDS[: rng.choice([12, None])])
        + rng.choice(separators)
        for _ in range(word_count)
    )
    return rng.choice(["", *separators]) + "".join(parts) + rng.choice(["", "end"])


def _generate_files(rng: random.Random) -> dict[str, str | None]:
    files = {
        f"shelf{number % 3}/doc{number}.txt": _text(rng, rng.randrange(30))
        for number in range(280)
    }
    files |= {f"box{number}/notes.txt": _text(rng, 10) for number in range(140)}
    edge_case_paths = (
        "a b+c%20.txt",
        "_dir/seen.txt",
        "x/_hidden",
        "x/.hidden",
        "x/é😀.txt",
    )
    files |= {path: _text(rng, 12) for path in edge_case_paths}
    files |= {
        "x/null.txt": None,
        "x/empty.txt": "",
        "x/blank.txt": " \r\n\n\t",
        "x/one.txt": "the",
    }
    return files | {
        "deep/er/large.txt": _text(rng, 3000),
        "x/copy.txt": files["shelf1/doc1.txt"],
    }


def _generate_changes(rng: random.Random, files: dict[str, str | None]) -> list[tuple]:
    paths = [
        *rng.sample(sorted(files), 40),
        "new/notes.txt",
        "new/fresh.txt",
        "x/.hidden",
        "x/null.txt",
    ]
    changes = []
    for change_id in range(-30, 330, 3):
        operation = rng.choice(["put", "put", "delete", "DELETE"])
        text = rng.choice([None, _text(rng, 8), _text(rng, 20)])
        changes.append(
            (change_id, _skewed_choice(rng, "box0/notes.txt", paths), operation, text)
        )
    changes += [(1000, "x/one.txt", "delete", None), (1001, "x/one.txt", "put", "the")]
    timestamped = [
        (*change, millis_to_datetime(START_MS + rng.randrange(DAY)))
        for change in changes
    ]
    return rng.sample(timestamped * 2, len(timestamped) * 2)


def _generate_shipped_lines(rng: random.Random) -> list[tuple]:
    line_numbers_by_path = {
        "big/log.txt": range(1, 400),
        "other/log.txt": range(1, 60),
        "gap.txt": [*range(1, 30), *range(31, 90)],
        "headless.txt": range(2, 40),
        "sparse.txt": [
            -70_000,
            -1,
            0,
            1,
            2,
            65_535,
            65_536,
            65_537,
            10**6,
            2**62,
            2**62 + 1,
        ],
    }
    rows = [
        (
            path,
            line_no,
            _text(rng, rng.choice([0, 0, 3, 8]), [" ", "\t"]),
            rng.choice(LINE_ENDS),
        )
        for path, line_numbers in line_numbers_by_path.items()
        for line_no in line_numbers
    ]
    rows += [
        ("long.txt", 1, "the cat " * 1200, "\n"),
        ("long.txt", 2, "", None),
        ("long.txt", 3, "", None),
    ]
    rows += [rows[5]] * 300 + rng.choices(rows, k=40)
    return rng.sample(rows, len(rows))
