"""A small dataset of edge cases. All traffic and corrupt records are synthetic."""

import math
import random
from datetime import datetime, timedelta

from logvigil.anomalies import STANDARD_CLASSES
from tests.helpers import at, labelled, log_line, message, payload, stamp, write_table

DST_GAP_TIME = datetime(2024, 3, 10, 2, 30)
DST_OVERLAP_TIME = datetime(2024, 11, 3, 1, 30)
PRE_EPOCH_TIME = datetime(1969, 12, 31, 23, 59, 58, 500_000)
EDGE_CASE_TIMES = [DST_GAP_TIME, DST_OVERLAP_TIME, PRE_EPOCH_TIME]

TIME_TEXTS = [
    *map(stamp, EDGE_CASE_TIMES),
    *(
        stamp(offset=offset)
        for offset in ("-0500", "+1800", "+1801", "+0360", "+03:30", "Z", "")
    ),
    "05/MAR/2024:23:59:59 -0000",
    "29/feb/2024:00:00:00 +0330",
    "05/Mar/2024:10:00:00",
    "31/Feb/2024:10:00:00 +0330",
    "05/Mar/2024:24:00:00 +0330",
    "05/Mar/2024:10:00:60 +0330",
    "05/Xyz/2024:10:00:00 +0330",
    "5/Mar/2024:10:00:00 +0330",
    "2024-03-05T10:00:00+03:30",
]
TEXTS = ["/a", "/A", "/a ", "/café", "/café", "/～", "/\U0001f6d2", "/x\\y", "/1,2"]


def _log_lines(rng):
    lines = [log_line(time=text) for text in TIME_TEXTS]
    lines += [log_line(request=f"GET {text} HTTP/1.1") for text in TEXTS]
    lines += [
        log_line(size=size, status=206)
        for size in ("-", 0, "007", 2**32, 2**63 - 1, 2**63)
    ]
    lines += [
        log_line(request=request)
        for request in ("-", "GET /a", 'G"T /a b', "get / a b c")
    ]
    lines += [
        "",
        "free text",
        "\t" + log_line(),
        log_line() + ' "-" ',
        log_line()[:-1],
        log_line(ip='a"b', time='x "y" z'),
        log_line(user="someone"),
        log_line(status=20),
        log_line(status="099"),
        log_line(referrer="", agent=""),
        log_line(referrer="agent/1", agent="HTTPS://shop.example/"),
        log_line(agent='say \\"hi\\"'),
        log_line(agent="x" * 20_000),
        log_line(request="GET /internal/admin/access HTTP/1.1", status=503),
    ]
    slow_times = [0, 20]
    for gap in [60, 600, *(rng.randint(60, 600) for _ in range(30)), 59, 60, 601]:
        slow_times.append(slow_times[-1] + gap)
    lines += [
        log_line("slow", stamp(at(t)), f"GET /{t % 7} HTTP/1.1")
        for t in slow_times + slow_times[5:9]
    ]
    lines += [
        log_line(f"f{n % 9}", stamp(at(90_000 + n)), f"GET /{n % 2} x")
        for n in range(60)
    ]
    lines += [
        log_line(f"e{n % 3}", stamp(at(-9_000 + n)), status=404, size=n)
        for n in range(8)
    ]
    lines += [
        log_line(request="GET /limit x", size=size) for size in [100] * 27 + [1_001] * 3
    ]
    lines += [
        log_line(request="GET /tail x", size=3**n if n < 20 else n) for n in range(120)
    ]
    return [(n, f"server-{n % 3}.log", 2 * n, line) for n, line in enumerate(lines)]


def _messages(rng):
    values = [payload(date_time=text) for text in [*TIME_TEXTS, None]]
    values += [payload(request_arg=f"{text} HTTP/1.1") for text in TEXTS]
    for number in (
        None,
        "404",
        "+7",
        "-3",
        " 5",
        "1.0",
        "",
        "-",
        "word",
        2**31 - 1,
        2**31,
        10**30,
    ):
        values += [payload(status_code=number), payload(response_size=number)]
    values += [
        payload(**{name: None}, status_code=500)
        for name in ("ip_address", "request_arg")
    ]
    values += [
        payload(extra={"ip_address": "inner"}),
        payload(request_arg="/no/protocol"),
    ]
    values += [None, b"", b"{}", b"null", b"17", b'"text"', b"{'ip_address': 'a'}"]
    values += [
        payload()[:-1],
        payload() + b"}",
        b"[" + payload() + b"]",
        b" " + payload() + b"\n",
    ]
    for _ in range(150):
        time = stamp(at(rng.choice([0, 55_770, 56_400, 57_000]) + rng.randint(0, 70)))
        ip = rng.choice(["busy", "busy", "busy", "other"])
        status = rng.choice([200, 200, 500])
        values += [
            payload(ip_address=ip, date_time=time, status_code=status)
        ] * rng.randint(1, 2)
    keys = [b"0", b"1", b"", None]
    return [
        message(n, value, rng.choice(keys), n % 3) for n, value in enumerate(values)
    ]


def _labelled_rows(rng):
    cases = [{"time": time} for time in [*EDGE_CASE_TIMES, at(0.000_999)]]
    cases += [{"path": text} for text in [*TEXTS, "", 'say "hi"', "two\nlines"]]
    cases += [
        {name: None} for name in ("ip", "time", "method", "path", "status", "size")
    ]
    cases += [
        {name: None} for name in ("referrer", "user_agent", "anomalous", "category")
    ]
    cases += [
        {"category": name, "anomalous": 1} for name in ("DDoS", "ddos ", "port_scan")
    ]
    cases += [{"ip": "#1"}, {"anomalous": 1}, {"anomalous": 2}, {"size": 9_000}, {}, {}]
    for category, gap in (("ddos", 2), ("error_spike", 60), ("slow_burst", 600)):
        time = at()
        for _ in range(60):
            time += timedelta(
                seconds=rng.choice([0, gap / 2, gap, gap, gap + 0.001, 3_600])
            )
            ip = f"ip{rng.randint(0, 25)}"
            path = f"/{rng.randint(0, 1)}"
            fields = {
                "ip": ip,
                "time": time,
                "path": path,
                "status": rng.choice([200, 500]),
            }
            cases.append(fields | {"category": category, "anomalous": 1})
    return [labelled(3 * n - 10, **overrides) for n, overrides in enumerate(cases)]


def _csv_lines():
    valid = "192.0.2.1,2024-03-05 10:00:00.250,GET,/a,200,512,-,agent/1,0,not anomalous"
    lines = [
        "ip,time,method,path,status,size,referrer,user_agent,anomalous,category",
        valid,
        valid,
    ]
    paths = [
        '"/1,2"',
        '"a""b"',
        '""',
        '""""',
        'a"b',
        '"a"b',
        '"open',
        "a\\",
        " a ",
        '""' * 9_000,
    ]
    lines += [valid.replace("/a", path) for path in paths]
    lines += [
        valid.replace("512", size)
        for size in ("", "+5", '"7"', " 5", "1.0", "2147483648")
    ]
    times = [
        "",
        "2024-03-10 02:30:00",
        "2024-02-30 10:00:00",
        "2024-03-05 10:00:00.1234567",
    ]
    lines += [valid.replace("2024-03-05 10:00:00.250", time) for time in times]
    lines += [
        "",
        "," * 9,
        valid + ",",
        valid.partition(",")[2],
        valid.replace("200", "fine"),
    ]
    return [(n, "labelled.csv", n, line) for n, line in enumerate(lines)]


def _forest_nodes():
    """Build trees with a null threshold, null indices, a missing child, an unknown feature and ties."""
    splits = [
        (0, 1, "status", 499.0, None, 5, 5),
        (0, 2, "path", None, [1, 2], 3, 1),
        (0, 3, None, None, None, 0, 4),
        (0, 5, None, None, None, 2, 0),
        (1, 1, "size", None, None, 5, 5),
        (1, 2, None, None, None, 0, 9),
        (1, 3, "ip", None, [0], 1, 1),
        (1, 6, "method", None, None, 1, 1),
        (1, 7, "colour", 1.0, None, 1, 3),
        (1, 13, "unix_time", 1_709_680_000.0, None, 1, 2),
        (1, 14, None, None, None, 9, 0),
        (1, 27, None, None, None, 2, 1),
    ]
    nodes = [
        ("binary", *split, [normal, anomalous]) for *split, normal, anomalous in splits
    ]
    for *split, normal, anomalous in splits:
        counts = [normal, 0, 0, 0, 0, 0, 0]
        counts[6 if split[1] in (3, 27) else 3] = anomalous
        nodes.append(("multiclass", *split, counts))
    return nodes


def _past_scores(rng):
    scores = [None, math.nan, math.inf, -math.inf, 0.0, -0.0, 0.5, 0.5, 1e300, -2.0]
    flags = [0.0, 0.0, 1.0, 1.0, None, 0.5]
    classes = [0.0, 0.0, 1.0, 2.0, 7.0, 2.5, None, math.nan]
    binary = [(1, "unusable", None, None, None), (1, "one class", 0.0, 0.0, 1.0)]
    multiclass = [(1, "unusable", None, 1.0)]
    for request_id in range(60):
        for model in rng.sample(["a", "B", "c"], 2):
            row = (
                request_id,
                model,
                rng.choice(flags),
                rng.choice(flags),
                rng.choice(scores),
            )
            binary += [row] * rng.randint(1, 2)
            multiclass += [
                (request_id, model, rng.choice(classes), rng.choice(classes))
            ]
    return binary, multiclass


def write_edge_case_tables(folder):
    rng = random.Random(7)
    binary_scores, class_scores = _past_scores(rng)
    tables = {
        "access_lines": _log_lines(rng),
        "topic_messages": _messages(rng),
        "labelled_requests": _labelled_rows(rng),
        "labelled_csv_lines": _csv_lines(),
        "past_binary_scores": binary_scores,
        "past_class_scores": class_scores,
        "class_names": list(STANDARD_CLASSES.items())[:6],
        "saved_vocabulary": [("ip", "busy", 0), ("path", "/a", 0), ("path", "/A", 1)],
        "saved_forest_nodes": _forest_nodes(),
        "label_arrivals": [
            (rng.randint(-5, 300), rng.choice([None, at(rng.uniform(0, 200_000))]))
            for _ in range(400)
        ],
    }
    for name, rows in tables.items():
        write_table(folder, name, rows[1::2])
        write_table(folder, name, rows[::2])
    return str(folder)
