"""Small edge-case tables. All data is synthetic, including the corrupt text.

Timestamps cluster on window boundaries and within a microsecond of them, one hot IP accounts for a
third of the rows, and the data covers anything the schemas allow: nulls, duplicates, inverted
windows and unusual strings.
"""

from __future__ import annotations

import json
import math
from random import Random

from doorward.schemas import ACTIONS
from tests.samples import (
    alert_row,
    at,
    counter_row,
    event,
    login_row,
    message_row,
    aware_timestamp,
    raw_message,
)

DAY = 86_400
GATEWAY_IP = "10.9.0.1"
VALID_IPS = [f"10.1.{network}.{host}" for network in (1, 2) for host in range(1, 9)]
EDGE_CASE_IPS = [
    "",
    " 10.1.1.1",
    "10.1.1.1\n",
    "10.01.1.1",
    "10.1.1.256",
    "::1",
    "é" * 64,
    "😀" * 64,
    "￮",
    "x" * 65,
]
EDGE_CASE_ACTIONS = ["", "LOGIN_FAIL", "login_fail ", "😀" * 32, "y" * 33]
PORTS = [22, 22, 22, 80, 443, 1, 65_535, 0, -1, 65_536, None]
SEVERITIES = ["medium", "medium", "high", "high", "low", "critical", "HIGH", ""]
RULES = ["failed_login_burst", "blacklisted_ip", "by_hand"]

# Offsets near the start and end of the dashboard's time range, midnight, the epoch, and one year ahead.
BASE_TIME_OFFSETS = [
    -30 * DAY,
    -3600,
    0,
    0,
    -10 * DAY,
    -aware_timestamp(0).timestamp(),
    365 * DAY,
]

CORRUPT_VALUES = [
    None,
    b"",
    b"  ",
    b"null",
    b"7",
    b"{}",
    b"[]",
    b'[{"ip": "a", "action": "connect", "port": 22, "ts": 1743379201}]',
    b'{"ip": "a", "action": "conn',
    b'{"ip": "a", "port": 22, "ts": 1743379201',
    b'{"ip": "a\\q, "port": 1}',
    b"\x80\xfe\x01 not text",
    b'{"ts": "soon"}',
    b'{"IP": "a", "Action": "connect", "ts": 1743379201}',
    b'{"via": {"ip": "b", "port": 1}, "ts": 1743379201.5,\n "action": "login\\u005fok", "ip": "a"}\n',
]
INVALID_FIELD_VALUES = {
    "ip": [7, True, None, [1], {"a": 1}],
    "action": [7, False, None],
    "port": ["22", 21.5, 22.0, 2**31, -(2**31), 10**30, [22], True],
    "ts": [
        "NaN",
        "Infinity",
        "-Infinity",
        "+INF",
        "1743379201",
        -1,
        0,
        1e300,
        4102444800,
        1743379201000,
        None,
    ],
}


class EdgeCaseGenerator:
    def __init__(self, seed: int):
        self.random = Random(seed)

    def tables(self) -> dict[str, list]:
        return {
            "topic_messages": self.messages(),
            "event_archive": self.with_copies(self.noise() + self.attacks())
            + self.slow_guessers(),
            "alerts": self.alerts(),
            "event_counts": self.counters(),
            "staged_alerts": self.staged(
                [row[1:] for row in self.alerts()], count_at=4
            ),
            "staged_counts": self.staged(
                [row[1:-1] for row in self.counters()], count_at=3
            ),
            "blacklist": [
                (ip, feed)
                for ip in [*VALID_IPS[:3], *EDGE_CASE_IPS[::3], "scanner-0"]
                for feed in ("x", None)
            ],
            "blacklist_updates": self.updates(),
            "blocked_ranges": self.ranges(),
            "ip_verdicts": self.verdicts(),
            "account_events": self.account_events(),
            "live_blacklist_updates": self.updates(
                [7200, 10_800, 14_400], first_id=1000
            ),
        }

    def pick(self, options):
        return self.random.choice(options)

    def near(self, base_time: float, slots: int = 14) -> float:
        offset = self.pick(
            [0, 0, 0, 1e-6, -1e-6, 15, round(self.random.uniform(0, 30), 6)]
        )
        return base_time + 30 * self.random.randint(-slots, slots) + offset

    def ip(self) -> str | None:
        return self.pick(
            [GATEWAY_IP] * 13 + VALID_IPS + [self.pick([*EDGE_CASE_IPS, None])] * 8
        )

    def action(self) -> str | None:
        return self.pick(
            [*ACTIONS, *["login_fail"] * 4, self.pick([*EDGE_CASE_ACTIONS, None])]
        )

    def with_copies(self, rows: list) -> list:
        return [
            row for row in rows for _ in range(self.pick([1] * 12 + [2, 3, 5, 6, 11]))
        ]

    def noise(self) -> list:
        times = [self.near(self.pick(BASE_TIME_OFFSETS)) for _ in range(1500)] + [
            None
        ] * 30
        return [
            event(time, self.ip(), self.action(), self.pick(PORTS)) for time in times
        ] + [
            (None,) * 5,
            ("untimed", "connect", None, math.nan, None),
            ("untimed", 'quote"\\\n', 1, math.inf, None),
            ("untimed", "port_scan", 1, 5e-324, None),
        ]

    def attacks(self) -> list:
        rows = []
        for i in range(24):
            tool_ports = range(100 * (i % 3) + 1, 100 * (i % 3) + 13)
            ports = [
                *self.random.sample(tool_ports, self.pick([9, 10, 11, 12, 12])),
                *self.pick([[], [22], [999 + i]]),
            ]
            rows += [
                event(self.near(0), f"scanner-{i}", "port_scan", port) for port in ports
            ]
        for i in range(24):
            first_window = self.pick([2 * i, 2 * (i // 3)])
            windows = [
                *range(first_window, first_window + self.pick([3, 5, 5, 6])),
                *range(-40 * i, -40 * i + i),
            ]
            rows += [
                event(-5 * DAY + 30 * window, f"guesser-{i}")
                for window in windows
                for _ in range(6)
            ]
        for n_intervals, jitter in [(19, 0), (20, 0), (40, 3), (40, 6), (40, 9)]:
            times = [
                -4 * DAY + 60 * step + self.pick([0, 0, 0, jitter])
                for step in range(n_intervals + 1)
            ]
            rows += [
                event(time, f"caller-{n_intervals}-{jitter}", "connect")
                for time in times
            ]
        for i in range(6):
            times = [
                -2 * DAY + self.pick([0, 15, 30 - 1e-6] * 4 + [30])
                for _ in range(9 + i)
            ]
            rows += [
                event(time, f"sweeper-{i}", self.action(), port)
                for port, time in enumerate(times)
            ]
        return rows

    def slow_guessers(self) -> list:
        rows = []
        for i, (n_windows, n_failures) in enumerate(
            [(20, 1), (21, 1), (21, 1), (5, 5), (4, 6), (150, 1)]
        ):
            rows += [
                event(-3 * DAY + 600 * window, f"slow-{i}")
                for window in range(n_windows)
            ] * n_failures
        return [*rows, event(-2 * DAY - 1e-6, "slow-2", "login_ok")]

    def messages(self) -> list:
        rows = []
        for _ in range(1200):
            sent_at = self.near(3600 * self.pick([2, 3, 3, 4]), slots=22)
            delay = self.pick([0, 0, 0, 1, 30, 60, 90, 3600, -30, -30.001, -600])
            action = self.pick([self.action(), self.action(), "login_ok", "port_scan"])
            rows.append(
                message_row(
                    sent_at,
                    self.ip(),
                    action,
                    self.pick(PORTS),
                    round(min(sent_at + delay, 17_999), 3),
                )
            )
        for i in range(5):
            times = [
                7200 + self.pick([0, 15, 30 - 1e-6] * 4 + [30]) for _ in range(10 + i)
            ]
            rows += [
                message_row(time, f"sweeper-{i}", self.action(), port, 7230)
                for port, time in enumerate(times)
            ]
        valid_payload = {
            "ip": GATEWAY_IP,
            "action": "login_fail",
            "port": 22,
            "ts": aware_timestamp(7200).timestamp(),
        }
        invalid_payloads = [
            json.dumps(valid_payload | {key: value}).encode()
            for key, values in INVALID_FIELD_VALUES.items()
            for value in values
        ]
        rows += [
            raw_message(value, 7200) for value in CORRUPT_VALUES + invalid_payloads
        ]
        offsets = [-4100, 4000, 2**40]
        rows_with_offsets = []
        for _, _, received_at, value in self.with_copies(rows):
            partition = self.pick([0, 0, 1, 2])
            offsets[partition] += self.pick([1] * 150 + [2, 3, 4096, 10**7])
            rows_with_offsets.append(
                (partition, offsets[partition], received_at, value)
            )
        return rows_with_offsets

    def alerts(self) -> list:
        rows = []
        for _ in range(400):
            start = self.near(self.pick(BASE_TIME_OFFSETS), slots=25)
            ip = (self.ip() or "")[:64]
            rule = self.pick(RULES)
            duration = self.pick(
                [30] * 12 + [60, 60, 0, -45, 1e-6, 7, 239.999999, 240, 1000]
            )
            for _ in range(self.pick([1, 1, 2, 4])):
                created_offset = self.pick(
                    [
                        0,
                        0,
                        30,
                        30,
                        -5,
                        1e-6,
                        3600,
                        None,
                        round(self.random.uniform(0, 99), 6),
                    ]
                )
                count = self.pick([0, 6, 6, 11, -1])
                severity = self.pick(SEVERITIES)
                rows.append(
                    alert_row(
                        start, ip, rule, count, severity, created_offset, duration
                    )
                )
        return [
            *rows,
            alert_row(-20 * DAY, VALID_IPS[0], length=400 * DAY, count=2**31 - 1),
        ]

    def counters(self) -> list:
        return [
            counter_row(
                start,
                (self.action() or "")[:32],
                self.pick([0, 1, 1, 2, 3, -1, 2**31 - 1]),
                duration,
            )
            for start in [self.near(self.pick(BASE_TIME_OFFSETS)) for _ in range(130)]
            for duration in self.pick([[30], [30, 30, 30], [30, 3600], [-30]])
        ]

    def staged(self, rows: list, count_at: int) -> list:
        def maybe_corrupt(column_index: int, value):
            if self.random.random() < 0.9:
                return value
            if column_index == count_at:
                return self.pick([None, 2**31, -(2**31), -(2**31) - 1])
            if isinstance(value, str):
                return self.pick(
                    [None, self.pick("😀é ") * self.pick([16, 17, 32, 33, 64, 65])]
                )
            return None

        return self.with_copies(
            [[maybe_corrupt(i, value) for i, value in enumerate(row)] for row in rows]
        )

    def updates(self, base_times=BASE_TIME_OFFSETS, first_id: int = 0) -> list:
        ops = ["add", "add", "add", "remove", "remove", "remove", "ADD", None]
        times = [at(self.near(self.pick(base_times), slots=4)) for _ in range(150)] + [
            None
        ] * 10
        indexed_times = enumerate(times, first_id)
        return self.with_copies(
            [
                (update_id, self.ip(), self.pick(ops), time)
                for update_id, time in indexed_times
            ]
        )

    def account_events(self) -> list:
        accounts = [
            *(f"user-{i}" for i in range(40)),
            *["admin"] * 9,
            "Admin",
            "",
            "é",
            "e\u0301",
            None,
        ]
        hosts = [*(f"host-{i}" for i in range(60)), "", None]
        times = [self.near(self.pick(BASE_TIME_OFFSETS)) for _ in range(1500)] + [
            None
        ] * 20
        logins = [
            login_row(
                time, self.pick(accounts), self.pick(hosts), self.ip(), self.action()
            )
            for time in times
        ]
        return self.with_copies(logins)

    def ranges(self) -> list:
        valid_cidrs = [
            "10.1.1.0/24",
            "10.1.1.7/24",
            "10.1.1.4/30",
            "10.1.1.5/32",
            "10.0.0.0/13",
            "9.9.9.9/0",
        ]
        invalid_cidrs = ["", "10.1.2.0/33", "10.1.2.0/024", "10.1.2.0"]
        invalid_cidrs += [" 10.1.2.0/24", "10.1.2.0/24\n", "10.1.02.0/24", "::/0"]
        return self.with_copies([(cidr, None) for cidr in valid_cidrs + invalid_cidrs])

    def verdicts(self) -> list:
        times = [None, at(0), at(7 * DAY - 1e-6), at(7 * DAY)]
        random_verdicts = [
            (self.ip() or "absent", self.pick([True, False, None]), self.pick(times))
            for _ in range(70)
        ]
        hosts_by_subnet = {
            "10.1.1": range(99, 140),
            "0.0.0": range(5),
            "0.0.1": range(1, 5),
            "255.255.255": range(247, 256),
        }
        return random_verdicts + [
            (f"{subnet}.{host}", host % 9 != 8, at(0))
            for subnet, hosts in hosts_by_subnet.items()
            for host in hosts
        ]
