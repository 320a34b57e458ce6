"""Generate a small random lab dataset with frequent edge cases and data quality issues.

All data is synthetic, including the malformed responses and files. Timestamps fall on a coarse grid
around month ends, a daylight saving transition and the run date, so ties and adjacent intervals are
common. Names repeat across tenants, events are skewed towards one device, and any nullable column
may contain nulls.
"""

from __future__ import annotations

import random
from datetime import date, datetime, timedelta

from labmeter.sources.schemas import BILLING_SEGMENTS
from tests.builders import download, tenant

HOSTS = ["a.lab.example", "bb.lab.example", "unlisted.example"]
LOGINS = [
    "ann@corp.example",
    "Ann@Corp.example",
    "émile",
    "sam@INTERNAL.example",
    "old@legacy.example",
]
SERIALS = ["pool", "007", "x,y", "ann@corp.example", "spare"]
TEXTS = [
    "plain",
    "",
    " padded ",
    'a "quote"',
    "a,b",
    "line\nbreak",
    "cr\rlf\r\n",
    "back\\slash",
    "#品質",
]
REPLIES = ['{"result":true}', '{\n "a": 1, "result" : true\n}'] * 3 + [
    '{"result":false,"retryable":true}',
    '{"data":{"result":true}}',
    '{"result":"true"}',
    '{"result": true, "id"',
    "<html>:true</html>",
    "",
]

_DAYS = [
    datetime(2023, 9, 30, 22),
    datetime(2024, 1, 31, 22),
    datetime(2024, 2, 29, 22),
]
_DAYS += [datetime(2024, 3, 10, 1), datetime(2024, 3, 10, 5), datetime(2024, 3, 31, 22)]
_NON_NULL_COLUMNS = {"fqdn", "id", "received_at", "kind", "label_id"}


def messy_tables(seed: int = 0) -> dict[str, list[dict]]:
    generator = _RowGenerator(seed)
    return {
        "device_events": generator.with_repeats(generator.device_event, 1500),
        "reservation_events": [
            generator.reservation_event(row_id) for row_id in range(500)
        ],
        BILLING_SEGMENTS: generator.with_repeats(generator.segment, 200),
        "billing_admin": generator.with_repeats(generator.order, 60),
        "lab_users": [
            generator.user(host, n, name)
            for host in HOSTS
            for n, name in enumerate(LOGINS)
        ],
        "accounts": [
            {"id": n, "fqdn": host, "unit_cost": n / 2}
            for host in HOSTS
            for n in range(1, 5)
        ],
        "devices": [
            generator.device(host, n, name)
            for host in HOSTS
            for n, name in enumerate(SERIALS)
        ],
        "access_labels": [generator.label(host, n) for host in HOSTS for n in range(8)],
        "memberships": generator.with_repeats(generator.link, 70),
        "tenants": _registry(),
        "upload_receipts": generator.with_repeats(generator.receipt, 40),
        "automation_downloads": [
            download(n, generator.statistics(), generator.pick(0, 1, 40))
            for n in range(24)
        ],
    }


def _registry() -> list[dict]:
    return [
        tenant(
            "A.Lab.Example",
            date(2024, 2, 1),
            tz="America/New_York",
            mcm_ip_address="192.0.2.1",
        ),
        tenant(
            "a.lab.example",
            date(2024, 2, 1),
            tz="America/New_York",
            mcm_ip_address="192.0.2.1",
        ),
        tenant(
            "a.lab.example",
            date(2024, 3, 1),
            tz="Asia/Kathmandu",
            mcm_ip_address="192.0.2.2",
        ),
        tenant("bb.lab.example"),
        tenant("bb.lab.example", date(2016, 5, 1), validity="N"),
        tenant("quiet.lab.example", date(2024, 5, 1)),
        tenant("nowhere.lab.example", tz="Office Time"),
        tenant("own.lab.example", sfname="Lab Operator"),
        tenant("unowned.lab.example", sfname=None),
        tenant(None),
    ]


class _RowGenerator:
    def __init__(self, seed: int):
        self.random = random.Random(seed)

    def pick(self, *choices):
        return self.random.choice(choices)

    def mostly(self, default, *alternatives):
        return default if self.random.random() < 0.7 else self.pick(*alternatives)

    def with_repeats(self, make_row, count: int) -> list[dict]:
        rows = [make_row() for _ in range(count)]
        return rows + self.random.choices(rows, k=count // 5)

    def with_holes(self, **row) -> dict:
        return {
            column: value
            for column, value in row.items()
            if column in _NON_NULL_COLUMNS or self.random.random() > 0.04
        }

    def time(self) -> datetime:
        jitter = timedelta(microseconds=self.mostly(0, -500_001, -500_000, 1, 499_999))
        return (
            self.pick(*_DAYS)
            + timedelta(minutes=15 * self.random.randrange(16))
            + jitter
        )

    def minutes(self) -> int:
        return self.mostly(self.pick(15, 30, 60), 0, -15, 1, 120, 240)

    def who_and_where(self) -> dict:
        return {
            "fqdn": self.mostly(HOSTS[0], *HOSTS[1:]),
            "username": self.pick(*LOGINS, *LOGINS[:1] * 4, "ÉMILE", "gone ", ""),
            "handset_id": self.pick(*SERIALS[:-1], "pool", "pool", "Pool"),
            "status": self.mostly("Success", "Error", "Error", "Warning", "error"),
        }

    def device_event(self) -> dict:
        event_time = self.time()
        row = self.who_and_where()
        event_type = self.pick(*["HS_CLOSE", "HS_OPEN"] * 3, "hs_close")
        if event_type == "HS_OPEN" and row["handset_id"] == "007":
            row["status"] = self.mostly("Error", "Success")
        return self.with_holes(
            **row,
            event_time=(
                event_time if self.random.random() > 0.01 else datetime(2000, 1, 1)
            ),
            event_type=event_type,
            duration_in_millis=self.minutes() * 60_000 + self.mostly(0, 1, 999),
            event_data=self.mostly("plain", *TEXTS),
            cradle_id=self.pick("bay1", "bay,2"),
            received_at=event_time + timedelta(days=self.mostly(0, -2, 1, 7, 12)),
        )

    def reservation_event(self, row_id: int) -> dict:
        start = self.time()
        return self.with_holes(
            **self.who_and_where(),
            id=row_id,
            reservation_id=(
                "hot" if row_id % 10 == 0 else f"r{self.random.randrange(180)}"
            ),
            event_time=start + timedelta(minutes=self.pick(-600, -15, 0, 15)),
            event_type="RESERVATION_" + self.pick("ADD", "ADD", "UPDATE", "DELETE"),
            reserved_to=self.who_and_where()["username"],
            start_time=start,
            end_time=start + timedelta(minutes=self.minutes()),
        )

    def segment(self) -> dict:
        start = self.time()
        minutes = self.minutes()
        row = self.who_and_where()
        return self.with_holes(
            **row,
            handsets=row["handset_id"],
            charging_id=f"c,{self.random.randrange(6)}",
            start_time=start,
            end_time=start + timedelta(minutes=minutes),
            num_of_tokens=self.mostly(minutes, 2 * minutes, -1),
            billing_trigger_type=self.pick(
                "INTERACTIVE", "SCRIPT", "ALLOCATION_CONTINUE", "OTHER"
            ),
        )

    def order(self) -> dict:
        return self.with_holes(
            **self.who_and_where(),
            token_order_id=f"o{self.random.randrange(40)}",
            event_time=self.time(),
            event_type=self.mostly("ORDER_CREATE", "ORDER_UPDATE"),
            num_of_tokens=self.pick(100, 500, 0, -20),
        )

    def user(self, host: str, row_id: int, name: str) -> dict:
        text_fields = {
            column: self.pick(*TEXTS)
            for column in ("first_name", "last_name", "company_name")
        }
        email = self.mostly(name, "", *LOGINS)
        account_id = self.mostly(2, 1, 3, 9)
        return self.with_holes(
            id=row_id, fqdn=host, email=email, account_id=account_id, **text_fields
        ) | {"name": name}

    def device(self, host: str, row_id: int, name: str) -> dict:
        text_fields = {
            column: self.pick(*TEXTS)
            for column in ("location", "manufacturer", "distributor")
        }
        os_fields = {
            "os": self.pick("iOS", "Wren.OS"),
            "os_version": self.pick("10.3.1", "11", ""),
        }
        row = self.with_holes(
            id=row_id,
            fqdn=host,
            model=self.pick("M1", "m,2", "M3"),
            **os_fields,
            **text_fields,
        )
        return row | {"name": name}

    def label(self, host: str, row_id: int) -> dict:
        name = self.pick("QTP", "a", "B", "b", "x,y", "x;y", "", None)
        return {
            "id": row_id,
            "fqdn": host,
            "kind": self.pick("role", "group"),
            "name": name,
        }

    def link(self) -> dict:
        member_key = {self.mostly("user_id", "handset_id"): self.random.randrange(6)}
        return {
            "fqdn": self.pick(*HOSTS),
            "label_id": self.random.randrange(9),
        } | member_key

    def receipt(self) -> dict:
        run_index = self.random.randrange(8)
        start = date(2024, 1, 20) + timedelta(days=10 * run_index)
        return {
            "run_id": f"run{run_index}",
            "fqdn": self.pick(*HOSTS),
            "window_start": start,
            "window_end": start + timedelta(days=[10, 25, 0, -3, 4][run_index % 5]),
            "chunk": self.pick(1, 2),
            "records": self.pick(5, 7),
            "sent_at": self.time(),
            "body": self.pick(*REPLIES, None),
        }

    def statistics(self) -> str | None:
        header = [
            "tenant",
            "project",
            "executions",
            "passed",
            "failed",
            "duration_millis",
            "blocked",
        ]
        header = self.random.sample(header, self.mostly(7, 6))
        text_choices = {
            "tenant": [*HOSTS, "A.LAB.EXAMPLE", ""],
            "project": ["p", "", '"a, ""b"""', '"open', "a,b"],
        }

        def make_csv_field(column: str) -> str:
            if column in text_choices:
                return self.mostly(text_choices[column][0], *text_choices[column])
            return self.mostly(
                "12", self.mostly("007", '"3"', "", "-1", " 4", "1" * 19)
            )

        lines = [
            ",".join(map(make_csv_field, header))
            for _ in range(self.random.randrange(8))
        ]
        body = self.pick("\n", "\r\n").join(
            [",".join(header), *lines, "", *lines[:1], ""]
        )
        return self.mostly(body, body[:-7], "", None, "<html>\n</html>\n")
