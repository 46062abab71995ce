"""Random source tables with nulls, duplicates, name collisions, extremes, cycles and bad payloads.

All names and corrupted values are synthetic test data.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from datetime import date, datetime, timedelta
from decimal import Decimal
from random import Random

from starloom.operators.constraints.declaration import Field, FieldType
from starloom.plans.fleet.schema import FLEET

SNAPSHOT_DATES = [
    date(2012, 12, 30),
    date(2013, 1, 3),
    date(2013, 1, 4),
    date(2013, 3, 31),
]
ORDER_DATES = [
    *(date(2012, 12, 28) + timedelta(days) for days in (0, 3, 4, 5, 7, 9, 20)),
    *(date(2013, 3, 25) + timedelta(days) for days in (0, 6, 7, 11)),
]

# The last two values sort differently by UTF-8 bytes than by UTF-16 code units.
EDGE_CASE_NAMES = [
    None,
    "",
    " ",
    "Ann",
    "ann",
    "Ann ",
    " Ann",
    "Änn",
    "äNN",
    "李",
    "x" * 120,
    "ｚ",
    "😀",
]
EXTENDED_NAMES = [*EDGE_CASE_NAMES, *"BCDEFGHIJKLM", "y" * 50 + "  "]
PAY_AMOUNTS = [
    None,
    *map(Decimal, ("0", "0.0001", "4500", "48000", "48000", "999999999999999.9999")),
]
OMITTED_FIELD_LISTS = [
    None,
    [],
    ["salary"],
    ["commission", None],
    ["salary", "commission"],
    ["Salary"],
]

BAD_VALUES = {
    FieldType.TEXT: ["w" * 101, "", "😀" * 6, " lead"],
    FieldType.INT: ["2147483648", "-1", "1.0", " 1", "+1", "1\n", "٣", ""],
    FieldType.ID: ["9223372036854775808", "-9223372036854775808", "999", "0x1", "-0"],
    FieldType.MONEY: ["18.9999", "1e3", "1.23456", "1" * 16, ".5", "-3"],
    FieldType.DATE: [
        "2013-02-29",
        "2013-1-1",
        "2013-02-02",
        "9999-12-31",
        "2012-02-29 00:00:00",
    ],
    FieldType.TIME: [
        "2012-01-01 24:00:00",
        "2012-01-01T10:00:00",
        "2012-02-30 10:00:00",
    ],
}
BAD_PAYLOADS = [
    None,
    "",
    "null",
    "[]",
    '[{"id":"1"}]',
    '{"id":"1"',
    '{"id":"1"} x',
    "{'id':'1'}",
]


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    rng = Random(seed)
    return (
        _members(rng)
        | _generate_order_tables(rng)
        | _generate_staff_tables(rng)
        | {"fleet_records": _generate_fleet_records(rng)}
    )


def _ids(first: int, last: int) -> list[int | None]:
    """Return foreign key candidates: mostly valid IDs, plus a null and an unknown ID."""
    return [*range(first, last + 1)] * 4 + [None, 9999]


def _generate_random_row(rng: Random, choices: dict[str, Sequence]) -> dict:
    return {column: rng.choice(values) for column, values in choices.items()}


def _generate_snapshots(
    rng: Random, id_column: str, ids: range, **choices: Sequence
) -> list[dict]:
    """Generate mostly stable snapshot rows with occasional updates, deletes and reinserts."""
    rows = []
    for row_id in ids:
        base_row = _generate_random_row(rng, choices)
        for snapshot_date in SNAPSHOT_DATES:
            updates = {
                k: v
                for k, v in _generate_random_row(rng, choices).items()
                if rng.random() < 0.1
            }
            if rng.random() < 0.94:
                rows.append(
                    {id_column: row_id, "snapshot_date": snapshot_date}
                    | base_row
                    | updates
                )
    return rows


def _members(rng: Random) -> dict[str, list[dict]]:
    basic_names = EDGE_CASE_NAMES[:6]
    code_ids = _ids(1, 6)
    city_ids = _ids(9, 24)

    def generate_places(kinds: list[str], ids: range, parent_ids: list) -> list[dict]:
        text_choices = {
            "place_name": EDGE_CASE_NAMES,
            "state_code": EDGE_CASE_NAMES,
            "formal_name": EDGE_CASE_NAMES,
        }
        return _generate_snapshots(
            rng, "place_id", ids, place_kind=kinds, parent_id=parent_ids, **text_choices
        )

    customer_choices = {
        "category_id": code_ids,
        "delivery_city_id": city_ids,
        "postal_city_id": city_ids,
    }
    item_choices = {
        "brand": basic_names,
        "item_size": EDGE_CASE_NAMES,
        "color_id": code_ids,
        "supplier_id": _ids(1, 20),
    }
    supplier_choices = {
        "phone": EDGE_CASE_NAMES,
        "fax": basic_names,
        "website": EDGE_CASE_NAMES,
        "category_id": code_ids,
    }
    person_choices = {
        "full_name": basic_names,
        "preferred_name": basic_names[:2],
        "logon_name": EDGE_CASE_NAMES,
        "phone": EDGE_CASE_NAMES,
    }
    person_choices |= {
        "fax": basic_names,
        "email": basic_names,
        "is_salesperson": [True] * 4 + [False, None],
    }
    return {
        "code_lists": [
            {"code_id": code, "list_name": "color", "code_name": name}
            for code, name in enumerate(
                ["Red", "Red", "red", None, "", "r" * 60], start=1
            )
        ],
        "place_snapshots": [
            *generate_places(["country"], range(1, 4), [None]),
            *generate_places(["state"], range(4, 10), _ids(1, 3) + [1, 2, 3] * 4),
            *generate_places(["city"] * 9 + ["City"], range(10, 25), _ids(4, 10)),
        ],
        "customer_snapshots": _generate_snapshots(
            rng,
            "customer_id",
            range(-5, 40),
            customer_name=EXTENDED_NAMES,
            **customer_choices,
        ),
        "stock_item_snapshots": _generate_snapshots(
            rng, "item_id", range(30), item_name=EXTENDED_NAMES, **item_choices
        ),
        "supplier_snapshots": _generate_snapshots(
            rng,
            "supplier_id",
            range(1, 21),
            supplier_name=EXTENDED_NAMES,
            **supplier_choices,
        ),
        "people_snapshots": _generate_snapshots(
            rng, "person_id", range(1, 25), **person_choices
        ),
    }


def _generate_order_tables(rng: Random) -> dict[str, list[dict]]:
    time_offsets = [
        timedelta(hours=hours) for hours in (0, 0, 0, 1, 24, -24, 30, -30, 24 * 95)
    ]
    time_offsets.append(timedelta(hours=24, microseconds=1))
    order_choices = {
        "customer_id": _ids(-5, 35) + [3] * 60,
        "salesperson_id": _ids(1, 24),
    }
    prices = ["0", "0.01", "19.99", "19.99", "5", "5", "-2.50", "9999999999999999.99"]
    line_choices = {
        "item_id": _ids(0, 27),
        "quantity": [1, 1, 1, 2, 3, 3, 0, -1, -3, None, 2**31 - 1],
        "unit_price": [*map(Decimal, prices * 2), None],
        "tax_rate": [
            *map(Decimal, ["0", "15", "49.996"] * 4 + ["-100", "999999999999999"]),
            None,
        ],
    }
    headers, lines = [], []
    for order_id in rng.sample(range(-50, 1000), 300):
        order_date = rng.choice(ORDER_DATES)
        entered_at = datetime(
            order_date.year, order_date.month, order_date.day
        ) + rng.choice(time_offsets)
        header = {
            "order_id": order_id,
            "order_date": rng.choice([order_date] * 20 + [None]),
        }
        headers.append(
            header
            | {"entered_at": entered_at}
            | _generate_random_row(rng, order_choices)
        )
        for _ in range(rng.choice([0, 1, 3, 8])):
            parent_order_id = rng.choice([order_id] * 30 + [None, 9999])
            row = {"order_line_id": len(lines) - 7, "order_id": parent_order_id}
            row["entered_at"] = entered_at + rng.choice(time_offsets)
            lines.append(row | _generate_random_row(rng, line_choices))
    headers += rng.choices(headers, k=40)
    lines += rng.choices(lines, k=60) + lines[:1] * 100
    return {"order_headers": headers, "order_lines": lines}


def _generate_staff_tables(rng: Random) -> dict[str, list[dict]]:
    ids = rng.sample(range(-20, 900), 260)
    managers = dict(zip(ids[:130], [None, *ids]))
    for start, length in ((130, 1), (131, 2), (133, 3), (136, 11)):
        cycle = ids[start : start + length]
        managers |= dict(zip(cycle, cycle[1:] + cycle[:1]))
    for index in range(147, len(ids)):
        managers[ids[index]] = rng.choice([None, 9999] * 4 + ids[:5] + ids[128:index])

    pay_amounts = PAY_AMOUNTS * 3 + [Decimal("-0.0001")]
    person_choices = {
        "first_name": EDGE_CASE_NAMES,
        "last_name": EDGE_CASE_NAMES[:5],
        "salary": pay_amounts,
        "commission": pay_amounts,
    }
    employee_choices = person_choices | {
        "department_id": _ids(1, 8),
        "file_folder": EXTENDED_NAMES + ["f" * 257],
    }
    employees = [
        {"employee_id": employee_id, "manager_id": manager_id}
        | _generate_random_row(rng, employee_choices)
        for employee_id, manager_id in managers.items()
    ]
    # Keep most of the long management chain valid so that every result reflects its depth.
    for employee in employees[:115]:
        employee |= {"department_id": 1, "first_name": "Ann", "file_folder": "f"}
        employee |= {"salary": Decimal(7), "commission": None}

    request_choices = person_choices | {
        "request_kind": ["hire"] * 12 + ["department"] * 3 + ["Hire"],
        "department_name": EXTENDED_NAMES,
        "department_desc": EDGE_CASE_NAMES[:4],
        "first_name": EDGE_CASE_NAMES[:5],
        "last_name": EXTENDED_NAMES,
        "manager_first_name": EDGE_CASE_NAMES[:5],
        "manager_last_name": EXTENDED_NAMES,
        "file_folder": EDGE_CASE_NAMES,
        "omitted": OMITTED_FIELD_LISTS,
    }
    department_names = [
        "Ann",
        "Ann",
        "ann",
        None,
        None,
        "",
        "x" * 120,
        "B",
        "Unstaffed",
    ]
    return {
        "employees": employees,
        "departments": [
            {
                "department_id": department_id,
                "department_name": name,
                "department_desc": "d" * 17 * department_id,
            }
            for department_id, name in enumerate(department_names, start=1)
        ],
        "staff_requests": [
            {"request_id": request_id} | _generate_random_row(rng, request_choices)
            for request_id in rng.sample(range(-9, 2000), 250)
        ],
    }


def _generate_fleet_value(rng: Random, field: Field, row_id: int) -> str | None:
    if rng.random() < 0.03:
        return rng.choice([None, None, *BAD_VALUES[field.kind]])
    number = rng.randint(1, 12 if field.parent == "pilot" else 40)
    if (field.primary_key or field.unique) and rng.random() < 0.95:
        number = row_id
    valid_values = {
        FieldType.TEXT: [f"t{number}" if field.unique else f"t{number % 3}"],
        FieldType.INT: [f"{number}", f"00{number}"],
        FieldType.ID: [f"{number}", f"0{number}"],
        FieldType.MONEY: ["19", "019.5000", "999999999999999.9999"],
        FieldType.DATE: ["2013-02-01", "2012-02-29", "1500-06-01"],
        FieldType.TIME: ["2011-03-13 02:30:00"],
    }
    return rng.choice(valid_values[field.kind]) + rng.choice(["", "", "   "])


def _generate_fleet_records(rng: Random) -> list[dict]:
    records = [("Pilot", "{}"), ("all", '{"id":"1"}'), ("", None), ("address", "{}")]
    records += [("address", '{"id":77,"id":77,"city":true,"street":[1,2]}')]
    records += [("station", payload) for payload in BAD_PAYLOADS]
    for table in FLEET:
        for row_id in range(1, 41):
            field_values = {
                field.name: _generate_fleet_value(rng, field, row_id)
                for field in table.fields
                if rng.random() > (0.3 if field.has_default else 0.01)
            }
            records.append(
                (table.name, json.dumps(field_values | {"ID": "x"}, ensure_ascii=False))
            )
    records += rng.choices(records, k=15)
    rng.shuffle(records)
    return [
        {
            "record_id": record_id,
            "batch_id": record_id // 3,
            "entity": entity,
            "entered_at": datetime(2013, 2, 1, 23) + timedelta(seconds=10 * record_id),
            "payload": payload,
        }
        for record_id, (entity, payload) in enumerate(records)
    ]
