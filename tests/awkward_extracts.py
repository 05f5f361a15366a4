"""Small extracts covering the edge cases the schemas allow. All names and addresses are synthetic.

Values are sampled from small pools, so ties, conflicts, nulls, cycles, unknown ids and boundary
dates are common. The data is skewed: one employee id accounts for a third of the rows.
"""

import random
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from starmart.sources.schemas import SOURCE_NAMES, column_types

HOT_EMPLOYEE_ID = 2**40 + 7

_ARROW_TYPES = {
    "BIGINT": pa.int64(),
    "INT": pa.int32(),
    "STRING": pa.string(),
    "DATE": pa.date32(),
    "TIMESTAMP_NTZ": pa.timestamp("us"),
    "DECIMAL(9,3)": pa.decimal128(9, 3),
    "DECIMAL(13,4)": pa.decimal128(13, 4),
}
_ROW_COUNTS = {
    "attendance": 2500,
    "leave_records": 700,
    "payroll_transactions": 1500,
    "job_history": 250,
}
_LINE_TYPES = {
    "file_name": "STRING",
    "line_no": "INT",
    "line_text": "STRING",
    "recorded_at": "TIMESTAMP_NTZ",
}

_NAMES = [
    "Ana",
    " ana ",
    "ANA\t",
    "Zoë",
    "\xa0Łuk",
    "ユリ",
    "😀",
    "～",
    "",
    "  ",
    "o'neil-VAN  dyk",
]
_BIRTH_DATES = [
    *[
        "1990-02-03",
        " 1990-2-3\t",
        "1990-02-03T23:30-05:00",
        "1990-02-03 x\ny",
        "1990",
        "1990-02",
        "1900-01-01",
    ],
    *[
        "1990-02-30",
        "1990-02 x",
        "03.02.1990",
        "+1990-02-03",
        "19900-02-03",
        "0000-01-01",
        "1990-02-03x",
        "",
    ],
]
_NUMBERS = [
    *[
        "7",
        "7.505",
        "-7.505",
        " +.5\t",
        "8.",
        "1.25E+01",
        "125e-3",
        "99999999.995",
        "9999999999.994",
        "9999999999.995",
    ],
    *["1e15", "", ".", "e5", "7h", "NaN", "Infinity", "1 000", "0x10", "1d", "٣"],
]
_HEADERS = [
    "employee_id,work_date,hours_worked,note",
    'NOTE,"Hours_Worked",Terminal,Work_Date,Employee_ID',
    "employee_id,employee_id,work_date,hours_worked",
    "work_date,hours_worked",
    "employee_id",
    'employee_id,work"date,hours_worked',
    "",
]
_FILE_NAMES = [
    "a b+c%20.csv",
    "_hidden.csv",
    ".dot",
    "ü/../ノ=*?.csv",
    "",
    "табель" * 14,
]
_FILE_NAMES += [f"sheet_{n}.csv" for n in range(15)]


def write_edge_case_extracts(
    output_dir: Path, data_model_path: Path, seed: int = 0, empty: bool = False
) -> str:
    rng = random.Random(seed)
    pools = _build_value_pools(rng)
    for table in SOURCE_NAMES:
        schema = column_types(table)
        non_nullable = {
            "recorded_at",
            *([] if table == "job_history" else [next(iter(schema))]),
        }
        row_count = _ROW_COUNTS.get(table, 90 if table.startswith("employee") else 12)
        rows = [
            [
                (
                    None
                    if name not in non_nullable and rng.random() < 0.1
                    else rng.choice(pools[name])
                )
                for name in schema
            ]
            for _ in range(row_count)
        ]
        rows += rng.choices(rows, k=row_count // 10)
        _write_parquet(
            output_dir, table, schema, [] if empty else rng.sample(rows, len(rows))
        )
    _write_parquet(
        output_dir,
        "timesheet_lines",
        _LINE_TYPES,
        [] if empty else _generate_timesheet_lines(rng),
    )
    pq.write_table(pq.read_table(data_model_path), output_dir / "data_model.parquet")
    return str(output_dir)


def _build_value_pools(rng: random.Random) -> dict[str, list]:
    ids = [*range(-2, 44), 2**63 - 1, -(2**63)]
    boundary_dates = [
        date(2023, 12, 31),
        date(2024, 2, 29),
        date(2024, 5, 2),
        date(2024, 5, 29),
        date(2024, 6, 30),
    ]
    dates = [
        boundary + timedelta(days=offset)
        for boundary in boundary_dates
        for offset in range(-4, 5)
    ]
    employment_dates = [
        *dates[::3],
        *(date(2023, 5, 31) + timedelta(days=30 * n + n // 2) for n in range(15)),
    ]
    timestamps = [
        datetime(2024, 6, 1),
        datetime(2024, 5, 31, 23, 59, 59, 999999),
        datetime(2024, 3, 10, 2, 30),
    ]
    timestamps += [
        datetime(2023, 8, 1) + timedelta(hours=rng.randrange(8000)) for _ in range(8)
    ]
    hours = [
        Decimal(text)
        for text in (
            "8",
            "7.505",
            "7.504",
            "11.995",
            "4",
            "0.004",
            "0",
            "-2.005",
            "999999.999",
        )
    ]
    pay_amounts = [
        Decimal(text)
        for text in (
            "100.005",
            "0.004",
            "-50.125",
            "0",
            "999999999.9999",
            "1000",
            "3000",
            "3000.01",
        )
    ]
    pay_amounts += [
        Decimal(rng.randrange(9_000_000, 11_000_000)) / 10_000 for _ in range(12)
    ]
    return {
        "employee_id": ids + [HOT_EMPLOYEE_ID] * 24,
        "manager_id": ids,
        **dict.fromkeys(
            ["department_id", "parent_department_id", "location_id", "job_id"],
            list(range(1, 9)),
        ),
        **dict.fromkeys(["attendance_id", "leave_id"], list(range(600))),
        "payroll_id": [
            *range(900),
            *range(-5, 0),
            *(2**exponent for exponent in range(20, 63, 6)),
        ],
        **dict.fromkeys(
            [
                "first_name",
                "last_name",
                "department_name",
                "job_title",
                "job_summary",
                "city",
            ],
            _NAMES,
        ),
        "note": [*_NAMES, 'a, "b"\r\nc'],
        "gender": ["F", "M", " f ", "m", "x", "m\t", ""],
        "birth_date": _BIRTH_DATES,
        "email": [
            *(f" P{n}@Mail.Example" for n in range(12)),
            *["none@mail.example"] * 6,
            "n/a",
            "",
        ],
        "employment_type": ["full_time", " Shift", "casual"],
        "leave_type": [
            "annual",
            " SICK ",
            "sick\t",
            "training",
            "Parental",
            "unpaid",
            "other",
            "",
        ],
        "pay_type": [*["regular"] * 5, " Regular ", "regular\t", "bonus", ""],
        "annual_salary": _NUMBERS,
        **dict.fromkeys(
            ["work_date", "pay_date"],
            [*dates, date.min, date(1582, 10, 10), date(1969, 12, 31), date.max],
        ),
        **dict.fromkeys(
            ["hire_date", "start_date"],
            [*employment_dates, date(2004, 1, 5), date(2022, 7, 1), date.max],
        ),
        **dict.fromkeys(
            ["termination_date", "end_date"],
            [*employment_dates, *[None] * 12, date.max, date(9999, 12, 30)],
        ),
        **dict.fromkeys(["hours_worked", "leave_hours"], hours),
        **dict.fromkeys(["gross_pay", "tax_amount"], pay_amounts),
        "recorded_at": timestamps,
    }


def _generate_timesheet_lines(rng: random.Random) -> list[list]:
    """Generate the lines of malformed CSV uploads, including headerless and header-only files."""
    value_pools = {
        "employee_id": [
            *"12345678",
            " 007 ",
            '"9"',
            "500",
            "-1",
            "+1",
            "1.0",
            "9223372036854775808",
            "",
        ],
        "work_date": [
            *["2024-02-29"] * 6,
            " 2024-03-01T08 ",
            "2024-03-02 x",
            "2023-02-29",
            "2024-3-1",
            "2024-03-01\t",
        ],
        "hours_worked": [*["8"] * 8, *_NUMBERS, '"7,5"'],
    }
    free_text = [
        *["ok"] * 6,
        "",
        '""',
        '"a, ""b"""',
        '""""',
        "x\r\ny",
        "é😀",
        'a"b',
        '"open',
        '"a" ',
        ' "a"',
        "a,b",
    ]
    rows = []
    for file_idx, file_name in enumerate(_FILE_NAMES):
        header = _HEADERS[file_idx % len(_HEADERS)] if file_idx % 2 else _HEADERS[0]
        columns = header.lower().replace('"', "").split(",")
        lines = [header]
        for _ in range(0 if file_idx == 6 else 40):
            record = ",".join(
                rng.choice(value_pools.get(column, free_text)) for column in columns
            )
            lines.append(rng.choice([*[record] * 12, "", "  ", header, lines[-1]]))
        numbered_lines = list(enumerate(lines, 1))[1 if file_idx in (8, 11) else 0 :]
        rows += [
            [file_name, line_no, text, datetime(2024, 1, 1 + file_idx)]
            for line_no, text in numbered_lines
        ]
    return rng.sample(rows, len(rows))


def _write_parquet(
    output_dir: Path, table: str, schema: dict[str, str], rows: list[list]
) -> None:
    columns = {
        name: pa.array([row[i] for row in rows], _ARROW_TYPES[schema[name]])
        for i, name in enumerate(schema)
    }
    pq.write_table(pa.table(columns), output_dir / f"{table}.parquet")
