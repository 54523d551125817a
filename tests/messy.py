"""Seeded generator of small test tables with frequent data quality issues.

All rows, including the malformed ones, are synthetic. Keys and dates are sampled from small pools
so that ties, duplicates and shared barcodes occur together and on period boundaries.
"""

from __future__ import annotations

from datetime import date, datetime, time, timedelta
from decimal import Decimal
from random import Random

from shelfworth.defaults import QUARTER, SEASON

CODES = range(1, 17)
BARCODES = [
    "001",
    "01",
    "A",
    "B",
    "C",
    "D",
    "E",
    "F",
    "G",
    "H",
    "é|1",
    " A",
    "",
    " ",
    None,
]
BRANCHES = ["01", "01", "01", "01", "02", "02", "03", "01 ", "99"]
SIGNS = ["-1"] * 4 + [
    "1",
    "1",
    "0",
    " -1",
    "+1",
    "-01",
    "\t1\n",
    "2",
    "x",
    "",
    "−1",
    "1.0",
    "4294967296",
    None,
]
MOVEMENT_TYPES = ["VENTA"] * 6 + [
    "COMPRA",
    "COMPRA",
    "MERMA",
    "AJUSTE",
    "ENVIO",
    "RECEPCION",
    "venta",
    None,
]
AMOUNTS = [
    Decimal(text)
    for text in ("10", "10", "12.50", "12.51", "15", "20", "31.07", "100", "1.25", "0")
] + [None]

_BUSY_DAYS = [
    anchor + timedelta(offset)
    for anchor in (
        SEASON.first,
        QUARTER.first,
        date(2024, 2, 1),
        date(2024, 2, 14),
        QUARTER.last,
        SEASON.last,
    )
    for offset in range(-3, 3)
]


def generate_messy_tables(seed: int) -> dict[str, list[dict]]:
    """Generate rows for every input table, keyed by table role."""
    rng = Random(seed)
    return {
        "items": _with_duplicates(rng, _random_items(rng)),
        "movements": _with_duplicates(
            rng, [_random_movement(rng, movement_id) for movement_id in range(900)]
        ),
        "prices": [
            _random_price(rng, price_id) for price_id in rng.sample(range(500_000), 450)
        ],
        "stock": _with_duplicates(rng, [_random_snapshot(rng) for _ in range(1100)]),
        "price_lists": [
            line
            for name in ("a.txt", "b.txt", "B.txt", "c.txt")
            for line in _random_price_list(rng, name)
        ],
        "branches": [
            {"sucursal": "01", "canal": "MINORISTA"},
            {"sucursal": "02", "canal": "MAYORISTA"},
            {"sucursal": "03", "canal": None},
            {"sucursal": "08", "canal": "MINORISTA"},
        ],
        "run_requests": [
            dict(
                zip(
                    ("id_corrida", "sucursal", "fecha_inicial", "fecha_final"),
                    request,
                    strict=True,
                )
            )
            for request in [
                (1, "01", "2024-01-01", "2024-02-10"),
                (2, "02", "2024-01-30", "2024-02-02"),
                (3, "01", "2024-02-10", "2024-02-01"),
                (4, "01", "2024-01-31", "2024-02-14"),
                (5, "0'1", "2024-01-01", "2024-01-02"),
                (6, "01", "2024-02-30", "2024-03-01"),
                (7, "02", "2024-1-5", None),
                (8, "08", "2024-01-01", "2024-01-31"),
                (9, "01", "2024-02-01", "2024-02-01"),
            ]
        ],
    }


def _random_items(rng: Random) -> list[dict]:
    return [
        {
            "codigo": code,
            "barras": rng.choice(BARCODES),
            **{
                level: rng.choice(["1", "2", None])
                for level in ("id_seccion", "id_departamento", "id_grupo")
            },
            "enganchado": rng.choice(["0"] * 7 + ["1", "1", " 0", None]),
            "descripcion": rng.choice(
                ["plain", ' a|b "c" \\', "two\nlines\r\n", "ñandú", "", None]
            ),
        }
        for code in CODES
        for _ in range(rng.choice([1, 1, 2, 3]))
    ]


def _random_movement(rng: Random, movement_id: int) -> dict:
    day = _random_day(rng)
    return {
        "id_movimiento": movement_id,
        "codigo_barra": rng.choice(BARCODES),
        "codigo_articulo": rng.choice([*CODES, *[1] * 8, 99, None]),
        "cantidad_movimiento": rng.choice([1, 1, 1, 2, 2, 3, 8, 0, -1, 400, None]),
        "fecha": rng.choice([day] * 30 + [date(2000, 1, 1), date(2034, 1, 1), None]),
        "multiplicador_stock": rng.choice(SIGNS),
        "sucursal": rng.choice([*BRANCHES, "", None]),
        "tipo_movimiento": rng.choice(MOVEMENT_TYPES),
        "id_remito": rng.choice([1, 2, 3, None]),
        "fecha_carga": _random_load_time(rng, day),
    }


def _random_price(rng: Random, price_id: int) -> dict:
    day = _random_day(rng)
    return {
        "id_costo_unificado": price_id,
        "fecha_vigencia_desde": rng.choice([day] * 25 + [None]),
        "barras": rng.choice(BARCODES),
        **{
            column: rng.choice(AMOUNTS)
            for column in ("costo", "precio_minorista", "precio_mayorista")
        },
        "fecha_carga": _random_load_time(rng, day),
    }


def _random_snapshot(rng: Random) -> dict:
    day = _random_day(rng)
    return {
        "codigo": rng.choice([*CODES, *[1] * 8, 99]),
        "fecha_stock": day,
        "existencia": rng.choice([0, 0, -2, 1, 3, 7, 7, 40, None]),
        "sucursal": rng.choice(BRANCHES),
        "fecha_carga": _random_load_time(rng, day),
    }


def _random_price_list(rng: Random, file_name: str) -> list[dict]:
    amounts = [
        "10",
        "12.5",
        '"15.00"',
        " 20 ",
        "31.07",
        "7",
        "1,5",
        "-3",
        "1.234",
        "none",
        "",
    ]
    values_by_column = {
        "barras": ["001", "A", '"é|1"', " B ", ""],
        "fecha_vigencia_desde": [
            "2024-01-01",
            "2024-01-02",
            "2024-03-31",
            "2024-05-20",
            "2024-02-30",
            "1/2/2024",
        ],
        "costo": amounts,
        "precio_minorista": amounts,
        "precio_mayorista": amounts,
        "nota": ["", '"a|b"', '"unclosed', "6"],
    }
    columns = rng.sample(list(values_by_column), rng.choice([5, 6, 6]))
    header = "|".join(columns)
    lines = [
        "|".join(rng.choice(values_by_column[column]) for column in columns)
        for _ in range(60)
    ]
    lines += ["", header, f"{lines[0]}|surplus", lines[1], "short"]
    rng.shuffle(lines)
    return [
        {"archivo": file_name, "nro_linea": line_no, "linea": line}
        for line_no, line in enumerate([header, *lines], 5)
    ]


def _random_day(rng: Random) -> date:
    return (
        rng.choice(_BUSY_DAYS)
        if rng.random() < 0.7
        else date(2023, 9, 1) + timedelta(rng.randrange(250))
    )


def _random_load_time(rng: Random, day: date) -> datetime:
    return datetime.combine(
        day + timedelta(rng.choice([0, 0, 0, 1, 1, 2, 50, 95, -1])),
        time(rng.choice([3, 6])),
    )


def _with_duplicates(rng: Random, rows: list[dict]) -> list[dict]:
    rows_with_duplicates = rows + rng.choices(rows, k=len(rows) // 6)
    rng.shuffle(rows_with_duplicates)
    return rows_with_duplicates
