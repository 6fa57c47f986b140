"""Edge-case rows appended to the smallest shared tables.

All rows, including the corrupted text, are synthetic test data.
"""

from __future__ import annotations

from datetime import date, datetime, timedelta
from math import inf, nan
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tamis.sources.schemas import SCHEMAS
from tests.support import arrow_table, data_folder

MARCH = datetime(2025, 3, 2, 8)
APRIL = datetime(2025, 4, 30, 23, 59, 59)


def sale(number: int, **changes: object) -> tuple:
    """Build a raw sale row from valid defaults, with optional field overrides."""
    defaults = {
        "id": f"X{number:04d}",
        "day": "2025-02-10",
        "region": "Valdoré",
        "shop": "BTQ-ODD-001",
        "product": "Savon",
        "category": "Bazar",
        "price": "500",
        "quantity": 2.0,
        "payment": "Espèces",
        "received": MARCH,
    }
    return tuple((defaults | changes).values())


def make_household(number: int, **changes: object) -> tuple:
    """Build a raw household row from valid defaults, with optional field overrides."""
    defaults = {
        "id": f"X{number:04d}",
        "region": "Valdoré",
        "area": "Rural",
        "size": 6,
        "age": 45.0,
        "sex": "H",
        "education": "Primaire",
        "income": 120_000.0,
        "spending": 90_000.0,
        "electricity": "Oui",
        "internet": "Non",
        "mobile_money": "Oui",
    }
    return tuple((defaults | changes).values())


_DATES = [
    *("2025-3-9", "9/3/2025", "09-03-2025", "2024-02-29", "2026-01-04"),
    *("2025-02-29", "31/04/2025", "0000-01-01", "2025-03-09\n", " 2025-03-09"),
    *("2025/03/09", "9/3-2025", "09/03/25", "", None),
]
_PRICES = [
    *("1 350,50 F", "1\N{NARROW NO-BREAK SPACE}350\xa0FCFA", "0", "-250", "12.", ",5"),
    *("1e3", "500\n", "2000", "20000", "1.350,00", "offert", "5-", "-", "", None),
]
_REGIONS = [
    *(
        "  st-ORVEL\t",
        "n'golvène",
        "HAUTE \xa0 MÉRANE",
        "écrinval",
        "TiÃ©mora",
        "Tiemora",
    ),
    *(
        "Tie\N{COMBINING ACUTE ACCENT}mora",
        "zone 3b",
        "Valdoré 😀",
        "Ã",
        "\N{EM SPACE}",
        "",
        None,
    ),
]
_QUANTITIES = [0.0, -0.0, -2.0, 0.5, 2.5, 50.0, 50.5, inf, nan, None]
_AGES = [nan, 0.0, 30.0, 60.0, 120.0, 121.0]
_INCOMES = [nan, inf, 0.0, -5.0, 0.5]
_EDUCATION = ["NSP", "primaire", "", None]
_TEMPERATURES_WITH_GAPS = {0: None, 1: 20.0, 2: -99.0, 12: 31.0, 70: 50.0, 78: 85.0}

_HEADER = "id;region;revenu;date_enquete;taille"
_FILES = [
    b"",
    _HEADER.encode(),
    b"Q1;Nord;1;1/1/2025;2\n",
    f"{_HEADER}\r\nQ2; Tiémora ;128\xa0000,75;22/02/2025;99\r\n".encode("utf-8-sig"),
    f"Enquête\n\n{_HEADER}\nQ3;Valdoré;NSP;31/02/2025;x\n".encode("latin-1"),
    f"{_HEADER}\n\n{_HEADER}\nQ4;99;99;1/2/2025;007\n;;;;\nQ5;a;b\nQ6;a;1;;2;3".encode(),
    f"{_HEADER}\nQ7;-;-1 0,5;ND;1234567890\n \nQ8;\ta;1.5;1/1/25;3\r".encode(),
]
_JSON_BODIES = [
    *(
        None,
        "",
        "[]",
        "{}",
        "7",
        "null",
        '"[{\\"id\\": 1}]"',
        "[1], [2]",
        "[{'id': 1}]",
    ),
    *('[{"id": 1}', '[{"id": 1}] x', '[{"id": 1}]]', '[{"id": NaN}]', '[{"id": 1},]'),
    '[1, null, [], "{\\"id\\": 1}", {"id": 1, "id": 2}, {"mesures": {"temp": true}}]',
    '[{"id": "7", "station": {"nom": 5, "coord": {"lat": "1", "lon": 2}}}]',
    '[{"id": 1.5, "station": "x", "mesures": [1]}, {"id": 2.0, "mesures": {"temp": 1e2}}]',
    ' \n[{"mesures": {"temp": -99}, "station": {"n\\u006fm": "V\\u00e8"}, "ID": 4, "id": 3}]\n',
]


def _make_weather_rows(
    station: str, start: date, temperatures: dict[int, float | None]
) -> list[tuple]:
    return [
        (
            station,
            start + timedelta(offset),
            value,
            value,
            nan if offset % 2 else 1.0,
            3.0,
        )
        for offset, value in temperatures.items()
    ]


EDGE_CASE_ROWS = {
    "ventes": [
        *(sale(100 + i, day=day) for i, day in enumerate(_DATES)),
        *(sale(200 + i, price=price, quantity=1.0) for i, price in enumerate(_PRICES)),
        *(sale(300 + i, region=region) for i, region in enumerate(_REGIONS)),
        *(sale(400, quantity=quantity, product="Vrac") for quantity in _QUANTITIES),
        *[sale(500)] * 40,
        sale(500, received=APRIL),
        sale(501, price="500"),
        sale(501, price="500.0"),
        sale(502, payment=None),
        sale(502, payment="Carte"),
        sale(503, received=APRIL, shop=None, region=None),
        sale(503),
        sale(
            504,
            category="Total",
            payment="Troc",
            price=None,
            shop="BTQ-ODD-002",
            region="Ailleurs",
        ),
        sale(
            505,
            product="Don",
            price="0",
            quantity=None,
            shop="BTQ-ODD-003",
            day="2025-11-03",
        ),
    ],
    "stocks": [(-1, "BTQ-ODD-001", "Savon", None), (-2, "BTQ-ODD-009", "Savon", 4)],
    "meteo": [
        *_make_weather_rows("Seule", date(2021, 6, 1), {0: nan}) * 3,
        *_make_weather_rows("Trous", date(2020, 12, 28), _TEMPERATURES_WITH_GAPS),
        ("Trous", date(2021, 1, 20), 0.0, None, None, inf),
        ("Trous", date(2021, 1, 21), -7.5, 40.0, 0.0, 3.5),
    ],
    "menages": [
        *(
            make_household(i, size=size)
            for i, size in enumerate([99, 0, -1, None, 16, 100])
        ),
        *(make_household(10 + i, age=age) for i, age in enumerate(_AGES)),
        *(make_household(20 + i, income=income) for i, income in enumerate(_INCOMES)),
        *(
            make_household(30 + i, education=level)
            for i, level in enumerate(_EDUCATION)
        ),
        *(make_household(40 + i, income=100_000.0 + i) for i in range(15)),
        make_household(60, income=None, spending=-99.0),
        make_household(61, income=None, size=99),
        make_household(62, income=None, spending=None, size=None, education=None),
        make_household(
            63, income=None, area="Nomade", internet="NSP", mobile_money="oui", sex=""
        ),
        make_household(
            64, region=' a,"b"\r\n\\c ', sex=None, electricity=None, mobile_money=None
        ),
    ],
    "etudiants": [
        ("X01", "Seule", "F", 5.0, None, 10.0, 12.0, "Oui"),
        ("X02", "Absents", "X", nan, "oui", inf, None, None),
        ("X03", "Égaux", "M", 4.0, "Oui", 10.0, 10.0, "Oui"),
        ("X04", "Égaux", None, 4.0, "Oui", 9.0, 10.0, "Oui"),
        ("X05", "Égaux", "F", 4.0, "Parfois", nan, 10.0, "peut-être"),
    ],
    "clients_mobile": [
        ("X01", 0.0, 0.0, None, None, 3.0, 30.0, "marchand"),
        ("X02", nan, 5000.0, 0.5, 0.5, 3.0, 30.0, None),
        ("X03", 9.0, inf, 0.5, 0.5, 3.0, 30.0, None),
        ("X04", 9.0, -10.0, 0.5, 0.5, 3.0, 30.0, None),
        *(
            (f"X1{i:02d}", 12.0, 8000.0, 0.4, 0.2, 24.0, 35.0, "autre")
            for i in range(14)
        ),
    ],
    "fichiers_enquete": [
        (-i, "odd.csv", MARCH, content) for i, content in enumerate(_FILES, 1)
    ],
    "reponses_api": [(-i, MARCH, body) for i, body in enumerate(_JSON_BODIES, 1)] * 2,
    "embeddings": [
        (-1, None, 1),
        (-2, [0.5] * 70, None),
        (-3, [nan, None, inf, *[0.25] * 63], 1),
        (-4, [0.125] * 65, 2),
        (-5, [], 3),
    ],
}


def write_edge_case_tables(folder: Path) -> str:
    """Write the smallest shared version of each raw table with its edge-case rows appended."""
    for name in SCHEMAS:
        base_table = pq.read_table(data_folder() / f"{name}.parquet")
        table = pa.concat_tables(
            [base_table, arrow_table(name, EDGE_CASE_ROWS.get(name, []))]
        )
        pq.write_table(table, folder / f"{name}.parquet")
    return str(folder)
