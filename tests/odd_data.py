"""Generate a small synthetic test dataset of edge-case rows and files.

Values are sampled from small pools, so nulls, duplicate rows, duplicate IDs and ties are common.
"""

from __future__ import annotations

import csv
import io
from datetime import date, timedelta
from itertools import product
from random import Random

import pyarrow.parquet as pq

from gridmart.schema import (
    CUSTOMERS,
    FEEDS,
    INCIDENTS,
    LOCATION_KEYS,
    LOSSES,
    READINGS,
    STAR_SCHEMA_TABLES,
)
from gridmart.sources.tables import (
    FILE_SCHEMA,
    INSPECTION_SCHEMA,
    LEGACY_LOCATION_SCHEMA,
)
from tests.support import make_arrow_table

LONG_CITY = "Povoado Do Alto Da Serra Velha Do Rio Seco De Cima"
NAMES = [
    *(
        None,
        "",
        "Sr.",
        "DRA.Zenês",
        "Zenes",
        "Zeres",
        "Zere",
        "Drãmo",
        "Profª Lia",
        "Profa. Lia",
    ),
    *(
        "Lia Dr Boz",
        "Lia-Bel D'Oz",
        "casa2b",
        'Ana "Bá",\nda Luz\\',
        "Ana\tLuz",
        "NA",
        "x" * 256,
    ),
]
CITIES = [
    *(
        None,
        "",
        " ",
        "Itu",
        "ITÚ",
        "\tItu\N{COMBINING ACUTE ACCENT}\N{NO-BREAK SPACE}",
        "Ita",
    ),
    *(
        "Ipa",
        "Itua",
        "São Zé",
        "Sao  Ze",
        "2ª Gleba",
        "Großø",
        "O'Lar, Sul",
        "A",
        "y" * 101,
    ),
    *(LONG_CITY, LONG_CITY[1:], LONG_CITY + "s!"),
]
STATES = [None, "", "tb", " TB ", "TB", "VL", "Zanduí", "cq"]
LABELS = [
    None,
    "",
    " ",
    "Moradia",
    " moradia",
    "Fábrica",
    "z" * 50,
    "z" * 51,
    "\U0001f4a1" * 100,
]
DATES = [
    *(
        None,
        " ",
        "2023-02-29",
        "2024-02-29",
        "1/2/2024",
        "02/01/2024",
        "11/27/2023",
        "15/03/24",
    ),
    *(
        "2024/1/3",
        " 2024-1-4 ",
        "2024-01-05T23:59:59",
        "2024-01-05 24:00:00",
        "20240115",
    ),
    *("1900-01-01", "2099-12-31", "2011-12-30", "2020-01-01", "2030-12-31"),
]
AMOUNTS = [
    *(
        None,
        " ",
        "0",
        "-3.5",
        "+.5",
        "7.",
        " 1.005 ",
        "-1.005",
        "1,5",
        "1e3",
        "12..5",
        "NaN",
    ),
    *("99999999.994", "99999999.995", "9999999999999.99", "9999999999999.995"),
]
OUTCOMES = [None, "Regular", " fraude", "Sem acesso"]
STORED_KEYS = [None, "?", "12.5", "7", "007", "7.0", "3", "-2", "41", "0"]
ROW_COUNTS = {CUSTOMERS: 150, READINGS: 900, INCIDENTS: 400, LOSSES: 300}


def _value(rng: Random, column: str, n_ids: int):
    if column.startswith("id_"):
        return rng.choice([None, 0, *(rng.randrange(-2, n_ids) for _ in range(8))])
    if column.startswith("data_"):
        valid_date = date(2023, 1, 1) + timedelta(rng.randrange(730))
        return rng.choice([rng.choice(DATES), *[valid_date.isoformat()] * 2])
    if column.endswith(("_kwh", "_h")):
        return rng.choice([rng.choice(AMOUNTS), *[str(rng.randrange(1, 400) / 4)] * 2])
    pools = {"nome_cliente": NAMES, "cidade": CITIES, "estado": STATES}
    return rng.choice(pools.get(column, LABELS))


def _generate_feed_rows(rng: Random, feed) -> list[tuple]:
    rows, position, n_rows = [], -5, ROW_COUNTS[feed]
    for _ in range(n_rows):
        position += rng.choice([1, 1, 7, 2**33])
        id_limits = {
            name: 45 if name == CUSTOMERS.id else n_rows for name in feed.columns
        }
        values = [_value(rng, name, limit) for name, limit in id_limits.items()]
        if rows and rng.random() < 0.1:
            values = rng.choice(rows)[1:-1]
        elif feed is not CUSTOMERS and "estado" in feed.columns and rng.random() < 0.1:
            values[feed.columns.index("estado")] = rng.choice(
                ["XG", "AX", feed.name[:2]]
            )
        rows.append(
            (position, *values, date(2022, 6, 1) + timedelta(rng.randrange(1000)))
        )
    rows += rng.sample(rows, 30) if feed is READINGS else []
    rng.shuffle(rows)
    return rows


def _to_random_csv(rng: Random, rows, delimiter=",") -> str:
    buffer = io.StringIO()
    quoting = rng.choice([csv.QUOTE_MINIMAL] * 3 + [csv.QUOTE_ALL])
    line_end = rng.choice(["\n", "\r\n"])
    csv.writer(
        buffer, delimiter=delimiter, quoting=quoting, lineterminator=line_end
    ).writerows(rows)
    return buffer.getvalue().removesuffix(rng.choice(["", line_end]))


def _generate_landing_file(rng: Random, columns: list[str]) -> bytes:
    columns = rng.sample(columns, len(columns) - (rng.random() < 0.25)) or columns
    columns += rng.choice(
        [[], [], [], ["Observação"], ["id_estado"], [columns[0].upper()]]
    )
    format_header = rng.choice(
        [str, str.upper, lambda name: f" {name.replace('_', ' ').title()} "]
    )
    records = [
        [_value(rng, name, 9) for name in columns] for _ in range(rng.randrange(12))
    ]
    extra_records = [[], ["NULL"], ["N/A"] * len(columns), *records[:3]]
    records += rng.sample(extra_records, 2) + [["1"] * 20] * (rng.random() < 0.08)
    text = _to_random_csv(
        rng, [map(format_header, columns), *records], rng.choice(",;\t|")
    )
    text = rng.choice(
        [text] * 9 + ["\r\n" + text, text + '\n"cut', text.split("\n")[0], ""]
    )
    return text.encode(rng.choice(["utf-8", "utf-8-sig", "latin-1"]), "replace")


def _generate_landing_files(rng: Random) -> list[tuple]:
    columns_by_file = {f"{feed.name}.csv": feed.columns for feed in FEEDS} | {
        "equipes.csv": [
            "cód._equipe",
            "nome_cliente",
            "estado",
            "data_início",
            "updated_by",
        ],
        "postos.csv": ["cidade"],
        "antigos/clientes.csv": CUSTOMERS.columns,
        "clientes.csv.bak": CUSTOMERS.columns,
    }
    files = [
        (
            folder,
            rng.choice([str, str.upper])(name),
            _generate_landing_file(rng, list(columns)),
        )
        for folder in ("007", "7", "a b", "a/b=c%", "remessa", "ação", "x", "y")
        for name, columns in columns_by_file.items()
    ]
    rng.shuffle(files)
    return [
        (n * 3 - 9, *file, date(2024, 1 + n % 3, 9)) for n, file in enumerate(files)
    ]


def _generate_mostly_valid_files(rng: Random) -> list[tuple]:
    """Generate landing files with shuffled columns that mostly pass warehouse validation."""
    files = [
        ("extra", "dim_localidade.csv", b"cidade\nItu"),
        ("extra", "clientes.csv", b""),
    ]
    for batch_number, table in product(
        range(12), (table for table in STAR_SCHEMA_TABLES if not table.serial)
    ):
        columns = [name for name in table.types if name not in LOCATION_KEYS] + ["nota"]
        columns = rng.sample(columns, len(columns) - (rng.random() < 0.3))
        pools = {"estado": STATES[2:], "cidade": CITIES[:9]}
        records = [
            [
                (
                    rng.choice(pools[c])
                    if c in pools
                    else _generate_load_value(rng, c, table)
                )
                for c in columns
            ]
            for _ in range(rng.randrange(4))
        ]
        text = _to_random_csv(
            rng, [map(str.upper, columns), *records, *records[:1]], rng.choice(",;|")
        )
        files.append(
            (f"remessa {batch_number}", f"{table.name.title()}.csv", text.encode())
        )
    rng.shuffle(files)
    return [(n - 3, *file, date(2024, 1, 9)) for n, file in enumerate(files)]


def _generate_load_value(rng: Random, column: str, table) -> str:
    inject_error = rng.random() < 0.015
    if column.startswith("id_"):
        n_ids = 14 if column == CUSTOMERS.id else 25
        valid_ids = [f"{rng.randrange(n_ids):0{width}d}" for width in (1, 3)]
        valid_ids += [""] * (column not in table.key)
        return rng.choice(
            ["7.0", "9223372036854775808", ""] if inject_error else valid_ids
        )
    if column.startswith("data_"):
        return rng.choice(
            ["1/2/2024", "29/02/2023"] if inject_error else ["", "29/02/2024"]
        )
    if column.endswith(("_kwh", "_h")):
        return rng.choice(
            AMOUNTS[1:] if inject_error else ["", "1.005", "-2", "99999999.994"]
        )
    return rng.choice(
        ["w" * 256] if inject_error else ["", " Itu ", "NA", 'São "Zé",\nSul', "é" * 50]
    )


def _generate_load_file(rng: Random, table) -> bytes:
    header = list(table.types)
    records = [
        [_generate_load_value(rng, name, table) for name in header]
        for _ in range(rng.randrange(4))
    ]
    records += rng.choice([[]] * 20 + [[[]], [["1"]], [["1"] * 12]])
    header = rng.choice(
        [header] * 6 + [header[::-1], ["campo"], header[:1] * len(header)]
    )
    text = _to_random_csv(rng, [header, *records])
    text = rng.choice([text] * 20 + [text + '\n"cut', ""])
    return text.encode(rng.choice(["utf-8"] * 12 + ["latin-1"]))


def _generate_load_files(rng: Random) -> list[tuple]:
    files = [
        (f"regional {region_number}", table.file_name, _generate_load_file(rng, table))
        for region_number in range(30)
        for table in STAR_SCHEMA_TABLES
        if rng.random() < 0.9
    ]
    files.append(("notes", "CLIENTES_TRATADO.CSV", b"ignored"))
    rng.shuffle(files)
    return [(n * 2 - 4, *file) for n, file in enumerate(files)]


def write_data_folder(folder, seed: int = 1, empty: bool = False) -> str:
    """Write all input tables to ``folder`` as Parquet, with no rows if ``empty`` is set."""
    rng = Random(seed)
    locations = [(rng.choice(CITIES[:-2]), rng.choice(STATES[:-1])) for _ in range(40)]
    legacy_rows = [
        (n, *location, *rng.choices(STORED_KEYS, k=3))
        for n, location in enumerate(locations)
    ]
    inspection_rows = [(n, n % 50 or None, None, OUTCOMES[n % 4]) for n in range(70)]
    tables = {
        feed.name: (_generate_feed_rows(rng, feed), feed.schema) for feed in FEEDS
    } | {
        "dim_localidade_anterior": (legacy_rows, LEGACY_LOCATION_SCHEMA),
        "arquivos_recebidos": (
            _generate_landing_files(rng),
            f"{FILE_SCHEMA}, entrega date",
        ),
        "arquivos_carga": (_generate_load_files(rng), FILE_SCHEMA),
        "arquivos_conferidos": (
            _generate_mostly_valid_files(rng),
            f"{FILE_SCHEMA}, entrega date",
        ),
        "inspecoes": (inspection_rows, INSPECTION_SCHEMA),
    }
    for name, (rows, schema) in tables.items():
        pq.write_table(
            make_arrow_table([] if empty else rows, schema), f"{folder}/{name}.parquet"
        )
    return str(folder)
