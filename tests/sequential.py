"""Sequential pure-Python reference implementations that compute expected results for the file jobs."""

from __future__ import annotations

import csv
import io
import re
import unicodedata
from collections import Counter, defaultdict
from dataclasses import dataclass
from datetime import date, datetime
from decimal import ROUND_HALF_UP, Decimal

import pyarrow.parquet as pq
from pyspark.sql.types import DateType, DecimalType, LongType

from gridmart.schema import CUSTOMERS, LOCATION_KEYS, STAR_SCHEMA_TABLES

DELIMITERS = {",": "comma", ";": "semicolon", "\t": "tab", "|": "pipe"}
NULL_TOKENS = ("", "NA", "N/A", "NULL", "NaN")
YEAR_FIRST_FORMATS = ("%Y-%m-%d", "%Y-%m-%d %H:%M:%S", "%Y-%m-%dT%H:%M:%S", "%Y/%m/%d")


def strip_accents(text):
    return "".join(
        c for c in unicodedata.normalize("NFD", text) if unicodedata.category(c) != "Mn"
    )


def clean_person_name(text):
    titles = {"sr", "sra", "srta", "dr", "dra", "prof", "profª"}
    words = [
        word for word in re.split(r"(\W+)", (text or "").lower()) if word not in titles
    ]
    unaccented = strip_accents("".join(words))
    valid_chars = [
        char
        for char in unaccented
        if char.isspace() or (char.isascii() and char.isalnum())
    ]
    return "".join(valid_chars).strip().title()


def day(text, formats=(*YEAR_FIRST_FORMATS, "%d/%m/%Y")):
    for date_format in formats:
        try:
            return datetime.strptime((text or "").strip(), date_format).date()
        except ValueError:
            continue
    return None


def integer(text):
    is_int64 = (
        re.fullmatch(r"\s*[+-]?[0-9]+\s*", text or "") and -(2**63) <= int(text) < 2**63
    )
    return int(text) if is_int64 else None


def is_numeral(text):
    return bool(re.fullmatch(r"\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)\s*", text))


def is_date_column(name):
    return "data" in name or "date" in name


def parse_csv(text, delimiter=","):
    """Parse CSV text into records, or return None if it is malformed (e.g. an unclosed quote)."""
    try:
        return list(
            csv.reader(io.StringIO(text, newline=""), delimiter=delimiter, strict=True)
        )
    except csv.Error:
        return None


def is_utf8(content):
    return content.decode("utf-8", "ignore").encode() == content


def count_header_delimiters(content):
    """Count unquoted occurrences of each delimiter in the header, or return None if there is no header."""
    text = content.removeprefix(b"\xef\xbb\xbf").decode("latin-1").lstrip("\r\n")
    counts = Counter(dict.fromkeys(DELIMITERS, 0))
    in_quotes = False
    for char in text:
        in_quotes ^= char == '"'
        if char == "\n" and not in_quotes:
            break
        if char in counts and not in_quotes:
            counts[char] += 1
    return counts if text else None


def detect_delimiter(content):
    counts = count_header_delimiters(content)
    if not counts:
        return ","
    (top_delimiter, top_count), (_, second_count) = counts.most_common(2)
    return top_delimiter if top_count > second_count else ","


@dataclass
class LandedFile:
    id: int
    folder: str
    name: str
    content: bytes
    arrival: date

    def __post_init__(self):
        self.feed = self.name.lower().removesuffix(".csv")
        text = self.content.decode("utf-8-sig" if is_utf8(self.content) else "latin-1")
        rows = [
            row for row in parse_csv(text, detect_delimiter(self.content)) or [] if row
        ]
        self.header, *rows = rows or [[]]
        self.names = [name.strip().lower().replace(" ", "_") for name in self.header]
        n_columns = len(self.names)
        self.readable = 0 < n_columns == len(set(self.names)) and all(
            len(r) <= n_columns for r in rows
        )
        padded_rows = (row + [""] * (n_columns - len(row)) for row in rows)
        self.records = [
            tuple(None if v in NULL_TOKENS else v for v in row) for row in padded_rows
        ]
        self.located = {"cidade", "estado"} <= set(self.names)

    def distinct(self):
        """Return deduplicated records, keyed by the row number of their first occurrence."""
        first_row_numbers = {}
        for row_number, record in enumerate(self.records, 1):
            first_row_numbers.setdefault(record, row_number)
        return {
            row_number: dict(zip(self.names, record))
            for record, row_number in first_row_numbers.items()
        }

    def clean_value(self, name, value):
        if is_date_column(name):
            return day(value) and day(value).strftime("%d/%m/%Y")
        if name == "cidade":
            return strip_accents((value or "").strip()).upper()
        if name == "estado":
            return value and value.strip().upper()
        return (
            clean_person_name(value)
            if (self.feed, name) == ("clientes", "nome_cliente")
            else value
        )

    def cleaned(self):
        return {
            row_number: {
                name: self.clean_value(name, value) for name, value in record.items()
            }
            for row_number, record in self.distinct().items()
        }

    def places(self):
        return [
            (record["cidade"], record["estado"]) for record in self.cleaned().values()
        ]

    def values(self, name):
        index = self.names.index(name)
        return [record[index] for record in self.records if record[index] is not None]


def _rows(data_dir, table):
    rows = pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()
    return sorted(tuple(row.values()) for row in rows)


def read_landed_files(data_dir, table="arquivos_recebidos"):
    rows = _rows(data_dir, table)
    return [LandedFile(*row) for row in rows if re.fullmatch(r"(?i)[^/]*\.csv", row[2])]


def readable(data_dir):
    return [file for file in read_landed_files(data_dir) if file.readable]


def scan_csv_files(data_dir):
    for file in readable(data_dir):
        for row_number, record in enumerate(file.records, 1):
            yield from (
                (file.id, row_number, *cell) for cell in zip(file.names, record)
            )


def detect_csv_dialects(data_dir):
    for file in read_landed_files(data_dir):
        content = file.content
        delimiter = detect_delimiter(file.content)
        n_columns = (
            count_header_delimiters(content)[delimiter] + 1
            if count_header_delimiters(content)
            else 0
        )
        encoding = "UTF-8" if is_utf8(content) else "ISO-8859-1"
        has_bom = content.startswith(b"\xef\xbb\xbf")
        yield file.id, encoding, has_bom, DELIMITERS[delimiter], n_columns, len(content)


def _infer_type(values):
    if values and all(map(is_numeral, values)):
        return "double" if None in map(integer, values) else "bigint"
    return "string"


def ingest_typed_feeds(data_dir):
    files = readable(data_dir)
    values_by_feed = defaultdict(lambda: defaultdict(list))
    for file in files:
        for name in file.names:
            values_by_feed[file.feed][name] += file.values(name)
    schemas = {
        feed: {name: _infer_type(v) for name, v in columns.items()}
        for feed, columns in values_by_feed.items()
    }
    parsers = {"bigint": int, "double": float, "string": str}
    for file in files:
        for row_number, record in enumerate(file.records, 1):
            for name, dtype in schemas[file.feed].items():
                text = dict(zip(file.names, record)).get(name)
                typed_values = (
                    parse(text) if text and dtype == parser_dtype else None
                    for parser_dtype, parse in parsers.items()
                )
                yield file.feed, file.id, row_number, name, dtype, *typed_values


def infer_csv_schemas(data_dir):
    for file in readable(data_dir):
        for ordinal, (raw_name, name) in enumerate(zip(file.header, file.names), 1):
            values = file.values(name)
            n_nulls = len(file.records) - len(values)
            yield file.id, ordinal, raw_name, name, _infer_type(values), len(
                values
            ), n_nulls


def detect_date_order(data_dir):
    for file in readable(data_dir):
        for name in filter(is_date_column, file.names):
            parse_results = [
                (
                    day(value, YEAR_FIRST_FORMATS),
                    day(value, ["%d/%m/%Y"]),
                    day(value, ["%m/%d/%Y"]),
                )
                for value in file.values(name)
            ]
            match_counts = Counter(
                tuple(int(bool(parsed)) for parsed in result)
                for result in parse_results
            )
            counts = [
                match_counts[k]
                for k in ((1, 0, 0), (0, 1, 0), (0, 0, 1), (0, 1, 1), (0, 0, 0))
            ]
            order, index = (
                ("month_first", 2) if counts[2] > counts[1] else ("day_first", 1)
            )
            dates = [
                parsed
                for result in parse_results
                if (parsed := result[0] or result[index])
            ]
            yield file.id, name, *counts, order, min(dates, default=None), max(
                dates, default=None
            )


def clean_month_first_dates(data_dir):
    date_orders = {row[:2]: row[-3] for row in detect_date_order(data_dir)}
    for file in readable(data_dir):
        for row_number, record in file.distinct().items():
            for name in filter(is_date_column, file.names):
                raw = record[name]
                order = date_orders[file.id, name]
                parsed = (
                    day(raw, (*YEAR_FIRST_FORMATS, "%m/%d/%Y"))
                    if order == "month_first"
                    else day(raw)
                )
                cleaned = parsed and parsed.strftime("%d/%m/%Y")
                yield file.id, row_number, name, raw, order, cleaned, parsed != day(raw)


def union_customer_files(data_dir):
    for file in readable(data_dir):
        for row_number, record in enumerate(
            file.records if file.feed == "clientes" else [], 1
        ):
            customer_id, *rest = map(
                dict(zip(file.names, record)).get, [*CUSTOMERS.columns, "observação"]
            )
            yield file.id, row_number, integer(customer_id), *rest


def clean_other_feeds(data_dir):
    for file in readable(data_dir):
        if file.feed not in ("clientes", "ocorrencias_tecnicas", "perdas_energia"):
            for row_number, record in file.cleaned().items():
                yield from ((file.id, row_number, *cell) for cell in record.items())


def stream_file_arrivals(data_dir):
    counts_by_feed_month = defaultdict(list)
    for file in read_landed_files(data_dir):
        counts = (
            (1, 0, len(file.records), len(file.distinct()))
            if file.readable
            else (0, 1, 0, 0)
        )
        counts_by_feed_month[file.feed, f"{file.arrival:%Y-%m}"].append(counts)
    return [
        (*key, *map(sum, zip(*counts))) for key, counts in counts_by_feed_month.items()
    ]


def _get_location_occurrences(files, feed):
    files_with_location = [
        file for file in files if file.readable and file.located and file.feed == feed
    ]
    return [
        (location, file.id)
        for file in files_with_location
        for location in file.places()
    ]


def build_location_dimension(files):
    """Map each location to its three surrogate keys and the ID of the file that introduced it.

    Return None if no readable customer file has both city and state columns.
    """
    if not any(
        file.readable and file.located and file.feed == "clientes" for file in files
    ):
        return None
    customer_locations = _get_location_occurrences(files, "clientes")
    city_keys = {
        city: key
        for key, city in enumerate(sorted({loc[0] for loc, _ in customer_locations}), 1)
    }
    state_keys = {
        state: key
        for key, state in enumerate(
            sorted({loc[1] for loc, _ in customer_locations} - {None}), 1
        )
    }
    location_dim, last_key = {}, len(city_keys)
    all_locations = customer_locations + _get_location_occurrences(
        files, "ocorrencias_tecnicas"
    )
    for index, ((city, state), file_id) in enumerate(all_locations):
        if (city, state) not in location_dim:
            last_key += index >= len(customer_locations)
            key = city_keys[city] if index < len(customer_locations) else last_key
            state_key = (
                None
                if state is None
                else state_keys.setdefault(state, len(state_keys) + 1)
            )
            location_dim[city, state] = (
                key,
                state_key,
                state_key and key * 100 + state_key,
            ), file_id
    return location_dim


def is_written(file):
    return file.readable and (file.located or file.feed != "ocorrencias_tecnicas")


def output(file, location_dim):
    """Return the header and records of a file's cleaned output."""
    state_keys = {state: keys[1] for (_, state), (keys, _) in location_dim.items()}
    key_columns = ()
    if file.feed in ("clientes", "ocorrencias_tecnicas") and file.located:
        key_columns = LOCATION_KEYS
    elif file.feed == "perdas_energia" and "estado" in file.names:
        key_columns = ("id_estado",)
    source_columns = [name for name in file.names if name not in key_columns]
    pad_widths = (3, 2, 5) if file.feed == "clientes" else (1, 1, 1)
    records = []
    for record in file.cleaned().values():
        keys = [state_keys.get(record["estado"])] if key_columns else []
        if key_columns == LOCATION_KEYS:
            keys, _ = location_dim[record["cidade"], record["estado"]]
        padded_keys = [
            "" if key is None else str(key).zfill(width)
            for key, width in zip(keys, pad_widths)
        ]
        records.append([record[name] or "" for name in source_columns] + padded_keys)
    return [*source_columns, *key_columns], records


def build_folder_report(data_dir):
    """Yield the expected report rows, excluding the free-text error column."""
    files = read_landed_files(data_dir)
    new_location_counts = Counter(
        file_id for _, file_id in (build_location_dimension(files) or {}).values()
    )
    for file in files:
        if not is_written(file):
            yield file.id, file.feed, "failed", None, None, None, None
            continue
        distinct_records = file.distinct().values()
        dates = [
            value
            for record in distinct_records
            for name, value in record.items()
            if is_date_column(name)
        ]
        n_invalid_dates = sum(value is not None and not day(value) for value in dates)
        yield file.id, file.feed, "ok", len(file.records), len(
            distinct_records
        ), n_invalid_dates, new_location_counts[file.id]


def resume_folder_run(data_dir):
    files = read_landed_files(data_dir)
    feeds = ("clientes", "ocorrencias_tecnicas")
    feed_counts = [
        Counter(location for location, _ in _get_location_occurrences(files, feed))
        for feed in feeds
    ]
    for location, (keys, _) in (build_location_dimension(files) or {}).items():
        yield *location, *keys, *(counts[location] for counts in feed_counts)


def _cast_value(text, kind):
    """Cast ``text`` to the data type ``kind``. Return None if empty; raise ValueError if invalid."""
    if text == "":
        return None
    if isinstance(kind, LongType):
        value = integer(text)
    elif isinstance(kind, DateType):
        value = day(text, ["%d/%m/%Y"]) if len(text.strip()) == 10 else None
    elif isinstance(kind, DecimalType):
        value = is_numeral(text) and Decimal(text).quantize(
            Decimal("0.01"), ROUND_HALF_UP
        )
        value = (
            value
            if is_numeral(text) and abs(value) < 10 ** (kind.precision - 2)
            else None
        )
    else:
        value = text if len(text) <= kind.length else None
    if value is None:
        raise ValueError(text)
    return value


def _validate_file(content, table, existing_keys, customer_keys):
    records = parse_csv(content.decode()) if is_utf8(content) else None
    if records is None or any(
        len(record) != len(table.types) for record in records[1:]
    ):
        return "bad_format", []
    return _validate_records(records[1:], table, existing_keys, customer_keys)


def _validate_records(records, table, existing_keys, customer_keys):
    try:
        rows = [
            dict(zip(table.types, map(_cast_value, r, table.types.values())))
            for r in records
        ]
    except ValueError:
        return "bad_value", []
    keys = {tuple(row[name] for name in table.key) for row in rows}
    if len(keys) < len(rows) or keys & existing_keys or (None,) in keys:
        return "bad_key", []
    if table.parent and {(row["id_cliente"],) for row in rows} - customer_keys - {
        (None,)
    }:
        return "unknown_customer", []
    existing_keys |= keys
    return "loaded", rows


def warehouse(data_dir):
    """Simulate a sequential warehouse load and return each file's status and each table's rows."""
    load_results = []
    rows_by_table = defaultdict(list)
    keys_by_table = defaultdict(set)
    files = _rows(data_dir, "arquivos_carga")
    for table in STAR_SCHEMA_TABLES:
        for file_id, _, name, content in files:
            if name == table.file_name:
                status, rows = _validate_file(
                    content, table, keys_by_table[table.name], keys_by_table["clientes"]
                )
                load_results.append((file_id, table.name, status, len(rows)))
                rows_by_table[table.name] += [(file_id, *row.values()) for row in rows]
    rows_by_table["dim_localidade"] = [
        (n, *row) for n, row in enumerate(rows_by_table["dim_localidade"], 1)
    ]
    return load_results, rows_by_table


def warehouse_to_database(data_dir):
    _, rows_by_table = warehouse(data_dir)
    column_patterns = [
        "id_cliente",
        "nome_",
        "cidade",
        "estado",
        "tipo_",
        "data_",
        "consumo|tempo|perda_t",
    ]
    column_patterns += ["perda_n", *(f"{key}$" for key in LOCATION_KEYS)]
    for table in STAR_SCHEMA_TABLES:
        for row in rows_by_table[table.name]:
            values = dict(zip(table.types, row[-len(table.types) :]))
            cells = (
                next((values[n] for n in values if re.match(pattern, n)), None)
                for pattern in column_patterns
            )
            yield table.name, row[0 if table.serial else 1], *cells


def _compute_load_totals(rows, table):
    def get_non_null_values(*names):
        return [
            row[name] for row in rows for name in names if row.get(name) is not None
        ]

    def get_values_of_type(target_type):
        return get_non_null_values(
            *(
                name
                for name, dtype in table.types.items()
                if isinstance(dtype, target_type)
            )
        )

    keys = get_non_null_values(
        "id_cidade_estado" if "cidade" in table.types else "id_estado"
    )
    sums = (
        sum(values) if values else None
        for values in (keys, get_values_of_type(DecimalType))
    )
    return (
        len(rows),
        len(set(get_non_null_values("estado"))),
        *sums,
        max(get_values_of_type(DateType), default=None),
    )


def landing_to_warehouse(data_dir):
    files, keys_by_table = read_landed_files(
        data_dir, "arquivos_conferidos"
    ), defaultdict(set)
    location_dim = build_location_dimension(files)
    for table in STAR_SCHEMA_TABLES:
        records_by_file = {}
        if table.serial:
            rows = ((*location, *keys) for location, (keys, _) in location_dim.items())
            records_by_file[None] = [
                ["" if value is None else str(value) for value in row] for row in rows
            ]
        for file in files:
            if file.feed == table.name and is_written(file) and not table.serial:
                header, records = output(file, location_dim)
                row_dicts = (dict(zip(header, record)) for record in records)
                records_by_file[file.id] = [
                    [row.get(name, "") for name in table.types] for row in row_dicts
                ]
        for file_id, records in records_by_file.items():
            status, rows = _validate_records(
                records, table, keys_by_table[table.name], keys_by_table["clientes"]
            )
            yield file_id, table.name, status, *_compute_load_totals(rows, table)
        files = [file for file in files if file.id not in records_by_file]
    for file in files:
        yield file.id, file.feed, "no_table" if is_written(file) else "failed", 0, 0, *[
            None
        ] * 3


def check_location_keys(data_dir):
    _, rows_by_table = warehouse(data_dir)
    keys_by_location = {row[2:4]: row[4:] for row in rows_by_table["dim_localidade"]}
    locations_per_key = Counter(
        keys[2] for keys in keys_by_location.values() if keys[2] is not None
    )
    violation_counts = Counter()
    for table in ("clientes", "ocorrencias_tecnicas"):
        for row in rows_by_table[table]:
            location, keys = row[3:5], row[-3:]
            if location not in keys_by_location:
                violation_counts[table, row[0], "unknown_place"] += 1
            elif keys_by_location[location] != keys:
                violation_counts[table, row[0], "other_keys"] += 1
            elif locations_per_key[keys[2]] > 1:
                violation_counts[table, row[0], "shared_key"] += 1
    return [(*key, count) for key, count in violation_counts.items()]


def import_manifest(data_dir):
    contents = {
        (folder, name): data
        for _, folder, name, data in _rows(data_dir, "arquivos_carga")
    }
    for folder in {folder for folder, _ in contents}:
        for table in STAR_SCHEMA_TABLES:
            if (folder, table.file_name) not in contents:
                yield folder, table.name, "missing", 0
                continue
            records = parse_csv(
                contents[folder, table.file_name].decode("utf-8", "replace")
            )
            header, *rows = [record for record in records or [] if record] or [[]]
            is_valid_header = 0 < len(header) == len(set(header) & set(table.types))
            if is_valid_header and all(len(row) <= len(header) for row in rows):
                yield folder, table.name, "imported", len(rows)
            else:
                yield folder, table.name, "failed", 0
