"""Schema definitions for the source feeds and the warehouse star schema.

Column names follow the distributor's files: cidade (city), estado (state), data (date), posicao
(row position within the feed) and entrega (delivery date).
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    LongType,
    StringType,
    StructField,
    StructType,
    VarcharType,
)

POSITION = "posicao"
DELIVERY_DATE = "entrega"
FILE_ID = "id_arquivo"
# In a DataFrame of part files, the id of the logical file that each part belongs to.
WHOLE_FILE_ID = "id_inteiro"
LOCATION_COLUMNS = ("cidade", "estado")
LOCATION_KEYS = ("id_cidade", "id_estado", "id_cidade_estado")
CLEANED_SUFFIX = "_tratado"

ID = LongType()
DATE = DateType()
ENERGY = DecimalType(15, 2)
HOURS = DecimalType(10, 2)
ENERGY_TOTAL = DecimalType(25, 2)
HOURS_TOTAL = DecimalType(20, 2)


def to_dataframe_schema(column_types: Mapping[str, DataType]) -> StructType:
    """Build a DataFrame schema, mapping VARCHAR to STRING as DataFrames have no length limits."""
    return StructType(
        [
            StructField(name, StringType() if isinstance(dtype, VarcharType) else dtype)
            for name, dtype in column_types.items()
        ]
    )


@dataclass(frozen=True, eq=False)
class Feed:
    """A raw source feed. ``types`` maps columns to warehouse types; the first column is the id."""

    name: str
    types: Mapping[str, DataType]

    @property
    def columns(self) -> list[str]:
        return list(self.types)

    @property
    def id(self) -> str:
        return self.columns[0]

    @property
    def date(self) -> str:
        return next(name for name, dtype in self.types.items() if dtype == DATE)

    @property
    def schema(self) -> StructType:
        """The raw feed schema, in which ids are numeric and other source columns are strings."""
        raw_types = {
            name: ID if dtype == ID else StringType()
            for name, dtype in self.types.items()
        }
        return to_dataframe_schema({POSITION: ID, **raw_types, DELIVERY_DATE: DATE})


CUSTOMERS = Feed(
    "clientes",
    {
        "id_cliente": ID,
        "nome_cliente": VarcharType(255),
        "cidade": VarcharType(100),
        "estado": VarcharType(100),
        "tipo_cliente": VarcharType(50),
        "data_adesao": DATE,
    },
)
READINGS = Feed(
    "medicoes_energia",
    {
        "id_medicao": ID,
        "id_cliente": ID,
        "data_medicao": DATE,
        "consumo_kwh": ENERGY,
        "tipo_medicao": VarcharType(50),
    },
)
INCIDENTS = Feed(
    "ocorrencias_tecnicas",
    {
        "id_ocorrencia": ID,
        "data_ocorrencia": DATE,
        "cidade": VarcharType(100),
        "estado": VarcharType(100),
        "tipo_ocorrencia": VarcharType(100),
        "tempo_reparo_h": HOURS,
    },
)
LOSSES = Feed(
    "perdas_energia",
    {
        "id_perda": ID,
        "data_perda": DATE,
        "estado": VarcharType(100),
        "perda_tecnica_kwh": ENERGY,
        "perda_nao_tecnica_kwh": ENERGY,
    },
)
FEEDS = (CUSTOMERS, READINGS, INCIDENTS, LOSSES)


@dataclass(frozen=True, eq=False)
class Table:
    """A warehouse table definition.

    ``types`` lists the columns in load file order, and ``key`` is a unique key. It is also the
    primary key, and therefore non-null, unless the table has a ``serial`` surrogate key generated
    at load time. If ``parent`` is set, the table has a foreign key to the parent's key.
    """

    name: str
    file_name: str
    types: Mapping[str, DataType]
    key: tuple[str, ...]
    serial: str | None = None
    parent: Table | None = None


def _table_from_feed(
    feed: Feed, location_keys: tuple[str, ...], parent: Table | None = None
) -> Table:
    column_types = {**feed.types, **dict.fromkeys(location_keys, ID)}
    return Table(
        feed.name,
        f"{feed.name}{CLEANED_SUFFIX}.csv",
        column_types,
        (feed.id,),
        parent=parent,
    )


CUSTOMER_TABLE = _table_from_feed(CUSTOMERS, LOCATION_KEYS)
LOCATION_TABLE = Table(
    "dim_localidade",
    "dim_localidade.csv",
    {
        **dict.fromkeys(LOCATION_COLUMNS, VarcharType(100)),
        **dict.fromkeys(LOCATION_KEYS, ID),
    },
    LOCATION_COLUMNS,
    serial="id_localidade",
)
READING_TABLE = _table_from_feed(READINGS, (), parent=CUSTOMER_TABLE)
INCIDENT_TABLE = _table_from_feed(INCIDENTS, LOCATION_KEYS)
LOSS_TABLE = _table_from_feed(LOSSES, ("id_estado",))
STAR_SCHEMA_TABLES = (
    CUSTOMER_TABLE,
    LOCATION_TABLE,
    READING_TABLE,
    INCIDENT_TABLE,
    LOSS_TABLE,
)
