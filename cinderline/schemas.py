"""Column names, labels and storage types. Names and labels are in Portuguese to match the source files."""

from dataclasses import dataclass

LAND_COVER_COLUMN = "tipo_cobertura"
FIRE_FLAG_COLUMN = "ocorrencia_foco"
FWI_COLUMN = "indice_fwi"

# Columns of a source observation file.
FILE_COLUMNS = (
    "mes",
    "temperatura_c",
    "umidade_relativa",
    "velocidade_vento_kmh",
    "precipitacao_mm",
    "dias_sem_chuva",
    "ndvi",
    "indice_fwi",
    "latitude",
    "longitude",
    "altitude_m",
    "tipo_cobertura",
    "ocorrencia_foco",
)
NUMERIC_COLUMNS = tuple(name for name in FILE_COLUMNS if name != LAND_COVER_COLUMN)
REQUIRED_COLUMNS = ("temperatura_c", "umidade_relativa", "ocorrencia_foco")
INTEGER_COLUMNS = ("mes", "dias_sem_chuva", "ocorrencia_foco")
IMPUTABLE_COLUMNS = tuple(
    name for name in NUMERIC_COLUMNS if name not in REQUIRED_COLUMNS + INTEGER_COLUMNS
)

# Observation conditions: the weather measures alone, and together with the vegetation and fire weather indexes.
WEATHER_CONDITION_COLUMNS = (
    "temperatura_c",
    "umidade_relativa",
    "velocidade_vento_kmh",
    "precipitacao_mm",
    "dias_sem_chuva",
)
CONDITION_COLUMNS = (*WEATHER_CONDITION_COLUMNS, "ndvi", FWI_COLUMN)

# Risk classes in ascending order, and the minimum fire weather index of each class after the first.
RISK_CLASSES = ("baixo", "moderado", "alto", "critico")
RISK_THRESHOLDS = (12, 18, 24)

# Season labels, and the first and last month of the dry season.
DRY_SEASON = "Estacao seca"
WET_SEASON = "Estacao umida"
DRY_MONTHS = (5, 9)

# Thresholds for dry air (relative humidity below this value) and long drought (more than this many days without rain).
DRY_AIR_HUMIDITY = 30
LONG_DROUGHT_DAYS = 20

# Maps each weather measure to its field in the weather API response.
WEATHER_API_FIELDS = {
    "temperatura_c": "temperature_2m",
    "umidade_relativa": "relative_humidity_2m",
    "velocidade_vento_kmh": "wind_speed_10m",
    "precipitacao_mm": "precipitation",
}
WEATHER_MEASURES = tuple(WEATHER_API_FIELDS)

# Values of `fonte`: a weather row is either an API response or a placeholder for a failed lookup.
LIVE_SOURCE = "open-meteo"
FALLBACK_SOURCE = "fallback"


def _build_file_schema(integer_columns: tuple[str, ...] = ()) -> str:
    types = {LAND_COVER_COLUMN: "string", **dict.fromkeys(integer_columns, "int")}
    return ", ".join(f"{name} {types.get(name, 'double')}" for name in FILE_COLUMNS)


FILE_SCHEMA = _build_file_schema()
RAW_SCHEMA = f"src_pos bigint, {FILE_SCHEMA}"
CURATED_SCHEMA = f"foco_id bigint, src_pos bigint, {_build_file_schema(INTEGER_COLUMNS)}, risco_classe string"
WEATHER_SCHEMA = (
    "regiao string, latitude double, longitude double, "
    + ", ".join(f"{name} double" for name in WEATHER_MEASURES)
    + ", fonte string"
)


@dataclass(frozen=True)
class DecimalColumn:
    """A decimal column with precision `digits` and `scale` decimal places."""

    name: str
    digits: int
    scale: int = 0

    @property
    def sql_type(self) -> str:
        return f"decimal({self.digits},{self.scale})"

    @property
    def spark_type(self) -> str:
        return self.sql_type if self.scale else "int"

    @property
    def overflows_at(self) -> float:
        """The smallest absolute value that exceeds the column's precision after rounding."""
        return (10**self.digits - 0.5) / 10**self.scale


@dataclass(frozen=True)
class StringColumn:
    """A string column limited to `max_bytes` bytes of UTF-8."""

    name: str
    max_bytes: int
    spark_type = "string"

    @property
    def sql_type(self) -> str:
        return f"varchar({self.max_bytes})"


@dataclass(frozen=True)
class TableSpec:
    """A warehouse table definition: a bigint primary key, data columns and a load timestamp."""

    name: str
    key: str
    columns: tuple[DecimalColumn | StringColumn, ...]
    load_time: str

    def column(self, name: str) -> DecimalColumn | StringColumn:
        return {column.name: column for column in self.columns}[name]

    @property
    def column_names(self) -> list[str]:
        return [self.key, *(column.name for column in self.columns), self.load_time]

    @property
    def schema(self) -> str:
        columns_ddl = ", ".join(
            f"{column.name} {column.spark_type}" for column in self.columns
        )
        return f"{self.key} bigint, {columns_ddl}, {self.load_time} timestamp"


# The two warehouse tables, with the precision and scale or maximum length of each data column.
FACT_TABLE = TableSpec(
    name="foco_queimada",
    key="foco_id",
    columns=(
        DecimalColumn("mes", 2),
        DecimalColumn("temperatura_c", 5, 1),
        DecimalColumn("umidade_relativa", 5, 1),
        DecimalColumn("velocidade_vento_kmh", 5, 1),
        DecimalColumn("precipitacao_mm", 6, 1),
        DecimalColumn("dias_sem_chuva", 4),
        DecimalColumn("ndvi", 5, 3),
        DecimalColumn("indice_fwi", 6, 1),
        DecimalColumn("latitude", 8, 4),
        DecimalColumn("longitude", 8, 4),
        DecimalColumn("altitude_m", 6),
        StringColumn("tipo_cobertura", 20),
        DecimalColumn("ocorrencia_foco", 1),
        StringColumn("risco_classe", 10),
    ),
    load_time="data_carga",
)
WEATHER_TABLE = TableSpec(
    name="clima_atual",
    key="clima_id",
    columns=(
        StringColumn("regiao", 40),
        DecimalColumn("latitude", 8, 4),
        DecimalColumn("longitude", 8, 4),
        DecimalColumn("temperatura_c", 5, 1),
        DecimalColumn("umidade_relativa", 5, 1),
        DecimalColumn("velocidade_vento_kmh", 5, 1),
        DecimalColumn("precipitacao_mm", 6, 1),
        StringColumn("fonte", 20),
    ),
    load_time="coletado_em",
)
WAREHOUSE_TABLES = (FACT_TABLE, WEATHER_TABLE)
WAREHOUSE_TABLE_NAMES = tuple(spec.name for spec in WAREHOUSE_TABLES)
