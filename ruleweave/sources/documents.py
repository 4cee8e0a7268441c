"""Scans: document collections, extended-JSON exports, sparse CSV extracts,
relational tables.

Every scan accepts an explicit schema and infers one only when none is given,
so production runs never pay for (or depend on) inference.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ruleweave.functions.dates import iso_instant

# The working contract collection as the decision jobs read it.
CONTRACT_SCHEMA = T.StructType(
    [
        T.StructField("_id", T.StringType()),
        T.StructField("contrato_id", T.LongType()),
        T.StructField("cc_contrato", T.LongType()),
        T.StructField("dias_vencidos_inicial", T.DoubleType()),
        T.StructField("Sub_estrategia", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("segmentacion", T.StringType()),
        T.StructField("fecha_disposicion", T.StringType()),
        T.StructField("Transicionan", T.StringType()),
        T.StructField("regla", T.StringType()),
        T.StructField("Canal", T.StringType()),
        T.StructField("Comentarios", T.StringType()),
        T.StructField("agencia", T.StringType()),
        T.StructField("tratamiento", T.StringType()),
        T.StructField("producto", T.StringType()),
        T.StructField("nivel_riesgo", T.StringType()),
        T.StructField("total_contrato", T.DoubleType()),
        T.StructField("monto_pago", T.DoubleType()),
        T.StructField("num_pago_vencido", T.LongType()),
        T.StructField("sucursal", T.LongType()),
        T.StructField("frecuencia_pago", T.StringType()),
        T.StructField("ilocalizable", T.StringType()),
        T.StructField("updated_at", T.TimestampType()),
        T.StructField("loaded_at", T.TimestampType()),
    ]
)

# The sparse portfolio CSV: 39 columns in header order. Columns that are
# always empty in practice are read as text.
_PORTFOLIO_TYPES = {
    "DV_inicial": T.DoubleType(),
    "Random": T.IntegerType(),
    "Sucursal": T.IntegerType(),
    "Suc_baja_res": T.IntegerType(),
    "RPC_mes_ant": T.IntegerType(),
    "Max_dv_2m": T.IntegerType(),
}
PORTFOLIO_COLUMNS = (
    "Tipo_de_Cartera Status Empresa Cartera DV_inicial Sdo_vencido Riesgo Random Producto Sucursal "
    "Frecuencia Suc_baja_res Fecha_disp Ilocalizable Ilocalizable_sistema Contrato_inicia Hrpc RPC_tel "
    "Ciclo tipo_analisis Fecha_apertura sdo_capital Plazo Tasa saldo_vencido calificacion_cliente "
    "maximo_retraso saldo_contable Fec_asig_anterior Retenciones RPC_mes_ant Max_dv_2m "
    "Var1 Var2 Var3 Var4 Var5 Var6 Var7"
).split()
PORTFOLIO_SCHEMA = T.StructType(
    [T.StructField(c, _PORTFOLIO_TYPES.get(c, T.StringType())) for c in PORTFOLIO_COLUMNS]
)

TRICKLE_SCHEMA = T.StructType(
    [
        T.StructField("archivo", T.StringType()),
        T.StructField("linea", T.LongType()),
        T.StructField("fecha_archivo", T.DateType()),
        T.StructField("contrato_id", T.StringType()),
        T.StructField("dias_vencidos_inicial", T.DoubleType()),
        T.StructField("status", T.StringType()),
        T.StructField("segmentacion", T.StringType()),
        T.StructField("Sub_estrategia", T.StringType()),
        T.StructField("fecha_cierre", T.DateType()),
    ]
)


def read(
    spark: SparkSession,
    path: str | None,
    format: str = "parquet",
    schema: T.StructType | str | None = None,
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Read any Spark data source; the schema is inferred only when not given.

    For Parquet an explicit schema also selects and orders the columns, so the
    result has exactly that schema.
    """
    reader = spark.read.format(format).options(**(options or {}))
    if schema is not None:
        reader = reader.schema(schema)
    df = reader.load(path) if path is not None else reader.load()
    if schema is not None and format in ("parquet", "orc"):
        st = schema if isinstance(schema, T.StructType) else T._parse_datatype_string(schema)
        df = df.select(*[F.col(f.name).cast(f.dataType) for f in st.fields])
    return df


def read_csv(spark: SparkSession, path: str, schema: T.StructType = PORTFOLIO_SCHEMA, **options) -> DataFrame:
    """A CSV file or folder with a header, read with a fixed schema. Empty
    cells are NULL; other text keeps its case and spaces."""
    opts = {"header": "true", "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false", "mode": "PERMISSIVE"}
    opts.update({k: str(v) for k, v in options.items()})
    return spark.read.options(**opts).schema(schema).csv(path)


def unwrap_extended_json(df: DataFrame) -> DataFrame:
    """Replace ``{"$oid": ...}`` wrappers by their text and ``{"$date": ...}``
    wrappers by the UTC instant they name (NULL when unreadable)."""
    exprs = {}
    for f in df.schema.fields:
        if isinstance(f.dataType, T.StructType):
            names = f.dataType.fieldNames()
            if names == ["$oid"]:
                exprs[f.name] = F.col(f.name).getField("$oid")
            elif names == ["$date"]:
                inner = f.dataType["$date"].dataType
                raw = F.col(f.name).getField("$date")
                if isinstance(inner, T.StringType):
                    exprs[f.name] = iso_instant(raw)
                elif isinstance(inner, (T.LongType, T.IntegerType)):
                    exprs[f.name] = F.timestamp_millis(raw)
                else:
                    exprs[f.name] = raw.cast(T.TimestampType())
    return df.withColumns(exprs) if exprs else df


def read_extended_json(spark: SparkSession, path: str, format: str = "json", schema: T.StructType | None = None) -> DataFrame:
    """A document-store export. ``format="json"`` reads JSON arrays (one per
    file, parallel across files); any other format reads the same documents
    already loaded as a table."""
    if format == "json":
        reader = spark.read.option("multiLine", True)
        if schema is not None:
            reader = reader.schema(schema)
        df = reader.json(path)
    else:
        df = read(spark, path, format, schema)
    return unwrap_extended_json(df)


def key_slices(column: str, lower: int, upper: int, n: int) -> list[str]:
    """Predicates splitting a numeric key into ``n`` slices between the bounds.

    The first slice is open below (and takes NULL keys) and the last open
    above, so rows outside the bounds are neither lost nor repeated.
    """
    if n <= 1 or upper <= lower:
        return ["1 = 1"]
    n = min(n, upper - lower)
    step = (upper - lower) / n
    bounds = [int(lower + round(step * i)) for i in range(1, n)]
    preds = [f"`{column}` < {bounds[0]} OR `{column}` IS NULL"]
    preds += [f"`{column}` >= {a} AND `{column}` < {b}" for a, b in zip(bounds, bounds[1:])]
    preds.append(f"`{column}` >= {bounds[-1]}")
    return preds


def read_jdbc(
    spark: SparkSession,
    url: str,
    table: str,
    column: str,
    lower: int,
    upper: int,
    n: int,
    properties: Mapping[str, str] | None = None,
) -> DataFrame:
    """A relational table read in ``n`` parallel slices of its key."""
    return spark.read.jdbc(url, table, predicates=key_slices(column, lower, upper, n), properties=dict(properties or {}))
