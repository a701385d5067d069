"""Source table schemas, and schema enforcement by column name."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, concat, lit, raise_error, when
from pyspark.sql.types import (
    BooleanType,
    ByteType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    IntegralType,
    LongType,
    NullType,
    NumericType,
    ShortType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from fundwatch.functions.amounts import AMOUNT_TYPE, PRICE_TYPE

ID = LongType()
COUNT = LongType()
FLAG = IntegerType()
REAL = DoubleType()
TEXT = StringType()
DATE = DateType()
LOCAL_TIMESTAMP = TimestampNTZType()


class SchemaError(ValueError):
    """A required source column is missing, ambiguous or of an incompatible type."""


def schema_of(**columns: DataType) -> StructType:
    """Build a flat schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


# The position tables keep the column names of the broker's systems; the README explains them.
SCHEMAS = {
    "nav": schema_of(
        fund_id=ID,
        series=TEXT,
        nav_date=DATE,
        nav=PRICE_TYPE,
        loaded_at=LOCAL_TIMESTAMP,
    ),
    "fund_registry": schema_of(
        tax_id=TEXT, fund_name=TEXT, portal_visible=FLAG, visible=FLAG
    ),
    "fund_accounts": schema_of(tax_id=TEXT, account_code=ID),
    "watchlist": schema_of(client_id=ID),
    "equity": schema_of(
        client_id=ID,
        idt_ativ=TEXT,
        nome_cli=TEXT,
        cod_isin=TEXT,
        tipo_merc=TEXT,
        cod_neg=TEXT,
        qtde_tot=AMOUNT_TYPE,
        qtde_disp=AMOUNT_TYPE,
    ),
    "entitlements": schema_of(
        client_id=ID,
        cod_isin=TEXT,
        qtde_prov=AMOUNT_TYPE,
        val_prov=AMOUNT_TYPE,
        data_deb_subs=DATE,
        data_aqui_titu=DATE,
    ),
    "futures": schema_of(
        client_id=ID,
        nm_cliente=TEXT,
        cd_commod=TEXT,
        cd_serie=TEXT,
        dt_datmov=DATE,
        qt_posatu=AMOUNT_TYPE,
        vl_ajupos=AMOUNT_TYPE,
    ),
    "holdings": schema_of(
        client_id=ID,
        nm_cliente=TEXT,
        fund_code=TEXT,
        fund_short_name=TEXT,
        qtdcotas=AMOUNT_TYPE,
        valoraplicacao=AMOUNT_TYPE,
        valorcorrigido=AMOUNT_TYPE,
        valorresgate=AMOUNT_TYPE,
    ),
    "collateral": schema_of(
        id=ID,
        client_id=ID,
        garantia_depositada=AMOUNT_TYPE,
        garantia_requerida=AMOUNT_TYPE,
    ),
    "collateral_items": schema_of(
        id=ID,
        dataposicao=DATE,
        client_id=ID,
        tipo=TEXT,
        ativo=TEXT,
        datadeposito=DATE,
        datavencimento=DATE,
        codigonegociacao=TEXT,
        empresa=TEXT,
        quantidade=AMOUNT_TYPE,
        valor=AMOUNT_TYPE,
    ),
    "lent": schema_of(
        client_id=ID,
        cod_isin=TEXT,
        tipo_merc_btc=TEXT,
        tipo_merc=TEXT,
        qtde_acoe=AMOUNT_TYPE,
        prec_med=AMOUNT_TYPE,
        taxa_remu=AMOUNT_TYPE,
        val_brut=AMOUNT_TYPE,
        val_ir=AMOUNT_TYPE,
        val_liq=AMOUNT_TYPE,
        val_brut_doad=AMOUNT_TYPE,
    ),
    "borrowed": schema_of(
        client_id=ID,
        cod_isin=TEXT,
        prec_med=AMOUNT_TYPE,
        taxa_remu=AMOUNT_TYPE,
        taxa_comi=AMOUNT_TYPE,
        qtde_acoe_orig=AMOUNT_TYPE,
        val_brut=AMOUNT_TYPE,
        val_comi=AMOUNT_TYPE,
        val_brut_doad=AMOUNT_TYPE,
        val_liq=AMOUNT_TYPE,
        val_emol_cblc=AMOUNT_TYPE,
    ),
}

# Tables ingested from the two source systems. The watchlist is maintained manually.
SYSTEM_TABLES = tuple(name for name in SCHEMAS if name != "watchlist")

# The nav columns provided by the price system; loaded_at is added at ingestion.
PRICE_COLUMNS = ("fund_id", "series", "nav_date", "nav")

_TIMESTAMP_TYPES = (TimestampType, TimestampNTZType)

# For each declared type, the source types that can always be cast safely.
_SAFE_CASTS = {
    LongType: (IntegralType,),
    IntegerType: (ByteType, ShortType, BooleanType),
    DecimalType: (),
    StringType: (StringType, IntegralType),
    DateType: _TIMESTAMP_TYPES,
    TimestampNTZType: _TIMESTAMP_TYPES,
}

# For each declared type, the source types whose casts need per-value validation.
_CHECKED_CASTS = {
    LongType: (DecimalType, StringType),
    IntegerType: (LongType, DecimalType, StringType),
    DecimalType: (NumericType, StringType),
    StringType: (DecimalType,),
    DateType: (StringType,),
    TimestampNTZType: (StringType,),
}


def conform(
    source: DataFrame,
    table: str,
    columns: Sequence[str] | None = None,
    source_names: Mapping[str, str] | None = None,
) -> DataFrame:
    """Select the declared columns of ``table`` from ``source``, cast to their declared types.

    Columns are matched case-insensitively by name, never by position, so a reordered source cannot
    be mislabelled. ``columns`` selects a subset of the schema, and ``source_names`` maps declared
    column names to source column names.

    A missing column or incompatible type raises ``SchemaError`` immediately. A value that cannot be
    cast fails the job at execution time. Both errors name the table and column.
    """
    selected_columns = []
    for name in columns or SCHEMAS[table].names:
        label = f"{table}.{name}"
        source_name = (source_names or {}).get(name, name).lower()
        matches = [
            field for field in source.schema if field.name.lower() == source_name
        ]
        if len(matches) != 1:
            reason = "ambiguous" if matches else "missing"
            raise SchemaError(f"{label} is {reason}: the source has {source.columns}")
        selected_columns.append(
            _cast_to_declared_type(matches[0], SCHEMAS[table][name], label)
        )
    return source.select(*selected_columns)


def _cast_to_declared_type(
    source_field: StructField, target_field: StructField, label: str
) -> Column | str:
    source_type = source_field.dataType
    target_type = target_field.dataType
    if (source_field.name, source_type) == (target_field.name, target_type):
        return target_field.name

    value = col(f"`{source_field.name}`")
    if source_type == target_type:
        # Even a no-op cast would prevent predicate pushdown to the database.
        return value.alias(target_field.name)
    if isinstance(source_type, (NullType, *_SAFE_CASTS[type(target_type)])):
        return value.cast(target_type).alias(target_field.name)
    if not isinstance(source_type, _CHECKED_CASTS[type(target_type)]):
        raise SchemaError(
            f"{label} is {source_type.simpleString()}, not {target_type.simpleString()}"
        )

    if isinstance(source_type, DecimalType) and not isinstance(
        target_type, DecimalType
    ):
        integral_value = value.try_cast(DecimalType(38, 0))
        cast_value = when(value % 1 == 0, integral_value.try_cast(target_type))
    else:
        cast_value = value.try_cast(target_type)
    error_message = concat(
        lit(f"{label} is not {target_type.simpleString()}: "), value.cast("string")
    )
    validated_value = when(
        value.isNotNull(), coalesce(cast_value, raise_error(error_message))
    )
    return validated_value.alias(target_field.name)
