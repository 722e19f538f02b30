"""Declared schemas of the twelve business tables.

Files are always read with these schemas, never inferred. The first column is
the row key of every table except ``quotes``, keyed by stock and day.
"""

from __future__ import annotations

from pyspark.sql import types as T

_L = T.LongType()
_I = T.IntegerType()
_S = T.StringType()
_D = T.DateType()
_TS = T.TimestampNTZType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


SCHEMAS: dict[str, T.StructType] = {
    "account_holders": _schema(
        ("holder_id", _L), ("surname", _S), ("first_name", _S), ("login", _S),
        ("birthday", _D), ("sex", _S), ("firm_id", _L)),
    "firms": _schema(("firm_id", _L), ("name", _S), ("address", _S)),
    "id_documents": _schema(
        ("doc_id", _L), ("client_id", _L), ("doc_date", _D), ("doc_type", _S),
        ("number", _S), ("serial", _S)),
    "ledger_entries": _schema(
        ("tran_id", _L), ("client_id", _L), ("tran_time", _TS), ("tran_type", _S),
        ("amount", T.DecimalType(18, 1)), ("currency", _S)),
    "quotes": _schema(("stock_id", _L), ("quote_date", _D), ("price", T.DecimalType(18, 4))),
    "trades": _schema(
        ("trade_id", _L), ("stock_id", _L), ("trade_date", _D), ("side", _S),
        ("quantity", _L), ("price", T.DecimalType(18, 4))),
    "purchase_orders": _schema(
        ("order_id", _L), ("customer_id", _L), ("ord_time", _TS),
        ("amount", T.DecimalType(19, 4))),
    "books": _schema(
        ("book_id", _L), ("title", _S), ("cost", T.DecimalType(18, 2)), ("author_id", _L),
        ("author_name", _S), ("author_died", _D), ("genre", _S), ("section_id", _L)),
    "sections": _schema(
        ("section_id", _L), ("rack_name", _S), ("section_no", _I), ("max_count", _I)),
    "loans": _schema(
        ("loan_id", _L), ("book_id", _L), ("subscriber_id", _L), ("issued_on", _D),
        ("returned_on", _D)),
    "activities": _schema(
        ("m_id", _L), ("mer_name", _S), ("mer_code", _S), ("mer_parent", _L),
        ("mer_node", _L), ("cp", _L), ("year_start", _I), ("year_stop", _I),
        ("fin", T.DecimalType(18, 4)), ("type_fin", _I)),
    "activity_members": _schema(("mtu_id", _L), ("mer_id", _L), ("usr_id", _L)),
}

TABLE_NAMES: tuple[str, ...] = tuple(SCHEMAS)


def key_columns(table: str) -> list[str]:
    """Columns that identify a row of ``table``."""
    if table == "quotes":
        return ["stock_id", "quote_date"]
    return [SCHEMAS[table].fields[0].name]
