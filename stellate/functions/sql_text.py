"""SQL text for the same rules as the column functions, used by the reference SQL kept beside the jobs.

The reference SQL states in plain (DuckDB-compatible) SQL what a job
returns; tests run it over the same tables and compare.
"""

from __future__ import annotations

from stellate.functions.text import MISSING_TOKENS

_TOKEN_LIST = ", ".join("'" + t.replace("'", "''") + "'" for t in MISSING_TOKENS)


def missing_as_null(column: str) -> str:
    """SQL for a text column with missing-value tokens turned into NULL."""
    return f"CASE WHEN {column} IN ({_TOKEN_LIST}) THEN NULL ELSE {column} END"


def key(namespace: str, *parts: str) -> str:
    """SQL for the surrogate key of ``parts`` (SQL text expressions) within ``namespace``."""
    enc = [f"CASE WHEN ({p}) IS NULL THEN '~' ELSE CAST(length({p}) AS VARCHAR) || ':' || ({p}) END" for p in parts]
    return f"md5(concat_ws('|', '{namespace}', " + ", ".join(enc) + "))"


def sale_time(column: str) -> str:
    """SQL for a sale time text parsed as ``yyyy-MM-dd HH:mm:ss`` (space or T), else NULL."""
    return (f"CASE WHEN regexp_full_match({column}, '\\d{{4}}-\\d{{2}}-\\d{{2}}[T ]\\d{{2}}:\\d{{2}}:\\d{{2}}') "
            f"THEN try_strptime(replace({column}, 'T', ' '), '%Y-%m-%d %H:%M:%S') END")


def timestamp_text(expr: str) -> str:
    return f"strftime({expr}, '%Y-%m-%d %H:%M:%S.%f')"


def cleaned_exports() -> str:
    """CTEs ``c``, ``p`` and ``t``: the three retail exports with missing-value tokens nulled."""
    m = missing_as_null
    return f"""c AS (
  SELECT _ord, {m('CustomerID')} AS CustomerID, {m('FirstName')} AS FirstName, {m('LastName')} AS LastName,
         {m('Email')} AS Email, {m('Phone')} AS Phone, {m('Address')} AS Address, {m('City')} AS City,
         {m('Country')} AS Country, Age, {m('Gender')} AS Gender
  FROM shop_customers
), p AS (
  SELECT _ord, {m('ProductID')} AS ProductID, {m('ProductName')} AS ProductName, {m('Category')} AS Category, Price
  FROM shop_products
), t AS (
  SELECT _ord, {m('TransactionID')} AS TransactionID, {m('CustomerID')} AS CustomerID,
         {m('ProductID')} AS ProductID, {m('Timestamp')} AS Timestamp, Quantity
  FROM shop_transactions
)"""
