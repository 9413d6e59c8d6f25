"""Copies of the tables for outside analysts, without names or real person ids."""

from __future__ import annotations

import hashlib
import hmac

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tiffin.sources.catalog import TableStore

NAMES = ("customer_name", "rider_name")
PERSON_IDS = ("customer_id", "rider_id")


def pseudonym(person: Column, kind: str, secret: str) -> Column:
    """A keyed hash of an id, null for null: equal for equal ids, and out of reach without ``secret``.

    The secret travels inside the function, not as a literal, so that no
    query plan or event log shows it. Each batch hashes an id once, however
    many rows a busy customer has.
    """

    def hashed(ids: pd.Series) -> pd.Series:
        key = secret.encode()
        codes, distinct = pd.factorize(ids)
        names = [hmac.new(key, f"{kind}:{i}".encode(), hashlib.sha256).hexdigest() for i in distinct]
        return pd.Series([names[code] if code >= 0 else None for code in codes], dtype=object)

    return F.pandas_udf(hashed, "string")(person.cast("string"))


def share_without_personal_data(tables: dict[str, DataFrame], store: TableStore, secret: str) -> dict[str, DataFrame]:
    """Store a copy of each table, every row included, and return the copies.

    Person ids become pseudonyms that agree between tables and runs with the
    same secret; a customer and a rider with one number get different ones.
    """
    if not secret:
        raise ValueError("pseudonyms need a secret")
    copies = {}
    for name, table in tables.items():
        hidden = {c: pseudonym(F.col(c), c, secret) for c in PERSON_IDS if c in table.columns}
        copies[name] = store.write(name, table.drop(*NAMES).withColumns(hidden))
    return copies
