"""Build small marketplace folders from rows written in a test."""

from __future__ import annotations

import datetime as dt
import tempfile
from decimal import Decimal

from marketlens.schema import SPECS, raw_struct
from marketlens.sources.tables import TABLE_NAMES, table_path


def ts(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text)


def money(x) -> Decimal | None:
    return None if x is None else Decimal(str(x)).quantize(Decimal("0.01"))


def write_tables(spark, **rows) -> str:
    """A fresh folder holding every table; tables not given are empty.

    Each table's rows are tuples in the raw column order, or dicts by column
    name (missing columns null).
    """
    folder = tempfile.mkdtemp(prefix="marketlens-tables-")
    for name in TABLE_NAMES:
        schema = raw_struct(SPECS[name])
        data = []
        for r in rows.get(name, []):
            if isinstance(r, dict):
                data.append(tuple(r.get(f.name) for f in schema.fields))
            else:
                data.append(tuple(r))
        spark.createDataFrame(data, schema).coalesce(1).write.parquet(table_path(folder, name))
    return folder


def order(order_id, customer_id="c1", status="delivered", purchased="2032-01-01 10:00:00", **dates):
    r = {
        "order_id": order_id,
        "customer_id": customer_id,
        "order_status": status,
        "order_purchase_timestamp": ts(purchased) if purchased else None,
    }
    for k, v in dates.items():
        r[k] = ts(v) if isinstance(v, str) else v
    return r


def item(order_id, n=1, price=10, freight=1, seller="s1", product="p1", limit=None):
    return {
        "order_id": order_id,
        "order_item_id": n,
        "product_id": product,
        "seller_id": seller,
        "shipping_limit_date": ts(limit) if limit else None,
        "price": money(price),
        "freight_value": money(freight),
    }


def customer(customer_id, person, state="SP"):
    return {"customer_id": customer_id, "customer_unique_id": person, "customer_state": state}


def review(review_id, order_id, score, created=None, answered=None):
    return {
        "review_id": review_id,
        "order_id": order_id,
        "review_score": score,
        "review_creation_date": ts(created) if created else None,
        "review_answer_timestamp": ts(answered) if answered else None,
    }


def payment(order_id, seq, kind, value, installments=1):
    return {
        "order_id": order_id,
        "payment_sequential": seq,
        "payment_type": kind,
        "payment_installments": installments,
        "payment_value": money(value),
    }

