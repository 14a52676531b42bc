"""A 33-row event log built to hit the edge cases of every rule.

The rows are made up for the tests.  User 1 walks the whole funnel and buys
one product at two prices; user 2 has an exact duplicate purchase and a
return; user 3 only views; user 4 carts but never buys; user 5 only returns;
user 6 buys on a leap day and returns the same day; user 7 returns before
buying; user 8 has NULL brand, category and session; user 9 returns at
another price.  The last three rows fail cleaning.
"""

from __future__ import annotations

import csv
import datetime as dt
import io
from decimal import Decimal

from clickstar.sources.tables import RAW_EVENT_SCHEMA

EDGE_LOG_CSV = r"""event_time,event_type,product_id,category_id,category_code,brand,price,user_id,user_session
2023-12-31 09:00:00,view,10,901,tech.phone,acme,600.00,1,s1
2023-12-31 09:05:00,cart,10,901,tech.phone,acme,600.00,1,s1
2023-12-31 23:59:59,purchase,10,901,tech.phone,acme,600.00,1,s1
2024-01-01 00:00:00,purchase,10,901,tech.phone,acme,550.00,1,s1
2024-01-06 10:00:00,purchase,20,902,home.lamp,bolt,20.00,2,s2
2024-01-06 10:00:00,purchase,20,902,home.lamp,bolt,20.00,2,s2
2024-01-07 10:00:00,return,20,902,home.lamp,bolt,20.00,2,s3
2024-01-20 10:00:00,purchase,20,902,home.lamp,bolt,20.00,2,s4
2024-01-10 10:00:00,view,20,902,home.lamp,bolt,20.00,3,s5
2024-04-01 10:00:00,view,20,902,home.lamp,bolt,20.00,3,s6
2024-01-10 11:00:00,view,10,901,tech.phone,acme,600.00,4,s7
2024-01-10 11:05:00,cart,10,901,tech.phone,acme,600.00,4,s7
2024-03-02 10:00:00,return,20,902,home.lamp,bolt,20.00,5,s8
2024-02-29 10:00:00,purchase,20,902,home.lamp,bolt,20.00,6,s9
2024-02-29 18:00:00,return,20,902,home.lamp,bolt,20.00,6,s9
2024-02-10 10:01:00,purchase,30,903,home.kitchen.pan,"cole, inc",35.50,6,s10
2024-02-10 10:02:00,purchase,30,903,home.kitchen.pan,"cole, inc",35.50,6,s10
2024-02-10 10:03:00,purchase,30,903,home.kitchen.pan,"cole, inc",35.50,6,s10
2024-02-10 10:04:00,purchase,30,903,home.kitchen.pan,"cole, inc",35.50,6,s10
2024-02-10 10:05:00,purchase,30,903,home.kitchen.pan,"cole, inc",35.50,6,s10
2024-01-07 12:00:00,return,20,902,home.lamp,bolt,20.00,7,s11
2024-01-20 12:00:00,purchase,20,902,home.lamp,bolt,20.00,7,s12
2024-02-10 12:00:00,return,20,902,home.lamp,bolt,20.00,7,s13
2024-02-10 13:00:00,purchase,20,902,home.lamp,bolt,20.00,7,s13
2024-01-20 14:00:00,view,40,902,home.lamp,\N,9.99,8,s14
2024-01-20 14:01:00,purchase,40,902,home.lamp,\N,9.99,8,s14
2024-01-20 14:02:00,purchase,50,904,\N,dune,5.00,8,s14
2024-01-20 14:03:00,purchase,20,902,home.lamp,bolt,20.00,8,\N
2024-01-06 15:00:00,purchase,10,901,tech.phone,acme,600.00,9,s15
2024-01-20 15:00:00,return,10,901,tech.phone,acme,550.00,9,s16
2024-01-25 10:00:00,remove_from_cart,10,901,tech.phone,acme,600.00,4,s17
2024-01-25 10:01:00,purchase,10,901,tech.phone,acme,600.00,\N,s18
2024-01-25 10:02:00,purchase,\N,901,tech.phone,acme,600.00,1,s19
"""

_PARSERS = {
    "event_time": lambda v: dt.datetime.strptime(v, "%Y-%m-%d %H:%M:%S"),
    "product_id": int,
    "category_id": int,
    "price": Decimal,
    "user_id": int,
}


def edge_rows() -> list[tuple]:
    reader = csv.reader(io.StringIO(EDGE_LOG_CSV))
    next(reader)
    rows = []
    for rec in reader:
        row = []
        for f, v in zip(RAW_EVENT_SCHEMA.fields, rec):
            row.append(None if v == "\\N" else _PARSERS.get(f.name, str)(v))
        rows.append(tuple(row))
    return rows


def edge_log(spark):
    return spark.createDataFrame(edge_rows(), RAW_EVENT_SCHEMA)
