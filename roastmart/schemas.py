"""Fixed schemas of the three feeds and the column lists of the star schema.

Feeds are read with these types rather than inferred ones: inference would
turn ``07:01:02`` into a timestamp and ``00501`` into a number.
"""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(18, 2)

# Receipt lines: one row per receipt line, 55 columns in feed order.
RECEIPT_FIELDS: list[tuple[str, T.DataType]] = [
    ("transactionno", T.StringType()),
    ("transactiondate", T.DateType()),
    ("transactiontime", T.StringType()),
    ("salesoutletno", T.StringType()),
    ("staffno", T.StringType()),
    ("customerno", T.StringType()),
    ("productno", T.StringType()),
    ("quantity", T.IntegerType()),
    ("unitprice", MONEY),
    ("saleamount", MONEY),
    ("stafffirstname", T.StringType()),
    ("stafflastname", T.StringType()),
    ("staffposition", T.StringType()),
    ("staffstartdate", T.StringType()),
    ("customerfirstname", T.StringType()),
    ("customersurname", T.StringType()),
    ("customeremail", T.StringType()),
    ("customersince", T.StringType()),
    ("loyaltycardnumber", T.StringType()),
    ("dateofbirth", T.StringType()),
    ("gender", T.StringType()),
    ("birthyear", T.StringType()),
    ("productgroup", T.StringType()),
    ("productcategory", T.StringType()),
    ("producttype", T.StringType()),
    ("productname", T.StringType()),
    ("productdescription", T.StringType()),
    ("volume", T.StringType()),
    ("unitofmeasure", T.StringType()),
    ("currentwholesaleprice", MONEY),
    ("currentretailprice", MONEY),
    ("istaxexempt", T.StringType()),
    ("ispromoitem", T.StringType()),
    ("isnewproduct", T.StringType()),
    ("salesoutlettype", T.StringType()),
    ("storesquarefeet", T.IntegerType()),
    ("storeaddress", T.StringType()),
    ("storecity", T.StringType()),
    ("storestateprovince", T.StringType()),
    ("storetelephone", T.StringType()),
    ("storepostalcode", T.StringType()),
    ("storelongitude", T.DoubleType()),
    ("storelatitude", T.DoubleType()),
    ("neighorhood", T.StringType()),
    ("storemanagername", T.StringType()),
    ("dayofweekno", T.IntegerType()),
    ("dayofweekname", T.StringType()),
    ("dayofmonthno", T.IntegerType()),
    ("weekno", T.IntegerType()),
    ("weekname", T.StringType()),
    ("monthno", T.IntegerType()),
    ("monthname", T.StringType()),
    ("quarterno", T.IntegerType()),
    ("quartername", T.StringType()),
    ("year", T.IntegerType()),
]

# Bakery stock count per outlet, product and day (feed spellings kept).
INVENTORY_FIELDS: list[tuple[str, T.DataType]] = [
    ("salesoutletno", T.StringType()),
    ("productno", T.StringType()),
    ("transactiondate", T.DateType()),
    ("stoctquantity", T.IntegerType()),
    ("soldquantity", T.IntegerType()),
    ("waste", T.IntegerType()),
    ("wastepercentage", T.StringType()),
]

# Monthly unit goals per outlet (feed spellings kept).
TARGET_FIELDS: list[tuple[str, T.DataType]] = [
    ("salesoutletno", T.StringType()),
    ("monthyear", T.StringType()),
    ("beans", T.IntegerType()),
    ("beverage", T.IntegerType()),
    ("food", T.IntegerType()),
    ("merchendise", T.IntegerType()),
    ("totalgoal", T.IntegerType()),
]


def struct_of(fields: list[tuple[str, T.DataType]]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


RECEIPT_SCHEMA = struct_of(RECEIPT_FIELDS)
INVENTORY_SCHEMA = struct_of(INVENTORY_FIELDS)
TARGET_SCHEMA = struct_of(TARGET_FIELDS)

RECEIPT_COLUMNS = [name for name, _ in RECEIPT_FIELDS]
INVENTORY_COLUMNS = [name for name, _ in INVENTORY_FIELDS]
TARGET_COLUMNS = [name for name, _ in TARGET_FIELDS]

# Clean receipts carry the transaction date under the name ``date``.
CLEAN_RECEIPT_COLUMNS = ["date" if c == "transactiondate" else c for c in RECEIPT_COLUMNS]

# Attribute columns of each dimension, natural key first, as read from clean receipts.
STAFF_COLUMNS = ["staffno", "stafffirstname", "stafflastname", "staffposition", "staffstartdate"]
CUSTOMER_COLUMNS = [
    "customerno", "customerfirstname", "customersurname", "customeremail", "customersince",
    "loyaltycardnumber", "dateofbirth", "gender", "birthyear",
]
PRODUCT_COLUMNS = [
    "productno", "productgroup", "productcategory", "producttype", "productname",
    "productdescription", "volume", "unitofmeasure", "currentwholesaleprice",
    "currentretailprice", "istaxexempt", "ispromoitem", "isnewproduct",
]
OUTLET_COLUMNS = [
    "salesoutletno", "salesoutlettype", "storesquarefeet", "storeaddress", "storecity",
    "storestateprovince", "storetelephone", "storepostalcode", "storelongitude",
    "storelatitude", "neighorhood", "storemanagername",
]
CALENDAR_COLUMNS = [
    "dayofweekno", "dayofweekname", "dayofmonthno", "weekno", "weekname", "monthno",
    "monthname", "quarterno", "quartername", "year",
]

# Columns of a receipt line that the sales fact deduplicates over.
LINE_COLUMNS = [
    "transactionno", "transactiontime", "date", "salesoutletno", "staffno", "customerno",
    "productno", "quantity", "unitprice", "saleamount",
]

FACT_SALES_COLUMNS = [
    "transactionno", "transactiontime", "date_id", "salesoutlet_id", "staff_id", "customer_id",
    "product_id", "quantity", "unitprice", "saleamount", "transaction_id",
]
FACT_TARGET_COLUMNS = [
    "salesoutlet_id", "monthyear", "month_id", "year", "beans", "beverage", "food",
    "merchendise", "totalgoal", "salestargetno", "sales_target_id",
]
FACT_INVENTORY_COLUMNS = [
    "salesoutlet_id", "product_id", "stoctquantity", "soldquantity", "waste",
    "wastepercentage", "date_id", "inventoryno", "inventory_id",
]
