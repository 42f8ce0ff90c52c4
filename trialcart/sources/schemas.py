"""Declared schemas of the eight retail sources.

Column names keep the sources' mixed case.  Ids are bigint, days, weeks,
times and quantities int, money double (discounts are stored as negative
amounts), codes and descriptions string.
"""

from __future__ import annotations

from pyspark.sql import types as T

_L, _I, _D, _S = T.LongType(), T.IntegerType(), T.DoubleType(), T.StringType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


TRANSACTION_DATA = _schema(
    ("ROW_ID", _L), ("household_key", _L), ("BASKET_ID", _L), ("DAY", _I), ("PRODUCT_ID", _L),
    ("QUANTITY", _I), ("SALES_VALUE", _D), ("STORE_ID", _L), ("RETAIL_DISC", _D),
    ("TRANS_TIME", _I), ("WEEK_NO", _I), ("COUPON_DISC", _D), ("COUPON_MATCH_DISC", _D),
)
PRODUCT = _schema(
    ("PRODUCT_ID", _L), ("MANUFACTURER", _L), ("DEPARTMENT", _S), ("BRAND", _S),
    ("COMMODITY_DESC", _S), ("SUB_COMMODITY_DESC", _S), ("CURR_SIZE_OF_PRODUCT", _S),
)
CAUSAL_DATA = _schema(
    ("ROW_ID", _L), ("PRODUCT_ID", _L), ("STORE_ID", _L), ("WEEK_NO", _I), ("display", _S), ("mailer", _S),
)
HH_DEMOGRAPHIC = _schema(
    ("household_key", _L), ("AGE_DESC", _S), ("MARITAL_STATUS_CODE", _S), ("INCOME_DESC", _S),
    ("HOMEOWNER_DESC", _S), ("HH_COMP_DESC", _S), ("HOUSEHOLD_SIZE_DESC", _S), ("KID_CATEGORY_DESC", _S),
)
CAMPAIGN_DESC = _schema(("CAMPAIGN", _L), ("DESCRIPTION", _S), ("START_DAY", _I), ("END_DAY", _I))
CAMPAIGN_TABLE = _schema(("household_key", _L), ("CAMPAIGN", _L), ("DESCRIPTION", _S))
COUPON = _schema(("COUPON_UPC", _L), ("PRODUCT_ID", _L), ("CAMPAIGN", _L))
COUPON_REDEMPT = _schema(("household_key", _L), ("DAY", _I), ("COUPON_UPC", _L), ("CAMPAIGN", _L))

SCHEMAS: dict[str, T.StructType] = {
    "transaction_data": TRANSACTION_DATA,
    "product": PRODUCT,
    "causal_data": CAUSAL_DATA,
    "hh_demographic": HH_DEMOGRAPHIC,
    "campaign_desc": CAMPAIGN_DESC,
    "campaign_table": CAMPAIGN_TABLE,
    "coupon": COUPON,
    "coupon_redempt": COUPON_REDEMPT,
}

MONEY_COLUMNS = ("SALES_VALUE", "RETAIL_DISC", "COUPON_DISC", "COUPON_MATCH_DISC")
LINE_KEY = ("household_key", "BASKET_ID", "STORE_ID", "DAY", "TRANS_TIME", "PRODUCT_ID")
PRODUCT_ATTRIBUTES = (
    "MANUFACTURER", "DEPARTMENT", "BRAND", "COMMODITY_DESC", "SUB_COMMODITY_DESC", "CURR_SIZE_OF_PRODUCT",
)
TRANSACTION_COLUMNS = tuple(f.name for f in TRANSACTION_DATA.fields)
