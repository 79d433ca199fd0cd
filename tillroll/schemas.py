"""Column lists and types of the staged POS tables and of the reports."""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(18, 2)
TOTAL = T.DecimalType(38, 2)

# Scope of every POS key: a number means something only within its branch and
# month (an item number, a page number or a center number is branch-local).
SCOPE = ("Branch", "period")
UPLOAD = "upload_date"

# The seven POS tables as staged from the branch exports.
POS_TABLES = ("bill_lines", "bills", "menu_items", "menu_pages", "page_types",
              "rev_centers", "pay_methods")

# POS file name stem of each staged table.
POS_FILE_STEMS = {
    "bill_lines": "SDET",
    "bills": "SLS",
    "menu_items": "MENU",
    "menu_pages": "PAGES",
    "page_types": "PAGETYPE",
    "rev_centers": "REVCENT",
    "pay_methods": "TIPOPAG",
}
STEM_TABLES = {v: k for k, v in POS_FILE_STEMS.items()}

# Business key of each dimension table.
DIMENSION_KEYS = {
    "menu_items": "REF_NO",
    "menu_pages": "PAGE_NUM",
    "page_types": "PAGE_TYPE",
    "rev_centers": "REV_CENTER",
    "pay_methods": "TPAGO_NO",
}


def _struct(fields):
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


_HEAD = [("Branch", T.StringType()), ("period", T.DateType()), ("upload_date", T.DateType())]

# POS fields of each table, in the staged column order.
POS_FIELDS = {
    "bill_lines": [("BILL_NO", T.LongType()), ("REF_NO", T.LongType()), ("QUANTY", MONEY),
                   ("PRICE_PAID", MONEY), ("ORD_DATE", T.DateType()), ("ORD_TIME", T.StringType()),
                   ("RAW_PRICE", MONEY), ("VAT_ADJ", MONEY)],
    "bills": [("BILL_NO", T.LongType()), ("DATE", T.DateType()), ("PAY_TYPE", T.LongType()),
              ("REV_CENTER", T.LongType()), ("RECEIVED", MONEY), ("TAXES", MONEY),
              ("CASHIER", T.StringType())],
    "menu_items": [("REF_NO", T.LongType()), ("DESCRIPT", T.StringType()),
                   ("PAGE_NUM", T.LongType()), ("PRICE", MONEY)],
    "menu_pages": [("PAGE_NUM", T.LongType()), ("PAGE_NAME", T.StringType()),
                   ("PAGE_TYPE", T.LongType())],
    "page_types": [("PAGE_TYPE", T.LongType()), ("PAGE_DESC", T.StringType())],
    "rev_centers": [("REV_CENTER", T.LongType()), ("RC_NAME", T.StringType())],
    "pay_methods": [("TPAGO_NO", T.LongType()), ("TPAGO_NAME", T.StringType())],
}

STAGED_SCHEMAS = {name: _struct(_HEAD + fields) for name, fields in POS_FIELDS.items()}

# Fields a dBase export must provide for each table (ORD_TIME, PRICE and
# CASHIER are optional in the exports and stay null when absent).
DBF_REQUIRED = {
    "bill_lines": [("BILL_NO", T.LongType()), ("REF_NO", T.LongType()), ("QUANTY", MONEY),
                   ("PRICE_PAID", MONEY), ("ORD_DATE", T.DateType()), ("RAW_PRICE", MONEY),
                   ("VAT_ADJ", MONEY)],
    "bills": [("BILL_NO", T.LongType()), ("DATE", T.DateType()), ("PAY_TYPE", T.LongType()),
              ("REV_CENTER", T.LongType()), ("RECEIVED", MONEY), ("TAXES", MONEY)],
    "menu_items": [("REF_NO", T.LongType()), ("DESCRIPT", T.StringType()), ("PAGE_NUM", T.LongType())],
    "menu_pages": POS_FIELDS["menu_pages"],
    "page_types": POS_FIELDS["page_types"],
    "rev_centers": POS_FIELDS["rev_centers"],
    "pay_methods": POS_FIELDS["pay_methods"],
}

# Report layouts (columns in order).
ITEM_SALES_GROUP = _struct([("Branch", T.StringType()), ("period", T.DateType()),
                            ("Group_Number", T.LongType()), ("Group", T.StringType()),
                            ("Sales", TOTAL), ("Taxes", TOTAL), ("Total", TOTAL)])
GROUP_SALES = _struct([("Branch", T.StringType()), ("period", T.DateType()),
                       ("ORD_DATE", T.DateType()), ("REF_NO", T.LongType()),
                       ("DESCRIPT", T.StringType()), ("PAGE_NUM", T.LongType()),
                       ("PAGE_NAME", T.StringType()), ("SALES_VAT", TOTAL)])
RC_SALES = _struct([("Branch", T.StringType()), ("period", T.DateType()), ("DATE", T.DateType()),
                    ("BILL_NO", T.LongType()), ("REV_CENTER", T.LongType()),
                    ("RC_NAME", T.StringType()), ("RECEIVED", TOTAL), ("TAXES", TOTAL)])
ITEM_SALES_RC = _struct([("Branch", T.StringType()), ("period", T.DateType()),
                         ("REV_CENTER", T.LongType()), ("RC_NAME", T.StringType()),
                         ("Trans", T.LongType()), ("Cust", T.LongType()), ("Sales", TOTAL),
                         ("Taxes", TOTAL), ("Total", TOTAL), ("Trans_Average", T.DoubleType()),
                         ("Customer_Average", T.DoubleType())])
SUMIF_RC = _struct([("Branch", T.StringType()), ("period", T.DateType()),
                    ("Simple_revcent", T.StringType()), ("Total", TOTAL)])
SUMIF_GRP = _struct([("Branch", T.StringType()), ("period", T.DateType()),
                     ("Simple_group", T.StringType()), ("SALES_VAT", TOTAL)])

REPORT_SCHEMAS = {
    "GROUP_SALES": GROUP_SALES,
    "RC_SALES": RC_SALES,
    "ITEM_SALES_GROUP": ITEM_SALES_GROUP,
    "ITEM_SALES_RC": ITEM_SALES_RC,
    "SUMIF_RC": SUMIF_RC,
    "SUMIF_GRP": SUMIF_GRP,
}

# Group keys of the summary reports, in the order rows are written.
REPORT_KEYS = {
    "GROUP_SALES": None,
    "RC_SALES": None,
    "ITEM_SALES_GROUP": ("period", "Group_Number", "Group"),
    "ITEM_SALES_RC": ("period", "REV_CENTER", "RC_NAME"),
    "SUMIF_RC": ("period", "Simple_revcent"),
    "SUMIF_GRP": ("period", "Simple_group"),
}
