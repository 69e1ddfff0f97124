"""Upload files are read by column name, validated, and bad rows quarantined.

The CSV files below are made up for the test: columns out of order, an extra
column, text in a number column, a bad date and missing keys.
"""

import os
import tempfile

import pytest

from tillcast.sources.tables import SALES_COLUMNS, read_sales_csv, split_quarantine

GOOD = """revenue,product_id,date,price,stock_level,quantity_sold,reservations,note
100.5,P001,2024-01-30,10,100,10,2,first
abc,P002,2024-01-31,12,80,5,0,text revenue
60,,2024-02-01,10,60,20,4,no product
40,P003,not-a-date,5,30,8,1,bad date
"""

MISSING = """date,product_id,price,stock_level,quantity_sold,revenue
2024-01-30,P001,10,100,10,100
"""


def _write(text: str) -> str:
    folder = tempfile.mkdtemp(prefix="upload-")
    path = os.path.join(folder, "upload.csv")
    with open(path, "w") as f:
        f.write(text)
    return path


def test_columns_bind_by_name_and_bad_rows_are_quarantined(spark):
    df = read_sales_csv(spark, _write(GOOD))
    assert df.columns == SALES_COLUMNS
    rows = {r["product_id"]: r for r in df.collect()}
    assert rows["P001"]["revenue"] == 100.5 and rows["P001"]["stock_level"] == 100
    assert rows["P002"]["revenue"] is None
    assert rows["P003"]["date"] is None
    good, bad = split_quarantine(df)
    assert sorted(r["product_id"] for r in good.collect()) == ["P001", "P002"]
    reasons = sorted(r["reason"] for r in bad.collect())
    assert reasons == ["missing date", "missing product_id"]
    assert good.count() + bad.count() == df.count()


def test_file_missing_a_required_column_is_rejected(spark):
    with pytest.raises(ValueError, match="reservations"):
        read_sales_csv(spark, _write(MISSING))
