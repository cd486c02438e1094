import pytest
from hypothesis import given, strategies as st
from pyspark.sql import functions as F

from tributary.functions.naming import (
    ColumnNameCollision,
    normalize_column_names,
    normalize_partition_names,
    snake_case,
    snake_case_column,
)

VECTORS = [
    ("FirstName", "first_name"),
    ("accountId", "account_id"),
    ("CustomerID", "customer_id"),
    ("HTTPResponseCode", "http_response_code"),
    ("userIDs", "user_i_ds"),
    ("Address2Line", "address2_line"),
    ("Line1", "line1"),
    ("ORDER_ID", "order_id"),
    ("already_snake", "already_snake"),
    ("First_Name", "first__name"),
    ("AnnualRevenue__c", "annual_revenue__c"),
    ("Order Date", "order _date"),
    ("Order ID", "order id"),
    ("Account.Name", "account._name"),
    ("GrößeÄnderung", "größeänderung"),
    ("OrderID", "order_id"),
    ("GLAccount", "gl_account"),
    ("PONumber", "po_number"),
    ("Is_Strategic__c", "is__strategic__c"),
    ("header__change_seq", "header__change_seq"),
]


@pytest.mark.parametrize("name,expected", VECTORS)
def test_vectors(name, expected):
    assert snake_case(name) == expected


@given(st.text(alphabet="abcXYZ_019 .É", max_size=12))
def test_idempotent(name):
    assert snake_case(snake_case(name)) == snake_case(name)


def test_rename_keeps_values_and_nested_names(spark):
    df = spark.createDataFrame([(1, "x", (2,))], "FirstName bigint, LastName string, Nested struct<InnerName:int>")
    out = normalize_column_names(df)
    assert out.columns == ["first_name", "last_name", "nested"]
    assert out.schema["nested"].dataType.fieldNames() == ["InnerName"]
    assert out.collect()[0][0] == 1


def test_collision_names_both(spark):
    df = spark.createDataFrame([(1, 2)], "FirstName int, first_name int")
    with pytest.raises(ColumnNameCollision, match="FirstName.*first_name"):
        normalize_column_names(df)


def test_partition_names():
    assert normalize_partition_names("Region, FiscalYear,") == ["region", "fiscal_year"]
    assert normalize_partition_names(" , ") == []
    assert normalize_partition_names(None) == []
    assert normalize_partition_names(["OrderStatus"]) == ["order_status"]


def test_spark_expression_matches_python_rule(spark):
    names = [v for v, _ in VECTORS]
    df = spark.createDataFrame([(n,) for n in names], "n string")
    got = dict(df.select("n", snake_case_column(F.col("n")).alias("s")).collect())
    assert got == {n: snake_case(n) for n in names}
