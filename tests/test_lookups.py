"""Test reading lookup tables from CSV."""

import pytest

from flagfall.plans.warehouse import Warehouse
from flagfall.sources.lookups import read_vendor_lookup, read_zone_lookup
from tests.tables import VENDORS, lookups


@pytest.fixture
def csv_file(tmp_path):
    def write_csv(text):
        (tmp_path / "lookup.csv").write_bytes(text.encode())
        return str(tmp_path / "lookup.csv")

    return write_csv


def test_zone_lookup_preserves_string_values(spark, csv_file):
    path = csv_file(
        '"LocationID","Borough","Zone","service_zone"\r\n'
        '1,"Hills"," Old ""Mill"", Île\\ ","Outer"\r\n'
        '2,"N/A","","NULL"\r\n'
        '3,"#3","two\nlines","N/A"\r\n'
    )
    assert read_zone_lookup(spark, path).collect() == [
        (1, "Hills", ' Old "Mill", Île\\ ', "Outer"),
        (2, "N/A", "", "NULL"),
        (3, "#3", "two\nlines", "N/A"),
    ]


def test_vendor_lookup_does_not_require_trailing_newline(spark, csv_file):
    path = csv_file('vendor_id,vendor_name\n1," Alpha, Inc"\n2, Zähler & Co ')
    assert read_vendor_lookup(spark, path).collect() == [
        (1, " Alpha, Inc"),
        (2, " Zähler & Co "),
    ]


# These CSV inputs are intentionally invalid.
@pytest.mark.parametrize(
    ("text", "error"),
    [
        ("id,name\n1,Alpha", "header does not conform"),
        ("vendor_id,vendor_name\none,Alpha", "MALFORMED_RECORD"),
        ("vendor_id,vendor_name\n1,Alpha,Inc", "MALFORMED_RECORD"),
        ("vendor_id,vendor_name\n1", "MALFORMED_RECORD"),
        ('vendor_id,vendor_name\n1,"Al"pha"\n', "Unescaped quote"),
        ("vendor_id,vendor_name\n1,Alpha\n1,Beta", "repeated vendor_id"),
        ("vendor_id,vendor_name\n,Alpha", "repeated vendor_id"),
    ],
)
def test_invalid_lookup_raises_and_leaves_dimension_unchanged(
    spark, csv_file, text, error
):
    warehouse = Warehouse.scratch(spark)
    warehouse.publish_table("dim_vendors", lookups(spark).vendors)
    with pytest.raises(Exception, match=error):
        warehouse.publish_lookups(vendors=read_vendor_lookup(spark, csv_file(text)))
    assert sorted(warehouse.read("dim_vendors").collect()) == VENDORS
