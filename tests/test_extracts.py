"""CSV extract readers feed the warehouse load the same rows as the stored extracts."""

from __future__ import annotations

from decimal import Decimal

from tableworks.plans import sales
from tableworks.sources.extracts import load_extract_csv, read_extract_csv


def _write(folder, name, text):
    path = f"{folder}/{name}"
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(text)
    return path


def test_csv_to_report(spark, scratch):
    p = _write(scratch, "products.csv", "product_id,name,category,price\n1,Kettle,Home,25.50\n"
               "2,Cable,Tech,4.00\n2,Duplicate,Home,9.99\n3,O'Brien \"Atlas\",Books,30.00\n")
    c = _write(scratch, "customers.csv", "customer_id,name,region\n1,Ada,North\n2,Lin,South\n")
    s = _write(scratch, "sales.csv", "sale_id,sale_date,product_id,customer_id,quantity,amount\n"
               "1,2024-01-05,1,1,2,51.00\n2,2024-01-06,2,2,5,20.00\n3,06.01.2024,1,2,1,25.50\n"
               "4,2024-01-07,2,1,10,40.00\n\n5,2024-01-08,99,1,1,7.00\n6,2024-01-09,1,1,1x,3.00\n")
    products = read_extract_csv(spark, p, "products")
    assert [r.name for r in products.orderBy("line_no").collect()][3] == "O'Brien \"Atlas\""
    sale_rows = read_extract_csv(spark, s, "sales")
    counts = {r.file: r.rows for r in sales.extract_counts(
        products, read_extract_csv(spark, c, "customers"), sale_rows).collect()}
    assert counts == {"products": 4, "customers": 2, "sales": 6}
    report = sales.category_report(sales.sales_facts(sale_rows), sales.product_dimension(products))
    assert [(r.category, r.total_sales, r.cnt) for r in report.collect()] == [
        ("Tech", Decimal("60.000000"), 2), ("Home", Decimal("51.000000"), 1)]


def test_malformed_lines_are_refused_with_their_first_fault(spark, scratch):
    """Made-up lines; the comma in a name moves its category to where the price should stand."""
    lines = ["1,Kettle,Home,25.5", "2,Pan, large,Home,9.0", "12x,Cup,Home,x", "-3,Rug,,-7", "4,Lamp,Home", "5,Pen,Office, 1.5",
             ",Cap,Home,1", "6,Bag,Home,1e3", "7,Bed,Home,120.00,more", "99999999999999999999,Big,Home,1", "8,Ink,Home,1.", "",
             "9,\"Jar\",Home,\u0663"]
    path = _write(scratch, "products.csv", "id,name,category,price\n" + "\n".join(lines) + "\n")
    accepted, refused = load_extract_csv(spark, path, "products", f"{scratch}/products")
    assert sorted(map(tuple, accepted.collect())) == [(-3, "Rug", "", -7.0, 4), (1, "Kettle", "Home", 25.5, 1), (7, "Bed", "Home", 120.0, 9)]
    faults = {2: "price", 3: "product_id", 5: "price", 6: "price", 7: "product_id", 8: "price", 10: "product_id", 11: "price", 13: "price"}
    assert {r.line_no: (r.column_name, r.line) for r in refused.collect()} == {
        line_no: (column, lines[line_no - 1]) for line_no, column in faults.items()}
    sales_path = _write(scratch, "sales.csv", "header\n1,2024-01-05,1,1,2.0,51\n2,,1,1,2,51\n3,2024-01-05,1,,2,\n")
    accepted, refused = load_extract_csv(spark, sales_path, "sales", f"{scratch}/sales")
    assert [r.sale_id for r in accepted.collect()] == [2]
    assert sorted((r.line_no, r.column_name) for r in refused.collect()) == [(1, "quantity"), (3, "customer_id")]
