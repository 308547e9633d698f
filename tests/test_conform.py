"""Stray spellings find their category; what fits none is set aside."""

from __future__ import annotations

from riskframe.operators import conform


def test_spellings(spark):
    # made up: each value with the category that it means
    cases = [
        ("Gender", "M", "Male"), ("Gender", "\u00a0fEMALE\u2003", "Female"), ("Gender", "Unknown", None), ("Gender", "Male / other", None),
        ("Region", "Centr.", "Central"), ("Region", " West", "West"), ("Region", "Centr..", None), ("Region", "N", "North"),
        ("Occupation", "Student / part-time", "Student"), ("Occupation", "retired-", "Retired"), ("Occupation", "S", None),
        ("Occupation", "Students", None), ("Occupation", "Self-", "Self-Employed"), ("Occupation", "", None), ("Occupation", ".", None),
        ("Occupation", "Bus\n", "Business"), ("Occupation", None, None),
    ]
    rows = [(str(i), *[v if c == column else None for c in conform.CATEGORIES]) for i, (column, v, _) in enumerate(cases)]
    customers = spark.createDataFrame(rows, "Customer_ID string, Gender string, Region string, Occupation string")
    once = conform.conform_customers(customers)
    found = {r["Customer_ID"]: r for r in once.collect()}
    assert [found[str(i)][column] for i, (column, _, _) in enumerate(cases)] == [meant for _, _, meant in cases]
    assert once.exceptAll(conform.conform_customers(once)).count() == 0
    aside = {(r["Customer_ID"], r["Column_Name"], r["Value"]) for r in conform.unmatched_values(customers).collect()}
    assert aside == {(str(i), column, v) for i, (column, v, meant) in enumerate(cases) if v is not None and meant is None}
