"""Bring stray spellings of categories to the standard ones and set aside what matches none."""

from __future__ import annotations

import string
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CATEGORIES = {
    "Gender": ["Male", "Female", "Other"],
    "Region": ["North", "South", "East", "West", "Central"],
    "Occupation": ["Salaried", "Self-Employed", "Business", "Student", "Retired"],
}
# Columns whose values may go on after the category, as in "Student / part-time".
DESCRIBED = {"Occupation"}

# The characters that Unicode calls white space.
WHITE_SPACE = "".join(map(chr, [*range(0x9, 0xE), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]))


def conform(value: Column | str, categories: Sequence[str], described: bool = False) -> Column:
    """The category that ``value`` means, else null.

    Outer white space and the case of ASCII letters don't matter.  The value may be the category, with
    ``described`` also begin with it before a space or a punctuation mark, or shorten it ("Centr.") if no
    other category begins the same way.
    """
    plain = F.translate(F.btrim(value, F.lit(WHITE_SPACE)), string.ascii_uppercase, string.ascii_lowercase)
    names = {c: c.lower() for c in categories}
    same = [F.when(plain == low, F.lit(c)) for c, low in names.items()]
    longer = [
        F.when(plain.startswith(low) & F.substring(plain, len(low) + 1, 1).isin(" ", *string.punctuation), F.lit(c))
        for c, low in names.items() if described
    ]
    short = F.regexp_replace(plain, r"\.\z", "")
    fits = {c: F.startswith(F.lit(low), short) for c, low in names.items()}
    only = sum(f.cast("int") for f in fits.values()) == 1
    return F.coalesce(*same, *longer, *[F.when(only & f, F.lit(c)) for c, f in fits.items()])


def conform_customers(customers: DataFrame) -> DataFrame:
    """Every row with its gender, region and occupation conformed; what matches nothing becomes null."""
    return customers.withColumns({c: conform(F.col(c), names, c in DESCRIBED) for c, names in CATEGORIES.items()})


def unmatched_values(customers: DataFrame) -> DataFrame:
    """The values that ``conform_customers`` makes null: Customer_ID, Column_Name, Value.  Nulls aren't among them."""
    entries = F.array(*[
        F.struct(F.lit(c).alias("Column_Name"), F.when(conform(F.col(c), names, c in DESCRIBED).isNull(), F.col(c)).alias("Value"))
        for c, names in CATEGORIES.items()
    ])
    return customers.select("Customer_ID", F.inline(entries)).filter(F.col("Value").isNotNull())


def _category_sql(column: str) -> str:
    plain = f"translate(trim({column}, '{WHITE_SPACE}'), '{string.ascii_uppercase}', '{string.ascii_lowercase}')"
    names = ", ".join(f"'{c}'" for c in CATEGORIES[column])
    marks = (" " + string.punctuation).replace("'", "''")
    longer = f"list_filter([{names}], lambda c: starts_with({plain}, lower(c)) AND length({plain}) > length(c) AND contains('{marks}', {plain}[length(c) + 1]))[1]"
    short = f"list_filter([{names}], lambda c: starts_with(lower(c), regexp_replace({plain}, '[.]$', '')))"
    return f"""COALESCE(list_filter([{names}], lambda c: lower(c) = {plain})[1],
         {longer if column in DESCRIBED else 'NULL'},
         CASE WHEN len({short}) = 1 THEN {short}[1] END) AS {column}"""


# Reference SQL (DuckDB dialect).
CONFORM_CUSTOMERS_SQL = f"SELECT * REPLACE ({', '.join(map(_category_sql, CATEGORIES))}) FROM bank_customers"
