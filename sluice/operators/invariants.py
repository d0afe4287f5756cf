"""Conditions that the clean layer must always meet, each table checked in one pass and logged after every load."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sluice.functions import clean
from sluice.operators.silver import CLEAN_LAYER_CTES

RESULT = ["table_name", "column_name", "check_name", "raw_violations", "violations", "passed"]


def _untrimmed(c: str) -> Column:
    return F.col(c) != clean.trim_spaces(c)


def row_checks(as_of=None) -> dict[str, dict[tuple[str, str], Column]]:
    """Per table, the condition that a violating row meets, by column and check."""
    return {
        "crm_cust_info": {("cst_firstname", "trimmed"): _untrimmed("cst_firstname"), ("cst_lastname", "trimmed"): _untrimmed("cst_lastname")},
        "crm_prd_info": {("prd_cost", "filled"): F.col("prd_cost").isNull()},
        "erp_cust_az12": {("bdate", "not_future"): F.col("bdate") > clean.as_of_lit(as_of)},
        "erp_px_cat_g1v2": {("maintance", "trimmed"): _untrimmed("maintance")},
    }


#: Columns that must be filled and hold no value twice.
KEYS = {"crm_cust_info": "cst_id", "crm_prd_info": "prd_id"}


def count_violations(rows: DataFrame, table: str, as_of=None) -> DataFrame:
    """(table_name, column_name, check_name, violations) for all checks of one table.

    Where a key is checked too, rows are first counted per key value, in the same pass.
    """
    checks = row_checks(as_of)[table]
    counts = [F.count_if(condition).alias(f"n{i}") for i, condition in enumerate(checks.values())]
    names = list(checks)
    if key := KEYS.get(table):
        per_value = rows.groupBy(key).agg(F.count(F.lit(1)).alias("rows"), *counts)
        bad_key = F.when(F.col(key).isNull() | (F.col("rows") > 1), F.col("rows"))
        found = per_value.agg(*[F.sum(f"n{i}").alias(f"n{i}") for i in range(len(names))], F.sum(bad_key).alias(f"n{len(names)}"))
        names.append((key, "key"))
    else:
        found = rows.agg(*counts)
    return found.select(F.inline(F.array(*[
        F.struct(F.lit(table).alias("table_name"), F.lit(column).alias("column_name"), F.lit(check).alias("check_name"),
                 F.coalesce(F.col(f"n{i}"), F.lit(0)).cast("bigint").alias("violations"))
        for i, (column, check) in enumerate(names)])))


def check_clean_tables(raw: dict[str, DataFrame], cleaned: dict[str, DataFrame], as_of=None) -> DataFrame:
    """All checks on the raw and the clean tables side by side; passed where the clean table has no violation."""
    def all_counts(tables: dict[str, DataFrame]) -> DataFrame:
        return reduce(DataFrame.unionByName, [count_violations(tables[t], t, as_of) for t in row_checks()])

    before = all_counts(raw).withColumnRenamed("violations", "raw_violations")
    joined = all_counts(cleaned).join(F.broadcast(before), ["table_name", "column_name", "check_name"])  # one row per check
    return joined.withColumn("passed", F.col("violations") == 0).select(*RESULT)


def _violations_sql(table: str, source: str) -> str:
    """Violations of one table's checks, where ``source`` is its raw or clean form."""
    trimmed = "SELECT '{t}' AS table_name, '{c}' AS column_name, 'trimmed' AS check_name, count(*) AS n FROM {s} WHERE {c} != trim({c}, ' ')"
    key = "SELECT '{t}', '{c}', 'key', count(*) FROM {s} WHERE {c} IS NULL OR {c} IN (SELECT {c} FROM {s} GROUP BY {c} HAVING count(*) > 1)"
    parts = {
        "crm_cust_info": [trimmed.format(t=table, c=c, s=source) for c in ("cst_firstname", "cst_lastname")] + [key.format(t=table, c="cst_id", s=source)],
        "crm_prd_info": [f"SELECT '{table}', 'prd_cost', 'filled', count(*) FROM {source} WHERE prd_cost IS NULL", key.format(t=table, c="prd_id", s=source)],
        "erp_cust_az12": [f"SELECT '{table}', 'bdate', 'not_future', count(*) FROM {source} WHERE bdate > DATE '2026-01-01'"],
        "erp_px_cat_g1v2": [trimmed.format(t=table, c="maintance", s=source)],
    }
    return " UNION ALL ".join(parts[table])


_CLEAN_NAMES = {"crm_cust_info": "silver_customers", "crm_prd_info": "silver_products", "erp_cust_az12": "silver_erp_customers",
                "erp_px_cat_g1v2": "silver_erp_categories"}
CLEAN_INVARIANTS_SQL = f"""WITH {CLEAN_LAYER_CTES},
raw(table_name, column_name, check_name, n) AS ({" UNION ALL ".join(_violations_sql(t, t) for t in _CLEAN_NAMES)}),
cleaned(table_name, column_name, check_name, n) AS ({" UNION ALL ".join(_violations_sql(t, s) for t, s in _CLEAN_NAMES.items())})
SELECT table_name, column_name, check_name, raw.n AS raw_violations, cleaned.n AS violations, cleaned.n = 0 AS passed
FROM raw JOIN cleaned USING (table_name, column_name, check_name)
"""
