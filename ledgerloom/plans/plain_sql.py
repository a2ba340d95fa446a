"""Everyday relational queries written in Spark SQL.

Tables are passed to ``spark.sql`` as DataFrame arguments and values are bound
as named parameters, never spliced into the query text.  The shared tables
stand in for the classic examples: ``customer`` for customers and employees
(its market segment as the department), ``orders`` for orders, ``part`` for
products, ``supplier`` with ``nation`` for suppliers and their countries.
"""

from __future__ import annotations


from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.sources.tables import read_table

# Default parameters of the example queries.
COUNTRIES = ("NATION_3", "NATION_7", "NATION_12")
EXCLUDED_STATUS = "F"
EMPLOYEE_ID = 42
SINCE = "2000-01-01 00:00:00"
PRICE_FLOOR = 950
DEPARTMENT = "MACHINERY"
# Product types that double as category names.
CATEGORIES = ("ECONOMY", "SMALL", "PROMO")


def _t(spark: SparkSession, base: str, name: str) -> DataFrame:
    return read_table(spark, base, name)


def customers_in_countries(spark, customer, nation, countries=COUNTRIES):
    return spark.sql(
        "SELECT c.* FROM {customer} c WHERE c.c_nationkey IN "
        "(SELECT n_nationkey FROM {nation} WHERE array_contains(:countries, n_name))",
        args={"countries": F.array(*[F.lit(c) for c in countries])}, customer=customer, nation=nation)


def orders_not_status(spark, orders, status=EXCLUDED_STATUS):
    return spark.sql("SELECT * FROM {orders} WHERE o_orderstatus <> :status",
                     args={"status": status}, orders=orders)


def orders_with_customers(spark, orders, customer):
    return spark.sql("SELECT o.o_orderkey, c.c_name FROM {orders} o JOIN {customer} c ON o.o_custkey = c.c_custkey",
                     orders=orders, customer=customer)


def products_with_category(spark, part, categories=CATEGORIES):
    cats = spark.createDataFrame([(c,) for c in categories], "category_name string")
    return spark.sql("SELECT p.p_name, c.category_name FROM {part} p "
                     "LEFT JOIN {cats} c ON p.p_type = c.category_name", part=part, cats=cats)


def customers_per_country(spark, customer, nation):
    return spark.sql("SELECT n.n_name AS country, count(*) AS n FROM {customer} c "
                     "LEFT JOIN {nation} n ON c.c_nationkey = n.n_nationkey GROUP BY n.n_name",
                     customer=customer, nation=nation)


def order_totals_by_year(spark, orders):
    return spark.sql("SELECT CAST(year(o_orderdate) AS INT) AS year, "
                     "CAST(sum(CAST(o_totalprice AS DECIMAL(15,2))) AS DECIMAL(25,2)) AS total "
                     "FROM {orders} GROUP BY year(o_orderdate)", orders=orders)


def employee_by_id(spark, customer, employee_id=EMPLOYEE_ID):
    return spark.sql("SELECT * FROM {customer} WHERE c_custkey = :id", args={"id": employee_id},
                     customer=customer)


def all_employees(spark, customer):
    return spark.sql("SELECT * FROM {customer}", customer=customer)


def customer_names(spark, customer):
    return spark.sql("SELECT split_part(c_name, '#', 1) AS first_name, split_part(c_name, '#', 2) AS last_name "
                     "FROM {customer}", customer=customer)


def distinct_supplier_countries(spark, supplier, nation):
    return spark.sql("SELECT DISTINCT n.n_name AS country FROM {supplier} s "
                     "LEFT JOIN {nation} n ON s.s_nationkey = n.n_nationkey", supplier=supplier, nation=nation)


def count_products(spark, part):
    return spark.sql("SELECT count(*) AS n FROM {part}", part=part)


def average_price(spark, part):
    return spark.sql("SELECT avg(p_retailprice) AS avg_price FROM {part}", part=part)


def orders_since(spark, orders, since=SINCE):
    return spark.sql("SELECT * FROM {orders} WHERE o_orderdate >= CAST(:since AS TIMESTAMP_NTZ)",
                     args={"since": since}, orders=orders)


def products_above_price(spark, part, x=PRICE_FLOOR):
    return spark.sql("SELECT p_name FROM {part} WHERE p_retailprice > :x", args={"x": x}, part=part)


def employees_in_department(spark, customer, department=DEPARTMENT):
    return spark.sql("SELECT * FROM {customer} WHERE c_mktsegment = :department",
                     args={"department": department}, customer=customer)


def customer_full_name_strict(spark, stg_customer):
    """Full name through a SQL function; NULL when either part is NULL."""
    spark.sql("CREATE OR REPLACE TEMPORARY FUNCTION full_name_strict(first STRING, last STRING) "
              "RETURNS STRING RETURN first || ' ' || last")
    return spark.sql("SELECT customer_id, load_date, full_name_strict(name, surname) AS full_name FROM {stg}",
                     stg=stg_customer)


def sale_total_price(spark, lineitem):
    """Sale lines from line items with the computed column total = quantity x
    unit price (int x decimal(10,2) is exactly decimal(21,2))."""
    return spark.sql(
        "SELECT l_orderkey, l_linenumber, quantity, unit_price, "
        "CAST(quantity * unit_price AS DECIMAL(21,2)) AS total_price FROM ("
        "  SELECT l_orderkey, l_linenumber, CAST(l_quantity AS INT) AS quantity, "
        "         CAST(try_divide(l_extendedprice, nullif(l_quantity, 0)) AS DECIMAL(10,2)) AS unit_price "
        "  FROM {lineitem})", lineitem=lineitem)


def run_sql_customers_in_countries(spark, base):
    return customers_in_countries(spark, _t(spark, base, "customer"), _t(spark, base, "nation"))


def run_sql_orders_not_status(spark, base):
    return orders_not_status(spark, _t(spark, base, "orders"))


def run_sql_orders_with_customers(spark, base):
    return orders_with_customers(spark, _t(spark, base, "orders"), _t(spark, base, "customer"))


def run_sql_products_with_category(spark, base):
    return products_with_category(spark, _t(spark, base, "part"))


def run_sql_customers_per_country(spark, base):
    return customers_per_country(spark, _t(spark, base, "customer"), _t(spark, base, "nation"))


def run_sql_order_totals_by_year(spark, base):
    return order_totals_by_year(spark, _t(spark, base, "orders"))


def run_sql_employee_by_id(spark, base):
    return employee_by_id(spark, _t(spark, base, "customer"))


def run_sql_all_employees(spark, base):
    return all_employees(spark, _t(spark, base, "customer"))


def run_sql_customer_names(spark, base):
    return customer_names(spark, _t(spark, base, "customer"))


def run_sql_distinct_supplier_countries(spark, base):
    return distinct_supplier_countries(spark, _t(spark, base, "supplier"), _t(spark, base, "nation"))


def run_sql_count_products(spark, base):
    return count_products(spark, _t(spark, base, "part"))


def run_sql_average_price(spark, base):
    return average_price(spark, _t(spark, base, "part"))


def run_sql_orders_since(spark, base):
    return orders_since(spark, _t(spark, base, "orders"))


def run_sql_products_above_price(spark, base):
    return products_above_price(spark, _t(spark, base, "part"))


def run_sql_employees_in_department(spark, base):
    return employees_in_department(spark, _t(spark, base, "customer"))


def run_customer_full_name_strict(spark, base):
    return customer_full_name_strict(spark, _t(spark, base, "stg_customer"))


def run_sale_total_price(spark, base):
    return sale_total_price(spark, _t(spark, base, "lineitem"))


# --------------------------------------------------------------------------- DuckDB cross-checks

SQL_CUSTOMERS_IN_COUNTRIES_SQL = ("SELECT * FROM customer WHERE c_nationkey IN (SELECT n_nationkey FROM nation "
                                  "WHERE n_name IN ('NATION_3', 'NATION_7', 'NATION_12'))")
SQL_ORDERS_NOT_STATUS_SQL = "SELECT * FROM orders WHERE o_orderstatus <> 'F'"
SQL_ORDERS_WITH_CUSTOMERS_SQL = ("SELECT o_orderkey, c_name FROM orders JOIN customer ON o_custkey = c_custkey")
SQL_PRODUCTS_WITH_CATEGORY_SQL = ("SELECT p_name, CASE WHEN p_type IN ('ECONOMY', 'SMALL', 'PROMO') THEN p_type "
                                  "END AS category_name FROM part")
SQL_CUSTOMERS_PER_COUNTRY_SQL = ("SELECT n_name AS country, count(*) AS n FROM customer "
                                 "LEFT JOIN nation ON c_nationkey = n_nationkey GROUP BY n_name")
SQL_ORDER_TOTALS_BY_YEAR_SQL = ("SELECT CAST(year(o_orderdate) AS INTEGER) AS year, CAST(sum(CAST(CAST(o_totalprice "
                                "AS VARCHAR) AS DECIMAL(15,2))) AS DECIMAL(25,2)) AS total FROM orders GROUP BY 1")
SQL_EMPLOYEE_BY_ID_SQL = "SELECT * FROM customer WHERE c_custkey = 42"
SQL_ALL_EMPLOYEES_SQL = "SELECT * FROM customer"
SQL_CUSTOMER_NAMES_SQL = ("SELECT split_part(c_name, '#', 1) AS first_name, split_part(c_name, '#', 2) AS last_name "
                          "FROM customer")
SQL_DISTINCT_SUPPLIER_COUNTRIES_SQL = ("SELECT DISTINCT n_name AS country FROM supplier "
                                       "LEFT JOIN nation ON s_nationkey = n_nationkey")
SQL_COUNT_PRODUCTS_SQL = "SELECT count(*) AS n FROM part"
SQL_AVERAGE_PRICE_SQL = "SELECT avg(p_retailprice) AS avg_price FROM part"
SQL_ORDERS_SINCE_SQL = "SELECT * FROM orders WHERE o_orderdate >= TIMESTAMP '2000-01-01 00:00:00'"
SQL_PRODUCTS_ABOVE_PRICE_SQL = "SELECT p_name FROM part WHERE p_retailprice > 950"
SQL_EMPLOYEES_IN_DEPARTMENT_SQL = "SELECT * FROM customer WHERE c_mktsegment = 'MACHINERY'"
CUSTOMER_FULL_NAME_STRICT_SQL = "SELECT customer_id, load_date, name || ' ' || surname AS full_name FROM stg_customer"
SALE_TOTAL_PRICE_SQL = """
SELECT l_orderkey, l_linenumber, quantity, unit_price, CAST(quantity * unit_price AS DECIMAL(21,2)) AS total_price
FROM (SELECT l_orderkey, l_linenumber, CAST(trunc(l_quantity) AS INTEGER) AS quantity,
             CASE WHEN l_quantity <> 0 THEN CAST(CAST(l_extendedprice / l_quantity AS VARCHAR) AS DECIMAL(10,2))
             END AS unit_price
      FROM lineitem)"""
