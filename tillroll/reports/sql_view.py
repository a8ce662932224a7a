"""SQL view of the transactions for analysts."""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from tillroll.functions.money import amount_cents, to_decimal
from tillroll.reports.transactions import enrich

VIEW_NAME = "transactions"

TOP_PRODUCTS_STATEMENT = f"""
SELECT
    product,
    category,
    count(*) AS purchase_count,
    double(sum(total_amount)) AS total_revenue,
    try_divide(double(sum(total_amount)), count(total_amount)) AS avg_order_value
FROM {VIEW_NAME}
GROUP BY product, category
ORDER BY sum(total_amount) DESC NULLS LAST, product NULLS LAST, category NULLS LAST
LIMIT :k
"""


def register_view(transactions: DataFrame) -> None:
    """Register the enriched transactions as a temp view, with decimal amounts for exact sums."""
    enriched = enrich(transactions).withColumn(
        "total_amount", to_decimal(amount_cents())
    )
    enriched.createOrReplaceTempView(VIEW_NAME)


def query(
    transactions: DataFrame, statement: str, parameters: Mapping | None = None
) -> DataFrame:
    """Run a SQL query against the view, binding ``parameters`` to its ``:name`` placeholders.

    The statement is wrapped in a subquery, so commands such as DROP or INSERT are syntax errors.
    """
    register_view(transactions)
    subquery = f"SELECT * FROM (\n{statement.strip().removesuffix(';')}\n)"
    return transactions.sparkSession.sql(subquery, args=dict(parameters or {}))


def top_products(transactions: DataFrame, k: int = 10) -> DataFrame:
    """Return the top ``k`` (product, category) pairs by revenue."""
    return query(transactions, TOP_PRODUCTS_STATEMENT, {"k": k})
