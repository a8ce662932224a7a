"""Product performance, pricing and profitability plans."""

from pyspark.sql import DataFrame, SparkSession

from tillroll.models.price_tiers import fit_price_tiers
from tillroll.reports import baskets, dashboard, prices, products, rules, sql_view
from tillroll.sources.tables import PRODUCT_COSTS, TRANSACTIONS


def _load_sales_and_costs(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return TRANSACTIONS.load(spark, data_dir), PRODUCT_COSTS.load(spark, data_dir)


def top_performers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five products by revenue."""
    return dashboard.top_performers(TRANSACTIONS.load(spark, data_dir))


def top_products_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """Query the SQL view for the top ten product and category combinations."""
    return sql_view.top_products(TRANSACTIONS.load(spark, data_dir))


def top_products_per_category_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five products per category and month."""
    return products.top_per_category_month(TRANSACTIONS.load(spark, data_dir))


def product_abc_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign ABC classes to products by cumulative revenue: first 80%, next 15% and the rest."""
    return products.abc_classes(TRANSACTIONS.load(spark, data_dir))


def product_revenue_above_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each product's revenue from sales priced above 100."""
    return products.revenue_above_price(TRANSACTIONS.load(spark, data_dir))


def product_count_and_price_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the row count and sum of unit prices per product."""
    return products.count_and_price_total(TRANSACTIONS.load(spark, data_dir))


def product_revenue_and_category_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute revenue per product and mean amount per category."""
    return products.revenue_and_category_mean(TRANSACTIONS.load(spark, data_dir))


def unit_profit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the profit per unit for each transaction."""
    return products.unit_profit(*_load_sales_and_costs(spark, data_dir))


def product_profitability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute revenue, cost, profit, margin and below-cost sales per product."""
    return products.profitability(*_load_sales_and_costs(spark, data_dir))


def cost_list_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find products missing from the cost table and cost entries with no sales."""
    return products.cost_list_gaps(*_load_sales_and_costs(spark, data_dir))


def custom_row_rule(
    spark: SparkSession, data_dir: str, rule: rules.Rule = rules.margin_band
) -> DataFrame:
    """Add a column to the transactions from a user-defined rule, which may use the cost table."""
    transactions, costs = _load_sales_and_costs(spark, data_dir)
    return rules.apply_rule(transactions, rule, costs)


def price_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each transaction as budget, mid-range or premium."""
    return prices.tiers(TRANSACTIONS.load(spark, data_dir))


def fitted_price_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return price tiers with boundaries fitted to the observed prices."""
    return fit_price_tiers(TRANSACTIONS.load(spark, data_dir))


def price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find prices far from their product's median, which are likely data entry errors."""
    return prices.find_price_outliers(TRANSACTIONS.load(spark, data_dir))


def price_elasticity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the price elasticity of demand per category."""
    return prices.estimate_elasticity(TRANSACTIONS.load(spark, data_dir))


def products_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find product pairs that co-occur in baskets, with their lift."""
    return baskets.frequent_product_pairs(TRANSACTIONS.load(spark, data_dir))


def frequent_product_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent itemsets of two to four products."""
    return baskets.frequent_bundles(TRANSACTIONS.load(spark, data_dir))


def product_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group products into families by linking each to its most frequently co-purchased product."""
    return baskets.families(TRANSACTIONS.load(spark, data_dir))


def anchor_product_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each product's PageRank in the co-purchase graph."""
    return baskets.product_page_rank(TRANSACTIONS.load(spark, data_dir))
