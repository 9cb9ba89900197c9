"""Star schema: the sales fact table and its customer and product dimensions."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession

from starloom.functions.measures import named
from starloom.operators.dimensions import (
    assign_surrogate_key,
    integrate_sources,
    lookup_attributes,
    coalesce_sources,
    project_business_names,
)
from starloom.operators.joins import lookup_join, skew_aware_join
from starloom.operators.versions import current_versions
from starloom.plans.schemas import (
    CATEGORIES,
    CUSTOMERS,
    DEMOGRAPHICS,
    DIM_CUSTOMERS,
    DIM_PRODUCTS,
    FACT_SALES,
    GOLD_SCHEMAS,
    LOCATIONS,
    PRODUCTS,
    SALES,
    column_names,
)
from starloom.session import run_concurrently
from starloom.sources.layers import Snapshot
from starloom.sources.scratch import materialize

# Map source system columns to the business names that analysts use.
CUSTOMER_COLUMN_MAPPING = {
    "cst_id": "customer_id",
    "cst_key": "customer_number",
    "cst_firstname": "first_name",
    "cst_lastname": "last_name",
    "cntry": "country",
    "cst_marital_status": "marital_status",
    "gender": "gender",
    "bdate": "birthdate",
    "cst_create_date": "create_date",
}
PRODUCT_COLUMN_MAPPING = {
    "prd_id": "product_id",
    "prd_key": "product_number",
    "prd_nm": "product_name",
    "cat_id": "category_id",
    "cat": "category",
    "sub_cat": "subcategory",
    "maintenance": "maintenance",
    "prd_cost": "cost",
    "prd_line": "product_line",
    "prd_start_dt": "start_date",
}
SALES_COLUMN_MAPPING = {
    "sls_ord_num": "order_number",
    "sls_prd_key": "product_number",
    "sls_cust_id": "customer_id",
    "sls_order_dt": "order_date",
    "sls_ship_dt": "shipping_date",
    "sls_due_dt": "due_date",
    "sls_quantity": "quantity",
    "sls_price": "price",
    "sls_sales": "sales_amount",
}

# Sort orders for surrogate key assignment. They cover every column in which two members can
# differ, so the keys are deterministic for the same input.
CUSTOMER_SORT_COLUMNS = ("customer_id", "country", "gender", "birthdate")
PRODUCT_SORT_COLUMNS = tuple(
    dict.fromkeys(["start_date", "product_number", *PRODUCT_COLUMN_MAPPING.values()])
)

# The CRM is the system of record for gender; the ERP is only a fallback.
GENDER_SOURCES = ("cst_gndr", "gen")

FACT_COLUMNS = column_names(GOLD_SCHEMAS[FACT_SALES])
FLAT_COLUMNS = [
    *FACT_COLUMNS,
    *CUSTOMER_COLUMN_MAPPING.values(),
    *PRODUCT_COLUMN_MAPPING.values(),
]

# Returns the DataFrame for a table name.
TableProvider = Callable[[str], DataFrame]


def integrate_customers(cleansed: TableProvider) -> DataFrame:
    """Left join CRM customers to their ERP attributes; duplicate ERP keys fan out the join."""
    erp_sources = [(cleansed(DEMOGRAPHICS), "cid"), (cleansed(LOCATIONS), "cid")]
    return integrate_sources(cleansed(CUSTOMERS), "cst_key", erp_sources)


def customer_members(cleansed: TableProvider, keep: Sequence[str] = ()) -> DataFrame:
    """Build the customer dimension rows without surrogate keys, retaining the ``keep`` columns."""
    customers_df = coalesce_sources(
        integrate_customers(cleansed), "gender", GENDER_SOURCES
    )
    return project_business_names(
        customers_df, CUSTOMER_COLUMN_MAPPING | dict(zip(keep, keep))
    )


def categorize_products(products_df: DataFrame, categories_df: DataFrame) -> DataFrame:
    """Add ERP category attributes to each product, with nulls where there is no match."""
    attributes = ["cat", "sub_cat", "maintenance"]
    return lookup_attributes(products_df, categories_df, {"cat_id": "id"}, attributes)


def product_members(cleansed: TableProvider) -> DataFrame:
    """Build the product dimension rows from current versions only, without surrogate keys."""
    current_df = current_versions(cleansed(PRODUCTS), "prd_end_dt")
    return project_business_names(
        categorize_products(current_df, cleansed(CATEGORIES)), PRODUCT_COLUMN_MAPPING
    )


@dataclass(frozen=True)
class Dimension:
    """Definition of a dimension: its table, keys, row builder and source tables."""

    table: str
    surrogate_key: str
    natural_key: str
    key_order: Sequence[str]
    members: Callable[[TableProvider], DataFrame]
    sources: Sequence[str]

    def columns_among(self, columns: Sequence[str]) -> list[str]:
        """Return the subset of ``columns`` that is in this dimension's schema."""
        return [col for col in column_names(GOLD_SCHEMAS[self.table]) if col in columns]

    def keyed(self, members_df: DataFrame) -> DataFrame:
        """Eagerly assign surrogate keys to the dimension members."""
        return assign_surrogate_key(members_df, self.surrogate_key, self.key_order)


PRODUCT = Dimension(
    DIM_PRODUCTS,
    "product_key",
    "product_number",
    PRODUCT_SORT_COLUMNS,
    product_members,
    (PRODUCTS, CATEGORIES),
)
CUSTOMER = Dimension(
    DIM_CUSTOMERS,
    "customer_key",
    "customer_id",
    CUSTOMER_SORT_COLUMNS,
    customer_members,
    (CUSTOMERS, DEMOGRAPHICS, LOCATIONS),
)
DIMENSIONS = (PRODUCT, CUSTOMER)


def _order_dimensions_by_width(
    dimensions: Sequence[Dimension], columns: Sequence[str]
) -> list[Dimension]:
    """Order joins narrowest first, since columns added by one join may be shuffled by the next."""
    return sorted(
        dimensions, key=lambda dimension: len(dimension.columns_among(columns))
    )


class Star(ABC):
    """Base class for accessing fact and dimension tables with consistent keys."""

    def __init__(self, spark: SparkSession):
        self._spark = spark

    @abstractmethod
    def dimension(self, dimension: Dimension) -> DataFrame:
        """Return a dimension table."""

    @abstractmethod
    def members(self, dimension: Dimension) -> DataFrame:
        """Return a dimension's rows, omitting surrogate keys if they would need to be generated."""

    @abstractmethod
    def link(self, dimension: Dimension) -> str:
        """Return the join key between ``lines`` and a dimension's ``members``."""

    @abstractmethod
    def lines(self) -> DataFrame:
        """Return unjoined sales lines. Each yields one fact row per pair of matching members."""

    @abstractmethod
    def _joined(
        self, dimensions: Sequence[Dimension], columns: Sequence[str]
    ) -> DataFrame:
        """Join sales to the given dimensions, adding the requested ``columns`` they provide."""

    def dimensions(self) -> dict[Dimension, DataFrame]:
        """Return both dimension tables."""
        tasks = [partial(self.dimension, dimension) for dimension in DIMENSIONS]
        return dict(zip(DIMENSIONS, run_concurrently(self._spark, tasks)))

    @property
    def fact(self) -> DataFrame:
        """The sales fact table."""
        return self.sales(*FACT_COLUMNS)

    def tables(self) -> dict[str, DataFrame]:
        """Return the dimension and fact tables, keyed by table name."""
        dimension_dfs = {
            dimension.table: df for dimension, df in self.dimensions().items()
        }
        return dimension_dfs | {FACT_SALES: self.fact}

    def sales(self, *columns: str) -> DataFrame:
        """Return the given fact and dimension columns at the grain of the fact table."""
        return self._joined(DIMENSIONS, columns).select(*columns)

    def totals(
        self,
        dimension: Dimension,
        columns: Sequence[str],
        measures: Mapping[str, Column],
        by: Sequence[Column | str] = (),
    ) -> DataFrame:
        """Return each dimension member with its aggregated ``measures``, null if it has no sales.

        The measures and the ``by`` grouping expressions read ``columns`` from the fact table and
        the other dimension. Sales are aggregated before the join to the dimension, so hot keys
        do not skew that join.
        """
        join_key = self.link(dimension)
        other_dims = [dim for dim in DIMENSIONS if dim != dimension]
        tasks = [
            partial(self.dimension, dimension),
            partial(self._joined, other_dims, columns),
        ]
        dimension_df, sales_df = run_concurrently(self._spark, tasks)
        totals_df = (
            sales_df.dropna(subset=[join_key])
            .groupBy(join_key, *by)
            .agg(*named(measures))
        )
        return skew_aware_join(dimension_df, totals_df, [join_key], "left")


class StoredStar(Star):
    """Star schema read from a single snapshot of a warehouse's gold layer."""

    def __init__(self, gold: Snapshot):
        super().__init__(gold.spark)
        self._gold = gold

    def dimension(self, dimension: Dimension) -> DataFrame:
        return self._gold.read(dimension.table).select(
            *column_names(GOLD_SCHEMAS[dimension.table])
        )

    def members(self, dimension: Dimension) -> DataFrame:
        return self.dimension(dimension)

    def link(self, dimension: Dimension) -> str:
        return dimension.surrogate_key

    def lines(self) -> DataFrame:
        return self._gold.read(FACT_SALES)

    def _joined(
        self, dimensions: Sequence[Dimension], columns: Sequence[str]
    ) -> DataFrame:
        sales_df = self.lines()
        for dimension in _order_dimensions_by_width(dimensions, columns):
            join_key = dimension.surrogate_key
            if attributes := [
                col for col in dimension.columns_among(columns) if col != join_key
            ]:
                lookup_df = self.dimension(dimension).select(join_key, *attributes)
                sales_df = lookup_join(sales_df, lookup_df, [join_key])
        return sales_df


class DerivedStar(Star):
    """Star schema derived on demand from cleansed tables.

    Assigning surrogate keys sorts the whole dimension, so keys are generated only when requested
    and then reused. Attributes are joined to sales on the natural key, in one join per dimension.
    """

    def __init__(self, spark: SparkSession, cleansed: TableProvider):
        super().__init__(spark)
        self._cleansed = cleansed
        self._keyed: dict[Dimension, DataFrame] = {}

    def dimension(self, dimension: Dimension) -> DataFrame:
        if dimension not in self._keyed:
            self._keyed[dimension] = dimension.keyed(self.members(dimension))
        return self._keyed[dimension]

    def members(self, dimension: Dimension) -> DataFrame:
        return dimension.members(self._cleansed)

    def link(self, dimension: Dimension) -> str:
        return dimension.natural_key

    def lines(self) -> DataFrame:
        return project_business_names(self._cleansed(SALES), SALES_COLUMN_MAPPING)

    def _joined(
        self, dimensions: Sequence[Dimension], columns: Sequence[str]
    ) -> DataFrame:
        sales_df, dimensions = self.lines(), _order_dimensions_by_width(
            dimensions, columns
        )
        tasks = [
            partial(self._lookup_table, dimension, columns) for dimension in dimensions
        ]
        for dimension, lookup_df in zip(
            dimensions, run_concurrently(self._spark, tasks)
        ):
            # Join even if the dimension adds no columns: duplicate natural keys fan out sales rows.
            renamed_df = sales_df.withColumnRenamed(dimension.natural_key, "_link")
            sales_df = lookup_join(renamed_df, lookup_df, ["_link"]).drop("_link")
        return sales_df

    def _lookup_table(self, dimension: Dimension, columns: Sequence[str]) -> DataFrame:
        exprs = [f"{dimension.natural_key} AS _link", *dimension.columns_among(columns)]
        if dimension.surrogate_key in columns or dimension in self._keyed:
            return self.dimension(dimension).selectExpr(*exprs)
        return materialize(
            dimension.members(self._cleansed).selectExpr(*exprs), dimension.table
        )
