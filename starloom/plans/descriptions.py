"""Table and column comments for the star schema, shown to analysts by ``DESCRIBE``."""

from __future__ import annotations

from starloom.functions.text import string_literal
from starloom.plans.schemas import (
    DIM_CUSTOMERS,
    DIM_PRODUCTS,
    FACT_SALES,
    GOLD_SCHEMAS,
    column_types,
)

TABLE_DESCRIPTIONS = {
    DIM_CUSTOMERS: "Who buys: each CRM customer, completed with what the ERP knows of them.",
    DIM_PRODUCTS: "What is sold: the current version of each product, with its ERP category.",
    FACT_SALES: "What was sold, to whom and when: one row per order line.",
}

COLUMN_DESCRIPTIONS = {
    DIM_CUSTOMERS: {
        "customer_key": "Number by which sales refer to this row; issued by the warehouse.",
        "customer_id": "The CRM's own id of the account, which order lines carry.",
        "customer_number": "Account code that the CRM and the ERP share.",
        "first_name": "Given name on the account's newest CRM record.",
        "last_name": "Family name on the account's newest CRM record.",
        "country": "Where the ERP places the customer; N/A if blank there, null if not listed.",
        "marital_status": "Married or Single; N/A where the CRM has no known code.",
        "gender": "Male or Female by the CRM or, failing that, the ERP; otherwise N/A.",
        "birthdate": "Day of birth by the ERP; null if missing or in the future.",
        "create_date": "Day on which the account's newest CRM record was made.",
    },
    DIM_PRODUCTS: {
        "product_key": "Number by which sales refer to this row; issued by the warehouse.",
        "product_id": "The CRM's own id of this version of the product.",
        "product_number": "Article code that order lines carry; the same for all versions.",
        "product_name": "What the article is called in the CRM.",
        "category_id": "Code under which the ERP lists the article's category.",
        "category": "Broad range that the article belongs to; null if the ERP lacks its code.",
        "subcategory": "Narrower kind of article within that range.",
        "maintenance": "Yes if articles of this kind need servicing, No if they do not.",
        "cost": "What one unit costs the company now, in whole money units; 0 if unknown.",
        "product_line": "Mountain, Road, Touring or Other Sales; N/A for any other code.",
        "start_date": "Day from which this version has been in force.",
    },
    FACT_SALES: {
        "order_number": "The order that the line belongs to; all its lines share it.",
        "product_key": "Row of dim_products for the article sold; null if it is unknown.",
        "customer_key": "Row of dim_customers for the buyer; null if they are unknown.",
        "order_date": "Day on which the order was placed; null if the source names no real day.",
        "shipping_date": "Day on which the line was sent to the customer.",
        "due_date": "Day by which the line is to be paid.",
        "quantity": "How many units the line is for.",
        "price": "What one unit was sold for, in whole money units.",
        "sales_amount": "Revenue of the line in whole money units, as a rule units times price.",
    },
}


def get_commented_schema(table: str) -> str:
    """Return the DDL schema of a gold table, with a comment on every column."""
    return ", ".join(
        f"{name} {data_type} COMMENT {string_literal(COLUMN_DESCRIPTIONS[table][name])}"
        for name, data_type in column_types(GOLD_SCHEMAS[table]).items()
    )
