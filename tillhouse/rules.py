"""Business rule constants."""

# Maps the column headers in the ordering system's export to staging column names.
EXPORT_HEADERS = {
    "Invoice": "invoice",
    "StockCode": "stock_code",
    "Description": "description",
    "Quantity": "quantity",
    "InvoiceDate": "invoice_date",
    "Price": "price",
    "Customer ID": "customer_id",
    "Country": "country",
}
TEXT_FIELDS = tuple(EXPORT_HEADERS.values())

# Non-product stock codes: postage, discounts, fees and adjustments.
OPERATIONAL_CODES = ("POST", "D", "M", "DOT", "BANK CHARGES", "ADJUST", "ADJUST2")

# Invoice number prefix that marks the cancellation of an earlier sale.
CANCELLATION_PREFIX = "C"

# Placeholder strings that loaders have written for a missing customer ID.
CUSTOMER_PLACEHOLDERS = ("", "NaN", "null")

# Rejection reasons stored in the quarantine table. CONSTRAINT_REASON is followed by the invalid columns.
MISSING_REASON = "Missing customer_id or transaction_timestamp"
CONSTRAINT_REASON = "Constraint violation: "
