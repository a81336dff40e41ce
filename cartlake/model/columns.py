"""Constants for column names shared across tables."""

MONTH = "order_year_month"
PERSON = "customer_unique_id"
CATEGORY = "product_category_name_english"

# Order lifecycle timestamps.
PURCHASED = "order_purchase_timestamp"
APPROVED = "order_approved_at"
SHIPPED = "order_delivered_carrier_date"
RECEIVED = "order_delivered_customer_date"
PROMISED = "order_estimated_delivery_date"
