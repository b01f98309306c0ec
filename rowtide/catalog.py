"""Table specs used by the bundled jobs: the scheduler's job table and the shop's sales tables."""

from rowtide.functions.topics import topic_name
from rowtide.specs import Field, TableSpec

SCHEDULER_SERVER = "src"
SHOP_SERVER = "hub"

# The columns of the scheduler's job table, in table order.
JOB = TableSpec(
    "ops.job",
    (
        Field("id", "bigint"),
        Field("dag_id"),
        Field("state"),
        Field("job_type"),
        Field("start_date", "iso_time"),
        Field("end_date", "iso_time"),
        Field("latest_heartbeat", "iso_time"),
        Field("executor_class"),
        Field("hostname"),
        Field("unixname"),
    ),
    key_fields=("id",),
    time_field="start_date",
)
# Consumers of the landed job log expect a 32-bit id.
LANDED_JOB = JOB.retyped(id="int")
JOB_TOPIC = topic_name(SCHEDULER_SERVER, JOB.path)

CUSTOMERS = TableSpec(
    "shop.customers",
    (
        Field("customerNumber", "bigint", alias="customer_number"),
        Field("displayName", alias="display_name"),
        Field("country"),
        Field("creditCap", "decimal", alias="credit_cap"),
        Field("tier"),
    ),
    key_fields=("customerNumber",),
)

EMPLOYEES = TableSpec(
    "shop.employees",
    (
        Field("employeeId", "bigint", alias="employee_id"),
        Field("managerId", "bigint", alias="manager_id"),
    ),
    key_fields=("employeeId",),
)

ORDERS = TableSpec(
    "shop.orders",
    (
        Field("orderId", "bigint", alias="order_id"),
        Field("customerNumber", "bigint", alias="customer_number"),
        Field("status"),
        Field("placedAt", "epoch_millis", alias="placed_at"),
        Field("dueOn", "epoch_days", alias="due_on"),
        Field("shippedAt", "epoch_micros", alias="shipped_at"),
        Field("updatedAt", "iso_time", alias="updated_at"),
        Field("freight", "decimal"),
        Field("gift", "boolean"),
        Field("remark"),
    ),
    key_fields=("orderId",),
    time_field="placedAt",
)

ORDER_LINES = TableSpec(
    "shop.orderdetails",
    (
        Field("orderId", "bigint", alias="order_id"),
        Field("lineNo", "int", alias="line_no"),
        Field("productId", "bigint", alias="product_id"),
        Field("quantity", "int"),
        Field("unitPrice", "decimal", alias="unit_price"),
    ),
    key_fields=("orderId", "lineNo"),
)

PAYMENTS = TableSpec(
    "shop.payments",
    (
        Field("paymentId", "bigint", alias="payment_id"),
        Field("orderId", "bigint", alias="order_id"),
        Field("amount", "decimal"),
    ),
    key_fields=("paymentId",),
)

PRODUCTS = TableSpec(
    "shop.products",
    (
        Field("productId", "bigint", alias="product_id"),
        Field("listPrice", "decimal", alias="list_price"),
    ),
    key_fields=("productId",),
)

SHOP_TABLES = (CUSTOMERS, EMPLOYEES, ORDERS, ORDER_LINES, PAYMENTS, PRODUCTS)


def shop_topic(spec: TableSpec) -> str:
    """Return the CDC topic name for a table on the shop server."""
    return topic_name(SHOP_SERVER, spec.path)
