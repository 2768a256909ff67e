"""Status and rating codes used in the shop database."""

ORDER_UNPAID = "1001"
ORDER_PAID = "1002"
ORDER_CANCELLED = "1003"
ORDER_FINISHED = "1004"
ORDER_REFUND_OPEN = "1005"
ORDER_REFUNDED = "1006"

PAYMENT_SUCCEEDED = "1602"
REFUND_COMPLETED = "0705"

RATING_GOOD = "1201"
RATING_MIDDLING = "1202"
RATING_BAD = "1203"
