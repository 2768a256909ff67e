"""The fact layer: cleaned log records, carts, order lines, payments and refunds."""
