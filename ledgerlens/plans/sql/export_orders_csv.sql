-- The export holds the typed orders.
{load_purchase_orders}
