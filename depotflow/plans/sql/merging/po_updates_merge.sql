WITH winners AS (
    SELECT * FROM po_updates
    QUALIFY row_number() OVER (PARTITION BY po_id ORDER BY changed_at DESC, update_id DESC) = 1
)
SELECT po_id, sku_id, warehouse_id, supplier_id, order_date, actual_delivery_date, order_quantity,
       update_id AS last_update_id, remarks,
       if(po_id IN (SELECT po_id FROM purchase_orders), 'updated', 'inserted') AS origin
FROM winners
WHERE change_type <> 'cancel'
UNION ALL BY NAME
SELECT *, 'kept' AS origin FROM purchase_orders ANTI JOIN po_updates USING (po_id)
