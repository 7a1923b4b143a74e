-- The including statement defines "shocked": described nodes with factors m, k, a rate r and z.
SELECT *,
       m * mean_daily_demand AS d, k * lead_time_days AS l,
       ceil(z * sqrt(greatest(
           0.01, l * m * pow(std_daily_demand, 2) + d * d * k * pow(lead_time_std_days, 2)
       )) - 1e-9)::BIGINT AS new_safety_stock,
       ceil(d * l + new_safety_stock - 1e-9)::BIGINT AS new_reorder_point,
       greatest(moq, batch_order_multiple * ceil(
           sqrt(2 * greatest(1, 365 * d) * fixed_ordering_cost / greatest(0.01, r * unit_cost))
           / batch_order_multiple - 1e-9))::BIGINT AS new_eoq,
       (new_eoq / 2 + new_safety_stock) * unit_cost AS capital,
       capital * r AS holding,
       fixed_ordering_cost * greatest(1, 365 * d) / new_eoq AS ordering,
       (on_hand_inventory < d * l - 1e-9 OR inventory_position <= new_reorder_point)::INT
            AS is_at_risk
FROM shocked
